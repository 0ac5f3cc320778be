"""Find personal data in texts: patterns propose spans, checks confirm them, context adjusts the score.

Pattern quantifiers are possessive and a match may only start where a run of its characters starts
(or the last match ended). That finds the same spans as plain patterns and stays linear in the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of an account number after its country and check digits, by country.
ACCOUNT_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "AO CV GW LY MZ PT ST", 22: "DZ IR IS TR", 23: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    24: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 25: "BR EG PS QA UA", 26: "JO KW MU YE",
    27: "MT SC", 28: "LC", 29: "RU"}
_ACCOUNT = "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n}}}(?![A-Za-z0-9])" for n, c in ACCOUNT_LENGTHS.items())

BASE_KINDS = ["email", "ip", "card", "phone"]
CONTEXT_CHARS = 40


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _n_digits_between(text: Column, least: int, most: int) -> Column:
    return F.length(_digits(text)).between(least, most)


def _octets(text: Column) -> Column:
    return F.forall(F.split(text, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= F.lit(3)) & F.forall(
        F.split(text, r"\."), lambda p: F.coalesce(F.right(p, F.lit(3)).try_cast("int"), F.lit(999)) <= 255)


def _luhn(text: Column) -> Column:
    return _n_digits_between(text, 12, 19) & F.call_function("luhn_check", _digits(text))


def _mod97(text: Column) -> Column:
    """Account numbers: country and check digits go last, letters count from A = 10, remainder 1."""
    plain = F.regexp_replace(text, " ", "")
    chars = F.split(F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4)), "")
    number = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(chars, F.lit(0), lambda a, c: (a * F.when(number(c) > 9, 100).otherwise(10) + number(c)) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``score`` is what a confirmed match scores by itself; a context word
    nearby adds 0.3, and spans of under 0.6 are dropped. Matches at most CONTEXT_CHARS apart share their
    context, so one word speaks for a whole list."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    needs: str | None = None    # a character without which there is no match


KINDS = [
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact|write", "@"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets, 0.7, "ip|host|address|server", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _luhn, 0.7, "card|visa|credit|debit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: _n_digits_between(m, 9, 15), 0.7, "phone|call|tel|mobile", "+"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNT}|[A-Z0-9]{{4}}(?:\x20?[A-Z0-9]){{11,30}}+(?![A-Za-z0-9]))", _mod97, 0.8,
         "iban|account|bank"),
    Kind("local_phone", r"(?<![0-9A-Za-z+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.\x20-])[0-9]{3}[.\x20-][0-9]{4}(?![0-9A-Za-z])",
         lambda m: F.lit(True), 0.4, "phone|call|tel|mobile|fax"),
    Kind("social_security", r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
         lambda m: ~m.rlike("^(000|666|9)|-00-|-0000$"), 0.4, "social|security|ssn"),
]


def _spans(text: Column, kind: Kind, order: int) -> Column:
    """Confirmed matches of one kind: start, order, end (code points, end exclusive) and score.

    The text falls into matches and the gaps before them; running lengths give the positions.
    """
    pieces = F.arrays_zip(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("m"),
                          F.split(text, kind.pattern, -1).alias("gap"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,score:double>>")

    def near(part: Column) -> Column:
        return F.lower(part).rlike(rf"\b(?:{kind.context})")

    def settled(done: Column, in_context: Column) -> Column:
        """All spans so far, those of the open list scored."""
        scored = F.transform(done["open"], lambda s: s.withField("score", s["score"] + F.when(in_context, 0.3).otherwise(0.0)))
        return F.concat(done["spans"], F.filter(scored, lambda s: s["score"] >= 0.6))

    def add(done: Column, piece: Column) -> Column:
        gap, match = piece["gap"], piece["m"]
        start = done["at"] + F.length(gap)
        end = start + F.length(F.coalesce(match, F.lit("")))
        apart = F.length(gap) > CONTEXT_CHARS
        before = near(F.right(gap, F.lit(CONTEXT_CHARS)))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind.score).alias("score"))
        new = F.when(match.isNotNull() & kind.confirmed(match), F.array(span)).otherwise(none)
        return F.struct(
            end.alias("at"),
            F.when(apart, settled(done, done["near"] | near(F.left(gap, F.lit(CONTEXT_CHARS))))).otherwise(done["spans"]).alias("spans"),
            F.concat(F.when(apart, none).otherwise(done["open"]), new).alias("open"),
            (before | ~apart & done["near"]).alias("near"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"), none.alias("open"), F.lit(False).alias("near"))
    found = F.aggregate(pieces, start, add, lambda done: settled(done, done["near"]))
    likely = text.rlike(kind.pattern) if kind.needs is None else text.contains(kind.needs) & text.rlike(kind.pattern)
    return F.when(likely, found).otherwise(none)


def find(docs: DataFrame, text: str = "text", into: str = "findings") -> DataFrame:
    """``docs`` with the column ``into``: array of (start, order, end, score, kind), by start and kind.

    A column of that name is replaced. A null text counts as empty. Spans of the further kinds that
    overlap one of the BASE_KINDS are left out, so each number is reported once.
    """
    names = F.array(*[F.lit(k.name) for k in KINDS])
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    n = len(BASE_KINDS)
    each = F.struct(*[_spans(body, k, i).alias(k.name) for i, k in enumerate(KINDS)])
    docs = docs.withColumn(into, each)
    base = F.flatten(F.array(*[F.col(into)[k.name] for k in KINDS[:n]]))
    more = F.flatten(F.array(*[F.col(into)[k.name] for k in KINDS[n:]]))
    docs = docs.withColumn(into, F.struct(base.alias("base"), more.alias("more")))
    free = F.filter(F.col(into)["more"], lambda s: ~F.exists(
        F.col(into)["base"], lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return docs.withColumn(into, F.transform(F.sort_array(F.concat(F.col(into)["base"], free)),
                                             lambda s: s.withField("kind", F.get(names, s["order"]))))


def as_text(findings: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, findings: Column) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(
            s["start"] >= done["at"], F.concat(done["out"], gap, F.lit("<"), s["kind"], F.lit(">")))
            .otherwise(done["out"]).alias("out"))

    done = F.aggregate(findings, start, add, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))
    return F.when(F.size(findings) > 0, done).otherwise(text)
