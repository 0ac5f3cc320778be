"""Figures that sentences give of metrics: labels and amounts are aligned in order, within clauses.

A clause is read only if it holds as many current amounts as labels, in an order that leaves no doubt which belongs to
which. Clauses about plans, other companies or a whole sector are passed over, and earlier figures are cut out first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"[+\-]?[$£€]?\d[\d,]*(?:\.\d+)?"
AMOUNT = rf"\({NUMBER}\s?(?:%|bps|[MBkKx])\)|{NUMBER}\s?(?:%|(?:bps|[MBkKx])\b)"
PEOPLE = r"(?<![\w.,$£€])\d+(?:,\d{3})*(?![\w%]|[.,]\d)"
FIGURE = rf"(?:{AMOUNT}|{PEOPLE})"
QUARTER = r"Q[1-4] \d{4}"

# Labels and company names are put between marks, so that their own words and dots are not read.
LABEL, LABEL_END, COMPANY, COMPANY_END = "\u0001", "\u0002", "\u0003", "\u0004"

# What may stand before and after a label that is complete: "with revenue of", but not "deferred revenue growth".
BEFORE_LABEL = (r"(?<=^|[.;:,)] |\b(?:a|an|and|for|had|hold|its|of|our|posted|reported|saw|the|total|while|with) |['’]s |Q[1-4] \d{4} )")
AFTER_LABEL = (r"(?=[.,;:]|$| (?:also |now )?(?:amounted|and|at|averages?|came|climbed|closed|compares|declined|decreased|"
               r"dropped|ended|fell|finished|for|grew|held|hit|improved|in|increased|is|landed|moved|of|reached|remained|rose|"
               r"slipped|stood|to|total+ed|was|were|while|will)\b)")

# People counted without a label: "we counted 185 employees".
EMPLOYEES_LABEL = "employees"
EMPLOYEES = rf"({PEOPLE}) (?:full-time )?(?:employees|people|staff)\b"

# Clauses that state no current figure of the company.
NOT_CURRENT = (r"(?i)\b(?:aim|budget|expect|forecast|guid|hope|target)\w*\b|\bplan(?:s|ned)? (?:to|for|on)\b|\bnext (?:year|quarter)\b|"
               r"\b(?:sector|industry|peers?|market)\b|\baverages?\b|\b(?:loan|lease)\b")

# Figures of earlier quarters and sizes of changes.
EARLIER = (
    rf"(?i)\b(?:from|against|versus|vs\.?|than|after|by|compare[ds] (?:with|to)) {FIGURE}(?: in {QUARTER})?"
    rf"|{FIGURE} (?:(?:in|for|at the end of) (?:{QUARTER}|the (?:previous|prior))"
    r"|(?:a|one) (?:year|quarter) (?:ago|before|earlier)|last (?:year|quarter))"
    rf"|\bfor {QUARTER}: {FIGURE}|(?<=[\d%MBkKx)]) with {FIGURE}"
    rf"|(?<=\b(?:grew|rose|fell|up|down|increased|decreased|declined|climbed|dropped|improved) ){NUMBER}\s?%(?= to\b)")

FOOTNOTE_MARK = r"(?<!\S)\(\d{1,2}\)\s"
# The end of a sentence, unless it lies inside a label.
SENTENCE_END = rf"(?<=[.!?])\s+(?=[\p{{Lu}}({LABEL}{COMPANY}\d$£€])(?![^{LABEL}{LABEL_END}]*{LABEL_END})"

# Orders of labels (L) and figures (N) in which the first label belongs to the first figure, and so on.
IN_ORDER = r"\A(?:(?:LN)+|(?:NL)+|L+N+|N+L+)\z"
# One label with a figure for each of several companies (C).
PER_COMPANY = r"\AL(?:NC){2,}\z"


def _company_pattern(companies: Column) -> Column:
    """Any of the names, longest first; nothing if there are none."""
    longest_first = F.array_sort(companies, lambda a, b: F.length(b) - F.length(a))
    quoted = F.transform(longest_first, lambda name: F.concat(F.lit(r"\Q"), name, F.lit(r"\E")))
    return F.when(F.size(quoted) > 0, F.concat(F.lit("("), F.array_join(quoted, "|"), F.lit(")"))).otherwise(r"((?!))")


def _tokens(clause: Column) -> Column:
    """Marked labels, marked companies and figures, in order."""
    marked = rf"{LABEL}[^{LABEL_END}]*{LABEL_END}|{COMPANY}[^{COMPANY_END}]*{COMPANY_END}"
    return F.regexp_extract_all(clause, F.lit(rf"({marked}|{AMOUNT}|{PEOPLE})"), 1)


def _parts(line_no: Column, tokens: Column) -> Column:
    """Labels, figures and companies of a clause, each in order, and the order of all."""
    def kept(mark: str) -> Column:
        return F.transform(F.filter(tokens, lambda t: t.startswith(mark)), lambda t: F.substring(t, 2, F.length(t) - 2))

    order = F.array_join(F.transform(tokens, lambda t: F.when(t.startswith(LABEL), "L").when(
        t.startswith(COMPANY), "C").otherwise("N")), "")
    return F.struct(
        line_no.alias("line_no"), kept(LABEL).alias("labels"), kept(COMPANY).alias("companies"),
        F.filter(tokens, lambda t: ~t.startswith(LABEL) & ~t.startswith(COMPANY)).alias("figures"), order.alias("order"))


def _is_clear(x: Column) -> Column:
    """Whether the parts of a clause leave no doubt which figure belongs to which label."""
    n_companies = F.size(x["companies"])
    return x["order"].rlike(PER_COMPANY) | (
        (F.size(x["labels"]) == F.size(x["figures"])) & F.replace(x["order"], F.lit("C"), F.lit("")).rlike(IN_ORDER)
        & (n_companies.isin(0, 1) | (n_companies == F.size(x["figures"]))))


def _aligned(x: Column) -> Column:
    """(line_no, label, value_raw, named) for each figure of a clear clause."""
    return F.transform(x["figures"], lambda figure, i: F.struct(
        x["line_no"].alias("line_no"),
        F.get(x["labels"], F.when(x["order"].rlike(PER_COMPANY), 0).otherwise(i)).alias("label"), figure.alias("value_raw"),
        F.get(x["companies"], F.when(F.size(x["companies"]) == 1, 0).otherwise(i)).alias("named")))


def statements(lines: Column, labels: str, period: Column, companies: Column) -> Column:
    """What a document's sentences say of its current quarter ``period``: (line_no, label, value_raw, named).

    ``labels`` is a pattern of all known labels. ``companies`` names those that the document may tell apart;
    ``named`` is the one that a figure belongs to, null where the sentence names none.
    """
    relevant = F.filter(F.transform(lines, lambda line, i: F.struct(i.alias("line_no"), line.alias("line"))),
                        lambda x: x["line"].rlike(r" .*\d|\d.* ") & x["line"].rlike(
                            rf"(?i)\b(?:employees|people|staff)\b|(?<!\w)(?:{labels})(?!\w)"))

    def clauses(x: Column) -> Column:
        text = F.regexp_replace(x["line"], FOOTNOTE_MARK, "")
        text = F.regexp_replace(text, rf"(?i){BEFORE_LABEL}({labels})(?!\w){AFTER_LABEL}", f"{LABEL}$1{LABEL_END}")
        text = F.regexp_replace(text, _company_pattern(companies), F.lit(f"{COMPANY}$1{COMPANY_END}"))
        text = F.replace(text, period, F.lit(""))
        text = F.regexp_replace(text, r"; (it|this|they|these) ", ", $1 ")
        return F.transform(F.flatten(F.transform(F.split(text, SENTENCE_END), lambda s: F.split(s, r";\s"))),
                           lambda clause: F.struct(x["line_no"].alias("line_no"), clause.alias("text")))

    def edited(clauses: Column, edit: Callable[[Column], Column]) -> Column:
        return F.transform(clauses, lambda x: F.struct(x["line_no"].alias("line_no"), edit(x["text"]).alias("text")))

    # Each step is an array of its own: an expression that several others use would be worked out for each of them.
    current = F.filter(F.flatten(F.transform(relevant, clauses)), lambda x: ~x["text"].rlike(NOT_CURRENT))
    current = edited(current, lambda text: F.regexp_replace(text, EARLIER, ""))
    # Employees are a label of their own where the clause has no other.
    current = edited(current, lambda text: F.when(F.contains(text, F.lit(LABEL)), text).otherwise(
        F.regexp_replace(text, EMPLOYEES, f"$1 {LABEL}{EMPLOYEES_LABEL}{LABEL_END}")))
    # A quarter that is still there is another one than the document's.
    current = edited(F.filter(current, lambda x: ~x["text"].rlike(QUARTER)), _tokens)
    parts = F.transform(current, lambda x: _parts(x["line_no"], x["text"]))
    return F.flatten(F.transform(F.filter(parts, _is_clear), _aligned))
