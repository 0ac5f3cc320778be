"""Quality rules with a verdict on whole hosts.

Every document is measured against simple text rules. The share of failing documents per host is
shrunk towards the corpus by a beta prior fitted to all hosts, so a host with three bad pages is not
judged like one with three thousand. Hosts whose rate is high beyond doubt lose all their documents;
elsewhere only the failing documents go.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpi_ledger.llm.words import WHITE, words
from kpi_ledger.session import written

WINDOW = 3      # words; a window found twice in a text counts as repetition
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rules:
    """Limits of the text rules and of the host verdict."""

    min_words: int = 50
    max_repeated_percent: int = 50          # words in repeated windows
    max_symbols_per_word: float = 0.1
    max_repeated_lines: float = 0.5         # share of lines equal to an earlier one
    max_host_rate: float = 0.5              # failing share that condemns a host
    deviations: float = 3.0                 # by how many standard deviations the rate must exceed it


def measure(docs: DataFrame, carry: Sequence[str], text: str = "text") -> DataFrame:
    """One row per document: ``row``, a struct of the columns ``carry``, and the MEASURES (long).

    Windows of words are compared by 64-bit hash: sorted by hash, equal windows are neighbours. A
    null or blank text measures 0 throughout.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    w = F.col("w")
    windows = F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.struct(
        F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]).alias("h"), i.alias("i")))
    by_hash = F.col("by_hash")
    repeated = F.filter(by_hash, lambda x, k: (F.get(by_hash, k - 1)["h"] == x["h"])
                        | (F.get(by_hash, k + 1)["h"] == x["h"]))
    at = F.col("at")
    new_words = F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW))))
    # Each step is a projection of its own, so that arrays used more than once are built once.
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), body.alias("body"), words(body).alias("w"))
            .select("row", F.size("w").alias("n_words"), F.length(F.array_join("w", "")).alias("word_chars"),
                    F.length(F.regexp_replace("body", r"[^#*$%&|<>]+", "")).alias("n_symbols"),
                    F.filter(F.split("body", "\n", -1), lambda x: F.btrim(x, F.lit(WHITE)) != "").alias("lines"),
                    F.when(F.size(w) >= WINDOW, F.sort_array(windows)).alias("by_hash"))
            .select("row", "n_words", "word_chars", "n_symbols", F.size("lines").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
                    F.sort_array(F.transform(repeated, lambda x: x["i"])).alias("at"))
            .withColumn("n_repeat_words", F.coalesce(F.aggregate(new_words, F.lit(0), lambda a, b: a + b), F.lit(0)))
            .select("row", *[F.col(c).cast("long").alias(c) for c in MEASURES]))


def host_verdicts(judged: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """One row per non-null ``host`` of ``judged``: documents, failures, shrunken rate and verdict.

    The prior takes its mean and spread from the hosts themselves (method of moments): what their
    rates vary beyond sampling noise. Where they do not vary, the prior outweighs any single host.
    """
    hosts = (judged.filter(F.col("host").isNotNull()).groupBy("host")
             .agg(F.count(F.lit(1)).alias("host_docs"), F.count_if("failed").alias("host_failures")))
    rate = F.col("host_failures") / F.col("host_docs")
    docs, failures, squares, n_hosts = hosts.agg(
        F.sum("host_docs"), F.sum("host_failures"), F.sum(F.col("host_docs") * rate * rate), F.count(F.lit(1))).first()
    docs = docs or 1
    mean = (failures or 0) / docs
    between = (squares or 0) / docs - mean * mean - mean * (1 - mean) * n_hosts / docs
    weight = max(1.0, mean * (1 - mean) / between - 1) if between > 0 else float(docs)
    a = F.col("host_failures") + F.lit(weight * mean)
    n = F.col("host_docs") + F.lit(weight)
    hosts = hosts.withColumn("host_rate", a / n)
    deviation = F.sqrt(F.col("host_rate") * (1 - F.col("host_rate")) / (n + 1))
    return hosts.withColumn("host_rejected", F.col("host_rate") - rules.deviations * deviation > rules.max_host_rate)


def judge(docs: DataFrame, carry: Sequence[str], host: str = "source", text: str = "text",
          rules: Rules = Rules()) -> DataFrame:
    """Every document with its measures, its host's figures and the verdict ``kept``.

    ``row`` holds the columns ``carry`` untouched, whatever their names. ``base_failed``: too few
    words or too many repeated ones. ``failed``: that, or too many symbols or repeated lines. A
    document is kept when neither it nor its host failed; one without a host is judged alone. The
    texts are read once: the measured rows are written, then joined with the few host rows.
    """
    n = F.col("n_words")
    base = (n < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeated_percent * n)
    more = ((F.col("n_symbols") > rules.max_symbols_per_word * n)
            | (F.col("n_dup_lines") > rules.max_repeated_lines * F.col("n_lines")))
    measured = measure(docs.withColumns({"_host": F.col(f"`{host}`").cast("string")}), [*carry, "_host"], text)
    judged = written(measured.select(F.col("row").dropFields("_host").alias("row"), F.col("row._host").alias("host"),
                                     *MEASURES, base.alias("base_failed"), (base | more).alias("failed")), "quality")
    return (judged.join(host_verdicts(judged, rules), "host", "left")
            .withColumn("kept", ~F.col("failed") & ~F.coalesce("host_rejected", F.lit(False))))
