"""Reconciliation: grade each extracted metric against the pairs harvested from its own file.

Matching stays inside one file and ignores company and metric. Labels compare loosely
(whitespace squeezed, lower-cased), values compare as text with ordinary spaces removed,
and quarters compare verbatim. The evidence index is unique on (file, value, quarter), so
the grading join is a plain left equi-join that can never fan out or drop a candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpi_ledger.functions.text import label_key, label_key_sql, value_key, value_key_sql
from kpi_ledger.functions.values import is_negative, magnitude_text, money_exponent, value_unit
from kpi_ledger.schemas import EXTRACTION_ROW_COLUMNS

TIERS = ("pair", "value_only", "none")
GRADED_COLUMNS = EXTRACTION_ROW_COLUMNS
EXACT = "decimal(28,12)"    # for money in millions, down to single units and cents


def comparison_keys_from(pairs: DataFrame) -> DataFrame:
    return pairs.select("source_file", "value_line", label_key(F.col("label_raw")).alias("label_key"),
                        value_key(F.col("value_raw")).alias("value_key"), "period")


def comparison_keys(pairs: DataFrame) -> DataFrame:
    """Loose label and value keys of every harvested pair."""
    return comparison_keys_from(pairs).drop("period")


def evidence_index(pairs: DataFrame) -> DataFrame:
    """Distinct (file, value key, quarter) with the sorted distinct label keys seen for each."""
    keys = comparison_keys_from(pairs)
    return keys.groupBy("source_file", "value_key", "period").agg(
        F.array_sort(F.collect_set("label_key")).alias("labels"))


def reconcile_candidates(candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every candidate with its verification tier: pair, value_only or none; none dropped."""
    evidence = evidence_index(pairs).select(
        F.col("source_file").alias("_e_file"), F.col("value_key").alias("_e_value"),
        F.col("period").alias("_e_period"), F.col("labels").alias("_e_labels"))
    keyed = candidates.withColumn("_value_key", value_key(F.col("value_raw"))).withColumn(
        "_label_key", label_key(F.col("reported_label")))
    joined = keyed.join(evidence, (keyed["source_file"] == evidence["_e_file"])
                        & (keyed["_value_key"] == evidence["_e_value"])
                        & (keyed["period"] == evidence["_e_period"]), "left")
    tier = (F.when(F.coalesce(F.array_contains("_e_labels", F.col("_label_key")), F.lit(False)), "pair")
            .when(F.col("_e_file").isNotNull(), "value_only")
            .otherwise("none"))
    return joined.withColumn("verification", tier).select(
        "source_file", "company_name", "period", "currency", "canonical_metric", "reported_label", "value_raw",
        "verification", "notes")


def _rounding(v: Column) -> Column:
    """Unit, exact number and step of a value; the step is one in its last digit as written."""
    decimals = F.length(F.regexp_extract(magnitude_text(v), r"\.([0-9]+)", 1))
    exponent = F.when(value_unit(v) == "currency_m", money_exponent(v)).otherwise(F.lit("e0"))
    power = F.substring(exponent, 2, 3).cast("int") - decimals
    sign = F.when(is_negative(v), "-").otherwise("")
    return F.struct(value_unit(v).alias("unit"),
                    F.concat(sign, magnitude_text(v), exponent).try_cast(EXACT).alias("number"),
                    F.concat(F.lit("1e"), power.cast("string")).try_cast(EXACT).alias("step"))


def rounded_evidence(graded: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows that their document does not bear out, with weaker evidence: the same figure rounded or scaled otherwise.

    Two values agree if their units do and they differ by at most half a step of the coarser one. Each row meets
    the harvested pairs of its own document and quarter as one array, so repeated rows stay as they are.
    """
    pair = F.struct(label_key(F.col("label_raw")).alias("label_key"), _rounding(F.col("value_raw")).alias("value"))
    found = pairs.groupBy("source_file", "period").agg(F.collect_set(pair).alias("_pairs"))
    rows = graded.filter(F.col("verification") == "none").withColumn("_value", _rounding(F.col("value_raw")))
    rows = rows.join(found, ["source_file", "period"], "left")
    own = F.col("_value")

    def agrees(p: Column) -> Column:
        value = p["value"]
        apart = F.abs(value["number"] - own["number"]) * F.lit(2).cast("decimal(1,0)")
        return F.coalesce((value["unit"] == own["unit"]) & (apart <= F.greatest(value["step"], own["step"])), F.lit(False))

    def any_pair(rule) -> Column:
        return F.coalesce(F.exists("_pairs", rule), F.lit(False))

    evidence = (F.when(any_pair(lambda p: agrees(p) & (p["label_key"] == label_key(F.col("reported_label")))), "rounded_pair")
                .when(any_pair(agrees), "rounded_value").otherwise("none"))
    return rows.select("source_file", "company_name", "period", "canonical_metric", "reported_label", "value_raw",
                       evidence.alias("evidence"))


def verification_summary(files: DataFrame, graded: DataFrame) -> DataFrame:
    """Metric count and tier counts per report file; zero for files without graded rows."""
    counts = graded.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_metrics"),
        *[F.count_if(F.col("verification") == t).alias(f"n_{t}") for t in TIERS])
    cols = ["n_metrics"] + [f"n_{t}" for t in TIERS]
    joined = files.select("source_file").join(counts, "source_file", "left")
    return joined.select("source_file", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def review_queue(graded: DataFrame) -> DataFrame:
    """Rows that need a human look: anything not verified as a pair."""
    return graded.filter(F.col("verification") != "pair").select(
        "source_file", "verification", "period", "canonical_metric", "value_raw", "reported_label", "notes")


def extraction_quality_by_document(harvest_counts: DataFrame, status: DataFrame, summary: DataFrame) -> DataFrame:
    """Harvest yield, extraction status and verification tiers side by side per report file."""
    joined = (harvest_counts.join(status.select("source_file", "status"), "source_file", "left")
              .join(summary, "source_file", "left"))
    return joined.select("source_file", "n_pairs", F.coalesce(F.col("status"), F.lit("missing")).alias("status"),
                         "n_metrics", "n_pair", "n_value_only", "n_none")


def extraction_agreement(files: DataFrame, by_rule: DataFrame, by_model: DataFrame, status: DataFrame) -> DataFrame:
    """Per report file, how many rows the rules and the model extracted and how many are the same.

    Rows match on quarter, metric, label and value, character by character; repeated rows match as often
    as both sides hold them. Without a valid response (``status``) there is nothing to compare.
    """
    what = ["source_file", "period", "canonical_metric", "reported_label", "value_raw"]
    both = (by_rule.select(*what, F.lit(1).alias("rule"), F.lit(0).alias("model"))
            .unionByName(by_model.select(*what, F.lit(0).alias("rule"), F.lit(1).alias("model"))))
    rows = both.groupBy(*what).agg(F.sum("rule").alias("rule"), F.sum("model").alias("model"))
    counts = rows.groupBy("source_file").agg(F.sum("rule").alias("rule"), F.sum("model").alias("model"),
                                             F.sum(F.least("rule", "model")).alias("matched"))
    valid = status.filter(F.col("status") == "valid").select("source_file", F.lit(True).alias("_valid"))
    joined = files.select("source_file").join(counts, "source_file", "left").join(valid, "source_file", "left")

    def count(name: str):
        return F.coalesce(name, F.lit(0))

    return joined.select("source_file", count("rule").alias("n_rule"),
                         F.when(F.col("_valid"), count("model")).alias("n_model"),
                         F.when(F.col("_valid"), count("matched")).alias("n_matched"))


# ---------------------------------------------------------------------------------------
# Grading and its summaries as DuckDB SQL over the harvest statement, used to test the plans.
# ---------------------------------------------------------------------------------------

def _sql_parts():
    from kpi_ledger.operators.extract import FLATTEN_METRICS_SQL, RULE_EXTRACTION_SQL, VALIDATE_EXTRACTION_SQL
    from kpi_ledger.operators.harvest import HARVEST_COUNTS_SQL, HARVEST_PAIRS_SQL
    return HARVEST_PAIRS_SQL, HARVEST_COUNTS_SQL, FLATTEN_METRICS_SQL, VALIDATE_EXTRACTION_SQL, RULE_EXTRACTION_SQL


_PAIRS, _COUNTS, _FLAT, _VALID, _RULES = _sql_parts()


COMPARISON_KEYS_SQL = f"""
SELECT source_file, value_line, {label_key_sql('label_raw')} AS label_key, {value_key_sql('value_raw')} AS value_key
FROM ({_PAIRS})"""

EVIDENCE_INDEX_SQL = f"""
SELECT source_file, {value_key_sql('value_raw')} AS value_key, period,
       list_sort(list_distinct(list({label_key_sql('label_raw')}))) AS labels
FROM ({_PAIRS}) GROUP BY source_file, {value_key_sql('value_raw')}, period"""

RECONCILE_CANDIDATES_SQL = f"""
WITH e AS ({EVIDENCE_INDEX_SQL})
SELECT c.source_file, c.company_name, c.period, c.currency, c.canonical_metric, c.reported_label, c.value_raw,
       CASE WHEN list_contains(e.labels, {label_key_sql('c.reported_label')}) THEN 'pair'
            WHEN e.source_file IS NOT NULL THEN 'value_only' ELSE 'none' END AS verification,
       c.notes
FROM ({_FLAT}) c LEFT JOIN e ON e.source_file = c.source_file AND e.value_key = {value_key_sql('c.value_raw')}
 AND e.period = c.period"""

def _rounding_sql(v: str) -> tuple[str, str, str]:
    """Unit, exact number and step of a value in DuckDB SQL."""
    digits = f"replace(nullif(regexp_extract({v}, '[0-9][0-9,]*(\\.[0-9]+)?', 0), ''), ',', '')"
    unit = (f"CASE WHEN contains({v}, '%') THEN 'pct' WHEN regexp_matches({v}, 'bps\\)?$') THEN 'bps' "
            f"WHEN regexp_matches({v}, 'x\\)?$') THEN 'ratio_x' WHEN regexp_matches({v}, '[MBkK]\\)?$') THEN 'currency_m' "
            "ELSE 'count' END")
    scale = (f"CASE WHEN regexp_matches({v}, 'B\\)?$') THEN 1000 WHEN regexp_matches({v}, '[kK]\\)?$') THEN 0.001 ELSE 1 END")
    scale = f"CAST({scale} AS DECIMAL(7,3))"
    negative = f"CASE WHEN {v}[1] IN ('(', '-') THEN -1 ELSE 1 END"
    decimals = f"length(regexp_extract({digits}, '\\.([0-9]+)', 1))"
    return unit, f"{negative} * {scale} * TRY_CAST({digits} AS DECIMAL(20,6))", f"{scale} * CAST(10.0 ** -{decimals} AS DECIMAL(20,6))"


def _rounded_sql() -> str:
    (unit, number, step), (p_unit, p_number, p_step) = _rounding_sql("c.value_raw"), _rounding_sql("p.value_raw")
    agree = f"{unit} = {p_unit} AND abs({number} - {p_number}) * 2 <= greatest({step}, {p_step})"
    met = f"SELECT 1 FROM ({_PAIRS}) p WHERE p.source_file = c.source_file AND p.period = c.period AND {agree}"
    return f"""
SELECT source_file, company_name, period, canonical_metric, reported_label, value_raw,
       CASE WHEN EXISTS ({met} AND {label_key_sql('p.label_raw')} = {label_key_sql('c.reported_label')}) THEN 'rounded_pair'
            WHEN EXISTS ({met}) THEN 'rounded_value' ELSE 'none' END AS evidence
FROM ({RECONCILE_CANDIDATES_SQL}) c WHERE verification = 'none'"""


ROUNDED_EVIDENCE_SQL = _rounded_sql()

VERIFICATION_SUMMARY_SQL = f"""
SELECT f.source_file, CAST(count(g.source_file) AS BIGINT) AS n_metrics,
       CAST(count(g.source_file) FILTER (WHERE g.verification = 'pair') AS BIGINT) AS n_pair,
       CAST(count(g.source_file) FILTER (WHERE g.verification = 'value_only') AS BIGINT) AS n_value_only,
       CAST(count(g.source_file) FILTER (WHERE g.verification = 'none') AS BIGINT) AS n_none
FROM report_files f LEFT JOIN ({RECONCILE_CANDIDATES_SQL}) g USING (source_file) GROUP BY f.source_file"""

REVIEW_QUEUE_SQL = f"""
SELECT source_file, verification, period, canonical_metric, value_raw, reported_label, notes
FROM ({RECONCILE_CANDIDATES_SQL}) WHERE verification <> 'pair'"""

EXTRACTION_QUALITY_BY_DOCUMENT_SQL = f"""
SELECT h.source_file, h.n_pairs, coalesce(v.status, 'missing') AS status, s.n_metrics, s.n_pair, s.n_value_only,
       s.n_none
FROM ({_COUNTS}) h LEFT JOIN ({_VALID}) v USING (source_file) LEFT JOIN ({VERIFICATION_SUMMARY_SQL}) s
  USING (source_file)"""

EXTRACTION_AGREEMENT_SQL = f"""
WITH a AS (SELECT source_file, period, canonical_metric, reported_label, value_raw, count(*) AS n
           FROM ({_RULES}) GROUP BY ALL),
b AS (SELECT source_file, period, canonical_metric, reported_label, value_raw, count(*) AS n
      FROM ({_FLAT}) GROUP BY ALL),
m AS (SELECT source_file, sum(least(a.n, b.n)) AS n
      FROM a JOIN b USING (source_file, period, canonical_metric, reported_label, value_raw) GROUP BY source_file),
ok AS (SELECT source_file FROM ({_VALID}) WHERE status = 'valid')
SELECT f.source_file, CAST(coalesce((SELECT sum(n) FROM a WHERE a.source_file = f.source_file), 0) AS BIGINT) AS n_rule,
       CASE WHEN ok.source_file IS NOT NULL THEN
         CAST(coalesce((SELECT sum(n) FROM b WHERE b.source_file = f.source_file), 0) AS BIGINT) END AS n_model,
       CASE WHEN ok.source_file IS NOT NULL THEN CAST(coalesce(m.n, 0) AS BIGINT) END AS n_matched
FROM report_files f LEFT JOIN ok USING (source_file) LEFT JOIN m USING (source_file)"""
