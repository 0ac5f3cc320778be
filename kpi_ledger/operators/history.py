"""How figures move over time: versions of restated values, growth, and quarters without a report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpi_ledger.functions.text import label_key, label_key_sql
from kpi_ledger.operators import fact as fact_ops
from kpi_ledger.operators.fact import KEY
from kpi_ledger.operators.normalize import METRIC_OBSERVATIONS_SQL

QUARTER_FORM = r"\AQ[1-4] [0-9]{4}\z"


def quarter_index(period: Column) -> Column:
    """Quarters since year 0 of a period written ``Q<n> <yyyy>``, so neighbours differ by one."""
    return F.substring(period, 4, 4).cast("int") * 4 + F.substring(period, 2, 1).cast("int") - 1


def fact_versions(observations: DataFrame) -> DataFrame:
    """Each value a key has had, from the document quarter that first reported it to the next change.

    One observation per document quarter counts, picked by source precedence. The order of the
    documents' quarters decides, never the order of loading.
    """
    dated = observations.filter(F.col("value_num").isNotNull() & (F.col("doc_period") != ""))
    picked = fact_ops.winners(dated, *KEY, "doc_period")
    key = Window.partitionBy(*KEY)
    by_quarter = key.orderBy(quarter_index(F.col("doc_period")))
    placed = picked.select("*", F.row_number().over(by_quarter).alias("_place"),
                           F.lag("value_num").over(by_quarter).alias("_before"),
                           F.count(F.lit(1)).over(key).alias("_n"))
    # A picked row that repeats the value before it confirms the version in force.
    starts = placed.filter(~F.col("value_num").eqNullSafe(F.col("_before")))
    next_place = F.coalesce(F.lead("_place").over(by_quarter), F.col("_n") + 1)
    return starts.select(
        *KEY, F.row_number().over(by_quarter).alias("version_no"), "value_num", "value_raw", "source_file",
        F.col("doc_period").alias("valid_from"), F.lead("doc_period").over(by_quarter).alias("valid_to"),
        (next_place - F.col("_place")).cast("bigint").alias("n_quarters"))


def metric_growth(fact: DataFrame) -> DataFrame:
    """Change of each figure against the quarter before and the same quarter a year earlier.

    Only figures in one unit and currency are compared, and a missing quarter is never bridged. The
    change is relative to the size of the earlier value, so a shrinking loss counts as growth.
    """
    rows = (fact.filter(fact_ops.key_not_null(fact) & F.col("value_num").isNotNull()
                        & F.col("period").rlike(QUARTER_FORM))
            .withColumn("_quarter", quarter_index(F.col("period"))))
    series = Window.partitionBy("canonical_company", "canonical_metric").orderBy("_quarter")

    def earlier(quarters: int) -> Column:
        then = F.first(F.struct("value_num", "unit", "currency")).over(series.rangeBetween(-quarters, -quarters))
        comparable = then["unit"].eqNullSafe(F.col("unit")) & (
            ~F.col("unit").eqNullSafe(F.lit("currency_m")) | then["currency"].eqNullSafe(F.col("currency")))
        return F.when(comparable, then["value_num"])

    def growth(base: str) -> Column:
        return (F.col("value_num") - F.col(base)) / F.nullif(F.abs(F.col(base)), F.lit(0.0))

    return rows.withColumns({"previous_value": earlier(1), "year_ago_value": earlier(4)}).select(
        *KEY, "value_num", "previous_value", "year_ago_value", growth("previous_value").alias("quarter_growth"),
        growth("year_ago_value").alias("year_growth"))


def reporting_gaps(observations: DataFrame) -> DataFrame:
    """Every quarter of each company's reporting span, with the number of metrics known from its own
    report, from a later report's prior column and from snapshots.

    'reported': its own report arrived. 'recovered': figures survive only in other documents.
    'missing': nothing is known.
    """
    # At most nine metrics are collected per quarter and provenance.
    def metrics_from(provenance: str) -> Column:
        return F.size(F.collect_set(F.when(F.col("provenance") == provenance, F.col("canonical_metric"))))

    known = (observations.filter(F.col("canonical_company").isNotNull() & F.col("period_sort").isNotNull())
             .groupBy("canonical_company", (F.col("period_sort") * 4).cast("int").alias("_known"))
             .agg(metrics_from("own_report").alias("own"), metrics_from("prior_column").alias("prior"),
                  metrics_from("snapshot").alias("snapshot")))
    # Each known quarter also stands for the gap up to the next known one.
    following = F.lead("_known").over(Window.partitionBy("canonical_company").orderBy("_known"))
    spans = known.withColumn("_last", F.coalesce(following - 1, F.col("_known")))
    quarters = spans.select("*", F.explode(F.sequence("_known", "_last")).alias("_quarter"))

    def count(name: str) -> Column:
        return F.when(F.col("_quarter") == F.col("_known"), F.col(name)).otherwise(0).cast("bigint")

    period = F.format_string("Q%d %04d", F.col("_quarter") % 4 + 1, F.floor(F.col("_quarter") / 4))
    status = (F.when(F.col("n_own") > 0, "reported").when(F.col("n_prior") + F.col("n_snapshot") > 0, "recovered")
              .otherwise("missing"))
    return quarters.select("canonical_company", period.alias("period"), count("own").alias("n_own"),
                           count("prior").alias("n_prior"), count("snapshot").alias("n_snapshot")
                           ).withColumn("status", status)


def definition_breaks(fact: DataFrame, notes: DataFrame) -> DataFrame:
    """Quarters in which a company began to report a metric under another label, since figures across such a
    break may not compare. ``declared`` tells whether the report itself announced a change of definitions.

    Only figures from a company's own reports count, in order of quarters, however many lie between.
    """
    own = fact.filter((F.col("provenance") == "own_report") & F.col("canonical_company").isNotNull()
                      & F.col("period").rlike(QUARTER_FORM))
    # One row per quarter: a company's metric never fills more than its years.
    in_order = Window.partitionBy("canonical_company", "canonical_metric").orderBy(quarter_index(F.col("period")))
    rows = own.select("canonical_company", "canonical_metric", "period", "reported_label", "source_file",
                      F.lag("period").over(in_order).alias("previous_period"),
                      F.lag("reported_label").over(in_order).alias("previous_label"))
    changed = ~label_key(F.col("reported_label")).eqNullSafe(label_key(F.col("previous_label")))
    declaring = notes.filter(F.col("note_type") == "definition_notes").select(
        "source_file", F.lit(True).alias("declared")).distinct()
    return (rows.filter(F.col("previous_period").isNotNull() & changed).join(declaring, "source_file", "left")
            .select("canonical_company", "canonical_metric", "period", "reported_label", "previous_period",
                    "previous_label", F.coalesce("declared", F.lit(False)).alias("declared")))


# ---------------------------------------------------------------------------------------
# The same results as DuckDB SQL, used to test the Spark plans.
# ---------------------------------------------------------------------------------------

FACT_VERSIONS_SQL = f"""
WITH picked AS (
  SELECT *, CAST(doc_period[4:7] AS INTEGER) * 4 + CAST(doc_period[2:2] AS INTEGER) AS q
  FROM ({METRIC_OBSERVATIONS_SQL}) WHERE value_num IS NOT NULL AND doc_period <> ''
  QUALIFY row_number() OVER (PARTITION BY canonical_company, period, canonical_metric, doc_period
    ORDER BY CASE provenance WHEN 'own_report' THEN 1 WHEN 'prior_column' THEN 2 ELSE 3 END,
             source_file NULLS FIRST, reported_company NULLS FIRST, reported_label NULLS FIRST,
             value_raw NULLS FIRST, currency NULLS FIRST, verification NULLS FIRST, notes NULLS FIRST, loaded_at) = 1),
marked AS (
  SELECT *, CASE WHEN value_num IS DISTINCT FROM lag(value_num) OVER k THEN 1 ELSE 0 END AS starts FROM picked
  WINDOW k AS (PARTITION BY canonical_company, period, canonical_metric ORDER BY q)),
numbered AS (
  SELECT *, CAST(sum(starts) OVER (PARTITION BY canonical_company, period, canonical_metric ORDER BY q) AS INTEGER)
         AS version_no FROM marked),
versions AS (
  SELECT canonical_company, period, canonical_metric, version_no, arg_min(value_num, q) AS value_num,
         arg_min(value_raw, q) AS value_raw, arg_min(source_file, q) AS source_file,
         arg_min(doc_period, q) AS valid_from, count(*) AS n_quarters
  FROM numbered GROUP BY canonical_company, period, canonical_metric, version_no)
SELECT canonical_company, period, canonical_metric, version_no, value_num, value_raw, source_file, valid_from,
       lead(valid_from) OVER (PARTITION BY canonical_company, period, canonical_metric ORDER BY version_no) AS valid_to,
       n_quarters
FROM versions"""

_EARLIER_SQL = """LEFT JOIN f {t} ON {t}.canonical_company = f.canonical_company
 AND {t}.canonical_metric = f.canonical_metric AND {t}.q = f.q - {n} AND {t}.unit = f.unit
 AND (f.unit <> 'currency_m' OR {t}.currency IS NOT DISTINCT FROM f.currency)"""

METRIC_GROWTH_SQL = f"""
WITH f AS (
  SELECT *, period_year * 4 + period_quarter AS q FROM ({fact_ops.SNAPSHOT_FACT_SQL})
  WHERE canonical_company IS NOT NULL AND canonical_metric IS NOT NULL AND value_num IS NOT NULL
    AND regexp_full_match(period, 'Q[1-4] [0-9]{{4}}'))
SELECT f.canonical_company, f.period, f.canonical_metric, f.value_num, p.value_num AS previous_value,
       y.value_num AS year_ago_value,
       CASE WHEN p.value_num <> 0 THEN (f.value_num - p.value_num) / abs(p.value_num) END AS quarter_growth,
       CASE WHEN y.value_num <> 0 THEN (f.value_num - y.value_num) / abs(y.value_num) END AS year_growth
FROM f {_EARLIER_SQL.format(t='p', n=1)} {_EARLIER_SQL.format(t='y', n=4)}"""

REPORTING_GAPS_SQL = f"""
WITH o AS (SELECT *, CAST(period_sort * 4 AS INTEGER) AS q FROM ({METRIC_OBSERVATIONS_SQL})
           WHERE canonical_company IS NOT NULL AND period_sort IS NOT NULL),
grid AS (SELECT canonical_company, unnest(generate_series(min(q), max(q))) AS q FROM o GROUP BY canonical_company),
counted AS (
  SELECT g.canonical_company, g.q,
         count(DISTINCT canonical_metric) FILTER (WHERE provenance = 'own_report') AS n_own,
         count(DISTINCT canonical_metric) FILTER (WHERE provenance = 'prior_column') AS n_prior,
         count(DISTINCT canonical_metric) FILTER (WHERE provenance = 'snapshot') AS n_snapshot
  FROM grid g LEFT JOIN o ON o.canonical_company = g.canonical_company AND o.q = g.q GROUP BY ALL)
SELECT canonical_company, printf('Q%d %04d', q % 4 + 1, q // 4) AS period, n_own, n_prior, n_snapshot,
       CASE WHEN n_own > 0 THEN 'reported' WHEN n_prior + n_snapshot > 0 THEN 'recovered' ELSE 'missing' END AS status
FROM counted"""


DEFINITION_BREAKS_SQL = f"""
WITH own AS (
  SELECT *, lag(period) OVER w AS previous_period, lag(reported_label) OVER w AS previous_label
  FROM ({fact_ops.SNAPSHOT_FACT_SQL})
  WHERE provenance = 'own_report' AND canonical_company IS NOT NULL AND regexp_full_match(period, 'Q[1-4] [0-9]{{4}}')
  WINDOW w AS (PARTITION BY canonical_company, canonical_metric ORDER BY period[4:], period[2]))
SELECT canonical_company, canonical_metric, period, reported_label, previous_period, previous_label,
       source_file IN (SELECT source_file FROM document_notes WHERE note_type = 'definition_notes') AS declared
FROM own WHERE previous_period IS NOT NULL
  AND {label_key_sql('reported_label')} IS DISTINCT FROM {label_key_sql('previous_label')}"""
