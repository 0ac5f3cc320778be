"""Dimensions, the review pivot and the review queries on top of the fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpi_ledger.functions.periods import period_quarter, period_sort, period_year
from kpi_ledger.functions.text import label_key, label_key_sql
from kpi_ledger.operators.fact import KEY, same_key
from kpi_ledger.operators.normalize import with_canonical_company

# Pivot column for each canonical metric, in published order.
PIVOT_COLUMNS = {
    "recognized_revenue": "recognized_revenue_m",
    "arr": "arr_m",
    "gross_margin": "gross_margin_pct",
    "ebitda": "ebitda_m",
    "net_dollar_retention": "ndr_pct",
    "logo_churn": "logo_churn_pct",
    "cash_balance": "cash_m",
    "monthly_net_burn": "monthly_net_burn_m",
    "headcount": "headcount",
}
COUNTERS = ["metrics_extracted", "unverified_count", "review_count", "possible_restatements",
            "cross_source_conflicts"]
PIVOT_KEY = ["canonical_company", "period"]


def dim_company(typed: DataFrame) -> DataFrame:
    """One row per canonical company over all typed rows, losers included."""
    other = F.when(F.col("reported_company") != F.col("canonical_company"), F.col("reported_company"))
    names = F.array_sort(F.collect_set(other))
    return typed.groupBy("canonical_company").agg(
        F.when(F.size(names) > 0, F.array_join(names, "; ")).alias("former_names"),
        F.max(F.when(F.col("currency") != "unknown", F.col("currency"))).alias("reporting_currency"),
        F.count_distinct("source_file").alias("n_source_documents"),
        F.min("period_sort").alias("first_period_sort"),
        F.max("period_sort").alias("last_period_sort"),
    )


COMPANY_REPORTS_SCHEMA = """source_file string, company_name string, reporting_currency string, first_period_sort double,
    last_period_sort double"""


def company_reports(raw: DataFrame, *more: str) -> DataFrame:
    """What ``dim_company`` needs to know of each file and reported company (and the columns ``more``)."""
    sort = period_sort(period_year(F.col("period")), period_quarter(F.col("period")))
    return raw.groupBy("source_file", "company_name", *more).agg(
        F.max(F.when(F.col("currency") != "unknown", F.col("currency"))).alias("reporting_currency"),
        F.min(sort).alias("first_period_sort"), F.max(sort).alias("last_period_sort"))


def dim_company_from_reports(reports: DataFrame, entity_map: DataFrame) -> DataFrame:
    """``dim_company`` from ``company_reports``. Names are resolved here, so reports outlive changes of the map."""
    other = F.when(F.col("company_name") != F.col("canonical_company"), F.col("company_name"))
    names = F.array_sort(F.collect_set(other))
    return with_canonical_company(reports, entity_map).groupBy("canonical_company").agg(
        F.when(F.size(names) > 0, F.array_join(names, "; ")).alias("former_names"),
        F.max("reporting_currency").alias("reporting_currency"),
        F.count_distinct("source_file").alias("n_source_documents"),
        F.min("first_period_sort").alias("first_period_sort"), F.max("last_period_sort").alias("last_period_sort"))


def dim_metric(dictionary: DataFrame) -> DataFrame:
    """The metric dictionary as a dimension."""
    return dictionary.select("canonical_metric", "metric_type", "expected_unit")


def _counters() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("metrics_extracted"),
        F.count_if(F.col("verification") == "none").alias("unverified_count"),
        F.count_if(F.col("verification") == "value_only").alias("review_count"),
        F.count_if(F.col("possible_restatement")).alias("possible_restatements"),
        F.count_if(F.col("has_cross_source_check") & ~F.col("cross_source_agrees")).alias("cross_source_conflicts"),
    ]


def _pivot(fact: DataFrame, *more: str, with_sort: bool = False) -> DataFrame:
    # Conditional aggregates keep the pivot to one exchange; units are deliberately ignored.
    metric_cols = [F.max(F.when(F.col("canonical_metric") == m, F.col("value_num"))).alias(c)
                   for m, c in PIVOT_COLUMNS.items()]
    extra = [F.max("period_sort").alias("_group_sort")] if with_sort else []
    return fact.groupBy(*PIVOT_KEY, *more).agg(F.max("currency").alias("currency"), *metric_cols, *_counters(), *extra)


PIVOT_SCHEMA = ", ".join(["canonical_company string, period string, currency string",
                          *[f"{c} double" for c in PIVOT_COLUMNS.values()], *[f"{c} bigint" for c in COUNTERS]])


def metric_pivot(fact: DataFrame, *more: str) -> DataFrame:
    """One row per company and quarter (and ``more``): currency, nine metric values and five quality counters."""
    return _pivot(fact, *more)


def quality_counters(fact: DataFrame) -> DataFrame:
    """The five counters of the review pivot per company and quarter."""
    return fact.groupBy(*PIVOT_KEY).agg(*_counters())


def review_table(fact: DataFrame, n: int = 40) -> DataFrame:
    """First ``n`` pivot rows by company, then chronologically (a top-n, not a full sort)."""
    order = [F.col("canonical_company").asc_nulls_last(), F.col("_group_sort").asc_nulls_last(),
             F.col("period").asc_nulls_last()]
    top = _pivot(fact, with_sort=True).orderBy(*order).limit(n)
    numbered = top.withColumn("row_no", F.row_number().over(Window.orderBy(*order)))
    return numbered.select("row_no", "canonical_company", "period", "currency", "arr_m", "recognized_revenue_m",
                           *COUNTERS)


def metric_history(fact: DataFrame, prefix: str, metric: str) -> DataFrame:
    """One company's metric over time."""
    return (fact.filter(F.col("canonical_company").startswith(prefix) & (F.col("canonical_metric") == metric))
            .select("canonical_company", "period", "period_sort", "value_num", "value_raw", "source_file",
                    "n_sources", "possible_restatement")
            .orderBy("period_sort", "canonical_company"))


def observation_trail(observations: DataFrame, prefix: str, period: str) -> DataFrame:
    """Every source behind one company's quarter, winners and losers alike."""
    return (observations.filter(F.col("canonical_company").startswith(prefix) & (F.col("period") == period))
            .select("source_file", "reported_company", "canonical_metric", "value_raw", "value_num",
                    "provenance", "verification", "loaded_at"))


def restatement_review(fact: DataFrame, observations: DataFrame) -> DataFrame:
    """Flagged keys with the distinct competing values of each provenance."""
    flagged = fact.filter(F.col("possible_restatement")).select(*KEY, "value_raw", "value_num", "n_sources")
    keys = flagged.select(*KEY)
    obs = observations.join(keys, same_key(observations, keys), "left_semi")

    def values_of(prov: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("provenance") == prov, F.col("value_raw"))))

    competing = obs.groupBy(*KEY).agg(values_of("own_report").alias("own_values"),
                                      values_of("prior_column").alias("prior_values"),
                                      values_of("snapshot").alias("snapshot_values"))
    joined = flagged.join(competing, same_key(flagged, competing), "left")
    return joined.select(*[flagged[k] for k in KEY], "value_raw", "value_num", "n_sources",
                         "own_values", "prior_values", "snapshot_values")


def late_revision_keys(prior_fact: DataFrame, new_fact: DataFrame, old_quarter_sort: float = 2025.0) -> DataFrame:
    """Keys whose value, winning file or source count changed, or that are new, after a batch."""
    old = prior_fact.select(*[F.col(k).alias(f"_o_{k}") for k in KEY],
                            F.col("value_num").alias("old_value_num"), F.col("source_file").alias("old_source_file"),
                            F.col("n_sources").alias("old_n_sources"), F.lit(True).alias("_in_old"))
    cond = None
    for k in KEY:
        c = new_fact[k].eqNullSafe(old[f"_o_{k}"])
        cond = c if cond is None else cond & c
    joined = new_fact.join(old, cond, "left")
    changed = (F.col("_in_old").isNull()
               | ~F.col("value_num").eqNullSafe(F.col("old_value_num"))
               | ~F.col("source_file").eqNullSafe(F.col("old_source_file"))
               | ~F.col("n_sources").eqNullSafe(F.col("old_n_sources")))
    return joined.filter(changed).select(
        *KEY, "old_value_num", F.col("value_num").alias("new_value_num"), "old_source_file",
        F.col("source_file").alias("new_source_file"), "old_n_sources", F.col("n_sources").alias("new_n_sources"),
        F.coalesce(F.col("period_sort") < old_quarter_sort, F.lit(False)).alias("is_old_quarter"))


def unverified_fact_rows(fact: DataFrame) -> DataFrame:
    """Published rows whose winner was not verified as a pair."""
    return (fact.filter(F.col("verification").isin("none", "value_only"))
            .select(*KEY, "verification", "value_raw", "reported_label", "source_file", "notes"))


def label_variant_inventory(typed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every reported label per metric with its frequency and whether the alias table knows it."""
    counts = typed.groupBy("canonical_metric", "reported_label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("canonical_company").alias("n_companies"),
        F.count_distinct("source_file").alias("n_files"),
    )
    # The alias table has a fixed, small size, so it is broadcast.
    known = F.broadcast(aliases.select(F.col("canonical_metric").alias("_a_metric"),
                                       label_key(F.col("alias")).alias("_a_key")).distinct())
    joined = counts.join(known, (counts["canonical_metric"] == known["_a_metric"])
                         & (label_key(counts["reported_label"]) == known["_a_key"]), "left")
    return joined.select("canonical_metric", "reported_label", "n_rows", "n_companies", "n_files",
                         F.col("_a_key").isNotNull().alias("is_alias"))


def unmapped_labels(pairs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Harvested labels that match no alias, most frequent first, to grow the alias table."""
    keyed = pairs.withColumn("label_key", label_key(F.col("label_raw")))
    # The alias table has a fixed, small size, so it is broadcast.
    known = F.broadcast(aliases.select(label_key(F.col("alias")).alias("label_key")).distinct())
    unmatched = keyed.join(known, "label_key", "left_anti")
    return (unmatched.groupBy("label_key").agg(F.count(F.lit(1)).alias("n_pairs"),
                                               F.count_distinct("source_file").alias("n_files"),
                                               F.min("label_raw").alias("example"))
            .orderBy(F.col("n_pairs").desc(), F.col("label_key")))


# ---------------------------------------------------------------------------------------
# Marts and review queries as DuckDB SQL, used to test the Spark plans.
# ---------------------------------------------------------------------------------------

def _fact_sql() -> str:
    from kpi_ledger.operators.fact import SNAPSHOT_FACT_SQL
    return SNAPSHOT_FACT_SQL


def _typed_sql() -> str:
    from kpi_ledger.operators.normalize import TYPED_EXTRACTIONS_SQL
    return TYPED_EXTRACTIONS_SQL


def _observations_sql() -> str:
    from kpi_ledger.operators.normalize import METRIC_OBSERVATIONS_SQL
    return METRIC_OBSERVATIONS_SQL


DIM_COMPANY_SQL = f"""
SELECT canonical_company,
       CASE WHEN len(names) > 0 THEN array_to_string(names, '; ') END AS former_names,
       reporting_currency, n_source_documents, first_period_sort, last_period_sort
FROM (
  SELECT canonical_company,
         list_sort(list_distinct(list(CASE WHEN reported_company <> canonical_company THEN reported_company END)))
           AS names,
         max(CASE WHEN currency <> 'unknown' THEN currency END) AS reporting_currency,
         count(DISTINCT source_file) AS n_source_documents,
         min(period_sort) AS first_period_sort, max(period_sort) AS last_period_sort
  FROM ({_typed_sql()}) GROUP BY canonical_company)"""

DIM_METRIC_SQL = "SELECT canonical_metric, metric_type, expected_unit FROM metric_dictionary"

_PIVOT_METRICS_SQL = ",\n       ".join(
    f"max(CASE WHEN canonical_metric = '{m}' THEN value_num END) AS {c}" for m, c in PIVOT_COLUMNS.items())
_COUNTERS_SQL = """count(*) AS metrics_extracted,
       count(*) FILTER (WHERE verification = 'none') AS unverified_count,
       count(*) FILTER (WHERE verification = 'value_only') AS review_count,
       count(*) FILTER (WHERE possible_restatement) AS possible_restatements,
       count(*) FILTER (WHERE has_cross_source_check AND NOT cross_source_agrees) AS cross_source_conflicts"""

METRIC_PIVOT_SQL = f"""
SELECT canonical_company, period, max(currency) AS currency,
       {_PIVOT_METRICS_SQL},
       {_COUNTERS_SQL}
FROM ({_fact_sql()}) GROUP BY canonical_company, period"""

QUALITY_COUNTERS_SQL = f"""
SELECT canonical_company, period, {_COUNTERS_SQL}
FROM ({_fact_sql()}) GROUP BY canonical_company, period"""

REVIEW_TABLE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY canonical_company NULLS LAST, group_sort NULLS LAST, period NULLS LAST)
            AS INTEGER) AS row_no,
       canonical_company, period, currency, arr_m, recognized_revenue_m, metrics_extracted, unverified_count,
       review_count, possible_restatements, cross_source_conflicts
FROM (SELECT canonical_company, period, max(currency) AS currency,
             max(CASE WHEN canonical_metric = 'arr' THEN value_num END) AS arr_m,
             max(CASE WHEN canonical_metric = 'recognized_revenue' THEN value_num END) AS recognized_revenue_m,
             {_COUNTERS_SQL}, max(period_sort) AS group_sort
      FROM ({_fact_sql()}) GROUP BY canonical_company, period)
ORDER BY canonical_company NULLS LAST, group_sort NULLS LAST, period NULLS LAST
LIMIT 40"""

METRIC_HISTORY_SQL = f"""
SELECT canonical_company, period, period_sort, value_num, value_raw, source_file, n_sources, possible_restatement
FROM ({_fact_sql()}) WHERE starts_with(canonical_company, 'Quorvane') AND canonical_metric = 'arr'"""

OBSERVATION_TRAIL_SQL = f"""
SELECT source_file, reported_company, canonical_metric, value_raw, value_num, provenance, verification, loaded_at
FROM ({_observations_sql()}) WHERE starts_with(canonical_company, 'Quorvane') AND period = 'Q2 2024'"""

UNVERIFIED_FACT_ROWS_SQL = f"""
SELECT canonical_company, period, canonical_metric, verification, value_raw, reported_label, source_file, notes
FROM ({_fact_sql()}) WHERE verification IN ('none', 'value_only')"""


def _values_of(prov: str) -> str:
    return (f"coalesce(list_sort(list_distinct(list(value_raw) FILTER (WHERE provenance = '{prov}'))), [])")


RESTATEMENT_REVIEW_SQL = f"""
WITH f AS ({_fact_sql()}),
o AS (SELECT canonical_company, period, canonical_metric,
             {_values_of('own_report')} AS own_values, {_values_of('prior_column')} AS prior_values,
             {_values_of('snapshot')} AS snapshot_values
      FROM ({_observations_sql()}) GROUP BY canonical_company, period, canonical_metric)
SELECT f.canonical_company, f.period, f.canonical_metric, f.value_raw, f.value_num, f.n_sources,
       o.own_values, o.prior_values, o.snapshot_values
FROM f JOIN o ON f.canonical_company IS NOT DISTINCT FROM o.canonical_company
 AND f.period IS NOT DISTINCT FROM o.period AND f.canonical_metric IS NOT DISTINCT FROM o.canonical_metric
WHERE f.possible_restatement"""

LABEL_VARIANT_INVENTORY_SQL = f"""
WITH t AS ({_typed_sql()}),
a AS (SELECT DISTINCT canonical_metric, {label_key_sql('alias')} AS k FROM metric_aliases)
SELECT c.canonical_metric, c.reported_label, c.n_rows, c.n_companies, c.n_files,
       EXISTS (SELECT 1 FROM a WHERE a.canonical_metric = c.canonical_metric
               AND a.k = {label_key_sql('c.reported_label')}) AS is_alias
FROM (SELECT canonical_metric, reported_label, count(*) AS n_rows,
             count(DISTINCT canonical_company) AS n_companies, count(DISTINCT source_file) AS n_files
      FROM t GROUP BY canonical_metric, reported_label) c"""

def _late_revision_sql() -> str:
    from kpi_ledger.operators.fact import _PRIOR_FACT_SQL, UPSERT_FACT_SQL
    return f"""
WITH p AS ({_PRIOR_FACT_SQL}), n AS ({UPSERT_FACT_SQL})
SELECT n.canonical_company, n.period, n.canonical_metric, p.value_num AS old_value_num,
       n.value_num AS new_value_num, p.source_file AS old_source_file, n.source_file AS new_source_file,
       p.n_sources AS old_n_sources, n.n_sources AS new_n_sources, coalesce(n.period_sort < 2025.0, false) AS is_old_quarter
FROM n LEFT JOIN p ON n.canonical_company IS NOT DISTINCT FROM p.canonical_company
 AND n.period IS NOT DISTINCT FROM p.period AND n.canonical_metric IS NOT DISTINCT FROM p.canonical_metric
WHERE p.canonical_metric IS NULL AND p.n_sources IS NULL
   OR n.value_num IS DISTINCT FROM p.value_num OR n.source_file IS DISTINCT FROM p.source_file
   OR n.n_sources IS DISTINCT FROM p.n_sources"""


LATE_REVISION_KEYS_SQL = _late_revision_sql()


def _unmapped_sql() -> str:
    from kpi_ledger.operators.harvest import HARVEST_PAIRS_SQL
    return f"""
SELECT label_key, count(*) AS n_pairs, count(DISTINCT source_file) AS n_files, min(label_raw) AS example
FROM (SELECT *, {label_key_sql('label_raw')} AS label_key FROM ({HARVEST_PAIRS_SQL}))
WHERE label_key NOT IN (SELECT {label_key_sql('alias')} FROM metric_aliases)
GROUP BY label_key"""


UNMAPPED_LABELS_SQL = _unmapped_sql()
