"""Data-quality checks: each returns its failures as a small DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpi_ledger.functions.values import UNITS

METRICS = ("recognized_revenue", "arr", "gross_margin", "ebitda", "net_dollar_retention", "logo_churn",
           "cash_balance", "monthly_net_burn", "headcount")
VERIFICATION_TIERS = ("pair", "value_only", "none")
PROVENANCES = ("own_report", "prior_column", "snapshot")

# Declared column tests per model.
NOT_NULL = [
    ("metric_observations", "canonical_metric"), ("metric_observations", "value_num"),
    ("metric_observations", "period_sort"), ("snapshot_fact", "metric_key"), ("snapshot_fact", "value_num"),
    ("dim_company", "canonical_company"), ("dim_metric", "canonical_metric"), ("entity_map", "reported_name"),
    ("entity_map", "canonical_company"), ("metric_dictionary", "canonical_metric"),
]
UNIQUE = [
    ("snapshot_fact", "metric_key"), ("dim_company", "canonical_company"), ("dim_metric", "canonical_metric"),
    ("entity_map", "reported_name"), ("metric_dictionary", "canonical_metric"),
]
ACCEPTED = [
    ("metric_observations", "canonical_metric", METRICS),
    ("metric_observations", "unit", UNITS),
    ("metric_observations", "verification", VERIFICATION_TIERS),
    ("metric_observations", "provenance", PROVENANCES),
]

CHECK_COLUMNS = ["table_name", "column_name", "failures"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _per_model(tests, models: dict[str, DataFrame], agg_for) -> DataFrame:
    """One aggregation pass per model, unpivoted to one row per (table, column) test."""
    frames = []
    for table in dict.fromkeys(t[0] for t in tests):
        cols = [t for t in tests if t[0] == table]
        row = models[table].agg(*[agg_for(t).alias(f"c{i}") for i, t in enumerate(cols)])
        frames.append(row.select(F.inline(F.array(*[
            F.struct(F.lit(t[0]).alias("table_name"), F.lit(t[1]).alias("column_name"),
                     F.col(f"c{i}").cast("bigint").alias("failures"))
            for i, t in enumerate(cols)]))))
    return _union(frames)


def check_not_null(models: dict[str, DataFrame]) -> DataFrame:
    """Null count of every declared not-null column."""
    return _per_model(NOT_NULL, models, lambda t: F.count_if(F.col(t[1]).isNull()))


def check_unique(models: dict[str, DataFrame]) -> DataFrame:
    """Number of distinct non-null values that occur in more than one row."""
    frames = []
    for table, column in UNIQUE:
        dupes = (models[table].filter(F.col(column).isNotNull()).groupBy(column).count()
                 .filter(F.col("count") > 1))
        frames.append(dupes.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "failures"))
    return _union(frames)


def check_accepted_values(models: dict[str, DataFrame]) -> DataFrame:
    """Number of distinct non-null values outside each closed domain."""
    return _per_model(ACCEPTED, models,
                      lambda t: F.count_distinct(F.when(~F.col(t[1]).isin(*t[2]), F.col(t[1]))))


def check_cross_source(fact: DataFrame) -> DataFrame:
    """Keys seen more than once whose values disagree."""
    return (fact.filter(F.col("has_cross_source_check") & ~F.col("cross_source_agrees"))
            .select("canonical_company", "period", "canonical_metric", "value_raw", "n_sources"))


def check_units(fact: DataFrame, dim_metric: DataFrame) -> DataFrame:
    """Fact rows whose parsed unit differs from the dictionary's expected unit."""
    # The metric dimension has a fixed, small size.
    joined = fact.join(F.broadcast(dim_metric.select("canonical_metric", "expected_unit")), "canonical_metric")
    return (joined.filter(F.col("unit") != F.col("expected_unit"))
            .select("canonical_company", "period", "canonical_metric", "value_raw", "unit", "expected_unit"))


def quality_report(models: dict[str, DataFrame]) -> DataFrame:
    """Every check with severity, failure count and status; column tests are errors, the rest warn."""
    def named(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(F.concat(F.lit(prefix), F.col("table_name"), F.lit("."), F.col("column_name"))
                         .alias("check_name"), F.lit("error").alias("severity"), "failures")

    def warning(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(name).alias("check_name"), F.lit("warn").alias("severity"), "failures")

    report = _union([
        named(check_not_null(models), "not_null:"),
        named(check_unique(models), "unique:"),
        named(check_accepted_values(models), "accepted_values:"),
        warning("cross_source_agreement", check_cross_source(models["snapshot_fact"])),
        warning("units_match_dictionary", check_units(models["snapshot_fact"], models["dim_metric"])),
    ])
    status = (F.when(F.col("failures") == 0, "pass")
              .when(F.col("severity") == "error", "fail").otherwise("warn"))
    return report.withColumn("status", status)


# ---------------------------------------------------------------------------------------
# The check suite as DuckDB SQL, used to test the Spark plans.
# ---------------------------------------------------------------------------------------

def _model_sql() -> dict[str, str]:
    from kpi_ledger.operators.fact import SNAPSHOT_FACT_SQL
    from kpi_ledger.operators.marts import DIM_COMPANY_SQL, DIM_METRIC_SQL
    from kpi_ledger.operators.normalize import METRIC_OBSERVATIONS_SQL
    return {"metric_observations": METRIC_OBSERVATIONS_SQL, "snapshot_fact": SNAPSHOT_FACT_SQL,
            "dim_company": DIM_COMPANY_SQL, "dim_metric": DIM_METRIC_SQL,
            "entity_map": "SELECT * FROM entity_map", "metric_dictionary": "SELECT * FROM metric_dictionary"}


def _in_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failures "
    f"FROM ({_model_sql()[t]})" for t, c in NOT_NULL)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS failures FROM "
    f"(SELECT {c} FROM ({_model_sql()[t]}) WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
    for t, c in UNIQUE)

CHECK_ACCEPTED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(DISTINCT {c}) FILTER (WHERE {c} NOT IN ({_in_list(vals)})) AS BIGINT) AS failures "
    f"FROM ({_model_sql()[t]})" for t, c, vals in ACCEPTED)

CHECK_CROSS_SOURCE_SQL = f"""
SELECT canonical_company, period, canonical_metric, value_raw, n_sources
FROM ({_model_sql()['snapshot_fact']}) WHERE has_cross_source_check AND NOT cross_source_agrees"""

CHECK_UNITS_SQL = f"""
SELECT f.canonical_company, f.period, f.canonical_metric, f.value_raw, f.unit, d.expected_unit
FROM ({_model_sql()['snapshot_fact']}) f JOIN metric_dictionary d ON f.canonical_metric = d.canonical_metric
WHERE f.unit <> d.expected_unit"""

QUALITY_REPORT_SQL = f"""
WITH checks AS (
  SELECT 'not_null:' || table_name || '.' || column_name AS check_name, 'error' AS severity, failures
  FROM ({CHECK_NOT_NULL_SQL})
  UNION ALL SELECT 'unique:' || table_name || '.' || column_name, 'error', failures FROM ({CHECK_UNIQUE_SQL})
  UNION ALL SELECT 'accepted_values:' || table_name || '.' || column_name, 'error', failures
  FROM ({CHECK_ACCEPTED_VALUES_SQL})
  UNION ALL SELECT 'cross_source_agreement', 'warn', CAST(count(*) AS BIGINT) FROM ({CHECK_CROSS_SOURCE_SQL})
  UNION ALL SELECT 'units_match_dictionary', 'warn', CAST(count(*) AS BIGINT) FROM ({CHECK_UNITS_SQL}))
SELECT check_name, severity, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'error' THEN 'fail' ELSE 'warn' END AS status
FROM checks"""
