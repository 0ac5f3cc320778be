"""The snapshot fact: one row per (company, quarter, metric) with its winning observation.

Winner, evidence and flags come out of one aggregation and one exchange per key: ``min`` over a
struct whose leading fields are the precedence order picks the winner, and the least and greatest
value tell whether sources disagree. Partial aggregation runs map-side, so a company that files many
unit reports does not pile up in one task. Only the evidence counts the distinct values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["canonical_company", "period", "canonical_metric"]

# Source precedence: a company's own report, then a later report's prior-quarter column,
# then a portfolio snapshot. Verification plays no part.
PROVENANCE_RANK = {"own_report": 1, "prior_column": 2, "snapshot": 3}

# Tie-breaks after the rank, ascending with nulls first, so the winner never depends on input order.
TIE_BREAK = ["source_file", "reported_company", "reported_label", "value_raw", "currency", "verification",
             "notes", "loaded_at"]

# Winner columns that follow from the key and the tie-break columns.
WINNER_EXTRA = ["period_year", "period_quarter", "period_sort", "value_num", "unit", "source_type", "provenance"]

FACT_COLUMNS = [
    "canonical_company", "period", "period_year", "period_quarter", "period_sort", "canonical_metric",
    "currency", "value_num", "unit", "value_raw", "reported_label", "source_file", "source_type",
    "provenance", "verification", "n_sources", "has_cross_source_check", "cross_source_agrees",
    "possible_restatement", "notes", "max_loaded_at", "metric_key",
]

FACT_SCHEMA = """canonical_company string, period string, period_year int, period_quarter int, period_sort double,
    canonical_metric string, currency string, value_num double, unit string, value_raw string, reported_label string,
    source_file string, source_type string, provenance string, verification string, n_sources bigint,
    has_cross_source_check boolean, cross_source_agrees boolean, possible_restatement boolean, notes string,
    max_loaded_at timestamp, metric_key string"""

EPOCH_MARK = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)


def provenance_rank(col: Column) -> Column:
    expr = F.lit(len(PROVENANCE_RANK) + 1)
    for name, rank in reversed(list(PROVENANCE_RANK.items())):
        expr = F.when(col == name, rank).otherwise(expr)
    return expr


def _winner() -> Column:
    return F.min(F.struct(provenance_rank(F.col("provenance")).alias("rank"),
                          *[F.col(c) for c in TIE_BREAK + WINNER_EXTRA])).alias("w")


def winners(observations: DataFrame, *group: str) -> DataFrame:
    """The observation that source precedence picks in each group, with its value and origin."""
    return observations.groupBy(*group).agg(_winner()).select(*group, "w.source_file", "w.value_raw", "w.value_num")


def _key_aggregate(observations: DataFrame, *more: Column) -> DataFrame:
    return observations.groupBy(*KEY).agg(
        _winner(),
        F.count(F.lit(1)).alias("n_sources"),
        F.min("value_num").alias("least"), F.max("value_num").alias("greatest"), *more,
        F.bool_or(F.col("provenance") == "prior_column").alias("has_prior_column_source"),
        F.max("loaded_at").alias("max_loaded_at"),
    ).withColumn("has_prior_column_source", F.coalesce("has_prior_column_source", F.lit(False)))


def _flags(df: DataFrame) -> DataFrame:
    multi = F.col("n_sources") > 1
    return (df.withColumn("has_cross_source_check", multi)
            .withColumn("cross_source_agrees", F.coalesce(F.col("least") == F.col("greatest"), F.lit(False)))
            .withColumn("possible_restatement",
                        multi & F.coalesce(F.col("least") < F.col("greatest"), F.lit(False))
                        & F.col("has_prior_column_source")))


def metric_key(company: Column, period: Column, metric: Column) -> Column:
    """``company|period|metric``; null when any part is null."""
    return F.concat(company, F.lit("|"), period, F.lit("|"), metric)


def snapshot_fact(observations: DataFrame) -> DataFrame:
    """The 22-column fact over metric observations."""
    agg = _flags(_key_aggregate(observations))
    return agg.select(
        *KEY, *[F.col(f"w.{c}").alias(c) for c in TIE_BREAK + WINNER_EXTRA],
        "n_sources", "has_cross_source_check", "cross_source_agrees", "possible_restatement", "max_loaded_at",
        metric_key(F.col("canonical_company"), F.col("period"), F.col("canonical_metric")).alias("metric_key"),
    ).select(*FACT_COLUMNS)


def select_by_precedence(observations: DataFrame) -> DataFrame:
    """Winning observation per key: source file, provenance and value."""
    return _key_aggregate(observations).select(
        *KEY, *[F.col(f"w.{c}").alias(c) for c in ("source_file", "provenance", "value_raw", "value_num")])


def source_evidence(observations: DataFrame) -> DataFrame:
    """Observation count, distinct values, prior-column presence and latest load per key."""
    return _key_aggregate(observations, F.count_distinct("value_num").alias("n_distinct_values")).select(
        *KEY, "n_sources", "n_distinct_values", "has_prior_column_source", "max_loaded_at")


def restatement_flags(observations: DataFrame) -> DataFrame:
    """Cross-source check, agreement and possible-restatement flags per key."""
    return _flags(_key_aggregate(observations)).select(
        *KEY, "has_cross_source_check", "cross_source_agrees", "possible_restatement")


def key_not_null(df: DataFrame) -> Column:
    return F.col(KEY[0]).isNotNull() & F.col(KEY[1]).isNotNull() & F.col(KEY[2]).isNotNull()


def same_key(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on the whole key; null parts equal each other."""
    company, period, metric = (left[k].eqNullSafe(right[k]) for k in KEY)
    return company & period & metric


def touched_keys(observations: DataFrame, mark) -> DataFrame:
    """Keys (all parts non-null) that have an observation loaded strictly after ``mark``."""
    return (observations.filter((F.col("loaded_at") > F.lit(mark)) & key_not_null(observations))
            .select(*KEY).distinct())


def touched_observations(observations: DataFrame, mark) -> DataFrame:
    """Every observation, old and new, of the keys touched after the high-water mark."""
    return observations.join(touched_keys(observations, mark), KEY, "left_semi")


def upsert_fact(prior_fact: DataFrame, observations: DataFrame, mark) -> DataFrame:
    """Prior fact rows of untouched keys plus the touched keys rebuilt from all their observations."""
    keys = touched_keys(observations, mark)
    rebuilt = snapshot_fact(observations.join(keys, KEY, "left_semi"))
    return prior_fact.join(keys, KEY, "left_anti").unionByName(rebuilt).select(*FACT_COLUMNS)


def high_water_mark(fact: DataFrame):
    """Greatest ``max_loaded_at`` of a fact, or 1900-01-01 when it is empty (one scalar)."""
    value = fact.agg(F.max("max_loaded_at")).first()[0]
    return value if value is not None else EPOCH_MARK


# ---------------------------------------------------------------------------------------
# The fact as DuckDB SQL (row_number winner, grouped evidence), used to test the Spark plan.
# ---------------------------------------------------------------------------------------

def _fact_sql(observations_sql: str) -> str:
    return f"""
WITH obs AS ({observations_sql}),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY canonical_company, period, canonical_metric
      ORDER BY CASE provenance WHEN 'own_report' THEN 1 WHEN 'prior_column' THEN 2 WHEN 'snapshot' THEN 3 ELSE 4 END,
               source_file NULLS FIRST, reported_company NULLS FIRST, reported_label NULLS FIRST,
               value_raw NULLS FIRST, currency NULLS FIRST, verification NULLS FIRST, notes NULLS FIRST,
               loaded_at NULLS FIRST) AS rn
  FROM obs),
ev AS (
  SELECT canonical_company, period, canonical_metric, count(*) AS n_sources,
         count(DISTINCT value_num) AS n_distinct, coalesce(bool_or(provenance = 'prior_column'), false) AS has_prior,
         max(loaded_at) AS max_loaded_at
  FROM obs GROUP BY canonical_company, period, canonical_metric)
SELECT w.canonical_company, w.period, w.period_year, w.period_quarter, w.period_sort, w.canonical_metric,
       w.currency, w.value_num, w.unit, w.value_raw, w.reported_label, w.source_file, w.source_type,
       w.provenance, w.verification, ev.n_sources, ev.n_sources > 1 AS has_cross_source_check,
       ev.n_distinct = 1 AS cross_source_agrees,
       ev.n_sources > 1 AND ev.n_distinct > 1 AND ev.has_prior AS possible_restatement,
       w.notes, ev.max_loaded_at,
       w.canonical_company || '|' || w.period || '|' || w.canonical_metric AS metric_key
FROM ranked w JOIN ev
  ON w.canonical_company IS NOT DISTINCT FROM ev.canonical_company
 AND w.period IS NOT DISTINCT FROM ev.period
 AND w.canonical_metric IS NOT DISTINCT FROM ev.canonical_metric
WHERE w.rn = 1"""


def _observations_sql() -> str:
    from kpi_ledger.operators.normalize import METRIC_OBSERVATIONS_SQL
    return METRIC_OBSERVATIONS_SQL


SNAPSHOT_FACT_SQL = _fact_sql(_observations_sql())

SELECT_BY_PRECEDENCE_SQL = f"""
SELECT canonical_company, period, canonical_metric, source_file, provenance, value_raw, value_num
FROM ({SNAPSHOT_FACT_SQL})"""

SOURCE_EVIDENCE_SQL = f"""
SELECT canonical_company, period, canonical_metric, count(*) AS n_sources,
       count(DISTINCT value_num) AS n_distinct_values,
       coalesce(bool_or(provenance = 'prior_column'), false) AS has_prior_column_source,
       max(loaded_at) AS max_loaded_at
FROM ({_observations_sql()}) GROUP BY canonical_company, period, canonical_metric"""

RESTATEMENT_FLAGS_SQL = f"""
SELECT canonical_company, period, canonical_metric, has_cross_source_check, cross_source_agrees,
       possible_restatement
FROM ({SNAPSHOT_FACT_SQL})"""

# Prior fact: rows loaded before 2025-01-01; mark: its latest load, or 1900-01-01.
_CUTOFF_SQL = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
_TOUCHED_KEYS_SQL = f"""
SELECT DISTINCT canonical_company, period, canonical_metric FROM ({_observations_sql()}) o
WHERE canonical_company IS NOT NULL AND period IS NOT NULL AND canonical_metric IS NOT NULL
  AND loaded_at > (SELECT coalesce(max(loaded_at), TIMESTAMPTZ '1900-01-01 00:00:00+00')
                   FROM raw_extractions WHERE loaded_at < {_CUTOFF_SQL})"""

_TOUCHED_ROWS_SQL = f"""
SELECT o.* FROM ({_observations_sql()}) o
WHERE (o.canonical_company, o.period, o.canonical_metric) IN (SELECT * FROM ({_TOUCHED_KEYS_SQL}))"""

TOUCHED_OBSERVATIONS_SQL = f"""
SELECT source_file, canonical_company, period, canonical_metric, value_raw, value_num, provenance, loaded_at
FROM ({_TOUCHED_ROWS_SQL})"""

_PRIOR_FACT_SQL = _fact_sql(f"SELECT * FROM ({_observations_sql()}) WHERE loaded_at < {_CUTOFF_SQL}")

UPSERT_FACT_SQL = f"""
WITH touched AS ({_TOUCHED_KEYS_SQL}),
prior AS ({_PRIOR_FACT_SQL}),
rebuilt AS ({_fact_sql(_TOUCHED_ROWS_SQL)})
SELECT * FROM prior p
WHERE NOT EXISTS (SELECT 1 FROM touched t WHERE t.canonical_company = p.canonical_company
                  AND t.period = p.period AND t.canonical_metric = p.canonical_metric)
UNION ALL SELECT * FROM rebuilt"""
