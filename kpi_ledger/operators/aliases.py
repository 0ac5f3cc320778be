"""Propose metrics for reported labels that no alias covers yet. A human decides; nothing is applied here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpi_ledger.functions.text import label_key, label_key_sql
from kpi_ledger.operators.extract import FLATTEN_METRICS_SQL
from kpi_ledger.operators.harvest import HARVEST_PAIRS_SQL

SIMILAR = 0.5       # share of three-character pieces that two labels have in common


def pieces(key: Column) -> Column:
    """Distinct runs of three characters, sorted; a shorter label is its own only piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(key) - 2, F.lit(1)))
    return F.array_sort(F.array_distinct(F.transform(starts, lambda i: F.substring(key, i, 3))))


def _leading(pieces_col: str) -> Column:
    """The first pieces, so many that two labels as similar as SIMILAR share one of them."""
    n = F.size(pieces_col)
    return F.slice(pieces_col, 1, n - F.ceil(n * SIMILAR).cast("int") + 1)


def alias_proposals(pairs: DataFrame, extracted: DataFrame, aliases: DataFrame) -> DataFrame:
    """Labels of harvested ``pairs`` and ``extracted`` rows without an alias, with the metrics they may stand for.

    A metric is proposed if one of its aliases is similar, or if extraction gave it the label. ``score`` is the
    highest similarity to any of its aliases, ``n_assigned`` and ``n_pairs`` count the rows behind the proposal.

    Similar labels share one of their leading pieces, so only labels that do are compared.
    """
    # The alias table has a fixed, small size, so it is broadcast.
    known = aliases.select(label_key(F.col("alias")).alias("alias_key"), "canonical_metric")
    by_metric = known.withColumn("alias_pieces", pieces(F.col("alias_key")))
    tabled = pairs.select(label_key(F.col("label_raw")).alias("label_key"), F.lit(None).cast("string").alias("metric"))
    given = extracted.select(label_key(F.col("reported_label")).alias("label_key"), F.col("canonical_metric").alias("metric"))
    counted = (tabled.unionByName(given).filter(F.col("label_key").isNotNull())
               .join(F.broadcast(known), F.col("label_key") == F.col("alias_key"), "left_anti")
               .groupBy("label_key", "metric").agg(F.count(F.lit(1)).alias("n")))
    labels = counted.groupBy("label_key").agg(
        F.coalesce(F.sum(F.when(F.col("metric").isNull(), F.col("n"))), F.lit(0)).alias("n_pairs")).withColumn(
        "label_pieces", pieces(F.col("label_key")))
    leads = by_metric.select("canonical_metric", F.explode(_leading("alias_pieces")).alias("piece")).distinct()
    similar = (labels.select("label_key", F.explode(_leading("label_pieces")).alias("piece"))
               .join(F.broadcast(leads), "piece").select("label_key", "canonical_metric"))
    assigned = counted.filter(F.col("metric").isNotNull()).select(
        F.col("label_key"), F.col("metric").alias("canonical_metric"), F.col("n").alias("n_assigned"))
    maybe = (similar.withColumn("n_assigned", F.lit(0).cast("long")).unionByName(assigned)
             .groupBy("label_key", "canonical_metric").agg(F.sum("n_assigned").alias("n_assigned")))
    same = F.size(F.array_intersect("label_pieces", "alias_pieces"))
    score = same / F.size(F.array_union("label_pieces", "alias_pieces"))
    scored = (maybe.join(labels, "label_key").join(F.broadcast(by_metric), "canonical_metric", "left")
              .groupBy("label_key", "canonical_metric", "n_assigned", "n_pairs")
              .agg(F.coalesce(F.max(score), F.lit(0.0)).alias("score")))
    return scored.filter((F.col("score") >= SIMILAR) | (F.col("n_assigned") > 0)).select(
        "label_key", "canonical_metric", "score", "n_assigned", "n_pairs")


def _pieces_sql(key: str) -> str:
    return f"list_distinct(list_transform(range(1, greatest(length({key}) - 2, 1) + 1), lambda i: substr({key}, i, 3)))"


# Every label against every alias, in DuckDB SQL.
ALIAS_PROPOSALS_SQL = f"""
WITH known AS (SELECT {label_key_sql('alias')} AS alias_key, canonical_metric FROM metric_aliases),
p AS (SELECT {label_key_sql('label_raw')} AS k FROM ({HARVEST_PAIRS_SQL})),
g AS (SELECT {label_key_sql('reported_label')} AS k, canonical_metric AS m FROM ({FLATTEN_METRICS_SQL})),
labels AS (SELECT DISTINCT k FROM (SELECT k FROM p UNION ALL SELECT k FROM g)
           WHERE k IS NOT NULL AND k NOT IN (SELECT alias_key FROM known)),
scored AS (SELECT k, canonical_metric AS m,
                  max(len(list_intersect({_pieces_sql('k')}, {_pieces_sql('alias_key')}))
                      / len(list_distinct(list_concat({_pieces_sql('k')}, {_pieces_sql('alias_key')})))) AS score
           FROM labels, known GROUP BY ALL)
SELECT k AS label_key, m AS canonical_metric, score,
       (SELECT count(*) FROM g WHERE g.k = s.k AND g.m = s.m) AS n_assigned,
       (SELECT count(*) FROM p WHERE p.k = s.k) AS n_pairs
FROM scored s WHERE score >= {SIMILAR} OR EXISTS (SELECT 1 FROM g WHERE g.k = s.k AND g.m = s.m)"""
