"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpi_ledger.session import written


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every node of ``links`` (a, b).

    Every round points each node's larger neighbours, then its smaller ones, at the smallest of them.
    Stars grow together this way and the number of rounds stays logarithmic. Each round is written,
    and the result is reached when a round changes nothing.
    """
    def low_first(df: DataFrame) -> DataFrame:
        return df.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = written(low_first(links), "links")
    now, before = state(edges), None
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = written(low_first(larger), "links")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        smaller = edges.join(least, "a").select("b", "m").toDF("a", "b").unionByName(least.toDF("a", "b"))
        edges = written(low_first(smaller), "links")
        now, before = state(edges), now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
