"""Seed lookups: the entity map and the metric dictionary, with declared types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_seeds(entity_map: DataFrame, metric_dictionary: DataFrame) -> DataFrame:
    """Row and distinct-key counts of both seeds, one aggregation pass each."""
    def summary(name: str, df: DataFrame, key: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(key).alias("n_keys")).select(
            F.lit(name).alias("seed"), "n_rows", "n_keys")

    return reduce(DataFrame.unionByName, [
        summary("entity_map", entity_map, "reported_name"),
        summary("metric_dictionary", metric_dictionary, "canonical_metric"),
    ])


def metric_names(metric_dictionary: DataFrame) -> list[str]:
    """The canonical metric names, for closed-domain checks (a fixed, tiny list)."""
    return metric_dictionary.agg(F.sort_array(F.collect_set("canonical_metric"))).first()[0]


LOAD_SEEDS_SQL = """
SELECT 'entity_map' AS seed, count(*) AS n_rows, count(DISTINCT reported_name) AS n_keys FROM entity_map
UNION ALL
SELECT 'metric_dictionary', count(*), count(DISTINCT canonical_metric) FROM metric_dictionary"""
