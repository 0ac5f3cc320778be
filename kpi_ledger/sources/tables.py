"""Read the project's Parquet tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpi_ledger.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder`` with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def stream_path(path: str) -> str:
    """``path`` as a pattern that only it fits. A file stream takes a plain path for a folder; a pattern
    may also name a table that is a single file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


class Tables:
    """Lazy accessor for the input tables of one folder: ``Tables(spark, folder).raw_extractions``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
