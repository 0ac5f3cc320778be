"""CSV exports and imports of extraction rows and document notes.

Notes span lines and hold commas and quotes, so both directions use multi-line, quoted
CSV with doubled quotes, and the writer keeps leading and trailing blanks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}
WRITE_OPTIONS = {**CSV_OPTIONS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                 "quoteAll": "true", "lineSep": "\n"}


def export_csv(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write ``columns`` of ``df`` as header CSV at ``path``, replacing any earlier export."""
    df.select(*columns).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back with an all-string schema (an empty field reads as null)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def read_extractions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw extraction rows into loadable rows and rows that cannot be keyed by file."""
    keyed = F.col("source_file").isNotNull()
    return raw.filter(keyed), raw.filter(~keyed)


READ_EXTRACTIONS_SQL = "SELECT * FROM raw_extractions WHERE source_file IS NOT NULL"
