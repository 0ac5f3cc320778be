"""Report files that were delivered again under another name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpi_ledger.functions.text import split_lines
from kpi_ledger.operators.harvest import DOCUMENT_LINES_SQL, document_text_col
from kpi_ledger.session import written


def resent_reports(report_files: DataFrame) -> DataFrame:
    """Every copy with the file it repeats, so that it never passes for a second source.

    Files are copies if they have the same lines in the same order; page breaks, blank lines and outer blanks
    play no part, and neither do names. The original is the one received first. Files without lines, and those
    that could not be read, are copies of nothing.
    """
    lines = split_lines(document_text_col(F.col("pages")))
    # Texts stay where they lie; only their digests are compared.
    files = written(report_files.withColumn("lines", lines).filter(F.size("lines") > 0).select(
        "source_file", "received_at", F.sha2(F.array_join("lines", "\n"), 256).alias("digest")), "digests")
    first = files.groupBy("digest").agg(F.min(F.struct("received_at", "source_file"))["source_file"].alias("original_file"),
                                        F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return (files.join(first, "digest").filter(F.col("source_file") != F.col("original_file"))
            .select("source_file", "original_file", "received_at"))


RESENT_REPORTS_SQL = f"""
WITH texts AS (SELECT source_file, list(line ORDER BY line_no) AS lines FROM ({DOCUMENT_LINES_SQL}) GROUP BY source_file),
ranked AS (SELECT source_file, received_at,
                  first_value(source_file) OVER (PARTITION BY lines ORDER BY received_at, source_file) AS original_file
           FROM texts JOIN report_files USING (source_file))
SELECT source_file, original_file, received_at FROM ranked WHERE source_file <> original_file"""
