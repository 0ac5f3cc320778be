"""Report files: listing, numbering and decoding.

A folder of report files is read with Spark's ``binaryFile`` source, non-recursively; the
base name of the path is the document key. Decoding bytes to page texts is a per-file codec
supplied by the caller and run with ``mapInPandas``; the default reads UTF-8 text with pages
separated by form feeds (PDF decoding needs a decoder library on the executors).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpi_ledger.session import checkpointed

from kpi_ledger.schemas import REPORT_FILES

Decoder = Callable[[bytes], list[str]]
PARTS_PER_CORE = 4


def text_pages(content: bytes) -> list[str]:
    """Default decoder: UTF-8 text, one page per form-feed-separated block."""
    return content.decode("utf-8").split("\f")


def list_report_files(spark: SparkSession, folder: str, pattern: str = "*.pdf") -> DataFrame:
    """Files directly inside ``folder`` matching ``pattern``, with base name, arrival time and bytes."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "false").load(folder))
    return files.select(F.element_at(F.split("path", "/"), -1).alias("source_file"),
                        F.col("modificationTime").alias("received_at"), "content")


def decode_report_files(files: DataFrame, decoder: Decoder = text_pages) -> DataFrame:
    """Decode each file's bytes to page texts; a file the decoder rejects gets null pages.

    Spark puts only a few dozen files in a partition, however small they are. They are merged to a few
    partitions per core, since each costs the start of a decoder.
    """
    def run(batches: Iterator) -> Iterable:
        import pandas as pd
        for pdf in batches:
            pages = []
            for content in pdf["content"]:
                try:
                    pages.append(decoder(bytes(content)))
                except Exception:  # undecodable file: keep it, with no pages
                    pages.append(None)
            yield pd.DataFrame({"source_file": pdf["source_file"], "received_at": pdf["received_at"],
                                "pages": pages})

    parts = PARTS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism
    merged = files.select("source_file", "received_at", "content").coalesce(parts)
    return merged.mapInPandas(run, REPORT_FILES)


def scan_documents(report_files: DataFrame) -> DataFrame:
    """Files to process (names ending '.pdf'), numbered 1.. in code-point order of their names.

    Numbering is distributed: names are range-partitioned and sorted, each partition's size
    is counted, and a row's number is its partition's offset plus its rank inside it. The
    numbered partitions are checkpointed first so both passes see the same partitioning.
    """
    names = report_files.select("source_file").filter(F.col("source_file").endswith(".pdf"))
    ranged = checkpointed(names.repartitionByRange("source_file").withColumn("_part", F.spark_partition_id()))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy("_part").orderBy("source_file"))
    # One row per partition, so the offsets table is as small as the partition count.
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn("file_no", (F.col("_offset") + rank).cast("int"))
    return numbered.select("source_file", "file_no")

