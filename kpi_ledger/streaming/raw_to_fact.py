"""Maintain the fact continuously from raw extraction rows arriving as files.

Each micro-batch is written to the raw table as its own partition (named by the epoch, so a
replayed epoch rewrites rather than duplicates it), and the keys it touches are rebuilt from
all rows seen so far. There is no event-time watermark: a late report may revise any old
quarter, so no state can ever be dropped by time. Progress lives in the checkpoint location,
so a restarted stream resumes at the first uncommitted epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kpi_ledger.plans.warehouse import BATCH_COLUMN, Warehouse
from kpi_ledger.schemas import RAW_COLUMNS, RAW_EXTRACTIONS
from kpi_ledger.sources.tables import stream_path


def apply_raw_batch(wh: Warehouse, batch: DataFrame, epoch_id: int, entity_map: DataFrame) -> None:
    """Append one micro-batch of raw rows and upsert the fact keys it touches."""
    rows = batch.select(*RAW_COLUMNS).withColumn(BATCH_COLUMN, F.lit(f"stream-{epoch_id:010d}"))
    wh._write_batches("raw_extractions", rows)
    wh.build_fact(wh.raw(), entity_map)


def start_raw_to_fact(spark: SparkSession, source: str, wh: Warehouse, entity_map: DataFrame, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over the Parquet table ``source`` of raw rows: a single file or a folder of part files."""
    reader = spark.readStream.schema(RAW_EXTRACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_path(source))
    writer = (stream.writeStream.foreachBatch(lambda df, epoch: apply_raw_batch(wh, df, epoch, entity_map))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
