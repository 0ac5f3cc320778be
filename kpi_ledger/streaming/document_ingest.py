"""Ingest report files as they arrive: grade each new file and append it to the raw table once.

Each micro-batch of report files is harvested, its current extraction responses are
validated and graded against the harvest, and rows of files the raw table does not know
yet are appended as a partition named by the batch stamp and epoch. A file seen again in a
later epoch is already known and skipped; a replayed epoch rewrites its own partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kpi_ledger.operators import extract, harvest, reconcile
from kpi_ledger.plans.warehouse import Warehouse, batch_id
from kpi_ledger.schemas import REPORT_FILES
from kpi_ledger.sources import seeds
from kpi_ledger.sources.tables import stream_path


def ingest_report_batch(wh: Warehouse, files: DataFrame, epoch_id: int, validated: DataFrame,
                        batch_at: dt.datetime) -> None:
    names = files.select("source_file")
    current = validated.join(names, "source_file", "left_semi")
    graded = reconcile.reconcile_candidates(extract.flatten_metrics(current), harvest.harvest_pairs(files))
    notes = extract.unpivot_notes(current)
    wh.append_new_files(graded, notes, batch_at, batch=f"{batch_id(batch_at)}-e{epoch_id:010d}")


def start_document_ingest(spark: SparkSession, source: str, wh: Warehouse, extraction_results: DataFrame,
                          dictionary: DataFrame, batch_at: dt.datetime, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over the Parquet table ``source`` of report files: a single file or a folder of part files."""
    validated = extract.validate_extraction(extraction_results, seeds.metric_names(dictionary))
    reader = spark.readStream.schema(REPORT_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(stream_path(source))
    return (stream.writeStream
            .foreachBatch(lambda df, epoch: ingest_report_batch(wh, df, epoch, validated, batch_at))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
