"""Maintain the fact from a stream without reading earlier rows again.

All that the fact says about a key follows from aggregates that can take in further rows: the least row in the order of
precedence, the number of rows, the least and greatest value. Spark keeps them as the state of a streaming aggregation,
one row per key, and each micro-batch hands on only the keys that it changes. So a batch costs as much as its own rows
and the quarters that they touch, however many rows came before.

There is no watermark, because a late report may revise any old quarter: the state grows with the fact. Let a cluster
keep it on disk, with ``spark.sql.streaming.stateStore.providerClass`` set to Spark's RocksDB provider.

Use :mod:`kpi_ledger.streaming.raw_to_fact` where loaded files are corrected later. A row that has entered the state
can't be taken out of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kpi_ledger.operators import fact, normalize
from kpi_ledger.plans.fact_store import FactStore
from kpi_ledger.plans.warehouse import entity_map_fingerprint
from kpi_ledger.schemas import RAW_EXTRACTIONS
from kpi_ledger.sources.tables import stream_path


def start_keyed_fact(spark: SparkSession, source: str, store: FactStore, entity_map: DataFrame, checkpoint: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over the Parquet table ``source`` of raw rows: a single file or a folder of part files.

    Rows whose key has a null part are left out. The state holds company names as ``entity_map`` gave them, so a
    fact that was built with another map is refused: start anew with a fresh store and checkpoint.
    """
    fingerprint = entity_map_fingerprint(entity_map)
    state = store.state()
    if state and state.entity_map_fingerprint != fingerprint:
        raise ValueError("the entity map has changed since this fact was begun; use a fresh store and checkpoint")
    reader = spark.readStream.schema(RAW_EXTRACTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    observations = normalize.metric_observations(reader.parquet(stream_path(source)), entity_map)
    changed = fact.snapshot_fact(observations.filter(fact.key_not_null(observations)))
    writer = (changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda rows, epoch: store.merge(rows, f"epoch-{epoch:010d}", fingerprint)))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
