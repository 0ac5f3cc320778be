"""Partial aggregates of pieces that never change, each worked out once.

Loads, corrections and fact versions are written once and later only put in or out of force. What a mart needs from
such a piece is therefore worked out when it is first met, and kept. A mart adds up the summaries of the pieces in
force, so new loads cost their own size, and a corrected file is taken out by leaving out its summary.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE, RUN = "piece", "run"
DONE_SCHEMA = f"{PIECE} string, {RUN} string"


class Summaries:
    """Rows of ``schema`` per piece under ``path``, written by runs; a list tells which run holds which piece."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def _done(self) -> dict[str, str]:
        try:
            rows = self.spark.read.schema(DONE_SCHEMA).parquet(f"{self.path}/done").collect()
        except AnalysisException:
            return {}
        return {r[PIECE]: r[RUN] for r in sorted(rows)}

    def of(self, pieces: Iterable[str], summarise: Callable[[list[str]], DataFrame]) -> DataFrame:
        """The summaries of ``pieces``, with the column ``piece``.

        ``summarise`` gets the pieces that have none yet and returns theirs, with that column. The list is written
        after the rows, so those of a run that stopped midway are never read.
        """
        pieces, done = set(pieces), self._done()
        if missing := sorted(pieces - done.keys()):
            run = uuid.uuid4().hex
            summarise(missing).withColumn(RUN, F.lit(run)).write.mode("append").partitionBy(RUN).parquet(f"{self.path}/rows")
            done |= dict.fromkeys(missing, run)
            (self.spark.createDataFrame([(p, run) for p in missing], DONE_SCHEMA).coalesce(1)
             .write.mode("append").parquet(f"{self.path}/done"))
        if not pieces:
            return self.spark.createDataFrame([], f"{self.schema}, {PIECE} string")
        rows = self.spark.read.schema(f"{self.schema}, {PIECE} string, {RUN} string").parquet(f"{self.path}/rows")
        # Runs are partitions, so those without a piece in force are not read at all.
        runs = F.col(RUN).isin(sorted({done[p] for p in pieces}))
        return rows.filter(runs & F.col(PIECE).isin(sorted(pieces))).drop(RUN)
