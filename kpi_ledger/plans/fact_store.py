"""The fact in versions, so that readers see the old fact or the new one, never a mixture.

A build writes the quarters it changes under a new version name, beside the files that are in force. One small write
then switches to them: a state row that lists the version of every quarter, the loads taken into the fact and its
high-water mark. A run that stops before that write changes nothing. Files of superseded versions stay until whoever
runs the warehouse removes them, so a query that started before the switch can finish.

One build at a time may write; readers need no care.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpi_ledger.operators import fact as fact_ops
from kpi_ledger.session import checkpointed

FACT_PARTITIONS = ["period_year", "period_quarter"]
VERSION = "version"

STATE_SCHEMA = """number bigint, high_water_mark timestamp, entity_map_fingerprint string, loads array<string>,
    quarters array<struct<period_year int, period_quarter int, version string>>"""

Quarter = tuple[int | None, int | None]


@dataclass
class FactState:
    """What is in force: the version of each quarter that has rows, and what the fact was built from."""

    number: int = 0
    high_water_mark: dt.datetime | None = None
    entity_map_fingerprint: str | None = None
    loads: frozenset[str] = frozenset()
    quarters: dict[Quarter, str] = field(default_factory=dict)


def quarter_filter(quarters: Iterable[Quarter]) -> Column:
    """Rows of the given (year, quarter) partitions; None stands for null."""
    cond = F.lit(False)
    for year, quarter in sorted(quarters, key=str):
        cond = cond | (F.col("period_year").eqNullSafe(year) & F.col("period_quarter").eqNullSafe(quarter))
    return cond


class FactStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.data, self.states = f"{root}/fact", f"{root}/fact_states"

    def state(self) -> FactState | None:
        """The last state written, or None before the first build."""
        try:
            states = self.spark.read.schema(STATE_SCHEMA).parquet(self.states)
        except AnalysisException:
            return None
        row = states.orderBy(F.desc("number")).first()
        return row and FactState(row["number"], row["high_water_mark"], row["entity_map_fingerprint"],
                                 frozenset(row["loads"]), {(y, q): version for y, q, version in row["quarters"]})

    def _all_versions(self) -> DataFrame:
        return self.spark.read.schema(f"{fact_ops.FACT_SCHEMA}, {VERSION} string").parquet(self.data)

    def read(self, state: FactState | None = None) -> DataFrame:
        """The fact as of ``state``, by default the one in force; its quarters are a static partition filter."""
        state = state or self.state()
        if not state or not state.quarters:
            return self.spark.createDataFrame([], fact_ops.FACT_SCHEMA)
        cond = F.lit(False)
        for version in sorted(set(state.quarters.values())):
            own = [quarter for quarter, v in state.quarters.items() if v == version]
            cond = cond | ((F.col(VERSION) == version) & quarter_filter(own))
        return self._all_versions().filter(cond).select(*fact_ops.FACT_COLUMNS)

    def version_rows(self, versions: list[str]) -> DataFrame:
        """All rows of ``versions`` with the column ``version``, whether or not they are in force."""
        return self._all_versions().filter(F.col(VERSION).isin(versions))

    def write(self, rows: DataFrame) -> str:
        """Write ``rows`` as a new version, which nobody reads yet; returns its name."""
        version = uuid.uuid4().hex
        # Rebalancing merges small quarters and splits large ones, so each gets a few well-sized files.
        (rows.hint("rebalance", *FACT_PARTITIONS).withColumn(VERSION, F.lit(version)).write.mode("append")
         .partitionBy(VERSION, *FACT_PARTITIONS).parquet(self.data))
        return version

    def switch(self, version: str, replaced: Iterable[Quarter] | None, loads: Iterable[str], fingerprint: str) -> None:
        """Put a version in force for the ``replaced`` quarters (None: for all), also where it has no rows for them."""
        before = self.state() or FactState()
        new = self._all_versions().filter(F.col(VERSION) == version).select(*FACT_PARTITIONS).distinct().collect()
        gone = set(before.quarters if replaced is None else replaced)
        quarters = {q: v for q, v in before.quarters.items() if q not in gone} | {tuple(q): version for q in new}
        after = FactState(before.number + 1, None, fingerprint, frozenset(loads), quarters)
        mark = fact_ops.high_water_mark(self.read(after))
        row = (after.number, mark, fingerprint, sorted(after.loads), [(*q, v) for q, v in quarters.items()])
        self.spark.createDataFrame([row], STATE_SCHEMA).coalesce(1).write.mode("append").parquet(self.states)

    def merge(self, rows: DataFrame, load: str, fingerprint: str) -> None:
        """Put fact ``rows`` in place of those with the same keys; only the quarters concerned are written.

        Merging the same rows again changes nothing, so a load that is repeated after a stop does no harm.
        """
        rows = checkpointed(rows)
        quarters = [tuple(q) for q in rows.select(*FACT_PARTITIONS).distinct().collect()]
        state = self.state() or FactState()
        current = self.read(state).filter(quarter_filter(quarters))
        kept = current.join(rows, fact_ops.same_key(current, rows), "left_anti")
        self.switch(self.write(kept.unionByName(rows)), quarters, state.loads | {load}, fingerprint)
