"""The warehouse on plain Parquet: raw tables, the fact, dimensions, pivot and a marker.

Layout under ``root``:

* ``raw_extractions/``, ``document_notes/``: append-only, partitioned by ``load_batch``.
  A load is named by its stamp and its files and replaces only its own partition: running it again
  (after a crash or a replayed stream epoch) rewrites the same rows, and another load with the same
  stamp adds to them. Rows that bring their stamps along are one load, so the number of partitions
  follows the loads and not the stamps.
* ``corrected_rows/`` and ``_corrections/``: rows that replace those of a loaded file, and the list of
  files that they stand for. Loads themselves are never rewritten; a file's last correction counts.
* ``fact/`` and ``fact_states/``: the fact in versions, see :mod:`kpi_ledger.plans.fact_store`.
* ``dim_company/``, ``dim_metric/``, ``metric_pivot/``, ``quality_report/``: plain tables, written anew by each build.
* ``_summaries/``: what the company dimension and the pivot need from each load, correction and fact version, see
  :mod:`kpi_ledger.plans.summaries`.

The fact keeps a journal of the loads and corrections it was built from. An incremental build rebuilds the keys of
those that are not in it yet, whatever their stamps, and replaces only the quarters of these keys.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
import zlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpi_ledger.functions.periods import period_quarter, period_year
from kpi_ledger.operators import fact as fact_ops
from kpi_ledger.operators import marts, normalize
from kpi_ledger.plans.fact_store import VERSION, FactStore, Quarter, quarter_filter
from kpi_ledger.plans.models import Models
from kpi_ledger.plans.summaries import PIECE, Summaries
from kpi_ledger.schemas import DOCUMENT_NOTES, NOTE_COLUMNS, RAW_COLUMNS, RAW_EXTRACTIONS
from kpi_ledger.session import checkpointed, written

BATCH_COLUMN = "load_batch"

CORRECTIONS_SCHEMA = f"source_file string, number int, {BATCH_COLUMN} string"


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def batch_id(stamp: dt.datetime) -> str:
    """Partition name of a load batch stamped ``stamp``: microseconds since the Unix epoch."""
    return f"u{(stamp - EPOCH) // dt.timedelta(microseconds=1)}"


def load_id(files: DataFrame, stamp: dt.datetime | None = None) -> str:
    """Name of a load: its stamp, if it has one for all rows, and a fingerprint of its file names.

    The same files give the same name, in any order.
    """
    names = files.select("source_file").distinct().agg(F.sum(F.xxhash64("source_file").cast("decimal(38,0)")))
    total = int(names.first()[0] or 0) % (1 << 64)
    return f"{batch_id(stamp)}-{total:016x}" if stamp else f"{total:016x}"


def entity_map_fingerprint(entity_map: DataFrame) -> str:
    """Order-independent fingerprint of the entity map: row count and the sum of row hashes."""
    row_hash = F.xxhash64("reported_name", "canonical_company").cast("decimal(38,0)")
    n, total = entity_map.agg(F.count(F.lit(1)), F.coalesce(F.sum(row_hash), F.lit(0))).first()
    return f"{n}:{total}"


@dataclass
class BuildResult:
    fact: DataFrame
    dim_company: DataFrame
    dim_metric: DataFrame
    pivot: DataFrame
    quality_report: DataFrame
    published: bool
    full_rebuild: bool


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.facts = FactStore(spark, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- raw tables ---------------------------------------------------------------------

    def _read_partitioned(self, name: str, schema: T.StructType) -> DataFrame | None:
        full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.StringType())])
        try:
            return self.spark.read.schema(full).parquet(self.path(name))
        except AnalysisException:
            return None

    def _empty(self, schema: T.StructType) -> DataFrame:
        full = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.StringType())])
        return self.spark.createDataFrame([], full)

    def raw_with_batches(self) -> DataFrame:
        return self._read_partitioned("raw_extractions", RAW_EXTRACTIONS) or self._empty(RAW_EXTRACTIONS)

    def notes_with_batches(self) -> DataFrame:
        return self._read_partitioned("document_notes", DOCUMENT_NOTES) or self._empty(DOCUMENT_NOTES)

    def _corrections(self) -> DataFrame:
        try:
            return self.spark.read.schema(CORRECTIONS_SCHEMA).parquet(self.path("_corrections"))
        except AnalysisException:
            return self.spark.createDataFrame([], CORRECTIONS_SCHEMA)

    def _corrected_rows(self) -> DataFrame:
        return self._read_partitioned("corrected_rows", RAW_EXTRACTIONS) or self._empty(RAW_EXTRACTIONS)

    def raw(self) -> DataFrame:
        """All raw rows in force: of a corrected file, those of its last correction."""
        return self._in_force(self.raw_with_batches(), self._corrected_rows()).select(*RAW_COLUMNS)

    def _in_force(self, rows: DataFrame, corrected: DataFrame) -> DataFrame:
        """``rows`` of files that were never corrected, and the ``corrected`` ones of each other file's last correction."""
        corrections = self._corrections()
        if corrections.isEmpty():
            return rows
        last = corrections.groupBy("source_file").agg(F.max(F.struct("number", BATCH_COLUMN)).alias("last")).select(
            "source_file", f"last.{BATCH_COLUMN}")
        return rows.join(last, "source_file", "left_anti").unionByName(
            corrected.join(last, ["source_file", BATCH_COLUMN], "left_semi").select(rows.columns))

    def replace_files(self, files: DataFrame, rows: DataFrame, entity_map: DataFrame) -> None:
        """Let ``rows`` stand for all raw rows of ``files``, and revise the fact keys of both.

        The list of files comes after the rows, and puts them in force. A run that stops before the fact is revised
        leaves the correction out of the fact's journal, so the next build takes it in.
        """
        batch = uuid.uuid4().hex
        (rows.select(*RAW_COLUMNS).withColumn(BATCH_COLUMN, F.lit(batch)).write.mode("append")
         .partitionBy(BATCH_COLUMN).parquet(self.path("corrected_rows")))
        number = (self._corrections().agg(F.max("number")).first()[0] or 0) + 1
        (files.select("source_file", F.lit(number).alias("number"), F.lit(batch).alias(BATCH_COLUMN))
         .write.mode("append").parquet(self.path("_corrections")))
        self.build_fact(self.raw(), entity_map)

    def notes(self) -> DataFrame:
        return self.notes_with_batches().select(*DOCUMENT_NOTES.fieldNames())

    def _write_batches(self, name: str, rows: DataFrame) -> None:
        # All rows are of one load, so they stay in the partitions they come in.
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(self.path(name)))

    def seed_raw(self, raw: DataFrame, notes: DataFrame | None = None) -> None:
        """Write already-stamped rows (and notes, if given) as one load, however many stamps they bear.

        The load is named by its files with their stamps, so the same rows replace themselves.
        """
        stamped = F.concat_ws("/", "source_file", F.unix_micros("loaded_at"))
        load = F.lit(f"seed-{load_id(raw.select(stamped.alias('source_file')))}")
        self._write_batches("raw_extractions", raw.select(*RAW_COLUMNS).withColumn(BATCH_COLUMN, load))
        if notes is not None:
            self._write_batches("document_notes", notes.select(*DOCUMENT_NOTES.fieldNames()).withColumn(BATCH_COLUMN, load))

    def loaded_files(self, batch: str) -> DataFrame:
        """Files that other loads than ``batch`` have put in the raw table, so that a load that runs
        again sees the same new files."""
        return self.raw_with_batches().filter(F.col(BATCH_COLUMN) != batch).select("source_file").distinct()

    def append_new_files(self, graded: DataFrame, notes: DataFrame, batch_at: dt.datetime,
                         batch: str | None = None) -> DataFrame:
        """Append rows and notes of files not yet loaded, stamped ``batch_at``.

        Files of any other load are skipped whole, even if their content changed; repeats inside a new
        file are kept; ``''`` notes become null. ``batch`` names the load, by default after its stamp
        and files. Returns the rows of this load as written.
        """
        if batch is None:
            graded = written(graded, "graded")      # read for the name and for the rows
            batch = load_id(graded, batch_at)
        stamp = F.lit(batch_at).cast("timestamp")
        known_raw = self.loaded_files(batch)
        new_rows = (graded.filter(F.col("source_file").isNotNull())
                    .join(known_raw, "source_file", "left_anti")
                    .withColumn("notes", F.nullif(F.col("notes"), F.lit("")))
                    .withColumn("loaded_at", stamp).select(*RAW_COLUMNS).withColumn(BATCH_COLUMN, F.lit(batch)))
        known_notes = (self.notes_with_batches().filter(F.col(BATCH_COLUMN) != batch)
                       .select("source_file").distinct())
        new_notes = (notes.filter(F.col("source_file").isNotNull()).join(known_notes, "source_file", "left_anti")
                     .select(*NOTE_COLUMNS).withColumn("loaded_at", stamp).withColumn(BATCH_COLUMN, F.lit(batch)))
        # Written first, since a table can't be read and overwritten in one go.
        self._write_batches("raw_extractions", written(new_rows, "new-rows"))
        self._write_batches("document_notes", written(new_notes, "new-notes"))
        return self.raw_with_batches().filter(F.col(BATCH_COLUMN) == batch).select(*RAW_COLUMNS)

    def load_audit(self, batch_at: dt.datetime) -> DataFrame:
        """Rows stamped ``batch_at`` and total rows of each raw table."""
        def audit(name: str, df: DataFrame) -> DataFrame:
            return df.agg(F.count_if(F.col("loaded_at") == F.lit(batch_at).cast("timestamp")).alias("inserted"),
                          F.count(F.lit(1)).alias("total")).select(F.lit(name).alias("table_name"),
                                                                   "inserted", "total")
        return audit("raw_extractions", self.raw()).unionByName(audit("document_notes", self.notes()))

    # -- fact -------------------------------------------------------------------------------

    def fact(self) -> DataFrame:
        return self.facts.read()

    def loads(self) -> dict[str, str]:
        """Every load in the raw table by its entry in the fact's journal.

        The entry covers the names of the load's files, so a load that was written again counts as new.
        """
        files: dict[str, list[str]] = {}
        for path in self.raw_with_batches().inputFiles():
            found = re.search(rf"{BATCH_COLUMN}=([^/]+)/([^/]+)$", path)
            if found:
                files.setdefault(found[1], []).append(found[2])
        return {f"{load}:{zlib.crc32(' '.join(sorted(names)).encode()):08x}": load for load, names in files.items()}

    def _waiting_keys(self, entity_map: DataFrame, loads: list[str], corrections: list[str]) -> DataFrame:
        """Fact keys that rows of new loads touch, and those of corrected files, before and after.

        New loads never enter or change keys with a null part; a correction revises those as well.
        """
        rows = self.raw_with_batches()
        new = normalize.metric_observations(rows.filter(F.col(BATCH_COLUMN).isin(loads)).select(*RAW_COLUMNS), entity_map)
        keys = new.filter(fact_ops.key_not_null(new)).select(*fact_ops.KEY)
        if corrections:
            files = self._corrections().filter(F.col(BATCH_COLUMN).isin(corrections)).select("source_file")
            ever = rows.unionByName(self._corrected_rows()).join(files, "source_file", "left_semi").select(*RAW_COLUMNS)
            keys = keys.unionByName(normalize.metric_observations(ever, entity_map).select(*fact_ops.KEY))
        return keys.distinct()

    def build_fact(self, raw: DataFrame, entity_map: DataFrame, force_full: bool = False,
                   fingerprint: str | None = None) -> bool:
        """Bring the fact up to date with ``raw``; returns True when it was rebuilt in full.

        Full rebuild before the first state, when forced, or when the entity map's fingerprint changed
        (renames stamp no rows, so an incremental build would keep stale names). Otherwise only the keys
        of loads and corrections outside the fact's journal are rebuilt, all of them in one go.
        """
        fingerprint = fingerprint or entity_map_fingerprint(entity_map)
        state, loads = self.facts.state(), self.loads()
        corrections = {f"correction:{r[0]}": r[0] for r in self._corrections().select(BATCH_COLUMN).distinct().collect()}
        journal = [*loads, *corrections]
        observations = normalize.metric_observations(raw, entity_map)
        if force_full or state is None or state.entity_map_fingerprint != fingerprint:
            self.facts.switch(self.facts.write(fact_ops.snapshot_fact(observations)), None, journal, fingerprint)
            return True
        new_loads = [load for entry, load in loads.items() if entry not in state.loads]
        new_corrections = [batch for entry, batch in corrections.items() if entry not in state.loads]
        if new_loads or new_corrections:
            rows, quarters = self.updated_quarters(observations, self._waiting_keys(entity_map, new_loads, new_corrections))
            self.facts.switch(self.facts.write(rows), quarters, journal, fingerprint)
        return False

    def updated_quarters(self, observations: DataFrame, keys: DataFrame) -> tuple[DataFrame, list[Quarter]]:
        """Quarters that hold a key in ``keys``, and all their rows with these keys rebuilt from ``observations``.

        The touched keys are checkpointed once. Their quarters, at most four for each four-digit year
        and those that name none, become a static filter, so only the partitions concerned are read.
        """
        keys = checkpointed(keys).toDF(*fact_ops.KEY)
        quarters = keys.select(period_year(F.col("period")), period_quarter(F.col("period"))).distinct().collect()
        quarters = [tuple(q) for q in quarters]
        current = self.fact().filter(quarter_filter(quarters))
        rebuilt = fact_ops.snapshot_fact(observations.join(keys, fact_ops.same_key(observations, keys), "left_semi"))
        kept = current.join(keys, fact_ops.same_key(current, keys), "left_anti")
        return kept.unionByName(rebuilt).select(*fact_ops.FACT_COLUMNS), quarters

    # -- dimensions, pivot and checks ------------------------------------------------------

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def company_dimension(self, entity_map: DataFrame) -> DataFrame:
        """``dim_company`` over the raw table; only loads and corrections that are new since the last call are read."""
        loads = self.loads()

        def of_loads(entries: list[str]) -> DataFrame:
            names = self.spark.createDataFrame([(e, loads[e]) for e in entries], f"{PIECE} string, {BATCH_COLUMN} string")
            rows = self.raw_with_batches().filter(F.col(BATCH_COLUMN).isin([loads[e] for e in entries]))
            return marts.company_reports(rows, BATCH_COLUMN).join(F.broadcast(names), BATCH_COLUMN).drop(BATCH_COLUMN)

        def of_corrections(batches: list[str]) -> DataFrame:
            rows = self._corrected_rows().filter(F.col(BATCH_COLUMN).isin(batches))
            return marts.company_reports(rows, BATCH_COLUMN).withColumnRenamed(BATCH_COLUMN, PIECE)

        corrections = [r[0] for r in self._corrections().select(BATCH_COLUMN).distinct().collect()]
        loaded, corrected = (
            Summaries(self.spark, self.path(f"_summaries/{name}"), marts.COMPANY_REPORTS_SCHEMA).of(pieces, summarise)
            .withColumnRenamed(PIECE, BATCH_COLUMN)
            for name, pieces, summarise in (("loads", loads, of_loads), ("corrections", corrections, of_corrections)))
        return marts.dim_company_from_reports(self._in_force(loaded, corrected), entity_map)

    def review_pivot(self) -> DataFrame:
        """The pivot of the fact in force; only quarters that changed since the last call are aggregated.

        A company's quarter lies in one quarter of the fact, so the pivot rows of a fact version never change.
        """
        state = self.facts.state()
        in_force = state.quarters if state else {}

        def of_versions(versions: list[str]) -> DataFrame:
            rows = self.facts.version_rows(versions)
            return marts.metric_pivot(rows, VERSION).withColumnRenamed(VERSION, PIECE)

        rows = Summaries(self.spark, self.path("_summaries/pivot"), marts.PIVOT_SCHEMA).of(set(in_force.values()), of_versions)
        year, quarter = period_year(F.col("period")), period_quarter(F.col("period"))
        known = self.spark.createDataFrame([(*q, v) for q, v in in_force.items()], "_year int, _quarter int, _version string")
        # A few rows for each year of reports.
        return rows.join(F.broadcast(known), (F.col(PIECE) == known["_version"]) & year.eqNullSafe(known["_year"])
                         & quarter.eqNullSafe(known["_quarter"]), "left_semi").drop(PIECE)

    def build_marts(self, raw: DataFrame, entity_map: DataFrame, dictionary: DataFrame, full_rebuild: bool,
                    dim_company: DataFrame | None = None) -> BuildResult:
        """Write the dimensions, run the checks, and publish the pivot only if no error fails.

        ``dim_company`` is worked out from ``raw`` if it isn't given.
        """
        models = Models(raw, entity_map, dictionary)
        fact = self.fact()
        dim_company = self.write_table("dim_company", models.dim_company if dim_company is None else dim_company)
        dim_metric = self.write_table("dim_metric", models.dim_metric)
        report = self.write_table("quality_report", models.quality_report(fact, dim_company))
        errors = report.filter((F.col("severity") == "error") & (F.col("status") == "fail")).limit(1).count()
        pivot = self.review_pivot()
        published = errors == 0
        if published:
            pivot = self.write_table("metric_pivot", pivot)
        return BuildResult(fact, dim_company, dim_metric, pivot, report, published, full_rebuild)

    def build(self, entity_map: DataFrame, dictionary: DataFrame, force_full: bool = False) -> BuildResult:
        """Fact (incremental where possible), then dimensions, checks and pivot from the raw table."""
        raw = self.raw()
        full = self.build_fact(raw, entity_map, force_full=force_full)
        return self.build_marts(raw, entity_map, dictionary, full, self.company_dimension(entity_map))
