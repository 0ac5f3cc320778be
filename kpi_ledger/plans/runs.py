"""End-to-end runs built from the warehouse and the operators."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpi_ledger.operators import extract, harvest, reconcile
from kpi_ledger.operators import fact as fact_ops
from kpi_ledger.plans.warehouse import BuildResult, Warehouse, entity_map_fingerprint, load_id
from kpi_ledger.schemas import EXTRACTION_ROW_COLUMNS, NOTE_COLUMNS, RAW_COLUMNS
from kpi_ledger.session import written
from kpi_ledger.sources import csv_io, documents, seeds


def prior_mark(observations: DataFrame, cutoff: dt.datetime):
    """High-water mark of a fact built from the rows loaded before ``cutoff`` (one scalar)."""
    value = observations.filter(F.col("loaded_at") < F.lit(cutoff)).agg(F.max("loaded_at")).first()[0]
    return value if value is not None else fact_ops.EPOCH_MARK


def replay_from_cutoff(wh: Warehouse, raw: DataFrame, entity_map: DataFrame, dictionary: DataFrame,
                       cutoff: dt.datetime) -> BuildResult:
    """Build a warehouse from the rows loaded before ``cutoff``, then load the later batches and take them
    all into the fact in one incremental build."""
    before = F.col("loaded_at") < F.lit(cutoff)
    fingerprint = entity_map_fingerprint(entity_map)
    wh.seed_raw(raw.filter(before))
    wh.build_fact(wh.raw(), entity_map, fingerprint=fingerprint)
    wh.seed_raw(raw.filter(~before))
    wh.build_fact(wh.raw(), entity_map, fingerprint=fingerprint)
    return wh.build_marts(wh.raw(), entity_map, dictionary, False, wh.company_dimension(entity_map))


def export_extractions(spark: SparkSession, graded: DataFrame, notes: DataFrame, folder: str) -> DataFrame:
    """Write graded rows and notes as CSV under ``folder``; return the rows export read back."""
    rows_path, notes_path = f"{folder}/raw_extractions", f"{folder}/document_notes"
    csv_io.export_csv(graded, rows_path, EXTRACTION_ROW_COLUMNS)
    csv_io.export_csv(notes, notes_path, NOTE_COLUMNS)
    return csv_io.read_csv(spark, rows_path, EXTRACTION_ROW_COLUMNS)


@dataclass
class ExtractionRun:
    appended: DataFrame
    rejected: DataFrame
    audit: DataFrame
    review: DataFrame


def documents_to_raw_load(wh: Warehouse, report_files: DataFrame, extraction_results: DataFrame,
                          dictionary: DataFrame, batch_at: dt.datetime) -> ExtractionRun:
    """List, decode and harvest report files, validate and grade responses, export, append.

    An undecodable file or a rejected response stops only that file: it goes to the reject
    table and yields no rows. Files the raw table already holds are left out before they are
    harvested and graded, since their rows would be skipped at the append anyway.
    """
    spark = wh.spark
    listed = documents.scan_documents(report_files)
    batch = load_id(listed, batch_at)
    known = wh.loaded_files(batch)
    files = report_files.join(listed, "source_file", "left_semi").join(known, "source_file", "left_anti")
    validated = extract.validate_extraction(extraction_results, seeds.metric_names(dictionary))
    # Written once: rejects, grading and notes all read the validated responses.
    validated = wh.write_table("validated_responses", validated.join(listed, "source_file", "left_semi"))
    undecodable = files.filter(F.col("pages").isNull()).select("source_file")
    bad_files = (undecodable.select("source_file", F.lit(None).cast("timestamp").alias("extracted_at"),
                                    F.lit("undecodable").alias("status"))
                 .unionByName(extract.rejected_responses(validated)))
    rejected = wh.write_table("rejected_files", bad_files)
    usable = validated.join(undecodable, "source_file", "left_anti").join(known, "source_file", "left_anti")
    graded = reconcile.reconcile_candidates(extract.flatten_metrics(usable), harvest.harvest_pairs(files))
    graded = wh.write_table("graded_rows", graded)
    notes = extract.unpivot_notes(usable)
    export_extractions(spark, graded, notes, wh.path("exports"))
    appended = wh.append_new_files(graded, notes, batch_at, batch)
    audit = wh.write_table("load_audit", wh.load_audit(batch_at))
    review = wh.write_table("review_queue", reconcile.review_queue(graded))
    return ExtractionRun(appended, rejected, audit, review)


def stale_files(loaded: DataFrame, graded: DataFrame) -> DataFrame:
    """Files whose loaded rows differ from their graded rows, repeats counted and order ignored."""
    def counted(rows: DataFrame, n: int) -> DataFrame:
        notes = F.nullif(F.col("notes"), F.lit(""))
        return rows.withColumn("notes", notes).select(*EXTRACTION_ROW_COLUMNS, F.lit(n).alias("_n"))

    both = counted(loaded, 1).unionByName(counted(graded, -1))
    uneven = both.groupBy(*EXTRACTION_ROW_COLUMNS).agg(F.sum("_n").alias("_n")).filter(F.col("_n") != 0)
    return uneven.select("source_file").distinct()


def correct_loaded_files(wh: Warehouse, report_files: DataFrame, extraction_results: DataFrame, entity_map: DataFrame,
                         dictionary: DataFrame, batch_at: dt.datetime) -> BuildResult:
    """Replace the raw rows of loaded files whose current extraction differs, and revise the fact's keys.

    Only readable files with a valid current response are compared. Running it again finds none.
    """
    loaded = wh.raw()
    readable = report_files.filter(F.col("pages").isNotNull())
    comparable = (extraction_results.join(readable.select("source_file"), "source_file", "left_semi")
                  .join(loaded.select("source_file"), "source_file", "left_semi"))
    # Written before it is filtered: a filter on the status would have every response checked twice.
    valid = written(extract.validate_extraction(comparable, seeds.metric_names(dictionary)), "comparable").filter(
        F.col("status") == extract.STATUS_VALID)
    graded = written(reconcile.reconcile_candidates(extract.flatten_metrics(valid), harvest.harvest_pairs(readable)),
                     "graded")
    files = wh.write_table("stale_files", stale_files(
        loaded.join(valid.select("source_file"), "source_file", "left_semi"), graded))
    if not files.isEmpty():
        rows = (graded.join(files, "source_file", "left_semi")
                .withColumn("notes", F.nullif(F.col("notes"), F.lit("")))
                .withColumn("loaded_at", F.lit(batch_at).cast("timestamp")).select(*RAW_COLUMNS))
        wh.replace_files(files, rows, entity_map)
    return wh.build_marts(wh.raw(), entity_map, dictionary, False, wh.company_dimension(entity_map))


def report_folder_to_review(wh: Warehouse, folder: str, entity_map: DataFrame, dictionary: DataFrame,
                            aliases: DataFrame, batch_at: dt.datetime,
                            decoder: documents.Decoder = documents.text_pages) -> BuildResult:
    """From a folder of report files to the review pivot, with rules in place of a language model.

    Files that the decoder rejects go to the reject table and stop nothing else. A second run over the
    same folder appends nothing.
    """
    files = written(documents.decode_report_files(documents.list_report_files(wh.spark, folder), decoder), "decoded")
    responses = extract.extract_structured(files, aliases).withColumn("extracted_at", F.lit(batch_at).cast("timestamp"))
    documents_to_raw_load(wh, files, responses, dictionary, batch_at)
    return wh.build(entity_map, dictionary)


def publish_models(wh: Warehouse, entity_map: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Build the warehouse and register its models for ad hoc SQL.

    The typed and observation layers become temporary views over the raw table (always
    current); the fact, dimensions, checks and pivot become views over their written tables.
    Returns one row per model with its kind, location and row count.
    """
    from kpi_ledger.plans.models import Models

    spark = wh.spark
    result = wh.build(entity_map, dictionary, force_full=True)
    models = Models(wh.raw(), entity_map, dictionary)
    models.typed_extractions.createOrReplaceTempView("typed_extractions")
    models.metric_observations.createOrReplaceTempView("metric_observations")
    published = [("typed_extractions", "view", None), ("metric_observations", "view", None)]
    tables = {"snapshot_fact": result.fact, "dim_company": result.dim_company, "dim_metric": result.dim_metric,
              "quality_report": result.quality_report}
    if result.published:
        tables["metric_pivot"] = result.pivot
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        published.append((name, "table", wh.path("fact" if name == "snapshot_fact" else name)))
    listing = spark.createDataFrame(published, "model string, kind string, location string")
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("model"), "n_rows")
              for name, _, _ in published]
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return listing.join(total, "model")


# ---------------------------------------------------------------------------------------
# Expected final facts of the builds as DuckDB SQL, used to test the Spark jobs.
# ---------------------------------------------------------------------------------------

_BUILD_COLUMNS_SQL = ("canonical_company, period, canonical_metric, value_num, value_raw, source_file, provenance, "
                      "n_sources, cross_source_agrees, possible_restatement, max_loaded_at")


def _build_sql(fact_sql: str) -> str:
    return f"SELECT {_BUILD_COLUMNS_SQL} FROM ({fact_sql})"


def _fact_sqls():
    from kpi_ledger.operators.fact import SNAPSHOT_FACT_SQL, UPSERT_FACT_SQL
    return SNAPSHOT_FACT_SQL, UPSERT_FACT_SQL


INCREMENTAL_LOAD_BUILD_SQL = _build_sql(_fact_sqls()[1])
FULL_REFRESH_REBUILD_SQL = _build_sql(_fact_sqls()[0])


# Loads of a batch stamped 2026-02-01 into the given raw tables, as DuckDB SQL.

def _load_sqls():
    from kpi_ledger.operators.extract import UNPIVOT_NOTES_SQL
    from kpi_ledger.operators.reconcile import RECONCILE_CANDIDATES_SQL
    return RECONCILE_CANDIDATES_SQL, UNPIVOT_NOTES_SQL


_GRADED_SQL, _NOTES_SQL = _load_sqls()
_BATCH_SQL = "TIMESTAMPTZ '2026-02-01 00:00:00+00'"

EXPORT_CSV_SQL = "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in EXTRACTION_ROW_COLUMNS) + \
    f" FROM ({_GRADED_SQL})"


def _appended_sql(files_filter: str) -> str:
    return f"""
SELECT source_file, company_name, period, currency, canonical_metric, reported_label, value_raw, verification,
       nullif(notes, '') AS notes, {_BATCH_SQL} AS loaded_at
FROM ({_GRADED_SQL})
WHERE source_file IS NOT NULL
  AND source_file NOT IN (SELECT source_file FROM raw_extractions WHERE source_file IS NOT NULL){files_filter}"""


APPEND_NEW_FILES_SQL = _appended_sql("")

# The extraction run leaves out files that are not listed as '.pdf' or cannot be decoded.
DOCUMENTS_TO_RAW_LOAD_SQL = _appended_sql(
    "\n  AND source_file IN (SELECT source_file FROM report_files WHERE pages IS NOT NULL"
    " AND ends_with(source_file, '.pdf'))")

# The streaming ingest grades the report files it reads.
STREAMING_DOCUMENT_INGEST_SQL = _appended_sql("\n  AND source_file IN (SELECT source_file FROM report_files)")

LOAD_AUDIT_SQL = f"""
WITH a AS ({APPEND_NEW_FILES_SQL}),
n AS (SELECT * FROM ({_NOTES_SQL})
      WHERE source_file NOT IN (SELECT source_file FROM document_notes WHERE source_file IS NOT NULL))
SELECT 'raw_extractions' AS table_name, (SELECT count(*) FROM a) AS inserted,
       (SELECT count(*) FROM raw_extractions) + (SELECT count(*) FROM a) AS total
UNION ALL
SELECT 'document_notes', (SELECT count(*) FROM n), (SELECT count(*) FROM document_notes) + (SELECT count(*) FROM n)"""


def _stream_fact_sql() -> str:
    from kpi_ledger.operators.fact import SNAPSHOT_FACT_SQL
    return (f"SELECT {_BUILD_COLUMNS_SQL} FROM ({SNAPSHOT_FACT_SQL}) WHERE canonical_company IS NOT NULL "
            "AND period IS NOT NULL AND canonical_metric IS NOT NULL")


# The fact kept by the raw-row stream: every key whose parts are all known.
STREAMING_RAW_TO_FACT_SQL = _stream_fact_sql()


# The fact once the rows of stale files are replaced. The corrected rows take the raw table's name.
CORRECT_LOADED_FILES_SQL = f"""
WITH ok AS (
  SELECT source_file FROM ({extract.VALIDATE_EXTRACTION_SQL}) WHERE status = 'valid'
    AND source_file IN (SELECT source_file FROM report_files WHERE pages IS NOT NULL)
    AND source_file IN (SELECT source_file FROM main.raw_extractions)),
new AS (SELECT source_file, company_name, period, currency, canonical_metric, reported_label, value_raw, verification,
               nullif(notes, '') AS notes FROM ({_GRADED_SQL}) WHERE source_file IN (FROM ok)),
old AS (SELECT * EXCLUDE (loaded_at) REPLACE (nullif(notes, '') AS notes) FROM main.raw_extractions
        WHERE source_file IN (FROM ok)),
stale AS (SELECT source_file FROM (FROM new EXCEPT ALL FROM old) UNION SELECT source_file FROM (FROM old EXCEPT ALL FROM new)),
raw_extractions AS MATERIALIZED (
  SELECT * FROM main.raw_extractions WHERE source_file NOT IN (FROM stale)
  UNION ALL SELECT *, {_BATCH_SQL} FROM new WHERE source_file IN (FROM stale))
SELECT canonical_company, period, canonical_metric, value_num, value_raw, source_file, provenance, verification, n_sources,
       cross_source_agrees, possible_restatement, max_loaded_at
FROM ({_fact_sqls()[0]})"""
