"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Every function reads the tables it needs from ``folder`` (``<folder>/<table>.parquet``) and
returns a DataFrame. Jobs that publish tables write them into a fresh folder inside the
session's shared checkpoint folder (``spark.checkpoint.dir``) and return what they wrote,
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpi_ledger.operators import aliases, entities, extract, harvest, history, marts, normalize, quality, reconcile, resent
from kpi_ledger.operators import fact as fact_ops
from kpi_ledger.plans import runs
from kpi_ledger.plans.fact_store import FactStore
from kpi_ledger.plans.models import Models
from kpi_ledger.plans.warehouse import Warehouse
from kpi_ledger.session import run_folder, written
from kpi_ledger.sources import csv_io, documents, seeds
from kpi_ledger.sources.tables import Tables, table_path

UTC = dt.timezone.utc

# Parameters of the standard runs.
CUTOFF = dt.datetime(2025, 1, 1, tzinfo=UTC)        # warehouse state before the latest batches
BATCH_AT = dt.datetime(2026, 2, 1, tzinfo=UTC)      # stamp of a new load batch
OLD_QUARTER_SORT = 2025.0                           # quarters before the cutoff's
HISTORY_PREFIX, HISTORY_METRIC = "Quorvane", "arr"
TRAIL_PREFIX, TRAIL_PERIOD = "Quorvane", "Q2 2024"
REVIEW_ROWS = 40


def _models(spark: SparkSession, folder: str) -> Models:
    t = Tables(spark, folder)
    return Models(t.raw_extractions, t.entity_map, t.metric_dictionary)


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, run_folder(spark, "warehouse"))


# -- typing and provenance -------------------------------------------------------------------

def value_sign_magnitude(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.value_sign_magnitude(Tables(spark, folder).raw_extractions)


def value_unit(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.value_unit(Tables(spark, folder).raw_extractions)


def value_number(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.value_number(Tables(spark, folder).raw_extractions)


def period_parts(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.period_parts(Tables(spark, folder).raw_extractions)


def resolve_entities(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return normalize.resolve_entities(t.raw_extractions, t.entity_map)


def typed_extractions(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).typed_extractions


def tag_source(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.tag_source(Tables(spark, folder).raw_extractions)


def tag_provenance(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.tag_provenance(Tables(spark, folder).raw_extractions)


def metric_observations(spark: SparkSession, folder: str) -> DataFrame:
    return _models(spark, folder).metric_observations


# -- the fact --------------------------------------------------------------------------------

def snapshot_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact from all raw rows and write it partitioned by year and quarter."""
    t = Tables(spark, folder)
    wh = _warehouse(spark)
    wh.build_fact(t.raw_extractions, t.entity_map, force_full=True)
    return wh.fact()


def select_by_precedence(spark: SparkSession, folder: str) -> DataFrame:
    return fact_ops.select_by_precedence(_models(spark, folder).metric_observations)


def source_evidence(spark: SparkSession, folder: str) -> DataFrame:
    return fact_ops.source_evidence(_models(spark, folder).metric_observations)


def restatement_flags(spark: SparkSession, folder: str) -> DataFrame:
    return fact_ops.restatement_flags(_models(spark, folder).metric_observations)


def touched_observations(spark: SparkSession, folder: str) -> DataFrame:
    obs = _models(spark, folder).metric_observations
    mark = runs.prior_mark(obs, CUTOFF)
    return fact_ops.touched_observations(obs, mark).select(
        "source_file", "canonical_company", "period", "canonical_metric", "value_raw", "value_num", "provenance",
        "loaded_at")


def upsert_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse built from rows loaded before the cutoff, then the later rows upserted."""
    t = Tables(spark, folder)
    return runs.replay_from_cutoff(_warehouse(spark), t.raw_extractions, t.entity_map, t.metric_dictionary, CUTOFF).fact


def late_revision_keys(spark: SparkSession, folder: str) -> DataFrame:
    obs = _models(spark, folder).metric_observations
    prior = fact_ops.snapshot_fact(obs.filter(F.col("loaded_at") < F.lit(CUTOFF)))
    mark = runs.prior_mark(obs, CUTOFF)
    return marts.late_revision_keys(prior, fact_ops.upsert_fact(prior, obs, mark), OLD_QUARTER_SORT)


# -- dimensions, pivot, reviews -------------------------------------------------------------

def dim_company(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark).write_table("dim_company", _models(spark, folder).dim_company)


def dim_metric(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark).write_table("dim_metric", _models(spark, folder).dim_metric)


def metric_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return _warehouse(spark).write_table("metric_pivot", marts.metric_pivot(_models(spark, folder).snapshot_fact))


def quality_counters(spark: SparkSession, folder: str) -> DataFrame:
    return marts.quality_counters(_models(spark, folder).snapshot_fact)


def review_table(spark: SparkSession, folder: str) -> DataFrame:
    return marts.review_table(_models(spark, folder).snapshot_fact, REVIEW_ROWS)


def metric_history(spark: SparkSession, folder: str) -> DataFrame:
    return marts.metric_history(_models(spark, folder).snapshot_fact, HISTORY_PREFIX, HISTORY_METRIC)


def observation_trail(spark: SparkSession, folder: str) -> DataFrame:
    return marts.observation_trail(_models(spark, folder).metric_observations, TRAIL_PREFIX, TRAIL_PERIOD)


def restatement_review(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return marts.restatement_review(m.snapshot_fact, m.metric_observations)


def unverified_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    return marts.unverified_fact_rows(_models(spark, folder).snapshot_fact)


def label_variant_inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return marts.label_variant_inventory(normalize.typed_extractions(t.raw_extractions, t.entity_map),
                                         t.metric_aliases)


def fact_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Restated figures as versions, written as a table."""
    return _warehouse(spark).write_table("fact_versions",
                                         history.fact_versions(_models(spark, folder).metric_observations))


def metric_growth(spark: SparkSession, folder: str) -> DataFrame:
    return history.metric_growth(_models(spark, folder).snapshot_fact)


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return history.reporting_gaps(_models(spark, folder).metric_observations)


def entity_map_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return entities.entity_map_audit(t.raw_extractions, t.document_notes, t.entity_map)


def definition_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return history.definition_breaks(_models(spark, folder).snapshot_fact, Tables(spark, folder).document_notes)


# -- checks ----------------------------------------------------------------------------------

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(_models(spark, folder).checked())


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(_models(spark, folder).checked())


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_accepted_values(_models(spark, folder).checked())


def check_cross_source(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_cross_source(_models(spark, folder).snapshot_fact)


def check_units(spark: SparkSession, folder: str) -> DataFrame:
    m = _models(spark, folder)
    return quality.check_units(m.snapshot_fact, m.dim_metric)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Results of the whole check suite; the review pivot is published only when no error check fails."""
    t = Tables(spark, folder)
    wh = _warehouse(spark)
    wh.build_fact(t.raw_extractions, t.entity_map, force_full=True)
    return wh.build_marts(t.raw_extractions, t.entity_map, t.metric_dictionary, full_rebuild=True).quality_report


# -- report files and harvesting ------------------------------------------------------------

def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    return documents.scan_documents(Tables(spark, folder).report_files)


def file_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return harvest.file_metadata(Tables(spark, folder).report_files)


def document_text(spark: SparkSession, folder: str) -> DataFrame:
    return harvest.document_text(Tables(spark, folder).report_files)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    return harvest.document_lines(Tables(spark, folder).report_files)


def classify_lines(spark: SparkSession, folder: str) -> DataFrame:
    return harvest.classify_lines(Tables(spark, folder).report_files)


def line_runs(spark: SparkSession, folder: str) -> DataFrame:
    return harvest.line_runs(Tables(spark, folder).report_files)


def table_context(spark: SparkSession, folder: str) -> DataFrame:
    return harvest.table_context(Tables(spark, folder).report_files)


def harvest_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return harvest.harvest_pairs(Tables(spark, folder).report_files)


def harvest_counts(spark: SparkSession, folder: str) -> DataFrame:
    return harvest.harvest_counts(Tables(spark, folder).report_files)


def resent_reports(spark: SparkSession, folder: str) -> DataFrame:
    return resent.resent_reports(Tables(spark, folder).report_files)


# -- extraction ------------------------------------------------------------------------------

def _validated(t: Tables) -> DataFrame:
    return extract.validate_extraction(t.extraction_results, seeds.metric_names(t.metric_dictionary))


def validate_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Status of each file's current response; rejected files are written to a reject table."""
    validated = _validated(Tables(spark, folder))
    wh = _warehouse(spark)
    wh.write_table("rejected_responses", extract.rejected_responses(validated))
    return validated.drop("parsed")


def flatten_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return extract.flatten_metrics(_validated(Tables(spark, folder)))


def unpivot_notes(spark: SparkSession, folder: str) -> DataFrame:
    return extract.unpivot_notes(_validated(Tables(spark, folder)))


def map_labels(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return extract.map_labels(t.report_files, t.metric_aliases)


def select_total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return extract.select_total_revenue(t.report_files, t.metric_aliases)


def detect_currency(spark: SparkSession, folder: str) -> DataFrame:
    return extract.detect_currency(Tables(spark, folder).report_files)


def metric_caveats(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return extract.metric_caveats(t.report_files, t.metric_aliases)


def rule_extraction(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return extract.rule_extraction(t.report_files, t.metric_aliases)


def prose_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return extract.prose_metrics(t.report_files, t.metric_aliases)


def detect_document_notes(spark: SparkSession, folder: str) -> DataFrame:
    return extract.detect_document_notes(Tables(spark, folder).report_files)


def attribute_companies(spark: SparkSession, folder: str) -> DataFrame:
    return extract.attribute_companies(Tables(spark, folder).report_files)


def extract_structured(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return extract.extract_structured(t.report_files, t.metric_aliases)


def unmapped_labels(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return marts.unmapped_labels(harvest.harvest_pairs(t.report_files), t.metric_aliases)


def alias_proposals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return aliases.alias_proposals(harvest.harvest_pairs(t.report_files), extract.flatten_metrics(_validated(t)),
                                   t.metric_aliases)


# -- reconciliation --------------------------------------------------------------------------

def _graded(t: Tables, validated: DataFrame | None = None) -> DataFrame:
    validated = _validated(t) if validated is None else validated
    return reconcile.reconcile_candidates(extract.flatten_metrics(validated), harvest.harvest_pairs(t.report_files))


def comparison_keys(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.comparison_keys(harvest.harvest_pairs(Tables(spark, folder).report_files))


def evidence_index(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.evidence_index(harvest.harvest_pairs(Tables(spark, folder).report_files))


def reconcile_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return _graded(Tables(spark, folder))


def verification_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reconcile.verification_summary(t.report_files, _graded(t))


def review_queue(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.review_queue(_graded(Tables(spark, folder)))


def rounded_evidence(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    pairs = written(harvest.harvest_pairs(t.report_files), "pairs")     # read for the grades and for what is near
    graded = reconcile.reconcile_candidates(extract.flatten_metrics(_validated(t)), pairs)
    return reconcile.rounded_evidence(graded, pairs)


def extraction_quality_by_document(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    status = extract.extraction_status(t.extraction_results, seeds.metric_names(t.metric_dictionary))
    summary = reconcile.verification_summary(t.report_files, _graded(t))
    return reconcile.extraction_quality_by_document(harvest.harvest_counts(t.report_files), status, summary)


def snapshot_extraction_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How far the rule-driven extraction agrees with the model's, per report file."""
    t = Tables(spark, folder)
    validated = written(_validated(t), "validated")   # read for the rows and for the status
    return reconcile.extraction_agreement(t.report_files, extract.rule_extraction(t.report_files, t.metric_aliases),
                                          extract.flatten_metrics(validated), validated)


# -- loads and exports -----------------------------------------------------------------------

def load_seeds(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return seeds.load_seeds(t.entity_map, t.metric_dictionary)


def read_extractions(spark: SparkSession, folder: str) -> DataFrame:
    """Loadable raw rows; rows without a file name go to a reject table."""
    passing, rejected = csv_io.read_extractions(Tables(spark, folder).raw_extractions)
    _warehouse(spark).write_table("rejected_raw_rows", rejected)
    return passing


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Graded rows and notes exported as CSV; returns the extraction export read back."""
    t = Tables(spark, folder)
    out = run_folder(spark, "exports")
    return runs.export_extractions(spark, *_rows_and_notes(t), out)


def _rows_and_notes(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Graded rows and notes of the current responses, which are validated once for both."""
    validated = written(_validated(t), "validated")
    return _graded(t, validated), extract.unpivot_notes(validated)


def append_new_files(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    wh = _warehouse(spark)
    wh.seed_raw(t.raw_extractions, t.document_notes)
    return wh.append_new_files(*_rows_and_notes(t), BATCH_AT)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    wh = _warehouse(spark)
    wh.seed_raw(t.raw_extractions, t.document_notes)
    wh.append_new_files(*_rows_and_notes(t), BATCH_AT)
    return wh.load_audit(BATCH_AT)


def documents_to_raw_load(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    wh = _warehouse(spark)
    wh.seed_raw(t.raw_extractions, t.document_notes)
    return runs.documents_to_raw_load(wh, t.report_files, t.extraction_results, t.metric_dictionary, BATCH_AT).appended


# -- whole builds ----------------------------------------------------------------------------

BUILD_COLUMNS = ["canonical_company", "period", "canonical_metric", "value_num", "value_raw", "source_file",
                 "provenance", "n_sources", "cross_source_agrees", "possible_restatement", "max_loaded_at"]


def warehouse_review_build(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    wh = _warehouse(spark)
    wh.seed_raw(t.raw_extractions, t.document_notes)
    result = wh.build(t.entity_map, t.metric_dictionary, force_full=True)
    marts.review_table(result.fact, REVIEW_ROWS).show(REVIEW_ROWS, truncate=False)
    return result.pivot


def incremental_load_build(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    result = runs.replay_from_cutoff(_warehouse(spark), t.raw_extractions, t.entity_map, t.metric_dictionary, CUTOFF)
    return result.fact.select(*BUILD_COLUMNS)


def full_refresh_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    wh = _warehouse(spark)
    wh.seed_raw(t.raw_extractions, t.document_notes)
    wh.build(t.entity_map, t.metric_dictionary)
    return wh.build(t.entity_map, t.metric_dictionary, force_full=True).fact.select(*BUILD_COLUMNS)


def correct_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after files whose extraction has changed since their load are corrected."""
    t = Tables(spark, folder)
    wh = _warehouse(spark)
    wh.seed_raw(t.raw_extractions)
    wh.build_fact(wh.raw(), t.entity_map)
    result = runs.correct_loaded_files(wh, t.report_files, t.extraction_results, t.entity_map, t.metric_dictionary,
                                       BATCH_AT)
    before, after = BUILD_COLUMNS[:7], BUILD_COLUMNS[7:]
    return result.fact.select(*before, "verification", *after)


def publish_models(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    wh = _warehouse(spark)
    wh.seed_raw(t.raw_extractions, t.document_notes)
    return runs.publish_models(wh, t.entity_map, t.metric_dictionary)


# -- streaming -------------------------------------------------------------------------------

def streaming_raw_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Drive the fact from the raw table read as a file stream; keys with null parts excluded."""
    from kpi_ledger.streaming.raw_to_fact import start_raw_to_fact

    t = Tables(spark, folder)
    wh = _warehouse(spark)
    query = start_raw_to_fact(spark, table_path(folder, "raw_extractions"), wh, t.entity_map,
                              wh.path("_checkpoints/raw_to_fact"))
    query.awaitTermination()
    return wh.fact().filter(fact_ops.key_not_null(wh.fact())).select(*BUILD_COLUMNS)


def streaming_keyed_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact from the raw table read as a file stream, with running aggregates per key as its state."""
    from kpi_ledger.streaming.keyed_fact import start_keyed_fact

    root = run_folder(spark, "keyed-fact")
    store = FactStore(spark, root)
    start_keyed_fact(spark, table_path(folder, "raw_extractions"), store, Tables(spark, folder).entity_map,
                     f"{root}/_checkpoint").awaitTermination()
    return store.read().select(*BUILD_COLUMNS)


def streaming_document_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the report files as a file stream; returns the rows appended with the batch stamp."""
    from kpi_ledger.streaming.document_ingest import start_document_ingest

    t = Tables(spark, folder)
    wh = _warehouse(spark)
    wh.seed_raw(t.raw_extractions, t.document_notes)
    query = start_document_ingest(spark, table_path(folder, "report_files"), wh, t.extraction_results, t.metric_dictionary, BATCH_AT,
                                  wh.path("_checkpoints/document_ingest"))
    query.awaitTermination()
    return wh.raw().filter(F.col("loaded_at") == F.lit(BATCH_AT))
