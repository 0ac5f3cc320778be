"""Each query with a SQL statement of its result matches DuckDB on the small and the odd tables."""

import pytest

from kpi_ledger import jobs
from kpi_ledger.operators import (aliases, entities, extract, fact, harvest, history, marts, normalize, quality,
                                  reconcile, resent)
from kpi_ledger.plans import runs
from kpi_ledger.sources import csv_io, seeds
from tests.frames import assert_same

CASES = {
    "value_sign_magnitude": normalize.VALUE_SIGN_MAGNITUDE_SQL,
    "value_unit": normalize.VALUE_UNIT_SQL,
    "value_number": normalize.VALUE_NUMBER_SQL,
    "period_parts": normalize.PERIOD_PARTS_SQL,
    "resolve_entities": normalize.RESOLVE_ENTITIES_SQL,
    "typed_extractions": normalize.TYPED_EXTRACTIONS_SQL,
    "tag_source": normalize.TAG_SOURCE_SQL,
    "tag_provenance": normalize.TAG_PROVENANCE_SQL,
    "metric_observations": normalize.METRIC_OBSERVATIONS_SQL,
    "snapshot_fact": fact.SNAPSHOT_FACT_SQL,
    "select_by_precedence": fact.SELECT_BY_PRECEDENCE_SQL,
    "source_evidence": fact.SOURCE_EVIDENCE_SQL,
    "restatement_flags": fact.RESTATEMENT_FLAGS_SQL,
    "touched_observations": fact.TOUCHED_OBSERVATIONS_SQL,
    "upsert_fact": fact.UPSERT_FACT_SQL,
    "late_revision_keys": marts.LATE_REVISION_KEYS_SQL,
    "dim_company": marts.DIM_COMPANY_SQL,
    "dim_metric": marts.DIM_METRIC_SQL,
    "metric_pivot": marts.METRIC_PIVOT_SQL,
    "quality_counters": marts.QUALITY_COUNTERS_SQL,
    "metric_history": marts.METRIC_HISTORY_SQL,
    "observation_trail": marts.OBSERVATION_TRAIL_SQL,
    "restatement_review": marts.RESTATEMENT_REVIEW_SQL,
    "unverified_fact_rows": marts.UNVERIFIED_FACT_ROWS_SQL,
    "label_variant_inventory": marts.LABEL_VARIANT_INVENTORY_SQL,
    "check_not_null": quality.CHECK_NOT_NULL_SQL,
    "check_unique": quality.CHECK_UNIQUE_SQL,
    "check_accepted_values": quality.CHECK_ACCEPTED_VALUES_SQL,
    "check_cross_source": quality.CHECK_CROSS_SOURCE_SQL,
    "check_units": quality.CHECK_UNITS_SQL,
    "quality_report": quality.QUALITY_REPORT_SQL,
    "file_metadata": harvest.FILE_METADATA_SQL,
    "document_text": harvest.DOCUMENT_TEXT_SQL,
    "scan_documents": harvest.SCAN_DOCUMENTS_SQL,
    "detect_currency": extract.DETECT_CURRENCY_SQL,
    "validate_extraction": extract.VALIDATE_EXTRACTION_SQL,
    "flatten_metrics": extract.FLATTEN_METRICS_SQL,
    "unpivot_notes": extract.UNPIVOT_NOTES_SQL,
    "load_seeds": seeds.LOAD_SEEDS_SQL,
    "read_extractions": csv_io.READ_EXTRACTIONS_SQL,
    "document_lines": harvest.DOCUMENT_LINES_SQL,
    "classify_lines": harvest.CLASSIFY_LINES_SQL,
    "line_runs": harvest.LINE_RUNS_SQL,
    "table_context": harvest.TABLE_CONTEXT_SQL,
    "harvest_pairs": harvest.HARVEST_PAIRS_SQL,
    "harvest_counts": harvest.HARVEST_COUNTS_SQL,
    "comparison_keys": reconcile.COMPARISON_KEYS_SQL,
    "evidence_index": reconcile.EVIDENCE_INDEX_SQL,
    "reconcile_candidates": reconcile.RECONCILE_CANDIDATES_SQL,
    "verification_summary": reconcile.VERIFICATION_SUMMARY_SQL,
    "review_queue": reconcile.REVIEW_QUEUE_SQL,
    "extraction_quality_by_document": reconcile.EXTRACTION_QUALITY_BY_DOCUMENT_SQL,
    "map_labels": extract.MAP_LABELS_SQL,
    "select_total_revenue": extract.SELECT_TOTAL_REVENUE_SQL,
    "metric_caveats": extract.METRIC_CAVEATS_SQL,
    "rule_extraction": extract.RULE_EXTRACTION_SQL,
    "unmapped_labels": marts.UNMAPPED_LABELS_SQL,
    "export_csv": runs.EXPORT_CSV_SQL,
    "append_new_files": runs.APPEND_NEW_FILES_SQL,
    "load_audit": runs.LOAD_AUDIT_SQL,
    "documents_to_raw_load": runs.DOCUMENTS_TO_RAW_LOAD_SQL,
    "streaming_document_ingest": runs.STREAMING_DOCUMENT_INGEST_SQL,
    "streaming_raw_to_fact": runs.STREAMING_RAW_TO_FACT_SQL,
    "streaming_keyed_fact": runs.STREAMING_RAW_TO_FACT_SQL,
    "incremental_load_build": runs.INCREMENTAL_LOAD_BUILD_SQL,
    "full_refresh_rebuild": runs.FULL_REFRESH_REBUILD_SQL,
    "correct_loaded_files": runs.CORRECT_LOADED_FILES_SQL,
    "fact_versions": history.FACT_VERSIONS_SQL,
    "metric_growth": history.METRIC_GROWTH_SQL,
    "reporting_gaps": history.REPORTING_GAPS_SQL,
    "definition_breaks": history.DEFINITION_BREAKS_SQL,
    "resent_reports": resent.RESENT_REPORTS_SQL,
    "alias_proposals": aliases.ALIAS_PROPOSALS_SQL,
    "rounded_evidence": reconcile.ROUNDED_EVIDENCE_SQL,
    "entity_map_audit": entities.ENTITY_MAP_AUDIT_SQL,
    "snapshot_extraction_agreement": reconcile.EXTRACTION_AGREEMENT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, sf_small, name):
    assert_same(getattr(jobs, name)(spark, sf_small), sf_small, CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, CASES[name])


def test_review_table_order(spark, sf_small):
    assert_same(jobs.review_table(spark, sf_small), sf_small, marts.REVIEW_TABLE_SQL, ordered=True)
