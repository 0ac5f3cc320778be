"""Plan checks: no Python stages, no cartesian or nested-loop joins, windows always partitioned."""

import re

import pytest

from kpi_ledger import jobs

LAZY_QUERIES = ["typed_extractions", "metric_observations", "select_by_precedence", "source_evidence",
                "restatement_flags", "quality_counters", "restatement_review", "label_variant_inventory",
                "harvest_pairs", "line_runs", "table_context", "harvest_counts", "flatten_metrics",
                "reconcile_candidates", "verification_summary", "extraction_quality_by_document",
                "select_total_revenue", "rule_extraction", "prose_metrics", "attribute_companies",
                "extract_structured", "unmapped_labels", "check_not_null", "check_units", "quality_report"]

FORBIDDEN = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|CartesianProduct|BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_stays_in_the_jvm_without_cross_joins(spark, sf_small, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_small))
    assert not FORBIDDEN.search(plan), FORBIDDEN.search(plan).group(0)
    # Window [functions], [partition keys], [order keys]: the partition list is never empty.
    for partition_keys in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert partition_keys.strip()


def test_seed_lookups_are_broadcast(spark, sf_small):
    plan = plan_of(jobs.map_labels(spark, sf_small))
    assert "BroadcastHashJoin" in plan
    plan = plan_of(jobs.check_units(spark, sf_small))
    assert "BroadcastHashJoin" in plan


def test_columns_are_pruned_at_the_scan(spark, sf_small):
    plan = plan_of(jobs.tag_source(spark, sf_small))
    assert "ReadSchema: struct<source_file:string>" in plan


def test_filters_reach_the_scan(spark, sf_small):
    plan = plan_of(jobs.observation_trail(spark, sf_small))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(period,Q2 2024\)", plan)


def test_the_fact_needs_one_exchange(spark, sf_small):
    from kpi_ledger.operators import fact, normalize
    from kpi_ledger.sources.tables import Tables

    t = Tables(spark, sf_small)
    plan = plan_of(fact.snapshot_fact(normalize.metric_observations(t.raw_extractions, t.entity_map)))
    assert len(re.findall(r"Exchange hashpartitioning\(canonical_company", plan)) == 1
