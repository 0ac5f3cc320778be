"""Dimensions, review queries and checks by worked cases. All rows are made up for the tests."""

import datetime as dt
import tempfile

import pytest

from kpi_ledger.operators import entities, marts, quality, reconcile
from kpi_ledger.plans import runs
from kpi_ledger.plans.models import Models
from kpi_ledger.plans.warehouse import Warehouse
from kpi_ledger.schemas import ENTITY_MAP, RAW_EXTRACTIONS
from kpi_ledger.session import written
from kpi_ledger.sources import seeds
from kpi_ledger.sources.tables import Tables

T0 = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
Q1, Q2, BETA = "Acme_Q1_2025.pdf", "Acme_Q2_2025.pdf", "Beta_Q1_2025.pdf"
ROWS = [
    (Q1, "Acme", "Q1 2025", "USD", "arr", "ARR", "$5M", "pair", None, T0),
    (Q2, "Acme", "Q1 2025", "USD", "arr", "ARR", "$6M", "none", None, T0),            # a later report disagrees
    (Q2, "Acme Old", "Q2 2025", "GBP", "arr", "ARR", "70%", "value_only", None, T0),  # not a unit of this metric
    (BETA, "Beta", "Q1 2025", "unknown", "headcount", "FTE", "12", "none", None, T0),
    (BETA, "Beta", "Q1 2025", "unknown", "headcount", "FTE", "12", "none", None, T0),
]
BAD = (BETA, "Beta", "soon", "unknown", "mood", "Mood", "good", "maybe", None, T0)


def tuples(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def models(spark, sf_small):
    rows = spark.createDataFrame([*ROWS, BAD], RAW_EXTRACTIONS)
    return Models(rows, spark.createDataFrame([("Acme Old", "Acme")], "reported_name string, canonical_company string"),
                  Tables(spark, sf_small).metric_dictionary)


@pytest.fixture(scope="module")
def fact(models):
    return written(models.snapshot_fact, "fact")


def test_company_dimension(models):
    assert set(tuples(models.dim_company)) == {("Acme", "Acme Old", "USD", 2, 2025.0, 2025.25), ("Beta", None, None, 1, 2025.0, 2025.0)}


def test_metric_dimension_and_seeds(spark, models):
    rows = spark.createDataFrame([("a", "money", "pct", "x"), ("a", "money", "pct", "x"), (None, None, None, None)],
                                 "canonical_metric string, metric_type string, expected_unit string, other string")
    assert sorted(tuples(marts.dim_metric(rows)), key=str) == [("a", "money", "pct")] * 2 + [(None, None, None)]
    assert tuples(seeds.load_seeds(models.entity_map, rows)) == [("entity_map", 1, 1), ("metric_dictionary", 3, 1)]


def test_counters_and_review_table(fact):
    assert set(tuples(marts.quality_counters(fact))) == {
        ("Acme", "Q1 2025", 1, 0, 0, 1, 1), ("Acme", "Q2 2025", 1, 0, 1, 0, 0), ("Beta", "Q1 2025", 1, 1, 0, 0, 0),
        ("Beta", "soon", 1, 0, 0, 0, 0)}
    assert [r[:6] for r in tuples(marts.review_table(fact, 3))] == [
        (1, "Acme", "Q1 2025", "USD", 5.0, None), (2, "Acme", "Q2 2025", "GBP", 70.0, None), (3, "Beta", "Q1 2025", "unknown", None, None)]
    assert [r[2] for r in tuples(marts.review_table(fact))][3:] == ["soon"]     # without a quarter: last


def test_history_and_trail(models, fact):
    assert tuples(marts.metric_history(fact, "Ac", "arr")) == [
        ("Acme", "Q1 2025", 2025.0, 5.0, "$5M", Q1, 2, True), ("Acme", "Q2 2025", 2025.25, 70.0, "70%", Q2, 1, False)]
    assert marts.metric_history(fact, "ac", "arr").count() == 0
    trail = marts.observation_trail(models.metric_observations, "Acme", "Q1 2025").drop("loaded_at")
    assert sorted(tuples(trail)) == [(Q1, "Acme", "arr", "$5M", 5.0, "own_report", "pair"),
                                     (Q2, "Acme", "arr", "$6M", 6.0, "prior_column", "none")]
    assert marts.observation_trail(models.metric_observations, "Beta", "Q1 2025").count() == 2      # repeats stay


def test_column_checks(models, fact):
    checked = models.checked(fact)

    def failing(df):
        return {f"{t}.{c}": n for t, c, n in tuples(df) if n}

    assert failing(quality.check_not_null(checked)) == {
        "metric_observations.value_num": 1, "metric_observations.period_sort": 1, "snapshot_fact.value_num": 1}
    assert failing(quality.check_unique(checked)) == {}
    assert failing(quality.check_accepted_values(checked)) == {
        "metric_observations.canonical_metric": 1, "metric_observations.verification": 1}
    # Every row twice: nulls count by row, repeated and unknown values once each.
    twice = {name: df.union(df) for name, df in checked.items()}
    assert failing(quality.check_not_null(twice))["metric_observations.value_num"] == 2
    assert failing(quality.check_unique(twice))["snapshot_fact.metric_key"] == 4
    assert failing(quality.check_unique(twice))["entity_map.reported_name"] == 1
    assert failing(quality.check_accepted_values(twice))["metric_observations.verification"] == 1


def test_warnings_and_report(models, fact):
    assert tuples(quality.check_cross_source(fact)) == [("Acme", "Q1 2025", "arr", "$5M", 2)]
    assert tuples(quality.check_units(fact, models.dim_metric)) == [("Acme", "Q2 2025", "arr", "70%", "pct", "currency_m")]
    report = {name: rest for name, *rest in tuples(models.quality_report(fact))}
    assert len(report) == 21
    assert report["not_null:snapshot_fact.value_num"] == ["error", 1, "fail"]
    assert report["unique:snapshot_fact.metric_key"] == ["error", 0, "pass"]
    assert report["cross_source_agreement"] == report["units_match_dictionary"] == ["warn", 1, "warn"]


def test_verification_summary_and_queue(spark):
    columns = "source_file string, verification string, period string, canonical_metric string, value_raw string, reported_label string, notes string"
    rows = [("a", tier, "Q1 2025", "arr", "$5M", "ARR", None) for tier in ("pair", "none", "none", "value_only")]
    graded = spark.createDataFrame(rows, columns)
    files = spark.createDataFrame([("a",), ("b",)], "source_file string")
    assert sorted(tuples(reconcile.verification_summary(files, graded))) == [("a", 4, 1, 1, 2), ("b", 0, 0, 0, 0)]
    assert sorted(tuples(reconcile.review_queue(graded)), key=str) == rows[1:]


def test_published_models_can_be_queried(spark, sf_small):
    dictionary, no_map = Tables(spark, sf_small).metric_dictionary, spark.createDataFrame([], ENTITY_MAP)
    expected = {"typed_extractions": ("view", 5), "metric_observations": ("view", 5), "snapshot_fact": ("table", 3),
                "dim_company": ("table", 3), "dim_metric": ("table", dictionary.count()), "quality_report": ("table", 21)}
    for rows, more in ((ROWS, {"metric_pivot": ("table", 3)}), ([*ROWS[:4], BAD], {})):
        wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
        wh.seed_raw(spark.createDataFrame(rows, RAW_EXTRACTIONS))
        got = {r.model: (r.kind, r.n_rows) for r in runs.publish_models(wh, no_map, dictionary).collect()}
        if more:
            assert got == expected | more
            assert spark.sql("SELECT arr_m FROM metric_pivot WHERE canonical_company = 'Acme'").first()[0] == 5.0
        else:
            assert "metric_pivot" not in got and got["snapshot_fact"] == ("table", 4)


def test_a_reused_name_stands_for_who_bore_it_then(spark):
    names = spark.createDataFrame([("Acme", "Acme Group", None), ("Acme", "Acme Labs", 2025.0), ("Acme", "Acme Inc", 2026.0),
                                   ("New", "Newer", 2025.25)], entities.DATED_MAP_SCHEMA)
    rows = [("Acme_Q4_2024.pdf", "Acme", "Acme Group"), ("Acme_Q1_2025.pdf", "Acme", "Acme Labs"),
            ("Acme_Q4_2025.pdf", "Acme", "Acme Labs"), ("Acme_Q1_2026.pdf", "Acme", "Acme Inc"), ("acme.pdf", "Acme", "Acme Group"),
            ("New_Q1_2025.pdf", "New", "New"), ("New_Q2_2025.pdf", "New", "Newer"), ("x.pdf", "Other", "Other"), ("x.pdf", None, None)]
    raw = spark.createDataFrame([r[:2] for r in rows] * 2, "source_file string, company_name string")
    assert sorted(tuples(entities.resolve_as_of(raw, names)), key=str) == sorted(rows, key=str)
