"""Versions, growth, reporting gaps and the rename audit on hand-made rows."""

import datetime as dt

from kpi_ledger.operators import entities, fact, history, normalize
from kpi_ledger.schemas import DOCUMENT_NOTES, ENTITY_MAP, RAW_EXTRACTIONS

T = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)


def observations(spark, rows):
    """Rows (file, period, value) of company Acme."""
    raw = spark.createDataFrame([(f, "Acme", p, "USD", "arr", "ARR", v, "pair", None, T) for f, p, v in rows],
                                RAW_EXTRACTIONS)
    return normalize.metric_observations(raw, spark.createDataFrame([], ENTITY_MAP))


def test_versions_return_to_an_old_value(spark):
    rows = [("Acme_Q1_2024.pdf", "Q1 2024", "$5M"), ("Acme_Q2_2024.pdf", "Q1 2024", "$5.0M"),
            ("Acme_Q4_2024.pdf", "Q1 2024", "$5M"), ("Acme_Q3_2024.pdf", "Q1 2024", "$6M"),
            ("Acme_Q1_2025.pdf", "Q1 2024", "N/A"), ("Acme.pdf", "Q1 2024", "$9M")]
    got = sorted((r.version_no, r.value_num, r.valid_from, r.valid_to, r.n_quarters)
                 for r in history.fact_versions(observations(spark, rows)).collect())
    assert got == [(1, 5.0, "Q1 2024", "Q3 2024", 2), (2, 6.0, "Q3 2024", "Q4 2024", 1), (3, 5.0, "Q4 2024", None, 1)]


def test_growth_needs_neighbours_of_one_unit(spark):
    values = {"Q4 2023": "($2M)", "Q1 2024": "($1M)", "Q2 2024": "40%", "Q4 2024": "$3M", "q1 2025": "$4M"}
    rows = [(f"Acme_{p.replace(' ', '_')}.pdf", p, v) for p, v in values.items()]
    got = {r.period: (r.previous_value, r.quarter_growth, r.year_growth)
           for r in history.metric_growth(fact.snapshot_fact(observations(spark, rows))).collect()}
    assert got == {"Q4 2023": (None, None, None), "Q1 2024": (-2.0, 0.5, None), "Q2 2024": (None, None, None),
                   "Q4 2024": (None, None, 2.5)}


def test_gaps_between_reports(spark):
    rows = [("Acme_Q3_2023.pdf", "Q3 2023", "$1M"), ("Acme_Q2_2024.pdf", "Q2 2024", "$2M"),
            ("Acme_Q2_2024.pdf", "Q1 2024", "$2M")]
    got = sorted((r.period, r.status) for r in history.reporting_gaps(observations(spark, rows)).collect())
    assert got == [("Q1 2024", "recovered"), ("Q2 2024", "reported"), ("Q3 2023", "reported"), ("Q4 2023", "missing")]


def test_rename_audit(spark):
    raw = [(f, c, "Q1 2024", "USD", "arr", "ARR", "$1M", "pair", None, T)
           for f, c in [("new.pdf", " Nova AG "), ("old.pdf", "Orbit"), ("old.pdf", "Orbit Labs"), ("x.pdf", "Solo (UK)")]]
    notes = [("new.pdf", "entity_notes", "Orbit Labs is now Nova AG; Orbital stays.", T),
             ("x.pdf", "entity_notes", "Solo (UK)s was Orbit.", T),
             ("old.pdf", "definition_notes", "Orbit was Nova AG", T)]
    names = [("Ancient", "Nova AG")]
    got = entities.entity_map_audit(spark.createDataFrame(raw, RAW_EXTRACTIONS), spark.createDataFrame(notes, DOCUMENT_NOTES),
                                    spark.createDataFrame(names, ENTITY_MAP))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("Ancient", "Nova AG", "undeclared", 0, 0), ("Orbit Labs", "Nova AG", "proposed", 1, 1)]
