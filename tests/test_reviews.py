"""Review queries and the publishing gate by worked cases. All rows are made up for the tests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from kpi_ledger.operators import aliases, currency, entities, fact, history, normalize, reconcile, resent
from kpi_ledger.plans.warehouse import Warehouse
from kpi_ledger.schemas import DOCUMENT_NOTES, ENTITY_MAP, METRIC_ALIASES, RAW_EXTRACTIONS, REPORT_FILES
from kpi_ledger.sources.tables import Tables

T0 = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def raw(spark, *rows):
    """Rows of (file, company, quarter, metric, label, value)."""
    return spark.createDataFrame([(f, c, p, "USD", m, label, v, "pair", None, T0) for f, c, p, m, label, v in rows],
                                 RAW_EXTRACTIONS)


@pytest.mark.parametrize("written,near,evidence", [
    ("$8.4M", "$8.41M", "rounded_pair"), ("$8.4M", "$8,400k", "rounded_pair"), ("$8.4M", "$8.45M", "rounded_pair"),
    ("$8.4M", "$8.46M", "none"), ("$8.4M", "($8.4M)", "none"), ("70%", "70.0%", "rounded_pair"), ("142", "142.4", "rounded_pair"),
    ("142", "142.6", "none"), ("142", "142%", "none"), ("N/A", "N/A ", "none")])
def test_rounded_evidence(spark, written, near, evidence):
    graded = spark.createDataFrame([("a.pdf", "Acme", "Q1 2025", "arr", "ARR", written, "none")] * 2, """source_file string,
        company_name string, period string, canonical_metric string, reported_label string, value_raw string, verification string""")
    pairs = spark.createDataFrame([("a.pdf", "Q1 2025", "arr ", near), ("a.pdf", "Q2 2025", "arr", written)],
                                  "source_file string, period string, label_raw string, value_raw string")
    assert [r.evidence for r in reconcile.rounded_evidence(graded, pairs).collect()] == [evidence] * 2
    other = reconcile.rounded_evidence(graded, pairs.withColumn("label_raw", F.lit("Revenue"))).first().evidence
    assert other == ("none" if evidence == "none" else "rounded_value")


def test_alias_proposals(spark):
    known = spark.createDataFrame([("Gross Margin", "gross_margin", 1, None), ("Net Burn", "monthly_net_burn", 1, None)],
                                  METRIC_ALIASES)
    pairs = spark.createDataFrame([("Gross  Margins",), ("gross margin",), ("Weather",), ("x",)], "label_raw string")
    given = spark.createDataFrame([("Cash used", "monthly_net_burn"), ("GROSS MARGINS", "gross_margin")],
                                  "reported_label string, canonical_metric string")
    got = {r.label_key: tuple(r)[1:] for r in aliases.alias_proposals(pairs, given, known).collect()}
    assert got == {"gross margins": ("gross_margin", 10 / 11, 1, 1), "cash used": ("monthly_net_burn", 0.0, 1, 0)}


def test_resent_reports(spark):
    day = dt.timedelta(days=1)
    rows = [("b.pdf", T0, ["Acme\nARR", "$5M"]), ("a.pdf", T0 + day, [" Acme\r\n\nARR\n$5M "]), ("c.pdf", T0, ["Acme\nARR\n$5M"]),
            ("d.pdf", T0, ["Acme\narr\n$5M"]), ("e.pdf", T0, [""]), ("f.pdf", T0, ["\n"]), ("g.pdf", T0, None), ("h.pdf", T0, None)]
    found = resent.resent_reports(spark.createDataFrame(rows, REPORT_FILES)).collect()
    assert sorted((r.source_file, r.original_file) for r in found) == [("a.pdf", "b.pdf"), ("c.pdf", "b.pdf")]


def test_definition_breaks(spark):
    quarters = [("Q3 2024", "ARR"), ("Q4 2024", "arr "), ("Q2 2025", "Contracted ARR"), ("Q3 2025", "ARR")]
    rows = raw(spark, *[(f"Acme_{p.replace(' ', '_')}.pdf", "Acme", p, "arr", label, "$5M") for p, label in quarters])
    notes = spark.createDataFrame([("Acme_Q2_2025.pdf", "definition_notes", "Relabelled.", T0)], DOCUMENT_NOTES)
    built = fact.snapshot_fact(normalize.metric_observations(rows, spark.createDataFrame([], ENTITY_MAP)))
    got = sorted((r.period, r.reported_label, r.previous_period, r.declared)
                 for r in history.definition_breaks(built, notes).collect())
    assert got == [("Q2 2025", "Contracted ARR", "Q4 2024", True), ("Q3 2025", "ARR", "Q2 2025", False)]


def test_portfolio_totals_hold_only_converted_amounts(spark, sf_small):
    rows = raw(spark, ("A_Q1_2025.pdf", "A", "Q1 2025", "arr", "ARR", "$5M"), ("B_Q1_2025.pdf", "B", "Q1 2025", "arr", "ARR", "7%"),
               ("C_Q2_2025.pdf", "C", "Q2 2025", "arr", "ARR", "$1M"), ("A_Q1_2025.pdf", "A", "Q1 2025", "headcount", "FTE", "9"))
    built = fact.snapshot_fact(normalize.metric_observations(rows, spark.createDataFrame([], ENTITY_MAP)))
    rates = spark.createDataFrame([("USD", "Q1 2025", 2.0)], currency.RATE_SCHEMA)
    in_usd = currency.with_usd_values(built, rates, Tables(spark, sf_small).metric_dictionary)
    assert {tuple(r) for r in currency.portfolio_totals(in_usd).collect()} == {
        ("Q1 2025", "arr", 10.0, 1, 1), ("Q2 2025", "arr", None, 0, 1)}


def test_each_note_of_a_file_stands_for_itself(spark):
    rows = raw(spark, ("n.pdf", "New", "Q1 2025", "arr", "ARR", "$5M"), ("o.pdf", "Old", "Q1 2024", "arr", "ARR", "$4M"),
               ("p.pdf", "Other", "Q1 2024", "arr", "ARR", "$4M"))
    notes = spark.createDataFrame([("n.pdf", "entity_notes", text, T0) for text in
                                   ("Old is now New.", "New was called Old.", "Other is a supplier.")], DOCUMENT_NOTES)
    got = [tuple(r) for r in entities.entity_map_audit(rows, notes, spark.createDataFrame([], ENTITY_MAP)).collect()]
    assert got == [("Old", "New", "proposed", 2, 1)]


def test_pivot_is_published_only_when_no_error_check_fails(spark, sf_small):
    t = Tables(spark, sf_small)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    no_map = spark.createDataFrame([], ENTITY_MAP)

    def pivot():
        return [(r.canonical_company, r.period, r.arr_m) for r in spark.read.parquet(wh.path("metric_pivot")).collect()]

    wh.seed_raw(raw(spark, ("Acme_Q1_2025.pdf", "Acme", "Q1 2025", "arr", "ARR", "$5M")))
    assert wh.build(no_map, t.metric_dictionary).published
    assert pivot() == [("Acme", "Q1 2025", 5.0)]
    # A metric outside the dictionary fails an error check: the last good pivot stays.
    wh.seed_raw(raw(spark, ("Acme_Q2_2025.pdf", "Acme", "Q2 2025", "no such metric", "ARR", "$6M")))
    result = wh.build(no_map, t.metric_dictionary)
    assert not result.published and pivot() == [("Acme", "Q1 2025", 5.0)]
    assert result.fact.count() == 2
