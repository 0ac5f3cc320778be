"""Response validation, flattening, rule extraction and grading on small built inputs."""

import datetime as dt
import json

from pyspark.sql import functions as F

from kpi_ledger.operators import extract, harvest, reconcile
from kpi_ledger.schemas import EXTRACTION_RESULTS, METRIC_ALIASES

METRICS = ["arr", "gross_margin", "headcount", "recognized_revenue"]
T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def metric(**kw):
    base = {"canonical_metric": "arr", "period": "Q2 2025", "reported_label": "ARR", "value_raw": "$5M", "notes": None}
    base.update(kw)
    return base


def response(metrics=None, **kw):
    body = {"companies": [{"company_name": "Acme", "period": "Q2 2025", "currency": "USD",
                           "metrics": metrics if metrics is not None else [metric()]}],
            "entity_notes": None, "definition_notes": None}
    body.update(kw)
    return json.dumps(body)


def results(spark, rows):
    return spark.createDataFrame(rows, EXTRACTION_RESULTS)


def statuses(spark, rows):
    v = extract.validate_extraction(results(spark, rows), METRICS)
    return {r.source_file: r.status for r in v.collect()}


def test_status_rules(spark):
    no_notes_key = json.loads(response())
    del no_notes_key["entity_notes"]
    rows = [
        ("ok.pdf", T0, response()),
        ("null.pdf", T0, None),
        ("truncated.pdf", T0, response()[:40]),
        ("array.pdf", T0, "[1, 2]"),
        ("unknown_metric.pdf", T0, response([metric(canonical_metric="ARR")])),
        ("no_period.pdf", T0, response([{k: v for k, v in metric().items() if k != "period"}])),
        ("number_value.pdf", T0, response([metric(value_raw=5)])),
        ("notes_absent.pdf", T0, response([{k: v for k, v in metric().items() if k != "notes"}])),
        ("notes_number.pdf", T0, response([metric(notes=3)])),
        ("missing_key.pdf", T0, json.dumps(no_notes_key)),
        ("extra_key.pdf", T0, response(extra=1)),
    ]
    assert statuses(spark, rows) == {
        "ok.pdf": "valid", "null.pdf": "no_response", "truncated.pdf": "malformed", "array.pdf": "malformed",
        "unknown_metric.pdf": "invalid", "no_period.pdf": "invalid", "number_value.pdf": "invalid",
        "notes_absent.pdf": "valid", "notes_number.pdf": "invalid", "missing_key.pdf": "invalid",
        "extra_key.pdf": "valid"}


def test_current_response_is_latest_then_greatest(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [("a.pdf", T0, response()), ("a.pdf", later, None),
            ("b.pdf", T0, response([metric(value_raw="$1M")])), ("b.pdf", T0, response([metric(value_raw="$2M")]))]
    v = {r.source_file: r for r in extract.validate_extraction(results(spark, rows), METRICS).collect()}
    assert v["a.pdf"].status == "no_response"
    flat = extract.flatten_metrics(extract.validate_extraction(results(spark, rows), METRICS)).collect()
    assert [r.value_raw for r in flat] == ["$2M"]


def test_flatten_and_notes(spark):
    ms = [metric(), metric(canonical_metric="headcount", period="Q1 2025", value_raw="40", notes="x")]
    rows = [("a.pdf", T0, response(ms, entity_notes="Renamed.\nLine two", definition_notes=" "))]
    v = extract.validate_extraction(results(spark, rows), METRICS)
    flat = sorted(tuple(r) for r in extract.flatten_metrics(v).collect())
    assert flat == [("a.pdf", "Acme", "Q1 2025", "USD", "headcount", "ARR", "40", "x"),
                    ("a.pdf", "Acme", "Q2 2025", "USD", "arr", "ARR", "$5M", "")]
    notes = sorted(tuple(r) for r in extract.unpivot_notes(v).collect())
    assert notes == [("a.pdf", "definition_notes", " "), ("a.pdf", "entity_notes", "Renamed.\nLine two")]
    counts = v.select("n_companies", "n_metrics").first()
    assert tuple(counts) == (1, 2)


def pairs_df(spark, rows):
    df = spark.createDataFrame(rows, "source_file string, period string, label_raw string, value_raw string")
    return df.withColumn("value_line", F.monotonically_increasing_id().cast("int"))


def test_grading_hand_cases(spark):
    pairs = pairs_df(spark, [("a.pdf", "Q2 2025", "Gross Margin", "70%"), ("a.pdf", "Q2 2025", "Spread", "43 bps")])
    cands = spark.createDataFrame([
        ("a.pdf", "GROSS  MARGIN", "70%", "Q2 2025"), ("a.pdf", "Spread", "43bps", "Q2 2025"),
        ("a.pdf", "Margin", "70%", "Q2 2025"), ("a.pdf", "Gross Margin", "70%", "Q1 2025"),
        ("a.pdf", "Gross Margin", "70.0%", "Q2 2025"), ("b.pdf", "Gross Margin", "70%", "Q2 2025"),
        ("a.pdf", "Gross Margin", "70%", "Q2 2025"),
    ], "source_file string, reported_label string, value_raw string, period string")
    cands = cands.select("source_file", F.lit("Acme").alias("company_name"), "period", F.lit("USD").alias("currency"),
                         F.lit("gross_margin").alias("canonical_metric"), "reported_label", "value_raw",
                         F.lit("").alias("notes"))
    graded = reconcile.reconcile_candidates(cands, pairs)
    got = sorted((r.source_file, r.reported_label, r.value_raw, r.period, r.verification) for r in graded.collect())
    assert got == sorted([
        ("a.pdf", "GROSS  MARGIN", "70%", "Q2 2025", "pair"), ("a.pdf", "Spread", "43bps", "Q2 2025", "pair"),
        ("a.pdf", "Margin", "70%", "Q2 2025", "value_only"), ("a.pdf", "Gross Margin", "70%", "Q1 2025", "none"),
        ("a.pdf", "Gross Margin", "70.0%", "Q2 2025", "none"), ("b.pdf", "Gross Margin", "70%", "Q2 2025", "none"),
        ("a.pdf", "Gross Margin", "70%", "Q2 2025", "pair")])
    assert graded.count() == cands.count()


def test_rule_extraction_picks_total_and_caveats(spark):
    aliases = spark.createDataFrame([
        ("Total Recognized Revenue", "recognized_revenue", 1, None), ("Revenue", "recognized_revenue", 6, None),
        ("Net Burn (Quarterly)", "monthly_net_burn", 5, "burn per quarter"), ("ARR", "arr", 2, None)],
        METRIC_ALIASES)
    # A made-up report: components above the stated total, a caveated label and a near-miss label.
    text = "\n".join(["Acme", "All amounts in Pound sterling", "KPI", "Q2 2025", "Revenue", "$1.0M",
                      "Total Recognized Revenue", "$3.0M", "Net Burn (Quarterly)", "($0.5M)", "ARR per Employee",
                      "$0.1M", "Commentary.", "Headcount closed the quarter at 1,250 employees."])
    rf = spark.createDataFrame([("Acme_Q2_2025.pdf", None, [text])], "source_file string, received_at timestamp, "
                               "pages array<string>")
    rows = sorted(tuple(r) for r in extract.rule_extraction(rf, aliases).collect())
    assert rows == [
        ("Acme_Q2_2025.pdf", "Acme", "Q2 2025", "GBP", "monthly_net_burn", "Net Burn (Quarterly)", "($0.5M)",
         "burn per quarter"),
        ("Acme_Q2_2025.pdf", "Acme", "Q2 2025", "GBP", "recognized_revenue", "Total Recognized Revenue", "$3.0M", "")]
    prose = extract.prose_metrics(rf, aliases).collect()
    assert [(r.canonical_metric, r.value_raw) for r in prose] == [("headcount", "1,250")]
    unmapped = {r.label_key for r in __import__("kpi_ledger.operators.marts", fromlist=["x"]).unmapped_labels(
        harvest.harvest_pairs(rf), aliases).collect()}
    assert unmapped == {"arr per employee"}


def test_snapshot_attribution_and_notes(spark):
    # A made-up snapshot page with two company tables and a rebrand line.
    text = "\n".join(["Portfolio Snapshot Q2 2025", "Zoba Labs", "Metric", "Q2 2025", "ARR", "$5M",
                      "Zoke", "Item", "Q2 2025", "ARR", "$2M",
                      "Formerly Zoka Networks; the company adopted its new name this quarter."])
    rf = spark.createDataFrame([("Portfolio_Snapshot_Q2_2025.pdf", None, [text])],
                               "source_file string, received_at timestamp, pages array<string>")
    got = sorted((r.table_no, r.company_name) for r in extract.attribute_companies(rf).collect())
    assert got == [(1, "Zoba Labs"), (2, "Zoke")]
    notes = {r.note_type: r.note for r in extract.detect_document_notes(rf).collect()}
    assert notes == {"entity_notes": "The company formerly reported as Zoka Networks now reports as a new name."}


def test_companies_of_snapshot_tables(spark):
    # Made-up snapshot of two companies, one table with a units line above it, and a company's own report.
    page = "Acme\nMetric\nQ1 2025\nARR\n$5M\nNotes follow.\nAll amounts in millions (USD)\nMetric\nQ1 2025\nARR\n$7M"
    files = spark.createDataFrame([("Portfolio_Snapshot_F12_Q1_2025.pdf", None, [page]), ("Beta_Q1_2025.pdf", None, [page])],
                                  "source_file string, received_at timestamp, pages array<string>")
    got = sorted((r.source_file[:4], r.company_name or "") for r in extract.attribute_companies(files).collect())
    assert got == [("Beta", "Beta"), ("Beta", "Beta"), ("Port", ""), ("Port", "Acme")]


def report(spark, name, *lines):
    return spark.createDataFrame([(name, None, ["\n".join(lines)])], "source_file string, received_at timestamp, "
                                 "pages array<string>")


PROSE_ALIASES = [("Revenue", "recognized_revenue", 6, None), ("Cash", "cash_balance", 3, None),
                 ("Gross Margin", "gross_margin", 2, None), ("EBITDA (Adj.)", "ebitda", 4, "adjusted figure"),
                 ("Headcount", "headcount", 3, None), ("Logo Churn", "logo_churn", 2, None), ("ARR", "arr", 2, None)]


def test_commentary_gives_the_current_figure_only(spark):
    # Made-up commentary; the table already holds ARR.
    files = report(spark, "Acme_Q2_2025.pdf", "Acme", "KPI", "Q2 2025", "ARR", "$5M",
                   "ARR reached $5M, up from $4M in Q1 2025.",
                   "Compared with $2.0M a year earlier, revenue was $3.1M. Deferred cash stood at $9M.",
                   "EBITDA (Adj.) grew 18% to ($0.4M).", "(1) Logo Churn is not tabled; it came to 3.5%.",
                   "Gross margin moved from 60% to 62% over the quarter.", "In Q2 2025 we counted 1,185 employees.")
    aliases = spark.createDataFrame(PROSE_ALIASES, METRIC_ALIASES)
    got = sorted((r.canonical_metric, r.value_raw) for r in extract.prose_metrics(files, aliases).collect())
    assert got == [("ebitda", "($0.4M)"), ("gross_margin", "62%"), ("headcount", "1,185"), ("logo_churn", "3.5%"),
                   ("recognized_revenue", "$3.1M")]


def test_structured_result_of_two_companies(spark):
    # Made-up snapshot: a table per company, then one line on both.
    files = report(spark, "Portfolio_Snapshot_F3_Q2_2025.pdf", "Portfolio Snapshot Q2 2025", "Acme", "KPI", "Q2 2025", "ARR",
                   "$5M", "Beta Labs", "All amounts in millions (USD)", "KPI", "Q2 2025", "ARR", "$7M",
                   "Cash reached $2M.", "Acme closed with headcount of 37, while Beta Labs reported headcount of 25.")
    aliases = spark.createDataFrame(PROSE_ALIASES, METRIC_ALIASES)
    row = extract.extract_structured(files, aliases).first()
    got = {c["company_name"]: {m["canonical_metric"]: m["value_raw"] for m in c["metrics"]}
           for c in json.loads(row.response)["companies"]}
    assert got == {"Acme": {"arr": "$5M", "headcount": "37"},
                   "Beta Labs": {"arr": "$7M", "cash_balance": "$2M", "headcount": "25"}}
    checked = extract.validate_extraction(spark.createDataFrame([(row.source_file, None, row.response)], EXTRACTION_RESULTS),
                                          [a[1] for a in PROSE_ALIASES]).first()
    assert (checked.status, checked.n_companies, checked.n_metrics) == ("valid", 2, 5)


def test_declared_changes(spark):
    # Made-up declarations.
    files = report(spark, "Acme_Group_Q2_2025.pdf", "Acme Group", "The group rebranded from Acme Data Ltd to Acme Group.",
                   "Acme Group is the legal successor of Old & Sons.", "(2) ARR has been redefined.")
    notes = {r.note_type: r.note for r in extract.detect_document_notes(files).collect()}
    assert notes == {"entity_notes": "The company formerly reported as Acme Data Ltd now reports as Acme Group.\n"
                                     "The company formerly reported as Old & Sons now reports as Acme Group.",
                     "definition_notes": "ARR has been redefined."}
