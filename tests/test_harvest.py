"""The harvester against worked cases, and properties that hold for any document."""

import os

import pytest
from pyspark.sql import functions as F

from kpi_ledger.operators import harvest
from kpi_ledger.sources.tables import read_table

SCHEMA = "source_file string, received_at timestamp, pages array<string>"


def files(spark, rows):
    return spark.createDataFrame([(n, None, p) for n, p in rows], SCHEMA)


def triples(spark, name, lines):
    df = files(spark, [(name, ["\n".join(lines)])])
    return [(r.label_raw, r.value_raw, r.period) for r in harvest.harvest_pairs(df).orderBy("value_line").collect()]


LONG = "x" * 60
HAND_CASES = [
    (["Metric", "Q2 2025", "Q1 2025", "ARR", "$5M", "$4M"], [("ARR", "$5M", "Q2 2025"), ("ARR", "$4M", "Q1 2025")]),
    (["FTE", "40"], [("FTE", "40", "Q2 2025")]),
    (["Q1 2025", "Q4 2024", "FTE", "40"], [("FTE", "40", "Q1 2025")]),
    (["Q1 2025", "Leads", "12", "$3M"], [("Leads", "12", "Q2 2025")]),
    (["Q1 2025", "KPI", "FTE", "40"], [("FTE", "40", "Q1 2025")]),
    (["Q1 2025", "KPI", "7", "FTE", "40"], [("FTE", "40", "Q2 2025")]),
    (["FTE", "Q1 2025", "40"], [("FTE", "40", "Q1 2025")]),
    (["FTE", "40", "Q1 2025", "38"], [("FTE", "40", "Q2 2025")]),
    (["Q2 2025", "Q1 2025", "ARR", "N/A", "$4M"], [("N/A", "$4M", "Q2 2025")]),
    ([LONG, "40"], []),
    ([LONG[:59], "40"], [(LONG[:59], "40", "Q2 2025")]),
]


@pytest.mark.parametrize("lines,expected", HAND_CASES)
def test_hand_cases(spark, lines, expected):
    assert triples(spark, "Acme_Q2_2025.pdf", lines) == expected


def test_line_kinds(spark):
    # Made-up cells covering both patterns' edges.
    cells = ["2025", "(1)", ",", "£4.7M", "$(0.5)M", ".5%", "N/A", "q2 2024", "Q2 2024", "+25 bps", "($1,200.5M)"]
    df = files(spark, [("A_Q1_2024.pdf", ["\n".join(cells)])])
    got = {r.line: r.kind for r in harvest.classify_lines(df).collect()}
    assert got == {"2025": "value", "(1)": "value", ",": "value", "£4.7M": "text", "$(0.5)M": "text", ".5%": "text",
                   "N/A": "text", "q2 2024": "text", "Q2 2024": "period", "+25 bps": "value", "($1,200.5M)": "value"}


def test_line_splitting_and_stripping(spark):
    # Made-up page text with CRLF, vertical tab, separators, no-break spaces and blank pages.
    pages = ["a\r\nb\x0bc\x1cd e", "", "  f  \x1f", "g\x85h"]
    df = files(spark, [("X_Q1_2024.pdf", pages)])
    got = [r.line for r in harvest.document_lines(df).orderBy("line_no").collect()]
    assert got == ["a", "b", "c", "d", "e", "f", "g", "h"]
    text = harvest.document_text(df).first()
    assert text.text == "\n".join(pages) and text.n_pages == 4


def test_undecodable_file(spark):
    df = files(spark, [("Bad_Q1_2024.pdf", None), ("Ok_Q1_2024.pdf", ["KPI\nARR\n$1M"])])
    counts = {r.source_file: r.n_pairs for r in harvest.harvest_counts(df).collect()}
    assert counts == {"Bad_Q1_2024.pdf": 0, "Ok_Q1_2024.pdf": 1}
    assert harvest.document_text(df).filter(F.col("text").isNull()).count() == 1


def test_file_names(spark):
    names = ["Zoba_Labs_Q2_2024.pdf", "Portfolio_Snapshot_Q1_2025.pdf", "Portfolio_Snapshot_F12_Q1_2025.pdf",
             "Zoba_Labs_Q2_2024 (1).pdf", "scan_zoba_labs_q2_2024.pdf", "Zoba_Labs_Q2_2024.PDF", "A_Q2-2024.pdf"]
    df = files(spark, [(n, []) for n in names])
    got = {r.source_file: (r.file_company, r.file_period) for r in harvest.file_metadata(df).collect()}
    assert got == {
        "Zoba_Labs_Q2_2024.pdf": ("Zoba Labs", "Q2 2024"),
        "Portfolio_Snapshot_Q1_2025.pdf": (None, "Q1 2025"),
        "Portfolio_Snapshot_F12_Q1_2025.pdf": ("Portfolio Snapshot F12", "Q1 2025"),
        "Zoba_Labs_Q2_2024 (1).pdf": (None, None),
        "scan_zoba_labs_q2_2024.pdf": (None, None),
        "Zoba_Labs_Q2_2024.PDF": (None, None),
        "A_Q2-2024.pdf": (None, None),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pairs_use_each_value_once_and_keep_cells_verbatim(spark, data_root, folder):
    files_read = read_table(spark, os.path.join(data_root, folder), "report_files")
    pairs = harvest.harvest_pairs(files_read)
    assert pairs.count() > 0
    assert pairs.groupBy("source_file", "value_line").count().filter("count > 1").isEmpty()
    values = harvest.classify_lines(files_read).filter("kind = 'value'").select(
        "source_file", F.col("line_no").alias("value_line"), F.col("line").alias("value_raw"))
    assert pairs.join(values, ["source_file", "value_line", "value_raw"], "left_anti").isEmpty()
    assert pairs.filter(~F.col("period").rlike("^Q[1-4] [0-9]{4}$") & (F.col("period") != "unknown")).isEmpty()


def test_runs_cover_every_line(spark, data_root):
    rf = read_table(spark, os.path.join(data_root, "sf0.001"), "report_files")
    runs = harvest.line_runs(rf)
    lines = harvest.document_lines(rf)
    assert runs.agg(F.sum("n_lines")).first()[0] == lines.count()
    from pyspark.sql import Window
    w = Window.partitionBy("source_file").orderBy("run_no")
    same_kind = runs.withColumn("prev", F.lag("kind").over(w)).filter(F.col("prev") == F.col("kind")).count()
    assert same_kind == 0
