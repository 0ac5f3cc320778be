"""What sentences say of metrics. All reports are made up for the tests."""

import pytest

from kpi_ledger.operators import extract
from kpi_ledger.schemas import METRIC_ALIASES

ALIASES = [("ARR", "arr", 2, None), ("EBITDA", "ebitda", 2, None), ("EBITDA (Adj.)", "ebitda", 4, "adjusted figure"),
           ("Revenue", "recognized_revenue", 6, None), ("Gross Margin", "gross_margin", 2, None),
           ("Headcount", "headcount", 3, None), ("Cash", "cash_balance", 3, None),
           ("Cash incl. Restricted", "cash_balance", 5, "includes restricted cash"), ("Logo Churn", "logo_churn", 2, None)]

SENTENCES = {
    "ARR and EBITDA were $12M and $8M respectively.": {"arr": "$12M", "ebitda": "$8M"},
    "EBITDA was not disclosed; the board approved a $9M loan.": {},
    "We closed with $12M of ARR.": {"arr": "$12M"},
    "We report 5.2% for Logo Churn and ($2.8M) for EBITDA (Adj.).": {"logo_churn": "5.2%", "ebitda": "($2.8M)"},
    "At $7M, ARR was in line with the board's plan.": {"arr": "$7M"},
    "ARR of $9M compares with $8M in Q1 2025, Cash of $3M with $4M.": {"arr": "$9M", "cash_balance": "$3M"},
    "After $8M in Q1 2025, ARR reached $9M.": {"arr": "$9M"},
    "(1) ARR for the quarter: $9M; for Q1 2025: $8M.": {"arr": "$9M"},
    "(2) Cash is not tabled this quarter; it came to $5M.": {"cash_balance": "$5M"},
    "ARR was last measured in Q1 2025, at $8M.": {},
    "We aim for Gross Margin of 70% by the end of next year.": {},
    "Across the sector, Gross Margin averages 64%.": {},
    "In Q2 2025 ARR was $9M.": {"arr": "$9M"},
    "In Q1 2025 ARR was $8M.": {},
    "ARR grew 12% to $9M.": {"arr": "$9M"},
    "Cash moved from $4M to $3M over the quarter.": {"cash_balance": "$3M"},
    "We now hold $5M of Cash incl. Restricted. ARR was $9M.": {"cash_balance": "$5M", "arr": "$9M"},
    "The team grew by 2 to 85 employees.": {"headcount": "85"},
    "Headcount closed the quarter at 1,250 employees.": {"headcount": "1,250"},
    "Deferred revenue was $5M.": {},
    "Revenue growth was 12%.": {},
    "EBITDA was 14%.": {},
    "ARR, EBITDA and Cash were $9M and $8M.": {},
}


def reports(spark, texts):
    rows = [(f"{name}_Q2_2025.pdf", None, [text]) for name, text in texts]
    return spark.createDataFrame(rows, "source_file string, received_at timestamp, pages array<string>")


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame(ALIASES, METRIC_ALIASES)


def test_sentences(spark, aliases):
    texts = [(f"Acme{i}", f"Acme{i}\nAll amounts in millions (USD)\n{s}") for i, s in enumerate(SENTENCES)]
    got = {name: {} for name, _ in texts}
    for r in extract.prose_metrics(reports(spark, texts), aliases).collect():
        got[r.company_name][r.canonical_metric] = r.value_raw
    assert {s: got[f"Acme{i}"] for i, s in enumerate(SENTENCES)} == SENTENCES


def test_companies_of_a_snapshot(spark, aliases):
    table = "\nMetric\nQ2 2025\nRevenue\n$1.0M\n"
    text = f"Abel Labs{table}Abel Labs Ltd{table}Commentary.\nARR was $7M at Abel Labs Ltd and $6M at Abel Labs.\n" \
           "Abel Labs closed with Cash of $2M while Abel Labs Ltd reported Cash of $3M.\nEBITDA was $1M."
    got = {(r.company_name, r.canonical_metric, r.value_raw)
           for r in extract.prose_metrics(reports(spark, [("Portfolio_Snapshot", text)]), aliases).collect()}
    assert got == {("Abel Labs Ltd", "arr", "$7M"), ("Abel Labs", "arr", "$6M"), ("Abel Labs", "cash_balance", "$2M"),
                   ("Abel Labs Ltd", "cash_balance", "$3M"), ("Abel Labs Ltd", "ebitda", "$1M")}
