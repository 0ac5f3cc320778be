"""Typing rules and fact precedence on hand cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpi_ledger.functions import values
from kpi_ledger.operators import fact, normalize
from kpi_ledger.schemas import ENTITY_MAP, RAW_EXTRACTIONS

TYPING = [("$2.5M", "currency_m", 2.5), ("($0.4M)", "currency_m", -0.4), ("$1.5B", "currency_m", 1500.0),
          ("$700k", "currency_m", 0.7), ("-3.5%", "pct", -3.5), (".5%", "pct", 5.0), ("£4.7M", "currency_m", 4.7),
          ("+25bps", "bps", 25.0), ("3.1x", "ratio_x", 3.1), ("2,310", "count", 2310.0), ("$1,200", "count", 1200.0),
          ("8.4m", "count", 8.4), ("$-1.2M", "currency_m", 1.2), ("N/A", "count", None), ("(£70k)", "currency_m", -0.07),
          ("$5M )", "count", 5.0), (None, "count", None)]


def test_value_typing(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in TYPING], "v string")
    got = [(r.unit, r.num) for r in df.select(values.value_unit(F.col("v")).alias("unit"),
                                              values.value_number(F.col("v")).alias("num")).collect()]
    assert got == [(u, n) for _, u, n in TYPING]


T = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)


def raw(spark, rows):
    full = [(f, "Acme", p, "USD", "arr", "ARR", v, ver, None, T) for f, p, v, ver in rows]
    return spark.createDataFrame(full, RAW_EXTRACTIONS)


OWN, PRIOR, SNAP = "Acme_Q2_2024.pdf", "Acme_Q3_2024.pdf", "Portfolio_Snapshot_Q2_2024.pdf"
FACT_CASES = [
    ([(OWN, "5")], "own_report", 1, True, False),
    ([(OWN, "5"), (SNAP, "5")], "own_report", 2, True, False),
    ([(OWN, "5"), (SNAP, "6")], "own_report", 2, False, False),
    ([(OWN, "5"), (PRIOR, "4")], "own_report", 2, False, True),
    ([(PRIOR, "4"), (SNAP, "6")], "prior_column", 2, False, True),
    ([(OWN, "5"), (PRIOR, "5"), (SNAP, "6")], "own_report", 3, False, True),
    ([(SNAP, "6")], "snapshot", 1, True, False),
]


@pytest.mark.parametrize("obs,winner,n,agrees,restated", FACT_CASES)
def test_fact_precedence(spark, obs, winner, n, agrees, restated):
    rows = raw(spark, [(f, "Q2 2024", v, "none" if f == OWN else "pair") for f, v in obs])
    em = spark.createDataFrame([], ENTITY_MAP)
    row = fact.snapshot_fact(normalize.metric_observations(rows, em)).first()
    assert (row.provenance, row.n_sources, row.cross_source_agrees, row.possible_restatement) == (
        winner, n, agrees, restated)
    assert row.metric_key == "Acme|Q2 2024|arr"


def test_fact_is_order_independent(spark):
    rows = raw(spark, [(OWN, "Q2 2024", "5", "pair"), (OWN, "Q2 2024", "5", "pair"), (SNAP, "Q2 2024", "6", "pair"),
                       (PRIOR, None, "7", "pair")])
    em = spark.createDataFrame([("Acme", "Acme Corp")], ENTITY_MAP)
    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    a = sorted(map(tuple, fact.snapshot_fact(normalize.metric_observations(rows, em)).collect()), key=key)
    b = sorted(map(tuple, fact.snapshot_fact(normalize.metric_observations(rows.repartition(3).orderBy(
        F.rand(7)), em)).collect()), key=key)
    assert a == b
    assert sum(r[15] for r in a) == 4
    assert {r[0] for r in a} == {"Acme Corp"}
    assert [r for r in a if r[1] is None][0][-1] is None
