"""Whitening against plain numpy."""

import numpy as np
from pyspark.sql import functions as F

from kpi_ledger.llm import whitening

SCHEMA = "vec_id long, v array<double>, row string"


def plain(vectors):
    x = np.array(vectors, dtype=float)
    x -= x.mean(0)
    values, axes = np.linalg.eigh(x.T @ x / len(x))
    return x @ axes[:, ::-1] / np.sqrt(values[::-1]), values[::-1] / values.sum()


def rows_of(frame, length):
    found = {}
    for r in frame.collect():
        if r.row.length == length:
            found.setdefault(r.row.vec_id, {})[r.component] = r
    return found


def test_vectors_copies_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    made = (rng.normal(size=(60, 3)) * [9, 4, 2] @ np.linalg.qr(rng.normal(size=(3, 3)))[0]).tolist()
    vectors = made + [made[0]] * 40      # two fifths of all rows are copies
    odd = [None, [1.0, None, 2.0], [1.0, float("nan"), 0.0], [float("inf"), 0.0, 0.0], [], [1.0, 2.0], [1.0, 2.0]]
    frame = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors + odd)], SCHEMA)
    fixed = whitening.fixed_point(frame, "v", 64).withColumn("length", F.size("v")).withColumn(
        "v", F.transform("v", lambda c: c + 10 ** 6))
    result = whitening.whiten(fixed, ["vec_id", "length"], "v")
    got = rows_of(result, 3)
    assert len(got) == 100 and not rows_of(result, 2)      # equal vectors have no direction to whiten

    x = np.floor(np.array(vectors) * 64).astype(int) + 10 ** 6
    white, explained = plain(x)
    for component in (1, 2, 3):
        mine = np.array([got[i][component].whitened for i in range(100)])
        sign = np.sign(mine @ white[:, component - 1])
        assert np.allclose(mine * sign, white[:, component - 1], atol=1e-9)
        assert np.isclose(got[0][component].explained, explained[component - 1])
    away = ((100 * x - x.sum(0)) ** 2).sum(1)
    assert [got[i][1].deviation for i in range(100)] == away.tolist()
    assert got[7][2].n == 100 and got[7][2].identity_error < 1e-9


def test_copies_may_count_once(spark):
    rows = [(0, [0.0, 0.0], ""), (1, [4.0, 1.0], ""), (2, [1.0, 5.0], ""), (3, [1.0, 5.0], "")]
    frame = whitening.fixed_point(spark.createDataFrame(rows, SCHEMA), "v", 1)
    got = {(r.row.vec_id, r.component): r for r in whitening.whiten(frame, ["vec_id"], "v", 1, count_copies=False).collect()}
    assert len(got) == 4 and got[3, 1].n == 3
    assert got[2, 1].whitened == got[3, 1].whitened
    assert np.isclose(sum(got[i, 1].whitened ** 2 for i in range(3)) / 3, 1)


def test_empty_table(spark):
    frame = whitening.fixed_point(spark.createDataFrame([], SCHEMA), "v", 64)
    assert whitening.whiten(frame, ["vec_id"], "v").count() == 0
