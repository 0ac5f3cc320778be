"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["report_files", "extraction_results", "raw_extractions", "document_notes", "entity_map",
          "metric_dictionary", "metric_aliases"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if hasattr(v, "as_tuple"):  # Decimal
        return ("f", round(float(v), 9))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l",) + tuple(_norm(x) for x in v)
    return ("s", str(v))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, folder: str, sql: str, ordered: bool = False):
    cols, expected = duck(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_rows(spark_df)]
    want = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        got, want = sorted(got), sorted(want)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
