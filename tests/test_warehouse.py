"""Warehouse behaviour: incremental equals full, reloads change nothing, exports round-trip, streams."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from kpi_ledger.operators import extract, fact, harvest, marts, normalize, reconcile
from kpi_ledger.plans import runs
from kpi_ledger.plans.fact_store import FactStore
from kpi_ledger.plans.warehouse import Warehouse
from kpi_ledger.schemas import (DOCUMENT_NOTES, ENTITY_MAP, EXTRACTION_RESULTS, EXTRACTION_ROW_COLUMNS, RAW_EXTRACTIONS,
                                REPORT_FILES)
from kpi_ledger.session import written
from kpi_ledger.sources import csv_io, seeds
from kpi_ledger.sources.tables import Tables
from kpi_ledger.streaming.keyed_fact import start_keyed_fact
from kpi_ledger.streaming.raw_to_fact import start_raw_to_fact

UTC = dt.timezone.utc


def fresh(spark, name="wh"):
    return Warehouse(spark, tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp"))


def rows_of(df, cols):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.select(*cols).collect())


def non_null_keys(df):
    return df.filter(fact.key_not_null(df))


@pytest.mark.parametrize("cutoff", [dt.datetime(2025, 1, 1, tzinfo=UTC), dt.datetime(2023, 6, 1, tzinfo=UTC)])
def test_incremental_equals_full(spark, sf_small, cutoff):
    t = Tables(spark, sf_small)
    result = runs.replay_from_cutoff(fresh(spark), t.raw_extractions, t.entity_map, t.metric_dictionary, cutoff)
    full = fact.snapshot_fact(normalize.metric_observations(t.raw_extractions, t.entity_map))
    cols = fact.FACT_COLUMNS
    assert rows_of(non_null_keys(result.fact), cols) == rows_of(non_null_keys(full), cols)
    wh_marker = result.fact.agg(F.max("max_loaded_at")).first()[0]
    assert wh_marker is not None


def test_append_is_idempotent_and_skips_known_files(spark, sf_small):
    t = Tables(spark, sf_small)
    wh = fresh(spark)
    wh.seed_raw(t.raw_extractions, t.document_notes)
    validated = extract.validate_extraction(t.extraction_results, seeds.metric_names(t.metric_dictionary))
    graded = reconcile.reconcile_candidates(extract.flatten_metrics(validated), harvest.harvest_pairs(t.report_files))
    notes = extract.unpivot_notes(validated)
    batch = dt.datetime(2026, 2, 1, tzinfo=UTC)
    first = wh.append_new_files(graded, notes, batch).count()
    total = wh.raw().count()
    known = t.raw_extractions.select("source_file").distinct()
    assert wh.raw().filter(F.col("loaded_at") == F.lit(batch)).join(known, "source_file", "left_semi").count() == 0
    assert first > 0
    wh.append_new_files(graded, notes, batch)
    assert wh.raw().count() == total
    later = batch + dt.timedelta(days=30)
    assert wh.append_new_files(graded, notes, later).count() == 0
    audit = {r.table_name: (r.inserted, r.total) for r in wh.load_audit(batch).collect()}
    assert audit["raw_extractions"] == (first, total)


def test_csv_round_trip(spark):
    # Made-up rows with commas, quotes, line breaks, blanks at the ends and empty strings.
    rows = [("a.pdf", "Acme, Inc.", "Q2 2025", "USD", "arr", 'ARR "net"', " $5M ", "pair", "line1\nline2"),
            ("b.pdf", "Beta", "Q1 2025", "GBP", "headcount", "FTE", "40", "none", "")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EXTRACTION_ROW_COLUMNS))
    notes = spark.createDataFrame([("a.pdf", "entity_notes", "Renamed,\n\"twice\"")], "source_file string, "
                                  "note_type string, note string")
    out = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    back = runs.export_extractions(spark, df, notes, out)
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(expected, key=str)
    again = runs.export_extractions(spark, df, notes, out)
    assert again.count() == 2
    note_back = csv_io.read_csv(spark, f"{out}/document_notes", ["source_file", "note_type", "note"]).first()
    assert note_back.note == 'Renamed,\n"twice"'


def test_stream_in_several_epochs_builds_the_fact(spark, sf_small):
    t = Tables(spark, sf_small)
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    raw = t.raw_extractions
    # Split the raw table into three files by load time, arriving out of load order.
    bounds = [dt.datetime(2019, 1, 1, tzinfo=UTC), dt.datetime(2022, 1, 1, tzinfo=UTC),
              dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2030, 1, 1, tzinfo=UTC)]
    for i, (lo, hi) in enumerate([(bounds[1], bounds[2]), (bounds[0], bounds[1]), (bounds[2], bounds[3])]):
        part = raw.filter((F.col("loaded_at") >= F.lit(lo)) & (F.col("loaded_at") < F.lit(hi)))
        part.coalesce(1).write.mode("append").parquet(landing)
    wh = fresh(spark)
    q = start_raw_to_fact(spark, landing, wh, t.entity_map, wh.path("_cp"), max_files_per_trigger=1)
    q.awaitTermination()
    assert len(q.recentProgress) >= 3
    full = fact.snapshot_fact(normalize.metric_observations(raw, t.entity_map))
    cols = fact.FACT_COLUMNS
    assert rows_of(non_null_keys(wh.fact()), cols) == rows_of(non_null_keys(full), cols)
    # A restarted stream finds nothing new and changes nothing.
    q2 = start_raw_to_fact(spark, landing, wh, t.entity_map, wh.path("_cp"), max_files_per_trigger=1)
    q2.awaitTermination()
    assert wh.raw().count() == raw.count()


def test_stream_with_running_aggregates_builds_the_fact(spark, sf_small):
    t = Tables(spark, sf_small)
    landing, root = (tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp") for name in ("landing", "keyed"))
    store = FactStore(spark, root)
    part = F.pmod(F.xxhash64("source_file", "canonical_metric"), F.lit(3))

    def run(entity_map=t.entity_map):
        start_keyed_fact(spark, landing, store, entity_map, f"{root}/_checkpoint", max_files_per_trigger=1).awaitTermination()
        return rows_of(store.read(), fact.FACT_COLUMNS)

    # Two files, then a stop, then a third one: keys get rows from all of them.
    for parts in ([0, 1], [2]):
        for i in parts:
            t.raw_extractions.filter(part == i).coalesce(1).write.mode("append").parquet(landing)
        so_far = normalize.metric_observations(t.raw_extractions.filter(part <= parts[-1]), t.entity_map)
        assert run() == rows_of(fact.snapshot_fact(non_null_keys(so_far)), fact.FACT_COLUMNS)
    state, rows = store.state(), rows_of(store.read(), fact.FACT_COLUMNS)
    assert run() == rows and store.state() == state       # nothing new
    store.merge(store.read().limit(5), "again", state.entity_map_fingerprint)
    assert rows_of(store.read(), fact.FACT_COLUMNS) == rows
    with pytest.raises(ValueError, match="entity map"):
        run(t.entity_map.limit(1))


def test_no_notes_needed_for_seed(spark, sf_small):
    t = Tables(spark, sf_small)
    wh = fresh(spark)
    wh.seed_raw(t.raw_extractions.limit(0), spark.createDataFrame([], DOCUMENT_NOTES))
    assert wh.raw().count() == 0


def test_readers_see_the_old_fact_or_the_new_one(spark, sf_small):
    t = Tables(spark, sf_small)
    wh = fresh(spark)
    before = F.col("loaded_at") < F.lit(dt.datetime(2025, 1, 1, tzinfo=UTC))
    wh.seed_raw(t.raw_extractions.filter(before))
    wh.build_fact(wh.raw(), t.entity_map)
    started, old = wh.fact(), rows_of(wh.fact(), fact.FACT_COLUMNS)
    wh.seed_raw(t.raw_extractions.filter(~before))
    observations = normalize.metric_observations(wh.raw(), t.entity_map)
    rows, _ = wh.updated_quarters(observations, fact.touched_keys(observations, wh.facts.state().high_water_mark))
    wh.facts.write(rows)
    # A run that stops here, with all its files written, has changed nothing.
    assert rows_of(wh.fact(), fact.FACT_COLUMNS) == old
    wh.build_fact(wh.raw(), t.entity_map)
    full = fact.snapshot_fact(observations)
    assert rows_of(non_null_keys(wh.fact()), fact.FACT_COLUMNS) == rows_of(non_null_keys(full), fact.FACT_COLUMNS)
    # A query that was planned before the switch still reads the old fact, whole.
    assert rows_of(started, fact.FACT_COLUMNS) == old


def test_every_load_reaches_the_fact_whatever_its_stamp(spark, sf_small):
    t = Tables(spark, sf_small)
    stamp = dt.datetime(2026, 2, 1, tzinfo=UTC)
    rows = written(t.raw_extractions.withColumn("loaded_at", F.lit(stamp)), "rows")
    part = F.pmod(F.xxhash64("source_file"), F.lit(3))
    wh = fresh(spark)
    for i, moved in enumerate([0, 0, -400]):     # twice the same stamp, then an older one
        wh.seed_raw(rows.filter(part == i).withColumn("loaded_at", F.lit(stamp + dt.timedelta(days=moved))))
        assert wh.build_fact(wh.raw(), t.entity_map) == (i == 0)
        full = fact.snapshot_fact(normalize.metric_observations(wh.raw(), t.entity_map))
        assert rows_of(non_null_keys(wh.fact()), fact.FACT_COLUMNS) == rows_of(non_null_keys(full), fact.FACT_COLUMNS)
    state = wh.facts.state()
    wh.build_fact(wh.raw(), t.entity_map)
    assert wh.facts.state() == state             # nothing waits


def test_incremental_build_from_an_empty_fact(spark, sf_small):
    t = Tables(spark, sf_small)
    result = runs.replay_from_cutoff(fresh(spark), t.raw_extractions, t.entity_map, t.metric_dictionary,
                                     dt.datetime(1990, 1, 1, tzinfo=UTC))
    full = fact.snapshot_fact(normalize.metric_observations(t.raw_extractions, t.entity_map))
    assert non_null_keys(result.fact).count() == non_null_keys(full).count()


def test_loads_with_one_stamp_keep_each_other(spark):
    # Made-up rows of two files.
    stamp = dt.datetime(2026, 2, 1, tzinfo=UTC)
    wh = fresh(spark)
    none = spark.createDataFrame([], DOCUMENT_NOTES)
    loads = [spark.createDataFrame([(f, "Acme", "Q2 2025", "USD", "arr", "ARR", "$5M", "pair", None)],
                                   ", ".join(f"{c} string" for c in EXTRACTION_ROW_COLUMNS)) for f in ("a.pdf", "b.pdf")]
    for rows in (*loads, loads[0], loads[1]):
        assert wh.append_new_files(rows, none, stamp).count() == 1
    assert sorted(r.source_file for r in wh.raw().collect()) == ["a.pdf", "b.pdf"]
    assert wh.load_audit(stamp).first()["inserted"] == 2


def test_rows_of_many_stamps_are_one_load(spark):
    # Made-up rows of one file, each with a stamp of its own.
    rows = spark.createDataFrame([("a.pdf", "Acme", "Q2 2025", "USD", "arr", "ARR", f"${i}M", "pair", None,
                                   dt.datetime(2025, 5, 1 + i, tzinfo=UTC)) for i in range(9)], RAW_EXTRACTIONS)
    wh = fresh(spark)
    for _ in range(2):      # the same rows replace themselves
        wh.seed_raw(rows)
        assert len(wh.loads()) == 1
        assert wh.raw().count() == 9
    wh.seed_raw(rows.withColumn("loaded_at", F.lit(dt.datetime(2026, 2, 1, tzinfo=UTC))))
    assert len(wh.loads()) == 2
    assert wh.raw().count() == 18


def test_rows_to_append_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def name(i):
        seen.add(1)
        return f"{i}.pdf"

    columns = [F.lit("x").alias(c) for c in EXTRACTION_ROW_COLUMNS if c != "source_file"]
    graded = spark.range(20).select(name("id").alias("source_file"), *columns)
    notes = spark.createDataFrame([], DOCUMENT_NOTES)
    assert fresh(spark).append_new_files(graded, notes, dt.datetime(2026, 2, 1, tzinfo=UTC)).count() == 20
    assert seen.value == 20


def acme_response(**values):
    """A response for Acme, Q1 2025, made up for the test: metric name to value."""
    metrics = [{"canonical_metric": m, "period": "Q1 2025", "reported_label": m.upper(), "value_raw": v, "notes": ""}
               for m, v in values.items()]
    return json.dumps({"companies": [{"company_name": "Acme", "period": "Q1 2025", "currency": "USD", "metrics": metrics}],
                       "entity_notes": None, "definition_notes": None})


def test_corrections_replace_rows_of_changed_files(spark, sf_small):
    t = Tables(spark, sf_small)
    entity_map = spark.createDataFrame([], ENTITY_MAP)
    first, later = dt.datetime(2025, 5, 1, tzinfo=UTC), dt.datetime(2026, 2, 1, tzinfo=UTC)
    names = ["Acme_Q1_2025.pdf", "Same_Q1_2025.pdf", "Gone_Q4_2024.pdf"]
    loaded = [(names[0], "Acme", "Q1 2025", "USD", "arr", "ARR", "$5M", "pair", None, first),
              (names[0], "Acme", "Q1 2025", "USD", "ebitda", "EBITDA", "$1M", "none", None, first),
              (names[1], "Acme", "Q1 2025", "USD", "headcount", "HEADCOUNT", "9", "none", None, first),
              (names[2], "Acme", None, "USD", "arr", "ARR", "$4M", "none", None, first)]
    pages = ["Acme\nKPI\nQ1 2025\nARR\n$6M"]
    files = spark.createDataFrame([(n, first, pages) for n in names], REPORT_FILES)
    results = spark.createDataFrame([(names[0], first, acme_response(arr="$6M")), (names[1], first, acme_response(headcount="9")),
                                     (names[2], first, acme_response())], EXTRACTION_RESULTS)
    wh = fresh(spark)
    wh.seed_raw(spark.createDataFrame(loaded, RAW_EXTRACTIONS))
    wh.build_fact(wh.raw(), entity_map)
    expected = [("arr", "$6M", "pair", later), ("headcount", "9", "none", first)]
    for _ in range(2):
        done = runs.correct_loaded_files(wh, files, results, entity_map, t.metric_dictionary, later)
        got = sorted((r.canonical_metric, r.value_raw, r.verification, r.max_loaded_at.astimezone(UTC))
                     for r in done.fact.collect())
        assert got == expected
        assert wh.raw().count() == 2
    assert wh.spark.read.parquet(wh.path("stale_files")).count() == 0
    # A load that shares its stamp with the correction still reaches the fact.
    wh.seed_raw(spark.createDataFrame([("New_Q1_2025.pdf", "New", "Q1 2025", "USD", "arr", "ARR", "$2M", "pair", None, later)],
                                      RAW_EXTRACTIONS))
    wh.build_fact(wh.raw(), entity_map)
    assert sorted(r.value_raw for r in wh.fact().collect()) == ["$2M", "$6M", "9"]


def test_marts_kept_from_summaries_equal_full_ones(spark, sf_small):
    t = Tables(spark, sf_small)
    wh = fresh(spark)
    part = F.pmod(F.xxhash64("source_file"), F.lit(3))

    def check(entity_map=t.entity_map):
        wh.build_fact(wh.raw(), entity_map)
        companies = marts.dim_company(normalize.typed_extractions(wh.raw(), entity_map))
        for kept, full in ((wh.company_dimension(entity_map), companies), (wh.review_pivot(), marts.metric_pivot(wh.fact()))):
            assert kept.columns == full.columns and rows_of(kept, full.columns) == rows_of(full, full.columns)

    def correct(rows, *files):
        wh.replace_files(spark.createDataFrame([(f,) for f in files], "source_file string"), rows, t.entity_map)

    wh.seed_raw(t.raw_extractions.filter(part == 0))
    check()
    wh.seed_raw(t.raw_extractions.filter(part == 1))
    check()
    # Corrections: one file gets rows of another one's company, a second one loses all rows, then the first is restored.
    first, second = (r[0] for r in wh.raw().select("source_file").distinct().orderBy("source_file").limit(2).collect())
    own = written(wh.raw().filter(F.col("source_file") == first), "own")
    correct(own.withColumn("company_name", F.lit("Made-up Ltd")).withColumn("currency", F.lit("GBP")), first, second)
    assert wh.company_dimension(t.entity_map).filter("canonical_company = 'Made-up Ltd'").count() == 1
    check()
    correct(own, first)
    check()
    wh.seed_raw(t.raw_extractions.filter(part == 2))
    check()
    check(t.entity_map.limit(1))


def test_folder_of_reports_to_review(spark, sf_small, tmp_path):
    t = Tables(spark, sf_small)
    # Made-up reports, one of them not readable as text.
    (tmp_path / "Acme_Q1_2025.pdf").write_text("Acme\nKPI\nQ1 2025\nARR\n$5M\nHeadcount stood at 12 against 11 a year earlier.")
    (tmp_path / "Broken_Q1_2025.pdf").write_bytes(b"\xff")
    (tmp_path / "notes.txt").write_text("Beta\nKPI\nQ1 2025\nARR\n$5M")
    wh = fresh(spark)
    for _ in range(2):
        result = runs.report_folder_to_review(wh, str(tmp_path), spark.createDataFrame([], ENTITY_MAP), t.metric_dictionary,
                                              t.metric_aliases, dt.datetime(2026, 2, 1, tzinfo=UTC))
        got = [(r.canonical_company, r.period, r.arr_m, r.headcount, r.unverified_count) for r in result.pivot.collect()]
        assert got == [("Acme", "Q1 2025", 5.0, 12.0, 1)]
        assert wh.raw().count() == 2
    assert [r.source_file for r in spark.read.parquet(wh.path("rejected_files")).collect()] == ["Broken_Q1_2025.pdf"]
