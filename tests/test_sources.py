"""Report-file listing and decoding, the model hook, and tables of random size."""

import json
import os
import random
import tempfile

from pyspark.sql import functions as F

from kpi_ledger.operators import extract, harvest
from kpi_ledger.sources import documents


def test_list_and_decode_report_files(spark):
    folder = tempfile.mkdtemp(prefix="reports-", dir="/tmp")
    # Made-up report files: two pages separated by a form feed, an undecodable file, a non-pdf.
    with open(os.path.join(folder, "Acme_Q2_2025.pdf"), "wb") as fh:
        fh.write("KPI\nQ2 2025\nARR\n$5M\f\nCommentary".encode())
    with open(os.path.join(folder, "Broken_Q2_2025.pdf"), "wb") as fh:
        fh.write(b"\xff\xfe\xfa")
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("ignored")
    os.makedirs(os.path.join(folder, "sub"))
    with open(os.path.join(folder, "sub", "Deep_Q1_2025.pdf"), "w") as fh:
        fh.write("ignored")
    files = documents.list_report_files(spark, folder)
    decoded = documents.decode_report_files(files)
    got = {r.source_file: r.pages for r in decoded.collect()}
    assert got == {"Acme_Q2_2025.pdf": ["KPI\nQ2 2025\nARR\n$5M", "\nCommentary"], "Broken_Q2_2025.pdf": None}
    pairs = harvest.harvest_pairs(decoded).collect()
    assert [(p.label_raw, p.value_raw, p.period) for p in pairs] == [("ARR", "$5M", "Q2 2025")]
    numbered = sorted((r.file_no, r.source_file) for r in documents.scan_documents(decoded).collect())
    assert numbered == [(1, "Acme_Q2_2025.pdf"), (2, "Broken_Q2_2025.pdf")]


def test_small_files_share_a_decoder(spark):
    cores = spark.sparkContext.defaultParallelism
    files = spark.range(0, 40 * cores, 1, 20 * cores).select(
        F.concat("id", F.lit(".pdf")).alias("source_file"), F.current_timestamp().alias("received_at"),
        F.encode(F.lit("ARR"), "utf-8").alias("content"))
    decoded = documents.decode_report_files(files)
    parts = decoded.select(F.spark_partition_id().alias("part"), "pages").collect()
    assert [r.pages for r in parts] == [["ARR"]] * (40 * cores)
    assert len({r.part for r in parts}) <= 4 * cores


def test_model_extraction_keeps_failures_per_document(spark):
    docs = spark.createDataFrame([("a.pdf", "ARR $5M"), ("b.pdf", "boom"), ("c.pdf", None)],
                                 "source_file string, text string")

    def make_client():
        def call(name, text):
            if text == "boom":
                raise RuntimeError("model unavailable")
            return json.dumps({"companies": [], "entity_notes": None, "definition_notes": None})
        return call

    out = {r.source_file: r for r in extract.model_extraction(docs, make_client).collect()}
    assert set(out) == {"a.pdf", "b.pdf"}
    assert out["a.pdf"].error is None and json.loads(out["a.pdf"].response)["companies"] == []
    assert out["b.pdf"].response is None and "model unavailable" in out["b.pdf"].error


def test_random_tables_are_harvested_cell_by_cell(spark):
    # Made-up reports: tables of one or two quarter columns, with prose around them.
    rng = random.Random(11)
    rows, expected = [], []
    for i in range(200):
        name, quarters = f"C{i}_Q2_2025.pdf", ["Q2 2025", "Q1 2025"][:rng.randint(1, 2)]
        lines = ["Trading was in line with the plan."] * rng.randint(0, 2) + ["Metric", *quarters]
        for k in range(rng.randint(1, 6)):
            values = [f"${rng.randint(1, 99)}M" for _ in quarters]
            lines += [f"Label {k}", *values]
            expected += [(name, f"Label {k}", v, q) for v, q in zip(values, quarters)]
        rows.append((name, None, ["\n".join(lines)]))
    df = spark.createDataFrame(rows, "source_file string, received_at timestamp, pages array<string>")
    pairs = harvest.harvest_pairs(df).select("source_file", "label_raw", "value_raw", "period")
    assert sorted(map(tuple, pairs.collect())) == sorted(expected)
    assert harvest.harvest_counts(df).agg(F.sum("n_pairs")).first()[0] == len(expected)
