"""Corpus jobs: each takes a SparkSession and the folder of the input tables, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpi_ledger.llm import (
    license_scan,
    near_duplicates,
    packing,
    page_text,
    personal_data,
    quality_rules,
    repeated_text,
    sharding,
    source_mix,
    token_counts,
    vector_search,
)

SHARD_BYTES = 32 << 20

TOKENIZER = "word_bpe_49k.json"
QUERY_STEP = 50     # every so many vector ids, one is searched for


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures, host figures and verdict of every document, its source being its host."""
    judged = quality_rules.judge(_table(spark, folder, "documents"), ["doc_id"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "host", "host_docs", "host_rate", "host_rejected")


def _count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = personal_data.find(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    spans = F.col("findings")
    base = F.filter(spans, lambda s: s["order"] < len(personal_data.BASE_KINDS))
    counts = [_count_kind(spans, kind).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.as_text(base), 256).alias("base_sha256"),
                        personal_data.as_text(spans).alias("spans"),
                        F.array_max(F.transform(spans, lambda s: s["score"])).alias("top_score"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half epochs takes of every document."""
    mixed = source_mix.mix(_table(spark, folder, "documents"), ["doc_id"])
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "source", "copies")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document, none of over SHARD_BYTES unless it holds a single document."""
    return sharding.shard(_table(spark, folder, "documents"), ["doc_id"], SHARD_BYTES).select(
        "row.doc_id", "n_bytes", "shard", "depth", "shard_bytes", "shard_docs")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every tokenized document lies in the training sequences."""
    return packing.pack(_table(spark, folder, "documents"), _tokenizer_file())


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training sequence."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer_file(), packing.LENGTH)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and the one document of it to keep."""
    return near_duplicates.find(_table(spark, folder, "documents"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract(_table(spark, folder, "pages"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    return vector_search.neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)


def cut_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that occur more than once."""
    return repeated_text.cut(_table(spark, folder, "documents")).drop("kept")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, and where plain license names stand in it."""
    found = license_scan.scan(_table(spark, folder, "documents"), ["doc_id"])
    names = F.filter("places", lambda p: p["template"] < len(license_scan.NAMES))
    starts = F.transform(names, lambda p: p["start"].cast("long"))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select("row.doc_id", "n_words", F.size(names).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(names).alias("base_labels"), labels(F.col("places")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"))
