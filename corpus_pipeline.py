"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, sf_dir) and works on all that the one before it kept. All but the last
return the columns of the documents table; ``run`` writes each result as Parquet and reads it again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpi_ledger.llm import near_duplicates, packing, personal_data, quality_rules, source_mix
from kpi_ledger.llm.jobs import TOKENIZER
from kpi_ledger.session import written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose source fails them as a whole."""
    return quality_rules.judge(docs, docs.columns).filter("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates, also where document ids repeat or are missing."""
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    dropped = written(near_duplicates.find(rows, key="_row").filter("NOT kept").select("_row"), "dropped")
    if dropped.count() <= near_duplicates.SMALL:
        dropped = F.broadcast(dropped)
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of each finding in its place; the stated length follows the new text."""
    found = personal_data.find(docs, into="_findings")
    text = personal_data.redact(F.col("text"), F.col("_findings"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each document as often as the mix of sources takes it."""
    mixed = source_mix.mix(docs, docs.columns).filter("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and place the tokenized documents in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
