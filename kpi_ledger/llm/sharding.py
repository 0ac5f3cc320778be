"""Shard documents by extendible hashing: only buckets over their byte limit split on another hash bit."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpi_ledger.session import written

HASH_BITS = 64
ROW_BITS = 24       # the last bits tell rows of one key apart


def _prefix(bits: int | Column) -> Column:
    """The first ``bits`` bits of ``hash`` as a number; 0 for no bits."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("shiftrightunsigned", F.col("hash"), F.lit(HASH_BITS) - bits))


def _leaves(cells: DataFrame, first: int, last: int, limit: int) -> DataFrame:
    """For each cell (a bucket of ``last`` bits) the shallowest bucket holding it that fits the limit.

    A bucket fits when its bytes do, or when it holds a single document. Cells over the limit have
    no row.
    """
    depths = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("depth")
    bucket = F.call_function("shiftrightunsigned", F.col("cell"), F.lit(last) - F.col("depth"))
    above = cells.select("cell", "bytes", "docs", depths).withColumn("bucket", bucket)
    fits = (above.groupBy("depth", "bucket").agg(F.sum("bytes").alias("shard_bytes"), F.sum("docs").alias("shard_docs"))
            .filter((F.col("shard_bytes") <= limit) | (F.col("shard_docs") == 1) | (F.col("depth") == HASH_BITS)))
    return (above.select("cell", "depth", "bucket").join(fits, ["depth", "bucket"]).groupBy("cell")
            .agg(F.min(F.struct("depth", "bucket", "shard_bytes", "shard_docs")).alias("leaf")).select("cell", "leaf.*"))


def shard(docs: DataFrame, carry: Sequence[str], limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its shard: hash-prefix bits, depth, bytes and number of documents.

    ``row`` holds the columns ``carry``. The directory starts as one bucket; each bucket over
    ``limit`` UTF-8 bytes splits on the next bit of the key's hash, until every shard fits or holds a
    single document that alone is larger. A null text has no bytes. Rows that repeat a key differ in
    their last hash bits, so they can split too.

    The directory is worked out from byte counts per hash prefix, some bits deeper than an even
    spread needs. Should buckets at that depth still be too large, only their documents go on.
    """
    low = (1 << ROW_BITS) - 1
    mixed = F.xxhash64(F.col(f"`{key}`")).bitwiseAND(F.lit(~low)).bitwiseOR(
        F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(low)))
    rows = written(docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"),
                               F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)).cast("long").alias("n_bytes"),
                               mixed.alias("hash")), "sharding")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    step = max(1, math.ceil(math.log2(max(total / limit, 1)))) + 4
    first, done, rest = 0, [], rows
    while True:
        last = min(HASH_BITS, first + step)
        at = rest.withColumn("cell", _prefix(last))
        cells = at.groupBy("cell").agg(F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("docs"))
        leaves = written(_leaves(cells, first, last, limit), "directory")
        done.append(at.join(leaves, "cell"))
        over = cells.join(leaves, "cell", "left_anti").select("cell")
        if last == HASH_BITS or over.isEmpty():
            break
        rest = written(at.join(over, "cell", "left_semi").drop("cell"), "oversized")
        first = last + 1
    name = F.when(F.col("depth") == 0, "").otherwise(F.lpad(F.bin("bucket"), F.col("depth"), F.lit("0")))
    return reduce(DataFrame.unionByName, done).select(
        "row", "n_bytes", name.alias("shard"), F.col("depth"), "shard_bytes", "shard_docs")
