"""Near-duplicate documents by b-bit MinHash, every link confirmed on the full shingle sets.

Documents with equal sets form one class from the start. Each class has 128 minima. Bands of four
propose classes that may be alike, and the low bits of the minima, packed into 64 bytes, tell how alike
they are: two unlike minima agree in four bits once in sixteen times, which the estimate takes off.
What may reach the threshold is counted exactly.

Classes that share bands are compared in blocks. A block holds the classes that gather around the same
hub, the class that shares most with others, or around the hub of that hub; large clusters are cut into parts that meet pairwise. So no
pair of documents ever becomes a row: a block returns only the links that hold it together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpi_ledger.llm.components import components
from kpi_ledger.llm.shingles import mix, shingles
from kpi_ledger.session import written

HASHES, ROWS, BITS = 128, 4, 4      # at 75 % similarity, all 32 bands miss once in 200,000 pairs
SLACK = 0.2                         # five standard deviations of the estimate
PART = 1024                         # classes per part of a block
CLIMBS = 3                          # a hub may have a hub of its own; each climb doubles the steps followed
SLICE = 256                         # rows whose texts a Python worker holds at once
SMALL = 2_000_000                   # up to so many ids (16 MB) are sent to every executor

_random = np.random.default_rng(7)
_FACTOR = _random.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32) | np.uint32(1)
_SHIFT = _random.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32)
_LOW_BITS = np.uint64(0x1111111111111111)


def minima(hashes: np.ndarray) -> np.ndarray:
    """The HASHES minima of a shingle set, taken over slices so that long texts need little memory."""
    x = (hashes >> np.uint64(32)).astype(np.uint32)
    return np.min([(_FACTOR * x[i:i + 4096] + _SHIFT).min(1) for i in range(0, len(x), 4096)], 0)


def packed(least: np.ndarray) -> bytes:
    """The low BITS bits of each minimum, two to a byte."""
    low = (least & np.uint32((1 << BITS) - 1)).astype(np.uint8)
    return (low[::2] << 4 | low[1::2]).tobytes()


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of a packed signature to others, corrected for bits that agree by chance."""
    unlike = one ^ others
    unlike = (unlike | unlike >> np.uint64(1) | unlike >> np.uint64(2) | unlike >> np.uint64(3)) & _LOW_BITS
    agree = 1 - np.bitwise_count(unlike).sum(1, dtype=np.int64) / HASHES
    chance = 2.0 ** -BITS
    return (agree - chance) / (1 - chance)


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices, so that few texts and what is made of them are held at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield batch.slice(start, SLICE)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_shingles", "sum", "xor", "signature", "bands"]
    band_number = np.arange(HASHES // ROWS, dtype=np.uint64)
    for batch in _few_rows(batches):
        rows = []
        for text in batch.column(1).to_pylist():
            found = shingles((text or "").encode())
            if len(found):
                least = minima(found)
                band = band_number
                for column in least.reshape(-1, ROWS).T.astype(np.uint64):
                    band = mix(band * np.uint64(HASHES) + column)
                rows.append((len(found), int(found.sum().view(np.int64)), int(np.bitwise_xor.reduce(found).view(np.int64)),
                             packed(least), band.view(np.int64)))
            else:
                rows.append((0, 0, 0, None, None))
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, types)], names)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few_rows(batches):
        sets = [shingles(text.encode()).tobytes() for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(sets, pa.binary())],
                                         ["id", "signature", "shingles"])


def _links(percent: int):
    """Links that connect the classes of one block, found by comparing all that are not yet connected."""
    def run(block: pa.Table) -> pa.Table:
        ids = block.column("id").to_numpy()
        ids, first = np.unique(ids, return_index=True)
        sets = [np.frombuffer(s, np.uint64) for s in block.column("shingles").take(pa.array(first)).to_pylist()]
        signs = np.frombuffer(b"".join(block.column("signature").take(pa.array(first)).to_pylist()), np.uint64).reshape(len(ids), -1)
        size = np.array([len(s) for s in sets])
        known, flat = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(size)
        near = [np.flatnonzero(estimate(s, signs) >= percent / 100 - SLACK) for s in signs]
        group, links, marked = np.arange(len(ids)), [], np.zeros(len(known), bool)
        for i in sorted(range(len(ids)), key=lambda k: -len(near[k])):
            js = near[i][group[near[i]] != group[i]]
            js = js[100 * np.minimum(size[js], size[i]) >= percent * np.maximum(size[js], size[i])]
            if not len(js):
                continue
            mine = flat[ends[i] - size[i]:ends[i]]
            marked[mine] = True
            for j in js:
                if group[i] != group[j]:
                    common = int(np.count_nonzero(marked[flat[ends[j] - size[j]:ends[j]]]))
                    if 100 * common >= percent * (size[i] + size[j] - common):
                        links.append((ids[i], ids[j]))
                        group[group == group[j]] = group[i]
            marked[mine] = False
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _blocks(classes: DataFrame) -> DataFrame:
    """``block`` and ``id``: which classes to compare with each other. Every two classes that share a
    band meet in some block."""
    bands = classes.select("id", F.explode("bands").alias("band"))
    sizes = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = written(bands.join(sizes, "band"), "bands")
    shared = shared.join(shared.groupBy("id").agg(F.sum("n").alias("weight")), "id")
    hubs = shared.groupBy("band").agg(F.max(F.struct("weight", -F.col("id"))).alias("hub"))
    around = shared.join(hubs, "band").groupBy("id").agg((-F.max("hub")["col2"]).alias("cluster"))
    for _ in range(CLIMBS):
        up = around.select(F.col("id").alias("cluster"), F.col("cluster").alias("above"))
        around = written(around.join(up, "cluster").select("id", F.col("above").alias("cluster")), "clusters")
    parts = around.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / PART).alias("parts"))
    placed = written(around.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))), "parts")

    met = shared.join(around, "id").select("band", "cluster").distinct()
    several = met.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("band")
    met = met.join(several, "band")
    across = (met.select("band", F.col("cluster").alias("c")).join(met.select("band", F.col("cluster").alias("d")), "band")
              .filter("c < d").select("c", "d").distinct())
    meets = across.unionByName(parts.select(F.col("cluster").alias("c"), F.col("cluster").alias("d")))
    units = placed.select("cluster", "part").distinct()
    pairs = (meets.join(units.toDF("c", "p"), "c").join(units.toDF("d", "q"), "d").filter("c < d OR p <= q")
             .withColumn("block", F.struct("c", "p", "d", "q")))
    sides = pairs.select("block", F.col("c").alias("cluster"), F.col("p").alias("part")).unionByName(
        pairs.select("block", F.col("d").alias("cluster"), F.col("q").alias("part"))).distinct()
    return sides.join(placed, ["cluster", "part"]).select("block", "id")


def find(docs: DataFrame, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` (long), n_shingles, component_id and kept.

    Two documents are linked when their sets of five-word shingles share ``percent`` of their union. A
    component is named by its smallest key, and the document with that key is kept. Documents without
    words are linked with nothing and kept. Rows that repeat a key count as copies of one document.
    """
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("n_shingles", T.LongType()), T.StructField("sum", T.LongType()),
        T.StructField("xor", T.LongType()), T.StructField("signature", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType()))])
    docs = docs.select(F.col(f"`{key}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    signed = written(docs.mapInArrow(_signatures, schema), "signatures")
    same = ["n_shingles", "sum", "xor"]
    ids = signed.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"))
    ids = written(ids, "classes")
    classes = written(signed.join(ids, same).filter("doc_id = id").dropDuplicates(["id"]).select("id", "signature", "bands"),
                      "class-signatures")
    blocks = written(_blocks(classes), "blocks")

    wanted = written(classes.join(blocks.select("id").distinct(), "id").select("id", "signature"), "compared")
    wanted = F.broadcast(wanted) if wanted.count() <= SMALL else wanted
    texts = docs.filter("text IS NOT NULL").join(wanted, F.col("doc_id") == F.col("id")).select("id", "text", "signature")
    sets = written(texts.mapInArrow(_sets, "id long, signature binary, shingles binary"), "sets")
    links = blocks.join(sets, "id").groupBy("block").applyInArrow(_links(percent), "a long, b long")
    found = components(links)
    return (signed.join(ids, same, "left").join(found, "id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")).withColumnRenamed("doc_id", key))
