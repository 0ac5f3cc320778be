"""Find every string of a given length that occurs more than once, and cut it out.

As in prefix doubling, starting places are ranked by a short prefix, places with a rank of their own
retire, and the others are ranked by a longer one, until the threshold is reached. Spark sorts the ranks;
a rank is a hash of the prefix. To keep far fewer places than bytes, the first round ranks only anchors:
each window of full length picks its part of PREFIX bytes with the smallest hash, and equal windows pick
the same part. An anchor stands for the run of windows that picked it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpi_ledger.llm.shingles import byte_hashes, mix
from kpi_ledger.session import written

LENGTH = 400
PREFIX = 256
SMALL = 5_000_000       # up to so many ranges (80 MB) are sent to every executor
_PLACE = np.uint64(0xFFFFFFFF)


def anchors(text: bytes, length: int = LENGTH, prefix: int = PREFIX) -> tuple[np.ndarray, ...]:
    """Rank of each anchor, rank of all bytes its windows cover, and its first and last window."""
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 4
    of = byte_hashes(text)
    starts = np.arange(len(text) - prefix + 1)
    ranks = of(starts, starts + prefix)
    least = ranks & ~_PLACE | starts.astype(np.uint64)      # the first of equal ones is the smallest
    span, wanted = 1, length - prefix + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    at = (least & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    at = at[first]
    whole = mix(of(first, last + length) + mix((at - first).astype(np.uint64) << np.uint64(32) | (last - first).astype(np.uint64)))
    return ranks[at].view(np.int64), whole.view(np.int64), first, last


def gathered(rank: np.ndarray, whole: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each anchor and how many it stands for, so that a common text does not fill one task.

    The first of equal anchors stands for all of them. The others are known to be repeated: they stand
    for none and get ranks of their own, which spread them.
    """
    order = np.argsort(whole, kind="stable")
    new = np.zeros(len(order), bool)
    for values in (whole[order], rank[order]):
        new |= np.diff(values, prepend=values[:1] - 1) != 0
    leads = np.flatnonzero(new)
    copies = np.zeros(len(order), np.int64)
    copies[order[leads]] = np.diff(leads, append=len(order))
    own = mix((ids + np.arange(len(ids))).view(np.uint64)).view(np.int64)
    return np.where(copies > 0, rank, own), copies


def removed(size: int, ranges: np.ndarray, length: int) -> np.ndarray:
    """Start and end of every stretch of bytes covered by the windows of ``ranges`` (first << 32 | last)."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, ranges >> 32, 1)
    np.add.at(change, (ranges & 0xFFFFFFFF) + length, -1)
    return np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).reshape(-1, 2)


def _arrays(column: pa.Array) -> Iterator[np.ndarray]:
    """The lists of numbers of ``column``, none for a null."""
    return (np.zeros(0, np.int64) if x.values is None else x.values.to_numpy() for x in column)


def _table(columns: dict[str, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: np.concatenate(v) if v else np.zeros(0, np.int64) for k, v in columns.items()})


def _runs(windows: DataFrame) -> DataFrame:
    """``windows`` (id, first, last) with adjoining ones joined."""
    in_order = Window.partitionBy("id").orderBy("first", "last")
    new = F.coalesce(F.col("first") > F.lag("last").over(in_order) + 1, F.lit(True)).cast("int")
    return (windows.withColumn("new", new).withColumn("run", F.sum("new").over(in_order)).groupBy("id", "run")
            .agg(F.min("first").alias("first"), F.max("last").alias("last")))


def _with_ranges(docs: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """``docs`` with the array ``ranges`` of each document. Texts are shuffled only if there are many."""
    ranges = written(ranges, "ranges")
    few = (ranges.agg(F.sum(F.size("ranges"))).first()[0] or 0) <= SMALL
    return docs.join(F.broadcast(ranges) if few else ranges, "id", how)


def cut(docs: DataFrame, length: int = LENGTH, prefix: int = PREFIX, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, n_bytes, n_removed, n_spans, kept_sha256 and the ``kept`` bytes.

    A byte is removed when a string of ``length`` bytes that covers it also starts at any other place,
    in the same document or another. A null text is empty. Rows that repeat key and text are copies.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    docs = docs.select(F.col(f"`{key}`").alias("key"), F.xxhash64(f"`{key}`", body).alias("id"), body.alias("text"))

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {c: [] for c in ("rank", "whole", "id", "first", "last")}
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rank, whole, first, last = anchors(t, length, prefix)
                for column, values in zip(out.values(), (rank, whole, np.full(len(rank), i), first, last)):
                    column.append(values)
            table = _table(out)
            rank, copies = gathered(*(table.column(c).to_numpy() for c in ("rank", "whole", "id")))
            yield table.set_column(0, "rank", pa.array(rank)).append_column("copies", pa.array(copies))

    def second_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {c: [] for c in ("rank", "id", "first")}
            for i, t, ranges in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), _arrays(batch.column(2))):
                starts = np.unique(np.concatenate([np.arange(r >> 32, (r & 0xFFFFFFFF) + 1) for r in ranges]))
                ranks = byte_hashes(t)(starts, starts + length).view(np.int64)
                for column, values in zip(out.values(), (ranks, np.full(len(starts), i), starts)):
                    column.append(values)
            yield _table(out)

    def last_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t, ranges in zip(batch.column("text").to_pylist(), _arrays(batch.column("ranges"))):
                spans = removed(len(t), ranges, length).tolist()
                kept = b"".join(t[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(t)]))
                rows.append((len(t), len(t) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
            columns = zip(*rows) if rows else [()] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, columns, types)], schema.names)

    schema = T.StructType([T.StructField("key", docs.schema["key"].dataType), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                           T.StructField("kept_sha256", T.StringType()), T.StructField("kept", T.BinaryType())])
    alike, equal = Window.partitionBy("rank"), Window.partitionBy("rank", "whole")
    places = docs.select("id", "text").mapInArrow(
        first_round, "rank long, whole long, id long, first long, last long, copies long")
    places = written(places.select(
        "id", "first", "last", F.sum("copies").over(alike).alias("n"), F.sum("copies").over(equal).alias("copies"),
        F.row_number().over(equal.orderBy("id", "first")).alias("copy")).filter("n > 1 OR copies = 0"), "anchors")

    def by_document(rows: DataFrame) -> DataFrame:
        ranges = F.collect_set(F.shiftleft("first", 32).bitwiseOR(F.col("last")))
        return rows.groupBy("id").agg(ranges.alias("ranges"))

    # Where all that surrounds two anchors is alike, so are their windows. Among surroundings that
    # differ, one copy of each is ranked window by window.
    again = _with_ranges(docs.select("id", "text"), by_document(places.filter("n > copies AND copy = 1")), "inner")
    again = again.select("id", "text", "ranges").mapInArrow(second_round, "rank long, id long, first long")
    again = again.withColumn("n", F.count(F.lit(1)).over(alike)).filter("n > 1").select("id", "first")
    windows = places.filter("copies != 1").select("id", "first", "last").unionByName(again.withColumn("last", F.col("first")))
    result = _with_ranges(docs, by_document(_runs(windows)), "left").select("key", "text", "ranges").mapInArrow(last_round, schema)
    return result.withColumnRenamed("key", key)
