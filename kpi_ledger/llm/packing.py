"""Pack token sequences for training: cost-balanced, and almost without padding.

Attention costs each piece a linear and a quadratic share of its length. Documents go, longest first,
to the sequence of lowest cost that still has room for them, so sequences cost about the same to train
on. What fits nowhere whole is cut to fill the gaps that are left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpi_ledger.llm import tokenizer

LENGTH = 2048
END_OF_TEXT = 1
WINDOW = 1024           # sequences packed together; bounds what a task holds in memory
QUADRATIC = 1 / 2048    # cost of attention per squared token, relative to the linear cost

Piece = tuple[int, int, int, int, int]      # document, start, length, sequence, offset


def arrange(sizes: list[int], length: int = LENGTH) -> list[Piece]:
    """Places for documents of the given token counts, as pieces that fill every sequence.

    The sequences hold ``length`` tokens each; what remains after the last full one goes to sequences
    of ever smaller powers of two, which need no padding either.
    """
    total = sum(sizes)
    pieces: list[Piece] = []
    rest = []
    for doc, size in enumerate(sizes):
        for start in range(0, size - length + 1, length):
            pieces.append((doc, start, length, len(pieces), 0))
        if size % length:
            rest.append((size % length, doc, size - size % length))
    first = len(pieces)
    room = [length] * (total // length - first)
    room += [1 << bit for bit in reversed(range(length.bit_length())) if total % length >> bit & 1]
    free, used = np.array(room, np.int64), np.zeros(len(room), np.int64)
    cost = np.zeros(len(room))

    def put(doc: int, start: int, size: int, at: int) -> None:
        pieces.append((doc, start, size, first + at, int(used[at])))
        free[at] -= size
        used[at] += size
        cost[at] += size + QUADRATIC * size * size

    uncut = []
    for size, doc, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        at = int(np.where(free >= size, cost, np.inf).argmin())
        if free[at] >= size:
            put(doc, start, size, at)
        else:
            uncut.append((size, doc, start))
    gaps = iter(np.argsort(-free, kind="stable").tolist())
    at = next(gaps, 0)
    for size, doc, start in uncut:
        while size:
            while not free[at]:
                at = next(gaps)
            part = min(size, int(free[at]))
            put(doc, start, part, at)
            size, start = size - part, start + part
    return pieces


def pack(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: its tokens from ``start`` on, its sequence and offset there.

    A document is its text's tokens and an end token; a null text is empty. Each task packs the
    documents it reads, WINDOW sequences at a time, so no text is shuffled; its number is part of the
    sequence ids. Other columns of ``docs`` are ignored.
    """
    kind = docs.schema[key].dataType
    longs = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([T.StructField("key", kind), *[T.StructField(c, T.LongType()) for c in longs]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokenizer.load(tokenizer_file)
        end = END_OF_TEXT.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 40
        keys, ids, held = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            rows = arrange([len(i) // 4 for i in ids])
            doc, start, size, at, offset = (np.array(c, np.int64) for c in zip(*rows))
            crc = [zlib.crc32(memoryview(ids[d])[4 * s:4 * (s + n)]) for d, s, n, _, _ in rows]
            whole = np.array([len(i) // 4 for i in ids], np.int64)[doc]
            out = pa.RecordBatch.from_arrays(
                [pa.chunked_array(keys).take(pa.array(doc)).combine_chunks(),
                 *map(pa.array, (start, size, np.array(crc, np.int64), whole, at + sequence, offset))], ["key", *longs])
            sequence += int(at.max()) + 1
            return out

        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                keys.append(part.column(0))
                ids += [i + end for i in tokens.encode([t or "" for t in part.column(1).to_pylist()])]
                held += sum(map(len, ids[-part.num_rows:])) // 4
                if held >= WINDOW * LENGTH:
                    yield flush()
                    keys, ids, held = [], [], 0
        if ids:
            yield flush()

    packed = docs.select(F.col(f"`{key}`"), F.col(f"`{text}`")).mapInArrow(run, schema)
    return packed.withColumnRenamed("key", key)
