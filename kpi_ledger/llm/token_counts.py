"""Count tokens with a finite-state tokenizer whose chunk results compose.

A text is cut into chunks at fixed distances. White space brings the tokenizer back to its first state,
so a chunk that holds some maps every state it may be entered in to the same later one: all that depends
on the neighbours are its open ends, the characters before its first and after its last white space.
Such maps compose in any grouping, and a scan joins them pairwise, level by level.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpi_ledger.llm import tokenizer

CHUNK = 1 << 16
WHITE = re.compile(r"[ \t\n\r]")


class ChunkMap(NamedTuple):
    """What a chunk does to the tokenizer: characters before its first white space, tokens up to its
    last, and characters after. ``tail`` is None for a chunk without white space, which is all head."""

    head: str
    tokens: int
    tail: str | None


def chunk_map(chunk: str, tokens: tokenizer.TextTokenizer) -> ChunkMap:
    first = WHITE.search(chunk)
    if first is None:
        return ChunkMap(chunk, 0, None)
    last = max(map(chunk.rfind, " \t\n\r"))
    return ChunkMap(chunk[:first.start()], tokens.count(chunk[first.start():last]), chunk[last + 1:])


def compose(a: ChunkMap, b: ChunkMap, tokens: tokenizer.TextTokenizer) -> ChunkMap:
    """The map of chunk ``a`` followed by chunk ``b``."""
    if a.tail is None:
        return ChunkMap(a.head + b.head, b.tokens, b.tail)
    if b.tail is None:
        return ChunkMap(a.head, a.tokens, a.tail + b.head)
    return ChunkMap(a.head, a.tokens + tokens.count(a.tail + b.head) + b.tokens, b.tail)


def count(text: str, tokens: tokenizer.TextTokenizer, chunk: int = CHUNK) -> int:
    """Number of tokens of ``text``."""
    if len(text) <= chunk:
        return tokens.count(text)
    maps = [chunk_map(text[i:i + chunk], tokens) for i in range(0, len(text), chunk)]
    while len(maps) > 1:
        maps = [compose(*maps[i:i + 2], tokens) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
    return tokens.count(maps[0].head) + maps[0].tokens + tokens.count(maps[0].tail or "")


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, n_bytes, n_tokens (long) and over_limit. A null text is empty.

    Texts stay where they are read; nothing is shuffled. Other columns are ignored.
    """
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokenizer.load(tokenizer_file)
        for batch in batches:
            counts = [count(t or "", tokens) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             ["key", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)).cast("long")
    return (docs.select(F.col(f"`{key}`"), size, F.col(f"`{text}`")).mapInArrow(run, schema)
            .select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
