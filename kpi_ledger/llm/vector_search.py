"""Approximate nearest neighbours by multi-index hashing over learned binary codes.

A rotation learned on a sample turns directions into bits with little loss. Every code is cut into
substrings, and each substring has an index of its own. Two codes that differ in at most r bits agree, in
at least one of m substrings, up to r // m bits. Probing every substring value that near finds every code
within the radius. What is found is ranked by the cosine of the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 4096           # vectors that the codes are learned on
DIRECTIONS = 64         # main directions kept by one rotation, a bit each
ROTATIONS = 2
ROUNDS = 30
RECALL = 0.98           # share of the sample's true neighbours that the radius covers
BLOCK = 8192            # vectors, and queries, that one task compares

_VALUES = np.arange(256, dtype=np.uint8)
_APART = np.bitwise_count(_VALUES[:, None] ^ _VALUES)       # bits between any two substrings


@dataclass(frozen=True)
class Codes:
    """Learned rotations side by side, and the search radius in bits."""

    turn: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Codes of unit vectors, one byte per substring."""
        return np.packbits(vectors @ self.turn > 0, axis=1)


def learn(sample: np.ndarray, k: int, seed: int = 5) -> Codes:
    """Fit rotations that bring the sample's main directions close to the corners of a cube."""
    random = np.random.default_rng(seed)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    main = np.linalg.svd(unit, full_matrices=False)[2][:DIRECTIONS].T
    seen, turns = unit @ main, []
    for _ in range(ROTATIONS):
        turn = np.linalg.qr(random.standard_normal((main.shape[1],) * 2))[0]
        for _ in range(ROUNDS):
            u, _, v = np.linalg.svd(np.sign(seen @ turn).T @ seen)
            turn = (u @ v).T
        turns.append(main @ turn)
    codes = Codes(np.hstack(turns), 0)
    near = unit[:512] @ unit.T
    near[np.arange(len(near)), np.arange(len(near))] = -2
    best = np.argsort(-near, axis=1)[:, :k]
    bits = codes.of(unit)
    apart = np.bitwise_count(bits[:len(best), None] ^ bits[best]).sum(2, dtype=np.int64)
    return Codes(codes.turn, int(np.quantile(apart, RECALL)) if apart.size else 0)


class Index:
    """One index per substring: row numbers sorted by substring value, and where each value starts."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.array([np.searchsorted(np.sort(c), np.arange(257)) for c in codes.T])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows of every code at most ``radius`` bits from ``code``."""
        hit = np.zeros(len(self.codes), bool)
        for part, value in enumerate(code):
            probes = np.flatnonzero(_APART[value] <= radius // len(code))
            first, end = self.starts[part][probes], self.starts[part][probes + 1]
            sizes = end - first
            at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            hit[self.rows[at, part]] = True
        rows = np.flatnonzero(hit)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1, dtype=np.int64) <= radius]


def _search(codes: Codes, k: int):
    def run(block: pa.Table) -> pa.Table:
        vectors = np.array(block.column("vector").to_pylist(), np.float64)
        ids, query = block.column("ids").to_pylist(), block.column("query").to_numpy()
        length = np.sqrt((vectors * vectors).sum(1))
        bits = codes.of(vectors / length[:, None])
        data = np.flatnonzero(query == False)
        index, out = Index(bits[data]), []
        for q in np.flatnonzero(query):
            own = ids[q][0]
            rows = data[index.within(bits[q], codes.radius)]
            rows = rows if len(rows) > k else data      # too few within the radius: rank the whole block
            score = (vectors[rows] * vectors[q]).sum(1) / (length[rows] * length[q])
            least = np.partition(score, -k - 1)[-k - 1] if len(score) > k + 1 else -np.inf
            found = [(-s, i) for s, r in zip(score.tolist(), rows.tolist()) if s >= least for i in ids[r] if i != own]
            out += [(own, i, -s) for s, i in sorted(found)[:k]]
        q, i, s = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(i, pa.int64()),
                         "score": pa.array(s, pa.float64())})
    return run


def neighbours(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``queries`` holds, by cosine.

    Columns: query_id, rank from 1, vec_id, score; ties go to the smaller id. Vectors that are null, all
    zero, or that hold null or non-finite numbers take no part. Vectors of different lengths lie in different
    spaces, so each length is searched by itself, one after another. Of equal vectors only
    the k + 1 smallest ids can be answers, so each vector is searched once, however often it occurs.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"),
                           F.coalesce(queries, F.lit(False)).alias("query"))
            .filter(F.col("id").isNotNull() & v.isNotNull()).filter(finite & F.exists(v, lambda x: x != 0)))
    lengths = sorted(r[0] for r in rows.select(F.size("vector")).distinct().collect())
    if not lengths:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"),
                           F.lit(0.0).alias("score"))
    return reduce(DataFrame.unionByName, [_nearest(rows.filter(F.size("vector") == n), k) for n in lengths])


def _nearest(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows of every query among ``rows`` (id, vector, query), whose vectors have one length."""
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()["vector"]
    codes = learn(np.stack(sample.to_numpy()), k)

    among = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    data = (rows.withColumn("n", among).filter(F.col("n") <= k + 1).groupBy("vector")
            .agg(F.sort_array(F.collect_set("id")).alias("ids"))).withColumn("query", F.lit(False))
    asked = rows.filter("query").select("vector", F.array("id").alias("ids"), "query")
    n = rows.agg(F.count(F.lit(1)), F.count_if("query")).first()
    across, down = (max(1, -(-m // BLOCK)) for m in n)
    spread = F.explode(F.sequence(F.lit(0), F.lit(down - 1)))
    data = data.withColumn("part", F.pmod(F.xxhash64("vector"), F.lit(across))).withColumn("asked", spread)
    spread = F.explode(F.sequence(F.lit(0), F.lit(across - 1)).cast("array<bigint>"))
    asked = asked.withColumn("part", spread).withColumn("asked", F.pmod(F.xxhash64("ids"), F.lit(down)).cast("int"))
    best = (data.unionByName(asked).groupBy("part", "asked")
            .applyInArrow(_search(codes, k), "query_id long, vec_id long, score double"))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.distinct().withColumn("rank", order).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
