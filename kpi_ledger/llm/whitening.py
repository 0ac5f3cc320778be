"""Whiten vectors: turn and scale them until their components are uncorrelated and have unit variance."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpi_ledger.session import written

HOT_SHARE = 1000    # a vector that over one in so many rows repeat is joined to them in several tasks


def fixed_point(rows: DataFrame, vector: str, steps: int) -> DataFrame:
    """``rows`` with ``vector`` in whole numbers, ``steps`` to the unit, rounded down.

    Rows whose vector is null or holds null, infinite or undefined numbers are left out.
    """
    given = F.col(f"`{vector}`")
    finite = F.forall(given, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return rows.filter(given.isNotNull() & finite).withColumn(
        vector, F.transform(F.when(finite, given), lambda c: F.floor(c.cast("double") * steps)))


def _by_length(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, row numbers and matrix of the vectors of each length in a batch."""
    vectors = batch.column(column)
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == length)
        yield int(length), at, vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _summed(rows: DataFrame, per_batch, kind: str) -> dict[int, np.ndarray]:
    """The matrices that ``per_batch`` gives for each vector length, added up over all batches.

    Tasks add up their own batches. What reaches the driver has a fixed size for each length.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, matrix in per_batch(batch):
                sums[length] = sums[length] + matrix if length in sums else matrix
        for length, matrix in sums.items():
            for i, line in enumerate(matrix):
                yield pa.RecordBatch.from_arrays([pa.array([length], pa.int32()), pa.array([i], pa.int32()),
                                                  pa.array([line])], ["length", "i", "line"])

    parts = rows.mapInArrow(run, f"length int, i int, line array<{kind}>")
    cells = parts.select("length", "i", F.posexplode("line").alias("j", "value"))
    total: dict[int, np.ndarray] = {}
    found = cells.groupBy("length", "i", "j").agg(F.sum("value").alias("value")).toPandas()
    for length, part in found.groupby("length"):
        total[int(length)] = matrix = np.zeros((part["i"].max() + 1, part["j"].max() + 1), part["value"].dtype)
        matrix[part["i"], part["j"]] = part["value"]
    return total


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Differences from the mean. Whole numbers are subtracted first, so a large common offset costs no digits."""
    return (x * n - sums) / n


def _deviation(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Squared distance from the mean times n squared, exact; null if it exceeds 64 bits."""
    away = x * n - sums
    fits = (away.astype(float) ** 2).sum(1) < 2.0 ** 62
    return pa.array((np.where(fits[:, None], away, 0) ** 2).sum(1), mask=~fits)


def whiten(rows: DataFrame, carry: Sequence[str], vector: str, components: int = 32,
           count_copies: bool = True) -> DataFrame:
    """One row per vector and component, up to ``components`` of them, by falling variance.

    ``vector`` is an array of whole numbers, see :func:`fixed_point`; rows where it is null or holds nulls
    are left out. ``row`` holds the columns ``carry``. ``whitened`` is the vector's difference from the mean,
    projected on the component and divided by its standard deviation. ``n`` counts the fitted vectors,
    ``explained`` is the component's share of all variance, and ``identity_error`` tells how far the
    whitened components are from uncorrelated with unit variance. ``deviation`` is the sum over dimensions
    of (n * x - S) ** 2, S being the sums; null beyond 64 bits.

    Equal vectors are grouped and whitened once. They weigh as often as they occur, or once each if
    ``count_copies`` is false. Vectors of different lengths lie in different spaces, so each length is fitted
    alone. Directions without variance cannot be whitened and give no component; if all vectors of a length
    are equal, none does.
    """
    x = F.col(f"`{vector}`")
    # Two 64-bit hashes stand for the vector in joins.
    points = written(rows.filter(x.isNotNull() & F.forall(x, lambda c: c.isNotNull())).select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), x.cast("array<bigint>").alias("x"))
        .withColumn("a", F.xxhash64("x")).withColumn("b", F.xxhash64(F.lit(1), "x"))
        .withColumn("turn", F.monotonically_increasing_id()), "points")
    copies = F.count(F.lit(1))
    distinct = written(points.groupBy("a", "b", "x").agg(copies.alias("copies")).withColumn(
        "weight", F.col("copies") if count_copies else F.lit(1).cast("long")), "distinct")

    def sums(batch: pa.RecordBatch):
        weight = batch.column("weight").to_numpy()
        for length, at, m in _by_length(batch, "x"):
            yield length, np.concatenate([[weight[at].sum()], weight[at] @ m])[None, :]

    means = {length: (int(line[0, 0]), line[0, 1:]) for length, line in _summed(distinct, sums, "bigint").items()}

    def products(batch: pa.RecordBatch):
        weight = batch.column("weight").to_numpy()
        for length, at, m in _by_length(batch, "x"):
            centred = _centred(m, *means[length])
            yield length, (centred * weight[at][:, None]).T @ centred

    fits, explained = {}, {}
    for length, total in _summed(distinct, products, "double").items():
        values, axes = np.linalg.eigh(total / means[length][0])
        values, axes = values[::-1], axes[:, ::-1]
        kept = np.flatnonzero(values > max(values[0], 0) * length * 8 * np.finfo(float).eps)[:components]
        if len(kept):
            fits[length] = axes[:, kept] / np.sqrt(values[kept])
            explained[length] = values[kept] / np.trace(total / means[length][0])

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, at, m in _by_length(batch, "x"):
                if length in fits:
                    y = _centred(m, *means[length]) @ fits[length]
                    lists = pa.ListArray.from_arrays(np.arange(0, y.size + 1, y.shape[1], dtype=np.int32), y.ravel())
                    same = batch.select(["a", "b", "copies", "weight"]).take(pa.array(at))
                    yield pa.RecordBatch.from_arrays(
                        [*same.columns, pa.array(np.full(len(at), length, np.int32)),
                         _deviation(m, *means[length]), lists],
                        ["a", "b", "copies", "weight", "length", "deviation", "y"])

    done = written(distinct.mapInArrow(
        project, "a long, b long, copies long, weight long, length int, deviation long, y array<double>"), "whitened")

    def spread(batch: pa.RecordBatch):
        lengths = batch.column("length").to_numpy()
        weight = batch.column("weight").to_numpy()
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            y = batch.column("y").take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(len(at), -1)
            y = np.column_stack([np.ones(len(at)), y])
            yield int(length), (y * weight[at][:, None]).T @ y

    figures = []
    for length, total in _summed(done, spread, "double").items():
        total = total / total[0, 0]
        covariance = total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:])
        error = float(np.abs(covariance - np.eye(len(covariance))).max())
        figures += [(length, i, means[length][0], float(share), error) for i, share in enumerate(explained[length])]
    figures = rows.sparkSession.createDataFrame(
        figures, "length int, i int, n long, explained double, identity_error double")
    return (_joined(points, done).select("row", "length", "deviation", F.posexplode("y").alias("i", "whitened"))
            .join(F.broadcast(figures), ["length", "i"])
            .select("row", (F.col("i") + 1).alias("component"), "n", "deviation", "whitened", "explained",
                    "identity_error"))


def _joined(points: DataFrame, distinct: DataFrame) -> DataFrame:
    """Every row with what is known of its vector.

    A vector that a large share of all rows repeat is dealt to several tasks. There are at most HOT_SHARE
    such vectors, whatever the number of rows, so they are broadcast.
    """
    n = max(distinct.agg(F.sum("copies")).first()[0] or 0, 1)
    parts: Column = F.ceil(F.col("copies") * HOT_SHARE / n).cast("int")
    hot = distinct.filter(F.col("copies") * HOT_SHARE > n).select("a", "b", parts.alias("parts"))
    part = F.coalesce(F.pmod("turn", "parts"), F.lit(0)).cast("int").alias("part")
    dealt = points.drop("x").join(F.broadcast(hot), ["a", "b"], "left").select("row", "a", "b", part)
    copied = distinct.withColumn("part", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)))
    return dealt.join(copied, ["a", "b", "part"])
