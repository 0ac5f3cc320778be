"""Mix sources to target weights: capped water-filling, then seeded whole and fractional repetitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpi_ledger.llm.words import words
from kpi_ledger.session import written

BUCKET_BITS = 12    # a source's documents fall into so many hash ranges for the running sums


def _ranked(sources: DataFrame) -> DataFrame:
    """``sources`` with ``place``: 0, 1, ... by code point of the source, null last.

    Sources are dealt out by range and numbered within each part; only one count per part meets in
    a single task.
    """
    last = F.col("source").isNull()
    parts = written(sources.repartitionByRange(last, "source").withColumn("part", F.spark_partition_id()), "sources")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
               .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    within = F.row_number().over(Window.partitionBy("part").orderBy(last, "source"))
    return (parts.withColumn("within", within).join(offsets, "part")
            .withColumn("place", F.col("offset") + F.col("within") - 1).drop("part", "within", "offset"))


def targets(sources: DataFrame, weights: Sequence[float], share: float, epochs: float) -> DataFrame:
    """``sources`` (source, source_size) with ``target``: what the mix should take of each.

    All targets together are ``share`` times all sizes. They follow the weights, given to the sources
    in turn, but stop at ``epochs`` times the source's size; what is cut off there is dealt again to
    the others by weight, until no target is above its cap. Each round needs two sums.
    """
    place = (F.col("place") % len(weights)).cast("int")
    cap = F.col("source_size") * F.lit(float(epochs))
    sources = written(_ranked(sources).withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place)),
                      "weights")
    total, weight, n = sources.agg(F.sum("source_size"), F.sum("weight"), F.count(F.lit(1))).first()
    total, level, clamped = share * (total or 0), 0.0, -1
    level = total / weight if n else 0.0
    while True:
        over = cap <= F.lit(level) * F.col("weight")
        capped, free, now = sources.agg(F.sum(F.when(over, cap)), F.sum(F.when(~over, F.col("weight"))),
                                        F.count_if(over)).first()
        if now == clamped or not free:
            break
        clamped, level = now, (total - (capped or 0.0)) / free
    return sources.select("source", "source_size", F.least(cap, F.lit(level) * F.col("weight")).alias("target"))


def mix(docs: DataFrame, carry: Sequence[str], key: str = "doc_id", source: str = "source", text: str = "text",
        weights: Sequence[float] = (5, 2, 1), share: float = 1.5, epochs: int = 2, seed: int = 17) -> DataFrame:
    """Every document with ``copies``, how often the mix repeats it, and its source's figures.

    ``row`` holds the columns ``carry``; ``size`` counts words, none for a null text. A source's
    documents are all taken floor(target / size) times. For the rest they queue in an order seeded by
    ``key``, and are taken once more until the target is reached; the document whose size best fits
    what is then missing completes it. Reruns give the same copies. Rows that repeat both key and text are
    taken alike. The queue is summed by hash range first, so only one range per source is sorted.

    Texts are neither written nor shuffled: the plan has one small row per source and is joined to the documents
    where they lie. The planner broadcasts it while it is small.
    """
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"`{key}`"), F.col(f"`{text}`")), 1)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.col(f"`{source}`").cast("string").alias("source"),
        F.size(words(F.col(f"`{text}`"))).cast("long").alias("size"), order.alias("turn"))
    narrow = written(rows.drop("row").withColumn("bucket", F.shiftright("turn", 63 - BUCKET_BITS)), "sizes")
    sources = targets(narrow.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(F.lit(0))
    sources = written(sources.withColumn("whole", whole).withColumn(
        "missing", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))), "targets")

    by_range = narrow.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("size")
    by_range = by_range.withColumn("before", before)
    need = sources.select(F.col("source").alias("of"), "missing")
    split = (by_range.join(need, F.col("source").eqNullSafe(F.col("of")))
             .filter((F.col("before") <= F.col("missing")) & (F.col("before") + F.col("size") > F.col("missing")))
             .select("of", F.col("bucket").alias("at"), "before", "missing"))
    queue = narrow.join(split, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("turn"))
    cut = (queue.withColumn("reached", reached).groupBy("of").agg(
        F.max(F.when(F.col("reached") <= F.col("missing"), F.col("turn"))).alias("last"),
        F.max(F.when(F.col("reached") <= F.col("missing"), F.col("reached"))).alias("reached"),
        F.first("at").alias("at"), F.first("before").alias("before"), F.first("missing").alias("missing"))
        .select("of", F.coalesce("last", F.shiftleft(F.col("at").cast("long"), 63 - BUCKET_BITS) - 1).alias("last"),
                (F.col("missing") - F.coalesce("reached", "before")).alias("gap")))
    cut = written(cut, "cuts")
    off = F.abs(F.col("gap") - F.col("size"))
    filler = (narrow.join(cut, F.col("source").eqNullSafe(F.col("of"))).filter((F.col("turn") > F.col("last")) & (off < F.col("gap")))
              .groupBy("of").agg(F.min(F.struct(off, F.col("turn")))["turn"].alias("filler")))
    plan = (sources.join(cut.withColumnRenamed("of", "cut_of"), F.col("source").eqNullSafe(F.col("cut_of")), "left")
            .join(filler, F.col("source").eqNullSafe(F.col("of")), "left")
            .select(F.col("source").alias("of"), "source_size", "target", "whole", "missing", "last", "filler"))
    extra = F.when(F.col("last").isNull(), F.lit(False)).otherwise(
        (F.col("turn") <= F.col("last")) | F.coalesce(F.col("turn") == F.col("filler"), F.lit(False)))
    plan = written(plan, "plan")
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("row", "source", "size", "source_size", "target",
                    (F.col("whole") + extra.cast("int")).cast("int").alias("copies")))
