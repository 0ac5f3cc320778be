"""The tree of openings that conversations share, with figures for every node.

Conversations are sorted by their turns and cut into shards, so that each shard holds one stretch of the tree. A
shard packs its stretch into a double array and walks it once for all figures. Only nodes on the way to a shard's
first and last conversation can lie in other shards too; their partial figures are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpi_ledger.session import written

SHARD_TURNS = 500_000
IDS_PER_BLOCK = 1000
ROOT = b""
NO_ENDS = hashlib.sha256().hexdigest()

NODE = ("key binary, up binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, chars long, ends_sha256 string, shared boolean")


class DoubleArray:
    """A tree in two arrays: the child of node ``s`` by turn ``t`` is the cell ``base[s] + t``, if its ``check`` is ``s``."""

    def __init__(self, size: int):
        self.base = np.zeros(size, np.int64)
        self.check = np.full(size, -1, np.int64)
        self.check[0] = 0       # the root
        self.end = 1

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def add(self, parents: np.ndarray, turns: np.ndarray) -> None:
        """Add the children of nodes that have none yet: distinct pairs, sorted by parent, then by turn."""
        first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        count = np.diff(np.append(first, len(parents)))
        gaps, seen = np.flatnonzero(self.check[:self.end] < 0), 0
        several = count > 1
        for at, n in zip(first[several].tolist(), count[several].tolist()):
            apart = turns[at:at + n] - turns[at]
            self._reserve(self.end + int(apart[-1]) + 1)
            cell = next((gap for gap in gaps[seen:seen + 16].tolist() if (self.check[gap + apart] < 0).all()), self.end)
            seen += cell != self.end
            self.base[parents[at]] = cell - turns[at]
            self.check[cell + apart] = parents[at]
            self.end = max(self.end, cell + int(apart[-1]) + 1)
        alone = first[~several]
        self._reserve(self.end + len(alone))
        cells = np.flatnonzero(self.check[:self.end + len(alone)] < 0)[:len(alone)]
        self.base[parents[alone]] = cells - turns[alone]
        self.check[cells] = parents[alone]
        self.end = max(self.end, int(cells[-1]) + 1 if len(cells) else 0)

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The child of each node by its turn; -1 where there is none."""
        cells = self.base[nodes] + turns
        inside = (cells > 0) & (cells < len(self.check))
        return np.where(inside & (self.check[np.where(inside, cells, 0)] == nodes), cells, -1)


def _dense(codes: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Turn ids from 0 on, in order of appearance level by level, so that siblings lie close together."""
    by_level = np.argsort(depth, kind="stable")
    _, first, same = np.unique(codes[by_level], return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    ids = np.empty(len(codes), np.int64)
    ids[by_level] = rank[same]
    return ids


def _way_names(path: np.ndarray) -> list[bytes]:
    """A name for every node on the way to a conversation, the same in every shard."""
    so_far, names = hashlib.sha256(), [ROOT]
    for turn in path:
        so_far.update(turn.tobytes())
        names.append(so_far.digest()[:16])
    return names


def _shard_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one shard of sorted, distinct conversations."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    paths = table["path"].chunk(0)
    turns = paths.flatten()
    a, b, chars = (turns.field(name).to_numpy(zero_copy_only=False) for name in ("a", "b", "chars"))
    ends = np.asarray(paths.offsets, np.int64) - paths.offsets[0].as_py()
    starts, length = ends[:-1], np.diff(ends)
    n, least = (table[name].to_numpy() for name in ("n", "least"))
    ids = _dense(a ^ (b * np.int64(0x1E3779B97F4A7C15)), np.arange(len(a)) - np.repeat(starts, length))

    tree, levels = DoubleArray(len(ids) + 2), []
    at, nodes = np.arange(len(length)), np.zeros(len(length), np.int64)
    for depth in range(int(length.max())):
        on = length[at] > depth
        at, nodes = at[on], nodes[on]
        turn = ids[starts[at] + depth]
        pairs = np.unique(np.stack([nodes, turn], 1), axis=0)
        tree.add(pairs[:, 0], pairs[:, 1])
        nodes = tree.step(nodes, turn)
        levels.append((at, nodes))

    size = tree.end
    members, smallest = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    depths, last, digest = np.zeros(size, np.int64), np.zeros(size, np.int64), np.full(size, -1)
    members[0], smallest[0] = n.sum(), least.min()
    digest[0] = next(iter(np.flatnonzero(length == 0)), -1)
    for depth, (at, nodes) in enumerate(levels, 1):
        np.add.at(members, nodes, n[at])
        np.minimum.at(smallest, nodes, least[at])
        depths[nodes], last[nodes] = depth, chars[starts[at] + depth - 1]
        over = length[at] == depth
        digest[nodes[over]] = at[over]

    # The ways to the first and the last conversation may go on in other shards.
    names: dict[int, bytes] = {}
    for row in {0, len(length) - 1}:
        part = slice(starts[row], starts[row] + length[row])
        node = np.zeros(1, np.int64)
        way = [0]
        for turn in ids[part]:
            node = tree.step(node, turn)
            way.append(int(node[0]))
        names.update(zip(way, _way_names(np.stack([a[part], b[part]], 1))))
    used = np.flatnonzero(tree.check[:size] >= 0)
    shared = np.zeros(size, bool)
    shared[list(names)] = True

    parent = tree.check[:size].copy()
    children, leaves, saved = (np.zeros(size, np.int64) for _ in range(3))
    for _, nodes in reversed(levels):
        nodes = np.unique(nodes)
        nodes = nodes[~shared[nodes]]
        leaves[nodes] += children[nodes] == 0
        saved[nodes] += (members[nodes] - 1) * last[nodes]
        for total, part in ((children, 1), (leaves, leaves[nodes]), (saved, saved[nodes])):
            np.add.at(total, parent[nodes], part)

    sha = table["ends_sha256"].to_pylist()
    for some in np.array_split(used, len(used) // 50_000 + 1):
        own = shared[some]
        under = shared[parent[some]] & (some > 0)
        yield pa.RecordBatch.from_arrays([
            pa.array([names.get(x) for x in some.tolist()], pa.binary()),
            pa.array([names[x] if up else None for x, up in zip(parent[some].tolist(), under.tolist())], pa.binary()),
            pa.array(smallest[some]), pa.array(depths[some]), pa.array(smallest[parent[some]], mask=some == 0),
            pa.array(members[some]), pa.array(children[some]), pa.array(leaves[some]), pa.array(saved[some]),
            pa.array(last[some]), pa.array([sha[x] if x >= 0 else None for x in digest[some].tolist()], pa.string()),
            pa.array(own)], [part.split()[0] for part in NODE.split(", ")])


def _id_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted ids of one sequence, joined by commas."""
    def block(key, ids):
        return {"p": key[0], "q": key[1], "first": ids[0], "ids": ",".join(map(str, ids))}

    schema = pa.schema([("p", pa.int64()), ("q", pa.int64()), ("first", pa.int64()), ("ids", pa.string())])
    key, ids = None, []
    for batch in batches:
        out = []
        for p, q, conversation in zip(*(column.to_pylist() for column in batch.columns)):
            if ids and ((p, q) != key or len(ids) == IDS_PER_BLOCK):
                out.append(block(key, ids))
                ids = []
            key = p, q
            ids.append(conversation)
        yield pa.RecordBatch.from_pylist(out, schema)
    if ids:
        yield pa.RecordBatch.from_pylist([block(key, ids)], schema)


def _id_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each sequence's ids, read block by block."""
    schema = pa.schema([("p", pa.int64()), ("q", pa.int64()), ("ends_sha256", pa.string())])
    key, state = None, None
    for batch in batches:
        out = []
        for p, q, ids in zip(*(batch.column(name).to_pylist() for name in ("p", "q", "ids"))):
            if (p, q) == key:
                state.update(b"," + ids.encode())
                continue
            if key:
                out.append({"p": key[0], "q": key[1], "ends_sha256": state.hexdigest()})
            key, state = (p, q), hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_pylist(out, schema)
    if key:
        yield pa.RecordBatch.from_pylist([{"p": key[0], "q": key[1], "ends_sha256": state.hexdigest()}], schema)


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Distinct sequences of turns (hashes and lengths, without texts), with the conversations that are equal to each."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
                 F.length(text).cast("long").alias("chars")).alias("t"))
    if conversations is not None:
        none = F.lit(None).cast(said.schema["t"].dataType)
        said = said.unionByName(conversations.filter(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("long").alias("conv_id"), none.alias("t")))
    path = F.transform(F.array_sort(F.collect_list("t")), lambda t: F.struct(t["a"], t["b"], t["chars"]))
    whole = written(said.groupBy("conv_id").agg(path.alias("path"))
                    .withColumn("p", F.xxhash64("path")).withColumn("q", F.xxhash64(F.lit(1), "path")), "conversations")
    # Equal conversations may be a large share of all: their ids are joined by range first, then block by block.
    blocks = (whole.select("p", "q", "conv_id").repartitionByRange("p", "q", "conv_id")
              .sortWithinPartitions("p", "q", "conv_id")
              .mapInArrow(_id_blocks, "p long, q long, first long, ids string"))
    digests = (blocks.repartition("p", "q").sortWithinPartitions("p", "q", "first")
               .mapInArrow(_id_digests, "p long, q long, ends_sha256 string"))
    distinct = whole.groupBy("p", "q", "path").agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"))
    return written(distinct.join(digests, ["p", "q"]).select("path", "n", "least", "ends_sha256"), "sequences")


def _with_descendants(nodes: DataFrame) -> DataFrame:
    """``key`` with leaves and saved tokens summed over each shared node's shared descendants.

    Every round doubles the distance over which figures have moved towards the root.
    """
    state = written(nodes.select("key", "up", "n_leaves", "saved_tokens"), "sums")
    while not state.filter("up IS NOT NULL").isEmpty():
        sent = state.filter("up IS NOT NULL").groupBy(F.col("up").alias("key")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        further = state.select(F.col("key").alias("up"), F.col("up").alias("next"))
        state = written(state.join(sent, "key", "left").join(further, "up", "left").select(
            "key", F.col("next").alias("up"),
            (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens")), "sums")
    return state.drop("up")


def _merged(parts: DataFrame) -> DataFrame:
    """Shared nodes with the figures of all their shards."""
    total: list[Column] = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = parts.groupBy("key").agg(*total, F.max("up").alias("up"), F.min("conv_id").alias("conv_id"),
                                     F.max("depth").alias("depth"), F.max("chars").alias("chars"),
                                     F.max("ends_sha256").alias("ends_sha256"))
    below = nodes.filter("up IS NOT NULL").groupBy(F.col("up").alias("key")).agg(F.count(F.lit(1)).alias("below"))
    nodes = nodes.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("below", F.lit(0)))
    return written(nodes.withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).withColumn(
        "saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars")), "shared")


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, then by role and text hash; a null role or text counts as empty, and
    repeated rows are turns of their own. Rows without a conv_id are left out. ``conversations`` (conv_id) may
    name further conversations, also such without turns. No conversations give no rows, not even the root.

    ``conv_id`` is the smallest conversation that starts with the opening, ``depth`` its number of turns, the root
    having none. ``n_convs`` counts those conversations, ``n_children`` the openings one turn longer, ``n_leaves``
    the longest ones below. ``saved_tokens`` is what sharing saves below and including the node, in characters of
    text that need not be read again. ``ends_sha256`` is the digest of the ids of conversations that end here.
    A conversation must fit in a task's memory with 24 bytes per turn.
    """
    spark = turns.sparkSession
    sequences = _sequences(turns, conversations)
    size = sequences.agg(F.sum(F.size("path"))).first()[0] or 0
    shards = max(size // SHARD_TURNS + 1, spark.sparkContext.defaultParallelism)
    nodes = written(sequences.repartitionByRange(shards, "path").sortWithinPartitions("path")
                    .mapInArrow(_shard_nodes, NODE), "nodes")
    shared = _merged(nodes.filter("shared"))
    summed = _with_descendants(shared)
    parents = shared.select(F.col("key").alias("up"), F.col("conv_id").alias("up_conv_id"))
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
              F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")]
    # The few shared nodes are broadcast by the planner while they are small.
    rest = nodes.filter("NOT shared").join(parents, "up", "left").withColumn(
        "parent_conv_id", F.coalesce("up_conv_id", "parent_conv_id"))
    top = shared.drop("n_leaves", "saved_tokens").join(summed, "key").join(parents, "up", "left").withColumn(
        "parent_conv_id", F.col("up_conv_id"))
    return rest.select(*result).unionByName(top.select(*result))
