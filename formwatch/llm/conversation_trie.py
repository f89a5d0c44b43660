"""The prefix tree of all conversations, to see how much they share.

Every sequence of opening turns is a node; the conversations that start with it
are its members. A node is known by a 128-bit digest of its turns. Subtrees with
few turns are dealt to shards. A shard gives its nodes the slots of a minimal
perfect hash, scatters members into flat arrays by slot, and adds subtrees up
through the slots of their parents, deepest nodes first. The few nodes above
these subtrees are shared by many conversations: Spark counts their members, and
one more table of the same kind adds up what lies below them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from formwatch.llm.batches import words_of
from formwatch.session import stored

NODE = ["depth", "high", "low"]
SHARD_FACTOR = 4        # a shard has about so many times the square root of all turns
ID_RANGE = 1024         # conversation ids joined into one text at once
MOST_BROADCAST = 200_000

_NODE_SCHEMA = ("depth long, high long, low long, conv_id long, parent_high long, parent_low long, "
                "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
                "ends_sha256 string")


def _spread(high: np.ndarray, low: np.ndarray, level: int) -> np.ndarray:
    mixed = (high ^ np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93) ^ low
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(20)


class SlotTable:
    """Slots 0 to n - 1 for n different digests, without storing them in a dictionary.

    Each level has two places for every digest left. A digest alone at its place
    gets the next free slot there, the others move on to the next level.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self._levels: list[np.ndarray] = []
        self.digests = np.zeros((2, len(high)), dtype=np.uint64)
        first, left = 0, np.stack([high, low])
        while left.shape[1]:
            places = (_spread(*left, len(self._levels)) % np.uint64(2 * left.shape[1])).astype(np.int64)
            alone = np.bincount(places, minlength=2 * left.shape[1]) == 1
            slots = np.where(alone, first + np.cumsum(alone) - 1, -1)
            self._levels.append(slots)
            found = slots[places]
            self.digests[:, found[found >= 0]] = left[:, found >= 0]
            first, left = first + int(alone.sum()), left[:, found < 0]

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slots of digests; -1 for one that is not in the table."""
        out = np.full(len(high), -1)
        open_ = np.arange(len(high))
        for level, slots in enumerate(self._levels):
            places = (_spread(high[open_], low[open_], level) % np.uint64(len(slots))).astype(np.int64)
            out[open_] = slots[places]
            open_ = open_[slots[places] < 0]
        # A foreign digest may also meet a slot, so compare the whole of it.
        known = out >= 0
        known[known] = ((self.digests[0, out[known]] == high[known]) & (self.digests[1, out[known]] == low[known]))
        return np.where(known, out, -1)


def _different(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    new = np.ones(len(high), dtype=bool)
    new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    return high[new], low[new]


def _add_up(depth: np.ndarray, parent: np.ndarray, sums: list[np.ndarray]) -> None:
    """Add each node's sums to its parent's, deepest nodes first; ``parent`` is -1 at the top."""
    order = np.argsort(-depth, kind="stable")
    edges = np.flatnonzero(np.diff(depth[order])) + 1
    for nodes in np.split(order, edges):
        nodes = nodes[parent[nodes] >= 0]
        for values in sums:
            np.add.at(values, parent[nodes], values[nodes])


def _columns(table: pa.Table, unsigned: tuple[str, ...]) -> dict[str, np.ndarray]:
    out = {n: table.column(n).fill_null(0).to_numpy() for n in table.column_names}
    return out | {n: out[n].view(np.uint64) for n in unsigned}


def _hash_ids(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, np.sort(ids).tolist())).encode()).hexdigest()


_NO_IDS = hashlib.sha256(b"").hexdigest()


def _shard(table):
    """Nodes of the subtrees in one shard, from a row for each turn of each member."""
    rows = _columns(table, ("high", "low", "parent_high", "parent_low"))
    slots = SlotTable(*_different(rows["high"], rows["low"]))
    slot = slots.find(rows["high"], rows["low"])
    size = slots.digests.shape[1]

    def of_node(name: str) -> np.ndarray:
        values = np.zeros(size, dtype=rows[name].dtype)
        values[slot] = rows[name]
        return values

    members = np.bincount(slot, minlength=size)
    conv_id = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(conv_id, slot, rows["conv_id"])
    depth, parent_high, parent_low, top = map(of_node, ("depth", "parent_high", "parent_low", "is_top"))
    parent = np.where(top, -1, slots.find(parent_high, parent_low))
    children = np.bincount(parent[parent >= 0], minlength=size)
    leaves, saved = (children == 0).astype(np.int64), (members - 1) * of_node("words")
    _add_up(depth, parent, [leaves, saved])
    hashes = np.full(size, _NO_IDS, dtype=object)
    ends = np.flatnonzero(rows["is_end"])
    ends = ends[np.argsort(slot[ends], kind="stable")]
    for part in np.split(ends, np.flatnonzero(np.diff(slot[ends])) + 1):
        if len(part):
            hashes[slot[part[0]]] = _hash_ids(rows["conv_id"][part])
    above = of_node("parent_conv_id")
    return pa.table({
        "depth": depth, "high": slots.digests[0].view(np.int64), "low": slots.digests[1].view(np.int64),
        "conv_id": conv_id, "parent_high": parent_high.view(np.int64), "parent_low": parent_low.view(np.int64),
        "parent_conv_id": pa.array(np.where(top, above, conv_id[parent]), mask=depth == 0),
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": pa.array(hashes, pa.string())}).append_column("is_top", pa.array(top.astype(bool)))


def _crown(table):
    """The shared nodes, to which the sums of the subtrees below them are added."""
    rows = _columns(table.drop_columns(["ends_sha256"]), ("high", "low", "parent_high", "parent_low"))
    slots = SlotTable(rows["high"], rows["low"])
    slot = slots.find(rows["high"], rows["low"])
    order = np.argsort(slot)    # rows by slot
    rows = {n: v[order] for n, v in rows.items()}
    depth = rows["depth"]
    parent = np.where(depth == 0, -1, slots.find(rows["parent_high"], rows["parent_low"]))
    children = np.bincount(parent[parent >= 0], minlength=len(depth)) + rows["n_children"]
    leaves = rows["n_leaves"] + (children == 0)
    saved = rows["saved_tokens"] + (rows["n_convs"] - 1) * rows["words"]
    _add_up(depth, parent, [leaves, saved])
    return pa.table({
        "depth": depth, "high": rows["high"].view(np.int64), "low": rows["low"].view(np.int64),
        "conv_id": rows["conv_id"], "parent_high": rows["parent_high"].view(np.int64),
        "parent_low": rows["parent_low"].view(np.int64),
        "parent_conv_id": pa.array(rows["conv_id"][parent], mask=depth == 0), "n_convs": rows["n_convs"],
        "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": table.column("ends_sha256").take(pa.array(order))})


def _hash_in_order(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of rows with the same node, over their joined texts."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array([v]) for v in node), pa.array([digest.hexdigest()])],
                                          [*NODE, "ends_sha256"])
    for batch in stream:
        for *key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != node:
                if node:
                    yield done()
                node, digest = key, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
    if node:
        yield done()


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for each conversation and depth, the empty start included.

    Only hashes and word counts of the turns are shuffled. The digest of a prefix
    joins the hashes of its turns with their places, so it can be built by a
    running sum.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    told = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.lit(1).alias("told"),
                        F.xxhash64(role, text).alias("one"), F.xxhash64(text, F.lit(7), role).alias("two"),
                        F.size(words_of(text)).cast("long").alias("words"))
    if conversations is not None:
        told = told.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"),
                                                     F.lit(0).alias("told")), allowMissingColumns=True)
    every = W.partitionBy("conv_id")
    order = every.orderBy("told", F.asc_nulls_first("turn"), "one", "two")
    so_far = order.rowsBetween(W.unboundedPreceding, 0)
    numbered = (told.where(F.col("conv_id").isNotNull())
                .withColumns({"depth": F.sum("told").over(so_far), "row": F.row_number().over(order),
                              "length": F.sum("told").over(every)})
                .withColumns({"one": F.when(F.col("told") == 1, F.xxhash64("depth", "one")),
                              "two": F.when(F.col("told") == 1, F.xxhash64("two", "depth"))})
                .withColumns({"high": F.bit_xor("one").over(so_far), "low": F.bit_xor("two").over(so_far)}))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")

    def place(depth: Column, high: Column, low: Column, above: list[Column], words: Column) -> Column:
        return F.struct(depth.alias("depth"), high.alias("high"), low.alias("low"), above[0].alias("parent_high"),
                        above[1].alias("parent_low"), words.alias("words"),
                        (depth == F.col("length")).alias("is_end"), (F.col("length") - depth + 1).alias("turns_left"))
    start = F.when(F.col("row") == 1, F.array(place(zero, zero, zero, [none, none], zero)))
    turn = F.when(F.col("told") == 1, F.array(place(
        F.col("depth"), F.col("high"), F.col("low"),
        [F.col("high").bitwiseXOR(F.col("one")), F.col("low").bitwiseXOR(F.col("two"))], F.col("words"))))
    nothing = F.array().cast(numbered.select(turn.alias("t")).schema["t"].dataType)
    return numbered.select("conv_id", F.inline(F.concat(F.coalesce(start, nothing), F.coalesce(turn, nothing))))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (conv_id, turn, role, text).

    Turns follow in order of ``turn``, NULL first; a missing role or text counts as
    empty. Turns without a ``conv_id`` belong to no conversation. ``conversations``
    may name more of them (conv_id), so that those without turns count too.

    Columns: ``conv_id``, the smallest member; ``depth``, the number of turns;
    ``parent_conv_id``; ``n_convs``, members; ``n_children``; ``n_leaves``, childless
    nodes in the subtree; ``saved_tokens``, words of the subtree that need no
    second storage; ``ends_sha256``, a digest of the ids of members that end here,
    ascending and joined by commas. Without conversations there is no node.
    """
    paths = stored(_paths(turns, conversations), "conversation-paths")
    total = paths.count()
    limit = SHARD_FACTOR * math.ceil(math.sqrt(total + 1))
    one_of = [F.max(c).alias(c) for c in ("parent_high", "parent_low", "words")]
    shared = stored(paths.groupBy(*NODE).agg(
        F.sum("turns_left").alias("turns_left"), F.min("conv_id").alias("least_id"), F.count("*").alias("n_convs"),
        *one_of).where(F.col("turns_left") > limit).drop("turns_left"), "shared-prefixes")
    n_shared = shared.count()
    marks = shared.select(*NODE, "least_id")
    marked = paths.join(F.broadcast(marks) if n_shared <= MOST_BROADCAST else marks, NODE, "left")

    # The first node of a conversation that is not shared names the subtree.
    way = W.partitionBy("conv_id").orderBy("depth")
    top = F.when(F.col("least_id").isNull(), F.struct("high", "low"))
    dealt = (marked.withColumns({
        "top": F.first(top, ignorenulls=True).over(way.rowsBetween(W.unboundedPreceding, 0)),
        "parent_conv_id": F.lag("least_id").over(way)})
        .where("least_id is null")
        .select("conv_id", *NODE, "parent_high", "parent_low", "words", F.col("is_end").cast("int"), "parent_conv_id",
                (F.col("top") == F.struct("high", "low")).cast("int").alias("is_top"),
                F.pmod(F.xxhash64("top"), F.lit(total // limit + 1)).alias("shard")))
    below = stored(dealt.groupBy("shard").applyInArrow(_shard, _NODE_SCHEMA + ", is_top boolean"), "prefix-subtrees")

    sums = (below.where("is_top and depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_high").alias("high"), F.col("parent_low").alias("low"))
        .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
             F.sum("saved_tokens").alias("saved_tokens")))
    ids = F.array_sort(F.collect_list("conv_id")).cast("array<string>")
    ends = (marked.where("is_end and least_id is not null")
            .groupBy(*NODE, F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(F.array_join(ids, ",").alias("ids"))
            .repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids")
            .mapInArrow(_hash_in_order, "depth long, high long, low long, ends_sha256 string"))
    crown = (shared.withColumnRenamed("least_id", "conv_id").join(sums, NODE, "left").join(ends, NODE, "left")
             .fillna(0, ["n_children", "n_leaves", "saved_tokens"]).fillna(_NO_IDS, ["ends_sha256"])
             .groupBy(F.lit("all")).applyInArrow(_crown, _NODE_SCHEMA))
    out = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return below.select(*out).union(crown.select(*out))
