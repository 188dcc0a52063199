"""The tree of shared beginnings of conversations.

Every distinct sequence of first turns is a node.  Conversations are cut into
rows of a fixed number of turns, and each row knows a hash of all turns before
it, so a row's nodes can be told without the rest of its conversation.  The
rows are sorted into shards by range.  A shard is a padded matrix of turn ids:
sorted, a change in a column or in one before it starts a node, and sums over
the rows between two starts describe it.  Only nodes at a shard's ends can go
on in the next shard; their parts are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotolake.llm.grouping import with_group_values
from rotolake.llm.workers import map_batches
from rotolake.session import checkpoint_root

#: Turns in a row of the matrix, and rows that a task holds at once, give or take the evenness of the ranges.
WIDTH, SHARD_ROWS = 16, 50_000
#: Turns are numbered in stretches of this many turn numbers, so a very long conversation is shared among tasks.
STRETCH = 64
_NODE = "struct<high:bigint,low:bigint>"


class PrefixTree(NamedTuple):
    """``nodes``, one row per node, and ``ends``, the ``node`` at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id",
                order: str = "turn", role: str = "role", text: str = "text") -> PrefixTree:
    """All sequences of first turns that conversations begin with, down from the one of no turns.

    Turns are equal if role and text are.  ``conversations`` (the id column)
    adds conversations that may have no turns.  The conversations that begin
    with a node are its members.  ``nodes`` has the key ``node``; ``id_column``,
    the smallest member, which with ``depth`` (its number of turns) names the
    node too; ``parent_conv``, the parent's smallest member; ``n_convs``;
    ``n_children``; ``n_leaves``, the nodes without children in its subtree; and
    ``saved_bytes``: what the subtree's last texts would take if every further
    member repeated them.

    Turns come in the order of ``order`` (a whole number; null first), then role
    and text, null counting as empty.  Repeated rows are turns of their own.
    Rows without a conversation id are left out.  Other columns are not read.
    """
    checkpoint_root(turns.sparkSession)
    rows = turns.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("conv"), F.col(order).alias("turn"),
        *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    # The place is part of a turn's id, so the ids of a sequence can be combined in any order.
    marked = numbered(rows, "conv", "turn", "role", "text").select(
        "conv", "place", F.xxhash64("place", "role", "text").alias("high"),
        F.xxhash64("text", "role", "place").alias("low"), F.octet_length("text").cast("long").alias("size")).checkpoint()
    ends = marked.groupBy("conv").agg(_all_ids(), F.sum("size").alias("bytes"))
    if conversations is not None:
        ends = ends.unionByName(conversations.select(F.col(id_column).cast("long").alias("conv")).dropna().distinct()
                                .join(ends.select("conv"), "conv", "left_anti")
                                .select("conv", _key(F.lit(0), F.lit(0)), F.lit(0).cast("long").alias("bytes")))
    ends = ends.checkpoint()
    rows = _matrix_rows(marked).checkpoint()
    shards = max(turns.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // SHARD_ROWS))
    root = ends.agg(F.min("conv").alias("conv"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        _key(F.lit(0), F.lit(0)), F.lit(None).cast(_NODE).alias("parent"), F.lit(0).cast("long").alias("depth"), "conv",
        "n_convs", F.lit(0).cast("long").alias("before"))
    found = _nodes(rows.withColumns({"shared": F.lit(0).cast("long"), "leaf": F.lit(0).cast("long")}), shards)
    family = _family(found.select(*root.columns).unionByName(root).checkpoint()).checkpoint()
    # A conversation is the smallest member from some depth on; what comes before that it shares with smaller ones.
    own = family.groupBy("conv").agg(F.min(F.struct("depth", "before"))["before"].alias("own_from"),
                                     F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    shares = ends.join(own, "conv", "left").select(
        "conv", F.coalesce("own_from", "bytes").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    sums = _nodes(rows.join(shares, "conv"), shards).select("node", "depth", "saved", "leaves").checkpoint()
    top = sums.where("depth = 1").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")) \
        .select(_key(F.lit(0), F.lit(0)), F.coalesce("saved", F.lit(0)).alias("saved"),
                F.coalesce("leaves", F.lit(1)).alias("leaves"))
    nodes = family.join(sums.drop("depth").unionByName(top), "node").select(
        "node", F.col("conv").alias(id_column), "depth", "parent_conv", "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes"))
    return PrefixTree(nodes, ends.select("node", F.col("conv").alias(id_column)))


def numbered(turns: DataFrame, key: str, order: str, *ties: str) -> DataFrame:
    """``turns`` with each row's ``place`` in its ``key``, from 0, by the whole number ``order`` (null first)."""
    stretch = F.floor(F.col(order) / STRETCH)
    rows = turns.withColumn("_stretch", F.coalesce(stretch, F.lit(-1 << 62)))
    earlier = Window.partitionBy(key).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    begins = rows.groupBy(key, "_stretch").agg(F.count(F.lit(1)).alias("_rows")) \
        .select(key, "_stretch", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_begin"))
    within = Window.partitionBy(key, "_stretch").orderBy(F.col(order).asc_nulls_first(), *ties)
    return rows.withColumn("_row", F.row_number().over(within)).join(begins, [key, "_stretch"]) \
        .withColumn("place", F.col("_begin") + F.col("_row") - 1).select(*turns.columns, "place")


def _key(high: Column, low: Column) -> Column:
    return F.struct(high.cast("long").alias("high"), low.cast("long").alias("low")).alias("node")


def _all_ids() -> Column:
    return _key(F.bit_xor("high"), F.bit_xor("low"))


def _matrix_rows(marked: DataFrame) -> DataFrame:
    """``WIDTH`` turns of a conversation a row, with the key and the size of all turns before them."""
    cut = marked.groupBy("conv", F.floor(F.col("place") / WIDTH).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "high", "low", "size"))).alias("turns"),
        F.bit_xor("high").alias("high"), F.bit_xor("low").alias("low"), F.sum("size").alias("size"))
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = {f"before_{c}": F.coalesce(f(c).over(earlier), F.lit(0)) for c, f in (
        ("high", F.bit_xor), ("low", F.bit_xor), ("size", F.sum))}
    return cut.select("conv", "block", *[v.alias(k) for k, v in before.items()], "turns")


def _nodes(rows: DataFrame, shards: int) -> DataFrame:
    """Every node but the root, with the sums over its members."""
    order = ["block", "before_high", "before_low", "turns", "conv"]
    parts = map_batches(
        rows.select(*order, "before_size", "shared", "leaf").repartitionByRange(shards, *order), _shard_nodes,
        "high bigint, low bigint, parent_high bigint, parent_low bigint, depth bigint, conv bigint, n_convs bigint, "
        "before bigint, saved bigint, leaves bigint, open boolean").select(
        _key(F.col("high"), F.col("low")), _key(F.col("parent_high"), F.col("parent_low")).alias("parent"), "depth",
        "conv", "n_convs", "before", "saved", "leaves", "open").checkpoint()
    joined = parts.where("open").groupBy("node", "parent", "depth", "before").agg(
        F.min("conv").alias("conv"), *[F.sum(c).alias(c) for c in ("n_convs", "saved", "leaves")])
    return parts.where("not open").drop("open").unionByName(joined)


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    block, before_high, before_low, conv, before_size, shared, leaf = (
        table[c].to_numpy() for c in ("block", "before_high", "before_low", "conv", "before_size", "shared", "leaf"))
    lists = table["turns"].combine_chunks()
    length = np.diff(lists.offsets.to_numpy())
    filled = np.arange(WIDTH) < length[:, None]
    high, low, size = (np.full(filled.shape, empty, np.int64) for empty in (np.iinfo(np.int64).min, 0, 0))
    for matrix, name in ((high, "high"), (low, "low"), (size, "size")):
        matrix[filled] = lists.flatten().field(name).to_numpy()

    order = np.lexsort([conv, *[m[:, k] for k in reversed(range(WIDTH)) for m in (low, high)],
                        before_low, before_high, block])
    block, before_high, before_low, conv, before_size, shared, leaf, filled, high, low, size = (
        x[order] for x in (block, before_high, before_low, conv, before_size, shared, leaf, filled, high, low, size))
    change = np.ones(filled.shape, bool)
    change[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    change[1:, 0] |= np.any([x[1:] != x[:-1] for x in (block, before_high, before_low)], 0)
    change = np.logical_or.accumulate(change, 1)
    keys = [np.bitwise_xor.accumulate(np.column_stack([first, np.where(filled, ids, 0)]), 1)
            for first, ids in ((before_high, high), (before_low, low))]
    before = before_size[:, None] + np.cumsum(size, 1) - size
    for k in range(int(length.max())):
        row = np.flatnonzero(filled[:, k])
        start = np.flatnonzero(change[row, k])
        first = row[start]
        is_open = first == 0
        is_open[-1] |= row[-1] == len(conv) - 1
        saved = np.maximum(shared[row] - before[row, k], 0)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
            keys[0][first, k + 1], keys[1][first, k + 1], keys[0][first, k], keys[1][first, k],
            block[first] * WIDTH + k + 1, np.minimum.reduceat(conv[row], start), np.diff(start, append=len(row)),
            before[first, k], np.add.reduceat(saved, start), np.add.reduceat(leaf[row], start), is_open)],
            ["high", "low", "parent_high", "parent_low", "depth", "conv", "n_convs", "before", "saved", "leaves", "open"])


def _family(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv`` and ``n_children``, also where one node has much of the table as children."""
    both = nodes.select("node", F.col("node").alias("at"), "conv", F.lit(True).alias("itself")).unionByName(
        nodes.where("parent is not null").select("node", F.col("parent").alias("at"), "conv", F.lit(False).alias("itself")))
    met = with_group_values(both, "at", {
        "at_conv": F.max(F.when(F.col("itself"), F.col("conv"))),
        "children": F.sum((~F.col("itself")).cast("long"))}, both.count(), F.col("node"))
    found = met.groupBy("node").agg(F.max(F.when(~F.col("itself"), F.col("at_conv"))).alias("parent_conv"),
                                    F.max(F.when(F.col("itself"), F.col("children"))).alias("n_children"))
    return nodes.drop("parent").join(found, "node")
