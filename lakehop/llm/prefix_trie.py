"""How much conversations share: the trie of their beginnings, with figures for each subtree.

A node is a distinct sequence of first turns. Figures are added up over subtrees by centroid
decomposition: a tree is split at its centroid, what lies below the centroid is added to every
node from there to the top, and the pieces are split again. A thread of a million turns thus needs
some twenty rounds of splits.

The forest is first cut where the number of conversations that pass a node changes its order of
magnitude, which bounds each piece. Tasks add up the pieces of the lowest order; their totals then
count in the pieces above, and so on up to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehop.llm.common import broadcast_if_within, map_batches, saved, ship_package

#: Digits of an order of magnitude, and trie nodes for each task.
DIGITS, TASK_NODES = 3, 1 << 18
#: A run of whitespace separates words.
WORD = r"[^\x20\x09-\x0D]+"


def subtree_sums(parent: np.ndarray, depth: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sums of each column of values over every node's subtree, by centroid decomposition.

    parent is the number of each node's parent, or -1. All trees, and all parts that they are
    split into, are worked on at once.
    """
    above, out, whole = parent.copy(), np.zeros_like(values), np.ones(len(parent), bool)
    by_depth = np.argsort(depth, kind="stable")
    levels = np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)
    while whole.any():
        levels = [inner for level in levels if len(inner := level[above[level] >= 0])]
        below = np.column_stack([whole, values * whole[:, None]])
        for level in reversed(levels):
            np.add.at(below, above[level], below[level])
        top = np.arange(len(parent))
        for level in levels:
            top[level] = top[above[level]]

        heavy = np.flatnonzero(whole & (2 * below[:, 0] >= below[top, 0]))
        heavy = heavy[np.lexsort((depth[heavy], top[heavy]))]
        centroids = heavy[np.append(top[heavy][1:] != top[heavy][:-1], True)]
        path, total = centroids, below[centroids, 1:]
        while len(path):
            out[path] += total
            inner = above[path] >= 0
            path, total = above[path[inner]], total[inner]

        whole[centroids] = False
        above[(above >= 0) & ~whole[above]] = -1
        above[centroids] = -1
    return out


PIECES = """conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
            saved_tokens long, a long, b long, parent_a long, parent_b long, is_top boolean"""


def add_up(table: pa.Table) -> pa.Table:
    """The figures of the nodes of some whole pieces; inner_ columns have what the pieces below add."""
    column = {name: table[name].to_numpy() for name in table.column_names}
    key, is_top = column["a"], column["is_top"]
    order = np.argsort(key)
    parent = np.where(is_top, -1, order[np.searchsorted(key[order], column["parent_a"]) % len(key)])
    children = column["inner_children"] + np.bincount(parent[~is_top], minlength=len(key))
    shared = (column["n_convs"] - 1) * column["n_words"]
    sums = subtree_sums(parent, column["depth"], np.column_stack([
        column["inner_leaves"] + (children == 0), column["inner_saved"] + shared]))
    return pa.table({
        "conv_id": table["conv_id"], "depth": table["depth"],
        "parent_conv_id": pa.array(column["conv_id"][parent], mask=is_top), "n_convs": table["n_convs"],
        "n_children": children, "n_leaves": sums[:, 0], "saved_tokens": sums[:, 1],
        **{name: table[name] for name in ("a", "b", "parent_a", "parent_b", "is_top")}})


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's conversation ids, from rows sorted by node and id."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        keys = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        ids = batch.column(2).to_pylist()
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(ids)]
        done = []
        for start, end in zip(edges[:-1], edges[1:]):
            text = ",".join(map(str, ids[start:end])).encode()
            if node == (following := tuple(keys[start].tolist())):
                digest.update(b"," + text)
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = following, hashlib.sha256(text)
        yield _digests(done)
    if node is not None:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], names=list(kinds))


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation's nodes, from the root on: their keys, and whether it ends there.

    A node's key, a and b, combines hashes of all turns so far with their places.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).where("conv_id is not null")
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = rows.withColumn("depth", F.row_number().over(order).cast("long")).select(
        "conv_id", "depth", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"),
        F.xxhash64("depth", "role", "text").alias("x"), F.xxhash64("text", "role", "depth").alias("y"))
    order = Window.partitionBy("conv_id").orderBy("depth")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("conv_id", "depth", "n_words", F.bit_xor("x").over(so_far).alias("a"), F.bit_xor("y").over(so_far).alias("b"),
                       "x", "y", F.lead("depth").over(order).isNull().alias("is_end"))
    rows = rows.select("conv_id", "depth", "n_words", "a", "b", F.expr("a ^ x").alias("parent_a"), F.expr("b ^ y").alias("parent_b"), "is_end")
    ids = rows.select("conv_id", F.lit(False).alias("is_end"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("is_end")))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = (ids.where("conv_id is not null").groupBy("conv_id").agg(F.min("is_end").alias("is_end"))
             .select("conv_id", zero.alias("depth"), zero.alias("n_words"), zero.alias("a"), zero.alias("b"),
                     none.alias("parent_a"), none.alias("parent_b"), "is_end"))
    return rows.unionByName(roots)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    turns has conv_id, turn, role and text; conversations may list more conv_ids, of conversations
    without turns. A node is named by depth, its number of turns, and conv_id, the least conversation
    that begins so. n_convs counts those conversations, n_children the next turns that they have,
    n_leaves the nodes below (or here) that have none. saved_tokens is the number of words that need
    not be read again in the subtree when each turn is read once. ends_sha256 is the digest of the ids of
    the conversations that end here, in order and joined by commas.

    Turns are sorted by turn, null first, then by role and text. Null roles and texts are empty. Rows
    without a conv_id are left out, and no conversations give no rows.
    """
    rows = saved(paths(turns, conversations), "paths")
    order = F.expr(f"(length(string(n_convs)) - 1) div {DIGITS}")
    busy = saved(rows.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("busy_conv_id"))
                 .where(F.col("n_convs") >= 10 ** DIGITS).select("a", "b", "busy_conv_id", order.alias("magnitude")), "busy")
    busy = broadcast_if_within(busy, 48)
    piece = Window.partitionBy("conv_id", "magnitude").orderBy("depth")
    placed = (rows.join(busy, ["a", "b"], "left").withColumn("magnitude", F.coalesce("magnitude", F.lit(0).cast("long")))
              .withColumn("piece", F.first("a").over(piece)).withColumn("is_top", F.row_number().over(piece) == 1))
    nodes = saved(placed.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *(F.max(c).alias(c) for c in ("depth", "n_words", "parent_a", "parent_b", "magnitude", "piece", "is_top"))), "nodes")
    found = {r["magnitude"]: r["count"] for r in nodes.groupBy("magnitude").count().collect()}

    ship_package(turns.sparkSession)
    inner = ["inner_children", "inner_leaves", "inner_saved"]
    pieces = turns.sparkSession.createDataFrame([], PIECES)
    for magnitude in sorted(found):
        tops = pieces.where("is_top").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
            F.count(F.lit(1)).alias(inner[0]), F.sum("n_leaves").alias(inner[1]), F.sum("saved_tokens").alias(inner[2]))
        part = nodes.where(F.col("magnitude") == magnitude).join(tops, ["a", "b"], "left").fillna(0, inner)
        task = F.pmod("piece", F.lit(found[magnitude] // TASK_NODES + 1))
        pieces = pieces.unionByName(saved(part.groupBy(task).applyInArrow(add_up, PIECES), "pieces"))

    named = pieces.where("is_top").join(busy.toDF("parent_a", "parent_b", "busy_conv_id", "magnitude"), ["parent_a", "parent_b"], "left")
    named = named.withColumn("parent_conv_id", F.col("busy_conv_id")).select(*pieces.columns)
    ends = rows.where("is_end").select("a", "b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    ends = map_batches(ends, digest_ends, "a long, b long, ends_sha256 string")
    return (pieces.where("not is_top").unionByName(named).join(ends, ["a", "b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
