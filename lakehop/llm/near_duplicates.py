"""Near-duplicate documents: circulant MinHash, banding, and exact Jaccard verification.

Two permutations make a whole signature: one places each shingle on a circle, the other is
turned by one position for each coordinate. Documents that agree on all rows of a band and,
roughly, on the whole signature are candidates. Groups of candidates are then compared on
their full shingle sets. Equal sets take part once. Within a group a document is only compared
with those that no link has reached yet, so no group's pairs are listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehop.llm import textarrays as ta
from lakehop.llm.common import broadcast_if_within, map_batches, saved, text_column

WORDS = 5
#: Percent of the union that two sets must share.
SIMILARITY = 75
#: A pair at the limit is missed by all bands with a probability of 5e-6.
BANDS, ROWS = 32, 4
#: Coordinates whose last two bits may differ: six standard deviations above a pair at the limit.
UNLIKE = 50
#: Candidates of one band that a task compares at once, by their sketches. More are split into
#: blocks, and each pair of blocks is compared.
BLOCK = 200_000
#: Shingles that a task compares at once, 8 bytes each in every copy of them.
PART_SHINGLES = 1 << 22
#: Band keys for each task.
TASK_ROWS = 400_000


def shingle_sets(chunk: ta.Chunk) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of five words in lower case; of all if it has fewer."""
    words = ta.words(chunk)
    hashes = ta.span_hashes(ta.prefix_sums(ta.LOWER[chunk.data]), words.starts, words.ends)
    shingles, at = ta.windows(hashes, words.text, WORDS)
    edges = np.searchsorted(words.text[at], np.arange(len(chunk) + 1))
    sums, first = ta.prefix_sums(hashes), np.searchsorted(words.text, np.arange(len(chunk) + 1))
    short = ta.span_hashes(sums, first[:-1], first[1:])
    return [np.unique(shingles[a:b]) if b > a else short[i:i + 1][:first[i + 1] - first[i]]
            for i, (a, b) in enumerate(zip(edges[:-1], edges[1:]))]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """BANDS * ROWS coordinates for each set; an empty set has the greatest number in all."""
    full = [i for i, s in enumerate(sets) if len(s)]
    out = np.full((len(sets), BANDS * ROWS), 0xFFFFFFFF, np.uint32)
    if full:
        circle = (np.concatenate([sets[i] for i in full]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *(len(sets[i]) for i in full[:-1])])
        for k in range(BANDS * ROWS):
            x = circle + np.uint32(k)
            x ^= x >> np.uint32(16)
            x *= np.uint32(0x7FEB352D)
            x ^= x >> np.uint32(15)
            x *= np.uint32(0x846CA68B)
            out[full, k] = np.minimum.reduceat(x, starts)
    return out


def sketches(signature: np.ndarray) -> np.ndarray:
    """Two bits of each coordinate, 32 coordinates to an integer."""
    bits = (signature >> np.uint32(9) & np.uint32(3)).astype(np.uint64).reshape(len(signature), -1, 32)
    return (bits << (2 * np.arange(32, dtype=np.uint64))).sum(2, dtype=np.uint64)


def band_keys(signature: np.ndarray) -> np.ndarray:
    rows = signature.astype(np.uint64).reshape(len(signature), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for r in range(ROWS):
        keys = ta.mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, r])
    return keys


def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in ta.chunks(batch.column(1)):
            sets = shingle_sets(chunk)
            signature = signatures(sets)
            keys = band_keys(signature).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0).slice(chunk.first, len(chunk)),
                "n_shingles": np.array([len(s) for s in sets], np.int64),
                "digest": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                "bands": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel()),
                "sketch": pa.array([s.tobytes() for s in sketches(signature)], pa.binary())})


def reach(size: int, near) -> np.ndarray:
    """For each of size members the first member of its component.

    near(i, others) says which of the others link to i. Each member is compared once with
    those not reached before it.
    """
    root, left = np.arange(size), np.arange(size)
    while len(left):
        first, left, frontier = left[0], left[1:], [left[0]]
        while frontier and len(left):
            hit = near(frontier.pop(), left)
            root[left[hit]] = first
            frontier.extend(left[hit].tolist())
            left = left[~hit]
    return root


def compare_sketches(table: pa.Table) -> pa.Table:
    """Edges that span the components of likely pairs under each band key of a task."""
    key, ids, n = (np.concatenate([np.frombuffer(x, np.int64) for x in table[c].to_pylist()]) for c in ("key", "ids", "n"))
    sketch = np.concatenate([np.frombuffer(x, np.uint64).reshape(-1, BANDS * ROWS // 32) for x in table["sketches"].to_pylist()])
    order = np.lexsort((ids, key))
    key, ids, n, sketch = key[order], ids[order], n[order], sketch[order]

    def alike(a, b) -> np.ndarray:
        x = sketch[a] ^ sketch[b]
        unlike = np.bitwise_count((x | x >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(-1)
        return (unlike <= UNLIKE) & (100 * np.minimum(n[a], n[b]) >= SIMILARITY * np.maximum(n[a], n[b]))

    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    sizes = np.diff(np.append(starts, len(key)))
    two = starts[sizes == 2]
    two = two[alike(two, two + 1)]
    a, b = [ids[two]], [ids[two + 1]]
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        root = start + reach(size, lambda i, others: alike(start + i, start + others))
        linked = np.flatnonzero(root != start + np.arange(size))
        a.append(ids[root[linked]])
        b.append(ids[start + linked])
    pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)], 1), axis=0)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    return pa.table({"a": pairs.min(1) if len(pairs) else pairs[:, 0], "b": pairs.max(1) if len(pairs) else pairs[:, 1]})


def candidate_edges(sets: DataFrame) -> DataFrame:
    """Edges a, b between documents of sets (doc_id, n_shingles, bands, sketch) that may be similar.

    Two documents that share a band key and look alike by their sketches are connected, if not
    by an edge of their own then by a path.
    """
    tasks = int(sets.count() * BANDS // TASK_ROWS) + 1
    hot = {r["key"]: -(-r["count"] // BLOCK) for r in sets.select(F.explode("bands").alias("key")).groupBy("key").count()
           .where(F.col("count") > BLOCK).toLocalIterator()}

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(2).flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), BANDS)
            ids, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            sketch = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint64).reshape(batch.num_rows, -1)
            if hot:
                keys, row = split_hot(keys, row, ids, hot)
            task = keys.view(np.uint64) % np.uint64(tasks)
            order = np.argsort(task, kind="stable")
            used, first = np.unique(task[order], return_index=True)
            parts = np.split(order, first[1:])
            yield pa.RecordBatch.from_pydict({
                "task": used.astype(np.int64), "key": [keys[p].tobytes() for p in parts], "ids": [ids[row[p]].tobytes() for p in parts],
                "n": [n[row[p]].tobytes() for p in parts], "sketches": [sketch[row[p]].tobytes() for p in parts]})

    sent = map_batches(sets.select("doc_id", "n_shingles", "bands", "sketch"), send,
                       "task long, key binary, ids binary, n binary, sketches binary")
    return sent.groupBy("task").applyInArrow(compare_sketches, "a long, b long").distinct()


def split_hot(keys: np.ndarray, row: np.ndarray, ids: np.ndarray, hot: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows under a hot key, given once for each pair of blocks that their own block is in."""
    is_hot = np.isin(keys, np.fromiter(hot, np.int64))
    out_keys, out_rows = [keys[~is_hot]], [row[~is_hot]]
    for i in np.flatnonzero(is_hot):
        blocks = hot[int(keys[i])]
        own = int(ta.mix(ids[row[i]:row[i] + 1].view(np.uint64))[0] % np.uint64(blocks))
        others = np.arange(blocks)
        pair = np.minimum(own, others) * blocks + np.maximum(own, others) + 1
        out_keys.append(ta.mix(keys[i:i + 1].view(np.uint64) + pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64))
        out_rows.append(np.full(blocks, row[i]))
    return np.concatenate(out_keys), np.concatenate(out_rows)


def components(edges: DataFrame) -> DataFrame:
    """The connected components of edges a, b: node and root, the least node, without the roots.

    Large-star and small-star steps in turn link each node to ever smaller ones. Every step is
    a grouping and a join on the nodes, and is written down, so a lost executor costs one step.
    """
    def linked(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct()

    now = saved(linked(edges), "components")
    state = None
    while True:
        both = now.select(F.col("node").alias("a"), F.col("root").alias("b")).union(now.select("root", "node"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select("b", F.col("least").alias("a"))
        stars = linked(large)
        least = stars.groupBy("node").agg(F.min("root").alias("least"))
        small = stars.join(least, "node").select(F.explode(F.array("node", "root")).alias("a"), F.col("least").alias("b"))
        now = saved(linked(small), "components")
        seen = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 40))).first())
        if seen == state or not seen[0]:
            return now
        state = seen


SETS = "doc_id long, part string, shingles binary"


def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in ta.chunks(batch.column(2)):
            rows = batch.slice(chunk.first, len(chunk))
            sets = [s.tobytes() for s in shingle_sets(chunk)]
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(sets, pa.binary())],
                                             names=["doc_id", "part", "shingles"])


def compare_sets(table: pa.Table) -> pa.Table:
    """Edges that span the components of similar sets, by exact Jaccard similarity."""
    ids = table["doc_id"].to_numpy()
    order = np.argsort(ids, kind="stable")
    raw = table["shingles"].to_pylist()
    sets = [np.frombuffer(raw[i], np.uint64) for i in order]
    ids = ids[order]
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    mark = np.zeros(flat.max(initial=0) + 1, bool)
    held = {"docs": np.arange(len(ids)), "flat": flat, "starts": starts}

    def near(i: int, others: np.ndarray) -> np.ndarray:
        if len(others) * 2 < len(held["docs"]):
            n = sizes[others]
            ends = np.cumsum(n)
            held.update(docs=others, starts=ends - n, flat=flat[np.repeat(starts[others] - ends + n, n) + np.arange(ends[-1])])
        own = flat[starts[i]:starts[i] + sizes[i]]
        mark[own] = True
        common = np.add.reduceat(mark[held["flat"]], held["starts"], dtype=np.int64)[np.searchsorted(held["docs"], others)]
        mark[own] = False
        return 100 * common >= SIMILARITY * (sizes[i] + sizes[others] - common)

    root = reach(len(ids), near)
    linked = np.flatnonzero(root != np.arange(len(ids)))
    return pa.table({"a": ids[root[linked]], "b": ids[linked]})


def similar_pairs(docs: DataFrame, parts: DataFrame) -> DataFrame:
    """Edges a, b between similar documents of one part; parts has doc_id and part."""
    parts = saved(parts, "candidates")
    texts = docs.join(broadcast_if_within(parts, 32), "doc_id").select("doc_id", "part", "text")
    return map_batches(texts, read_sets, SETS).groupBy("part").applyInArrow(compare_sets, "a long, b long")


def block_pairs(members: DataFrame) -> DataFrame:
    """Parts of large groups in which every two documents meet, unless both are of the main component.

    members has doc_id, root, n_shingles and main. Either kind is dealt to blocks of half a part.
    """
    blocks = members.groupBy("root").agg(*(
        F.ceil(F.sum(F.when(kind, F.col("n_shingles")).otherwise(0)) / (PART_SHINGLES / 2)).cast("int").alias(name)
        for kind, name in ((F.col("main"), "mains"), (~F.col("main"), "others")))).where("others > 0")
    dealt = members.join(F.broadcast(blocks), "root").withColumn(
        "own", F.pmod(F.xxhash64("doc_id"), F.when(F.col("main"), F.col("mains")).otherwise(F.col("others"))).cast("int"))

    def upto(n: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), n), lambda i: i < n)

    with_main = F.transform(upto(F.col("mains")), lambda i: F.concat_ws(" ", "root", F.lit("main"), i, "own"))
    with_others = F.transform(upto(F.col("others")), lambda i: F.when(F.col("main"), F.concat_ws(" ", "root", F.lit("main"), "own", i))
                              .otherwise(F.concat_ws(" ", "root", F.least("own", i), F.greatest("own", i))))
    return dealt.select("doc_id", F.explode(F.when(F.col("main"), with_others).otherwise(F.concat(with_main, with_others))).alias("part"))


def verified_edges(docs: DataFrame, groups: DataFrame, sizes: DataFrame) -> DataFrame:
    """Edges a, b that span the components of similar documents of one group.

    groups has node and root without the roots, sizes doc_id and n_shingles. A group of more
    than PART_SHINGLES is dealt to blocks, and each is first compared together with the group's
    first block. In a group of near copies this links nearly all. Then those outside the
    greatest component are compared with all others, block by block.
    """
    members = saved(groups.union(groups.select("root", "root").distinct()).toDF("doc_id", "root").join(sizes, "doc_id"), "candidates")
    blocks = saved(members.groupBy("root").agg(F.sum("n_shingles").alias("total")).where(F.col("total") > PART_SHINGLES)
                   .select("root", F.ceil(F.col("total") / (PART_SHINGLES / 2)).cast("int").alias("blocks")), "blocks")
    whole = members.join(F.broadcast(blocks), "root", "left_anti").select("doc_id", F.col("root").cast("string").alias("part"))
    if blocks.isEmpty():
        return similar_pairs(docs, whole)
    large = saved(members.join(F.broadcast(blocks), "root"), "candidates")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.when(own == 0, F.sequence(F.lit(1), F.col("blocks") - 1)).otherwise(F.array(own))
    first = saved(similar_pairs(docs, whole.union(
        large.select("doc_id", "root", F.explode(others).alias("other")).select("doc_id", F.concat_ws(" ", "root", "other")))), "links")

    found = components(first).toDF("doc_id", "component")
    placed = saved(large.drop("blocks").join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "candidates")
    main = (placed.groupBy("root", "component").agg(F.sum("n_shingles").alias("n")).groupBy("root")
            .agg(F.max_by("component", F.struct("n", "component")).alias("greatest")))
    rest = placed.join(F.broadcast(main), "root").withColumn("main", F.col("component") == F.col("greatest"))
    return first.union(similar_pairs(docs, block_pairs(rest.select("doc_id", "root", "n_shingles", "main"))))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document its component of near duplicates: doc_id, n_shingles, component_id, kept.

    Two documents are linked if they share SIMILARITY percent of the union of their five-word
    shingles. component_id is the least doc_id that links lead to, and that document is kept. A
    text of fewer words is one shingle; a null or empty text, or one without words, is linked
    with nothing. Ids should not repeat; rows without an id are left out, other columns ignored.
    """
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), text_column(docs, text).alias("text")).where("doc_id is not null")
    profiles = saved(map_batches(rows, profile_batches, "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"),
                     "signatures")
    full = profiles.where("n_shingles > 0")
    first = full.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    same = saved(full.select("doc_id", "digest").join(first.where("copies > 1").drop("copies"), "digest")
                 .where("doc_id <> first").select("doc_id", "first"), "copies")
    sets = profiles.where("n_shingles > 0").join(same.select("doc_id"), "doc_id", "left_anti")
    groups = components(candidate_edges(sets))
    links = components(verified_edges(rows, groups, sets.select("doc_id", "n_shingles")))
    labels = (same.join(links, same["first"] == links["node"], "left")
              .select("doc_id", F.coalesce("root", "first").alias("component"))
              .union(links.select("node", "root")))
    component: Column = F.coalesce("component", "doc_id")
    return profiles.select("doc_id", "n_shingles").join(labels, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
