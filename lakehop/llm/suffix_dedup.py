"""Exact deduplication of passages: bytes of strings that occur earlier in the corpus are removed.

Every string of LENGTH bytes belongs to the least hash of the short grams inside it, so equal
strings, wherever they stand, go to the same task. Neighbouring strings with one least gram
travel together as a segment. Only grams that occur more than once are sent. A task sorts the
suffixes of its segments by the deep-shallow method: multikey quicksort on a few words, then
blind tries for groups with a long common prefix. Suffixes that agree on LENGTH bytes become
neighbours; the earliest stays and the others are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehop.llm import textarrays as ta
from lakehop.llm.common import broadcast_if_within, map_batches, saved, ship_package, text_column

#: Bytes of a removed string, and of the grams inside it.
LENGTH, GRAM = 100, 28
#: Bytes that multikey quicksort looks at before blind tries take over.
SHALLOW = 24
#: Text for each task, and bits of the table of repeated grams. A full table only lets more text through.
TASK_BYTES, TABLE_BITS = 16 << 20, 1 << 27


def suffix_order(text: np.ndarray, at: np.ndarray, group: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of text that begin at the given places by group, then by limit bytes.

    Returns their order, and which of them agree with the one before on group and limit bytes.
    The text needs limit + 8 more bytes after the last suffix's start; limit is below 256.
    """
    words = np.ndarray((max(len(text) - 7, 0),), ">u8", text, strides=(1,))
    order = np.argsort(group, kind="stable")
    head, same = np.zeros(len(at), np.int64), np.zeros(len(at), bool)
    slots = np.arange(len(at))

    def sort_groups(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort each group's suffixes by key and split it where keys differ."""
        by_key = np.lexsort((keys, head[slots]))
        order[slots], keys, heads = order[slots][by_key], keys[by_key], head[slots]
        new = np.append(True, (heads[1:] != heads[:-1]) | (keys[1:] != keys[:-1]))[:len(slots)]
        head[slots] = slots[new][np.cumsum(new) - 1]
        return by_key

    def unsorted(slots: np.ndarray) -> np.ndarray:
        twins = head[slots][1:] == head[slots][:-1]
        return slots[np.append(twins, False)[:len(slots)] | np.append(False, twins)[:len(slots)]]

    sort_groups(slots, group[order])
    for depth in range(0, SHALLOW, 8):
        slots = unsorted(slots)
        sort_groups(slots, words[at[order[slots]] + depth].astype(np.uint64))

    depth = np.full(len(at), SHALLOW)
    while len(slots := unsorted(slots)):
        side, shared, branch = _branches(words, at[order[slots]], at[order[head[slots]]], depth[slots], limit)
        rank = np.where(side == 2, limit - shared, shared)
        by_key = sort_groups(slots, side << 16 | rank << 8 | branch)
        depth[slots] = shared[by_key] + 1
        equal = side[by_key] == 1
        same[slots[equal]] = head[slots[equal]] != slots[equal]
        slots = slots[~equal]
    return order, same


def _branches(words: np.ndarray, at: np.ndarray, pivot: np.ndarray, depth: np.ndarray,
              limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each suffix leaves the path of its group's pivot in a blind trie.

    Returns the side (0 less, 1 equal, 2 greater), the length of the common prefix, and the
    byte on which it leaves. Suffixes that agree on all three are a subtrie.
    """
    side, shared, branch = np.ones(len(at), np.int64), np.full(len(at), limit), np.zeros(len(at), np.int64)
    left, depth = np.arange(len(at)), depth.copy()
    while len(left):
        a = words[at[left] + depth[left]].astype(np.uint64)
        b = words[pivot[left] + depth[left]].astype(np.uint64)
        other = np.flatnonzero(a != b)
        a, b, who = a[other], b[other], left[other]
        byte = sum(((a ^ b) < np.uint64(1 << (56 - 8 * i))).astype(np.int64) for i in range(7))
        inside = depth[who] + byte < limit
        who, a, b, byte = who[inside], a[inside], b[inside], byte[inside]
        side[who], shared[who] = np.where(a < b, 0, 2), depth[who] + byte
        branch[who] = (a >> (56 - 8 * byte).astype(np.uint64)).astype(np.int64) & 255
        left = np.delete(left, other)
        depth[left] += 8
        left = left[depth[left] < limit]
    return side, shared, branch


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of each size consecutive values."""
    span, n = 1, len(values) - size + 1
    while span * 2 <= size:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:n], values[size - span:size - span + n])


@dataclass
class Segments:
    """Runs of places whose strings share their least gram.

    text is the text's number in a chunk, start the first place in the chunk, count the number of
    places, key the gram's hash, body the hash of the run's bytes. Where loops is true the gram
    recurs within the run, whose strings may then repeat each other.
    """

    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    key: np.ndarray
    body: np.ndarray
    loops: np.ndarray


def find_segments(chunk: ta.Chunk) -> Segments:
    n, size = len(chunk.data), LENGTH - GRAM + 1
    if n < LENGTH:
        nothing = np.zeros(0, np.int64)
        return Segments(nothing, nothing, nothing, nothing.astype(np.uint64), nothing.astype(np.uint64), nothing > 0)
    sums, places = ta.prefix_sums(chunk.data), np.arange(n - GRAM + 1)
    grams = ta.span_hashes(sums, places, places + GRAM)
    least = _slide(grams, size, np.minimum)
    change = np.zeros(n + 1, np.int64)
    long = np.flatnonzero(np.diff(chunk.offsets) >= LENGTH)
    change[chunk.offsets[long]] += 1
    change[chunk.offsets[long + 1] - LENGTH + 1] -= 1
    valid = np.cumsum(change)[:len(least)] > 0
    first = valid.copy()
    first[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
    first[chunk.offsets[long]] = True
    start = np.flatnonzero(first)
    text = np.searchsorted(chunk.offsets, start, "right") - 1
    end = np.minimum(np.append(start[1:], n), chunk.offsets[text + 1] - LENGTH + 1)

    chosen = np.zeros(len(grams), bool)
    chosen[size - 1:len(grams) - size + 1] = grams[size - 1:len(grams) - size + 1] == _slide(least, size, np.maximum) \
        if len(least) >= size else False
    edge = np.arange(len(grams))
    edge = edge[(edge < size - 1) | (edge >= len(grams) - size + 1)] if len(least) >= size else edge
    chosen[edge] = True
    at = np.flatnonzero(chosen)
    again = at[1:][grams[at[1:]] == grams[at[:-1]]]
    loops = np.searchsorted(again, end + size - 1) > np.searchsorted(again, start, "right")
    loops |= (start < size) | (end > len(least) - size)
    return Segments(text, start, end - start, least[start], ta.span_hashes(sums, start, end + LENGTH - 1), loops)


def _tasks(keys: np.ndarray, tasks: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) % np.uint64(tasks)).astype(np.int64)


def _by_task(task: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(task, kind="stable")
    used, first = np.unique(task[order], return_index=True)
    yield from zip(used.tolist(), np.split(order, first[1:]))


def repeated_grams(rows: DataFrame, tasks: int) -> np.ndarray:
    """A table of bits, one row for each task, that is set for each least gram of two places or more."""
    width = max(8, TABLE_BITS // tasks // 8 * 8)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.append(s.key, s.key[s.loops]) for s in map(find_segments, ta.chunks(batch.column(0)))]
            if not found:
                continue
            key = np.sort(np.concatenate(found))
            third = np.append([False, False], key[2:] == key[:-2])[:len(key)]
            key = key[~third]
            parts = list(_by_task(_tasks(key, tasks)))
            if parts:
                yield pa.RecordBatch.from_pydict({
                    "task": [t for t, _ in parts], "grams": [key[at].astype(np.uint32).tobytes() for _, at in parts]})

    def repeated(table: pa.Table) -> pa.Table:
        grams = np.sort(np.frombuffer(b"".join(table["grams"].to_pylist()), np.uint32))
        bits = np.zeros(width, bool)
        bits[grams[1:][grams[1:] == grams[:-1]] % width] = True
        return pa.table({"task": table["task"][:1], "bits": [np.packbits(bits).tobytes()]})

    sent = map_batches(rows.select("text"), keys, "task long, grams binary")
    bits = np.zeros((tasks, width // 8), np.uint8)
    for row in sent.groupBy("task").applyInArrow(repeated, "task long, bits binary").toLocalIterator():
        bits[row["task"]] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _unpacked(parts: pa.ChunkedArray, sizes: list[int], kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(b"".join(pa.decompress(p, n * width, "zstd", asbytes=True) if n else b""
                                  for p, n in zip(parts.to_pylist(), sizes)), kind)


SENT = "task long, n long, n_bytes long, row binary, start binary, count binary, key binary, hash binary, body binary"


def send_segments(bits: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments with repeated grams, for the tasks that sort them, a row for a batch and task.

    Of equal segments in a batch only the first is sent with its bytes; the others are known to
    be repeats and are sent with a count below 0.
    """
    tasks, width = len(bits), bits.shape[1] * 8
    for batch in batches:
        ids = batch.column(0).to_numpy()
        parts = []
        for chunk in ta.chunks(batch.column(1)):
            s = find_segments(chunk)
            bit = (s.key.astype(np.uint32) % width).astype(np.int64)
            hit = np.flatnonzero(bits[_tasks(s.key, tasks), bit // 8] >> (7 - bit % 8).astype(np.uint8) & 1)
            size = s.count[hit] + LENGTH - 1
            ends = np.cumsum(size)
            places = np.repeat(s.start[hit] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
            parts.append((ids[chunk.first + s.text[hit]], s.start[hit] - chunk.offsets[s.text[hit]],
                          np.where(s.loops[hit], s.count[hit] + (1 << 40), s.count[hit]), s.key[hit], s.body[hit], chunk.data[places]))
        if not parts or not sum(len(p[0]) for p in parts):
            continue
        row, start, count, key, body, data = (np.concatenate(p) for p in zip(*parts))
        size = (count & ((1 << 40) - 1)) + LENGTH - 1
        offset = np.cumsum(size) - size
        order = np.lexsort((start, row, body, key))
        repeat = np.append(False, (body[order][1:] == body[order][:-1]) & (key[order][1:] == key[order][:-1]))
        count[order[repeat]] = -(size[order[repeat]] - LENGTH + 1)
        out = []
        for task, at in _by_task(_tasks(key, tasks)):
            with_bytes = at[count[at] > 0]
            n = size[with_bytes]
            ends = np.cumsum(n)
            places = np.repeat(offset[with_bytes] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)
            out.append({"task": task, "n": len(at), "n_bytes": len(places), "row": _packed(row[at]), "start": _packed(start[at]),
                        "count": _packed(count[at]), "key": _packed(key[at].astype(np.uint32)), "hash": _packed(body[at]), "body": _packed(data[places])})
        yield pa.RecordBatch.from_pylist(out)


def find_repeats(table: pa.Table) -> pa.Table:
    """The places of a task's segments whose strings occur earlier: row, start, and end in bytes."""
    n = table["n"].to_pylist()
    row, start, count = (_unpacked(table[c], n, np.int64) for c in ("row", "start", "count"))
    key, body = _unpacked(table["key"], n, np.uint32), _unpacked(table["hash"], n, np.uint64)
    text = _unpacked(table["body"], table["n_bytes"].to_pylist(), np.uint8)
    known = count < 0
    out = [(row[known], start[known], start[known] - count[known] + LENGTH - 1)]
    row, start, count, key, body = (x[~known] for x in (row, start, count, key, body))
    loops, count = count >> 40 > 0, count & ((1 << 40) - 1)
    size = count + LENGTH - 1
    offset = np.cumsum(size) - size
    order = np.lexsort((start, row, body, key))
    new = np.append(True, (body[order][1:] != body[order][:-1]) | (key[order][1:] != key[order][:-1]))[:len(order)]
    twice = order[~new]
    out.append((row[twice], start[twice], start[twice] + size[twice]))

    first = order[new]
    _, which, members = np.unique(key[first], return_inverse=True, return_counts=True)
    first = first[(members[which] > 1) | loops[first]]
    first = first[np.lexsort((start[first], row[first]))]
    counts = count[first]
    ends = np.cumsum(counts)
    within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
    owner = np.repeat(first, counts)
    text = np.append(text, np.zeros(LENGTH + 8, np.uint8))
    order, same = suffix_order(text, offset[owner] + within, key[owner], LENGTH)
    heads = np.flatnonzero(~same)
    repeated = np.ones(len(order), bool)
    if len(order):
        repeated[np.minimum.reduceat(order, heads)] = False
    place = start[owner] + within
    starts = repeated & ~np.append(False, repeated[:-1] & (owner[1:] == owner[:-1]))[:len(repeated)]
    stops = repeated & ~np.append(repeated[1:] & (owner[1:] == owner[:-1]), False)[:len(repeated)]
    out.append((row[owner[starts]], place[starts], place[stops] + LENGTH))
    row, start, end = (np.concatenate(c) for c in zip(*out))
    return pa.table({"row": row, "start": start, "end": end})


RUNS = "array<struct<start: long, end: long>>"
ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's spans as maximal runs, in order."""
    for batch in batches:
        merged = []
        for spans in batch.column(1):
            runs: list[dict] = []
            for start, end in sorted((s["start"], s["end"]) for s in spans.as_py()):
                if runs and start <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], end)
                else:
                    runs.append({"start": start, "end": end})
            merged.append(runs)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(merged, ARROW_RUNS)], names=["doc_id", "runs"])


def cut(text: bytes, runs: list[dict], whole_characters: bool) -> tuple[bytes, list[dict]]:
    """The text without the runs, and the runs as cut.

    With whole_characters a UTF-8 character that a run would cut in two is kept.
    """
    edges = [0]
    for run in runs:
        start, end = run["start"], run["end"]
        if whole_characters:
            while start < end and text[start] & 0xC0 == 0x80:
                start += 1
            while start < end < len(text) and text[end] & 0xC0 == 0x80:
                end -= 1
        edges += [start, end]
    edges.append(len(text))
    return (b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])),
            [{"start": a, "end": b} for a, b in zip(edges[1:-1:2], edges[2:-1:2])])


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document with repeats: doc_id and runs, an array of start and end in bytes.

    The runs cover all strings of LENGTH bytes that also start earlier: in a document with a
    smaller id, or before in the same one.
    """
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), text_column(docs, text).alias("text")).where("doc_id is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = rows.sparkSession.sparkContext.broadcast(repeated_grams(rows, int(total // TASK_BYTES) + 1))
    ship_package(docs.sparkSession)
    sent = rows.mapInArrow(lambda batches: send_segments(bits.value, batches), SENT)
    spans = (sent.groupBy("task").applyInArrow(find_repeats, "row long, start long, end long")
             .groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return spans.mapInArrow(merge_spans, f"doc_id long, runs {RUNS}")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", kept: str = "kept_bytes",
                   removed: str = "removed_runs", whole_characters: bool = False) -> DataFrame:
    """The rows of docs with what is left of their text, in bytes, and the maximal removed runs.

    A cut can fall inside a character, unless whole_characters asks to keep such characters. Nulls and texts shorter than
    LENGTH stay whole; a null text is empty. Ids should not repeat; of rows with one id, each
    loses what any of them repeats. Rows without an id stay whole. Columns of the two names are
    replaced; all others are kept as they are.
    """
    runs = saved(repeated_spans(docs, doc_id, text).toDF("repeated id", "runs to cut"), "repeats")
    runs = broadcast_if_within(runs, 32 + 32 * F.size("runs to cut"))
    base = docs.drop(kept, removed)
    joined = (base.select("*", text_column(docs, text).alias("text to cut"))
              .join(runs, base[doc_id] == F.col("repeated id"), "left").drop("repeated id"))
    names = [*base.columns, kept, removed]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, runs = batch.column(batch.num_columns - 2).cast(pa.binary()), batch.column(batch.num_columns - 1)
            left, done = [], []
            for text, found in zip(texts, runs):
                rest, ran = cut(text.as_py(), found.as_py() or [], whole_characters)
                left.append(rest)
                done.append(ran)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(left, pa.binary()), pa.array(done, ARROW_RUNS)], names=names)

    schema = base.withColumns({kept: F.lit(b""), removed: F.expr(f"cast(array() as {RUNS})")}).schema
    return map_batches(joined, run, schema)
