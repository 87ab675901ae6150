"""Exact deduplication of word passages with suffix automata.

Every window of WINDOW words belongs to one of the grams inside it: the one of least hash, rare
grams before frequent ones. Equal windows thus have the same gram, and go to the same shard.
Neighbouring windows with one gram travel together as a stretch. A shard builds suffix automata
of its stretches, in corpus order, then streams the stretches through them: the matching
statistics say for each window whether its words start earlier.

The automata stay with their shard instead of being broadcast, since together they grow with the
corpus. As frequent grams come last, a passage that stands in many documents with different text
around it doesn't bring all its surroundings to one shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehop.llm import textarrays as ta
from lakehop.llm.common import broadcast_if_within, map_batches, saved, ship_package, text_column
from lakehop.llm.hashbits import contains, hash_bits
from lakehop.llm.suffix_dedup import ARROW_RUNS, RUNS, merge_spans

#: Words of a removed window, and of the grams inside it.
WINDOW, GRAM = 20, 5
#: A gram is frequent when this many are in one batch of documents.
FREQUENT = 16
#: Text for each shard, and words for each automaton.
SHARD_BYTES, AUTOMATON_WORDS = 16 << 20, 1 << 17

_LAST = np.uint64(1 << 63)


class SuffixAutomaton:
    """All substrings of the sequences added so far, and where each of them first ended."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [-1]

    def _state(self, edges: dict[int, int], link: int, length: int, first: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after word from state, of which the string so reached is the longest."""
        edges, link, length = self.next, self.link, self.length
        target = edges[state][word]
        if length[target] == length[state] + 1:
            return target
        twin = self._state(edges[target].copy(), link[target], length[state] + 1, self.first[target])
        link[target] = twin
        while state >= 0 and edges[state].get(word) == target:
            edges[state][word] = twin
            state = link[state]
        return twin

    def add(self, words: list[int], place: int) -> None:
        """Add a sequence whose first word stands at the given place; places must rise."""
        edges, link, length = self.next, self.link, self.length
        last = 0
        for word in words:
            if word in edges[last]:
                last = self._split(last, word)
            else:
                new = self._state({}, 0, length[last] + 1, place)
                while last >= 0 and word not in edges[last]:
                    edges[last][word] = new
                    last = link[last]
                if last >= 0:
                    link[new] = self._split(last, word)
                last = new
            place += 1

    def matches(self, words: list[int], least: int) -> Iterator[int]:
        """For each word, where its last least words first ended; -1 if they never did."""
        edges, link, length, first = self.next, self.link, self.length, self.first
        state = matched = 0
        for word in words:
            while state and word not in edges[state]:
                state = link[state]
                matched = length[state]
            if word in edges[state]:
                state = edges[state][word]
                matched += 1
            while state and length[link[state]] >= least:
                state = link[state]
                matched = length[state]
            yield first[state] if matched >= least else -1


def gram_hashes(chunk: ta.Chunk) -> tuple[ta.Spans, np.ndarray, np.ndarray]:
    """A chunk's words, their hashes, and the hash of the gram at each word, without the top bit.

    Where no gram fits before the text ends, its hash is the greatest number.
    """
    words = ta.words(chunk)
    hashes = ta.span_hashes(ta.prefix_sums(chunk.data), words.starts, words.ends)
    grams = np.full(len(hashes), ~np.uint64(0))
    found, at = ta.windows(hashes, words.text, GRAM)
    grams[at] = found & ~_LAST
    return words, hashes, grams


def frequent_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The grams that a batch of documents holds FREQUENT times or more."""
    for batch in batches:
        grams = np.sort(np.concatenate([gram_hashes(c)[2] for c in ta.chunks(batch.column(0))] or [np.zeros(0, np.uint64)]))
        many = grams[FREQUENT - 1:][grams[FREQUENT - 1:] == grams[:max(len(grams) - FREQUENT + 1, 0)]]
        yield pa.RecordBatch.from_arrays([np.unique(many[many < _LAST]).view(np.int64)], names=["gram"])


def stretches(chunk: ta.Chunk, frequent: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of windows that belong to the same gram.

    Words start to end of text number text are one stretch, at place in it; key is the gram's hash, body that
    of the stretch's words. loops marks those whose windows may repeat each other.
    """
    words, hashes, grams = gram_hashes(chunk)
    n = len(hashes) - WINDOW + 1
    if n < 1:
        return {}
    real = grams < _LAST
    grams[real] |= contains(frequent, grams[real]).astype(np.uint64) << np.uint64(63)
    key = np.lib.stride_tricks.sliding_window_view(grams, WINDOW - GRAM + 1)[:n].min(axis=1)
    whole = words.text[:n] == words.text[WINDOW - 1:]
    first = whole.copy()
    first[1:] &= ~whole[:-1] | (key[1:] != key[:-1]) | (words.text[1:n] != words.text[:n - 1])
    start = np.flatnonzero(first)
    stop = np.flatnonzero(whole & np.append(first[1:] | ~whole[1:], True))
    end = stop + WINDOW
    again = np.zeros(len(grams) + 1, np.int64)
    for step in range(1, WINDOW - GRAM + 2):
        again[1:-step] |= (grams[:-step] == grams[step:]) & real[:-step]
    again = np.cumsum(again)
    text_start = np.searchsorted(words.text, words.text[start])
    return {"text": words.text[start], "place": start - text_start, "start": start, "end": end, "key": key[start],
            "body": ta.span_hashes(ta.prefix_sums(hashes), start, end), "loops": again[end] > again[start],
            "from": words.starts[start], "to": words.ends[end - 1]}


def stretch_keys(frequent: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many stretches of each gram a batch has, at most 2; one that loops counts as 2."""
    for batch in batches:
        found = [s for c in ta.chunks(batch.column(0)) if (s := stretches(c, frequent))]
        keys = np.concatenate([np.append(s["key"], s["key"][s["loops"]]) for s in found] or [np.zeros(0, np.uint64)])
        key, n = np.unique(keys, return_counts=True)
        yield pa.RecordBatch.from_arrays([key.view(np.int64), np.minimum(n, 2)], names=["key", "n"])


SENT = "shard long, doc long, place long, n long, key long, body long, loops boolean, passage binary"
_ARROW_SENT = pa.schema([("shard", pa.int64()), ("doc", pa.int64()), ("place", pa.int64()), ("n", pa.int64()),
                         ("key", pa.int64()), ("body", pa.int64()), ("loops", pa.bool_()), ("passage", pa.binary())])


def send_stretches(frequent: np.ndarray, repeated: np.ndarray, shards: int,
                   batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches whose gram occurs again somewhere.

    Of equal stretches in a batch, the earliest goes to its shard with its words. The others are
    known to be repeats; they are spread over the shards, which pass them on.
    """
    for batch in batches:
        ids = batch.column(0).to_numpy()
        parts, passages = [], []
        for chunk in ta.chunks(batch.column(1)):
            s = stretches(chunk, frequent)
            if not s:
                continue
            hit = np.flatnonzero(contains(repeated, s["key"]))
            s = {name: values[hit] for name, values in s.items()}
            parts.append((ids[chunk.first + s["text"]], s["place"], s["end"] - s["start"], s["key"], s["body"], s["loops"]))
            size = s["to"] - s["from"]
            ends = np.cumsum(size)
            at = np.repeat(s["from"] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
            offsets = np.append(0, ends).astype(np.int32)
            passages.append(pa.BinaryArray.from_buffers(pa.binary(), len(size), [
                None, pa.py_buffer(offsets), pa.py_buffer(chunk.data[at])]))
        if not parts:
            continue
        doc, place, n, key, body, loops = (np.concatenate(p) for p in zip(*parts))
        order = np.lexsort((place, doc, body, key))
        known = np.zeros(len(order), bool)
        known[order[1:]] = (body[order[1:]] == body[order[:-1]]) & (key[order[1:]] == key[order[:-1]])
        passage = pa.concat_arrays(passages)
        shard = np.where(known, doc.view(np.uint64), ta.mix(key)) % np.uint64(shards)
        passage = pa.compute.if_else(pa.array(known), pa.scalar(None, pa.binary()), passage)
        yield pa.RecordBatch.from_arrays([shard.astype(np.int64), doc, place, n, key.view(np.int64), body.view(np.int64),
                                          pa.array(loops), passage], schema=_ARROW_SENT)


def find_repeats(table: pa.Table) -> pa.Table:
    """Spans of words, by document, that windows with earlier copies cover in a shard's stretches."""
    table = table.combine_chunks().sort_by([("doc", "ascending"), ("place", "ascending")])
    doc, place, n, key, body = (table[c].to_numpy() for c in ("doc", "place", "n", "key", "body"))
    known = table["passage"].is_null().to_numpy()
    candidates = np.flatnonzero(~known)
    order = candidates[np.lexsort((candidates, body[candidates], key[candidates]))]
    same_key = key[order][1:] == key[order][:-1]
    copy = np.append(False, same_key & (body[order][1:] == body[order][:-1]))[:len(order)]
    known[order[copy]] = True
    out = [(doc[known], place[known], place[known] + n[known])]

    order = order[~copy]
    _, which, members = np.unique(key[order], return_inverse=True, return_counts=True)
    order = order[(members[which] > 1) | table["loops"].to_numpy()[order]]
    ends = np.cumsum(n[order])
    stops = np.append(np.flatnonzero(key[order][1:] != key[order][:-1]) + 1, len(order))
    first = 0
    while first < len(order):
        stops = stops[stops > first]
        within = np.searchsorted(ends[stops - 1], (ends[first - 1] if first else 0) + AUTOMATON_WORDS, "right")
        last = int(stops[max(within - 1, 0)])
        out.append(_earlier_windows(table, np.sort(order[first:last]), doc, place))
        first = last
    doc, start, end = (np.concatenate(c) for c in zip(*out))
    return pa.table({"row": doc, "start": start, "end": end})


def _earlier_windows(table: pa.Table, rows: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """The spans that one automaton finds in the given stretches, which are in corpus order."""
    hashes = []
    for chunk in ta.chunks(table["passage"].take(pa.array(rows))):
        words = ta.words(chunk)
        hashes.append((ta.span_hashes(ta.prefix_sums(chunk.data), words.starts, words.ends), words.counts(len(chunk))))
    _, ids = np.unique(np.concatenate([h for h, _ in hashes]), return_inverse=True)
    ends = np.cumsum(np.concatenate([c for _, c in hashes]))
    texts = [t.tolist() for t in np.split(ids, ends[:-1])]
    automaton = SuffixAutomaton()
    starts = np.append(0, ends[:-1])
    for words, at in zip(texts, starts.tolist()):
        automaton.add(words, at)
    found = np.fromiter((m for words in texts for m in automaton.matches(words, WINDOW)), np.int64, len(ids))
    at = np.flatnonzero((found >= 0) & (found < np.arange(len(ids))))
    row = np.searchsorted(ends, at, "right")
    at -= starts[row]
    new = np.append(True, (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1))[:len(at)]
    close = np.append(new[1:], True)[:len(at)]
    rows, at, stop = rows[row[new]], at[new], at[close]
    return doc[rows], place[rows] + at - WINDOW + 1, place[rows] + stop + 1


def repeated_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document with repeats: doc_id and runs, an array of start and end in words.

    The runs cover all windows of WINDOW words that also start earlier: in a document with a
    smaller id, or before in the same one. Documents without an id take no part.
    """
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), text_column(docs, text).alias("text")).where("doc_id is not null")
    context = rows.sparkSession.sparkContext
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(total // SHARD_BYTES) + 1
    frequent = context.broadcast(hash_bits(map_batches(rows.select("text"), frequent_grams, "gram long").distinct()))
    keys = map_batches(rows.select("text"), lambda batches: stretch_keys(frequent.value, batches), "key long, n long")
    again = keys.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").select("key")
    repeated = context.broadcast(hash_bits(again))
    ship_package(docs.sparkSession)
    sent = rows.mapInArrow(lambda batches: send_stretches(frequent.value, repeated.value, shards, batches), SENT)
    spans = (sent.groupBy("shard").applyInArrow(find_repeats, "row long, start long, end long")
             .groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return spans.mapInArrow(merge_spans, f"doc_id long, runs {RUNS}")


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             kept: str = "kept_text", removed: str = "removed_words") -> DataFrame:
    """The rows of docs with their remaining words, joined by single spaces, and the removed runs.

    Runs are in words, counted from 0. Nulls and texts shorter than WINDOW words lose nothing; a
    null text is empty. Ids should not repeat; of rows with one id, each loses what any of them
    repeats. Rows without an id stay whole. Columns of the two names are replaced; all others are
    kept as they are.
    """
    runs = saved(repeated_words(docs, doc_id, text).toDF("repeated id", "runs to cut"), "passages")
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
                words, found = text.as_py().split(), found.as_py() or []
                for cut in reversed(found):
                    del words[cut["start"]:cut["end"]]
                left.append(b" ".join(words).decode())
                done.append(found)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(left, pa.string()), pa.array(done, ARROW_RUNS)], names=names)

    schema = base.withColumns({kept: F.lit(""), removed: F.expr(f"cast(array() as {RUNS})")}).schema
    return map_batches(joined, run, schema)
