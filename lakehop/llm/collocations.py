"""Phrases whose words occur together more often than apart, from FM-indexes of the corpus.

The corpus is read in shards. Each shard's words become an FM-index in both reading directions,
in which phrases grow word by word, to the left and to the right; the size of a phrase's interval
is its count in the shard. Counts are summed across shards. A first reading finds which words and
word pairs are frequent in the whole corpus, a second one which of the longer phrases made of them
are, and the third one counts the frequent phrases by their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehop.llm import textarrays as ta
from lakehop.llm.common import broadcast_if_within, map_batches, saved, text_column
from lakehop.llm.hashbits import COUNTS, contains, often_counted, packed_counts

#: Text for one index.
SHARD_BYTES = 4 << 20
#: Phrase counts that a task collects before it sends their sums.
SENT_ROWS = 1 << 21
#: Partitions of the corpus whose phrase counts one task adds up, where that leaves no core idle.
ADDED_PARTITIONS = 8
#: Words of the longest phrase.
LONGEST = 4

_BREAK, _SPACE = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SPACE[[0x20, 0x09]] = True


class FmIndex:
    """An FM-index of numbered words for phrases up to a given length; 0 stands between pieces.

    The words begin and end with 0. Suffixes are sorted by prefix doubling, by that many words only:
    the intervals of phrases within the length are the same as in a full index.
    """

    def __init__(self, words: np.ndarray, longest: int) -> None:
        self.n = len(words)
        rank, sorted_by = words, 1
        while sorted_by < longest:
            key = rank << 32
            key[:-sorted_by] |= rank[sorted_by:]
            order = np.argsort(key)
            rank = np.empty(self.n, np.int64)
            rank[order] = np.cumsum(np.append(1, key[order[1:]] != key[order[:-1]]))
            sorted_by *= 2
        self.before = words[order - 1]
        self.places = np.sort(self.before * self.n + np.arange(self.n))

    def step(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the suffixes that begin with word and go on with the first at ones end."""
        return np.searchsorted(self.places, word * self.n + at)


@dataclass
class Phrases:
    """Some phrases of one length: their words, and their intervals in both indexes."""

    words: np.ndarray
    start: np.ndarray
    mirrored: np.ndarray
    count: np.ndarray

    def where(self, mask: np.ndarray) -> Phrases:
        return Phrases(self.words[mask], self.start[mask], self.mirrored[mask], self.count[mask])

    def turned(self) -> Phrases:
        """The same phrases in the other reading direction."""
        return Phrases(self.words[:, ::-1], self.mirrored, self.start, self.count)

    def extended(self, index: FmIndex) -> Phrases:
        """All phrases that have one word more in front."""
        ends = np.cumsum(self.count)
        at = np.repeat(self.start - ends + self.count, self.count) + np.arange(ends[-1] if len(ends) else 0)
        key = np.sort(np.repeat(np.arange(len(ends)), self.count) << 32 | index.before[at])
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        count = np.diff(np.append(first, len(key)))
        phrase, word = key[first] >> 32, key[first] & 0xFFFFFFFF
        mirrored = self.mirrored[phrase] + first - (ends - self.count)[phrase]
        longer = Phrases(np.column_stack([word, self.words[phrase]]), index.step(word, self.start[phrase]), mirrored, count)
        return longer.where(word > 0)


@dataclass
class Shard:
    """A shard's words, numbered from 1: all of them in order with 0 between pieces, and for each
    number its hash (by language), a row that has it, and where it stands in the data."""

    words: np.ndarray
    hashes: np.ndarray
    row: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def names(self) -> pa.Array:
        size = self.ends - self.starts
        stop = np.cumsum(size)
        at = np.repeat(self.starts - stop + size, size) + np.arange(stop[-1] if len(stop) else 0)
        return pa.StringArray.from_buffers(len(size), pa.py_buffer(np.append(0, stop).astype(np.int32)), pa.py_buffer(self.data[at]))


def read_shard(chunks: list[ta.Chunk], langs: np.ndarray) -> Shard:
    """Number the words of some chunks of a batch; langs has a hash for each row's language."""
    parts, base = [], 0
    for chunk in chunks:
        data, words = ta.LOWER[chunk.data], ta.words(chunk, _BREAK | _SPACE)
        hashes = ta.mix(ta.span_hashes(ta.prefix_sums(data), words.starts, words.ends) ^ langs[chunk.first + words.text])
        breaks = np.append(0, np.cumsum(_BREAK[data], dtype=np.int32))[words.starts]
        new = np.append(True, (breaks[1:] != breaks[:-1]) | (words.text[1:] != words.text[:-1]))[:len(hashes)]
        parts.append((hashes, new, chunk.first + words.text, base + words.starts, base + words.ends, data))
        base += len(data)
    hashes, new, row, starts, ends, data = (np.concatenate(p) for p in zip(*parts))
    distinct, first, ids = np.unique(hashes, return_index=True, return_inverse=True)
    placed = np.zeros(len(ids) + int(new.sum()) + 1, np.int64)
    placed[np.arange(len(ids)) + np.cumsum(new)] = ids + 1
    return Shard(placed, distinct, row[first], starts[first], ends[first], data)


def phrase_hashes(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash for each row of word numbers."""
    total = hashes[words[:, 0] - 1]
    for column in words.T[1:]:
        total = ta.mix(total + ta.mix(hashes[column - 1]))
    return total


def paired_marks(hashes: np.ndarray) -> np.ndarray:
    """A second hash for each word, which is in the set of frequent ones if the word is in a frequent pair."""
    return ta.mix(~hashes)


def single_words(index: FmIndex, words: np.ndarray) -> Phrases:
    """Each word as a phrase of its own. Its interval is the same in both directions."""
    number = np.arange(1, int(words.max(initial=0)) + 1)
    nothing, everything = np.zeros(len(number), np.int64), np.full(len(number), index.n)
    start = index.step(number, nothing)
    return Phrases(number[:, None], start, start, index.step(number, everything) - start)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Shard, pa.Array]]:
    """The shards of each batch, with the batch's languages."""
    for batch in batches:
        langs = ta.mix(batch.column(1).to_numpy().view(np.uint64))
        waiting: list[ta.Chunk] = []
        for chunk in ta.chunks(batch.column(0)):
            waiting.append(chunk)
            if sum(len(c.data) for c in waiting) >= SHARD_BYTES:
                yield read_shard(waiting, langs), batch.column(2)
                waiting = []
        if waiting:
            yield read_shard(waiting, langs), batch.column(2)


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hash and count of every word and pair of neighbouring words, by shard."""
    for shard, _ in _shards(batches):
        index = FmIndex(shard.words, 2)
        words = single_words(index, shard.words)
        pairs = words.extended(index)
        yield np.append(shard.hashes, phrase_hashes(shard.hashes, pairs.words)), np.append(words.count, pairs.count)


def grow(shard: Shard, frequent: np.ndarray, whole: bool) -> list[Phrases]:
    """The phrases of 2, 3 and 4 words whose pairs are all frequent; with whole, also they themselves."""
    pair = np.flatnonzero((shard.words[1:] > 0) & (shard.words[:-1] > 0))
    pair = pair[contains(frequent, phrase_hashes(shard.hashes, np.column_stack([shard.words[pair], shard.words[pair + 1]])))]
    words = np.zeros_like(shard.words)
    words[pair], words[pair + 1] = shard.words[pair], shard.words[pair + 1]
    words = words[np.append(True, (words[1:] != 0) | (words[:-1] != 0))]
    index, mirror = FmIndex(words, LONGEST), FmIndex(words[::-1], LONGEST)

    def often(phrases: Phrases, new: int) -> Phrases:
        phrases = phrases.where(contains(frequent, phrase_hashes(shard.hashes, phrases.words[:, new:new + 2])))
        return phrases.where(contains(frequent, phrase_hashes(shard.hashes, phrases.words))) if whole else phrases

    pairs = often(single_words(index, words).extended(index), 0)
    triples = often(pairs.extended(index), 0)
    return [pairs, triples, often(triples.turned().extended(mirror).turned(), 2)]


def count_longer(frequent: np.ndarray, least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The hash and count of the phrases of 3 and 4 words whose pairs are all frequent, by shard.

    The marks of the words in frequent pairs are added with a count that suffices."""
    for shard, _ in _shards(batches):
        pairs, *longer = grow(shard, frequent, whole=False)
        marks = paired_marks(shard.hashes[np.unique(pairs.words) - 1])
        yield (np.concatenate([marks, *(phrase_hashes(shard.hashes, p.words) for p in longer)]),
               np.concatenate([np.full(len(marks), least), *(p.count for p in longer)]))


PHRASES = "lang string, length int, phrase string, n long"


def count_phrases(frequent: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frequent phrases with their counts in each shard.

    One more row for each language, of length 0, has the number of its words.
    """
    for shard, langs in _shards(batches):
        counts = np.bincount(shard.words, minlength=len(shard.hashes) + 1)[1:]
        single = np.flatnonzero(contains(frequent, paired_marks(shard.hashes)))
        names, lang = shard.names(), langs.take(pa.array(shard.row))
        total = pa.table({"lang": lang, "n": counts}).group_by("lang").aggregate([("n", "sum")]).to_pydict()
        yield _phrase_rows(pa.array(total["lang"], pa.string()), 0, pa.array([""] * len(total["lang"]), pa.string()), total["n_sum"])
        yield _phrase_rows(lang.take(pa.array(single)), 1, names.take(pa.array(single)), counts[single])
        for phrases in grow(shard, frequent, whole=True):
            text = pc.binary_join_element_wise(*(names.take(pa.array(w - 1)) for w in phrases.words.T), " ")
            yield _phrase_rows(lang.take(pa.array(phrases.words[:, 0] - 1)), phrases.words.shape[1], text, phrases.count)


def _phrase_rows(lang: pa.Array, length: int, phrase: pa.Array, count: np.ndarray | list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([lang, pa.array(np.full(len(phrase), length, np.int32)), phrase, pa.array(count, pa.int64())],
                                      names=["lang", "length", "phrase", "n"])


def summed(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of all shards of a task, added up: a phrase leaves the task once, not once for each shard."""
    waiting, rows = [], 0

    def total() -> pa.Table:
        table = pa.concat_tables(waiting).group_by(["lang", "length", "phrase"]).aggregate([("n", "sum")])
        return table.rename_columns([{"n_sum": "n"}.get(c, c) for c in table.column_names]).select(["lang", "length", "phrase", "n"])

    for batch in found:
        waiting.append(pa.Table.from_batches([batch]))
        rows += len(batch)
        if rows > SENT_ROWS:
            waiting = [total()]
            rows = len(waiting[0])
            if rows > SENT_ROWS // 2:
                yield from waiting[0].to_batches(1 << 16)
                waiting, rows = [], 0
    if waiting:
        yield from total().to_batches(1 << 16)


def sent_counts(rows: DataFrame, frequent: Broadcast) -> DataFrame:
    """The frequent phrases with their counts in each task.

    Most tasks hold most of the frequent phrases, so what they send grows with the number of tasks times that of
    phrases. Neighbouring partitions therefore share a task, as far as there are more of them than cores. Every
    core gets the same number of tasks.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    rounds = -(-rows.rdd.getNumPartitions() // (ADDED_PARTITIONS * cores))
    return map_batches(rows.coalesce(cores * max(rounds, 1)), lambda batches: summed(count_phrases(frequent.value, batches)), PHRASES)


def phrase_counts(docs: DataFrame, least: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """The phrases of 2 to LONGEST words that occur least times or more in a language, and the single words
    in them: lang, length, phrase, n.

    A row of length 0 counts the language's words. Texts are lower-cased from A to Z; a phrase doesn't cross
    punctuation or line ends. A null text is empty, a null language is und.
    """
    rows = docs.select(text_column(docs, text).alias("text"), F.coalesce(docs[lang].cast("string"), F.lit("und")).alias("lang"))
    rows = rows.select("text", F.xxhash64("lang").alias("hash"), "lang")
    context = rows.sparkSession.sparkContext
    bits = often_counted(map_batches(rows, lambda batches: packed_counts(count_pairs(batches)), COUNTS), least)
    pairs = context.broadcast(bits)
    bits = bits | often_counted(rows.mapInArrow(lambda batches: packed_counts(count_longer(pairs.value, least, batches)), COUNTS), least)
    frequent = context.broadcast(bits)
    return (sent_counts(rows, frequent).groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("length") == 0)))


def collocations(docs: DataFrame, least: int = 30, contained: int = 80, top: int = 2000,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The top phrases of each language, by how much its two parts occur together.

    A phrase of 2 words or more that occurs a times is cut in two parts, which occur l and r times; its score is
    2,000,000 a / (l + r), rounded down, at the cut where that is lowest. Phrases are left out that lie inside a
    longer one with at least contained percent of their count. Ties go to the greater count, then to the
    phrase that sorts first. Languages without a phrase are absent.
    """
    counts = saved(phrase_counts(docs, least, text, lang), "phrases")
    row_bytes = F.length("phrase") + 40
    totals = counts.where("length = 0").select("lang", F.col("n").alias("total"))
    phrases = counts.where("length > 0").select("lang", "phrase", "n")
    long = counts.where("length > 1").select("lang", "phrase", "length", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    # A phrase inside a longer one is also inside one that has a single word more, and no fewer occurrences.
    inner = F.array(F.slice("words", 1, F.col("length") - 1), F.slice("words", 2, F.col("length") - 1))
    around = (long.where("length > 2").select("lang", F.explode(inner).alias("inner"), "a")
              .groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("a").alias("around")))
    whole = (long.join(around, ["lang", "phrase"], "left")
             .where(F.col("around").isNull() | (F.col("around") * 100 < F.col("a") * contained)))

    cuts = whole.select("lang", "phrase", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("k") + 1, F.col("length")), " ").alias("right"))
    parts = broadcast_if_within(phrases, row_bytes)
    cuts = (cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"])
            .join(parts.toDF("lang", "right", "r"), ["lang", "right"]))
    score = F.expr("cast(a as decimal(19, 0)) * 2000000 div (l + r)").alias("score")
    best = (cuts.select("lang", "phrase", "a", "l", "r", "k", score)
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(broadcast_if_within(totals, 64), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
