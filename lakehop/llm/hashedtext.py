"""Linear models over hashed text: what words a text has, and what its words look like."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehop.llm import textarrays as ta
from lakehop.llm.common import map_batches

#: Features for words by hash, and for their looks: kinds of the first and last characters,
#: length, capitals, and whether the word repeats the one before.
WORDS, LOOKS = 1 << 15, 1 << 12
FEATURES = WORDS + LOOKS
#: Labelled texts used for fitting at most, chosen by a hash of their id.
MAX_LABELLED = 8_000

KINDS = np.full(256, 5, np.int64)
KINDS[ord("a"):ord("z") + 1] = 0
KINDS[ord("A"):ord("Z") + 1] = 1
KINDS[ord("0"):ord("9") + 1] = 2
KINDS[list(b".,;:'\"()-")] = 3
KINDS[list(b"#*$%&|<>!?=_~^+/\\@{}[]`")] = 4


def features(chunk: ta.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two features for each word, the text of each word, and the number of words of each text."""
    words = ta.words(chunk)
    if not len(words.starts):
        return np.zeros((2, 0), np.int64), words.text, words.counts(len(chunk))
    hashes = ta.span_hashes(ta.prefix_sums(ta.LOWER[chunk.data]), words.starts, words.ends)
    length = words.ends - words.starts
    second = KINDS[chunk.data[np.minimum(words.starts + 1, words.ends - 1)]] == 1
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1]))
    looks = KINDS[chunk.data[words.starts]] + 8 * KINDS[chunk.data[words.ends - 1]] \
        + 64 * np.minimum(length // 2, 15) + 1024 * again + 2048 * second
    return np.stack([(hashes & np.uint64(WORDS - 1)).astype(np.int64), WORDS + looks]), words.text, words.counts(len(chunk))


def linear_scores(chunk: ta.Chunk, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For weights of shape (features, outputs), each text's mean over its words, and its words."""
    both, text, n = features(chunk)
    sums = [np.bincount(text, column[both[0]] + column[both[1]], len(chunk)) for column in weights.T]
    return np.stack(sums, 1) / np.maximum(n, 1)[:, None], n


@dataclass
class Sample:
    """Labelled texts as sparse rows: entries of a row number, a feature and its share of the words."""

    row: np.ndarray
    feature: np.ndarray
    share: np.ndarray
    label: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self.row, self.share * w[self.feature], len(self.label)) for w in weights.T], 1)

    def gradient(self, by_row: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self.feature, self.share * g[self.row], FEATURES) for g in by_row.T], 1)


def labelled_sample(docs: DataFrame, labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> Sample:
    """Features of at most max_labelled of the docs (doc_id, text) that labelled (doc_id, label) names.

    Those with the least hash of their id are taken; of several labels the least. What is sent
    to the driver is bounded by max_labelled and the number of features.
    """
    chosen = (labelled.where("label is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.min("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in ta.chunks(batch.column(0)):
                both, text, n = features(chunk)
                key, count = np.unique(np.tile(text, 2) * FEATURES + both.ravel(), return_counts=True)
                edges = np.searchsorted(key, np.arange(len(chunk) + 1) * FEATURES)
                share = (count / n[key // FEATURES]).astype(np.float32)
                parts = list(zip(edges[:-1], edges[1:]))
                yield pa.RecordBatch.from_pydict({
                    "label": batch.column(1).slice(chunk.first, len(chunk)),
                    "features": [(key[a:b] % FEATURES).astype(np.int32).tobytes() for a, b in parts],
                    "shares": [share[a:b].tobytes() for a, b in parts]})

    texts = docs.join(F.broadcast(chosen), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "label")
    rows = map_batches(texts, run, "label int, features binary, shares binary").toPandas()
    return Sample(np.repeat(np.arange(len(rows)), [len(x) // 4 for x in rows["features"]]),
                  np.frombuffer(b"".join(rows["features"]), np.int32), np.frombuffer(b"".join(rows["shares"]), np.float32),
                  rows["label"].to_numpy(np.int64))


def descend(gradients: Callable[[list[np.ndarray]], list[np.ndarray]], start: list[np.ndarray],
            steps: int = 150, rate: float = 0.3) -> list[np.ndarray]:
    """Minimise by gradient steps that adapt to each parameter's past gradients (Adam)."""
    at = [p.astype(float) for p in start]
    mean, square = [np.zeros_like(p) for p in at], [np.zeros_like(p) for p in at]
    for t in range(1, steps + 1):
        for p, m, s, g in zip(at, mean, square, gradients(at)):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(s / (1 - 0.99 ** t)) + 1e-8)
    return at
