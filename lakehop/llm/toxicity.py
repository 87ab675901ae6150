"""Toxic passages: segments of a text whose words are significantly more frequent in toxic texts.

Each word's stem has the log-odds of its frequency in toxic texts against others, with a Dirichlet
prior from all texts. A linear scan finds every maximal scoring segment. Extreme-value theory
says how high the best segment of so long a clean text reaches by chance; what exceeds that is
evidence, and a logistic curve turns a text's evidence into a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehop.llm import textarrays as ta
from lakehop.llm.common import map_batches, text_column

#: Words are counted by hash, so that the table has a fixed size for any vocabulary.
BUCKETS = 1 << 18
#: A word counts by its first characters, so many and so many: inflected forms share them.
STEMS = (4, 6)
#: Labelled texts used for fitting at most, chosen by a hash of their id.
MAX_LABELLED = 50_000
#: The prior's weight in words, spread by frequency, and what each stem gets besides.
PRIOR, LEAST = 1000.0, 0.5
#: By how many standard deviations log-odds are lowered, and what each word costs a segment.
CONFIDENCE, DRIFT = 3.5, 0.5
#: With t toxic texts the deviations are at most the root of t by this: a few can't prove any word by all of them.
TEXTS_FOR_ONE = 32

SEPARATORS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Model:
    """Word scores by bucket, the extreme-value parameters, and the curve from evidence to score."""

    scores: np.ndarray
    decay: float
    scale: float
    slope: float = 1.0
    offset: float = 0.0


def word_buckets(chunk: ta.Chunk) -> tuple[ta.Spans, np.ndarray]:
    """Runs of letters and digits, and the buckets of each one's stems, whatever its case."""
    words = ta.words(chunk, SEPARATORS)
    characters = np.append(np.flatnonzero((chunk.data & 0xC0) != 0x80), len(chunk.data))
    first, sums = np.searchsorted(characters, words.starts), ta.prefix_sums(ta.LOWER[chunk.data])
    ends = [np.minimum(words.ends, characters[np.minimum(first + n, len(characters) - 1)]) for n in STEMS]
    hashes = np.stack([ta.span_hashes(sums, words.starts, end) for end in ends])
    return words, (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence: first, last, and the sum of their scores.

    One pass over the positive scores. Each open segment knows the sum before it and up to its
    end, and the nearest earlier segment that starts from a lower sum.
    """
    sums = np.cumsum(scores)
    positive = np.flatnonzero(scores > 0)
    found: list[tuple[int, int, float, float, int]] = []
    for last, high, own in zip(positive.tolist(), sums[positive].tolist(), scores[positive].tolist()):
        first, low = last, high - own
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                found.append((first, last, low, high, j))
                break
            first, low = found[j][0], found[j][2]
            del found[j:]
    return [(first, last, high - low) for first, last, low, high, _ in found]


def _batch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for chunk in ta.chunks(batch.column(0)):
            toxic = batch.column(1).to_numpy()[chunk.first:chunk.last]
            words, buckets = word_buckets(chunk)
            for label in (0, 1):
                counts[label] += np.bincount(buckets[:, toxic[words.text] == label].ravel(), minlength=BUCKETS)
    used = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_pydict({"bucket": used, "clean": counts[0, used], "toxic": counts[1, used]})


def word_scores(clean: np.ndarray, toxic: np.ndarray, toxic_texts: int) -> np.ndarray:
    """Log-odds of each word's frequency, moved towards 0 by its uncertainty, less DRIFT."""
    confidence = min(CONFIDENCE, math.sqrt(toxic_texts / TEXTS_FOR_ONE))
    total = clean + toxic
    prior = LEAST + PRIOR * total / max(total.sum(), 1)
    a, b = toxic + prior, clean + prior
    odds = np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b))
    unsure = confidence * np.sqrt(1 / a + 1 / b)
    return np.sign(odds) * np.maximum(np.abs(odds) - unsure, 0) - DRIFT


def chance_decay(scores: np.ndarray, counts: np.ndarray) -> float:
    """The positive root x of the mean of exp(x * score) = 1, how fast high segments get rarer."""
    share = counts / max(counts.sum(), 1)
    used = share > 0
    if not (scores[used] > 0).any():
        return 1.0
    low, high = 0.0, 1.0
    while high < 50 and share[used] @ np.exp(np.minimum(high * scores[used], 600)) < 1:
        low, high = high, high * 2
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if share[used] @ np.exp(np.minimum(middle * scores[used], 600)) < 1 else (low, middle)
    return max(high, 1e-3)


def _scored(chunk: ta.Chunk, model: Model) -> Iterator[tuple[int, np.ndarray, ta.Spans, list]]:
    """For each text: its number of words, where they begin in words, and its segments."""
    words, buckets = word_buckets(chunk)
    scores = model.scores[buckets].max(0)
    edges = np.searchsorted(words.text, np.arange(len(chunk) + 1))
    hits = np.add.accumulate(np.append(0, scores > 0))[edges]
    for i in range(len(chunk)):
        a, b = edges[i], edges[i + 1]
        yield b - a, a, words, segments(scores[a:b]) if hits[i + 1] > hits[i] else []


def evidence(n_words: int, found: list[tuple[int, int, float]], model: Model) -> list[float]:
    """By how much each segment exceeds what chance allows in a text of n_words."""
    chance = math.log(model.scale * max(n_words, 1) + 1)
    return [max(0.0, model.decay * height - chance) for _, _, height in found]


def fit(docs: DataFrame, labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """Learn from docs (doc_id, text) with a row in labelled (doc_id, toxic 0 or 1).

    At most max_labelled labels are used, those with the least hash of their id; of an id with
    several labels the greatest counts. Without toxic labels every score is near 0.
    """
    chosen = (labelled.where("toxic is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    counted = (map_batches(sample, _batch_counts, "bucket long, clean long, toxic long")
               .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    clean, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    clean[counted["bucket"]], toxic[counted["bucket"]] = counted["clean"], counted["toxic"]
    scores = word_scores(clean, toxic, sample.agg(F.sum("toxic")).first()[0] or 0)
    model = Model(scores, chance_decay(scores, clean), 1.0)

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums from which the scale of the extreme-value distribution is estimated."""
        for batch in batches:
            texts, total = 0, 0.0
            for chunk in ta.chunks(batch.column(0)):
                for n, _, _, found in _scored(chunk, model):
                    texts += 1
                    total += n * math.exp(-model.decay * max((s[2] for s in found), default=0.0))
            yield pa.RecordBatch.from_pydict({"texts": [texts], "total": [total]})

    chance = (map_batches(sample.where("toxic = 0"), chances, "texts long, total double")
              .agg(F.sum("texts"), F.sum("total")).first())
    model.scale = (chance[0] or 0) / (chance[1] or 1.0) or 1.0

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in ta.chunks(batch.column(0)):
                level = [round(4 * math.log1p(sum(evidence(n, found, model)))) for n, _, _, found in _scored(chunk, model)]
                yield pa.RecordBatch.from_pydict({"level": pa.array(level, pa.int32()), "toxic": batch.column(1).slice(chunk.first, len(chunk))})

    seen = (map_batches(sample, levels, "level int, toxic int").groupBy("level")
            .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).toPandas())
    model.slope, model.offset = logistic_curve(seen["level"].to_numpy() / 4, seen["n"].to_numpy(float), seen["toxic"].to_numpy(float))
    return model


def logistic_curve(x: np.ndarray, n: np.ndarray, hits: np.ndarray) -> tuple[float, float]:
    """Slope (not negative) and offset of the likeliest logistic curve through grouped labels."""
    slope, offset = 1.0, -2.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        w = n * p * (1 - p)
        gradient = np.array([(hits - n * p) @ x - 0.1 * slope, (hits - n * p).sum() - 0.1 * offset])
        curve = np.array([[w @ (x * x) + 0.1, w @ x], [w @ x, w.sum() + 0.1]])
        step = np.clip(np.linalg.solve(curve, gradient), -1, 1)
        slope, offset = max(slope + step[0], 0.0), offset + step[1]
    return slope, offset


def score_toxicity(docs: DataFrame, model: Model, text: str = "text", score: str = "toxicity",
                   passages: str = "toxic_passages") -> DataFrame:
    """The rows of docs with a score from 0 to 1 and the significant passages.

    A passage is a struct of start and end, as byte offsets in the UTF-8 text, and evidence.
    A null or empty text has no passage and the least score. Columns of the two names are
    replaced; all others are kept as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(score, passages)
    names = [*kept.columns, score, passages]
    shape = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for chunk in ta.chunks(batch.column(batch.num_columns - 1)):
                scores, marked = [], []
                for i, (n, at, words, found) in enumerate(_scored(chunk, model)):
                    over = evidence(n, found, model)
                    marked.append([{"start": int(words.starts[at + a] - chunk.offsets[i]),
                                    "end": int(words.ends[at + b] - chunk.offsets[i]), "evidence": e}
                                   for (a, b, _), e in zip(found, over) if e > 0])
                    scores.append(1 / (1 + math.exp(-model.slope * math.log1p(sum(over)) - model.offset)))
                rows = batch.slice(chunk.first, len(chunk)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*rows, pa.array(scores, pa.float64()), pa.array(marked, shape)], names=names)

    schema = kept.withColumns({score: F.lit(0.0), passages: F.expr(
        "cast(array() as array<struct<start: long, end: long, evidence: double>>)")}).schema
    return map_batches(kept.select(*(kept[c] for c in kept.columns), text_column(docs, text).alias("text to score")), run, schema)
