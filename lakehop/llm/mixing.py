"""Mixing a corpus to target weights when no document belongs to one domain for certain.

A classifier learnt from a labelled table gives each document a probability for each domain.
Each document then gets a rate, the number of copies expected of it, so that the words expected
of each domain match the targets: nonnegative least squares by projected gradient. Below 1 a
rate is the chance of being kept; documents of a scarce domain get more and are repeated.
A document's rate depends only on its probabilities and on the steps taken, and a step needs
only one sum per domain, so the corpus stays where it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakehop.llm import hashedtext as ht
from lakehop.llm import textarrays as ta
from lakehop.llm.common import map_batches, saved, text_column

PENALTY = 1e-4
#: Steps at most, and the share of a target that may be missed.
STEPS, CLOSE = 25, 0.002


def fit(docs: DataFrame, labelled: DataFrame, domains: int, max_labelled: int = ht.MAX_LABELLED) -> np.ndarray:
    """Softmax weights from docs (doc_id, text) and labelled (doc_id, label), labels from 0 on.

    The last feature row holds each domain's offset.
    """
    sample = ht.labelled_sample(docs, labelled, max_labelled)
    truth = np.eye(domains)[sample.label]

    def gradients(at: list[np.ndarray]) -> list[np.ndarray]:
        error = (softmax(sample.scores(at[0]) + at[1]) - truth) / max(len(truth), 1)
        return [sample.gradient(error) + PENALTY * at[0], error.sum(0)]

    weights, offsets = ht.descend(gradients, [np.zeros((ht.FEATURES, domains)), np.zeros(domains)])
    return np.vstack([weights, offsets])


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def with_domains(docs: DataFrame, model: np.ndarray, text: str = "text", domains: str = "domains",
                 n_words: str = "n_words") -> DataFrame:
    """The rows of docs with their words' number and the probability of each domain.

    A null or empty text has no words and the probabilities of the domains' offsets. Columns of
    the two names are replaced; all others are kept as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(domains, n_words)
    names = [*kept.columns, n_words, domains]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for chunk in ta.chunks(batch.column(batch.num_columns - 1)):
                scores, n = ht.linear_scores(chunk, model[:-1])
                rows = batch.slice(chunk.first, len(chunk)).columns[:-1]
                likely = pa.array(list(softmax(scores + model[-1])), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*rows, pa.array(n, pa.int64()), likely], names=names)

    schema = kept.withColumns({n_words: F.lit(0).cast("long"), domains: F.array(F.lit(0.0))}).schema
    return map_batches(kept.select(*(kept[c] for c in kept.columns), text_column(docs, text).alias("text to place")), run, schema)


def rate(domains: Column, steps: list[np.ndarray]) -> Column:
    """A document's rate after the steps: from 1, each moves it by what its domains lack or exceed."""
    now = F.lit(1.0)
    for step in steps:
        move = sum((domains[k] * float(s) for k, s in enumerate(step)), F.lit(0.0))
        now = F.greatest(F.lit(0.0), now - move)
    return now


def expected_words(placed: DataFrame, steps: list[np.ndarray], count: int, domains: str = "domains",
                   n_words: str = "n_words") -> np.ndarray:
    """The words expected of each of count domains at the rates after the steps."""
    sums = placed.select(F.col(domains).alias("d"), (F.col(n_words) * rate(F.col(domains), steps)).alias("n")).agg(
        *(F.sum(F.col("n") * F.col("d")[k]) for k in range(count))).first()
    return np.array([s or 0.0 for s in sums])


def fit_rates(placed: DataFrame, weights: list[float], domains: str = "domains", n_words: str = "n_words") -> list[np.ndarray]:
    """The gradient steps after which the domains' expected words match the weights.

    The total is what the domain of the largest weight allows when all of it is kept once. A
    domain that has too little for its weight is repeated. An empty table needs no steps. Each step divides a domain's error by what the whole corpus has of it,
    which keeps the steps from overshooting.
    """
    small = saved(placed.select(F.col(domains).alias("domains"), F.col(n_words).cast("double").alias("n_words")), "domains")
    shares = np.array(weights, float) / sum(weights)
    steps: list[np.ndarray] = []
    targets = None
    for _ in range(STEPS):
        sums = expected_words(small, steps, len(shares))
        if targets is None:
            main = int(shares.argmax())
            targets, whole = shares * sums[main] / shares[main], np.maximum(sums, 1e-9)
            if not sums.any():
                return []
        missed = (sums - targets) / whole
        if (np.abs(sums - targets) <= CLOSE * targets).all() or (steps and np.abs(missed - steps[-1]).max() < CLOSE / 20):
            break
        steps.append(missed)
    return steps


def copies(doc_id: Column, rate: Column) -> Column:
    """How often a document is taken at a rate; the same for the same id each time.

    That is the rate's whole part, and once more with the chance that its fraction gives.
    """
    return F.ceil(rate - F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) / (1 << 30)).cast("int")
