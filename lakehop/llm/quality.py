"""Quality classifier: ordinal regression on graded texts.

One set of hashed-text weights gives each text a level, and ordered thresholds on that level
divide the grades (a cumulative-link model). From it come the expected grade and the
probability of reaching a grade, by which texts are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from lakehop.llm import hashedtext as ht
from lakehop.llm import textarrays as ta
from lakehop.llm.common import map_batches, text_column

#: Weight of the penalty on large weights.
PENALTY = 1e-4


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, levels: np.ndarray) -> np.ndarray:
        """For each level the probabilities of grade 1 or more, 2 or more, and so on."""
        return sigmoid(levels[:, None] - self.thresholds[None, :])


def thresholds(free: np.ndarray) -> np.ndarray:
    """Ordered thresholds: the first as it is, the others by positive steps."""
    return np.cumsum(np.append(free[0], np.exp(free[1:])))


def fit(docs: DataFrame, graded: DataFrame, grades: int, max_labelled: int = ht.MAX_LABELLED) -> Model:
    """Learn from docs (doc_id, text) and graded (doc_id, label), labels from 0 to grades - 1."""
    sample = ht.labelled_sample(docs, graded, max_labelled)
    label, n = sample.label, max(len(sample.label), 1)
    every = np.arange(n if len(label) else 0)

    def gradients(at: list[np.ndarray]) -> list[np.ndarray]:
        weights, free = at
        cuts = thresholds(free)
        level = sample.scores(weights)[:, 0]
        reach = np.column_stack([np.ones(len(level)), sigmoid(level[:, None] - cuts), np.zeros(len(level))])
        slope = reach * (1 - reach)
        above, below = slope[every, label], slope[every, label + 1]
        share = 1 / np.maximum(reach[every, label] - reach[every, label + 1], 1e-9) / n
        by_cut = np.bincount(label, above * share, grades)[1:] - np.bincount(label, below * share, grades)[:-1]
        later = np.cumsum(by_cut[::-1])[::-1]
        return [sample.gradient(((below - above) * share)[:, None]) + PENALTY * weights,
                np.append(later[0], later[1:] * np.exp(free[1:]))]

    weights, free = ht.descend(gradients, [np.zeros((ht.FEATURES, 1)), np.linspace(-1, 0, grades - 1)])
    return Model(weights, thresholds(free))


def grade_texts(docs: DataFrame, model: Model, least: int, text: str = "text", expected: str = "expected_grade",
                reached: str = "grade_reached") -> DataFrame:
    """The rows of docs with the expected grade and the probability of grade least or more.

    A null or empty text has no words and expects grade 0 with certainty. Columns of the two
    names are replaced; all others are kept as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(expected, reached)
    names = [*kept.columns, expected, reached]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for chunk in ta.chunks(batch.column(batch.num_columns - 1)):
                levels, n = ht.linear_scores(chunk, model.weights)
                tails = model.tails(levels[:, 0]) * (n > 0)[:, None]
                rows = batch.slice(chunk.first, len(chunk)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*rows, pa.array(tails.sum(1)), pa.array(tails[:, least - 1])], names=names)

    schema = StructType([*kept.schema, StructField(expected, DoubleType()), StructField(reached, DoubleType())])
    return map_batches(kept.select(*(kept[c] for c in kept.columns), text_column(docs, text).alias("text to grade")), run, schema)
