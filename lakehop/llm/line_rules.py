"""Quality rules: repetition inside a text, and lines that many documents of a host share.

Menus, notices and other page furniture recur on a host's pages. Every line is normalised
(lower case, single spaces) and hashed; the number of documents of the host that hold it tells furniture from prose. Lines above the limits count as removed, and a document that
loses most of its words is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakehop.llm import textarrays as ta
from lakehop.llm.common import map_batches, saved, text_column

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
WINDOW = 5

PROFILE = ("doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, line_hashes array<long>, line_words array<long>")


def repeated_words(words: ta.Spans, hashes: np.ndarray, texts: int) -> np.ndarray:
    """Words of each text in five-word windows that the text has twice or more."""
    window, at = ta.windows(hashes, words.text, WINDOW)
    if not len(window):
        return np.zeros(texts, np.int64)
    _, which, count = np.unique(ta.within(words.text[at], window), return_inverse=True, return_counts=True)
    change = np.zeros(len(hashes) + 1, np.int64)
    twice = at[count[which] > 1]
    np.add.at(change, twice, 1)
    np.add.at(change, twice + WINDOW, -1)
    return np.bincount(words.text[np.cumsum(change[:-1]) > 0], minlength=texts)


def profile_chunk(chunk: ta.Chunk) -> dict[str, np.ndarray | pa.Array]:
    """The columns of PROFILE after doc_id and host, for the texts of a chunk."""
    n = len(chunk)
    words, lines = ta.words(chunk), ta.lines(chunk)
    letters = ((chunk.data & 0xC0) != 0x80) & ~ta.SPACE[chunk.data]
    exact = ta.prefix_sums(chunk.data)
    word_hashes = ta.span_hashes(exact, words.starts, words.ends)

    first_word = np.searchsorted(words.starts, lines.starts)
    end_word = np.searchsorted(words.starts, lines.ends)
    full = end_word > first_word
    line_text, first_word, end_word = lines.text[full], first_word[full], end_word[full]
    same = ta.within(line_text, ta.span_hashes(exact, lines.starts[full], lines.ends[full]))
    distinct = np.unique(same, return_index=True)[1]

    lower = ta.span_hashes(ta.prefix_sums(ta.LOWER[chunk.data]), words.starts, words.ends)
    normal = ta.span_hashes(ta.prefix_sums(lower), first_word, end_word)
    _, first, which = np.unique(ta.within(line_text, normal), return_index=True, return_inverse=True)
    order = np.argsort(line_text[first], kind="stable")
    n_words = np.bincount(which, end_word - first_word, len(first)).astype(np.int64)
    offsets = np.append(0, np.cumsum(np.bincount(line_text[first], minlength=n))).astype(np.int32)
    return {
        "n_words": words.counts(n),
        "word_chars": chunk.per_text(letters),
        "n_symbols": chunk.per_text(SYMBOLS[chunk.data]),
        "n_dup_lines": np.bincount(line_text, minlength=n) - np.bincount(line_text[distinct], minlength=n),
        "n_repeat_words": repeated_words(words, word_hashes, n),
        "line_hashes": pa.ListArray.from_arrays(offsets, normal[first][order].view(np.int64)),
        "line_words": pa.ListArray.from_arrays(offsets, n_words[order]),
    }


def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in ta.chunks(batch.column(2)):
            rows = batch.slice(chunk.first, len(chunk))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": rows.column(0), "host": rows.column(1), **profile_chunk(chunk)})


def quality_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                  min_documents: int = 5, max_documents: int = 10_000, max_share: float = 0.01,
                  min_left: float = 0.5) -> DataFrame:
    """Judge each document by repetition inside it and by lines its host repeats.

    A line is removed if more than max_share of its host's documents hold it, and at
    least min_documents of them, so that small hosts lose their furniture too. Held by more
    than max_documents it goes whatever its share: a large host has many kinds of pages.
    Each document counts, exact copies too. A document is kept if it passes the base rules (at
    least ten words, at most a fifth of them in repeated five-word windows) and min_left of
    its words remain.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, n_line_words_removed and kept, one row per input row. A null or empty text
    has no words and fails the base rules. A null host is a host of its own. Ids may
    repeat: each row is judged by itself, but a line's documents are told apart by id. Other columns are ignored.
    """
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"),
                       F.coalesce(docs[host].cast("string"), F.lit("")).alias("host"),
                       text_column(docs, text).alias("text"))
    profiles = saved(map_batches(rows, profile_batches, PROFILE)
                     .withColumn("row", F.monotonically_increasing_id()), "line_profiles")
    lines = profiles.select("row", "host", "doc_id", F.explode(F.arrays_zip("line_hashes", "line_words")).alias("l")) \
        .select("row", "host", "doc_id", F.col("l.line_hashes").alias("line"), F.col("l.line_words").alias("words"))
    documents = (profiles.groupBy("host", "doc_id").agg(F.lit(1).alias("one"))
                 .groupBy("host").agg(F.count("*").alias("documents")))
    frequent = (lines.groupBy("host", "line", "doc_id").agg(F.lit(1).alias("one"))
                .groupBy("host", "line").agg(F.count("*").alias("holders"))
                .where(F.col("holders") >= min(min_documents, max_documents + 1))
                .join(documents, "host")
                .where((F.col("holders") > max_documents)
                       | (F.col("holders") >= min_documents) & (F.col("holders") > max_share * F.col("documents")))
                .select("host", "line"))
    removed = (lines.join(frequent, ["host", "line"]).groupBy("row")
               .agg(F.sum("words").alias("n_line_words_removed")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    gone = F.coalesce("n_line_words_removed", F.lit(0))
    return (profiles.drop("line_hashes", "line_words", "host").join(removed, "row", "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), gone.alias("n_line_words_removed"),
                    (~failed & (F.col("n_words") - gone >= min_left * F.col("n_words"))).alias("kept")))
