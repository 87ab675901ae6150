"""Byte-level byte-pair encoding and decoding with a tiktoken rank file.

Texts are split into pieces, and each piece's bytes are merged by rank. Pieces recur, so only
a chunk's new ones are merged, together: pieces of similar length are the rows of one padded
matrix, and in each round every row merges its leftmost pair of the least rank.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from lakehop.llm import textarrays as ta
from lakehop.llm.common import map_batches, text_column

#: The split pattern that the rank files were made for; split_pieces() follows it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose ids a task remembers; beyond it the task starts anew.
REMEMBERED = 600_000
#: Cells of one matrix, and the longest piece that shares one.
MATRIX_CELLS, LONGEST_ROW = 1 << 19, 256

_NONE = np.uint32(0xFFFFFFFF)


@cache
def character_kinds() -> np.ndarray:
    """For each code point 0 for white space, 1 for a letter, 2 for a number, 3 for the rest."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, 3, np.uint8)
    for kind, pattern in enumerate((r"\s+", r"\p{L}+", r"\p{N}+")):
        for run in regex.finditer(pattern, every):
            kinds[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    kinds[0xD800:0xE000] = 3
    return kinds


def split_pieces(chunk: ta.Chunk) -> ta.Spans:
    """The matches of PATTERN in each text of a chunk, found for all texts at once.

    A run of letters, of numbers or of other characters is a piece, with the space before it
    if there is one. White space is a piece but for its last character, if a run follows. An
    apostrophe that begins a piece takes a contraction's letters along.
    """
    codes = np.frombuffer(chunk.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((chunk.data & 0xC0) != 0x80)
    texts = np.searchsorted(at, chunk.offsets)
    kinds = character_kinds()[codes]
    first = np.zeros(len(codes) + 3, bool)
    first[texts] = True
    begins = first[:len(codes)].copy()
    begins[1:] |= kinds[1:] != kinds[:-1]
    runs = np.flatnonzero(begins & (kinds > 0) & ~first[:len(codes)])
    runs = runs[kinds[runs - 1] == 0]
    begins[runs - 1] = True
    begins[runs] = codes[runs - 1] != 0x20

    quotes = np.flatnonzero((codes == 0x27) & begins)
    ahead = np.append(codes, np.zeros(2, np.uint32))
    one, two = ahead[quotes + 1], ahead[quotes + 2]
    size = np.isin(one, [ord(c) for c in "stmd"]).astype(np.int64)
    for pair in ("re", "ve", "ll"):
        size[(one == ord(pair[0])) & (two == ord(pair[1])) & ~first[quotes + 2]] = 2
    size[first[quotes + 1]] = 0
    quotes, size = quotes[size > 0], size[size > 0]
    begins[quotes + 1] = False
    after = quotes + 1 + size
    begins[after[after < len(codes)]] = True

    starts = at[begins]
    per_text = np.diff(np.searchsorted(starts, chunk.offsets))
    return ta.Spans(starts, np.append(starts[1:], len(chunk.data)), np.repeat(np.arange(len(chunk)), per_text))


def read_ranks(lines: list[str]) -> list[bytes]:
    """The tokens of a rank file's lines (base64, a space, the rank), by rank."""
    pairs = [line.split() for line in lines if line.strip()]
    tokens: list[bytes] = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class Codec:
    """Encodes and decodes with one vocabulary. Tokens are numbered by rank without gaps."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.blob = np.frombuffer(b"".join(tokens), np.uint8)
        rank = {t: i for i, t in enumerate(tokens)}
        self.single = np.array([rank[bytes([b])] for b in range(256)], np.uint32)
        pairs = [(a, b, r) for t, r in rank.items() for i in range(1, len(t))
                 if (a := rank.get(t[:i])) is not None and (b := rank.get(t[i:])) is not None]
        self._index(np.array(pairs, np.uint64).reshape(-1, 3))
        self.forget()

    def forget(self) -> None:
        """Start without remembered pieces: sorted hashes, where the ids lie, and how many."""
        self.known, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _index(self, pairs: np.ndarray) -> None:
        """An open hash table from a pair of ids to the rank of what they merge to."""
        bits = max(4, int(len(pairs) * 4).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, ~np.uint64(0))
        self.ranks = np.full(1 << bits, _NONE)
        keys, ranks = pairs[:, 0] << np.uint64(32) | pairs[:, 1], pairs[:, 2].astype(np.uint32)
        slot, self.probes = self._slot(keys), 0
        while len(keys):
            free = np.flatnonzero(self.keys[slot] == ~np.uint64(0))
            _, first = np.unique(slot[free], return_index=True)
            put = free[first]
            self.keys[slot[put]], self.ranks[slot[put]] = keys[put], ranks[put]
            rest = np.ones(len(keys), bool)
            rest[put] = False
            keys, ranks, slot = keys[rest], ranks[rest], (slot[rest] + 1) & self.mask
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each merged pair, or the largest integer if the pair doesn't merge."""
        keys = left.astype(np.uint64) << np.uint64(32) | right
        slot = self._slot(keys)
        ranks = np.where(self.keys[slot] == keys, self.ranks[slot], _NONE)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != ~np.uint64(0)))
        for _ in range(self.probes):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) & self.mask
            found = self.keys[slot[open_]]
            hit = found == keys[open_]
            ranks[open_[hit]] = self.ranks[slot[open_[hit]]]
            open_ = open_[~hit & (found != ~np.uint64(0))]
        return ranks

    def merge_rows(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The padded rows merged until no pair is left, and their lengths then.

        Each round merges every row's leftmost pair of least rank, closes the gap, and looks up
        only the two new pairs beside it. Rows that are done leave the matrix.
        """
        n, width = ids.shape
        ranks = np.full((n, width), _NONE)
        if width > 1:
            ranks[:, :-1] = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(n, -1)
            ranks[np.arange(width) >= lengths[:, None] - 1] = _NONE
        done, rows = ids.copy(), np.arange(n)
        final = lengths.copy()
        column = np.arange(width)
        while len(rows):
            at = ranks.argmin(1)
            every = np.arange(len(rows))
            best = ranks[every, at]
            open_ = best != _NONE
            if not open_.all():
                ended = ~open_
                done[rows[ended], :ids.shape[1]], final[rows[ended]] = ids[ended], lengths[ended]
                rows, ids, ranks, lengths = rows[open_], ids[open_], ranks[open_], lengths[open_]
                width = int(lengths.max(initial=0))
                ids, ranks, column = ids[:, :width], ranks[:, :width], column[:width]
                at, best, every = at[open_], best[open_], np.arange(len(rows))
                if not len(rows):
                    break
            source = np.minimum(column + (column > at[:, None]), width - 1)
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            ids[every, at] = best
            lengths = lengths - 1
            ranks[every, lengths - 1] = _NONE
            for left in (at - 1, at):
                ok = np.flatnonzero((left >= 0) & (left < lengths - 1))
                ranks[ok, left[ok]] = self.pair_ranks(ids[ok, left[ok]], ids[ok, left[ok] + 1])
        return done, final

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long piece, all places of the least pair at once where that is the same.

        It is the same as merging them one by one from the left unless a new pair has a lower
        rank than the merged one; then only the leftmost place is merged.
        """
        while len(ids) > 1:
            ranks = self.pair_ranks(ids[:-1], ids[1:])
            least = ranks.min()
            if least == _NONE:
                break
            at = np.flatnonzero(ranks == least)
            run = np.flatnonzero(np.append(True, np.diff(at) > 1))
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            merged = self._merged(ids, at, least)
            if len(at) > 1 and len(merged) > 1 and self.pair_ranks(merged[:-1], merged[1:]).min() < least:
                merged = self._merged(ids, at[:1], least)
            ids = merged
        return ids

    @staticmethod
    def _merged(ids: np.ndarray, at: np.ndarray, rank: np.uint32) -> np.ndarray:
        ids = ids.copy()
        ids[at] = rank
        return np.delete(ids, at + 1)

    def merge_pieces(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces data[start:start + length], joined, and how many each has."""
        order = np.argsort(lengths, kind="stable")
        sizes, merged = np.zeros(len(starts), np.int64), []
        at, short = 0, int(np.searchsorted(lengths[order], LONGEST_ROW, "right"))
        while at < short:
            width = (int(lengths[order[at]]) + 3) // 4 * 4
            end = min(int(np.searchsorted(lengths[order], width, "right")), at + MATRIX_CELLS // width, short)
            rows = order[at:end]
            places = np.minimum(starts[rows, None] + np.arange(width), len(data) - 1)
            ids, sizes[rows] = self.merge_rows(self.single[data[places]], lengths[rows])
            merged.append(ids[np.arange(width) < sizes[rows, None]])
            at = end
        for i in order[short:]:
            merged.append(self.merge_long(self.single[data[starts[i]:starts[i] + lengths[i]]]))
            sizes[i] = len(merged[-1])
        joined = np.concatenate([np.zeros(0, np.uint32), *merged])
        begin = np.empty(len(starts), np.int64)
        begin[order] = np.cumsum(sizes[order]) - sizes[order]
        return joined[_places(begin, sizes)], sizes

    def encode(self, chunk: ta.Chunk) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a chunk's texts, joined, and how many each text has."""
        pieces = split_pieces(chunk)
        hashes = ta.span_hashes(ta.prefix_sums(chunk.data), pieces.starts, pieces.ends)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        slot = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[slot] != distinct
        new |= slot == len(self.known)
        if len(self.known) + new.sum() > REMEMBERED and len(self.known):
            self.forget()
            slot, new = np.zeros(len(distinct), np.int64), np.ones(len(distinct), bool)
        starts = pieces.starts[first[new]]
        ids, sizes = self.merge_pieces(chunk.data, starts, pieces.ends[first[new]] - starts)
        self.known = np.insert(self.known, slot[new], distinct[new])
        self.at = np.insert(self.at, slot[new], len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, slot[new], sizes)
        self.ids = np.concatenate([self.ids, ids])
        slot = np.searchsorted(self.known, distinct)[which]
        sizes = self.sizes[slot]
        per_text = np.bincount(pieces.text, sizes, len(chunk)).astype(np.int64)
        return self.ids[_places(self.at[slot], sizes)], per_text

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the ids stand for, joined, and how many each id has."""
        lengths = self.lengths[ids]
        return self.blob[_places(self.starts[ids], lengths)], lengths


def _places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _binaries(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow column whose values are consecutive parts of data, of so many bytes each."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(pa.binary())


_codecs: dict[str, Codec] = {}


def _codec(name: str, vocabulary) -> Codec:
    """The worker's codec for a broadcast vocabulary, made once and used for all its tasks."""
    if name not in _codecs:
        _codecs.clear()
        _codecs[name] = Codec(vocabulary.value)
    return _codecs[name]


def _vocabulary(df: DataFrame, rank_file: str):
    """The tokens of a rank file beside the driver, broadcast; a vocabulary has a fixed size."""
    with open(rank_file, encoding="ascii") as lines:
        return df.sparkSession.sparkContext.broadcast(read_ranks(lines.readlines()))


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """The rows of docs with their text's token ids, packed as little-endian 32-bit integers.

    A null or empty text has no ids. The column named by ids is replaced if it exists; all
    others are kept as they are.
    """
    vocabulary, kept = _vocabulary(docs, rank_file), docs.drop(ids)
    names = [*kept.columns, ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file, vocabulary)
        for batch in batches:
            for chunk in ta.chunks(batch.column(batch.num_columns - 1)):
                found, per_text = codec.encode(chunk)
                rows = batch.slice(chunk.first, len(chunk)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*rows, _binaries(found.astype("<u4"), 4 * per_text)], names=names)
        codec.forget()

    texts = kept.select(*(kept[c] for c in kept.columns), text_column(docs, text).alias("text to encode"))
    return map_batches(texts, run, StructType([*kept.schema, StructField(ids, BinaryType())]))


def decode_texts(encoded: DataFrame, rank_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """The rows with the bytes that their packed ids stand for; null ids stand for none."""
    vocabulary, kept = _vocabulary(encoded, rank_file), encoded.drop(decoded)
    names, at = [*kept.columns, decoded], kept.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(rank_file, vocabulary)
        for batch in batches:
            for chunk in ta.chunks(batch.column(at)):
                data, lengths = codec.decode(np.frombuffer(chunk.data.tobytes(), "<u4"))
                ends = np.append(0, np.cumsum(lengths))[chunk.offsets // 4]
                rows = batch.slice(chunk.first, len(chunk)).columns
                yield pa.RecordBatch.from_arrays([*rows, _binaries(data, np.diff(ends))], names=names)

    return map_batches(kept, run, StructType([*kept.schema, StructField(decoded, BinaryType())]))
