"""Large sets of 64-bit hashes as a table of bits of fixed size, for use in every task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakehop.llm.common import map_batches

#: How packed counts travel: the part of the table that they belong to, and 4 bytes for each hash.
COUNTS = "block long, counts binary"

#: Bits of a table: 16 MB, however many hashes it holds.
WIDTH = 1 << 27
_BLOCK = 1 << 20
#: Hashes that a task collects before it sends their counts.
SENT_HASHES = 1 << 23


def contains(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the set. One outside it passes by chance, one inside it always."""
    slot = (hashes % np.uint64(WIDTH)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks: dict[int, np.ndarray] = {}
    for batch in batches:
        slot = np.unique((batch.column(0).to_numpy().view(np.uint64) % np.uint64(WIDTH)).astype(np.int64))
        used, first = np.unique(slot // _BLOCK, return_index=True)
        for block, slots in zip(used.tolist(), np.split(slot % _BLOCK, first[1:])):
            blocks.setdefault(block, np.zeros(_BLOCK, bool))[slots] = True
    if blocks:
        yield pa.RecordBatch.from_pydict({"block": list(blocks), "bits": [
            np.packbits(b, bitorder="little").tobytes() for b in blocks.values()]})


def hash_bits(hashes: DataFrame) -> np.ndarray:
    """The set of the hashes in a frame's only column, a long. Tasks make the table in blocks."""
    bits = np.zeros(WIDTH // 8, np.uint8)
    name = hashes.columns[0]
    dealt = hashes.selectExpr(f"`{name}`", f"pmod(`{name}`, {WIDTH}) div {_BLOCK} as block").repartition("block")
    for row in map_batches(dealt, _blocks, "block long, bits binary").toLocalIterator():
        at = row["block"] * (_BLOCK // 8)
        bits[at:at + _BLOCK // 8] |= np.frombuffer(row["bits"], np.uint8)
    return bits


def packed_counts(found: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Hashes and their counts in packed form, for often_counted; added up before they leave the task.

    Of each hash 32 bits are kept, and of a count up to 1023. The lowest 27 bits name the place in
    the table, and the highest 10 of these its block.
    """
    waiting, size = [], 0
    for hashes, counts in found:
        waiting.append(hashes.astype(np.uint32).astype(np.uint64) << np.uint64(10) | np.minimum(counts, 1023).astype(np.uint64))
        size += len(hashes)
        if size > SENT_HASHES:
            yield _by_block(_added_up(waiting))
            waiting, size = [], 0
    if size:
        yield _by_block(_added_up(waiting))


def _by_block(entry: np.ndarray) -> pa.RecordBatch:
    low = (entry >> np.uint64(10)).astype(np.uint32)
    block = low >> np.uint32(17) & np.uint32(1023)
    place = low >> np.uint32(27) << np.uint32(17) | low & np.uint32((1 << 17) - 1)
    sent = place << np.uint32(10) | (entry & np.uint64(1023)).astype(np.uint32)
    order = np.argsort(block.astype(np.uint16), kind="stable")
    used, first = np.unique(block[order], return_index=True)
    return pa.RecordBatch.from_pydict({"block": used.astype(np.int64), "counts": [
        part.tobytes() for part in np.split(sent[order], first[1:])]})


def _added_up(entries: list[np.ndarray]) -> np.ndarray:
    """One entry for each place, with the sum of its counts up to 1023."""
    entry = np.sort(np.concatenate(entries))
    place, count = entry >> 10, entry & 1023
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return place[first] << 10 | np.minimum(np.add.reduceat(count, first, dtype=np.int64), 1023).astype(entry.dtype)


def _often(block: int, entry: np.ndarray, least: int) -> pa.RecordBatch:
    bits = np.zeros(1 << 17, bool)
    bits[entry[entry & np.uint32(1023) >= least] >> np.uint32(10) & np.uint32((1 << 17) - 1)] = True
    return pa.RecordBatch.from_pydict({"block": [block], "bits": [np.packbits(bits, bitorder="little").tobytes()]})


def often_counted(packed: DataFrame, least: int) -> np.ndarray:
    """The set of the hashes whose packed counts add up to least or more.

    Hashes that agree on the kept bits are counted together, so some others get in by chance.
    """
    least = min(least, 1023)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, entries, size = None, [], 0
        for batch in batches:
            for number, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if number != block and block is not None:
                    yield _often(block, _added_up(entries), least)
                    entries, size = [], 0
                block = number
                entries.append(np.frombuffer(counts, np.uint32))
                size += len(entries[-1])
                if size > 1 << 23:
                    entries = [_added_up(entries)]
                    size = len(entries[0]) // 2
        if block is not None:
            yield _often(block, _added_up(entries), least)

    bits = np.zeros(WIDTH // 8, np.uint8)
    dealt = packed.repartition("block").sortWithinPartitions("block")
    for row in map_batches(dealt, blocks, "block long, bits binary").toLocalIterator():
        at = row["block"] << 14
        bits[at:at + (1 << 14)] = np.frombuffer(row["bits"], np.uint8)
    return bits
