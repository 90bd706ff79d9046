"""Texts as numpy arrays: words, prefix hashes and sliding minima over blocks of rows.

Everything here runs inside Spark tasks on one Arrow batch at a time. A batch is
cut into blocks of some hundred kilobytes, so memory does not depend on batch or table size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 18
BATCH_BYTES = 8 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: A fixed odd 64-bit value for each byte, so that sums of few bytes spread over all bits.
BYTE_VALUES = np.random.default_rng(20240501).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes that belong to words: everything but space, tab, line feed, vertical tab, form feed, return.
WORD_BYTES = np.ones(256, dtype=bool)
WORD_BYTES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, 1 << 16, 2 * len(_powers["up"]))
        for name, base in (("up", BASE), ("down", BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that their order is random."""
    h = h ^ (h >> np.uint64(29))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


#: Stretches from this length on get a digest. Modulo 2**64, polynomials can't tell some longer ones apart, whatever their base.
LONG = 256


def digest(values: np.ndarray, size: int = 8) -> bytes:
    return blake2b(values, digest_size=size).digest()


class PrefixHash:
    """Hashes of any stretch of a sequence: polynomial ones from one pass over it, or digests of long stretches."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values) + 1)
        self.values = np.ascontiguousarray(values)
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, lengths) -> np.ndarray:
        """The hash of each stretch ``[start, start + length)``."""
        found = (self.sums[starts + lengths] - self.sums[starts]) * self.down[starts]
        if np.max(lengths, initial=0) >= LONG:
            lengths = np.broadcast_to(lengths, found.shape)
            for i in np.flatnonzero(lengths >= LONG):
                found[i] = int.from_bytes(digest(self.values[starts[i]:starts[i] + lengths[i]]), "little")
        return found

    def grams(self, k: int) -> np.ndarray:
        """The hash of every stretch of length k, in order."""
        n = max(0, len(self.sums) - k)
        return (self.sums[k:] - self.sums[:n]) * self.down[:n]


def sliding_min(a: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours; shorter than the input by width - 1."""
    if len(a) < width:
        return a[:0]
    reach = 1
    while reach * 2 <= width:
        a = np.minimum(a[:-reach], a[reach:])
        reach *= 2
    return np.minimum(a[:len(a) - (width - reach)], a[width - reach:]) if reach < width else a


class Block:
    """Some rows of a text column: their bytes in one array and where each row begins."""

    def __init__(self, first_row: int, data: np.ndarray, offsets: np.ndarray):
        self.first_row, self.data, self.offsets = first_row, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(column: pa.Array | pa.ChunkedArray, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``max_bytes``; a longer row stands alone. Nulls have no bytes."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield Block(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


class Words:
    """The words of a block: byte bounds, 64-bit hashes, and the word range of each row."""

    def __init__(self, block: Block, word_bytes: np.ndarray = WORD_BYTES, hashed: bool = True):
        inside = word_bytes[block.data]
        filled = block.offsets[:-1][np.diff(block.offsets) > 0]
        before = np.zeros(len(inside), dtype=bool)
        before[1:] = inside[:-1]
        before[filled] = False
        self.starts = np.flatnonzero(inside & ~before)
        after = np.zeros(len(inside), dtype=bool)
        after[:-1] = inside[1:]
        after[filled[1:] - 1] = False
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.offsets = np.searchsorted(self.starts, block.offsets)
        if hashed:
            self.prefix = PrefixHash(BYTE_VALUES[block.data])
            self.hashes = mix(self.prefix.of(self.starts, self.ends - self.starts))

    def prefix_of_words(self) -> PrefixHash:
        """Hashes of word sequences, which may reach over the end of a row."""
        return PrefixHash(self.hashes)

    def rows(self) -> np.ndarray:
        """The row, counted within the block, of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values of each row."""
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[offsets])


def word_hashes(text: str, word_bytes: np.ndarray = WORD_BYTES) -> np.ndarray:
    """The hashes of the words of one text, equal to those of the same words in any block."""
    data = np.frombuffer(text.encode(), np.uint8)
    return Words(Block(0, data, np.array([0, len(data)])), word_bytes).hashes


def spread(counts: np.ndarray) -> np.ndarray:
    """``0 .. count - 1`` for each count, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def by_batch(function: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema) -> Callable[[DataFrame], DataFrame]:
    """For ``DataFrame.transform``: treat every Arrow batch by itself.

    Sets the session's batch size to a few megabytes. Spark's own default counts rows, and
    thousands of long texts at once would fill a worker.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch)
        # Workers stay alive for later tasks; what Arrow has set aside would count against them until then.
        pa.default_memory_pool().release_unused()

    def transform(frame: DataFrame) -> DataFrame:
        frame.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return frame.mapInArrow(run, schema)

    return transform


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, most: int, weight: str | None = None) -> Iterator[pa.Table]:
    """Cut batches that are sorted by ``key`` into tables that never split a key.

    A table holds about ``most`` rows, or rows with that sum of ``weight``, so memory does not
    depend on the size of a batch. Only a single key may go beyond.
    """
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            held += [batch] if batch.num_rows else []
            if sum(b.num_rows if weight is None else int(b.column(weight).to_numpy().sum()) for b in held) < most:
                continue
        if not held:
            return
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
        total = np.cumsum(np.ones(len(keys), np.int64) if weight is None else table[weight].to_numpy())[ends - 1]
        begin = used = 0
        for i, end in enumerate(ends):
            last = i == len(ends) - 1
            # The last key may go on in the next batch.
            if last and batch is not None:
                break
            if last or total[i + 1] - used > most:
                yield table.slice(begin, end - begin)
                begin, used = int(end), int(total[i])
        held = table.slice(begin).to_batches()
