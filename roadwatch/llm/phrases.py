"""Phrases whose words occur together more often than apart, mined from sorted count streams.

Every phrase of up to four words begins some window of four words, so one sorted stream of
windows with counts holds the counts of all shorter phrases too: those of its prefixes.

1. Each block of text sorts its windows, counts equal ones, and cuts the result at the bounds
   of ranges that all blocks share. A range is a stretch of the sorted order, so a frequent
   word or pair is spread over as many ranges as it fills.
2. Each range merges what the blocks sent and keeps the frequent phrases. A phrase that
   reaches over the end of a range has its parts added up afterwards.
3. The counts are kept in two orders. By first words, a phrase stands with its own beginnings;
   by last words, with its own endings. Sorting them once each way brings together the counts
   of all parts of a phrase, and of the longer phrases around it.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.arrays import LOWER, WORD_BYTES, Block, Words, blocks, by_batch
from roadwatch.session import new_run_dir

LONGEST = 4
MIN_COUNT = 30
BLOCK_BYTES = 2 << 20
#: Text in one range. A task merges one range at a time, in about ten times this memory. The
#: driver holds one bound for each range, as it does for any range partitioning.
RANGE_BYTES = 8 << 20
#: Bounds are drawn from every 1000th window of one document in 16; they only balance the ranges.
DRAWN_DOCUMENTS, DRAWN_WINDOWS = 1 / 16, 1000

PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[[*b".,;:!?\n\x0b\x0c\r"]] = True
PHRASE_BYTES = WORD_BYTES & ~PIECE_ENDS

RUN_SCHEMA = "lang string, part int, words binary, lengths binary, windows binary, counts binary"
COUNT_SCHEMA = "lang string, words array<string>, f long"


def numbered(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values in byte order, and the place of each value among them."""
    coded = column.dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary)
    place = np.empty(len(order), dtype=np.int64)
    place[order.to_numpy()] = np.arange(len(order))
    return coded.dictionary.take(order), place[coded.indices.to_numpy()]


def binaries(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Byte strings that lie one after another."""
    offsets = np.append(0, np.cumsum(lengths))
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def read_windows(block: Block) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of a block, a window from each word on, and the row of each.

    A window is a column of four word numbers from 1 on, with 0 past the end of a piece.
    """
    data = LOWER[block.data]
    words = Words(Block(0, data, block.offsets), PHRASE_BYTES, hashed=False)
    starts, ends, rows = words.starts, words.ends, words.rows()
    distinct, ids = numbered(binaries(data[PHRASE_BYTES[data]], ends - starts))
    closed = np.append(0, np.cumsum(PIECE_ENDS[data]))
    piece = np.cumsum(np.append(True, (closed[starts[1:]] != closed[ends[:-1]]) | (rows[1:] != rows[:-1]))[:len(ids)])
    windows = np.zeros((LONGEST, len(ids)), dtype=np.int32)
    for k in range(min(LONGEST, len(ids))):
        windows[k, :len(ids) - k] = np.where(piece[k:] == piece[:len(ids) - k], ids[k:] + 1, 0)
    return distinct, windows, rows


def merge(windows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort windows and add up the counts of equal ones."""
    bits = int(windows.max(initial=1)).bit_length()
    wide = lambda column: column.astype(np.int64)
    if bits * LONGEST <= 63:
        order = np.argsort(wide(windows[0]) << 3 * bits | wide(windows[1]) << 2 * bits | wide(windows[2]) << bits | windows[3])
    else:
        order = np.lexsort((wide(windows[2]) << 32 | windows[3], wide(windows[0]) << 32 | windows[1]))
    windows = windows[:, order]
    first = np.flatnonzero(changes(windows))
    return windows[:, first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def changes(windows: np.ndarray) -> np.ndarray:
    """Where a sorted window differs from the one before."""
    new = np.ones(windows.shape[1], dtype=bool)
    new[1:] = (windows[:, 1:] != windows[:, :-1]).any(axis=0)
    return new


def cut_at(bound: list[bytes], distinct: pa.Array, windows: np.ndarray) -> int:
    """The first of the sorted windows that is not below ``bound``, which may hold words unknown here."""
    low, high = 0, windows.shape[1]
    for column, word in zip(windows, bound):
        place = bisect_left(distinct, word, key=lambda known: known.as_py())
        known = place < len(distinct) and distinct[place].as_py() == word
        part = column[low:high]
        low, high = low + int(np.searchsorted(part, place + 1)), low + int(np.searchsorted(part, place + 1, "right"))
        if not known:
            break
    return low


def _runs(bounds: list[list[bytes]]):
    """Sorted windows with counts, one row per language and range for each block."""
    def runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column("text"), BLOCK_BYTES):
            distinct, windows, rows = read_windows(block)
            langs = batch.column("lang").slice(block.first_row, len(block)).dictionary_encode()
            lang_of = langs.indices.to_numpy()[rows]
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                own, counts = merge(windows[:, lang_of == number], np.ones(np.count_nonzero(lang_of == number), np.int64))
                edges = [0, *(cut_at(bound, distinct, own) for bound in bounds), own.shape[1]]
                out = [(lang, part, *_pack(distinct, own[:, a:b], counts[a:b])) for part, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), [pa.string(), pa.int32()] + [pa.binary()] * 4)],
                        names=["lang", "part", "words", "lengths", "windows", "counts"])
    return runs


def _pack(distinct: pa.Array, windows: np.ndarray, counts: np.ndarray) -> list[bytes]:
    used = np.zeros(len(distinct) + 1, dtype=bool)
    used[windows.ravel()] = True
    used[0] = True
    number = np.cumsum(used) - 1
    words = distinct.take(pa.array(np.flatnonzero(used[1:])))
    dtype = np.uint16 if number[-1] < 1 << 16 else np.uint32
    return [b"".join(words.to_pylist()), pc.binary_length(words).to_numpy().astype(np.uint32).tobytes(),
            number[windows].astype(dtype).tobytes(), counts.astype(np.uint32).tobytes()]


def _merged_range(min_count: int):
    """The frequent phrases of one range, and those at its ends whatever their count; the empty phrase counts all words."""
    def run(table: pa.Table) -> pa.Table:
        words, windows, counts, known = [], [], [], 0
        for data, lengths, packed, count in zip(*(table[c] for c in ("words", "lengths", "windows", "counts"))):
            lengths, count = np.frombuffer(lengths.as_py(), np.uint32), np.frombuffer(count.as_py(), np.uint32)
            part = np.frombuffer(packed.as_py(), np.uint16 if len(lengths) < 1 << 16 else np.uint32).reshape(LONGEST, -1).astype(np.int32)
            words.append(binaries(np.frombuffer(data.as_py(), np.uint8), lengths.astype(np.int64)))
            part[part > 0] += known
            windows.append(part)
            counts.append(count.astype(np.int64))
            known += len(lengths)
        distinct, place = numbered(pa.concat_arrays(words))
        windows = np.append(0, place + 1).astype(np.int32)[np.concatenate(windows, axis=1)]
        windows, counts = merge(windows, np.concatenate(counts))
        phrases, totals = [[]], [int(counts.sum())]
        for size in range(1, LONGEST + 1):
            first = np.flatnonzero(changes(windows[:size]))
            total = np.add.reduceat(counts, first)
            keep = total >= min_count
            keep[[0, -1]] = True
            keep &= windows[size - 1, first] > 0
            names = distinct.take(pa.array(windows[:size, first[keep]].T.ravel() - 1)).to_pylist()
            phrases += [[w.decode() for w in names[i:i + size]] for i in range(0, len(names), size)]
            totals += total[keep].tolist()
        return pa.table([pa.array([table["lang"][0].as_py()] * len(totals), pa.string()), pa.array(phrases, pa.list_(pa.string())),
                         pa.array(totals, pa.int64())], names=["lang", "words", "f"])
    return run


def _bounds(docs: DataFrame, range_bytes: int) -> list[list[bytes]]:
    """Windows that part the sorted order of all windows into ranges of about ``range_bytes`` of text."""
    ranges = math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / range_bytes)
    if ranges < 2:
        return []

    def draw(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column("text"), BLOCK_BYTES):
            distinct, windows, _ = read_windows(block)
            drawn = windows[:, DRAWN_WINDOWS // 2::DRAWN_WINDOWS].T.tolist()
            yield pa.RecordBatch.from_arrays([pa.array([[distinct[i - 1].as_py() for i in w if i] for w in drawn], pa.list_(pa.binary()))], names=["words"])

    drawn = docs.select("text").sample(DRAWN_DOCUMENTS, 7).transform(by_batch(draw, "words array<binary>"))
    share = Window.orderBy("words")
    # One row per range comes back, however many windows were drawn.
    found = (drawn.withColumn("part", F.ntile(ranges).over(share)).groupBy("part").agg(F.min("words").alias("words"))
             .filter("part > 1").select("words").distinct().orderBy("words").collect())
    return [[bytes(w) for w in row["words"]] for row in found]


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Per language, all phrases of one to four words with at least ``min_count`` occurrences: lang, words, f.

    A row without words holds the number of all words. ``docs`` needs text and lang. Texts are
    lower-cased (A to Z) and split into pieces at ``. , ; : ! ?`` and line ends, pieces into
    words at spaces and tabs. Phrases don't reach over pieces; overlapping occurrences count.
    A null text counts as empty, a null language as ``und``. Repeated rows count each time.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text is not null")
    counts = (texts.transform(by_batch(_runs(_bounds(texts, range_bytes)), RUN_SCHEMA))
              .groupBy("lang", "part").applyInArrow(_merged_range(min_count), COUNT_SCHEMA)
              .groupBy("lang", "words").agg(F.sum("f").alias("f")).filter((F.col("f") >= min_count) | (F.size("words") == 0)))
    path = new_run_dir(docs.sparkSession, "phrase_counts")
    counts.write.parquet(path)
    return docs.sparkSession.read.schema(COUNT_SCHEMA).parquet(path)


def _with_parts(counts: DataFrame, words: Column, part: str, longer: str) -> DataFrame:
    """Add the counts of the first two and three of ``words``, and the highest count of a phrase with one more."""
    pair, triple = (Window.partitionBy("lang", F.slice(words, 1, k)) for k in (2, 3))
    size = F.size("words")
    count = lambda k, window: F.max(F.when(size == k, F.col("f"))).over(window)
    return (counts.withColumn(f"{part}2", count(2, pair)).withColumn("_3", count(3, pair))
            .withColumn(f"{part}3", count(3, triple)).withColumn("_4", count(4, triple))
            .withColumn(longer, F.when(size == 2, F.col("_3")).when(size == 3, F.col("_4"))).drop("_3", "_4"))


def collocations(docs: DataFrame, top: int = 2000, min_count: int = MIN_COUNT, contained_percent: int = 80,
                 range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by how much their parts belong together.

    Cut in two after its first k words, a phrase that occurs ``a`` times has parts that occur
    ``l`` and ``r`` times; its score is ``2000000 * a / (l + r)``, rounded down, for the cut where
    that is lowest (of equal ones the first). Phrases go if a longer one around them has
    ``contained_percent`` of their count. Equal scores are ordered by ``a``, then by phrase.

    Returns lang, rank (from 1), phrase, a, l, r, n (words of the language) and score. See
    :func:`phrase_counts` for words, pieces and odd rows. An empty table gives no phrases.
    """
    counts = phrase_counts(docs, min_count, range_bytes)
    single = counts.filter("size(words) = 1").select("lang", F.col("words")[0].alias("word"), "f")
    phrases = _with_parts(_with_parts(counts.filter("size(words) > 1"), F.col("words"), "l", "after"), F.reverse("words"), "r", "before")
    phrases = (phrases.withColumn("first", F.col("words")[0]).withColumn("last", F.element_at("words", -1))
               .join(single.toDF("lang", "first", "l1"), ["lang", "first"]).join(single.toDF("lang", "last", "r1"), ["lang", "last"]))
    # A phrase inside one that is two words longer is inside one between them, which is as frequent or more.
    around = F.greatest("before", "after").cast("decimal(20,0)")
    phrases = phrases.filter(around.isNull() | (around * 100 < F.col("f").cast("decimal(20,0)") * contained_percent))
    left, right = F.array("l1", "l2", "l3"), F.array("r1", "r2", "r3")
    cuts = F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
        k.alias("k"), F.get(left, k - 1).alias("l"), F.get(right, F.size("words") - k - 1).alias("r")))
    scored = F.transform(cuts, lambda c: F.struct(
        F.call_function("div", F.col("f").cast("decimal(20,0)") * 2_000_000, c["l"].cast("decimal(20,0)") + c["r"]).alias("score"), c["k"], c["l"], c["r"]))
    best = phrases.select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), F.array_min(scored).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    total = counts.filter("size(words) = 0").select("lang", F.col("f").alias("n"))
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).join(total, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
