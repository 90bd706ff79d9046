"""Passages that occur more than once in a corpus, found exactly and without comparing documents.

A *window* is a fixed number of consecutive units (bytes or words) of one text. All
windows that lie next to each other and share the same smallest gram hash form a
*stretch*. Equal windows have equal smallest grams, so copies can only be found among
stretches with the same gram; everything else never leaves its first, narrow shuffle.

1. Each text yields a row per stretch: gram, digest of the stretch, place, number of windows,
   and whether the gram stands in it twice, as it must if two of its own windows are equal.
2. Stretches that are equal as a whole are settled by their digests (BLAKE2b, 128 bits).
3. Different stretches around one gram are compared window by window: the units of one
   stretch of each kind are fetched and a ``resolve`` function finds the equal windows
   within a group. A gram with more than ``group_limit`` different stretches is not
   gathered: its windows get digests one by one and are matched by an aggregation.

A long loop, such as one sign repeated a million times, is cut into short stretches, most of
which are equal. Rows are told apart by doc_id and a hash of their text, so a repeated or
missing doc_id never mixes up the places of two texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.arrays import BYTE_VALUES, Block, PrefixHash, Words, blocks, by_batch, digest, mix, sliding_min, spread, whole_groups
from roadwatch.session import new_run_dir

STRETCH_SCHEMA = "gram long, body binary, doc_id long, text_hash long, start int, windows int, loops boolean"
BODY_SCHEMA = "gram long, doc_id long, text_hash long, start int, windows int, copied boolean, units binary"
SPAN_SCHEMA = "doc_id long, text_hash long, low int, high int"
ROW = ["doc_id", "text_hash"]
#: A stretch has at most this many times as many windows as a window has units.
LONGEST_STRETCH = 4
#: Windows that a task compares at once, but for those of a single gram.
WINDOWS_AT_ONCE = 200_000


@dataclass(frozen=True)
class Units:
    """What windows are made of: 64-bit values to hash, the units themselves, and the unit range of each row."""

    read: Callable[[Block], tuple[np.ndarray, np.ndarray, np.ndarray]]
    dtype: type


def _bytes(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return BYTE_VALUES[block.data], block.data, block.offsets


def _words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = Words(block)
    return words.hashes, words.hashes, words.offsets


BYTES = Units(_bytes, np.uint8)
WORDS = Units(_words, np.uint64)


def repeated_spans(docs: DataFrame, units: Units, window: int, gram: int, resolve: Callable,
                   spare_first: bool, group_limit: int = 2000) -> DataFrame:
    """Spans (doc_id, text_hash, low, high), in units, that are covered by windows with another occurrence.

    With ``spare_first`` only windows that also start earlier (smaller doc_id, or the
    same text further left) count; rows without a doc_id come first, and different texts under
    one doc_id in the order of their hashes. Equal rows are one text then, else copies of each
    other. Spans may overlap. ``docs`` holds doc_id and text.
    ``resolve(table, window)`` gets whole groups of different stretches and returns the
    row and the first and last equal window of each run of them.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").filter("text is not null")
    found = _stretches(docs, units, window, gram, spare_first)
    whole = found.filter("copied").select(*ROW, F.col("start").alias("low"), (F.col("start") + F.col("windows") + (window - 1)).alias("high"))
    bodies = _bodies(docs, found.filter("differs"), units, window)
    small = _resolved(bodies.filter(f"kinds <= {group_limit}").drop("kinds"), window, resolve)
    large = _matched_windows(bodies.filter(f"kinds > {group_limit}").drop("kinds"), units, window, spare_first)
    return whole.unionByName(small).unionByName(large)


def _stretches(docs: DataFrame, units: Units, window: int, gram: int, spare_first: bool) -> DataFrame:
    """Stretches whose gram occurs again, in another one or inside: ``copied`` if an equal stretch counts as its other occurrence,
    ``differs`` for one of each kind where ``kinds`` different stretches share the gram."""
    def stretches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column("text")):
            values, raw, offsets = units.read(block)
            prefix = PrefixHash(values)
            grams = mix(prefix.grams(gram))
            least = sliding_min(grams, window - gram + 1)
            rows = np.flatnonzero(np.diff(offsets) >= window)
            if not len(rows):
                continue
            first, last = offsets[rows], offsets[rows + 1] - window + 1
            begins = np.ones(len(least), dtype=bool)
            begins[1:] = least[1:] != least[:-1]
            begins[first] = True
            at = np.flatnonzero(begins)
            row = np.searchsorted(first, at, "right") - 1
            inside = (row >= 0) & (at < last[row])
            at, row = at[inside], row[inside]
            count = np.minimum(np.append(at[1:], len(least)), last[row]) - at
            longest = LONGEST_STRETCH * window
            pieces = -(-count // longest)
            skip = spread(pieces) * longest
            at, row, count = np.repeat(at, pieces) + skip, np.repeat(row, pieces), np.minimum(np.repeat(count, pieces) - skip, longest)
            bodies = [digest(raw[a:b], 16) for a, b in zip(at.tolist(), (at + count + (window - 1)).tolist())]
            place = pa.array(rows[row] + block.first_row)
            yield pa.RecordBatch.from_arrays([
                pa.array(least[at].view(np.int64)), pa.array(bodies, pa.binary()), *(batch.column(c).take(place) for c in ROW),
                pa.array((at - first[row]).astype(np.int32)), pa.array(count.astype(np.int32)),
                pa.array(_loops(grams, least, at, count, window - gram + 1))],
                names=["gram", "body", *ROW, "start", "windows", "loops"])

    same_gram = Window.partitionBy("gram").orderBy("body", *ROW, "start")
    group = same_gram.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    places = docs.transform(by_batch(stretches, STRETCH_SCHEMA))
    if spare_first:
        # Equal rows have the same places, none of which is earlier than the other.
        place = F.struct("body", *ROW, "start")
        places = places.withColumn("again", F.lag(place).over(same_gram).eqNullSafe(place)).filter("not again").drop("again")
    found = (places.withColumn("before", F.lag("body").over(same_gram)).withColumn("after", F.lead("body").over(same_gram))
             .filter(F.col("before").isNotNull() | F.col("after").isNotNull() | F.col("loops"))
             .withColumn("first", ~F.col("before").eqNullSafe(F.col("body")))
             .withColumn("kinds", F.sum(F.col("first").cast("int")).over(group))
             .withColumn("loops", F.max("loops").over(group))
             .select("gram", *ROW, "start", "windows", "kinds",
                     (~F.col("first") if spare_first else ~F.col("first") | F.col("after").eqNullSafe(F.col("body"))).alias("copied"),
                     (F.col("first") & ((F.col("kinds") > 1) | F.col("loops"))).alias("differs"))
             .filter("copied or differs"))
    path = new_run_dir(docs.sparkSession, "stretches")
    found.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _loops(grams: np.ndarray, least: np.ndarray, at: np.ndarray, count: np.ndarray, width: int) -> np.ndarray:
    """Whether the smallest gram of each stretch, ``count`` windows of ``width`` grams from ``at`` on, stands in it twice."""
    # A gram is the smallest of some window if it equals the greatest minimum of the windows around it.
    edge = np.zeros(width - 1, dtype=np.uint64)
    places = np.flatnonzero(grams == ~sliding_min(~np.concatenate([edge, least, edge]), width))
    low, high = np.searchsorted(places, at), np.searchsorted(places, at + count + (width - 1))
    stretch = np.repeat(np.arange(len(at)), high - low)
    equal = grams[places[low[stretch] + spread(high - low)]] == least[at[stretch]]
    return np.bincount(stretch[equal], minlength=len(at)) > 1


def _bodies(docs: DataFrame, places: DataFrame, units: Units, window: int) -> DataFrame:
    """The units of each given stretch, read from its text."""
    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        places = batch.column("places")
        offsets, fields = places.offsets.to_numpy(), places.values
        start, count = fields.field("start").to_numpy(), fields.field("windows").to_numpy()
        for block in blocks(batch.column("text")):
            _, raw, bounds = units.read(block)
            first, last = offsets[block.first_row], offsets[block.first_row + len(block)]
            row = np.repeat(np.arange(len(block)), np.diff(offsets[block.first_row:block.first_row + len(block) + 1]))
            at = bounds[row] + start[first:last]
            part = fields.slice(first, last - first)
            yield pa.RecordBatch.from_arrays(
                [part.field("gram"), *(batch.column(c).take(pa.array(row + block.first_row)) for c in ROW), part.field("start"), part.field("windows"),
                 part.field("copied"), pa.array([raw[a:b].tobytes() for a, b in zip(at, at + count[first:last] + (window - 1))], pa.binary()), part.field("kinds")],
                names=["gram", *ROW, "start", "windows", "copied", "units", "kinds"])

    wanted = places.groupBy(*ROW).agg(F.collect_list(F.struct("gram", "start", "windows", "copied", "kinds")).alias("places"))
    return (docs.join(wanted.toDF("wanted_id", "wanted_hash", "places"), same_row("doc_id", "text_hash", "wanted_id", "wanted_hash"))
            .select(*ROW, "text", "places").transform(by_batch(cut, BODY_SCHEMA + ", kinds long")))


def _resolved(bodies: DataFrame, window: int, resolve: Callable) -> DataFrame:
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "gram", WINDOWS_AT_ONCE, "windows"):
            row, low, high = resolve(table, window)
            start = table["start"].to_numpy()[row]
            yield pa.RecordBatch.from_arrays(
                [*(table[c].combine_chunks().take(pa.array(row)) for c in ROW), pa.array((start + low).astype(np.int32)),
                 pa.array((start + high + window).astype(np.int32))], names=[*ROW, "low", "high"])

    return bodies.repartition("gram").sortWithinPartitions("gram").mapInArrow(spans, SPAN_SCHEMA)


def _matched_windows(bodies: DataFrame, units: Units, window: int, spare_first: bool) -> DataFrame:
    """The same answer for grams with very many different stretches: one row per window, matched by its digest."""
    def hashed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for low in range(0, batch.num_rows, 1000):
            part = batch.slice(low, 1000)
            text, begins = joined_units(part.column("units"), units.dtype)
            count = part.column("windows").to_numpy()
            row, step = np.repeat(np.arange(len(count)), count), spread(count)
            names = [digest(text[a:a + window], 16) for a in (begins[row] + step).tolist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.binary()), *(part.column(c).take(pa.array(row)) for c in ROW), pa.array((part.column("start").to_numpy()[row] + step).astype(np.int32)),
                 part.column("copied").take(pa.array(row))], names=["name", *ROW, "start", "copied"])

    windows = bodies.transform(by_batch(hashed, "name binary, doc_id long, text_hash long, start int, copied boolean"))
    place = F.struct(*ROW, "start")
    known = windows.groupBy("name").agg(F.min(place).alias("earliest"), F.max(place).alias("latest")).filter("earliest < latest")
    again = windows.join(known, "name")
    again = again.filter(place > F.col("earliest")) if spare_first else again.filter("not copied")
    return again.select(*ROW, F.col("start").alias("low"), (F.col("start") + window).alias("high"))


def joined_units(column: pa.Array | pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """All units of a binary column in one array, and where each row begins."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.array([len(x) for x in column.to_pylist()], dtype=np.int64) // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(column.to_pylist()), dtype), np.cumsum(lengths) - lengths


def runs(row: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fold sorted (row, step) places into (row, first step, last step) for consecutive steps."""
    if not len(row):
        return row, step, step
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (step[1:] != step[:-1] + 1)
    begins = np.flatnonzero(new)
    return row[begins], step[begins], step[np.append(begins[1:], len(row)) - 1]


def same_row(doc_id: str, text_hash: str, other_id: str, other_hash: str) -> Column:
    """Whether two sides name the same row; a missing doc_id is a value like any other."""
    return F.col(doc_id).eqNullSafe(F.col(other_id)) & (F.col(text_hash) == F.col(other_hash))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc`` (all columns of docs), ``text`` and its ``spans``; documents without spans have null there."""
    gathered = (spans.groupBy(*ROW).agg(F.collect_list(F.struct("low", "high")).alias("spans"))
                .toDF("span_id", "span_hash", "spans"))
    rows = docs.select(F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_hash"), F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"))
    return (rows.join(gathered, same_row("row_id", "row_hash", "span_id", "span_hash"), "left")
            .select("doc", F.col("doc.text").alias("text"), "spans"))


def covered(spans: pa.Array, block: Block, offsets: np.ndarray) -> np.ndarray:
    """Which units of a block the spans of its rows cover."""
    rows = spans.slice(block.first_row, len(block))
    flat = rows.flatten()
    counts = np.asarray(rows.value_lengths().fill_null(0))
    row = np.repeat(np.arange(len(block)), counts)
    change = np.zeros(offsets[-1] + 1, dtype=np.int64)
    for field, sign in (("low", 1), ("high", -1)):
        np.add.at(change, np.minimum(offsets[row] + flat.field(field).to_numpy(), offsets[row + 1]), sign)
    return np.cumsum(change[:-1]) > 0
