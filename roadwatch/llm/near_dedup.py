"""Near-duplicate documents by MinHash with tensored tables, every link checked on the full sets.

A table key joins one entry of a left collection with one of a right collection, each a
pair of minimum hashes. With m entries a side there are m * m tables from 4 * m hashes,
where independent tables would need 4 * m * m.

The tables only say which documents may belong together. Those families are then
compared on their full shingle sets. Big families are dealt out in pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.arrays import LOWER, Block, PrefixHash, Words, blocks, mix, by_batch, whole_groups
from roadwatch.llm.graph import components
from roadwatch.llm.repeats import joined_units
from roadwatch.session import new_run_dir

SHINGLE_WORDS = 5
PERCENT = 80
MISS = 1e-5


def shingles(block: Block, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each row, sorted, and where each row's begin.

    Words are lower-cased (A to Z). A row with fewer words than a shingle has one: all its words.
    """
    words = Words(Block(0, LOWER[block.data], block.offsets))
    prefix, counts = PrefixHash(words.hashes), np.diff(words.offsets)
    length = np.minimum(counts, words_each)
    each = np.where(counts > 0, counts - length + 1, 0)
    row = np.repeat(np.arange(len(counts)), each)
    at = words.offsets[row] + np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
    values = mix(prefix.of(at, length[row]))
    order = np.lexsort((values, row))
    row, values = row[order], values[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (values[1:] != values[:-1])
    return values[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, percent: int = PERCENT, miss: float = MISS,
                    block_rows: int = 1000) -> DataFrame:
    """Groups of documents whose shingle sets overlap: ``100 * common >= percent * union``.

    ``docs`` needs doc_id (long, unique) and text; other columns are ignored. Returns one row
    per document: doc_id, n_shingles (size of its set), component_id (the smallest doc_id it
    can reach over links) and kept (whether that is itself).

    A text without words, empty or null has an empty set and is linked with nothing. Equal
    sets are always found; a pair right at the threshold escapes all tables with a
    probability of at most 2 * ``miss``. Rows that repeat a doc_id are returned as often. Rows
    without one are compared with nothing: they have no component_id, and are kept.
    """
    spark = docs.sparkSession
    side = math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** 2))
    path = new_run_dir(spark, "sketches")
    _sketches(docs, words_each, side).write.parquet(path)
    sketches = spark.read.parquet(path)
    filled = sketches.filter("n_shingles > 0 and doc_id is not null")
    same = filled.groupBy("set1", "set2").agg(F.min("doc_id").alias("first_id"))
    kinds = filled.join(same, ["set1", "set2"]).filter("doc_id = first_id").select("doc_id", "left", "right")
    families = components(_candidates(kinds))
    linked = components(_links(docs, families, words_each, percent, block_rows))
    return (sketches.join(same, ["set1", "set2"], "left").join(linked, F.col("first_id") == F.col("node"), "left")
            .withColumn("component_id", F.when((F.col("n_shingles") == 0) | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.coalesce("root", "first_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def _sketches(docs: DataFrame, words_each: int, side: int) -> DataFrame:
    """Per document: set size, two hashes of the whole set, and both collections of paired minimum hashes."""
    factors = np.random.default_rng(17).integers(0, 1 << 63, 4 * side, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column(1)):
            values, offsets = shingles(block, words_each)
            sizes = np.diff(offsets)
            some = np.flatnonzero(sizes)
            least = np.zeros((len(sizes), 4 * side), dtype=np.uint64)
            sets = np.zeros((2, len(sizes)), dtype=np.uint64)
            if len(some):
                for k, factor in enumerate(factors):
                    least[some, k] = np.minimum.reduceat(values * factor, offsets[some])
                sets[0, some] = np.add.reduceat(values, offsets[some])
                sets[1, some] = np.add.reduceat(mix(values), offsets[some])
            pairs = mix(least[:, 0::2] * factors[0] + mix(least[:, 1::2])).view(np.int64)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(part.ravel()), side).cast(pa.list_(pa.int64())) for part in (pairs[:, :side].copy(), pairs[:, side:].copy())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first_row, len(block)), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sets), *lists],
                names=["doc_id", "n_shingles", "set1", "set2", "left", "right"])

    return docs.select("doc_id", "text").transform(by_batch(
        sketch, "doc_id long, n_shingles long, set1 long, set2 long, left array<long>, right array<long>"))


def _candidates(kinds: DataFrame) -> DataFrame:
    """Links between neighbours in each table bucket: enough to hold a bucket together, however many share it."""
    keys = (kinds.select("doc_id", F.posexplode("left").alias("i", "a"), "right")
            .select("doc_id", "i", "a", F.posexplode("right").alias("j", "b"))
            .select("doc_id", F.xxhash64("i", "a", "j", "b").alias("key")))
    before = F.lag("doc_id").over(Window.partitionBy("key").orderBy("doc_id"))
    return keys.select("doc_id", before.alias("before")).filter("before is not null").distinct()


def _links(docs: DataFrame, families: DataFrame, words_each: int, percent: int, block_rows: int) -> DataFrame:
    """Links that connect exactly what the confirmed pairs connect, a few per family instead of all pairs."""
    def sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column(1)):
            values, offsets = shingles(block, words_each)
            rows = [values[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            part = batch.slice(block.first_row, len(block))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), part.column(3), pa.array(rows, pa.binary())],
                                             names=["doc_id", "root", "n_blocks", "shingles"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "family", 500):
            family, ids = table["family"].to_numpy(), table["doc_id"].to_numpy()
            values, begins = joined_units(table["shingles"], np.uint64)
            edges = np.flatnonzero(np.append(True, family[1:] != family[:-1]))
            begins = np.append(begins, len(values))
            found = [np.zeros((2, 0), dtype=np.int64)]
            for a, b in zip(edges, np.append(edges[1:], len(ids))):
                root = similar_groups(values[begins[a]:begins[b]], np.diff(begins[a:b + 1]), percent)
                found.append(np.stack([ids[a:b], ids[a:b][root]])[:, root != np.arange(b - a)])
            links = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], names=["a", "b"])

    sizes = families.groupBy("root").agg(F.ceil(F.count("node") / block_rows).alias("n_blocks"))
    members = families.join(sizes, "root").select(F.col("node").alias("doc_id"), "root", "n_blocks")
    own = F.pmod(F.xxhash64("doc_id"), "n_blocks")
    # The members grow with the corpus, so they are never broadcast.
    rows = (docs.select("doc_id", "text").join(members.hint("merge"), "doc_id").select("doc_id", "text", "root", "n_blocks")
            .transform(by_batch(sets, "doc_id long, root long, n_blocks long, shingles binary"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
            .select(F.xxhash64("root", F.least(own, "other"), F.greatest(own, "other")).alias("family"), "doc_id", "shingles"))
    return rows.repartition("family").sortWithinPartitions("family").mapInArrow(confirm, "a long, b long")


def similar_groups(values: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set that it is connected with by pairs that overlap enough.

    ``values`` holds the sets one after another. Common elements are counted by products of
    0/1 matrices, some thousand distinct elements at a time.
    """
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    _, element, owners = np.unique(values, return_inverse=True, return_counts=True)
    shared = owners[element] > 1
    owner, element = owner[shared], np.unique(element[shared], return_inverse=True)[1]
    common = np.zeros((n, n), dtype=np.float32)
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    width = 4096
    for low in range(0, int(element[-1]) + 1 if len(element) else 0, width):
        a, b = np.searchsorted(element, [low, low + width])
        has = np.zeros((n, min(width, int(element[b - 1]) - low + 1)), dtype=np.float32)
        has[owner[a:b], element[a:b] - low] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = 100 * common.astype(np.float64) >= percent * union
    np.fill_diagonal(linked, True)
    root = np.arange(n)
    while True:
        lower = np.where(linked, root, n).min(axis=1)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def one_of_each(docs: DataFrame, words_each: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents without those that a kept one nearly equals; the smallest doc_id of a group stays.

    Of rows that repeat a doc_id one stays. Rows without a doc_id are not compared and all stay.
    """
    named = docs.filter("doc_id is not null")
    kept = near_duplicates(named, words_each, percent).filter("kept").select("doc_id")
    one_each = named.join(kept.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one_each.select(*(F.col(f"`{c}`") for c in docs.columns)).union(docs.filter("doc_id is null"))
