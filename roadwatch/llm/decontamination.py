"""Benchmark items inside documents: fingerprints of item-sized windows, then exact similarity.

A window is a stretch of a document as long as an item, laid where some five words of both
agree; a window that agrees with an item nowhere can't be similar to it. Windows and items
get 64-bit SimHash fingerprints. Two fingerprints that differ in at most 15 bits differ in at
most 3 bits in one of their four blocks, so joining each block with all values that close
finds every such pair. The pairs are then compared on their full shingle counts.

All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.session import new_run_dir

SHINGLE_WORDS = 5
PERCENT = 80
WINDOW = ["doc_id", "version", "start", "size"]
BLOCKS, BLOCK_BITS, BLOCK_RADIUS = 4, 16, 3


def shingle_hashes(text: Column, words_each: int = SHINGLE_WORDS) -> Column:
    """The hashes of all runs of ``words_each`` lower-cased words; none for shorter texts, null for null."""
    words = F.array_remove(F.split(F.lower(text), r"[ \t-\r]+"), "")

    def hashes(words: Column) -> Column:
        count = F.size(words) - words_each + 1
        runs = F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(words, i, words_each)))
        return F.when(count > 0, runs).otherwise(F.array().cast("array<long>"))

    # The outer transform binds the word list once; inside the inner one it would be split again for every run.
    return F.transform(F.array(words), hashes)[0]


def _fingerprints(counts: DataFrame, *names: str) -> DataFrame:
    """One fingerprint per group of weighted shingles: bit b is set if the weights of hashes with that bit prevail."""
    votes = [F.sum(F.when(F.getbit("shingle", F.lit(b)) == 1, F.col("weight")).otherwise(-F.col("weight"))).alias(f"bit{b}") for b in range(64)]
    blocks = [sum((F.when(F.col(f"bit{block * BLOCK_BITS + b}") > 0, F.lit(1 << b)).otherwise(0) for b in range(BLOCK_BITS)), F.lit(0)) for block in range(BLOCKS)]
    return counts.groupBy(*names).agg(*votes).select(*names, F.posexplode(F.array(*blocks)).alias("block", "bits"))


def _near_values(bits: Column) -> Column:
    """All values of a block within the block radius."""
    masks = F.filter(F.sequence(F.lit(0), F.lit((1 << BLOCK_BITS) - 1)), lambda m: F.bit_count(m) <= BLOCK_RADIUS)
    return F.transform(masks, lambda m: m.bitwiseXOR(bits))


def find_items(docs: DataFrame, items: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Places where a document holds a benchmark item: doc_id, item_id, word (from 0), n_words and similarity.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored. The
    similarity of two stretches is what their five-word shingles have in common over what
    they have in all, each counted as often as it occurs. The best place of each pair is
    returned if it reaches ``percent``. Texts that are null or shorter than five words match
    nothing; items with equal texts are all reported; rows that repeat a doc_id count as one,
    and if their texts differ each text is searched.

    The fingerprints of pairs at exactly 80 percent differ in about 10 bits on average and in
    more than 15 in about one case in forty; from 90 percent on practically none do.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "windows")
    known = items.select("item_id", F.posexplode(shingle_hashes(F.col("text"))).alias("at", "shingle"))
    sizes = known.groupBy("item_id").agg(F.count("at").cast("int").alias("size"))
    lays = known.join(sizes, "item_id").select("shingle", "at", "size").distinct()
    places = docs.select("doc_id", F.posexplode(shingle_hashes(F.col("text"))).alias("place", "shingle"))
    (places.join(bounded(lays), "shingle").select("doc_id", F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start"), "size")
     .distinct().write.parquet(path))
    windows = spark.read.parquet(path)

    wanted = windows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("windows"))
    # Documents with windows grow with the corpus, so they are never broadcast.
    own = (docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id")
           .select("doc_id", F.xxhash64("text").alias("version"), shingle_hashes(F.col("text")).alias("shingles"), "windows")
           .select("doc_id", "version", "shingles", F.explode("windows").alias("w"))
           .select("doc_id", "version", "w.start", "w.size", F.posexplode(F.slice("shingles", F.col("w.start") + 1, F.col("w.size"))).alias("at", "shingle"))
           .distinct().groupBy(*WINDOW, "shingle").agg(F.count("*").alias("weight")))
    theirs = known.groupBy("item_id", "shingle").agg(F.count("*").alias("weight"))
    own.write.parquet(f"{path}-shingles")
    own = spark.read.parquet(f"{path}-shingles")

    near = _fingerprints(theirs, "item_id").select("item_id", "block", F.explode(_near_values(F.col("bits"))).alias("bits"))
    pairs = _fingerprints(own, *WINDOW).join(near, ["block", "bits"]).select(*WINDOW, "item_id").distinct()
    common = (pairs.join(own, WINDOW).join(theirs.withColumnRenamed("weight", "other"), ["item_id", "shingle"])
              .groupBy(*WINDOW, "item_id").agg(F.sum(F.least("weight", "other")).alias("common")))
    held = own.groupBy(*WINDOW).agg(F.sum("weight").alias("held"))
    share = F.col("common") / (F.col("held") + F.col("items") - F.col("common"))
    return (common.join(held, WINDOW).join(sizes.withColumnRenamed("size", "items"), "item_id")
            .filter(100 * F.col("common") >= percent * (F.col("held") + F.col("items") - F.col("common")))
            .groupBy("doc_id", "item_id").agg(F.max(F.struct(share.alias("similarity"), (-F.col("start")).alias("back"), "held")).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.back")).alias("word"), (F.col("best.held") + SHINGLE_WORDS - 1).alias("n_words"), "best.similarity"))


#: Shingles of benchmark items that are sent to every executor: about 24 bytes each.
BROADCAST_SHINGLES = 1_000_000


def bounded(lays: DataFrame) -> DataFrame:
    """Broadcast the shingles of the items if their counted number allows it; else the join shuffles."""
    return F.broadcast(lays) if lays.count() <= BROADCAST_SHINGLES else lays


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item. Rows without a doc_id are told apart by their texts."""
    name = F.coalesce(docs["doc_id"], F.xxhash64(docs["text"]))
    leaks = find_items(docs.select(name.alias("doc_id"), "text"), items).select(F.col("doc_id").alias("leak_id")).distinct()
    return docs.join(leaks.hint("merge"), name == leaks["leak_id"], "left_anti")
