"""Each corpus operator with production parameters over the whole tables of a folder.

Tokenizer files come from ``tokenizers_dir``, by default the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm import (
    bpe, decontamination, licenses, line_dedup, near_dedup, phrases, quality, sharding, substring_dedup, suffix_dedup, token_counts,
    token_files, whitening)
from roadwatch.session import new_run_dir

SHARDS = 40
END_ID = 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "documents").select("doc_id", "text")


def tokenizer_file(name: str, tokenizers_dir: str | None) -> str:
    return os.path.join(tokenizers_dir or os.environ["TOKENIZER_DIR"], name)


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as 40 shuffled shards, and read back where each document lies."""
    docs, path = texts(spark, tables_dir), new_run_dir(spark, "shards")
    sharding.write_shards(docs, path, SHARDS)
    doc_id, text = F.col("doc.doc_id"), F.col("doc.text")
    return sharding.read_shards(spark, path, docs).select(
        doc_id, sharding.record_bytes(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "slot", sharding.grown_shard(doc_id, F.col("shard"), SHARDS).alias("grown_shard"))


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Token ids of every text and the bytes they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers_dir)
    decoded = bpe.decode(bpe.encode(texts(spark, tables_dir), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_records(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """Write the corpus as files of token ids, and read back where each document's ids are."""
    path = new_run_dir(spark, "tokens")
    token_files.write_token_files(texts(spark, tables_dir), tokenizer_file("byte_bpe_50k.json", tokenizers_dir), path, END_ID)
    return token_files.read_index(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "position")


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words left once sequences of 20 words that also start earlier are gone."""
    cut = substring_dedup.remove_repeated_words(texts(spark, tables_dir))
    return cut.select("doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def _labels(column: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(column)), ",")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the licenses it names and how much of a known notice its passages hold at most."""
    found = licenses.find_licenses(texts(spark, tables_dir))
    places, blocks = F.col("places"), F.col("blocks")
    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"), F.array_min(places["word"]).alias("first_word"),
        F.array_max(places["word"]).alias("last_word"), _labels(places["label"]).alias("base_labels"),
        _labels(F.concat(places["label"], blocks["label"])).alias("labels"), F.coalesce(F.array_max(blocks["share"]), F.lit(0.0)).alias("score"), "blocks")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_dedup.near_duplicates(texts(spark, tables_dir), words_each=3, percent=85)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document, by a line labeller fitted on the labelled ones."""
    docs = texts(spark, tables_dir)
    return quality.quality(docs, quality.fit_on(docs, table(spark, tables_dir, "labels")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    return decontamination.find_items(texts(spark, tables_dir), table(spark, tables_dir, "benchmark"))


def token_totals(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """The number of tokens of every document, for budgets and mixing weights."""
    return token_counts.count_tokens(texts(spark, tables_dir), tokenizer_file("piece_bpe_32k.model", tokenizers_dir))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the bytes left once strings of 200 bytes that occur anywhere else are gone."""
    cut = suffix_dedup.remove_repeated_bytes(texts(spark, tables_dir))
    return cut.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, with the variance they explain."""
    return whitening.whiten(table(spark, tables_dir, "embeddings"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, tables_dir, "documents").select("text", "lang"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the lines left once those that three or more documents hold stand in the last one only."""
    cut = line_dedup.remove_repeated_lines(texts(spark, tables_dir))
    return cut.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
