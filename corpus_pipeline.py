"""From raw documents to token ids: the corpus stages in the order they run.

Each stage takes (spark, docs, tables_dir) and returns what it keeps, with the columns of
``documents``; the last one returns token ids. ``run`` writes every stage's result to the
shared work folder and reads it again, so a lost executor never reaches back over a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.llm import bpe, decontamination, near_dedup, quality, suffix_dedup
from roadwatch.llm.queries import table, tokenizer_file
from roadwatch.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.good_documents(docs, quality.fit_on(docs, table(spark, tables_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long strings that occur more than once out of the texts."""
    return suffix_dedup.text_without_repeats(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.clean_documents(docs, table(spark, tables_dir, "benchmark"))


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts; decode the ids again, so that a reader can check them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", None)
    return bpe.decode(bpe.encode(docs, ranks), ranks).selectExpr("doc_id", "n_tokens", "ids", "string(decoded) as text")


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", keep_one_of_each),
    ("repeated string removal", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs, path = table(spark, tables_dir, "documents"), new_run_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
