"""The corpus queries and the pipeline over small tables, plain and with nulls and repeated rows."""

import pytest

import corpus_pipeline
from roadwatch.llm import queries

ALL = [queries.shards, queries.bpe_round_trip, queries.token_records, queries.repeated_words, queries.license_labels, queries.near_duplicates,
       queries.quality_verdicts, queries.token_totals, queries.repeated_bytes,
       queries.repeated_lines]


@pytest.mark.parametrize("query", ALL)
def test_one_row_per_document(spark, sf0001, query):
    rows = query(spark, sf0001)
    assert rows.select("doc_id").distinct().count() == rows.count() == queries.texts(spark, sf0001).count()


def test_phrases_and_whitened_vectors_of_tables_with_odd_rows(spark, odd_dir):
    ranks = queries.collocations(spark, odd_dir).groupBy("lang").agg({"rank": "max", "phrase": "count"}).collect()
    assert ranks and all(r[1] == r[2] <= 2000 for r in ranks)
    whitened = queries.whitened_embeddings(spark, odd_dir)
    assert whitened.filter("component = 1").count() > 400 and whitened.filter("identity_error > 0.0001 or isnan(whitened)").count() == 0


def test_leaks_lie_in_documents(spark, sf0001):
    assert queries.benchmark_leaks(spark, sf0001).join(queries.texts(spark, sf0001), "doc_id").count() > 0


def test_pipeline(spark, sf0001, scratch):
    docs = left = queries.table(spark, sf0001, "documents")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, left, sf0001).write.parquet(f"{scratch}/{number}")
        kept = spark.read.parquet(f"{scratch}/{number}")
        assert 0.5 * left.count() < kept.count() <= left.count(), name
        assert kept.columns == docs.columns or number == len(corpus_pipeline.STAGES) - 1
        left = kept
    assert left.join(docs.withColumnRenamed("text", "raw"), "doc_id").filter("text = raw").count() > 0.5 * left.count()
