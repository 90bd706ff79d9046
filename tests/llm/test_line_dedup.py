"""Repeated lines against brute force over small, made-up texts."""

import random
import re

import pytest

from roadwatch.llm import line_dedup

SCHEMA = "doc_id long, text string, keep string, line int"
BLANK = "[\\x20\\x09-\\x0D]*"


def lines_left(rows, min_characters, min_documents):
    """The texts left, by the plain definition; rows are (doc_id, text)."""
    def key(line):
        line = re.sub(f"^{BLANK}|{BLANK}$", "", line)
        return "".join(c.lower() if c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c for c in line)
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= min_characters:
                holders.setdefault(key(line), set()).add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        goes = lambda k: doc_id is not None and len(holders.get(k, ())) >= min_documents and doc_id != max(holders[k])
        left = [x for x in lines if not goes(key(x))]
        out.append((doc_id, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(out, key=str)


def made_up_rows(seed, n=120):
    rng = random.Random(seed)
    pool = ["".join(rng.choice("abÉ é") for _ in range(rng.randint(0, 12))) for _ in range(60)]
    dress = [str, str.upper, lambda x: f" \t{x}\r", lambda x: x + " "]
    texts = ["\n".join(["the same long line everywhere"] * rng.randint(0, 3) + [rng.choice(dress)(rng.choice(pool)) for _ in range(rng.randint(0, 30))])
             for _ in range(n)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(n, None), (n + 1, ""), (n + 2, "\n\n"), (None, texts[0]), (None, None)]
    return rows + rows[3:6] + [(7, texts[8]), (7, None)]


@pytest.mark.parametrize("min_documents, batch_rows", [(3, 10_000), (3, 7), (2, 5), (5, 3)])
def test_lines_match_brute_force(spark, min_documents, batch_rows):
    rows = made_up_rows(min_documents)
    docs = spark.createDataFrame([(i, t, "k", None) for i, t in rows], SCHEMA).repartition(6)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        got = line_dedup.remove_repeated_lines(docs, 5, min_documents).select("doc.*", "kept", "n_lines", "n_dropped").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(((r.doc_id, r.kept, r.n_lines, r.n_dropped) for r in got), key=str) == lines_left(rows, 5, min_documents)
    assert any(r.n_dropped for r in got)


def test_one_line_in_all_documents_is_spread_over_ranges(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "'a line that every document holds' as text")
    left = line_dedup.remove_repeated_lines(docs).filter("n_dropped = 0").select("doc.doc_id", "kept").collect()
    assert [tuple(r) for r in left] == [(4999, "a line that every document holds")]


def test_empty_table(spark):
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
