"""Counts against brute force, decoding against all labellings, and accuracy on held-out documents."""

import itertools
import random
import re
from collections import Counter

import numpy as np

from roadwatch.llm import quality

SPLIT = r"[^\x20\x09-\x0D]+"


def test_counts(spark):
    rng = random.Random(8)
    texts = [None, "", "\n\n", "one", "a b c a b c a b", "x\nx\n x\nx"] + [
        "".join(rng.choice(["a ", "b ", "é", "中 ", "\n", "#", "|", "B\t", "a b\n"]) for _ in range(rng.randint(1, 200))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int").repartition(3)
    for row in quality.quality(docs, None).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(SPLIT, text)
        grams = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(SPLIT, line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert row[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert row.kept == (not failed)
    assert quality.quality(docs.limit(0), None).count() == 0


def test_decoding_and_marginals_match_all_labellings():
    rng = np.random.default_rng(1)
    field = quality.LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
    offsets = np.array([0, 4, 4, 5, 11])
    features = rng.normal(size=(11, 3))
    labels, (content, pairs) = field.decode(features, offsets), field.marginals(features, offsets)
    own, expected = field.scores(features), np.zeros((2, 2))
    for a, b in zip(offsets[:-1], offsets[1:]):
        if a == b:
            continue
        ways = list(itertools.product((0, 1), repeat=int(b - a)))
        score = np.array([sum(own[a + i, y] for i, y in enumerate(w)) + sum(field.pairs[x, y] for x, y in zip(w, w[1:])) for w in ways])
        chance = np.exp(score) / np.exp(score).sum()
        assert tuple(labels[a:b]) == ways[score.argmax()]
        assert np.allclose(content[a:b], chance @ np.array(ways))
        for w, p in zip(ways, chance):
            for x, y in zip(w, w[1:]):
                expected[x, y] += p
    assert np.allclose(pairs, expected)


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    field = quality.fit_on(docs, labels.filter("doc_id % 2 = 0"))
    judged = quality.quality(docs, field).join(labels.filter("doc_id % 2 = 1"), "doc_id").filter("not base_failed")
    rows = Counter((r.quality, r.kept) for r in judged.collect())
    print(rows)
    assert rows[1, True] / (rows[1, True] + rows[1, False]) > 0.98
    assert rows[0, False] / max(1, rows[0, True] + rows[0, False]) > 0.7


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "word " * 60), (2, None), (3, " ".join(map(str, range(60))))], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.fit_on(docs, labels) is None
    assert [r.doc_id for r in quality.good_documents(docs, None, 0.5).collect()] == [3]
