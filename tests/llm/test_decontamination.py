"""Benchmark passages, whole and changed, against brute force over small, made-up texts."""

import random
from collections import Counter

from roadwatch.llm import decontamination


def test_found_items(spark):
    rng = random.Random(6)
    word = lambda: rng.choice("AbcdéF") + str(rng.randint(0, 300))
    items = [[word() for _ in range(rng.randint(12, 50))] for _ in range(30)]
    items.append(items[3])
    texts, expected = [None, "", "a b c"], set()
    for i, item in enumerate(items[:30]):
        changed = list(item)
        if i % 3 == 1 and len(item) > 40:
            changed[0] = "other"
        if i % 3 == 2:
            changed = [w if k % 4 else "other" for k, w in enumerate(item)]
        texts.append(" \n".join([word() for _ in range(rng.randint(0, 30))] + changed + [word() for _ in range(rng.randint(0, 30))]))
        grams = lambda w: Counter(zip(*(w[k:] for k in range(5))))
        a, b = grams([w.lower() for w in item]), grams([w.lower() for w in changed])
        share = sum((a & b).values()) / sum((a | b).values())
        if share >= 0.8:
            expected |= {(len(texts) - 1, k, round(share, 9)) for k, other in enumerate(items) if other == item}
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, size int")
    # Some rows are repeated, and one doc_id also has a second text.
    docs = docs.union(docs.filter("doc_id % 2 = 0")).union(docs.filter("doc_id = 3").selectExpr("doc_id", "'x ' || text || ' y'", "size")).repartition(3)
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None), (98, "too short")], "item_id long, text string")
    got = decontamination.find_items(docs, bench).collect()
    assert {(r.doc_id, r.item_id, round(r.similarity, 9)) for r in got} == expected and len(expected) > 15
    for r in got:
        found = texts[r.doc_id].split()[r.word:r.word + r.n_words]
        assert len(set(found) & set(items[r.item_id])) > 0.7 * len(found)
    clean = decontamination.clean_documents(docs, bench)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _, _ in expected}
    assert clean.columns == docs.columns
    unnamed = docs.selectExpr("cast(null as long) as doc_id", "text", "doc_id as size")
    assert {r.size for r in decontamination.clean_documents(unnamed, bench).collect()} == {r.doc_id for r in clean.collect()}
    assert decontamination.find_items(docs.limit(0), bench).count() == decontamination.find_items(docs, bench.limit(0)).count() == 0
