"""Near-duplicate groups against all pairs of small, made-up texts."""

import random
import re

from roadwatch.llm import graph, near_dedup, suffix_dedup


def groups(texts, k, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
        sets.append({tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set())
    root = list(range(len(texts)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("AbcdéF中") + str(rng.randint(0, 400))
    texts = [None, "", " \n", "One", "one", "two words", "Two  words"]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(20, 90))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            texts.append("\n".join(copy))
            base = copy if rng.random() < 0.4 else base
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, root string").repartition(4).persist()
    for k, percent, block in ((3, 85, 1000), (3, 85, 4), (5, 80, 1000)):
        got = near_dedup.near_duplicates(docs, k, percent, block_rows=block).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups(texts, k, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_rows_without_an_id_are_kept_and_linked_with_nothing(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f"), (None, None)], "doc_id long, text string")
    got = near_dedup.near_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in got), key=str) == [(2, 2, True), (4, 2, False)] + [(None, None, True)] * 3


def test_long_chain_and_empty_links(spark):
    chain = spark.range(1, 60).selectExpr("id as a", "id - 1 as b")
    found = {r.node: r.root for r in graph.components(chain.union(spark.sql("select 100L, 90L"))).collect()}
    assert found == {**{i: 0 for i in range(60)}, 100: 90, 90: 90}
    assert graph.components(chain.limit(0)).count() == 0


def test_repeated_and_unnamed_rows_pass_the_removal_stages(spark):
    long = lambda name: " ".join(f"{name}{i}" for i in range(80))
    rows = [(1, long("a"), "x"), (1, long("a"), "x"), (2, long("a") + " end", "x"), (3, long("b"), "y"), (None, long("c"), "z"), (None, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, url string").repartition(3)
    left = suffix_dedup.text_without_repeats(near_dedup.one_of_each(docs))
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([rows[0], *rows[3:]], key=str)


def test_empty_table(spark):
    assert near_dedup.one_of_each(spark.createDataFrame([], "doc_id long, text string")).count() == 0
