"""Repeated bytes and words against brute force over small, made-up texts."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from roadwatch.llm import substring_dedup, suffix_dedup

SCHEMA = "doc_id long, text string, gram string, spans string"


def made_up_texts(seed: int) -> list[str | None]:
    """Texts that share passages, repeat themselves, overlap themselves, or are odd."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abé中") for _ in range(rng.randint(1, 4)))
    passages = [" ".join(word() for _ in range(rng.randint(10, 90))) for _ in range(5)]
    texts: list[str | None] = [None, "", " \n\t ", "a" * 700, "ab " * 200, "ab " * 200 + "c"]
    for _ in range(40):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(rng.randint(0, 60))) for _ in range(rng.randint(1, 5))]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    # Loops hardly longer than a window, of characters and words that stand nowhere else; some in several copies.
    loops = [f"{word()} {chr(0x400 + n) * n} {word()}" for n in range(21, 64)] + [f"{word()} " + f"w{n} " * n + word() for n in range(8, 16)]
    loops += [f"<{n}>" * (42 // len(f"<{n}>") + 2) for n in range(9, 12)]
    return texts + texts[10:14] + loops + loops[::5]


def bytes_left(texts, n):
    places = {}
    raw = [(t or "").encode() for t in texts]
    for d, b in enumerate(raw):
        for i in range(len(b) - n + 1):
            places.setdefault(b[i:i + n], []).append((d, i))
    gone = [[False] * len(b) for b in raw]
    for found in places.values():
        for d, i in found if len(found) > 1 else []:
            gone[d][i:i + n] = [True] * n
    return {d: (len(b), sum(g), sum(x and not y for x, y in zip(g, [False] + g)), hashlib.sha256(bytes(c for c, x in zip(b, g) if not x)).hexdigest())
            for d, (b, g) in enumerate(zip(raw, gone))}


def words_left(texts, n):
    seen, out = set(), {}
    for d, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        gone = [False] * len(words)
        for i in range(len(words) - n + 1):
            key = tuple(words[i:i + n])
            if key in seen:
                gone[i:i + n] = [True] * n
            seen.add(key)
        out[d] = (len(words), sum(gone), hashlib.sha256(" ".join(w for w, g in zip(words, gone) if not g).encode()).hexdigest())
    return out


@pytest.mark.parametrize("limit", [2000, 2])
def test_repeats_match_brute_force(spark, limit):
    texts = made_up_texts(limit)
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA).repartition(5).persist()
    got = suffix_dedup.remove_repeated_bytes(docs, 40, limit).select("doc.*", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("h"))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.h) for r in got.collect()} == bytes_left(texts, 40)
    got = substring_dedup.remove_repeated_words(docs, 8, limit).select("doc.*", "n_words", "n_removed", F.sha2("kept", 256).alias("h"))
    assert {r.doc_id: (r.n_words, r.n_removed, r.h) for r in got.collect()} == words_left(texts, 8)


@pytest.mark.parametrize("limit", [2000, 2])
def test_missing_and_repeated_ids(spark, limit):
    texts = [t for t in made_up_texts(limit + 1) if t][:40]
    rng = random.Random(limit)
    rows = [(rng.choice([None, 5, 6, i]), t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA).repartition(5).withColumn("hash", F.xxhash64("text")).persist()
    got = suffix_dedup.remove_repeated_bytes(docs, 40, limit).select("doc.*", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("h")).collect()
    assert sorted(((r.doc_id, r.text, (r.n_bytes, r.n_removed, r.n_spans, r.h)) for r in got), key=str) == \
        sorted(((*rows[i], left) for i, left in bytes_left(texts, 40).items()), key=str)
    # Without repeated rows the order is that of doc_id (none comes first), then of the text's hash.
    places = docs.select("doc_id", "hash", "text").distinct().collect()
    places.sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.hash))
    want = {(r.doc_id, r.text): left for r, left in zip(places, words_left([r.text for r in places], 8).values())}
    got = substring_dedup.remove_repeated_words(docs, 8, limit).select("doc.*", "n_words", "n_removed", F.sha2("kept", 256).alias("h")).collect()
    assert len(got) == len(rows) and all((r.n_words, r.n_removed, r.h) == want[r.doc_id, r.text] for r in got)


def thue_morse(ones, zeros):
    """Two made-up sequences that polynomial hashes modulo 2**64 confuse."""
    return "".join(ones if bin(i).count("1") % 2 else zeros for i in range(2048))


def test_texts_that_weak_hashes_confuse(spark):
    ordinary = " ".join(f"w{i}" for i in range(19))
    texts = [f"{thue_morse('a', 'b')} {ordinary}", f"{thue_morse('b', 'a')} {ordinary}"]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    assert {r.n_removed for r in substring_dedup.remove_repeated_words(docs).collect()} == {0}
    got = suffix_dedup.remove_repeated_bytes(docs).select("doc.*", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("h"))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.h) for r in got.collect()} == bytes_left(texts, 200)


def test_a_long_run_of_one_sign_takes_seconds(spark):
    docs = spark.createDataFrame([(1, "-" * 2_000_000, "x", None), (2, "= " * 500_000, "x", None)], SCHEMA)
    began = time.monotonic()
    assert {r.doc_id: r.n_removed for r in suffix_dedup.remove_repeated_bytes(docs).select("doc.doc_id", "n_removed").collect()} == {1: 2_000_000, 2: 1_000_000}
    assert {r.doc_id: r.n_removed for r in substring_dedup.remove_repeated_words(docs).select("doc.doc_id", "n_removed").collect()} == {1: 0, 2: 499_999}
    assert time.monotonic() - began < 60


def test_suffix_order_is_that_of_the_bytes(spark):
    import numpy as np
    text = np.frombuffer(b"abracadabra abracadabra abracad" * 3, np.uint8)
    at = np.arange(len(text) - 30)
    order, _ = suffix_dedup.sort_suffixes(text, at, np.zeros(len(at), int), 30)
    windows = [bytes(text[i:i + 30]) for i in order]
    assert windows == sorted(windows)


def test_empty_table_and_text_stage(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert suffix_dedup.remove_repeated_bytes(empty).count() == substring_dedup.remove_repeated_words(empty).count() == 0
    shared = "é" * 150
    docs = spark.createDataFrame([(1, "own words " + shared, "x", "y"), (2, shared, None, None), (3, None, "x", None), (4, "", "x", None)], SCHEMA)
    left = suffix_dedup.text_without_repeats(docs)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == {1: "own words ", 3: None, 4: ""}
