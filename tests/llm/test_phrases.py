"""Phrases and their counts against brute force over small, made-up texts."""

import random
import re
from collections import Counter

import pytest

from roadwatch.llm import phrases

SCHEMA = "doc_id long, text string, lang string, words string, f int"


def plain_counts(rows):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts.update((lang or "und", tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    return counts, totals


def plain_collocations(rows, top, min_count, percent):
    counts, totals = plain_counts(rows)
    found = {}
    for (lang, words), a in counts.items():
        if len(words) < 2 or a < min_count:
            continue
        inside = lambda longer: any(longer[i:i + len(words)] == words for i in range(len(longer) - len(words) + 1))
        if any(g == lang and len(q) > len(words) and f >= min_count and inside(q) and 100 * f >= percent * a for (g, q), f in counts.items()):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
            for lang, each in found.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(each)[:top], 1)}


def made_up_rows(seed):
    rng = random.Random(seed)
    words = ["the", "The", "of", "new", "york", "é", "中文", "a-b", "(x)", "\x01odd", "n0"] + [f"w{i}" for i in range(30)]
    fixed = ["new york city hall", "of the", "a-b (x)", "x x x x x x"]
    rows = []
    for i in range(150):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 60))]
        rows.append(("".join(p + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for p in parts), rng.choice(["en", "fr", None])))
    return rows + rows[:5] + [(None, "en"), ("", "en"), (" \n. ,", None), ("word", None), ("the of " * 400, "en")]


@pytest.mark.parametrize("range_bytes, top", [(1 << 24, 1000), (700, 12)])
def test_phrases_match_brute_force(spark, monkeypatch, range_bytes, top):
    monkeypatch.setattr(phrases, "DRAWN_DOCUMENTS", 1.0)
    monkeypatch.setattr(phrases, "DRAWN_WINDOWS", 10)
    rows = made_up_rows(top)
    docs = spark.createDataFrame([(i, t, g, "x", None) for i, (t, g) in enumerate(rows)], SCHEMA).repartition(5)
    assert range_bytes > 1000 or len(phrases._bounds(docs, range_bytes)) > 10
    got = {tuple(r) for r in phrases.collocations(docs, top, 5, range_bytes=range_bytes).collect()}
    want = plain_collocations(rows, top, 5, 80)
    assert got == want and len(want) > 20


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
