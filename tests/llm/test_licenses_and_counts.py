"""License search and token counts against brute force over small, made-up texts."""

import math
import os
import random
import re
from collections import Counter

import sentencepiece

from roadwatch.llm import licenses, token_counts

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def test_phrases_and_notices(spark):
    rng = random.Random(2)
    texts = [None, "", "CC-BY-NC", "under the\nMIT license", "cc by", "Released under the MIT License.\nx\nreleased mit under license the"]
    bag = [w for _, n in licenses.NOTICES for w in n.split()] + ["é", "word", "cc", "by", "nc"]
    for _ in range(300):
        notice = rng.choice(licenses.NOTICES)[1].split()
        for _ in range(rng.randint(0, 4)):
            notice[rng.randrange(len(notice))] = rng.choice(bag)
        texts.append("\n".join([" ".join(rng.choices(bag, k=rng.randint(0, 9))), "-".join(notice), rng.choice(["", "cc by nc 4", "end"])]))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, word int").repartition(3)
    for row in licenses.find_licenses(docs).collect():
        own = words(texts[row.doc_id])
        places = {(label, i) for label, p in licenses.PHRASES.items() for i in range(len(own)) if own[i:i + len(p.split())] == p.split()}
        assert row.n_words == len(own) and {tuple(p) for p in row.places} == places
        found = []
        for label, notice in licenses.NOTICES:
            wanted, blocks = set(notice.split()), []
            for i in range(len(own)):
                window = own[i:i + len(notice.split()) * 5 // 4]
                held = len(set(window) & wanted) / len(wanted)
                if own[i] in wanted and held >= 0.8 - 1e-12:
                    end = i + max(k for k, w in enumerate(window) if w in wanted) + 1
                    if blocks and i < blocks[-1][1]:
                        blocks[-1] = (blocks[-1][0], end, max(held, blocks[-1][2]))
                    else:
                        blocks.append((i, end, held))
            found += [(label, i, end - i, held) for i, end, held in blocks]
        assert sorted(tuple(b) for b in row.blocks) == sorted(found)
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_many_notices(spark):
    # Made up for this test: a thousand notices of ten words each, which share half of them.
    notices = [(f"n{i}", " ".join(f"w{(i * 5 + k) % 5000}" for k in range(10))) for i in range(1000)]
    docs = spark.createDataFrame([(i, f"text {notices[i][1]} text") for i in range(0, 1000, 90)], "doc_id long, text string")
    for row in licenses.find_licenses(docs, notices=notices).collect():
        assert [tuple(b) for b in row.blocks] == [(f"n{row.doc_id}", 1, 10, 1.0)]


def test_wrapped_notices(spark):
    headers = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal",
        "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met:",
        "gpl-3": " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by"}
    docs = spark.createDataFrame([(i, f"import os\n{text}\n") for i, text in enumerate(headers.values())], "doc_id long, text string")
    found = {r.doc_id: {(b.label, b.share) for b in r.blocks} for r in licenses.find_licenses(docs).collect()}
    assert found == {i: {(label, 1.0)} for i, label in enumerate(headers)}


def test_token_counts(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    loaded = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {i: loaded.id_to_piece(i) for i in range(loaded.get_piece_size())
              if not (loaded.is_unknown(i) or loaded.is_control(i) or loaded.is_byte(i))}

    def best(word):
        ways = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            at, n = ways[end - 1]
            found = (at + unknown, n + 1)
            for begin in range(end - 1, -1, -1):
                if word[begin:end] in score and ways[begin][0] + score[word[begin:end]] > found[0]:
                    found = (ways[begin][0] + score[word[begin:end]], ways[begin][1] + 1)
            ways.append(found)
        return ways[-1][1]

    rng = random.Random(4)
    texts = [None, "", "\n", "a" * 3000, "the the there therefore thesis"] + [
        " ".join("".join(rng.choice(["th", "er", "a", "é", "中", "🙂", "ing", "▁"]) for _ in range(rng.randint(1, 7))) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    uses = Counter(i for t in texts for w in re.findall(r"[^\x20\x09-\x0D]+", t or "") for i in loaded.encode(w) if i in pieces)
    score = {piece: math.log((uses[i] + 1) / (uses.total() + len(pieces))) for i, piece in pieces.items()}
    unknown = min(score.values()) - 10
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)
    for row in token_counts.count_tokens(docs, path).collect():
        own = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        assert (row.n_words, row.n_tokens) == (len(own), sum(best("▁" + w) for w in own))
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_common_words_are_one_token(spark):
    docs = spark.createDataFrame([(1, "the document license information")], "doc_id long, text string")
    assert token_counts.count_tokens(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model").first().n_tokens == 4
