"""License notices in texts: exact phrases, and passages that contain most of a known notice.

The second kind is an exact set-similarity join of word windows with a set of notices.
Windows run across line feeds, as notices are often wrapped, and are about as long as the
notice. Words are ranked by how often they occur, rarest first. A window that holds enough of
a notice must hold one of its rarest words (prefix filter), must have enough words (length
filter), and enough of the notice's from its first one on (position filter). Only such
windows are counted out. Notices are looked up by their rarest words, so those that a text
has nothing of cost next to nothing, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.arrays import LOWER, Block, Words, blocks, by_batch, spread, word_hashes

#: Bytes of words once A-Z are lower-cased: digits, a-z and everything beyond ASCII.
LETTERS_AND_DIGITS = np.zeros(256, dtype=bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

#: Sentences by which authors state a license, and opening sentences of license texts.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("apache-2", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl-3", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under the creative commons attribution sharealike license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software"),
]

PLACE = "array<struct<label string, word long>>"
FOUND = "array<struct<label string, word long, words long, share double>>"


class KnownWords:
    """The words of a block, and where those of interest stand in it."""

    def __init__(self, block: Block, known: np.ndarray):
        self.words = Words(Block(0, LOWER[block.data], block.offsets), LETTERS_AND_DIGITS)
        at = np.minimum(np.searchsorted(known, self.words.hashes), len(known) - 1)
        self.place = np.flatnonzero(known[at] == self.words.hashes)
        self.word = at[self.place]
        self.by_word = np.argsort(self.word, kind="stable")
        self.begins = np.searchsorted(self.word[self.by_word], np.arange(len(known) + 1))

    def near(self, words: np.ndarray, length: int) -> np.ndarray:
        """Which places are less than ``length`` words from one of ``words``."""
        at = np.sort(np.concatenate([self.by_word[self.begins[w]:self.begins[w + 1]] for w in words]))
        low, high = np.searchsorted(self.place, self.place[at] - length, "right"), np.searchsorted(self.place, self.place[at] + length)
        low[1:] = np.maximum(low[1:], high[:-1])
        return np.repeat(low, high - low) + spread(high - low)


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  share: float = 0.8) -> DataFrame:
    """Per document: doc_id, n_words, ``places`` of phrases and ``blocks`` that hold a notice.

    ``docs`` needs doc_id and text; other columns are ignored. A place has the label and
    the word (from 0) where the phrase starts. A block is made of overlapping windows that each hold
    at least ``share`` of the distinct words of a notice: label, first word, number of words and the
    largest share held. A window has as many words as the notice divided by ``share``, and a block
    starts and ends with words of the notice.
    A null text has no words. Rows are returned as often as they are given.
    """
    notice_words = [np.unique(word_hashes(text, LETTERS_AND_DIGITS)) for _, text in notices]
    known = np.unique(np.concatenate(notice_words))
    members = np.stack([np.isin(known, words) for words in notice_words])

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), dtype=np.int64)
        for block in blocks(batch.column(0)):
            total += np.bincount(KnownWords(block, known).word, minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], names=["word", "uses"])

    frequency = np.zeros(len(known), dtype=np.int64)
    for row in docs.select("text").transform(by_batch(count, "word long, uses long")).groupBy("word").agg(F.sum("uses")).collect():
        frequency[row[0]] = row[1]
    return _joined(docs, phrases, notices, share, known, members, np.argsort(np.argsort(frequency, kind="stable")))


def _joined(docs: DataFrame, phrases: dict[str, str], notices: list[tuple[str, str]], share: float,
            known: np.ndarray, members: np.ndarray, rank: np.ndarray) -> DataFrame:
    needed = np.array([math.ceil(share * m.sum() - 1e-9) for m in members])
    lengths = [int(len(text.split()) / share + 1e-9) for _, text in notices]
    # A window without any of these lacks more words than it may.
    rare = [np.flatnonzero(m)[np.argsort(rank[m])][:m.sum() - n + 1] for m, n in zip(members, needed)]
    spelled = [(label, word_hashes(text, LETTERS_AND_DIGITS)) for label, text in phrases.items()]

    def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column(1)):
            found_words = KnownWords(block, known)
            words, rows = found_words.words, found_words.words.rows()
            places: list[list] = [[] for _ in range(len(block))]
            found: list[list] = [[] for _ in range(len(block))]
            for label, phrase in spelled:
                at = np.flatnonzero(words.hashes[:len(rows) - len(phrase) + 1] == phrase[0]) if len(rows) >= len(phrase) else rows[:0]
                for step, word in enumerate(phrase):
                    at = at[(words.hashes[at + step] == word) & (rows[at + step] == rows[at])]
                for i in at.tolist():
                    places[rows[i]].append((label, i - int(words.offsets[rows[i]])))
            row_end = words.offsets[rows[found_words.place] + 1]
            for k, (label, _) in enumerate(notices):
                near = found_words.near(rare[k], lengths[k])
                if not len(near):
                    continue
                for first, end, common in _passages(found_words.place[near], found_words.word[near], row_end[near], members[k], rare[k], int(needed[k]), lengths[k]):
                    found[rows[first]].append((label, first - int(words.offsets[rows[first]]), end - first, common / int(members[k].sum())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first_row, len(block)), pa.array(np.diff(words.offsets)),
                 _structs(places, [("label", pa.string()), ("word", pa.int64())]),
                 _structs(found, [("label", pa.string()), ("word", pa.int64()), ("words", pa.int64()), ("share", pa.float64())])],
                names=["doc_id", "n_words", "places", "blocks"])

    return docs.select("doc_id", "text").transform(by_batch(search, f"doc_id long, n_words long, places {PLACE}, blocks {FOUND}"))


def _passages(place: np.ndarray, word: np.ndarray, row_end: np.ndarray, member: np.ndarray, rare: np.ndarray,
              needed: int, length: int) -> list[tuple[int, int, int]]:
    """First word, end and most distinct words held of each passage of windows with ``needed`` words of one notice.

    ``place``, ``word`` and ``row_end`` tell where each known word stands, which it is and where its text ends.
    """
    own = member[word]
    place, word, row_end = place[own], word[own], row_end[own]
    # A window that holds enough still does when it is moved on to the first word of the notice in it.
    end = np.minimum(place + length, row_end)
    behind = np.searchsorted(place, end)
    rare_before = np.append(0, np.cumsum(np.isin(word, rare)))
    here = np.arange(len(place))
    at = np.flatnonzero((end - place >= needed) & (behind - here >= needed) & (rare_before[behind] > rare_before[:-1]))
    order = np.argsort(word, kind="stable")
    before = np.full(len(word), -1)
    before[order[1:]] = np.where(word[order[1:]] == word[order[:-1]], order[:-1], -1)
    count = behind[at] - at
    window = np.repeat(np.arange(len(at)), count)
    new = before[at[window] + spread(count)] < at[window]
    held = np.bincount(window[new], minlength=len(at))
    at, held = at[held >= needed], held[held >= needed]
    if not len(at):
        return []
    first, last = place[at], place[behind[at] - 1] + 1
    begins = np.flatnonzero(np.append(True, first[1:] >= last[:-1]))
    return list(zip(first[begins].tolist(), last[np.append(begins[1:], len(at)) - 1].tolist(), np.maximum.reduceat(held, begins).tolist()))


def _structs(rows: list[list], fields: list[tuple[str, pa.DataType]]) -> pa.Array:
    flat = [x for row in rows for x in row]
    values = pa.StructArray.from_arrays([pa.array([x[i] for x in flat], kind) for i, (_, kind) in enumerate(fields)], names=[n for n, _ in fields])
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(r) for r in rows])).astype(np.int32)), values)
