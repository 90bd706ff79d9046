"""How many tokens texts have under a unigram vocabulary, without writing tokens out.

The distinct words go into a trie. Level by level, each node gets the best score of any
split of its prefix into vocabulary pieces, from the scores of the nodes above it; words
that begin alike share that work. Where a word ends its node keeps the number of pieces.

The vocabulary comes from a byte-pair model, whose scores are merge ranks and can't be added
up. The score of a piece is its log probability: its share of all pieces into which that
model splits the words of the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.arrays import Block, PrefixHash, Words, blocks, mix, by_batch, per_row

WORD_START = "▁"
CACHED_WORDS = 1 << 21


def _values(points: np.ndarray) -> np.ndarray:
    return mix(points.astype(np.uint64) + np.uint64(1))


class Unigrams:
    """Piece scores by hash, and the token counts of the words met so far."""

    def __init__(self, pieces: list[tuple[str, float]], unknown: float):
        self.unknown = unknown
        self.longest = max(len(p) for p, _ in pieces)
        points = np.frombuffer("".join(p for p, _ in pieces).encode("utf-32-le"), np.uint32)
        length = np.array([len(p) for p, _ in pieces])
        names = PrefixHash(_values(points)).of(np.cumsum(length) - length, length)
        order = np.argsort(names)
        self.names, self.scores = names[order], np.array([s for _, s in pieces])[order]
        self.known, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def count(self, names: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Token counts of distinct words, given with their hashes in ascending order."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.counts = self.known[:0], self.counts[:0]
        at = np.searchsorted(self.known, names)
        new = np.ones(len(names), dtype=bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != names[inside]
        if new.any():
            every = np.concatenate([self.known, names[new]])
            order = np.argsort(every, kind="stable")
            self.counts = np.concatenate([self.counts, self.trie_counts([words[i].decode() for i in np.flatnonzero(new)])])[order]
            self.known = every[order]
            at = np.searchsorted(self.known, names)
        return self.counts[at]

    def trie_counts(self, words: list[str]) -> np.ndarray:
        words = [WORD_START + w for w in words]
        length = np.array([len(w) for w in words])
        start = np.cumsum(length) - length
        prefix = PrefixHash(_values(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)))
        result = np.zeros(len(words), dtype=np.int64)
        alive, node = np.arange(len(words)), np.zeros(len(words), dtype=np.int64)
        scores, counts = np.full((1, self.longest), -np.inf), np.zeros((1, self.longest), dtype=np.int64)
        scores[0, 0] = 0
        for depth in range(1, int(length.max(initial=0)) + 1):
            stay = length[alive] >= depth
            alive, node = alive[stay], node[stay]
            _, sample, child = np.unique(prefix.of(start[alive], depth), return_index=True, return_inverse=True)
            above, end = node[sample], start[alive[sample]] + depth
            best, number = scores[above, 0] + self.unknown, counts[above, 0] + 1
            for size in range(1, min(depth, self.longest) + 1):
                names = prefix.of(end - size, size)
                at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
                score = np.where(self.names[at] == names, scores[above, size - 1] + self.scores[at], -np.inf)
                better = score > best
                best, number = np.where(better, score, best), np.where(better, counts[above, size - 1] + 1, number)
            scores = np.concatenate([best[:, None], scores[above, :-1]], axis=1)
            counts = np.concatenate([number[:, None], counts[above, :-1]], axis=1)
            node = child
            ends = length[alive] == depth
            result[alive[ends]] = number[child[ends]]
        return result


@lru_cache(2)
def processor_of(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(2)
def unigrams_of(model: bytes, counts: bytes) -> Unigrams:
    """Pieces of a sentencepiece model with log probabilities from their ``counts`` (64-bit integers by piece id).

    Each piece counts once more than it occurs. A character outside the model costs more than any piece.
    """
    loaded, seen = processor_of(model), np.frombuffer(counts, np.int64)
    ids = [i for i in range(loaded.get_piece_size()) if not (loaded.is_unknown(i) or loaded.is_control(i) or loaded.is_byte(i))]
    total = int(seen[ids].sum()) + len(ids)
    pieces = [(loaded.id_to_piece(i), math.log((int(seen[i]) + 1) / total)) for i in ids]
    return Unigrams(pieces, min(s for _, s in pieces) - 10)


def distinct_words(block: Block, words: Words, sample: np.ndarray) -> list[bytes]:
    data = block.data.tobytes()
    return [data[a:b] for a, b in zip(words.starts[sample].tolist(), words.ends[sample].tolist())]


def piece_counts(docs: DataFrame, model: bytes) -> np.ndarray:
    """How often the model uses each of its pieces for the words of all texts, by piece id."""
    size = processor_of(model).get_piece_size()

    def tally(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for block in blocks(batch.column(0), 4 << 20):
            words = Words(block)
            _, sample, times = np.unique(words.hashes, return_index=True, return_counts=True)
            split = processor_of(model).encode([w.decode() for w in distinct_words(block, words, sample)], num_threads=1)
            ids = np.fromiter(chain.from_iterable(split), np.int64)
            total += np.bincount(ids, np.repeat(times, [len(s) for s in split]), size).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "uses"])

    counts = np.zeros(size, dtype=np.int64)
    for row in docs.select("text").transform(by_batch(tally, "piece long, uses long")).groupBy("piece").agg(F.sum("uses")).collect():
        counts[row[0]] = row[1]
    return counts


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document: doc_id, n_words and n_tokens of the best-scoring split of every word.

    ``docs`` needs doc_id and text; other columns are ignored. Words are parted by white
    space and start with the vocabulary's word mark. A character that no piece covers is
    one token. The scores are estimated on ``docs`` first. Among equal scores the split with the shorter last piece counts. A null text has none.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    counts = piece_counts(docs, model).tobytes()

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column(1), 4 << 20):
            words = Words(block)
            names, sample, word = np.unique(words.hashes, return_index=True, return_inverse=True)
            tokens = unigrams_of(model, counts).count(names, distinct_words(block, words, sample))[word]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first_row, len(block)), pa.array(np.diff(words.offsets)), pa.array(per_row(tokens, words.offsets))],
                names=["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").transform(by_batch(count, "doc_id long, n_words long, n_tokens long"))
