"""Quality rules: plain counts per document, and a share of content lines from a sequence labeller.

The labeller is a linear-chain conditional random field with two labels, boilerplate and
content. It is fitted on a bounded sample of documents with a known quality, whose lines
take the quality of their document. Viterbi decoding then labels all lines of every
document, and the share of words in content lines decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.arrays import Block, Words, blocks, by_batch, per_row

#: Fitting reads at most this many labelled documents.
TRAINING_DOCUMENTS = 3000
MIN_CONTENT = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
UPPER = np.zeros(256, dtype=bool)
UPPER[ord("A"):ord("Z") + 1] = True
LOWER_CASE = np.zeros(256, dtype=bool)
LOWER_CASE[ord("a"):ord("z") + 1] = True
DIGITS = np.zeros(256, dtype=bool)
DIGITS[ord("0"):ord("9") + 1] = True
STOPS = np.zeros(256, dtype=bool)
STOPS[[ord(c) for c in ".!?:;,"]] = True


def _seen_before(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whether an equal value stands earlier in the same row."""
    order = np.lexsort((value, row))
    again = np.zeros(len(row), dtype=bool)
    again[order[1:]] = (row[order[1:]] == row[order[:-1]]) & (value[order[1:]] == value[order[:-1]])
    return again


class Lines:
    """The counts of a block's rows, and the features of its lines that have words."""

    def __init__(self, block: Block):
        words, data = Words(block), block.data
        rows = words.rows()
        self.n_words = np.diff(words.offsets)
        lead = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        self.word_chars = per_row(lead[words.ends] - lead[words.starts], words.offsets)
        self.n_symbols = per_row(SYMBOLS[data], block.offsets)

        grams = words.prefix_of_words().grams(3)
        whole = rows[2:] == rows[:-2]
        order = np.lexsort((grams[:len(whole)], rows[:len(whole)]))
        order = order[whole[order]]
        equal = (rows[order[1:]] == rows[order[:-1]]) & (grams[order[1:]] == grams[order[:-1]])
        often = np.zeros(len(rows) + 3, dtype=bool)
        often[order[1:][equal]] = often[order[:-1][equal]] = True
        repeated = often[:len(rows)].copy()
        repeated[1:] |= often[:max(0, len(rows) - 1)]
        repeated[2:] |= often[:max(0, len(rows) - 2)]
        self.n_repeat_words = per_row(repeated, words.offsets)

        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[block.offsets] = True
        begins[1:] |= data == 0x0A
        starts = np.flatnonzero(begins[:-1])
        ends = np.append(starts[1:], len(data))[:len(starts)]
        ends = ends - (data[ends - 1] == 0x0A)
        first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
        filled = last > first
        starts, ends, first, last = starts[filled], ends[filled], first[filled], last[filled]
        row = np.searchsorted(block.offsets, starts, "right") - 1
        duplicate = _seen_before(row, words.prefix.of(starts, ends - starts))
        self.offsets = np.searchsorted(row, np.arange(len(block) + 1))
        self.n_dup_lines = per_row(duplicate, self.offsets)
        self.line_words = last - first
        self.features = self._features(data, starts, ends, duplicate, row)

    def _features(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, duplicate: np.ndarray, row: np.ndarray) -> np.ndarray:
        size = np.maximum(1, ends - starts)

        def share(table: np.ndarray) -> np.ndarray:
            total = np.append(0, np.cumsum(table[data]))
            return (total[ends] - total[starts]) / size

        symbols, upper, lower, digits, stops = map(share, (SYMBOLS, UPPER, LOWER_CASE, DIGITS, STOPS))
        length = size / np.maximum(1, self.line_words)
        last = data[np.maximum(starts, ends - 1)] if len(ends) else data[:0]
        tests = [np.ones(len(size), dtype=bool), symbols > 0.01, symbols > 0.05, symbols > 0.15, upper > 0.2, upper > 0.5, lower < 0.5, digits > 0.1, digits > 0.3,
                 stops > 0.1, self.line_words < 4, self.line_words < 12, self.line_words > 60, length > 12, length < 3.5,
                 duplicate, STOPS[last], self.n_repeat_words[row] * 5 > self.n_words[row], self.n_words[row] < 50]
        return np.stack(tests, axis=1).astype(np.float64)


def _steps(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each line number, the documents that have such a line."""
    sizes = np.diff(offsets)
    alive, step = np.flatnonzero(sizes > 0), 0
    while len(alive):
        yield alive
        step += 1
        alive = alive[sizes[alive] > step]


@dataclass(frozen=True)
class LineField:
    """A linear-chain conditional random field: weights of features for content, and of label pairs."""

    weights: np.ndarray
    pairs: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        content = features @ self.weights
        return np.stack([np.zeros_like(content), content], axis=1)

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The likeliest labels of each document's lines (Viterbi); all documents advance together."""
        own = self.scores(features)
        best, back = own.copy(), np.zeros(own.shape, dtype=np.int8)
        steps = list(_steps(offsets))
        for step, alive in enumerate(steps[1:], 1):
            at = offsets[alive] + step
            ways = best[at - 1][:, :, None] + self.pairs
            back[at] = ways.argmax(axis=1)
            best[at] = ways.max(axis=1) + own[at]
        labels = np.zeros(len(own), dtype=np.int8)
        ends = offsets[1:][np.diff(offsets) > 0] - 1
        labels[ends] = best[ends].argmax(axis=1)
        for step in range(len(steps) - 1, 0, -1):
            at = offsets[steps[step]] + step
            labels[at - 1] = back[at, labels[at]]
        return labels

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of content for each line, and the expected number of each pair of labels."""
        own = self.scores(features)
        ahead, behind = own.copy(), np.zeros_like(own)
        steps = list(_steps(offsets))
        for step, alive in enumerate(steps[1:], 1):
            at = offsets[alive] + step
            ahead[at] += np.logaddexp.reduce(ahead[at - 1][:, :, None] + self.pairs, axis=1)
        pairs = np.zeros((2, 2))
        for step in range(len(steps) - 1, 0, -1):
            at = offsets[steps[step]] + step
            after = own[at] + behind[at]
            behind[at - 1] = np.logaddexp.reduce(self.pairs + after[:, None, :], axis=2)
            both = ahead[at - 1][:, :, None] + self.pairs + after[:, None, :]
            pairs += np.exp(both - np.logaddexp.reduce(both.reshape(-1, 4), axis=1)[:, None, None]).sum(axis=0)
        total = ahead + behind
        return np.exp(total[:, 1] - np.logaddexp(total[:, 0], total[:, 1])), pairs


def fit(features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, rounds: int = 300, rate: float = 0.1) -> LineField:
    """Raise the likelihood of the labels by gradient steps with a small penalty on large weights."""
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    inner = np.ones(len(labels), dtype=bool)
    inner[offsets[:-1][np.diff(offsets) > 0]] = False
    at = np.flatnonzero(inner)
    seen = np.bincount(labels[at - 1] * 2 + labels[at], minlength=4).reshape(2, 2)
    first, second = np.zeros(features.shape[1] + 4), np.zeros(features.shape[1] + 4)
    for step in range(1, rounds + 1):
        content, pairs = field.marginals(features, offsets)
        slope = np.concatenate([features.T @ (labels - content), (seen - pairs).ravel()]) / max(1, len(labels))
        slope -= 1e-4 * np.concatenate([field.weights, field.pairs.ravel()])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        field = LineField(field.weights + move[:-4], field.pairs + move[-4:].reshape(2, 2))
    return field


def fit_on(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineField | None:
    """Fit on up to ``most`` documents of known quality (1 or 0), picked by a hash of doc_id; None if there are none."""
    def lines(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column(0)):
            found = Lines(block)
            rows = [found.features[a:b].astype(np.uint8).tobytes() for a, b in zip(found.offsets[:-1], found.offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(1).slice(block.first_row, len(block)), pa.array(rows, pa.binary())], names=["quality", "features"])

    chosen = (labels.filter("quality in (0, 1)").select("doc_id", F.col("quality").cast("long").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality", "doc_id").orderBy("doc_id", "quality")
            .select("text", "quality").transform(by_batch(lines, "quality long, features binary")).collect())
    width = Lines(Block(0, np.zeros(0, np.uint8), np.zeros(2, np.int64))).features.shape[1]
    parts = [np.frombuffer(r.features, np.uint8).reshape(-1, width) for r in rows]
    sizes = np.array([len(p) for p in parts], dtype=np.int64)
    if not sizes.sum():
        return None
    return fit(np.concatenate(parts).astype(np.float64), np.append(0, np.cumsum(sizes)), np.repeat([r.quality for r in rows], sizes))


def _verdicts(block: Block, field: LineField | None, min_content: float) -> list[np.ndarray]:
    lines = Lines(block)
    content = field.decode(lines.features, lines.offsets) if field else np.ones(len(lines.line_words))
    share = per_row(content * lines.line_words, lines.offsets) / np.maximum(1, lines.n_words)
    failed = (lines.n_words < MIN_WORDS) | (100 * lines.n_repeat_words > MAX_REPEATED_PERCENT * lines.n_words)
    return [lines.n_words, lines.word_chars, lines.n_symbols, lines.n_dup_lines, lines.n_repeat_words, failed, share, ~failed & (share >= min_content)]


def quality(docs: DataFrame, field: LineField | None, min_content: float = MIN_CONTENT) -> DataFrame:
    """The counts and the verdict of every document.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id, n_words,
    word_chars, n_symbols, n_dup_lines (lines with words that equal an earlier one),
    n_repeat_words (words in three-word windows found again in the text), base_failed (fewer
    than 50 words, or more than half of them repeated), content_share (words in lines
    labelled as content) and kept. Without a ``field`` only the counts decide.

    A null or empty text has no words, so it fails. Rows are returned as often as given.
    """
    def judge(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column(1)):
            columns = _verdicts(block, field, min_content)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, len(block)), *map(pa.array, columns)], names=[
                "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "content_share", "kept"])

    return docs.select("doc_id", "text").transform(by_batch(judge, (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, content_share double, kept boolean")))


def good_documents(docs: DataFrame, field: LineField | None, min_content: float = MIN_CONTENT) -> DataFrame:
    """The documents that pass, with all their columns."""
    def keep(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column("text")):
            yield batch.slice(block.first_row, len(block)).filter(pa.array(_verdicts(block, field, min_content)[-1]))

    return docs.transform(by_batch(keep, docs.schema))
