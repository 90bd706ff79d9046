"""Removal of word sequences that an earlier document, or an earlier place in it, already has.

Suffixes are split into groups by a prefix they share. The prefix is ten words long and
is made as long as the whole sequence where more suffixes share it than fit in memory.
Each group becomes a suffix tree, grown one word at a time, in which only inner nodes are
followed: a suffix that parts from all others can't repeat. The inner nodes that reach the
full depth are the repeats; of the places below such a node the earliest one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from roadwatch.llm.arrays import WORD_BYTES, Words, blocks, by_batch, spread
from roadwatch.llm.repeats import ROW, WORDS, covered, joined_units, repeated_spans, runs, with_spans

MIN_WORDS = 20


def remove_repeated_words(docs: DataFrame, min_words: int = MIN_WORDS, group_limit: int = 2000) -> DataFrame:
    """Every document without the words that lie in a sequence of ``min_words`` that also starts earlier.

    ``docs`` needs doc_id (long) and text; other columns are kept as they are.
    Returns ``doc`` (the input row), ``kept`` (binary, the words left, joined by single
    spaces), ``n_words`` and ``n_removed``. Words are parted by white space (space and
    the characters from tab to return) and compared exactly.

    Sequences never cross documents and are judged on the input. A null text has no
    words; a text shorter than ``min_words`` loses none. Equal rows count as one text, and
    all lose the same. Rows without a doc_id come before all others; where texts share a
    doc_id, or have none, the order of their hashes decides. An empty table gives an empty result.
    """
    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column("text")):
            words = Words(block, hashed=False)
            gone = covered(batch.column("spans"), block, words.offsets)
            removed = np.append(0, np.cumsum(gone))[words.offsets]
            stay = np.flatnonzero(~gone)
            row = words.rows()[stay]
            followed = np.append(row[1:] == row[:-1], False) if len(row) else np.zeros(0, bool)
            change = np.zeros(len(block.data) + 2, dtype=np.int8)
            change[words.starts[stay]] += 1
            np.add.at(change, words.ends[stay] + followed, -1)
            keep = np.cumsum(change[:len(block.data)], dtype=np.int8) > 0
            spaced = np.where(WORD_BYTES[block.data], block.data, np.uint8(0x20))
            ends = np.append(0, np.cumsum(keep))[block.offsets]
            kept = pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(spaced[keep])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").slice(block.first_row, len(block)), kept, pa.array(np.diff(words.offsets)), pa.array(np.diff(removed))],
                names=["doc", "kept", "n_words", "n_removed"])

    spans = repeated_spans(docs, WORDS, min_words, min_words // 2, deep_nodes, spare_first=True, group_limit=group_limit)
    rows = with_spans(docs, spans)
    schema = T.StructType([rows.schema["doc"], T.StructField("kept", T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in ("n_words", "n_removed"))])
    return rows.transform(by_batch(cut, schema))


def deep_nodes(table: pa.Table, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow the suffix trees of some groups to ``depth`` words; return all places but the first below each deep node.

    The places come as runs: row, first and last window.
    """
    words, begins = joined_units(table["units"], np.uint64)
    words = np.unique(words, return_inverse=True)[1]
    counts = table["windows"].to_numpy()
    row, step = np.repeat(np.arange(len(counts)), counts), spread(counts)
    at = begins[row] + step
    node = np.unique(table["gram"].to_numpy(), return_inverse=True)[1][row]
    leaf = np.arange(len(row))
    for level in range(depth):
        _, node, below = np.unique(node << 32 | words[at[leaf] + level], return_inverse=True, return_counts=True)
        inner = below[node] > 1
        leaf, node = leaf[inner], node[inner]
    # Equal rows are one text, so all leaves at the first place stay.
    place = np.stack([node, *(table[c].fill_null(np.iinfo(np.int64).min).to_numpy()[row[leaf]] for c in ROW), table["start"].to_numpy()[row[leaf]] + step[leaf]])
    order = np.lexsort(place[::-1])
    place = place[:, order]
    new = np.append(True, place[0, 1:] != place[0, :-1])[:len(order)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    again = np.sort(leaf[order[(place != place[:, first]).any(axis=0)]])
    return runs(row[again], step[again])
