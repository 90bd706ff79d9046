"""Removal of long byte strings that occur more than once, by sorting suffixes.

Suffixes are put in order by a merge sort that compares two of them through prefix
hashes: a binary search over the length finds how far they agree, so a comparison
takes a few steps however long the common part is. Neighbours in that order that
agree over the whole window are copies; their bytes are compared before they count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.arrays import BYTE_VALUES, PrefixHash, blocks, by_batch, spread
from roadwatch.llm.repeats import BYTES, covered, joined_units, repeated_spans, runs, with_spans

MIN_BYTES = 200


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES, group_limit: int = 2000,
                          whole_characters: bool = False) -> DataFrame:
    """Every document without the bytes that lie in a string of ``min_bytes`` found anywhere else too.

    ``docs`` needs doc_id (long) and text; other columns are kept as they are.
    Returns ``doc`` (the input row), ``kept`` (binary, what is left of the UTF-8 text),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs). With
    ``whole_characters`` a character goes when any of its bytes does, so ``kept`` is text.

    Strings never cross documents, may overlap themselves, and are judged on the input:
    both copies go. A null text counts as empty and is returned with nothing removed, as
    is a text shorter than ``min_bytes``. Every row is a text of its own, with or without a
    doc_id, so equal rows are copies of each other. An empty table gives an empty result.
    """
    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for block in blocks(batch.column("text")):
            gone = covered(batch.column("spans"), block, block.offsets)
            if whole_characters and gone.any():
                character = np.cumsum((block.data & 0xC0) != 0x80) - 1
                gone = (np.bincount(character, gone) > 0)[character]
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            first = block.offsets[:-1][np.diff(block.offsets) > 0]
            opens[first] = gone[first]
            removed = np.append(0, np.cumsum(gone))[block.offsets]
            spans = np.append(0, np.cumsum(opens))[block.offsets]
            kept = pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer((block.offsets - removed).astype(np.int32)), pa.py_buffer(block.data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").slice(block.first_row, len(block)), kept, pa.array(np.diff(block.offsets)),
                 pa.array(np.diff(removed)), pa.array(np.diff(spans))], names=["doc", "kept", "n_bytes", "n_removed", "n_spans"])

    spans = repeated_spans(docs, BYTES, min_bytes, min_bytes // 2, equal_windows, spare_first=False, group_limit=group_limit)
    rows = with_spans(docs, spans)
    schema = T.StructType([rows.schema["doc"], T.StructField("kept", T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])
    return rows.transform(by_batch(cut, schema))


def equal_windows(table: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that occur again within their group: row, first and last window."""
    text, begins = joined_units(table["units"], np.uint8)
    counts = table["windows"].to_numpy()
    row, step = np.repeat(np.arange(len(counts)), counts), spread(counts)
    at = begins[row] + step
    order, same = sort_suffixes(text, at, table["gram"].to_numpy()[row], window)
    again = np.zeros(len(at), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    again &= ~table["copied"].to_numpy(zero_copy_only=False)[row]
    return runs(row[again], step[again])


def sort_suffixes(text: np.ndarray, at: np.ndarray, group: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes by group and their first ``window`` bytes; suffixes no other can equal are left out.

    Returns positions in ``at`` and, for each neighbouring pair, whether the windows are equal.
    """
    eight = np.ndarray(max(0, len(text) - 7), dtype="<u8", buffer=text, strides=(1,))
    head = eight[at].byteswap()
    order = np.lexsort((head, group))
    new = np.ones(len(at) + 1, dtype=bool)
    new[1:-1] = (head[order[1:]] != head[order[:-1]]) | (group[order[1:]] != group[order[:-1]])
    edges = np.flatnonzero(new)
    sizes = np.diff(edges)
    order = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    prefix = PrefixHash(BYTE_VALUES[text])
    order = _merge_sort(text, prefix, at, order, sizes, window)
    a, b = at[order[:-1]], at[order[1:]]
    same = np.repeat(np.arange(len(sizes)), sizes)
    same = (same[1:] == same[:-1]) & (prefix.of(a, window) == prefix.of(b, window))
    pairs = np.flatnonzero(same)
    for skip in [*range(0, window - 8, 8), window - 8]:
        same[pairs] &= eight[a[pairs] + skip] == eight[b[pairs] + skip]
    return order, same


def _merge_sort(text: np.ndarray, prefix: PrefixHash, at: np.ndarray, order: np.ndarray, sizes: np.ndarray, window: int) -> np.ndarray:
    """Merge sort all segments of ``order`` side by side; each element finds its place by binary search in the other run."""
    low = np.repeat(np.cumsum(sizes) - sizes, sizes)
    high = low + np.repeat(sizes, sizes)
    place = np.arange(len(order)) - low
    width = 1
    while width < sizes.max(initial=1):
        run = place // width
        other = low + (run ^ 1) * width
        me = np.flatnonzero(other < high)
        left, right = other[me], np.minimum(other[me] + width, high[me])
        mine, stable = at[order[me]], run[me] % 2 == 1
        open_ = np.arange(len(me))
        while len(open_):
            middle = (left[open_] + right[open_]) // 2
            sign = compare(text, prefix, at[order[middle]], mine[open_], window)
            before = (sign < 0) | ((sign == 0) & stable[open_])
            left[open_] = np.where(before, middle + 1, left[open_])
            right[open_] = np.where(before, right[open_], middle)
            open_ = open_[left[open_] < right[open_]]
        to = np.arange(len(order))
        to[me] = low[me] + run[me] // 2 * 2 * width + place[me] % width + left - other[me]
        moved = np.empty_like(order)
        moved[to] = order
        order = moved
        width *= 2
    return order


def compare(text: np.ndarray, prefix: PrefixHash, a: np.ndarray, b: np.ndarray, window: int) -> np.ndarray:
    """-1, 0 or 1 as suffix a sorts before, with or after suffix b within ``window`` bytes."""
    sign = np.zeros(len(a), dtype=np.int8)
    rest = np.flatnonzero(prefix.of(a, window) != prefix.of(b, window))
    a, b = a[rest], b[rest]
    common = np.zeros(len(rest), dtype=np.int64)
    reach = 1 << (window.bit_length() - 1)
    while reach:
        step = np.minimum(reach, window - 1 - common)
        common += np.where(prefix.of(a + common, step) == prefix.of(b + common, step), step, 0)
        reach //= 2
    sign[rest] = np.where(text[a + common] < text[b + common], -1, 1)
    return sign


def text_without_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """The documents with repeated strings cut from their text, never through a character.

    A document that loses everything but white space goes; a null text stays null.
    """
    cut = remove_repeated_bytes(docs, min_bytes, whole_characters=True).filter(
        "n_removed = 0 or length(trim(string(kept))) > 0")
    text = F.when(F.col("n_removed") == 0, F.col("doc.text")).otherwise(F.col("kept").cast("string"))
    return cut.select(*(text.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns))
