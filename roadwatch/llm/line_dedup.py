"""Removal of lines that stand in several documents; the last document that holds one keeps it.

Long lines become 128-bit digests, which are sorted by digest, then from the largest doc_id
down. The sort is cut into ranges of rows, not of digests, so a line that a third of all
documents hold is spread over many tasks. Each task streams its range and knows the fate of
every line but those at the two ends of the range; a few rows of these are settled together.
What comes back is no text but a compressed bitmap per document that loses lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.llm.arrays import by_batch
from roadwatch.session import new_run_dir

MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3
BLANK = " \t\n\x0b\f\r"
LINE_SCHEMA = "high long, low long, doc_id long, text_hash long, line int"


def repeated_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Which lines each document loses: doc_id, text_hash and keep, a compressed bitmap with a bit per line.

    Two lines are equal if they are so without white space at both ends and with A to Z in
    lower case. Lines of ``min_characters`` or more that ``min_documents`` or more documents
    hold go from all but the one with the largest doc_id, which keeps every copy it has.

    ``docs`` needs doc_id and text. Only documents that lose a line have a row. Rows that share
    a doc_id are one document here, also if their texts differ; ``text_hash`` (xxhash64) tells
    these apart. Rows without a doc_id, null and empty texts lose nothing.
    """
    path = new_run_dir(docs.sparkSession, "repeated_lines")
    place = ["high", "low", F.desc("doc_id"), "text_hash", "line"]
    (docs.filter("doc_id is not null and text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
     .transform(by_batch(_digests(min_characters), LINE_SCHEMA))
     .repartitionByRange(*place).sortWithinPartitions(*place)
     .mapInArrow(lambda batches: _stream(batches, min_documents), LINE_SCHEMA).write.parquet(path))
    found = docs.sparkSession.read.schema(LINE_SCHEMA).parquet(path)
    line = Window.partitionBy("high", "low")
    ends = (found.filter("high is not null").withColumn("rank", F.dense_rank().over(line.orderBy(F.desc("doc_id"))))
            .withColumn("documents", F.max("rank").over(line)).filter((F.col("rank") > 1) & (F.col("documents") >= min_documents)))
    gone = found.filter("high is null").unionByName(ends.select(*found.columns))
    return (gone.groupBy("doc_id", "text_hash").agg(F.collect_list("line").alias("lines"))
            .transform(by_batch(_bitmaps, "doc_id long, text_hash long, keep binary")))


def _digests(min_characters: int):
    """One row per line that is long enough, with the digest of what counts of it."""
    def lines(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        row, number, digests = [], [], []
        for i, text in enumerate(batch.column("text")):
            for k, line in enumerate(text.as_py().split("\n")):
                line = line.strip(BLANK)
                if len(line) >= min_characters:
                    row.append(i)
                    number.append(k)
                    # Lower case of bytes leaves all but A to Z alone.
                    digests.append(blake2b(line.encode().lower(), digest_size=16).digest())
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        row = pa.array(row, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column("doc_id").take(row), batch.column("text_hash").take(row), pa.array(number, pa.int32())],
            names=["high", "low", "doc_id", "text_hash", "line"])
    return lines


def _stream(batches: Iterator[pa.RecordBatch], min_documents: int) -> Iterator[pa.RecordBatch]:
    """Lines that go, from one sorted range. Those of its first and last digest are undecided and keep their digest.

    Of a digest that goes on in the next batch, only the rows of its first ``min_documents``
    documents are held: all later ones go for certain.
    """
    held, opening = None, None
    for batch in chain(batches, [None]):
        ended = batch is None
        parts = [p for p in (held, batch) if p is not None and p.num_rows]
        if not parts:
            continue
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        high, low, doc = (rows.column(i).to_numpy() for i in range(3))
        opening = opening or (high[0], low[0])
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        digest = np.cumsum(new) - 1
        other = new.copy()
        other[1:] |= doc[1:] != doc[:-1]
        count = np.cumsum(other)
        begins = np.flatnonzero(new)
        rank = count - count[begins][digest] + 1
        documents = np.append(rank[begins[1:] - 1], rank[-1])[digest]
        last = digest == digest[-1]
        end = (high == opening[0]) & (low == opening[1]) | last
        certain = rank > min_documents
        gone = certain | ~end & (rank > 1) & (documents >= min_documents)
        undecided = end & ~certain
        held = None if ended else rows.filter(pa.array(last & ~certain))
        yield from _decided(rows, gone, undecided if ended else undecided & ~last)


def _decided(rows: pa.RecordBatch, gone: np.ndarray, undecided: np.ndarray) -> Iterator[pa.RecordBatch]:
    yield rows.filter(pa.array(undecided))
    sure = rows.filter(pa.array(gone))
    yield pa.RecordBatch.from_arrays([pa.nulls(sure.num_rows, pa.int64())] * 2 + sure.columns[2:], schema=rows.schema)


def _bitmaps(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    keep = []
    for lines in batch.column("lines"):
        gone = lines.values.to_numpy()
        stays = np.ones(gone.max() // 8 * 8 + 8, dtype=bool)
        stays[gone] = False
        keep.append(zlib.compress(np.packbits(stays).tobytes(), 1))
    yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(keep, pa.binary())], names=["doc_id", "text_hash", "keep"])


def kept_lines(lines: list[str], keep: bytes | None) -> list[str]:
    """The lines that a bitmap keeps; lines past its end and all lines without one stay."""
    if keep is None:
        return lines
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8)).tolist()
    return [*compress(lines, bits), *lines[len(bits):]]


def remove_repeated_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every document without its repeated lines: ``doc`` (the input row), ``kept`` (text), ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts all lines before; a null or empty text has one empty line. See
    :func:`repeated_lines` for which lines go and how odd rows are treated.
    """
    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        kept, counts = [], []
        for text, keep in zip(batch.column("text"), batch.column("keep")):
            lines = (text.as_py() or "").split("\n")
            left = kept_lines(lines, keep.as_py())
            kept.append("\n".join(left))
            counts.append((len(lines), len(lines) - len(left)))
        counts = np.array(counts, dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(kept, pa.string()), pa.array(counts[:, 0]), pa.array(counts[:, 1])],
                                         names=["doc", "kept", "n_lines", "n_dropped"])

    bitmaps = repeated_lines(docs, min_characters, min_documents).toDF("loser", "loser_hash", "keep")
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"))
    same = (F.col("doc.doc_id") == F.col("loser")) & (F.xxhash64("doc.text") == F.col("loser_hash"))
    rows = rows.join(bitmaps, same, "left").select("doc", F.col("doc.text").alias("text"), "keep")
    schema = T.StructType([rows.schema["doc"], T.StructField("kept", T.StringType()),
                           *(T.StructField(c, T.LongType()) for c in ("n_lines", "n_dropped"))])
    return rows.transform(by_batch(cut, schema))
