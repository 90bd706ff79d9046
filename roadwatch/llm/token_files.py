"""Token ids as framed binary records in files, with a separate index of where each record lies.

A record is: payload length (8 bytes), masked checksum of those 8 bytes, payload, masked
checksum of the payload, line feed; the payload is doc_id (8 bytes), whether there is one
(1 byte), number of tokens (4 bytes) and the ids, each in 2 bytes where the vocabulary allows,
else in 4. All numbers
are little-endian. Checksums are CRC-32, rotated by 15 bits and shifted by a constant, so
that data which holds checksums itself keeps them apart.

Spark's own writers and readers move the files, so any store that Spark reaches will do.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.arrays import blocks, by_batch
from roadwatch.llm.bpe import ENCODED_BYTES, encoder_of_json

MASK_SHIFT = 0xA282EAD8
HEAD = "<q?I"
HEAD_BYTES = struct.calcsize(HEAD)
#: Text in one file, about. A task reads a whole file at once.
FILE_BYTES = 32 << 20


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_SHIFT) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """A record without its line feed, which the writer puts after each one."""
    length = struct.pack("<Q", len(payload))
    return b"%b%b%b%b" % (length, struct.pack("<I", masked(length)), payload, struct.pack("<I", masked(payload)))


def records(content: bytes, at: int = 0) -> Iterator[tuple[int, int | None, np.ndarray]]:
    """Position, doc_id (None where there is none) and ids (unsigned 32-bit) of each record from ``at`` on; raises ValueError on damage."""
    while at < len(content):
        length, check = struct.unpack_from("<QI", content, at) if at + 12 <= len(content) else (0, 0)
        payload = content[at + 12:at + 12 + length]
        end = at + 12 + length
        if masked(content[at:at + 8]) != check or end + 5 > len(content) or masked(payload) != struct.unpack_from("<I", content, end)[0]:
            raise ValueError(f"damaged record at byte {at}")
        doc_id, named, count = struct.unpack_from(HEAD, payload)
        width = (length - HEAD_BYTES) // count if count else 4
        yield at, doc_id if named else None, np.frombuffer(payload, np.uint16 if width == 2 else np.uint32, count, HEAD_BYTES).astype(np.uint32)
        at = end + 5


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int, file_bytes: int = FILE_BYTES) -> None:
    """Encode every text, put ``end_id`` after it, and write the records in ascending doc_id order.

    ``docs`` needs doc_id and text; other columns are ignored. The records go to
    ``path/records``, where files in the order of their names hold rising doc_ids, and the
    index to ``path/index``: file, position (byte), doc_id, start (ids before it in the
    file), n_tokens and ids_crc32; ``read_index`` counts start over all files. ``path`` must be
    new. A null text counts as empty and has the end id only. Rows without a doc_id come first,
    and each repeated row has a record of its own. An empty table gives an empty index.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of_json(tokenizer)
        dtype = np.uint16 if max(encoder.size, end_id + 1) <= 1 << 16 else np.uint32
        end = np.array([end_id], dtype=dtype).tobytes()
        for block in blocks(batch.column(1), ENCODED_BYTES):
            ids, offsets = encoder.encode(block)
            raw, offsets = ids.astype(dtype).tobytes(), offsets.tolist()
            size = np.dtype(dtype).itemsize
            names = batch.column(0).slice(block.first_row, len(block)).to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array([
                frame(struct.pack(HEAD, doc_id or 0, doc_id is not None, b - a + 1) + raw[a * size:b * size] + end)
                for doc_id, a, b in zip(names, offsets[:-1], offsets[1:])], pa.binary())], names=["record"])

    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(total / file_bytes))
    # Rows that share a doc_id may fill several files.
    (docs.select("doc_id", "text").repartitionByRange(files, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
     .transform(by_batch(encode, "record binary")).select(F.col("record").cast("string")).write.text(f"{path}/records"))
    _index(docs.sparkSession, f"{path}/records").write.parquet(f"{path}/index")


def _files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content"))


def _index(spark: SparkSession, path: str) -> DataFrame:
    """Read all records back; ``start`` counts within the file here."""
    def read(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows, total = [], 0
            for at, doc_id, ids in records(content.as_py()):
                rows.append((at, doc_id, total, len(ids), zlib.crc32(ids)))
                total += len(ids)
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(rows), pa.string()), *columns],
                                             names=["file", "position", "doc_id", "start", "n_tokens", "ids_crc32"])

    return _files(spark, path).transform(by_batch(
        read, "file string, position long, doc_id long, start long, n_tokens long, ids_crc32 long"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The index with ``start`` counted over all files."""
    index = spark.read.parquet(f"{path}/index")
    before = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("tokens")).select("file", before.alias("before"))
    return index.join(files, "file").withColumn("start", F.col("start") + F.col("before")).drop("before")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id and its ids (array) from every record."""
    def read(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for content in batch.column(1):
            for _, doc_id, ids in records(content.as_py()):
                yield pa.RecordBatch.from_arrays([pa.array([doc_id], pa.int64()), pa.array([ids.astype(np.int32)])], names=["doc_id", "ids"])

    return _files(spark, f"{path}/records").transform(by_batch(read, "doc_id long, ids array<int>"))


def read_documents(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """doc_id and its ids (array) of the documents whose doc_id is in ``wanted``, fetched through the index.

    Only files that hold such a document are read, and only its records in them are decoded.
    Unknown doc_ids give no row, repeated ones in the files a row each.
    """
    places = (spark.read.parquet(f"{path}/index").join(wanted.select("doc_id"), "doc_id", "left_semi")
              .groupBy("file").agg(F.collect_list("position").alias("positions")))
    schema = "doc_id long, ids array<int>"
    names = [row["file"] for row in places.select("file").collect()]
    if not names:
        return spark.createDataFrame([], schema)

    def read(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for content, positions in zip(batch.column(0), batch.column(1).to_pylist()):
            content = content.as_py()
            for at in positions:
                _, doc_id, ids = next(records(content, at))
                yield pa.RecordBatch.from_arrays([pa.array([doc_id], pa.int64()), pa.array([ids.astype(np.int32)])], names=["doc_id", "ids"])

    return (_files(spark, [f"{path}/records/{name}" for name in names]).join(places, "file")
            .select("content", "positions").transform(by_batch(read, schema)))
