"""Token ids against the two public tokenizer libraries, and exact round trips."""

import base64
import os
import random
import struct
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from roadwatch.llm import bpe, token_files

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, JSON = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/byte_bpe_50k.json"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def odd_texts():
    """Made-up texts of signs that meet in all orders."""
    rng = random.Random(3)
    signs = ["'", "s", "t", "re", "ll", "d", " ", "  ", "\n", "\t", " ", "1", "²", "é", "中", "!", "🙂", "\x00", "՘", "\x85", "<|endoftext|>", "word"]
    # Two long words that polynomial hashes modulo 2**64 confuse.
    twins = ["".join(pair[bin(i).count("1") % 2] for i in range(2048)) for pair in ("ab", "ba")]
    return [None, "", " ", "a" * 5000, "'", "it's'", " 's", *twins] + ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(600)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd_texts())], "doc_id long, text string, ids string").repartition(3).persist()


def test_ids_and_bytes(spark, docs):
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    known = tiktoken.Encoding("known", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    token = {i: b for b, i in ranks.items()}
    for row in bpe.decode(bpe.encode(docs, RANKS, with_offsets=True), RANKS).collect():
        text = odd_texts()[row.doc_id] or ""
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == known.encode_ordinary(text) and row.n_tokens == len(ids)
        assert bytes(row.decoded).decode() == text
        character = [i for i, c in enumerate(text) for _ in c.encode()]
        starts = np.cumsum([0] + [len(token[i]) for i in ids])[:-1]
        assert row.characters == [character[i] for i in starts]


def test_files_round_trip(spark, docs, scratch):
    known = Tokenizer.from_file(JSON)
    known.encode_special_tokens = True
    token_files.write_token_files(docs, JSON, f"{scratch}/new", 2)
    ids = {i: known.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(odd_texts())}
    assert {r.doc_id: r.ids for r in token_files.read_token_files(spark, f"{scratch}/new").collect()} == ids
    start = 0
    for row in token_files.read_index(spark, f"{scratch}/new").orderBy("doc_id").collect():
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids[row.doc_id]), zlib.crc32(np.array(ids[row.doc_id], "<u4")))
        start += row.n_tokens


def test_single_documents_through_the_index(spark, docs, scratch):
    token_files.write_token_files(docs, JSON, f"{scratch}/indexed", 2, file_bytes=1000)
    path = f"{scratch}/indexed"
    all_ids = {r.doc_id: r.ids for r in token_files.read_token_files(spark, path).collect()}
    wanted = spark.createDataFrame([(3,), (601,), (3,), (10**6,), (None,)], "doc_id long")
    assert {r.doc_id: r.ids for r in token_files.read_documents(spark, path, wanted).collect()} == {i: all_ids[i] for i in (3, 601)}
    assert token_files.read_documents(spark, path, wanted.where("doc_id > 1000")).count() == 0
    assert token_files.read_index(spark, path).select("file").distinct().count() > 8


def test_damage_is_noticed():
    record = token_files.frame(struct.pack(token_files.HEAD, 1, True, 1) + b"\x05\0") + b"\n"
    assert [(a, d, i.tolist()) for a, d, i in token_files.records(record * 2)] == [(0, 1, [5]), (len(record), 1, [5])]
    for at in range(len(record) - 1):
        with pytest.raises(ValueError):
            list(token_files.records(record[:at] + bytes([record[at] ^ 1]) + record[at + 1:]))


def test_rows_without_an_id_have_records(spark, scratch):
    docs = spark.createDataFrame([(None, "one"), (3, "one two"), (None, None), (3, "one two")], "doc_id long, text string")
    token_files.write_token_files(docs, JSON, f"{scratch}/unnamed", 2)
    found = token_files.read_token_files(spark, f"{scratch}/unnamed").collect()
    assert sorted((str(r.doc_id), len(r.ids)) for r in found) == [("3", 3), ("3", 3), ("None", 1), ("None", 2)]
    assert [r.doc_id for r in token_files.read_index(spark, f"{scratch}/unnamed").orderBy("start").collect()] == [None, None, 3, 3]


def test_empty_table(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(empty, RANKS), RANKS).count() == 0
    token_files.write_token_files(empty, JSON, f"{scratch}/none", 2)
    assert token_files.read_index(spark, f"{scratch}/none").count() == 0
