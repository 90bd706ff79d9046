"""Byte-level BPE over Arrow batches: text to token ids with offsets, and back to the same bytes.

Every byte stands for one printable character, so the model of the tokenizers library
works on plain strings and no text is out of vocabulary. Texts are split into pieces with
array operations, and the library merges each distinct piece once per worker.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from roadwatch.llm.arrays import Block, PrefixHash, blocks, mix, by_batch, spread

SPACE, LETTER, NUMBER, OTHER = range(4)
CACHED_PIECES = 1 << 20
#: Each block looks its distinct pieces up once, so larger blocks pay here.
ENCODED_BYTES = 1 << 20


@lru_cache(1)
def byte_characters() -> list[str]:
    """The character of each byte: itself where it prints, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(free)) for b in range(256)]


@lru_cache(1)
def character_classes() -> np.ndarray:
    """White space, letter, number or other for each code point, as the tokenizers library sees it."""
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    every = "".join(map(chr, points))
    classes = np.full(len(points), OTHER, dtype=np.uint8)
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for _, (low, high) in pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(every):
            classes[low:high] = kind
    table = np.full(0x110000, OTHER, dtype=np.uint8)
    table[points] = classes
    return table


def piece_starts(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin. ``points``: code points of all texts; ``rows``: where each text begins, and the end.

    Pieces are runs of letters, of numbers or of other signs, each with one space before
    it; the endings 's 't 're 've 'm 'll 'd; and what is left of white space, whose last
    character stands apart before a word.
    """
    n = len(points)
    kind = character_classes()[points]
    first = np.zeros(n + 1, dtype=bool)
    first[rows] = True
    blank = kind == SPACE
    begins = first[:n].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    last_blank = np.zeros(n, dtype=bool)
    last_blank[:-1] = blank[:-1] & ~blank[1:] & ~first[1:n]
    joined = last_blank & (points == 0x20)
    begins |= last_blank
    begins[1:] &= ~joined[:-1]
    quote = np.flatnonzero((points == ord("'")) & begins)
    end = rows[np.searchsorted(rows, quote, "right")]
    letter = lambda skip: np.where(quote + skip < end, points[np.minimum(quote + skip, n - 1)], 0)
    one, two = letter(1), letter(2)
    length = np.where(np.isin(one, [ord(c) for c in "stmd"]), 2, 0)
    for a, b in ("re", "ve", "ll"):
        length[(one == ord(a)) & (two == ord(b))] = 3
    quote, length = quote[length > 0], length[length > 0]
    begins[quote + 1] = False
    after = quote + length
    begins[after[after < n]] = True
    return np.flatnonzero(begins)


class Encoder:
    """Encodes blocks of texts with a byte-level BPE model and remembers the pieces it has merged."""

    def __init__(self, model: models.BPE):
        self.model = model
        self.size = Tokenizer(model).get_vocab_size()
        self.table = {i: c for i, c in enumerate(byte_characters())}
        self._forget()

    def _forget(self) -> None:
        self.known, self.begin, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def piece(self, text: str) -> list[int]:
        return [t.id for t in self.model.tokenize(text.encode().decode("latin-1").translate(self.table))]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows of a block, and where each row's begin."""
        text = block.data.tobytes().decode("utf-8")
        if not text:
            return np.zeros(0, np.uint32), np.zeros(len(block) + 1, np.int64)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        rows = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))[block.offsets]
        starts = piece_starts(points, rows)
        ends = np.append(starts[1:], len(points))
        names, sample, piece = np.unique(mix(PrefixHash(mix(points.astype(np.uint64) + np.uint64(1))).of(starts, ends - starts)), return_index=True, return_inverse=True)
        slot = self._slots(names, starts[sample], ends[sample], text)[piece]
        count = self.count[slot]
        ids = self.ids[np.repeat(self.begin[slot], count) + spread(count)]
        return ids, np.append(0, np.cumsum(count))[np.searchsorted(starts, rows)]

    def _slots(self, names: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: str) -> np.ndarray:
        if len(self.known) > CACHED_PIECES:
            self._forget()
        at = np.searchsorted(self.known, names)
        new = np.ones(len(names), dtype=bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != names[inside]
        if new.any():
            found = [self.piece(text[a:b]) for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            count = np.array([len(x) for x in found], dtype=np.int64)
            order = np.argsort(np.concatenate([self.known, names[new]]), kind="stable")
            self.known = np.concatenate([self.known, names[new]])[order]
            self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(count) - count])[order]
            self.count = np.concatenate([self.count, count])[order]
            self.ids = np.concatenate([self.ids, np.array([i for x in found for i in x], dtype=np.uint32)])
            at = np.searchsorted(self.known, names)
        return at


@lru_cache(2)
def encoder_of_ranks(ranks: bytes) -> Encoder:
    """An encoder from lines of base64 token and rank, where lower ranks merge first."""
    order = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    shown = lambda token: token.decode("latin-1").translate({i: c for i, c in enumerate(byte_characters())})
    merges = [tuple(map(shown, _last_merge(token, order))) for token in sorted(order, key=order.get) if len(token) > 1]
    return Encoder(models.BPE(vocab={shown(token): rank for token, rank in order.items()}, merges=merges))


def _last_merge(token: bytes, order: dict[bytes, int]) -> list[bytes]:
    """The two parts that a token is made of, found by merging it with the ranks below its own."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min((order.get(parts[i] + parts[i + 1], len(order)), i) for i in range(len(parts) - 1))
        if rank >= order[token]:
            raise ValueError(f"rank {order[token]} can't be reached by merges")
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


@lru_cache(2)
def encoder_of_json(tokenizer: str) -> Encoder:
    """An encoder from a tokenizer file of the tokenizers library with the usual byte-level split."""
    loaded = Tokenizer.from_str(tokenizer)
    if not isinstance(loaded.pre_tokenizer, pre_tokenizers.ByteLevel) or loaded.pre_tokenizer.add_prefix_space:
        raise ValueError("the tokenizer must split texts at byte level, without a space put before them")
    return Encoder(loaded.model)


def encode(docs: DataFrame, ranks_path: str, with_offsets: bool = False) -> DataFrame:
    """Token ids of every text: doc_id, n_tokens and ids (binary, unsigned 32-bit, little-endian).

    ``docs`` needs doc_id and text; other columns are ignored. ``ranks_path`` is read
    where this is called. With ``with_offsets`` an array ``characters`` tells in which
    character of the text each token starts: tokens may split a character, and then two or
    more name the same one. Special tokens have no meaning in texts. A null or empty text has no ids.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of_ranks(ranks)
        for block in blocks(batch.column(1), ENCODED_BYTES):
            ids, offsets = encoder.encode(block)
            columns = [batch.column(0).slice(block.first_row, len(block)), pa.array(np.diff(offsets)), packed(ids, offsets)]
            if with_offsets:
                length = token_bytes(ranks)[2][ids]
                lead = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
                at = np.cumsum(length) - length
                character = lead[np.minimum(at + 1, len(block.data))] - 1 - np.repeat(lead[block.offsets[:-1]], np.diff(offsets))
                columns.append(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(character.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids", "characters"][:len(columns)])

    return docs.select("doc_id", "text").transform(by_batch(
        run, "doc_id long, n_tokens long, ids binary" + ", characters array<int>" * with_offsets))


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rows of numbers as a binary column."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


@lru_cache(2)
def token_bytes(ranks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, and where each id's begin and how many they are.

    They come from the model's own vocabulary by reversing the byte table.
    """
    back = {c: b for b, c in enumerate(byte_characters())}
    vocabulary = Tokenizer(encoder_of_ranks(ranks).model).get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(back[c] for c in token)
    length = np.array([len(t) for t in tokens], dtype=np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(length) - length, length


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The columns of ``encoded`` and the bytes that its ids stand for, as ``decoded``.

    Bytes of a character that tokens split come together again here, so whole id lists
    decode to valid UTF-8. Null ids decode to null.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, begin, length = token_bytes(ranks)
        column = batch.column("ids")
        for block in blocks(column):
            ids = np.frombuffer(block.data, np.uint32)
            count = length[ids]
            ends = np.append(0, np.cumsum(count))[block.offsets // 4]
            rows = batch.slice(block.first_row, len(block))
            decoded = packed(data[np.repeat(begin[ids], count) + spread(count)], ends)
            if rows.column("ids").null_count:
                decoded = pa.compute.if_else(rows.column("ids").is_valid(), decoded, pa.scalar(None, pa.binary()))
            yield pa.RecordBatch.from_arrays([*rows.columns, decoded], names=[*rows.schema.names, "decoded"])

    return encoded.transform(by_batch(run, T.StructType([*encoded.schema, T.StructField("decoded", T.BinaryType())])))
