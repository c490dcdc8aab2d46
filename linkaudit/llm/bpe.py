"""Byte-pair encoding of texts into token ids, and back.

Each piece of a text is merged in place.  Its parts lie side by side in one
short list, and a second list holds the rank of every two neighbours.  The
smallest rank is found by a scan, the boundary between its two parts is
deleted, and only the ranks left and right of the new part are looked up
again.  For the few bytes of a usual piece that beats any heap.  Long pieces
(runs of blanks or signs, base64) would need a quadratic number of steps, so
they keep their ranks in a heap; the merges are the same.
"""

from __future__ import annotations

import heapq
import json
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from linkaudit.llm import vocabulary

NO_MERGE = 1 << 40
SHORT = 400
# Encoding and decoding run side by side in an executor, each in Python workers of its own, so both keep little:
# this many pieces in either generation (about 40 MB in all), and texts or ids of this size at a time.
REMEMBERED = 100_000
BATCH_BYTES = 8_000_000


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 characters stand for themselves, the other bytes follow from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Merges of a byte-level BPE file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, byte_of = spec["model"]["vocab"], byte_characters()
        self.specials = {t["content"].encode(): t["id"] for t in spec.get("added_tokens", [])}
        self.byte_ids = [0] * 256
        for character, byte in byte_of.items():
            self.byte_ids[byte] = vocab[character]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[vocab[left] << 20 | vocab[right]] = rank
            self.merged.append(vocab[left + right])

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of a text."""
        if piece in self.specials:
            return [self.specials[piece]]
        parts = [self.byte_ids[b] for b in piece]
        if len(parts) > SHORT:
            return self._encode_long(parts)
        rank_of, merged = self.ranks.get, self.merged
        ranks = [rank_of(a << 20 | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NO_MERGE:
            i = ranks.index(least)
            parts[i] = merged[least]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] << 20 | parts[i + 1], NO_MERGE)
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] << 20 | parts[i], NO_MERGE)
        return parts

    def _encode_long(self, parts: list[int]) -> list[int]:
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if i >= 0 and j >= 0 and (rank := self.ranks.get(parts[i] << 20 | parts[j])) is not None:
                heapq.heappush(heap, (rank, i, parts[i], parts[j]))

        for i in range(len(parts) - 1):
            offer(i)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue  # one of the two has been merged since
            parts[i], parts[j], after[i] = self.merged[rank], -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [p for p in parts if p >= 0]


@lru_cache(maxsize=2)
def _encoder(shared: vocabulary.Vocabulary):
    """Kept by the worker, with its remembered pieces, from one task to the next."""
    bpe = ByteBpe(shared.tokenizer_json)
    encoded = vocabulary.Remembered(lambda piece: struct.pack(f"<{len(ids := bpe.encode_piece(piece))}I", *ids), REMEMBERED)
    return shared.lexer(), encoded


@lru_cache(maxsize=2)
def _token_bytes(shared: vocabulary.Vocabulary) -> dict[int, bytes]:
    """The bytes of every token id, added tokens included."""
    byte_of = byte_characters()
    vocab = json.loads(shared.tokenizer_json)["model"]["vocab"]
    plain = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()}
    return plain | {i: token.encode() for token, i in shared.specials().items()}


def encode(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the column ``text`` by ``ids``: little-endian unsigned 32-bit token ids, binary.

    ``tokenizer`` is the path of a byte-level BPE ``.json`` file.  Strings of its
    added tokens inside a text become those tokens.  A null text has no ids;
    repeated rows and other columns stay as they are (one called ``ids`` is
    replaced); an empty table gives an empty table.
    """
    shared = vocabulary.share(df.sparkSession, tokenizer)
    df = df.drop(*({ids} - {text}))
    keep = [f for f in df.schema.fields if f.name != text]
    schema = T.StructType([*keep, T.StructField(ids, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, encoded = _encoder(shared.value)
        for batch in vocabulary.in_bounded_batches(batches, text, BATCH_BYTES):
            done = vocabulary.encode_all(split, encoded, vocabulary.texts_of(batch, text))
            columns = [batch.column(f.name) for f in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(done, pa.binary())], names=schema.names)

    return df.mapInArrow(run, schema)


def decode(df: DataFrame, tokenizer: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the column ``text``, decoded from the ids that ``encode`` makes.

    Bytes that are not UTF-8, as in a cut sequence of ids, become U+FFFD.  Null ids give an empty text.
    """
    shared = vocabulary.share(df.sparkSession, tokenizer)
    df = df.drop(text)
    schema = T.StructType([*df.schema.fields, T.StructField(text, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _token_bytes(shared.value).__getitem__
        for batch in vocabulary.in_bounded_batches(batches, ids, BATCH_BYTES):
            rows = (np.frombuffer(row or b"", dtype="<u4").tolist() for row in batch.column(ids).to_pylist())
            texts = [b"".join(map(token, row)).decode("utf-8", "replace") for row in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return df.mapInArrow(run, schema)
