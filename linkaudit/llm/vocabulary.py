"""A tokenizer file, made ready for the executors."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from linkaudit.llm import lexer

# Pieces remembered by each Python worker in either generation, about 120 MB in all.
REMEMBERED = 300_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file of ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """The text of a byte-level BPE ``.json`` file and the class of every code point."""

    tokenizer_json: str
    classes: bytes

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        return cls(Path(path).read_text(encoding="utf-8"), lexer.character_classes())

    def specials(self) -> dict[str, int]:
        """Added tokens, found inside texts before anything else, with their ids."""
        return {t["content"]: t["id"] for t in json.loads(self.tokenizer_json).get("added_tokens", [])}

    def highest_id(self) -> int:
        return max([*json.loads(self.tokenizer_json)["model"]["vocab"].values(), *self.specials().values()])

    def lexer(self) -> lexer.Lexer:
        return lexer.Lexer(self.classes, list(self.specials()))


def share(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file.  Its size is fixed: about 3 MB, whatever the corpus."""
    return spark.sparkContext.broadcast(Vocabulary.read(path))


class Remembered(dict):
    """``make(piece)`` for every piece asked for.

    When full, it becomes the old generation and starts anew; pieces still in
    use are taken over from there.  So memory is bounded and common pieces stay.
    """

    def __init__(self, make: Callable[[bytes], object], limit: int = REMEMBERED):
        super().__init__()
        self.make, self.limit, self.old = make, limit, {}

    def __missing__(self, piece: bytes):
        value = self.old.get(piece)
        if value is None:
            value = self.make(piece)
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[piece] = value
        return value


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """A text column as strings, null as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def encode_all(split: lexer.Lexer, encoded: Remembered, texts: list[str]) -> list[bytes]:
    """The ids of each text, as the bytes that ``encoded`` gives for its pieces."""
    out = [b""] * len(texts)
    for first, data, at, last in split.split(texts):
        start = 0
        for i, end in enumerate(last.tolist(), first):
            # One text at a time: the pieces are short-lived and stay in the processor's cache.
            ids = b"".join([encoded[data[a:b]] for a, b in pairwise(at[start : end + 1])])
            out[i] = out[i] + ids if out[i] else ids
            start = end + 1
    return out


def count_all(split: lexer.Lexer, counts: Remembered, texts: list[str]) -> np.ndarray:
    """The number of tokens of each text."""
    out = np.zeros(len(texts), dtype=np.int64)
    for first, data, at, last in split.split(texts):
        start = 0
        for i, end in enumerate(last.tolist(), first):
            out[i] += sum([counts[data[a:b]] for a, b in pairwise(at[start : end + 1])])
            start = end + 1
    return out


def in_bounded_batches(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 32_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``max_bytes`` at most, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end
