"""Token ids on disk in few bits: canonical Huffman codes with a length limit.

The ids of the whole corpus are counted once, and one code serves all files.
Frequent ids get short codes; none is longer than ``MAX_BITS``, so a single
table look-up decodes any of them.  The stream is cut into blocks that decode
on their own, and every block lists the bit offset of each 512th id.  From
these checkpoints all parts of a block are decoded side by side.

A token folder holds two Parquet tables: ``codes`` (id, bits) and ``blocks``,
one row per block with whole documents in key order.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkaudit.llm import vocabulary
from linkaudit.llm.bpe import byte_characters
from linkaudit.operators.joins import checked_broadcast
from linkaudit.session import stage_path, temporary_stages

MAX_BITS = 20
STRIDE = 512
BLOCK_IDS = 1_000_000

BLOCK = {"part": "int", "block": "int", "keys": "array<bigint>", "lengths": "array<bigint>", "ids": "binary"}
CODED = {"part": "int", "block": "int", "keys": "array<bigint>", "lengths": "array<bigint>", "n_ids": "bigint", "offsets": "binary", "bits": "binary"}
FOUND = {"part": "int", "block": "int", "key": "bigint", "first": "bigint", "n_tokens": "bigint", "ids": "binary"}


def _schema(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in fields.items())


# The code


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Code length per symbol with the least total, none above ``max_bits`` (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.int64)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols need codes of more than {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    rounds, packages = [], np.zeros(0)
    for _ in range(max_bits):
        both = np.concatenate([leaves, packages])
        rank = np.argsort(both, kind="stable")
        rounds.append(rank < n)
        merged = both[rank]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, take = np.zeros(n, dtype=np.int64), 2 * n - 2
    for is_leaf in reversed(rounds):
        chosen = int(is_leaf[:take].sum())
        lengths[:chosen] += 1
        take = 2 * (take - chosen)
    out = np.zeros(n, dtype=np.int64)
    out[order] = lengths
    return out


class Code:
    """The canonical code of symbols with given code lengths, for writing and reading."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((symbols, lengths))
        symbols, lengths = symbols[order], lengths[order]
        spans = np.left_shift(1, MAX_BITS - lengths)
        starts = np.cumsum(spans) - spans
        size = int(symbols.max(initial=0)) + 1
        self.bits, self.words = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.uint64)
        self.bits[symbols], self.words[symbols] = lengths, starts >> (MAX_BITS - lengths)
        # What each MAX_BITS bits begin with: the symbol, and its length in the low five bits.
        self.table = np.zeros(1 << MAX_BITS, dtype=np.int64)
        self.table[: int(spans.sum())] = np.repeat(symbols << 5 | lengths, spans)

    def write(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids``, and the bit offset of every ``STRIDE``-th of them."""
        bits = self.bits[ids]
        at = np.cumsum(bits) - bits
        word, shift = at >> 5, (64 - (at & 31) - bits).astype(np.uint64)
        shifted = self.words[ids] << shift
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        sums = np.add.reduceat(shifted, first)
        out = np.zeros(int(word[-1]) + 3, dtype=np.uint64)
        out[word[first]] = sums >> np.uint64(32)
        out[word[first] + 1] += sums & np.uint64(0xFFFFFFFF)
        return out.astype(">u4").tobytes(), at[::STRIDE]

    def read(self, data: bytes, offsets: np.ndarray, n_ids: int) -> np.ndarray:
        """The ids that ``write`` was given; all strides advance together."""
        words = np.frombuffer(data, dtype=">u4").astype(np.uint64)
        pairs = words[:-1] << np.uint64(32) | words[1:]
        at, out = offsets.astype(np.int64), np.empty((STRIDE, len(offsets)), dtype=np.uint32)
        last, mask = len(pairs) - 1, (1 << MAX_BITS) - 1
        for i in range(STRIDE):
            shift = (64 - MAX_BITS - (at & 31)).astype(np.uint64)
            entry = self.table[(pairs[np.minimum(at >> 5, last)] >> shift).astype(np.int64) & mask]
            out[i] = entry >> 5
            at += entry & 31
        return out.T.reshape(-1)[:n_ids]


# Encoding with the tokenizers library


@lru_cache(maxsize=2)
def _library(shared: vocabulary.Vocabulary, width: str):
    """The library's model encodes each different piece of a text; the worker remembers its ids."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(shared.tokenizer_json).model
    specials = {text.encode(): i for text, i in shared.specials().items()}
    characters = {byte: character for character, byte in byte_characters().items()}
    letter = np.dtype(width).char

    def make(piece: bytes) -> bytes:
        if piece in specials:
            return np.array([specials[piece]], dtype=width).tobytes()
        ids = [token.id for token in model.tokenize(piece.decode("latin-1").translate(characters))]
        return struct.pack(f"<{len(ids)}{letter}", *ids)

    return shared.lexer(), vocabulary.Remembered(make)


def _blocks(df: DataFrame, shared: Broadcast, width: str, end_id: int, key: str, text: str) -> DataFrame:
    """Blocks of ids in key order: whole documents, each with ``end_id`` behind it."""
    end, id_bytes = np.array([end_id], dtype=width).tobytes(), np.dtype(width).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, encoded = _library(shared.value, width)
        part, block, keys, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pa.RecordBatch:
            lengths = [len(i) // id_bytes for i in ids]
            columns = [[part], [block], [keys], [lengths], [b"".join(ids)]]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=list(BLOCK))

        for batch in vocabulary.in_bounded_batches(batches, "text"):
            for k, found in zip(batch.column("key").to_pylist(), vocabulary.encode_all(split, encoded, vocabulary.texts_of(batch, "text"))):
                keys.append(k)
                ids.append(found + end)
                size += len(found) // id_bytes + 1
                if size >= BLOCK_IDS:
                    yield row()
                    block, keys, ids, size = block + 1, [], [], 0
        if keys:
            yield row()

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(parts, "key").sortWithinPartitions("key").mapInArrow(run, _schema(BLOCK))


def _count_ids(blocks: DataFrame, width: str) -> DataFrame:
    """(id, n) over all blocks; every task sends one row per different id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                counts = np.bincount(np.frombuffer(ids.as_buffer(), dtype=width), minlength=len(total))
                counts[: len(total)] += total
                total = counts
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["id", "n"])

    return blocks.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def write_tokens(df: DataFrame, path: str, tokenizer: str, end_id: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Encode all texts and write the token folder ``path``, in ascending order of ``key``.

    Null texts count as empty and get ``end_id`` alone; null keys come first;
    repeated rows are written as often as they occur; an empty table gives
    empty tables.  The driver gets one count per id of the vocabulary.  The
    plain ids, which are stored until the codes are known, are deleted at the end.
    """
    with temporary_stages(df.sparkSession):
        _write(df, path, tokenizer, end_id, key, text)


def _write(df: DataFrame, path: str, tokenizer: str, end_id: int, key: str, text: str) -> None:
    spark = df.sparkSession
    stored = stage_path(spark, "ids")
    vocabulary_file = vocabulary.share(spark, tokenizer)
    # Until the codes are known, ids take two bytes where the vocabulary allows.
    width = "<u2" if max(end_id, vocabulary_file.value.highest_id()) < 1 << 16 else "<u4"
    _blocks(df, vocabulary_file, width, end_id, key, text).write.option("compression", "zstd").parquet(stored)
    blocks = spark.read.parquet(stored)
    counts = _count_ids(blocks, width).toArrow().to_pandas().sort_values("id")
    symbols, lengths = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64))
    table = pa.table({"id": pa.array(symbols, pa.int64()), "bits": pa.array(lengths, pa.int64())})
    spark.createDataFrame(table, "id bigint, bits bigint").coalesce(1).write.parquet(f"{path}/codes")
    shared = spark.sparkContext.broadcast((symbols, lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(*shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                ids = np.frombuffer(batch.column("ids")[i].as_buffer(), dtype=width)
                bits, offsets = code.write(ids)
                new = [pa.array([len(ids)], pa.int64()), pa.array([offsets.astype("<i8").tobytes()]), pa.array([bits])]
                kept = [batch.column(c).slice(i, 1) for c in ("part", "block", "keys", "lengths")]
                yield pa.RecordBatch.from_arrays([*kept, *new], names=list(CODED))

    blocks.mapInArrow(run, _schema(CODED)).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids) of all documents in a token folder.

    ``start`` is the number of ids before the document, ``ids`` are
    little-endian unsigned 32-bit integers with the end id.
    """
    codes = spark.read.parquet(f"{path}/codes").toArrow()
    shared = spark.sparkContext.broadcast((codes["id"].to_numpy(), codes["bits"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(*shared.value)
        for batch in batches:
            for row in batch.to_pylist():
                ids = code.read(row["bits"], np.frombuffer(row["offsets"], dtype="<i8"), row["n_ids"]).astype("<u4")
                lengths = np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                data = [ids[a:b].tobytes() for a, b in zip(ends - lengths, ends)]
                same = [pa.array(np.full(len(ends), row[c], dtype=np.int32)) for c in ("part", "block")]
                columns = [*same, pa.array(row["keys"], pa.int64()), pa.array(ends - lengths), pa.array(lengths), pa.array(data, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=list(FOUND))

    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", "n_ids")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_part"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.join(parts, "part").select("part", "block", (F.col("_part") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("_start"))
    rows = blocks.mapInArrow(run, _schema(FOUND)).join(checked_broadcast(starts), ["part", "block"])
    return rows.select(F.col("key").alias(key), (F.col("_start") + F.col("first")).alias("start"), "n_tokens", "ids")
