"""Fill-in-the-middle texts: a document cut in three, with the middle moved to the end.

Trained on such texts, a model learns to write what belongs between two given
parts.  Documents are put together by a secondary sort instead of in memory:
each is cut into pieces of whole lines, every piece is keyed by its document
and its place in the output, and one shuffle sorts the pieces within their
partitions (``repartitionAndSortWithinPartitions``, said with DataFrames).
Tasks then stream over sorted pieces, so no document is gathered again, however
long it is.  Sorting the same pieces by their old place restores the text.

Layouts: ``psm`` is ``<P>prefix<S>suffix<M>middle``, ``spm`` is
``<S>suffix<P>prefix<M>middle``, ``plain`` is the text as it was.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from linkaudit.llm import vocabulary

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LAYOUTS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
# The order in which the parts stood in the text.
PLACES = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
PIECE_CHARS = 50_000
BATCH_CHARS = 4_000_000
BATCH_ROWS = 10_000

# Documents are told apart by ``spread`` and ``row``; ``at`` orders the pieces of one.
ORDER = ("spread", "row", "at")


def _stream(df: DataFrame, schema: T.StructType, step: Callable[[Iterator[tuple]], Iterable[tuple]]) -> DataFrame:
    """Run ``step`` over the rows of each partition, in order; the last column is a text, in and out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, held, chars = to_arrow_schema(schema), [], 0
        bounded = vocabulary.in_bounded_batches(batches, df_text, BATCH_CHARS)
        rows = (row for batch in bounded for row in zip(*(column.to_pylist() for column in batch.columns)))

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)

        for row in step(rows):
            held.append(row)
            chars += len(row[-1] or "")
            if chars >= BATCH_CHARS or len(held) >= BATCH_ROWS:
                yield batch()
                held, chars = [], 0
        if held:
            yield batch()

    df_text = df.columns[-1]
    return df.mapInArrow(run, schema)


def _after(text: str, lines: int, at: int = 0) -> int:
    """Where the next ``lines`` lines behind ``at`` end."""
    for _ in range(lines):
        at = text.find("\n", at) + 1 or len(text)
    return at


def _cut(part: str) -> Iterator[str]:
    """Pieces of whole lines; only a line longer than a piece is cut itself.  An empty part is one empty piece."""
    start, end = 0, PIECE_CHARS
    while end < len(part):
        end = part.rfind("\n", start, end) + 1 or end
        yield part[start:end]
        start, end = end, end + PIECE_CHARS
    yield part[start:]


def arrange(text: str, key: object, seed: int, percent: int, spm_percent: int) -> tuple[str, int, int | None, int | None, list[str]]:
    """(form, lines, prefix length, middle length, pieces in output order) of one text; plain texts have no lengths.

    All draws come from a hash of seed and key.
    """
    lines = text.count("\n") + (text != "" and text[-1] != "\n")
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    a, b, moved, suffix_first = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or moved % 100 >= percent or any(mark in text for mark in PLACES):
        return "plain", lines, None, None, list(_cut(text))
    form = "spm" if suffix_first % 100 < spm_percent else "psm"
    first, last = sorted((a % (lines + 1), b % (lines + 1)))
    start = _after(text, first)
    end = _after(text, last - first, start)
    parts = {PREFIX: text[:start], MIDDLE: text[start:end], SUFFIX: text[end:]}
    pieces = [mark * (i == 0) + piece for mark in LAYOUTS[form] for i, piece in enumerate(_cut(parts[mark]))]
    return form, lines, start, end - start, pieces


def fill_in_middle(
    df: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 7, percent: int = 100, spm_percent: int = 50
) -> DataFrame:
    """All documents as pieces of their new texts, sorted within partitions.

    One row per piece: ``key``; ``spread``, ``row`` and ``at``, the document and
    the place in its output; ``form``; ``n``, the number of lines;
    ``prefix_chars`` and ``middle_chars``, null for plain texts; ``piece``.
    ``percent`` of the texts are rearranged, ``spm_percent`` of these with the
    suffix first.  Empty and null texts stay plain, and so do texts that contain
    a mark.  Repeated rows stay apart, null keys share one draw, other columns
    are left out, and an empty table has no pieces.

    Documents are dealt out by key, text and reading task, so neither a common
    key nor a common text fills one partition.
    """
    spread = F.xxhash64(key, text, F.spark_partition_id()).alias("spread")
    rows = df.select(F.col(key).alias("key"), spread, F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    long, string = T.LongType(), T.StringType()
    added = {"at": long, "form": string, "n": long, "prefix_chars": long, "middle_chars": long, "piece": string}
    schema = T.StructType([*rows.schema.fields[:3], *(T.StructField(name, kind) for name, kind in added.items())])

    def step(documents: Iterator[tuple]) -> Iterator[tuple]:
        for *document, whole in documents:
            *plan, pieces = arrange(whole or "", document[0], seed, percent, spm_percent)
            for at, piece in enumerate(pieces):
                yield *document, at, *plan, piece

    return _stream(rows, schema, step).repartition("spread").sortWithinPartitions(*ORDER).withColumnRenamed("key", key)


def whole_texts(pieces: DataFrame) -> DataFrame:
    """The new texts, one row per document: key, ``form`` and ``text``.  Each is one value, so it may hold 2 GB at most."""
    schema = T.StructType([pieces.schema[0], pieces.schema["form"], T.StructField("text", T.StringType())])

    def step(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, document in groupby(rows, itemgetter(1, 2)):
            first, *rest = document
            yield first[0], first[4], "".join([first[-1], *(row[-1] for row in rest)])

    return _stream(pieces, schema, step)


def restore(pieces: DataFrame) -> DataFrame:
    """The pieces of the old texts, without marks and in their old order, from those of the new texts.

    A last piece, which is null, closes each document; there ``output_sha256``
    is the digest of the new text.  Only the form and the marks tell where a
    piece belongs.
    """
    digest = T.StructField("output_sha256", T.StringType())
    schema = T.StructType([*pieces.schema.fields[:-1], digest, pieces.schema["piece"]])

    def step(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, document in groupby(rows, itemgetter(1, 2)):
            output, place = hashlib.sha256(), 0
            for key, spread, row, at, *plan, piece in document:
                output.update(piece.encode())
                if plan[0] != "plain" and piece[:3] in PLACES:
                    place, piece = PLACES[piece[:3]], piece[3:]
                yield key, spread, row, place << 40 | at, *plan, None, piece
            yield key, spread, row, 3 << 40, *plan, output.hexdigest(), None

    return _stream(pieces, schema, step).sortWithinPartitions(*ORDER)


def digests(restored: DataFrame) -> DataFrame:
    """One row per document of ``restore``: its plan, ``output_sha256``, and ``restored_sha256`` of the old text."""
    kept = [f for f in restored.schema.fields if f.name not in ("spread", "row", "at", "piece")]
    schema = T.StructType([*kept, T.StructField("restored_sha256", T.StringType())])

    def step(rows: Iterator[tuple]) -> Iterator[tuple]:
        text = hashlib.sha256()
        for key, _, _, _, *plan, piece in rows:
            if piece is not None:
                text.update(piece.encode())
            else:
                yield key, *plan, text.hexdigest()
                text = hashlib.sha256()

    return _stream(restored, schema, step)
