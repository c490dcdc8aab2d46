"""Token counts from a finite-state transducer and remembered BPE merges.

The transducer (``lexer``) reads characters and marks where pieces start;
chunks of a text are state maps that a prefix scan composes.  The tokens of a
piece are counted by running the BPE merges on it when it is first met; the
worker remembers the count, so repeated pieces are not merged again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from linkaudit.llm import vocabulary
from linkaudit.llm.bpe import ByteBpe


@lru_cache(maxsize=2)
def _transducers(shared: vocabulary.Vocabulary):
    bpe = ByteBpe(shared.tokenizer_json)
    return shared.lexer(), vocabulary.Remembered(lambda piece: len(bpe.encode_piece(piece)))


def count_tokens(df: DataFrame, tokenizer: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Replace the column ``text`` by its number of tokens, ``name``.

    ``tokenizer`` is the path of a byte-level BPE ``.json`` file.  Strings of its
    added tokens count as one token.  A null or empty text has 0.  Repeated rows
    and other columns stay (one called ``name`` is replaced); an empty table
    gives an empty table.
    """
    shared = vocabulary.share(df.sparkSession, tokenizer)
    df = df.drop(*({name} - {text}))
    keep = [f for f in df.schema.fields if f.name != text]
    schema = T.StructType([*keep, T.StructField(name, T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, counts = _transducers(shared.value)
        for batch in vocabulary.in_bounded_batches(batches, text):
            done = vocabulary.count_all(split, counts, vocabulary.texts_of(batch, text))
            columns = [batch.column(f.name) for f in keep]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(done, pa.int64())], names=schema.names)

    return df.mapInArrow(run, schema)
