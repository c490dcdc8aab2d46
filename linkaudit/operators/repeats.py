"""Tell rows that cannot have an equal from those that may, so that only the latter are shuffled whole.

Most tests are delivered once.  Grouping the extract by all its columns sends
every row over the network, only to find that out.  Here only a hash code per
row is grouped; the codes seen more than once set one bit each in a table of
at most ``2 ** WORD_BITS`` words, which every task gets.  A row whose bit is
not set has no equal.  A set bit proves nothing: two different rows may share
it, so the rows that it marks are still compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 ** 21 words of 64 bits.
WORD_BITS = 21


def _mark(df: DataFrame, code: Column, codes: DataFrame) -> DataFrame:
    """``df`` with ``_set``: whether the bit of the row's ``code`` is among those of ``codes`` (column ``_code``)."""
    word = F.shiftright("_code", 64 - WORD_BITS)
    bit = F.expr("shiftleft(1L, cast(_code & 63 as int))")
    words = F.broadcast(codes.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits")))
    marked = df.withColumn("_code", code).join(words, word == F.col("_word"), "left")
    return marked.withColumn("_set", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False)))


def split_repeats(df: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """``df`` as two tables: rows that equal no other row in ``key``, and all others, among them a few single ones."""
    code = F.xxhash64(*key)
    often = df.select(code.alias("_code")).groupBy("_code").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    marked = _mark(df, code, often)
    return marked.where(~F.col("_set")).select(*df.columns), marked.where("_set").select(*df.columns)


def likely_members(df: DataFrame, members: DataFrame, key: list[str]) -> DataFrame:
    """``df`` without most of the rows whose ``key`` is not in ``members``; no row whose key is there is lost.

    Made for a semi join with a long list, which then shuffles only the rows left.
    """
    # As text, since equal numbers of different types have different hash codes.
    code = F.xxhash64(*[F.col(c).cast("string") for c in key])
    return _mark(df, code, members.select(code.alias("_code"))).where("_set").select(*df.columns)
