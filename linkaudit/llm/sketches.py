"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch keeps the k smallest distinct hashes of a document's word shingles.
Sketches of parts merge into the sketch of the whole, and two of them estimate
how alike two documents are without reading either again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIZE = 256
SHINGLE_WORDS = 5
BLANKS = r"[\x20\x09-\x0D]+"


def _lowest(words: Column, size: int, shingle_words: int) -> Column:
    last = F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))
    hashes = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, shingle_words)))
    lowest = F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)
    return F.when(F.size(words) > 0, lowest).otherwise(F.array().cast("array<bigint>"))


def sketch(df: DataFrame, names: dict[str, str], size: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the sketch of each text column: ``names`` maps text columns to new columns.

    A sketch is a sorted array of at most ``size`` 64-bit hashes.  Words are
    runs without ASCII white space.  A text of fewer words than a shingle is one
    shingle; a null text or one without words has an empty sketch.  Equal texts
    have equal sketches.
    """
    split = df.withColumns(
        {f"_words_{new}": F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), BLANKS), "") for text, new in names.items()}
    )
    for new in names.values():
        split = split.withColumn(new, _lowest(F.col(f"_words_{new}"), size, shingle_words))
    return split.drop(*(f"_words_{new}" for new in names.values()))


def merge(df: DataFrame, by: list[str], name: str, size: int = SIZE) -> DataFrame:
    """One sketch per group from those of its rows.

    Every task keeps the ``size`` lowest hashes of each group before the
    shuffle, so a group may hold any share of the rows.
    """
    hashes = df.select(*by, F.explode(name).alias("_hash")).distinct()
    lowest = hashes.withColumn("_nth", F.row_number().over(Window.partitionBy(*by).orderBy("_hash"))).where(F.col("_nth") <= size)
    merged = lowest.groupBy(*by).agg(F.sort_array(F.collect_list("_hash")).alias(name))
    groups = df.select(*by).distinct().withColumnsRenamed({c: f"_{c}" for c in by})
    same = [merged[c].eqNullSafe(groups[f"_{c}"]) for c in by]
    both = groups.join(merged, same, "left")
    return both.select(*(F.col(f"_{c}").alias(c) for c in by), F.coalesce(name, F.array().cast("array<bigint>")).alias(name))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated shared part of all shingles of both, 0 to 1; exact while both sketches are whole.  Two empty ones are alike."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(shared / F.size(union))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = F.element_at(a, -1).cast("double") / F.lit(2.0**64) + 0.5
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated part of the shingles of ``a`` that ``b`` has too, 0 to 1; an empty ``a`` is contained."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    shared = resemblance(a, b, size) * distinct_shingles(union, size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))
