"""Shuffles a table into shards on disk, however large it is.

A two-pass external shuffle: seeded hashes scatter the rows evenly into
buckets that fit into a task's memory, then each bucket is brought into random
order as a whole (Spark's ``shuffle`` is a Fisher-Yates shuffle) and written.
The shard of a row depends on its key and the number of shards alone: each
shard draws a number for the key and the highest wins, so a further shard only
takes rows and no row moves between the others.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkaudit.operators.joins import checked_broadcast

BUCKET_BYTES = 8_000_000


def shard_of(key: str | Column, shards: int) -> Column:
    """The shard, from 0, in which rows with this key belong; null keys share one."""
    key = F.col(key) if isinstance(key, str) else key
    draws = F.array(*(F.struct(F.xxhash64(key, F.lit(s)).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)))
    return F.array_max(draws)["shard"]


def write_shards(
    df: DataFrame, path: str, shards: int, key: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES, seed: int = 17
) -> None:
    """Write all rows of ``df`` to the new folder ``path``, in random order within each shard.

    The table written has the columns of ``df`` and ``shard``, ``bucket`` and
    ``position``, the place in the bucket.  Null texts, repeated rows and other
    columns are kept as they are; an empty table gives an empty one.  Rows of
    one key share a shard but spread over its buckets, by their text and by the
    task that reads them, so a key may hold any share of the rows.
    """
    total = df.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    spread = F.xxhash64(F.lit(seed), key, text, F.spark_partition_id())
    number = (shard_of(key, shards) * buckets + F.pmod(spread, F.lit(buckets))).cast("int").alias("number")
    rows = df.select(F.struct(*df.columns).alias("row"), number)
    # A bucket's number is that of its task, so each task holds one; the order is drawn once, where it is written.
    scattered = rows.repartitionById(shards * buckets, "number").groupBy("number").agg(F.collect_list("row").alias("rows"))
    shard, bucket = F.floor(F.col("number") / buckets).cast("int").alias("shard"), (F.col("number") % buckets).alias("bucket")
    mixed = scattered.select(shard, bucket, F.posexplode(F.shuffle("rows", F.lit(seed))).alias("position", "row"))
    mixed.select("row.*", "shard", "bucket", "position").write.parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The rows that ``write_shards`` wrote, with ``slot``, their place in the shard: 0, 1, 2, ..."""
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return (
        rows.join(checked_broadcast(offsets), ["shard", "bucket"])
        .withColumn("slot", F.col("offset") + F.col("position"))
        .drop("bucket", "position", "offset")
    )
