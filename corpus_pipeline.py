"""Prepares raw documents for training, stage by stage.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the documents that the one before it kept, with all their
columns.  All stages take null and empty texts, ids and sources, and an empty
table gives an empty table.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkaudit.llm import bpe, mixing, quality, secret_scan, simhash
from linkaudit.llm.corpus_jobs import TOKENIZER, read_documents, word_count
from linkaudit.llm.vocabulary import tokenizer_path
from linkaudit.session import cut_lineage, temporary_stages


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the adaptive quality rules reject, those of fewer than ten words included; repeated rows are judged alike."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text", "lang", "source")
    return quality.judge(quality.measure(rows).drop("text")).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints link within 2 bits; of rows repeated in full one stays."""
    return simhash.keep_one(docs, shingle_words=3, threshold=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets inside the texts by a mask and count ``n_chars`` anew; no document is dropped."""
    masked = secret_scan.redact(secret_scan.find_secrets(docs, name="_secrets"), name="_secrets")
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of the words; a document of no words is left out.

    Rows are matched by a hash of all they hold, so many may share an id, or have none.
    """
    key = F.xxhash64(*docs.columns).alias("id")
    rows = docs.select(key, F.struct(*docs.columns).alias("row"), "source", word_count().alias("size"))
    drawn = F.sort_array(F.collect_list(F.struct("source", "size", "copies"))).alias("drawn")
    copies = mixing.mix(rows.drop("row"), key="id").groupBy("id").agg(drawn)
    # Rows repeated in full are matched in order; window and join need the same shuffle.
    nth = F.row_number().over(Window.partitionBy("id").orderBy("source", "size"))
    joined = rows.withColumn("nth", nth).join(copies, "id")
    taken = F.get("drawn", F.col("nth") - 1)["copies"]
    return joined.select(F.explode(F.array_repeat("row", taken)).alias("row")).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left; a null text has none."""
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer_path(TOKENIZER))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each result is stored before the next stage reads it."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.getOrCreate()
    with temporary_stages(session):
        run(session, sys.argv[1]).write.parquet(sys.argv[2])
