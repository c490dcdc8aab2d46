"""The text operators applied to the tables of a data folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkaudit.llm import bpe, fill_middle, mixing, quality, quality_model, secret_scan, sharding, simhash, token_counts, token_files
from linkaudit.llm.vocabulary import tokenizer_path
from linkaudit.session import scratch_path

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SHARDS = 8
# One labelled document in five is kept apart, to measure the quality model on; a score from KEEP_SCORE on means good.
HELD_OUT = 5
KEEP_SCORE = 0.3


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def word_count(text: str = "text"):
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document, and the smallest doc_id among its near-duplicates."""
    found = simhash.near_duplicates(read_documents(spark, data_dir), shingle_words=3, threshold=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    rows = read_documents(spark, data_dir).select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.count_tokens(rows, tokenizer_path(TOKENIZER))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 3 : 1 : 2 in turn."""
    sizes = read_documents(spark, data_dir).select("doc_id", "source", word_count().alias("size"))
    mixed = mixing.mix(sizes)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = tokenizer_path(TOKENIZER)
    ids = bpe.encode(read_documents(spark, data_dir).select("doc_id", "text"), path)
    return bpe.decode(ids, path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, read back from the shards written."""
    path = scratch_path(spark, "shards")
    sharding.write_shards(read_documents(spark, data_dir).select("doc_id", "text"), path, SHARDS)
    text = F.coalesce("text", F.lit(""))
    return sharding.read_shards(spark, path).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"),
        sharding.shard_of("doc_id", SHARDS + 1).cast("int").alias("grown_shard"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and the verdict of the adaptive quality rules."""
    measured = quality.measure(read_documents(spark, data_dir).select("doc_id", "text", "lang", "source")).drop("text")
    return quality.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all secrets in every document."""
    found = secret_scan.find_secrets(read_documents(spark, data_dir).select("doc_id", "text")).drop("text")
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(number, ("assign", "access", "hex")),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every document's ids, read back from the token files written."""
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(read_documents(spark, data_dir), path, tokenizer_path(TOKENIZER))
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout and digest of every document's fill-in-the-middle text, and of the text restored from it."""
    pieces = fill_middle.fill_in_middle(read_documents(spark, data_dir))
    return fill_middle.digests(fill_middle.restore(pieces)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is good, from a model trained on four fifths of the labels."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % HELD_OUT == 0
    size = F.floor(F.log2("n_chars")).alias("size_class")
    docs = read_documents(spark, data_dir).select("doc_id", "text", size)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(~held_out)
    model = quality_model.train(docs, labels, metadata=["size_class"])
    scored = quality_model.score(docs, model, metadata=["size_class"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
