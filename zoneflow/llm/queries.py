"""Each corpus operator over its whole table, with production settings."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.contamination import benchmark_matches
from zoneflow.llm.exact_dedup import exact_duplicates
from zoneflow.llm.mixing import mix_sources, training_order
from zoneflow.llm.near_dedup import near_duplicates
from zoneflow.llm.near_vectors import near_vectors
from zoneflow.llm.packing import pack_documents
from zoneflow.llm.passages import drop_repeated_passages
from zoneflow.llm.sharding import shard_documents
from zoneflow.llm.tables import WorkFolder
from zoneflow.llm.token_files import read_token_files, write_token_files
from zoneflow.llm.tokens import encoder_factory
from zoneflow.llm.toxicity import held_out, score_toxicity, train_on_labels


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, for loaders that read one shard each."""
    sharded = shard_documents(_documents(spark, tables), WorkFolder(spark, "shards"), shards=24)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without passages of 13 words that an earlier document has."""
    cleaned = drop_repeated_passages(_documents(spark, tables))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Token files of all documents, read back: where each document lies and what it holds."""
    work = WorkFolder(spark, "token_files")
    files = write_token_files(_documents(spark, tables), work, encoder_factory(spark, _vocabulary("word_bpe_49k.json"), spaced=False))
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(_documents(spark, tables), WorkFolder(spark, "exact_copies"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from each document, in training order."""
    return training_order(mix_sources(_documents(spark, tables), WorkFolder(spark, "mixture")))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document in training sequences of 1024 tokens."""
    packed = pack_documents(_documents(spark, tables), encoder_factory(spark, _vocabulary("byte_bpe_50k.json"), spaced=True))
    return packed.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    return near_duplicates(_documents(spark, tables), WorkFolder(spark, "near_copies"), 3, Fraction(9, 10))


def near_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), WorkFolder(spark, "near_embeddings"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones."""
    docs = _documents(spark, tables)
    model = train_on_labels(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document is in passages of 10 words that test items have too."""
    items = spark.read.parquet(f"{tables}/benchmark.parquet")
    found = benchmark_matches(_documents(spark, tables), items, WorkFolder(spark, "contamination"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
