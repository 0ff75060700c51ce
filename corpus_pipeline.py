"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from zoneflow.llm.exact_dedup import drop_exact_duplicates
from zoneflow.llm.mixing import mixed_documents
from zoneflow.llm.near_dedup import drop_near_duplicates
from zoneflow.llm.packing import pack_documents
from zoneflow.llm.tables import WorkFolder
from zoneflow.llm.tokens import encoder_factory
from zoneflow.llm.toxicity import drop_toxic, train_on_labels


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learnt from the labelled ones does not hold for toxic."""
    return drop_toxic(docs, train_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_exact_duplicates(docs, WorkFolder(spark, "remove_exact_copies"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs, WorkFolder(spark, "remove_near_copies"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often and in the order in which training reads them."""
    return mixed_documents(docs, WorkFolder(spark, "mix"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their ids and places in sequences of 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, encoder_factory(spark, vocabulary, spaced=True))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each is stored before the next reads it."""
    docs, work = spark.read.parquet(f"{sf_dir}/documents.parquet"), WorkFolder(spark, "corpus")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir))
    return docs
