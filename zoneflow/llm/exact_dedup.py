"""Exact duplicates: sorted runs of digests, merged in a tree of rounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.tables import WorkFolder, with_groups

#: Runs merged into one in each round.
FAN_IN = 16


def merge_runs(runs: DataFrame, n_runs: int, keep_largest: bool = True) -> DataFrame:
    """One row for each digest: keep_id and group_size, from rows (digest, length, run, doc_id).

    In each round FAN_IN neighbouring runs are merged and only one identifier for each
    digest survives, so a text copied into every partition meets at most FAN_IN entries
    in any task. Digests count as equal only with equal text lengths.
    """
    best = F.max if keep_largest else F.min
    merged = runs.groupBy("digest", "length", "run").agg(best("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    while n_runs > 1:
        n_runs = -(-n_runs // FAN_IN)
        merged = merged.withColumn("run", F.floor(F.col("run") / FAN_IN)).groupBy("digest", "length", "run").agg(
            best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )
    return merged.drop("run")


def _digest(text: Column) -> tuple[Column, Column]:
    """What stands for a text: its SHA-256 and its length in bytes; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.unhex(F.sha2(text, 256)), F.octet_length(text)


def _marked(docs: DataFrame, work: WorkFolder, keep_largest: bool) -> DataFrame:
    """For each document: doc_id, digest, length, keep_id and group_size."""
    digest, length = _digest(F.col("text"))
    digests = docs.select("doc_id", digest.alias("digest"), length.alias("length"), F.spark_partition_id().alias("run"))
    runs = work.keep(digests.sortWithinPartitions("digest"))
    seen = runs.agg(F.max("run"), F.count("*")).first()
    groups = work.keep(merge_runs(runs, (seen[0] or 0) + 1, keep_largest))
    return with_groups(runs.drop("run"), groups, ["digest", "length"], seen[1])


def exact_duplicates(docs: DataFrame, work: WorkFolder, keep_largest: bool = True) -> DataFrame:
    """For each document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when their bytes are; a null text counts as empty. Of equal texts
    the document with the largest doc_id stays (or the smallest). A document without
    doc_id stays only where no equal text has one. Rows that repeat a doc_id with the
    same text are marked alike; ``drop_exact_duplicates`` leaves one of them. An empty
    table gives an empty result.
    """
    return _marked(docs, work, keep_largest).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, work: WorkFolder, keep_largest: bool = True) -> DataFrame:
    """The documents with one row for each distinct text, all columns unchanged."""
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    found = work.keep(_marked(docs, work, keep_largest).select("doc_id", "digest", "length", stays.alias("kept")))
    # A doc_id may be missing or repeat with other texts, so a row is known by its text as well.
    # A hash join builds on these keys alone, so that texts are moved once and never sorted.
    losers = found.where(~F.col("kept")).select(F.col("doc_id").alias("_loser"), F.col("digest").alias("_lost"), F.col("length").alias("_size"))
    losers = losers.distinct().hint("shuffle_hash")
    digest, length = _digest(F.col("text"))
    known = docs.withColumns({"_digest": digest, "_length": length})
    same = known["doc_id"].eqNullSafe(losers["_loser"]) & (known["_digest"] == losers["_lost"]) & (known["_length"] == losers["_size"])
    left = known.join(losers, same, "left_anti")
    repeated = found.where("kept").groupBy("digest", "length").count().where("count > 1")
    return (left if repeated.isEmpty() else left.dropDuplicates(["_digest", "_length"])).drop("_digest", "_length")
