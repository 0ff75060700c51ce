"""Shards of near-equal bytes: a k-d tree over document metadata."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.tables import WorkFolder

#: Bytes counted for each document besides its text.
ROW_BYTES = 8
#: A coordinate has a slot for its metadata value and, below it, a position by the document's hash.
SLOTS, PLACES = 1 << 16, 1 << 28
#: Bins of a weighted histogram, and how often the bin that holds the median is divided again.
BINS, ROUNDS = 8192, 3


def _coordinate(slot: Column, salt: int) -> Column:
    """Equal metadata values are spread by a hash, so that any cut can divide them."""
    place = F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(PLACES))
    return F.pmod(slot, F.lit(SLOTS)).cast("long") * PLACES + place


def _cuts(points: DataFrame, nodes: DataFrame) -> DataFrame:
    """The widest dimension of each node and the value that divides its bytes as its shards are divided."""
    extents = points.groupBy("node").agg(
        F.sum("size").alias("total"),
        F.array(*[F.min(F.col("at")[d]) for d in range(3)]).alias("low"),
        F.array(*[F.max(F.col("at")[d]) for d in range(3)]).alias("high"),
    )
    widths = F.zip_with("high", "low", lambda h, l: h - l)
    found = extents.join(F.broadcast(nodes.where("shards > 1")), "node").withColumn(
        "axis", (F.array_position(widths, F.array_max(widths)) - 1).cast("int")
    )
    found = found.select(
        "node",
        "axis",
        (F.col("total") * F.floor(F.col("shards") / 2) / F.col("shards")).alias("wanted"),
        F.col("low")[F.col("axis")].alias("start"),
        (F.floor((F.col("high")[F.col("axis")] - F.col("low")[F.col("axis")]) / BINS) + 1).alias("step"),
    )
    state = ["node", "axis", "wanted", "start", "step"]
    upto = Window.partitionBy("node").orderBy("bin")
    for _ in range(ROUNDS):
        weights = (
            points.join(F.broadcast(found.select(*state)), "node")
            .withColumn("bin", F.floor((F.col("at")[F.col("axis")] - F.col("start")) / F.col("step")))
            .where(F.col("bin").between(0, BINS - 1))
            .groupBy(*state, "bin")
            .agg(F.sum("size").alias("inside"))
            .withColumn("before", F.sum("inside").over(upto) - F.col("inside"))
        )
        chosen = weights.where("before < wanted").groupBy("node").agg(F.max_by(F.struct(*weights.columns), "bin").alias("b"))
        found = chosen.select(
            "node",
            "b.axis",
            (F.col("b.wanted") - F.col("b.before")).alias("wanted"),
            (F.col("b.start") + F.col("b.bin") * F.col("b.step")).alias("start"),
            F.ceil(F.col("b.step") / BINS).alias("step"),
            "b.inside",
            F.col("b.step").alias("wide"),
        )
    nearer_after = F.col("wanted") * 2 >= F.col("inside")
    return found.select("node", "axis", (F.col("start") + F.when(nearer_after, F.col("wide")).otherwise(0)).alias("cut"))


def shard_documents(docs: DataFrame, work: WorkFolder, shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """For each document: doc_id, size, text_crc32, shard and slot; shards hold near-equal bytes.

    The table is divided in two at the weighted median of the metadata dimension that
    is widest there (source, language or length), and each part again, until every part
    is one shard: as many shards as given, or as target_bytes asks for. Slots count from
    0 within a shard. A null text has no bytes, null metadata is a value of its own, and
    repeated rows go together. An empty table gives an empty result.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long")
    points = work.keep(
        docs.select(
            "doc_id",
            size.alias("size"),
            F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
            F.array(
                _coordinate(F.xxhash64("source"), 1),
                _coordinate(F.xxhash64("lang"), 2),
                _coordinate(F.floor(F.log2(size) * (SLOTS // 64)), 3),
            ).alias("at"),
        )
    )
    rows, total = points.agg(F.count("*"), F.sum("size")).first()
    shards = shards or max(1, math.ceil((total or 0) / target_bytes))
    spark = docs.sparkSession
    nodes = spark.range(1).select(F.lit(0).cast("long").alias("node"), F.lit(shards).alias("shards"), F.lit(0).alias("first"))
    placed = points.withColumn("node", F.lit(0).cast("long"))
    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        cuts = work.keep(_cuts(placed, nodes))
        # One row for each part of the table: never more than there are shards.
        placed = placed.join(F.broadcast(cuts), "node", "left").withColumn(
            "node", F.col("node") * 2 + F.coalesce((F.col("at")[F.col("axis")] >= F.col("cut")).cast("long"), F.lit(0))
        ).drop("axis", "cut")
        left = F.floor(F.col("shards") / 2).cast("int")
        halves = F.when(
            F.col("shards") > 1,
            F.array(
                F.struct((F.col("node") * 2).alias("node"), left.alias("shards"), F.col("first")),
                F.struct((F.col("node") * 2 + 1).alias("node"), (F.col("shards") - left).alias("shards"), (F.col("first") + left).alias("first")),
            ),
        ).otherwise(F.array(F.struct((F.col("node") * 2).alias("node"), F.col("shards"), F.col("first"))))
        nodes = nodes.select(F.inline(halves))
    chunks = max(1, rows // shards // 200_000)
    sharded = work.keep(
        placed.join(F.broadcast(nodes), "node").select(
            "doc_id", "size", "text_crc32", F.col("first").alias("shard"),
            F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"),
        )
    )
    earlier = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sharded.groupBy("shard", "chunk").count().withColumn("start", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    number = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32")) - 1
    return sharded.withColumn("number", number).join(starts, ["shard", "chunk"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("number")).alias("slot")
    )
