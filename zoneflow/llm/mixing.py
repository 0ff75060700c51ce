"""Source mixing: how much of each source training sees, and when."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.tables import WorkFolder, running_totals

WORDS = r"[^\x20\x09-\x0D]+"
#: How a source's weight changes over training, by its place in the weights: (at the start, at the end), linear between.
SCHEDULES = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))


def source_targets(
    sizes: DataFrame, work: WorkFolder, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """For each source: its size, its place in code-point order (null last), target and the sizes before it.

    Sources take the weights in turn and share the given multiple of all sizes by
    weight. No target exceeds max_repeats times its source; what is over goes to the
    others by weight. All targets below their limit are then one level times their
    weight, and that level is found from totals along the sources' limits per weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1).cast("long"))
    ranked = work.keep(
        running_totals(work, sources, [F.col("source").isNull(), F.col("source")], ["one", "source_size"])
        .withColumnsRenamed({"before_one": "place", "before_source_size": "source_start"}).drop("one")
        .withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[(F.col("place") % len(weights)).cast("int")])
        .withColumn("limit", F.col("source_size") * max_repeats)
    )
    ratio = F.col("limit") / F.col("weight")
    filled = running_totals(work, ranked, [ratio, F.col("place")], ["limit", "weight"])
    wanted, weight = ranked.agg(F.sum("source_size") * share, F.sum("weight")).first()
    level = (F.lit(wanted) - F.col("before_limit")) / (F.lit(weight) - F.col("before_weight"))
    level = filled.agg(F.max(F.when(level <= ratio, level))).first()[0]
    target = F.col("limit") if level is None else F.least(F.col("limit"), F.col("weight") * level)
    return ranked.withColumn("target", target).drop("limit", "weight")


def _time_of(demand: Column, place: Column) -> Column:
    """When a source's demand reaches a share of its target, as a share of training.

    A weight that runs from a to b has the integral a t + (b - a) t^2 / 2, which is solved for t.
    """
    start, end = (F.array(*[F.lit(s[i]) for s in SCHEDULES])[(place % len(SCHEDULES)).cast("int")] for i in (0, 1))
    area, slope = (start + end) / 2 * demand, end - start
    return 2 * area / (start + F.sqrt(F.greatest(start * start + 2 * slope * area, F.lit(0.0))))


def mix_sources(
    docs: DataFrame, work: WorkFolder, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: float = 2.0, seed: int = 17,
    carried: Sequence[str] = (),
) -> DataFrame:
    """For each document: doc_id, the carried columns, size, source_size, target, taken and passes.

    Size is the number of words. A source's documents stand in a random but repeatable
    order; the mix reads them from the start, again and again, until the source's target
    is reached, and stops inside a document if need be. passes lists each reading of the
    document as (words, position), where position between 0 and 1 is the time in training
    at which the source's demand under its weight schedule reaches the document. Texts
    that are null or blank have size 0 and no passes. An empty table gives an empty result.
    """
    place = F.xxhash64("doc_id", F.lit(seed))
    sizes = docs.select("doc_id", *carried, "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
    ordered = work.keep(
        running_totals(work, sizes, [F.col("source").isNull(), F.col("source"), place, F.col("doc_id")], ["size"])
    )
    targets = source_targets(ordered, work, weights, share, max_repeats).withColumnRenamed("source", "_source")
    joined = ordered.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    before = F.col("before_size") - F.col("source_start")
    whole = F.round("target").cast("long")
    laps = F.transform(
        F.sequence(F.lit(0), F.lit(int(-(-max_repeats // 1)) - 1)),
        lambda lap: F.struct(
            F.least(F.greatest(whole - lap * F.col("source_size") - before, F.lit(0)), F.col("size")).alias("words"),
            _time_of((lap * F.col("source_size") + before) / F.greatest(whole, F.lit(1)), F.col("place")).alias("position"),
        ),
    )
    passes = F.filter(laps, lambda x: x["words"] > 0)
    return joined.select(
        "doc_id", *carried, "size", "source_size", "target",
        F.aggregate(passes, F.lit(0).cast("long"), lambda s, x: s + x["words"]).alias("taken"),
        passes.alias("passes"),
    )


def training_order(mixed: DataFrame) -> DataFrame:
    """Documents by the time of their first reading; unread ones come last."""
    first = F.coalesce(F.get("passes", F.lit(0))["position"], F.lit(2.0))
    return mixed.repartitionByRange(first, F.col("doc_id")).sortWithinPartitions(first, F.col("doc_id"))


def mixed_documents(docs: DataFrame, work: WorkFolder, **options) -> DataFrame:
    """The documents in training order, once for each pass that takes at least half of their words."""
    # A doc_id may be missing or repeat, so rows are numbered; they are stored because numbers change when rows are computed again.
    rows = work.keep(docs.withColumn("_row", F.monotonically_increasing_id()))
    mixed = mix_sources(rows, work, **options, carried=["_row"]).select("_row", F.explode("passes").alias("_pass"), "size")
    taken = mixed.where(F.col("_pass.words") * 2 >= F.col("size")).select("_row", F.col("_pass.position").alias("_position")).hint("shuffle_hash")
    read = rows.join(taken, "_row").drop("_row")
    return read.repartitionByRange("_position", "doc_id").sortWithinPartitions("_position", "doc_id").drop("_position")
