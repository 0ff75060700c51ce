"""Chat transcripts with tool calls: linked, ordered, checked and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.tables import WorkFolder, running_totals, with_groups

#: JSON types that a parameter may ask for, and the types that values turn out to have.
TYPES = {
    "string": ["STRING"], "integer": ["BIGINT"], "number": ["BIGINT", "DOUBLE", "DECIMAL"], "boolean": ["BOOLEAN"],
    "array": ["ARRAY"], "object": ["OBJECT"],
}


def call_levels(calls: DataFrame, work: WorkFolder) -> DataFrame:
    """For each conv and call_id its level: 0 without an existing predecessor, else one more than its predecessor's.

    A call names the call whose result it needs in after; of several names the smallest
    counts. Every round doubles the distance that calls look back, so a chain of 1,000 calls
    takes ten rounds. Calls that wait for each other never reach an end: their level is null.
    """
    named = work.keep(calls.where("call_id IS NOT NULL").groupBy("conv", "call_id").agg(F.min("after").alias("after")))
    known = named.select("conv", F.col("call_id").alias("after"), F.lit(1).alias("level"))
    steps = work.keep(named.join(known, ["conv", "after"], "left").select(
        "conv", "call_id", F.when(F.col("level") == 1, F.col("after")).alias("after"), F.coalesce("level", F.lit(0)).cast("long").alias("level")))
    longest = steps.groupBy("conv").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach < longest and not steps.where("after IS NOT NULL").isEmpty():
        further = steps.select("conv", F.col("call_id").alias("after"), F.col("after").alias("next"), F.col("level").alias("more"))
        walked = steps.where("after IS NOT NULL").join(further, ["conv", "after"]).select(
            "conv", "call_id", F.col("next").alias("after"), (F.col("level") + F.col("more")).alias("level"))
        steps, reach = work.keep(steps.where("after IS NULL").union(walked)), reach * 2
    return steps.select("conv", "call_id", F.when(F.col("after").isNull(), F.col("level")).alias("level"))


def _argument_errors() -> Column:
    """What is wrong with a call's arguments under its tool's parameters."""

    def error(parameter: Column) -> Column:
        value = F.try_element_at("given", parameter["name"])
        accepted = F.create_map(*[F.lit(x) for name, kinds in TYPES.items() for x in (name, "|".join(kinds))])
        kinds = F.try_element_at(accepted, parameter["type"])
        kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
        return (
            F.when(value.isNull() & parameter["required"], F.concat(F.lit("missing "), parameter["name"]))
            .when(value.isNotNull() & kinds.isNull(), F.concat(F.lit("unknown type of "), parameter["name"]))
            .when(value.isNotNull() & ~F.contains(kinds, kind), F.concat(F.lit("wrong type of "), parameter["name"]))
        )

    names = F.transform("parameters", lambda p: p["name"])
    extra = F.transform(F.array_except(F.map_keys("given"), names), lambda n: F.concat(F.lit("unknown "), n))
    return (
        F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("given").isNull(), F.array(F.lit("arguments are not an object")))
        .otherwise(F.array_sort(F.concat(F.filter(F.transform("parameters", error), lambda e: e.isNotNull()), extra)))
    )


def canonical(json: Column) -> Column:
    """JSON text with sorted keys and no spaces; null where it isn't JSON."""
    return F.to_json(F.try_parse_json(json))


def _conversation() -> Column:
    """Text that tells conversations apart, a missing conv_id included."""
    return F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conv")


def link_tool_calls(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame, work: WorkFolder) -> DataFrame:
    """One row for each entry of each conversation: conv_id, position, role, call_id, errors and message.

    messages has conv_id, turn, role, text; calls has conv_id, turn, call_id, after, name,
    arguments (JSON text); results has conv_id, call_id, content; tools has name and parameters
    (an array of name, type, required). Further columns are ignored. Entries stand in the order
    of their turns; within a turn the message comes first, then calls after the calls that they
    need, each followed by its results. position counts from 0 in each conversation, and message
    is canonical JSON.

    Identifiers count within their conversation, so others may use the same ones. If several
    turns of one conversation share an identifier, each of those calls gets its results.

    errors lists missing, unknown and wrongly typed arguments, arguments whose parameter has a
    type not in TYPES, a missing identifier, a missing result, and calls that wait for each other
    (they come last in their turn). Results without a call are left out. Of several tools with one
    name, the one with the smallest parameters counts. Null texts are written as empty, rows
    without conv_id form a conversation, repeated rows stay repeated, and empty tables give an
    empty result.
    """
    calls = calls.select(_conversation(), "conv_id", "turn", "call_id", "after", "name", "arguments")
    results = results.select(_conversation(), "call_id", "content")
    tools = tools.groupBy("name").agg(F.min("parameters").alias("parameters"))
    # A call without an identifier stands one level after the call that it needs.
    levels = call_levels(calls, work).select("conv", F.col("call_id").alias("at"), "level", F.lit(True).alias("found"))
    linked = calls.withColumn("at", F.coalesce("call_id", "after")).join(levels, ["conv", "at"], "left").join(tools, "name", "left")
    level = F.when(F.col("found"), F.col("level") + F.col("call_id").isNull().cast("int")).otherwise(0)
    linked = linked.withColumn("level", level).withColumn("given", F.try_variant_get(F.try_parse_json("arguments"), "$", "map<string,variant>"))
    answered = results.groupBy("conv", "call_id").agg(F.count("*").alias("answers"))

    def fault(condition: Column, name: str) -> Column:
        return F.when(condition, F.array(F.lit(name))).otherwise(F.array().cast("array<string>"))

    linked = work.keep(linked.join(answered, ["conv", "call_id"], "left").select(
        "conv", "conv_id", "turn", "call_id", "name", "arguments", F.coalesce("level", F.lit(2**31 - 1)).alias("level"),
        F.concat(
            _argument_errors(), fault(F.col("call_id").isNull(), "no identifier"),
            fault(F.col("answers").isNull(), "no result"), fault(F.col("level").isNull(), "circular order"),
        ).alias("errors"),
    ))
    none = F.array().cast("array<string>")
    said = messages.select(
        _conversation(), "conv_id", "turn", F.lit(-1).cast("long").alias("level"), F.lit("").alias("call_id"), F.lit(0).alias("part"), "role", none.alias("errors"),
        F.to_json(F.struct(F.coalesce("text", F.lit("")).alias("content"), "role")).alias("message"),
    )
    arguments = F.coalesce(canonical(F.col("arguments")), F.to_json(F.struct(F.col("arguments").alias("unparsed"))))
    asked = linked.select(
        "conv", "conv_id", "turn", "level", "call_id", F.lit(1).alias("part"), F.lit("assistant").alias("role"), "errors",
        canonical(F.concat(F.lit('{"arguments":'), arguments, F.lit(',"call":'), F.to_json(F.struct("call_id", "name")), F.lit(',"role":"assistant"}'))).alias("message"),
    )
    replied = results.join(linked.select("conv", "conv_id", "turn", "level", "call_id").distinct(), ["conv", "call_id"]).select(
        "conv", "conv_id", "turn", "level", "call_id", F.lit(2).alias("part"), F.lit("tool").alias("role"), none.alias("errors"),
        F.to_json(F.struct("call_id", F.coalesce("content", F.lit("")).alias("content"), F.lit("tool").alias("role"))).alias("message"),
    )
    entries = said.unionByName(asked).unionByName(replied).withColumn("one", F.lit(1).cast("long"))
    order = [F.col(c) for c in ("conv", "turn", "level", "call_id", "part", "message")]
    placed = work.keep(running_totals(work, entries, order, ["one"]))
    # Conversations lie side by side in the order, so a position is the distance from the first entry.
    starts = placed.groupBy("conv").agg(F.min("before_one").alias("first"), F.count("*").alias("group_size"))
    return with_groups(placed, work.keep(starts), ["conv"], placed.count()).select(
        "conv_id", (F.col("before_one") - F.col("first")).alias("position"), "role", "call_id", "errors", "message"
    )
