"""Chat records of tool use: calls joined to their results, ordered, checked and written as canonical JSON."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import saved

#: How Spark names the types that JSON Schema knows.
TYPES = {
    "string": "^STRING$",
    "integer": "^BIGINT$",
    "number": "^(BIGINT|DOUBLE|DECIMAL.*)$",
    "boolean": "^BOOLEAN$",
    "array": "^ARRAY<.*",
    "object": "^OBJECT<.*",
}
#: Groups that rows without an id are spread over.
SPREAD = 1024


def problem(name: Column, arguments: Column, schemas: Mapping[str, Mapping]) -> Column:
    """What is wrong with a call's arguments (a variant), or null.

    schemas gives each tool's properties with their types, and the required ones. Properties that a
    schema does not list are not allowed.
    """
    found = F.when(name.isNull() | ~name.isin(*schemas), "unknown tool").when(
        arguments.isNull() | ~F.schema_of_variant(arguments).rlike(TYPES["object"]), "arguments are no JSON object"
    )
    for tool, schema in schemas.items():
        mine = name == tool
        keys = F.coalesce(F.json_object_keys(F.to_json(arguments)), F.array().cast("array<string>"))
        for key in schema.get("required", ()):
            found = found.when(mine & ~F.array_contains(keys, key), f"missing {key}")
        for key, rule in schema["properties"].items():
            value = F.try_variant_get(arguments, f"$['{key}']", "variant")
            found = found.when(mine & F.array_contains(keys, key) & ~F.coalesce(F.schema_of_variant(value).rlike(TYPES[rule["type"]]), F.lit(False)), f"{key} is no {rule['type']}")
        found = found.when(mine & (F.size(F.array_except(keys, F.array(*map(F.lit, schema["properties"])))) > 0), "argument that the tool does not have")
    return found


def call_delays(needs: DataFrame) -> DataFrame:
    """(call_id, delay) of the calls that position alone does not put behind those they need; the others have delay 0.

    needs has call_id, needed_id and backward, which is true where the needed call does not come first by
    position. Only calls with such a need, and those that need them in turn, are looked at. Their delay is one more than the
    deepest call they need, and null for a call in a circle or behind one. There are as many passes as the
    longest chain of such calls, and each writes down only what it settles.
    """
    needs = saved(needs.distinct())
    late = saved(needs.where("backward").select("call_id").distinct())
    fresh = late
    while not fresh.isEmpty():
        behind = needs.join(fresh.select(F.col("call_id").alias("needed_id")), "needed_id", "semi").select("call_id").distinct()
        fresh = saved(behind.join(late, "call_id", "anti"))
        late = saved(late.unionByName(fresh)) if not fresh.isEmpty() else late
    schema, parts = late.withColumn("delay", F.lit(None).cast("int")), []
    rest = late
    inner = saved(needs.join(late, "call_id", "semi").join(late.select(F.col("call_id").alias("needed_id")), "needed_id", "semi"))
    while not rest.isEmpty():
        blocked = saved(inner.select("call_id").distinct())
        ready = saved(rest.join(blocked, "call_id", "anti").withColumn("delay", F.lit(len(parts) + 1)))
        if ready.isEmpty():
            parts.append(rest.withColumn("delay", F.lit(None).cast("int")))
            break
        parts.append(ready)
        rest = blocked
        inner = saved(inner.join(ready.select(F.col("call_id").alias("needed_id")), "needed_id", "anti"))
    return reduce(DataFrame.unionByName, parts, schema.limit(0))


def _keyed(rows: DataFrame, side: int, *order: str) -> DataFrame:
    """Adds key: conversation, id and place, 0 for the first row of an id. Later rows and those without an id have a place of their own on each side."""
    spread = F.when(F.col("call_id").isNull(), F.pmod(F.xxhash64("position", *order), F.lit(SPREAD))).otherwise(0)
    rows = rows.withColumn("spread", spread)
    nth = F.row_number().over(Window.partitionBy("conv_id", "call_id", "spread").orderBy(F.col("position").asc_nulls_last(), *order))
    place = F.when((nth == 1) & F.col("call_id").isNotNull(), 0).otherwise(side * (nth.cast("long") * SPREAD + F.col("spread")))
    return rows.withColumn("place", place).withColumn("key", F.struct("conv_id", "call_id", "place"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """(conv_id, call_id, delay, position, name, problem, n_results, record): one row for each call, with its result, and for each other result.

    calls has conv_id, call_id, position, name, arguments (JSON text) and needs (ids of the calls whose
    results it uses, or null); results has conv_id, call_id, position and content. Ids hold within a
    conversation. Sorting a conversation by delay and position puts every call behind those it needs: delay is 0 where
    position does so already, more for calls that need a later one, and null in a circle. Needed ids that no call has are ignored. record is the call with its result as JSON with sorted keys and no spaces.

    The first call of an id by position is linked to its first result. Every further call or result of the
    id is a row of its own with the problem "repeated id", and every one without an id has the problem
    "no id". Results without a call come back with the problem "no call", calls without a result with
    "no result" unless their arguments are at fault. n_results counts the results of an id in its first
    row, and is 0 in the others.
    """
    asked = saved(_keyed(calls.select("conv_id", "call_id", "position", "name", "arguments", "needs"), 1, "name", "arguments", "needs").drop("conv_id", "call_id", "place", "spread"))
    answered = _keyed(results.select("conv_id", "call_id", "position", "content"), -1, "content").select(
        "key", F.struct("position", "content").alias("answer"),
        F.when(F.col("place") == 0, F.count("*").over(Window.partitionBy("conv_id", "call_id", "spread"))).alias("n_results"),
    )
    needed = F.struct(F.col("key.conv_id").alias("conv_id"), F.col("need").alias("call_id"), F.lit(0).cast("long").alias("place"))
    needs = asked.select("key", "position", F.explode("needs").alias("need")).where("need is not null").select(F.col("key").alias("call_id"), needed.alias("needed_id"), "position")
    backward = ~F.coalesce(F.col("first") < F.col("position"), F.lit(False))
    delays = call_delays(needs.join(asked.select(F.col("key").alias("needed_id"), F.col("position").alias("first")), "needed_id").select("call_id", "needed_id", backward.alias("backward")))
    deep = delays.select(F.col("call_id").alias("key"), "delay", F.lit(True).alias("deep"))
    linked = asked.withColumn("asked", F.lit(True)).join(deep, "key", "left").join(answered, "key", "full")
    parsed = linked.withColumn("arguments", F.try_parse_json("arguments")).withColumn("call_id", F.col("key.call_id"))
    fault = F.when(F.col("call_id").isNull(), "no id").when(F.col("key.place") != 0, "repeated id").when(F.col("asked").isNull(), "no call").otherwise(
        F.coalesce(problem(F.col("name"), F.col("arguments"), schemas), F.when(F.col("deep") & F.col("delay").isNull(), "circular"), F.when(F.col("answer").isNull(), "no result"))
    )
    record = F.to_json(F.struct("arguments", "call_id", "name", F.col("answer.content").alias("result")))
    return parsed.select(
        "key.conv_id", "call_id", F.when(F.col("deep"), F.col("delay")).otherwise(F.when(F.col("asked"), 0)).alias("delay"),
        F.when(F.col("asked"), F.col("position")).otherwise(F.col("answer.position")).alias("position"), "name",
        fault.alias("problem"), F.coalesce("n_results", F.lit(0)).alias("n_results"), record.alias("record"),
    )
