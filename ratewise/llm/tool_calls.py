"""Link tool calls of conversations with their results and check their arguments.

Calls and results that share a conversation and a call id meet in order of occurrence: ids may
come again in later turns.  A result always follows its call, so (turn of the call, place in the
turn, call before result) is a topological order of all events, and no conversation has to be
gathered to number them.  Built from Spark's own functions only.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What schema_of_variant says of values of each JSON Schema type.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(?:BIGINT|DECIMAL.*|DOUBLE)",
              "boolean": "BOOLEAN", "object": "OBJECT.*", "array": "ARRAY.*", "null": "VOID"}


def canonical_json(text: Column) -> Column:
    """JSON with sorted keys and no spaces; null if it is no JSON."""
    return F.to_json(F.try_parse_json(text))
RULE = ("path string, label string, types string, choices array<string>, required array<string>, "
        "listed array<string>, item_types string, item_choices array<string>")


def _types(schema: dict) -> str:
    named = schema.get("type", [])
    return "|".join(JSON_TYPES[t] for t in ([named] if isinstance(named, str) else named)) or ".*"


def _choices(schema: dict) -> list[str] | None:
    """Allowed values as canonical JSON."""
    if "enum" in schema:
        return [json.dumps(v, sort_keys=True, separators=(",", ":"), ensure_ascii=False) for v in schema["enum"]]


def schema_rules(schema: dict, path: str = "$", label: str = "") -> list[tuple]:
    """A schema as flat rules, one for each object and property, outer ones first."""
    properties, items = schema.get("properties", {}), schema.get("items", {})
    rules = [(path, label, _types(schema), _choices(schema), schema.get("required", []),
              list(properties) if schema.get("additionalProperties") is False else None,
              _types(items), _choices(items))]
    for name, inner in properties.items():
        rules += schema_rules(inner, f"{path}['{name}']", f"{label}.{name}" if label else name)
    return rules


def _faults(rule: Column, arguments: Column) -> Column:
    """What a value breaks of the rule for its place; nothing if the value isn't given."""
    value = F.try_variant_get(arguments, rule["path"], "variant")
    kind, text = F.schema_of_variant(value), F.to_json(value)

    def fits(kind: Column, text: Column, types: str, choices: str) -> Column:
        return (F.rlike(kind, F.concat(F.lit("^(?:"), rule[types], F.lit(")$")))
                & (rule[choices].isNull() | F.array_contains(F.coalesce(rule[choices], F.array()), text)))

    items = F.from_json(F.when(kind.startswith("ARRAY"), text), "array<variant>")
    wrong = (~fits(kind, text, "types", "choices") | F.coalesce(F.exists(items, lambda i: ~fits(
        F.schema_of_variant(i), F.to_json(i), "item_types", "item_choices")), F.lit(False)))
    names = F.map_keys(F.from_json(F.when(kind.startswith("OBJECT"), text), "map<string,variant>"))
    inner = lambda fault, some: F.transform(F.coalesce(some, F.array().cast("array<string>")), lambda n: F.concat(
        F.lit(fault), F.when(rule["label"] == "", "").otherwise(F.concat(rule["label"], F.lit("."))), n))
    return F.when(value.isNull(), F.array().cast("array<string>")).otherwise(F.concat(
        F.when(wrong, F.array(F.concat(F.lit("wrong: "), rule["label"]))).otherwise(F.array().cast("array<string>")),
        inner("missing: ", F.array_except(rule["required"], names)),
        inner("not listed: ", F.when(rule["listed"].isNotNull(), F.array_except(names, rule["listed"])))))


def _in_pairs(events: DataFrame) -> DataFrame:
    """Events that share ``conv_id`` and ``call_id``, each ``call`` in a row with its ``result``."""
    is_call = F.col("call").isNotNull()
    turn = F.coalesce("call.position.turn", "result.turn")
    # Without a turn, calls count as first and results as last.
    when = F.when(turn.isNotNull(), 1).when(is_call, 0).otherwise(2)
    so_far = (Window.partitionBy("conv_id", "call_id").orderBy(when, turn, is_call.desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    asked = F.last(F.when(is_call, F.struct(turn.alias("turn"))), ignorenulls=True).over(so_far)
    nth = F.row_number().over(Window.partitionBy("conv_id", "call_id", "asked", is_call)
                              .orderBy(when, turn, "call", "result"))
    return (events.withColumn("asked", asked).withColumn("nth", nth)
            .groupBy("conv_id", "call_id", "asked", "nth")
            .agg(F.first("call", ignorenulls=True).alias("call"),
                 F.first("result", ignorenulls=True).alias("result"))
            .select("conv_id", "call_id", "call", "result"))


def link_tool_calls(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """A row per call, with its result, and per unmatched result, with its place, faults and canonical JSON.

    ``messages`` has ``conv_id``, ``turn``, ``text``, ``tool_calls`` (array of structs ``id``,
    ``name``, ``arguments`` as JSON text) and ``tool_call_id`` (set on results).  ``tools``
    maps a tool's name to the JSON Schema of its arguments.

    ``status`` is ``linked``, ``no_result`` or ``no_call``; ``position`` sorts the rows of a
    conversation topologically.  A result belongs to the latest turn before it that made calls
    with its id; where that turn repeats the id, the first result is the first call's, and so
    on.  Calls and results left over have no partner.  Null ids of calls or conversations link
    nothing, and messages without a ``tool_call_id`` are no results.  Unknown tools and
    arguments that are no JSON object are faults.

    Of JSON Schema, ``type``, ``enum``, ``required``, ``additionalProperties: false`` and
    ``properties`` at any depth are checked, and ``type`` and ``enum`` of an array's ``items``;
    other keywords are not.  Arguments that a schema doesn't list are allowed by default.
    """
    spark = messages.sparkSession
    schemas = F.broadcast(spark.createDataFrame(
        [(name, schema_rules(schema)) for name, schema in tools.items()], f"name string, rules array<struct<{RULE}>>"))
    calls = (messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call"))
             .select("conv_id", F.col("call.id").alias("call_id"), F.struct(
                 F.struct("turn", "place").alias("position"), "call.name", "call.arguments").alias("call")))
    results = messages.where("tool_call_id is not null").select(
        "conv_id", F.col("tool_call_id").alias("call_id"), F.struct("turn", "text").alias("result"))
    events = calls.unionByName(results, allowMissingColumns=True)
    has_ids = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    linked = (_in_pairs(events.where(has_ids)).union(events.where(~has_ids))
              .select("conv_id", "call_id", "call.*", "result"))

    is_object = F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False))
    faults = (F.when(F.col("position").isNull(), F.array().cast("array<string>"))
              .when(F.col("rules").isNull(), F.array(F.lit("unknown tool")))
              .when(~is_object, F.array(F.lit("arguments are no JSON object")))
              .otherwise(F.flatten(F.transform("rules", lambda rule: _faults(rule, F.col("parsed"))))))
    return (linked.join(schemas, "name", "left").withColumn("parsed", F.try_parse_json("arguments")).select(
        "conv_id", "call_id",
        F.when(F.col("position").isNull(), "no_call").when(F.col("result").isNull(), "no_result")
        .otherwise("linked").alias("status"),
        F.coalesce("position", F.struct(F.col("result.turn").alias("turn"), F.lit(-1).alias("place")))
        .alias("position"),
        faults.alias("faults"),
        canonical_json(F.to_json(F.struct(
            F.col("call_id").alias("id"), "name",
            F.coalesce(canonical_json(F.col("arguments")), "arguments").alias("arguments"),
            F.col("result.text").alias("result")))).alias("json")))
