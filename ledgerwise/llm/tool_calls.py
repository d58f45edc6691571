"""Chat formatting: link tool calls with their results, in dependency order, as canonical JSON.

Calls and results meet in a join on the call's id. A call may need the result of
an earlier call; its depth is the number of calls it waits for in a row. Depths
come from pointer doubling: each round doubles how far a call can see, so a
conversation with a chain of thousands of calls takes a dozen rounds. Arguments
are checked against the tool's parameters. All of it is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.session import staged

# How each parameter type appears as the type of a parsed JSON value.
JSON_TYPES = {"string": "^STRING", "integer": "^BIGINT", "number": "^(BIGINT|DECIMAL|DOUBLE)",
              "boolean": "^BOOLEAN", "object": "^OBJECT", "array": "^ARRAY"}


def call_depths(calls: DataFrame) -> DataFrame:
    """``(call_id, depth)``: how many calls in a row precede each of ``calls(call_id, after)``.

    ``after`` names the call whose result is needed, or is null. Calls that wait for
    a call that isn't there count from 0; calls in a circle, or behind one, get null.
    """
    known = calls.select(F.col("call_id").alias("_known"))
    chain = staged(calls.join(known, F.col("after") == F.col("_known"), "left")
                   .select("call_id", F.col("_known").alias("up"), F.when(F.col("_known").isNotNull(), 1).otherwise(0)
                           .cast("long").alias("depth")), "chain")
    rounds = chain.count().bit_length() + 1
    while rounds and not chain.where("up is not null").isEmpty():
        further = chain.select(F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        chain = staged(chain.join(further, "up", "left")
                       .select("call_id", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")),
                       "chain")
        rounds -= 1
    return chain.select("call_id", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))


def _argument_problems() -> Column:
    accepts = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    given = F.expr("map_keys(given)")
    kind = lambda p: F.schema_of_variant(F.element_at("given", p["parameter"]))
    missing = F.transform(F.filter("parameters", lambda p: p["required"] & ~F.array_contains(given, p["parameter"])),
                          lambda p: F.concat(F.lit("missing: "), p["parameter"]))
    wrong = F.transform(F.filter("parameters", lambda p: F.array_contains(given, p["parameter"])
                                 & ~F.coalesce(F.rlike(kind(p), F.element_at(accepts, p["type"])), F.lit(False))),
                        lambda p: F.concat(F.lit("wrong type: "), p["parameter"]))
    unknown = F.transform(F.filter(given, lambda k: ~F.exists("parameters", lambda p: p["parameter"] == k)),
                          lambda k: F.concat(F.lit("unknown: "), k))
    return (F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
            .when(F.col("given").isNull(), F.array(F.lit("arguments are no JSON object")))
            .otherwise(F.array_sort(F.concat(missing, wrong, unknown))))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call id: its conversation, place, problems and canonical JSON.

    ``calls``: ``conv_id``, ``turn``, ``call_id``, ``after``, ``tool``, ``arguments`` (JSON text).
    ``results``: ``call_id``, ``content``. ``schemas``: ``tool``, ``parameter``, ``type`` (string,
    integer, number, boolean, object or array), ``required``.

    Sorting a conversation by ``depth``, ``turn`` and ``call_id`` puts every call behind
    the one it needs; ``depth`` is null in circles. ``problems`` is empty for valid
    arguments. ``message`` holds call and result as JSON with sorted keys and no
    spare white space; arguments that aren't JSON stay a string. Of rows that
    repeat a call id the smallest counts; null ids are left out. A call without a
    result has ``answered`` false; results of unknown calls go nowhere.
    """
    fields = ["conv_id", "turn", "after", "tool", "arguments"]
    calls = (calls.where("call_id is not null").groupBy("call_id").agg(F.min(F.struct(*fields)).alias("_"))
             .select("call_id", "_.*"))
    calls = staged(calls, "calls")
    contents = (results.where("call_id is not null").groupBy("call_id")
                .agg(F.min("content").alias("content"), F.lit(True).alias("answered")))
    parameters = schemas.groupBy("tool").agg(F.collect_set(F.struct(
        "parameter", "type", F.coalesce("required", F.lit(False)).alias("required"))).alias("parameters"))
    linked = (calls.join(contents, "call_id", "left").join(call_depths(calls.select("call_id", "after")), "call_id")
              .join(staged(parameters, "parameters"), "tool", "left")
              .withColumn("parsed", F.try_parse_json("arguments"))
              .withColumn("given", F.try_variant_get("parsed", "$", "map<string, variant>")))
    message = F.to_json(F.struct(
        F.coalesce("parsed", F.to_variant_object(F.struct(F.col("arguments").alias("text")))).alias("arguments"),
        "call_id", "content", "tool"))
    return linked.select("conv_id", "turn", "call_id", "after", "depth", F.coalesce("answered", F.lit(False)).alias("answered"),
                         _argument_problems().alias("problems"), message.alias("message"))
