"""Link tool calls of chats to their results, order and validate them, and write canonical JSON.

Everything is a join or a built-in expression. JSON values are VARIANT, whose
text form has sorted keys and no white space, so equal arguments give equal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.storage import stored
from airlake.operators.sizing import small_side

CALL = ["conv_id", "call_id"]

# JSON types by what Spark calls a VARIANT value's type.
_TYPES = {"string": "STRING", "boolean": "BOOLEAN", "integer": r"BIGINT|DECIMAL\(\d+,0\)", "number": r"BIGINT|DECIMAL.*|DOUBLE|FLOAT",
          "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID"}


def levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 for calls that wait for none, else one more than the latest call they wait for.

    Names of calls that do not exist are ignored. Calls that wait for each other in a circle, or
    for such calls, have no level and no row. A round resolves one level, so
    rounds grow with the longest chain of calls, not with the chats.
    """
    names = calls.select(*CALL).distinct()
    waits = (calls.select(*CALL, F.explode("after").alias("needs")).distinct()
             .join(names.select("conv_id", F.col("call_id").alias("needs")), ["conv_id", "needs"], "left_semi"))
    waits = stored(waits, "waits")
    done = stored(names.join(waits, CALL, "left_anti").withColumn("level", F.lit(0)), "levels")
    while True:
        ready = (waits.join(done, CALL, "left_anti")
                 .join(done.select("conv_id", F.col("call_id").alias("needs"), "level"), ["conv_id", "needs"], "left")
                 .groupBy(*CALL).agg(F.count("*").alias("all"), F.count("level").alias("known"), F.max("level").alias("last"))
                 .where("all = known").select(*CALL, (F.col("last") + 1).alias("level")))
        ready = stored(ready, "levels")
        if ready.isEmpty():
            return done
        done = done.union(ready)


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments (VARIANT), by its tool's ``parameters`` (name, type, required)."""
    given = F.try_variant_get(arguments, "$", "map<string,variant>")

    def check(p: Column) -> Column:
        kind = F.schema_of_variant(F.get(F.filter(F.map_values(F.map_filter(given, lambda k, v: k == p["parameter"])), lambda v: v.isNotNull()), F.lit(0)))
        pattern = F.element_at(F.create_map(*[F.lit(x) for kv in _TYPES.items() for x in kv]), p["type"])
        return (F.when(~F.map_contains_key(given, p["parameter"]), F.when(p["required"], F.concat(F.lit("missing "), p["parameter"])))
                .when(~F.regexp_like(kind, F.concat(F.lit("^("), pattern, F.lit(")$"))), F.concat(F.lit("no "), p["type"], F.lit(": "), p["parameter"])))

    unknown = F.array_except(F.map_keys(given), F.transform(parameters, lambda p: p["parameter"]))
    return (F.when(arguments.isNull(), F.array(F.lit("arguments are not JSON")))
            .when(given.isNull(), F.array(F.lit("arguments are not an object")))
            .when(parameters.isNull(), F.array(F.lit("unknown tool")))
            .otherwise(F.array_sort(F.concat(F.filter(F.transform(parameters, check), lambda e: e.isNotNull()),
                                             F.transform(unknown, lambda k: F.concat(F.lit("unexpected "), k))))))


def link_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """Every call with its result, its place in the order of work, its errors and its canonical JSON.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON text), after (call_ids it waits for).
    ``results``: conv_id, call_id, content; of several results for a call the smallest text counts.
    ``schemas``: name, parameter, type (a JSON type), required.

    Returns conv_id, turn, level, call_id, errors and line. Sorting by the first
    four puts calls after those they wait for. A call without an identifier, a
    result or a level keeps its row and says so in ``errors``. Repeated calls
    keep their rows and share the result.
    """
    calls = calls.select("conv_id", "turn", "call_id", "name", "arguments", "after")
    answers = results.groupBy(*CALL).agg(F.min("content").alias("content"), F.count("*").alias("answers"))
    tools = small_side(schemas.groupBy("name").agg(F.collect_set(F.struct("parameter", "type", F.coalesce("required", F.lit(False)).alias("required"))).alias("parameters")))
    linked = (calls.join(answers.hint("shuffle_hash"), CALL, "left").join(levels(calls.where("call_id IS NOT NULL")).hint("shuffle_hash"), CALL, "left")
              .join(tools, "name", "left").withColumn("parsed", F.try_parse_json("arguments")))
    state = F.array_compact(F.array(F.when(F.col("call_id").isNull(), "no identifier"),
                                    F.when(F.col("answers").isNull(), "no result"),
                                    F.when(F.col("call_id").isNotNull() & F.col("level").isNull(), "waits for itself")))
    line = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result")))
    return linked.select("conv_id", "turn", "level", "call_id", F.concat(argument_errors(F.col("parsed"), F.col("parameters")), state).alias("errors"), line.alias("line"))


def format_chats(messages: DataFrame, linked: DataFrame) -> DataFrame:
    """Chats as JSON lines: every message (conv_id, turn, role, text), followed by the calls of its turn.

    Sort by conv_id, turn, level and call_id to read a chat; a message has level -1.
    ``errors`` says what is wrong with a call; it is empty for sound calls and for messages.
    """
    said = messages.select("conv_id", "turn", F.lit(-1).alias("level"), F.lit(None).cast("string").alias("call_id"),
                           F.array().cast("array<string>").alias("errors"),
                           F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("line"))
    return said.unionByName(linked.select("conv_id", "turn", "level", "call_id", "errors", "line"))
