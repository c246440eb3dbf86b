"""Formats conversations with tool calls as chat messages for training.

Calls are joined with their results by identifier, ordered so that a call comes after every call whose
result it uses, checked against their tool's schema, and written as canonical JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slaclock.llm.tables import stored

#: Types of a tool's schema and the JSON values that each accepts.
JSON_TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN",
    "object": "OBJECT.*", "array": "ARRAY.*", "null": "VOID",
}


def call_depths(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, depth, place): the longest path of calls that each call builds on, and the last turn among them all.

    The call itself counts for ``place``. Both are null for calls in a cycle and those that build on one.

    Stretches of calls that need one other call each are followed first; every round doubles the known stretch. What is left are
    calls that need none or several. They are solved level by level, each after all that it needs.
    """
    key = ["conv_id", "call_id"]
    own = calls.where("call_id is not null and conv_id is not null").groupBy(*key).agg(
        F.flatten(F.collect_set(F.coalesce("uses", F.array()))).alias("uses"), F.min("turn").alias("place"))
    known = own.select("conv_id", F.col("call_id").alias("up"))
    needs = stored(own.select(*key, F.explode(F.array_distinct("uses")).alias("up")).join(known, ["conv_id", "up"], "left_semi"), "needs")
    counted = own.join(needs.groupBy(*key).agg(F.count(F.lit(1)).alias("needed"), F.min("up").alias("up")), key, "left")
    single = F.coalesce(F.col("needed") == 1, F.lit(False))
    steps = stored(counted.select(*key, F.when(single, F.col("up")).otherwise(F.col("call_id")).alias("end"), (~single).alias("ends"),
                                  single.cast("long").alias("more"), "place", F.coalesce("needed", F.lit(0)).alias("needed")), "depths")
    most, reach = steps.count(), 1
    ends = steps.where("ends").select("conv_id", F.col("call_id").alias("end"))
    while reach <= most and steps.join(ends, ["conv_id", "end"], "left_anti").limit(1).count():
        above = steps.select("conv_id", F.col("call_id").alias("end"), F.col("end").alias("next"), F.col("more").alias("further"), F.col("place").alias("later"))
        steps = stored(steps.join(above, ["conv_id", "end"]).select(
            *key, F.col("next").alias("end"), "ends", (F.col("more") + F.col("further")).alias("more"), F.greatest("place", "later").alias("place"), "needed"), "depths")
        reach *= 2

    solved = steps.where("needed = 0").select("conv_id", F.col("call_id").alias("end"), F.lit(0).cast("long").alias("level"), F.col("place").alias("later"))
    waiting = steps.where("needed > 1").select(*key, "place", "needed").join(needs, key).join(
        steps.select("conv_id", F.col("call_id").alias("up"), "end", "more", F.col("place").alias("before")), ["conv_id", "up"])
    if steps.where("needed > 1").limit(1).count():
        waiting, found = stored(waiting, "waiting"), -1
        while (count := (solved := stored(solved, "levels")).count()) > found:
            found = count
            left = waiting.join(solved.select("conv_id", F.col("end").alias("call_id")), key, "left_anti")
            ready = left.join(solved, ["conv_id", "end"]).groupBy(*key, "needed").agg(
                F.count(F.lit(1)).alias("ready"), F.max(F.col("level") + F.col("more") + 1).alias("level"), F.max(F.greatest("place", "before", "later")).alias("later"))
            solved = solved.unionByName(ready.where("ready = needed").select("conv_id", F.col("call_id").alias("end"), "level", "later"))
    return steps.join(solved, ["conv_id", "end"], "left").select(
        *key, (F.col("level") + F.col("more")).alias("depth"), F.when(F.col("level").isNotNull(), F.greatest("place", "later")).alias("place"))


def argument_errors(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """``calls`` with ``errors``: what is wrong with each call's arguments, sorted; empty if nothing is.

    ``tools`` has a row per parameter: name, parameter (null for a tool without any), type (a key of ``JSON_TYPES``), required.
    The parameters of one tool are gathered in one row, so a call is checked where it stands.
    """
    schema = tools.where("name is not null").groupBy("name").agg(F.collect_set(
        F.when(F.col("parameter").isNotNull(), F.struct("parameter", "type", "required"))).alias("wanted"))
    args = F.try_parse_json("arguments")
    is_object = F.coalesce(F.schema_of_variant(args).startswith("OBJECT"), F.lit(False))
    parsed = calls.withColumn("given", F.when(is_object, F.expr("try_variant_get(try_parse_json(arguments), '$', 'map<string,variant>')")))
    allowed = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))

    def wrong(p):
        found = F.schema_of_variant(F.element_at("given", p["parameter"]))
        fits = F.rlike(found, F.concat(F.lit("^("), F.element_at(allowed, p["type"]), F.lit(")$")))
        return F.when(~F.array_contains(F.map_keys("given"), p["parameter"]), F.when(p["required"], F.concat(F.lit("missing "), p["parameter"]))).when(
            ~fits, F.concat(p["parameter"], F.lit(" is not of type "), p["type"]))

    unexpected = F.transform(F.array_except(F.map_keys("given"), F.col("wanted.parameter")), lambda k: F.concat(F.lit("unexpected "), k))
    errors = F.concat(
        F.when(F.col("given").isNull(), F.array(F.lit("arguments are not a JSON object"))).otherwise(F.array()),
        F.when(F.col("wanted").isNull(), F.array(F.lit("unknown tool"))).otherwise(F.array()),
        F.coalesce(F.transform("wanted", wrong), F.array()), F.coalesce(unexpected, F.array()))
    return parsed.join(schema, "name", "left").withColumn(
        "errors", F.array_sort(F.array_distinct(F.array_compact(errors)))).select(*calls.columns, "errors")


def format_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame, plain: DataFrame | None = None) -> DataFrame:
    """One row per message: each call, each result after its call, and the plain messages around them.

    calls: conv_id, turn, call_id, name, arguments (JSON text), uses (the call whose result it needs, an
    array of several, or null).
    results: conv_id, call_id, content. plain: conv_id, turn, role, content; all its rows are kept, with status ``ok``.
    Returns conv_id, place, depth, turn, call_id, role, message, status, errors; messages of a conversation are in order by
    place, depth, turn, call_id and role. ``place`` is the message's turn, or that of the last call it builds on if
    that is later. ``message`` is JSON with sorted keys and no white space.

    status: ``ok``; ``invalid`` (see errors); ``unanswered`` (a call without result); ``orphan`` (a result without call);
    ``cycle`` (a call that needs its own result; depth is null). A null identifier matches nothing, so
    such a call stays unanswered, its arguments unchecked, and such a result an orphan. Of calls that repeat an identifier, the
    first by turn counts; results stay all. Empty tables give an empty table.
    """
    if calls.schema["uses"].dataType.simpleString() == "string":
        calls = calls.withColumn("uses", F.when(F.col("uses").isNotNull(), F.array("uses")))
    first = Window.partitionBy("conv_id", "call_id").orderBy("turn", "name", "arguments", "uses")
    named = calls.where("conv_id is not null and call_id is not null").select("conv_id", "turn", "call_id", "name", "arguments", "uses")
    unique = stored(named.withColumn("nth", F.row_number().over(first)).where("nth = 1").drop("nth").unionByName(
        calls.where("conv_id is null or call_id is null").select(*named.columns)), "calls")
    answers = results.select("conv_id", "call_id").distinct().withColumn("answered", F.lit(True))
    checked = argument_errors(unique, tools).withColumn("errors", F.when(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull(), F.col("errors")))
    none = F.array().cast("array<string>")
    status = F.when(F.col("depth").isNull() & F.col("call_id").isNotNull() & F.col("conv_id").isNotNull(), "cycle").when(
        F.size("errors") > 0, "invalid").when(F.col("answered").isNull(), "unanswered").otherwise("ok")
    judged = stored(checked.join(call_depths(unique), ["conv_id", "call_id"], "left").join(answers, ["conv_id", "call_id"], "left").withColumns(
        {"place": F.coalesce("place", "turn"), "status": status, "errors": F.coalesce("errors", none)}), "judged-calls")
    # Variants keep the keys of an object sorted; the other keys are listed in order here.
    arguments = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.to_json(F.struct(F.col("arguments").alias("text"))))
    quoted = lambda c: F.regexp_extract(F.to_json(F.struct(F.coalesce(c, F.lit("")).alias("v"))), '(?s)^\\{"v":(.*)\\}$', 1)
    call = F.concat(F.lit('{"role":"assistant","tool_calls":[{"function":{"arguments":'), F.coalesce(arguments, F.lit("{}")), F.lit(',"name":'), quoted("name"),
                    F.lit('},"id":'), quoted("call_id"), F.lit(',"type":"function"}]}'))
    result = F.concat(F.lit('{"content":'), quoted("content"), F.lit(',"role":"tool","tool_call_id":'), quoted("call_id"), F.lit("}"))
    columns = ["conv_id", "place", "depth", "turn", "call_id", "role", "message", "status", "errors"]
    asked = judged.withColumns({"role": F.lit("assistant"), "message": call}).select(*columns)
    found = results.join(judged.select("conv_id", "call_id", "place", "depth", "turn", "status", "errors"), ["conv_id", "call_id"], "left")
    answered = found.withColumns({"role": F.lit("tool"), "message": result, "status": F.coalesce("status", F.lit("orphan")),
                                  "errors": F.coalesce("errors", none)}).select(*columns)
    written = asked.unionByName(answered)
    if plain is None:
        return written
    said = F.concat(F.lit('{"content":'), quoted("content"), F.lit(',"role":'), quoted("role"), F.lit("}"))
    return written.unionByName(plain.select(
        "conv_id", F.col("turn").alias("place"), F.lit(0).cast("long").alias("depth"), "turn", F.lit(None).cast("string").alias("call_id"), "role",
        said.alias("message"), F.lit("ok").alias("status"), none.alias("errors")))
