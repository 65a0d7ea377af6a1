"""Tool calls of conversations, linked with their results and put in order.

A call and its result are separate messages that share an identifier and may
arrive in any order. They are joined, the call's arguments are checked against
the tool's parameters, and calls that use other calls' results are put after
these. Arguments and results are written as canonical JSON: no spaces, keys
sorted at every depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.text import stored
from mailsift.sources.files import new_run_dir

#: What the type names of parameters admit, as patterns over the types of JSON values.
JSON_TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
}


def canonical(json: Column) -> Column:
    """Canonical form of JSON text; null if it is none or repeats a key."""
    return F.to_json(F.try_parse_json(json))


def used_results(arguments: Column) -> Column:
    """Identifiers of the calls whose results stand in ``arguments`` as ``{"$result": id}``."""
    return F.array_distinct(F.regexp_extract_all(F.coalesce(arguments, F.lit("")), F.lit(r'\{"\$result":"([^"]*)"\}'), F.lit(1)))


def _argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with canonical ``arguments`` for a tool with ``parameters``."""
    values = F.try_variant_get(F.try_parse_json(arguments), "$", "map<string,variant>")
    # A result that is yet to come may stand for a value of any type.
    types = F.transform_values(values, lambda _, v: F.when(F.to_json(v).rlike(r'^\{"\$result":"[^"]*"\}$'), F.lit("RESULT")).otherwise(F.schema_of_variant(v)))
    pattern = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])

    def check(found: Column) -> Column:
        def wrong(p: Column) -> Column:
            kind = F.try_element_at(found, p["name"])
            fits = kind.isin("RESULT") | F.regexp_like(kind, F.concat(F.lit("^("), F.try_element_at(pattern, p["type"]), F.lit(")$")))
            return F.when(kind.isNull(), F.when(p["required"], F.concat(F.lit("missing "), p["name"]))).when(
                ~F.coalesce(fits, F.lit(False)), F.concat(p["name"], F.lit(" is not "), p["type"])
            )

        unknown = F.array_except(F.map_keys(found), parameters["name"])
        return F.concat(
            F.filter(F.transform(parameters, wrong), lambda e: e.isNotNull()),
            F.transform(F.array_sort(unknown), lambda name: F.concat(F.lit("unknown "), name)),
        )

    return (
        F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
        .when(values.isNull(), F.array(F.lit("arguments are no JSON object")))
        .otherwise(F.transform(F.array(types), check)[0])
    )


def _in_order(calls: DataFrame) -> DataFrame:
    """``calls`` with ``step``: a call's step is above those of all calls whose results it uses.

    Where a conversation's calls use only results of earlier turns, the turn is
    the step. Other conversations are ordered in rounds, each of which takes
    the calls that wait for no other and writes down what is left, so a round
    never reads more than the one before. Calls in a circle, or that use one,
    have no step.
    """
    key = ["conv_id", "call_id"]
    present = calls.select("conv_id", F.col("call_id").alias("needed"), F.col("call_turn").alias("needed_turn"))
    needs = calls.select(*key, "call_turn", F.explode(used_results(F.col("arguments"))).alias("needed")).join(present, ["conv_id", "needed"])
    is_early = F.coalesce(F.col("needed_turn") < F.col("call_turn"), F.lit(False))
    mixed = stored(needs.filter(~is_early).select("conv_id").distinct(), "mixed-order")
    if mixed.isEmpty():
        return calls.withColumn("step", F.col("call_turn").cast("long"))
    waiting = stored(needs.join(mixed, "conv_id", "left_semi").select(*key, "needed"), "needs")
    left = stored(calls.join(mixed, "conv_id", "left_semi").select(*key), "calls-left")
    folder, step = new_run_dir(calls.sparkSession, "steps"), 0
    ready = stored(left.join(waiting, key, "left_anti"), "ready")
    while not ready.isEmpty():
        ready.write.parquet(f"{folder}/step={step}")
        left = stored(left.join(ready, key, "left_anti"), "calls-left")
        waiting = stored(waiting.join(ready.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"], "left_anti"), "needs")
        ready, step = stored(left.join(waiting, key, "left_anti"), "ready"), step + 1
    early = calls.join(mixed, "conv_id", "left_anti").withColumn("step", F.col("call_turn").cast("long"))
    late = calls.join(mixed, "conv_id", "left_semi")
    if not step:
        return early.unionByName(late.withColumn("step", F.lit(None).cast("long")))
    kinds = {f.name: f.dataType.simpleString() for f in calls.schema}
    placed = calls.sparkSession.read.schema(f"conv_id {kinds['conv_id']}, call_id {kinds['call_id']}, step long").parquet(folder)
    return early.unionByName(late.join(placed, key, "left"))


def link(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Every tool call with its result, one row per ``conv_id`` and ``call_id``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` (``assistant`` for calls,
    ``tool`` for results; others are ignored), ``call_id``, ``name`` and
    ``content``; ``tools`` has ``name``, unique, and ``parameters``, an array of
    ``name``, ``type`` and ``required``. Returns ``name``, ``arguments`` and
    ``result`` in canonical JSON (a result that is no JSON becomes a JSON
    string), ``errors``, the turns, ``step`` (calls come after those whose results they use), and
    ``exchange``, all of it as one canonical JSON object. Where an identifier
    is repeated in a conversation the first message of each role counts and
    ``errors`` says so. Messages without an identifier can't be linked and
    are left out.
    """
    messages = messages.filter(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())

    def of(role: str, *columns: str) -> DataFrame:
        first = F.min(F.struct("turn", *columns)).alias("first")
        return messages.filter(F.col("role") == role).groupBy("conv_id", "call_id").agg(first, F.count("*").alias("times"))

    calls = of("assistant", "name", "content").select(
        "conv_id", "call_id", F.col("first.turn").alias("call_turn"), "first.name", canonical(F.col("first.content")).alias("arguments"), F.col("times").alias("calls")
    )
    results = of("tool", "content").select(
        "conv_id",
        "call_id",
        F.col("first.turn").alias("result_turn"),
        F.coalesce(canonical(F.col("first.content")), F.to_json(F.col("first.content").cast("variant"))).alias("result"),
        F.col("times").alias("results"),
    )
    calls = stored(calls, "calls")
    checked = _in_order(calls).join(tools.select("name", "parameters"), "name", "left")
    linked = checked.join(results, ["conv_id", "call_id"], "full")
    found = lambda condition, text: F.when(condition, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    errors = F.concat(
        F.when(F.col("calls").isNull(), F.array(F.lit("no call"))).otherwise(_argument_errors(F.col("arguments"), F.col("parameters"))),
        found(F.col("results").isNull(), "no result"),
        found((F.col("calls") > 1) | (F.col("results") > 1), "repeated identifier"),
        found(F.col("calls").isNotNull() & F.col("step").isNull(), "circular use"),
    )
    exchange = F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name", F.try_parse_json("result").alias("result")))
    return linked.select("conv_id", "call_id", "name", "arguments", "result", errors.alias("errors"), "call_turn", "result_turn", "step", exchange.alias("exchange"))
