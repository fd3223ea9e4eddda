"""Linking tool calls in conversations to their results and writing them as canonical JSON.

Messages have ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (a JSON
array of ``{"id", "name", "arguments"}``) and ``tool_call_id`` (on results).
Calls and results meet in a join on conversation and identifier. An argument
may hold ``${other_id}`` for the result of another call; calls are ordered so
that each comes after those it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assetlens.session import materialize

CALLS = "array<struct<id string, name string, arguments variant>>"
REFERENCE = r"\$\{([^}]+)\}"
KEY = ["conv_id", "call_id"]
#: Parameters of all tools up to which their schemas are sent to every task.
SMALL_CATALOG = 20_000
#: JSON types by the names that Spark gives the types of parsed values.
JSON_TYPES = {"BOOLEAN": "boolean", "STRING": "string", "BIGINT": "integer", "DOUBLE": "number", "VOID": "null"}


def _same(left: DataFrame, right: DataFrame, on: dict[str, str]):
    """Equality of the columns ``on`` with null equal to null."""
    same = F.lit(True)
    for a, b in on.items():
        same = same & left[a].eqNullSafe(right[b])
    return same


def call_steps(calls: DataFrame) -> DataFrame:
    """``row`` and ``step``: 0 for calls that need no other, else one more than the latest needed.

    ``calls`` has a unique ``row``, the key columns, ``needs``, an array of call
    ids, and ``first``, true for the call that its id stands for. Calls in a
    circle, or behind one, have no row. References to unknown ids count as met.
    """
    named = lambda rows: rows.filter("first").select(F.col("conv_id").alias("c"), F.col("call_id").alias("i"))
    ids, nodes = named(calls), ["row", *KEY, "first"]
    needs = calls.select(*nodes, F.explode(F.array_distinct("needs")).alias("needed"))
    waiting = materialize(needs.join(ids, _same(needs, ids, {"conv_id": "c", "needed": "i"}), "left_semi"))
    ready = materialize(calls.select(*nodes).join(waiting.select("row").distinct(), "row", "left_anti"))
    done, step = ready.select("row", F.lit(0).alias("step")), 0
    while not waiting.isEmpty() and not ready.isEmpty():
        step += 1
        met = named(ready)
        still = materialize(waiting.join(met, _same(waiting, met, {"conv_id": "c", "needed": "i"}), "left_anti"))
        freed = waiting.select(*nodes).distinct()
        ready = materialize(freed.join(still.select("row").distinct(), "row", "left_anti"))
        done, waiting = done.unionByName(ready.select("row", F.lit(step).alias("step"))), still
    return done


def _faults(arguments, parameters):
    """Names of arguments that are missing, unknown or of another type than the schema says."""
    given = F.coalesce(arguments.cast("map<string,variant>"), F.expr("map()").cast("map<string,variant>"))
    plain = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])

    def wrong(name):
        kind = F.schema_of_variant(given[name])
        kind = F.coalesce(
            F.try_element_at(plain, kind),
            F.when(kind.startswith("DECIMAL"), "number").when(kind.startswith("ARRAY"), "array").otherwise("object"),
        )
        wanted = parameters[name]["type"]
        reference = (kind == "string") & F.coalesce(given[name].cast("string").rlike(f"^{REFERENCE}$"), F.lit(False))
        return ~((kind == wanted) | ((kind == "integer") & (wanted == "number")) | reference)

    missing = F.filter(F.map_keys(parameters), lambda p: parameters[p]["required"] & ~F.map_contains_key(given, p))
    unknown = F.filter(F.map_keys(given), lambda a: ~F.map_contains_key(parameters, a))
    typed = F.filter(F.map_keys(given), lambda a: F.map_contains_key(parameters, a) & F.coalesce(wrong(a), F.lit(False)))
    label = lambda names, what: F.transform(names, lambda n: F.concat(F.lit(f"{what} "), n))
    return F.array_sort(F.concat(label(missing, "missing"), label(unknown, "unknown"), label(typed, "type of")))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, and per result that belongs to no call, with its status and canonical JSON.

    ``tools`` has ``name``, ``parameter``, ``type`` (a JSON type name) and
    ``required``; a tool without parameters has one row with a null parameter.
    Exactly repeated messages count once. If an id names several calls of a
    conversation, the first by turn and position gets the result and all are
    reported as ``repeated id``; of several results the first counts and the
    others are rows of their own, ``repeated result``. Other faults: ``no id``,
    ``unknown tool``, ``bad arguments``, ``no result``, ``no call``, ``circle``
    (it needs its own result). ``turn``, ``step`` and ``position`` put a
    conversation's calls in an order that can be replayed. Unreadable JSON in
    ``tool_calls`` counts as no calls.
    """
    made = F.from_json(F.to_json(F.try_parse_json("tool_calls")), CALLS)
    # calls do not need the message's text; its hash tells messages apart
    asked = messages.filter(F.col("tool_calls").isNotNull()).select(
        "conv_id", "turn", "role", "tool_calls", "tool_call_id", F.xxhash64("text").alias("text_hash")
    )
    calls = materialize(
        asked.distinct()
        .select("conv_id", "turn", F.posexplode(made).alias("position", "call"))
        .select("conv_id", F.col("call.id").alias("call_id"), "turn", "position", "call.name", "call.arguments")
        .withColumn("arguments", F.to_json("arguments"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    needs = F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(REFERENCE), F.lit(1))
    # who meets whom is settled on short rows, so that arguments and results move only once it is known
    short = calls.select("row", *KEY, "turn", "position", F.xxhash64("name", "arguments").alias("tie"), needs.alias("needs"))
    uses = (
        short.filter("call_id is not null")
        .groupBy(F.col("conv_id").alias("c"), F.col("call_id").alias("i"))
        .agg(F.min(F.struct("turn", "position", "tie", "row"))["row"].alias("first_row"), F.count("*").alias("uses"))
    )
    short = short.join(uses, _same(short, uses, {"conv_id": "c", "call_id": "i"}), "left")
    short = materialize(
        short.select("row", *KEY, "needs", "uses", F.coalesce(F.col("row") == F.col("first_row"), F.lit(False)).alias("first"))
    )
    answers = messages.filter("role = 'tool'").select(
        "conv_id", "tool_call_id", "turn", "text", F.xxhash64("turn", "text", "tool_calls").alias("answer")
    )
    used = answers.filter("tool_call_id is not null").groupBy(F.col("conv_id").alias("c"), F.col("tool_call_id").alias("i")).agg(
        F.min(F.struct("turn", "answer"))["answer"].alias("answer")
    )
    used = materialize(used)
    firsts = short.filter("first")
    unasked = used.join(firsts, _same(used, firsts, {"c": "conv_id", "i": "call_id"}), "left_anti")
    marks = short.join(call_steps(short), "row", "left")
    marks = marks.join(used, _same(marks, used, {"conv_id": "c", "call_id": "i"}) & F.col("first"), "left")
    # fields of a key may be null and are equal then; a call without an answer has a key of its own
    # one type on both sides lets the join use the order in which the results are grouped
    conversation = messages.schema["conv_id"].dataType.simpleString()
    kind = f"struct<conv_id: {conversation}, call_id: string, answer: long, row: long>"
    key = lambda conv, call, row: F.struct(conv, call, "answer", row).cast(kind)
    none = F.lit(None).cast("long")
    asking = calls.join(marks.select("row", "uses", "step", "answer"), "row")
    asking = asking.withColumn("key", key("conv_id", "call_id", F.when(F.col("answer").isNull(), F.col("row"))))
    asking = asking.drop(*KEY, "answer").unionByName(unasked.select(key("c", "i", none).alias("key")), allowMissingColumns=True)
    results = answers.groupBy(key("conv_id", "tool_call_id", none).alias("key")).agg(
        F.first(F.struct(F.col("turn").alias("result_turn"), F.col("text").alias("result"))).alias("r")
    )
    linked = asking.withColumn("expected", F.lit(True)).join(results, "key", "full").select("*", "key.conv_id", "key.call_id")
    entry = F.when(F.col("parameter").isNotNull(), F.struct("parameter", F.struct("type", "required")))
    schemas = tools.distinct().groupBy(F.col("name").alias("tool")).agg(
        F.map_from_entries(F.collect_list(entry)).alias("parameters")
    )
    if tools.limit(SMALL_CATALOG + 1).count() <= SMALL_CATALOG:
        # few tools have most calls, which would all meet in their tasks
        schemas = F.broadcast(schemas)
    linked = linked.join(schemas, linked["name"] == schemas["tool"], "left")
    checked = linked.withColumn(
        "faults", F.when(F.col("tool").isNotNull(), _faults(F.try_parse_json("arguments"), F.col("parameters")))
    )
    status = (
        F.when(F.col("expected").isNull() & F.col("call_id").isNotNull(), "repeated result")
        .when(F.col("row").isNull(), "no call")
        .when(F.col("call_id").isNull(), "no id")
        .when(F.col("uses") > 1, "repeated id")
        .when(F.col("tool").isNull(), "unknown tool")
        .when(F.size("faults") > 0, "bad arguments")
        .when(F.col("step").isNull(), "circle")
        .when(F.col("r").isNull(), "no result")
        .otherwise("ok")
    )
    record = F.struct(
        F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), F.col("name"), F.col("r.result")
    )
    return checked.select(
        "conv_id", F.coalesce("turn", "r.result_turn").alias("turn"), "step", "position", "call_id", "name",
        status.alias("status"), F.coalesce("faults", F.array().cast("array<string>")).alias("faults"),
        # parsed objects keep their keys in sorted order, so equal calls give equal text
        F.to_json(F.to_variant_object(record)).alias("json"),
    )
