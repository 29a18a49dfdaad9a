"""Chat formatting with tool calls linked to their results.

Messages carry calls (id, name, arguments as JSON text) or answer one
(``tool_call_id``). Calls and results meet in a hash join on conversation and id.
Messages are put in an order where a result follows its call, and a call follows
every result that its arguments name as ``{"$result": id}``. Arguments are checked
against the tools' schemas, and each message becomes one line of canonical JSON:
sorted keys, no spaces, no escapes for letters.

Conversations are never gathered in one task: the order is a number per message,
found by passing minimum steps along links until none changes.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notaspark.llm.frames import map_batches
from notaspark.session import materialize

CALLS = "array<struct<id: string, name: string, arguments: string>>"
_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list}


def canonical(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def argument_error(name: str | None, arguments: str | None, schemas: dict[str, dict]) -> str | None:
    """What is wrong with a call, or None. A schema has ``properties`` (name to type) and ``required``."""
    schema = schemas.get(name or "")
    if schema is None:
        return "unknown tool"
    try:
        values = json.loads(arguments or "")
    except ValueError:
        return "arguments are not JSON"
    if not isinstance(values, dict):
        return "arguments are not an object"
    for key in schema.get("required", ()):
        if key not in values:
            return f"missing {key}"
    for key, value in sorted(values.items()):
        kind = schema["properties"].get(key)
        if kind is None:
            return f"unexpected {key}"
        reference = isinstance(value, dict) and set(value) == {"$result"}
        if not reference and (not isinstance(value, _TYPES[kind])
                              or isinstance(value, bool) and kind in ("integer", "number")):
            return f"{key} is not of type {kind}"
    return None


def results_named(arguments: str | None) -> list[str]:
    """Ids of calls whose results the arguments use."""
    try:
        values = json.loads(arguments or "")
    except ValueError:
        return []
    found = [v["$result"] for v in values.values() if isinstance(v, dict) and set(v) == {"$result"}] \
        if isinstance(values, dict) else []
    return sorted({v for v in found if isinstance(v, str)})


def _format(batch: pa.RecordBatch, schemas: dict[str, dict]) -> dict[str, list]:
    lines, errors, uses = [], [], []
    for role, text, answered, calls in zip(*(c.to_pylist() for c in batch.columns[-4:])):
        message: dict[str, object] = {"role": role, "content": text or ""}
        wrong, needed = [], []
        if answered is not None:
            message["tool_call_id"] = answered
        for call in calls or []:
            call = call or {"id": None, "name": None, "arguments": None}
            error = argument_error(call["name"], call["arguments"], schemas)
            if error:
                wrong.append(f"{call['id']}: {error}")
            needed += results_named(call["arguments"])
            try:
                arguments = json.loads(call["arguments"] or "")
            except ValueError:
                arguments = call["arguments"]
            message.setdefault("tool_calls", []).append(
                {"id": call["id"], "name": call["name"], "arguments": arguments})
        lines.append(canonical(message))
        errors.append(wrong)
        uses.append(sorted(set(needed)))
    return {"line": lines, "errors": errors, "uses": uses}


def in_circles(links: DataFrame) -> DataFrame:
    """Keys that never come to an end when each one's ``before`` is followed; one row per key.

    Every pass doubles how far a row looks ahead, until no more rows reach an end.
    """
    left = -1
    while (n := links.count()) != left:
        left = n
        ahead = links.toDF("before", "next")
        links = materialize(links.join(ahead, "before").select("key", F.col("next").alias("before")), "circles")
    return links.select("key")


def order_by_links(steps: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``steps`` (key, step) raised until each key comes after all it is linked to, and the keys in circles.

    ``links`` has key and before. Each pass remembers what raised a key last; keys
    that raise each other in a circle are looked for after 4, 8, 16 ... passes, and
    their links dropped with those of all that follows them.
    """
    steps = steps.withColumn("raised_by", F.lit(None).cast("long"))
    circle = steps.select("key", F.lit(True).alias("circle")).limit(0)
    passes, look = 0, 4
    while True:
        least = (links.join(steps.select(F.col("key").alias("before"), "step"), "before").groupBy("key")
                 .agg(F.max(F.struct(F.col("step") + 1, "before")).alias("least")))
        later = F.col("least.col1") > F.col("step")
        moved = materialize(steps.join(least, "key", "left").select(
            "key", F.when(later, F.col("least.col1")).otherwise(F.col("step")).alias("step"),
            F.when(later, F.col("least.before")).otherwise(F.col("raised_by")).alias("raised_by"),
            later.alias("moved")), "steps")
        steps, passes = moved.drop("moved"), passes + 1
        if moved.where("moved").isEmpty():
            return steps.select("key", "step"), circle
        if passes == look:
            look *= 2
            found = in_circles(steps.where("raised_by is not null").select("key", F.col("raised_by").alias("before")))
            circle = materialize(circle.union(found.withColumn("circle", F.lit(True))).distinct(), "circles")
            links = materialize(links.join(circle, "key", "left_anti"), "order")


def format_chats(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per message: conv_id, turn, step, line, errors.

    ``messages`` has conv_id, turn, role, text, tool_call_id and tool_calls.
    Reading a conversation by step, then turn, keeps every call before its result
    and every result before its use. ``errors`` lists calls with bad arguments,
    results without a call, calls without a result, and messages in or after a
    circle, whose step is null. Where an id repeats in a conversation, its first turn
    counts. Rows with a null conv_id link with nothing.
    """
    source = messages.select("conv_id", "turn", F.xxhash64(*messages.columns).alias("key"),
                             F.col("tool_calls.id").alias("calls"), F.col("tool_call_id").alias("answers"),
                             "role", "text", "tool_call_id", F.col("tool_calls").cast(CALLS).alias("tool_calls"))
    columns = ["conv_id", "turn", "key", "calls", "answers"]
    batch = source.select(*columns, F.struct("role", "text", "tool_call_id", "tool_calls").alias("message"))

    def run(b: pa.RecordBatch) -> dict[str, list]:
        return _format(pa.record_batch(b.column(5).flatten(), names=["role", "text", "answered", "calls"]), schemas)

    lines = materialize(map_batches(batch, run, "line string, errors array<string>, uses array<string>"), "messages")
    first = lambda ids, name: (lines.select("conv_id", F.explode(ids).alias("id"), "turn", "key")
                               .where("id is not null").groupBy("conv_id", "id")
                               .agg(F.min(F.struct("turn", "key")).key.alias(name)))
    made, answered = first(F.col("calls"), "maker"), first(F.array("answers"), "answer")
    own = lambda ids: lines.select("conv_id", "key", F.explode(ids).alias("id")).where("id is not null")
    after_call = own(F.array("answers")).join(made, ["conv_id", "id"]).select("key", F.col("maker").alias("before"))
    after_result = own(F.col("uses")).join(answered, ["conv_id", "id"]).select("key", F.col("answer").alias("before"))
    links = materialize(after_call.union(after_result).distinct(), "order")
    steps = materialize(lines.select("key", F.coalesce("turn", F.lit(0)).cast("long").alias("step")).distinct(), "steps")
    steps, circle = order_by_links(steps, links)
    unanswered = (own(F.col("calls")).join(answered, ["conv_id", "id"], "left_anti")
                  .select("key", F.concat("id", F.lit(": no result")).alias("error")))
    orphans = (own(F.array("answers")).join(made, ["conv_id", "id"], "left_anti")
               .select("key", F.concat("id", F.lit(": no call")).alias("error")))
    unlinked = unanswered.union(orphans).distinct().groupBy("key").agg(F.sort_array(F.collect_list("error")).alias("unlinked"))
    out = lines.join(steps, "key").join(unlinked, "key", "left")
    out = out.join(circle, "key", "left")
    errors = F.concat("errors", F.coalesce("unlinked", F.array().cast("array<string>")),
                      F.when(F.col("circle"), F.array(F.lit("circle"))).otherwise(F.array().cast("array<string>")))
    return out.select("conv_id", "turn", F.when(F.col("circle"), None).otherwise(F.col("step")).alias("step"),
                      "line", errors.alias("errors"))
