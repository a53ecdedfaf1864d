"""Link tool calls in chats to their results and write every step as canonical JSON.

Calls and results meet in a hash join on conversation and call identifier. A call
may use the result of another one by an argument of the form
``{"$result": "<call id>"}``; calls are put in an order in which everything a call
uses comes before it. Arguments are checked against the tool's JSON schema.

The output has a row per step, not per conversation, so a conversation may be of
any length.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed, ship_package

KEY = ["conv_id", "call_id"]
_TYPES = {
    "object": lambda v: isinstance(v, dict),
    "array": lambda v: isinstance(v, list),
    "string": lambda v: isinstance(v, str),
    "boolean": lambda v: isinstance(v, bool),
    "null": lambda v: v is None,
    "number": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
    "integer": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool) and v == math.floor(v),
}


def problem(value, schema: dict, at: str = "arguments") -> str | None:
    """What is wrong with ``value`` under the JSON schema, or None. A reference to a result fits any schema.

    Understands type, enum, properties, required, additionalProperties (true or
    false), items, minimum, maximum, minLength and maxLength.
    """
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None
    types = schema.get("type")
    if types and not any(_TYPES[t](value) for t in ([types] if isinstance(types, str) else types)):
        return f"{at} is not of type {types}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is not an allowed value"
    if _TYPES["number"](value) and not schema.get("minimum", -math.inf) <= value <= schema.get("maximum", math.inf):
        return f"{at} is out of range"
    if isinstance(value, str) and not schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", math.inf):
        return f"{at} has a wrong length"
    if isinstance(value, list):
        return next((p for i, v in enumerate(value) if (p := problem(v, schema.get("items", {}), f"{at}[{i}]"))), None)
    if isinstance(value, dict):
        known = schema.get("properties", {})
        if missing := [k for k in schema.get("required", ()) if k not in value]:
            return f"{at}.{missing[0]} is missing"
        if schema.get("additionalProperties") is False and (extra := sorted(value.keys() - known.keys())):
            return f"{at}.{extra[0]} is not known"
        return next((p for k in sorted(value) if (p := problem(value[k], known.get(k, {}), f"{at}.{k}"))), None)
    return None


def canonical(value) -> str:
    """JSON with sorted keys, no spare white space, and whole numbers without a fraction."""

    def plain(v):
        if isinstance(v, dict):
            return {k: plain(x) for k, x in v.items()}
        if isinstance(v, list):
            return [plain(x) for x in v]
        return int(v) if isinstance(v, float) and v.is_integer() else v

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _lines(schemas: dict[str, dict]):
    @F.pandas_udf("problem string, json string")
    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for steps in batches:
            out = []
            for part, role, text, call_id, name, arguments in steps.astype(object).where(steps.notna(), None).itertuples(index=False):
                wrong = None
                if part == "call":
                    try:
                        arguments = json.loads(arguments or "", parse_constant=_refuse)
                        wrong = problem(arguments, schemas[name]) if name in schemas else "tool is not known"
                    except ValueError:
                        wrong = "arguments are not JSON"
                    step = {"role": role, "call": {"id": call_id, "name": name, "arguments": arguments}}
                elif part == "result":
                    step = {"role": role, "call_id": call_id, "content": text}
                else:
                    step = {"role": role, "content": text}
                out.append((wrong, canonical(step)))
            yield pd.DataFrame(out, columns=["problem", "json"])

    return lines


def _ordered(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, at, depth)`` of all calls that can be ordered: never before what they use.

    ``at`` is the turn at which a call can run, ``depth`` its place behind others of
    that turn. Each pass places the calls whose needs are all placed, so there are as
    many passes as the longest chain has links. Calls in a circle, or that use a call
    which does not exist, are never placed.
    """
    uses = F.array_distinct(F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(r'"\$result"\s*:\s*"([^"]+)"'), F.lit(1)))
    calls = checkpointed(calls.select(*KEY, "turn", uses.alias("uses")))
    placed = newest = calls.where(F.size("uses") == 0).select(*KEY, F.col("turn").alias("at"), F.lit(0).alias("depth"))
    needs = calls.where(F.size("uses") > 0)
    links = needs.select("conv_id", F.col("call_id").alias("user"), F.explode("uses").alias("call_id"))
    while not newest.isEmpty():
        last = F.max(F.struct("at", "depth")).alias("last")
        ready = links.join(placed, KEY).groupBy("conv_id", F.col("user").alias("call_id")).agg(F.count("*").alias("_n"), last)
        ready = needs.join(ready, KEY).where(F.size("uses") == F.col("_n")).join(placed, KEY, "left_anti")
        newest = checkpointed(
            ready.select(
                *KEY, F.greatest("turn", "last.at").alias("at"),
                F.when(F.col("last.at") >= F.col("turn"), F.col("last.depth") + 1).otherwise(F.lit(0)).alias("depth"),
            )
        )
        placed = placed.unionByName(newest)
    return placed


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """All steps of the chats in ``messages`` with calls linked, ordered, checked and serialised.

    ``messages`` holds conv_id, turn, role, text, calls (an array of id, name and
    arguments as JSON text) and call_id (of the call that a result answers). The
    result has one row per message, call and result: conv_id, at, depth, turn, place,
    part (message, call or result), call_id, status and json. Sorted by the first five
    of these and part, a conversation runs in order; results stand behind their call.

    ``status`` is ok or says what is wrong: for calls the first problem of their
    arguments, "no result", "repeated id" or "uses a missing or circular result"; for
    results "no call" or "repeated result". Nothing is dropped. Of calls or results
    that share an identifier the first counts. Rows without conversation stay
    unlinked. A message whose text is null is only a carrier of its calls.
    """
    ship_package(messages.sparkSession)
    place = F.posexplode("calls").alias("place", "call")
    calls = messages.select("conv_id", "turn", "role", place).select(
        "conv_id", "turn", "role", "place", F.col("call.id").alias("call_id"), F.col("call.name").alias("name"),
        F.col("call.arguments").alias("arguments"),
    )
    first_call = calls.groupBy(*KEY).agg(F.min(F.struct("turn", "place", "name", "arguments")).alias("first"), F.count("*").alias("n_calls"))
    first_call = first_call.where("conv_id is not null and call_id is not null")
    order = _ordered(first_call.select(*KEY, "first.turn", "first.arguments"))
    results = messages.where("call_id is not null").select("conv_id", "turn", "role", "text", "call_id")
    first_result = results.groupBy(*KEY).agg(F.min("turn").alias("result_turn"), F.count("*").alias("n_results"))
    known = first_call.join(order, KEY, "left").join(first_result, KEY, "left").select(
        *KEY, F.col("first.turn").alias("call_turn"), F.col("first.place").alias("call_place"), "at", "depth", "result_turn"
    )

    is_first = F.col("turn").eqNullSafe(F.col("call_turn")) & (F.col("place") == F.col("call_place"))
    call_steps = calls.join(known, KEY, "left").select(
        "conv_id", F.coalesce(F.when(is_first, F.col("at")), "turn").alias("at"),
        F.coalesce(F.when(is_first, F.col("depth")), F.lit(0)).alias("depth"), "turn", "place",
        F.lit("call").alias("part"), "role", F.lit(None).cast("string").alias("text"), "call_id", "name", "arguments",
        F.when(F.col("call_turn").isNull(), "no result").when(~is_first, "repeated id")
        .when(F.col("at").isNull(), "uses a missing or circular result").when(F.col("result_turn").isNull(), "no result").alias("link"),
    )
    result_steps = results.join(known, KEY, "left").select(
        "conv_id", F.coalesce("at", "turn").alias("at"), F.coalesce("depth", F.lit(0)).alias("depth"),
        F.coalesce("call_turn", "turn").alias("turn"), F.coalesce("call_place", F.lit(0)).alias("place"),
        F.lit("result").alias("part"), "role", "text", "call_id", F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("arguments"),
        F.when(F.col("call_turn").isNull(), "no call").when(F.col("turn") != F.col("result_turn"), "repeated result").alias("link"),
    )
    plain = messages.where("call_id is null and (text is not null or coalesce(size(calls), 0) <= 0)").select(
        "conv_id", F.col("turn").alias("at"), F.lit(-1).alias("depth"), "turn", F.lit(-1).alias("place"), F.lit("message").alias("part"),
        "role", "text", "call_id", F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("arguments"),
        F.lit(None).cast("string").alias("link"),
    )
    steps = plain.unionByName(call_steps).unionByName(result_steps)
    steps = steps.withColumn("line", _lines(schemas)(F.struct("part", "role", "text", "call_id", "name", "arguments")))
    return steps.select(
        "conv_id", "at", "depth", "turn", "place", "part", "call_id",
        F.coalesce("line.problem", "link", F.lit("ok")).alias("status"), F.col("line.json").alias("json"),
    )
