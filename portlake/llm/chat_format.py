"""Chat transcripts with tool calls as canonical JSON lines.

A call and its result are separate messages that share an identifier.  They are
joined by it, put in an order in which every result follows its call, and the
call's arguments are checked against the tool's parameters.  Only built-in column
functions are used, and no conversation is gathered in one place: each message
becomes one line with the columns that sort it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Type names of a parameter and the types that a JSON value of it is parsed as.
TYPES = {"string": ["STRING"], "integer": ["BIGINT"], "number": ["BIGINT", "DOUBLE", "DECIMAL"],
         "boolean": ["BOOLEAN"], "array": ["ARRAY"], "object": ["OBJECT"]}


def _fits(parameters: dict[str, str]) -> Column:
    """Whether column ``parsed`` has exactly these parameters; ``?`` marks optional ones."""
    tests = [F.size(F.array_except(F.json_object_keys("arguments"),
                                   F.array(*map(F.lit, parameters)).cast("array<string>"))) == 0]
    for name, kind in parameters.items():
        value = F.try_variant_get("parsed", f"$['{name}']", "variant")
        found = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
        fits = F.coalesce(found.isin(TYPES[kind.rstrip("?")]), F.lit(False))
        tests.append(fits | value.isNull() if kind.endswith("?") else fits)
    return reduce(Column.__and__, tests)


def format_chats(messages: DataFrame, tools: dict[str, dict[str, str]]) -> DataFrame:
    """One JSON line per row of ``messages``, with the reason if it is unusable.

    ``messages`` has conv_id, turn, role, text, call_id, tool and arguments (JSON
    text).  A row with a tool is a call, another row with a call_id is a result.
    ``tools`` maps each tool to its parameters and their types, such as
    ``{"search": {"query": "string", "limit": "integer?"}}``.

    Returns conv_id, turn, step, line and problem.  Sorted by turn and step, a
    conversation reads in order: a result has the turn of its call and a later step.
    ``line`` has its keys sorted, no blanks, and no NULL fields.  ``problem`` is
    ``unknown tool``, ``bad arguments``, ``no result``, ``no call`` or NULL.  If an
    identifier is used twice in a conversation, results belong to its first call.
    Repeated rows stay, as do rows with NULL in any column.
    """
    rows = messages.select("conv_id", "turn", "role", "text", "call_id", "tool", "arguments")
    linked = rows.filter("call_id is not null or tool is not null")
    ends = (linked.groupBy("conv_id", "call_id")
            .agg(F.min(F.when(F.col("tool").isNotNull(), F.col("turn"))).alias("call_turn"),
                 F.max(F.col("tool").isNull()).alias("answered")))
    # NULL identifiers link nothing, and a plain equality join leaves them without a partner
    joined = linked.join(ends.hint("shuffle_hash"), ["conv_id", "call_id"], "left")
    plain = (rows.filter("call_id is null and tool is null")
             .withColumns({"call_turn": F.lit(None).cast(rows.schema["turn"].dataType), "answered": F.lit(None).cast("boolean")}))
    is_call, is_result = F.col("tool").isNotNull(), F.col("tool").isNull() & F.col("call_id").isNotNull()
    valid = reduce(lambda rest, t: F.when(F.col("tool") == t[0], _fits(t[1])).otherwise(rest), tools.items(), F.lit(False))
    problem = (F.when(is_call & ~F.col("tool").isin(list(tools)), "unknown tool")
               .when(is_call & ~F.coalesce(valid, F.lit(False)), "bad arguments")
               .when(is_call & ~F.coalesce("answered", F.lit(False)), "no result")
               .when(is_result & F.col("call_turn").isNull(), "no call"))
    line = F.to_json(F.struct(F.col("parsed").alias("arguments"), "call_id", F.col("text").alias("content"), "role", "tool"))
    return (joined.unionByName(plain).withColumn("parsed", F.try_parse_json("arguments"))
            .select("conv_id", F.when(is_result, F.coalesce("call_turn", "turn")).otherwise(F.col("turn")).alias("turn"),
                    F.when(is_result & F.col("call_turn").isNotNull(), F.col("turn") + 1).otherwise(0).alias("step"),
                    line.alias("line"), problem.alias("problem")))
