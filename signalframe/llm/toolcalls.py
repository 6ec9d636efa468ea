"""Link the tool calls of chats with their results, order them, check their arguments and write them out.

Calls and results meet in a hash join on their chat and identifier, as chats reuse identifiers. A call may need the results of earlier calls;
its step is one more than the latest of theirs, found with joins that double their reach along chains, so no
conversation is ever gathered in one task. Arguments are checked against a table of parameters and written as canonical
JSON: keys sorted, no blanks.

Odd input: a call without a result keeps a null result, a result without a call is left out; of several
results the first in the chat counts, and so does the first of calls that share an identifier in a chat; messages without a
conv_id count as one chat; calls that
need each other in a circle, or need a call that does not exist, have no step; arguments that are not a
JSON object are invalid and written as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.storage import spool

#: JSON types that a parameter type accepts, as Spark names them.
ACCEPTED = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "object": "OBJECT.*", "array": "ARRAY.*"}


def _first(messages: DataFrame, kind: str, columns: list[str]) -> DataFrame:
    """The earliest message of a kind for each identifier of each chat."""
    picked = F.min_by(F.struct(*columns), F.struct("turn", *[c for c in columns if c not in ("turn", "needs")])).alias("_m")
    return messages.where((F.col("kind") == kind) & F.col("call_id").isNotNull()).groupBy("conv_id", "call_id").agg(picked).select("conv_id", "call_id", "_m.*")


def _join(left: DataFrame, right: DataFrame, how: str, key: str = "call_id") -> DataFrame:
    """Join on the chat, null or not, and ``key``."""
    right = right.withColumnsRenamed({"conv_id": "_conv", key: "_key"})
    return left.join(right, left["conv_id"].eqNullSafe(right["_conv"]) & (left[key] == right["_key"]), how).drop("_conv", "_key")


def steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): 0 for calls that need nothing, else one more than the latest step they need.

    A link says that a call comes at least ``least`` steps after the call it needs, or after the start if it needs none.
    Links to a call with a single open need go on to that need, so each round doubles the way they reach along a
    chain. A round always settles a call if one can be settled; the rest need a circle or a missing call.
    """
    call = ["conv_id", "call_id"]
    needs = calls.select(*call, F.explode("needs").alias("needed"), F.lit(1).cast("long").alias("least")).where("needed is not null")
    links = spool(needs.distinct().unionByName(calls.select(*call, F.lit(None).cast("string").alias("needed"), F.lit(0).cast("long").alias("least"))), "links")
    every = None
    while True:
        opened = F.col("needed").isNotNull()
        known = spool(links.groupBy(*call).agg(F.count("needed").alias("open"), F.max(F.when(~opened, F.col("least"))).alias("base"),
                                               F.max("needed").alias("next"), F.max(F.when(opened, F.col("least"))).alias("way")), "known-steps")
        settled = known.where("open = 0").select(*call, F.col("base").cast("int").alias("step"))
        every = settled if every is None else every.unionByName(settled)
        if not settled.limit(1).count() or not known.where("open > 0").limit(1).count():
            return every
        # only links along a circle ever grow beyond the number of calls
        link = lambda needed, least: F.struct(needed.alias("needed"), F.least(least, F.lit(1 << 40)).alias("least"))
        start = link(F.lit(None).cast("string"), F.col("least") + F.col("base"))
        onward = (F.when(F.col("open") == 0, F.array(start)).when(F.col("open") == 1, F.array(start, link(F.col("next"), F.col("least") + F.col("way"))))
                  .otherwise(F.array(link(F.col("needed"), F.col("least")))))
        # a link may reach a call that was settled some rounds ago
        ready = every.select(*call, F.lit(0).cast("long").alias("open"), F.col("step").cast("long").alias("base"))
        targets = known.where("open > 0").unionByName(ready, allowMissingColumns=True).withColumnRenamed("call_id", "needed")
        moved = _join(links.where(opened), targets, "left", "needed").select(*call, F.inline(onward))
        waiting = known.where("open > 0").select(*call, F.lit(None).cast("string").alias("needed"), F.col("base").alias("least"))
        links = spool(moved.unionByName(waiting).groupBy(*call, "needed").agg(F.max("least").alias("least")), "links")


def checked(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """``calls`` with ``valid``: all required parameters are there, every one is known and has its type.

    ``parameters`` (tool, parameter, type, required) has one row per parameter of a tool, so one small
    map per tool.
    """
    rules = parameters.groupBy("tool").agg(F.collect_list(F.struct("parameter", "type", "required")).alias("_rules"))
    patterns = F.create_map(*[F.lit(x) for pair in ACCEPTED.items() for x in pair])
    given = F.transform_values(F.from_json("arguments", "map<string,variant>"), lambda _, value: F.schema_of_variant(value))
    holds = F.forall("_rules", lambda r: F.when(F.array_contains(F.map_keys("_given"), r["parameter"]),
                                                F.coalesce(F.regexp_like(F.col("_given")[r["parameter"]], F.concat(F.lit("^("), patterns[r["type"]], F.lit(")$"))), F.lit(False)))
                     .otherwise(~r["required"]))
    known = F.size(F.array_except(F.map_keys("_given"), F.col("_rules")["parameter"])) == 0
    return (calls.withColumn("_json", F.try_parse_json("arguments")).withColumn("_given", given).join(rules, "tool", "left")
            .withColumn("valid", F.coalesce(F.schema_of_variant("_json").startswith("OBJECT") & holds & known, F.lit(False)))
            .withColumn("arguments", F.when(F.schema_of_variant("_json").startswith("OBJECT"), F.to_json("_json"))).drop("_rules", "_json", "_given"))


def linked(messages: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call: (conv_id, call_id, step, turn, tool, valid, answered, json).

    ``messages`` has conv_id, turn, kind (call or result), call_id, tool, arguments, needs and text.
    """
    calls = spool(_first(messages, "call", ["turn", "tool", "arguments", "needs"]), "calls")
    results = _first(messages, "result", ["turn", "text"]).select("conv_id", "call_id", F.col("text").alias("result"), F.lit(True).alias("answered"))
    whole = _join(_join(checked(calls, parameters), results, "left"), steps(calls), "left")
    listed = lambda c: F.to_json(F.array(c), {"ignoreNullFields": "false"})
    text = lambda c: F.when(F.col(c).isNull(), F.lit("null")).otherwise(listed(c).substr(F.lit(2), F.length(listed(c)) - 2))
    parts = [F.lit('{"arguments":'), F.coalesce("arguments", F.lit("null")), F.lit(',"id":'), text("call_id"), F.lit(',"name":'), text("tool"),
             F.lit(',"result":'), text("result"), F.lit("}")]
    return whole.select("conv_id", "call_id", "step", "turn", "tool", "valid", F.coalesce("answered", F.lit(False)).alias("answered"), F.concat(*parts).alias("json"))
