"""Tool calls of conversations, linked to their results and written as JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import saved

_CALL = ["conv_id", "call_id"]


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: 0 for calls that need no other, else one more
    than the highest level among those needed.

    Each pass places all calls whose needs are placed.  Calls on a cycle, and
    those that need a call which is missing, are left out.
    """
    needs = saved(calls.select(*_CALL, F.explode(F.array_distinct("needs")).alias("need")).distinct(), "needs")
    counts = needs.groupBy(*_CALL).count()
    levels = saved(calls.select(*_CALL).distinct().join(counts, _CALL, "left_anti")
                   .withColumn("level", F.lit(0)), "levels")
    newest = levels
    while not newest.isEmpty():
        placed = levels.select("conv_id", F.col("call_id").alias("need"), "level")
        # Only calls that need one of those placed last can have become ready.
        last = newest.select("conv_id", F.col("call_id").alias("need"))
        touched = needs.join(last, ["conv_id", "need"]).select(*_CALL).distinct()
        ready = (needs.join(touched, _CALL).join(placed, ["conv_id", "need"]).groupBy(*_CALL)
                 .agg(F.count("*").alias("met"), (F.max("level") + 1).alias("level"))
                 .join(counts.withColumnRenamed("count", "wanted"), _CALL).where("met = wanted")
                 .join(levels, _CALL, "left_anti").select(*_CALL, "level"))
        newest = saved(ready, "levels")
        levels = levels.union(newest)
    return levels


def _kind(type_name: Column) -> Column:
    """The kind of value that a type's name stands for, whatever its size or parts."""
    plain = F.regexp_extract(F.upper(type_name), "^[A-Z]+", 0)
    return (F.when(plain.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), "INTEGER")
            .when(plain.isin("DECIMAL", "FLOAT", "DOUBLE"), "NUMBER")
            .when(plain.isin("STRUCT", "MAP"), "OBJECT").otherwise(plain))


def _fits(value: Column, wanted: Column) -> Column:
    """Whether a value's type is of the wanted kind; whole numbers are numbers too."""
    value, wanted = _kind(value), _kind(wanted)
    return F.coalesce((value == wanted) | ((value == "INTEGER") & (wanted == "NUMBER")), F.lit(False))


def linked_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Every call with its level, its problem if it has one, and canonical JSON.

    ``calls``: ``conv_id, call_id, name, arguments`` (JSON text) and ``needs``,
    the ids of calls whose results it uses.  ``results``: ``conv_id, call_id,
    content``; of several results the smallest counts.  ``tools``: ``name``,
    ``types`` (map from argument to the name of a type, of which only the kind
    counts: whole number, number, text, boolean, list or object) and ``required``.

    ``problem`` is null or the first of: ``no_id``, ``bad_json`` (not one object,
    or a repeated key), ``unknown_tool``, ``missing_argument``,
    ``wrong_type`` (also of an argument that the tool doesn't have),
    ``unordered`` (on a cycle, or in need of a missing call), ``no_result``.
    ``json`` has sorted keys and no spaces; it is null for ``bad_json``.
    Conversations keep their order by ``level``, then ``call_id``.
    """
    answers = results.groupBy(*_CALL).agg(F.min("content").alias("result"))
    known = tools.select(F.col("name").alias("tool"), "types", "required")
    parsed = F.try_parse_json("arguments")
    given = F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed).cast("map<string,variant>")
    rows = (calls.join(answers, _CALL, "left").join(call_levels(calls.where("call_id is not null")), _CALL, "left")
            .join(known, F.col("name") == F.col("tool"), "left")
            .withColumn("given", F.transform_values(given, lambda _, value: F.schema_of_variant(value))))
    wrong = F.exists(F.map_entries("given"), lambda x: ~_fits(x["value"], F.try_element_at("types", x["key"])))
    problem = (F.when(F.col("call_id").isNull(), "no_id").when(F.col("given").isNull(), "bad_json")
               .when(F.col("tool").isNull(), "unknown_tool")
               .when(F.size(F.array_except("required", F.map_keys("given"))) > 0, "missing_argument")
               .when(wrong, "wrong_type").when(F.col("level").isNull(), "unordered")
               .when(F.col("result").isNull(), "no_result"))
    json = F.to_json(F.struct(parsed.alias("arguments"), F.col("call_id").alias("id"), "name", "result"))
    return rows.select(*_CALL, "level", problem.alias("problem"),
                       F.when(F.col("given").isNotNull(), json).alias("json"))
