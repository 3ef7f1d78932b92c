"""Tool-call linking and token totals on small made-up rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from quayside.llm.queries import document_token_totals, token_round_trip
from quayside.llm.token_totals import TokenTotals
from quayside.llm.tool_calls import linked_calls

CHANGES = "source string, lang string, tokenizer string, old_tokens long, new_tokens long"


def test_batches_count_once_and_signed(spark, scratch):
    totals = TokenTotals(spark, f"{scratch}/totals")
    load = spark.createDataFrame([("a", "en", "t1", None, 5), ("a", "en", "t1", None, 7), ("b", None, "t1", None, 3)], CHANGES)
    assert totals.totals().count() == 0
    assert totals.commit("1", load) and not totals.commit("1", load)
    change = spark.createDataFrame([("a", "en", "t1", 7, 9), ("a", "en", "t1", 5, None), ("b", None, "t1", 3, None),
                                    (None, None, None, None, None)], CHANGES)
    assert totals.commit("2", change) and totals.commit("3", load.limit(0))
    assert [tuple(r) for r in totals.totals().collect()] == [("a", "en", "t1", 1, 9)]


def test_totals_count_every_document(spark, tmp_path):
    rows = [(1, "a", "en", "one two"), (2, "a", "en", "one two"), (3, "b", None, "one two"), (4, "b", None, None),
            (5, "b", None, None), (6, "c", "en", "three")]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    tokens = {r.doc_id: r.n_tokens for r in token_round_trip(spark, str(tmp_path)).collect()}
    got = {r.source: tuple(r)[3:] for r in document_token_totals(spark, str(tmp_path)).collect()}
    assert got == {"a": (2, 2 * tokens[1], 1, tokens[1]), "b": (3, tokens[3], 2, 0), "c": (1, tokens[6], 1, tokens[6])}


def test_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls of one conversation.
    calls = spark.createDataFrame([
        (1, "a", "add", '{"y": 2, "x": 1}', []), (1, "b", "add", '{"x": 1, "y": 2}', ["a"]),
        (1, "c", "add", '{"x": 1}', ["b", "a"]), (1, "d", "add", '{"x": "1", "y": 2}', []),
        (1, "e", "none", "{}", []), (1, "f", "add", "{x", []), (1, "g", "add", '{"x":1,"y":2}', ["h"]),
        (1, "h", "add", '{"x":1,"y":2}', ["g"]), (1, "i", "add", '{"x":1,"y":2}', None), (1, None, "add", None, None),
    ], "conv_id long, call_id string, name string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, c, f"r{c}") for c in "abcdefgh"] + [(1, "a", "ra2")], "conv_id long, call_id string, content string")
    tools = spark.createDataFrame([("add", {"x": "BIGINT", "y": "BIGINT"}, ["x", "y"])],
                                  "name string, types map<string,string>, required array<string>")
    got = {r.call_id: r for r in linked_calls(calls, results, tools).collect()}
    assert {k: r.problem for k, r in got.items()} == {
        "a": None, "b": None, "c": "missing_argument", "d": "wrong_type", "e": "unknown_tool", "f": "bad_json",
        "g": "unordered", "h": "unordered", "i": "no_result", None: "no_id"}
    assert [got[k].level for k in "abcgi"] == [0, 1, 2, None, 0]
    assert got["a"].json == json.dumps({"arguments": {"x": 1, "y": 2}, "id": "a", "name": "add", "result": "ra"}, separators=(",", ":"))
    assert linked_calls(calls.limit(0), results, tools).count() == 0


def test_arguments_are_checked_by_kind(spark):
    # Made-up calls with one argument each.
    values = ["1.5", "2.0", "3", '"4"', "true", "[1]", '{"a":1}', "null"]
    calls = spark.createDataFrame([(1, f"{kind}{i}", kind, f'{{"x":{value}}}', []) for kind in ("number", "whole", "list")
                                   for i, value in enumerate(values)],
                                  "conv_id long, call_id string, name string, arguments string, needs array<string>")
    results = calls.select("conv_id", "call_id", F.lit("r").alias("content"))
    tools = spark.createDataFrame([("number", {"x": "DOUBLE"}, ["x"]), ("whole", {"x": "INT"}, ["x"]), ("list", {"x": "ARRAY<STRING>"}, ["x"])],
                                  "name string, types map<string,string>, required array<string>")
    right = {r.call_id for r in linked_calls(calls, results, tools).where("problem is null").collect()}
    assert right == {"number0", "number1", "number2", "whole2", "list5"}
