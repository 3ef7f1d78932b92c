"""Quality rules as a short-circuit cascade.

Every rule names one reason to reject a text.  A document is rejected by the
first rule that applies, and later rules are not evaluated for it.  The rules
are therefore put in order of rejections per second, both measured on a sample.
The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.text import SPACES, WORD, count_words, words

#: Rows on which a rule's cost and selectivity are estimated.
SAMPLE_ROWS = 400


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def word_chars(text: Column) -> Column:
    """Characters in words."""
    return F.length(F.regexp_replace(text, SPACES, "")).cast("long")


def symbols(text: Column) -> Column:
    """Characters out of ``#*$%&|<>``."""
    return F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return _bound(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long")


def repeated_words(text: Column, run: int = 5) -> Column:
    """Words inside runs of ``run`` words that the text holds twice or more."""

    def starts_of_repeats(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda value, at: F.struct(value.alias("run"), at.alias("at"))))
        return _bound(placed, lambda all_runs: F.array_sort(F.transform(F.filter(
            F.transform(all_runs, lambda x, i: F.struct(
                x["at"].alias("at"),
                (F.coalesce(x["run"] == F.get(all_runs, i - 1)["run"], F.lit(False))
                 | F.coalesce(x["run"] == F.get(all_runs, i + 1)["run"], F.lit(False))).alias("twice"))),
            lambda x: x["twice"]), lambda x: x["at"])))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda at, i: F.least(F.lit(run), F.coalesce(F.get(starts, i + 1) - at, F.lit(run)))),
            F.lit(0), lambda total, size: total + size)

    hashes = F.transform(words(text), lambda word: F.xxhash64(word))
    runs = _bound(hashes, lambda h: F.when(F.size(h) >= run, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(h) - run, F.lit(0))),
        lambda at: F.xxhash64(*[F.get(h, at + i) for i in range(run)]))).otherwise(F.array().cast("array<bigint>")))
    return _bound(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(
        _bound(starts_of_repeats(r), covered))).cast("long")


MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": count_words, "word_chars": word_chars, "n_symbols": symbols,
    "n_dup_lines": repeated_lines, "n_repeat_words": repeated_words,
    "n_letters": lambda text: F.length(F.regexp_replace(text, r"\P{L}+", "")).cast("long"),
    "n_capitals": lambda text: F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("long"),
    "n_lines": lambda text: F.size(F.split(text, "\n")).cast("long"),
}


@dataclass(frozen=True)
class Rule:
    """A reason to reject: ``rejects`` gets a function from measure to column."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


BASE_RULES = [
    Rule("few_words", lambda m: m("n_words") < 10),
    Rule("repeated_phrases", lambda m: 100 * m("n_repeat_words") > 20 * m("n_words")),
]

#: Bounds far outside running prose of any language written with letters.
RULES = BASE_RULES + [
    Rule("symbols", lambda m: 10 * m("n_symbols") > m("n_words")),
    Rule("repeated_lines", lambda m: 2 * m("n_dup_lines") > m("n_lines")),
    Rule("capitals", lambda m: 2 * m("n_capitals") > m("n_letters")),
    Rule("few_letters", lambda m: 2 * m("n_letters") < m("word_chars")),
]


def with_measures(docs: DataFrame, names: list[str]) -> DataFrame:
    """``docs`` with the named measures of ``text`` as columns; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({name: MEASURES[name](text) for name in names})


def _reader(measured: Sequence[str]) -> Callable[[str], Column]:
    """A measure's column where it is ``measured`` already, else its expression on ``text``."""
    text = F.coalesce("text", F.lit(""))
    return lambda name: F.col(name) if name in measured else MEASURES[name](text)


def order_rules(docs: DataFrame, rules: list[Rule], measured: Sequence[str] = ()) -> list[Rule]:
    """``rules`` with the most rejections per second first.

    Each rule runs on the first ``SAMPLE_ROWS`` rows that Spark reads, twice,
    and only its verdicts reach the driver.
    """
    measure = _reader(measured)

    def trial(verdict: Column) -> tuple[float, float]:
        seconds = []
        for _ in range(2):
            began = time.monotonic()
            found = docs.select(F.coalesce(verdict, F.lit(False)).alias("rejects")).take(SAMPLE_ROWS)
            seconds.append(time.monotonic() - began)
        return min(seconds), sum(row.rejects for row in found) / max(len(found), 1)

    idle, _ = trial(F.length("text") < 0)
    gains = {}
    for rule in rules:
        seconds, share = trial(rule.rejects(measure))
        gains[rule.name] = share / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda rule: -gains[rule.name])


def with_verdict(docs: DataFrame, rules: list[Rule] = RULES, measured: Sequence[str] = ()) -> DataFrame:
    """``docs`` with ``rejected_by``, the name of a rule that applies, or null.

    Null and empty texts have no words.  Columns of ``docs`` that are named as
    ``measured`` are used as they are.  Which of several rules is named depends on
    the measured order; whether one is named does not.
    """
    measure, verdict = _reader(measured), None
    for rule in order_rules(docs, rules, measured):
        reject = rule.rejects(measure)
        verdict = F.when(reject, rule.name) if verdict is None else verdict.when(reject, rule.name)
    return docs.withColumn("rejected_by", F.lit(None).cast("string") if verdict is None else verdict)
