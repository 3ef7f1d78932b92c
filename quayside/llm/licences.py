"""Licence notices and identifier tags in texts.

One Aho-Corasick automaton finds all phrases in a pass over a text's words.
Where it finds the tag in front of a licence identifier, the expression behind
the tag is parsed by the shunting-yard method and evaluated.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases, as words in lower case, and the label that each stands for.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = {
    "gnu general public license version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
}
TAG = "spdx license identifier"

#: Identifiers, in lower case, that allow use in training without conditions on the result.
PERMISSIVE = frozenset(["0bsd", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "cc-by-4.0", "cc0-1.0",
                        "isc", "mit", "unlicense", "zlib"])

_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"\s*(\(|\)|[A-Za-z0-9.+:-]+)")
_BINDS = {"or": 1, "and": 2, "with": 3}

#: Lower case for A-Z; everything in ASCII but letters and digits parts words.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, permissive boolean, score double")


def to_postfix(expression: str) -> list[str]:
    """A licence expression's identifiers and operators, operands first.

    Reading stops where the text no longer continues an expression; an
    expression with a missing operand or bracket gives an empty list.
    """
    out, waiting, operand, depth = [], [], True, 0
    for match in _TOKEN.finditer(expression):
        token = match[1].lower()
        if operand:
            if token == "(":
                waiting.append(token)
                depth += 1
                continue
            if token in _BINDS or token == ")":
                return []
            out.append(token)
            operand = False
        elif token in _BINDS:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand = True
        elif token == ")" and depth:
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
            depth -= 1
        else:
            break
    return [] if operand or depth else out + waiting[::-1]


def evaluate(postfix: list[str], allowed: frozenset[str] = PERMISSIVE) -> bool:
    """Whether the licences allow use: ``or`` leaves the choice, ``and`` binds to
    both, and an exception behind ``with`` changes nothing for the worse."""
    values = []
    for token in postfix:
        if token not in _BINDS:
            values.append(token.rstrip("+") in allowed)
            continue
        right, left = values.pop(), values.pop()
        values.append(left or right if token == "or" else left and right if token == "and" else left)
    return bool(values) and values[0]


@lru_cache(maxsize=4)
def _automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in phrases:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str | None, base: dict[str, str], notices: dict[str, str]) -> tuple:
    """One text's row of ``RESULT``."""
    words = (text or "").encode().translate(_FOLD).split()
    joined = f" {b' '.join(words).decode()} "
    starts, base_labels, labels, permissive = [], set(), set(), []
    seen = spaces = 0
    for end, phrase in _automaton((*base, *notices, TAG)).iter(joined):
        # Matches come in the order of their ends, so spaces are counted once.
        spaces, seen = spaces + joined.count(" ", seen, end), end
        if phrase in base:
            starts.append(spaces - 1 - phrase.count(" "))
            base_labels.add(base[phrase])
        if phrase == TAG and not permissive:
            for expression in _EXPRESSION.findall(text):
                parsed = to_postfix(expression)
                labels.update(token for token in parsed if token not in _BINDS)
                permissive.append(evaluate(parsed))
        elif phrase in notices:
            labels.add(notices[phrase])
    labels |= base_labels
    score = 1.0 if permissive else 0.9 if labels else 0.0
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base_labels)), ",".join(sorted(labels)), all(permissive) if permissive else None, score)


def licence_scan(text: Column, base: dict[str, str] = BASE_PHRASES, notices: dict[str, str] = NOTICES) -> Column:
    """A struct of ``RESULT`` for each text.

    ``n_base`` counts the places of base phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word number where one starts,
    null without any.  ``labels`` holds base labels, those of other notices and
    the identifiers of tagged expressions, sorted.  ``permissive`` is null
    without a tag.  ``score`` is 1 for a tagged text, 0.9 for a notice alone and
    0 for neither.  A null text counts as empty.
    """
    columns = [field.split()[0] for field in RESULT.split(", ")]

    @F.pandas_udf(RESULT)
    def scanned(texts: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame([scan(text, base, notices) for text in texts], columns=columns)
        return rows.astype({"first_word": "Int64", "last_word": "Int64", "permissive": "boolean"})

    return scanned(text)
