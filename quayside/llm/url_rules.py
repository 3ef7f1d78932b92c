"""Allow and block rules for URLs, the most exact rule deciding.

Rules stand in a trie over host labels from the last to the first, with a trie over
path segments at each host.  A URL follows one way down, however many rules exist.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import saved

#: Rules that a task holds at a time, about 100 bytes each.
BLOCK = 500_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both are empty without ``://``."""
    cut = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, cut, 1), _UPPER, _LOWER), F.regexp_extract(url, cut, 2)


class RuleTrie:
    """Rules ``host, path, verdict``; of equal rules the smallest verdict counts."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.hosts: dict = {}
        for host, path, verdict in rules:
            node = self.hosts
            for label in reversed(host.split(".")):
                node = node.setdefault(label, {})
            # Keys of text lead on to labels, the key None to the host's paths.
            node = node.setdefault(None, {})
            *segments, last = path.split("/")
            for segment in segments:
                node = node.setdefault(segment, {})
            # A path may end within a segment: such ends are kept by their text.
            ends = node.setdefault(None, {})
            ends[last] = min(ends.get(last, (host + path, verdict)), (host + path, verdict))

    def longest(self, host: str, path: str) -> tuple[str, str] | None:
        """Text and verdict of the longest rule that fits."""
        found, node, segments = [], self.hosts, path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            if None in node:
                found += self._along(node[None], segments)
        return max(found, key=lambda rule: len(rule[0]), default=None)

    @staticmethod
    def _along(node: dict, segments: list[str]) -> Iterable[tuple[str, str]]:
        for segment in segments:
            ends = node.get(None, {})
            yield from (rule for end, rule in ends.items() if segment.startswith(end))
            node = node.get(segment)
            if node is None:
                return


def with_verdicts(urls: DataFrame, rules: DataFrame, otherwise: str = "allow", block: int = BLOCK) -> DataFrame:
    """``urls`` with ``host``, ``path``, the ``rule`` that decides, and its ``verdict``.

    ``urls`` has a column ``url``; columns with the names of the new ones are replaced.
    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains where the URL's path starts with the rule's; the longest decides, and
    of rules of one length the one with the longest host.  Rules with a null are
    ignored.  Without a fitting rule, ``rule`` is null and the verdict ``otherwise``;
    that holds for null URLs and texts without a host too.  Rules are taken in blocks
    of about ``block``, so any number of them fits in memory.
    """
    host, path = host_and_path(F.col("url"))
    urls = urls.withColumns({"host": host, "path": path, "rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    rules = rules.select("host", "path", "verdict").dropna()
    blocks = math.ceil(rules.count() / block)
    for i in range(blocks):
        part = rules.where(F.pmod(F.xxhash64("host", "path"), F.lit(blocks)) == i)
        trie = urls.sparkSession.sparkContext.broadcast(RuleTrie(map(tuple, part.toLocalIterator())))

        @F.pandas_udf("rule string, verdict string")
        def longest(host: pd.Series, path: pd.Series) -> pd.DataFrame:
            found = [trie.value.longest(*url) or (None, None) for url in zip(host, path)]
            return pd.DataFrame(found, columns=["rule", "verdict"])

        urls = urls.withColumn("_found", longest("host", "path"))
        better = F.col("_found.rule").isNotNull() & (F.col("rule").isNull() | (F.length("_found.rule") > F.length("rule")))
        urls = urls.withColumns({name: F.when(better, F.col(f"_found.{name}")).otherwise(F.col(name))
                                 for name in ("rule", "verdict")}).drop("_found")
        if blocks > 1:
            urls = saved(urls, "urls")
    return urls
