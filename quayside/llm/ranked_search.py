"""Ranked lexical search for many queries at once, with the work on common terms shared.

Terms that stand in exactly the same queries form one set, which is scored once per
document for all of them.  Sets that several queries add up are joined into larger
ones, and those again, so queries share whole partial sums: a graph that leads from
term sets over joined sets to queries.  Every task adds its documents up along this
graph and keeps only its best ones per query.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.storage import saved

#: Queries that are answered in one pass over the documents.
BLOCK = 1024
#: Partial sums that a task holds at a time.
CELLS = 1 << 21

_SPLIT = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or b"").translate(_SPLIT).split()


@dataclass
class SharingGraph:
    """How queries are added up from sets of terms.

    ``set_of`` gives each term's set.  ``joins`` lists, level by level, the two
    sums behind every further sum.  Query ``i`` is the total of
    ``parts[starts[i]:starts[i + 1]]``.
    """

    set_of: np.ndarray
    sets: int
    joins: list[tuple[np.ndarray, np.ndarray]]
    parts: np.ndarray
    starts: np.ndarray

    @property
    def sums(self) -> int:
        return self.sets + sum(len(left) for left, _ in self.joins)


def sharing_graph(queries: list[set[int]], n_terms: int) -> SharingGraph:
    """Find what the queries share; none of them may be empty.

    A query lists its sums from the most to the least used.  Neighbours that stand
    side by side in several lists become one new sum there, until no two do, so
    every pass takes time in proportion to the lists.
    """
    users = defaultdict(list)
    for i, query in enumerate(queries):
        for term in query:
            users[term].append(i)
    numbers: dict[tuple[int, ...], int] = {}
    set_of = np.zeros(n_terms, np.int64)
    for term, used_by in users.items():
        set_of[term] = numbers.setdefault(tuple(used_by), len(numbers))
    used = Counter({number: len(used_by) for used_by, number in numbers.items()})
    lists = [sorted({int(set_of[t]) for t in query}, key=lambda s: (-used[s], s)) for query in queries]
    joins, size = [], len(numbers)
    while True:
        pairs = Counter(pair for parts in lists for pair in zip(parts, parts[1:]))
        made: dict[tuple[int, int], int] = {}
        for i, parts in enumerate(lists):
            out, at = [], 0
            while at < len(parts):
                pair = tuple(parts[at:at + 2])
                after = tuple(parts[at + 1:at + 3])
                if pairs.get(pair, 0) > 1 and pairs[pair] >= pairs.get(after, 0):
                    out.append(made.setdefault(pair, size + len(made)))
                    at += 2
                else:
                    out.append(parts[at])
                    at += 1
            lists[i] = out
        if not made:
            break
        joins.append((np.array([a for a, _ in made]), np.array([b for _, b in made])))
        size += len(made)
    starts = np.cumsum([0, *map(len, lists)])
    return SharingGraph(set_of, len(numbers), joins, np.concatenate(lists), starts)


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and those of ``numbers`` with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, found, counts = [], [0], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = terms(text)
                lengths.append(len(words))
                for word, n in Counter(words).items():
                    if word in numbers:
                        found.append(numbers[word])
                        counts.append(n)
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))],
                ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, counts array<long>")


def _best(rows: DataFrame, top: int, *keys) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


class _Leaders:
    """The best documents of every query among those seen so far."""

    def __init__(self, queries: int, top: int):
        self.top = top
        self.least = np.ones(queries, np.int64)
        self.rows = np.zeros((3, 0), np.int64)
        self.new: list[np.ndarray] = []
        self.waiting = 0

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        query, doc = np.nonzero(scores >= self.least[:, None])
        self.new.append(np.stack([query, scores[query, doc], doc_ids[doc]]))
        self.waiting += len(query)
        if self.waiting > 4 * self.top * len(self.least):
            self.settle()

    def settle(self) -> np.ndarray:
        rows = np.concatenate([self.rows, *self.new], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], np.arange(len(self.least)))
        place = np.arange(rows.shape[1]) - first[rows[0]]
        last = rows[:, place == self.top - 1]
        self.least[last[0]] = last[1]
        self.rows, self.new, self.waiting = rows[:, place < self.top], [], 0
        return self.rows


def _scored(postings: DataFrame, ids: list, graph: SharingGraph, weights: np.ndarray,
            documents: int, length: int, top: int) -> DataFrame:
    """Each task's best documents per query."""
    step = max(1, CELLS // max(graph.sums, len(graph.parts)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = _Leaders(len(ids), top)
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                found, counts = part.column("terms"), part.column("counts").flatten().to_numpy()
                doc = np.repeat(np.arange(part.num_rows), found.value_lengths().to_numpy())
                term = found.flatten().to_numpy()
                norm = 50 + 50 * part.column("n_terms").to_numpy() * documents // length
                gain = weights[term] * (1_000_000_000 * counts // (1000 * counts + 20 * norm[doc]))
                sums = np.zeros((graph.sums, part.num_rows), np.int64)
                np.add.at(sums, (graph.set_of[term], doc), gain)
                end = graph.sets
                for left, right in graph.joins:
                    np.add(sums[left], sums[right], out=sums[end:end + len(left)])
                    end += len(left)
                leaders.add(np.add.reduceat(sums[graph.parts], graph.starts[:-1], axis=0), part.column("doc_id").to_numpy())
        query, scores, docs = leaders.settle()
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids[i] for i in query], pa.int64()), pa.array(docs), pa.array(scores)],
            ["item_id", "doc_id", "score"])

    named = postings.where("doc_id is not null and size(terms) > 0")
    return named.mapInArrow(score, "item_id long, doc_id long, score long")


def _ranked(docs: DataFrame, queries: Iterable[tuple[int | None, set[bytes]]], top: int) -> DataFrame:
    """The best documents for a bounded number of queries."""
    ids, sets = zip(*queries)
    numbers = {term: i for i, term in enumerate(sorted(set().union(*sets)))}
    graph = sharing_graph([{numbers[term] for term in terms} for terms in sets], len(numbers))
    postings = saved(_postings(docs, numbers), "postings")
    documents, length = postings.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    held = np.zeros(len(numbers), np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()])
    return _scored(postings, list(ids), graph, weights, documents, length, top)


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 50, block: int = BLOCK) -> DataFrame:
    """The ``top`` documents for each item, as ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored.  A document scores for each different term of the item that
    it holds: the more often, and the fewer other documents hold the term, the more.
    Long documents need a term more often.  All sums are whole numbers, so results do
    not depend on how rows are spread; equal scores rank by doc_id.

    Items that share an item_id, null included, are one item with the terms of all.
    Items without a term, and documents without one, have no rank.  A document without
    a doc_id counts in the statistics but is not returned; rows that share a doc_id
    are ranked each by itself.  Items are taken in blocks of about ``block``, so any
    number of them fits in memory.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms(text))) for text in batch.column("text").cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(found, pa.list_(pa.binary()))], ["item_id", "terms"])

    asked = saved(items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
                  .mapInArrow(split, "item_id long, terms array<binary>").where("size(terms) > 0"), "items")
    blocks = math.ceil(asked.select("item_id").distinct().count() / block)
    found = []
    for i in range(blocks):
        queries = defaultdict(set)
        for item, words in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).toLocalIterator():
            queries[item].update(map(bytes, words))
        if queries:
            found.append(_ranked(docs, queries.items(), top))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    # Two steps, so that no task ranks what all other tasks found for one item.
    some = _best(reduce(DataFrame.union, found), top, "item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    return _best(some.drop("rank"), top, "item_id").select("item_id", "rank", "doc_id", "score")
