"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import Steps

#: Links that one task joins at a time, 16 bytes each.
LINKS = 2_000_000


def lowest_reachable(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes numbered from 0 with links between ``a`` and ``b``, the lowest that each can reach."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == low).all() and (label[b] == low).all():
            return label
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task, each node hung on the lowest that it reaches there."""
    rows = list(batches)
    a, b = (np.concatenate([np.zeros(0, np.int64), *[batch.column(side).to_numpy() for batch in rows]]) for side in "ab")
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    low = nodes[lowest_reachable(len(nodes), places[:len(a)], places[len(a):])]
    hung = low < nodes
    yield pa.RecordBatch.from_arrays([pa.array(nodes[hung]), pa.array(low[hung])], ["a", "b"])


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))


def components(links: DataFrame, steps: Steps, per_task: int = LINKS) -> DataFrame:
    """A link ``a, b`` from every linked node to the smallest that it can reach, but for
    the smallest itself.

    ``links`` holds pairs of long ids ``a, b``.  Tasks join the links that they hold, so
    links that fit in one task are done at once.  Otherwise every pass hangs the
    larger neighbours of a node on its smallest neighbour, then does the same for
    the smaller ones, so that each component ends as a star around its smallest node
    after a number of passes that grows with the logarithm of its size.
    """
    base = len(steps.made)
    links = steps.saved(links.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long")), "links")
    state = None
    while True:
        parts = 1 + links.count() // per_task
        links = steps.saved(links.repartition(parts).mapInArrow(_joined, "a long, b long"), "joined")
        steps.forget(base, keep=[links])
        if parts == 1:
            break
        both = links.union(links.select("b", "a"))
        larger = (both.where("b > a").join(_smallest_neighbour(both), "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lows = _smallest_neighbour(larger)
        smaller = (larger.join(lows, "a").where("b <> low")
                   .select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .union(lows.select("a", "low")).distinct())
        links = steps.saved(smaller.where("a <> b"), "links")
        steps.forget(base, keep=[links])
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return links
