"""Near-duplicate documents by a set similarity join over chosen paths.

Documents are sets of word shingles, each with a short sketch of minwise tokens.
In every tree, documents that share the selected token go down the same path.  All
pairs of a small node are compared by their sketches, and those that look alike by
their full sets.  Documents that are linked already, in whatever way, need no
comparison with each other, so a node is done when all its documents are linked.

A large node is dealt into blocks.  Each block gets those documents near the node's
middle too, so that copies that were edited apart meet what they have in common.  If
only few documents then stand apart from the node's main group, they are compared
with the whole node, block by block.  If many do, the node is branched by further
tokens, each time others, until no node is open.

Two documents of similarity s part in one tree with probability 1 - s, so each
further tree multiplies the chance to miss a pair by 1 - s.  Nodes are branched
again in so many ways that a pair at the threshold stays together in one of
them on average.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from quayside.llm.components import components, lowest_reachable
from quayside.llm.storage import Steps
from quayside.llm.text import WORD, mix, shingles

#: Minwise tokens kept of each document.
TOKENS = 64
#: Nodes up to this weight are compared exhaustively by one task.
SMALL_NODE = 4096
#: Shingles that weigh as much as one document.
SHINGLES = 4096
#: Documents near the middle of a large node that every block of it gets.
LEADERS = 16
#: Documents of a large node, on average, that its commonest tokens are taken from.
SAMPLE = 32
#: Trees of the first pass; the others then leave out what these have linked.
FIRST_TREES = 2
#: Estimated similarity, in percent below the threshold, from which a pair's
#: full sets are compared: over three standard deviations of the estimate.
MARGIN = 18

_SIGNED = "doc_id long, n_shingles long, low long, high long, tokens array<int>"


def _minwise(runs: np.ndarray) -> np.ndarray:
    """For each of ``TOKENS`` random orders, the first shingle of the set."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max)
    factors = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
    for at in range(0, len(runs), 4096):
        part = runs[at:at + 4096]
        np.minimum(least, (part[:, None] * factors).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def shingle_sets(docs: DataFrame, length: int) -> DataFrame:
    """Size, two hashes of the whole set and the minwise tokens per document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, low, high, tokens = [], [], [], []
            for data in batch.column("text").cast(pa.binary()).to_pylist():
                runs = shingles((data or b"").lower(), length)
                sizes.append(len(runs))
                low.append(runs.sum(dtype=np.uint64))
                high.append(mix(runs ^ np.uint64(length)).sum(dtype=np.uint64))
                tokens.append(_minwise(runs))
            flat = pa.array(np.concatenate(tokens)) if tokens else pa.array([], pa.int32())
            ends = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * TOKENS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(np.array(low, np.uint64).view(np.int64)),
                 pa.array(np.array(high, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(ends, flat)],
                ["doc_id", "n_shingles", "low", "high", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, _SIGNED)


def _roots(sets: DataFrame, trees: range) -> DataFrame:
    """The first node of each set in every tree, and the places of tokens used so far as bits."""
    roots = [F.struct(F.xxhash64(F.lit(i), F.get("tokens", F.lit(i % TOKENS))).alias("node"),
                      F.lit(1 << i % TOKENS).cast("long").alias("used")) for i in trees]
    return sets.select("id", "weight", F.inline(F.array(*roots)))


def _branches(large: DataFrame, percent: int) -> DataFrame:
    """Child nodes by the values of several tokens at places not used before.

    The more alike the wanted pairs are, the more tokens are taken at a time.
    """
    share = min(percent, 99) / 100
    step = min(8, max(1, int(math.log(0.5) / math.log(share))))
    ways = max(2, math.ceil(share ** -step))
    places = F.array_sort(F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(TOKENS - 1)), lambda at: F.getbit("used", at) == 0),
        lambda at: F.struct(F.xxhash64("node", at).alias("order"), at.alias("at"))))
    large = large.withColumn("places", F.slice(places, 1, step * ways)["at"])
    children = []
    for i in range(ways):
        chosen = F.slice("places", i * step + 1, step)
        children.append(F.when(F.size(chosen) > 0, F.struct(
            F.xxhash64("node", F.lit(i), F.transform(chosen, lambda at: F.get("tokens", at))).alias("node"),
            F.aggregate(chosen, F.col("used"), lambda used, at: used.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), at))).alias("used"))))
    return large.select("id", "weight", F.inline(F.array_compact(F.array(*children))))


@F.pandas_udf(ArrayType(IntegerType()))
def _commonest(samples: pd.Series) -> pd.Series:
    """The commonest token at each place of several token lists."""
    out = []
    for sample in samples:
        tokens = np.stack(list(sample))
        counts = (tokens[:, None] == tokens[None]).sum(axis=0)
        out.append(tokens[counts.argmax(axis=0), np.arange(tokens.shape[1])])
    return pd.Series(out)


def _leaders(large: DataFrame) -> DataFrame:
    """The documents of each large node that have most of its commonest tokens."""
    middle = (large.select("node", "id", "tokens", "total")
              .where(F.pmod(F.xxhash64("id", "node"), "total") < SAMPLE)
              .groupBy("node").agg(F.collect_list("tokens").alias("sample"))
              .select("node", _commonest("sample").alias("middle")))
    equal = F.aggregate(F.zip_with("tokens", "middle", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    order = Window.partitionBy("node").orderBy(F.desc("equal"), "id")
    return (large.join(middle, "node").select("node", "id", equal.alias("equal"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= LEADERS).select("node", "id"))


def _dealt(large: DataFrame, everywhere: Column, small_node: int) -> DataFrame:
    """Blocks of large nodes, each with one part of the node and all rows that are ``everywhere``."""
    parts = F.ceil(2 * F.col("total") / small_node).cast("int")
    own = F.array(F.pmod(F.xxhash64("id", "node"), parts).cast("int"))
    blocks = F.when(everywhere, F.sequence(F.lit(0), parts - 1)).otherwise(own)
    return (large.select("node", "id", "group", F.explode(blocks).alias("part"))
            .select(F.xxhash64("node", "part").alias("node"), "id", "group"))


def _whole(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables that never part rows of one key."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        at = int(np.searchsorted(keys, keys[-1]))
        if at or waiting and waiting[-1].column(key)[-1].as_py() != keys[0]:
            done = [*waiting, batch.slice(0, at)]
            yield pa.Table.from_batches(done)
            waiting = []
        waiting.append(batch.slice(at))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _clusters(nodes: DataFrame, percent: int) -> DataFrame:
    """Sets of documents within a node that look alike, as ``cluster, members``.

    ``nodes`` has ``node, id, group, tokens``.  Only pairs of different groups are
    compared, each row with the one behind it, then with the one after that, and so
    on for all nodes at once.
    """
    least = math.ceil((percent - MARGIN) * TOKENS / 100)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole(batches, "node"):
            node, ids, group = (rows.column(name).to_numpy() for name in ("node", "id", "group"))
            # The low byte of a token tells enough here.
            tokens = rows.column("tokens").combine_chunks().flatten().to_numpy().astype(np.uint8).reshape(len(ids), TOKENS)
            last = np.searchsorted(node, node, side="right")
            at, found = np.arange(len(ids), dtype=np.int32), [(np.zeros(0, np.int32),) * 2]
            for step in range(1, len(ids)):
                at = at[at + step < last[at]]
                if not len(at):
                    break
                one = at[group[at] != group[at + step]]
                one = one[(tokens[one] == tokens[one + step]).sum(axis=1) >= least]
                found.append((one, one + step))
            a, b = (np.concatenate(side) for side in zip(*found))
            label = lowest_reachable(len(ids), a, b)
            member = np.unique(np.concatenate([a, b]))
            member = member[np.lexsort((ids[member], label[member]))]
            starts = np.flatnonzero(np.diff(label[member], prepend=-1))
            ids = ids[member]
            keys = np.add.reduceat(mix(ids.view(np.uint64) + np.uint64(1)), starts) if len(starts) else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids)), pa.int32()), pa.array(ids))],
                ["cluster", "members"])

    return (nodes.repartition("node").sortWithinPartitions("node")
            .mapInArrow(find, "cluster long, members array<long>").dropDuplicates(["cluster"]))


def _similar(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links between similar sets: enough of them to connect all that are linked.

    A set that has been reached is compared only with those not reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.repeat(np.arange(len(sets)), sizes)
    ends = np.cumsum(sizes)
    held = np.zeros(len(values), np.int32)
    left, reached = np.arange(len(sets)), []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
            codes_left = codes[np.isin(own, left)]
            continue
        one = reached.pop()
        mine = codes[ends[one] - sizes[one]:ends[one]]
        held[mine] = 1
        shared = np.add.reduceat(held[codes_left], np.cumsum(sizes[left]) - sizes[left])
        held[mine] = 0
        near = 100 * shared >= percent * (sizes[one] + sizes[left] - shared)
        if near.any():
            yield one, left[near]
            reached.extend(left[near])
            left = left[~near]
            codes_left = codes[np.isin(own, left)]


def _links(clusters: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of documents whose full shingle sets are similar enough.

    They connect whatever is linked within a cluster.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole(batches, "cluster"):
            cluster, ids = rows.column("cluster").to_numpy(), rows.column("id").to_numpy()
            texts = rows.column("text").cast(pa.binary())
            starts = np.flatnonzero(np.append(True, cluster[1:] != cluster[:-1]))
            pairs = [np.zeros((2, 0), np.int64)]
            for start, end in zip(starts, [*starts[1:], len(ids)]):
                sets = [shingles(text.as_py().lower(), length) for text in texts[start:end]]
                for one, near in _similar(sets, percent):
                    pairs.append(np.stack([np.full(len(near), ids[start + one]), ids[start + near]]))
            a, b = np.concatenate(pairs, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    members = clusters.select("cluster", F.explode("members").alias("id"))
    texts = docs.select(F.col("doc_id").alias("id"), "text").where(F.col("text").rlike(WORD))
    return (members.join(texts, "id").repartition("cluster").sortWithinPartitions("cluster")
            .mapInArrow(compare, "a long, b long"))


def linked(sets: DataFrame, docs: DataFrame, links: DataFrame, length: int, percent: int, trees: int,
           small_node: int, steps: Steps) -> DataFrame:
    """A link ``a, b`` from every linked id to the smallest one of its group.

    ``sets`` has ``id, weight, tokens``; ``links`` are pairs ``a, b`` known beforehand.
    """
    base = len(steps.made)
    groups = components(links, steps)
    nodes, further = steps.saved(_roots(sets, range(min(FIRST_TREES, trees))), "nodes"), range(FIRST_TREES, trees)
    while not nodes.isEmpty():
        placed = nodes.join(groups.toDF("id", "group"), "id", "left").withColumn("group", F.coalesce("group", "id"))
        unsettled = (placed.groupBy("node").agg(F.sum("weight").alias("total"), F.min("group").alias("low"), F.max("group").alias("high"))
                     .where("low < high").select("node", "total"))
        unsettled = steps.saved(placed.join(unsettled, "node"), "open")
        blocks = unsettled.where(F.col("total") <= small_node).select("node", "id", "group")
        large = unsettled.where(F.col("total") > small_node)
        following = []
        if not large.isEmpty():
            main = (large.groupBy("node", "group").agg(F.sum("weight").alias("part")).groupBy("node")
                    .agg(F.max(F.struct("part", "group")).alias("main")))
            few = 2 * (F.col("total") - F.col("main.part")) <= small_node
            large = steps.saved(large.join(sets.select("id", "tokens"), "id").join(main, "node").withColumn("few", few), "large")
            many = large.where("not few")
            leads = many.join(_leaders(many).withColumn("leads", F.lit(True)), ["node", "id"], "left")
            blocks = (blocks.union(_dealt(large.where("few"), F.col("group") != F.col("main.group"), small_node))
                      .union(_dealt(leads, F.col("leads").isNotNull(), small_node)))
            following.append(_branches(many, percent))
        if further:
            following.append(_roots(sets, further))
            further = range(0)
        clusters = steps.saved(_clusters(blocks.join(sets.select("id", "tokens"), "id"), percent), "clusters")
        groups = components(_links(clusters, docs, length, percent).union(groups), steps)
        if not following:
            break
        nodes = steps.saved(reduce(DataFrame.union, following), "nodes")
        steps.forget(base, keep=[groups, nodes])
    steps.forget(base, keep=[groups])
    return groups


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80,
                    trees: int = 10, small_node: int = SMALL_NODE) -> DataFrame:
    """Per document its set size and the group of near copies it belongs to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are
    taken with A-Z in lower case.  Two documents are linked if ``length``-word
    shingles in both are at least ``percent`` percent of those in either;
    ``component_id`` is the smallest doc_id that links lead to, and ``kept``
    marks it.  Null, empty and blank texts have no shingles, are linked with
    nothing and are kept.  Equal sets are linked without a comparison, so any
    number of copies counts as one set.  Rows that share a doc_id stand for one
    document; a row without a doc_id is kept only if no row with one has its
    shingles.  ``small_node`` bounds what one task compares at a time.
    """
    steps = Steps(docs.sparkSession)
    signed = steps.saved(shingle_sets(docs, length), "signed")
    same = ["n_shingles", "low", "high"]
    filled = signed.where("n_shingles > 0")
    weight = (1 + F.floor(F.col("n_shingles") / SHINGLES)).alias("weight")
    sets = steps.saved(filled.groupBy(*same).agg(F.min("doc_id").alias("id"), F.min_by("tokens", "doc_id").alias("tokens"))
                       .select(*same, "id", weight, "tokens"), "sets")
    # Rows that share a doc_id but not a set are linked through that doc_id.
    repeated = filled.groupBy("doc_id").count().where("count > 1").select("doc_id")
    own = filled.join(repeated, "doc_id").join(sets, same).where("doc_id <> id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    groups = linked(sets.where("id is not null"), texts, own, length, percent, trees, small_node, steps)
    reached = sets.join(groups, F.col("id") == F.col("a"), "left").select(
        *same, F.coalesce("b", "id").alias("component_id"))
    return signed.join(reached, same, "left").select(
        "doc_id", "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))
