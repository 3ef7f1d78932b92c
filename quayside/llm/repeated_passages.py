"""Removal of passages that stand in a corpus more than once.

A passage counts from ``window`` consecutive words on.  Looking for repeated
windows starts at half that length, with one run chosen from the runs inside
each window, so equal windows choose equal runs.  Only windows whose run is
repeated are then looked at in full, at twice the length.  Longer passages need
no further doubling: their windows cover them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import extended, saved
from quayside.llm.text import window_hashes, word_hashes, word_spans

_KEY = ["doc_key", "text_key"]
_RUNS = "doc_key long, text_key int, hash long, span long"
#: The span of all windows of a text.
_WHOLE = 0x7FFFFFFF


def _runs_table(batch: pa.RecordBatch, found: list[tuple]) -> pa.RecordBatch:
    """Rows of ``_RUNS``: per document its run hashes and the windows they stand
    for, the first and the last one packed into a number."""
    counts = [len(hashes) for hashes, _, _ in found]
    columns = [pa.array(np.repeat(batch.column(key).to_numpy(), counts)) for key in _KEY]
    hashes, first, last = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (
        [hashes.view(np.int64) for hashes, _, _ in found], [one[1] for one in found], [one[2] for one in found]))
    return pa.RecordBatch.from_arrays([*columns, pa.array(hashes), pa.array(first << 32 | last)], [*_KEY, "hash", "span"])


def _chosen_runs(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The smallest run of half length in each window, once per run: its hash
    and the first and last window that chose it."""
    runs = window_hashes(hashes, (window + 1) // 2)
    inside = window - (window + 1) // 2 + 1
    if len(runs) < inside:
        return runs[:0], np.zeros(0, int), np.zeros(0, int)
    chosen = np.lib.stride_tricks.sliding_window_view(runs, inside).argmin(axis=1)
    chosen += np.arange(len(chosen))
    first = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    return runs[chosen[first]], first, np.append(first[1:], len(chosen)) - 1


def _half_runs(texts: DataFrame, window: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_chosen_runs(word_hashes(data, *word_spans(data)), window)
                     for data in batch.column("text").cast(pa.binary()).to_pylist()]
            yield _runs_table(batch, found)

    return texts.mapInArrow(cut, _RUNS)


def _marked(spans: list[int], size: int, reach: int) -> np.ndarray:
    """Which of ``size`` places lie in a span, each a packed first and last
    place, the last extended by ``reach``."""
    packed = np.array(spans, np.int64)
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, packed >> 32, 1)
    np.add.at(steps, np.minimum((packed & 0xFFFFFFFF) + reach + 1, size), -1)
    return np.cumsum(steps[:-1]) > 0


def _full_windows(candidates: DataFrame, window: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                   batch.column("spans").to_pylist()):
                hashes = window_hashes(word_hashes(data, *word_spans(data)), window)
                at = np.flatnonzero(_marked(spans, len(hashes), 0))
                found.append((hashes[at], at, at))
            yield _runs_table(batch, found)

    return candidates.mapInArrow(cut, _RUNS)


def _repeated(runs: DataFrame) -> DataFrame:
    """Per document the windows whose run stands in more than one place."""
    twice = runs.groupBy("hash").count().where("count > 1").select("hash")
    return (runs.join(twice, "hash", "left_semi").groupBy(*_KEY)
            .agg(F.collect_list("span").alias("spans")))


def _copies(rows: DataFrame) -> DataFrame:
    """Keys of texts that stand on several rows; ``again`` marks all but one."""
    same = [F.xxhash64("text").alias("hash"), F.xxhash64(F.lit(1), "text").alias("hash2")]
    texts = rows.where("text is not null").select(*_KEY, *same)
    groups = texts.groupBy("hash", "hash2").agg(F.count("*").alias("rows"), F.min("doc_key").alias("first"))
    return (texts.join(groups.where("rows > 1"), ["hash", "hash2"])
            .select(*_KEY, (F.col("doc_key") > F.col("first")).alias("again")).distinct())


def without_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` with ``text`` freed of repeated passages, and two counts.

    Each word is removed that lies in a run of ``window`` words which also
    starts anywhere else, in the same document or another, the first occurrence
    included.  What is repeated is judged on the given texts.  A removed word
    takes the white space behind it along.  ``n_words`` and ``n_removed`` count
    the words of the given text and those removed.  A null text stays null with
    zero words; texts shorter than ``window`` words stay as they are; repeated
    rows repeat each other's text.  Other columns pass through; columns named
    like the new ones are replaced.
    """
    rows = docs.drop("n_words", "n_removed", "spans", *_KEY).withColumns({
        "doc_key": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)),
        "text_key": F.xxhash64("text").bitwiseAND(F.lit(0xFFFF)).cast("int")})
    texts = rows.select(*_KEY, "text").where("text is not null")
    copies = saved(_copies(rows), "copies")
    # Of equal texts one stands for all: only its windows are looked up.
    halves = saved(_repeated(_half_runs(texts, window)).join(copies.where("again"), _KEY, "left_anti"), "half_runs")
    # All columns are kept here, so that the texts are shuffled once for both joins.
    windows = _repeated(_full_windows(rows.join(halves, _KEY), window))
    whole = copies.select(*_KEY, F.array(F.lit(_WHOLE).cast("long")).alias("spans"))
    spans = windows.join(copies, _KEY, "left_anti").union(whole)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for data, found in zip(batch.column("text").cast(pa.binary()).to_pylist(),
                                   batch.column("spans").to_pylist()):
                starts, _ = word_spans(data or b"")
                n_words.append(len(starts))
                n_removed.append(0)
                if found and len(starts) >= window:
                    gone = _marked(found, len(starts), window - 1)
                    n_removed[-1] = int(gone.sum())
                    sizes = np.diff(np.append(starts, len(data)))
                    keep = np.append(np.ones(starts[0], bool), np.repeat(~gone, sizes))
                    data = np.frombuffer(data, np.uint8)[keep].tobytes()
                texts.append(data)
            new = {"text": pa.array(texts, pa.binary()).cast(pa.string()),
                   "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())}
            yield pa.RecordBatch.from_arrays(
                [new.get(name, None) if name in new else batch.column(name) for name in names], names)

    names = [c for c in rows.columns if c not in _KEY] + ["n_words", "n_removed"]
    schema = extended(rows.drop(*_KEY), "n_words long, n_removed long")
    return rows.join(spans, _KEY, "left").drop(*_KEY).mapInArrow(remove, schema)
