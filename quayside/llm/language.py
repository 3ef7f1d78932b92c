"""Language identification with a bidirectional gated recurrent network on bytes.

The network reads a text byte by byte in both directions and labels every
position; a document's language is the one with the highest mean probability
over its positions.  Training is backpropagation through time in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import extended

#: Bytes read in one go; longer texts are read in as many spans as they need.
SPAN = 64
HIDDEN = 8
#: Excerpts per language, about, on which the network is trained.
EXCERPTS = 2000
UNKNOWN = "und"


@dataclass
class Network:
    """Weights per direction: of each byte, of the state; and of the output."""

    languages: list[str]
    weights: dict[str, np.ndarray]


def _initial(classes: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    shapes = {"out": (classes, 2 * HIDDEN), "out_bias": (classes, 1)}
    for way in ("ahead", "back"):
        shapes |= {f"{way}_byte": (3 * HIDDEN, 256), f"{way}_state": (3 * HIDDEN, HIDDEN)}
    return {name: (rng.standard_normal(shape) * 0.2).astype(np.float32) for name, shape in shapes.items()}


def _read(codes: np.ndarray, byte: np.ndarray, state: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after every step; ``codes`` has a row per step, a column per text."""
    h = np.zeros((HIDDEN, codes.shape[1]), np.float32)
    states = np.empty((len(codes), *h.shape), np.float32)
    for step, row in enumerate(codes):
        inputs, inner = byte.take(row, axis=1, mode="clip"), state @ h
        gates = np.tanh((inputs[:2 * HIDDEN] + inner[:2 * HIDDEN]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
        keep, reset = gates[:HIDDEN], gates[HIDDEN:]
        new = np.tanh(inputs[2 * HIDDEN:] + reset * inner[2 * HIDDEN:])
        if trace is not None:
            trace.append((h, keep, reset, new, inner[2 * HIDDEN:]))
        h = new + keep * (h - new)
        states[step] = h
    return states


def _unread(codes: np.ndarray, state: np.ndarray, trace: list, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the byte and state weights from the errors of all states."""
    byte_gradient, state_gradient = np.zeros((3 * HIDDEN, 256), np.float32), np.zeros_like(state)
    later = np.zeros_like(errors[0])
    for step in range(len(codes) - 1, -1, -1):
        before, keep, reset, new, inner = trace[step]
        error = errors[step] + later
        to_new = error * (1 - keep) * (1 - new * new)
        to_keep = error * (before - new) * keep * (1 - keep)
        to_reset = to_new * inner * reset * (1 - reset)
        inward = np.concatenate([to_keep, to_reset, to_new * reset])
        state_gradient += inward @ before.T
        later = error * keep + state.T @ inward
        shown = np.zeros((codes.shape[1], 256), np.float32)
        shown[np.arange(codes.shape[1]), codes[step]] = 1
        byte_gradient += np.concatenate([to_keep, to_reset, to_new]) @ shown
    return byte_gradient, state_gradient


def _probabilities(codes: np.ndarray, w: dict[str, np.ndarray], traces: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities (step, class, text) of each position's label, and the states."""
    codes = codes.astype(np.intp)
    ahead = _read(codes, w["ahead_byte"], w["ahead_state"], traces[0])
    back = _read(codes[::-1], w["back_byte"], w["back_state"], traces[1])[::-1]
    states = np.concatenate([ahead, back], axis=1)
    scores = np.exp(np.clip(w["out"] @ states + w["out_bias"], -30, 30))
    return scores / scores.sum(axis=1, keepdims=True), states


def spans(data: bytes) -> np.ndarray:
    """A text as rows of ``SPAN`` bytes, the last one filled up with spaces."""
    return np.frombuffer(data.ljust(-(-len(data) // SPAN) * SPAN), np.uint8).reshape(-1, SPAN)


def train(examples: list[tuple[bytes, str]], steps: int = 400, batch: int = 128, seed: int = 7) -> Network:
    """Fit a network on labelled excerpts of up to ``SPAN`` bytes."""
    languages = sorted({label for _, label in examples})
    examples = sorted(examples)
    rows = np.concatenate([spans(data[:SPAN].ljust(1)) for data, _ in examples])
    labels = np.array([languages.index(label) for _, label in examples])
    rng = np.random.default_rng(seed)
    w = _initial(len(languages), rng)
    mean, square = ({name: np.zeros_like(value) for name, value in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        pick = rng.integers(len(rows), size=batch)
        codes, ahead, back = rows[pick].T, [], []
        error, states = _probabilities(codes, w, (ahead, back))
        error[:, labels[pick], np.arange(batch)] -= 1
        error /= error.shape[0] * batch
        inward = w["out"].T @ error
        found = {"out": np.einsum("tcb,thb->ch", error, states), "out_bias": error.sum(axis=(0, 2))[:, None]}
        found["ahead_byte"], found["ahead_state"] = _unread(codes, w["ahead_state"], ahead, inward[:, :HIDDEN])
        found["back_byte"], found["back_state"] = _unread(codes[::-1], w["back_state"], back, inward[::-1, HIDDEN:])
        for name, gradient in found.items():
            mean[name] += 0.1 * (gradient - mean[name])
            square[name] += 0.01 * (gradient * gradient - square[name])
            rate = 0.02 * (1 - 0.9 * step / steps)
            w[name] = (w[name] - rate * (mean[name] / (1 - 0.9 ** step))
                       / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return Network(languages, w)


def label_texts(network: Network, texts: list[bytes], block: int = 1024) -> np.ndarray:
    """Mean probability of each language over all positions of each text."""
    counts = [-(-len(data) // SPAN) for data in texts]
    totals = np.zeros((sum(counts), len(network.languages)), np.float32)
    rows = np.concatenate([spans(data) for data in texts]) if texts else np.zeros((0, SPAN), np.uint8)
    filled = np.full(len(rows), SPAN)
    ends = np.cumsum(counts)
    for data, end in zip(texts, ends):
        if data:
            filled[end - 1] = (len(data) - 1) % SPAN + 1
    for at in range(0, len(rows), block):
        found, _ = _probabilities(rows[at:at + block].T, network.weights)
        real = np.arange(SPAN)[:, None] < filled[at:at + block]
        totals[at:at + block] = np.einsum("tcb,tb->bc", found, real.astype(np.float32))
    sums = np.concatenate([np.zeros((1, totals.shape[1])), np.cumsum(totals, axis=0, dtype=np.float64)])
    sizes = np.array([max(len(data), 1) for data in texts])
    return (sums[ends] - sums[ends - counts]) / sizes[:, None] if texts else totals


def excerpts(labelled: DataFrame, per_language: int = EXCERPTS, each: int = 4) -> list[tuple[bytes, str]]:
    """About ``per_language`` short excerpts of each language's texts.

    Up to ``each`` places per document; documents and places are chosen by hash,
    so the sample is the same for the same rows.  Only the sample reaches the
    driver.
    """
    counts = labelled.groupBy(F.col("lang").alias("of")).agg(F.count("*").alias("texts"))
    chosen = F.pmod(F.xxhash64("doc_id", "nth"), F.lit(1 << 30)) / (1 << 30)
    start = 1 + F.pmod(F.xxhash64("nth", "doc_id"), F.greatest(F.length("text") - SPAN // 2, F.lit(1)))
    rows = (labelled.join(counts, F.col("lang") == F.col("of"))
            .withColumn("nth", F.explode(F.sequence(F.lit(1), F.lit(each))))
            .where(chosen < per_language / (each * F.col("texts")))
            .select(F.substring("text", start.cast("int"), F.lit(SPAN)).alias("excerpt"), "lang").collect())
    return [(row.excerpt.encode()[:SPAN], row.lang) for row in rows]


def fit_languages(docs: DataFrame, learn: Column) -> Network:
    """A network fitted on rows of ``docs`` where ``learn`` holds and ``lang`` is known."""
    rows = docs.where(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    found = excerpts(rows.select("doc_id", "text", "lang"))
    return train(found) if found else Network([], {})


def predict_languages(docs: DataFrame, network: Network) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's mean probability.

    Whole texts are read.  A text that is null or has no letter gets ``und`` and
    score 0, and so does every text if the network knows no language.  Columns
    named like the new ones are replaced.
    """
    docs = docs.drop("lang_pred", "score", "has_letter")
    columns = docs.columns
    rows = docs.withColumn("has_letter", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*network.languages, UNKNOWN], dtype=object)
        for batch in batches:
            letters = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool) & bool(network.languages)
            best, score = np.full(len(letters), -1), np.zeros(len(letters))
            if letters.any():
                texts = batch.column("text").cast(pa.binary()).filter(pa.array(letters)).to_pylist()
                found = label_texts(network, texts)
                best[letters], score[letters] = found.argmax(axis=1), np.clip(found.max(axis=1), 0, 1)
            kept = [batch.column(name) for name in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(names[best], pa.string()), pa.array(score)],
                                             [*columns, "lang_pred", "score"])

    return rows.mapInArrow(predict, extended(docs, "lang_pred string, score double"))
