"""Words of a text, as Spark expressions and as hashed numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Spark expressions and arrays cut texts alike.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True

_BASE = 0x9E3779B97F4A7C15
_LEFT = np.uint64(0xC2B2AE3D27D4EB4F)
_RIGHT = np.uint64(0x165667B19E3779F9)


def words(text: Column | str) -> Column:
    """The words of ``text`` in order; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def count_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``_BASE ** i`` and its inverse modulo 2**64 for i below ``size``."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word of a UTF-8 text."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, the same wherever the word stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * down[starts] + lengths * _RIGHT)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive words.

    Runs are doubled until they are long enough: a run is known by its first
    and its last part, which may overlap.
    """
    if len(hashes) < length:
        return hashes[:0]
    size = 1
    while size < length:
        step = min(size, length - size)
        hashes = mix(hashes[:-step] * _LEFT + hashes[step:] * _RIGHT)
        size += step
    return hashes


def shingles(data: bytes, length: int) -> np.ndarray:
    """The distinct runs of ``length`` words, hashed and sorted.

    A text with fewer words is one run; a text without words has none.
    """
    hashes = word_hashes(data, *word_spans(data))
    runs = np.sort(window_hashes(hashes, min(length, max(len(hashes), 1))))
    return runs[np.append(True, runs[1:] != runs[:-1])] if len(runs) else runs
