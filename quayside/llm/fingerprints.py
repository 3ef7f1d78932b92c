"""Fingerprints of documents that add up over their paragraphs.

A paragraph is hashed to a wide vector, and a document's fingerprint is the sum
of its paragraphs' vectors, each lane modulo a power of two.  The order of
paragraphs does not matter, and a paragraph is added to or taken from a
fingerprint without the rest of the text.

Lanes count modulo 2**32.  The first ``EXACT`` sum hashes of whole paragraphs
and tell different texts apart.  The other ``LANES`` sum one random sign per
run of ``RUN`` words inside a paragraph: the products of two such sums estimate
how many runs two texts have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.text import words

EXACT = 6
LANES = 64

PARAGRAPHS = "\n"
#: Words of a run; a shorter paragraph is one run.
RUN = 3


def _lane(value: Column) -> Column:
    return value.bitwiseAND(F.lit(0xFFFFFFFF))


def fingerprint(text: Column) -> Column:
    """The fingerprint's lanes as ``array<bigint>``; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    exact = F.aggregate(
        F.filter(F.split(text, PARAGRAPHS), lambda line: line != ""),
        F.array(*[F.lit(0).cast("bigint")] * EXACT),
        lambda sums, line: F.array(*[F.get(sums, F.lit(i)) + _lane(F.xxhash64(line, F.lit(i))) for i in range(EXACT)]))
    lines = F.filter(F.transform(F.split(text, PARAGRAPHS), words), lambda line: F.size(line) > 0)
    hashes = F.flatten(F.transform(lines, lambda line: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(line) - (RUN - 1), F.lit(1))),
        lambda at: F.xxhash64(F.slice(line, at, RUN)))))
    signs = F.transform(F.array(hashes), lambda runs: F.transform(
        F.sequence(F.lit(0), F.lit(LANES - 1)),
        lambda lane: 2 * F.aggregate(runs, F.lit(0).cast("bigint"),
                                     lambda total, x: total + F.getbit(x, lane)) - F.size(runs)))[0]
    return F.transform(F.concat(exact, signs), _lane)


def combined(left: Column, right: Column, sign: int = 1) -> Column:
    """The fingerprint of two texts' paragraphs together, or with ``sign=-1``
    of ``left`` without those of ``right``."""
    return F.zip_with(left, right, lambda x, y: _lane(x + sign * y))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of word runs that two fingerprinted texts have in common.

    1 for equal fingerprints, also of two empty texts; else twice the shared
    runs over those in both, within about a tenth, cut off to 0 to 1.
    """
    def signed(lane: Column) -> Column:
        return F.when(lane < 2**31, lane).otherwise(lane - 2**32).cast("double")

    def product(x: Column, y: Column) -> Column:
        pairs = F.slice(F.zip_with(x, y, lambda a, b: signed(a) * signed(b)), EXACT + 1, LANES)
        return F.aggregate(pairs, F.lit(0.0), lambda total, value: total + value)

    size = product(left, left) + product(right, right)
    return F.when(left == right, 1.0).when(size == 0, 0.0).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * product(left, right) / size)))


def as_text(lanes: Column) -> Column:
    """A fingerprint as hexadecimal text of fixed length."""
    return F.lower(F.array_join(F.transform(lanes, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """``docs`` with ``fingerprint``, the lanes of ``text`` as an array."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))
