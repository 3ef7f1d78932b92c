"""Seeded pseudo-random values that depend only on a seed and row values.

The value is the first 52 bits of the MD5 digest of the seed and the row's
values, scaled to [0, 1); 52 bits fit a double exactly and keep values of
distinct rows apart even over trillions of rows.  It does not depend on partitioning or row order, so
a sample or a split is repeatable on any cluster, and any engine with MD5 can
reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_DIGITS = 13
HASH_RANGE = 2 ** (4 * HEX_DIGITS)
_SCALE = float(HASH_RANGE)


def row_key(*columns: Column | str) -> Column:
    """Text key of a row's values; null values are written as empty text."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in columns]
    return F.concat_ws("|", *parts)


def seeded_hash(seed: int, key: Column) -> Column:
    """Integer in [0, 2^52) from the seed and a row key."""
    digest = F.md5(F.concat(F.lit(f"{int(seed)}|"), key))
    return F.conv(F.substring(digest, 1, HEX_DIGITS), 16, 10).cast("bigint")


def seeded_uniform(seed: int, key: Column) -> Column:
    """Uniform value in [0, 1) from the seed and a row key."""
    return seeded_hash(seed, key) / F.lit(_SCALE)
