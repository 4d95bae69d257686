"""Keyed pseudo-random draws.

``DataFrame.sample`` gives different rows for the same seed when the partitioning
changes, and a plan that is evaluated twice must keep the same rows both times.
A keyed draw depends only on the seed, a salt and the row's key values:

    draw = first 8 hex digits of md5("seed:salt:key1[:key2...]") / 2**32

so it is reproducible under any partitioning, on any engine that has MD5.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = float(2 ** 32)


def keyed_draw(seed: int, salt: str, *keys) -> Column:
    """Uniform number in [0, 1) from the MD5 of ``seed:salt:key...``.

    Keys are columns or column names; integers print in plain decimal.
    """
    parts = [F.lit(str(seed)), F.lit(salt)]
    for key in keys:
        col = F.col(key) if isinstance(key, str) else key
        parts.append(col.cast("string"))
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_32)


def check_fraction(fraction, name: str = "fraction") -> float:
    """Validate a sampling fraction: a real number in (0, 1]; NaN is refused."""
    try:
        value = float(fraction)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"{name} must be a number in (0, 1], got {fraction!r}") from exc
    if math.isnan(value) or not (0.0 < value <= 1.0):
        raise ValueError(f"{name} must be in (0, 1], got {fraction!r}")
    return value
