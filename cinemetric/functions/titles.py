"""Release years written at the end of catalogue titles, as in 'Heat (1995)'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinemetric.functions.text import strip_space

_YEAR_SUFFIX = r"\(([0-9]{4})\)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(title) -> Column:
    """The four digits of a trailing '(dddd)' of the trimmed title, else NULL."""
    trimmed = strip_space(_col(title))
    return F.when(trimmed.rlike(_YEAR_SUFFIX),
                  F.regexp_extract(trimmed, _YEAR_SUFFIX, 1).cast("int"))


def clean_title(title) -> Column:
    """The trimmed title without its trailing '(dddd)', trimmed again."""
    trimmed = strip_space(_col(title))
    return F.when(trimmed.rlike(_YEAR_SUFFIX),
                  strip_space(F.regexp_replace(trimmed, _YEAR_SUFFIX, ""))).otherwise(trimmed)


def decade(year) -> Column:
    """10 * floor(year / 10)."""
    return (F.floor(_col(year) / 10) * 10).cast("int")
