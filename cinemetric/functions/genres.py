"""Genre-list tokenisers.

Two readings of the pipe-separated genre list are in use:

* ``job_genre_tokens`` follows the genre job: a missing list is the literal
  genre 'null', trailing empty tokens drop, every other token stays verbatim
  (empty middle tokens and repeats included), and an empty list has no genre.
* ``genre_set`` is the cleaned reading for reports: empty tokens drop and a
  repeated token counts once; case is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PIPE = "[|]"
MISSING_GENRE = "null"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def job_genre_tokens(genres, missing_label: str = MISSING_GENRE) -> Column:
    """Array of genre tokens as the genre job assigns them."""
    labelled = F.coalesce(_col(genres), F.lit(missing_label))
    trimmed = F.regexp_replace(labelled, r"[|]+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, PIPE))


def genre_set(genres) -> Column:
    """Distinct non-empty tokens of a genre list; NULL for a NULL list."""
    return F.array_distinct(F.filter(F.split(_col(genres), PIPE), lambda t: t != ""))
