"""Typed tables written as delivered comma-separated files."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cinemetric.session import materialize

#: Each file's table, and its columns with their delivered names, in file order.
FILES = {
    "movies.csv": ("movies", {"movie_id": "movieId", "title": "title", "genres": "genres"}),
    "ratings.csv": ("ratings", {"user_id": "userId", "movie_id": "movieId", "rating": "rating", "ts": "timestamp"}),
    "genome-tags.csv": ("genome_tags", {"tag_id": "tagId", "tag": "tag"}),
    "genome-scores.csv": ("genome_scores", {"movie_id": "movieId", "tag_id": "tagId", "relevance": "relevance"}),
    "tags.csv": ("user_tags", {"user_id": "userId", "movie_id": "movieId", "tag": "tag", "ts": "timestamp"}),
    "links.csv": ("links", {"movie_id": "movieId", "imdb_id": "imdbId", "tmdb_id": "tmdbId"}),
}
#: Files whose rows are ordered by user id, then movie id.
ORDERED = ("ratings.csv", "tags.csv")


def shortest(value: float) -> str:
    """The shortest decimal that reads back as ``value``: 4.0, 0.125, 4.2E-4, 1.0E7, NaN, Infinity."""
    if not np.isfinite(value):
        return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[str(float(value))]
    if value and not 1e-3 <= abs(value) < 1e7:
        digits, power = np.format_float_scientific(value, trim="0").split("e")
        return f"{digits}E{int(power)}"
    return np.format_float_positional(value, trim="0")


@F.pandas_udf(StringType())
def decimal_text(values: pd.Series) -> pd.Series:
    """Doubles as their shortest decimals; each distinct value of a batch is written once.

    The built-in cast to text is not always the shortest. NULL can't be told from NaN here, so callers mask it.
    """
    codes, distinct = pd.factorize(values, use_na_sentinel=False)
    return pd.Series(np.array([shortest(float(v)) for v in distinct], object)[codes])


def csv_field(column: str, kind: str) -> Column:
    """A value as its field; NULL gives an empty one. Text is quoted only where it has to be."""
    if kind == "double":
        text = F.when(F.col(column).isNotNull(), decimal_text(column))
    elif kind == "string":
        quoted = F.concat(F.lit('"'), F.replace(F.col(column), F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(F.col(column).rlike('[,"\r\n]'), quoted).otherwise(F.col(column))
    else:
        text = F.col(column).cast("string")
    return F.coalesce(text, F.lit(""))


def delivery_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """file, user_id, movie_id, line: every row of the tables as a line of its file."""
    lines = None
    for file, (name, columns) in FILES.items():
        kinds, key = dict(tables[name].dtypes), lambda c: (F.col(c) if c in columns else F.lit(None)).cast("long").alias(c)
        rows = tables[name].select(F.lit(file).alias("file"), key("user_id"), key("movie_id"),
                                   F.concat_ws(",", *(csv_field(c, kinds[c]) for c in columns)).alias("line"))
        lines = rows if lines is None else lines.union(rows)
    return lines


def export_delivery(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every file of a delivery as a folder of text parts under its name; return file and line of all rows.

    The parts in order make up the file: the header line stands alone in the first.
    """
    lines = materialize(delivery_lines(tables), "delivery-lines")
    for file, (_, columns) in FILES.items():
        rows = lines.filter(F.col("file") == file)
        if file in ORDERED:
            rows = rows.orderBy("user_id", "movie_id")
        header = lines.sparkSession.range(1, numPartitions=1).select(F.lit(",".join(columns.values())).alias("line"))
        header.union(rows.select("line")).write.text(f"{out_dir}/{file}")
    return lines.select("file", "line")
