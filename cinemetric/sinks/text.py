"""Text result layouts and writers.

* Keyed text (genre results): ``key:v1,v2,v3``, no header or quoting, a missing
  value printed as ``null``.
* Tag text: ``id<TAB>name<TAB>total``; a missing name drops its field, a missing
  total leaves the last field empty.
* Samples: kept raw lines byte for byte, or typed rows as headerless CSV, under
  the input's own name.

Writers sort by the result key first; range partitioning keeps part files in
key order. ``single_file`` coalesces to one part file after the sort, which is
only sensible for small results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.text import double_text
from cinemetric.operators.ordering import text_key

MISSING = "null"


def _text(c: Column) -> Column:
    """A value's result text: doubles as the JVM prints them, others as cast."""
    return c.cast("string")


def keyed_text(key: str, values: list[str], sep: str = ":", missing: str = MISSING,
               doubles: tuple[str, ...] = ()) -> Column:
    """``key<sep>v1,v2,...`` with NULL values printed as ``missing``."""
    rendered = []
    for name in values:
        value = double_text(F.col(name)) if name in doubles else _text(F.col(name))
        rendered.append(F.coalesce(value, F.lit(missing)))
    return F.concat(F.coalesce(_text(F.col(key)), F.lit(missing)), F.lit(sep),
                    F.concat_ws(",", *rendered))


def movie_stats_line() -> Column:
    """``movie_id:avg_rating,n_ratings,genres`` for the per-movie result."""
    return keyed_text("movie_id", ["avg_rating", "n_ratings", "genres"], doubles=("avg_rating",))


def genre_rating_line() -> Column:
    """``genre:avg_rating,n_movies,n_ratings`` for the per-genre result."""
    return keyed_text("genre", ["avg_rating", "n_movies", "n_ratings"], doubles=("avg_rating",))


def tag_line(key: str = "tag_id", name: str = "tag", total: str = "total_relevance") -> Column:
    """``id<TAB>name<TAB>total``: ``concat_ws`` skips a NULL name with its tab,
    and a NULL total is rendered as an empty last field."""
    return F.concat_ws("\t", _text(F.col(key)), F.col(name),
                       F.coalesce(double_text(F.col(total)), F.lit("")))


def _write_lines(lines: DataFrame, path: str, single_file: bool) -> None:
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("overwrite").text(path)


def sink_keyed_text(df: DataFrame, path: str, key: str, values: list[str], sep: str = ":",
                    as_text: bool = False, doubles: tuple[str, ...] = ("avg_rating",),
                    single_file: bool = False) -> None:
    """Write ``key:v1,v2,...`` lines in key order (numeric, or bytewise with
    ``as_text``), replacing only ``path``."""
    order = text_key(key) if as_text else F.col(key)
    lines = df.orderBy(order).select(keyed_text(key, values, sep, doubles=doubles).alias("value"))
    _write_lines(lines, path, single_file)


def sink_movie_stats(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the per-movie result, numerically ordered by movie id."""
    sink_keyed_text(df, path, "movie_id", ["avg_rating", "n_ratings", "genres"],
                    single_file=single_file)


def sink_genre_ratings(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the per-genre result, bytewise ordered by genre."""
    sink_keyed_text(df, path, "genre", ["avg_rating", "n_movies", "n_ratings"],
                    single_file=single_file)


def sink_tag_tsv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the tag result as tab-separated lines ordered by the id's text."""
    lines = df.orderBy(text_key("tag_id")).select(tag_line().alias("value"))
    _write_lines(lines, path, single_file)


def _qualified(path: str) -> str:
    """The full form of a path, whether given as relative, absolute or with a scheme."""
    spark = SparkSession.active()
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.resolvePath(target).toString() if files.exists(target) else files.makeQualified(target).toString()


def refuse_same_folder(in_dir: str, out_dir: str) -> None:
    """A sample written over its own input would destroy the input."""
    if _qualified(in_dir) == _qualified(out_dir):
        raise ValueError(f"output folder {out_dir!r} is the input folder")


def sink_sample_csv(df: DataFrame, out_dir: str, name: str, line: str | None = "line") -> None:
    """Write a sample under ``out_dir/name``: kept raw lines unchanged when the
    frame has a ``line`` column, else typed rows as headerless CSV with
    double-quote escaping."""
    path = f"{out_dir.rstrip('/')}/{name}"
    if line and line in df.columns:
        df.select(F.col(line).alias("value")).write.mode("overwrite").text(path)
    else:
        df.write.mode("overwrite").csv(path, header=False, quote='"', escape='"')


def sink_overwrite(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the result folder ``path`` only; sibling folders stay as they are."""
    df.write.mode("overwrite").format(fmt).save(path)
