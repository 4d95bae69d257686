"""Key order and global line numbers.

Saved results are in key order: movie ids numerically, genres bytewise, tag ids
bytewise on their decimal text (so 10 sorts before 2).

Numbering rows 1..N in that order must not funnel all rows through one task, as
a window without a partition would. Instead the rows are range-partitioned and
sorted, each row takes ``monotonically_increasing_id`` (partition index in the
upper bits, position within the partition in the lower 33 bits), the result is
checkpointed once so both uses below see the same rows, and each partition's
offset is the count of all earlier partitions. Only one row per partition ever
meets on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.session import shared_root

_LOW_BITS = (1 << 33) - 1


def text_key(c) -> Column:
    """Sort key comparing a value's decimal text bytewise."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def sort_by_key(df: DataFrame, key: str, as_text: bool = False) -> DataFrame:
    """Order rows by key: numerically, or bytewise on its text when ``as_text``."""
    return df.orderBy(text_key(key) if as_text else F.col(key))


def number_in_order(df: DataFrame, order_by: list[Column], name: str = "line_no") -> DataFrame:
    """Add a 1-based position ``name`` after a global sort on ``order_by``.

    Ties between equal keys are broken arbitrarily, so give a unique order.
    """
    shared_root(df.sparkSession)
    ordered = df.orderBy(*order_by).withColumn("_row_id", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                            .alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    position = F.col("_offset") + F.col("_row_id").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(1)
    return numbered.select(position.cast("bigint").alias(name), *df.columns)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    salt_of: list[str], buckets: int = 32, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group under ``order`` (a total order), with
    their 1-based ``rank``.

    A hot group is not sorted in one task: rows are first ranked within
    (group, salt) sub-groups, the salt hashing ``salt_of``, and only each
    sub-group's first ``k`` rows (at most ``k * buckets`` per group) meet in the
    final ranking. The top k of the union of the sub-groups' top k is the top k
    of the group, so the result is exact.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_of]), F.lit(buckets))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    local = df.withColumn("_salt", salt).withColumn("_local", F.row_number().over(first)) \
        .filter(F.col("_local") <= k).drop("_local", "_salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return local.withColumn(rank, F.row_number().over(final).cast("int")) \
        .filter(F.col(rank) <= k)
