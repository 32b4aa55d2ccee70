"""Gap-free numbering of rows at scale (AUTO_INCREMENT without one task).

A global ``row_number()`` sorts every row in a single task, and
``monotonically_increasing_id`` leaves gaps and changes with partitioning.
Here rows are split into ordered buckets; each bucket is numbered on its own
(in parallel), and a prefix sum over the small table of bucket sizes gives
each bucket its offset. The bucket table has one row per bucket, a bound the
caller fixes, so broadcasting it is safe at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plaza.session import cut_lineage


def default_buckets(df: DataFrame) -> int:
    """A bucket count that follows the session's shuffle parallelism."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(8, 4 * parts)


def number_rows(
    df: DataFrame,
    bucket: Column,
    order: Sequence[Column],
    start: Column | int = 1,
    name: str = "row_id",
    width: str | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the order (bucket, *order), without gaps.

    With ``width``, the name of a column, each row takes so many numbers and gets their first.

    ``bucket`` is an integer expression; every row of a smaller bucket comes
    before every row of a larger one. ``order`` must be a total order within a
    bucket so the numbering is repeatable.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    tagged = df.withColumn("_bucket", bucket)
    ordered = Window.partitionBy("_bucket").orderBy(*order)
    if width:
        first = F.sum(width).over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col(width) + 1
    else:
        first = F.row_number().over(ordered)
    within = tagged.withColumn("_rn", first)
    sizes = tagged.groupBy("_bucket").agg((F.sum(width) if width else F.count(F.lit(1))).alias("_taken"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_taken").over(before), F.lit(0)).alias("_offset"))
    return (
        within.join(F.broadcast(offsets), "_bucket", "inner")
        .withColumn(name, (start_col + F.col("_offset") + F.col("_rn") - 1).cast("bigint"))
        .drop("_bucket", "_rn", "_offset")
    )


def range_bucket(df: DataFrame, key: str, buckets: int) -> Column:
    """A bucket in [0, buckets) that grows with ``key`` (ranges of equal width).

    The bounds are scalar subqueries over ``df``, so they are computed once
    and the expression stays deterministic on recomputation.
    """
    lo = df.select(F.min(key)).scalar()
    hi = df.select(F.max(key)).scalar()
    width = F.greatest((hi - lo + F.lit(1)) / F.lit(buckets), F.lit(1.0))
    return F.least(F.floor((F.col(key) - lo) / width), F.lit(buckets - 1)).cast("bigint")


def with_bucket(df: DataFrame, key: str, buckets: int, name: str = "_bucket") -> DataFrame:
    """``df`` with a bucket number that grows with ``key``; buckets hold about as many rows each.

    Spark samples the keys for the bounds, so one far-off key does not push the
    rest into one bucket. The result is stored, which fixes the buckets and
    spares later steps the work behind ``df``.
    """
    return cut_lineage(df.repartitionByRange(buckets, key).withColumn(name, F.spark_partition_id()))


def number_by_key(df: DataFrame, key: str, start: Column | int = 1, name: str = "row_id", buckets: int | None = None) -> DataFrame:
    """Number rows by ascending unique ``key``, gap-free from ``start``."""
    rows = with_bucket(df, key, buckets or default_buckets(df))
    return number_rows(rows, F.col("_bucket"), [F.col(key)], start, name)
