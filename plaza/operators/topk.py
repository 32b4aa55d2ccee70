"""Top-n rows per group without funnelling a hot group through one task.

A plain ``row_number() over (partition by key order by ...)`` sorts every row
of a group in one task; with a celebrity user holding a third of all posts
that task does a third of the work. Here each group is first cut to ``n`` rows
within ``buckets`` hash-salted sub-groups (spread over many tasks), and only
the at most ``n * buckets`` survivors per group meet in the final ranking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    salt: Sequence[str],
    buckets: int = 32,
    rank_col: str = "rank_in_group",
) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered 1..n in ``rank_col``.

    ``order`` must be a total order within a group (end it with a unique
    column) so that the result is repeatable. ``salt`` names columns that
    spread one group's rows (usually the row's own key).
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in salt]), F.lit(buckets))
    first = (
        df.withColumn("_bucket", bucket)
        .withColumn("_rn", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order)))
        .where(F.col("_rn") <= n)
        .drop("_bucket", "_rn")
    )
    return first.withColumn(rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(
        F.col(rank_col) <= n
    )
