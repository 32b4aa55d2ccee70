"""Join shapes the reports use beyond plain equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_in(left: DataFrame, column: str, right: DataFrame, right_column: str | None = None) -> DataFrame:
    """Rows of ``left`` whose ``column`` is NOT IN ``right``'s column, with SQL's NULL rules.

    A NULL among the right values makes every comparison unknown, so the result
    is empty; a NULL on the left never qualifies. Otherwise this is an anti
    join. The NULL test is one scalar subquery, so nothing is broadcast.
    """
    rc = right_column or column
    values = right.select(F.col(rc).alias(column))
    right_has_null = values.select(F.max(F.col(column).isNull().cast("int"))).scalar()
    kept = left.join(values.where(F.col(column).isNotNull()).distinct(), column, "left_anti")
    return kept.where(F.col(column).isNotNull() & (F.coalesce(right_has_null, F.lit(0)) == 0))


def insert_ignore(target: DataFrame, rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """``target`` plus the rows whose key is new; the existing row wins, then the earliest by ``order``.

    The earliest row per key is a partial aggregate (``min_by``), so a key
    repeated a million times is reduced map-side; keys already present are
    removed with an anti join.
    """
    others = [c for c in rows.columns if c not in keys]
    earliest = rows.groupBy(*keys).agg(
        F.min_by(F.struct(*others), F.struct(F.col(order).isNull(), F.col(order))).alias("_row")
    )
    fresh = earliest.select(*keys, "_row.*")
    fresh = fresh.join(target.select(*keys).distinct(), list(keys), "left_anti")
    return target.unionByName(fresh.select(*target.columns))
