"""Walks over the references between tables: what hangs on a row, and what blocks its deletion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

References = Mapping[str, tuple[tuple[str, str, str], ...]]


def parents_first(references: References) -> tuple[list[str], bool]:
    """The referring tables, each after those it refers to as far as possible, and whether references run in a circle."""
    left, order, circle = dict(references), [], False
    while left:
        free = [name for name, refs in left.items() if not any(parent in left for _, parent, _ in refs)]
        circle = circle or not free
        for name in free or list(left):
            order.append(name)
            del left[name]
    return order, circle


def flag_lost(rows: DataFrame, refs: tuple[tuple[str, str, str], ...], stored: Mapping[str, DataFrame], kept: Mapping[str, DataFrame]) -> DataFrame:
    """``rows`` with ``_orphan``, a reference names a row that ``stored`` lacks, and ``_cascaded``, one names a row that only ``kept`` lacks.

    A NULL reference is no reference. Of each parent only its distinct keys come in.
    """
    orphan, cascaded, extra = F.lit(False), F.lit(False), []
    for n, (column, parent, key) in enumerate(refs):
        known, alive = f"_known{n}", f"_alive{n}"
        keys = stored[parent].select(F.col(key).alias(known)).distinct()
        if kept[parent] is stored[parent]:
            keys = keys.withColumn(alive, F.lit(True))
        else:
            left = kept[parent].select(F.col(key).alias("_key"), F.lit(True).alias(alive)).distinct()
            keys = keys.join(left, F.col(known) == F.col("_key"), "left").drop("_key")
        rows = rows.join(keys, F.col(column) == F.col(known), "left")
        orphan = orphan | (F.col(column).isNotNull() & F.col(known).isNull())
        cascaded = cascaded | (F.col(known).isNotNull() & F.col(alive).isNull())
        extra += [known, alive]
    return rows.withColumns({"_orphan": orphan, "_cascaded": cascaded}).drop(*extra)


def blockers(tables: Mapping[str, DataFrame], references: References, name: str, rows: DataFrame) -> DataFrame:
    """(key, table_name, column_name, n): which tables refer directly to ``rows`` of ``name``, so that a plain delete is refused."""
    found = None
    for child, refs in references.items():
        for column, parent, key in refs:
            if parent == name:
                hit = tables[child].join(rows.select(F.col(key).alias(column)).distinct(), column, "left_semi").groupBy(F.col(column).alias("key"))
                part = hit.agg(F.count(F.lit(1)).alias("n")).select("key", F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "n")
                found = part if found is None else found.unionByName(part)
    return found
