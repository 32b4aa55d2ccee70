"""Merging keyed changes into stored rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaza.sources.sinks import with_defaults


def merge_rows(stored: DataFrame, name: str, keys: Sequence[str], changes: DataFrame) -> DataFrame:
    """The table ``name`` after keyed changes, one row of ``changes`` a key.

    ``_present`` tells whether the key has a row in the end. ``_new`` tells that
    such a row is a new one even if the table holds the key, because the old
    ones were deleted in between. The other columns of ``changes`` are what
    rows of the key hold: all stored ones, however many there are, or the new
    one, whose unnamed columns take their defaults. ``created_at`` counts for
    new rows only.
    """
    keys = list(keys)
    values = [c for c in changes.columns if c not in (*keys, "_present", "_new", "created_at")]
    marks = changes.select(*keys, (F.col("_present") & ~F.col("_new")).alias("_stays"), *[F.col(c).alias(f"_{c}") for c in values])
    met = stored.join(marks, keys, "left").where(F.coalesce("_stays", F.lit(True)))
    kept = met.select(*[F.when(F.col("_stays"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in stored.columns])
    known = stored.join(changes.select(*keys), keys, "left_semi").select(*keys, F.lit(True).alias("_known")).distinct()
    fresh = changes.where("_present").join(known, keys, "left").where(F.col("_new") | F.col("_known").isNull())
    return kept.unionByName(with_defaults(fresh.drop("_present", "_new", "_known"), name))
