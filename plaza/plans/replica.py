"""Keeping stored tables equal to the live store: the row changes it sends, applied to whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.operators.merge import merge_rows
from plaza.plans.changes import classify_changes
from plaza.session import cut_lineage, scratch_path
from plaza.sources.catalog import Source, open_tables
from plaza.sources.sinks import write_tables

# For each kind of change: its table, that table's key with the image fields that hold it, and the other columns an image fills.
REPLICATED: dict[str, tuple[str, dict[str, str], dict[str, str]]] = {
    "post": ("posts", {"post_id": "post_id"}, {"user_id": "user_id", "content": "content"}),
    "like": ("likes", {"post_id": "post_id", "user_id": "user_id"}, {}),
    "follow": ("friends", {"user_id": "user_id", "friend_id": "target_id"}, {"status": "status"}),
    "user": ("users", {"user_id": "user_id"}, {"username": "name"}),
}
SHOWN = {"post": "content", "follow": "status", "user": "name"}


def _by_entity(value) -> Column:
    """``value(entity)`` for the row's own entity."""
    found = F
    for entity in REPLICATED:
        found = found.when(F.col("entity") == entity, value(entity))
    return found


def _key(image: str) -> Column:
    """The key that an image names, as (id, other_id); NULL if a part of it is missing."""

    def parts(entity: str) -> Column:
        fields = [F.col(f"{image}.{f}") for f in REPLICATED[entity][1].values()]
        whole = F.struct(fields[0].alias("id"), (fields[1] if len(fields) > 1 else F.lit(None).cast("bigint")).alias("other_id"))
        missing = fields[0].isNull() if len(fields) == 1 else fields[0].isNull() | fields[1].isNull()
        return F.when(~missing, whole)

    return _by_entity(parts)


def last_changes(change_feed: DataFrame) -> DataFrame:
    """What the feed says about each key that it names: (entity, id, other_id, present, reborn, image, created_at).

    ``present``: the last change that names the key leaves it with a row, whose
    fields ``image`` holds. ``reborn``: an earlier change had removed it.
    ``created_at`` is the time of the change since which the row is there. All
    are aggregates, so a key with many changes is reduced before it travels.
    """
    changes = classify_changes(change_feed).where("valid").select("seq", "entity", "changed_at", "after", _key("before").alias("_old"), _key("after").alias("_new"))
    named = F.array_distinct(F.filter(F.array("_old", "_new"), lambda k: k.isNotNull()))
    events = changes.withColumn("_key", F.explode(named)).withColumn("_there", F.coalesce(F.col("_key") == F.col("_new"), F.lit(False)))
    events = events.select("entity", "_key.*", "seq", "changed_at", "after", "_there")
    keys = ["entity", "id", "other_id"]
    ends = events.groupBy(*keys).agg(
        F.max_by(F.struct("_there", "after"), "seq").alias("_last"), F.max(F.when(~F.col("_there"), F.col("seq"))).alias("_gone")
    )
    ends = ends.select(*[F.col(k).alias(f"_{k}") for k in keys], "_last", "_gone")
    same = (F.col("entity") == F.col("_entity")) & (F.col("id") == F.col("_id")) & F.col("other_id").eqNullSafe(F.col("_other_id"))
    since = events.join(ends, same).where(F.col("_gone").isNull() | (F.col("seq") >= F.col("_gone")))
    born = since.groupBy(*keys).agg(
        F.min_by("changed_at", F.when(F.col("_there"), F.col("seq"))).alias("created_at"), F.first("_last").alias("_last"), F.first("_gone").isNotNull().alias("reborn")
    )
    return born.select(*keys, F.col("_last._there").alias("present"), "reborn", F.col("_last.after").alias("image"), "created_at")


def apply_change_feed(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Posts, likes, friends and users brought up to date with the change feed, as if each change were applied in turn.

    Writes the four tables to ``output``, replacing what is there, or else to
    the scratch folder. Returns each key that a valid change names: whether the
    stored table held it, whether it does now, and its text, status or name.
    Rows that come in take defaults for columns that the feed doesn't carry.
    """
    t = open_tables(spark, source)
    last = cut_lineage(last_changes(t.change_feed))
    merged, held = {}, None
    for entity, (table, key, values) in REPLICATED.items():
        own = last.where(F.col("entity") == entity)
        columns = dict(zip(key, ("id", "other_id")))
        changes = own.select(
            *[F.col(part).alias(c) for c, part in columns.items()], *[F.col(f"image.{field}").alias(c) for c, field in values.items()],
            "created_at", F.col("present").alias("_present"), F.col("reborn").alias("_new"),
        )
        merged[table] = merge_rows(t[table], table, list(key), changes)
        known = t[table].join(changes.select(*key), list(key), "left_semi").select(*[F.col(c).alias(part) for c, part in columns.items()]).distinct()
        known = known.select(F.lit(entity).alias("_entity"), F.col("id").alias("_id"), (F.col("other_id") if len(key) > 1 else F.lit(None).cast("bigint")).alias("_other_id"))
        held = known if held is None else held.unionByName(known)
    write_tables(merged, output or scratch_path(spark, "replica"), together=True)
    same = (F.col("entity") == F.col("_entity")) & (F.col("id") == F.col("_id")) & F.col("other_id").eqNullSafe(F.col("_other_id"))
    value = _by_entity(lambda entity: F.col(f"image.{SHOWN[entity]}") if entity in SHOWN else F.lit(None).cast("string"))
    return last.join(held, same, "left").select(
        "entity", "id", "other_id", F.col("_id").isNotNull().alias("existed"), "present", F.when(F.col("present"), value).alias("value")
    )
