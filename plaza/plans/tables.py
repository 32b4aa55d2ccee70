"""Table jobs: typed loads, a read-optimised layout, schema changes and bulk deletes.

No job writes over its input: loads need a new folder, the others replace a
table by a new version of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.functions.clock import wall_clock
from plaza.sources.catalog import SHOP_TABLES, SOCIAL_TABLES, Source, open_tables, read_table, table_path
from plaza.sources.sinks import read_back, write_new, write_table
from plaza.session import scratch_path


def _write_load(frames: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write loaded tables to a folder that has none of them: a load starts a store and never replaces one."""
    paths = {name: table_path(folder, name) for name in frames}
    for name, df in frames.items():
        write_new(df, paths[name])
    return paths


def _count_report(rows: list[tuple[str, DataFrame, DataFrame]], third: str, third_of) -> DataFrame:
    """One row per table from (name, read frame, written frame); every count is a distributed count."""
    report = None
    for name, read, written in rows:
        read_n = read.agg(F.count(F.lit(1)).alias("rows_read")).withColumn("table_name", F.lit(name))
        written_n = written.agg(F.count(F.lit(1)).alias("rows_written")).withColumn("table_name", F.lit(name))
        part = read_n.join(written_n, "table_name")
        report = part if report is None else report.unionByName(part)
    return report.select("table_name", "rows_read", "rows_written", third_of.alias(third))


def dedupe_likes(likes: DataFrame) -> DataFrame:
    """One like per (post_id, user_id): the earliest."""
    return likes.groupBy("post_id", "user_id").agg(F.min("created_at").alias("created_at")).select(*likes.columns)


def dedupe_friends(friends: DataFrame) -> DataFrame:
    """One edge per (user_id, friend_id): the earliest, then the smallest status, NULL last.

    A minimum over an ordering struct is a partial aggregate, so even a pair
    stored a million times is reduced map-side rather than sorted in one task.
    """
    rank = F.struct(
        F.col("created_at").isNull().alias("_t_null"), "created_at", F.col("status").isNull().alias("_s_null"), "status"
    )
    best = friends.groupBy("user_id", "friend_id").agg(F.min(rank).alias("_best"))
    return best.select("user_id", "friend_id", F.col("_best.status").alias("status"), F.col("_best.created_at").alias("created_at")).select(
        *friends.columns
    )


def load_social_tables(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Read the six social tables with their declared types and write them to a new folder.

    Likes keep one row per pair and friends one edge per ordered pair (the
    earliest); every other row is kept as it is, unknown references
    included. Returns rows read, written and dropped per table.
    """
    output = output or scratch_path(spark, "social-tables")
    raw = {name: read_table(spark, source, name) for name in SOCIAL_TABLES}
    typed = dict(raw)
    typed["likes"] = dedupe_likes(raw["likes"])
    typed["friends"] = dedupe_friends(raw["friends"])
    paths = _write_load(typed, output)
    written = [(name, raw[name], read_back(typed[name], paths[name])) for name in SOCIAL_TABLES]
    return _count_report(written, "rows_dropped", F.col("rows_read") - F.col("rows_written"))


def load_shop_tables(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Read the four shop tables with declared types and write them to a new folder, statuses trimmed and lower-cased."""
    output = output or scratch_path(spark, "shop-tables")
    raw = {name: read_table(spark, source, name) for name in SHOP_TABLES}
    typed = dict(raw)
    typed["purchases"] = raw["purchases"].withColumn("status", F.lower(F.trim("status")))
    paths = _write_load(typed, output)
    report = None
    for name in SHOP_TABLES:
        back = read_back(typed[name], paths[name])
        changed = F.lit(0)
        if name == "purchases":
            changed = F.sum((~F.col("status").eqNullSafe(F.lower(F.trim("status")))).cast("long"))
        read_n = raw[name].agg(F.count(F.lit(1)).alias("rows_read"), changed.cast("bigint").alias("rows_changed"))
        written_n = back.agg(F.count(F.lit(1)).alias("rows_written"))
        part = read_n.withColumn("table_name", F.lit(name)).join(written_n.withColumn("table_name", F.lit(name)), "table_name")
        report = part if report is None else report.unionByName(part)
    return report.select("table_name", "rows_read", "rows_written", "rows_changed")


def cluster_posts(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Rewrite posts laid out by creation date and author; returns the rows read back, unchanged.

    Files are partitioned by creation month (a directory per month prunes
    date ranges), and within a month range-partitioned and sorted by
    (day, author), so Parquet min/max statistics let a read for one day or
    one author skip most row groups.
    """
    t = open_tables(spark, source)
    output = output or scratch_path(spark, "posts-clustered")
    posts = t.posts
    month = F.date_format("created_at", "yyyy-MM")
    laid_out = (
        posts.withColumn("created_month", month)
        .withColumn("_day", F.to_date("created_at"))
        .repartitionByRange("created_month", "_day", "user_id")
        .sortWithinPartitions("created_month", "_day", "user_id", "created_at")
        .drop("_day")
    )
    return spark.read.parquet(write_table(laid_out, output, partition_by=["created_month"])).select(*posts.columns)


def _months_between(start: dt.datetime, end: dt.datetime) -> list[str]:
    """'yyyy-MM' of every month touched by the half-open range [start, end)."""
    months, year, month = [], start.year, start.month
    last = end - dt.timedelta(microseconds=1)
    while (year, month) <= (last.year, last.month):
        months.append(f"{year:04d}-{month:02d}")
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return months


def read_posts_in_range(
    spark: SparkSession,
    clustered: str,
    start: dt.datetime,
    end: dt.datetime,
    user_ids: list[int] | None = None,
) -> DataFrame:
    """Posts created in [start, end), optionally of some authors, from a ``cluster_posts`` copy.

    The date range becomes a filter on the month directories (partition
    pruning, so other months are never listed or opened); the timestamp and
    author filters reach the Parquet reader, where the day-and-author sort
    lets row-group statistics skip most of each remaining file.
    """
    posts = spark.read.parquet(clustered)
    cond = F.col("created_month").isin(_months_between(start, end))
    cond = cond & (F.col("created_at") >= wall_clock(start)) & (F.col("created_at") < wall_clock(end))
    if user_ids is not None:
        cond = cond & F.col("user_id").isin([int(u) for u in user_ids])
    return posts.where(cond).select("post_id", "user_id", "content", "created_at")


def posts_in_year_clustered(
    spark: SparkSession,
    source: Source,
    user_ids: list[int] | tuple[int, ...] = (1,),
    year: int = 2025,
    clustered: str | None = None,
) -> DataFrame:
    """The posts some users wrote in one calendar year, read from the clustered layout.

    ``clustered`` is a ``cluster_posts`` copy; without one, a copy is written to
    the session's shared folder first. Same rows as ``social.user_posts_in_year``.
    """
    if clustered is None:
        clustered = scratch_path(spark, "posts-clustered")
        cluster_posts(spark, source, output=clustered)
    start, end = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    return read_posts_in_range(spark, clustered, start, end, list(user_ids))


POSTS_IN_YEAR_CLUSTERED_SQL = """
SELECT post_id, user_id, content, created_at FROM posts
WHERE user_id IN (1) AND created_at >= TIMESTAMP '2025-01-01' AND created_at < TIMESTAMP '2026-01-01'
"""


def evolve_staff_schema(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Staff in the new shape: email (NULL) after the name, stored revenue dropped."""
    t = open_tables(spark, source)
    evolved = t.staff.select(
        "employee_id", "employee_name", F.lit(None).cast("string").alias("email"), "position", "salary"
    )
    output = output or scratch_path(spark, "evolve-staff-schema")
    return read_back(evolved, write_table(evolved, output))


def append_rows(target: DataFrame, rows: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Append rows that name only some columns; the others take their defaults (NULL unless given)."""
    filled = rows
    for field in target.schema.fields:
        if field.name not in rows.columns:
            value = (defaults or {}).get(field.name)
            filled = filled.withColumn(field.name, F.lit(value).cast(field.dataType))
    return target.unionByName(filled.select(*[F.col(f.name).cast(f.dataType) for f in target.schema.fields]))


def delete_old_messages(
    spark: SparkSession,
    source: Source,
    cutoff: dt.datetime = dt.datetime(2024, 7, 1),
    output: str | None = None,
) -> DataFrame:
    """Messages left after deleting those created before ``cutoff``; a NULL time keeps its row."""
    t = open_tables(spark, source)
    # Kept: not older than the cutoff, or of unknown time. Written as an OR of
    # simple comparisons so the predicate reaches the Parquet scan.
    at = F.col("created_at")
    kept = t.messages.where((at >= wall_clock(cutoff)) | at.isNull())
    output = output or scratch_path(spark, "delete-old-messages")
    return read_back(kept, write_table(kept, output))


DELETE_OLD_MESSAGES_SQL = """
SELECT * FROM messages WHERE NOT coalesce(created_at < TIMESTAMP '2024-07-01 00:00:00', false)
"""

EVOLVE_STAFF_SCHEMA_SQL = """
SELECT employee_id, employee_name, CAST(NULL AS VARCHAR) AS email, position, salary FROM staff
"""

CLUSTER_POSTS_SQL = "SELECT * FROM posts"


def _load_sql(table: str, written: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read, ({written}) AS rows_written"
    )


# Rows read, written and dropped per table for the social load (DuckDB).
LOAD_SOCIAL_TABLES_SQL = "SELECT table_name, rows_read, rows_written, rows_read - rows_written AS rows_dropped FROM (\n" + "\nUNION ALL\n".join(
    _load_sql(t, "SELECT count(*) FROM (SELECT DISTINCT post_id, user_id FROM likes) x" if t == "likes"
              else "SELECT count(*) FROM (SELECT DISTINCT user_id, friend_id FROM friends) x" if t == "friends"
              else f"SELECT count(*) FROM {t}")
    for t in SOCIAL_TABLES
) + "\n) r"

# Rows read, written and changed per table for the shop load (DuckDB).
LOAD_SHOP_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) AS rows_written, "
    + ("count(*) FILTER (WHERE status IS DISTINCT FROM lower(trim(status)))" if t == "purchases" else "0")
    + f" AS rows_changed FROM {t}"
    for t in SHOP_TABLES
)
