"""Change-feed jobs: what the operational store's row triggers did, applied to a batch of changes.

A change is ``(seq, op, entity, changed_at, before, after)``; ``before`` is the
old row image and ``after`` the new one. Rows that repeat a ``seq`` are
redeliveries of one change, so every job first keeps one row per ``seq``.
Counter jobs turn changes into signed deltas and sum them per key (map-side
partial sums, so a hot post costs no more than a cold one), then add the sums
to the stored counters with one join. Nothing fires by itself; each job is
called explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.functions.text import folded
from plaza.session import scratch_path
from plaza.sources.catalog import Source, open_tables
from plaza.sources.sinks import read_back, write_table, write_tables

VALID_OPS = ("insert", "update", "delete")
VALID_ENTITIES = ("post", "like", "follow", "user")


def distinct_changes(change_feed: DataFrame) -> DataFrame:
    """One row per seq with ``op`` lower-cased.

    Redelivered rows are exact copies, so whole rows are compared; a job's
    filters then apply before copies are removed, and nothing is sorted.
    """
    return change_feed.distinct().withColumn("op", F.lower("op"))


def _changes(t) -> DataFrame:
    return distinct_changes(t.change_feed)


def _is(entity: str, op: str) -> Column:
    return (F.col("entity") == entity) & (F.col("op") == op)


def _accepted(image: str) -> Column:
    return F.coalesce(F.lower(F.col(f"{image}.status")) == "accepted", F.lit(False))


def _delta(key: Column, amount: int) -> list[Column]:
    return [key.alias("id"), F.lit(amount).cast("bigint").alias("delta")]


def _sum_deltas(*parts: DataFrame) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("id").isNotNull()).groupBy("id").agg(F.sum("delta").alias("delta"))


def post_count_deltas(changes: DataFrame) -> DataFrame:
    """id (user), delta: +1 per post insert for after.user_id, -1 per delete for before.user_id."""
    return _sum_deltas(
        changes.where(_is("post", "insert")).select(*_delta(F.col("after.user_id"), 1)),
        changes.where(_is("post", "delete")).select(*_delta(F.col("before.user_id"), -1)),
    )


def like_count_deltas(changes: DataFrame) -> DataFrame:
    """id (post), delta: +1 per like insert, -1 per like delete."""
    return _sum_deltas(
        changes.where(_is("like", "insert")).select(*_delta(F.col("after.post_id"), 1)),
        changes.where(_is("like", "delete")).select(*_delta(F.col("before.post_id"), -1)),
    )


def moved_like_deltas(changes: DataFrame) -> DataFrame:
    """id (post), delta: a like moved to another post leaves the old one and joins the new one."""
    moved = changes.where(
        _is("like", "update")
        & F.col("before.post_id").isNotNull()
        & F.col("after.post_id").isNotNull()
        & (F.col("before.post_id") != F.col("after.post_id"))
    )
    return _sum_deltas(
        moved.select(*_delta(F.col("before.post_id"), -1)),
        moved.select(*_delta(F.col("after.post_id"), 1)),
    )


def follower_count_deltas(changes: DataFrame) -> DataFrame:
    """id (followed user), delta: accepted(after) - accepted(before) for every follow change."""
    follows = changes.where(F.col("entity") == "follow")
    return _sum_deltas(
        follows.where(_accepted("before")).select(*_delta(F.col("before.target_id"), -1)),
        follows.where(_accepted("after")).select(*_delta(F.col("after.target_id"), 1)),
    )


def apply_deltas(table: DataFrame, key: str, counter: str, deltas: DataFrame) -> DataFrame:
    """``table`` with ``counter`` raised by the summed deltas of its key (others unchanged)."""
    return (
        table.join(deltas.withColumnRenamed("id", key), key, "left")
        .withColumn(counter, (F.col(counter) + F.coalesce("delta", F.lit(0))).cast("bigint"))
        .select(*table.columns)
    )


def _finish(full: DataFrame, shown: list[str], output: str | None) -> DataFrame:
    output = output or scratch_path(full.sparkSession, "changed-table")
    return read_back(full, write_table(full, output)).select(*shown)


def maintain_post_counts(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Users' stored post counters plus the net post inserts and deletes of the feed."""
    t = open_tables(spark, source)
    users = apply_deltas(t.users, "user_id", "post_count", post_count_deltas(_changes(t)))
    return _finish(users, ["user_id", "post_count"], output)


def maintain_like_counts(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Posts' stored like counters plus the net like inserts and deletes of the feed."""
    t = open_tables(spark, source)
    posts = apply_deltas(t.posts, "post_id", "like_count", like_count_deltas(_changes(t)))
    return _finish(posts, ["post_id", "like_count"], output)


def move_like_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Net counter change per post from likes moved between posts (zero sums kept)."""
    t = open_tables(spark, source)
    return moved_like_deltas(_changes(t)).select(F.col("id").alias("post_id"), F.col("delta").cast("bigint").alias("like_delta"))


def maintain_follower_counts(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Users' stored follower counters plus the net change in accepted follow edges."""
    t = open_tables(spark, source)
    users = apply_deltas(t.users, "user_id", "follower_count", follower_count_deltas(_changes(t)))
    return _finish(users, ["user_id", "follower_count"], output)


def content_changed(old: Column, new: Column) -> Column:
    """True when a text really changed: differs ignoring case and accents, or exactly one side is NULL."""
    return F.when(old.isNull() & new.isNull(), False).when(old.isNull() | new.isNull(), True).otherwise(
        folded(old) != folded(new)
    )


def edit_history(changes: DataFrame) -> DataFrame:
    """Post edits that changed the text, with the owner taken as the editor."""
    edits = changes.where(_is("post", "update") & content_changed(F.col("before.content"), F.col("after.content")))
    return edits.select(
        "seq",
        F.col("before.post_id").alias("post_id"),
        F.col("before.content").alias("old_content"),
        F.col("after.content").alias("new_content"),
        "changed_at",
        F.col("before.user_id").alias("changed_by_user_id"),
    )


def post_edit_history(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """History rows for post edits that really change the text."""
    t = open_tables(spark, source)
    history = edit_history(_changes(t))
    return _finish(history, history.columns, output)


def like_markers(changes: DataFrame) -> DataFrame:
    """A marker comment per like ('user liked') and unlike ('user unliked')."""
    likes = changes.where((F.col("entity") == "like") & F.col("op").isin("insert", "delete"))
    inserted = F.col("op") == "insert"
    return likes.select(
        "seq",
        F.when(inserted, F.col("after.post_id")).otherwise(F.col("before.post_id")).alias("post_id"),
        F.when(inserted, F.col("after.user_id")).otherwise(F.col("before.user_id")).alias("user_id"),
        F.when(inserted, "user liked").otherwise("user unliked").alias("content"),
        F.col("changed_at").alias("created_at"),
    )


def like_activity_comments(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Marker comments for every like and unlike.

    With ``output`` (a new folder) the markers are written as ``comments`` and
    the posts table with each post's stored comment_count raised by its
    markers as ``posts``.
    """
    t = open_tables(spark, source)
    markers = like_markers(_changes(t))
    output = output or scratch_path(t.spark, "like-activity-comments")
    raised = markers.groupBy(F.col("post_id").alias("id")).agg(F.count(F.lit(1)).alias("delta"))
    posts = apply_deltas(t.posts, "post_id", "comment_count", raised)
    paths = write_tables({"comments": markers, "posts": posts}, output)
    return read_back(markers, paths["comments"])


def audit_rows(changes: DataFrame) -> DataFrame:
    """One audit row per user insert (user_log) and post insert (post_log)."""
    user_ins, post_ins = _is("user", "insert"), _is("post", "insert")
    return changes.where(user_ins | post_ins).select(
        "seq",
        F.when(user_ins, "user_log").otherwise("post_log").alias("log_table"),
        F.when(post_ins, F.col("after.post_id")).cast("bigint").alias("post_id"),
        F.col("after.user_id").alias("user_id"),
        F.when(user_ins, "register").otherwise("create post").alias("action"),
        F.col("changed_at").alias("log_time"),
    )


def audit_log(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Audit rows for new users and new posts; with ``output`` written as user_log and post_log."""
    t = open_tables(spark, source)
    rows = audit_rows(_changes(t))
    output = output or scratch_path(t.spark, "audit-log")
    write_tables(
        {
            "user_log": rows.where(F.col("log_table") == "user_log").select("seq", "user_id", "action", "log_time"),
            "post_log": rows.where(F.col("log_table") == "post_log").select("seq", "post_id", "user_id", "action", "log_time"),
        },
        output,
    )
    return rows


def last_friend_request(spark: SparkSession, source: Source) -> DataFrame:
    """A description of the follow edge inserted with the highest seq."""
    t = open_tables(spark, source)
    inserts = _changes(t).where(_is("follow", "insert"))
    text = F.concat(
        F.lit("user "),
        F.col("after.user_id").cast("string"),
        F.lit(" gui loi moi ket ban toi user "),
        F.col("after.target_id").cast("string"),
    )
    return inserts.orderBy(F.desc("seq")).limit(1).select("seq", text.alias("description"))


def mirror_friendships(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Reverse edges added when a pending edge turns accepted, unless any reverse edge exists.

    The first such change (by seq) for a pair adds it; later ones find it there.
    With ``output`` the friends table with the added edges is written there.
    """
    t = open_tables(spark, source)
    turned = _changes(t).where(
        _is("follow", "update")
        & (F.lower(F.col("before.status")) == "pending")
        & (F.lower(F.col("after.status")) == "accepted")
    )
    wanted = turned.select(
        F.col("after.target_id").alias("user_id"),
        F.col("after.user_id").alias("friend_id"),
        "seq",
        F.col("changed_at").alias("created_at"),
    ).where(F.col("user_id").isNotNull() & F.col("friend_id").isNotNull())
    existing = t.friends.select("user_id", "friend_id")
    first = (
        wanted.join(existing, ["user_id", "friend_id"], "left_anti")
        .groupBy("user_id", "friend_id")
        .agg(F.min_by(F.struct("seq", "created_at"), F.col("seq")).alias("first"))
    )
    added = first.select(
        "user_id",
        "friend_id",
        F.lit("accepted").alias("status"),
        F.col("first.created_at").alias("created_at"),
        F.col("first.seq").alias("seq"),
    )
    output = output or scratch_path(t.spark, "mirror-friendships")
    write_table(t.friends.unionByName(added.drop("seq")), output)
    return added


def purge_post_children(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Comments and likes removed with each post deleted in the feed (counts per post).

    With ``output`` (a new folder) comments and likes without those rows are written.
    """
    t = open_tables(spark, source)
    deleted = (
        _changes(t)
        .where(_is("post", "delete") & F.col("before.post_id").isNotNull())
        .select(F.col("before.post_id").alias("post_id"))
        .distinct()
    )
    comments = t.comments.join(deleted, "post_id", "left_semi").groupBy("post_id").agg(F.count(F.lit(1)).alias("c"))
    likes = t.likes.join(deleted, "post_id", "left_semi").groupBy("post_id").agg(F.count(F.lit(1)).alias("l"))
    report = deleted.join(comments, "post_id", "left").join(likes, "post_id", "left").select(
        "post_id",
        F.coalesce("c", F.lit(0)).cast("bigint").alias("comments_removed"),
        F.coalesce("l", F.lit(0)).cast("bigint").alias("likes_removed"),
    )
    output = output or scratch_path(t.spark, "purge-post-children")
    write_tables(
        {
            "comments": t.comments.join(deleted, "post_id", "left_anti"),
            "likes": t.likes.join(deleted, "post_id", "left_anti"),
        },
        output,
    )
    return report


def classify_changes(change_feed: DataFrame) -> DataFrame:
    """One row per seq with ``valid`` and the first reason it is malformed.

    Reasons: bad_op, bad_entity, bad_images (insert needs only an after image,
    delete only a before image, update both).
    """
    changes = distinct_changes(change_feed)
    op = F.col("op")
    has_before, has_after = F.col("before").isNotNull(), F.col("after").isNotNull()
    images_ok = (
        F.when(op == "insert", ~has_before & has_after)
        .when(op == "delete", has_before & ~has_after)
        .otherwise(has_before & has_after)
    )
    reason = (
        F.when(~F.coalesce(op.isin(*VALID_OPS), F.lit(False)), "bad_op")
        .when(~F.coalesce(F.col("entity").isin(*VALID_ENTITIES), F.lit(False)), "bad_entity")
        .when(~images_ok, "bad_images")
    )
    return changes.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def clean_change_feed(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Classify every distinct change; with ``output`` write valid changes and a quarantine."""
    t = open_tables(spark, source)
    classified = classify_changes(t.change_feed)
    output = output or scratch_path(t.spark, "clean-change-feed")
    write_tables(
        {
            "change_feed": classified.where("valid").drop("valid", "reason"),
            "change_feed_quarantine": classified.where(~F.col("valid")),
        },
        output,
    )
    return classified.select("seq", "op", "entity", "changed_at", "valid", "reason")


# ---------------------------------------------------------------- SQL statements of the jobs (DuckDB)

_DISTINCT_SQL = "(SELECT * EXCLUDE (op), lower(op) AS op FROM (SELECT DISTINCT ON (seq) * FROM change_feed))"

MAINTAIN_POST_COUNTS_SQL = f"""
WITH c AS {_DISTINCT_SQL},
d AS (SELECT after.user_id AS id, 1 AS delta FROM c WHERE entity = 'post' AND op = 'insert'
      UNION ALL SELECT before.user_id, -1 FROM c WHERE entity = 'post' AND op = 'delete'),
s AS (SELECT id, sum(delta) AS delta FROM d GROUP BY id)
SELECT u.user_id, CAST(u.post_count + coalesce(s.delta, 0) AS BIGINT) AS post_count
FROM users u LEFT JOIN s ON s.id = u.user_id
"""

MAINTAIN_LIKE_COUNTS_SQL = f"""
WITH c AS {_DISTINCT_SQL},
d AS (SELECT after.post_id AS id, 1 AS delta FROM c WHERE entity = 'like' AND op = 'insert'
      UNION ALL SELECT before.post_id, -1 FROM c WHERE entity = 'like' AND op = 'delete'),
s AS (SELECT id, sum(delta) AS delta FROM d GROUP BY id)
SELECT p.post_id, CAST(p.like_count + coalesce(s.delta, 0) AS BIGINT) AS like_count
FROM posts p LEFT JOIN s ON s.id = p.post_id
"""

MOVE_LIKE_COUNTS_SQL = f"""
WITH c AS (SELECT * FROM {_DISTINCT_SQL} x
           WHERE entity = 'like' AND op = 'update' AND before.post_id IS NOT NULL
             AND after.post_id IS NOT NULL AND before.post_id <> after.post_id),
d AS (SELECT before.post_id AS id, -1 AS delta FROM c UNION ALL SELECT after.post_id, 1 FROM c)
SELECT id AS post_id, CAST(sum(delta) AS BIGINT) AS like_delta FROM d GROUP BY id
"""

MAINTAIN_FOLLOWER_COUNTS_SQL = f"""
WITH c AS (SELECT * FROM {_DISTINCT_SQL} x WHERE entity = 'follow'),
d AS (SELECT before.target_id AS id, -1 AS delta FROM c WHERE lower(before.status) = 'accepted'
      UNION ALL SELECT after.target_id, 1 FROM c WHERE lower(after.status) = 'accepted'),
s AS (SELECT id, sum(delta) AS delta FROM d WHERE id IS NOT NULL GROUP BY id)
SELECT u.user_id, CAST(u.follower_count + coalesce(s.delta, 0) AS BIGINT) AS follower_count
FROM users u LEFT JOIN s ON s.id = u.user_id
"""

_FOLD = "lower(strip_accents(replace(replace({0}, 'Đ', 'D'), 'đ', 'd')))"

POST_EDIT_HISTORY_SQL = f"""
SELECT seq, before.post_id AS post_id, before.content AS old_content, after.content AS new_content,
       changed_at, before.user_id AS changed_by_user_id
FROM {_DISTINCT_SQL} c
WHERE entity = 'post' AND op = 'update'
  AND CASE WHEN before.content IS NULL AND after.content IS NULL THEN false
           WHEN before.content IS NULL OR after.content IS NULL THEN true
           ELSE {_FOLD.format('before.content')} <> {_FOLD.format('after.content')} END
"""

LIKE_ACTIVITY_COMMENTS_SQL = f"""
SELECT seq,
       CASE WHEN op = 'insert' THEN after.post_id ELSE before.post_id END AS post_id,
       CASE WHEN op = 'insert' THEN after.user_id ELSE before.user_id END AS user_id,
       CASE WHEN op = 'insert' THEN 'user liked' ELSE 'user unliked' END AS content,
       changed_at AS created_at
FROM {_DISTINCT_SQL} c WHERE entity = 'like' AND op IN ('insert', 'delete')
"""

AUDIT_LOG_SQL = f"""
SELECT seq,
       CASE WHEN entity = 'user' THEN 'user_log' ELSE 'post_log' END AS log_table,
       CASE WHEN entity = 'post' THEN after.post_id END AS post_id,
       after.user_id AS user_id,
       CASE WHEN entity = 'user' THEN 'register' ELSE 'create post' END AS action,
       changed_at AS log_time
FROM {_DISTINCT_SQL} c WHERE op = 'insert' AND entity IN ('user', 'post')
"""

LAST_FRIEND_REQUEST_SQL = f"""
SELECT seq, 'user ' || CAST(after.user_id AS VARCHAR) || ' gui loi moi ket ban toi user '
            || CAST(after.target_id AS VARCHAR) AS description
FROM {_DISTINCT_SQL} c WHERE entity = 'follow' AND op = 'insert'
ORDER BY seq DESC LIMIT 1
"""

MIRROR_FRIENDSHIPS_SQL = f"""
WITH w AS (
  SELECT after.target_id AS user_id, after.user_id AS friend_id, seq, changed_at
  FROM {_DISTINCT_SQL} c
  WHERE entity = 'follow' AND op = 'update' AND lower(before.status) = 'pending'
    AND lower(after.status) = 'accepted' AND after.target_id IS NOT NULL AND after.user_id IS NOT NULL
), n AS (
  SELECT * FROM w WHERE NOT EXISTS (
    SELECT 1 FROM friends f WHERE f.user_id = w.user_id AND f.friend_id = w.friend_id)
)
SELECT user_id, friend_id, 'accepted' AS status, arg_min(changed_at, seq) AS created_at, min(seq) AS seq
FROM n GROUP BY user_id, friend_id
"""

PURGE_POST_CHILDREN_SQL = f"""
WITH d AS (SELECT DISTINCT before.post_id AS post_id FROM {_DISTINCT_SQL} c
           WHERE entity = 'post' AND op = 'delete' AND before.post_id IS NOT NULL)
SELECT d.post_id,
       CAST((SELECT count(*) FROM comments x WHERE x.post_id = d.post_id) AS BIGINT) AS comments_removed,
       CAST((SELECT count(*) FROM likes x WHERE x.post_id = d.post_id) AS BIGINT) AS likes_removed
FROM d
"""

CLEAN_CHANGE_FEED_SQL = f"""
SELECT seq, op, entity, changed_at, reason IS NULL AS valid, reason FROM (
  SELECT seq, op, entity, changed_at,
         CASE WHEN op IS NULL OR op NOT IN ('insert', 'update', 'delete') THEN 'bad_op'
              WHEN entity IS NULL OR entity NOT IN ('post', 'like', 'follow', 'user') THEN 'bad_entity'
              WHEN op = 'insert' AND NOT (before IS NULL AND after IS NOT NULL) THEN 'bad_images'
              WHEN op = 'delete' AND NOT (before IS NOT NULL AND after IS NULL) THEN 'bad_images'
              WHEN op = 'update' AND NOT (before IS NOT NULL AND after IS NOT NULL) THEN 'bad_images'
         END AS reason
  FROM {_DISTINCT_SQL} c
) x
"""
