"""Social-network reports: users, posts, comments, likes and friend edges.

Every child table is counted per key *before* it is joined, so a post with
millions of likes or a celebrity with millions of posts is reduced in the
map-side partial aggregate and never multiplies rows in a join. Reports that
the operational store wrote as two sibling LEFT JOINs (which multiply the two counts)
keep that arithmetic by formula under ``fanout=True``: with ``L`` likes and
``C`` comments the joined rows are ``L * max(C, 1)``, so the numbers match
without ever materialising the product.

Text comparisons on names, towns and emails ignore case and accents, as the
operational store did.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.functions.text import contains_text, folded
from plaza.operators.ids import default_buckets, range_bucket
from plaza.operators.topk import top_n_per_group
from plaza.sources.catalog import Source, open_tables

# Labels the operational store used, kept verbatim (Vietnamese).
FRIENDS_MANY = "Nhiều bạn bè"
FRIENDS_ENOUGH = "Vừa đủ bạn bè"
FRIENDS_FEW = "Ít bạn bè"
LEVEL_VERY_ACTIVE = "Rất tích cực"
LEVEL_ACTIVE = "Tích cực"
LEVEL_NORMAL = "Bình thường"

# DuckDB spelling of "ignoring case and accents" for the SQL statements below.
# ICU treats the letter Đ as a D with an accent; strip_accents does not.
FOLD_SQL = "lower(strip_accents(replace(replace({0}, 'Đ', 'D'), 'đ', 'd')))"


def _fold_sql(expr: str) -> str:
    return FOLD_SQL.format(expr)


def _ids_frame(spark: SparkSession, ids: Iterable[int] | DataFrame, name: str) -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("bigint").alias(name))
    return spark.createDataFrame([(int(i),) for i in ids], f"{name} bigint")


def _keep_ids(df: DataFrame, ids: Iterable[int] | DataFrame, name: str) -> DataFrame:
    """Rows whose ``name`` is in ``ids``: a pushed IN list for a literal set, a semi join for a DataFrame."""
    if isinstance(ids, DataFrame):
        return df.join(_ids_frame(df.sparkSession, ids, name), name, "left_semi")
    return df.where(F.col(name).isin([int(i) for i in ids]))


def _count_by(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))


def _distinct_likers(likes: DataFrame) -> DataFrame:
    """post_id, likers: distinct users per post (a repeated like counts once)."""
    return likes.select("post_id", "user_id").distinct().groupBy("post_id").agg(F.count(F.lit(1)).alias("likers"))


def _posts_per_user(t) -> DataFrame:
    return _count_by(t.posts.select("user_id"), "user_id", "P")


def _comments_per_user(t) -> DataFrame:
    return _count_by(t.comments.select("user_id"), "user_id", "W")


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def _at_least_one(c: Column) -> Column:
    return F.greatest(c, F.lit(1))


# ---------------------------------------------------------------- lookups


def users_by_name(spark: SparkSession, source: Source, fragment: str = "thanh") -> DataFrame:
    """Users whose full name contains ``fragment``, ignoring case and accents."""
    t = open_tables(spark, source)
    return t.users.where(contains_text("full_name", fragment)).select(
        "user_id", "username", "full_name", "email", "created_at"
    )


USERS_BY_NAME_SQL = f"""
SELECT user_id, username, full_name, email, created_at FROM users
WHERE contains({_fold_sql('full_name')}, {_fold_sql("'thanh'")})
"""


def _stored_of_user(t, user_id: int, column: str) -> Column:
    """A scalar subquery: one stored value of one user."""
    return t.users.where(F.col("user_id") == user_id).select(F.max(column)).scalar()


def lookup_users(
    spark: SparkSession,
    source: Source,
    hometown: str | None = None,
    email: str | None = None,
    default_user: int = 1,
) -> DataFrame:
    """Users whose hometown, or email, equals the given one ignoring case, accents and trailing spaces.

    With neither given, user ``default_user``'s stored hometown and email are
    looked up. ``matched`` tells which comparison hit: hometown, email or both.
    """
    t = open_tables(spark, source)
    if hometown is None and email is None:
        town_value = _stored_of_user(t, default_user, "hometown")
        email_value = _stored_of_user(t, default_user, "email")
    else:
        town_value = F.lit(hometown).cast("string")
        email_value = F.lit(email).cast("string")
    by_town = F.coalesce(folded("hometown", rtrim=True) == folded(town_value, rtrim=True), F.lit(False))
    by_email = F.coalesce(folded("email", rtrim=True) == folded(email_value, rtrim=True), F.lit(False))
    matched = (
        F.when(by_town & by_email, "both").when(by_town, "hometown").when(by_email, "email")
    )
    return (
        t.users.select("user_id", "username", "full_name", "email", "hometown", matched.alias("matched"))
        .where(F.col("matched").isNotNull())
    )


LOOKUP_USERS_SQL = f"""
WITH p AS (SELECT hometown AS h, email AS e FROM users WHERE user_id = 1),
m AS (
  SELECT u.user_id, u.username, u.full_name, u.email, u.hometown,
         coalesce(rtrim({_fold_sql('u.hometown')}) = rtrim({_fold_sql('p.h')}), false) AS bt,
         coalesce(rtrim({_fold_sql('u.email')}) = rtrim({_fold_sql('p.e')}), false) AS be
  FROM users u, p
)
SELECT user_id, username, full_name, email, hometown,
       CASE WHEN bt AND be THEN 'both' WHEN bt THEN 'hometown' ELSE 'email' END AS matched
FROM m WHERE bt OR be
"""


def user_post_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Posts written per user, zero included, with the user's name."""
    t = open_tables(spark, source)
    return (
        t.users.select("user_id", "username", "full_name")
        .join(_posts_per_user(t), "user_id", "left")
        .select("user_id", "username", "full_name", _zero("P").alias("post_count"))
    )


USER_POST_COUNTS_SQL = """
SELECT u.user_id, u.username, u.full_name, CAST(count(p.post_id) AS BIGINT) AS post_count
FROM users u LEFT JOIN posts p ON p.user_id = u.user_id
GROUP BY u.user_id, u.username, u.full_name
"""


def prolific_users(spark: SparkSession, source: Source, over: int = 5) -> DataFrame:
    """Users who wrote strictly more than ``over`` posts."""
    t = open_tables(spark, source)
    return (
        t.users.select("user_id", "username", "full_name")
        .join(_posts_per_user(t).where(F.col("P") > over), "user_id", "inner")
        .select("user_id", "username", "full_name", F.col("P").cast("bigint").alias("post_count"))
    )


PROLIFIC_USERS_SQL = """
SELECT u.user_id, u.username, u.full_name, CAST(count(*) AS BIGINT) AS post_count
FROM users u JOIN posts p ON p.user_id = u.user_id
GROUP BY u.user_id, u.username, u.full_name HAVING count(*) > 5
"""


def user_posts_in_year(
    spark: SparkSession, source: Source, user_ids: Iterable[int] | DataFrame = (1,), year: int = 2025
) -> DataFrame:
    """Posts of the given users created in one calendar year.

    The year is a half-open timestamp range, so the filter reaches the scan.
    """
    t = open_tables(spark, source)
    start = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    posts = t.posts.where((F.col("created_at") >= start) & (F.col("created_at") < end))
    return _keep_ids(posts, user_ids, "user_id").select("post_id", "user_id", "content", "created_at")


USER_POSTS_IN_YEAR_SQL = """
SELECT post_id, user_id, content, created_at FROM posts
WHERE user_id IN (1) AND created_at >= TIMESTAMP '2025-01-01' AND created_at < TIMESTAMP '2026-01-01'
"""


def hometown_posts(
    spark: SparkSession, source: Source, hometown: str | None = None, k: int = 10, default_user: int = 1
) -> DataFrame:
    """A town's users with their posts (or one row without a post); first ``k`` by username descending.

    By default the town is user ``default_user``'s stored hometown. Usernames
    are ordered ignoring case and accents, ties by user id, then by post id.
    """
    t = open_tables(spark, source)
    town = _stored_of_user(t, default_user, "hometown") if hometown is None else F.lit(hometown)
    town_users = t.users.where(folded("hometown") == folded(town)).select("user_id", "username")
    # Every user gives a row at least, so the first k users hold the first k rows.
    first = town_users.orderBy(folded("username").desc(), "user_id").limit(k)
    posts = t.posts.select("user_id", "post_id", "content")
    return (
        first.join(posts, "user_id", "left")
        .orderBy(folded("username").desc(), F.col("user_id").asc(), F.col("post_id").asc_nulls_first())
        .limit(k)
        .select("user_id", "username", "post_id", "content")
    )


HOMETOWN_POSTS_SQL = f"""
SELECT u.user_id, u.username, p.post_id, p.content
FROM users u LEFT JOIN posts p ON p.user_id = u.user_id
WHERE {_fold_sql('u.hometown')} = (SELECT {_fold_sql('hometown')} FROM users WHERE user_id = 1)
ORDER BY {_fold_sql('u.username')} DESC, u.user_id, p.post_id NULLS FIRST
LIMIT 10
"""


# ---------------------------------------------------------------- activity


def _active_users(t) -> DataFrame:
    return t.posts.select("user_id").unionByName(t.comments.select("user_id")).distinct().withColumn(
        "active", F.lit(True)
    )


def user_activity_status(spark: SparkSession, source: Source) -> DataFrame:
    """'Active' for users who wrote a post or a comment, else 'Inactive'."""
    t = open_tables(spark, source)
    return t.users.select("user_id", "username").join(_active_users(t), "user_id", "left").select(
        "user_id",
        "username",
        F.when(F.col("active"), "Active").otherwise("Inactive").alias("status"),
    )


USER_ACTIVITY_STATUS_SQL = """
SELECT user_id, username,
       CASE WHEN user_id IN (SELECT user_id FROM posts) OR user_id IN (SELECT user_id FROM comments)
            THEN 'Active' ELSE 'Inactive' END AS status
FROM users
"""


def activity_status_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Number of Active and of Inactive users."""
    return (
        user_activity_status(spark, source)
        .groupBy("status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("user_count"))
    )


ACTIVITY_STATUS_COUNTS_SQL = f"""
SELECT status, CAST(count(*) AS BIGINT) AS user_count FROM ({USER_ACTIVITY_STATUS_SQL}) s GROUP BY status
"""


def post_engagement(spark: SparkSession, source: Source, fanout: bool = True) -> DataFrame:
    """Likes, comments and their sum per post of a known author.

    ``L`` is distinct likers and ``C`` comments. ``fanout=True`` gives the
    operational store's joined counts ``L*max(C,1)`` and ``C*max(L,1)``; ``False`` the
    true ``L`` and ``C``.
    """
    t = open_tables(spark, source)
    likers = _distinct_likers(t.likes)
    comments = _count_by(t.comments.select("post_id"), "post_id", "C")
    authors = t.users.select(F.col("user_id").alias("author_id"), "username")
    base = t.posts.select("post_id", F.col("user_id").alias("author_id"), "content").join(
        authors, "author_id", "inner"
    )
    joined = base.join(likers, "post_id", "left").join(comments, "post_id", "left")
    L, C = _zero("likers"), _zero("C")
    like_count = L * _at_least_one(C) if fanout else L
    comment_count = C * _at_least_one(L) if fanout else C
    return joined.select(
        "post_id",
        "username",
        "content",
        like_count.cast("bigint").alias("like_count"),
        comment_count.cast("bigint").alias("comment_count"),
        (like_count + comment_count).cast("bigint").alias("total_interaction"),
    )


# The statement does the raw sibling joins, so it checks the formula.
POST_ENGAGEMENT_SQL = """
SELECT p.post_id, u.username, p.content,
       CAST(count(DISTINCT l.user_id) * greatest(count(DISTINCT c.comment_id), 1) AS BIGINT) AS like_count,
       CAST(count(DISTINCT c.comment_id) * greatest(count(DISTINCT l.user_id), 1) AS BIGINT) AS comment_count,
       CAST(count(DISTINCT l.user_id) * greatest(count(DISTINCT c.comment_id), 1)
            + count(DISTINCT c.comment_id) * greatest(count(DISTINCT l.user_id), 1) AS BIGINT) AS total_interaction
FROM posts p JOIN users u ON u.user_id = p.user_id
LEFT JOIN (SELECT DISTINCT post_id, user_id FROM likes) l ON l.post_id = p.post_id
LEFT JOIN comments c ON c.post_id = p.post_id
GROUP BY p.post_id, u.username, p.content
"""


def popular_posts(
    spark: SparkSession,
    source: Source,
    fanout: bool = True,
    k: int = 20,
    over: int | None = None,
) -> DataFrame:
    """The top ``k`` posts by total interaction (ties by post id), or all above ``over``."""
    engagement = post_engagement(spark, source, fanout).select(
        "post_id", "username", "like_count", "comment_count", "total_interaction"
    )
    if over is not None:
        return engagement.where(F.col("total_interaction") > over)
    return engagement.orderBy(F.desc("total_interaction"), "post_id").limit(k)


POPULAR_POSTS_SQL = f"""
SELECT post_id, username, like_count, comment_count, total_interaction
FROM ({POST_ENGAGEMENT_SQL}) e ORDER BY total_interaction DESC, post_id LIMIT 20
"""


def user_activity(spark: SparkSession, source: Source, fanout: bool = True) -> DataFrame:
    """Posts and comments written per user (operational store's joined counts under ``fanout``)."""
    t = open_tables(spark, source)
    joined = (
        t.users.select("user_id", "username")
        .join(_posts_per_user(t), "user_id", "left")
        .join(_comments_per_user(t), "user_id", "left")
    )
    P, W = _zero("P"), _zero("W")
    posts = P * _at_least_one(W) if fanout else P
    comments = W * _at_least_one(P) if fanout else W
    return joined.select(
        "user_id", "username", posts.cast("bigint").alias("post_count"), comments.cast("bigint").alias("comment_count")
    )


USER_ACTIVITY_SQL = """
SELECT u.user_id, u.username,
       CAST(count(DISTINCT p.post_id) * greatest(count(DISTINCT c.comment_id), 1) AS BIGINT) AS post_count,
       CAST(count(DISTINCT c.comment_id) * greatest(count(DISTINCT p.post_id), 1) AS BIGINT) AS comment_count
FROM users u LEFT JOIN posts p ON p.user_id = u.user_id
LEFT JOIN comments c ON c.user_id = u.user_id
GROUP BY u.user_id, u.username
"""


def power_users(
    spark: SparkSession,
    source: Source,
    fanout: bool = True,
    posts: int = 5,
    comments: int = 20,
    k: int = 5,
) -> DataFrame:
    """Users above both thresholds; the top ``k`` by comment count, ties by user id."""
    return (
        user_activity(spark, source, fanout)
        .where((F.col("post_count") > posts) & (F.col("comment_count") > comments))
        .orderBy(F.desc("comment_count"), "user_id")
        .limit(k)
    )


POWER_USERS_SQL = f"""
SELECT * FROM ({USER_ACTIVITY_SQL}) a WHERE post_count > 5 AND comment_count > 20
ORDER BY comment_count DESC, user_id LIMIT 5
"""


def _friend_edges_per_user(t) -> DataFrame:
    """user_id, E (distinct outgoing friend ids), A (those with an accepted row)."""
    accepted = F.lower("status") == "accepted"
    pairs = t.friends.groupBy("user_id", "friend_id").agg(F.max(F.coalesce(accepted, F.lit(False))).alias("acc"))
    return pairs.groupBy("user_id").agg(
        F.count("friend_id").alias("E"),
        F.count(F.when(F.col("acc") & F.col("friend_id").isNotNull(), 1)).alias("A"),
    )


def _friend_activity(t, fanout: bool) -> DataFrame:
    joined = (
        t.users.select("user_id", "username", "full_name")
        .join(_posts_per_user(t), "user_id", "left")
        .join(_friend_edges_per_user(t), "user_id", "left")
    )
    P, E, A = _zero("P"), _zero("E"), _zero("A")
    posts = P * _at_least_one(E) if fanout else P
    friends = A * _at_least_one(P) if fanout else A
    return joined.select(
        "user_id",
        "username",
        "full_name",
        posts.cast("bigint").alias("post_count"),
        friends.cast("bigint").alias("friend_count"),
    )


def user_friend_activity(spark: SparkSession, source: Source, fanout: bool = True) -> DataFrame:
    """Posts and accepted friends per user (operational store's joined counts under ``fanout``).

    ``E`` is the number of distinct users a user has an edge to (any status),
    ``A`` those with an accepted edge.
    """
    return _friend_activity(open_tables(spark, source), fanout).drop("full_name")


USER_FRIEND_ACTIVITY_SQL = """
WITH f AS (
  SELECT user_id, count(friend_id) AS e, count(CASE WHEN acc THEN 1 END) AS a
  FROM (SELECT user_id, friend_id, bool_or(coalesce(lower(status) = 'accepted', false)) AS acc
        FROM friends GROUP BY user_id, friend_id) x
  GROUP BY user_id
), p AS (SELECT user_id, count(*) AS n FROM posts GROUP BY user_id)
SELECT u.user_id, u.username,
       CAST(coalesce(p.n, 0) * greatest(coalesce(f.e, 0), 1) AS BIGINT) AS post_count,
       CAST(coalesce(f.a, 0) * greatest(coalesce(p.n, 0), 1) AS BIGINT) AS friend_count
FROM users u LEFT JOIN p ON p.user_id = u.user_id LEFT JOIN f ON f.user_id = u.user_id
"""


def user_segments(spark: SparkSession, source: Source, fanout: bool = True) -> DataFrame:
    """Users with posts, described by friend count and scored by post activity."""
    activity = _friend_activity(open_tables(spark, source), fanout).where(F.col("post_count") > 0)
    friends = F.col("friend_count")
    posts = F.col("post_count")
    description = (
        F.when(friends > 5, FRIENDS_MANY).when(friends >= 2, FRIENDS_ENOUGH).otherwise(FRIENDS_FEW)
    )
    score = (
        F.when(posts > 10, posts * F.lit(Decimal("1.1")))
        .when(posts >= 5, posts * F.lit(Decimal("1.0")))
        .otherwise(posts * F.lit(Decimal("0.9")))
    )
    return activity.select(
        "user_id",
        "full_name",
        "post_count",
        "friend_count",
        description.alias("friend_description"),
        score.cast("decimal(23,1)").alias("score"),
    ).orderBy(F.desc("post_count"), "user_id")


USER_SEGMENTS_SQL = f"""
SELECT a.user_id, u.full_name, a.post_count, a.friend_count,
       CASE WHEN a.friend_count > 5 THEN '{FRIENDS_MANY}'
            WHEN a.friend_count >= 2 THEN '{FRIENDS_ENOUGH}' ELSE '{FRIENDS_FEW}' END AS friend_description,
       CAST(CASE WHEN a.post_count > 10 THEN a.post_count * 1.1
                 WHEN a.post_count >= 5 THEN a.post_count * 1.0
                 ELSE a.post_count * 0.9 END AS DECIMAL(23,1)) AS score
FROM ({USER_FRIEND_ACTIVITY_SQL}) a JOIN users u ON u.user_id = a.user_id
WHERE a.post_count > 0
ORDER BY a.post_count DESC, a.user_id
"""


def user_timeline(spark: SparkSession, source: Source, user_ids: Iterable[int] | DataFrame = (1,)) -> DataFrame:
    """Posts of the given users, newest first."""
    t = open_tables(spark, source)
    return (
        _keep_ids(t.posts, user_ids, "user_id")
        .select("post_id", "user_id", "content", "created_at")
        .orderBy(F.desc("created_at"), F.desc("post_id"))
    )


USER_TIMELINE_SQL = """
SELECT post_id, user_id, content, created_at FROM posts WHERE user_id IN (1)
ORDER BY created_at DESC, post_id DESC
"""


def post_like_totals(
    spark: SparkSession, source: Source, post_ids: Iterable[int] | DataFrame | None = None
) -> DataFrame:
    """Distinct likers for each requested post, 0 for unknown or unliked posts.

    By default the requested posts are those named by like requests.
    """
    t = open_tables(spark, source)
    if post_ids is None:
        wanted = t.requests.where(F.col("kind") == "like_post").select("post_id")
    else:
        wanted = _ids_frame(spark, post_ids, "post_id")
    wanted = wanted.where(F.col("post_id").isNotNull()).distinct()
    likers = _distinct_likers(t.likes.join(wanted, "post_id", "left_semi"))
    return wanted.join(likers, "post_id", "left").select("post_id", _zero("likers").alias("like_count"))


POST_LIKE_TOTALS_SQL = """
SELECT r.post_id, CAST(count(DISTINCT l.user_id) AS BIGINT) AS like_count
FROM (SELECT DISTINCT post_id FROM requests WHERE kind = 'like_post' AND post_id IS NOT NULL) r
LEFT JOIN likes l ON l.post_id = r.post_id
GROUP BY r.post_id
"""


def bonus_points(spark: SparkSession, source: Source) -> DataFrame:
    """Bonus per user: 100 for at least 20 posts, 50 for at least 10, else 0."""
    t = open_tables(spark, source)
    P = _zero("P")
    return t.users.select("user_id").join(_posts_per_user(t), "user_id", "left").select(
        "user_id",
        P.alias("post_count"),
        F.when(P >= 20, 100).when(P >= 10, 50).otherwise(0).cast("bigint").alias("bonus_points"),
    )


BONUS_POINTS_SQL = """
SELECT u.user_id, CAST(count(p.post_id) AS BIGINT) AS post_count,
       CAST(CASE WHEN count(p.post_id) >= 20 THEN 100 WHEN count(p.post_id) >= 10 THEN 50 ELSE 0 END AS BIGINT)
         AS bonus_points
FROM users u LEFT JOIN posts p ON p.user_id = u.user_id GROUP BY u.user_id
"""


def activity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """10 per post, 5 per comment written, 3 per like received (own likes too), with a level."""
    t = open_tables(spark, source)
    received = (
        _distinct_likers(t.likes)
        .join(t.posts.select("post_id", "user_id"), "post_id", "inner")
        .groupBy("user_id")
        .agg(F.sum("likers").alias("R"))
    )
    joined = (
        t.users.select("user_id")
        .join(_posts_per_user(t), "user_id", "left")
        .join(_comments_per_user(t), "user_id", "left")
        .join(received, "user_id", "left")
    )
    P, W, R = _zero("P"), _zero("W"), _zero("R")
    score = P * 10 + W * 5 + R * 3
    return joined.select(
        "user_id",
        P.alias("post_count"),
        W.alias("comment_count"),
        R.alias("likes_received"),
        score.cast("bigint").alias("score"),
        F.when(score > 500, LEVEL_VERY_ACTIVE).when(score >= 200, LEVEL_ACTIVE).otherwise(LEVEL_NORMAL).alias("level"),
    )


ACTIVITY_SCORES_SQL = f"""
WITH p AS (SELECT user_id, count(*) AS n FROM posts GROUP BY user_id),
w AS (SELECT user_id, count(*) AS n FROM comments GROUP BY user_id),
r AS (SELECT po.user_id, count(*) AS n
      FROM (SELECT DISTINCT post_id, user_id FROM likes) l JOIN posts po ON po.post_id = l.post_id
      GROUP BY po.user_id),
s AS (SELECT u.user_id, coalesce(p.n, 0) AS pc, coalesce(w.n, 0) AS wc, coalesce(r.n, 0) AS rc
      FROM users u LEFT JOIN p ON p.user_id = u.user_id LEFT JOIN w ON w.user_id = u.user_id
      LEFT JOIN r ON r.user_id = u.user_id)
SELECT user_id, CAST(pc AS BIGINT) AS post_count, CAST(wc AS BIGINT) AS comment_count,
       CAST(rc AS BIGINT) AS likes_received, CAST(10 * pc + 5 * wc + 3 * rc AS BIGINT) AS score,
       CASE WHEN 10 * pc + 5 * wc + 3 * rc > 500 THEN '{LEVEL_VERY_ACTIVE}'
            WHEN 10 * pc + 5 * wc + 3 * rc >= 200 THEN '{LEVEL_ACTIVE}' ELSE '{LEVEL_NORMAL}' END AS level
FROM s
"""


def user_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Stored post counter beside the sum of stored like counters on the user's posts."""
    t = open_tables(spark, source)
    likes = t.posts.groupBy("user_id").agg(F.sum("like_count").alias("total_likes"))
    return t.users.select("user_id", "username", "post_count").join(likes, "user_id", "left").select(
        "user_id", "username", "post_count", _zero("total_likes").alias("total_likes")
    )


USER_STATISTICS_SQL = """
SELECT u.user_id, u.username, u.post_count, CAST(coalesce(sum(p.like_count), 0) AS BIGINT) AS total_likes
FROM users u LEFT JOIN posts p ON p.user_id = u.user_id
GROUP BY u.user_id, u.username, u.post_count
"""


def user_profile(spark: SparkSession, source: Source, recent: int | None = None) -> DataFrame:
    """Stored counters, total stored likes and the user's post texts, newest first, joined by ' | '.

    ``recent=None`` joins every post, as the operational store did (one string per user,
    uncut). The texts are joined in two steps: ordered pieces per user and
    range of days (sorted in parallel), then the few pieces of a user in day
    order, so a celebrity's sort is spread over many tasks. ``recent=n`` keeps
    the newest ``n`` posts per user first, with a salted two-step top-n.
    """
    t = open_tables(spark, source)
    posts = t.posts.select("post_id", "user_id", "content", "created_at", "like_count")
    likes = posts.groupBy("user_id").agg(F.sum("like_count").alias("total_likes"))
    texts = posts
    if recent is not None:
        # The newest posts are chosen first; posts without text are skipped after.
        texts = top_n_per_group(
            texts, ["user_id"], [F.desc("created_at"), F.desc("post_id")], recent, salt=["post_id"]
        ).drop("rank_in_group")
    texts = texts.where(F.col("content").isNotNull())
    days = texts.withColumn("_day", F.datediff(F.to_date("created_at"), F.lit("1970-01-01")))
    pieces = (
        days.withColumn("_chunk", range_bucket(days, "_day", default_buckets(days)))
        .groupBy("user_id", "_chunk")
        .agg(F.expr("listagg(content, ' | ') WITHIN GROUP (ORDER BY created_at DESC, post_id DESC)").alias("_piece"))
    )
    joined_texts = pieces.groupBy("user_id").agg(
        F.expr("listagg(_piece, ' | ') WITHIN GROUP (ORDER BY _chunk DESC)").alias("recent_posts")
    )
    return (
        t.users.select("user_id", "username", "follower_count", "post_count")
        .join(likes, "user_id", "left")
        .join(joined_texts, "user_id", "left")
        .select(
            "user_id", "username", "follower_count", "post_count", _zero("total_likes").alias("total_likes"),
            "recent_posts",
        )
    )


USER_PROFILE_SQL = """
SELECT u.user_id, u.username, u.follower_count, u.post_count,
       CAST(coalesce((SELECT sum(like_count) FROM posts p WHERE p.user_id = u.user_id), 0) AS BIGINT) AS total_likes,
       (SELECT string_agg(content, ' | ' ORDER BY created_at DESC, post_id DESC)
        FROM posts p WHERE p.user_id = u.user_id AND content IS NOT NULL) AS recent_posts
FROM users u
"""


def accepted_friends(spark: SparkSession, source: Source) -> DataFrame:
    """Every user's distinct friends over accepted edges in either direction, without themselves."""
    t = open_tables(spark, source)
    edges = t.friends.where(
        (F.lower("status") == "accepted") & (F.col("user_id") != F.col("friend_id"))
    ).select("user_id", "friend_id")
    both = edges.unionByName(edges.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id")))
    return both.distinct()


ACCEPTED_FRIENDS_SQL = """
SELECT DISTINCT a, b FROM (
  SELECT user_id AS a, friend_id AS b FROM friends WHERE lower(status) = 'accepted' AND user_id <> friend_id
  UNION ALL
  SELECT friend_id, user_id FROM friends WHERE lower(status) = 'accepted' AND user_id <> friend_id
) x
"""


def friend_feed(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """The newest ``k`` posts by each user's accepted friends, numbered from the newest.

    Only an author's newest ``k`` posts can be in a feed, so posts are cut to
    those before they meet the friends.
    """
    t = open_tables(spark, source)
    newest = [F.desc("created_at"), F.desc("post_id")]
    posts = t.posts.select(F.col("user_id").alias("friend_id"), "post_id", "created_at")
    recent = top_n_per_group(posts, ["friend_id"], newest, k, salt=["post_id"], rank_col="_place").drop("_place")
    readers = accepted_friends(spark, t).join(t.users.select("user_id"), "user_id", "left_semi")
    feed = top_n_per_group(readers.join(recent, "friend_id"), ["user_id"], newest, k, salt=["post_id"], rank_col="position")
    return feed.select("user_id", "position", "post_id", F.col("friend_id").alias("author_id"), "created_at")


FRIEND_FEED_SQL = """
WITH f AS (
  SELECT user_id AS a, friend_id AS b FROM friends WHERE lower(status) = 'accepted' AND user_id <> friend_id
  UNION SELECT friend_id, user_id FROM friends WHERE lower(status) = 'accepted' AND user_id <> friend_id
)
SELECT f.a, row_number() OVER (PARTITION BY f.a ORDER BY p.created_at DESC, p.post_id DESC) AS position, p.post_id, p.user_id, p.created_at
FROM f JOIN posts p ON p.user_id = f.b WHERE f.a IN (SELECT user_id FROM users) QUALIFY position <= 10
"""
