"""Account request jobs: sign-ups, user creation with format rules, user erasure.

Usernames and emails are unique ignoring case and accents, and a request
reserves both at once, so "earlier accepted requests" interact across the
two keys: of (a, x), (A, y), (b, x) only the first is accepted. That case is
solved by rounds that accept requests earliest on both keys (see
``accept_on_two_keys``); every other guard is independent of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.functions.text import folded
from plaza.operators.sequential import accept_on_two_keys, first_in_group
from plaza.plans.orders import first_reason, flag_known, next_ids, outcomes, requests_of
from plaza.session import cut_lineage, scratch_path, settle
from plaza.sources.catalog import Source, open_tables
from plaza.sources.sinks import write_tables

# An email needs an '@' followed later by a '.'; a username only ASCII letters, digits, '_'.
EMAIL_SHAPE = "%@%.%"
USERNAME_BAD_CHAR = "[^A-Za-z0-9_]"


def _with_taken_flags(t, reqs: DataFrame) -> DataFrame:
    """Add whether a user already has the name or the email.

    The users' names are dealt out with the requests, never sent whole through
    the driver: Spark would judge them by their files, which are many times
    smaller than the names in memory.
    """
    reqs = reqs.withColumn("_nk", folded("name")).withColumn("_ek", folded("email"))
    names = t.users.select(folded("username").alias("_nk")).where(F.col("_nk").isNotNull()).distinct()
    emails = t.users.select(folded("email").alias("_ek")).where(F.col("_ek").isNotNull()).distinct()
    return (
        reqs.join(names.withColumn("_name_exists", F.lit(True)).hint("merge"), "_nk", "left")
        .join(emails.withColumn("_email_exists", F.lit(True)).hint("merge"), "_ek", "left")
        .fillna(False, ["_name_exists", "_email_exists"])
    )


def _decide_accounts(t, reqs: DataFrame, static_reason) -> DataFrame:
    """Accept on both keys, then give each request its first failing reason."""
    candidates = reqs.where(
        static_reason.isNull()
        & F.col("name").isNotNull()
        & F.col("email").isNotNull()
        & ~F.col("_name_exists")
        & ~F.col("_email_exists")
    )
    accepted = accept_on_two_keys(candidates, "_nk", "_ek")
    name_owner = accepted.select("_nk", F.col("seq").alias("_name_seq"))
    email_owner = accepted.select("_ek", F.col("seq").alias("_email_seq"))
    decided = reqs.join(name_owner.hint("merge"), "_nk", "left").join(email_owner.hint("merge"), "_ek", "left")
    name_taken = F.col("_name_exists") | (F.col("_name_seq") < F.col("seq"))
    email_taken = F.col("_email_exists") | (F.col("_email_seq") < F.col("seq"))
    return decided.withColumn(
        "reason",
        F.coalesce(
            static_reason,
            first_reason(
                (F.col("name").isNotNull() & name_taken, "username_taken"),
                (F.col("email").isNotNull() & email_taken, "email_taken"),
                (F.col("name").isNull() | F.col("email").isNull(), "missing_value"),
            ),
        ),
    )


def _new_users(decided: DataFrame, ids: DataFrame) -> DataFrame:
    return decided.join(ids, "seq", "inner").select(
        "user_id",
        F.col("name").alias("username"),
        F.col("name").alias("full_name"),
        F.lit(None).cast("string").alias("gender"),
        "email",
        F.lit(None).cast("string").alias("phone"),
        F.lit(None).cast("date").alias("birthdate"),
        F.lit(None).cast("string").alias("hometown"),
        F.col("requested_at").alias("created_at"),
        *[F.lit(0).cast("bigint").alias(c) for c in ("post_count", "follower_count", "following_count", "friend_count")],
    )


def _run_accounts(t, kind: str, static_reason, output: str | None, log: bool) -> DataFrame:
    reqs = settle(_with_taken_flags(t, requests_of(t, kind).select("seq", "requested_at", "name", "email")), "account-requests")
    decided = cut_lineage(_decide_accounts(t, reqs, static_reason))
    ids = next_ids(decided.where(F.col("reason").isNull()).select("seq"), t.users, "user_id", "user_id")
    result = outcomes(decided.join(ids, "seq", "left"), "user_id")
    output = output or scratch_path(t.spark, "accounts")
    users = _new_users(decided, ids)
    tables = {"users": t.users.unionByName(users)}
    if log:
        tables["user_log"] = users.select("user_id", F.lit("register").alias("action"), F.col("created_at").alias("log_time"))
    write_tables(tables, output)
    return result


def register_users(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Sign-ups (name = username, email) in seq order: refuse a taken username, then a taken email.

    Taken means equal, ignoring case and accents, to an existing user's value
    or to one accepted earlier; a request missing either value is refused
    last. Accepted users get new ids; with ``output`` the users table and a
    registration log are written there.
    """
    t = open_tables(spark, source)
    return _run_accounts(t, "register_user", F.lit(None).cast("string"), output, log=True)


def add_users(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Add-user requests with format rules (email shape, username characters), then uniqueness."""
    t = open_tables(spark, source)
    static = first_reason(
        (F.col("email").isNotNull() & ~F.col("email").like(EMAIL_SHAPE), "invalid_email"),
        (F.col("name").isNotNull() & F.col("name").rlike(USERNAME_BAD_CHAR), "invalid_username"),
        (F.col("name").isNull() | F.col("email").isNull(), "missing_value"),
    )
    return _run_accounts(t, "add_user", static, output, log=False)


# ---------------------------------------------------------------- erasure


def erase_users(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Erase users with their edges, likes, comments, posts, and others' likes and comments on those posts.

    The first request for a known user is accepted; later ones find the user
    gone. Every removed row is charged to the earliest accepted request that
    removes it (a like by B on A's post goes with whichever of A and B is
    erased first), so counts never repeat. Logs, messages and purchases stay.
    """
    t = open_tables(spark, source)
    reqs = flag_known(requests_of(t, "erase_user").select("seq", "user_id"), "user_id", t.users.select("user_id"), "_known")
    reqs = first_in_group(reqs.where(F.col("_known")), ["user_id"]).unionByName(
        reqs.where(~F.col("_known")).withColumn("is_first", F.lit(False))
    )
    reqs = cut_lineage(reqs.withColumn("reason", F.when(~F.col("is_first"), F.lit("user_not_found"))))
    erased = reqs.where(F.col("reason").isNull()).select("user_id", F.col("seq").alias("_s"))

    def by(col: str, alias: str) -> DataFrame:
        return erased.select(F.col("user_id").alias(col), F.col("_s").alias(alias))

    posts = t.posts.join(by("user_id", "_s"), "user_id", "left")
    erased_posts = posts.where(F.col("_s").isNotNull()).groupBy("post_id").agg(F.min("_s").alias("_sp"))

    def charged(table: DataFrame, owner: str) -> DataFrame:
        return (
            table.join(by(owner, "_su"), owner, "left")
            .join(erased_posts, "post_id", "left")
            .withColumn("_s", F.least("_su", "_sp"))
        )

    likes = charged(t.likes, "user_id")
    comments = charged(t.comments, "user_id")
    friends = t.friends.join(by("user_id", "_s1"), "user_id", "left").join(by("friend_id", "_s2"), "friend_id", "left")
    friends = friends.withColumn("_s", F.least("_s1", "_s2"))

    def removed(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("_s").isNotNull()).groupBy(F.col("_s").alias("seq")).agg(F.count(F.lit(1)).alias(name))

    result = reqs.select("seq", "reason")
    for df, name in ((posts, "posts_removed"), (comments, "comments_removed"), (likes, "likes_removed"), (friends, "edges_removed")):
        result = result.join(removed(df, name), "seq", "left")
    counts = ["posts_removed", "comments_removed", "likes_removed", "edges_removed"]
    result = result.select(
        "seq", F.col("reason").isNull().alias("accepted"), "reason",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
    )
    output = output or scratch_path(t.spark, "erase-users")
    gone_likes = likes.where(F.col("_s").isNotNull() & F.col("_sp").isNull()).groupBy("post_id").agg(
        F.count(F.lit(1)).alias("_gone")
    )
    kept_posts = posts.where(F.col("_s").isNull()).drop("_s")
    kept_posts = kept_posts.join(gone_likes, "post_id", "left").withColumn(
        "like_count", F.col("like_count") - F.coalesce("_gone", F.lit(0))
    ).select(*t.posts.columns)
    write_tables(
        {
            "users": t.users.join(erased.select("user_id"), "user_id", "left_anti"),
            "posts": kept_posts,
            "comments": comments.where(F.col("_s").isNull()).select(*t.comments.columns),
            "likes": likes.where(F.col("_s").isNull()).select(*t.likes.columns),
            "friends": friends.where(F.col("_s").isNull()).select(*t.friends.columns),
        },
        output,
    )
    return result


# Tables that refer to a user, and the columns that do (alphabetical by table).
USER_REFERENCES = (
    ("comments", ("user_id",)),
    ("friends", ("user_id", "friend_id")),
    ("likes", ("user_id",)),
    ("messages", ("sender_id", "receiver_id")),
    ("posts", ("user_id",)),
    ("purchases", ("customer_id",)),
)


def blocked_user_deletes(spark: SparkSession, source: Source) -> DataFrame:
    """For each user named by an erase request: would a plain delete be refused, and by which tables?

    Each referring table is semi-joined to the requested ids first, so only
    references to those users move; the per-user list has at most six names.
    """
    t = open_tables(spark, source)
    wanted = requests_of(t, "erase_user").where(F.col("user_id").isNotNull()).select("user_id").distinct()
    refs = None
    for table, cols in USER_REFERENCES:
        for col in cols:
            part = t[table].select(F.col(col).alias("user_id")).join(wanted, "user_id", "left_semi")
            part = part.distinct().withColumn("table_name", F.lit(table))
            refs = part if refs is None else refs.unionByName(part)
    per_user = refs.groupBy("user_id").agg(F.array_sort(F.collect_set("table_name")).alias("_tables"))
    joined = wanted.join(per_user, "user_id", "left")
    listing = F.coalesce(F.array_join("_tables", ","), F.lit(""))
    return joined.select("user_id", (listing != "").alias("blocked"), listing.alias("blocking_tables"))


BLOCKED_USER_DELETES_SQL = """
WITH w AS (SELECT DISTINCT user_id FROM requests WHERE kind = 'erase_user' AND user_id IS NOT NULL),
r AS (
  SELECT DISTINCT w.user_id, x.t FROM w JOIN (
    SELECT user_id AS id, 'comments' AS t FROM comments
    UNION ALL SELECT user_id, 'friends' FROM friends UNION ALL SELECT friend_id, 'friends' FROM friends
    UNION ALL SELECT user_id, 'likes' FROM likes
    UNION ALL SELECT sender_id, 'messages' FROM messages UNION ALL SELECT receiver_id, 'messages' FROM messages
    UNION ALL SELECT user_id, 'posts' FROM posts
    UNION ALL SELECT customer_id, 'purchases' FROM purchases
  ) x ON x.id = w.user_id
)
SELECT w.user_id, coalesce(string_agg(r.t, ',' ORDER BY r.t), '') <> '' AS blocked,
       coalesce(string_agg(r.t, ',' ORDER BY r.t), '') AS blocking_tables
FROM w LEFT JOIN r ON r.user_id = w.user_id GROUP BY w.user_id
"""
