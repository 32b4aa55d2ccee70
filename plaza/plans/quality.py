"""Validation of the social and shop tables, and recounts of stale stored counters.

The rules are those the operational store declared: keys, uniqueness ignoring case and
accents, value lists, lengths, checks, references and required columns.
Validation reports violations per (table, rule) with zeros, and writes the
passing rows and a quarantine of failing rows with the rules they break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.operators import quality as q
from plaza.session import scratch_path
from plaza.sources.catalog import Source, Tables, column_names, open_tables
from plaza.sources.sinks import read_back, write_new, write_tables


def _columns(name: str) -> list[str]:
    return column_names(name)


def _not_null_rules(name: str, optional: tuple[str, ...] = ()) -> list[q.Rule]:
    return [q.not_null(c) for c in _columns(name) if c not in optional]


def social_rules(t) -> dict[str, list[q.Rule]]:
    """The operational store's rules for the social tables."""
    users, posts = t.users, t.posts
    return {
        "users": [
            q.primary_key(["user_id"]),
            q.unique_folded("username"),
            q.unique_folded("email"),
            q.domain("domain:gender", "gender", ["male", "female"]),
            q.length_at_most("username", 50),
            q.length_at_most("full_name", 100),
            q.length_at_most("email", 100),
            q.length_at_most("hometown", 100),
            *_not_null_rules("users", ("phone", "birthdate", "hometown")),
        ],
        "posts": [q.primary_key(["post_id"]), q.foreign_key("user_id", users, "user_id"), *_not_null_rules("posts")],
        "comments": [
            q.primary_key(["comment_id"]),
            q.foreign_key("post_id", posts, "post_id"),
            q.foreign_key("user_id", users, "user_id"),
            *_not_null_rules("comments"),
        ],
        "likes": [
            q.primary_key(["post_id", "user_id"]),
            q.foreign_key("post_id", posts, "post_id"),
            q.foreign_key("user_id", users, "user_id"),
            *_not_null_rules("likes"),
        ],
        "friends": [
            q.primary_key(["user_id", "friend_id"]),
            q.domain("domain:status", "status", ["pending", "accepted", "blocked"], ignore_case=True),
            q.foreign_key("user_id", users, "user_id"),
            q.foreign_key("friend_id", users, "user_id"),
            *_not_null_rules("friends", ("status",)),
        ],
        "messages": [
            q.primary_key(["message_id"]),
            q.foreign_key("sender_id", users, "user_id"),
            q.foreign_key("receiver_id", users, "user_id"),
            *_not_null_rules("messages"),
        ],
    }


def shop_rules(t) -> dict[str, list[q.Rule]]:
    """The operational store's rules for the shop tables (customers are users)."""
    return {
        "products": [
            q.primary_key(["product_id"]),
            q.unique_folded("product_name"),
            q.check("check:price", F.col("price") > 0),
            q.check("check:stock", F.col("stock") >= 0),
            *_not_null_rules("products"),
        ],
        "staff": [q.primary_key(["employee_id"]), *_not_null_rules("staff")],
        "purchases": [
            q.primary_key(["order_id"]),
            q.domain("domain:status", "status", ["pending", "completed", "cancelled"], ignore_case=True),
            q.foreign_key("customer_id", t.users, "user_id"),
            q.foreign_key("employee_id", t.staff, "employee_id"),
            *_not_null_rules("purchases", ("total_amount",)),
        ],
        "purchase_lines": [
            q.primary_key(["line_id"]),
            q.check("check:quantity", F.col("quantity") > 0),
            q.foreign_key("order_id", t.purchases, "order_id"),
            q.foreign_key("product_id", t.products, "product_id"),
            *_not_null_rules("purchase_lines"),
        ],
    }


def validate(t: Tables, rules: dict[str, list[q.Rule]], output: str | None) -> DataFrame:
    """Violations per (table, rule); passing rows and a quarantine go to ``output``, or else to scratch storage.

    Each table's rules are worked out once and stored, then counted and split.
    """
    report = None
    frames = {}
    for name, table_rules in rules.items():
        evaluated = q.evaluate(t[name], table_rules)
        stored = scratch_path(t.spark, f"{name}-evaluated")
        write_new(evaluated, stored)
        evaluated = read_back(evaluated, stored)
        counts = q.violation_counts(name, evaluated, table_rules)
        report = counts if report is None else report.unionByName(counts)
        frames[name], frames[f"{name}_quarantine"] = q.split_valid(evaluated, _columns(name))
    write_tables(frames, output or scratch_path(t.spark, "validated"))
    return report


def validate_social_tables(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Violations per (table, rule) for the six social tables, zeros included."""
    t = open_tables(spark, source)
    return validate(t, social_rules(t), output)


def validate_shop_tables(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Violations per (table, rule) for the four shop tables, zeros included."""
    t = open_tables(spark, source)
    return validate(t, shop_rules(t), output)


# ---------------------------------------------------------------- recounts


def recount_post_counters(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Each post's like count (distinct likers) and comment count, recounted; ``changed`` flags stale ones."""
    t = open_tables(spark, source)
    likers = t.likes.select("post_id", "user_id").distinct().groupBy("post_id").agg(F.count(F.lit(1)).alias("_l"))
    comments = t.comments.groupBy("post_id").agg(F.count(F.lit(1)).alias("_c"))
    joined = t.posts.join(likers, "post_id", "left").join(comments, "post_id", "left")
    fresh = joined.withColumns(
        {
            "_l": F.coalesce("_l", F.lit(0)).cast("bigint"),
            "_c": F.coalesce("_c", F.lit(0)).cast("bigint"),
        }
    )
    changed = ~F.col("like_count").eqNullSafe(F.col("_l")) | ~F.col("comment_count").eqNullSafe(F.col("_c"))
    result = fresh.select(
        "post_id", F.col("_l").alias("like_count"), F.col("_c").alias("comment_count"), changed.alias("changed")
    )
    output = output or scratch_path(spark, "recount-post-counters")
    posts = fresh.withColumn("like_count", F.col("_l")).withColumn("comment_count", F.col("_c")).select(*t.posts.columns)
    write_tables({"posts": posts}, output)
    return result


RECOUNT_POST_COUNTERS_SQL = """
WITH l AS (SELECT post_id, count(DISTINCT user_id) AS n FROM likes GROUP BY post_id),
c AS (SELECT post_id, count(*) AS n FROM comments GROUP BY post_id)
SELECT p.post_id, CAST(coalesce(l.n, 0) AS BIGINT) AS like_count, CAST(coalesce(c.n, 0) AS BIGINT) AS comment_count,
       (p.like_count IS DISTINCT FROM coalesce(l.n, 0)) OR (p.comment_count IS DISTINCT FROM coalesce(c.n, 0)) AS changed
FROM posts p LEFT JOIN l ON l.post_id = p.post_id LEFT JOIN c ON c.post_id = p.post_id
"""


def recount_user_counters(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Each user's post, follower, following and friend counts, recounted from posts and accepted edges.

    An accepted edge joins two different known users; repeated rows of a pair
    count once, and a friend is counted once whichever directions exist.
    """
    t = open_tables(spark, source)
    known = t.users.select("user_id").distinct()
    edges = (
        t.friends.where((F.lower("status") == "accepted") & (F.col("user_id") != F.col("friend_id")))
        .select("user_id", "friend_id")
        .join(known, "user_id", "left_semi")
        .join(known.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_semi")
        .distinct()
    )
    followers = edges.groupBy(F.col("friend_id").alias("user_id")).agg(F.count(F.lit(1)).alias("_followers"))
    following = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("_following"))
    undirected = edges.unionByName(edges.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))).distinct()
    friends = undirected.groupBy("user_id").agg(F.count(F.lit(1)).alias("_friends"))
    posts = t.posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("_posts"))
    joined = (
        t.users.join(posts, "user_id", "left")
        .join(followers, "user_id", "left")
        .join(following, "user_id", "left")
        .join(friends, "user_id", "left")
    )
    names = {"_posts": "post_count", "_followers": "follower_count", "_following": "following_count", "_friends": "friend_count"}
    fresh = joined.withColumns({k: F.coalesce(k, F.lit(0)).cast("bigint") for k in names})
    changed = F.lit(False)
    for k, stored in names.items():
        changed = changed | ~F.col(stored).eqNullSafe(F.col(k))
    result = fresh.select("user_id", *[F.col(k).alias(v) for k, v in names.items()], changed.alias("changed"))
    output = output or scratch_path(spark, "recount-user-counters")
    users = fresh.withColumns({v: F.col(k) for k, v in names.items()}).select(*t.users.columns)
    write_tables({"users": users}, output)
    return result


RECOUNT_USER_COUNTERS_SQL = """
WITH e AS (
  SELECT DISTINCT f.user_id, f.friend_id FROM friends f
  WHERE lower(f.status) = 'accepted' AND f.user_id <> f.friend_id
    AND f.user_id IN (SELECT user_id FROM users) AND f.friend_id IN (SELECT user_id FROM users)
), u AS (SELECT DISTINCT a, b FROM (SELECT user_id AS a, friend_id AS b FROM e UNION ALL SELECT friend_id, user_id FROM e) x),
s AS (
  SELECT x.user_id,
         (SELECT count(*) FROM posts p WHERE p.user_id = x.user_id) AS pc,
         (SELECT count(*) FROM e WHERE e.friend_id = x.user_id) AS fc,
         (SELECT count(*) FROM e WHERE e.user_id = x.user_id) AS gc,
         (SELECT count(*) FROM u WHERE u.a = x.user_id) AS rc,
         x.post_count, x.follower_count, x.following_count, x.friend_count
  FROM users x
)
SELECT user_id, CAST(pc AS BIGINT) AS post_count, CAST(fc AS BIGINT) AS follower_count,
       CAST(gc AS BIGINT) AS following_count, CAST(rc AS BIGINT) AS friend_count,
       (post_count IS DISTINCT FROM pc) OR (follower_count IS DISTINCT FROM fc)
       OR (following_count IS DISTINCT FROM gc) OR (friend_count IS DISTINCT FROM rc) AS changed
FROM s
"""


def recount_order_totals(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Each order's total, summed anew from its lines at their own prices; ``changed`` flags stale ones.

    Writes ``purchases`` with the new totals to ``output`` or else to the
    session's shared scratch folder.
    """
    t = open_tables(spark, source)
    lines = t.purchase_lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("_total"))
    fresh = t.purchases.join(lines, "order_id", "left").withColumn("_total", F.coalesce("_total", F.lit(0)).cast("decimal(33,2)"))
    purchases = fresh.select(*[F.col("_total").alias(c) if c == "total_amount" else c for c in t.purchases.columns], ~F.col("total_amount").eqNullSafe(F.col("_total")))
    flagged = purchases.toDF(*t.purchases.columns, "changed")
    stored = scratch_path(spark, "order-totals")
    write_new(flagged, stored)
    flagged = read_back(flagged, stored)
    # Stored totals keep their declared type; one that doesn't fit stops the job.
    kind = dict(t.purchases.dtypes)["total_amount"]
    fits = F.coalesce(F.col("total_amount").try_cast(kind), F.raise_error(F.concat(F.lit("total too large for purchases: order "), F.col("order_id"))).cast(kind))
    write_tables({"purchases": flagged.drop("changed").withColumn("total_amount", fits)}, output or scratch_path(spark, "recounted"))
    return flagged.select("order_id", "total_amount", "changed")


RECOUNT_ORDER_TOTALS_SQL = """
WITH l AS (SELECT order_id, sum(quantity * unit_price) AS total FROM purchase_lines GROUP BY order_id)
SELECT p.order_id, CAST(coalesce(l.total, 0) AS DECIMAL(33,2)), p.total_amount IS DISTINCT FROM coalesce(l.total, 0)
FROM purchases p LEFT JOIN l ON l.order_id = p.order_id
"""


# ---------------------------------------------------------------- SQL statements of the validations (DuckDB)

_FOLD = "lower(strip_accents(replace(replace({0}, 'Đ', 'D'), 'đ', 'd')))"


def _sql_primary_key(table: str, cols: list[str]) -> str:
    nulls = " OR ".join(f"{c} IS NULL" for c in cols)
    return (
        f"SELECT '{table}' AS table_name, 'primary_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM "
        f"(SELECT *, count(*) OVER (PARTITION BY {', '.join(cols)}) AS n FROM {table}) x WHERE {nulls} OR n > 1"
    )


def _sql_unique(table: str, col: str) -> str:
    return (
        f"SELECT '{table}', 'unique:{col}', CAST(count(*) AS BIGINT) FROM "
        f"(SELECT count(*) OVER (PARTITION BY {_FOLD.format(col)}) AS n FROM {table} WHERE {col} IS NOT NULL) x WHERE n > 1"
    )


def _sql_count(table: str, rule: str, predicate: str) -> str:
    return f"SELECT '{table}', '{rule}', CAST(count(*) AS BIGINT) FROM {table} WHERE {predicate}"


def _sql_fk(table: str, col: str, parent: str, parent_col: str) -> str:
    return _sql_count(
        table, f"foreign_key:{col}",
        f"{col} IS NOT NULL AND {col} NOT IN (SELECT {parent_col} FROM {parent} WHERE {parent_col} IS NOT NULL)",
    )


def _sql_not_null(table: str, optional: tuple[str, ...] = ()) -> list[str]:
    return [_sql_count(table, f"not_null:{c}", f"{c} IS NULL") for c in _columns(table) if c not in optional]


VALIDATE_SOCIAL_TABLES_SQL = "\nUNION ALL\n".join(
    [
        _sql_primary_key("users", ["user_id"]),
        _sql_unique("users", "username"),
        _sql_unique("users", "email"),
        _sql_count("users", "domain:gender", "gender IS NOT NULL AND gender NOT IN ('male', 'female')"),
        *[_sql_count("users", f"length:{c}", f"length({c}) > {n}") for c, n in
          (("username", 50), ("full_name", 100), ("email", 100), ("hometown", 100))],
        *_sql_not_null("users", ("phone", "birthdate", "hometown")),
        _sql_primary_key("posts", ["post_id"]),
        _sql_fk("posts", "user_id", "users", "user_id"),
        *_sql_not_null("posts"),
        _sql_primary_key("comments", ["comment_id"]),
        _sql_fk("comments", "post_id", "posts", "post_id"),
        _sql_fk("comments", "user_id", "users", "user_id"),
        *_sql_not_null("comments"),
        _sql_primary_key("likes", ["post_id", "user_id"]),
        _sql_fk("likes", "post_id", "posts", "post_id"),
        _sql_fk("likes", "user_id", "users", "user_id"),
        *_sql_not_null("likes"),
        _sql_primary_key("friends", ["user_id", "friend_id"]),
        _sql_count("friends", "domain:status", "status IS NOT NULL AND lower(status) NOT IN ('pending', 'accepted', 'blocked')"),
        _sql_fk("friends", "user_id", "users", "user_id"),
        _sql_fk("friends", "friend_id", "users", "user_id"),
        *_sql_not_null("friends", ("status",)),
        _sql_primary_key("messages", ["message_id"]),
        _sql_fk("messages", "sender_id", "users", "user_id"),
        _sql_fk("messages", "receiver_id", "users", "user_id"),
        *_sql_not_null("messages"),
    ]
)

VALIDATE_SHOP_TABLES_SQL = "\nUNION ALL\n".join(
    [
        _sql_primary_key("products", ["product_id"]),
        _sql_unique("products", "product_name"),
        _sql_count("products", "check:price", "NOT coalesce(price > 0, true)"),
        _sql_count("products", "check:stock", "NOT coalesce(stock >= 0, true)"),
        *_sql_not_null("products"),
        _sql_primary_key("staff", ["employee_id"]),
        *_sql_not_null("staff"),
        _sql_primary_key("purchases", ["order_id"]),
        _sql_count("purchases", "domain:status", "status IS NOT NULL AND lower(status) NOT IN ('pending', 'completed', 'cancelled')"),
        _sql_fk("purchases", "customer_id", "users", "user_id"),
        _sql_fk("purchases", "employee_id", "staff", "employee_id"),
        *_sql_not_null("purchases", ("total_amount",)),
        _sql_primary_key("purchase_lines", ["line_id"]),
        _sql_count("purchase_lines", "check:quantity", "NOT coalesce(quantity > 0, true)"),
        _sql_fk("purchase_lines", "order_id", "purchases", "order_id"),
        _sql_fk("purchase_lines", "product_id", "products", "product_id"),
        *_sql_not_null("purchase_lines"),
    ]
)
