"""Follow and friendship request jobs over the directed ``friends`` edge table.

A row ``(user_id, friend_id, status)`` is an edge from ``user_id`` to
``friend_id``; many pairs are stored in both directions. Jobs keyed on an
unordered pair use ``(least, greatest)`` as an equi-join key instead of an OR
condition, which would force a nested-loop join. Each job returns one
outcome per request, equal to applying the requests in ``seq`` order; with
``output`` the changed tables are written to that new folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.operators.sequential import first_in_group
from plaza.plans.changes import apply_deltas
from plaza.plans.orders import first_reason, flag_known, outcomes, requests_of
from plaza.session import scratch_path
from plaza.sources.catalog import Source, open_tables
from plaza.sources.sinks import write_tables

FOLLOW_STATUSES = ("pending", "accepted")


def _lo(a: str, b: str) -> Column:
    """Smaller id of an unordered pair; NULL when either id is NULL (``least`` alone would skip it)."""
    return F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.least(a, b))


def _hi(a: str, b: str) -> Column:
    """Larger id of an unordered pair; NULL when either id is NULL."""
    return F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.greatest(a, b))


def _pair_requests(t, kind: str) -> DataFrame:
    reqs = requests_of(t, kind).select("seq", "requested_at", "user_id", "target_id", "action")
    users = t.users.select("user_id")
    reqs = flag_known(reqs, "user_id", users, "_user_ok")
    reqs = flag_known(reqs, "target_id", users, "_target_ok")
    return reqs


def _edges_same_direction(t, reqs: DataFrame) -> DataFrame:
    """Requested ordered pairs that already have an edge (edges cut to those pairs first)."""
    asked = reqs.select("user_id", "target_id").distinct()
    edges = t.friends.select("user_id", F.col("friend_id").alias("target_id"))
    return edges.join(asked, ["user_id", "target_id"], "left_semi").distinct().withColumn("_edge", F.lit(True))


def _edges_any_direction(t, reqs: DataFrame) -> DataFrame:
    """Requested unordered pairs that already have an edge either way."""
    asked = reqs.select("_a", "_b").distinct()
    edges = t.friends.select(_lo("user_id", "friend_id").alias("_a"), _hi("user_id", "friend_id").alias("_b"))
    return edges.join(asked, ["_a", "_b"], "left_semi").distinct().withColumn("_edge", F.lit(True))


def _first_wins(reqs: DataFrame, static: Column, keys: list[str], blocked_reason: str) -> DataFrame:
    """Requests passing ``static`` compete per key: the earliest wins, later ones get ``blocked_reason``."""
    reqs = reqs.withColumn("_static", static)
    fresh = first_in_group(reqs.where(F.col("_static").isNull()), keys)
    return fresh.withColumn("reason", F.when(~F.col("is_first"), F.lit(blocked_reason))).unionByName(
        reqs.where(F.col("_static").isNotNull()).withColumn("is_first", F.lit(False)).withColumn("reason", F.col("_static"))
    )


def follow_users(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Follows in seq order: both users exist, not oneself, not already following; raises both counters."""
    t = open_tables(spark, source)
    reqs = _pair_requests(t, "follow_user")
    reqs = reqs.join(_edges_same_direction(t, reqs), ["user_id", "target_id"], "left")
    static = first_reason(
        (~F.col("_user_ok"), "user_not_found"),
        (~F.col("_target_ok"), "target_not_found"),
        (F.col("user_id") == F.col("target_id"), "self_follow"),
        (F.col("_edge"), "already_following"),
    )
    decided = _first_wins(reqs, static, ["user_id", "target_id"], "already_following")
    result = outcomes(decided)
    output = output or scratch_path(t.spark, "follow-users")
    new = decided.where(F.col("reason").isNull())
    edges = new.select("user_id", F.col("target_id").alias("friend_id"), F.lit("accepted").alias("status"), F.col("requested_at").alias("created_at"))
    following = new.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("delta"))
    followers = new.groupBy(F.col("target_id").alias("id")).agg(F.count(F.lit(1)).alias("delta"))
    users = apply_deltas(apply_deltas(t.users, "user_id", "following_count", following), "user_id", "follower_count", followers)
    write_tables({"friends": t.friends.unionByName(edges), "users": users}, output)
    return result


def send_friend_requests(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Friend requests: not to oneself, no edge yet in the same direction, both users known; adds a pending edge."""
    t = open_tables(spark, source)
    reqs = _pair_requests(t, "send_friend_request")
    reqs = reqs.join(_edges_same_direction(t, reqs), ["user_id", "target_id"], "left")
    static = first_reason(
        (F.col("user_id") == F.col("target_id"), "self_request"),
        (F.col("_edge"), "already_requested"),
        (~F.col("_user_ok") | ~F.col("_target_ok"), "user_not_found"),
    )
    decided = _first_wins(reqs, static, ["user_id", "target_id"], "already_requested")
    return _finish_pending(t, decided, output)


def send_unique_friend_requests(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Friend requests refused when the two users are linked in either direction (no self check)."""
    t = open_tables(spark, source)
    reqs = _pair_requests(t, "send_unique_friend_request")
    reqs = reqs.withColumn("_a", _lo("user_id", "target_id")).withColumn("_b", _hi("user_id", "target_id"))
    reqs = reqs.join(_edges_any_direction(t, reqs), ["_a", "_b"], "left")
    static = first_reason(
        (F.col("_edge"), "already_related"),
        (~F.col("_user_ok") | ~F.col("_target_ok"), "user_not_found"),
    )
    decided = _first_wins(reqs, static, ["_a", "_b"], "already_related")
    return _finish_pending(t, decided, output)


def _finish_pending(t, decided: DataFrame, output: str | None) -> DataFrame:
    output = output or scratch_path(t.spark, "friend-requests")
    edges = decided.where(F.col("reason").isNull()).select(
        "user_id", F.col("target_id").alias("friend_id"), F.lit("pending").alias("status"), F.col("requested_at").alias("created_at")
    )
    write_tables({"friends": t.friends.unionByName(edges)}, output)
    return outcomes(decided)


def _pair_status(t, reqs: DataFrame) -> DataFrame:
    """Status of each requested ordered pair, either direction: that of its row with the earliest created_at."""
    asked = reqs.select(
        _lo("user_id", "target_id").alias("_a"), _hi("user_id", "target_id").alias("_b")
    ).distinct()
    edges = t.friends.withColumn("_a", _lo("user_id", "friend_id")).withColumn("_b", _hi("user_id", "friend_id"))
    edges = edges.join(asked, ["_a", "_b"], "left_semi")
    return edges.groupBy("user_id", "friend_id").agg(
        F.min_by("status", F.struct("created_at", "status")).alias("_status")
    )


def accept_friend_requests(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """user_id accepts target_id's request (the edge target_id -> user_id) in seq order.

    Refused when the request edge is missing, not pending, or the pair are
    already friends. The first accepted request of a pair makes both
    directions accepted, so every later request on that pair finds nothing
    pending. Accepting raises both users' stored friend counters.
    """
    t = open_tables(spark, source)
    reqs = _pair_requests(t, "accept_friend_request")
    status = _pair_status(t, reqs)
    incoming = status.select(
        F.col("friend_id").alias("user_id"), F.col("user_id").alias("target_id"), F.col("_status").alias("_in"), F.lit(True).alias("_in_exists")
    )
    outgoing = status.select("user_id", F.col("friend_id").alias("target_id"), F.col("_status").alias("_out"))
    reqs = reqs.join(incoming, ["user_id", "target_id"], "left").join(outgoing, ["user_id", "target_id"], "left")
    reqs = reqs.withColumn("_a", _lo("user_id", "target_id")).withColumn("_b", _hi("user_id", "target_id"))
    static = first_reason(
        (F.col("user_id").isNull() | F.col("target_id").isNull() | F.col("_in_exists").isNull(), "request_not_found"),
        (~F.coalesce(F.lower("_in") == "pending", F.lit(False)), "not_pending"),
        (F.lower("_out") == "accepted", "already_friends"),
    )
    reqs = reqs.withColumn("_static", static)
    firsts = (
        reqs.where(F.col("_static").isNull()).groupBy("_a", "_b").agg(F.min("seq").alias("_won"))
    )
    decided = reqs.join(firsts, ["_a", "_b"], "left").withColumn(
        "reason",
        F.when(F.col("_won") < F.col("seq"), F.lit("not_pending")).otherwise(F.col("_static")),
    )
    result = outcomes(decided)
    output = output or scratch_path(t.spark, "accept-friend-requests")
    won = decided.where(F.col("reason").isNull())
    pairs = won.select("user_id", "target_id", "requested_at")
    both = pairs.select(F.col("target_id").alias("user_id"), F.col("user_id").alias("friend_id"), "requested_at").unionByName(
        pairs.select("user_id", F.col("target_id").alias("friend_id"), "requested_at")
    )
    hit = t.friends.join(both.select("user_id", "friend_id").distinct().withColumn("_hit", F.lit(True)), ["user_id", "friend_id"], "left")
    updated = hit.withColumn("status", F.when(F.col("_hit"), F.lit("accepted")).otherwise(F.col("status"))).select(*t.friends.columns)
    added = both.join(t.friends.select("user_id", "friend_id"), ["user_id", "friend_id"], "left_anti").select(
        "user_id", "friend_id", F.lit("accepted").alias("status"), F.col("requested_at").alias("created_at")
    )
    raised = pairs.select(F.col("user_id").alias("id")).unionByName(pairs.select(F.col("target_id").alias("id")))
    raised = raised.groupBy("id").agg(F.count(F.lit(1)).alias("delta"))
    write_tables(
        {"friends": updated.unionByName(added), "users": apply_deltas(t.users, "user_id", "friend_count", raised)},
        output,
    )
    return result


def manage_friendships(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Accept or delete actions per unordered pair, in seq order.

    The pair's edge is its row in either direction (the lower user_id's
    direction when both exist, the earliest row when repeated). The first
    valid delete removes the pair, after which every request finds no edge;
    before it, the first accept of a pending edge succeeds and later accepts
    find it no longer pending. Found with grouped conditional minima of seq.
    """
    t = open_tables(spark, source)
    reqs = requests_of(t, "manage_friendship").select("seq", "user_id", "target_id", "action")
    reqs = reqs.withColumn("_a", _lo("user_id", "target_id")).withColumn("_b", _hi("user_id", "target_id"))
    edge = t.friends.select(
        _lo("user_id", "friend_id").alias("_a"), _hi("user_id", "friend_id").alias("_b"), "user_id", "friend_id", "status", "created_at"
    ).join(reqs.select("_a", "_b").distinct(), ["_a", "_b"], "left_semi").groupBy("_a", "_b").agg(
        F.min_by(F.struct("user_id", "friend_id", "status"), F.struct("user_id", "created_at", "status")).alias("_edge")
    )
    reqs = reqs.join(edge, ["_a", "_b"], "left")
    has_ids = F.col("user_id").isNotNull() & F.col("target_id").isNotNull()
    live = reqs.where(has_ids & F.col("_edge").isNotNull())
    delete_at = live.where(F.col("action") == "delete").groupBy("_a", "_b").agg(F.min("seq").alias("_del"))
    live = live.join(delete_at, ["_a", "_b"], "left")
    accept_at = (
        live.where((F.col("action") == "accept") & (F.col("_del").isNull() | (F.col("seq") < F.col("_del"))))
        .groupBy("_a", "_b")
        .agg(F.min("seq").alias("_acc"))
    )
    decided = reqs.join(delete_at, ["_a", "_b"], "left").join(accept_at, ["_a", "_b"], "left")
    pending = F.coalesce(F.lower(F.col("_edge.status")) == "pending", F.lit(False))
    decided = decided.withColumn(
        "reason",
        first_reason(
            (~has_ids | F.col("_edge").isNull() | (F.col("_del") < F.col("seq")), "edge_not_found"),
            (~F.coalesce(F.col("action").isin("accept", "delete"), F.lit(False)), "invalid_action"),
            ((F.col("action") == "accept") & (~pending | (F.col("_acc") < F.col("seq"))), "not_pending"),
        ),
    )
    result = outcomes(decided)
    output = output or scratch_path(t.spark, "manage-friendships")
    done = decided.where(F.col("reason").isNull())
    deleted = done.where(F.col("action") == "delete").select("_a", "_b").distinct()
    accepted = (
        done.where(F.col("action") == "accept")
        .join(deleted, ["_a", "_b"], "left_anti")
        .select(F.col("_edge.user_id").alias("user_id"), F.col("_edge.friend_id").alias("friend_id"))
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    kept = t.friends.withColumn("_a", _lo("user_id", "friend_id")).withColumn("_b", _hi("user_id", "friend_id")).join(
        deleted, ["_a", "_b"], "left_anti"
    )
    final = kept.join(accepted, ["user_id", "friend_id"], "left").withColumn(
        "status", F.when(F.col("_hit"), F.lit("accepted")).otherwise(F.col("status"))
    ).select(*t.friends.columns)
    write_tables({"friends": final}, output)
    return result


def upsert_follows(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Set, change or remove a follow edge: a status sets the pair to one row with it, NULL deletes the pair.

    Every guard is independent of order; the pair's final state is set by its
    last accepted request. Follower counters move by the change in accepted
    edges.
    """
    t = open_tables(spark, source)
    reqs = _pair_requests(t, "set_follow")
    decided = reqs.withColumn(
        "reason",
        first_reason(
            (F.col("user_id") == F.col("target_id"), "self_follow"),
            (~F.col("_user_ok") | ~F.col("_target_ok"), "user_not_found"),
            (F.col("action").isNotNull() & ~F.lower("action").isin(*FOLLOW_STATUSES), "invalid_status"),
        ),
    )
    result = outcomes(decided)
    output = output or scratch_path(t.spark, "upsert-follows")
    last = (
        decided.where(F.col("reason").isNull())
        .groupBy("user_id", "target_id")
        .agg(F.max_by(F.struct(F.lower("action").alias("status"), "requested_at"), F.col("seq")).alias("_last"))
    )
    touched = last.select("user_id", F.col("target_id").alias("friend_id"))
    first_seen = t.friends.groupBy("user_id", "friend_id").agg(F.min("created_at").alias("_since"))
    new_rows = (
        last.where(F.col("_last.status").isNotNull())
        .select("user_id", F.col("target_id").alias("friend_id"), F.col("_last.status").alias("status"), F.col("_last.requested_at").alias("_at"))
        .join(first_seen, ["user_id", "friend_id"], "left")
        .select("user_id", "friend_id", "status", F.coalesce("_since", "_at").alias("created_at"))
    )
    before = (
        t.friends.join(touched, ["user_id", "friend_id"], "left_semi")
        .groupBy("user_id", "friend_id")
        .agg(F.max(F.coalesce(F.lower("status") == "accepted", F.lit(False))).cast("int").alias("_was"))
    )
    change = (
        touched.join(before, ["user_id", "friend_id"], "left")
        .join(new_rows.select("user_id", "friend_id", (F.col("status") == "accepted").cast("int").alias("_now")), ["user_id", "friend_id"], "left")
        .select(F.col("friend_id").alias("id"), (F.coalesce("_now", F.lit(0)) - F.coalesce("_was", F.lit(0))).alias("delta"))
        .groupBy("id")
        .agg(F.sum("delta").alias("delta"))
    )
    friends = t.friends.join(touched, ["user_id", "friend_id"], "left_anti").unionByName(new_rows)
    write_tables({"friends": friends, "users": apply_deltas(t.users, "user_id", "follower_count", change)}, output)
    return result
