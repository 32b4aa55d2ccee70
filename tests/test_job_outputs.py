"""What request jobs write: changed tables keep their invariants (no orphans, counters follow, stock never negative)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from plaza.plans import friendships, orders
from plaza.sources.catalog import read_table


def _read(spark, out, name):
    return spark.read.parquet(os.path.join(out, f"{name}.parquet"))


def test_order_lines_write_stock_totals_and_lines(spark, sf001, tmp_path):
    out = str(tmp_path / "orders")
    result = orders.add_order_lines(spark, sf001, output=out)
    accepted = result.where("accepted")
    lines = _read(spark, out, "purchase_lines")
    before = read_table(spark, sf001, "purchase_lines")
    assert lines.count() == before.count() + accepted.count()
    assert lines.select("line_id").distinct().count() == lines.count()
    reqs = read_table(spark, sf001, "requests").join(accepted.select("seq"), "seq")
    taken = {r.product_id: r.q for r in reqs.groupBy("product_id").agg(F.sum("quantity").alias("q")).collect()}
    old = {r.product_id: r.stock for r in read_table(spark, sf001, "products").collect()}
    new = {r.product_id: r.stock for r in _read(spark, out, "products").collect()}
    assert all(new[p] == old[p] - taken.get(p, 0) for p in old)
    assert all(new[p] >= min(old[p], 0) for p in old)
    added = {r.order_id: r.a for r in reqs.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("amount")).alias("a")).collect()}
    totals_old = {r.order_id: r.total_amount for r in read_table(spark, sf001, "purchases").collect()}
    totals_new = {r.order_id: r.total_amount for r in _read(spark, out, "purchases").collect()}
    for order_id, amount in added.items():
        if totals_old[order_id] is None:
            assert totals_new[order_id] is None
        else:
            assert totals_new[order_id] == totals_old[order_id] + amount


def test_upsert_follows_leave_one_row_per_touched_pair(spark, sf001, tmp_path):
    out = str(tmp_path / "follows")
    result = friendships.upsert_follows(spark, sf001, output=out)
    reqs = read_table(spark, sf001, "requests").join(result.where("accepted").select("seq"), "seq")
    last = reqs.groupBy("user_id", "target_id").agg(F.max_by("action", "seq").alias("action"))
    friends = _read(spark, out, "friends")
    per_pair = friends.groupBy("user_id", "friend_id").agg(F.count(F.lit(1)).alias("n"), F.first("status").alias("status"))
    joined = last.join(per_pair.withColumnRenamed("friend_id", "target_id"), ["user_id", "target_id"], "left").collect()
    for r in joined:
        if r.action is None:
            assert r.n is None
        else:
            assert (r.n, r.status) == (1, r.action.lower())


def test_accept_and_manage_write_consistent_edges(spark, sf001, tmp_path):
    out = str(tmp_path / "accepts")
    result = friendships.accept_friend_requests(spark, sf001, output=out)
    won = read_table(spark, sf001, "requests").join(result.where("accepted").select("seq"), "seq").select("user_id", "target_id")
    friends = _read(spark, out, "friends")
    for a, b in ((F.col("user_id"), F.col("target_id")), (F.col("target_id"), F.col("user_id"))):
        edges = won.select(a.alias("user_id"), b.alias("friend_id")).join(friends, ["user_id", "friend_id"], "left")
        assert edges.where(F.lower("status") != "accepted").count() == 0
        assert edges.where(F.col("status").isNull()).count() == 0
    out2 = str(tmp_path / "managed")
    managed = friendships.manage_friendships(spark, sf001, output=out2)
    deleted = read_table(spark, sf001, "requests").join(
        managed.where("accepted").select("seq"), "seq"
    ).where(F.col("action") == "delete")
    pairs = deleted.select(F.least("user_id", "target_id").alias("a"), F.greatest("user_id", "target_id").alias("b"))
    left = _read(spark, out2, "friends").select(F.least("user_id", "friend_id").alias("a"), F.greatest("user_id", "friend_id").alias("b"))
    assert left.join(pairs, ["a", "b"], "left_semi").count() == 0
