"""What the change-feed jobs write: counters match the returned values, logs and quarantines split cleanly."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from plaza.plans import changes
from plaza.sources.catalog import read_table


def _read(spark, out, name):
    return spark.read.parquet(os.path.join(out, f"{name}.parquet"))


def test_counter_jobs_write_what_they_return(spark, sf001, tmp_path):
    for job, table, key, counter in (
        (changes.maintain_post_counts, "users", "user_id", "post_count"),
        (changes.maintain_like_counts, "posts", "post_id", "like_count"),
        (changes.maintain_follower_counts, "users", "user_id", "follower_count"),
    ):
        out = str(tmp_path / f"{job.__name__}.parquet")
        returned = {r[key]: r[counter] for r in job(spark, sf001, output=out).collect()}
        written = spark.read.parquet(out)
        assert written.columns == read_table(spark, sf001, table).columns
        assert {r[key]: r[counter] for r in written.collect()} == returned


def test_markers_raise_comment_counts(spark, sf001, tmp_path):
    out = str(tmp_path / "markers")
    markers = changes.like_activity_comments(spark, sf001, output=out)
    per_post = {r.post_id: r.n for r in markers.groupBy("post_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    old = {r.post_id: r.comment_count for r in read_table(spark, sf001, "posts").collect()}
    new = {r.post_id: r.comment_count for r in _read(spark, out, "posts").collect()}
    assert all(new[p] == old[p] + per_post.get(p, 0) for p in old)
    assert _read(spark, out, "comments").count() == markers.count()


def test_audit_log_splits_by_table(spark, sf001, tmp_path):
    out = str(tmp_path / "audit")
    rows = changes.audit_log(spark, sf001, output=out)
    counts = {r.log_table: r["count"] for r in rows.groupBy("log_table").count().collect()}
    assert _read(spark, out, "user_log").count() == counts["user_log"]
    assert _read(spark, out, "post_log").count() == counts["post_log"]


def test_clean_feed_splits_valid_and_quarantine(spark, sf001, tmp_path):
    out = str(tmp_path / "clean")
    report = changes.clean_change_feed(spark, sf001, output=out)
    valid = _read(spark, out, "change_feed")
    bad = _read(spark, out, "change_feed_quarantine")
    assert valid.count() == report.where("valid").count()
    assert bad.count() == report.where(~F.col("valid")).count() > 0
    assert valid.select("seq").distinct().count() == valid.count()
    assert {r.op for r in valid.select("op").distinct().collect()} <= {"insert", "update", "delete"}


def test_purge_removes_children_of_deleted_posts(spark, sf001, tmp_path):
    out = str(tmp_path / "purge")
    report = changes.purge_post_children(spark, sf001, output=out)
    deleted = report.select("post_id")
    for name, column in (("comments", "comments_removed"), ("likes", "likes_removed")):
        kept = _read(spark, out, name)
        assert kept.join(deleted, "post_id", "left_semi").count() == 0
        removed = report.agg(F.sum(column)).collect()[0][0]
        assert kept.count() == read_table(spark, sf001, name).count() - removed


def test_mirror_appends_reverse_edges(spark, sf001, tmp_path):
    out = str(tmp_path / "mirror.parquet")
    added = changes.mirror_friendships(spark, sf001, output=out)
    friends = spark.read.parquet(out)
    assert friends.count() == read_table(spark, sf001, "friends").count() + added.count()
    assert friends.join(added.select("user_id", "friend_id"), ["user_id", "friend_id"], "left_semi").count() == added.count()
