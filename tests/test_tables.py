"""Table jobs: loads write typed, de-duplicated copies; layout prunes; schema changes append with defaults."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from plaza.plans import quality, tables
from plaza.sources.catalog import read_table


def test_load_social_tables_writes_deduplicated_copies(spark, sf001, tmp_path):
    out = str(tmp_path / "social")
    report = {r.table_name: r for r in tables.load_social_tables(spark, sf001, output=out).collect()}
    likes = spark.read.parquet(os.path.join(out, "likes.parquet"))
    assert likes.count() == likes.select("post_id", "user_id").distinct().count() == report["likes"].rows_written
    assert report["likes"].rows_dropped > 0 and report["users"].rows_dropped == 0
    raw = read_table(spark, sf001, "friends")
    earliest = raw.groupBy("user_id", "friend_id").agg(F.min("created_at").alias("created_at"))
    kept = spark.read.parquet(os.path.join(out, "friends.parquet"))
    assert sorted(map(tuple, kept.select("user_id", "friend_id", "created_at").collect())) == sorted(map(tuple, earliest.collect()))
    with pytest.raises(Exception):
        tables.load_social_tables(spark, sf001, output=out)


def test_load_shop_tables_lowers_statuses(spark, sf001, tmp_path):
    out = str(tmp_path / "shop")
    report = {r.table_name: r for r in tables.load_shop_tables(spark, sf001, output=out).collect()}
    statuses = {r.status for r in spark.read.parquet(os.path.join(out, "purchases.parquet")).select("status").distinct().collect()}
    assert statuses <= {"pending", "completed", "cancelled"}
    assert report["purchases"].rows_changed > 0 and report["products"].rows_changed == 0
    assert all(r.rows_read == r.rows_written for r in report.values())


def test_cluster_posts_round_trip_and_pruning(spark, sf001, tmp_path):
    out = str(tmp_path / "posts")
    back = tables.cluster_posts(spark, sf001, output=out)
    original = read_table(spark, sf001, "posts")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, original.collect()))
    everything = spark.read.parquet(out)
    one_month = everything.where(F.col("created_month") == "2025-03")
    def files(df):
        return df.select(F.input_file_name()).distinct().count()

    assert 0 < files(one_month) < files(everything) / 4
    assert "PartitionFilters: [isnotnull(created_month" in one_month._jdf.queryExecution().executedPlan().toString()


def test_evolve_staff_schema_and_partial_append(spark, sf001, tmp_path):
    out = str(tmp_path / "staff")
    evolved = tables.evolve_staff_schema(spark, sf001, output=out)
    assert evolved.columns == ["employee_id", "employee_name", "email", "position", "salary"]
    assert evolved.where(F.col("email").isNotNull()).count() == 0
    extra = spark.createDataFrame([(99, "Made-up Name")], "employee_id bigint, employee_name string")
    grown = tables.append_rows(evolved, extra, defaults={"position": "clerk"})
    row = grown.where("employee_id = 99").collect()[0]
    assert (row.email, row.position, row.salary) == (None, "clerk", None)


def test_validation_quarantine(spark, sf001, tmp_path):
    out = str(tmp_path / "valid")
    report = {(r.table_name, r.rule): r.violations for r in quality.validate_shop_tables(spark, sf001, output=out).collect()}
    lines_ok = spark.read.parquet(os.path.join(out, "purchase_lines.parquet"))
    lines_bad = spark.read.parquet(os.path.join(out, "purchase_lines_quarantine.parquet"))
    assert lines_ok.where("quantity <= 0").count() == 0
    bad_qty = lines_bad.where(F.array_contains("reasons", "check:quantity")).count()
    assert bad_qty == report[("purchase_lines", "check:quantity")] > 0
    total = read_table(spark, sf001, "purchase_lines").count()
    assert lines_ok.count() + lines_bad.count() == total


def test_range_read_on_clustered_posts(spark, sf001, tmp_path):
    import datetime as dt

    from plaza.plans import social

    out = str(tmp_path / "posts")
    tables.cluster_posts(spark, sf001, output=out)
    start, end = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)
    got = tables.read_posts_in_range(spark, out, start, end, user_ids=[1, 2])
    want = social.user_posts_in_year(spark, sf001, user_ids=[1, 2], year=2025)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert tables._months_between(dt.datetime(2024, 11, 15), dt.datetime(2025, 2, 1)) == ["2024-11", "2024-12", "2025-01"]
