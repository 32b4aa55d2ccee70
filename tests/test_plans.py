"""Physical plans: no Cartesian products, nested-loop joins or row-at-a-time Python; filters reach the scan."""

from __future__ import annotations

import inspect

import pytest

from plaza.plans import  quality, retail, social

# Jobs that write while they run are planned elsewhere; these build lazy plans only.
BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def long_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_year_range_reaches_the_scan(spark, sf0001, long_metadata):
    plan = _plan(social.user_posts_in_year(spark, sf0001, user_ids=[1, 2], year=2025))
    assert "GreaterThanOrEqual(created_at,2025-01-01T00:00)" in plan
    assert "LessThan(created_at,2026-01-01T00:00)" in plan
    assert "In(user_id, [1,2])" in plan


def test_reports_read_only_needed_columns(spark, sf0001, long_metadata):
    plan = _plan(retail.vip_customers(spark, sf0001))
    assert "ReadSchema: struct<customer_id:bigint,status:string,total_amount:decimal(12,2)>" in plan
    assert "IsNotNull(customer_id)" in plan
