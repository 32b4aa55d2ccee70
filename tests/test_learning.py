"""School reports, friend feed and order totals on rows worked out by hand (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from plaza.plans import learning, quality, social
from plaza.sources.catalog import SCHEMAS


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def school(spark):
    d = Decimal
    day = dt.date(2024, 5, 1)
    return {
        "student": table(spark, "student", [(1, "An", None, "a@x.vn"), (2, "Bình", None, "B@x.vn"), (3, None, None, "b@X.vn")]),
        "course": table(spark, "course", [(10, "Algebra", None, 8), (11, "Botany", None, 0), (12, "x" * 151, None, None)]),
        "enrollment": table(spark, "enrollment", [(1, 10, day), (1, 10, dt.date(2024, 4, 1)), (2, 10, None), (2, None, day), (9, 10, day)]),
        "result": table(spark, "result", [(1, 10, d("5.00"), d("7.01")), (1, 10, d("5.00"), d("7.01")), (1, 11, None, None), (2, 11, d("10.50"), None), (3, 10, None, d("7.02"))]),
    }


def tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_learning_reports(spark):
    # Mean final score of course 10: (7.01 + 7.02) / 2 = 7.015, rounded away from zero.
    assert tuples(learning.learning_reports(spark, school(spark))) == [
        (10, "Algebra", 3, 2, 2, Decimal("5.00"), Decimal("7.02")),
        (11, "Botany", 0, 0, 0, Decimal("10.50"), None),
        (12, "x" * 151, 0, 0, 0, None, None),
    ]


def test_student_transcripts(spark):
    rows = {r[:2]: r[2:6] for r in tuples(learning.student_transcripts(spark, school(spark)))}
    assert rows == {
        (1, 10): ("An", "Algebra", True, dt.date(2024, 4, 1)),
        (1, 11): ("An", "Botany", False, None),
        (2, 10): ("Bình", "Algebra", True, None),
        (2, 11): ("Bình", "Botany", False, None),
        (3, 10): (None, "Algebra", False, None),
        (9, 10): (None, "Algebra", True, dt.date(2024, 5, 1)),
    }


def test_lost_course_rules_out_all_results(spark):
    assert [r[:2] for r in tuples(learning.unenrolled_results(spark, school(spark)))] == [(1, 11), (3, 10)]


def test_school_rules(spark, tmp_path):
    out = str(tmp_path / "checked")
    found = {(r[0], r[1]): r[2] for r in learning.validate_learning_tables(spark, school(spark), out).collect() if r[2]}
    assert found == {
        ("student", "unique:email"): 2, ("student", "not_null:full_name"): 1,
        ("course", "length:course_name"): 1, ("course", "check:sessions"): 1,
        ("enrollment", "primary_key"): 3, ("enrollment", "foreign_key:student_id"): 1,
        ("result", "primary_key"): 2, ("result", "check:mid_term_score"): 1,
    }
    assert spark.read.parquet(f"{out}/student.parquet").count() == 1
    assert spark.read.parquet(f"{out}/enrollment_quarantine.parquet").count() == 4


def test_friend_feed(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    users = spark.createDataFrame([(1,), (2,), (4,)], "user_id bigint")
    friends = table(spark, "friends", [(1, 2, "Accepted", at(1)), (2, 1, "accepted", at(1)), (3, 1, "accepted", at(1)), (4, 1, "pending", at(1)), (1, 1, "accepted", at(1))])
    posts = table(spark, "posts", [(n, who, "", at(day), 0, 0) for n, who, day in [(1, 2, 1), (2, 2, 3), (3, 3, 3), (4, 1, 9), (5, 3, 1)]])
    feed = social.friend_feed(spark, {"users": users, "friends": friends, "posts": posts}, k=3)
    assert tuples(feed) == [(1, 1, 3, 3, at(3)), (1, 2, 2, 2, at(3)), (1, 3, 5, 3, at(1)), (2, 1, 4, 1, at(9))]


def test_order_totals_settle(spark, tmp_path):
    day, d = dt.datetime(2024, 1, 1), Decimal
    purchases = table(spark, "purchases", [(1, 1, 1, day, "pending", d("5.00")), (2, 1, 1, day, "pending", None), (3, 1, 1, day, "pending", d("0.00"))])
    lines = table(spark, "purchase_lines", [(1, 1, 1, 3, d("2.50")), (2, 1, 1, -1, d("2.50")), (3, 2, 1, 2, d("1.10")), (4, 8, 1, 2, d("1.10"))])
    source = {"purchases": purchases, "purchase_lines": lines}
    out = str(tmp_path / "totals")
    assert tuples(quality.recount_order_totals(spark, source, out)) == [(1, d("5.00"), False), (2, d("2.20"), True), (3, d("0.00"), False)]
    again = quality.recount_order_totals(spark, source | {"purchases": spark.read.parquet(f"{out}/purchases.parquet")})
    assert not any(r["changed"] for r in again.collect())
