"""Stored tables: replaced and extended without a moment in which they can't be read."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from plaza.plans import accounts, changes, integrity, quality, replica, retail
from plaza.sources.catalog import open_tables, read_table
from plaza.sources.sinks import append_batch, write_tables


def test_a_stopped_rewrite_leaves_the_tables_as_they_were(spark, tmp_path):
    place = str(tmp_path)
    users = spark.createDataFrame([(1, "a")], "user_id bigint, username string")
    posts = spark.createDataFrame([(5, 1)], "post_id bigint, user_id bigint")
    write_tables({"users": users, "posts": posts}, place)
    broken = posts.withColumn("post_id", F.raise_error(F.lit("stopped")).cast("bigint"))
    with pytest.raises(Exception, match="stopped"):
        write_tables({"users": users.union(users), "posts": broken}, place)
    assert read_table(spark, place, "users").count() == 1 and read_table(spark, place, "posts").count() == 1
    # The new version may be made from the old one.
    write_tables({"users": read_table(spark, place, "users").unionByName(users, allowMissingColumns=True)}, place)
    assert read_table(spark, place, "users").count() == 2


def test_a_batch_is_added_once_with_defaults(spark, tmp_path):
    place = str(tmp_path)
    rows = spark.createDataFrame([(1, "ana"), (2, "bo")], "user_id bigint, username string")
    assert append_batch({"users": rows}, place, "monday")
    assert not append_batch({"users": rows}, place, "monday")
    assert append_batch({"users": rows.where("user_id = 2")}, place, "tuesday")
    found = read_table(spark, place, "users").collect()
    assert sorted(r.user_id for r in found) == [1, 2, 2]
    assert {(r.gender, r.post_count, r.email) for r in found} == {("male", 0, None)}


WRITERS = {
    "users": [changes.maintain_post_counts, changes.maintain_follower_counts],
    "posts": [changes.maintain_like_counts],
    "history": [changes.post_edit_history],
    "friends": [changes.mirror_friendships],
}


@pytest.mark.parametrize("name,job", [(n, j) for n, jobs in WRITERS.items() for j in jobs], ids=lambda x: getattr(x, "__name__", ""))
def test_single_tables_are_replaced(spark, sf0001, tmp_path, name, job):
    for _ in range(2):
        job(spark, sf0001, output=str(tmp_path / f"{name}.parquet"))
    assert read_table(spark, str(tmp_path), name).count() >= 0


def test_recounted_totals_stay_as_they_are(spark, sf001, tmp_path):
    place = str(tmp_path)
    assert quality.recount_order_totals(spark, sf001, output=place).where("changed").count() > 0
    again = open_tables(spark, sf001).with_tables(purchases=read_table(spark, place, "purchases"))
    assert quality.recount_order_totals(spark, again, output=place).where("changed").count() == 0
    assert retail.customer_spend(spark, again).count() > 0


KEYS = {"post": ("post_id",), "like": ("post_id", "user_id"), "follow": ("user_id", "target_id"), "user": ("user_id",)}
TABLES = {"post": "posts", "like": "likes", "follow": "friends", "user": "users"}


def replayed(tables: dict[str, list[dict]], feed: list) -> tuple[dict, dict[str, list[dict]]]:
    """The changes applied one by one to lists of rows."""
    rows, named = {name: [dict(r) for r in found] for name, found in tables.items()}, {}
    column = lambda entity, field: "friend_id" if (entity, field) == ("follow", "target_id") else field
    for change in sorted({c.seq: c for c in feed}.values(), key=lambda c: c.seq):
        op, entity = change.op.lower(), change.entity
        shape = (change.before is not None, change.after is not None)
        if entity not in KEYS or shape != {"insert": (False, True), "delete": (True, False), "update": (True, True)}.get(op):
            continue
        key = lambda image: None if image is None or None in [image[f] for f in KEYS[entity]] else tuple(image[f] for f in KEYS[entity])
        table, holds = rows[TABLES[entity]], lambda row, k: all(row[column(entity, f)] == v for f, v in zip(KEYS[entity], k))
        old, new = key(change.before), key(change.after)
        if old is not None and old != new:
            named[entity, old] = None
            table[:] = [r for r in table if not holds(r, old)]
        if new is not None:
            named[entity, new] = change.after
            filled = {"post": {"user_id": "user_id", "content": "content"}, "follow": {"status": "status"}, "user": {"username": "name"}}.get(entity, {})
            values = {c: change.after[f] for c, f in filled.items()}
            met = [r for r in table if holds(r, new)]
            for row in met:
                row.update(values)
            if not met:
                table.append({**{column(entity, f): v for f, v in zip(KEYS[entity], new)}, **values, "created_at": change.changed_at})
    return named, rows


def test_change_feed_equals_applying_each_change(spark, sf0001, tmp_path):
    place, t = str(tmp_path), open_tables(spark, sf0001)
    stored = {name: [r.asDict() for r in t[name].collect()] for name in TABLES.values()}
    named, rows = replayed(stored, t.change_feed.collect())
    for _ in range(2):
        found = replica.apply_change_feed(spark, sf0001, output=place).collect()
    shown = {"post": "content", "follow": "status", "user": "name"}
    value = lambda entity, image: image[shown[entity]] if image is not None and entity in shown else None
    assert {(r.entity, (r.id, r.other_id) if r.other_id is not None else (r.id,)): (r.present, r.value) for r in found} == {k: (v is not None, value(k[0], v)) for k, v in named.items()}
    assert len(found) == len(named)
    for name, expected in rows.items():
        written = [r.asDict() for r in read_table(spark, place, name).collect()]
        defaults = {"like_count": 0, "comment_count": 0, "gender": "male", **dict.fromkeys(["post_count", "follower_count", "following_count", "friend_count"], 0)}
        whole = [{c: row.get(c, defaults.get(c)) for c in t[name].columns} for row in expected]
        assert sorted(map(repr, written)) == sorted(map(repr, whole))


def test_deletion_takes_what_hangs_on_the_rows(spark, sf0001, tmp_path):
    place = str(tmp_path)
    found = {r.table_name: r.n for r in integrity.delete_rows(spark, sf0001, "users", [1], output=place).collect()}
    t, after = open_tables(spark, sf0001), open_tables(spark, place)
    posts = {r.post_id for r in t.posts.where("user_id = 1").collect()}
    likes = [r for r in t.likes.collect() if r.user_id == 1 or r.post_id in posts]
    assert found["users"] == 1 and found["posts"] == len(posts) and found["likes"] == len(likes) > 0
    assert after.likes.count() == t.likes.count() - len(likes)
    blocked = integrity.delete_rows(spark, sf0001, "users", [1], restrict=True).collect()
    assert {(r.table_name, r.column_name) for r in blocked} >= {("posts", "user_id"), ("likes", "user_id")}


def test_references_in_a_circle(spark, tmp_path):
    staff = spark.createDataFrame([(1, 2), (2, 1), (3, 9), (4, 3), (5, 4), (6, None)], "id bigint, boss bigint")
    stored = {"staff": staff}
    totals = integrity.sweep(stored, dict(stored), {"staff": (("boss", "staff", "id"),)}, str(tmp_path), orphans=True)["staff"]
    assert (totals["read"], totals["orphans"], totals["cascaded"], totals["kept"]) == (6, 1, 2, 3)


def test_one_bad_row_holds_back_its_order(spark, tmp_path):
    """Order 1 is fine, 2 has a bad line, 3 an unknown customer, 4 exists as a line only, 5 has no lines."""
    t = {
        "users": spark.createDataFrame([(7,)], "user_id bigint"), "staff": spark.createDataFrame([(1,)], "employee_id bigint"),
        "products": spark.createDataFrame([(10,)], "product_id bigint"),
        "purchases": spark.createDataFrame([(1, 7, 1, "Pending"), (2, 7, 1, "completed"), (3, 8, 1, "lost"), (5, 7, 1, "cancelled")], "order_id bigint, customer_id bigint, employee_id bigint, status string"),
        "purchase_lines": spark.createDataFrame([(1, 10, 2), (1, 10, 1), (2, 10, 1), (2, 11, 0), (3, 10, 1), (4, 10, 1)], "order_id bigint, product_id bigint, quantity int"),
    }
    found = sorted(tuple(r) for r in integrity.gate_shop_orders(spark, t, output=str(tmp_path)).collect())
    assert found == [(1, 2, 0, True), (2, 2, 1, False), (3, 1, 1, False), (4, 1, 1, False), (5, 0, 0, True)]
    orders = lambda name: sorted(r.order_id for r in read_table(spark, str(tmp_path), name).collect())
    assert orders("purchases") == [1, 5] and orders("purchase_lines") == [1, 1]
    assert orders("purchases_quarantine") == [2, 3] and orders("purchase_lines_quarantine") == [2, 2, 3, 4]
