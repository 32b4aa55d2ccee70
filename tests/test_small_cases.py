"""Hand-worked small cases, built from rows made up for each test (none are real people)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from plaza.operators import quality as q
from plaza.operators.ids import number_by_key
from plaza.operators.sequential import running_sum
from plaza.operators.topk import top_n_per_group
from plaza.plans import accounts, changes, friendships, orders, social, tables
from plaza.sources.catalog import schema_of
from plaza.sources.sinks import with_defaults

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def frame(spark, name, rows):
    """A table with its declared schema; columns a row leaves out are NULL."""
    schema = schema_of(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def user(uid, username=None, **extra):
    row = {"user_id": uid, "username": username or f"user{uid}", "full_name": f"Person {uid}", "gender": "male",
           "email": f"u{uid}@mail.test", "created_at": T0, "post_count": 0, "follower_count": 0,
           "following_count": 0, "friend_count": 0}
    row.update(extra)
    return row


def req(seq, kind, **cols):
    return {"seq": seq, "kind": kind, "requested_at": T0 + dt.timedelta(minutes=seq), **cols}


def outcome(df):
    return [(r.seq, r.accepted, r.reason) for r in df.orderBy("seq").collect()]


def test_stock_refused_line_takes_nothing(spark):
    t = {
        "products": frame(spark, "products", [{"product_id": 1, "product_name": "Lamp", "category_id": 1,
                                               "category_name": "Home", "price": Decimal("5.00"), "stock": 10}]),
        "purchase_lines": frame(spark, "purchase_lines", [
            {"line_id": i, "order_id": 1, "product_id": 1, "quantity": q_, "unit_price": Decimal("5.00")}
            for i, q_ in ((1, 7), (2, 5), (3, 3))
        ]),
    }
    rows = orders.reserve_stock(spark, t).orderBy("line_id").collect()
    assert [(r.accepted, r.reason, r.stock_after) for r in rows] == [
        (True, None, 3), (False, "insufficient_stock", 3), (True, None, 0)
    ]


def test_order_lines_fold_and_ids(spark):
    t = {
        "products": frame(spark, "products", [{"product_id": 1, "product_name": "Lamp", "category_id": 1,
                                               "category_name": "Home", "price": Decimal("5.00"), "stock": 10}]),
        "purchases": frame(spark, "purchases", [{"order_id": 9, "customer_id": 1, "employee_id": 1,
                                                 "order_date": T0, "status": "pending", "total_amount": Decimal("1.00")}]),
        "purchase_lines": frame(spark, "purchase_lines", [{"line_id": 100, "order_id": 9, "product_id": 1,
                                                           "quantity": 1, "unit_price": Decimal("1.00")}]),
        "requests": frame(spark, "requests", [
            req(1, "add_order_line", order_id=9, product_id=1, quantity=7, amount=Decimal("2.00")),
            req(2, "add_order_line", order_id=9, product_id=1, quantity=5, amount=Decimal("2.00")),
            req(3, "add_order_line", order_id=9, product_id=1, quantity=3, amount=Decimal("2.00")),
            req(4, "add_order_line", order_id=8, product_id=1, quantity=1, amount=Decimal("2.00")),
            req(5, "add_order_line", order_id=9, product_id=1, quantity=0, amount=Decimal("2.00")),
            req(6, "add_order_line", order_id=9, product_id=1, quantity=1, amount=None),
        ]),
    }
    rows = orders.add_order_lines(spark, t).orderBy("seq").collect()
    assert [(r.accepted, r.reason, r.line_id) for r in rows] == [
        (True, None, 101), (False, "insufficient_stock", None), (True, None, 102),
        (False, "order_not_found", None), (False, "invalid_quantity", None), (False, "missing_value", None),
    ]


def test_sign_ups_on_two_keys(spark):
    t = {
        "users": frame(spark, "users", [user(5, "taken", email="old@mail.test")]),
        "requests": frame(spark, "requests", [
            req(1, "register_user", name="a", email="x@mail.test"),
            req(2, "register_user", name="A", email="y@mail.test"),
            req(3, "register_user", name="b", email="X@MAIL.TEST"),
            req(4, "register_user", name="Tàken", email="z@mail.test"),
            req(5, "register_user", name=None, email="y@mail.test"),
            req(6, "register_user", name="c", email="y@mail.test"),
        ]),
    }
    rows = accounts.register_users(spark, t).orderBy("seq").collect()
    assert [(r.accepted, r.reason, r.user_id) for r in rows] == [
        (True, None, 6), (False, "username_taken", None), (False, "email_taken", None),
        (False, "username_taken", None), (False, "missing_value", None), (True, None, 7),
    ]


def test_sign_up_chain_needs_rounds(spark):
    # (a, x), (a, y), (b, y): the third is accepted because the second was refused.
    t = {
        "users": frame(spark, "users", [user(1)]),
        "requests": frame(spark, "requests", [
            req(1, "register_user", name="a", email="x@m.test"),
            req(2, "register_user", name="a", email="y@m.test"),
            req(3, "register_user", name="b", email="y@m.test"),
        ]),
    }
    assert outcome(accounts.register_users(spark, t)) == [(1, True, None), (2, False, "username_taken"), (3, True, None)]


def test_add_user_format_rules(spark):
    t = {
        "users": frame(spark, "users", [user(1)]),
        "requests": frame(spark, "requests", [
            req(1, "add_user", name="ok_name1", email="a@b.c"),
            req(2, "add_user", name="bad name", email="a2@b.c"),
            req(3, "add_user", name="fine", email="no-at.example"),
            req(4, "add_user", name="fine2", email=None),
        ]),
    }
    assert outcome(accounts.add_users(spark, t)) == [
        (1, True, None), (2, False, "invalid_username"), (3, False, "invalid_email"), (4, False, "missing_value")
    ]


def _social(spark, friends=(), requests=(), users=(1, 2, 3)):
    return {
        "users": frame(spark, "users", [user(u) for u in users]),
        "friends": frame(spark, "friends", [
            {"user_id": a, "friend_id": b, "status": s, "created_at": T0 + dt.timedelta(seconds=i)}
            for i, (a, b, s) in enumerate(friends)
        ]),
        "requests": frame(spark, "requests", list(requests)),
    }


def test_friend_request_directions(spark):
    reqs = [req(1, "send_friend_request", user_id=1, target_id=2), req(2, "send_friend_request", user_id=2, target_id=1),
            req(3, "send_friend_request", user_id=1, target_id=1), req(4, "send_friend_request", user_id=1, target_id=2)]
    t = _social(spark, requests=reqs)
    assert outcome(friendships.send_friend_requests(spark, t)) == [
        (1, True, None), (2, True, None), (3, False, "self_request"), (4, False, "already_requested")
    ]
    unique = [req(1, "send_unique_friend_request", user_id=1, target_id=2), req(2, "send_unique_friend_request", user_id=2, target_id=1)]
    t = _social(spark, requests=unique)
    assert outcome(friendships.send_unique_friend_requests(spark, t)) == [(1, True, None), (2, False, "already_related")]


def test_manage_friendship_sequence(spark):
    reqs = [req(i, "manage_friendship", user_id=1, target_id=2, action=a) for i, a in
            enumerate(["accept", "accept", "delete", "accept"], start=1)]
    t = _social(spark, friends=[(1, 2, "pending")], requests=reqs)
    assert outcome(friendships.manage_friendships(spark, t)) == [
        (1, True, None), (2, False, "not_pending"), (3, True, None), (4, False, "edge_not_found")
    ]


def test_accept_then_reverse_is_not_pending(spark):
    reqs = [req(1, "accept_friend_request", user_id=2, target_id=1), req(2, "accept_friend_request", user_id=1, target_id=2),
            req(3, "accept_friend_request", user_id=3, target_id=1)]
    t = _social(spark, friends=[(1, 2, "pending")], requests=reqs)
    assert outcome(friendships.accept_friend_requests(spark, t)) == [
        (1, True, None), (2, False, "not_pending"), (3, False, "request_not_found")
    ]


def test_erase_leaves_no_orphans(spark, tmp_path):
    t = {
        "users": frame(spark, "users", [user(1), user(2)]),
        "posts": frame(spark, "posts", [{"post_id": 10, "user_id": 1, "content": "hi", "created_at": T0, "like_count": 2, "comment_count": 1},
                                        {"post_id": 20, "user_id": 2, "content": "yo", "created_at": T0, "like_count": 1, "comment_count": 0}]),
        "likes": frame(spark, "likes", [{"post_id": 10, "user_id": 2, "created_at": T0}, {"post_id": 10, "user_id": 1, "created_at": T0},
                                        {"post_id": 20, "user_id": 1, "created_at": T0}]),
        "comments": frame(spark, "comments", [{"comment_id": 1, "post_id": 10, "user_id": 2, "content": "c", "created_at": T0}]),
        "friends": frame(spark, "friends", [{"user_id": 1, "friend_id": 2, "status": "accepted", "created_at": T0}]),
        "requests": frame(spark, "requests", [req(1, "erase_user", user_id=1), req(2, "erase_user", user_id=1), req(3, "erase_user", user_id=9)]),
    }
    out = str(tmp_path / "after")
    rows = accounts.erase_users(spark, t, output=out).orderBy("seq").collect()
    assert [(r.accepted, r.reason, r.posts_removed, r.comments_removed, r.likes_removed, r.edges_removed) for r in rows] == [
        (True, None, 1, 1, 3, 1), (False, "user_not_found", 0, 0, 0, 0), (False, "user_not_found", 0, 0, 0, 0)
    ]
    after = {n: spark.read.parquet(f"{out}/{n}.parquet") for n in ("users", "posts", "likes", "comments", "friends")}
    assert after["likes"].count() == 0 and after["comments"].count() == 0 and after["friends"].count() == 0
    assert [(r.post_id, r.like_count) for r in after["posts"].collect()] == [(20, 0)]


def test_thresholds(spark):
    posts = []
    for uid, n in ((1, 9), (2, 10), (3, 19), (4, 20)):
        posts += [{"post_id": uid * 100 + i, "user_id": uid, "content": "p", "created_at": T0, "like_count": 0, "comment_count": 0} for i in range(n)]
    t = {"users": frame(spark, "users", [user(u) for u in (1, 2, 3, 4)]), "posts": frame(spark, "posts", posts)}
    bonus = {r.user_id: r.bonus_points for r in social.bonus_points(spark, t).collect()}
    assert bonus == {1: 0, 2: 50, 3: 50, 4: 100}


def test_activity_levels(spark):
    # Scores 199, 200, 500, 501 from comments (5 each) and likes received (3 each).
    def comments_for(uid, n):
        return [{"comment_id": uid * 1000 + i, "post_id": 1, "user_id": uid, "content": "c", "created_at": T0} for i in range(n)]
    rows = comments_for(1, 38) + comments_for(2, 40) + comments_for(3, 100) + comments_for(4, 100)
    likes = [{"post_id": 40, "user_id": 1, "created_at": T0}] + [{"post_id": 10, "user_id": u, "created_at": T0} for u in (2, 3, 4)]
    posts = [{"post_id": 10, "user_id": 1, "content": "p", "created_at": T0, "like_count": 0, "comment_count": 0},
             {"post_id": 40, "user_id": 4, "content": "p", "created_at": T0, "like_count": 0, "comment_count": 0}]
    t = {"users": frame(spark, "users", [user(u) for u in (1, 2, 3, 4)]), "posts": frame(spark, "posts", posts),
         "comments": frame(spark, "comments", rows), "likes": frame(spark, "likes", likes)}
    got = {r.user_id: (r.score, r.level) for r in social.activity_scores(spark, t).collect()}
    assert got[2] == (200, social.LEVEL_ACTIVE)
    assert got[3] == (500, social.LEVEL_ACTIVE)
    assert got[1][0] == 10 + 190 + 9 and got[1][1] == social.LEVEL_ACTIVE
    assert got[4] == (10 + 500 + 3, social.LEVEL_VERY_ACTIVE)


def test_fanout_formula(spark):
    posts = [{"post_id": 1, "user_id": 1, "content": "p", "created_at": T0, "like_count": 0, "comment_count": 0}]
    likes = [{"post_id": 1, "user_id": u, "created_at": T0} for u in (1, 2, 3)] + [{"post_id": 1, "user_id": 2, "created_at": T0}]
    comments = [{"comment_id": i, "post_id": 1, "user_id": 2, "content": "c", "created_at": T0} for i in range(2)]
    t = {"users": frame(spark, "users", [user(1), user(2), user(3)]), "posts": frame(spark, "posts", posts),
         "likes": frame(spark, "likes", likes), "comments": frame(spark, "comments", comments)}
    raw = social.post_engagement(spark, t).collect()[0]
    true = social.post_engagement(spark, t, fanout=False).collect()[0]
    assert (raw.like_count, raw.comment_count, raw.total_interaction) == (6, 6, 12)
    assert (true.like_count, true.comment_count, true.total_interaction) == (3, 2, 5)


def test_edit_history_nulls_and_case(spark):
    def change(seq, old, new):
        img = "struct<post_id: bigint, user_id: bigint, target_id: bigint, name: string, content: string, status: string>"
        return {"seq": seq, "op": "UPDATE", "entity": "post", "changed_at": T0,
                "before": {"post_id": 1, "user_id": 7, "target_id": None, "name": None, "content": old, "status": None},
                "after": {"post_id": 1, "user_id": 7, "target_id": None, "name": None, "content": new, "status": None}}, img
    rows = [change(1, "text", None)[0], change(2, None, "text")[0], change(3, None, None)[0], change(4, "Phở", "PHO")[0],
            change(5, "a", "b")[0], change(5, "a", "b")[0]]
    t = {"change_feed": frame(spark, "change_feed", rows)}
    assert sorted(r.seq for r in changes.post_edit_history(spark, t).collect()) == [1, 2, 5]


def test_null_conditions_keep_rows(spark):
    msgs = [{"message_id": 1, "sender_id": 1, "receiver_id": 2, "content": "m", "created_at": None},
            {"message_id": 2, "sender_id": 1, "receiver_id": 2, "content": "m", "created_at": dt.datetime(2024, 1, 1)},
            {"message_id": 3, "sender_id": 1, "receiver_id": 2, "content": "m", "created_at": dt.datetime(2024, 8, 1)}]
    kept = tables.delete_old_messages(spark, {"messages": frame(spark, "messages", msgs)})
    assert sorted(r.message_id for r in kept.collect()) == [1, 3]
    df = spark.createDataFrame([(None,), (Decimal("0"),), (Decimal("3"),)], "price decimal(12,2)")
    flags = q.evaluate(df, [q.check("check:price", F.col("price") > 0)])
    assert [r._r0 for r in flags.collect()] == [False, True, False]


def test_unique_ignoring_case_and_accents(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "Hà"), (4, "ha"), (5, "Hb")], "id int, name string")
    rules = [q.unique_folded("name"), q.primary_key(["id"])]
    counts = {r.rule: r.violations for r in q.violation_counts("t", q.evaluate(df, rules), rules).collect()}
    assert counts == {"unique:name": 2, "primary_key": 0}


def test_numbering_running_sum_and_top_n(spark):
    df = spark.createDataFrame([(k, i) for k in (1, 2) for i in range(1, 200, 3)], "k long, seq long")
    numbered = number_by_key(df, "seq", 10, "rid", buckets=7)
    ids = [r.rid for r in numbered.orderBy("seq", "k").collect()]
    assert ids == list(range(10, 10 + df.count()))
    sums = running_sum(df.withColumn("v", F.lit(2)), ["k"], "seq", "v", "cum", buckets=5)
    for r in sums.collect():
        assert r.cum == 2 * ((r.seq - 1) // 3 + 1)
    top = top_n_per_group(df, ["k"], [F.desc("seq")], 3, salt=["seq"], buckets=4)
    assert sorted((r.k, r.seq) for r in top.collect()) == [(1, 193), (1, 196), (1, 199), (2, 193), (2, 196), (2, 199)]


def test_mirror_adds_reverse_once(spark):
    def follow(seq, a, b, old, new):
        img = lambda s: {"post_id": None, "user_id": a, "target_id": b, "name": None, "content": None, "status": s}
        return {"seq": seq, "op": "update", "entity": "follow", "changed_at": T0 + dt.timedelta(seconds=seq),
                "before": img(old), "after": img(new)}
    feed = [follow(1, 1, 2, "pending", "accepted"), follow(2, 1, 2, "PENDING", "Accepted"), follow(3, 3, 1, "pending", "accepted")]
    t = {"change_feed": frame(spark, "change_feed", feed),
         "friends": frame(spark, "friends", [{"user_id": 1, "friend_id": 3, "status": "blocked", "created_at": T0}])}
    rows = [(r.user_id, r.friend_id, r.seq) for r in changes.mirror_friendships(spark, t).collect()]
    assert rows == [(2, 1, 1)]


def test_not_in_and_anti_join_differ_on_null(spark):
    from plaza.operators.joins import not_in

    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    with_null = spark.createDataFrame([(1,), (None,)], "k int")
    without_null = spark.createDataFrame([(1,)], "k int")
    assert [r.k for r in left.where("k IS NOT NULL").join(with_null, "k", "left_anti").collect()] == [2]
    assert not_in(left, "k", with_null).count() == 0
    assert [r.k for r in not_in(left, "k", without_null).collect()] == [2]


def test_insert_ignore_keeps_existing_then_earliest(spark):
    from plaza.operators.joins import insert_ignore

    target = spark.createDataFrame([(1, 10, "old")], "post_id long, user_id long, note string")
    rows = spark.createDataFrame(
        [(1, 10, "again", 1), (1, 11, "late", 5), (1, 11, "early", 2), (2, 10, "new", 3)],
        "post_id long, user_id long, note string, seq long",
    )
    out = sorted(map(tuple, insert_ignore(target, rows, ["post_id", "user_id"], "seq").collect()))
    assert out == [(1, 10, "old"), (1, 11, "early"), (2, 10, "new")]


def test_profile_recent_posts(spark):
    posts = [{"post_id": i, "user_id": 1, "content": f"text {i}", "created_at": T0 + dt.timedelta(days=i % 3, minutes=i),
              "like_count": 1, "comment_count": 0} for i in range(1, 8)]
    posts.append({"post_id": 20, "user_id": 1, "content": None, "created_at": T0 + dt.timedelta(days=9), "like_count": 2, "comment_count": 0})
    t = {"users": frame(spark, "users", [user(1), user(2)]), "posts": frame(spark, "posts", posts)}
    every = {r.user_id: r for r in social.user_profile(spark, t).collect()}
    newest = sorted((p for p in posts if p["content"]), key=lambda p: (p["created_at"], p["post_id"]), reverse=True)
    assert every[1].recent_posts == " | ".join(p["content"] for p in newest)
    assert every[1].total_likes == 9 and every[2].recent_posts is None and every[2].total_likes == 0
    three = {r.user_id: r.recent_posts for r in social.user_profile(spark, t, recent=3).collect()}
    by_time = sorted(posts, key=lambda p: (p["created_at"], p["post_id"]), reverse=True)[:3]
    assert three[1] == " | ".join(p["content"] for p in by_time if p["content"])


def test_stock_keys_with_many_rounds(spark):
    """Every line after the first just exceeds what is left, in quantities that fall by one."""
    from plaza.operators.sequential import fold_capacity

    rows = [(1, 1, 5, 10)] + [(1, i + 2, q, 10) for i, q in enumerate((9, 8, 7, 6, 4, 3, 2, 1, 1))]
    found = fold_capacity(spark.createDataFrame(rows, "k long, o long, q long, s long"), "k", "o", "q", "s")
    assert {r.o for r in found.collect() if r.accepted} == {1, 6, 9}


def test_far_off_key_leaves_buckets_even(spark):
    from plaza.operators.ids import number_by_key, with_bucket

    df = spark.range(1000).unionByName(spark.range(10**15, 10**15 + 1))
    sizes = [r["count"] for r in with_bucket(df, "id", 8).groupBy("_bucket").count().collect()]
    assert len(sizes) > 4 and max(sizes) < 400
    assert [r.row_id for r in number_by_key(df, "id").orderBy("id").collect()] == list(range(1, 1002))


def test_sign_ups_that_clash_in_a_long_chain(spark):
    # Made-up sign-ups: each shares its name or its email with the one before, so every second one is free again.
    reqs = [{"seq": i, "kind": "register_user", "requested_at": T0, "name": f"name{i // 2}", "email": f"m{(i + 1) // 2}@mail.test"} for i in range(18)]
    source = {"users": frame(spark, "users", [user(5)]), "requests": frame(spark, "requests", reqs)}
    found = {r.seq: (r.reason, r.user_id) for r in accounts.register_users(spark, source).collect()}
    assert [found[i][1] for i in range(0, 18, 2)] == list(range(6, 15))
    assert all(found[i] == ("username_taken", None) for i in range(1, 18, 2))


def test_sign_ups_beside_many_users_send_no_table_through_the_driver(spark):
    users = spark.range(1, 30001).select(
        F.col("id").alias("user_id"), F.concat(F.lit("name"), "id").alias("username"), F.concat("id", F.lit("@mail.test")).alias("email")
    )
    # Made-up sign-ups: of a known name, of a known email in other letters, and a new one.
    reqs = [("NAME7", "a@mail.test"), ("b", "8@MAIL.test"), ("c", "c@mail.test")]
    reqs = [{"seq": i, "kind": "register_user", "requested_at": T0, "name": name, "email": email} for i, (name, email) in enumerate(reqs)]
    source = {"users": with_defaults(users, "users"), "requests": frame(spark, "requests", reqs)}
    spark.conf.set("spark.sql.maxBroadcastTableSize", "2m")
    try:
        found = {r.seq: (r.reason, r.user_id) for r in accounts.register_users(spark, source).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert found == {0: ("username_taken", None), 1: ("email_taken", None), 2: (None, 30001)}
