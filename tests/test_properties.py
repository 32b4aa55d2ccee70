"""Randomised checks of the fixpoint operators against plain sequential loops (inputs made up per example)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plaza.operators.sequential import accept_on_two_keys, fold_capacity
from plaza.plans import accounts
from plaza.sources.catalog import read_table, schema_of

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def sequential_fold(lines, stock):
    left = dict(stock)
    out = {}
    for key, order, qty in sorted(lines, key=lambda r: r[1]):
        out[order] = qty <= left[key]
        if out[order]:
            left[key] -= qty
    return out


def sequential_two_keys(rows):
    seen_a, seen_b, out = set(), set(), set()
    for order, a, b in sorted(rows):
        if a not in seen_a and b not in seen_b:
            out.add(order)
            seen_a.add(a)
            seen_b.add(b)
    return out


lines_strategy = st.lists(st.tuples(st.integers(1, 3), st.integers(1, 12)), min_size=1, max_size=40)


@SETTINGS
@given(lines=lines_strategy, stocks=st.tuples(st.integers(-2, 30), st.integers(0, 30), st.integers(0, 60)))
def test_fold_equals_sequential(spark, lines, stocks):
    stock = {1: stocks[0], 2: stocks[1], 3: stocks[2]}
    rows = [(key, i + 1, qty, stock[key]) for i, (key, qty) in enumerate(lines)]
    df = spark.createDataFrame(rows, "k long, o long, q long, s long")
    want = sequential_fold([(k, o, q) for k, o, q, _ in rows], stock)
    assert {r.o: r.accepted for r in fold_capacity(df, "k", "o", "q", "s").collect()} == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from("abcd"), st.sampled_from("wxyz")), min_size=1, max_size=25))
def test_two_keys_equal_sequential(spark, rows):
    data = [(i + 1, a, b) for i, (a, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, a string, b string")
    got = {r.seq for r in accept_on_two_keys(df, "a", "b").collect()}
    assert got == sequential_two_keys(data)


def test_splitting_requests_changes_nothing(spark, sf001):
    """Sign-ups applied in two halves (the second seeing the first's users) equal one pass."""
    t = {"users": read_table(spark, sf001, "users"), "requests": read_table(spark, sf001, "requests")}
    whole = {r.seq: (r.accepted, r.reason, r.user_id) for r in accounts.register_users(spark, t).collect()}
    seqs = sorted(whole)
    cut = seqs[len(seqs) // 2]
    first = accounts.register_users(spark, {**t, "requests": t["requests"].where(f"seq < {cut}")})
    accepted = first.where("accepted").join(t["requests"].select("seq", "name", "email", "requested_at"), "seq")
    new_users = accepted.selectExpr(
        "user_id", "name AS username", "name AS full_name", "CAST(NULL AS STRING) AS gender", "email",
        "CAST(NULL AS STRING) AS phone", "CAST(NULL AS DATE) AS birthdate", "CAST(NULL AS STRING) AS hometown",
        "requested_at AS created_at", "0L AS post_count", "0L AS follower_count", "0L AS following_count", "0L AS friend_count",
    )
    users_after = t["users"].unionByName(new_users.select(*[f.name for f in schema_of("users").fields]))
    second = accounts.register_users(spark, {"users": users_after, "requests": t["requests"].where(f"seq >= {cut}")})
    split = {r.seq: (r.accepted, r.reason, r.user_id) for r in first.unionByName(second).collect()}
    assert split == whole


def _frames(spark, edges, reqs, kind):
    """Made-up users 1-4, the given edges and requests of one kind, as Spark and pandas tables."""
    import pandas as pd

    from tests.test_small_cases import T0, frame, req, user

    base = T0
    users = [user(u) for u in (1, 2, 3, 4)]
    friends = [{"user_id": a, "friend_id": b, "status": s, "created_at": base.replace(minute=i % 60)} for i, (a, b, s) in enumerate(edges)]
    requests = [req(i + 1, kind, user_id=a, target_id=b, action=act) for i, (a, b, act) in enumerate(reqs)]
    spark_t = {"users": frame(spark, "users", users), "friends": frame(spark, "friends", friends), "requests": frame(spark, "requests", requests)}
    pandas_t = {
        "users": pd.DataFrame(users),
        "friends": pd.DataFrame(friends, columns=["user_id", "friend_id", "status", "created_at"]),
        "requests": pd.DataFrame([{**r} for r in requests]),
    }
    return spark_t, pandas_t


ids = st.integers(1, 4)
edge_strategy = st.lists(st.tuples(ids, ids, st.sampled_from(["pending", "accepted", "Pending", "blocked", None])), max_size=8)


@SETTINGS
@given(edges=edge_strategy, reqs=st.lists(st.tuples(ids, ids, st.sampled_from(["accept", "delete", "Accept", None])), min_size=1, max_size=10))
def test_manage_equals_sequential(spark, edges, reqs):
    from plaza.plans import friendships
    from tests import models

    spark_t, pandas_t = _frames(spark, edges, reqs, "manage_friendship")
    got = {r.seq: (r.accepted, r.reason) for r in friendships.manage_friendships(spark, spark_t).collect()}
    assert got == models.manage(pandas_t)


@SETTINGS
@given(edges=edge_strategy, reqs=st.lists(st.tuples(ids, ids, st.none()), min_size=1, max_size=10))
def test_accept_equals_sequential(spark, edges, reqs):
    from plaza.plans import friendships
    from tests import models

    spark_t, pandas_t = _frames(spark, edges, reqs, "accept_friend_request")
    got = {r.seq: (r.accepted, r.reason) for r in friendships.accept_friend_requests(spark, spark_t).collect()}
    assert got == models.accepts(pandas_t)


@SETTINGS
@given(
    post_authors=st.lists(st.integers(1, 5), min_size=1, max_size=6),
    likes=st.lists(st.tuples(st.integers(0, 6), st.integers(1, 5)), max_size=10),
    comments=st.lists(st.tuples(st.integers(0, 6), st.integers(1, 5)), max_size=8),
    edges=st.lists(st.tuples(st.integers(1, 5), st.integers(1, 5)), max_size=6),
    erased=st.lists(st.one_of(st.none(), st.integers(1, 6)), min_size=1, max_size=5),
)
def test_erase_equals_sequential(spark, post_authors, likes, comments, edges, erased):
    import pandas as pd

    from plaza.plans import accounts
    from tests import models
    from tests.test_small_cases import T0, frame, req, user

    users = [user(u) for u in (1, 2, 3, 4)]
    posts = [{"post_id": i, "user_id": a, "content": "p", "created_at": T0, "like_count": 0, "comment_count": 0}
             for i, a in enumerate(post_authors)]
    like_rows = [{"post_id": p, "user_id": u, "created_at": T0} for p, u in likes]
    comment_rows = [{"comment_id": i, "post_id": p, "user_id": u, "content": "c", "created_at": T0} for i, (p, u) in enumerate(comments)]
    friend_rows = [{"user_id": a, "friend_id": b, "status": "accepted", "created_at": T0} for a, b in edges]
    request_rows = [req(i + 1, "erase_user", user_id=u) for i, u in enumerate(erased)]
    names = {"users": users, "posts": posts, "likes": like_rows, "comments": comment_rows, "friends": friend_rows, "requests": request_rows}
    spark_t = {n: frame(spark, n, rows) for n, rows in names.items()}
    cols = {n: [f.name for f in spark_t[n].schema.fields] for n in names}
    pandas_t = {n: pd.DataFrame(rows, columns=cols[n]) for n, rows in names.items()}
    got = {
        r.seq: (r.accepted, r.reason, r.posts_removed, r.comments_removed, r.likes_removed, r.edges_removed)
        for r in accounts.erase_users(spark, spark_t).collect()
    }
    assert got == models.erase(pandas_t)


name_pool = st.sampled_from(["an", "An", "Ân", "bình", "Binh", "BÌNH", "chi", "đức", "Duc", None])
mail_pool = st.sampled_from(["a@x.vn", "A@X.VN", "b@x.vn", "bé@x.vn", "be@x.vn", "c@x.vn", None])


@SETTINGS
@given(reqs=st.lists(st.tuples(name_pool, mail_pool), min_size=1, max_size=14))
def test_sign_ups_equal_sequential(spark, reqs):
    import pandas as pd

    from plaza.plans import accounts
    from tests import models
    from tests.test_small_cases import frame, req, user

    # Made-up names and addresses that collide ignoring case and accents.
    users = [user(1, "chi", email="c@x.vn")]
    requests = [req(i + 1, "register_user", name=n, email=e) for i, (n, e) in enumerate(reqs)]
    spark_t = {"users": frame(spark, "users", users), "requests": frame(spark, "requests", requests)}
    pandas_t = {"users": pd.DataFrame(users), "requests": pd.DataFrame(requests)}
    got = {r.seq: (r.accepted, r.reason, r.user_id) for r in accounts.register_users(spark, spark_t).collect()}
    assert got == models.accounts(pandas_t, "register_user")


@SETTINGS
@given(
    lines=st.lists(st.tuples(st.integers(1, 4), st.integers(-1, 9)), min_size=1, max_size=30),
    stocks=st.tuples(st.integers(-3, 20), st.integers(0, 20), st.integers(0, 40)),
)
def test_reserve_stock_equals_sequential(spark, lines, stocks):
    from decimal import Decimal

    from plaza.plans import orders
    from tests.test_small_cases import frame

    # Made-up products 1-3 (product 4 is unknown) and order lines.
    stock = {1: stocks[0], 2: stocks[1], 3: stocks[2]}
    products = [{"product_id": p, "product_name": f"item {p}", "category_id": 1, "category_name": "c", "price": Decimal("1.00"), "stock": s}
                for p, s in stock.items()]
    rows = [{"line_id": i + 1, "order_id": 1, "product_id": p, "quantity": q, "unit_price": Decimal("1.00")} for i, (p, q) in enumerate(lines)]
    t = {"products": frame(spark, "products", products), "purchase_lines": frame(spark, "purchase_lines", rows)}
    left, want = dict(stock), {}
    for r in rows:
        p, q = r["product_id"], r["quantity"]
        if p not in left:
            want[r["line_id"]] = (False, "product_not_found", None)
        elif q <= 0:
            want[r["line_id"]] = (False, "invalid_quantity", left[p])
        elif q > left[p]:
            want[r["line_id"]] = (False, "insufficient_stock", left[p])
        else:
            left[p] -= q
            want[r["line_id"]] = (True, None, left[p])
    got = {r.line_id: (r.accepted, r.reason, r.stock_after) for r in orders.reserve_stock(spark, t).collect()}
    assert got == want


pair_ids = st.one_of(st.none(), st.integers(1, 5))


@SETTINGS
@given(
    edges=st.lists(st.tuples(st.integers(1, 5), st.integers(1, 5), st.sampled_from(["pending", "accepted", None])), max_size=6),
    reqs=st.lists(st.tuples(pair_ids, pair_ids), min_size=1, max_size=12),
)
def test_follow_and_requests_equal_sequential(spark, edges, reqs):
    import pandas as pd

    from plaza.plans import friendships
    from tests import models
    from tests.test_small_cases import T0, frame, req, user

    # Made-up users 1-4 (user 5 is unknown) and edges between them.
    users = [user(u) for u in (1, 2, 3, 4)]
    friends = [{"user_id": a, "friend_id": b, "status": s, "created_at": T0} for a, b, s in edges]
    for kind, job, model in (
        ("follow_user", friendships.follow_users, models.follows),
        ("send_friend_request", friendships.send_friend_requests, lambda t: models.friend_requests(t, False)),
        ("send_unique_friend_request", friendships.send_unique_friend_requests, lambda t: models.friend_requests(t, True)),
    ):
        requests = [req(i + 1, kind, user_id=a, target_id=b) for i, (a, b) in enumerate(reqs)]
        names = {"users": users, "friends": friends, "requests": requests}
        spark_t = {n: frame(spark, n, rows) for n, rows in names.items()}
        pandas_t = {n: pd.DataFrame(rows, columns=[f.name for f in spark_t[n].schema.fields]) for n, rows in names.items()}
        got = {r.seq: (r.accepted, r.reason) for r in job(spark, spark_t).collect()}
        assert got == model(pandas_t), kind
