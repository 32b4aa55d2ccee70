"""Request jobs equal applying the requests one at a time in seq order (brute-force models)."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from plaza.plans import accounts, friendships
from tests import models

TABLES = ["users", "posts", "comments", "likes", "friends", "requests", "purchases", "products", "purchase_lines", "staff"]


@pytest.fixture(scope="module")
def frames(sf001):
    return {name: pd.read_parquet(os.path.join(sf001, f"{name}.parquet")) for name in TABLES}


def _by_seq(df, *cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}


def _check(got, want):
    bad = {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v}
    assert not bad, list(bad.items())[:5]
    assert set(got) == set(want)


@pytest.mark.parametrize("job,kind", [(accounts.register_users, "register_user"), (accounts.add_users, "add_user")])
def test_accounts(spark, sf001, frames, job, kind):
    got = _by_seq(job(spark, sf001), "accepted", "reason", "user_id")
    _check(got, models.accounts(frames, kind))


def test_follow_users(spark, sf001, frames):
    _check(_by_seq(friendships.follow_users(spark, sf001), "accepted", "reason"), models.follows(frames))


@pytest.mark.parametrize("unique", [False, True])
def test_friend_requests(spark, sf001, frames, unique):
    job = friendships.send_unique_friend_requests if unique else friendships.send_friend_requests
    _check(_by_seq(job(spark, sf001), "accepted", "reason"), models.friend_requests(frames, unique))


def test_accept_friend_requests(spark, sf001, frames):
    _check(_by_seq(friendships.accept_friend_requests(spark, sf001), "accepted", "reason"), models.accepts(frames))


def test_manage_friendships(spark, sf001, frames):
    _check(_by_seq(friendships.manage_friendships(spark, sf001), "accepted", "reason"), models.manage(frames))


def test_upsert_follows(spark, sf001, frames):
    _check(_by_seq(friendships.upsert_follows(spark, sf001), "accepted", "reason"), models.upserts(frames))


def test_erase_users(spark, sf001, frames):
    got = _by_seq(
        accounts.erase_users(spark, sf001), "accepted", "reason", "posts_removed", "comments_removed", "likes_removed", "edges_removed"
    )
    _check(got, models.erase(frames))
