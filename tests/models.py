"""Brute-force models of the request jobs: apply requests one at a time in seq order.

Plain Python over pandas frames, used only as the test oracle for the
set-based Spark jobs. Each returns ``{seq: (accepted, reason, *extra)}``.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

import pandas as pd


def fold(text):
    """Case- and accent-insensitive form (Đ counts as D)."""
    if text is None or (isinstance(text, float) and pd.isna(text)):
        return None
    text = text.replace("Đ", "D").replace("đ", "d")
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).casefold()


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _reqs(t, kind):
    df = t["requests"]
    df = df[df["kind"] == kind].sort_values("seq")
    return [{k: _none(v) for k, v in row.items()} for row in df.to_dict("records")]


def accounts(t, kind):
    users = t["users"]
    names = {fold(u) for u in users["username"].dropna()}
    emails = {fold(e) for e in users["email"].dropna()}
    next_id = int(users["user_id"].max())
    out = {}
    for r in _reqs(t, kind):
        name, email = r["name"], r["email"]
        reason = None
        if kind == "add_user":
            if email is not None and not re.search(r"@.*\.", email, re.S):
                reason = "invalid_email"
            elif name is not None and re.search(r"[^A-Za-z0-9_]", name):
                reason = "invalid_username"
            elif name is None or email is None:
                reason = "missing_value"
        if reason is None:
            if name is not None and fold(name) in names:
                reason = "username_taken"
            elif email is not None and fold(email) in emails:
                reason = "email_taken"
            elif name is None or email is None:
                reason = "missing_value"
        if reason is None:
            next_id += 1
            names.add(fold(name))
            emails.add(fold(email))
            out[r["seq"]] = (True, None, next_id)
        else:
            out[r["seq"]] = (False, reason, None)
    return out


def likes(t, allow_self=False):
    authors = dict(zip(t["posts"]["post_id"], t["posts"]["user_id"]))
    users = set(t["users"]["user_id"])
    pairs = set(zip(t["likes"]["post_id"], t["likes"]["user_id"]))
    out = {}
    for r in _reqs(t, "like_post"):
        p, u = r["post_id"], r["user_id"]
        if p is None or p not in authors:
            reason = "post_not_found"
        elif u is None or u not in users:
            reason = "user_not_found"
        elif not allow_self and u == authors[p]:
            reason = "self_like"
        elif (p, u) in pairs:
            reason = "already_liked"
        else:
            reason = None
            pairs.add((p, u))
        out[r["seq"]] = (reason is None, reason)
    return out


def _edges(t):
    return set(zip(t["friends"]["user_id"], t["friends"]["friend_id"]))


def follows(t):
    users = set(t["users"]["user_id"])
    edges = _edges(t)
    out = {}
    for r in _reqs(t, "follow_user"):
        u, v = r["user_id"], r["target_id"]
        if u is None or u not in users:
            reason = "user_not_found"
        elif v is None or v not in users:
            reason = "target_not_found"
        elif u == v:
            reason = "self_follow"
        elif (u, v) in edges:
            reason = "already_following"
        else:
            reason = None
            edges.add((u, v))
        out[r["seq"]] = (reason is None, reason)
    return out


def friend_requests(t, unique):
    users = set(t["users"]["user_id"])
    edges = _edges(t)
    out = {}
    for r in _reqs(t, "send_unique_friend_request" if unique else "send_friend_request"):
        u, v = r["user_id"], r["target_id"]
        reason = None
        if not unique and u is not None and u == v:
            reason = "self_request"
        elif unique and ((u, v) in edges or (v, u) in edges):
            reason = "already_related"
        elif not unique and (u, v) in edges:
            reason = "already_requested"
        elif u is None or v is None or u not in users or v not in users:
            reason = "user_not_found"
        if reason is None:
            edges.add((u, v))
        out[r["seq"]] = (reason is None, reason)
    return out


def _pair_status(t):
    f = t["friends"].sort_values(["created_at", "status"], na_position="last")
    status = {}
    for row in f.itertuples():
        status.setdefault((row.user_id, row.friend_id), _none(row.status))
    return status


def accepts(t):
    status = _pair_status(t)
    out = {}
    for r in _reqs(t, "accept_friend_request"):
        u, v = r["user_id"], r["target_id"]
        if u is None or v is None or (v, u) not in status:
            reason = "request_not_found"
        elif (status[(v, u)] or "").lower() != "pending":
            reason = "not_pending"
        elif (status.get((u, v)) or "").lower() == "accepted":
            reason = "already_friends"
        else:
            reason = None
            status[(v, u)] = "accepted"
            status[(u, v)] = "accepted"
        out[r["seq"]] = (reason is None, reason)
    return out


def manage(t):
    f = t["friends"].sort_values(["user_id", "created_at"])
    edge = {}
    for row in f.itertuples():
        key = (min(row.user_id, row.friend_id), max(row.user_id, row.friend_id))
        edge.setdefault(key, _none(row.status))
    out = {}
    for r in _reqs(t, "manage_friendship"):
        u, v, action = r["user_id"], r["target_id"], r["action"]
        key = None if u is None or v is None else (min(u, v), max(u, v))
        if key is None or key not in edge:
            reason = "edge_not_found"
        elif action not in ("accept", "delete"):
            reason = "invalid_action"
        elif action == "accept" and (edge[key] or "").lower() != "pending":
            reason = "not_pending"
        else:
            reason = None
            if action == "delete":
                del edge[key]
            else:
                edge[key] = "accepted"
        out[r["seq"]] = (reason is None, reason)
    return out


def deletes(t):
    authors = dict(zip(t["posts"]["post_id"], t["posts"]["user_id"]))
    like_n = t["likes"].groupby("post_id").size().to_dict()
    comment_n = t["comments"].groupby("post_id").size().to_dict()
    out = {}
    for r in _reqs(t, "delete_post"):
        p, u = r["post_id"], r["user_id"]
        if p is None or p not in authors:
            out[r["seq"]] = (False, "post_not_found", 0, 0)
        elif u is None or u != authors[p]:
            out[r["seq"]] = (False, "not_owner", 0, 0)
        else:
            del authors[p]
            out[r["seq"]] = (True, None, like_n.get(p, 0), comment_n.get(p, 0))
    return out


def erase(t):
    users = set(t["users"]["user_id"])
    posts = t["posts"][["post_id", "user_id"]].copy()
    likes_df = t["likes"][["post_id", "user_id"]].copy()
    comments_df = t["comments"][["post_id", "user_id"]].copy()
    friends_df = t["friends"][["user_id", "friend_id"]].copy()
    out = {}
    for r in _reqs(t, "erase_user"):
        u = r["user_id"]
        if u is None or u not in users:
            out[r["seq"]] = (False, "user_not_found", 0, 0, 0, 0)
            continue
        users.discard(u)
        own = set(posts.loc[posts.user_id == u, "post_id"])
        drop_l = (likes_df.user_id == u) | likes_df.post_id.isin(own)
        drop_c = (comments_df.user_id == u) | comments_df.post_id.isin(own)
        drop_f = (friends_df.user_id == u) | (friends_df.friend_id == u)
        counts = (int((posts.user_id == u).sum()), int(drop_c.sum()), int(drop_l.sum()), int(drop_f.sum()))
        posts = posts[posts.user_id != u]
        likes_df, comments_df, friends_df = likes_df[~drop_l], comments_df[~drop_c], friends_df[~drop_f]
        out[r["seq"]] = (True, None, *counts)
    return out


def upserts(t):
    users = set(t["users"]["user_id"])
    out = {}
    for r in _reqs(t, "set_follow"):
        u, v, action = r["user_id"], r["target_id"], r["action"]
        if u is not None and u == v:
            reason = "self_follow"
        elif u is None or v is None or u not in users or v not in users:
            reason = "user_not_found"
        elif action is not None and action.lower() not in ("pending", "accepted"):
            reason = "invalid_status"
        else:
            reason = None
        out[r["seq"]] = (reason is None, reason)
    return out


def posts_with_ids(t, kind, rule="not_blank"):
    users = set(t["users"]["user_id"])
    next_id = int(t["posts"]["post_id"].max())
    out = {}
    for r in _reqs(t, kind):
        c, u = r["content"], r["user_id"]
        reason = None
        if kind == "create_post":
            if rule == "not_blank" and (c is None or c.strip(" ") == ""):
                reason = "content_empty"
            elif rule == "min_length" and c is not None and len(c) < 5:
                reason = "content_too_short"
            elif rule == "min_length" and c is None:
                reason = "missing_value"
            elif u is None or u not in users:
                reason = "user_not_found"
        else:
            if u is None or u not in users:
                reason = "user_not_found"
            elif c is None:
                reason = "missing_value"
        if reason is None:
            next_id += 1
            out[r["seq"]] = (True, None, next_id)
        else:
            out[r["seq"]] = (False, reason, None)
    return out


def accepted_friend_counts(t):
    f = t["friends"]
    f = f[(f["status"].str.lower() == "accepted") & (f["user_id"] != f["friend_id"])]
    friends = defaultdict(set)
    for row in f.itertuples():
        friends[row.user_id].add(row.friend_id)
        friends[row.friend_id].add(row.user_id)
    return {k: len(v) for k, v in friends.items()}


def comments(t):
    posts = set(t["posts"]["post_id"])
    users = set(t["users"]["user_id"])
    next_id = int(t["comments"]["comment_id"].max())
    out = {}
    for r in _reqs(t, "post_comment"):
        if r["post_id"] is None or r["post_id"] not in posts:
            reason = "post_not_found"
        elif r["user_id"] is None or r["user_id"] not in users:
            reason = "user_not_found"
        elif r["content"] is None:
            reason = "missing_value"
        else:
            reason = None
        if reason is None:
            next_id += 1
            out[r["seq"]] = (True, None, next_id)
        else:
            out[r["seq"]] = (False, reason, None)
    return out
