"""Results that rounding, a limit on rounds or a kind of address once got wrong."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from plaza.operators.sequential import accept_on_two_keys
from plaza.plans import retail


def _orders(spark, amounts):
    rows = spark.createDataFrame([(i, 1, "completed", a) for i, a in enumerate(amounts)], "order_id bigint, customer_id bigint, status string, total_amount decimal(12,2)")
    users = spark.createDataFrame([(1, "A", "B")], "user_id bigint, full_name string, hometown string")
    return {"purchases": rows, "users": users}


def test_amounts_just_above_the_mean(spark):
    tables = _orders(spark, [Decimal("100.00")] * 29_999 + [Decimal("99.99")])
    assert retail.orders_above_average(spark, tables).count() == 29_999


def test_mean_is_rounded_once(spark):
    tables = _orders(spark, [Decimal("50.00")] + [Decimal("0.00")] * 10_000)
    assert retail.vip_customers(spark, tables, over=0).first()["avg_amount"] == Decimal("0.00")
    tables = _orders(spark, [Decimal("0.01"), Decimal("0.00"), Decimal("0.02"), Decimal("0.03")])
    assert retail.vip_customers(spark, tables, over=0).first()["avg_amount"] == Decimal("0.02")


def test_long_chain_of_clashing_requests(spark):
    rows = [(i, f"n{i // 2}", f"m{(i + 1) // 2}") for i in range(14)]
    df = spark.createDataFrame(rows, "seq bigint, name string, mail string")
    names, mails, wanted = set(), set(), []
    for seq, name, mail in rows:
        if name not in names and mail not in mails:
            names.add(name)
            mails.add(mail)
            wanted.append(seq)
    assert sorted(r["seq"] for r in accept_on_two_keys(df, "name", "mail").collect()) == wanted


def test_a_long_chain_on_two_keys(spark):
    # Each request shares one key with the one before, so each round decides only two of them.
    df = spark.createDataFrame([(i, i // 2, (i + 1) // 2) for i in range(24)], "seq long, name long, mail long")
    assert sorted(r["seq"] for r in accept_on_two_keys(df, "name", "mail").collect()) == list(range(0, 24, 2))
