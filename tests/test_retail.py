"""Shop reports: hand-worked small cases (the SQL statements are checked in test_sql_statements)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from plaza.plans import retail

def _shop(spark):
    # Made-up customers, orders and products for these tests; no real people or shops.
    users = spark.createDataFrame(
        [(1, "An", "Hà Nội"), (2, "Bình", None), (3, "Chi", "Huế")],
        "user_id bigint, full_name string, hometown string",
    )
    purchases = spark.createDataFrame(
        [
            (10, 1, 1, dt.datetime(2025, 5, 1, 9), "Completed", Decimal("100.00")),
            (11, 1, 1, dt.datetime(2025, 5, 1, 18), "completed", Decimal("200.00")),
            (12, 1, 2, dt.datetime(2025, 5, 2), "COMPLETED", None),
            (13, 2, 2, dt.datetime(2024, 6, 2), "pending", Decimal("300.00")),
            (14, 9, 2, dt.datetime(2025, 6, 3), "completed", Decimal("5.00")),
        ],
        "order_id bigint, customer_id bigint, employee_id bigint, order_date timestamp_ntz, "
        "status string, total_amount decimal(12,2)",
    )
    products = spark.createDataFrame(
        [(1, "Pen", 1, "Office", Decimal("2.00"), 10), (2, "Desk", 2, "Home", Decimal("50.00"), 1),
         (3, "Lamp", 2, "Home", Decimal("50.00"), 0)],
        "product_id bigint, product_name string, category_id bigint, category_name string, "
        "price decimal(12,2), stock bigint",
    )
    lines = spark.createDataFrame(
        [(1, 10, 1, 7, Decimal("1.00")), (2, 11, 1, 5, Decimal("1.00")), (3, 13, 2, 1, Decimal("1.00")),
         (4, 99, 1, 3, Decimal("1.00")), (5, 13, 1, -1, Decimal("1.00"))],
        "line_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(12,2)",
    )
    staff = spark.createDataFrame(
        [(1, "Lan", "clerk", Decimal("1.00"), Decimal("0.00")), (2, "Minh", "clerk", Decimal("1.00"), Decimal("0.00")),
         (3, "Idle", "clerk", Decimal("1.00"), Decimal("0.00"))],
        "employee_id bigint, employee_name string, position string, salary decimal(12,2), revenue decimal(12,2)",
    )
    return {"users": users, "purchases": purchases, "products": products, "purchase_lines": lines, "staff": staff}


def test_vip_threshold_and_mean(spark):
    t = _shop(spark)
    rows = retail.vip_customers(spark, t, min_orders=3, over=250).collect()
    assert [(r.user_id, r.order_count, r.total_spend, r.avg_amount) for r in rows] == [
        (1, 3, Decimal("300.00"), Decimal("150.00"))
    ]
    assert retail.vip_customers(spark, t, min_orders=3, over=300).count() == 0


def test_spend_zero_and_null(spark):
    t = _shop(spark)
    spend = {r.user_id: r.total_spend for r in retail.customer_spend(spark, t).collect()}
    assert spend == {1: Decimal("300.00"), 2: Decimal("300.00"), 3: Decimal("0.00")}
    assert retail.customers_without_orders(spark, t).collect()[0].user_id == 3


def test_product_sales_flag(spark):
    t = _shop(spark)
    written = {r.product_id: r.units for r in retail.product_sales(spark, t).collect()}
    assert written == {1: 14, 2: 1, 3: 0}
    done = {r.product_id: r.units for r in retail.product_sales(spark, t, completed_only=True).collect()}
    assert done == {1: 12, 2: 0, 3: 0}


def test_ties_kept_and_arg_max_one(spark):
    t = _shop(spark)
    assert sorted(r.product_id for r in retail.priciest_products(spark, t).collect()) == [2, 3]
    tops = sorted(r.customer_id for r in retail.top_spenders(spark, t).collect())
    assert tops == [1, 2]
    names = [r.customer_name for r in retail.top_category_buyers(spark, t).collect()]
    assert names == ["Bình"]


def test_employee_revenue_idle_flag(spark):
    t = _shop(spark)
    busy = {r.employee_id: r.revenue for r in retail.employee_revenue(spark, t, as_of=dt.date(2025, 1, 1)).collect()}
    assert busy == {1: Decimal("300.00"), 2: Decimal("5.00")}
    every = {r.employee_id: r.revenue for r in retail.employee_revenue(spark, t, as_of=dt.date(2025, 1, 1), keep_idle=True).collect()}
    assert every[3] == Decimal("0.00")


def test_hot_products_month_any_year(spark):
    t = _shop(spark)
    rows = retail.hot_products(spark, t, as_of=dt.date(2025, 6, 1), over=0).collect()
    assert [(r.product_id, r.units) for r in rows] == [(2, 1)]
    assert retail.hot_products(spark, t, as_of=dt.date(2025, 6, 1), over=0, same_year=True).count() == 0


def test_product_page_positions(spark):
    t = _shop(spark)
    rows = retail.product_page(spark, t, limit=2, offset=1).collect()
    assert [(r.product_id, r.position) for r in rows] == [(3, 2), (1, 3)]


def test_update_product_writes_new_table(spark, tmp_path):
    t = _shop(spark)
    out = str(tmp_path / "products.parquet")
    rows = retail.update_product(spark, t, product_id=2, product_name="Table", price=Decimal("60.00"), output=out).collect()
    by_id = {r.product_id: (r.product_name, r.price) for r in rows}
    assert by_id == {1: ("Pen", Decimal("2.00")), 2: ("Table", Decimal("60.00")), 3: ("Lamp", Decimal("50.00"))}
