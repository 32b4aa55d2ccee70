"""Shop reports: customers, orders, products, staff.

Customers are the social network's users (``purchases.customer_id`` refers to
``users.user_id``). Each report is a function ``(spark, source, **params)``
returning a lazy DataFrame; ``source`` is a folder of Parquet tables or a
mapping of DataFrames.

Plan shape. Fact tables (purchases, purchase_lines) are aggregated to one row
per key *before* they meet a dimension, so the hot product and the celebrity
customer collapse in the map-side partial aggregate instead of skewing a join.
"Compare with the mean / maximum" is a scalar subquery (one small job), never
a join against a one-row table. Top-k uses ``orderBy().limit()``, which Spark
plans as a distributed top-k without a full sort.

Each report has a DuckDB statement over the same tables stating what it
returns; the test suite compares the two.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plaza.functions.clock import wall_clock
from plaza.functions.text import folded
from plaza.session import scratch_path
from plaza.sources.catalog import Source, open_tables
from plaza.sources.sinks import read_back, write_table

MONEY = "decimal(12,2)"
MONEY_SUM = "decimal(22,2)"
REVENUE = "decimal(33,2)"


def _completed(purchases: DataFrame) -> DataFrame:
    """Orders whose status is 'completed', any case."""
    return purchases.where(F.lower("status") == "completed")


def _spend_by_customer(purchases: DataFrame) -> DataFrame:
    """customer_id, order_count, total_spend (NULL when every amount is NULL)."""
    return purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("total_amount").alias("total_spend"),
        F.max("total_amount").alias("max_amount"),
    )


def _units_by_order(lines: DataFrame) -> DataFrame:
    return lines.groupBy("order_id").agg(F.sum("quantity").cast("bigint").alias("units"))


def _units_by_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))


# ---------------------------------------------------------------- orders and customers


def orders_with_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Every order of a known customer with its date, status, the customer's name and city."""
    t = open_tables(spark, source)
    users = t.users.select("user_id", "full_name", "hometown")
    return (
        t.purchases.select("order_id", "customer_id", "order_date", "status")
        .join(users, F.col("customer_id") == F.col("user_id"), "inner")
        .select("order_id", "order_date", "status", "full_name", "hometown")
    )


ORDERS_WITH_CUSTOMER_SQL = """
SELECT p.order_id, p.order_date, p.status, u.full_name, u.hometown
FROM purchases p JOIN users u ON p.customer_id = u.user_id
"""


def customer_order_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Orders per customer, every status, zero for customers who never ordered."""
    t = open_tables(spark, source)
    counts = t.purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    return (
        t.users.select("user_id", "full_name")
        .join(counts, F.col("user_id") == F.col("customer_id"), "left")
        .select("user_id", "full_name", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"))
    )


CUSTOMER_ORDER_COUNTS_SQL = """
SELECT u.user_id, u.full_name, CAST(count(p.order_id) AS BIGINT) AS order_count
FROM users u LEFT JOIN purchases p ON p.customer_id = u.user_id
GROUP BY u.user_id, u.full_name
"""


def repeat_customers(spark: SparkSession, source: Source, min_orders: int = 2) -> DataFrame:
    """Customers with at least ``min_orders`` orders of any status, with the count."""
    t = open_tables(spark, source)
    counts = (
        t.purchases.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .where(F.col("order_count") >= min_orders)
    )
    return (
        t.users.select("user_id", "full_name")
        .join(counts, F.col("user_id") == F.col("customer_id"), "inner")
        .select("user_id", "full_name", F.col("order_count").cast("bigint"))
    )


REPEAT_CUSTOMERS_SQL = """
SELECT u.user_id, u.full_name, CAST(count(*) AS BIGINT) AS order_count
FROM users u JOIN purchases p ON p.customer_id = u.user_id
GROUP BY u.user_id, u.full_name HAVING count(*) >= 2
"""


def customer_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Total spend per customer over all orders, 0.00 without orders, highest first."""
    t = open_tables(spark, source)
    spend = _spend_by_customer(t.purchases.select("customer_id", "total_amount"))
    return (
        t.users.select("user_id", "full_name")
        .join(spend, F.col("user_id") == F.col("customer_id"), "left")
        .select(
            "user_id",
            "full_name",
            F.coalesce("total_spend", F.lit(Decimal("0.00"))).cast(MONEY_SUM).alias("total_spend"),
        )
        .orderBy(F.desc("total_spend"), "user_id")
    )


CUSTOMER_SPEND_SQL = """
SELECT u.user_id, u.full_name,
       CAST(coalesce(sum(p.total_amount), 0) AS DECIMAL(22,2)) AS total_spend
FROM users u LEFT JOIN purchases p ON p.customer_id = u.user_id
GROUP BY u.user_id, u.full_name
ORDER BY total_spend DESC, u.user_id
"""


def buyer_spend_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Total spend of customers with at least one order, highest first, NULL totals last."""
    t = open_tables(spark, source)
    spend = _spend_by_customer(t.purchases.select("customer_id", "total_amount"))
    return (
        t.users.select("user_id", "full_name")
        .join(spend, F.col("user_id") == F.col("customer_id"), "inner")
        .select("user_id", "full_name", F.col("total_spend").cast(MONEY_SUM))
        .orderBy(F.desc_nulls_last("total_spend"), "user_id")
    )


BUYER_SPEND_RANKING_SQL = """
SELECT u.user_id, u.full_name, CAST(sum(p.total_amount) AS DECIMAL(22,2)) AS total_spend
FROM users u JOIN purchases p ON p.customer_id = u.user_id
GROUP BY u.user_id, u.full_name
ORDER BY total_spend DESC NULLS LAST, u.user_id
"""


def customer_largest_order(spark: SparkSession, source: Source) -> DataFrame:
    """Largest single order amount of each customer who ordered."""
    t = open_tables(spark, source)
    spend = _spend_by_customer(t.purchases.select("customer_id", "total_amount"))
    return (
        t.users.select("user_id", "full_name")
        .join(spend, F.col("user_id") == F.col("customer_id"), "inner")
        .select("user_id", "full_name", F.col("max_amount").cast(MONEY))
    )


CUSTOMER_LARGEST_ORDER_SQL = """
SELECT u.user_id, u.full_name, CAST(max(p.total_amount) AS DECIMAL(12,2)) AS max_amount
FROM users u JOIN purchases p ON p.customer_id = u.user_id
GROUP BY u.user_id, u.full_name
"""


def daily_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Revenue and count of completed orders per calendar day."""
    t = open_tables(spark, source)
    return (
        _completed(t.purchases)
        .groupBy(F.to_date("order_date").alias("order_day"))
        .agg(
            F.sum("total_amount").cast(MONEY_SUM).alias("revenue"),
            F.count(F.lit(1)).cast("bigint").alias("order_count"),
        )
    )


DAILY_SALES_SQL = """
SELECT CAST(order_date AS DATE) AS order_day,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS order_count
FROM purchases WHERE lower(status) = 'completed'
GROUP BY 1
"""


def high_revenue_days(spark: SparkSession, source: Source, over: Decimal | int = 10_000_000) -> DataFrame:
    """Days whose completed revenue is strictly above ``over``."""
    return daily_sales(spark, source).where(F.col("revenue") > F.lit(Decimal(over)))


HIGH_REVENUE_DAYS_SQL = f"""
SELECT * FROM ({DAILY_SALES_SQL}) d WHERE revenue > 10000000
"""


# ---------------------------------------------------------------- products


def _product_revenue(products: DataFrame, units: DataFrame, how: str) -> DataFrame:
    joined = products.select("product_id", "product_name", "price").join(units, "product_id", how)
    units_col = F.coalesce("units", F.lit(0)).cast("bigint")
    return joined.select(
        "product_id",
        "product_name",
        "price",
        units_col.alias("units"),
        (units_col * F.col("price")).cast(REVENUE).alias("revenue"),
    )


def _completed_lines(t) -> DataFrame:
    """Lines whose order exists and is completed."""
    done = _completed(t.purchases).select("order_id")
    return t.purchase_lines.join(done, "order_id", "left_semi")


def product_sales(spark: SparkSession, source: Source, completed_only: bool = False) -> DataFrame:
    """Units and revenue at today's list price per product, zero for unsold products.

    As the operational store's report was written, the status filter removed nothing, so by default
    every line counts, even lines of unknown orders; ``completed_only`` gives
    the intended report.
    """
    t = open_tables(spark, source)
    lines = _completed_lines(t) if completed_only else t.purchase_lines
    return _product_revenue(t.products, _units_by_product(lines), "left")


PRODUCT_SALES_SQL = """
SELECT pr.product_id, pr.product_name, pr.price,
       CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(l.quantity), 0) * pr.price AS DECIMAL(33,2)) AS revenue
FROM products pr LEFT JOIN purchase_lines l ON l.product_id = pr.product_id
GROUP BY pr.product_id, pr.product_name, pr.price
"""


def high_revenue_products(spark: SparkSession, source: Source, over: Decimal | int = 5_000_000) -> DataFrame:
    """Products whose completed revenue at the current price is strictly above ``over``."""
    t = open_tables(spark, source)
    units = _units_by_product(_completed_lines(t))
    return _product_revenue(t.products, units, "inner").where(F.col("revenue") > F.lit(Decimal(over)))


HIGH_REVENUE_PRODUCTS_SQL = """
SELECT * FROM (
  SELECT pr.product_id, pr.product_name, pr.price,
         CAST(sum(l.quantity) AS BIGINT) AS units,
         CAST(sum(l.quantity) * pr.price AS DECIMAL(33,2)) AS revenue
  FROM products pr
  JOIN purchase_lines l ON l.product_id = pr.product_id
  WHERE l.order_id IN (SELECT order_id FROM purchases WHERE lower(status) = 'completed')
  GROUP BY pr.product_id, pr.product_name, pr.price
) x WHERE revenue > 5000000
"""


def best_sellers(spark: SparkSession, source: Source, min_units: int = 10, k: int = 5) -> DataFrame:
    """Top ``k`` products by completed revenue among those with at least ``min_units`` units."""
    t = open_tables(spark, source)
    units = _units_by_product(_completed_lines(t))
    return (
        _product_revenue(t.products, units, "inner")
        .where(F.col("units") >= min_units)
        .select(
            "product_id",
            "product_name",
            "units",
            "revenue",
            F.round("price", 2).cast("decimal(13,2)").alias("mean_price"),
        )
        .orderBy(F.desc_nulls_last("revenue"), "product_id")
        .limit(k)
    )


BEST_SELLERS_SQL = """
SELECT pr.product_id, pr.product_name,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.quantity) * pr.price AS DECIMAL(33,2)) AS revenue,
       CAST(round(avg(pr.price), 2) AS DECIMAL(13,2)) AS mean_price
FROM products pr
JOIN purchase_lines l ON l.product_id = pr.product_id
WHERE l.order_id IN (SELECT order_id FROM purchases WHERE lower(status) = 'completed')
GROUP BY pr.product_id, pr.product_name, pr.price
HAVING sum(l.quantity) >= 10
ORDER BY revenue DESC NULLS LAST, pr.product_id
LIMIT 5
"""


def _mean_cents(total: str, count: str) -> Column:
    """``total / count`` rounded once to cents, halves away from zero, by whole-number division."""
    cents = f"CAST(abs({total}) * 100 AS BIGINT)"
    rounded = F.expr(f"(2 * {cents} + {count}) div (2 * {count})")
    return ((F.signum(F.col(total)).cast("int") * rounded).cast("decimal(18,0)") / 100).cast("decimal(13,2)")


def vip_customers(
    spark: SparkSession,
    source: Source,
    min_orders: int = 3,
    over: Decimal | int = 10_000_000,
) -> DataFrame:
    """Customers with at least ``min_orders`` completed orders and completed spend above ``over``.

    Returns the count, the total and the mean order value rounded to cents.
    Orders are filtered and pre-aggregated per customer before the join to
    users, so only one row per buyer crosses the shuffle.
    """
    t = open_tables(spark, source)
    stats = (
        _completed(t.purchases.select("customer_id", "status", "total_amount"))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("total_amount").alias("total_spend"),
            F.count("total_amount").alias("amounts"),
        )
        .where((F.col("order_count") >= min_orders) & (F.col("total_spend") > F.lit(Decimal(over))))
    )
    return (
        t.users.select("user_id", "full_name", "hometown")
        .join(stats, F.col("user_id") == F.col("customer_id"), "inner")
        .select(
            "user_id",
            "full_name",
            "hometown",
            F.col("order_count").cast("bigint"),
            F.col("total_spend").cast(MONEY_SUM),
            _mean_cents("total_spend", "amounts").alias("avg_amount"),
        )
        .orderBy(F.desc("total_spend"), "user_id")
    )


# The mean is worked out from integer cents so that rounding is exact
# (a floating-point mean can round a half cent the wrong way).
VIP_CUSTOMERS_SQL = """
WITH s AS (
  SELECT customer_id, count(*) AS order_count, sum(total_amount) AS total_spend,
         sum(CAST(round(total_amount * 100) AS HUGEINT)) AS cents,
         count(total_amount) AS n_amounts
  FROM purchases WHERE lower(status) = 'completed'
  GROUP BY customer_id
)
SELECT u.user_id, u.full_name, u.hometown,
       CAST(s.order_count AS BIGINT) AS order_count,
       CAST(s.total_spend AS DECIMAL(22,2)) AS total_spend,
       CAST(CAST(CASE WHEN s.cents >= 0 THEN (2 * s.cents + s.n_amounts) // (2 * s.n_amounts)
                      ELSE -((-2 * s.cents + s.n_amounts) // (2 * s.n_amounts)) END AS DECIMAL(38,0))
            / 100 AS DECIMAL(13,2)) AS avg_amount
FROM s JOIN users u ON u.user_id = s.customer_id
WHERE s.order_count >= 3 AND s.total_spend > 10000000
ORDER BY total_spend DESC, u.user_id
"""


def customers_with_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Customers who placed at least one order, each once."""
    t = open_tables(spark, source)
    buyers = t.purchases.select(F.col("customer_id").alias("user_id")).distinct()
    return t.users.select("user_id", "full_name").join(buyers, "user_id", "left_semi")


CUSTOMERS_WITH_ORDERS_SQL = """
SELECT user_id, full_name FROM users
WHERE user_id IN (SELECT customer_id FROM purchases)
"""


def customers_without_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Customers who never placed an order (an anti join: NULL keys cannot empty it)."""
    t = open_tables(spark, source)
    buyers = t.purchases.select(F.col("customer_id").alias("user_id")).distinct()
    return t.users.select("user_id", "full_name").join(buyers, "user_id", "left_anti")


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT user_id, full_name FROM users u
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = u.user_id)
"""


def products_sold(spark: SparkSession, source: Source) -> DataFrame:
    """Products on at least one order line, each once."""
    t = open_tables(spark, source)
    return t.products.select("product_id", "product_name", "price").join(
        t.purchase_lines.select("product_id").distinct(), "product_id", "left_semi"
    )


PRODUCTS_SOLD_SQL = """
SELECT product_id, product_name, price FROM products
WHERE product_id IN (SELECT product_id FROM purchase_lines)
"""


def _above_mean(df: DataFrame, amount: str) -> Column:
    """Whether ``amount`` is above the mean of its column; compares products, as a quotient would be rounded."""
    return F.col(amount) * df.select(F.count(amount)).scalar() > df.select(F.sum(amount)).scalar()


def orders_above_average(spark: SparkSession, source: Source) -> DataFrame:
    """Orders whose amount is strictly above the mean of all non-null amounts."""
    t = open_tables(spark, source)
    return t.purchases.where(_above_mean(t.purchases, "total_amount")).select("order_id", "customer_id", "total_amount")


ORDERS_ABOVE_AVERAGE_SQL = """
SELECT order_id, customer_id, total_amount FROM purchases
WHERE total_amount > (SELECT avg(total_amount) FROM purchases)
"""


def _customer_totals(t) -> DataFrame:
    return t.purchases.groupBy("customer_id").agg(F.sum("total_amount").cast(MONEY_SUM).alias("total_spend"))


def top_spenders(spark: SparkSession, source: Source) -> DataFrame:
    """The customer id or ids with the highest total spend, ties kept."""
    t = open_tables(spark, source)
    totals = _customer_totals(t)
    best = totals.select(F.max("total_spend")).scalar()
    return totals.where(F.col("total_spend") == best)


TOP_SPENDERS_SQL = """
WITH s AS (SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_spend
           FROM purchases GROUP BY customer_id)
SELECT customer_id, total_spend FROM s WHERE total_spend = (SELECT max(total_spend) FROM s)
"""


def above_average_spenders(spark: SparkSession, source: Source) -> DataFrame:
    """Customers whose total spend is above the mean of all buyers' totals."""
    t = open_tables(spark, source)
    totals = _customer_totals(t)
    return totals.where(_above_mean(totals, "total_spend"))


ABOVE_AVERAGE_SPENDERS_SQL = """
WITH s AS (SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_spend
           FROM purchases GROUP BY customer_id)
SELECT customer_id, total_spend FROM s WHERE total_spend > (SELECT avg(total_spend) FROM s)
"""


def product_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Products with a category, with price and category name."""
    t = open_tables(spark, source)
    return t.products.where(F.col("category_id").isNotNull()).select(
        "product_id", "product_name", "price", "category_id", "category_name"
    )


PRODUCT_CATALOG_SQL = """
SELECT product_id, product_name, price, category_id, category_name
FROM products WHERE category_id IS NOT NULL
"""


def order_quantities(spark: SparkSession, source: Source) -> DataFrame:
    """Total units on each known order that has lines."""
    t = open_tables(spark, source)
    return (
        t.purchases.select("order_id", "order_date")
        .join(_units_by_order(t.purchase_lines), "order_id", "inner")
        .select("order_id", "order_date", "units")
    )


ORDER_QUANTITIES_SQL = """
SELECT p.order_id, p.order_date, CAST(sum(l.quantity) AS BIGINT) AS units
FROM purchases p JOIN purchase_lines l ON l.order_id = p.order_id
GROUP BY p.order_id, p.order_date
"""


def largest_orders(spark: SparkSession, source: Source) -> DataFrame:
    """The order or orders with the most units, ties kept."""
    quantities = order_quantities(spark, source).select("order_id", "units")
    most = quantities.select(F.max("units")).scalar()
    return quantities.where(F.col("units") == most)


LARGEST_ORDERS_SQL = f"""
WITH q AS ({ORDER_QUANTITIES_SQL})
SELECT order_id, units FROM q WHERE units = (SELECT max(units) FROM q)
"""


def category_price_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Mean, lowest and highest price and product count per category with products."""
    t = open_tables(spark, source)
    return (
        t.products.where(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(
            F.min("category_name").alias("category_name"),
            F.avg("price").cast("decimal(16,6)").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count(F.lit(1)).cast("bigint").alias("product_count"),
        )
        .orderBy(F.desc_nulls_last("avg_price"), "category_id")
    )


CATEGORY_PRICE_STATS_SQL = """
SELECT category_id, min(category_name) AS category_name,
       CAST(round(sum(price) / count(price), 6) AS DECIMAL(16,6)) AS avg_price,
       min(price) AS min_price, max(price) AS max_price,
       CAST(count(*) AS BIGINT) AS product_count
FROM products WHERE category_id IS NOT NULL
GROUP BY category_id
ORDER BY avg_price DESC NULLS LAST, category_id
"""


def products_above_average(spark: SparkSession, source: Source) -> DataFrame:
    """Products priced strictly above the mean price."""
    t = open_tables(spark, source)
    return t.products.where(_above_mean(t.products, "price")).select("product_id", "product_name", "price")


PRODUCTS_ABOVE_AVERAGE_SQL = """
SELECT product_id, product_name, price FROM products
WHERE price > (SELECT avg(price) FROM products)
"""


def priciest_products(spark: SparkSession, source: Source) -> DataFrame:
    """Every product at the highest price."""
    t = open_tables(spark, source)
    top = t.products.select(F.max("price")).scalar()
    return t.products.where(F.col("price") == top).select("product_id", "product_name", "price")


PRICIEST_PRODUCTS_SQL = """
SELECT product_id, product_name, price FROM products
WHERE price = (SELECT max(price) FROM products)
"""


def top_category_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Distinct customer names (ignoring case and accents) that bought in the priciest category.

    The priciest category is the one with the highest mean product price,
    the smallest id on a tie. Orders of every status count.
    """
    t = open_tables(spark, source)
    top = (
        t.products.where(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.sum(F.col("price") * 100).cast("bigint").alias("cents"), F.count("price").alias("prices"))
        # Whole cents first, then what is left of the division: no two different means tie.
        .withColumn("part", F.expr("CAST(cents % prices AS DECIMAL(18,0)) / CAST(prices AS DECIMAL(18,0))"))
        .orderBy(F.expr("cents div prices").desc_nulls_last(), F.desc_nulls_last("part"), "category_id")
        .limit(1)
        .select("category_id")
    )
    in_category = t.products.select("product_id", "category_id").join(top, "category_id", "left_semi")
    lines = t.purchase_lines.select("order_id", "product_id").join(in_category, "product_id", "left_semi")
    orders = t.purchases.select("order_id", F.col("customer_id").alias("user_id")).join(lines.select("order_id").distinct(), "order_id", "left_semi")
    buyers = t.users.select("user_id", "full_name").join(orders.select("user_id").distinct(), "user_id", "left_semi")
    return buyers.groupBy(folded("full_name").alias("name_key")).agg(
        F.min("full_name").alias("customer_name")
    ).select("customer_name")


# One spelling per group of names equal ignoring case and accents: the smallest.
TOP_CATEGORY_BUYERS_SQL = """
WITH top AS (
  SELECT category_id FROM products WHERE category_id IS NOT NULL
  GROUP BY category_id ORDER BY avg(price) DESC NULLS LAST, category_id LIMIT 1
), buyers AS (
  SELECT u.full_name FROM users u
  WHERE u.user_id IN (
    SELECT p.customer_id FROM purchases p
    WHERE p.order_id IN (
      SELECT l.order_id FROM purchase_lines l
      WHERE l.product_id IN (SELECT product_id FROM products WHERE category_id IN (SELECT category_id FROM top))))
)
SELECT min(full_name) AS customer_name FROM buyers
GROUP BY lower(strip_accents(replace(replace(full_name, 'Đ', 'D'), 'đ', 'd')))
"""


def customer_units(spark: SparkSession, source: Source) -> DataFrame:
    """Units bought per customer (by id, shown with the name), most first."""
    t = open_tables(spark, source)
    per_order = _units_by_order(t.purchase_lines)
    per_customer = (
        t.purchases.select("order_id", "customer_id")
        .join(per_order, "order_id", "inner")
        .groupBy("customer_id")
        .agg(F.sum("units").cast("bigint").alias("units"))
    )
    return (
        t.users.select("user_id", "full_name")
        .join(per_customer, F.col("user_id") == F.col("customer_id"), "inner")
        .select("user_id", "full_name", "units")
        .orderBy(F.desc("units"), "user_id")
    )


CUSTOMER_UNITS_SQL = """
SELECT u.user_id, u.full_name, CAST(sum(l.quantity) AS BIGINT) AS units
FROM users u JOIN purchases p ON p.customer_id = u.user_id
JOIN purchase_lines l ON l.order_id = p.order_id
GROUP BY u.user_id, u.full_name
ORDER BY units DESC, u.user_id
"""


def order_list(spark: SparkSession, source: Source) -> DataFrame:
    """Orders with customer name, employee name, stored total and date, newest first."""
    t = open_tables(spark, source)
    users = t.users.select("user_id", F.col("full_name").alias("customer_name"))
    staff = t.staff.select(F.col("employee_id").alias("staff_id"), "employee_name")
    return (
        t.purchases.join(users, F.col("customer_id") == F.col("user_id"), "inner")
        .join(staff, F.col("employee_id") == F.col("staff_id"), "inner")
        .select("order_id", "customer_name", "employee_name", "total_amount", "order_date")
        .orderBy(F.desc("order_date"), "order_id")
    )


ORDER_LIST_SQL = """
SELECT p.order_id, u.full_name AS customer_name, s.employee_name, p.total_amount, p.order_date
FROM purchases p JOIN users u ON p.customer_id = u.user_id
JOIN staff s ON p.employee_id = s.employee_id
ORDER BY p.order_date DESC, p.order_id
"""


def _year_range(as_of: dt.date) -> tuple[dt.datetime, dt.datetime]:
    return dt.datetime(as_of.year, 1, 1), dt.datetime(as_of.year + 1, 1, 1)


def employee_revenue(
    spark: SparkSession,
    source: Source,
    as_of: dt.date = dt.date(2025, 6, 30),
    keep_idle: bool = False,
) -> DataFrame:
    """Order totals per employee for the calendar year of ``as_of``.

    The year test is a half-open range on ``order_date`` so that it reaches
    the Parquet scan as a pushed filter. As the operational store's report was written, employees
    without orders that year drop out; ``keep_idle`` keeps them with 0.00.
    """
    t = open_tables(spark, source)
    start, end = _year_range(as_of)
    revenue = (
        t.purchases.where((F.col("order_date") >= wall_clock(start)) & (F.col("order_date") < wall_clock(end)))
        .groupBy("employee_id")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    return t.staff.select("employee_id", "employee_name").join(
        revenue, "employee_id", "left" if keep_idle else "inner"
    ).select(
        "employee_id",
        "employee_name",
        F.coalesce("revenue", F.lit(Decimal("0.00"))).cast(MONEY_SUM).alias("revenue"),
    )


EMPLOYEE_REVENUE_SQL = """
SELECT s.employee_id, s.employee_name,
       CAST(coalesce(sum(p.total_amount), 0) AS DECIMAL(22,2)) AS revenue
FROM staff s JOIN purchases p ON p.employee_id = s.employee_id
WHERE p.order_date >= TIMESTAMP '2025-01-01 00:00:00' AND p.order_date < TIMESTAMP '2026-01-01 00:00:00'
GROUP BY s.employee_id, s.employee_name
"""


def hot_products(
    spark: SparkSession,
    source: Source,
    as_of: dt.date = dt.date(2025, 6, 15),
    over: int = 100,
    same_year: bool = False,
) -> DataFrame:
    """Products with more than ``over`` units ordered in the month of ``as_of``, most first.

    As the operational store's report was written, the month number matches in any year;
    ``same_year`` restricts it to the year of ``as_of`` (a pushed range filter).
    """
    t = open_tables(spark, source)
    orders = t.purchases.select("order_id", "order_date")
    if same_year:
        start = dt.datetime(as_of.year, as_of.month, 1)
        end = dt.datetime(as_of.year + (as_of.month == 12), as_of.month % 12 + 1, 1)
        orders = orders.where(
            (F.col("order_date") >= wall_clock(start)) & (F.col("order_date") < wall_clock(end))
        )
    else:
        orders = orders.where(F.month("order_date") == as_of.month)
    lines = t.purchase_lines.select("order_id", "product_id", "quantity").join(orders, "order_id", "left_semi")
    units = _units_by_product(lines).where(F.col("units") > over)
    return (
        t.products.select("product_id", "product_name")
        .join(units, "product_id", "inner")
        .orderBy(F.desc("units"), "product_id")
    )


HOT_PRODUCTS_SQL = """
SELECT pr.product_id, pr.product_name, CAST(sum(l.quantity) AS BIGINT) AS units
FROM products pr JOIN purchase_lines l ON l.product_id = pr.product_id
WHERE l.order_id IN (SELECT order_id FROM purchases WHERE month(order_date) = 6)
GROUP BY pr.product_id, pr.product_name
HAVING sum(l.quantity) > 100
ORDER BY units DESC, pr.product_id
"""


def order_line_products(spark: SparkSession, source: Source) -> DataFrame:
    """Order lines of known products with the product name, largest quantity first."""
    t = open_tables(spark, source)
    names = t.products.groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    return (
        t.purchase_lines.join(names, "product_id")
        .select("line_id", "order_id", "product_id", "product_name", "quantity", "unit_price")
        .orderBy(F.desc("quantity"), "line_id")
    )


ORDER_LINE_PRODUCTS_SQL = """
SELECT l.line_id, l.order_id, l.product_id, pr.product_name, l.quantity, l.unit_price
FROM purchase_lines l JOIN products pr ON pr.product_id = l.product_id
ORDER BY l.quantity DESC, l.line_id
"""


def order_lines(spark: SparkSession, source: Source, order_ids: DataFrame | list[int] | None = None) -> DataFrame:
    """The lines of a set of orders; by default the orders named by order-line requests."""
    t = open_tables(spark, source)
    if order_ids is None:
        wanted = t.requests.where(F.col("kind") == "add_order_line").select("order_id")
    elif isinstance(order_ids, DataFrame):
        wanted = order_ids.select("order_id")
    else:
        wanted = spark.createDataFrame([(int(i),) for i in order_ids], "order_id bigint")
    return t.purchase_lines.join(wanted.where(F.col("order_id").isNotNull()), "order_id", "left_semi").select(
        "line_id", "order_id", "product_id", "quantity", "unit_price"
    )


ORDER_LINES_SQL = """
SELECT line_id, order_id, product_id, quantity, unit_price FROM purchase_lines
WHERE order_id IN (SELECT order_id FROM requests WHERE kind = 'add_order_line' AND order_id IS NOT NULL)
"""


def product_page(spark: SparkSession, source: Source, limit: int = 5, offset: int = 2) -> DataFrame:
    """Rows ``offset+1`` to ``offset+limit`` of the products sorted by price, highest first.

    Only the first ``offset + limit`` rows are kept by a distributed top-k; the
    position is numbered on that bounded result.
    """
    t = open_tables(spark, source)
    order = [F.desc_nulls_last("price"), F.asc_nulls_last("product_id")]
    head = t.products.select("product_id", "product_name", "price").orderBy(*order).limit(offset + limit)
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.where(F.col("position") > offset).orderBy("position")


PRODUCT_PAGE_SQL = """
SELECT product_id, product_name, price,
       CAST(row_number() OVER (ORDER BY price DESC NULLS LAST, product_id ASC NULLS LAST) AS BIGINT) AS position
FROM products
ORDER BY position
LIMIT 5 OFFSET 2
"""


def update_product(
    spark: SparkSession,
    source: Source,
    product_id: int = 1,
    product_name: str = "Updated product",
    price: Decimal = Decimal("199.00"),
    output: str | None = None,
) -> DataFrame:
    """Set one product's name and price; every other row and value stays.

    The changed table is written to ``output``, a new path (by default in the scratch folder), and read back.
    """
    t = open_tables(spark, source)
    hit = F.coalesce(F.col("product_id") == F.lit(product_id), F.lit(False))
    changed = t.products.withColumns(
        {
            "product_name": F.when(hit, F.lit(product_name)).otherwise(F.col("product_name")),
            "price": F.when(hit, F.lit(price).cast(MONEY)).otherwise(F.col("price")),
        }
    ).select("product_id", "product_name", "category_id", "category_name", "price", "stock")
    output = output or scratch_path(spark, "update-product")
    return read_back(changed, write_table(changed, output))


UPDATE_PRODUCT_SQL = """
SELECT product_id,
       CASE WHEN product_id = 1 THEN 'Updated product' ELSE product_name END AS product_name,
       category_id, category_name,
       CASE WHEN product_id = 1 THEN CAST(199.00 AS DECIMAL(12,2)) ELSE price END AS price,
       stock
FROM products
"""


def customer_retention(spark: SparkSession, source: Source) -> DataFrame:
    """For buyers by the month of their first order: how many ordered in each later month.

    Orders shrink to one row per customer and month before anything else, so a
    customer's rows are at most as many as there are months.
    """
    t = open_tables(spark, source)
    month = F.trunc("order_date", "month")
    active = t.purchases.select("customer_id", month.alias("_month")).dropna().distinct()
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    after = F.months_between("_month", "cohort_month").cast("int")
    counts = active.withColumn("cohort_month", first).groupBy("cohort_month", after.alias("months_after")).agg(F.count(F.lit(1)).alias("active"))
    # One row per pair of months: small, whatever the number of orders.
    size = F.max(F.when(F.col("months_after") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_after", size.alias("customers"), "active")


CUSTOMER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM purchases),
c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS customers FROM c GROUP BY cohort)
SELECT c.cohort AS cohort_month, CAST(date_diff('month', c.cohort, m.month) AS INTEGER) AS months_after, any_value(s.customers), count(*)
FROM m JOIN c ON c.customer_id = m.customer_id JOIN s ON s.cohort = c.cohort GROUP BY c.cohort, m.month
"""


def bought_together(spark: SparkSession, source: Source, k: int = 5) -> DataFrame:
    """For each product the ``k`` others that were most often in the same order, ties to the smaller id.

    Lines shrink to one row per order and product, and each pair is counted
    once, from the smaller id; the two directions part only after counting.
    """
    t = open_tables(spark, source)
    names = t.products.select("product_id", "product_name")
    bought = t.purchase_lines.select("order_id", "product_id").distinct().join(names.select("product_id"), "product_id", "left_semi")
    other = bought.select("order_id", F.col("product_id").alias("other_id"))
    pairs = bought.join(other, "order_id").where("product_id < other_id").groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("orders"))
    both = F.array(F.struct("product_id", "other_id"), F.struct(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id")))
    every = pairs.select(F.explode(both).alias("_p"), "orders").select("_p.*", "orders")
    best = Window.partitionBy("product_id").orderBy(F.desc("orders"), "other_id")
    top = every.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    named = names.select(F.col("product_id").alias("other_id"), F.col("product_name").alias("other_name"))
    return top.join(named, "other_id").select("product_id", "position", "other_id", "other_name", "orders")


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM purchase_lines WHERE product_id IN (SELECT product_id FROM products)),
c AS (SELECT a.product_id, o.product_id AS other_id, count(*) AS orders FROM b a JOIN b o ON o.order_id = a.order_id AND o.product_id <> a.product_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, other_id) AS position FROM c)
SELECT r.product_id, CAST(position AS INTEGER), other_id, p.product_name, orders FROM r JOIN products p ON p.product_id = r.other_id WHERE position <= 5
"""
