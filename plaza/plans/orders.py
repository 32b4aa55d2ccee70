"""Shop request jobs: new employees, new order lines with stock control, stock reservation.

Each job reads a request table and returns one outcome row per request
``(seq, accepted, reason, ...)``; the result equals applying the requests one
at a time in ``seq`` order. The changed tables are written to ``output``, a
new folder (by default in the scratch folder). New ids continue from the largest existing id, gap-free over
accepted requests in ``seq`` order (bucketed numbering, no single task).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.operators.ids import number_by_key
from plaza.operators.sequential import fold_capacity, running_sum
from plaza.session import cut_lineage, scratch_path
from plaza.sources.catalog import Source, open_tables
from plaza.sources.sinks import write_tables


def requests_of(t, kind: str) -> DataFrame:
    """Requests of one kind (the kind must match exactly)."""
    return t.requests.where(F.col("kind") == kind)


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check (a check is a condition that is TRUE when it fails)."""
    expr = None
    for failed, reason in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def flag_known(df: DataFrame, column: str, ids: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: whether ``df[column]`` appears among ``ids`` (a one-column frame).

    The id table is first cut to the ids that ``df`` asks about (a semi join
    against the few requested values), so a large table is scanned and
    filtered, never shuffled whole.
    """
    asked = df.select(column).where(F.col(column).isNotNull())
    known = ids.select(F.col(ids.columns[0]).alias(column)).join(asked, column, "left_semi").distinct()
    return df.join(known.withColumn(flag, F.lit(True)), column, "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )


def outcomes(df: DataFrame, *extra: str) -> DataFrame:
    return df.select("seq", F.col("reason").isNull().alias("accepted"), "reason", *extra)


def next_ids(accepted: DataFrame, existing: DataFrame, id_col: str, name: str) -> DataFrame:
    """Number accepted requests by seq, starting after the largest existing id."""
    start = F.coalesce(existing.select(F.max(id_col)).scalar(), F.lit(0)) + F.lit(1)
    return number_by_key(accepted, "seq", start, name)


# ---------------------------------------------------------------- employees


def add_employees(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Add employees (name, position, amount = salary) with revenue 0 and return their ids."""
    t = open_tables(spark, source)
    reqs = cut_lineage(
        requests_of(t, "add_employee").withColumn(
            "reason",
            first_reason(
                (F.col("name").isNull() | F.col("position").isNull() | F.col("amount").isNull(), "missing_value"),
            ),
        )
    )
    ok = next_ids(reqs.where(F.col("reason").isNull()).select("seq"), t.staff, "employee_id", "employee_id")
    result = outcomes(reqs.join(ok, "seq", "left"), "employee_id")
    output = output or scratch_path(spark, "add-employees")
    new_staff = reqs.join(ok, "seq", "inner").select(
        "employee_id",
        F.col("name").alias("employee_name"),
        "position",
        F.col("amount").alias("salary"),
        F.lit(Decimal("0.00")).cast("decimal(12,2)").alias("revenue"),
    )
    write_tables({"staff": t.staff.unionByName(new_staff)}, output)
    return result


# ---------------------------------------------------------------- order lines


def _line_checks(t, reqs: DataFrame) -> DataFrame:
    reqs = flag_known(reqs, "order_id", t.purchases.select("order_id"), "_order_ok")
    reqs = flag_known(reqs, "product_id", t.products.select("product_id"), "_product_ok")
    return reqs.withColumn(
        "own_error",
        first_reason(
            (~F.col("_order_ok"), "order_not_found"),
            (F.col("quantity").isNull() | (F.col("quantity") <= 0), "invalid_quantity"),
            (~F.col("_product_ok"), "product_not_found"),
        ),
    )


def _stock_of(t, wanted: DataFrame | None = None) -> DataFrame:
    products = t.products if wanted is None else t.products.join(wanted, "product_id", "left_semi")
    return products.groupBy("product_id").agg(F.min("stock").alias("stock"))


def add_order_lines(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Apply order-line requests in seq order with order, quantity, product, price and stock checks.

    A refused line takes no stock, so with stock 10 the lines 7, 5, 3 give
    accepted, refused, accepted. The stock check is the capacity fold; every
    other guard is independent of order. Accepted lines get new line ids and
    raise their order's total by quantity times unit price.
    """
    t = open_tables(spark, source)
    reqs = _line_checks(t, requests_of(t, "add_order_line"))
    reqs = reqs.withColumn(
        "own_error", F.coalesce("own_error", F.when(F.col("amount").isNull(), F.lit("missing_value")))
    )
    asked = reqs.where(F.col("own_error").isNull()).select("product_id")
    candidates = reqs.where(F.col("own_error").isNull()).join(_stock_of(t, asked), "product_id", "inner")
    fitted = fold_capacity(candidates, "product_id", "seq", "quantity", "stock")
    decided = cut_lineage(
        reqs.join(fitted, "seq", "left").withColumn(
            "reason",
            F.coalesce("own_error", F.when(~F.col("accepted"), F.lit("insufficient_stock"))),
        )
    )
    ok = next_ids(decided.where(F.col("reason").isNull()).select("seq"), t.purchase_lines, "line_id", "line_id")
    result = outcomes(decided.drop("accepted").join(ok, "seq", "left"), "line_id")
    output = output or scratch_path(spark, "add-order-lines")
    new_lines = decided.join(ok, "seq", "inner").select(
        "line_id", "order_id", "product_id", "quantity", F.col("amount").alias("unit_price")
    )
    taken = new_lines.groupBy("product_id").agg(F.sum("quantity").alias("_taken"))
    products = t.products.join(taken, "product_id", "left").withColumn(
        "stock", F.col("stock") - F.coalesce("_taken", F.lit(0))
    ).select(*t.products.columns)
    added = new_lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("_added"))
    purchases = t.purchases.join(added, "order_id", "left").withColumn(
        "total_amount",
        (F.col("total_amount") + F.coalesce("_added", F.lit(0))).cast("decimal(12,2)"),
    ).select(*t.purchases.columns)
    write_tables(
        {"purchase_lines": t.purchase_lines.unionByName(new_lines), "products": products, "purchases": purchases},
        output,
    )
    return result


def gate_order_lines(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Validate order-line requests per order as one unit: one bad line rejects its whole order.

    Stock is not considered. Requests without an order id are units of one.
    """
    t = open_tables(spark, source)
    reqs = _line_checks(t, requests_of(t, "add_order_line"))
    unit = F.coalesce(F.col("order_id").cast("string"), F.concat(F.lit("seq:"), F.col("seq").cast("string")))
    reqs = reqs.withColumn("_unit", unit)
    bad_units = reqs.where(F.col("own_error").isNotNull()).select("_unit").distinct().withColumn("_bad", F.lit(True))
    gated = reqs.join(bad_units, "_unit", "left").withColumn(
        "reason", F.coalesce("own_error", F.when(F.col("_bad"), F.lit("unit_rejected")))
    )
    result = gated.select("seq", "order_id", F.col("reason").isNull().alias("accepted"), "reason")
    output = output or scratch_path(spark, "gate-order-lines")
    lines = gated.where(F.col("reason").isNull()).select(
        "seq", "order_id", "product_id", "quantity", F.col("amount").alias("unit_price")
    )
    write_tables({"accepted_lines": lines}, output)
    return result


# ---------------------------------------------------------------- stock reservation


def reserve_stock(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Reserve stock for every order line in line_id order per product.

    Refuses unknown products, quantities that are null or not positive, and
    lines larger than the stock left; a refused line takes nothing. Returns
    the stock left after each line (a running sum of accepted quantities).
    The products table with the stock left is written as well.
    """
    t = open_tables(spark, source)
    lines = t.purchase_lines.select("line_id", "product_id", "quantity")
    lines = lines.join(_stock_of(t), "product_id", "left")
    lines = lines.withColumn(
        "own_error",
        first_reason(
            (F.col("stock").isNull(), "product_not_found"),
            (F.col("quantity").isNull() | (F.col("quantity") <= 0), "invalid_quantity"),
        ),
    )
    fitted = fold_capacity(lines.where(F.col("own_error").isNull()), "product_id", "line_id", "quantity", "stock")
    decided = cut_lineage(
        lines.join(fitted, "line_id", "left").withColumn(
            "reason", F.coalesce("own_error", F.when(~F.col("accepted"), F.lit("insufficient_stock")))
        )
    )
    taken = F.when(F.col("reason").isNull(), F.col("quantity")).otherwise(F.lit(0))
    known = running_sum(decided.where(F.col("stock").isNotNull()), ["product_id"], "line_id", taken, "_taken")
    known = known.withColumn("stock_after", (F.col("stock") - F.col("_taken")).cast("bigint"))
    unknown = decided.where(F.col("stock").isNull()).withColumn("stock_after", F.lit(None).cast("bigint"))
    cols = ["line_id", "product_id", F.col("reason").isNull().alias("accepted"), "reason", "stock_after"]
    result = known.select(*cols).unionByName(unknown.select(*cols))
    output = output or scratch_path(spark, "reserve-stock")
    used = decided.where(F.col("reason").isNull()).groupBy("product_id").agg(F.sum("quantity").alias("_used"))
    products = t.products.join(used, "product_id", "left").withColumn(
        "stock", F.col("stock") - F.coalesce("_used", F.lit(0))
    ).select(*t.products.columns)
    write_tables({"products": products}, output)
    return result
