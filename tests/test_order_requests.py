"""New employees and order lines: outcomes worked out by hand, and the tables that the jobs write."""

from __future__ import annotations

from decimal import Decimal

from plaza.plans import orders
from plaza.sources.catalog import open_tables, read_table

REQUEST = "seq bigint, kind string, name string, position string, amount decimal(12,2), order_id bigint, product_id bigint, quantity int"


def with_requests(spark, source, rows, **tables):
    """The tables of a folder with made-up requests in place of its own, and other tables by name."""
    t = open_tables(spark, source)
    asked = spark.createDataFrame(rows, REQUEST)
    requests = t.requests.limit(0).unionByName(asked, allowMissingColumns=True).select(*t.requests.columns)
    return t.with_tables(requests=requests, **tables)


def outcomes(df):
    return [tuple(r) for r in df.orderBy("seq").collect()]


def employees(seq, name, position, amount, kind="add_employee"):
    return (seq, kind, name, position, amount and Decimal(amount), None, None, None)


def line(seq, order, product, quantity):
    return (seq, "add_order_line", None, None, Decimal("5.00"), order, product, quantity)


def staff(spark, source, *ids):
    rows = [(i, "Lan", "clerk", Decimal("900.00"), Decimal("70.00")) for i in ids]
    table = spark.createDataFrame(rows, "employee_id bigint, employee_name string, position string, salary decimal(12,2), revenue decimal(12,2)")
    return open_tables(spark, source).staff.limit(0).unionByName(table)


def test_employees_are_numbered_without_gaps(spark, sf0001, tmp_path):
    asked = [
        employees(30, "Minh", "driver", "0.00"),
        employees(10, "Ana", "clerk", "800.00"),
        employees(20, None, "clerk", "800.00"),
        employees(40, "Ana", "clerk", None),
        employees(50, "Bo", None, "1.00"),
        employees(60, "Ana", "clerk", "800.00"),
        employees(70, "Eve", "clerk", "1.00", kind="add_user"),
    ]
    source = with_requests(spark, sf0001, asked, staff=staff(spark, sf0001, 4, 9))
    missing = (False, "missing_value", None)
    assert outcomes(orders.add_employees(spark, source, str(tmp_path))) == [
        (10, True, None, 10), (20, *missing), (30, True, None, 11), (40, *missing), (50, *missing), (60, True, None, 12),
    ]
    stored = {r.employee_id: (r.employee_name, r.salary, r.revenue) for r in read_table(spark, str(tmp_path), "staff").collect()}
    old, none = ("Lan", Decimal("900.00"), Decimal("70.00")), Decimal("0.00")
    assert stored == {4: old, 9: old, 10: ("Ana", Decimal("800.00"), none), 11: ("Minh", none, none), 12: ("Ana", Decimal("800.00"), none)}


def test_the_first_employee_is_number_one(spark, sf0001, tmp_path):
    source = with_requests(spark, sf0001, [employees(5, "Ana", "clerk", "1.00")], staff=staff(spark, sf0001, 1).limit(0))
    assert outcomes(orders.add_employees(spark, source, str(tmp_path))) == [(5, True, None, 1)]


def test_one_bad_line_rejects_its_order(spark, sf0001, tmp_path):
    t = open_tables(spark, sf0001)
    a, b, c = [r.order_id for r in t.purchases.select("order_id").distinct().orderBy("order_id").limit(3).collect()]
    product = t.products.where("product_id is not null").first().product_id
    asked = [
        line(1, a, product, 10**6), line(2, a, product, 1),
        line(3, b, product, 1), line(4, b, product, 0), line(5, b, -1, None),
        line(6, c, -1, 2), line(7, c, product, 2),
        line(8, None, product, 1), line(9, None, product, -1), line(10, -7, None, None),
    ]
    found = outcomes(orders.gate_order_lines(spark, with_requests(spark, sf0001, asked), str(tmp_path)))
    assert found == [
        (1, a, True, None), (2, a, True, None),
        (3, b, False, "unit_rejected"), (4, b, False, "invalid_quantity"), (5, b, False, "invalid_quantity"),
        (6, c, False, "product_not_found"), (7, c, False, "unit_rejected"),
        (8, None, False, "order_not_found"), (9, None, False, "order_not_found"), (10, -7, False, "order_not_found"),
    ]
    written = spark.read.parquet(str(tmp_path / "accepted_lines.parquet")).collect()
    assert sorted((r.seq, r.order_id, r.quantity) for r in written) == [(1, a, 10**6), (2, a, 1)]


def test_no_requests_no_outcomes(spark, sf0001, tmp_path):
    source = with_requests(spark, sf0001, [])
    assert outcomes(orders.gate_order_lines(spark, source, str(tmp_path / "lines"))) == []
    assert outcomes(orders.add_employees(spark, source, str(tmp_path / "staff"))) == []
