"""Jobs over several tables at once: references that hold, and orders that pass whole or not at all."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plaza.operators.references import References, blockers, flag_lost, parents_first
from plaza.session import cut_lineage, scratch_path
from plaza.sources.catalog import REFERENCES, Source, column_names, open_tables
from plaza.sources.sinks import read_back, write_tables

ORDER_STATUSES = ("pending", "completed", "cancelled")


def sweep(stored: Mapping[str, DataFrame], kept: dict[str, DataFrame], references: References, output: str, orphans: bool) -> dict[str, Counter]:
    """Write the tables of ``references`` without rows that hang on removed ones, and without ``orphans`` if asked.

    ``kept`` says what is left of tables that have already lost rows. Tables
    are taken parents first, so one pass is enough; where references run in a
    circle, passes go on until one removes nothing. Returns the rows read,
    kept, orphaned and cascaded of each table, counted while writing.
    """
    order, circle = parents_first(references)
    totals: dict[str, Counter] = {name: Counter() for name in order}
    while True:
        removed = 0
        for name in order:
            seen, flag = Observation(), lambda c: F.count(F.when(c, 1))
            orphan = F.col("_orphan") & F.lit(orphans)
            judged = flag_lost(kept[name], references[name], stored, kept).observe(
                seen, F.count(F.lit(1)).alias("read"), flag(orphan).alias("orphans"), flag(F.col("_cascaded") & ~orphan).alias("cascaded")
            )
            rows = judged.where(~orphan & ~F.col("_cascaded")).select(*stored[name].columns)
            kept[name] = read_back(rows, write_tables({name: rows}, output)[name])
            found = Counter(seen.get)
            lost = found["orphans"] + found["cascaded"]
            found["read"] -= totals[name]["kept"]
            found["kept"] = found["read"] - lost
            totals[name].update(found)
            removed += lost
        if not (circle and removed):
            return totals


def remove_orphans(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Every table without the rows that refer to missing ones, nor those that depended on them.

    Writes the nine referring tables to ``output``, replacing what is there, or
    else to the scratch folder. Returns for each how many rows were read, lost
    to a missing row (``orphans``) or to a removed one (``cascaded``), and kept.
    """
    t = open_tables(spark, source)
    stored = {name: t[name] for name in {*REFERENCES, *(parent for refs in REFERENCES.values() for _, parent, _ in refs)}}
    totals = sweep(stored, dict(stored), REFERENCES, output or scratch_path(spark, "without-orphans"), orphans=True)
    report = [(name, n["read"], n["orphans"], n["cascaded"], n["kept"]) for name, n in totals.items()]
    return spark.createDataFrame(report, "table_name string, rows_read bigint, orphans bigint, cascaded bigint, rows_kept bigint")


def delete_rows(spark: SparkSession, source: Source, table: str, ids: Sequence[int], restrict: bool = False, output: str | None = None) -> DataFrame:
    """Delete rows by id with everything that hangs on them, in every table; with ``restrict`` only if nothing does.

    Writes the changed tables to ``output`` or else to the scratch folder.
    Returns (table_name, column_name, n): the rows deleted of each table
    (column NULL), or the references that block the deletion.
    """
    t = open_tables(spark, source)
    key = column_names(table)[0]
    named = F.col(key).isin([int(i) for i in ids])
    if restrict:
        blocked = cut_lineage(blockers({name: t[name] for name in REFERENCES}, REFERENCES, table, t[table].where(named)).groupBy("table_name", "column_name").agg(F.sum("n").alias("n")))
        if not blocked.isEmpty():
            return blocked
    output = output or scratch_path(spark, "delete-rows")
    rest = t[table].where(~named | F.col(key).isNull())
    kept = {table: read_back(rest, write_tables({table: rest}, output)[table])}
    hanging = {table}
    for name in parents_first(REFERENCES)[0]:
        hanging |= {name} if any(parent in hanging for _, parent, _ in REFERENCES[name]) else set()
    below = {name: tuple(r for r in REFERENCES[name] if r[1] in hanging) for name in REFERENCES if name in hanging - {table}}
    stored = {name: t[name] for name in hanging}
    totals = sweep(stored, stored | kept, below, output, orphans=False) if below else {}
    report = [(table, None, t[table].where(named).count()), *((name, None, n["cascaded"]) for name, n in totals.items())]
    return spark.createDataFrame(report, "table_name string, column_name string, n bigint")


REMOVE_ORPHANS_SQL = """
WITH p AS (SELECT *, user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) AS o FROM posts),
b AS (
  SELECT *, coalesce(customer_id NOT IN (SELECT user_id FROM users), false) OR coalesce(employee_id NOT IN (SELECT employee_id FROM staff), false) AS o
  FROM purchases
), r AS (
  SELECT 'posts' AS table_name, o, false AS c FROM p
  UNION ALL SELECT 'purchases', o, false FROM b
  UNION ALL SELECT 'comments', coalesce(user_id NOT IN (SELECT user_id FROM users), false) OR coalesce(post_id NOT IN (SELECT post_id FROM posts), false),
    coalesce(post_id IN (SELECT post_id FROM p WHERE o), false) FROM comments
  UNION ALL SELECT 'likes', coalesce(user_id NOT IN (SELECT user_id FROM users), false) OR coalesce(post_id NOT IN (SELECT post_id FROM posts), false),
    coalesce(post_id IN (SELECT post_id FROM p WHERE o), false) FROM likes
  UNION ALL SELECT 'friends', coalesce(user_id NOT IN (SELECT user_id FROM users), false) OR coalesce(friend_id NOT IN (SELECT user_id FROM users), false), false FROM friends
  UNION ALL SELECT 'messages', coalesce(sender_id NOT IN (SELECT user_id FROM users), false) OR coalesce(receiver_id NOT IN (SELECT user_id FROM users), false), false FROM messages
  UNION ALL SELECT 'purchase_lines', coalesce(order_id NOT IN (SELECT order_id FROM purchases), false) OR coalesce(product_id NOT IN (SELECT product_id FROM products), false),
    coalesce(order_id IN (SELECT order_id FROM b WHERE o), false) FROM purchase_lines
  UNION ALL SELECT 'enrollment', coalesce(student_id NOT IN (SELECT student_id FROM student), false) OR coalesce(course_id NOT IN (SELECT course_id FROM course), false), false FROM enrollment
  UNION ALL SELECT 'result', coalesce(student_id NOT IN (SELECT student_id FROM student), false) OR coalesce(course_id NOT IN (SELECT course_id FROM course), false), false FROM result
)
SELECT table_name, count(*), count(*) FILTER (WHERE o), count(*) FILTER (WHERE c AND NOT o), count(*) FILTER (WHERE NOT o AND NOT c) FROM r GROUP BY table_name
"""


def unit_verdicts(marked: Mapping[str, DataFrame], unit: str) -> DataFrame:
    """(unit, <table>_rows for each table, bad_rows, accepted) for units whose rows lie in several tables, marked by ``_bad``.

    One bad row in any table refuses its unit. Rows are counted per table and
    unit before anything travels, however many a unit has.
    """
    rows = None
    for name, df in marked.items():
        part = df.select(unit, F.lit(name).alias("_table"), F.coalesce("_bad", F.lit(True)).cast("int").alias("_bad"))
        rows = part if rows is None else rows.unionByName(part)
    sizes = [F.count(F.when(F.col("_table") == name, 1)).alias(f"{name}_rows") for name in marked]
    return rows.groupBy(unit).agg(*sizes, F.sum("_bad").alias("bad_rows")).withColumn("accepted", F.col("bad_rows") == 0)


def release_units(marked: Mapping[str, DataFrame], unit: str, output: str) -> DataFrame:
    """Write the rows of accepted units to their tables and all others to ``<table>_quarantine``, every table in one commit.

    Until that commit the tables at ``output`` stay as they were. Returns the verdicts.
    """
    verdicts = cut_lineage(unit_verdicts(marked, unit))
    passed = verdicts.where("accepted").select(F.col(unit).alias("_unit"), F.lit(True).alias("_passed"))
    frames = {}
    for name, df in marked.items():
        dealt = df.drop("_bad").join(passed, F.col(unit).eqNullSafe(F.col("_unit")), "left").drop("_unit")
        frames[name] = dealt.where("_passed").drop("_passed")
        frames[f"{name}_quarantine"] = dealt.where(F.col("_passed").isNull()).drop("_passed")
    write_tables(frames, output, together=True)
    return verdicts


def gate_shop_orders(spark: SparkSession, source: Source, output: str | None = None) -> DataFrame:
    """Shop orders released with all their lines or not at all.

    An order row is bad if its customer or employee is unknown or its status
    isn't one of three, a line if its order or product is unknown or its
    quantity isn't above 0. One bad row holds back the whole order in both
    tables. Returns each order's lines, bad rows and verdict.
    """
    t = open_tables(spark, source)

    def unknown(rows: DataFrame, *refs: tuple[str, str, str]) -> tuple[DataFrame, Column]:
        bad = F.lit(False)
        for n, (column, parent, key) in enumerate(refs):
            known = t[parent].select(F.col(key).alias(f"_k{n}")).distinct()
            rows = rows.join(known, F.col(column) == F.col(f"_k{n}"), "left")
            bad = bad | F.col(f"_k{n}").isNull()
        return rows, bad

    orders, bad = unknown(t.purchases, *REFERENCES["purchases"])
    orders = orders.select(*t.purchases.columns, (bad | ~F.coalesce(F.lower("status").isin(*ORDER_STATUSES), F.lit(False))).alias("_bad"))
    lines, bad = unknown(t.purchase_lines, *REFERENCES["purchase_lines"])
    lines = lines.select(*t.purchase_lines.columns, (bad | ~F.coalesce(F.col("quantity") > 0, F.lit(False))).alias("_bad"))
    verdicts = release_units({"purchases": orders, "purchase_lines": lines}, "order_id", output or scratch_path(spark, "released-orders"))
    return verdicts.select("order_id", F.col("purchase_lines_rows").alias("line_count"), "bad_rows", "accepted")


GATE_SHOP_ORDERS_SQL = """
WITH r AS (
  SELECT order_id, 0 AS line,
         customer_id NOT IN (SELECT user_id FROM users) OR employee_id NOT IN (SELECT employee_id FROM staff)
         OR lower(status) NOT IN ('pending', 'completed', 'cancelled') AS bad
  FROM purchases
  UNION ALL
  SELECT order_id, 1,
         order_id NOT IN (SELECT order_id FROM purchases) OR product_id NOT IN (SELECT product_id FROM products) OR NOT quantity > 0
  FROM purchase_lines
)
SELECT order_id, CAST(sum(line) AS BIGINT), count(*) FILTER (WHERE coalesce(bad, true)), count(*) FILTER (WHERE coalesce(bad, true)) = 0
FROM r GROUP BY order_id
"""
