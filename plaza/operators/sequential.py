"""Set-based equivalents of applying requests one at a time in ``seq`` order.

Stored procedures checked each request against the tables as earlier requests
left them. Most guards do not depend on earlier requests at all; the ones that
do fall into a few shapes, each solved here with joins, grouped minima and
running sums instead of a loop over rows:

* **first wins per key** - the earliest valid request of a key is accepted and
  every later one sees it (one like per pair, one edge per pair, ...);
* **two keys** - a request reserves two keys at once (username and email);
  solved by rounds that accept requests earliest on both keys;
* **capacity** - a request takes part of a per-key budget and a refused one
  takes nothing (stock); solved by rounds of distributed running sums.

Every round is a distributed job whose result is stored in the session's shared
scratch folder and read from there by the next, so a long fixpoint stays cheap
to plan and an executor loss recomputes one round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plaza.operators.ids import default_buckets, with_bucket
from plaza.session import settle


def first_in_group(df: DataFrame, keys: Sequence[str], order: str = "seq", flag: str = "is_first") -> DataFrame:
    """Add ``flag``: true for the row with the smallest ``order`` in its group of ``keys``.

    The minimum is a grouped aggregate (partial per task) joined back, so a
    hot key is reduced before the shuffle rather than sorted in one task.
    """
    firsts = df.groupBy(*keys).agg(F.min(order).alias("_first"))
    return df.join(firsts, list(keys), "left").withColumn(flag, F.col(order) == F.col("_first")).drop("_first")


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column | str,
    out: str,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same keys with ``order`` up to this row.

    Rows of one key are split into ranges of ``order`` (chunks) that are
    summed in parallel; a per-key prefix over the small table of chunk totals
    (at most ``buckets`` rows per key) gives each chunk its offset. A key
    holding a third of all rows is spread over every chunk.
    """
    return _sum_in_chunks(with_bucket(df, order, buckets or default_buckets(df), "_chunk"), keys, order, value, out).drop("_chunk")


def _sum_in_chunks(df: DataFrame, keys: Sequence[str], order: str, value: Column | str, out: str) -> DataFrame:
    """The running sum of rows whose ``_chunk`` grows with ``order``."""
    d = df.withColumn("_v", F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit(0)))
    within = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_within", F.sum("_v").over(within))
    totals = d.groupBy(*keys, "_chunk").agg(F.sum("_v").alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_chunk", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    return (
        d.join(offsets, [*keys, "_chunk"], "inner")
        .withColumn(out, F.col("_offset") + F.col("_within"))
        .drop("_v", "_within", "_offset")
    )


def accept_on_two_keys(candidates: DataFrame, key_a: str, key_b: str, order: str = "seq") -> DataFrame:
    """Requests accepted when each reserves both keys and an earlier accepted request blocks later ones.

    ``candidates`` holds only requests that pass every order-independent guard
    (non-null keys). A request is accepted exactly when no earlier *accepted*
    request shares either key. Each round accepts every remaining request that
    is the earliest on both of its keys (nothing earlier can still block it),
    then drops the requests those block. Returns the accepted rows.

    Keys can be as many as requests, so joins on them deal out both sides; the
    size of the stored rounds' files would let Spark send far larger tables
    through the driver.
    """
    rows = candidates.select(order, key_a, key_b)
    count_a = rows.groupBy(key_a).agg(F.count(F.lit(1)).alias("_na"))
    count_b = rows.groupBy(key_b).agg(F.count(F.lit(1)).alias("_nb"))
    counted = settle(rows.join(count_a.hint("merge"), key_a).join(count_b.hint("merge"), key_b), "counted-requests")
    # A request alone on both keys can neither be blocked nor block anyone.
    alone = counted.where((F.col("_na") == 1) & (F.col("_nb") == 1)).select(order, key_a, key_b)
    remaining = counted.where((F.col("_na") > 1) | (F.col("_nb") > 1)).select(order, key_a, key_b)
    parts: list[DataFrame] = [alone]
    # Each round decides at least the earliest request that is left, so the loop ends.
    while not remaining.isEmpty():
        first_a = remaining.groupBy(key_a).agg(F.min(order).alias("_fa"))
        first_b = remaining.groupBy(key_b).agg(F.min(order).alias("_fb"))
        winner = (F.col(order) == F.col("_fa")) & (F.col(order) == F.col("_fb"))
        flagged = remaining.join(first_a.hint("merge"), key_a).join(first_b.hint("merge"), key_b).withColumn("_win", winner)
        won_a = flagged.where("_win").select(key_a).withColumn("_ba", F.lit(True))
        won_b = flagged.where("_win").select(key_b).withColumn("_bb", F.lit(True))
        # One materialised table per round: winners, and the rest with whether a winner blocks them.
        decided = settle(
            flagged.join(won_a.hint("merge"), key_a, "left").join(won_b.hint("merge"), key_b, "left").select(
                order, key_a, key_b, "_win", (F.col("_ba").isNotNull() | F.col("_bb").isNotNull()).alias("_blocked")
            ),
            "decided-requests",
        )
        parts.append(decided.where("_win").select(order, key_a, key_b))
        remaining = decided.where(~F.col("_blocked")).select(order, key_a, key_b)
    accepted = parts[0]
    for part in parts[1:]:
        accepted = accepted.unionByName(part)
    return accepted


def fold_capacity(lines: DataFrame, key: str, order: str, qty: str, start: str) -> DataFrame:
    """Accept each line whose quantity fits in what is left of its key's budget; a refused line takes nothing.

    ``lines`` carries the key, a unique ``order``, a positive ``qty`` and the
    key's starting budget in ``start``. Returns ``(order, accepted)``.

    Keys whose whole demand fits are accepted outright. The others go through
    distributed rounds: lines larger than the budget left are refused (it only
    shrinks); a running sum split over many tasks accepts the prefix that fits;
    the first line past it is refused and the budget shrinks by the prefix; the
    lines after it make the next round. The refused line's quantity is too
    large from then on, so a key takes no more rounds than it has different
    quantities.
    """
    rows = lines.select(key, F.col(order).alias("_order"), F.col(qty).cast("bigint").alias("_qty"), F.col(start).cast("bigint").alias("_left"))
    demand = rows.groupBy(key).agg(F.sum("_qty").alias("_demand"))
    judged = rows.join(demand, key).withColumn("_fits", F.col("_demand") <= F.col("_left")).drop("_demand")
    judged = with_bucket(judged, "_order", default_buckets(lines), "_chunk")
    decided = [judged.where("_fits").select("_order", F.lit(True).alias("_ok"))]
    pending = judged.where(~F.col("_fits")).drop("_fits")
    while not pending.isEmpty():
        fits = F.col("_qty") <= F.col("_left")
        summed = _sum_in_chunks(pending, [key], "_order", F.when(fits, F.col("_qty")), "_cum")
        # The first line past the budget, and what the lines before it take.
        over = summed.where(fits & (F.col("_cum") > F.col("_left")))
        stops = over.groupBy(key).agg(F.min(F.struct("_order", (F.col("_cum") - F.col("_qty")).alias("used"))).alias("_stop"))
        before = F.col("_stop").isNull() | (F.col("_order") < F.col("_stop._order"))
        ok = F.when(~fits | (F.col("_order") == F.col("_stop._order")), False).when(before, True)
        left = F.col("_left") - F.coalesce("_stop.used", F.lit(0))
        done = settle(summed.join(stops, key, "left").select(key, "_order", "_qty", "_chunk", left.alias("_left"), ok.alias("_ok")), "decided-lines")
        decided.append(done.where("_ok IS NOT NULL").select("_order", "_ok"))
        pending = done.where("_ok IS NULL").drop("_ok")
    out = decided[0]
    for part in decided[1:]:
        out = out.unionByName(part)
    return out.select(F.col("_order").alias(order), F.col("_ok").alias("accepted"))
