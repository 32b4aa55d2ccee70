"""Exact search for the largest inner products, in buckets of vectors of similar length.

A product is the two lengths times a cosine. So within a bucket, whose longest
vector is known, a query needs a certain cosine to beat the products it has
already. Where no cosine is enough, the bucket is passed over (length
pruning); where the needed one is high, candidates whose largest query
coordinates do not fit it are passed over (coordinate pruning). The products
of all others are computed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plaza.llm.common import read, settle
from plaza.llm.vectors import matrix, usable

BUCKET_ROWS = 4_000
BLOCK_QUERIES = 2_000
# Above this cosine, looking at single coordinates first costs less than all products.
SELECTIVE = 0.8
FOCUS = 4


def fitting(query: np.ndarray, candidates: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors can have the ``cosine`` with a unit query, judged by the query's largest coordinates."""
    fits = np.ones(len(candidates), bool)
    for f in np.argsort(-np.abs(query))[:FOCUS]:
        middle, spread = query[f] * cosine, np.sqrt(max(0.0, (1 - cosine**2) * (1 - query[f] ** 2)))
        # An axis that is itself within the cosine leaves its end of the range open.
        low = middle - spread if query[f] > -cosine else -1.0
        high = middle + spread if query[f] < cosine else 1.0
        fits &= (candidates[:, f] >= low - 1e-9) & (candidates[:, f] <= high + 1e-9)
    return fits


def best_in_bucket(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` largest products of each query with rows of one bucket, if they reach the query's ``floor``."""
    q, x, ids = matrix(queries["vector"]), matrix(rows["vector"]), rows["vec_id"].to_numpy("int64")
    width = max(q.shape[1], x.shape[1])
    q, x = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (q, x))
    order = np.argsort(ids, kind="stable")
    x, ids = x[order], ids[order]
    lengths, sizes = np.linalg.norm(q, axis=1), np.linalg.norm(x, axis=1)
    longest = sizes.max(initial=0)
    units = x / np.maximum(sizes, 1e-300)[:, None]
    floors = queries["floor"].fillna(-np.inf).to_numpy("float64")
    needed = np.full(len(q), -1.0)
    np.divide(floors, lengths * longest, out=needed, where=(lengths * longest > 0) & (floors > 0))
    out = []
    whole = np.flatnonzero(needed < SELECTIVE)
    products = {}
    for start in range(0, len(whole), 256):
        block = whole[start : start + 256]
        products = dict(zip(block.tolist(), q[block] @ x.T))
        out += [best(queries["vec_id"].iloc[i], ids, products[i], floors[i], k) for i in block.tolist()]
    for i in np.flatnonzero((needed >= SELECTIVE) & (needed <= 1 + 1e-9)).tolist():
        maybe = np.flatnonzero(fitting(q[i] / lengths[i], units, min(1.0, needed[i])))
        out.append(best(queries["vec_id"].iloc[i], ids[maybe], x[maybe] @ q[i], floors[i], k))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def best(query: int, ids: np.ndarray, scores: np.ndarray, floor: float, k: int) -> pd.DataFrame:
    """The ``k`` highest scores that reach ``floor``, without the query's own row; ``ids`` ascend, so ties go to smaller ones."""
    there = np.flatnonzero((ids != query) & (scores >= floor))
    if len(there) > k:
        there = there[scores[there] >= -np.partition(-scores[there], k - 1)[k - 1]]
    top = there[np.argsort(-scores[there], kind="stable")][:k]
    return pd.DataFrame({"query_id": query, "vec_id": ids[top], "score": scores[top].astype("int64")})


def in_ranges(rows: DataFrame, value: str, ranges: int, name: str) -> tuple[DataFrame, list[float]]:
    """``rows`` with a range number that grows with ``value``, about as many in each, and the values between ranges.

    Rows whose value is itself such a cut are dealt over the ranges beside it by a hash of their id.
    """
    cuts = rows.approxQuantile(value, [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []

    @F.pandas_udf("int")
    def place(values: pd.Series, draw: pd.Series) -> pd.Series:
        low, high = np.searchsorted(cuts, values, "left"), np.searchsorted(cuts, values, "right")
        return pd.Series(low + draw.to_numpy() % (high - low + 1), dtype="int32")

    return rows.withColumn(name, place(value, F.shiftrightunsigned(F.xxhash64("vec_id"), 1))), cuts


def top_products(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` rows with the largest inner products.

    ``rows`` and ``queries`` have ``vec_id`` and ``vector`` (whole numbers as
    doubles, products below 2**53). The row with a query's own id is no
    candidate; ties go to the smaller id. Queries and rows meet in blocks of
    bounded size, however many rows have one length.
    """
    n, asked = rows.count(), queries.count()
    buckets, blocks = 1 + n // BUCKET_ROWS, 1 + asked // BLOCK_QUERIES
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    measured, cuts = in_ranges(rows.select("vec_id", "vector", length.alias("length")), "length", buckets, "bucket")
    dealt = settle(measured.select("vec_id", "vector", "bucket"), "buckets")
    asking = queries.select("vec_id", "vector", length.alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))

    def search(found: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        return best_in_bucket(found, part, k) if len(found) and len(part) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def meet(asking: DataFrame, part: DataFrame, first: list[int], last: int) -> DataFrame:
        """Queries of each block with the buckets from its ``first`` to the ``last``; other pairs are never made."""
        start = F.get(F.lit(first), F.col("block"))
        every = asking.where(start <= last).withColumn("bucket", F.explode(F.sequence(start, F.lit(last))))
        reached = F.filter(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: F.get(F.lit(first), b) <= F.col("bucket"))
        many = part.withColumn("block", F.explode(reached))
        pair = every.groupBy("block", "bucket").cogroup(many.groupBy("block", "bucket"))
        return pair.applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    # The longest vectors come first: their products are the floor for all other buckets.
    top_bucket = dealt.where(F.col("bucket") == buckets - 1)
    longest = settle(meet(asking.withColumn("floor", F.lit(None).cast("double")), top_bucket, [buckets - 1] * blocks, buckets - 1), "longest")
    found = longest
    if buckets > 1:
        floors = longest.groupBy("query_id").agg(F.min("score").cast("double").alias("floor"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
        floored = asking.drop("block").join(floors.select(F.col("query_id").alias("vec_id"), "floor"), "vec_id", "left")
        # How long a vector must be to reach a query's floor at all. Queries with similar needs share a block.
        need = F.when((F.col("floor") > 0) & (F.col("length") > 0), F.col("floor") / F.col("length")).otherwise(0.0)
        floored = settle(in_ranges(floored.withColumn("need", need), "need", blocks, "block")[0], "floored")
        least = {row["block"]: row["need"] for row in floored.groupBy("block").agg(F.min("need").alias("need")).toLocalIterator()}
        first = [int(np.searchsorted(cuts, least.get(b, 0.0) * (1 - 1e-9))) for b in range(blocks)]
        found = found.unionByName(meet(floored, dealt.where(F.col("bucket") < buckets - 1), first, buckets - 2))
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th of all ``embeddings`` the five others with the largest product of components in 256ths.

    Vectors that are null or hold null or non-finite components take no part;
    of repeated rows one does.
    """
    rows = read(spark, folder, "embeddings").where(usable("embedding") & F.col("vec_id").isNotNull())
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    rows = settle(rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("vector")).distinct(), "vectors")
    return top_products(rows, rows.where(F.col("vec_id") % 50 == 0))
