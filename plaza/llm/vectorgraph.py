"""Near-duplicate vectors, found by walking a graph of neighbours.

Vectors are dealt into clusters that overlap at their borders. In each part of
a cluster a flat graph links every vector to a few near ones in different
directions (robust pruning); the lists of a vector from all its parts are
united. A search starts at the part's medoid, goes to ever nearer vectors, and
once it is within range spreads to all that are in range too. Each pair found
is verified in double precision. An audit compares some vectors with all
others; if too few links are found, the clusters overlap more.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.llm.common import read, settle
from plaza.llm.graph import connected_components
from plaza.llm.vectors import matrix, usable

CLUSTER_ROWS = 1_000
MOST_CLUSTERS = 2_000
PART_ROWS = 2_000
AUDITED = 200
RECALL = 0.98
DEGREE = 24
NEAREST, RANDOM = 40, 24
ALPHA = 1.2
BEAM = 16
# Walks compute in single precision; what they find is verified in double.
SLACK = 1e-4


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pruned_graph(x: np.ndarray) -> np.ndarray:
    """For each unit vector up to ``DEGREE`` neighbours (else -1), none much nearer to another neighbour than to it."""
    n = len(x)
    draw = np.random.default_rng(n)
    graph = np.full((n, DEGREE), -1)
    for start in range(0, n, 256):
        rows = np.arange(start, min(n, start + 256))
        close = x[rows] @ x.T
        close[np.arange(len(rows)), rows] = -2
        near = np.argpartition(-close, min(NEAREST, n - 1) - 1, axis=1)[:, :NEAREST] if n > 1 else np.zeros((len(rows), 0), "int64")
        pool = np.concatenate([near, draw.integers(0, n, (len(rows), RANDOM))], 1)
        far = 1 - np.take_along_axis(close, pool, 1)
        far[pool == rows[:, None]] = np.inf
        vectors = x[pool]
        for slot in range(DEGREE):
            best = far.argmin(1)
            open_ = np.isfinite(far[np.arange(len(rows)), best])
            if not open_.any():
                break
            chosen = pool[np.arange(len(rows)), best]
            graph[rows[open_], slot] = chosen[open_]
            between = 1 - (vectors @ x[chosen][:, :, None])[:, :, 0]
            far[(ALPHA * between <= far) | (pool == chosen[:, None])] = np.inf
    return graph


def search(x: np.ndarray, graph: list[np.ndarray], queries: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) pairs with at least the ``cosine``, by greedy walks from the medoid that spread within range."""
    n, width = len(x), max(1, max(map(len, graph), default=1))
    table = np.full((n, width), -1)
    for i, near in enumerate(graph):
        table[i, : len(near)] = near
    medoid = int(np.argmax(x @ x.mean(0)))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for start in range(0, len(queries), 256):
        q = queries[start : start + 256]
        seen = np.zeros((len(q), n), bool)
        near = np.full((len(q), BEAM), medoid)
        score = np.repeat((q @ x[medoid])[:, None], BEAM, 1)
        score[:, 1:] = -2
        done = np.zeros((len(q), n), bool)
        seen[:, medoid] = True
        every = np.arange(len(q))
        reached = np.zeros((len(q), n), bool)
        reached[:, medoid] = score[:, 0] >= cosine - SLACK
        while True:
            waiting = np.where(done[every[:, None], near] | (score < -1.5), -3, score)
            best = waiting.argmax(1)
            active = np.flatnonzero(waiting[every, best] > -2)
            if not len(active):
                break
            at = near[active, best[active]]
            done[active, at] = True
            to = table[at]
            new = (to >= 0) & ~seen[active[:, None], to]
            close = np.where(new, (x[to] @ q[active][:, :, None])[:, :, 0], -2)
            a, b = np.nonzero(new)
            seen[active[a], to[a, b]] = True
            hit = close[a, b] >= cosine - SLACK
            reached[active[a[hit]], to[a[hit], b[hit]]] = True
            pool, scores = np.concatenate([near[active], to], 1), np.concatenate([score[active], close], 1)
            order = np.argsort(-scores, axis=1, kind="stable")[:, :BEAM]
            near[active], score[active] = np.take_along_axis(pool, order, 1), np.take_along_axis(scores, order, 1)
        who, where = np.nonzero(reached)
        found.append((who + start, where))
        while len(who):
            expand = table[where]
            a, b = np.nonzero((expand >= 0) & ~reached[who[:, None], expand])
            pairs = np.unique(who[a] * n + expand[a, b])
            who, where = pairs // n, pairs % n
            hit = np.concatenate([np.einsum("rd,rd->r", q[who[i : i + 50_000]], x[where[i : i + 50_000]]) for i in range(0, len(who), 50_000)] or [np.zeros(0)]) >= cosine - SLACK
            who, where = who[hit], where[hit]
            reached[who, where] = True
            found.append((who + start, where))
    return tuple(np.concatenate(f).astype("int64") for f in zip(*found)) if found else (np.zeros(0, "int64"),) * 2


def clusters(vectors: DataFrame, centres: np.ndarray, overlap: float) -> DataFrame:
    """Each vector once for each cluster whose centre is nearly as close as its own: (cluster, home, node, weight, vector)."""

    def deal(batches):
        for rows in batches:
            x = unit(matrix(rows["vector"]))
            for start in range(0, len(x), 1000):
                close = x[start : start + 1000] @ centres.T
                row, cluster = np.nonzero(close >= close.max(1, keepdims=True) - overlap)
                home = cluster == close.argmax(1)[row]
                part = rows.iloc[start + row]
                yield part.assign(cluster=cluster, home=home)[["cluster", "home", "node", "weight", "vector"]]

    return vectors.mapInPandas(deal, "cluster bigint, home boolean, node bigint, weight bigint, vector array<double>")


def linked_vectors(dealt: DataFrame, cosine: float) -> DataFrame:
    """(node, n_links, a, b): what each search found, and links that connect all that it did."""
    sizes = dealt.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("parts"))
    dealt = settle(dealt.join(F.broadcast(sizes), "cluster").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts"))), "parts")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        graph, nodes = pruned_graph(unit(matrix(rows["vector"])).astype("float32")), rows["node"].to_numpy()
        return pd.DataFrame({"node": nodes, "near": [nodes[g[g >= 0]] for g in graph]})

    lists = dealt.groupBy("cluster", "part").applyInPandas(build, "node bigint, near array<bigint>")
    united = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    members = dealt.join(united, "node")
    # The members at home in a cluster search all its parts.
    asking = dealt.where("home").select(*[F.col(c).alias(c) for c in ("cluster", "node", "vector")], F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))

    def walk(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(queries):
            return pd.DataFrame({"node": [], "n_links": [], "other": []})
        nodes, weights = rows["node"].to_numpy("int64"), rows["weight"].to_numpy("int64")
        x, q, asked = unit(matrix(rows["vector"])), unit(matrix(queries["vector"])), queries["node"].to_numpy("int64")
        order = np.argsort(nodes)
        graph = []
        for near in rows["near"]:
            at = np.minimum(np.searchsorted(nodes, near, sorter=order), len(nodes) - 1)
            graph.append(np.unique(order[at][nodes[order[at]] == near]))
        # Neighbours in both directions, so that none is out of reach.
        a, b = np.repeat(np.arange(len(x)), [len(g) for g in graph]), np.concatenate(graph)
        both = np.unique(np.concatenate([a * len(x) + b, b * len(x) + a]))
        graph = np.split(both % len(x), np.searchsorted(both // len(x), np.arange(1, len(x))))
        who, where = search(x.astype("float32"), graph, q.astype("float32"), cosine)
        true = np.concatenate([np.einsum("rd,rd->r", q[who[i : i + 50_000]], x[where[i : i + 50_000]]) for i in range(0, len(who), 50_000)] or [np.zeros(0)]) >= cosine
        true &= asked[who] != nodes[where]
        who, where = who[true], where[true]
        links = np.bincount(who, weights=weights[where], minlength=len(q)).astype("int64")
        # Smallest labels, spread over the pairs until they rest, stand for all the pairs.
        every, number = np.unique(np.concatenate([asked, nodes]), return_inverse=True)
        one, two, label = number[who], number[len(asked) + where], np.arange(len(every))
        while True:
            low = np.minimum(label[one], label[two])
            new = label.copy()
            np.minimum.at(new, one, low)
            np.minimum.at(new, two, low)
            new = new[new]
            if (new == label).all():
                break
            label = new
        rest = pd.DataFrame({"node": every, "n_links": 0, "other": every[label]})[label != np.arange(len(every))]
        return pd.concat([pd.DataFrame({"node": asked, "n_links": links, "other": asked})[links > 0], rest])

    pair = members.groupBy("cluster", "part").cogroup(asking.groupBy("cluster", "part"))
    return settle(pair.applyInPandas(walk, "node bigint, n_links bigint, other bigint"), "links")


def audit(vectors: DataFrame, found: DataFrame, cosine: float, most: int = AUDITED) -> float:
    """The share of links found, for ``most`` of the vectors that are compared with all others.

    It is averaged over vectors, and also over groups by giving a vector with n
    links the weight 1/n; the lower mean counts. So neither the many links of a
    large group nor its many vectors hide what small ones miss.
    """
    some = vectors.orderBy(F.xxhash64("node")).limit(most).select("node", "vector").toPandas()
    if not len(some):
        return 1.0
    x, nodes = unit(matrix(some["vector"])), some["node"].to_numpy()

    def count(batches):
        for rows in batches:
            near = (unit(matrix(rows["vector"])) @ x.T >= cosine) & (rows["node"].to_numpy()[:, None] != nodes)
            yield pd.DataFrame({"node": nodes, "all_links": rows["weight"].to_numpy() @ near})

    true = vectors.mapInPandas(count, "node bigint, all_links bigint").groupBy("node").agg(F.sum("all_links").alias("all_links")).where("all_links > 0")
    share = F.coalesce(F.col("found"), F.lit(0)) / F.col("all_links")
    means = F.least(F.avg(share), F.sum(share / F.col("all_links")) / F.sum(1 / F.col("all_links")))
    lowest = true.join(found.groupBy("node").agg(F.sum("n_links").alias("found")), "node", "left").agg(means.alias("share")).first()["share"]
    return 1.0 if lowest is None else lowest


def near_vectors(rows: DataFrame, cosine: float = 0.9, overlap: float = 0.12) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``rows`` (``vec_id``, ``embedding``).

    Two vectors are linked if their cosine is at least ``cosine``; components
    are all that links reach, named by their smallest vec_id. Equal vectors
    are searched for once and count as links of each other. A vector that is
    null or zero, or has null or non-finite components, links with nothing, as
    does one whose id is null.
    """
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.withColumn("ok", usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())
    key = [F.xxhash64("vector").alias("key"), F.xxhash64(F.reverse("vector")).alias("check")]
    rows = settle(rows.select("vec_id", "ok", "vector", *key), "vectors")
    nodes = rows.where("ok").groupBy("key", "check").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight"), F.first("vector").alias("vector"))
    # Different vectors with one id are nodes of one name; the id's links are theirs together.
    nodes = settle(nodes, "nodes")
    n = nodes.count()
    wanted = int(min(MOST_CLUSTERS, 1 + n // CLUSTER_ROWS))
    picked = nodes.orderBy("key", "check").limit(wanted).select("vector").toPandas()["vector"]
    centres = unit(matrix(picked)) if n else np.zeros((1, 1))
    distinct = nodes.select("node", "weight", "vector")
    while True:
        found = linked_vectors(clusters(distinct, centres, overlap), cosine)
        if overlap >= 2 or len(centres) == 1 or audit(distinct, found, cosine) >= RECALL:
            break
        overlap *= 2
    parts = connected_components(found.where("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    named = nodes.select("key", "check", "node", "weight").join(counts, "node", "left").join(parts, "node", "left")
    joined = rows.join(named, ["key", "check"], "left")
    links = F.when(F.col("ok"), F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).otherwise(0).cast("bigint")
    component = F.when(F.col("ok"), F.coalesce("component", "node")).otherwise(F.col("vec_id"))
    return joined.select("vec_id", links.alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all ``embeddings`` with a cosine of 0.9 or more."""
    return near_vectors(read(spark, folder, "embeddings"))
