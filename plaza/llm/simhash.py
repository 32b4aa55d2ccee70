"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; near copies of a text differ in few of them. Equal
fingerprints are one node. To find those at most ``distance`` bits apart
without comparing all, the bits are cut into ``distance + 2`` segments: two
such fingerprints agree in at least two whole segments, so each meets the
other in the group of some pair of segments. There a table of distances to
reference fingerprints discards pairs whose distances to one reference differ
by more than ``distance`` (the triangle inequality), and what is left is
verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.llm.common import read, settle, text_key
from plaza.llm.graph import connected_components

REFERENCES = 12
ROWS_PER_TASK = 200_000
SHORT_RUN = 12


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text: a bit is 1 if it is set in over half of the shingles' XXH64 hashes (seed 42).

    Words are runs of anything but ASCII white space, A-Z in lower case. A
    text with fewer words than a shingle is one shingle; one without words has
    fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, "int64")
    for start in range(0, n, 50_000):
        part = range(start, min(n, start + 50_000))
        hashes = np.array([xxh64_intdigest(b" ".join(words[i : i + shingle]), 42) for i in part], "<u8")
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="int64")
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, text_key, fingerprint bigint) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(prints, pa.int64())], ["doc_id", "text_key", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), text_key().alias("text_key"))
    return rows.mapInArrow(run, "doc_id bigint, text_key bigint, fingerprint bigint")


def segment_keys(bits: Column, distance: int) -> list[Column]:
    """One key for each pair of the ``distance + 2`` segments of a fingerprint: which pair, and its bits."""
    cuts = [64 * i // (distance + 2) for i in range(distance + 3)]
    masks = [sum(1 << b for b in range(a, z)) for a, z in zip(cuts, cuts[1:])]
    signed = [(m | n) - (1 << 64) * ((m | n) >> 63) for m, n in combinations(masks, 2)]
    return [F.xxhash64(F.lit(i), bits.bitwiseAND(F.lit(m).cast("bigint"))) for i, m in enumerate(signed)]


def near_pairs(keys: np.ndarray, bits: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints with equal keys, enough to connect all that are ``distance`` or fewer bits apart.

    Short runs of equal keys are compared pair by pair, all runs at once. In a
    long run each fingerprint reached is compared with those not yet reached,
    so a dense group of near copies costs about one comparison each.
    """
    order = np.lexsort((bits, keys))
    keys, bits = keys[order], bits[order]
    references = np.random.default_rng(7).integers(0, 1 << 63, REFERENCES, dtype="uint64") * np.uint64(2)
    table = np.bitwise_count(bits[:, None] ^ references).astype("int8")
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, "int64")
    sizes = np.diff(np.append(starts, len(keys)))
    left, right = [], []

    def verified(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        maybe = np.flatnonzero((np.abs(table[a] - table[b]) <= distance).all(-1))
        return maybe[np.bitwise_count(bits[a[maybe] if np.ndim(a) else a] ^ bits[b[maybe]]) <= distance]

    run = np.repeat(sizes, sizes)
    for step in range(1, SHORT_RUN):
        a = np.flatnonzero((run[: len(keys) - step] <= SHORT_RUN) & (keys[: len(keys) - step] == keys[step:])) if len(keys) > step else np.zeros(0, "int64")
        hit = verified(a, a + step)
        left.append(a[hit])
        right.append(a[hit] + step)
    for start, size in zip(starts[sizes > SHORT_RUN].tolist(), sizes[sizes > SHORT_RUN].tolist()):
        waiting = np.arange(start, start + size)
        reached: list[int] = []
        while len(waiting) or reached:
            if not reached:
                reached, waiting = [int(waiting[0])], waiting[1:]
            at = reached.pop()
            hit = verified(at, waiting)
            left.append(np.full(len(hit), at))
            right.append(waiting[hit])
            reached += waiting[hit].tolist()
            waiting = np.delete(waiting, hit)
    return bits[np.concatenate(left).astype("int64")], bits[np.concatenate(right).astype("int64")]


def linked(prints: DataFrame, distance: int = 4) -> DataFrame:
    """(fingerprint, component) of the fingerprints within ``distance`` bits of another one."""
    distinct = settle(prints.select("fingerprint").distinct(), "fingerprints")
    keyed = distinct.select("fingerprint", F.explode(F.array(*segment_keys(F.col("fingerprint"), distance))).alias("key"))
    tasks = 1 + distinct.count() * ((distance + 2) * (distance + 1) // 2) // ROWS_PER_TASK

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = near_pairs(rows["key"].to_numpy(), rows["fingerprint"].to_numpy().view("uint64"), distance)
        return pd.DataFrame({"a": a.view("int64"), "b": b.view("int64")})

    edges = keyed.groupBy(F.pmod("key", F.lit(tasks)).alias("task")).applyInPandas(compare, "a bigint, b bigint")
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def grouped(prints: DataFrame, distance: int) -> DataFrame:
    """(fingerprint, component) for every fingerprint of ``prints``."""
    every = prints.select("fingerprint").distinct().join(linked(prints, distance), "fingerprint", "left")
    return settle(every.select("fingerprint", F.coalesce("component", "fingerprint").alias("component")), "groups")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Each document with its fingerprint and the smallest doc_id of its group: (doc_id, fingerprint, component_id).

    Documents whose fingerprints differ in ``distance`` or fewer bits are
    linked, and groups are all that links reach; a document without a near
    copy is a group of its own. Null and empty texts have fingerprint 0 and
    are linked like others. Repeated rows and ids stay as they are; a null id
    names a group only if the group has no other.
    """
    prints = settle(fingerprints(docs, shingle), "prints")
    groups = grouped(prints, distance)
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).join(groups, "fingerprint")
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id, with the columns of ``docs``.

    Null ids come last. Where rows share an id, the one with the smallest text
    hash stays; of exactly repeated rows one stays.
    """
    prints = settle(fingerprints(docs, shingle), "prints")
    place = F.struct(F.isnull("doc_id").alias("none"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("text_key").alias("key"))
    first = prints.groupBy("fingerprint").agg(F.min(place).alias("first")).join(grouped(prints, distance), "fingerprint")
    first = first.groupBy("component").agg(F.min("first").alias("first")).select("first.*")
    repeats = prints.groupBy(place["none"].alias("none"), place["id"].alias("id"), place["key"].alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    kept = settle(first.join(repeats, ["none", "id", "key"]), "kept")
    rows = docs.select(F.struct("*").alias("row"), F.isnull("doc_id").alias("none"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id"), text_key().alias("key"))
    rows = rows.join(kept, ["none", "id", "key"])
    once = rows.where("rows > 1").dropDuplicates(["none", "id", "key"])
    return rows.where("rows = 1").unionByName(once).select("row.*")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` with SimHash fingerprints of 4-word shingles and groups at 4 or fewer differing bits."""
    return near_duplicates(read(spark, folder, "documents"))
