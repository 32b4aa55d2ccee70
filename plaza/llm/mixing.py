"""Mixing sources to target weights by exact word budgets.

Each source gets a budget of words. Its documents are put in a random but
repeatable order by a hash key; distributed prefix sums of their sizes show
where the budget ends. A budget above the source's size repeats the whole
source first and cuts only the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plaza.llm.common import WORD, partitions, read, settle

WEIGHTS = (5, 2, 1)
FEW_SOURCES = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with the ``target`` words of each source.

    The sources, by code point with null last, take the weights in turn and
    share ``share`` times all words. No target exceeds ``repeats`` times its
    source; what that leaves over goes to the others by weight. Sorted by how
    soon a source is full, the level at which words run out is a running sum.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("_w", weight).withColumn("_most", F.col("source_size") * F.lit(float(repeats)))
    rows = rows.withColumn("_full", F.col("_most") / F.col("_w"))
    order = Window.orderBy("_full", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    words = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    weight_left = F.sum("_w").over(every) - F.coalesce(F.sum("_w").over(before), F.lit(0.0))
    rows = rows.withColumn("_level", words / weight_left)
    level = F.min(F.when(F.col("_level") <= F.col("_full"), F.struct("_full", "_level"))).over(every)["_level"]
    target = F.least("_most", F.coalesce(level, F.lit(float("inf"))) * F.col("_w"))
    return rows.select("source", "source_size", target.alias("target"))


def place(docs: DataFrame, weights: Sequence[float], share: float, repeats: float, seed: int) -> DataFrame:
    """Every document's size, its source's size and target, and how the source's budget meets it.

    ``_whole`` counts the full repeats of the source; ``_left`` is what the
    budget still holds after them when the document's turn comes.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), *source_key(), size.alias("size"), hash_key(seed).alias("_key"))
    sized = settle(sized, "sizes")
    bits = max(6, (4 * partitions(docs.sparkSession)).bit_length())
    ranged = sized.withColumn("_range", F.shiftright("_key", 63 - bits))
    keys = ["_source", "_none", "_range"]
    ranges = settle(ranged.groupBy(*keys).agg(F.sum("size").alias("_size")), "ranges")
    totals = ranges.groupBy("_source", "_none").agg(F.sum("_size").alias("source_size"))
    totals = totals.withColumn("source", F.when(~F.col("_none"), F.col("_source")))
    targets = source_targets(totals.select("source", "source_size"), weights, share, repeats).select(*source_key(), "source_size", "target")
    earlier = Window.partitionBy("_source", "_none").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(*keys, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before")).join(targets, ["_source", "_none"])
    within = Window.partitionBy(*keys).orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("_within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts, keys)
    budget = F.round("target").cast("bigint")
    placed = placed.withColumn("_whole", F.coalesce(F.floor(F.try_divide(budget, F.col("source_size"))), F.lit(0)).cast("bigint"))
    return placed.withColumn("_left", budget - F.col("_whole") * F.col("source_size") - F.col("_before") - F.col("_within"))


def source_key() -> list[Column]:
    """A source as two join keys that are never null."""
    return [F.coalesce("source", F.lit("")).alias("_source"), F.isnull("source").alias("_none")]


def hash_key(seed: int) -> Column:
    """The random but repeatable place of a document in its source, from 0 to 2**63."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def mix(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, repeats: float = 2.0, seed: int = 17
) -> DataFrame:
    """How many words the mix takes from each document: (doc_id, size, source_size, target, taken).

    ``docs`` needs ``doc_id``, ``source`` and ``text``. A document is taken
    whole, once or more often, but for the one at which its source's budget
    ends: it gives the words that are left. Null texts have size 0 and null
    sources form a source of their own. Repeated rows share a key and are
    interchangeable. Runs agree, whatever the partitioning.
    """
    taken = F.col("_whole") * F.col("size") + F.greatest(F.lit(0), F.least("_left", "size"))
    placed = place(docs, weights, share, repeats, seed)
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, repeats: float = 2.0, seed: int = 17
) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``.

    Documents are kept whole, so a source may exceed its budget by part of
    one document. As a source's order is that of its keys, one cut key per
    source says which documents get one more copy, and texts are not
    shuffled. Documents without words take nothing from a budget and stay once.
    """
    more = F.when((F.col("_left") > 0) & (F.col("size") > 0), F.col("_key"))
    cuts = place(docs, weights, share, repeats, seed).groupBy("_source", "_none").agg(F.max("_whole").alias("_whole"), F.max(more).alias("_cut"))
    cuts = settle(cuts, "cuts")
    salts = 1 if cuts.count() <= FEW_SOURCES else partitions(docs.sparkSession)
    words = F.coalesce(F.regexp_like("text", F.lit(WORD)), F.lit(False))
    rows = docs.select(F.struct("*").alias("_row"), *source_key(), hash_key(seed).alias("_key"), words.alias("_words"))
    rows = rows.withColumn("_salt", F.pmod("_key", F.lit(salts)).cast("int"))
    cuts = cuts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    joined = rows.join(F.broadcast(cuts) if salts == 1 else cuts, ["_source", "_none", "_salt"])
    copies = F.when(F.col("_words"), F.col("_whole") + F.coalesce(F.col("_key") <= F.col("_cut"), F.lit(False)).cast("int")).otherwise(1)
    return joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int")))).select("_row.*")


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` mixed by source: the words taken from each, with its source's size and target."""
    return mix(read(spark, folder, "documents"))
