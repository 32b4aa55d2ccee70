"""Removing lines that resemble an earlier line, by an exact set-similarity join.

A line is the set of its five-word shingles. Two lines match if the sets have
a Jaccard similarity of 0.8 or more. Such sets, sorted by how rare their
shingles are, must share one among the first few (the prefix filter), so only
those are joined. Sizes that are too different, and shingles that stand too
late in both sets for enough others to follow, are passed over; what is left
is verified on the whole sets. Equal lines are one entry throughout, however
often they occur, and lines that match the earliest one under a shingle are not
compared further. All of it is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.llm.common import WORD, read, settle, text_key
from plaza.operators.ids import default_buckets, number_rows, with_bucket

WORDS = 5
SIMILARITY = 0.8
SPACE = r"[\x20\x09-\x0D]+"
# Rarity is counted in so many cells by hash: a fixed size, whatever the corpus.
CELLS = 1 << 14
LAST = (1 << 63) - 1
# Bits that note a line's number of tokens, and the position of one of them.
BITS = 10
LONG = (1 << BITS) - 1


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` needs it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def words_of(line: Column | str) -> Column:
    """The words of a line, in order."""
    return F.array_remove(F.split(line, SPACE), "")


def shingles(line: Column | str, words: int) -> Column:
    """Hashes of the line's runs of ``words`` words; a shorter line is one run."""
    starts = lambda found: F.sequence(F.lit(0), F.greatest(F.size(found) - words, F.lit(0)))
    hashes = lambda found: F.transform(starts(found), lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(words)]))
    return once(F.transform(words_of(line), lambda w: F.xxhash64(w)), hashes)


def occurrences(rows: DataFrame) -> DataFrame:
    """(id, key, line, hash) of every line that has a word."""
    lines = rows.select("id", "key", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    return lines.where(F.col("words").rlike(WORD)).select("id", "key", "line", F.xxhash64("words").alias("hash"))


def rarity(rows: DataFrame, words: int) -> Column:
    """An array with, for each cell of shingles, how often they occur in the corpus.

    The hashes are those of ``shingles``, one row each, which Spark compiles.
    """
    lines = rows.select(F.explode(F.split("text", "\n")).alias("line")).select(words_of("line").alias("w"))
    runs = lines.select("w", F.explode(F.sequence(F.lit(0), F.greatest(F.size("w") - words, F.lit(0)))).alias("i"))
    word = lambda k: F.get("w", F.col("i") + k)
    cells = runs.select(F.xxhash64(*[F.when(word(k).isNotNull(), F.xxhash64(word(k))) for k in range(words)]).alias("s"))
    counts = cells.groupBy(F.pmod("s", F.lit(CELLS)).alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    table = [0] * CELLS
    for row in counts.collect():
        table[row["cell"]] = row["n"]
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>")


def line_sets(rows: DataFrame, places: DataFrame, counts: Column, words: int) -> DataFrame:
    """(n, tokens) of the lines at ``places`` (n, id, key, line): their shingles, rarest first.

    A token holds the count of its cell in its upper bits and the shingle's
    hash in the lower 44, so that sorting the numbers sorts by rarity.
    """
    wanted = places.groupBy("id", "key").agg(F.collect_list(F.struct("line", "n")).alias("at"))
    texts = once(F.split("text", "\n"), lambda lines: F.transform("at", lambda at: F.struct(at["n"].alias("n"), lines[at["line"]].alias("text"))))
    lines = rows.join(wanted, ["id", "key"]).select(F.explode(texts).alias("l")).select("l.*")
    token = lambda s: F.shiftleft(F.least(counts[F.pmod(s, F.lit(CELLS)).cast("int")], F.lit((1 << 19) - 1)), 44).bitwiseOR(F.shiftrightunsigned(s, 20))
    return lines.select("n", F.sort_array(F.array_distinct(F.transform(shingles("text", words), token))).alias("tokens"))


def shared_prefixes(sets: DataFrame, similarity: float) -> DataFrame:
    """(token, line, lead) for each token in a line's prefix that is in another line's too; ``lead`` is the earliest line with it.

    A line is one long here: its number, how many tokens it has, and the
    token's position among them. The entries are dealt by token once, for the
    search for the earliest as well as for the join with it.
    """
    size = F.size("tokens")
    first = (size - F.ceil(size * F.lit(similarity)) + 1).cast("int")
    entries = sets.select("n", size.alias("size"), F.posexplode(F.slice("tokens", F.lit(1), first)).alias("place", "token"))
    small = lambda c: F.least(F.col(c), F.lit(LONG)).cast("bigint")
    line = F.shiftleft("n", 2 * BITS).bitwiseOR(F.shiftleft(small("size"), BITS)).bitwiseOR(small("place"))
    dealt = entries.select("token", line.alias("line")).repartition("token")
    leads = dealt.groupBy("token").agg(F.min("line").alias("lead"), F.max("line").alias("last")).where("lead < last").drop("last")
    return settle(dealt.join(leads, "token").distinct(), "shared-prefixes")


def number(line: str) -> Column:
    return F.shiftright(line, 2 * BITS)


def near(a: str, b: str, similarity: float) -> Column:
    """Whether the line ``a`` is earlier than ``b`` and sizes and positions allow enough shared tokens.

    The shared token looked at is the first, so all others that are shared
    follow it. Of lines with too many tokens to note, only the order is judged.
    """
    size = [F.shiftright(x, BITS).bitwiseAND(LONG) for x in (a, b)]
    following = F.least(*[n - F.col(x).bitwiseAND(LONG) for n, x in zip(size, (a, b))])
    enough = following >= (size[0] + size[1]) * F.lit(similarity / (1 + similarity)) - 1e-6
    alike = F.least(*size) >= F.greatest(*size) * F.lit(similarity) - 1e-6
    return (number(a) < number(b)) & ((F.greatest(*size) == LONG) | (alike & enough))


def later_matches(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The numbers of lines whose whole sets match that of the earlier line they are paired with."""
    sides = [sets.select(F.col("n").alias(s), F.col("tokens").alias(f"{s}_tokens")) for s in ("earlier", "later")]
    shared = F.size(F.array_intersect("earlier_tokens", "later_tokens"))
    same = shared >= (F.size("earlier_tokens") + F.size("later_tokens") - shared) * F.lit(similarity) - 1e-9
    return pairs.distinct().join(sides[0], "earlier").join(sides[1], "later").where(same).select(F.col("later").alias("n")).distinct()


def similar_to_earlier(rows: DataFrame, places: DataFrame, counts: Column, words: int, similarity: float) -> DataFrame:
    """Those of ``places`` (n, id, key, line), as (n), whose line is similar to one with a smaller number.

    One match is enough to remove a line. So each line is first compared with
    the earliest line under each of its tokens, which settles most lines of a
    large group of near copies at one comparison a token. Only those that are
    left are compared with every earlier line that shares a token.
    """
    shared = shared_prefixes(line_sets(rows, places, counts, words), similarity)
    pair = lambda a, b: [number(a).alias("earlier"), number(b).alias("later")]
    first = shared.where(near("lead", "line", similarity)).select(*pair("lead", "line")).distinct()
    members = shared.select(number("line").alias("n")).distinct()
    sets = settle(line_sets(rows, places.join(members, "n", "left_semi"), counts, words).dropDuplicates(["n"]), "line-sets")
    led = settle(later_matches(first, sets, similarity), "led-lines")
    left = shared.withColumn("n", number("line")).join(led, "n", "left_anti").select("token", F.col("line").alias("b"))
    others = shared.where("line <> lead").select("token", F.col("line").alias("a"))
    pairs = others.join(left, "token").where(near("a", "b", similarity)).select(*pair("a", "b"))
    return led.unionByName(later_matches(pairs, sets, similarity))


def mark_lines(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` with two keys, and (id, key, gone): the numbers of the lines to remove."""
    rows = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)).alias("id"), text_key().alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = settle(occurrences(rows), "lines")
    first = found.groupBy("hash").agg(F.min(F.struct("id", "key", "line")).alias("at")).select("hash", "at.*")
    buckets = with_bucket(first, "id", default_buckets(first))
    numbered = settle(number_rows(buckets, F.col("_bucket"), [F.col("id"), F.col("key"), F.col("line")], 1, "n"), "first-lines")
    later = similar_to_earlier(rows, numbered.drop("hash"), rarity(rows, words), words, similarity)
    judged = numbered.join(later.withColumn("later", F.lit(True)), "n", "left").select("hash", "later", F.struct("id", "key", "line").alias("at"))
    gone = found.join(judged, "hash").where(F.col("later") | (F.struct("id", "key", "line") != F.col("at")))
    return rows, gone.groupBy("id", "key").agg(F.collect_set("line").alias("gone"))


def without(text: Column | str, gone: Column | str) -> Column:
    """A text without the lines whose numbers are in ``gone``; as it is where that is null."""
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(gone, i))
    return F.when(F.col(gone).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))


def remove_similar_lines(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, text, n_lines, n_removed): each document without lines that match an earlier one.

    Earlier means in a document with a smaller id (null last; of equal ids the
    smaller text hash), or further up in the same one. Lines are judged on the
    input, whether or not the earlier one stays. Lines without words stay. A
    null text counts as empty. Exact repeats of a row are treated alike: none
    is earlier than the other.
    """
    rows, gone = mark_lines(docs, words, similarity)
    joined = rows.join(gone, ["id", "key"], "left")
    n = F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n")))
    return joined.select(F.nullif("id", F.lit(LAST)).alias("doc_id"), without("text", "gone").alias("text"), n.alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))


def drop_similar_lines(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with the same columns, its texts without lines that match an earlier one, and ``n_chars`` anew."""
    _, gone = mark_lines(docs, words, similarity)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(LAST)).alias("id"), text_key().alias("key"), F.col("text").alias("old"))
    joined = rows.join(gone, ["id", "key"], "left").withColumn("new", without("old", "gone"))
    changed = {"text": F.col("new"), "n_chars": F.coalesce(F.char_length("new"), F.lit(0)).cast("bigint")}
    return joined.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without lines that match an earlier line."""
    return remove_similar_lines(read(spark, folder, "documents"))
