"""Best-fit packing of documents into fixed-length token sequences.

Documents are cut into pieces of at most ``size`` tokens. The histogram of
piece lengths has ``size`` cells however many documents there are, so the
packing is planned on it: patterns of two or three lengths that fill a
sequence exactly are fitted to the histogram by non-negative least squares,
their repeat counts are rounded, and the lengths left over are packed
best-fit, longest first. The plan is a bounded table; giving every piece its
place is a numbering of the pieces of each length, done in parallel.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plaza.llm.common import partitions, read, settle, slices

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
# Words of unaccented and common accented Latin letters, then plain punctuation: no rule
# of the tokenizer's normaliser or splitter reaches across these two parts.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?()]*)")
CACHED = 400_000


class WordTokens:
    """Token ids of white-space separated words, looked up where the word is known.

    The tokenizer never joins characters across white space, so a text's ids
    are its words' ids in order. Most words repeat; a cache of at most
    ``CACHED`` words (emptied when full) spares their encoding.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        # The byte-level alphabet writes each byte as one printable character.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.alphabet = {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}
        self.plain = self._plain_words_agree()
        self.known: dict[str, list[int]] = {}

    def _plain(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.alphabet))]

    def _full(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _plain_words_agree(self) -> bool:
        """Whether the short way gives this tokenizer's ids on a few words; if not, it is not used."""
        return all(self._plain(w.lower()) + self._plain(p) == self._full(w + p) for w, p in (("Évidence", ".,"), ("Token", "!"), ("straßen", ";")))

    def ids(self, word: str) -> list[int]:
        if self.plain and (m := PLAIN.fullmatch(word)):
            letters, marks = m[1].lower(), m[2]
            out = self.known.get(letters)
            if out is None:
                out = self.known[letters] = self._plain(letters)
            if marks:
                if marks not in self.known:
                    self.known[marks] = self._plain(marks)
                out = out + self.known[marks]
            return out
        return self._full(word)

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, an id 0 closing each; and where each text ends."""
        import pyarrow.compute as pc

        if len(self.known) > CACHED:
            self.known.clear()
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = split.flatten().dictionary_encode()
        listed = [self.ids(w) if w else [] for w in coded.dictionary.to_pylist()] + [[0]]
        sizes = np.fromiter(map(len, listed), "int64", len(listed))
        vocabulary = np.fromiter((i for ids in listed for i in ids), "uint32", int(sizes.sum()))
        first = np.cumsum(sizes) - sizes
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False).astype("int64"))
        words = np.insert(coded.indices.to_numpy(zero_copy_only=False).astype("int64"), ends, len(listed) - 1)
        lengths = sizes[words]
        upto = np.cumsum(lengths)
        ids = vocabulary[np.arange(upto[-1] if len(upto) else 0) + np.repeat(first[words] - upto + lengths, lengths)]
        return ids, upto[ends + np.arange(len(ends))]


def tokenize(docs: DataFrame, tokenizer: str, size: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Cut every document's token ids, closed by an id 0, into pieces of at most ``size``.

    ``docs`` needs ``doc_id`` and ``text``; a null or empty text is the single
    id 0. ``tokenizer`` is the path of a tokenizer file. With ``keep_ids`` the
    pieces carry their token ids.
    """
    with open(tokenizer, encoding="utf-8") as f:
        model = f.read()
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens(model)
        for batch in batches:
            for part in slices(batch, 1):
                ids, ends = words.texts(part.column(1))
                starts = np.concatenate([[0], ends[:-1]])
                pieces = -(-(ends - starts) // size)
                doc = np.repeat(np.arange(len(ends)), pieces)
                number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = number * size
                length = np.minimum(size, (ends - starts)[doc] - begin)
                at = starts[doc] + begin
                raw = ids.astype("<u4", copy=False)
                sums = np.fromiter((zlib.crc32(raw[a : a + n]) for a, n in zip(at.tolist(), length.tolist())), "int64", len(at))
                out = [part.column(0).take(pa.array(doc)), pa.array(number, pa.int32()), pa.array(begin), pa.array(length), pa.array(sums)]
                if keep_ids:
                    out.append(pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids.astype("int32"))))
                yield pa.RecordBatch.from_arrays(out, columns)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(cut, PIECES + ", ids array<int>" * keep_ids)


def fill_patterns(size: int) -> np.ndarray:
    """Patterns of up to three lengths that sum to ``size``: every pair, and four triples for each first length."""
    a = np.arange(1, size)
    pairs = np.stack([a, size - a, np.zeros_like(a)], 1)
    triples = [np.stack([a, b := np.maximum(1, (size - a) * k // 8), size - a - b], 1) for k in (1, 2, 3, 4)]
    every = np.sort(np.concatenate([pairs, *triples]), 1)
    return np.unique(every[every[:, 2] < size][:, ::-1], axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to repeat each pattern to match the histogram ``counts``.

    Accelerated projected gradient steps; index 0 of the histogram stands for
    "no third length" and has no weight.
    """
    flat = patterns.ravel()
    used = np.bincount(flat, minlength=len(counts))
    used[0] = 0
    rate = 1.0 / (3.0 * max(1, used.max()))
    x = np.zeros(len(patterns))
    ahead, momentum = x, 1.0
    for _ in range(steps):
        miss = np.bincount(flat, weights=np.repeat(ahead, 3), minlength=len(counts)) - counts
        miss[0] = 0
        new = np.maximum(0, ahead - rate * miss[patterns].sum(1))
        later = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead, x, momentum = new + (momentum - 1) / later * (new - x), new, later
    return x


def plan_sequences(counts: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) of the sequences that hold ``counts[n]`` pieces of each length n, no piece left out."""
    left = counts.astype("int64").copy()
    plan = [((size,), int(left[size]))] if left[size] else []
    left[size] = left[0] = 0
    patterns = fill_patterns(size)
    patterns = patterns[((left[patterns] > 0) | (patterns == 0)).all(1)]
    if len(patterns):
        repeats = np.rint(fit_repeats(patterns, left[:size].astype("float64"))).astype("int64")
        for i in np.argsort(-repeats, kind="stable"):
            if not repeats[i]:
                break
            lengths = tuple(int(n) for n in patterns[i] if n)
            n = min(int(repeats[i]), *(int(left[m]) // lengths.count(m) for m in lengths))
            if n:
                plan.append((lengths, n))
                for m in lengths:
                    left[m] -= n
    # What is left: longest first, each into the open sequences with the least room that fits.
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    free = np.zeros(size + 1, bool)
    for n in np.flatnonzero(left)[::-1].tolist():
        todo = int(left[n])
        while todo:
            space = n + int(np.argmax(free[n:])) if free[n:].any() else size
            lengths, repeats = room[space].pop() if free[space] else ((), todo)
            each = min(space // n, todo)
            taken = min(repeats, todo // each)
            if repeats > taken and lengths:
                room[space].append((lengths, repeats - taken))
            free[space] = bool(room.get(space))
            room.setdefault(space - each * n, []).append((lengths + (n,) * each, taken))
            free[space - each * n] = True
            todo -= each * taken
    return plan + [group for groups in room.values() for group in groups]


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there.

    ``pieces`` is a stored table as :func:`tokenize` returns it. Only the
    histogram of lengths comes to the driver. Pieces of one length, which may
    be a third of all, are numbered in as many parts as a shuffle has.
    """
    spark = pieces.sparkSession
    parts = partitions(spark)
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    sizes = settle(dealt.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")), "piece-lengths")
    counts = np.zeros(size + 1, "int64")
    for row in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = plan_sequences(counts, size)
    slots = []
    base = 0
    for lengths, repeats in plan:
        slots += [(n, repeats, base, sum(lengths[:i])) for i, n in enumerate(lengths)]
        base += repeats
    length, repeats, first, offset = np.array(sorted(slots) or [(size, 0, 0, 0)], "int64").T
    before = np.cumsum(repeats) - repeats
    rank0 = before - before[np.searchsorted(length, length)]
    keys = (length << 44) + rank0

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "_rank"))
            at = np.searchsorted(keys, (n << 44) + rank, side="right") - 1
            kept = [i for i, c in enumerate(batch.schema.names) if c != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(first[at] + rank - rank0[at]), pa.array(offset[at])],
                [*(batch.schema.names[i] for i in kept), "sequence_id", "offset"],
            )

    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = dealt.withColumn("_within", F.row_number().over(within)).join(offsets, ["length", "_part"])
    ranked = ranked.select(*pieces.columns, (F.col("_before") + F.col("_within") - 1).alias("_rank"))
    types = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return ranked.mapInArrow(place, f"{types}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Pack documents into sequences of at most ``size`` tokens: one row per piece with its place.

    A document stays whole unless it is longer than ``size``. Null and empty
    texts take one token. Rows with the same id are packed as documents of
    their own. An empty table gives no rows; extra columns are not carried.
    """
    return pack(settle(tokenize(docs, tokenizer, size, keep_ids), "pieces"), size)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens with the 49k word tokenizer."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read(spark, folder, "documents"), path)
