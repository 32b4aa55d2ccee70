"""Toxicity scores that see through disguised spelling.

Insults are often masked: ``1d10t``, ``s t u p i d``, ``looooser``. Words that
look disguised are taken as the output of a noisy channel. Each of their
characters may stand for several letters, for none (a separator) or for a
repeat of the letter before; a Viterbi search through these choices finds the
likeliest spelling under a character model, which is counted over the whole
corpus. Letters that spacing has run together are parted into words again by the
words' frequencies. The restored text is then scored by words and word
beginnings, whose share in toxic documents is learnt from labelled ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.llm.common import read, slices
from plaza.llm.hashing import Spans, word_bounds

# Letters that a sign can stand for; an empty string means that it can be left out.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou", "#": "aeiou", "(": "c", "€": "e", "£": "l",
}
LABELLED_ROWS = 40_000
THRESHOLD = 0.3
CELLS = 1 << 20
BLOCK = 1 << 14
BEGINNINGS = (4, 5, 6, 7)
# Pseudo-documents without toxicity that a word has to outweigh, so that rare words prove nothing.
DOUBT = 12.0
# The share of toxic documents from which a word counts as one more telling one.
TELLING = 0.25
LETTERS = np.zeros(256, "int64")
LETTERS[97:123] = LETTERS[65:91] = np.arange(1, 27)
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SIGNS = np.isin(np.arange(256), [ord(c) for c in DISGUISES if ord(c) < 128])
CLOSING = np.isin(np.arange(256), [33, 34, 44, 46, 58, 59, 63])  # punctuation that may close a word
MARKS = np.isin(np.arange(256), list(b"!#$%&*+-./:;=?@^_|~"))
CACHED = 100_000
# Bytes of text looked at together: their hashes take many times that.
PIECE = 1 << 18
DOUBLED = re.compile(r"(.)\1+")
# A word so much rarer (in log-probability) than its form without doubled letters may be a disguise of it.
RARE = 4.0
VOCABULARY, LONGEST_WORD = 100_000, 24
# Log-probability of a word outside the vocabulary: a start, and a share for each letter.
UNKNOWN, PER_LETTER = -12.0, -2.3


# Letters after two others, and words, with their log-probabilities.
Spelling = tuple[np.ndarray, dict[str, float]]


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of a letter after two others, [27, 27, 27], counted over every text; 0 stands for a word's edge."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, "int64")
        for batch in batches:
            for part in slices(batch, 0, PIECE):
                text = "\n".join(t for t in part.column(0).to_pylist() if t)
                codes = LETTERS[np.frombuffer(f"  {text} ".encode(), "uint8")]
                total += np.bincount(codes[:-2] * 729 + codes[1:-1] * 27 + codes[2:], minlength=27**3)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    rows = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "cell bigint, n bigint")
    counts = np.zeros(27**3)
    for row in rows.groupBy("cell").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row["cell"]] = row["n"]
    counts = counts.reshape(27, 27, 27)
    pairs = counts.sum(0)
    backed = (pairs + 0.5) / (pairs + 0.5).sum(1, keepdims=True)
    return np.log((counts + 20 * backed) / (counts.sum(2, keepdims=True) + 20))


def word_model(docs: DataFrame) -> dict[str, float]:
    """Log-probability of the corpus's most frequent words, in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, PIECE):
                found = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(part.column(0), ""))).flatten().value_counts()
                words = pc.ascii_trim(found.field("values"), characters="!\"'(),.:;?")
                plain = pc.match_substring_regex(words, f"^[a-z]{{1,{LONGEST_WORD}}}$")
                yield pa.RecordBatch.from_arrays([words.filter(plain), found.field("counts").filter(plain)], ["word", "n"])

    rows = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "word string, n bigint")
    found = rows.groupBy("word").agg(F.sum("n").alias("n")).where("n > 2").orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()
    total = sum(row["n"] for row in found)
    return {row["word"]: float(np.log(row["n"] / total)) for row in found}


def part_words(letters: str, words: dict[str, float]) -> list[str]:
    """The likeliest words that the letters make up without spaces, by Viterbi search over the breaks."""
    best = [(0.0, 0)]
    for end in range(1, len(letters) + 1):
        starts = range(max(0, end - LONGEST_WORD), end)
        best.append(max((best[a][0] + words.get(letters[a:end], UNKNOWN + PER_LETTER * (end - a)), a) for a in starts))
    found, end = [], len(letters)
    while end:
        found.append(letters[best[end][1] : end])
        end = best[end][1]
    return found[::-1]


def restore(word: str, model: list, doubled: float = -3.0) -> str:
    """The likeliest plain spelling of a disguised word (lower case), by Viterbi search over the last two letters.

    ``doubled`` is the log-probability that the second of two equal signs means nothing.
    """
    best = {(0, 0): (0.0, None)}  # the spelling as (spelling before, letter)
    for i, sign in enumerate(word):
        letter = ord(sign) - 96 if "a" <= sign <= "z" else 0
        choices = [(letter, 0.0)] if letter else [(ord(c) - 96, -1.0) for c in DISGUISES.get(sign, "")]
        skipped = -0.5 if not letter and not sign.isalnum() else None
        if i and (sign == word[i - 1]):
            skipped = -0.2 if i > 1 and word[i - 2] == sign or word[i + 1 : i + 2] == sign else doubled
        found: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, text) in best.items():
            for c, cost in choices:
                total = score + cost + model[a][b][c]
                if total > found.get((b, c), (-1e300,))[0]:
                    found[b, c] = (total, (text, chr(96 + c)))
            if (skipped is not None or not choices) and score + (skipped or -4.0) > found.get((a, b), (-1e300,))[0]:
                found[a, b] = (score + (skipped or -4.0), text)
        best = found
    text = max(((score + model[a][b][0], a, b, text) for (a, b), (score, text) in best.items()), key=lambda x: x[:3])[3]
    letters = []
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters))


def without_closing(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The ends of words without what closes or adorns them: punctuation, or one sign three times."""
    last = ends - 1
    for _ in range(2):
        adorned = (last - starts > 2) & MARKS[data[last]] & (data[last] == data[last - 1]) & (data[last] == data[last - 2])
        last = last - 3 * adorned
        for _ in range(3):
            last = last - (CLOSING[data[last]] & (last > starts))
    return last + 1


def disguised(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, doc: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """(first word, characters) of what may hide a word: signs among or after letters, letters repeated or, after a space, spaced out.

    Words with a doubled letter are among them, most of which are plain.
    """
    letter = LETTERS[data] > 0
    count = lambda flags: (sums := np.concatenate([[0], np.cumsum(flags)]))[ends] - sums[starts]
    inner = np.zeros(len(data), bool)
    inner[:-1] = (SIGNS | ((np.arange(256) == 46) | (np.arange(256) == 45) | (np.arange(256) == 95)))[data[:-1]] & letter[1:]
    double = np.zeros(len(data), bool)
    double[1:] = letter[1:] & (data[1:] == data[:-1])
    length = ends - starts
    whole, ends = ends, without_closing(data, starts, ends)
    last = ends - 1
    letters = count(letter)
    odd = (letters > 0) & ((count(inner) > 0) | (count(double) > 0) | SIGNS[data[last]] & ~CLOSING[data[last]])
    for i in np.flatnonzero(odd).tolist():
        yield i, data[starts[i] : ends[i]].tobytes()
    ends = whole
    # The last letter of a run may carry the sentence's punctuation.
    alone = (length == 1) | (length == 2) & CLOSING[data[np.maximum(ends - 1, 0)]]
    single = np.flatnonzero(alone & (letter | SIGNS[data])[starts])
    first = np.flatnonzero(np.concatenate([[True], (np.diff(single) > 1) | (np.diff(doc[single]) > 0)])[: len(single)])
    size = np.diff(np.append(first, len(single)))
    for a, n in zip(single[first[size > 2]].tolist(), size[size > 2].tolist()):
        yield a, b" " + data[starts[a : a + n]].tobytes()


class WordCells:
    """Cells of the words and word beginnings of texts, disguised words restored."""

    def __init__(self, model: Spelling):
        self.model, self.words = model[0].tolist(), model[1]
        self.known: dict[tuple[bytes, bool], bytes] = {}

    def readings(self, word: bytes) -> bytes:
        """Plain spellings of a disguised word and the words that these are made of, each followed by a space."""
        text = word.decode("utf-8", "ignore").lstrip().rstrip("!\",.:;?")
        runs = DOUBLED.findall(text)
        if len(runs) == 1 and word[:1] != b" " and text.isascii() and text.isalpha():
            # With one run of equal letters all spellings are few: the letter once or twice.
            return f"{DOUBLED.sub(r'\1', text)} {DOUBLED.sub(r'\1\1', text)} ".encode()
        plain = {restore(text, self.model): 0}
        if runs:
            # Whether a doubled letter is meant is open: it is also dropped, and also kept.
            spelled = DOUBLED.sub(lambda m: DISGUISES.get(m[1], m[1])[:1] * len(m[0]), text)
            plain |= {restore(text, self.model, -0.2): 0, restore(spelled, self.model, -30.0): 0}
        return "".join(f"{w} " for w in dict.fromkeys([*plain, *(w for p in plain for w in part_words(p, self.words))])).encode()

    def ordinary(self, word: bytes) -> bool:
        """Whether a word is plain as it stands: frequent, also beside its spelling without doubled letters."""
        text = word.decode("utf-8", "ignore").rstrip("!\"',.:;?)")
        return text in self.words and self.words[text] > self.words.get(DOUBLED.sub(r"\1", text), -100.0) - RARE

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(text number, cell) of every word and beginning."""
        if len(self.known) > CACHED:
            self.known.clear()
        parts = [(t or "").encode().translate(LOWER) + b" " for t in texts.to_pylist()]
        upto = np.cumsum([len(p) for p in parts])
        data = np.frombuffer(b"".join(parts), "uint8")
        starts, ends = word_bounds(data)
        doc = np.searchsorted(upto, starts, side="right")
        extra, owner = [], []
        for i, word in disguised(data, starts, ends, doc):
            key = word, b" " in word
            if key not in self.known:
                # Letters spaced out are no word as they stand.
                self.known[key] = self.readings(word) if key[1] or not self.ordinary(word) else b""
            if self.known[key]:
                extra.append(self.known[key])
                owner.append(doc[i])
        found = [self.cells(data, starts, ends, doc)]
        if extra:
            data = np.frombuffer(b"".join(extra), "uint8")
            starts, ends = word_bounds(data)
            upto = np.cumsum([len(e) for e in extra])
            found.append(self.cells(data, starts, ends, np.array(owner)[np.searchsorted(upto, starts, side="right")]))
        return tuple(np.concatenate(x) for x in zip(*found))

    @staticmethod
    def cells(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spans, docs, cells = Spans(data), [], []
        bare = without_closing(data, starts, ends)
        for n in (0, *BEGINNINGS):
            chosen = np.flatnonzero(bare - starts > n) if n else np.flatnonzero(bare > starts)
            to = starts[chosen] + n if n else bare[chosen]
            kind = np.uint64((n + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            docs.append(doc[chosen])
            cells.append(((spans.hashes(starts[chosen], to) ^ kind) % np.uint64(CELLS)).astype("int64"))
        return np.concatenate(docs), np.concatenate(cells)


def quarter() -> Column:
    """0 to 3 by document id. Labels of quarter 2 are never learnt from; those of quarter 3 only calibrate."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4, F.lit(0))


def evidence(texts: pa.Array, cells_of: WordCells, shares: np.ndarray) -> np.ndarray:
    """From 0 to 1 for each text: the share of its most telling word, and how many telling ones it has, up to ten."""
    doc, cell = cells_of(texts)
    share = shares[cell]
    highest = np.zeros(len(texts))
    np.maximum.at(highest, doc, share)
    telling = np.unique(doc[share > TELLING] * CELLS + cell[share > TELLING]) // CELLS
    return (highest + 0.1 * np.minimum(np.bincount(telling, minlength=len(texts)), 10)) / 2


def calibration(rows: DataFrame, model: Spelling, shares: np.ndarray, bins: int = 200) -> np.ndarray:
    """The chance of a toxic label at each level of the evidence, made to rise with it (pool adjacent violators)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells_of = WordCells(model)
        for batch in batches:
            for part in slices(batch, 0, PIECE):
                level = (evidence(part.column(0), cells_of, shares) * bins).astype("int64")
                yield pa.RecordBatch.from_arrays([pa.array(level), part.column(1)], ["level", "toxic"])

    pools: list[list[float]] = []  # toxic, all, levels
    counts = np.full((bins + 1, 2), 1e-3)
    counts[:, 0] = 1e-3 * np.linspace(0, 1, bins + 1)
    for row in rows.mapInArrow(run, "level bigint, toxic int").groupBy("level").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect():
        counts[row["level"]] += row["toxic"], row["n"]
    for toxic, n in counts:
        pools.append([toxic, n, 1])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(levels), toxic / n) for toxic, n, levels in pools])


def labelled(docs: DataFrame, labels: DataFrame, chosen: Column, most: int) -> DataFrame:
    """(text, toxic) of at most ``most`` labelled documents, the first by a hash of their id."""
    known = labels.where(chosen & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(known), "doc_id").select("text", "toxic")


def toxic_words(rows: DataFrame, model: Spelling) -> np.ndarray:
    """For each cell, the share of toxic documents among those with its words, in doubt of rare ones.

    Of documents with equal texts and labels one counts.
    """
    rows = rows.groupBy(F.xxhash64("text").alias("key"), "toxic").agg(F.first("text").alias("text")).select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells_of, total, seen = WordCells(model), np.zeros((2, CELLS), "int32"), False
        for batch in batches:
            for part in slices(batch, 0, PIECE):
                toxic = part.column(1).to_numpy()
                doc, cell = cells_of(part.column(0))
                pairs, seen = np.unique(doc * CELLS + cell), True
                for label in (0, 1):
                    total[label] += np.bincount(pairs[toxic[pairs // CELLS] == label] % CELLS, minlength=CELLS).astype("int32")
        blocks = range(0, CELLS, BLOCK) if seen else ()
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(blocks), pa.int64()), pa.array([total[:, b : b + BLOCK].tobytes() for b in blocks], pa.binary())], ["block", "counts"]
        )

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, "int32").astype("int64") for c in part["counts"])
        return pd.DataFrame({"block": part["block"].iloc[:1], "counts": [total.tobytes()]})

    counts = np.zeros((2, CELLS))
    summed = rows.mapInArrow(count, "block bigint, counts binary").groupBy("block").applyInPandas(add, "block bigint, counts binary")
    for row in summed.toLocalIterator():
        counts[:, row["block"] : row["block"] + BLOCK] = np.frombuffer(row["counts"], "int64").reshape(2, -1)
    return (counts[1] / (counts.sum(0) + DOUBT)).astype("float32")


def scorer(docs: DataFrame, labels: DataFrame, most: int) -> Callable[[Column], Column]:
    """A function from a column of texts to their scores, learnt from the corpus and its labels."""
    model = letter_model(docs), word_model(docs)
    shares = toxic_words(labelled(docs, labels, quarter() < 2, most), model)
    chances = calibration(labelled(docs, labels, quarter() == 3, most), model, shares)
    # Most cells tell nothing; the others are sent along as pairs.
    telling = np.flatnonzero(shares > 0.02)
    values = shares[telling]

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = np.zeros(CELLS, "float32")
        known[telling] = values
        cells_of = WordCells(model)
        for texts in batches:
            found = [np.zeros(0)]
            for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), 0, PIECE):
                level = evidence(part.column(0), cells_of, known)
                # The evidence itself orders documents of one level.
                found.append(0.99 * chances[(level * (len(chances) - 1)).astype("int64")] + 0.01 * level)
            yield pa.array(np.concatenate(found))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> DataFrame:
    """Every document's (doc_id, held_out, score, predicted).

    The score, from 0 to 1, is the chance of a toxic label given the
    telling words of the restored text; ``predicted`` is 1 from 0.3 on. Null
    and empty texts score lowest. Without toxic labels no text is predicted. Repeated rows get equal scores. Labels are
    used for learning only.
    """
    score = scorer(docs, labels, most)
    scored = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), score(F.col("text").cast("string")).alias("score"))
    return scored.select("doc_id", (quarter() == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from ``labels``."""
    return score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def drop_toxic(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> DataFrame:
    """``docs``, with the same columns, without those whose texts are predicted to be toxic."""
    score = scorer(docs, labels, most)
    scored = docs.select(F.struct("*").alias("row"), score(F.col("text").cast("string")).alias("score"))
    return scored.where(F.col("score") < THRESHOLD).select("row.*")
