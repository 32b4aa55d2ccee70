"""Phrases whose words stand together far more often than chance has it.

The word sequences of each shard are counted and stored as a weighted acyclic
automaton: arcs are words, each arc holds how often the sequence up to it was
seen, and states with equal arcs are one state. Automata are cut by the prefix
of their sequences, so that those of all shards for one range of prefixes meet
in one place, where their union sums the weights. To score a phrase the counts
of its parts are needed, which lie in other ranges: each range asks the others
for its parts, every part once, and they are looked up by running the questions
through the automaton.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plaza.llm.common import partitions, read, settle, slices
from plaza.llm.hashing import Spans, mixed

LEAST = 10
TOP = 2000
CONTAINED = 50  # in 100 of a phrase's occurrences
BREAKS = np.isin(np.arange(256), list(b".,;:!?\x0a\x0b\x0c\x0d"))
GAPS = BREAKS | np.isin(np.arange(256), list(b" \t"))
LOWER = np.arange(256, dtype="uint8") + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype("uint8")
# Words whose sequences are counted at once: their numbers take 20 bits, so three of them fit one integer.
BLOCK = (1 << 20) - 3
HELD = 3 * BLOCK
MESSAGE = "lang string, part int, kind int, body binary"
AUTOMATON, QUESTION, ANSWER, COVERED = range(4)


class Counted(NamedTuple):
    """Sequences of up to three word hashes (zeros fill up shorter ones), with a count each."""

    words: np.ndarray  # three rows
    counts: np.ndarray

    def summed(self) -> Counted:
        """In order, each sequence once."""
        order = np.lexsort(self.words[::-1])
        words, counts = self.words[:, order], self.counts[order]
        new = np.flatnonzero(np.concatenate([[True], (words[:, 1:] != words[:, :-1]).any(axis=0)])[: len(counts)])
        return Counted(words[:, new], np.add.reduceat(counts, new) if len(new) else counts)

    def where(self, chosen: np.ndarray) -> Counted:
        return Counted(self.words[:, chosen], self.counts[chosen])


def together(parts: list[Counted]) -> Counted:
    return Counted(np.concatenate([p.words for p in parts], axis=1), np.concatenate([p.counts for p in parts])).summed()


class Automaton(NamedTuple):
    """States are runs of arcs: those of state ``s`` are ``first[s]`` to ``first[s + 1]``, by label. State 0 has none; the last is the start."""

    first: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    targets: np.ndarray

    @staticmethod
    def of(counted: Counted) -> Automaton:
        """The smallest automaton of sequences in order, built from their ends."""
        # A sequence's beginnings need arcs too, so first words that are missing come in without a count.
        begin = np.unique(counted.words[0])
        counted = together([counted, Counted(np.stack([begin, begin * 0, begin * 0]), np.zeros(len(begin), "int64"))])
        (one, two, three), n = counted.words, counted.counts
        depth = (two > 0).astype("int8") + (three > 0)
        arcs: list[tuple[np.ndarray, ...]] = []
        sizes = [np.zeros(1, "int64")]
        states = 1

        def register(owner: np.ndarray, owners: int, labels: np.ndarray, weights: np.ndarray, targets: np.ndarray) -> np.ndarray:
            """The state of each owner of arcs; equal runs of arcs are one state."""
            nonlocal states
            found = np.zeros(owners, "int64")
            if not len(owner):
                return found
            start = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            size = np.diff(np.append(start, len(owner)))
            sign = np.add.reduceat(mixed(labels + mixed(weights.astype("uint64") + mixed(targets.astype("uint64")))), start)
            _, kept, state = np.unique(sign, return_index=True, return_inverse=True)
            found[owner[start]] = states + state
            own = np.repeat(start[kept] - np.concatenate([[0], np.cumsum(size[kept])[:-1]]), size[kept]) + np.arange(size[kept].sum())
            arcs.append((labels[own], weights[own], targets[own]))
            sizes.append(size[kept])
            states += len(kept)
            return found

        pair = np.cumsum(depth == 1) - 1
        word = np.cumsum(depth == 0) - 1
        level = [np.flatnonzero(depth == d) for d in range(3)]
        after_two = register(pair[level[2]], len(level[1]), three[level[2]], n[level[2]], np.zeros(len(level[2]), "int64"))
        after_one = register(word[level[1]], len(level[0]), two[level[1]], n[level[1]], after_two)
        register(np.zeros(len(level[0]), "int64"), 1, one[level[0]], n[level[0]], after_one)
        first = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        labels, weights, targets = (np.concatenate(c) for c in zip(*arcs)) if arcs else (np.zeros(0, "uint64"), n, n)
        return Automaton(*(a.astype(np.min_scalar_type(a.max(initial=0))) for a in (first, labels, weights, targets)))

    def sequences(self) -> Counted:
        """All sequences in order, with their counts."""
        first = self.first.astype("int64")
        prefix, state = np.zeros((3, 1), "uint64"), np.array([len(first) - 2])
        found = []
        for depth in range(3):
            size = first[state + 1] - first[state]
            arc = np.repeat(first[state] - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
            prefix = np.repeat(prefix, size, axis=1)
            prefix[depth] = self.labels[arc]
            found.append(Counted(prefix.copy(), self.weights[arc].astype("int64")))
            state = self.targets[arc].astype("int64")
        return together(found)

    def compose(self, *words: np.ndarray) -> np.ndarray:
        """The weights of the sequences whose first words, second words and so on are given; 0 for unknown ones."""
        first = self.first.astype("int64")
        state = np.full(len(words[0]), len(first) - 2)
        weight = np.zeros(len(state), "int64")
        for labels in words:
            low, high = first[state], first[state + 1]
            end = high.copy()
            while (low < high).any():
                middle = (low + high) // 2
                less = (low < high) & (self.labels[np.minimum(middle, len(self.labels) - 1)] < labels)
                low, high = np.where(less, middle + 1, low), np.where(less | (low >= high), high, middle)
            arc = np.minimum(low, len(self.labels) - 1)
            there = (low < end) & (self.labels[arc] == labels)
            weight, state = np.where(there, self.weights[arc], 0).astype("int64"), np.where(there, self.targets[arc], 0).astype("int64")
        return weight


def range_of(one: np.ndarray, two: np.ndarray, ranges: int) -> np.ndarray:
    """The range that holds sequences with these first two words (0: none). By hash, so that ranges are equal however common a word is."""
    return (mixed(one + mixed(two)) >> np.uint64(32)).astype("int64") * ranges >> 32


def words_in(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """(hash and piece of every word, hash and text of every different word) of some texts, lower-cased from A to Z."""
    joined = pc.binary_join_element_wise(texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type))
    data = LOWER[np.frombuffer(b"".join(joined.cast(pa.large_binary()).to_pylist()), "uint8")]
    gap = GAPS[data]
    edge = np.diff(np.concatenate([[True], gap]).astype("int8"))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    hashes = np.maximum(Spans(data).hashes(starts, ends), np.uint64(1))
    known, first = np.unique(hashes, return_index=True)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    every = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~gap])])
    return hashes, np.cumsum(BREAKS[data])[starts], known, every.take(pa.array(first))


def count_sequences(hashes: np.ndarray, pieces: np.ndarray) -> Iterator[Counted]:
    """The counted sequences of one to three words within pieces, in order, for one block of words after the other."""
    for start in range(0, len(hashes), BLOCK):
        names, number = np.unique(hashes[start : start + BLOCK + 2], return_inverse=True)
        number, piece = number + 1, pieces[start : start + BLOCK + 2]
        names = np.concatenate([np.zeros(1, "uint64"), names])
        size = min(BLOCK, len(hashes) - start)
        padded = lambda k: np.concatenate([number[k:], np.zeros(k, "int64")])[:size]
        same = lambda k: np.concatenate([piece[k:] == piece[: len(piece) - k], np.zeros(min(k, len(piece)), bool)])[:size]
        key = number[:size] << 42
        pair = (key | padded(1) << 21)[same(1)]
        triple = (key | padded(1) << 21 | padded(2))[same(2)]
        found, counts = np.unique(np.concatenate([key, pair, triple]), return_counts=True)
        yield Counted(np.stack([names[found >> 42], names[found >> 21 & BLOCK + 2], names[found & BLOCK + 2]]), counts)


def shard_automata(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[tuple]:
    """Messages with the automaton of each language and range, for one block of a shard's texts after the other."""
    held: dict[str, list[tuple]] = {}

    def flushed() -> Iterator[tuple]:
        for lang, parts in held.items():
            hashes = np.concatenate([p[0] for p in parts])
            last = np.cumsum([0, *(p[1].max(initial=0) + 1 for p in parts)])
            pieces = np.concatenate([p[1] + shift for p, shift in zip(parts, last)])
            known, first = np.unique(np.concatenate([p[2] for p in parts]), return_index=True)
            texts = pa.concat_arrays([p[3] for p in parts]).take(pa.array(first))
            for n, counted in enumerate(count_sequences(hashes, pieces)):
                where = range_of(counted.words[0], counted.words[1], ranges)
                home = range_of(known, known * np.uint64(0), ranges) if n == 0 else np.full(len(known), -1)
                order, spread = np.argsort(where, kind="stable"), np.argsort(home, kind="stable")
                for part in np.unique(np.concatenate([where, home[home >= 0]])).tolist():
                    own = order[np.searchsorted(where, part, sorter=order) : np.searchsorted(where, part, "right", sorter=order)]
                    words = spread[np.searchsorted(home, part, sorter=spread) : np.searchsorted(home, part, "right", sorter=spread)]
                    yield lang, part, AUTOMATON, (tuple(Automaton.of(counted.where(own))), known[words], texts.take(pa.array(words)))
        held.clear()

    size = 0
    for whole in batches:
        for batch in slices(whole, "text"):
            langs = batch.column("lang")
            for lang in langs.unique().to_pylist():
                found = words_in(batch.filter(pc.equal(langs, lang)).column("text"))
                held.setdefault(lang, []).append(found)
                size += len(found[0])
            if size >= HELD:
                yield from flushed()
                size = 0
    yield from flushed()


def packed(messages: Iterator[tuple], size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Messages (lang, part, kind, body) as batches of bounded size."""
    schema = pa.schema([("lang", "string"), ("part", "int32"), ("kind", "int32"), ("body", "binary")])
    block, held = [], 0
    for *head, body in messages:
        body = pickle.dumps(body, 5)
        block.append((*head, body))
        held += len(body)
        if held >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)
            block, held = [], 0
    if block:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)


def delivered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[tuple[int, tuple]]]]:
    """For each language and range, its messages (kind, body) in the order of their kinds."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("lang", "part", "kind")), batch.column("body")))
    for key, found in groupby(rows, lambda row: row[:2]):
        yield key, ((row[2], pickle.loads(row[3].as_buffer())) for row in found)


def by_range(messages: DataFrame) -> DataFrame:
    return messages.repartition("lang", "part").sortWithinPartitions("lang", "part", "kind")


def unite(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple]:
    """One automaton for each language and range, of the sequences seen ``least`` times in all shards together.

    With it come the texts of its single words and the number of all words of the range.
    """
    for (lang, part), found in delivered(batches):
        sums, names, texts, held = [], [], [], 0
        for _, (automaton, known, spelled) in found:
            sums.append(Automaton(*automaton).sequences())
            names.append(known)
            texts.append(spelled)
            held += len(sums[-1].counts)
            if held > BLOCK:
                sums = [together(sums)]
                held = 0
        counted = together(sums)
        total = int(counted.counts[counted.words[1] == 0].sum())
        counted = counted.where(counted.counts >= least)
        single = counted.words[0][counted.words[1] == 0]
        known, first = np.unique(np.concatenate(names), return_index=True)
        place = first[np.searchsorted(known, single)]
        yield lang, part, AUTOMATON, (tuple(Automaton.of(counted)), single, pa.concat_arrays(texts).take(pa.array(place)), total)


def ask(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[tuple]:
    """Questions of each range for the counts of its phrases' parts: single words, and the last two of three."""
    for (lang, part), found in delivered(batches):
        for _, (automaton, *_) in found:
            counted = Automaton(*automaton).sequences()
            one, two, three = counted.words
            words = np.unique(counted.words[:, (two > 0) & (counted.counts > 0)])
            words = words[words > 0]
            long = three > 0
            # With each pair goes the highest count of a phrase that ends in it.
            order = np.lexsort([-counted.counts[long], three[long], two[long]])
            pairs, most = np.stack([two[long], three[long]])[:, order], counted.counts[long][order]
            new = np.concatenate([[True], (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)])[: len(most)]
            pairs, most = pairs[:, new], most[new]
            word_home, pair_home = range_of(words, words * np.uint64(0), ranges), range_of(*pairs, ranges)
            for home in np.unique(np.concatenate([word_home, pair_home])).tolist():
                mine = pair_home == home
                yield lang, home, QUESTION, (part, words[word_home == home], pairs[:, mine], most[mine])


def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Answers to the questions, and for each range those of its pairs that longer phrases mostly contain."""
    for (lang, part), found in delivered(batches):
        arcs, single, texts, _ = next(found)[1]
        automaton = Automaton(*arcs)
        for _, (asker, words, pairs, most) in found:
            counts = automaton.compose(*pairs)
            spelled = texts.take(pa.array(np.searchsorted(single, words)))
            yield lang, asker, ANSWER, (words, automaton.compose(words), spelled, pairs, counts)
            yield lang, part, COVERED, pairs[:, 100 * most >= CONTAINED * counts]


def score(a: int, l: int, r: int) -> int:
    return 1_000_000 * a * a // (l * r)


PHRASES = pa.schema([("lang", "string"), ("phrase", "string"), *((c, "int64") for c in ("a", "l", "r", "score"))])


def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The scored phrases of each range, without those that longer ones mostly contain."""
    for (lang, _), found in delivered(batches):
        counted = Automaton(*next(found)[1][0]).sequences()
        counted = counted.where((counted.words[1] > 0) & (counted.counts > 0))
        count: dict[int, int] = {}
        text: dict[int, str] = {}
        count_of_pair = {(x, y): n for x, y, z, n in zip(*counted.words.tolist(), counted.counts.tolist()) if not z}
        own = dict(count_of_pair)
        covered = set()
        for kind, body in found:
            if kind == COVERED:
                covered.update(zip(*body.tolist()))
            else:
                words, counts, texts, pairs, pair_counts = body
                count.update(zip(words.tolist(), counts.tolist()))
                text.update(zip(words.tolist(), texts.to_pylist()))
                count_of_pair.update(zip(zip(*pairs.tolist()), pair_counts.tolist()))
        rows = []
        for x, y, z, a in zip(*counted.words.tolist(), counted.counts.tolist()):
            if z:
                cuts = [(count[x], count_of_pair[y, z]), (own[x, y], count[z])]
                if 100 * a >= CONTAINED * own[x, y]:
                    covered.add((x, y))
                l, r = min(cuts, key=lambda cut: score(a, *cut))
                rows.append((None, f"{text[x]} {text[y]} {text[z]}", a, l, r))
            else:
                rows.append(((x, y), f"{text[x]} {text[y]}", a, count[x], count[y]))
        kept = [(lang, phrase, a, l, r, score(a, l, r)) for pair, phrase, a, l, r in rows if pair not in covered]
        for start in range(0, len(kept), 10_000):
            block = zip(*kept[start : start + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(block, PHRASES)], schema=PHRASES)


def mine_phrases(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two or three words of each language.

    A phrase lies between punctuation or line ends and occurs ``a`` times, at
    least ``least``. Of its cuts in two parts, seen ``l`` and ``r`` times, the
    one with the lowest score counts, a * a / (l * r) in millionths. A pair of
    words drops out where longer phrases contain half of its occurrences. ``n``
    is the number of all words of the language. A null language is ``und``, a
    null text is empty, repeated rows count as often as they are there, and
    columns besides lang and text are not looked at.
    """
    spark = docs.sparkSession
    # Several ranges for each shuffle partition even out what the partitions hold.
    ranges = 4 * partitions(spark)
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shards = rows.mapInArrow(lambda batches: packed(shard_automata(batches, ranges)), MESSAGE)
    united = settle(by_range(shards).mapInArrow(lambda batches: packed(unite(batches, least)), MESSAGE), "phrase-counts")
    questions = united.mapInArrow(lambda batches: packed(ask(batches, ranges)), MESSAGE)
    answers = settle(by_range(united.unionByName(questions)).mapInArrow(lambda batches: packed(answer(batches)), MESSAGE), "phrase-parts")
    scored = by_range(united.unionByName(answers)).mapInArrow(judge, "lang string, phrase string, a bigint, l bigint, r bigint, score bigint")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lang, _), found in delivered(batches):
            yield pa.RecordBatch.from_pydict({"lang": [lang], "n": [sum(body[-1] for _, body in found)]})

    words = united.mapInArrow(totals, "lang string, n bigint").groupBy("lang").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    first = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return first.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of all ``documents``."""
    return mine_phrases(read(spark, folder, "documents"))
