"""Phrase mining against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from plaza.llm import phrases


def made_up_texts() -> list[tuple[str | None, str | None]]:
    draw = random.Random(5)
    words = ["New", "york", "city", "of", "the", "é", "Ñu", "a-b", "x\x01", *[f"w{i}" for i in range(30)]]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r", "!?"]
    prose = lambda n: "".join(draw.choice(words) + draw.choice(ends) for _ in range(n))
    fixed = "Hand in hand with New York city. "
    return [(draw.choice(["en", "en", "de", None]), prose(draw.randint(0, 300)) + fixed * draw.randint(0, 3)) for _ in range(120)] + [("en", None), ("fr", ""), ("und", "new york " * 12), ("en", "a " * 5000)]


def plain(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    out = []
    for lang in {lang or "und" for lang, _ in rows}:
        counts = Counter()
        for text in (text or "" for own, text in rows if (own or "und") == lang):
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text)):
                words = re.findall(r"[^\x20\x09]+", piece)
                counts.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        n = sum(c for phrase, c in counts.items() if len(phrase) == 1)
        found = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= least}
        kept = []
        for phrase, a in found.items():
            if any(phrase in (longer[:2], longer[1:]) and 100 * b >= 50 * a for longer, b in found.items() if len(longer) == 3 and len(phrase) == 2):
                continue
            cuts = [(10**6 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase))]
            value, k = min(cuts)
            kept.append((-value, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        out += [(lang, i + 1, phrase.decode(), -a, l, r, n, -value) for i, (value, a, phrase, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(out)


def test_phrases_equal_plain_counting(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, text string, phrase string").repartition(5)
    for top in (2000, 7):
        found = sorted(tuple(r) for r in phrases.mine_phrases(docs, top=top).collect())
        assert found == plain(rows, phrases.LEAST, top)


def test_blocks_share_no_sequence(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 5)
    words = np.array([3, 4, 3, 4, 5, 3, 4, 3, 4, 4, 4, 3], "uint64")
    pieces = np.array([0, 0, 0, 0, 0, 0, 0, 1, 1, 1, 1, 1])
    found = phrases.together([phrases.Counted(c.words, c.counts) for c in phrases.count_sequences(words, pieces)])
    expected = Counter(tuple(words[i : i + k].tolist()) + (0,) * (3 - k) for k in (1, 2, 3) for i in range(13 - k) if pieces[i] == pieces[i + k - 1])
    assert {tuple(s): n for s, n in zip(found.words.T.tolist(), found.counts.tolist())} == expected


def test_automaton_keeps_counts_and_shares_states():
    sequences = np.array([[1, 0, 0], [1, 5, 0], [1, 5, 9], [2, 0, 0], [2, 5, 0], [2, 5, 9], [3, 0, 0]], "uint64").T
    counts = np.array([7, 3, 2, 8, 3, 2, 1])
    automaton = phrases.Automaton.of(phrases.Counted(sequences, counts))
    back = automaton.sequences()
    assert (back.words == sequences).all() and (back.counts == counts).all()
    assert len(automaton.labels) == 5  # 5 and 9 once for both beginnings
    assert automaton.compose(*np.array([[1, 2, 3, 4], [5, 6, 5, 5]], "uint64")).tolist() == [3, 0, 0, 0]


def test_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
