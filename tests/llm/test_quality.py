"""Quality rules against a plain version of each measure, on made-up texts."""

from __future__ import annotations

import os
import random
import re

from plaza.llm import quality

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    draw = random.Random(8)
    letters = "etaoinshrdlucmfwypvbgk"
    words = ["".join(draw.choices(letters, weights=range(22, 0, -1), k=draw.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(draw.choice(words) + draw.choice(["", "", ",", ".\n"]) for _ in range(n))
    noise = "".join(draw.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=6000))
    passage = prose(12)
    return [
        None, "", " \n\t\r\n ", "one", "é ñandú #*$ <b>\n\n", prose(30), prose(700), prose(4000), prose(19), prose(20),
        passage + "\n" + prose(60) + " " + passage, "same line\nsame line\n same line\nsame line", "a b c d e f g h " * 40,
        " ".join(noise[i : i + 30] for i in range(0, 6000, 30)), " x y z\x0b\x0cw", "ab " * 7 + "ab",
    ]


def plain(text: str | None) -> dict:
    text = text or ""
    words = WORDS.findall(text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    again = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)} if len(runs) < 1000 else set()
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(text.count(c) for c in "#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(again), "base_failed": failed,
    }


def test_measures_equal_a_plain_count(spark):
    texts = made_up_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, texts[6], "clash"), (6, texts[6], "clash")]
    found = quality.judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, kept string").repartition(3)).collect()
    assert len(found) == len(rows)
    for row in found:
        expected = plain(texts[6 if row.doc_id is None else row.doc_id])
        assert {k: row[k] for k in expected} == expected
        assert row.kept <= (not row.base_failed)


def test_compression_bands():
    texts = made_up_texts()
    fine = lambda text: quality.judge(text.encode())[2]
    assert fine("") and fine("one") and fine(texts[5]) and fine(texts[6]) and fine(texts[7])
    assert not fine(texts[12]) and not fine(texts[13])
    # Mostly prose, but half of its pieces hold one word over and over.
    assert not fine(texts[7] + " word" * 5000)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert quality.judge_documents(empty).collect() == []


def test_prose_of_the_corpus_is_kept(spark, sf001):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    found = [r for r in quality.document_quality(spark, sf001).collect() if labels.get(r.doc_id) == 1 and not r.base_failed]
    assert sum(r.kept for r in found) >= 0.99 * len(found)
