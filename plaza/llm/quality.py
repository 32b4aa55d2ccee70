"""Quality rules for documents, with compression as the judge of repetitive and of random text.

Ordinary prose shrinks by a share that depends mostly on its length. Text that
shrinks much more repeats itself; text that hardly shrinks is noise, such as
encoded data. So zstandard ratios are held against limits for their length:
that of the whole document, and those of its pieces of one size, which find a
bad part that a long document would hide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.llm.common import read, slices
from plaza.llm.hashing import Spans, mixed, word_bounds

# From so many bytes on: the lowest and the highest share that compression may leave.
BANDS = ((0, 0.0, 9.0), (128, 0.30, 0.95), (256, 0.32, 0.88), (1 << 10, 0.30, 0.80), (1 << 12, 0.28, 0.72), (1 << 14, 0.24, 0.70), (1 << 16, 0.20, 0.70))
CHUNK = 1 << 12
# The share of a document's pieces that may break their limits.
BAD_CHUNKS = 0.25
LEVEL = 3
WINDOW = 8
FEWEST_WORDS = 20
MOST_REPEATED = 30  # in 100 words
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COLUMNS = f"doc_id bigint, {', '.join(f'{m} bigint' for m in MEASURES)}, base_failed boolean, ratio double, bad_chunks bigint, kept boolean"


def within(ratio: float, size: int, bands: tuple) -> bool:
    """Whether a text of ``size`` bytes may shrink to ``ratio``."""
    low, high = next((low, high) for start, low, high in reversed(bands) if size >= start)
    return low <= ratio <= high


def judge(text: bytes, bands: tuple = BANDS, compressor: zstandard.ZstdCompressor | None = None) -> tuple[float, int, bool]:
    """(ratio, bad_chunks, fine) of a text; an empty one has ratio 1 and is fine."""
    squeeze = (compressor or zstandard.ZstdCompressor(level=LEVEL)).compress
    if not text:
        return 1.0, 0, True
    ratio = len(squeeze(text)) / len(text)
    if len(text) <= CHUNK:
        bad = int(not within(ratio, len(text), bands))
        return ratio, bad, not bad
    chunks = [text[i : i + CHUNK] for i in range(0, len(text), CHUNK)]
    bad = sum(not within(len(squeeze(c)) / len(c), len(c), bands) for c in chunks)
    return ratio, bad, within(ratio, len(text), bands) and bad <= BAD_CHUNKS * len(chunks)


def counted(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures of ``MEASURES`` for each text, over all texts at once."""
    n = len(texts)
    joined = pc.binary_join_element_wise(texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type))
    ends = np.cumsum(pc.binary_length(joined).to_numpy(zero_copy_only=False).astype("int64"))
    data = np.frombuffer(b"".join(joined.cast(pa.large_binary()).to_pylist()), "uint8")
    space = (data == 32) | ((data >= 9) & (data <= 13))
    upto = lambda marks: np.concatenate([[0], np.cumsum(marks, dtype="int64")])
    per_text = lambda marks: np.diff(upto(marks)[np.concatenate([[0], ends])])
    starts, stops = word_bounds(data)
    owner = np.searchsorted(ends, starts, "right")
    spans = Spans(data)
    salt = mixed(np.arange(1, n + 1, dtype="uint64"))
    breaks = np.flatnonzero(data == 10)
    line = np.concatenate([[0], breaks[:-1] + 1])
    filled = np.diff(upto(~space)[np.concatenate([[0], breaks + 1])]) > 0
    line, breaks = line[filled], breaks[filled]
    line_owner = np.searchsorted(ends, line, "right")
    _, first = np.unique(spans.hashes(line, breaks) ^ salt[line_owner], return_index=True)
    return {
        "n_words": np.bincount(owner, minlength=n),
        "word_chars": per_text(~space & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_owner, minlength=n) - np.bincount(line_owner[first], minlength=n),
        "n_repeat_words": np.bincount(owner[repeated(spans.hashes(starts, stops), owner, salt)], minlength=n),
    }


def repeated(words: np.ndarray, owner: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """Which words stand in a run of ``WINDOW`` words that their text holds twice or more."""
    runs = len(words) - WINDOW + 1
    if runs <= 0:
        return np.zeros(len(words), bool)
    place = np.flatnonzero(owner[:runs] == owner[WINDOW - 1 :])
    window = sum(mixed(words[k : k + runs] + np.uint64(k)) for k in range(WINDOW))[place] ^ salt[owner[place]]
    order = np.argsort(window, kind="stable")
    same = window[order][1:] == window[order][:-1]
    twice = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    edge = np.zeros(len(words) + 1, "int64")
    np.add.at(edge, place[twice], 1)
    np.add.at(edge, place[twice] + WINDOW, -1)
    return np.cumsum(edge)[:-1] > 0


def judge_documents(docs: DataFrame, bands: tuple = BANDS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its measures and whether it is kept.

    ``base_failed`` marks texts of fewer than 20 words and those with over 30
    in 100 words in repeated runs of eight. The others are kept if compression
    finds them neither repetitive nor random. A null text counts as empty, so
    it fails; repeated rows and null ids are judged like any others; columns
    besides the two are not looked at.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        for whole in batches:
            for batch in slices(whole, "text"):
                texts = batch.column("text")
                found = counted(texts)
                words, again = found["n_words"], found["n_repeat_words"]
                failed = (words < FEWEST_WORDS) | (100 * again > MOST_REPEATED * words)
                verdicts = [judge(t, bands, compressor) for t in texts.cast(pa.large_binary()).to_pylist()]
                ratio, bad, fine = zip(*verdicts)
                columns = [batch.column("doc_id"), *(pa.array(found[m], "int64") for m in MEASURES), pa.array(failed), pa.array(ratio), pa.array(bad, "int64"), pa.array(np.array(fine) & ~failed)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *MEASURES, "base_failed", "ratio", "bad_chunks", "kept"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(judged, COLUMNS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules over all ``documents``."""
    return judge_documents(read(spark, folder, "documents"))
