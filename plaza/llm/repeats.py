"""Removing long passages that repeat, anywhere in a corpus, word for word.

Any two equal runs of ``window`` words share an aligned anchor: a shorter run
that starts, in both documents, at a position in a difference cover. So only
about a third of the positions are hashed to find out which anchors occur
twice. Around those, whole windows are hashed, and each window that also
starts earlier is removed. Neither step forms pairs: a passage in a third of
all documents costs one entry for each time it occurs.

Documents are dealt into chunks of a few megabytes. The texts are shuffled
once, into these chunks, and every step reads that shuffle again; what the
steps exchange are arrays of hashes, one for each chunk and range of hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.llm.common import read
from plaza.llm.hashing import STEP, inverse, mixed, powers, word_hashes

CHUNK_BYTES = 6 << 20
# Differences of these positions give every value modulo 13; an anchor of 8 words at
# one of them lies within any 20 words, as the next aligned one is at most 12 words away.
PERIOD = 13
COVER = (0, 1, 3, 9)


def run_hashes(words: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on, but for the last positions, which have fewer."""
    if len(words) < length:
        return np.zeros(0, "uint64")
    base = np.uint64((2 * seed + 1) * int(STEP) % (1 << 64))
    up, back = powers(base, len(words)), powers(inverse(base), len(words))
    sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum(mixed(words + np.uint64(seed)) * up[:-1])])
    return mixed((sums[length:] - sums[:-length]) * back[: len(words) - length + 1])


def texts_by_slice(texts: pd.Series, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document number, word number, word hash) of the words, for texts of about ``most`` bytes at a time."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append((text or "").encode() + b" ")
        size += len(held[-1])
        if size >= most or i == len(texts) - 1:
            ends = np.cumsum([len(t) for t in held])
            hashes, at = word_hashes(np.frombuffer(b"".join(held), "uint8"))
            doc = np.searchsorted(ends, at, side="right")
            first = np.searchsorted(doc, np.arange(len(held)))
            yield doc + start, np.arange(len(at)) - first[doc], hashes
            start, held, size = i + 1, [], 0


def runs(doc: np.ndarray, word: np.ndarray, hashes: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next ``length`` words are of one document, and the hashes of those words."""
    found = run_hashes(hashes, length, seed)
    at = np.flatnonzero(doc[: len(found)] == doc[len(doc) - len(found) :]) if len(found) else np.zeros(0, "int64")
    return at, found[at]


def anchors(texts: pd.Series, length: int) -> np.ndarray:
    """Hashes of the anchors in ``texts``, one for each place."""
    out = [np.zeros(0, "uint64")]
    cover = np.isin(np.arange(PERIOD), COVER)
    for doc, word, hashes in texts_by_slice(texts):
        at, found = runs(doc, word, hashes, length, 1)
        out.append(found[cover[word[at] % PERIOD]])
    return np.concatenate(out)


def candidates(texts: pd.Series, repeated: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word and two hashes of every window around an anchor in ``repeated``, a sorted array."""
    out = [[np.zeros(0, "int64")] * 2 + [np.zeros(0, "uint64")] * 2]
    cover = np.isin(np.arange(PERIOD), COVER)
    length = window - PERIOD + 1
    for doc, word, hashes in texts_by_slice(texts) if len(repeated) else ():
        at, found = runs(doc, word, hashes, length, 1)
        there = np.minimum(np.searchsorted(repeated, found), len(repeated) - 1)
        hit = at[cover[word[at] % PERIOD] & (repeated[there] == found)]
        near = np.zeros(len(doc) + 1, "int64")
        np.add.at(near, np.maximum(0, hit - PERIOD + 1), 1)
        np.add.at(near, hit + 1, -1)
        starts, hashed = runs(doc, word, hashes, window, 2)
        chosen = np.cumsum(near)[starts] > 0
        starts = starts[chosen]
        out.append([doc[starts], word[starts], hashed[chosen], run_hashes(hashes, window, 3)[starts]])
    return tuple(np.concatenate(x) for x in zip(*out))


def dealt(chunk: int, ranges: int, by: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """The columns cut into one row of byte strings for each range of the hashes ``by``."""
    part = (by % np.uint64(ranges)).astype("int64")
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(ranges + 1))
    full = np.flatnonzero(np.diff(cuts))
    rows = {name: [x[order[cuts[r] : cuts[r + 1]]].tobytes() for r in full] for name, x in columns.items()}
    return pd.DataFrame({"range": full, "chunk": chunk, **rows})


def joined(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def returned(rows: pd.DataFrame, chosen: np.ndarray, values: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """The chosen values, back to the chunks they came from."""
    source = np.repeat(np.arange(len(rows)), counts)[chosen]
    cuts = np.searchsorted(source, np.arange(len(rows) + 1))
    parts = [values[chosen][a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
    return pd.DataFrame({"chunk": rows["chunk"], "found": parts})[np.diff(cuts) > 0]


def repeated_anchors(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one range of hashes: for each chunk, those that occur at more than one place."""
    hashes = joined(rows["hashes"], "uint64")
    distinct, number, times = np.unique(hashes, return_inverse=True, return_counts=True)
    return returned(rows, times[number] > 1, hashes, rows["hashes"].str.len() // 8)


def later_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one range of hashes: for each chunk, the places of windows that also start earlier."""
    hashes, places = joined(rows["hashes"], "uint64"), joined(rows["places"], PLACE)
    order = np.lexsort((places["word"], places["doc"], hashes))
    new = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])
    first = places[order[np.flatnonzero(new)]][np.cumsum(new) - 1]
    later = np.zeros(len(hashes), bool)
    later[order] = (first["doc"] != places[order]["doc"]) | (first["word"] != places[order]["word"])
    return returned(rows, later, places, rows["hashes"].str.len() // 8)


PLACE = np.dtype([("doc", "<i8"), ("word", "<i4")])


def covered(n_words: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window that starts at one of ``starts``."""
    edges = np.zeros(n_words + 1, "int64")
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame, window: int = 20, describe: Callable[[list[bytes]], object] | None = None, kind: str = "string") -> DataFrame:
    """Each document without the words of passages that also start earlier: (doc_id, n_words, n_removed, kept).

    A window is ``window`` (13 to 1000) consecutive words; its words go if the
    same words start earlier, in a document with a smaller id or further up in
    the same one. Windows are judged on the input. ``kept`` holds the other
    words, joined by one space, or what ``describe`` makes of them (of type
    ``kind``). Null texts have no words; null ids count as the largest. Rows
    with one id are judged as one document's: what stands at the same place in
    both is not earlier than itself, so exact repeats of a row stay alike.
    """
    if window <= PERIOD:
        raise ValueError(f"a window must have more than {PERIOD} words")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = 1 + size // CHUNK_BYTES
    ranges = 1 + chunks // 2
    rows = rows.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk"))
    last = np.int64((1 << 63) - 1)
    length = window - PERIOD + 1

    def find_anchors(key: tuple[int], part: pd.DataFrame) -> pd.DataFrame:
        hashes = anchors(part["text"], length)
        return dealt(key[0], ranges, mixed(hashes), hashes=hashes)

    def find_windows(key: tuple[int], part: pd.DataFrame, back: pd.DataFrame) -> pd.DataFrame:
        doc, word, hashes, second = candidates(part["text"], np.unique(joined(back["found"], "uint64")), window)
        places = np.zeros(len(doc), PLACE)
        places["doc"], places["word"] = part["doc_id"].astype("Int64").fillna(last).to_numpy("int64")[doc], word
        return dealt(key[0], ranges, second, hashes=hashes, places=places)

    def strip(key: tuple[int], part: pd.DataFrame, back: pd.DataFrame) -> pd.DataFrame:
        places = np.sort(joined(back["found"], PLACE))
        ids = part["doc_id"].astype("Int64").fillna(last).to_numpy("int64")
        out = []
        for doc_id, text in zip(ids, part["text"]):
            words = text.encode().split()
            n = len(words)
            a, b = (np.searchsorted(places["doc"], doc_id, side=side) for side in ("left", "right"))
            if b > a:
                gone = covered(n, places["word"][a:b], window)
                words = [w for w, g in zip(words, gone.tolist()) if not g]
            out.append((n, n - len(words), describe(words) if describe else b" ".join(words).decode()))
        n_words, n_removed, kept = zip(*out) if out else ((), (), ())
        return pd.DataFrame({"doc_id": part["doc_id"], "n_words": n_words, "n_removed": n_removed, "kept": kept})

    by_chunk = rows.groupBy("chunk")
    found = by_chunk.applyInPandas(find_anchors, "range bigint, chunk bigint, hashes binary")
    back = found.groupBy("range").applyInPandas(repeated_anchors, "chunk bigint, found binary")
    windows = by_chunk.cogroup(back.groupBy("chunk")).applyInPandas(find_windows, "range bigint, chunk bigint, hashes binary, places binary")
    later = windows.groupBy("range").applyInPandas(later_windows, "chunk bigint, found binary")
    return by_chunk.cogroup(later.groupBy("chunk")).applyInPandas(strip, f"doc_id bigint, n_words bigint, n_removed bigint, kept {kind}")


def words_sha256(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without words of 20-word passages seen earlier; the words kept are given as their SHA-256."""
    found = remove_repeats(read(spark, folder, "documents"), describe=words_sha256)
    return found.withColumnRenamed("kept", "kept_sha256")
