"""The language of web pages, from several kinds of evidence.

The words of a page say most, but short or mixed texts leave doubt. The
language that the markup declares, the suffix of the address and the other
pages of the host help then. How far each can be trusted is counted over all
pages; a host with few pages leans on its suffix, and a rare suffix on the
whole collection. The evidence is multiplied as Bayes' rule says.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.llm.common import read, settle, slices
from plaza.llm.webtext import main_text

CELLS = 1 << 15
# Neighbouring letters repeat each other's evidence; one in so many counts in full, up to a limit.
REPEATED, ENOUGH = 8.0, 40.0
LEAN = 5.0


def letter_cells(data: np.ndarray) -> np.ndarray:
    """A cell for each four bytes in a row, ASCII letters in lower case and other signs as spaces."""
    plain = np.arange(256, dtype="uint32")
    plain[65:91] += 32
    plain[:65] = plain[91:97] = plain[123:128] = 32
    d = plain[data]
    codes = d[:-3] | d[1:-2] << np.uint32(8) | d[2:-1] << np.uint32(16) | d[3:] << np.uint32(24)
    return (codes * np.uint32(2654435761) >> np.uint32(17)).astype("int64")


def letter_models(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in ``lang``, and the log-probability of each letter cell in each, counted over every text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, 0):
                texts: dict[str, list[str]] = {}
                for text, lang in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    texts.setdefault(lang, []).append(text)
                for lang, some in texts.items():
                    cells = letter_cells(np.frombuffer(f" {' '.join(some)}  ".encode(), "uint8"))
                    totals[lang] = totals.get(lang, 0) + np.bincount(cells, minlength=CELLS)
        for lang, total in totals.items():
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(cells)), pa.array(cells), pa.array(total[cells])], ["lang", "cell", "n"])

    texts = docs.select(F.col("text").cast("string").alias("text"), F.lower("lang").alias("lang")).where("text IS NOT NULL AND trim(lang) <> ''")
    counts: dict[str, np.ndarray] = {}
    for row in texts.mapInArrow(count, "lang string, cell bigint, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toLocalIterator():
        counts.setdefault(row["lang"], np.zeros(CELLS))[row["cell"]] = row["n"]
    names = sorted(counts)
    if not names:
        return [], np.zeros((0, CELLS))
    table = np.stack([counts[n] for n in names])
    every = (table.sum(0) + 0.5) / (table.sum() + 0.5 * CELLS)
    return names, np.log((table + 500 * every) / (table.sum(1, keepdims=True) + 500))


def text_evidence(pages: DataFrame, models: np.ndarray) -> DataFrame:
    """Each page with ``_text``: the log-likelihood of its main text in each language, the highest being 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html in batch.column(2):
                data = np.frombuffer(f" {main_text(html.as_py())} ".encode(), "uint8")
                total = models[:, letter_cells(data)].sum(1) if len(data) > 8 else np.zeros(len(models))
                total = total * min(1 / REPEATED, ENOUGH / max(1, len(data)))
                found.append((total - total.max()).tolist() if len(total) else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), pa.array(found, pa.list_(pa.float64()))], ["page_id", "url", "declared", "_text"])

    return pages.mapInArrow(run, "page_id bigint, url string, declared string, _text array<double>")


def shares(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """How many pages of each key the text alone gives to each language, as an array."""
    return rows.groupBy(*keys).agg(F.array(*[F.sum(F.col("_chance")[i]) for i in range(n)]).alias("_sums"))


def leaning(own: Column, wider: Column) -> Column:
    """Shares of the languages by ``own`` sums, with the weight of ``LEAN`` pages given to the wider group's shares."""
    total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x) + F.lit(LEAN)
    return F.zip_with(own, wider, lambda a, b: (a + F.lit(LEAN) * b) / total)


def detect_language(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """(page_id, url, lang, confidence) of every page; languages are those of ``docs``, in lower case.

    Pages without text are judged by the other evidence; a null address or
    declaration is a value like others. Without documents that have a
    language, ``lang`` is null. Equal chances go to the first by name.
    """
    names, models = letter_models(docs)
    n = len(names)
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), F.coalesce(declared, F.lit("")).alias("declared"))
    rows = text_evidence(rows, models)
    if not n:
        return rows.select("page_id", "url", F.lit(None).cast("string").alias("lang"), F.lit(0.0).alias("confidence"))
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1)), F.lit(""))
    rows = rows.withColumn("host", host).withColumn("suffix", F.substring_index("host", ".", -1))
    likely = F.transform("_text", F.exp)
    total = F.aggregate(likely, F.lit(0.0), lambda a, x: a + x)
    rows = settle(rows.withColumn("_chance", F.transform(likely, lambda x: x / total)), "evidence")

    flat = F.array(*[F.lit(1.0 / n)] * n)
    hosts = shares(rows, ["suffix", "host"], n)
    suffixes = hosts.groupBy("suffix").agg(F.array(*[F.sum(F.col("_sums")[i]) for i in range(n)]).alias("_wide"))
    whole = suffixes.agg(F.array(*[F.sum(F.col("_wide")[i]) for i in range(n)]).alias("_all"))
    everywhere = settle(whole.select(leaning(F.col("_all"), flat).alias("_all")), "everywhere").first()["_all"] or [1.0 / n] * n
    everywhere = F.array(*[F.lit(float(x or 1.0 / n)) for x in everywhere])
    prior = hosts.join(suffixes.withColumn("_wide", leaning(F.col("_wide"), everywhere)), "suffix")
    prior = prior.select("suffix", "host", leaning(F.col("_sums"), F.col("_wide")).alias("_prior"))
    # How often pages of each language declare this one, against all that they declare.
    spoken = shares(rows, ["declared"], n)
    trust = spoken.select("declared", F.zip_with("_sums", everywhere, lambda a, b: (a + F.lit(LEAN) * b) / b).alias("_trust"))
    joined = rows.join(prior, ["suffix", "host"]).join(trust, "declared")
    scores = F.zip_with(F.zip_with("_text", "_prior", lambda a, b: a + F.log(b)), "_trust", lambda a, b: a + F.log(b))
    scored = joined.select("page_id", "url", scores.alias("_score")).withColumn("_top", F.array_max("_score"))
    chance = 1 / F.aggregate("_score", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("_top")))
    named = F.element_at(F.array(*map(F.lit, names)), F.array_position("_score", F.col("_top")).cast("int"))
    return scored.select("page_id", "url", named.alias("lang"), chance.alias("confidence"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all ``pages``, with letter models of all ``documents``."""
    return detect_language(read(spark, folder, "pages"), read(spark, folder, "documents"))
