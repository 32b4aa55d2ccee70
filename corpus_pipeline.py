"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, stored as
Parquet. Toxic documents go first, so that later stages don't keep them as the
earliest copy of anything; lines and documents that repeat go next; what is
left is mixed by source and packed.

    python corpus_pipeline.py <folder with documents.parquet and labels.parquet> <output folder>
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession

from plaza.llm.common import read, settle
from plaza.llm.lines import drop_similar_lines
from plaza.llm.mixing import mix_documents
from plaza.llm.packing import pack_documents
from plaza.llm.simhash import keep_one_of_each
from plaza.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are not predicted to be toxic."""
    return drop_toxic(docs, read(spark, sf_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that resemble an earlier one."""
    return drop_similar_lines(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, or piece of one, and their place in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near-copy dedup", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
