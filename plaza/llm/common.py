"""What the corpus operators share: word patterns, table access and durable intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaza.session import settle as settle

# A word is a run of anything but ASCII white space (space, tab, line feeds, form feed, return).
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder that holds one ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def partitions(spark: SparkSession) -> int:
    """The number of parts that a shuffle of this session is dealt into."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def text_key(text: str = "text") -> Column:
    """A 64-bit key of a text; with the document id it tells rows apart that share the id."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def slices(batch: pa.RecordBatch, column: int, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts in ``column`` hold about ``most`` bytes, so memory stays bounded."""
    import numpy as np
    import pyarrow.compute as pc

    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype("int64")
    part = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)
