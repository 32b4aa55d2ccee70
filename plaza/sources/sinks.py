"""Writing tables: never over existing files, replaced and extended by a commit."""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaza.sources.catalog import DEFAULTS, schema_of, table_path
from plaza.sources.versions import commit, history, is_stored


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to ``path``; fails if the path already exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _fresh(file: str) -> str:
    """An unused name beside ``file``."""
    stem, ending = os.path.splitext(file)
    return f"{stem}-{uuid.uuid4().hex}{ending}"


def replace_files(frames: Mapping[str, DataFrame], folder: str, partition_by: list[str] | None = None, together: bool = False) -> dict[str, str]:
    """Write the frames as files of ``folder`` by name, or new versions of those that exist; returns their paths.

    Earlier versions stay readable until all new ones are there, and the frames
    may be computed from them. A first version lies at its plain path, unless
    several files must appear ``together``.
    """
    spark = next(iter(frames.values())).sparkSession
    log = history(spark, folder)
    written = {file: _fresh(file) if log or together or is_stored(spark, folder, file, log) else file for file in frames}
    for file, df in frames.items():
        write_new(df, os.path.join(folder, written[file]), partition_by)
    if any(file != path for file, path in written.items()):
        commit(spark, folder, written, log)
    return {file: os.path.join(folder, path) for file, path in written.items()}


def write_tables(frames: Mapping[str, DataFrame], folder: str, together: bool = False) -> dict[str, str]:
    """Write or replace several tables of a folder, by table name; returns their paths."""
    paths = replace_files({os.path.basename(table_path(folder, name)): df for name, df in frames.items()}, folder, together=together)
    return dict(zip(frames, paths.values()))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write or replace the one table at ``path``; returns where its files are."""
    folder, file = os.path.split(path.rstrip("/"))
    return replace_files({file: df}, folder, partition_by)[file]


def with_defaults(rows: DataFrame, name: str) -> DataFrame:
    """Rows that name only some columns of the table ``name``, with all of them: the others hold their defaults, NULL where there is none.

    Further columns of the rows follow; who reads the table as declared doesn't see them.
    """
    defaults = DEFAULTS.get(name, {})
    column = lambda f: F.col(f.name) if f.name in rows.columns else F.lit(defaults.get(f.name))
    fields = schema_of(name).fields
    further = [c for c in rows.columns if c not in {f.name for f in fields}]
    return rows.select(*[column(f).cast(f.dataType).alias(f.name) for f in fields], *further)


def append_batch(frames: Mapping[str, DataFrame], folder: str, batch: str) -> bool:
    """Add rows to stored tables (by name) once: a ``batch`` that the folder already has is left out. Returns whether rows were added.

    Only the new rows are written, and all tables gain theirs in one commit.
    Columns that rows don't name take their defaults.
    """
    spark = next(iter(frames.values())).sparkSession
    log = history(spark, folder)
    if any(line.batch == batch for line in log):
        return False
    written = {os.path.basename(table_path(folder, name)): name for name in frames}
    paths = {file: _fresh(file) for file in written}
    for file, name in written.items():
        write_new(with_defaults(frames[name], name), os.path.join(folder, paths[file]))
    commit(spark, folder, paths, log, added=[file for file in paths if is_stored(spark, folder, file, log)], batch=batch)
    return True


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read what was written at ``path`` with ``df``'s schema."""
    return df.sparkSession.read.schema(df.schema).parquet(path)
