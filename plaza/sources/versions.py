"""Which files are a table's current ones.

A folder of tables can keep a log, ``versions.json``, with a line for each path
written to one of its tables. The lines of one commit are a single small file
that appears at once, after all data is there; so a reader sees all of a
commit's tables or none, and a job that was stopped before its commit changed
nothing. Tables that the log doesn't name lie at their plain path. Old files
stay until someone removes them.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession

LOG = "versions.json"
LOG_SCHEMA = "version bigint, batch string, file string, path string, replaces boolean"


def history(spark: SparkSession, folder: str) -> list[Row]:
    """The lines of a folder's log in order, one for each path ever committed; none without a log."""
    try:
        lines = spark.read.schema(LOG_SCHEMA).json(os.path.join(folder, LOG)).collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(lines, key=lambda line: line.version)


def is_stored(spark: SparkSession, folder: str, file: str, log: list[Row]) -> bool:
    """Whether a folder holds any version of a table."""
    if any(line.file == file for line in log):
        return True
    try:
        spark.read.schema("_ int").parquet(os.path.join(folder, file))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def current_paths(folder: str, file: str, log: list[Row]) -> list[str]:
    """The paths that together hold a table: what replaced it last, and what was appended since."""
    paths = [file]
    for line in log:
        if line.file == file:
            paths = [line.path] if line.replaces else [*paths, line.path]
    return [os.path.join(folder, path) for path in paths]


def commit(spark: SparkSession, folder: str, written: dict[str, str], log: list[Row], added: Collection[str] = (), batch: str | None = None) -> None:
    """Let the ``written`` paths (by file name) replace their tables or, where ``added``, extend them, all at once."""
    version = log[-1].version + 1 if log else 1
    lines = [(version, batch, file, path, file not in added) for file, path in written.items()]
    spark.createDataFrame(lines, LOG_SCHEMA).coalesce(1).write.mode("append").json(os.path.join(folder, LOG))
