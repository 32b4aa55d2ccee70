"""Declared table schemas and lazy access to a set of tables.

A *source* is either a folder holding one ``<name>.parquet`` per table, or a
mapping from table name to DataFrame (handy for tests and for chaining jobs).
Tables are read with their declared schema, so column types are fixed by the
library rather than by whatever wrote the files.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from typing import Union

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from plaza.sources.versions import current_paths, history

# Declared schemas of the project's tables (DDL strings).
SCHEMAS: dict[str, str] = {
    "users": (
        "user_id bigint, username string, full_name string, gender string, email string, "
        "phone string, birthdate date, hometown string, created_at timestamp_ntz, "
        "post_count bigint, follower_count bigint, following_count bigint, friend_count bigint"
    ),
    "posts": (
        "post_id bigint, user_id bigint, content string, created_at timestamp_ntz, "
        "like_count bigint, comment_count bigint"
    ),
    "comments": (
        "comment_id bigint, post_id bigint, user_id bigint, content string, created_at timestamp_ntz"
    ),
    "likes": "post_id bigint, user_id bigint, created_at timestamp_ntz",
    "friends": "user_id bigint, friend_id bigint, status string, created_at timestamp_ntz",
    "messages": (
        "message_id bigint, sender_id bigint, receiver_id bigint, content string, "
        "created_at timestamp_ntz"
    ),
    "requests": (
        "seq bigint, kind string, requested_at timestamp_ntz, user_id bigint, target_id bigint, "
        "post_id bigint, order_id bigint, product_id bigint, quantity int, amount decimal(12,2), "
        "name string, email string, position string, content string, action string"
    ),
    "change_feed": (
        "seq bigint, op string, entity string, changed_at timestamp_ntz, "
        "before struct<post_id: bigint, user_id: bigint, target_id: bigint, name: string, "
        "content: string, status: string>, "
        "after struct<post_id: bigint, user_id: bigint, target_id: bigint, name: string, "
        "content: string, status: string>"
    ),
    "products": (
        "product_id bigint, product_name string, category_id bigint, category_name string, "
        "price decimal(12,2), stock bigint"
    ),
    "staff": (
        "employee_id bigint, employee_name string, position string, salary decimal(12,2), "
        "revenue decimal(12,2)"
    ),
    "purchases": (
        "order_id bigint, customer_id bigint, employee_id bigint, order_date timestamp_ntz, "
        "status string, total_amount decimal(12,2)"
    ),
    "purchase_lines": (
        "line_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(12,2)"
    ),
    "student": "student_id bigint, full_name string, birth_date date, email string",
    "course": "course_id bigint, course_name string, description string, sessions int",
    "enrollment": "student_id bigint, course_id bigint, enroll_date date",
    "result": "student_id bigint, course_id bigint, mid_term_score decimal(4,2), final_score decimal(4,2)",
    # The changes that led to notifications, and the first notification of each.
    "notified": "seq bigint, notification_id bigint",
    "notifications": (
        "notification_id bigint, user_id bigint, type string, content string, is_read boolean, "
        "created_at timestamp_ntz"
    ),
}

# What columns hold in rows that don't name them; the others hold NULL.
DEFAULTS: dict[str, dict[str, object]] = {
    "users": {"gender": "male", "post_count": 0, "follower_count": 0, "following_count": 0, "friend_count": 0},
    "posts": {"like_count": 0, "comment_count": 0},
    "staff": {"revenue": 0},
    "notifications": {"is_read": False},
}

# Each table's references to others: column, table, and that table's key.
REFERENCES: dict[str, tuple[tuple[str, str, str], ...]] = {
    "posts": (("user_id", "users", "user_id"),),
    "comments": (("user_id", "users", "user_id"), ("post_id", "posts", "post_id")),
    "likes": (("user_id", "users", "user_id"), ("post_id", "posts", "post_id")),
    "friends": (("user_id", "users", "user_id"), ("friend_id", "users", "user_id")),
    "messages": (("sender_id", "users", "user_id"), ("receiver_id", "users", "user_id")),
    "purchases": (("customer_id", "users", "user_id"), ("employee_id", "staff", "employee_id")),
    "purchase_lines": (("order_id", "purchases", "order_id"), ("product_id", "products", "product_id")),
    "enrollment": (("student_id", "student", "student_id"), ("course_id", "course", "course_id")),
    "result": (("student_id", "student", "student_id"), ("course_id", "course", "course_id")),
}

SOCIAL_TABLES = ("users", "posts", "comments", "likes", "friends", "messages")
SHOP_TABLES = ("products", "staff", "purchases", "purchase_lines")

Source = Union[str, Mapping[str, DataFrame], "Tables"]


def column_names(name: str) -> list[str]:
    """Top-level column names of a declared schema, in order (no Spark session needed)."""
    names, depth, start, ddl = [], 0, 0, SCHEMAS[name]
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split(" ", 1)[0])
            start = i + 1
    return names


def schema_of(name: str) -> T.StructType:
    """The declared StructType of a table."""
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, log: list[Row] | None = None) -> DataFrame:
    """Read the current version of one table of a folder with its declared schema.

    ``log`` is the folder's ``history`` if it is already known.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    log = history(spark, folder) if log is None else log
    return reader.parquet(*current_paths(folder, os.path.basename(table_path(folder, name)), log))


class Tables:
    """Lazy, cached access to the tables of one source."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        if isinstance(source, Tables):
            self._folder = source._folder
            self._frames = dict(source._frames)
        elif isinstance(source, Mapping):
            self._folder = None
            self._frames = dict(source)
        else:
            self._folder = str(source)
            self._frames = {}
        self._log = source._log if isinstance(source, Tables) else None

    @property
    def folder(self) -> str | None:
        return self._folder

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._folder is None:
                raise KeyError(f"table {name!r} is not in this source")
            if self._log is None:
                self._log = history(self.spark, self._folder)
            self._frames[name] = read_table(self.spark, self._folder, name, self._log)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as err:
            raise AttributeError(name) from err

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy of this source where the given tables are replaced."""
        copy = Tables(self.spark, self)
        copy._frames.update(frames)
        return copy


def open_tables(spark: SparkSession, source: Source) -> Tables:
    return source if isinstance(source, Tables) else Tables(spark, source)
