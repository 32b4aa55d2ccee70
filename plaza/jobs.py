"""A registry of every job by name, for the command line and for callers that pick jobs at run time."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from plaza.plans import accounts, changes, friendships, integrity, learning, notifications, orders, posting, quality, replica, retail, social, tables
from plaza.streaming import feeds

MODULES = (retail, social, notifications, changes, accounts, posting, friendships, orders, tables, quality, learning, replica, integrity, feeds)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public function taking ``(spark, source, ...)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "source"]:
                found[name] = fn
    return found
