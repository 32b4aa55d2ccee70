"""Data-quality rules evaluated in one pass per table.

Parquet tables enforce no keys, checks or references, so the rules are data
work: each rule becomes a boolean "fails" column on the table, every rule of a
table is counted by one aggregation, and failing rows can be quarantined
with the list of rules they break. Key rules join back a grouped count per
key (map-side partial counts); reference rules join to the distinct parent
keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaza.functions.text import folded


@dataclass
class Rule:
    """A named rule: ``fails`` is TRUE for a violating row (NULL counts as passing)."""

    name: str
    fails: Column
    prepare: list = field(default_factory=list)


def not_null(column: str) -> Rule:
    return Rule(f"not_null:{column}", F.col(column).isNull())


def length_at_most(column: str, limit: int) -> Rule:
    return Rule(f"length:{column}", F.char_length(column) > limit)


def check(name: str, condition: Column) -> Rule:
    """A CHECK rule: only FALSE fails, NULL passes."""
    return Rule(name, ~F.coalesce(condition, F.lit(True)))


def domain(name: str, column: str, allowed: Sequence[str], ignore_case: bool = False) -> Rule:
    value = F.lower(column) if ignore_case else F.col(column)
    return Rule(name, F.col(column).isNotNull() & ~value.isin(*allowed))


def primary_key(columns: Sequence[str]) -> Rule:
    """Rows whose key is NULL in any part, or shared with another row."""
    flag = "_pk_" + "_".join(columns)

    def prepare(df: DataFrame) -> DataFrame:
        counts = df.groupBy(*columns).agg(F.count(F.lit(1)).alias(flag))
        return df.join(counts, list(columns), "left")

    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    return Rule("primary_key", any_null | (F.col(flag) > 1), [prepare])


def unique_folded(column: str) -> Rule:
    """Rows whose non-null value equals another row's ignoring case and accents."""
    key, flag = f"_uk_{column}", f"_uc_{column}"

    def prepare(df: DataFrame) -> DataFrame:
        df = df.withColumn(key, folded(column))
        counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(flag))
        return df.join(counts, key, "left")

    return Rule(f"unique:{column}", F.col(column).isNotNull() & (F.col(flag) > 1), [prepare])


def foreign_key(column: str, parent: DataFrame, parent_column: str) -> Rule:
    """Rows whose non-null value is absent from the parent key."""
    flag = f"_fk_{column}"

    def prepare(df: DataFrame) -> DataFrame:
        keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
        return df.join(keys.withColumn(flag, F.lit(True)), column, "left")

    return Rule(f"foreign_key:{column}", F.col(column).isNotNull() & F.col(flag).isNull(), [prepare])


def evaluate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``df`` with a boolean ``_r<i>`` per rule (true = fails) and ``reasons``, the failed rule names."""
    out = df
    for rule in rules:
        for step in rule.prepare:
            out = step(out)
    flags = {f"_r{i}": F.coalesce(rule.fails, F.lit(False)) for i, rule in enumerate(rules)}
    out = out.withColumns(flags)
    reasons = F.filter(
        F.array(*[F.when(F.col(f"_r{i}"), F.lit(rule.name)) for i, rule in enumerate(rules)]),
        lambda x: x.isNotNull(),
    )
    return out.withColumn("reasons", reasons)


def violation_counts(table_name: str, evaluated: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: (table_name, rule, violations), zeros included."""
    sums = evaluated.agg(*[F.sum(F.col(f"_r{i}").cast("long")).alias(f"_r{i}") for i in range(len(rules))])
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(rule.name).alias("rule"), F.coalesce(F.col(f"_r{i}"), F.lit(0)).cast("bigint").alias("violations"))
                for i, rule in enumerate(rules)
            ]
        )
    ).alias("r")
    return sums.select(stacked).select(F.lit(table_name).alias("table_name"), "r.rule", "r.violations")


def split_valid(evaluated: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows passing every rule, failing rows with their ``reasons``)."""
    passing = evaluated.where(F.size("reasons") == 0).select(*columns)
    failing = evaluated.where(F.size("reasons") > 0).select(*columns, "reasons")
    return passing, failing
