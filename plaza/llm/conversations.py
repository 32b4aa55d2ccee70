"""Repair of conversations whose turns are missing, blank, repeated or out of order.

The cheapest edits that bring a conversation into shape are found by dynamic
programming over its turns, last to first. What follows a turn is one whole
number: the upper digits are the cost, and below them stands one digit for
each edit, the first edit highest, with zeros at the end where there are
fewer. So the smaller of two numbers is the cheaper repair, and among equal
costs the one whose edit letters come first: the plain minimum decides
everything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plaza.llm.common import settle

# Edits in the order of their letters; a digit of zero means that no edit is left.
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
LETTERS = "?DIKR"
DIGIT = 3  # bits
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
NAMES = {"u": "user", "a": "assistant"}
# From each place in a conversation, the role initials that may follow: a system turn at most, then pairs of user and assistant.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (True, False, False, True)
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
FINE_PAIRS = {"su", "ua", "au"}
WHITE = " \t\n\x0b\x0c\r"


def before(rest: int, width: int, edit: int, cost: int) -> int:
    """The number of a repair that starts with ``edit`` and goes on as ``rest``, which has ``width`` digits for edits."""
    low = width * DIGIT
    spent = rest >> low
    return ((spent + cost) << (low + DIGIT)) + (edit << low) + (rest - (spent << low))


def cheapest_edits(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """(cost, letters) of the cheapest repair of turns given as (role initial, fault)."""
    best: list[int | None] = [0 if end else None for end in ENDS]
    width = 0

    def least(options: list[int]) -> int | None:
        return min(options, default=None)

    def with_insert() -> list[int | None]:
        made = lambda state: [before(best[t], width, INSERT, COST[INSERT]) for role, t in FOLLOWS[state].items() if role in NAMES and best[t] is not None]
        return [least([*made(s), *([best[s] << DIGIT] if best[s] is not None else [])]) for s in range(len(FOLLOWS))]

    # After the last turn a pair can be missing, elsewhere one turn at most.
    best, width = with_insert(), width + 1
    best, width = with_insert(), width + 1
    for role, fault in reversed(turns):
        options: list[list[int]] = [[] for _ in FOLLOWS]
        for state, follows in enumerate(FOLLOWS):
            if best[state] is not None:
                options[state].append(before(best[state], width, DELETE, COST[DELETE]))
            if fault not in (BLANK, DUPLICATE):
                for name, after in follows.items():
                    if best[after] is None:
                        continue
                    if name == role:
                        options[state].append(before(best[after], width, KEEP, COST[KEEP] + (fault == TRUNCATED)))
                    if name in NAMES:
                        options[state].append(before(best[after], width, REROLE, COST[REROLE] + (fault == TRUNCATED)))
        best, width = [least(o) for o in options], width + 1
        best, width = with_insert(), width + 1
    found = best[0]
    digits = (found >> (DIGIT * k) & 7 for k in range(width - 1, -1, -1))
    return found >> (DIGIT * width), "".join(LETTERS[d] for d in digits if d)


def filled(conversations: DataFrame) -> DataFrame:
    """The rows with one space for a null role or text."""
    text_of = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    return conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), text_of("role"), text_of("text"))


def in_order(rows: DataFrame, first: str) -> DataFrame:
    """Each conversation's rows together, those with ``first`` before the others, then by turn; rows of one turn by role and text."""
    return rows.sortWithinPartitions("conv_id", F.desc(first), F.asc_nulls_first("turn"), "role", "text")


def by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """The sorted rows of each conversation, one after the other."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, itemgetter("conv_id"))


def batched(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    block = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield pa.RecordBatch.from_pylist(block, schema)
            block = []
    if block:
        yield pa.RecordBatch.from_pylist(block, schema)


PLAN = pa.schema([("conv_id", "int64"), *((c, "int64") for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", "string")])


def plan_repairs(turns: DataFrame, known: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) for the conversations of ``turns`` and ``known``.

    Texts don't leave Spark here: of each turn only its initial and fault are looked at.
    """
    names = known.select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
    rows = turns.withColumn("named", F.lit(False)).unionByName(names.withColumn("named", F.lit(True)), allowMissingColumns=True).repartition("conv_id")
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    seen = F.row_number().over(Window.partitionBy("conv_id", "named", "role", F.xxhash64("text"), F.length("text")).orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(last == "", BLANK).when(seen, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(0)
    light = in_order(rows.withColumn("fault", fault), "named").select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault", "named")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def plans() -> Iterator[dict]:
            for conv_id, found in by_conversation(batches):
                turns, low, high, distinct = [], None, None, 0
                for row in found:
                    if not row["named"]:
                        turns.append((row["initial"], row["fault"]))
                        if row["turn"] is not None and row["turn"] != high:
                            low, high, distinct = row["turn"] if low is None else low, row["turn"], distinct + 1
                faults = [fault for _, fault in turns]
                cost, audit = cheapest_edits(turns)
                yield {
                    "conv_id": conv_id, "gaps": high - low + 1 - distinct if distinct else 0,
                    "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
                    "illegal": sum(a + b not in FINE_PAIRS for (a, _), (b, _) in zip(turns, turns[1:])), "cost": cost, "audit": audit,
                }

        yield from batched(plans(), PLAN)

    return light.mapInArrow(plan, "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")


def repaired_turns(audit: str, rows: Iterator[dict]) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn after the edits of ``audit``."""
    state = 0
    for letter in audit:
        row = next(rows) if letter != "I" else None
        if letter == "D":
            continue
        if letter == "K":
            initial, role = row["role"][:1], row["role"]
        else:
            initial = next(r for r in FOLLOWS[state] if r in NAMES)
            role = NAMES[initial]
        state = FOLLOWS[state][initial]
        yield role, row["text"] if row else ""


def repair_conversations(conversations: DataFrame, known: DataFrame | None = None, write_turns: bool = False) -> DataFrame:
    """The repaired conversations of rows (conv_id, turn, role, text).

    By default one row each: how many turns are missing from its numbers
    (``gaps``), ``blank``, ``duplicate`` or ``truncated`` by their first fault,
    pairs of neighbours in an ``illegal`` order, the ``cost`` and letters
    (``audit``) of its edits, and ``repaired_sha256``, the digest of the
    repaired ``role:text`` lines. With ``write_turns`` the turns themselves:
    conv_id, turn from 0, role, text. Conversations named in ``known`` (conv_id)
    that have no rows are there as empty ones.

    Null roles and texts count as one space, null ids are one conversation, and
    turns without a number come first. Repeated rows are repeated turns, so all
    but the first are deleted. Other columns are not looked at. A conversation
    is read as a sorted stream, so its texts need not fit in memory.
    """
    rows = filled(conversations)
    plans = settle(plan_repairs(rows, known if known is not None else conversations.limit(0)), "repair-plans")
    stream = in_order(rows.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True).repartition("conv_id").withColumn("planned", F.col("audit").isNotNull()), "planned")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, found in by_conversation(batches):
            digest, first = hashlib.sha256(), True
            for role, text in repaired_turns(next(found)["audit"], found):
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
            yield {"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, found in by_conversation(batches):
            for turn, (role, text) in enumerate(repaired_turns(next(found)["audit"], found)):
                yield {"conv_id": conv_id, "turn": turn, "role": role, "text": text}

    if write_turns:
        schema = pa.schema([("conv_id", "int64"), ("turn", "int64"), ("role", "string"), ("text", "string")])
        return stream.mapInArrow(lambda batches: batched(whole(batches), schema), "conv_id bigint, turn bigint, role string, text string")
    schema = pa.schema([("conv_id", "int64"), ("repaired_sha256", "string")])
    hashed = stream.mapInArrow(lambda batches: batched(digests(batches), schema), "conv_id bigint, repaired_sha256 string")
    return plans.join(hashed, plans["conv_id"].eqNullSafe(hashed["conv_id"])).drop(hashed["conv_id"])
