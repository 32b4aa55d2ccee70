"""Conversation repair against a search through all repairs, on made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from plaza.llm import conversations

SHAPE = re.compile(r"(s?(ua)+)?")
WHITE = " \t\n\x0b\x0c\r"


def plain_repair(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """The least (cost, letters) over every edit of every turn and up to two inserts in every gap."""
    found = []
    inserts = ["", "u", "a", "ua", "au"]
    edits = [
        [("D", "", 3)] if fault in (1, 2) else [("D", "", 3), ("K", role, int(fault == 3)), ("R", "u", 2 + (fault == 3)), ("R", "a", 2 + (fault == 3))]
        for role, fault in turns
    ]
    for chosen in itertools.product(*edits):
        for gaps in itertools.product(inserts, repeat=len(turns) + 1):
            roles = gaps[0] + "".join(edit[1] + gap for edit, gap in zip(chosen, gaps[1:]))
            if SHAPE.fullmatch(roles):
                letters = "I" * len(gaps[0]) + "".join(edit[0] + "I" * len(gap) for edit, gap in zip(chosen, gaps[1:]))
                found.append((2 * sum(map(len, gaps)) + sum(edit[2] for edit in chosen), letters))
    return min(found)


def test_edits_equal_a_search_through_all():
    draw = random.Random(4)
    cases = [[(draw.choice("suaux "), draw.choice([0, 0, 0, 1, 2, 3])) for _ in range(n)] for n in [0, 1, 1, 1, 2, 2, 2, *[3] * 12] for _ in range(3)]
    for turns in cases:
        assert conversations.cheapest_edits(turns) == plain_repair(turns), turns


def test_a_long_conversation():
    turns = [("s", 0), *[("u", 0), ("a", 0)] * 3000]
    assert conversations.cheapest_edits(turns) == (0, "K" * 6001)
    del turns[4000]
    cost, letters = conversations.cheapest_edits(turns)
    assert cost == 2 and letters.count("K") == 6000 and letters.count("I") == 1


# Made-up chats for the test: conversation, turn, role, text.
CHATS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, 5, "assistant", "No question yet."), (2, 9, "user", "cut off he"), (2, 9, "user", "cut off he"),
    (3, None, None, None), (3, None, "user", "é?\n"), (None, 1, "user", "Nobody's chat."), (4, 0, "user", " \n"),
]


def test_each_column(spark):
    rows = spark.createDataFrame([(*c, "clash") for c in CHATS], "conv_id bigint, turn bigint, role string, text string, audit string").repartition(3)
    known = spark.createDataFrame([(1,), (7,), (7,)], "conv_id bigint")
    found = {r.conv_id: r for r in conversations.repair_conversations(rows, known).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    expected = {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hello?", "assistant:Hi!")),
        # An insert before the answer; then the cut question needs an answer too, or goes.
        2: (3, 0, 1, 1, 1, 8, "IKDD", sha("user:", "assistant:No question yet.")),
        3: (0, 1, 0, 0, 1, 5, "DKI", sha("user:é?\n", "assistant:")),
        None: (0, 0, 0, 0, 0, 2, "KI", sha("user:Nobody's chat.", "assistant:")),
        4: (0, 1, 0, 0, 0, 3, "D", sha()),
        7: (0, 0, 0, 0, 0, 0, "", sha()),
    }
    assert {k: tuple(r)[1:] for k, r in found.items()} == expected
    assert conversations.repair_conversations(rows.limit(0)).collect() == []


def test_repaired_turns_alternate(spark):
    rows = spark.createDataFrame(CHATS, "conv_id bigint, turn bigint, role string, text string")
    turns = conversations.repair_conversations(rows, write_turns=True).toPandas().sort_values(["conv_id", "turn"])
    for _, part in turns.groupby("conv_id", dropna=False):
        assert SHAPE.fullmatch("".join(r[0] for r in part["role"])) and part["turn"].tolist() == list(range(len(part)))
