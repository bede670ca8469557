"""Conversation repair against a search of all edits. All chat turns are made up for the test."""

from __future__ import annotations

import heapq
import random
import re
import time
from itertools import product

import pytest

from tillscope.llm.conversation_repair import cheapest_edits, repair, repair_conversations


def searched(signs):
    """Cheapest edits by trying them all in the order of cost, then alphabet; roles are only checked at the end."""
    queue, most, done = [(0, "", 0, "")], len(signs) + 3, set()
    while queue:
        cost, edits, turn, roles = heapq.heappop(queue)
        if (turn, roles) in done:
            continue
        done.add((turn, roles))
        if turn == len(signs) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if len(roles) < most:
            for role in "ua":
                heapq.heappush(queue, (cost + 3, edits + "I", turn, roles + role))
        if turn < len(signs):
            sign = signs[turn]
            heapq.heappush(queue, (cost + 4, edits + "D", turn + 1, roles))
            if sign != "-":
                extra = 3 if sign.isupper() else 0
                heapq.heappush(queue, (cost + extra, edits + "K", turn + 1, roles + sign.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + 3 + extra, edits + "R", turn + 1, roles + role))


def test_short_conversations_equal_a_search():
    for length in range(4):
        for signs in map("".join, product("suaxUA-", repeat=length)):
            assert cheapest_edits(signs) == searched(signs), signs


def test_longer_conversations_equal_a_search():
    pick = random.Random(4)
    for _ in range(40):
        signs = "".join(pick.choice("uauauasUAx-") for _ in range(6))
        assert cheapest_edits(signs) == searched(signs), signs


def test_work_grows_with_the_turns():
    pick = random.Random(1)
    signs = "".join(pick.choice("uaUA-s") for _ in range(100_000))
    start = time.perf_counter()
    cheapest_edits(signs)
    assert time.perf_counter() - start < 30


def test_faults_and_repaired_turns(spark):
    turns = [
        (1, 4, "user", "And this?"),
        (1, 1, "system", "Be brief."),
        (1, 2, "user", "What is it?"),
        (1, 2, "user", "What is it?"),
        (1, 3, "assistant", " \n"),
        (1, None, None, None),
        (1, 7, "assistant", "It is cut"),
        (2, None, "assistant", "Only an answer."),
        (None, 0, "user", "No id!"),
        (None, 1, "assistant", "Still one."),
    ]
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, audit string")
    found = {r["conv_id"]: r for r in repair_conversations(rows).collect()}
    one = found[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (2, 2, 1, 1, 2)
    assert (one["cost"], one["audit"]) == (18, "DKKDDIKK")
    assert [tuple(t) for t in one["turns"]] == [("system", "Be brief."), ("user", "What is it?"), ("assistant", ""), ("user", "And this?"), ("assistant", "It is cut")]
    assert found[2]["audit"] == "IK" and [tuple(t) for t in found[2]["turns"]] == [("user", ""), ("assistant", "Only an answer.")]
    assert found[None]["cost"] == 0 and found[None]["audit"] == "KK"


def test_no_rows(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).isEmpty()


@pytest.mark.parametrize("turn", [(0, "user", ""), (0, "narrator", "x" * 1_000_000)])
def test_a_single_odd_turn(turn):
    assert repair([turn])["audit"] in ("D", "RI")
