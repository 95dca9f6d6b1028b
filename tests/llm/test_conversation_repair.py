"""Repairs against a search over all edits."""

import heapq
import random
import re

import pytest

from clickrank.llm import conversation_repair
from clickrank.llm.conversation_repair import cheapest_edits


def _searched(turns: str) -> tuple[int, str]:
    """The cheapest edits by a search in order of cost, then of the edits' text."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, used, roles = heapq.heappop(queue)
        if used == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        state = (used, roles[-1:])
        if state in done:
            continue
        done.add(state)
        steps = [(2, "I", 0, x) for x in "ua"]
        if used < len(turns):
            turn = turns[used]
            steps.append((3, "D", 1, ""))
            if turn != "x":
                extra = int(turn.isupper())
                steps += [(extra, "K", 1, turn.lower()), *((2 + extra, "R", 1, x) for x in "ua")]
        for more, edit, taken, role in steps:
            if re.fullmatch("s?(ua)*u?", roles[-1:].replace("a", "ua") + role):
                heapq.heappush(queue, (cost + more, edits + edit, used + taken, roles + role))


@pytest.mark.parametrize("block", [1, 3, 24])
def test_edits_match_a_search(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block)
    rng = random.Random(block)
    cases = ["", "s", "x", "xs", "ss", "uu", "aa", "oo", "su", "xx"]
    cases += ["".join(rng.choice("uuuaaasoxUAS") for _ in range(rng.randint(1, 11))) for _ in range(400)]
    assert {turns: cheapest_edits(turns) for turns in cases} == {turns: _searched(turns) for turns in cases}


def test_a_long_conversation_takes_time_in_proportion():
    turns = "".join(random.Random(1).choice("uaosxUA") for _ in range(3000))
    cost, edits = cheapest_edits(turns)
    assert len(edits) - edits.count("I") == 3000 and cost < 6000


def test_conversations_with_faults(spark):
    """Made-up conversations, each row a turn."""
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!\n"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "Two."), (2, 4, "assistant", "It is"),
        (3, 5, None, None), (3, None, "tool", "Result."),
        (None, 1, "assistant", "Nobody asked."),
    ]
    turns = spark.createDataFrame([(*row, 0, "x") for row in rows], "conv_id bigint, turn int, role string, text string, cost int, audit string")
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(turns).collect()}
    short = {key: tuple(r)[1:8] for key, r in found.items()}
    assert short == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 2, 6, "KDIKK"),
        3: (0, 1, 0, 0, 1, 6, "DD"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
    }
    assert [tuple(x) for x in found[2].repaired] == [("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "It is")]
    assert [tuple(x) for x in found[None].repaired] == [("user", ""), ("assistant", "Nobody asked.")]
    assert conversation_repair.repair_conversations(turns.limit(0)).count() == 0
