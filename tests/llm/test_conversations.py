import itertools
import re

import pytest

from orderlens.llm import conversations

SOUND = re.compile("(s?(ua)+)?")


def brute_force(turns):
    """Try every series of edits with up to four insertions."""
    best = None
    for n in range(len(turns), len(turns) + 5):
        for audit in itertools.product("DIKR", repeat=n):
            if n - audit.count("I") != len(turns):
                continue
            rest, cost, slots = iter(turns), 0, []
            for edit in audit:
                turn = "" if edit == "I" else next(rest)
                cost += {"D": 4, "I": 3, "K": 0, "R": 3}[edit] + 3 * (turn.isupper() and edit != "D")
                if turn == "x" and edit != "D":
                    break
                if edit != "D":
                    slots.append(turn.lower() if edit == "K" else "ua")
            else:
                if (best is None or (cost, "".join(audit)) < best) and any(SOUND.fullmatch("".join(r)) for r in itertools.product(*slots)):
                    best = cost, "".join(audit)
    return best


@pytest.mark.parametrize("length", range(4))
def test_edits_are_the_cheapest(length):
    for turns in map("".join, itertools.product("suaoxSUA" if length < 3 else "suaxU", repeat=length)):
        assert conversations.cheapest_edits(turns) == brute_force(turns), turns


def test_long_conversations_are_searched_once():
    cost, audit = conversations.cheapest_edits("s" + "uau" * 20_000)
    assert (cost, len(audit)) == (60_000, 80_001)


def test_faults_and_repaired_turns(spark):
    # made-up turns: nulls, repeats, a truncated text, large ids, a conversation without numbers
    rows = [
        (2**60 + 1, 0, "system", "Be kind."), (2**60 + 1, 1, "user", "Hi?"), (2**60 + 1, 1, "user", "Hi?"), (2**60 + 1, 4, "user", "And then"),
        (None, None, "assistant", "Yes! \n"), (None, None, None, "No."), (3, 5, "user", None), (4, 2, "user", "A."), (4, 3, "assistant", "B."),
    ]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn long, role string, text string, fault string, place int")
    summaries, turns = conversations.repair(table)
    found = {r.conv_id: tuple(r)[1:] for r in summaries.collect()}
    assert found == {
        2**60 + 1: (2, 0, 1, 1, 2, 10, "KKDR"), None: (0, 0, 0, 0, 1, 3, "RK"),
        3: (0, 1, 0, 0, 0, 4, "D"), 4: (0, 0, 0, 0, 0, 0, "KK"),
    }
    left = {}
    for r in turns.orderBy("step").collect():
        left.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    assert left[None] == [(None, "user", "No."), (None, "assistant", "Yes! \n")]
    assert left[4] == [(2, "user", "A."), (3, "assistant", "B.")]
    assert 3 not in left
    assert SOUND.fullmatch("".join(role[0] for _, role, _ in left[2**60 + 1]))
    assert conversations.repair_report(table.limit(0)).count() == 0
