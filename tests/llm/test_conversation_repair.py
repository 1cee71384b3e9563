"""Repairs against a search over all edits, and hand-made cases. All conversations are made up."""

from __future__ import annotations

import hashlib
import random

from ledgerflow.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn int, role string, text string, key string, report long"


def by_search(turns: bytes) -> tuple[int, str]:
    """Cheapest edits from the end back, the first in the alphabet of equal ones."""
    never = (1 << 30, "")
    ahead = None
    for n in range(len(turns), -1, -1):
        best = [never] * 4
        for _ in range(4):
            for last in range(4):
                follows = (2, 2, 3, 2)[last]
                ways = [(best[follows][0] + 5, "I" + best[follows][1])]
                if ahead is None:
                    ways += [(0, "")] if last in (0, 3) else []
                else:
                    role, fault = divmod(turns[n], 3)
                    ways.append((ahead[last][0] + 2, "D" + ahead[last][1]))
                    if fault < 2:
                        ways.append((ahead[follows][0] + 1 + 5 * fault, "R" + ahead[follows][1]))
                        if role == follows or (role == 1 and last == 0):
                            ways.append((ahead[role][0] + 5 * fault, "K" + ahead[role][1]))
                best[last] = min(best[last], *ways)
        ahead = best
    return ahead[0]


def test_edits_equal_a_full_search():
    pick = random.Random(2)
    for _ in range(3000):
        turns = bytes(pick.choices(range(12), k=pick.randrange(12)))
        assert repair.cheapest_edits(turns) == by_search(turns), turns
    for weights in ([1] * 12, [1, 0, 0, 1, 0, 0, 20, 1, 1, 20, 1, 1]):
        turns = bytes(pick.choices(range(12), weights, k=700))
        assert repair.cheapest_edits(turns) == by_search(turns)


def test_reports_and_repaired_turns(spark):
    conversations = {
        1: [(0, "system", "Be nice."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
        2: [(0, "user", "Hi!"), (0, "user", "Hi!"), (3, "assistant", "Well, it"), (4, "user", " \t"), (7, "assistant", "Bye. ")],
        3: [(None, "user", "A."), (0, None, "B?")],
        4: [(5, "tool", None)],
    }
    rows = [(c, n, role, text, "x", 1) for c, turns in conversations.items() for n, role, text in turns]
    rows += [(None, 1, "user", "Whose?", "x", 1), (None, 2, "assistant", "Nobody's.", "x", 1)]
    pick = random.Random(3)
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    listed = spark.createDataFrame([(1,), (9,)], "conv_id long")
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    expected = {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be nice.", "user:Hi!", "assistant:Hello.")),
        2: (4, 1, 1, 1, 1, 6, "KDDDK", digest("user:Hi!", "assistant:Bye. ")),
        3: (0, 0, 0, 0, 1, 1, "KR", digest("user:A.", "assistant:B?")),
        4: (0, 1, 0, 0, 0, 2, "D", digest()),
        9: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Whose?", "assistant:Nobody's.")),
    }
    assert {r["conv_id"]: tuple(r)[1:] for r in repair.repair_reports(table, listed).collect()} == expected
    turns = sorted((r["turn"], r["role"], r["text"]) for r in repair.repaired_turns(table).filter("conv_id = 2").collect())
    assert turns == [(0, "user", "Hi!"), (1, "assistant", "Bye. ")]
    assert repair.repair_reports(table.limit(0)).count() == 0


def test_a_very_long_conversation_is_one_stream(spark):
    turns = [(1, n, "user" if n % 2 == 0 else "assistant", f"Line {n}.") for n in range(30_001)]
    found = repair.repair_reports(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).first()
    assert (found["cost"], len(found["audit"]), found["illegal"]) == (2, 30_001, 0)
