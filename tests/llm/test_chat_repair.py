"""Repairs of short chats against all possible ones, and odd rows. All chats are made up for the test."""

import random
from hashlib import sha256
from heapq import heappop, heappush

from tessera.llm.chat_repair import FAULTS, cheapest_edits, edited_turns, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, fault string"


def searched(turns):
    """The cheapest and then first edits of ``(initial, fault)`` turns, found by trying them all in order of cost."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, roles = heappop(queue)
        body = roles[1:] if roles.startswith("s") else roles
        if at == len(turns) and (not roles or (body and len(body) % 2 == 0)):
            return cost, audit, roles
        fits = "ua"[len(body) % 2]
        heappush(queue, (cost + 2, audit + "I", at, roles + fits))
        if at < len(turns):
            initial, fault = turns[at]
            heappush(queue, (cost + 3, audit + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heappush(queue, (cost + 2 + extra, audit + "R", at + 1, roles + fits))
                if initial == fits or (initial == "s" and not roles):
                    heappush(queue, (cost + extra, audit + "K", at + 1, roles + initial))


def repaired(turns):
    codes = bytes(4 * "sua ".index(initial) + FAULTS.index(fault) for initial, fault in turns)
    edits = list(cheapest_edits(codes))
    roles = "".join(role[0] if role else turns[i][0] for i, edit, role in edits if edit != "D")
    cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[edit] + (edit in "KR" and turns[i][1] == "truncated") for i, edit, _ in edits)
    assert [i for i, _, _ in edits if i >= 0] == list(range(len(turns)))
    return cost, "".join(edit for _, edit, _ in edits), roles


def test_edits_equal_the_first_cheapest_of_all_repairs():
    rng = random.Random(5)
    for _ in range(1_500):
        turns = [(rng.choice("suuaaa "), rng.choice(["", "", "", *FAULTS])) for _ in range(rng.randrange(8))]
        assert repaired(turns) == searched(turns), turns


def test_long_chat():
    turns = [("ua"[i % 2], "") for i in range(200_000)]
    turns[77_777] = ("a", "blank")
    cost, audit, _ = repaired(turns)
    assert cost == 5 and len(audit) == 200_001


def digest(*lines):
    return sha256("\n".join(lines).encode()).hexdigest()


def test_reports(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
        (2, 3, "user", "One."), (2, 3, "user", "One."), (2, 9, "assistant", "cut of"),
        (3, None, "system", "Be kind. \n"), (3, 1, None, None), (3, 2, "user", "x" * 300_000 + "?"),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "Nobody."),
    ]
    turns = spark.createDataFrame([(*row, "x", None) for row in rows], SCHEMA).repartition(3)
    chats = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 4, None)], "conv_id bigint")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(turns, chats).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hello.", "assistant:Hi!")),
        2: (5, 0, 1, 1, 1, 4, "KDK", digest("user:One.", "assistant:cut of")),
        3: (0, 1, 0, 0, 2, 5, "KDKI", digest("system:Be kind. \n", "user:" + "x" * 300_000 + "?", "assistant:")),
        4: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Who?", "assistant:Nobody.")),
    }
    assert edited_turns(turns.where("false")).count() == 0 and repair_report(turns.where("false")).count() == 0
