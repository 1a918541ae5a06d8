"""Conversation repair against a search through all repairs."""

import hashlib
import re
from itertools import product

import numpy as np

from fundlake.llm import repair

GRAMMAR = re.compile("(s?(ua)+)?")


def all_repairs(turns, most=7):
    """The least (cost, edits) over every sequence of edits with at most ``most`` insertions."""
    best = None
    for n in range(len(turns) + 1 + most):
        if n < len(turns):
            continue
        for edits in product("DIKR", repeat=n):
            if n - edits.count("I") != len(turns):
                continue
            ways, at = [("", 0)], 0
            for edit in edits:
                role, fault = ("", "") if edit == "I" else turns[at]
                at += edit != "I"
                late = fault == "truncated"
                if edit == "D":
                    ways = [(r, c + 3) for r, c in ways]
                elif fault in ("blank", "duplicate"):
                    ways = []
                elif edit == "K":
                    ways = [(r + (role or "?"), c + late) for r, c in ways]
                else:
                    ways = [(r + x, c + 2 + late) for r, c in ways for x in "ua"]
            for roles, cost in ways:
                if GRAMMAR.fullmatch(roles):
                    best = min(best or (99, ""), (cost, "".join(edits)))
    return best


def test_cheapest_edits_equal_a_search_through_all_repairs(monkeypatch):
    rng = np.random.default_rng(3)
    cases = [[(str(rng.choice(list("suax"))), str(rng.choice(["", "", "truncated", "blank", "duplicate"]))) for _ in range(n)]
             for n in (0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 4, 4, 4, 4)]
    want = [all_repairs(turns, most=4) for turns in cases]
    for part in (256, 2, 1):
        monkeypatch.setattr(repair, "PART", part)
        assert [repair.cheapest_edits(turns) for turns in cases] == want
    turns = [(str(r), "") for r in rng.choice(list("uas"), 700)]
    found = repair.cheapest_edits(turns)
    monkeypatch.setattr(repair, "PART", 1000)
    assert repair.cheapest_edits(turns) == found


def test_reports_by_hand(spark, monkeypatch):
    rows = [  # made up for the test
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!\n"),
        (2, 5, "assistant", "Yes"), (2, 1, "user", "Really?"), (2, 1, "user", "Really?"), (2, None, None, None),
        (3, 3, "user", "And\nso on."), (3, 4, "bot", "\t "), (4, None, "user", None),
        (None, 0, "user", "Lost?"), (None, 1, "bot", "Found."),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, real string")
    listed = spark.createDataFrame([(1,), (7,), (7,), (None,)], "conv_id long")

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hello?\nassistant:Hi!\n")),
        2: (3, 1, 1, 1, 2, 7, "DKDK", digest("user:Really?\nassistant:Yes")),
        3: (0, 1, 0, 0, 1, 5, "KDI", digest("user:And\nso on.\nassistant:")),
        4: (0, 1, 0, 0, 0, 3, "D", digest("")),
        7: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 1, 2, "KR", digest("user:Lost?\nassistant:Found.")),
    }
    for held in (8 << 20, 5):
        monkeypatch.setattr(repair, "HELD", held)
        found = {r.conv_id: tuple(r)[1:] for r in repair.repair(frame, listed).collect()}
        assert found == want
    assert repair.repair(frame.limit(0)).count() == 0


def test_a_long_conversation_is_read_through(spark):
    n = 20_000
    frame = spark.range(n).selectExpr(
        "1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id div 2 * 2 % 9000, repeat(' word', 200), '.') text")
    row = repair.repair(frame).first()
    assert (row.gaps, row.duplicate, row.cost) == (0, n - 9000, 3 * (n - 9000)) and row.audit == "K" * 9000 + "D" * (n - 9000)
