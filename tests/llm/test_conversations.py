import random
import re
from itertools import product

import pytest

from rarecast.llm.conversations import cheapest_edits, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def by_trying_all(turns, spare=4):
    """Cheapest edits of (role initial, fault) turns, by trying every edit and every number of insertions."""
    best = (10 ** 9, "")
    options = []
    for initial, fault in turns:
        extra = 3 * (fault == "cut")
        options.append([("D", "", 4)] + ([] if fault == "gone" else [("K", initial, extra), ("R", "u", 3 + extra), ("R", "a", 3 + extra)]))
    new = [("I" * n, "".join(roles), 3 * n) for n in range(spare) for roles in product("ua", repeat=n)]
    states = {("", ""): 0}  # (audit, roles) -> cost; roles only as far as they matter
    for option in options:
        states = spread(states, new)
        states = spread(states, option)
    for (audit, roles), cost in spread(states, new).items():
        if SOUND.fullmatch(roles):
            best = min(best, (cost, audit))
    return best


def spread(states, edits):
    out = {}
    for (audit, roles), cost in states.items():
        for letters, added, more in edits:
            after = roles + added
            if re.fullmatch("s?(ua)*u?", after):
                key = audit + letters, after
                out[key] = min(out.get(key, 10 ** 9), cost + more)
    least = {}  # of equal ends, dearer starts can't win
    for (audit, roles), cost in out.items():
        end = roles[-1:]
        least[end] = min(least.get(end, (10 ** 9, "")), (cost, audit))
    return {(audit, roles): cost for (audit, roles), cost in out.items() if least[roles[-1:]][0] == cost}


def letters_of(turns):
    return bytes(97 + "sua-".index(i) * 3 + ("ok", "cut", "gone").index(f) for i, f in turns)


@pytest.mark.parametrize("seed", range(60))
def test_cheapest_edits_equal_trying_all(seed):
    rng = random.Random(seed)
    turns = [(rng.choice("suuaa-"), rng.choice(("ok", "ok", "ok", "cut", "gone"))) for _ in range(rng.randint(0, 5))]
    turns = [turn for turn in turns for _ in range(rng.choice((1, 1, 1, 2, 3)))][:7]
    assert cheapest_edits(letters_of(turns)) == by_trying_all(turns)


def test_long_runs():
    assert cheapest_edits(letters_of([("u", "gone")] * 1_000_001)) == (4_000_004, "D" * 1_000_001)
    assert cheapest_edits(letters_of([("u", "ok")] * 1000)) == (1500, "KR" * 500)
    assert cheapest_edits(b"") == (0, "")


def test_faults_and_repaired_turns(spark, monkeypatch):
    monkeypatch.setattr("rarecast.llm.conversations.EDITS_AT_ONCE", 3)
    # chat turns made up for this test
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"),
            (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "Two"), (2, 4, "user", " \t"), (2, 5, "user", "Three."),
            (3, None, None, None), (3, None, "user", ""),
            (None, 7, "assistant", "Alone."), (None, None, "", "No role."),
            (4, 2, "user", "b."), (4, 2, "user", "a."), (4, 1, "tool", "x.")]
    rows += [(5, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(300)]
    turns = spark.createDataFrame([(*row, "clash") for row in rows], "conv_id int, turn int, role string, text string, conv string").repartition(5)
    report, repaired = repair_conversations(turns)
    got = {r["conv"]["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 2, 14, "KDKDKI"), 3: (0, 2, 0, 0, 1, 8, "DD"),
                   None: (0, 0, 0, 0, 1, 3, "RK"), 4: (0, 0, 0, 0, 2, 7, "DKR"), 5: (0, 0, 0, 0, 0, 0, "K" * 300)}
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: r["at"]):
        texts.setdefault(r["conv"]["conv_id"], []).append((r["role"], r["text"]))
    assert texts == {1: [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello. \n")],
                     2: [("user", "One?"), ("assistant", "Two"), ("user", "Three."), ("assistant", "")],
                     None: [("user", "No role."), ("assistant", "Alone.")], 4: [("user", "a."), ("assistant", "b.")],
                     5: [(role, text) for _, _, role, text in rows[15:]]}


def test_no_turns(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.collect() == repaired.collect() == []
