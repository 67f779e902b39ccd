"""Repaired conversations against a search through all edits. All turns are made up for the tests."""

import random

from footfall.llm import conversation_repair
from tests.llm import brute

ROLES = ["system", "user", "assistant", "user", "assistant", "tool", "", "sage"]
TEXTS = ["", " \t", "Yes.", "No!", "and then", "why? \n", "1", "2.", "3.", "4.", "5."]
COLUMNS = "conv_id string, turn long, role string, text string, kind string, digest int"


def made_up_conversations(many: int) -> dict:
    """Turn numbers have gaps and are never shared by different turns; the first may be null, and some turns come twice."""
    pick, found = random.Random(5), {}
    for name in [None, *map(str, range(many))]:
        turns = []
        for number in sorted(pick.sample(range(40), pick.randrange(1, 15))):
            turn = (number if turns else pick.choice([None, number]), pick.choice(ROLES), pick.choice(TEXTS))
            turns += [turn] * pick.choice([1, 1, 1, 1, 2])
        found[name] = turns
    return found


def shuffled_rows(spark, conversations: dict):
    rows = [(name, *turn, "x", 1) for name, turns in conversations.items() for turn in turns]
    random.Random(6).shuffle(rows)
    return spark.createDataFrame(rows, COLUMNS)


def test_repairs_are_the_cheapest(spark):
    conversations = made_up_conversations(400)
    turns = shuffled_rows(spark, conversations)
    reports = {r["conv_id"]: tuple(r)[1:] for r in conversation_repair.reports(turns).collect()}
    kept = {name: [] for name in conversations}
    for r in conversation_repair.repaired_turns(turns).orderBy("conv_id", "turn").collect():
        assert r["turn"] == len(kept[r["conv_id"]])
        kept[r["conv_id"]].append((r["role"], r["text"]))
    for name, own in conversations.items():
        assert (reports[name], kept[name]) == brute.repaired(own), own


def test_long_conversations_are_repaired_whole(spark):
    """One conversation holds nearly all turns; every 50th has lost its end."""
    turns = [(i, ROLES[1 + i % 2], f"{i}" + "." * (i % 50 > 0)) for i in range(20_002)]
    report = conversation_repair.reports(shuffled_rows(spark, {"long": turns, "short": turns[:2]})).where("conv_id = 'long'").first()
    assert report["truncated"] == 401 and report["cost"] == 401
    assert report["audit"] == "K" * 20_002


def test_nulls_and_no_turns(spark):
    rows = spark.createDataFrame([("a", None, None, None, None, None)], COLUMNS)
    assert tuple(conversation_repair.reports(rows).first())[1:8] == (0, 1, 0, 0, 0, 3, "D")
    assert conversation_repair.repaired_turns(rows).count() == 0
    assert conversation_repair.reports(rows.limit(0)).count() == 0
