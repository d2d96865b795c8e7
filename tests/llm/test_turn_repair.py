import random

from carelake.llm import turn_repair
from carelake.llm.turn_repair import Turn, repair, repair_summaries, repair_turns


def every_repair(turns, before=""):
    """Cost and edits of all repairs that insert at most two turns in a row."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    for inserted in range(3):
        if not turns:
            if before in ("", "a"):
                yield 3 * inserted, "I" * inserted
        else:
            (initial, fault), rest = turns[0], turns[1:]
            steps = [(4, "D", before)]
            if fault not in ("blank", "duplicate"):
                broken = 3 * (fault == "truncated")
                steps.append((3 + broken, "R", "a" if before == "u" else "u"))
                if initial and initial in follows[before]:
                    steps.append((broken, "K", initial))
            for cost, edit, after in steps:
                yield from ((3 * inserted + cost + more, "I" * inserted + edit + edits) for more, edits in every_repair(rest, after))
        before = "a" if before == "u" else "u"


def test_repairs_are_the_cheapest_and_read_first(monkeypatch):
    draw = random.Random(1)
    for piece in (2, 3, 64):
        monkeypatch.setattr(turn_repair, "PIECE", piece)
        for _ in range(150):
            turns = [(draw.choice(["s", "u", "a", "u", "a", "x", ""]), draw.choice([None] * 5 + ["blank", "duplicate", "truncated"]))
                     for _ in range(draw.randint(1, 5))]
            found = list(repair(iter([Turn(i, role, "text", fault) for i, (role, fault) in enumerate(turns)])))
            assert (sum(e[4] for e in found), "".join(e[3] for e in found)) == min(every_repair(turns)), turns


def test_repaired_turns(spark):
    """Made-up conversations with a repeated row and one of NULLs."""
    rows = [(1, 0, "user", "Hello."), (1, 1, "user", "Are you there?"), (1, 2, "assistant", "Yes."), (1, 2, "assistant", "Yes."),
            (2, 5, "user", "Why?"), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    repaired = repair_turns(turns)
    kept = [tuple(r) for r in repaired.where("edit <> 'D'").orderBy("conv_id", "place").select("conv_id", "role", "text").collect()]
    assert kept == [(1, "user", "Hello."), (1, "assistant", ""), (1, "user", "Are you there?"), (1, "assistant", "Yes."), (2, "user", "Why?"), (2, "assistant", "")]
    found = {r.conv_id: r for r in repair_summaries(repaired).collect()}
    assert (found[1].audit, found[1].cost, found[1].duplicate, found[1].illegal) == ("KIKKD", 7, 1, 2)
    assert (found[None].audit, found[None].blank, found[None].gaps) == ("D", 1, 0)
    assert repair_turns(turns.limit(0)).count() == 0 == repair_summaries(repair_turns(turns.limit(0))).count()
