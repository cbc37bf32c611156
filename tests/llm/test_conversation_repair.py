"""The repair of conversations against an exhaustive search. All turns are made up."""

import hashlib
import heapq
import random

import pytest

from cohortkit.llm import conversation_repair as repair

SCHEMA = "conv_id string, turn int, role string, text string, edit int, place string, audit int"


def frame(spark, rows):
    """Turns with extra columns named like results."""
    return spark.createDataFrame([(*row, 1, "x", 2) for row in rows], SCHEMA)


def search(turns):
    """Lowest cost, first audit and the roles left, by trying edits in order of cost and audit."""
    allowed = {("", "s"), ("", "u"), ("s", "u"), ("a", "u"), ("u", "a")}
    heap, seen = [(0, "", 0, "", "")], set()
    while heap:
        cost, audit, i, last, roles = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, audit, roles
        if (i, last) in seen:
            continue
        seen.add((i, last))
        for new in "ua":
            if (last, new) in allowed:
                heapq.heappush(heap, (cost + 3, audit + "I", i, new, roles + new))
        if i == len(turns):
            continue
        role, state = turns[i]
        heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, roles + (last or "-")))
        if state < 2:
            extra = 3 * state
            if (last, role) in allowed:
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role, roles + role))
            for new in "ua":
                if (last, new) in allowed:
                    heapq.heappush(heap, (cost + 3 + extra, audit + "R", i + 1, new, roles + new))


@pytest.mark.parametrize("stretch", [repair.BATCH_TURNS, 2])
def test_edits_equal_an_exhaustive_search(monkeypatch, stretch):
    monkeypatch.setattr(repair, "BATCH_TURNS", stretch)
    rng = random.Random(4)
    conversations = [[(rng.choice(["s", "u", "a", "u", "a", "", "t"]), rng.choice([0, 0, 0, 1, 2]))
                      for _ in range(rng.randrange(0, 9))] for _ in range(2_000)]
    assert repair.cheapest_edits(conversations) == [search(c) for c in conversations]


def test_repaired_turns_and_summary(spark):
    turns = frame(spark, [
        ("whole", 0, "system", "Be brief."), ("whole", 1, "user", "Hi!"), ("whole", 2, "assistant", "Hello."),
        ("no answer", 0, "user", "Anyone?"),
        ("faults", 7, "user", "One."), ("faults", 3, "assistant", " \n"), ("faults", 7, "user", "One."),
        ("faults", 9, "assistant", "cut off"), ("faults", None, "user", "First."),
        ("odd", None, None, None), ("odd", None, "user", None),
        (None, 1, "user", "Where?"), (None, 2, "user", "Here.")])
    found = {(r.conv_id, r.place): (r.role, r.text, r.edit) for r in repair.repair_turns(turns).collect()}
    assert found == {
        ("whole", 0): ("system", "Be brief.", "K"), ("whole", 1): ("user", "Hi!", "K"),
        ("whole", 2): ("assistant", "Hello.", "K"),
        ("no answer", 0): ("user", "Anyone?", "K"), ("no answer", 1): ("assistant", "", "I"),
        ("faults", 0): ("user", "First.", "K"), ("faults", 1): ("assistant", "", "I"),
        ("faults", 2): ("user", "One.", "K"), ("faults", 3): ("assistant", "cut off", "K"),
        (None, 0): ("user", "Where?", "K"), (None, 1): ("assistant", "Here.", "R")}
    ids = frame(spark, [("gone", 1, "user", "x"), ("whole", 1, "user", "x"), ("gone", 1, None, None)])
    audits = {r.conv_id: r for r in repair.audit_conversations(turns, ids).collect()}
    assert set(audits) == {"whole", "no answer", "faults", "odd", None, "gone"}
    assert audits["faults"][1:8] == (4, 1, 1, 1, 1, 14, "KDIKDK")
    assert audits["gone"][1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert audits["odd"][1:8] == (0, 2, 0, 0, 1, 8, "DD")
    assert audits["no answer"].repaired_sha256 == hashlib.sha256(b"user:Anyone?\nassistant:").hexdigest()


def test_long_conversation_and_empty_table(spark):
    rows = [("long", i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(50_000)]
    audit = repair.audit_conversations(frame(spark, rows)).first()
    assert (audit.cost, audit.audit) == (6, "I" + "K" * 50_000 + "I")
    empty = frame(spark, rows[:1]).limit(0)
    assert repair.audit_conversations(empty).count() == 0
    assert repair.repair_turns(empty).count() == 0
