"""Repaired conversations against a search over all edits.

The turns are made up for the tests, and damaged on purpose.
"""

import hashlib
import heapq
import random

from rillet.llm import repair

WHITE = " \t\n\v\f\r"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns):
    """Counts, cost and edits by a search for the cheapest way, edit by edit; turns are (turn, role, text)."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    turns = [(n, r or "", x or "") for n, r, x in turns]
    faults, seen = [], set()
    for _, role, text in turns:
        ink = text.strip(WHITE)
        faults.append("blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {n for n, _, _ in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, before, out = heapq.heappop(heap)
        if (i, before) in done:
            continue
        done.add((i, before))
        if i == len(turns) and before in ("", "a"):
            text = "\n".join(out)
            return (gaps, *(faults.count(f) for f in repair.FAULTS), illegal, cost, audit, text)
        for role in ("user", "assistant"):
            if role[0] in NEXT[before]:
                heapq.heappush(heap, (cost + 5, audit + "I", i, role[0], (*out, f"{role}:")))
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, before, out))
            more = 5 if faults[i] == "truncated" else 0
            if faults[i] in ("", "truncated"):
                if role[:1] and role[:1] in NEXT[before]:
                    heapq.heappush(heap, (cost + more, audit + "K", i + 1, role[0], (*out, f"{role}:{text}")))
                for to in ("user", "assistant"):
                    if to[0] in NEXT[before] and to[0] != role[:1]:
                        heapq.heappush(heap, (cost + more + 1, audit + "R", i + 1, to[0], (*out, f"{to}:{text}")))


def check(spark, conversations):
    rows = [(c, n, r, x, "extra", "extra") for c, turns in conversations.items() for n, r, x in turns]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string, conv string")
    found = repair.repair(frame.repartition(3))
    got = {r.conv_id: r for r in found.conversations.collect()}
    digests = {r.conv_id: r.sha256 for r in repair.transcript_digests(found.turns).collect()}
    assert set(got) == {c for c, turns in conversations.items() if turns}
    for conv, row in got.items():
        want = plain_repair(conversations[conv])
        assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal, row.cost, row.audit) == want[:-1], conv
        if row.audit.strip("D"):
            assert digests[conv] == hashlib.sha256(want[-1].encode()).hexdigest()
        else:
            assert conv not in digests
    return found


def test_repairs_equal_a_search_over_all_edits(spark):
    draw = random.Random(3)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Why?\n", "cut off", " \t", "", None, "Ünd. ", "x" * 20_000 + "."]
    cases = {None: [(0, "user", "Hi."), (1, "assistant", "Hello.")], -1: [(None, "user", "Hi."), (None, "user", "Hi.")]}
    for conv in range(400):
        cases[conv] = [(draw.choice([i, i, i, i + 1, None]), draw.choice(roles), draw.choice(texts)) for i in range(draw.randint(1, 9))]
    check(spark, cases)


def test_a_long_conversation_is_parsed_in_pieces(spark):
    draw = random.Random(4)
    long = [(i, draw.choice(["user", "assistant"]), f"Turn {i}{draw.choice(['.', '.', ''])}") for i in range(3000)]
    found = check(spark, {1: long, 2: [(0, "user", "Alone.")], 3: [(0, "user", "Same.")] * 2500})
    first = found.turns.where("conv_id = 2").orderBy("position").collect()
    assert [(r.position, r.edit, r.role, r.text) for r in first] == []


def test_empty_table(spark):
    found = repair.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.conversations.count() == found.turns.count() == 0
