"""Randomized inputs against plain Python versions of the same rules."""

import datetime as dt
import random

import pytest

from rillet.operators import changelogs as cl
from rillet.operators import files as landed

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_copied_files_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    # Made-up files over a tiny line alphabet, so many files are copies.
    files = {}
    for i in range(60):
        n = rnd.randint(1, 3)
        files[f"f{i:02d}"] = (T0 + dt.timedelta(seconds=rnd.randint(0, 5)), [rnd.choice("ab") for _ in range(n)])
    rows = [(p, mt, k + 1, v) for p, (mt, lines) in files.items() for k, v in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_path string, file_modified timestamp, line_no int, value string")
    want = set()
    for p, (mt, lines) in files.items():
        same = [(m, q) for q, (m, ls) in files.items() if ls == lines]
        orig_mt, orig = min(same)
        if orig != p:
            want.add((p, orig, len(lines), int((mt - orig_mt).total_seconds() * 1_000_000)))
    got = {tuple(r) for r in landed.copied_files(df).collect()}
    assert got == want


def python_check(rows):
    """The changelog rules written plainly in Python."""
    rank = {"-U": 0, "+I": 1, "+U": 2}
    rows = sorted(set(rows), key=lambda r: (r[2], r[0], rank.get(r[1], 3), r[1]))
    out = set()
    by_name = {}
    for r in rows:
        by_name.setdefault(r[2], []).append(r)
    for name, rs in by_name.items():
        ops = {}
        for seq, op, _, _, _ in rs:
            ops.setdefault(seq, set()).add(op)
        last_set = None
        for i, (seq, op, _, p, x) in enumerate(rs):
            if i == 0 and op != "+I":
                out.add((seq, op, name, "first_not_insert"))
            if i > 0 and op == "+I":
                out.add((seq, op, name, "insert_again"))
            if (op == "-U" and "+U" not in ops[seq]) or (op == "+U" and "-U" not in ops[seq]):
                out.add((seq, op, name, "unpaired"))
            if op == "-U" and last_set is not None and last_set != (p, x):
                out.add((seq, op, name, "stale_retract"))
            if op not in rank:
                out.add((seq, op, name, "op_unknown"))
            if op in ("+I", "+U"):
                last_set = (p, x)
    return out


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_changelog_checks_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = set()
    for _ in range(300):
        seq = rnd.randint(0, 40)
        op = rnd.choice(["+I", "-U", "+U", "-U", "+U", "x"])
        rows.add((seq, op, rnd.choice(["a", "b", "c"]), rnd.randint(0, 3), rnd.randint(0, 2)))
    # Keep one row per (seq, op, name), as the stored changelog promises.
    unique = {}
    for r in sorted(rows):
        unique.setdefault((r[0], r[1], r[2]), r)
    data = list(unique.values())
    df = spark.createDataFrame(data, "seq bigint, op string, name string, sum_point bigint, sum_xp bigint")
    got = {tuple(r) for r in cl.check_changes(df, bucket_width=7).collect()}
    assert got == python_check(data)
