"""Ranks and covering ranges against plain versions."""

import random

from rillet.operators.standings import in_position_ranges, with_rank


def test_ranks_with_ties_and_negative_values(spark):
    draw = random.Random(3)
    # Most rows are of one key, and many values repeat.
    rows = [("a" if i % 5 else "b", i, draw.randrange(-40, 40)) for i in range(600)]
    got = with_rank(spark.createDataFrame(rows, "k string, i int, v long"), ["k"], "v").collect()
    assert sorted(map(tuple, got)) == sorted((k, i, v, 1 + sum(k2 == k and v2 > v for k2, _, v2 in rows)) for k, i, v in rows)
    assert with_rank(spark.createDataFrame([], "k string, v long"), ["k"], "v").count() == 0


def test_records_meet_every_range_that_covers_them(spark):
    draw = random.Random(4)
    records = [(p, o) for p in (0, 1) for o in range(0, 300, 3)]
    ranges = [(draw.randrange(2), draw.choice("xy"), first, first + draw.randrange(-5, 120)) for first in range(0, 300, 20)]
    # The same range twice, one that ends where it begins, and one without an end.
    ranges += [ranges[0], (0, "x", 30, 30), (1, "y", 5, None)]
    got = in_position_ranges(spark.createDataFrame(records, "p int, o long"),
                             spark.createDataFrame(ranges, "p int, who string, first long, past long"), ["p"], "o", width=32)
    found = sorted((r.p, r.o, r.who) for r in got.collect() for _ in range(r.times))
    assert found == sorted((p, o, who) for p, o in records for q, who, first, past in ranges
                           if p == q and past is not None and first <= o < past)
