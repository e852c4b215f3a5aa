"""Estimating jobs stay within their error bounds; name variants match a
plain Python computation."""

import math
import unicodedata
from collections import defaultdict

import pytest

from rillet.plans import topic_queries as tq
from tests.conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimate_within_five_percent(spark, scale):
    folder = tables_dir(scale)
    exact = {(r.topic, r.day): r.players for r in tq.distinct_players_per_day(spark, folder).collect()}
    approx = {(r.topic, r.day): r.players for r in tq.approx_distinct_players_per_day(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_rank(spark, scale):
    folder = tables_dir(scale)
    points = defaultdict(list)
    for r in tq.player_lines(spark, folder, keep=()).collect():
        points[r.name].append(r.point)
    for r in tq.approx_point_quantiles_per_name(spark, folder).collect():
        values = sorted(points[r.name])
        n = len(values)
        assert r.lines == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = next(i for i, v in enumerate(values, 1) if i >= q * n)
            ranks = [i for i, v in enumerate(values, 1) if v == est]
            assert ranks, "the estimate is one of the name's points"
            assert min(abs(k - exact_rank) for k in ranks) <= math.ceil(0.01 * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_players(spark, scale):
    folder = tables_dir(scale)
    counts = defaultdict(int)
    for r in tq.player_lines(spark, folder, keep=()).collect():
        counts[r.name] += 1
    total = sum(counts.values())
    got = {r.name: r for r in tq.approx_heavy_players(spark, folder).collect()}
    for name, c in counts.items():
        if c >= 0.01 * total:
            assert name in got
        if c < 0.005 * total:
            assert name not in got
    for name, r in got.items():
        assert abs(r.lines - counts[name]) <= 0.001 * total
        assert abs(r.share - r.lines / total) < 1e-12


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_name_variants_match_python(spark, scale):
    folder = tables_dir(scale)
    lines = defaultdict(int)
    for r in tq.player_lines(spark, folder, keep=()).collect():
        lines[r.name] += 1
    groups = defaultdict(set)
    for name in lines:
        groups[unicodedata.normalize("NFC", name).strip(" \t\r\n").lower()].add(name)
    want = {
        norm: (sorted(names, key=lambda s: s.encode("utf-8")), sum(lines[n] for n in names))
        for norm, names in groups.items() if len(names) >= 2
    }
    got = {r.norm: (list(r.variants), r.lines) for r in tq.name_variants(spark, folder).collect()}
    assert got == want
