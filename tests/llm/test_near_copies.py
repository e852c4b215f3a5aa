"""Near duplicates against brute force over small tables."""

import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rillet.llm import fingerprints, near_copies, near_vectors
from rillet.llm.components import bucket_groups, components
from tests.conftest import tables_dir


def smallest(items, links):
    """The smallest item that links reach from each."""
    root = {i: i for i in items}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in items}


def plain_shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return set()
    return {tuple(found[i : i + words]) for i in range(max(len(found) - words, 0) + 1)}


@pytest.mark.parametrize("words", [2, 5])
def test_near_documents_equal_brute_force(spark, words):
    real = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet").where("n_chars < 3000").limit(400).collect()]
    base = [f"w{i}" for i in range(40)]
    family = [(1000 + i, " ".join(base[:i] + ["x"] + base[i + 1 :])) for i in range(40)] + [(999, " ".join(base))]
    rows = real + family + [(2000, None), (2001, ""), (2002, " "), (2003, "One"), (2004, "one"), (2005, "one"), (2006, "É é"), (2007, "é é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("set_id", F.lit(1)).withColumn("n", F.lit("x"))
    sets = {i: plain_shingles(t, words) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest(sets, links)
    got = near_copies.near_copies(docs, words, 80).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_and_repeated_documents(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, "z")], "doc_id long, text string")
    assert {r.component_id for r in near_copies.near_copies(docs.where("text <> 'z'")).collect()} == {1}
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    vectors = [c + s * rng.normal(size=16) for c in centres for s in (0, 0.1, 0.3, 0.4)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, vectors[0].tolist()), (501, (3 * vectors[0]).tolist())]
    odd = [(600, None), (601, [0.0] * 16), (602, [None] * 16), (603, [float("nan")] * 16), (604, [float("inf")] + [0.0] * 15), (605, [1.0, 2.0]), (606, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("copy", F.lit(0))
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    links = [(a, b) for a in units for b in units if a < b and units[a] @ units[b] >= 0.9]
    want = smallest([*units, *(i for i, _ in odd)], links)
    got = near_vectors.near_vectors(table).collect()
    assert {r.vec_id: r.component_id for r in got} == want
    assert {r.vec_id: r.n_links for r in got} == {i: sum(i in link for link in links) for i in want}
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def test_components_of_chains_and_rings(spark):
    rng = np.random.default_rng(3)
    names = rng.permutation(300)
    links = [(int(names[i]), int(names[i + 1])) for i in range(120)] + [(int(names[150 + i]), int(names[150 + (i + 1) % 40])) for i in range(40)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest({x for a, b in links if a != b for x in (a, b)}, links)
    assert got == want


def test_every_pair_of_a_bucket_counts(spark):
    """Chains through one full bucket, in which each item resembles two others only."""
    items = np.random.default_rng(4).permutation(60).tolist()
    links = [(min(p), max(p)) for p in zip(items, items[1:]) if items.index(p[0]) % 20 != 19]
    table = spark.createDataFrame(links, "a long, b long")
    members = spark.createDataFrame([(i, b) for i in items for b in ([1, 2] if i % 2 else [1])] + [(99, 3)], "item long, bucket long")
    got = {r.node: r.root for r in bucket_groups(members, lambda pairs: pairs.join(table, ["a", "b"])).collect()}
    assert got == smallest(items, links)
    assert bucket_groups(members.limit(0), lambda pairs: pairs).count() == 0


def test_tiles_connect_what_is_similar(spark, monkeypatch):
    """Edited copies in one bucket per rare shingle, cut into many tiles."""
    monkeypatch.setattr(near_copies, "TILE", 8)
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(200)]
    sets = {}
    for i in range(60):
        words = [w if rng.random() > (0.02 if i % 3 else 0.08) else f"x{i}" for w in base]
        sets[i] = near_copies.shingles(" ".join(words), 2)
    signatures = np.array([near_copies.signature(s) for s in sets.values()])
    bins = (signatures & np.uint64(0xFFFF)).astype(np.uint16)
    table = spark.createDataFrame([(i, i, len(sets[i]), bins[i].tobytes(), sets[i].tobytes()) for i in sets], "item long, root long, n long, bins binary, shingles binary")
    members = near_copies.rare_buckets(table, 80).join(table.select("item", "bins", "shingles"), "item")
    alike = [(a, b) for a in sets for b in sets if a < b and 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
    got = [(r.a, r.b) for r in near_copies.tile_links(members, 80).collect()]
    assert alike and {(min(p), max(p)) for p in got} <= set(alike)
    assert smallest(sets, got) == smallest(sets, alike)


@pytest.mark.parametrize("same", [True, False])
def test_products_of_a_tile_find_each_link_once(monkeypatch, same):
    """Groups that cross the borders of rows and columns, copies that count as several, and a side that ends within a slice."""
    monkeypatch.setattr(near_vectors, "SLICE", 8)
    monkeypatch.setattr(near_vectors, "WIDTH", 20)
    draw = np.random.default_rng(5)
    unit = np.repeat(draw.normal(size=(30, 12)), 4, axis=0) + 0.15 * draw.normal(size=(120, 12))
    unit = draw.permutation(unit / np.linalg.norm(unit, axis=1, keepdims=True))
    side = pd.DataFrame({"copy": np.arange(120), "n": 1 + np.arange(120) % 3, "turned": [x.tobytes() for x in unit]})
    left, right = (side, side) if same else (side[:70], side[70:])
    blocks, budgets = [np.arange(b, 12, 2) for b in (0, 1)], np.array([0.1, 0.1]) + near_vectors.SLACK
    found = pd.concat([near_vectors.tile_links(left, right, b, blocks, budgets, 0.9, same) for b in (0, 1)])
    near = np.argwhere(np.triu(unit @ unit.T >= 0.9, 1))
    near = near if same else near[(near[:, 0] < 70) & (near[:, 1] >= 70)]
    want = np.zeros(120, int)
    for i, j in near:
        want[i] += side["n"][j]
        want[j] += side["n"][i]
    assert len(near) > 40 and found.groupby("copy")["links"].sum().to_dict() == {i: n for i, n in enumerate(want) if n}
    assert smallest(range(120), found[["copy", "root"]].to_numpy().tolist()) == smallest(range(120), near.tolist())


def test_a_vector_meets_three_strips_in_each_of_two_blocks(spark):
    vectors = np.random.default_rng(3).normal(size=(400, 24))
    distinct = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(vectors)], "copy long, n long, vector array<double>")
    comparing = near_vectors._links(distinct, 24, 0.9)._jdf.queryExecution().analyzed()
    dealt = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(spark._jsparkSession, comparing.children().head())
    assert 400 < dealt.count() <= 6 * 400


def test_near_vectors_link_within_every_length(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.1]), (2, [0.0, 1.0]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.0, 0.0]), (5, [1.0, 0.1, 0.0]), (6, [0.0, 0.0, 1.0]), (7, [1.0]), (8, [1.0]), (9, [0.0, 0.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (2, 3), 4: (2, 3), 5: (2, 3), 6: (0, 6), 7: (1, 7), 8: (1, 7), 9: (0, 9)}


def test_half_alike_documents_are_found(spark):
    def text(pair, words):
        return " ".join(f"w{pair}x{i}" for i in words)

    docs = [(2 * p + side, text(p, range(50 * side, 150 + 50 * side))) for p in range(40) for side in (0, 1)]
    got = near_copies.near_copies(spark.createDataFrame(docs, "doc_id long, text string"), words=1, percent=50).collect()
    assert {r.doc_id: r.component_id for r in got} == {d: d - d % 2 for d, _ in docs}
    assert [near_copies.band_width(p) for p in (100, 80, 60, 50, 8)] == [5, 5, 3, 2, 1]
    with pytest.raises(ValueError):
        near_copies.near_copies(spark.createDataFrame(docs, "doc_id long, text string"), percent=7)


def plain_groups(prints, least):
    """The smallest index that each fingerprint is connected with, from all pairs."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if len(prints[i]) > 1 and len(prints[j]) > 1 and fingerprints.alike(prints[i], prints[j]) >= least:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def edited_families(families, copies, words, changes, seed=0):
    """Texts made up for the test: families of edited copies."""
    draw = random.Random(seed)
    texts = []
    for _ in range(families):
        base = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(words)]
        for _ in range(copies):
            text = list(base)
            for _ in range(changes):
                text[draw.randrange(words)] = "".join(draw.choices("abcdefghijklmnop", k=5))
            texts.append(" ".join(text))
    return texts


def test_fingerprint_groups_equal_brute_force(spark, monkeypatch):
    """Families near the wanted likeness, so that hubs don't settle their buckets; tiles of a few texts."""
    monkeypatch.setattr(fingerprints, "TILE", 16)
    texts = [*edited_families(6, 40, 150, 6), *edited_families(20, 3, 40, 1, seed=1), None, "", "", "x", "x"]
    prints = fingerprints.fingerprints([t or "" for t in texts])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in fingerprints.near_texts(docs, 0.7).collect()}
    want = plain_groups(prints, 0.7)
    assert len(set(want)) < len(texts) - 40
    # Every group is one of the plain version's, and nearly all are whole.
    assert all(want[i] == want[g] for i, g in got.items())
    assert sum(got[i] == w for i, w in enumerate(want)) >= 0.98 * len(texts)


def test_bands_find_most_pairs_that_are_just_alike_enough():
    """Pairs between 0.8 and 0.85 alike: nine of ten share a bucket, also with the longer bands of a large corpus."""
    texts = edited_families(900, 2, 120, 4, seed=2)
    prints = fingerprints.fingerprints(texts)
    pairs = [(a, b) for a, b in zip(prints[::2], prints[1::2]) if 0.8 <= fingerprints.alike(a, b) < 0.85]
    assert len(pairs) > 50
    for count in (100_000, 10**10):
        shape = fingerprints.shape(count, 0.8)
        met = sum(bool(set(fingerprints.bands(a, *shape)) & set(fingerprints.bands(b, *shape))) for a, b in pairs)
        assert met >= 0.9 * len(pairs)


def test_matrix_of_likeness_equals_single_comparisons():
    prints = [p for p in fingerprints.fingerprints(["", "a", "ab", *edited_families(4, 5, 60, 3), *edited_families(3, 3, 200, 9)]) if len(p) > 1]
    found = fingerprints.alike_pairs(prints, prints[::-1], 0.6)
    assert found.tolist() == [[fingerprints.alike(a, b) >= 0.6 for b in prints[::-1]] for a in prints]


def test_small_buckets_share_tiles(spark):
    members = spark.range(6000).selectExpr("id div 3 as bucket", "id as item")
    tiles = fingerprints.in_tiles(members).groupBy("few", "tile", "low", "high").agg(F.count("*").alias("n")).collect()
    assert len(tiles) <= 3 and sum(t.n for t in tiles) == 6000


def test_tiles_of_small_and_large_buckets_find_all_that_is_alike(spark):
    texts = [*edited_families(12, 5, 60, 3), *edited_families(8, 4, 300, 9)]
    prints = sorted({p for p in fingerprints.fingerprints(texts) if len(p) > 1})
    buckets = [(b, i) for i in range(len(prints)) for b in (i % 9, 100 + i % 2)]
    members = spark.createDataFrame(buckets, "bucket long, item long")
    known = spark.createDataFrame(list(enumerate(prints)), "item long, fingerprint string")
    links = [(r.a, r.b) for r in fingerprints.tile_links(members, known, 0.7).collect()]
    alike = [(i, j) for i in range(len(prints)) for j in range(i) if (i % 9 == j % 9 or i % 2 == j % 2) and fingerprints.alike(prints[i], prints[j]) >= 0.7]
    assert alike and smallest(range(len(prints)), links) == smallest(range(len(prints)), alike)
