"""Each stage on small documents with nulls, repeated ids and rows, and columns named like the operators' own.

Insults and credentials are made up for the tests.
"""

import random

import pytest

import corpus_pipeline as stages

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, text_key string, col int, id int, doc int, copies int, key string"


def documents(spark, rows):
    """Documents from (doc_id, text, source)."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "mine", 7, 8, 9, 10, "k") for i, t, s in rows], COLUMNS)


def read(docs):
    assert all((r.text_key, r.col, r.id, r.doc, r.copies, r.key) == ("mine", 7, 8, 9, 10, "k") for r in docs.collect())
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=repr)


def words(seed, count=60):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnop", k=5)) for _ in range(count)]


@pytest.fixture()
def labels_dir(spark, scratch):
    rows = [(i, int(i % 4 == 0), 1) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_toxic_documents_go(spark, labels_dir):
    insults = ["gruffol", "snarkle", "blorgint"]
    texts = [" ".join(words(i, 30) + [insults[i % 3]] * (2 * (i % 4 == 0))) for i in range(240)]
    rows = [(i, t, "a") for i, t in enumerate(texts)] + [(None, None, None), (1, texts[1], "a"), (500, "", "a")]
    kept = read(stages.drop_toxic(spark, documents(spark, rows), labels_dir))
    held_out = {i for i, _ in kept if i is not None and 200 <= i < 240}
    assert held_out == {i for i in range(200, 240) if i % 4}
    assert (None, None) in kept and (500, "") in kept and kept.count((1, texts[1])) == 2


def test_one_of_each_group_stays_also_with_repeated_ids(spark, scratch):
    one, two, three = (words(i) for i in (1, 2, 3))
    near = " ".join(one[:-1] + ["changed"])
    rows = [(5, " ".join(one), "a"), (5, near, "a"), (7, near, "b"), (5, " ".join(two), "a"), (None, " ".join(two), None)]
    rows += [(9, " ".join(three), "a")] * 3 + [(None, " ".join(words(4)), "a"), (None, " ".join(words(4)) + " x", "a"), (1, None, "a"), (2, "", "a"), (3, " ", "a")]
    kept = read(stages.drop_near_copies(spark, documents(spark, rows), scratch))
    assert len([k for k in kept if k[1] in (" ".join(one), near)]) == 1
    assert [i for i, t in kept if t == " ".join(two)] == [5]
    assert [i for i, t in kept if t == " ".join(three)] == [9]
    assert len([k for k in kept if k[0] is None]) == 1
    assert {(1, None), (2, ""), (3, " ")} <= set(kept)


def test_secrets_are_masked(spark, scratch):
    rows = [(1, "password = hunter2hunter2 ok", "a"), (1, "password = hunter2hunter2 ok", "a"), (None, None, None), (2, "", "a"), (3, "clean", "a")]
    found = stages.mask_secrets(spark, documents(spark, rows), scratch)
    texts = read(found)
    assert len(texts) == 5 and not any("hunter2" in (t or "") for _, t in texts) and (3, "clean") in texts and (None, None) in texts
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in found.collect())


def test_sources_are_mixed(spark, scratch):
    rows = [(i % 90, " ".join(words(i, 5 + i % 9)), "ab"[i % 2]) for i in range(180)] + [(1, None, "a"), (2, "", None), (None, "one two three", "c")]
    docs = documents(spark, rows)
    got = read(stages.mix_sources(spark, docs, scratch))
    assert set(got) <= {(i, t) for i, t, _ in rows} and max(map(got.count, got)) <= 2
    size = sum(len((t or "").split()) for _, t, _ in rows)
    assert abs(sum(len(t.split()) for _, t in got) - 1.5 * size) < 0.05 * size


def test_tokens(spark, scratch):
    rows = stages.tokenize(spark, documents(spark, [(1, "Hello there", "a"), (1, "Hello there", "a"), (None, None, None), (2, "", "a")]), scratch).collect()
    assert sorted((r.n_tokens > 0, len(r.token_ids) == r.n_tokens) for r in rows) == [(False, True)] * 2 + [(True, True)] * 2


@pytest.mark.parametrize("stage", [s for _, s in stages.STAGES], ids=[n for n, _ in stages.STAGES])
def test_empty_tables(spark, labels_dir, stage):
    assert stage(spark, documents(spark, []), labels_dir).count() == 0
