"""Language models against a plain Kneser-Ney model and on held-out texts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm import language, queries
from tests.conftest import tables_dir

ENGLISH = "the river runs past the old mill and under the stone bridge where the children wait for the boat "
GERMAN = "der Fluss fließt an der alten Mühle vorbei und unter der Brücke hindurch wo die Kinder auf das Boot warten "
GREEK = "το ποτάμι περνά από τον παλιό μύλο και κάτω από τη γέφυρα όπου τα παιδιά περιμένουν τη βάρκα "


def plain_runs(text):
    out, last = [], 0
    for c in text:
        s = int(language.symbols()[ord(c)]) if ord(c) < 0x33480 else 0
        if s or last:
            out.append(s)
        last = s
    out = [0, 0, 0, *out]
    return [tuple(out[i : i + 4]) for i in range(len(out) - 3)]


def plain_cost(train, text):
    """The mean cost of a text by the textbook's recursion over dictionaries."""
    counts = [None] * 5
    counts[4] = Counter(r for t in train for r in plain_runs(t))
    for order in (3, 2, 1):
        counts[order] = Counter(r[1:] for r in counts[order + 1])

    def cut(order):
        once, twice = (sum(n == k for n in counts[order].values()) for k in (1, 2))
        return once / (once + 2 * twice) if once and twice else 0.5

    cuts = [0, *(cut(k) for k in range(1, 5))]
    after = [defaultdict(list) for _ in range(5)]
    for order in range(1, 5):
        for run, n in counts[order].items():
            after[order][run[:-1]].append(n)

    def chance(run):
        if not run:
            return 1 / 64
        seen = after[len(run)].get(run[:-1])
        lower = chance(run[1:])
        if not seen:
            return lower
        d = cuts[len(run)]
        return (max(counts[len(run)][run] - d, 0) + d * len(seen) * lower) / sum(seen)

    found = plain_runs(text)
    return sum(-math.log(chance(r)) for r in found) / len(found)


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of shuffled words in two languages, with rows that teach nothing and clashing columns."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(300):
        words = (ENGLISH if i % 3 else GERMAN).split()
        rows.append((i, " ".join(rng.permutation(words)[: 3 + i % 15]), "en" if i % 3 else "de"))
    rows += [(900, None, "en"), (901, ENGLISH, None), (902, "", "fr"), (903, "12 !?", "it"), (904, rows[0][1], "de")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("language", F.lit("x")).withColumn("half", F.lit("y"))


def test_costs_equal_a_plain_model(docs):
    model = language.fit(docs)
    assert sorted(model.languages) == ["de", "en"]
    texts = {name: [r.text for r in docs.where((F.col("lang") == name) & F.col("text").isNotNull()).collect()] for name in model.languages}
    for text in (ENGLISH, GERMAN, GREEK, "Straße, 12 x", "a"):
        costs, length = model.costs(text)
        assert length == len(plain_runs(text))
        for name, cost in zip(model.languages, costs):
            assert cost == pytest.approx(plain_cost(texts[name], text), rel=1e-4)


def test_odd_texts_and_foreign_languages(spark, docs, monkeypatch):
    model = language.fit(docs)
    texts = [ENGLISH, GERMAN, GREEK * 3, None, "", "123 ... \n", "The", "Brücke " * 50_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.f for r in frame.select("doc_id", model.identify(F.col("text")).alias("f")).orderBy("doc_id").collect()]
    assert [f.language for f in got[:2]] == ["en", "de"] and [f.foreign for f in got[:3]] == [False, False, True]
    assert [f.language for f in got[3:]] == ["und", "und", "und", "en", "de"]
    assert all(0 <= f.score <= 1 for f in got) and got[0].score > 0.9
    monkeypatch.setattr(language, "SLICE", 7)
    assert np.allclose(model.costs(ENGLISH + "  ...  \n" + GERMAN)[0], [plain for plain in model.costs(ENGLISH + GERMAN)[0]])


def test_no_texts_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.fit(empty)
    assert spark.createDataFrame([("Hello",)], "text string").select(model.identify(F.col("text"))["language"]).first()[0] == "und"
    assert empty.select(model.identify(F.col("text"))).count() == 0


def test_held_out_documents(spark):
    folder = tables_dir("sf0.01")
    found = queries.document_languages(spark, folder)
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert sum(r.foreign for r in rows) <= 0.03 * len(rows)
