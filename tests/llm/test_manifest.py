"""The manifest against a plain recursive tree of hashes."""

import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from rillet.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_paths(nodes):
    """The root over nodes, and the neighbours on each node's way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i - i % 3
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 3])))
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], paths


def plain_proofs(rows):
    rows = sorted(((r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, plain_leaf(r)), r) for r in rows)
    groups = [[x[0][4] for x in g] for _, g in groupby(rows, key=lambda x: x[0][:2])]
    trees = [plain_paths(g) for g in groups]
    root, tops = plain_paths([t[0] for t in trees])
    return [(leaf, subroot, root, path + top) for (subroot, paths), top, g in zip(trees, tops, groups) for leaf, path in zip(g, paths)]


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumn("root", F.lit("r")).withColumn("tree", F.lit(1)).withColumn("path", F.lit(2))
    found = manifest.proofs(docs, manifest.row_digest(*(F.col(c) for c in COLUMNS)), keep=["doc_id", "root"])
    got = found.select("leaf", "subroot", "root", "path", manifest.folded(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got) == sorted(plain_proofs(rows))
    assert all(r.folded == r.root for r in got)


def test_proofs_equal_a_plain_tree(spark):
    """Groups of one row, of exactly a block, of several blocks; nulls, repeated rows and ids, long texts."""
    sizes = {None: 1, "": 3, "a": 81, "B": 82, "é": 250, "z": 1}
    rows = [(i * 7 % n if n > 90 else i, s, "en" if i % 5 else None, i, f"text {i}\n" if i % 4 else None) for s, n in sizes.items() for i in range(n)]
    rows += [(5, "é", "x", None, ""), (5, "é", "x", None, ""), (None, "é", None, None, None), (None, None, None, None, "ü" * 100_000)]
    check(spark, rows)


def test_many_groups_and_single_rows(spark):
    check(spark, [(i, f"s{i % 100}", "en", 1, "t") for i in range(130)])
    check(spark, [(1, "only", "en", 1, "t")])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert manifest.proofs(docs, manifest.row_digest(F.col("text"))).count() == 0


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("source"), F.concat(F.lit("text "), "id").alias("text"))
    now = F.when(F.col("doc_id") == 42, "other").otherwise(F.col("text"))
    found = manifest.proofs(docs.withColumn("now", manifest.row_digest(now)), manifest.row_digest(F.col("text")), keep=["doc_id", "now"])
    broken = found.where(manifest.folded(F.col("row.now"), F.col("path")) != F.col("root"))
    assert [r.row.doc_id for r in broken.collect()] == [42]
