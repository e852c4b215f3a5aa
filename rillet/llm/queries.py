"""Ready-made jobs of the text operators over a folder of the standard tables.

Each takes (spark, tables_dir) and returns one result.  Vocabulary files come
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import bpe, common, fingerprints, language, mixing, near_copies, near_vectors, ordered, quality, secrets, severity, shards
from rillet.plans.tables import table

SCORE_FOR_GOOD = 0.3


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxic_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = table(spark, tables_dir, "documents")
    model = severity.fit(docs, table(spark, tables_dir, "labels"))
    return docs.select("doc_id", model.score(F.col("text")).alias("s")).select("doc_id", "s.*")


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    common.small_batches(spark)
    tokenizer = bpe.Tokenizer(spark, vocabulary("word_bpe_49k.json"))
    docs = table(spark, tables_dir, "documents").select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    docs = docs.withColumn("decoded", tokenizer.decode(F.col("ids")))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of every document in a mix half as large again, with sources weighed 5, 2 and 1 in turn."""
    found = mixing.mix(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target", "taken", "copies")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fingerprints follow an edit: every document against itself with its
    latter half replaced by the start of the next document, and against that one;
    and the groups of documents that near texts connect."""
    pairs = ordered.with_next(table(spark, tables_dir, "documents"))
    size = F.char_length("text")
    edited = F.concat(F.expr("left(text, cast(char_length(text) - floor(char_length(text) / 2) as int))"), F.expr("left(next_text, cast(floor(char_length(text) / 2) as int))"))
    pairs = pairs.select("doc_id", size.cast("long").alias("n_chars"), "text", "next_text", edited.alias("edited"))
    prints = pairs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), *(fingerprints.fingerprint(F.col(c)).alias(n) for c, n in (("text", "fingerprint"), ("edited", "edited_fingerprint"), ("next_text", "next_fingerprint"))))
    near_edited, near_next = (fingerprints.likeness(F.col("fingerprint"), F.col(c)) for c in ("edited_fingerprint", "next_fingerprint"))
    return fingerprints.near_prints(prints.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", near_edited.alias("near_edited"), near_next.alias("near_next")))


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secrets.find(F.col("text"), secrets.least_evidence(docs)).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"] != "random")
    counts = [F.expr(f"cast(size(filter(found, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in secrets.KINDS]
    return found.select("doc_id", *counts[:3], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"), counts[3])


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = quality.fit(docs.where(~held_out), table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= SCORE_FOR_GOOD).cast("int"))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    found = near_copies.near_copies(table(spark, tables_dir, "documents"), words=2, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences in training order; the index of the files."""
    return shards.write_shards(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings at a cosine of 0.9 or more."""
    return near_vectors.near_vectors(table(spark, tables_dir, "embeddings"), cosine=0.9)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.foreign")
