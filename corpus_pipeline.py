"""The steps that turn raw documents into tokens for training.

Each stage takes (spark, docs, sf_dir), with ``sf_dir`` the folder of the
standard tables, works on all documents that the one before it kept, and
returns documents with the same columns; the last returns tokens.  ``run``
applies the stages to the table ``documents`` and stores what each returns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import bpe, mixing, near_copies, secrets, severity
from rillet.llm.common import stored
from rillet.llm.queries import vocabulary
from rillet.plans.tables import table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model doesn't count as toxic.

    Null and empty texts are not toxic.  Each row is judged on its text alone, so
    repeated rows fare alike; without labels, all stay.
    """
    model = severity.fit(docs, table(spark, sf_dir, "labels"))
    return docs.where(~model.score(F.col("text"))["toxic"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs.

    It is the one with the smallest id, and of several such texts, that with the
    smallest hash; null ids come last.  Rows that repeat a document's id and text
    count as one.  Documents without words have no copies and stay.
    """
    rows = _packed(docs)
    gone = near_copies.near_copies(rows, words=5, percent=80, key="id").where(~F.col("kept")).select("id").distinct()
    return rows.join(gone, "id", "left_anti").dropDuplicates(["id"]).select("doc.*")


def _packed(docs: DataFrame) -> DataFrame:
    """(doc, id, text): whole rows as a struct, so that no column clashes with those
    of an operator, and an id that tells apart texts with the same doc_id."""
    return docs.select(F.struct("*").alias("doc"), _id(F.col("doc_id"), F.xxhash64("text")).alias("id"), "text")


def _id(doc_id: Column, text_hash: Column) -> Column:
    return F.struct(doc_id.isNull().alias("none"), doc_id.alias("doc_id"), text_hash.alias("text"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked and n_chars counted anew.

    Null texts stay null, with null for n_chars.
    """
    least = secrets.least_evidence(docs)
    text = secrets.redact(F.col("text"), least)
    clean = docs.withColumn("text", F.when(F.col("text").isNotNull(), text))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of the sources takes it: never, once or twice.

    Documents without words are never taken.  Rows that repeat a document's id and
    text are each taken as often as the one that is taken most.
    """
    taken = mixing.mix(docs).where("copies > 0").groupBy(_id(F.col("doc_id"), F.col("text_key")).alias("id")).agg(F.max("copies").alias("copies"))
    rows = _packed(docs).join(taken, "id")
    return rows.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, source, n_tokens, token_ids) of each row; null and empty texts have no tokens."""
    ids = bpe.Tokenizer(spark, vocabulary("word_bpe_49k.json")).encode(F.col("text"))
    return docs.select("doc_id", "source", ids.alias("token_ids")).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
