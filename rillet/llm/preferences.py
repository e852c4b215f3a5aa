"""Training examples from pairs of a preferred and a rejected dialogue.

The turns that both dialogues start with are rendered once, as the prompt; what
follows becomes one completion for each, in pieces that say whether a model
should learn them.  Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"


def dialogues(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, turns): each dialogue's turns in order, as structs (role, text).

    Null roles count as user, null texts as empty; turns with the same number
    are in the order of role and text.
    """
    role, text = F.coalesce("role", F.lit("user")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), text.alias("text"))
    ordered = F.array_sort(F.collect_list(turn))
    return turns.groupBy(F.col(key).alias("key")).agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def preferences(chosen: DataFrame, rejected: DataFrame, key: str = "conv_id") -> DataFrame:
    """One example for each key that both tables of turns (key, turn, role, text) have.

    Returns the key, shared_turns (length of the longest common start, at most
    one less than the shorter dialogue, so neither completion is empty), prompt,
    chosen and rejected (arrays of structs (text, learn); only assistant turns
    are learnt) and same (whether the dialogues don't differ).  Rows with a null
    key have no partner and are left out.
    """
    pairs = dialogues(chosen, key).join(dialogues(rejected, key).withColumnRenamed("turns", "others"), "key")
    least = F.least(F.size("turns"), F.size("others"))
    differs = F.transform(F.arrays_zip(F.slice("turns", 1, least).alias("a"), F.slice("others", 1, least).alias("b")), lambda p: p["a"] != p["b"])
    first = F.array_position(differs, F.lit(True))
    common = F.when(first > 0, first - 1).otherwise(least)
    pairs = pairs.withColumn("same", F.col("turns") == F.col("others")).withColumn("shared_turns", F.least(common, least - 1).cast("int"))
    return pairs.select(
        F.col("key").alias(key),
        "shared_turns",
        F.array_join(F.transform(F.slice("turns", 1, F.col("shared_turns")), lambda t: F.concat(_head(t), t["text"], F.lit(END))), "").alias("prompt"),
        _completion("turns").alias("chosen"),
        _completion("others").alias("rejected"),
        "same",
    )


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _completion(turns: str) -> Column:
    """The turns after the prompt: for each its head, never learnt, and its text with the end mark."""
    rest = F.slice(turns, F.col("shared_turns") + 1, F.size(turns))

    def pieces(turn: Column) -> Column:
        head = F.struct(_head(turn).alias("text"), F.lit(False).alias("learn"))
        return F.array(head, F.struct(F.concat(turn["text"], F.lit(END)).alias("text"), (turn["role"] == "assistant").alias("learn")))

    return F.flatten(F.transform(rest, pieces))
