"""Preference pairs as training text: one shared prompt and two masked completions.

The prompt is the longest run of leading turns that the chosen and the rejected conversation share.
What follows differs, and only the assistant's words in it are to be learned; the mask says where
they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written: role, text, end of turn.
OPENING = "<|{}|>\n"
CLOSING = "<|end|>\n"


def _opening(turn: Column) -> Column:
    before, after = OPENING.split("{}")
    return F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("")), F.lit(after))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(CLOSING))


def render(turns: Column) -> Column:
    """A conversation as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), _body(t))), "")


def trained_spans(turns: Column) -> Column:
    """Where the assistant's words, with their end of turn, stand in the rendered turns: start and end in characters."""
    spans = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, turn: Column) -> Column:
        start = done["size"] + F.length(_opening(turn))
        end = start + F.length(_body(turn))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            end.alias("size"), F.when(turn["role"] == "assistant", F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans")
        )

    return F.aggregate(turns, F.struct(F.lit(0).alias("size"), spans.alias("spans")), add, lambda done: done["spans"])


def format_preferences(pairs: DataFrame, key: str = "pair_id") -> DataFrame:
    """Prompt and completions of each pair; ``pairs`` has ``key`` and the turns ``chosen`` and ``rejected``.

    Turns are arrays of structs with ``role`` and ``text``; a null array has no turns and null turns
    are left out. Returns the key, ``n_shared`` turns, the ``prompt``, and for either side its text
    and its mask. Two equal conversations share all their turns and have empty completions.
    """
    turns = lambda name: F.coalesce(
        F.transform(F.filter(name, lambda t: t.isNotNull()), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))),
        F.array().cast("array<struct<role:string,text:string>>"),
    )
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, F.lit(False)).cast("int")
    rest = lambda name: F.slice(name, F.col("n_shared") + 1, F.greatest(F.size(name) - F.col("n_shared"), F.lit(0)))
    cut = (
        pairs.select(key, turns("chosen").alias("chosen"), turns("rejected").alias("rejected"))
        .withColumn("n_shared", F.when(differs > 0, differs - 1).otherwise(F.size("chosen")))
        .select(key, "n_shared", F.slice("chosen", F.lit(1), F.col("n_shared")).alias("shared"), rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
    )
    return cut.select(
        key, "n_shared", render(F.col("shared")).alias("prompt"),
        *(f(F.col(side)).alias(name) for side in ("chosen", "rejected") for f, name in ((render, side), (trained_spans, f"{side}_mask"))),
    )
