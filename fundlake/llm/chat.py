"""Preference pairs for training on chosen and rejected replies.

The two conversations of a pair share their first turns. Those are rendered once
as the prompt; the rest of each becomes a completion whose segments say whether
the model is trained on them: only what the assistant writes is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def harmless(text: Column) -> Column:
    """Text in which no marker can be read: its ``<|`` becomes ``< |``."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def header(role: Column) -> Column:
    return F.concat(F.lit("<|"), harmless(role), F.lit("|>\n"))


def rendered(turn: Column) -> Column:
    """A turn as text: its role on a line, the words, and an end mark."""
    return F.concat(header(turn["role"]), harmless(turn["text"]), F.lit("<|end|>\n"))


def segments(turns: Column) -> Column:
    """Text segments in order, each with ``train``."""
    def parts(turn: Column) -> Column:
        return F.array(
            F.struct(header(turn["role"]).alias("text"), F.lit(False).alias("train")),
            F.struct(F.concat(harmless(turn["text"]), F.lit("<|end|>\n")).alias("text"), (turn["role"] == "assistant").alias("train")),
        )

    return F.flatten(F.transform(turns, parts))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair from ``pair_id, side, turn, role, text`` rows, where
    ``side`` is ``chosen`` or ``rejected``.

    Returns ``pair_id, prompt_turns, prompt, chosen, rejected``; the completions
    are arrays of ``text, train``. Turns are ordered by ``turn`` (NULL first),
    then role and text, and exact repeats count once. A NULL role is ``user``, a
    NULL text empty. A side that is missing, or equal to the prompt, gives an empty
    completion. Markers within a role or text are broken up, so that a turn can't
    pass for several. Rows without a ``pair_id`` belong to no pair and give none.
    """
    rows = turns.where(F.col("pair_id").isNotNull() & F.col("side").isin("chosen", "rejected")).select(
        "pair_id", "side",
        F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"),
    ).distinct()  # before a pair's turns meet in one task, which many copies would outgrow

    def side(name: str) -> Column:
        own = F.array_sort(F.collect_list(F.when(F.col("side") == name, F.col("t"))))
        return F.transform(own, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name)

    pairs = rows.groupBy("pair_id").agg(side("chosen"), side("rejected"))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(a == b, F.lit(False)))
    # The first turn that differs ends the prefix; without one, the shorter side does.
    differs = F.array_position(same, False)
    shared = F.when(differs > 0, differs - 1).otherwise(shorter).cast("int")
    cut = pairs.withColumn("prompt_turns", shared)
    rest = lambda name: segments(F.slice(name, F.col("prompt_turns") + 1, F.greatest(F.size(name), F.lit(1))))
    return cut.select(
        "pair_id", "prompt_turns",
        F.array_join(F.transform(F.slice("chosen", F.lit(1), F.col("prompt_turns")), rendered), "").alias("prompt"),
        rest("chosen").alias("chosen"), rest("rejected").alias("rejected"),
    )
