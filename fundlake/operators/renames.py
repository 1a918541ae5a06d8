"""Companies that go on under another ticker, found by their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.common import desc_nulls_last, newest_per, table_max
from fundlake.operators.scoring import SNAPSHOT_TIE_BREAK, newest_per_symbol_snapshot
from fundlake.sources.store import materialize


def comparable_name(name: Column | str) -> Column:
    """A company name lower-cased and without outer white space; NULL where the
    name is missing, empty or the '0' that stands for an absent one."""
    c = F.lower(F.regexp_replace(name, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    return F.when(~c.isin("", "0"), c)


def rare_pairs(names: DataFrame, counts: DataFrame, likeness: float) -> DataFrame:
    """``name, token``: the rarest letter pairs of each name, as many as another
    name must share one of to be alike.

    An edit changes at most two of a name's pairs (the last letter makes a pair
    with the end). So names that are e edits apart share all but 2e pairs of the
    longer one, and with both lists in one order, the first 2e + 1 meet.
    """
    length = F.length("name")
    edits = F.floor((1 - likeness) * F.floor(length / likeness + 1e-9) + 1e-9)
    order = Window.partitionBy("name").orderBy("n", "token")
    ranked = letter_pairs(names).join(counts, "token").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= 2 * edits + 1).select("name", "token")


def letter_pairs(names: DataFrame) -> DataFrame:
    """``name, token``: each pair of neighbouring letters with the number of
    times it has occurred in the name so far."""
    pairs = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.substring(F.concat("name", F.lit("\0")), i, F.lit(2)))
    seen = F.transform("pairs", lambda p, i: F.concat(
        p, F.size(F.filter(F.slice("pairs", F.lit(1), i + 1), lambda x: x == p)).cast("string")
    ))
    return names.withColumn("pairs", pairs).select("name", F.explode(seen).alias("token"))


def similar_names(left: DataFrame, right: DataFrame, likeness: float = 0.8) -> DataFrame:
    """``a, b, likeness`` for every name of ``left`` and name of ``right`` (column
    ``name``, distinct, not empty) that are at least ``likeness`` alike: 1 minus
    the edits between them as a share of the longer one's length.

    Only names that share a rare letter pair are compared.
    """
    counts = letter_pairs(left.union(right).distinct()).groupBy("token").agg(F.count("*").alias("n"))
    a = rare_pairs(left, counts, likeness).withColumnRenamed("name", "a")
    b = rare_pairs(right, counts, likeness).withColumnRenamed("name", "b")
    longer = F.greatest(F.length("a"), F.length("b"))
    near = F.least(F.length("a"), F.length("b")) >= likeness * longer - 1e-9
    met = a.join(b, "token").where(near).select("a", "b").distinct()
    scored = met.withColumn("likeness", 1 - F.levenshtein("a", "b") / longer)
    return scored.where(F.col("likeness") >= likeness)


def renamed_companies(universe: DataFrame, equity: DataFrame, likeness: float = 0.8) -> DataFrame:
    """Tickers missing from the newest snapshot: whether they are still listed,
    and the later ticker whose company name is most alike, if any is.

    Names are compared once each, however many tickers share them; a ticker
    then takes the best name among tickers first seen after it was last seen.
    """
    name = comparable_name("shortname").alias("name")
    last = newest_per_symbol_snapshot(equity).where(F.col("last_updated") < table_max(equity, "last_updated"))
    gone = materialize(last.select("symbol", "shortname", F.col("last_updated").alias("last_seen"), name), "gone_tickers")
    first = newest_per(equity, ["symbol"], [F.col("last_updated").asc(), *desc_nulls_last(*SNAPSHOT_TIE_BREAK)])
    first = first.where(F.col("last_updated") > gone.agg(F.min("last_seen")).scalar()).where(name.isNotNull())
    later = materialize(first.groupBy(name, F.col("last_updated").alias("first_seen")).agg(
        F.min(F.struct(F.col("symbol").alias("new_symbol"), F.col("shortname").alias("new_shortname"))).alias("who")
    ), "later_tickers")
    old = gone.where(F.col("name").isNotNull()).select("name", "last_seen").distinct()
    alike = similar_names(old.select("name").distinct(), later.select("name").distinct(), likeness)
    found = old.join(alike, F.col("name") == F.col("a")).select("a", "last_seen", "b", "likeness").join(
        later, (F.col("b") == F.col("name")) & (F.col("first_seen") > F.col("last_seen"))
    )
    best = found.groupBy(F.col("a").alias("name"), "last_seen").agg(
        F.min(F.struct((-F.col("likeness")).alias("unlike"), "who")).alias("best")
    )
    listed = universe.select("symbol", F.lit(True).alias("listed"))
    return gone.join(best, ["name", "last_seen"], "left").join(listed, "symbol", "left").select(
        "symbol", "shortname", "last_seen", F.coalesce("listed", F.lit(False)).alias("listed"),
        "best.who.new_symbol", "best.who.new_shortname", (-F.col("best.unlike")).alias("likeness"),
    )
