"""Pairs of names that are spelt alike, found without comparing all names with each other.

Names are compared by their pieces of three characters.  Take the pieces of each name from the
rarest to the commonest.  Two names that share enough pieces also share two near the start of both
lists, so names are filed under the pairs of their first pieces, and only those that meet there
are compared.  This finds every pair above the threshold.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialflow.operators.lookup import join_dimension
from trialflow.operators.normalize import RegistryTables
from trialflow.session import checkpoint_root

THRESHOLD = 0.8


def comparable(name: Column) -> Column:
    """The name in lower case, one space for all that is no letter, mark or digit, and one at each end."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(name), F.lit(" ")), r"[^\p{L}\p{M}\p{N}]+", " ")


def pieces(text: Column) -> Column:
    """The distinct strings of three consecutive characters; none in a shorter text."""
    starts = F.when(F.length(text) >= 3, F.sequence(F.lit(1), F.length(text) - 2)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(3))))


def _filing_keys(by_rarity: Column, limit: Fraction) -> Column:
    """What a name is filed under, given its pieces from rare to common.

    A partner shares at least ``limit`` of the pieces, rounded up.  If that is two or more, the two
    rarest shared ones lie among the first ``size - needed + 2``.  Names for which a single shared
    piece can do are filed under each piece, too.
    """
    size = F.size(by_rarity)
    needed = F.call_function("div", size * limit.numerator + (limit.denominator - 1), F.lit(limit.denominator)).cast("int")
    first = F.slice(by_rarity, F.lit(1), size - F.greatest(needed, F.lit(2)) + 2)
    pairs = F.flatten(F.transform(first, lambda one, at: F.transform(
        F.slice(first, at + 2, F.size(first)), lambda other: F.concat(one, other)
    )))
    return F.when(needed >= 2, pairs).otherwise(F.concat(pairs, by_rarity))


def alike_texts(texts: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``(text, other, similarity)``: pairs of different ``text`` values, the smaller one first.

    Similarity is the number of shared pieces by the number of pieces in either text.
    """
    limit = Fraction(str(threshold))
    found = texts.select("text").distinct().select("text", F.explode(pieces(F.col("text"))).alias("piece"))
    rarity = found.groupBy("piece").agg(F.count(F.lit(1)).alias("texts"))
    filed = (
        join_dimension(found, rarity, "piece").groupBy("text")
        .agg(F.array_sort(F.collect_list(F.struct("texts", "piece")))["piece"].alias("by_rarity"))
        .select("text", F.size("by_rarity").alias("size"), F.explode(_filing_keys(F.col("by_rarity"), limit)).alias("key"))
    )
    left, right = filed.alias("l"), filed.alias("r")
    smaller, larger = F.least("l.size", "r.size"), F.greatest("l.size", "r.size")
    met = left.join(
        right, (F.col("l.key") == F.col("r.key")) & (F.col("l.text") < F.col("r.text"))
        & (smaller * limit.denominator >= larger * limit.numerator)
    ).select("l.text", F.col("r.text").alias("other")).distinct()
    one, two = pieces(F.col("text")), pieces(F.col("other"))
    compared = met.withColumn("shared", F.size(F.array_intersect(one, two))).withColumn(
        "either", F.size(one) + F.size(two) - F.col("shared")
    )
    return compared.where(F.col("shared") * limit.denominator >= F.col("either") * limit.numerator).select(
        "text", "other", (F.col("shared") / F.col("either")).alias("similarity")
    )


def sponsor_merge_candidates(t: RegistryTables, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of sponsors whose names are so alike that they may be one organisation.

    Case and punctuation don't count.  ``trials`` and ``other_trials`` are each sponsor's trials in
    any role.  A name without letters and digits is in no pair.
    """
    checkpoint_root(t.sponsors.sparkSession)
    trials = t.trial_sponsors.select("sponsor_id", "nct_id").distinct().groupBy("sponsor_id").agg(
        F.count(F.lit(1)).alias("trials")
    )
    named = t.sponsors.select("sponsor_id", "sponsor_name", comparable(F.col("sponsor_name")).alias("text"))
    sponsors = named.where("text != ' '").join(trials, "sponsor_id", "left").fillna(0, ["trials"]).checkpoint()
    different = alike_texts(sponsors, threshold).checkpoint()
    same = sponsors.groupBy("text").agg(F.count(F.lit(1)).alias("names")).where("names > 1").select(
        "text", F.col("text").alias("other"), F.lit(1.0).alias("similarity")
    )
    both_ways = different.union(different.select("other", "text", "similarity")).union(same)
    others = sponsors.select(
        F.col("text").alias("other"), F.col("sponsor_id").alias("other_sponsor_id"),
        F.col("sponsor_name").alias("other_sponsor_name"), F.col("trials").alias("other_trials"),
    )
    return both_ways.join(sponsors, "text").join(others, "other").where("sponsor_id < other_sponsor_id").select(
        "sponsor_id", "other_sponsor_id", "sponsor_name", "other_sponsor_name", "similarity", "trials", "other_trials"
    )
