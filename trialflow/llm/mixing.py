"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words.  Among all document rates that meet the
targets, the mix takes those closest to one in relative entropy, with no rate above a
limit.  The dual of that problem has one multiplier per source, and rates are exponential
in it: ``min(limit, exp(multiplier * size / mean size))``.  Newton iterations find the
multipliers; every iteration is one grouped sum over the table of distinct sizes, which is
far smaller than the documents.  Rates are then rounded to whole copies; what rounding long
documents adds or takes away is made up for by copies of shorter ones.

Everything is DataFrame expressions.  Sums run over decimals, so that results do not
depend on the order in which rows arrive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialflow.llm.tables import cut, sized, stored

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
BUCKETS = 256
TOLERANCE = 1e-6

_WORD = r"[^\x20\x09-\x0D]+"


def _exact_sum(value: Column) -> Column:
    return F.sum(value.cast("decimal(30,6)")).cast("double")


def _source_key(source: Column) -> Column:
    """Sorts by code point with null last."""
    return F.when(source.isNull(), "1").otherwise(F.concat(F.lit("0"), source))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, limit: int = MAX_COPIES) -> DataFrame:
    """Adds ``target`` to one row per source with ``source`` (a sorting key) and ``source_size``.

    Sources share all words by weight; a target stops at ``limit`` times its source's size and
    the others share the excess.  Sorted by the level at which each source is full, the final
    level is that of the first source that does not fill up.
    """
    by_key, everything = Window.orderBy("source"), Window.partitionBy()
    by_full = Window.orderBy("full_at", "source")
    weighted = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_key) - 1) % len(weights) + 1)
    levels = (
        sizes.withColumn("weight", weighted)
        .withColumn("most", limit * F.col("source_size"))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything)
                    - F.coalesce(F.sum("most").over(by_full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(by_full.rowsBetween(0, Window.unboundedFollowing)))
    )
    open_level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source", "level")))
    return levels.withColumn("final", open_level.over(everything)["level"]).select(
        *sizes.columns, F.least(F.col("most").cast("double"), F.col("final") * F.col("weight")).alias("target")
    )


def _rate(limit: int) -> Column:
    return F.least(F.lit(float(limit)), F.exp(F.col("multiplier") * F.col("size") / F.col("mean")))


def balanced_rates(curve: DataFrame, targets: DataFrame, limit: int = MAX_COPIES) -> DataFrame:
    """``(source, multiplier, mean, target)`` solving the dual for every source with words.

    ``curve`` has the number ``n`` of documents for each ``source`` and ``size``.  A Newton step on
    the logarithm of a source's words is taken where it stays inside the bracket known to
    hold the solution, else the bracket is halved.
    """
    share = F.log(F.col("target") / F.col("source_size"))
    span = F.col("mean") / F.col("least")
    state = cut(
        targets.where("source_size > 0")
        .withColumn("low", F.least(F.lit(0.0), share * span))
        .withColumn("high", F.when(share > 0, math.log(limit) * span).otherwise(0.0))
        .withColumn("multiplier", F.when(F.col("target") >= limit * F.col("source_size"), F.col("high")).otherwise(0.0))
        .withColumn("settled", F.lit(False))
    )
    while not state.where("not settled").isEmpty():
        words = F.col("n") * F.col("size") * _rate(limit)
        moving = F.when(_rate(limit) < limit, words * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = curve.join(state.where("not settled"), "source").groupBy("source").agg(
            _exact_sum(words).alias("words"), _exact_sum(moving).alias("slope")
        )
        step = F.col("multiplier") - F.log(F.col("words") / F.col("target")) * F.col("words") / F.col("slope")
        below = F.col("words") < F.col("target")
        state = cut(
            state.join(sums, "source", "left")
            .withColumn("low", F.when(below, F.col("multiplier")).otherwise(F.col("low")))
            .withColumn("high", F.when(~below, F.col("multiplier")).otherwise(F.col("high")))
            .withColumn("settled", F.expr(
                f"settled or abs(words - target) <= {TOLERANCE} * target or high - low <= {TOLERANCE} * abs(high) / 1000"
            ))
            .withColumn("step", F.when((F.col("slope") > 0) & (F.col("words") > 0), step))
            .withColumn("multiplier", F.when(F.col("settled"), F.col("multiplier"))
                        .when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step"))
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .drop("words", "slope", "step")
        )
    return state.select("source", "multiplier", "mean", "target")


def _whole_copies(curve: DataFrame, rates: DataFrame, limit: int) -> DataFrame:
    """``(source, size, n, copies)``: whole copies for all ``n`` documents of a size together.

    Running sums of the rates are rounded from the largest size down, so the error is never more
    than one document.  Copies of other sizes then make up for it, until no change brings a
    source closer to its target.
    """
    order = Window.partitionBy("source").orderBy(F.desc("size"))
    running = F.sum((F.col("n") * _rate(limit)).cast("decimal(30,6)")).over(order)
    upto = F.floor(running + F.lit(0.5)).cast("long")
    copies = curve.join(rates, "source").withColumn("upto", upto).withColumn(
        "copies", F.least(F.col("upto") - F.lag("upto", 1, 0).over(order), limit * F.col("n"))
    )
    copies = copies.select("source", "size", "n", "copies", F.round("target").cast("long").alias("wanted"))
    copies = cut(copies.withColumn("change", F.lit(1)))
    while not copies.where("change <> 0").isEmpty():
        copies = cut(_closer(copies.drop("change"), limit))
    return copies.drop("change", "wanted")


def _closer(copies: DataFrame, limit: int) -> DataFrame:
    """``copies`` after one step towards the words ``wanted`` of each source; ``change`` is what it added.

    Sizes that fit into the missing (or surplus) words share them in proportion to their free
    copies, by running sums rounded down, so a step never goes past the target.  If none fits, one copy
    of the next larger size is changed, provided that the sizes that would fit can then make up
    for enough of it to end closer.  So the distance falls with every such round, and the steps end.
    """
    source = Window.partitionBy("source")
    order = source.orderBy(F.desc("size"))
    steps = (
        copies.withColumn("missing", F.col("wanted") - F.sum(F.col("size") * F.col("copies")).over(source))
        .withColumn("gap", F.abs("missing"))
        .withColumn("free", F.expr(f"if(size = 0 or missing = 0, 0, if(missing > 0, {limit} * n - copies, copies))"))
        .withColumn("fitting", F.expr("if(size <= gap, free, 0)"))
        .withColumn("words", F.sum(F.col("size") * F.col("fitting")).over(source))
        .withColumn("back", F.sum(F.expr(f"if(size <= gap, size * ({limit} * n - free), 0)")).over(source))
        .withColumn("running", F.sum("fitting").over(order))
        .withColumn("upto", F.expr("if(words = 0, 0, cast(running as decimal(19,0)) * least(gap, words) div words)"))
        .withColumn("next", F.min(F.expr("if(free > 0 and size > gap and size < 2 * gap + back, size, null)")).over(source))
        .withColumn("taken", F.when(F.col("words") > 0, F.col("upto") - F.lag("upto", 1, 0).over(order))
                    .otherwise(F.coalesce(F.col("size") == F.col("next"), F.lit(False)).cast("long")))
        .withColumn("change", F.signum("missing").cast("long") * F.col("taken"))
    )
    return steps.select("source", "size", "n", (F.col("copies") + F.col("change")).alias("copies"), "wanted", "change")


def document_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, limit: int = MAX_COPIES) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words wanted from the
    source) and ``copies`` (0 to ``limit``).  Sources in order of code point, null last, have the
    ``weights`` in turn.

    - Null and empty texts have size 0; they are taken once and count for nothing.
    - A null source is a source of its own; one without words has target 0.
    - Rows that repeat a ``doc_id`` are documents of their own.
    - An empty table gives an empty result; other columns are ignored.  Reruns agree.
    """
    rows = stored(
        docs.select(
            "doc_id", _source_key(F.col("source")).alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
            F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)).alias("bucket"),
        ),
        "mixing-sizes",
    )
    cells = cut(rows.groupBy("source", "size", "bucket").agg(F.count("*").alias("n")))
    curve = cut(cells.groupBy("source", "size").agg(F.sum("n").alias("n")))
    sizes = curve.groupBy("source").agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"),
        (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"),
        F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least"),
    )
    targets = cut(source_targets(sizes, weights, limit))
    copies = _whole_copies(curve, balanced_rates(curve, targets, limit), limit).drop("n")

    before = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = cells.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).withColumn(
        "all", F.sum("n").over(Window.partitionBy("source", "size"))
    )
    places = places.join(copies, ["source", "size"], "left").join(targets.select("source", "source_size", "target"), "source")
    place = F.col("before") + F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy("doc_id"))
    each = F.expr("copies div all + if(place <= copies % all, 1, 0)")
    return (
        rows.join(places.drop("n"), ["source", "size", "bucket"]).withColumn("place", place)
        .select("doc_id", F.when(F.col("source") != "1", F.substring("source", 2, 1 << 30)).alias("source"), "size",
                "source_size", "target", F.when(F.col("size") == 0, 1).otherwise(each).cast("int").alias("copies"))
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each document as often as the mix takes it, all columns as they are.

    Rows that repeat a ``doc_id`` are taken equally often.
    """
    copies = document_copies(docs).where("copies <> 1").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    copies = copies.select(F.col("doc_id").alias("mixed_id"), F.array_repeat(F.lit(0), F.col("copies")).alias("taken"))
    copies = sized(cut(copies))
    taken = F.coalesce(copies["taken"], F.array(F.lit(0)))
    marked = docs.join(copies, docs["doc_id"].eqNullSafe(copies["mixed_id"]), "left")
    place = "_".join(["place", *docs.columns])
    return marked.select(*[docs[c] for c in docs.columns], F.explode(taken).alias(place)).drop(place)


def words_taken(copies: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes of it."""
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
