"""Column expressions for the registry's cleaning rules.

Every function takes and returns a ``Column`` built from Spark's own functions, so
the rules run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phase labels from highest to lowest; the first one present in a study's list wins.
PHASE_PRIORITY = ["PHASE4", "PHASE3", "PHASE2", "PHASE1", "EARLY_PHASE1", "NA"]

# A registry date: 4-digit year, optional 1-2 digit month, optional 1-2 digit day.
DATE_SHAPE = r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?\z"

# White space trimmed from sponsor names: Unicode White_Space plus U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z"
_TRAILING_PUNCT = r"[.,;]+\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_partial_date(col: Column | str) -> Column:
    """Full, year-month or year-only text to a date; anything else is null.

    Year-month gives the first of the month and a year alone 1 January.  The shape
    is checked first so that a lenient cast can never accept padding, time
    suffixes or other text; impossible days and months give null.
    """
    s = _c(col)
    return F.when(s.rlike(DATE_SHAPE) & ~s.startswith("0000"), s.try_cast("date"))


def highest_phase(col: Column | str) -> Column:
    """The highest phase present in a list, else its first element; null if empty."""
    phases = _c(col)
    ranked = F.filter(F.array(*[F.lit(p) for p in PHASE_PRIORITY]), lambda p: F.array_contains(phases, p))
    return F.coalesce(F.get(ranked, 0), F.get(phases, 0))


def clean_sponsor_name(col: Column | str) -> Column:
    """Light sponsor-name cleaning: trim white space, then trailing ``.``, ``,`` and ``;``.

    Null or empty input gives null.  Case and inner characters are kept, and white
    space uncovered by removing the punctuation stays.
    """
    name = _c(col)
    trimmed = F.regexp_replace(name, _EDGE_SPACE, "")
    return F.when(name.isNull() | (name == ""), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(trimmed, _TRAILING_PUNCT, "")
    )


def rounded_ratio(num: Column, den: Column, places: int, precision: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` as ``decimal(precision, places)``.

    Works on exact integers: ``(2·num·10^k + den) div (2·den)`` is the rounded
    value scaled by ``10^k`` for non-negative operands, so no floating point or
    intermediate decimal rounding is involved.  A zero or null denominator gives null.
    """
    scale = 10**places
    n = num.cast("bigint")
    d = F.nullif(den.cast("bigint"), F.lit(0).cast("bigint"))
    scaled = F.call_function("div", n * (2 * scale) + d, d * 2)
    return (scaled.cast("decimal(38,0)") / F.lit(scale).cast("decimal(38,0)")).cast(
        f"decimal({precision},{places})"
    )


def json_type(v: Column) -> Column:
    """The JSON kind of a variant value: OBJECT, ARRAY, STRING, BOOLEAN, NUMBER or NULL.

    SQL null (an absent key) gives SQL null.
    """
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t == "VOID", F.lit("NULL"))
        .when(t.startswith("OBJECT"), F.lit("OBJECT"))
        .when(t.startswith("ARRAY"), F.lit("ARRAY"))
        .when(t.isin("STRING", "BOOLEAN"), t)
        .otherwise(F.lit("NUMBER"))
    )
