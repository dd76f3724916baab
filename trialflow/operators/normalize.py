"""Normalisation of valid studies into the six registry tables.

Semantics follow a sequential, first-wins load over the encounter order
``(page_file, study_pos, position-in-array)``:

* a repeated ``nct_id`` keeps the trial row of its first study, while the links
  and sites of every copy are still added;
* a sponsor keeps the class of its first mention in either role, even if null;
* names are compared exactly, and dimension ids count distinct names in order of
  their first mention.

Each first-wins rule is one grouped ``min_by`` over the encounter key, which
aggregates partially on the map side, so a dominant sponsor or country is
pre-reduced before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialflow.operators.extract import (
    explode_conditions,
    explode_locations,
    explode_sponsors,
    flatten_trials,
)
from trialflow.operators.ids import assign_ids
from trialflow.operators.lookup import join_dimension
from trialflow.schemas import TRIAL_COLUMNS


@dataclass
class RegistryTables:
    """The six normalised registry tables."""

    trials: DataFrame
    sponsors: DataFrame
    conditions: DataFrame
    locations: DataFrame
    trial_sponsors: DataFrame
    trial_conditions: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def replace(self, **changes) -> "RegistryTables":
        values = dict(self.items())
        values.update(changes)
        return RegistryTables(**values)


def dedupe_trials(flat: DataFrame) -> DataFrame:
    """One row per exact ``nct_id``; the first study in encounter order wins whole."""
    payload = [c for c in TRIAL_COLUMNS if c != "nct_id"]
    return (
        flat.groupBy("nct_id")
        .agg(F.min_by(F.struct(*payload), F.struct("page_file", "study_pos")).alias("_first"))
        .select("nct_id", *[F.col("_first")[c].alias(c) for c in payload])
    )


def _first_mention_dimension(mentions: DataFrame, name: str, pos: str, id_col: str, extra: dict) -> DataFrame:
    order = F.struct(F.col("page_file").alias("p"), F.col("study_pos").alias("s"), F.col(pos).alias("m"))
    firsts = mentions.groupBy(name).agg(
        F.min(order).alias("_first"), *[F.min_by(F.col(src), order).alias(dst) for dst, src in extra.items()]
    )
    flat = firsts.select(
        name,
        *extra.keys(),
        F.col("_first")["p"].alias("_p"),
        F.col("_first")["s"].alias("_s"),
        F.col("_first")["m"].alias("_m"),
    )
    return assign_ids(flat, ["_p", "_s", "_m"], id_col).select(id_col, name, *extra.keys())


def named_sponsor_mentions(mentions: DataFrame) -> DataFrame:
    """Sponsor mentions whose cleaned name is not empty: the ones that reach tables."""
    return mentions.filter(F.length("sponsor_name") > 0)


def named_conditions(conditions: DataFrame) -> DataFrame:
    """Condition mentions that are neither null nor empty (white space alone is kept)."""
    return conditions.filter(F.col("condition_name").isNotNull() & (F.col("condition_name") != ""))


def build_sponsors(mentions: DataFrame) -> DataFrame:
    """One row per cleaned sponsor name with its first mention's class and a dense id."""
    return _first_mention_dimension(
        named_sponsor_mentions(mentions), "sponsor_name", "mention_pos", "sponsor_id", {"sponsor_class": "sponsor_class"}
    )


def build_conditions(conditions: DataFrame) -> DataFrame:
    """One row per exact condition string with a dense id by first mention."""
    return _first_mention_dimension(named_conditions(conditions), "condition_name", "cond_pos", "condition_id", {})


def link_sponsors(mentions: DataFrame, sponsors: DataFrame) -> DataFrame:
    """Distinct ``(nct_id, sponsor_id, lead_or_collaborator)`` over every valid study."""
    keyed = named_sponsor_mentions(mentions).select("nct_id", "sponsor_name", "lead_or_collaborator").distinct()
    return join_dimension(keyed, sponsors.select("sponsor_id", "sponsor_name"), "sponsor_name").select(
        "nct_id", "sponsor_id", "lead_or_collaborator"
    )


def link_conditions(conditions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Distinct ``(nct_id, condition_id)``; a condition listed twice gives one row."""
    keyed = named_conditions(conditions).select("nct_id", "condition_name").distinct()
    return join_dimension(keyed, dimension.select("condition_id", "condition_name"), "condition_name").select(
        "nct_id", "condition_id"
    )


def build_locations(sites: DataFrame) -> DataFrame:
    """Every site of every valid study, never deduplicated, with a dense id."""
    return assign_ids(sites, ["page_file", "study_pos", "site_pos"], "location_id").select(
        "location_id", "nct_id", "facility_name", "city", "state", "country", "status"
    )


def normalize_studies(studies: DataFrame) -> RegistryTables:
    """The six tables from typed valid studies (``valid_studies`` output)."""
    mentions = explode_sponsors(studies)
    conditions = explode_conditions(studies)
    sponsors = build_sponsors(mentions)
    dimension = build_conditions(conditions)
    return RegistryTables(
        trials=dedupe_trials(flatten_trials(studies)),
        sponsors=sponsors,
        conditions=dimension,
        locations=build_locations(explode_locations(studies)),
        trial_sponsors=link_sponsors(mentions, sponsors),
        trial_conditions=link_conditions(conditions, dimension),
    )
