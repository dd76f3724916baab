"""Condition strings grouped by the disease they name.

A name is reduced to the words that tell diseases apart: case, punctuation, word order, fill words,
stages and words for the course of a disease don't count, and the common words for a tumour are
one.  A name without any telling word is compared as it is, but for case and white space.

Two more rules bring names together.  An abbreviation joins the disease whose words begin with its
letters, if exactly one fits.  Names that differ by one letter of a long word are spellings of one
disease: each name is filed under all forms that lack one letter, and names that meet in a form
are joined, so no pairs of names are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialflow.operators.graph import connected_components
from trialflow.operators.normalize import RegistryTables
from trialflow.plans.reports import SINCE, window_trials

# Words that describe the course or extent of a disease, not the disease.
COURSE_WORDS = [
    "metastatic", "recurrent", "advanced", "refractory", "relapsed", "locally", "newly", "diagnosed", "unresectable",
    "progressive", "early", "late", "stage", "grade", "resectable", "persistent", "primary",
]
FILL_WORDS = ["of", "the", "in", "and", "or", "with", "a", "an"]
# Words used alike for malignant tumours in general.
TUMOUR_WORDS = ["cancers", "carcinoma", "carcinomas", "neoplasm", "neoplasms", "tumor", "tumors", "tumour", "tumours"]
#: Shorter words must agree in every letter.
SPELLING_LETTERS = 8


def folded(name: Column) -> Column:
    """A condition string without differences in case and white space."""
    return F.trim(F.regexp_replace(F.lower(name), r"[\s\x{A0}]+", " "))


def disease_words(name: Column) -> Column:
    """The telling words of a condition string in their order, without what stands in brackets."""
    plain = F.regexp_replace(folded(name), r"\([^)]*\)", " ")
    staged = F.regexp_replace(plain, r"\b(stages?|grades?)\s+([0-9]|i{1,3}|iv)[abc]?\b(\s*[-/]\s*([0-9]|i{1,3}|iv)[abc]?\b)?", " ")
    words = F.filter(F.split(staged, r"[^\p{L}\p{N}]+"), lambda w: (w != "") & ~w.isin(*COURSE_WORDS, *FILL_WORDS))
    return F.transform(words, lambda w: F.when(w.isin(*TUMOUR_WORDS), "cancer").otherwise(w))


def _forms(disease: Column) -> Column:
    """The words themselves, and every way to take one letter but the first out of one long word."""
    words = F.split(disease, " ")

    def shortened(word: Column, at: Column) -> Column:
        places = F.when(F.length(word) >= SPELLING_LETTERS - 1, F.sequence(F.lit(2), F.length(word))).otherwise(F.array())
        return F.transform(places, lambda i: F.array_join(F.transform(
            words, lambda w, k: F.when(k == at, F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w)))).otherwise(w)
        ), " "))

    return F.array_distinct(F.concat(F.array(disease), F.flatten(F.transform(words, shortened))))


def spellings(diseases: DataFrame) -> DataFrame:
    """``(disease, spelling)``: for names that differ by a letter, the smallest of them.

    Names with digits are left alone, since those tell types and markers apart.
    """
    words = diseases.select("disease").where(~F.col("disease").rlike(r"[0-9#]")).distinct()
    forms = words.select(F.col("disease").alias("node"), F.explode(_forms(F.col("disease"))).alias("key"))
    shared = forms.groupBy("key").agg(F.count("*").alias("names")).where("names > 1").select("key")
    links = forms.join(shared, "key")
    return connected_components(links.select("node"), links).select(
        F.col("node").alias("disease"), F.col("component").alias("spelling")
    )


def condition_name_clusters(conditions: DataFrame) -> DataFrame:
    """Every condition string with its cluster (smallest member id) and cluster size.

    Names that differ only in case or white space share a cluster; so do all blank ones.
    """
    words = disease_words(F.col("condition_name"))
    named = conditions.select(
        "condition_id", "condition_name", F.array_join(words, " ").alias("normalised_name"),
        F.when(F.size(words) > 0, F.array_join(F.array_sort(F.array_distinct(words)), " "))
        .otherwise(F.concat(F.lit("#"), folded(F.col("condition_name")))).alias("disease"),
        F.when(F.size(words) >= 3, F.array_join(F.transform(words, lambda w: F.substring(w, 1, 1)), "")).alias("initials"),
    )
    named = named.join(spellings(named), "disease", "left").withColumn("disease", F.coalesce("spelling", "disease"))
    expansions = (
        named.filter("initials is not null").groupBy(F.col("initials").alias("abbreviation"))
        .agg(F.min("disease").alias("long_form"), F.max("disease").alias("other"))
        .filter("long_form = other").drop("other")
    )
    placed = named.join(expansions, named["normalised_name"] == expansions["abbreviation"], "left").withColumn(
        "disease", F.coalesce("long_form", "disease")
    )
    clusters = placed.groupBy("disease").agg(
        F.min("condition_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    return placed.join(clusters, "disease").select(
        "condition_id", "condition_name", "normalised_name", "cluster_id", "cluster_size"
    )


def condition_cluster_report(t: RegistryTables, since: str = SINCE) -> DataFrame:
    """Trials of the window per disease, all its names counted together, with phase-3 and completed ones.

    ``condition_names`` are the names that window trials use, and ``cluster_name`` is the one that
    most of them use.
    """
    trials = window_trials(t.trials, since).select("nct_id", "phase", "overall_status")
    clusters = condition_name_clusters(t.conditions).select("condition_id", "condition_name", "cluster_id")
    used = t.trial_conditions.join(trials, "nct_id").join(clusters, "condition_id")
    names = used.groupBy("cluster_id", "condition_name").agg(F.count("*").alias("uses")).groupBy("cluster_id").agg(
        F.min(F.struct(-F.col("uses"), "condition_name"))["condition_name"].alias("cluster_name"),
        F.array_sort(F.collect_list("condition_name")).alias("condition_names"),
    )
    counts = used.select("cluster_id", "nct_id", "phase", "overall_status").distinct().groupBy("cluster_id").agg(
        F.count("*").alias("trial_count"), F.count_if(F.col("phase") == "PHASE3").alias("phase3_count"),
        F.count_if(F.col("overall_status") == "COMPLETED").alias("completed_count"),
    )
    return names.join(counts, "cluster_id").select(
        "cluster_name", "condition_names", "trial_count", "phase3_count", "completed_count"
    ).orderBy(F.desc("trial_count"), "cluster_name")
