"""Causes of early ends, read from the free text in which sponsors explain them.

A logistic regression over letter groups is fitted on example phrases, so inflected, reworded and
misspelt reasons are still understood.  A reason is cut into its statements, and each statement
gets a cause of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STOPPED_STATUSES = ["TERMINATED", "WITHDRAWN", "SUSPENDED"]
UNCLEAR, NOT_STATED = "unclear", "not stated"
#: A statement whose best cause is less likely than this is unclear.
LEAST_PROBABILITY = 0.2
FEATURES = 1 << 14

#: Example statements of each cause.
EXAMPLES = {
    "accrual": "slow accrual|low enrollment|poor recruitment|insufficient number of patients|unable to recruit participants|"
    "lack of eligible subjects|no participants enrolled|recruitment too slow|difficulty enrolling patients|under-enrolled|"
    "inadequate accrual rate|not enough volunteers",
    "funding": "lack of funding|funding ended|no funds available|grant expired|insufficient budget|financial constraints|"
    "loss of financial support|funding was withdrawn|grant not renewed|ran out of money|financial reasons",
    "safety": "safety concerns|unacceptable toxicity|serious adverse events|safety review by the data monitoring board|"
    "patient deaths|side effects|increased mortality|unfavourable risk benefit|dose limiting toxicities|excess bleeding|"
    "halted by the safety committee",
    "efficacy": "lack of efficacy|interim analysis showed futility|no benefit over placebo|primary endpoint not met|futility|"
    "insufficient response rate|treatment was not effective|negative results|failed to show superiority|lack of clinical activity",
    "business": "business decision|sponsor decision|strategic reasons|company decision|portfolio prioritisation|"
    "development programme discontinued|decision of the sponsor|commercial reasons|company was acquired|business reasons|"
    "change in corporate strategy",
    "staff or site": "principal investigator left the institution|investigator moved to another hospital|principal site closed|"
    "PI relocated|study staff left|site closure|investigator retired|lack of staff|PI no longer at the university|"
    "study coordinator resigned|centre shut down",
    "supply": "study drug no longer available|drug supply issues|manufacturer stopped production|shortage of study medication|"
    "device not available|product expired|drug discontinued by the manufacturer|supply of placebo ended|could not obtain the drug",
    "regulatory": "regulatory requirements|ethics committee did not approve|FDA clinical hold|IRB approval expired|"
    "approval not granted by the authority|contract not signed|request of the health authority|IRB withdrew approval|legal issues",
    "pandemic": "COVID-19|coronavirus pandemic|due to covid restrictions|halted because of the pandemic|SARS-CoV-2 outbreak|lockdown",
    "superseded": "standard of care changed|new treatment became available|study replaced by another trial|results of another trial|"
    "treatment landscape evolved|drug approved for this indication|protocol no longer relevant|merged with another study",
}


def statements(reason: Column) -> Column:
    """The statements of a reason: what stands between punctuation or joining words."""
    parts = F.split(F.lower(reason), r"[.;,:/()&+]+\s|[.;:]$|\s-\s|\b(?:and|as well as|combined with|also)\b")
    return F.filter(F.transform(parts, F.trim), lambda part: part.rlike(r"\p{L}{2}"))


def _letter_groups(statement: Column) -> Column:
    """Words and groups of three to five letters, spaces marking where words begin and end."""
    text = F.concat(F.lit(" "), F.regexp_replace(statement, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    groups = [
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))), lambda i, n=n: F.substring(text, i, F.lit(n)))
        for n in (3, 4, 5)
    ]
    return reduce(F.concat, groups, F.split(F.trim(text), " "))


def fit_causes(spark: SparkSession, examples: dict[str, str] | None = None) -> PipelineModel:
    """A classifier of statements, fitted on ``examples`` (statements of each cause, joined by ``|``)."""
    rows = [(cause, text.lower()) for cause, texts in (examples or EXAMPLES).items() for text in texts.split("|")]
    data = spark.createDataFrame(rows, "cause string, statement string").repartition(1)
    steps = [
        StringIndexer(inputCol="cause", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="groups", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(family="multinomial", regParam=0.0005, maxIter=60),
    ]
    return Pipeline(stages=steps).fit(data.withColumn("groups", _letter_groups(F.col("statement"))))


def reason_causes(reasons: DataFrame, model: PipelineModel) -> DataFrame:
    """``(why_stopped, cause)``: each distinct reason with each of its causes.

    A reason is unclear if no statement of it has a likely cause.
    """
    names = F.array(*[F.lit(name) for name in model.stages[0].labels])
    classify = PipelineModel(model.stages[1:])
    parts = reasons.select("why_stopped").distinct().select("why_stopped", F.explode_outer(statements(F.col("why_stopped"))).alias("statement"))
    scored = classify.transform(parts.withColumn("groups", _letter_groups(F.coalesce("statement", F.lit("")))))
    best = F.array_max(vector_to_array("probability"))
    likely = scored.select("why_stopped", F.when(
        F.col("statement").isNotNull() & (best >= LEAST_PROBABILITY), F.get(names, F.col("prediction").cast("int"))
    ).alias("cause"))
    causes = likely.groupBy("why_stopped").agg(F.collect_set("cause").alias("causes"))
    found = F.when(F.size("causes") > 0, F.col("causes")).otherwise(F.array(F.lit(UNCLEAR)))
    return causes.select("why_stopped", F.explode(found).alias("cause"))


def stop_reason_categories(trials: DataFrame) -> DataFrame:
    """Trials that stopped early per cause, with how many reasons name it and the most frequent one.

    A trial with several causes counts for each; one without a reason is ``not stated``.
    """
    stopped = trials.where(F.col("overall_status").isin(*STOPPED_STATUSES)).select("nct_id", F.trim("why_stopped").alias("why_stopped"))
    per_reason = stopped.groupBy("why_stopped").agg(F.count("*").alias("trials"))
    stated = per_reason.where(F.length("why_stopped") > 0)
    causes = reason_causes(stated, fit_causes(trials.sparkSession)).join(stated, "why_stopped")
    silent = per_reason.where(F.coalesce(F.length("why_stopped"), F.lit(0)) == 0).select(
        F.lit(None).cast("string").alias("why_stopped"), F.lit(NOT_STATED).alias("cause"), "trials"
    )
    return causes.unionByName(silent).groupBy("cause").agg(
        F.sum("trials").alias("trial_count"), F.count("why_stopped").alias("reason_count"),
        F.max_by("why_stopped", F.struct("trials", "why_stopped")).alias("most_frequent_reason"),
    ).orderBy(F.desc("trial_count"), "cause")
