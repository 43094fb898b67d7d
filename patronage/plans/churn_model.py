"""Churn risk: learn from plan histories which active subscribers are likely
to churn at their next plan change, and score each of them.

Every distinct (customer, plan, date) step of a history is one example, with
features known when the step starts: the plan, the previous plan and how long
it lasted, the number of earlier changes, tenure since the first start, and
whether the history began with a trial.  The label is whether the next step
is churn.  Steps that have a next step train a logistic regression (Spark
ML, trained with distributed aggregation); each customer's last step, when
it is not churn, is the active state that gets scored.

All features come from one window pass over the state grain (a customer's
distinct plan starts), so no customer's raw rows gather in one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators.dealing import dealt
from patronage.operators.histories import N, state_grain
from patronage.plans.subscriptions import CHURN, CID, DATE, PLAN, TRIAL
from patronage.sources.tables import read_table

NO_PLAN, UNKNOWN_PLAN = 0, 1


def churn_examples(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """One row per distinct (customer, plan, date) step with its features,
    ``label`` (1.0 when the next step is churn, NULL for the last step) and
    ``is_last``.

    Plans are numbered by their place in ``plans``, a small lookup, so the size
    of the features does not depend on the codes; unknown plans share a number."""
    codes = plans.select(PLAN).distinct()
    places = codes.select(PLAN, (F.row_number().over(Window.orderBy(PLAN)) + UNKNOWN_PLAN).alias("place"))
    steps = dealt(state_grain(subs, CID, DATE, PLAN), subs.count(), CID).drop(N)
    w = Window.partitionBy(CID).orderBy(DATE, PLAN)
    whole = Window.partitionBy(CID)
    previous_plan = F.lag(PLAN).over(w)
    previous_date = F.lag(DATE).over(w)
    next_plan = F.lead(PLAN).over(w)
    first_plan = F.first(PLAN).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    features = steps.select(
        CID,
        PLAN,
        DATE,
        previous_plan.alias("previous_plan"),
        F.coalesce(F.datediff(F.col(DATE), previous_date), F.lit(0)).cast("double").alias("previous_days"),
        (F.row_number().over(w) - 1).cast("double").alias("prior_changes"),
        F.datediff(F.col(DATE), F.min(DATE).over(whole)).cast("double").alias("tenure_days"),
        (first_plan == TRIAL).cast("double").alias("began_with_trial"),
        F.when(next_plan.isNotNull(), (next_plan == CHURN).cast("double")).alias("label"),
        next_plan.isNull().alias("is_last"),
    )
    previous = places.select(F.col(PLAN).alias("previous_plan"), F.col("place").alias("previous_place"))
    known = F.coalesce("previous_place", F.lit(UNKNOWN_PLAN))
    return (
        features.join(places, PLAN, "left")
        .join(previous, "previous_plan", "left")
        .withColumn("plan_index", F.coalesce("place", F.lit(UNKNOWN_PLAN)).cast("double"))
        .withColumn(
            "previous_index",
            F.when(F.col("previous_plan").isNull(), NO_PLAN).otherwise(known).cast("double"),
        )
        .drop("place", "previous_plan", "previous_place")
    )


def churn_pipeline() -> Pipeline:
    """One-hot plan codes, assemble the features, logistic regression."""
    encoder = OneHotEncoder(
        inputCols=["plan_index", "previous_index"],
        outputCols=["plan_vec", "previous_vec"],
        handleInvalid="keep",
        dropLast=False,
    )
    assembler = VectorAssembler(
        inputCols=["plan_vec", "previous_vec", "previous_days", "prior_changes", "tenure_days", "began_with_trial"],
        outputCol="features",
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=True)
    return Pipeline(stages=[encoder, assembler, model])


def training_examples(examples: DataFrame) -> DataFrame:
    """Steps with a known next step, excluding churn steps themselves."""
    return examples.where(F.col("label").isNotNull() & (F.col(PLAN) != CHURN))


def fit_churn_model(subs: DataFrame, plans: DataFrame) -> PipelineModel:
    """Fit the churn pipeline on every step that has a next step.

    The optimiser passes over the examples many times, so they are first
    written to the session's checkpoint folder: the iterations read that copy,
    and a lost executor recomputes from it rather than from the raw table."""
    return churn_pipeline().fit(training_examples(churn_examples(subs, plans)).checkpoint())


def score_active_subscribers(model: PipelineModel, subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Churn probability of each customer's current (last, non-churn) step."""
    active = churn_examples(subs, plans).where(F.col("is_last") & (F.col(PLAN) != CHURN))
    scored = model.transform(active)
    probability = F.get(vector_to_array(F.col("probability")), 1)
    return scored.join(plans.select(PLAN, "plan_name"), PLAN, "left").select(
        CID,
        PLAN,
        "plan_name",
        F.col(DATE).alias("start_date"),
        F.col("tenure_days").cast("int").alias("tenure_days"),
        F.col("prior_changes").cast("int").alias("plan_changes"),
        probability.alias("churn_probability"),
    )


def churn_risk_model(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Fit on the histories and score the active subscribers."""
    return score_active_subscribers(fit_churn_model(subs, plans), subs, plans)


def run_churn_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    subs = read_table(spark, tables_dir, "subscriptions")
    return churn_risk_model(subs, read_table(spark, tables_dir, "plans"))
