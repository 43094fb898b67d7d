"""How subscribers move through the plans, and how long they keep each one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators.dealing import dealt
from patronage.operators.histories import N, state_grain
from patronage.plans.subscriptions import CHURN, CID, DATE, PLAN, PLAN_DURATIONS_SQL, plan_durations
from patronage.sources.tables import read_table, read_tables

SEPARATOR = " > "


def plan_survival_curves(subs: DataFrame) -> DataFrame:
    """Per plan, the share of its starts still running after each number of days at which some ended.

    Plans that are still running count as watched until the latest plan start of all (the
    Kaplan-Meier estimate). Starts are first counted per plan and days, so a curve is computed
    over days, however many customers there are."""
    spans = plan_durations(subs)
    latest = spans.agg(F.max(DATE)).scalar()
    watched = F.coalesce("days", F.datediff(latest, DATE)).alias("after")
    kept = spans.where(F.col(PLAN) != CHURN).select(PLAN, watched, F.col("end_date").isNotNull().alias("over"))
    counts = kept.groupBy(PLAN, "after").agg(F.count(F.lit(1)).alias("n"), F.count_if("over").alias("ended"))
    later = Window.partitionBy(PLAN).orderBy(F.desc("after"))
    earlier = Window.partitionBy(PLAN).orderBy("after")
    risk = counts.withColumn("at_risk", F.sum("n").over(later))
    share = F.product(1 - F.col("ended") / F.col("at_risk")).over(earlier)
    curves = risk.withColumn("share_left", share).where(F.col("ended") > 0)
    return curves.select(PLAN, F.col("after").cast("int").alias("days"), "at_risk", "ended", "share_left")


PLAN_SURVIVAL_CURVES_SQL = f"""
WITH d AS ({PLAN_DURATIONS_SQL}),
k AS (SELECT plan_id, COALESCE(days, (SELECT MAX(start_date) FROM d) - start_date) AS days, end_date IS NOT NULL AS over
      FROM d WHERE plan_id <> 4),
c AS (SELECT plan_id, days, COUNT(*) AS n, COUNT(*) FILTER (WHERE over) AS ended FROM k GROUP BY 1, 2),
r AS (SELECT *, CAST(SUM(n) OVER (PARTITION BY plan_id ORDER BY days DESC) AS BIGINT) AS at_risk FROM c)
SELECT plan_id, days, at_risk, ended, share_left FROM (
  SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY plan_id ORDER BY days) AS share_left FROM r)
WHERE ended > 0
"""


def journey_paths(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """The sequences of plans that customers follow, with how many follow each, their share of all
    customers in percent, and the mean days from the first plan start to the last.

    A plan that follows directly on itself is one step; a plan without a name shows its id."""
    steps = dealt(state_grain(subs, CID, DATE, PLAN), subs.count(), CID).drop(N)
    named = steps.join(plans, PLAN, "left").withColumn("name", F.coalesce("plan_name", F.col(PLAN).cast("string")))
    # A customer's steps are distinct, so there are never more than plans times days.
    step = F.struct(DATE, PLAN, "name")
    journeys = named.groupBy(CID).agg(F.sort_array(F.collect_list(step)).alias("steps"))
    changed = F.filter("steps", lambda own, at: (at == 0) | (own[PLAN] != F.get("steps", at - 1)[PLAN]))
    paths = journeys.select(
        F.array_join(F.transform(changed, lambda own: own["name"]), SEPARATOR).alias("path"),
        F.datediff(F.element_at("steps", -1)[DATE], F.get("steps", F.lit(0))[DATE]).alias("days"),
    )
    counts = paths.groupBy("path").agg(F.count(F.lit(1)).alias("customers"), F.avg("days").alias("avg_days"))
    everyone = steps.agg(F.count_distinct(CID)).scalar()
    return counts.select("path", "customers", (F.col("customers") * 100 / everyone).alias("customer_pct"), "avg_days")


JOURNEY_PATHS_SQL = """
WITH s AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions
           WHERE customer_id IS NOT NULL AND plan_id IS NOT NULL AND start_date IS NOT NULL),
o AS (SELECT *, LAG(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS before FROM s),
j AS (SELECT customer_id, MAX(start_date) - MIN(start_date) AS days,
             string_agg(COALESCE(plan_name, CAST(o.plan_id AS VARCHAR)), ' > ' ORDER BY start_date, o.plan_id)
               FILTER (WHERE before IS DISTINCT FROM o.plan_id) AS path
      FROM o LEFT JOIN plans p ON p.plan_id = o.plan_id GROUP BY 1)
SELECT path, COUNT(*) AS customers, COUNT(*) * 100 / (SELECT COUNT(*) FROM j) AS customer_pct, AVG(days) AS avg_days
FROM j GROUP BY 1
"""


def run_plan_survival_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_survival_curves(read_table(spark, tables_dir, "subscriptions"))


def run_journey_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journey_paths(*read_tables(spark, tables_dir, "subscriptions", "plans"))
