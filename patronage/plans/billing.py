"""What subscriptions are worth: charges per customer, and recurring revenue per month.

Both start from the distinct plan starts of a customer (``state_grain``), which also bounds a
customer with a very long history by its distinct dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.calendar import as_date
from patronage.operators.dealing import dealt
from patronage.operators.histories import N, next_distinct_time, state_grain
from patronage.plans.batch import write_table
from patronage.plans.subscriptions import BASIC_MONTHLY, CID, DATE, PLAN, PRO_ANNUAL, PRO_MONTHLY
from patronage.sources.tables import read_table
from patronage.workspace import job_dir

#: What a plan is worth in a month, and what is charged after how many months. Plans that are
#: not listed are free.
MONTHLY_VALUE = {BASIC_MONTHLY: Decimal("10.00"), PRO_MONTHLY: Decimal("20.00"), PRO_ANNUAL: Decimal("15.00")}
PRICES = {BASIC_MONTHLY: (Decimal("10.00"), 1), PRO_MONTHLY: (Decimal("20.00"), 1), PRO_ANNUAL: (Decimal("180.00"), 12)}


def _by_plan(values: Mapping[int, Decimal | int], kind: str) -> Column:
    """The plan's value; NULL for plans not listed."""
    pairs = [part for plan, value in values.items() for part in (F.lit(plan).cast("bigint"), F.lit(value).cast(kind))]
    return F.try_element_at(F.create_map(*pairs), F.col(PLAN))


def recurring_revenue_movements(subs: DataFrame, monthly_value: Mapping[int, Decimal] = MONTHLY_VALUE) -> DataFrame:
    """Monthly recurring revenue at every month end and what changed it since the one before.

    A customer is worth the plans it holds at the month end. Only months in which a customer
    starts a plan can change that, so the work follows the plan changes, not customers times
    months. Customers who come back count as won."""
    grain = dealt(state_grain(subs, CID, DATE, PLAN), subs.count(), CID).drop(N)
    value = F.coalesce(_by_plan(monthly_value, "decimal(12,2)"), F.lit(0))
    held = grain.groupBy(CID, DATE).agg(F.sum(value).alias("value"))
    held = held.groupBy(CID, F.last_day(DATE).alias("month_end")).agg(F.max_by("value", DATE).alias("value"))
    before = F.coalesce(F.lag("value").over(Window.partitionBy(CID).orderBy("month_end")), F.lit(0))
    moved = held.select("month_end", "value", before.alias("before"))
    rise, was, now = F.col("value") - F.col("before"), F.col("before"), F.col("value")
    kinds = {
        "won": (was == 0) & (now > 0),
        "expansion": (was > 0) & (now > was),
        "contraction": (now > 0) & (now < was),
        "lost": (was > 0) & (now == 0),
    }
    sums = [F.sum(F.when(condition, F.abs(rise)).otherwise(0)).alias(kind) for kind, condition in kinds.items()]
    months = moved.groupBy("month_end").agg(*sums)
    span = grain.agg(F.trunc(F.min(DATE), "month").alias("low"), F.trunc(F.max(DATE), "month").alias("high"))
    every = F.explode(F.sequence("low", "high", F.expr("interval 1 month")))
    spine = span.where(F.col("low").isNotNull()).select(every.alias("month")).select(F.last_day("month").alias("month_end"))
    filled = spine.join(months, "month_end", "left").fillna(0)
    # One row per month of the whole period.
    so_far = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("won") + F.col("expansion") - F.col("contraction") - F.col("lost")
    closing = F.sum(change).over(so_far)
    amounts = {"opening": closing - change, **{kind: F.col(kind) for kind in kinds}, "closing": closing}
    return filled.select("month_end", *[amount.cast("decimal(38,2)").alias(name) for name, amount in amounts.items()])


RECURRING_REVENUE_MOVEMENTS_SQL = """
WITH s AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions
           WHERE customer_id IS NOT NULL AND plan_id IS NOT NULL AND start_date IS NOT NULL),
m AS (SELECT CAST(last_day(CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi),
                                                       INTERVAL 1 MONTH)) AS DATE)) AS DATE) AS month_end
      FROM (SELECT MIN(start_date) AS lo, MAX(start_date) AS hi FROM s) WHERE lo IS NOT NULL),
latest AS (SELECT m.month_end, s.customer_id, MAX(s.start_date) AS d
           FROM m JOIN s ON s.start_date <= m.month_end GROUP BY 1, 2),
v AS (SELECT l.month_end, l.customer_id,
             SUM(CASE s.plan_id WHEN 1 THEN 10.00 WHEN 2 THEN 20.00 WHEN 3 THEN 15.00 ELSE 0 END) AS now
      FROM latest l JOIN s ON s.customer_id = l.customer_id AND s.start_date = l.d GROUP BY 1, 2),
c AS (SELECT month_end, now,
             COALESCE(LAG(now) OVER (PARTITION BY customer_id ORDER BY month_end), 0) AS was FROM v)
SELECT month_end, SUM(was) AS opening, SUM(CASE WHEN was = 0 THEN now ELSE 0 END) AS won,
       SUM(CASE WHEN was > 0 AND now > was THEN now - was ELSE 0 END) AS expansion,
       SUM(CASE WHEN now > 0 AND now < was THEN was - now ELSE 0 END) AS contraction,
       SUM(CASE WHEN now = 0 THEN was ELSE 0 END) AS lost, SUM(now) AS closing
FROM c GROUP BY month_end
"""


def subscription_payments(
    subs: DataFrame,
    prices: Mapping[int, tuple[Decimal, int]] = PRICES,
    through: str | dt.date | None = None,
) -> DataFrame:
    """Every charge of every paid plan up to ``through``, by default the end of the month of the
    latest plan start.

    A plan is charged when it starts and then after every period, as long as the customer
    starts no other plan. Charges keep the start's day of the month, or take the month's last
    day where it is missing."""
    grain = dealt(state_grain(subs, CID, DATE, PLAN), subs.count(), CID).drop(N)
    end = grain.agg(F.last_day(F.max(DATE))).scalar() if through is None else F.lit(as_date(through))
    amount = _by_plan({plan: price for plan, (price, _) in prices.items()}, "decimal(12,2)")
    months = _by_plan({plan: period for plan, (_, period) in prices.items()}, "int")
    started = grain.withColumn("next", next_distinct_time(CID, DATE)).where(F.col(DATE) <= end)
    paid = started.select(
        CID, PLAN, DATE, amount.alias("amount"), months.alias("period"), F.least(end, F.date_sub("next", 1)).alias("last")
    ).where(F.col("amount").isNotNull())
    apart = (F.year("last") - F.year(DATE)) * 12 + F.month("last") - F.month(DATE)
    number = F.explode(F.sequence(F.lit(0), F.floor(apart / F.col("period")).cast("int"))).alias("number")
    charges = paid.select("*", number).withColumn("payment_date", F.add_months(DATE, F.col("number") * F.col("period")))
    return charges.where(F.col("payment_date") <= F.col("last")).select(
        CID, PLAN, "payment_date", (F.col("number") + 1).cast("bigint").alias("payment_no"), "amount"
    )


SUBSCRIPTION_PAYMENTS_SQL = """
WITH s AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions
           WHERE customer_id IS NOT NULL AND plan_id IS NOT NULL AND start_date IS NOT NULL),
t AS (SELECT last_day(MAX(start_date)) AS through FROM s),
p AS (SELECT s.*, (SELECT MIN(o.start_date) FROM s o
                   WHERE o.customer_id = s.customer_id AND o.start_date > s.start_date) AS next FROM s),
c AS (SELECT p.*, k, CAST(start_date + to_months(CAST(k AS INT)) AS DATE) AS payment_date
      FROM p, range(0, 600) r(k) WHERE plan_id IN (1, 2) OR (plan_id = 3 AND k % 12 = 0))
SELECT customer_id, plan_id, payment_date, CASE plan_id WHEN 3 THEN k // 12 ELSE k END + 1 AS payment_no,
       CAST(CASE plan_id WHEN 1 THEN 10 WHEN 2 THEN 20 ELSE 180 END AS DECIMAL(12,2)) AS amount
FROM c, t WHERE payment_date <= through AND (next IS NULL OR payment_date < next)
"""


def run_recurring_revenue_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recurring_revenue_movements(read_table(spark, tables_dir, "subscriptions"))


def write_subscription_payments(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the payments table, replacing an earlier one; returns the table."""
    path = output_dir or f"{job_dir(spark, 'subscription_payments', tables_dir)}/table"
    return write_table(subscription_payments(read_table(spark, tables_dir, "subscriptions")), path)
