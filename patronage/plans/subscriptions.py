"""Plan histories of a subscription service.

Inputs: ``subscriptions`` (customer_id, plan_id, start_date; one row per plan
start, repeated rows count separately) and ``plans`` (plan_id, plan_name).
No end dates are stored: a customer holds the plans of its latest start date.
Plan codes: 0 trial, 1 basic monthly, 2 pro monthly, 3 pro annual, 4 churn.

Scale notes.  Everything that needs a customer's history starts from the
state grain (customer, plan, date) with a row count, a partial aggregation
that collapses repeated rows and bounds even a very active customer to its
distinct (plan, date) pairs.  Pair counts ("changed plan", "downgrades") are
running sums over range frames on that grain instead of self-joins, point in
time snapshots find each customer's date on the grain and join back on
(customer, date), and month-end counts sum +1/-1 steps per plan change
instead of expanding customers by months.

Each query has a DuckDB SQL statement beside it (``*_SQL``) over the raw
tables, written as plain joins (pairs by self-join), as an independent check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.calendar import after_year, as_date, in_year, padded_month_name
from patronage.functions.numbers import (
    approx_distinct,
    exact_ratio,
    integer_percentage,
    percentage_half_up,
    ratio_half_up,
)
from patronage.operators.asof import snapshot_as_of, snapshot_times
from patronage.operators.dealing import dealt
from patronage.operators.histories import (
    N,
    earlier_count,
    equal_width_histogram,
    month_end_holdings,
    next_distinct_time,
    pairs_into_period,
    state_grain,
    time_to_event,
    transition_counts,
)
from patronage.operators.spines import category_counts
from patronage.plans._sql import half_up_sql
from patronage.sources.tables import read_table

CID, PLAN, DATE = "customer_id", "plan_id", "start_date"
# Plan codes of the service.
TRIAL, BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL, CHURN = 0, 1, 2, 3, 4
DEFAULT_YEAR = 2020
DEFAULT_AS_OF = "2020-12-31"


_KNOWN = "customer_id IS NOT NULL AND plan_id IS NOT NULL AND start_date IS NOT NULL"


def plan_histories(subs: DataFrame) -> DataFrame:
    """The distinct plan starts with their counts, each customer's in one partition.

    Most queries begin with this table. Where it is persisted, Spark finds it in their plans, and
    they all read that copy."""
    return dealt(state_grain(subs, CID, DATE, PLAN, require_state=False), subs.count(), CID)


def _grain(subs: DataFrame, require_plan: bool = True) -> DataFrame:
    histories = plan_histories(subs)
    return histories.where(F.col(PLAN).isNotNull()) if require_plan else histories


# --------------------------------------------------------------------------
# Journeys and counts
# --------------------------------------------------------------------------


def customer_journeys(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Every plan start with its plan name (unknown plans dropped), ordered by
    customer then date, NULLs last."""
    return (
        subs.join(plans.select(PLAN, "plan_name"), PLAN, "inner")
        .select(CID, "plan_name", DATE)
        .orderBy(F.asc_nulls_last(CID), F.asc_nulls_last(DATE), F.asc_nulls_last("plan_name"))
    )


CUSTOMER_JOURNEYS_SQL = """
SELECT s.customer_id, p.plan_name, s.start_date
FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
ORDER BY s.customer_id NULLS LAST, s.start_date NULLS LAST"""


def customer_count(subs: DataFrame) -> DataFrame:
    """Distinct customers ever."""
    return subs.agg(F.count_distinct(CID).alias("customers"))


CUSTOMER_COUNT_SQL = "SELECT COUNT(DISTINCT customer_id) AS customers FROM subscriptions"


def approx_customer_count(subs: DataFrame) -> DataFrame:
    """Approximate distinct customers, within about 1%, from one small sketch."""
    return subs.agg(approx_distinct(CID).alias("customers"))


def _trials(subs: DataFrame) -> DataFrame:
    return subs.where((F.col(PLAN) == TRIAL) & F.col(DATE).isNotNull())


def trials_by_month(subs: DataFrame, by_month_start: bool = False) -> DataFrame:
    """Trial starts per month name (padded to 9 characters), all years merged,
    in calendar order; per first day of month with ``by_month_start``."""
    if by_month_start:
        return trials_by_month_start(subs)
    counts = _trials(subs).groupBy(F.month(DATE).alias("__m")).agg(
        F.count(F.lit(1)).alias("new_trial_count")
    )
    return counts.orderBy("__m").select(
        padded_month_name(F.make_date(F.lit(2000), F.col("__m"), F.lit(1))).alias("month"),
        "new_trial_count",
    )


TRIALS_BY_MONTH_SQL = """
SELECT rpad(monthname(start_date), 9, ' ') AS month, COUNT(*) AS new_trial_count
FROM subscriptions WHERE plan_id = 0 AND start_date IS NOT NULL
GROUP BY month(start_date), 1 ORDER BY month(start_date)"""


def trials_by_month_start(subs: DataFrame) -> DataFrame:
    """Trial starts per calendar month, each year's months apart."""
    return _trials(subs).groupBy(F.trunc(DATE, "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("new_trial_count")
    )


TRIALS_BY_MONTH_START_SQL = """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, COUNT(*) AS new_trial_count
FROM subscriptions WHERE plan_id = 0 AND start_date IS NOT NULL GROUP BY 1"""


# --------------------------------------------------------------------------
# Plan changes
# --------------------------------------------------------------------------


def _next_steps(subs: DataFrame) -> DataFrame:
    """Distinct (customer, plan, date) rows with the next plan and date in the
    customer's order by (date, plan)."""
    w = Window.partitionBy(CID).orderBy(DATE, PLAN)
    return (
        _grain(subs)
        .drop(N)
        .withColumn("next_plan", F.lead(PLAN).over(w))
        .withColumn("next_date", F.lead(DATE).over(w))
    )


def plan_events_after(subs: DataFrame, year: int = DEFAULT_YEAR, adjacent: bool = False) -> DataFrame:
    """Per plan: 'Started New Plan', its starts after ``year``; 'Changed Plan',
    pairs (a, b) of one customer's rows with a on the plan, b on another plan,
    b on or after a and after ``year``, counted under a's plan.  With
    ``adjacent`` only consecutive steps count.  Zero counts are dropped."""
    grain = _grain(subs)
    later = after_year(DATE, year)
    started = grain.where(later).groupBy(PLAN).agg(F.sum(N).cast("bigint").alias("events"))
    if adjacent:
        steps = _next_steps(subs).where(
            F.col("next_plan").isNotNull()
            & (F.col("next_plan") != F.col(PLAN))
            & after_year("next_date", year)
        )
        changed = steps.groupBy(PLAN).agg(F.count(F.lit(1)).alias("events"))
    else:
        changed = pairs_into_period(grain, CID, DATE, PLAN, later).select(
            PLAN, F.col("pairs").alias("events")
        )
    events = started.withColumn("status", F.lit("Started New Plan")).unionByName(
        changed.withColumn("status", F.lit("Changed Plan"))
    )
    return events.where(F.col("events") > 0).select(PLAN, "status", "events").orderBy(PLAN, "status")


PLAN_EVENTS_AFTER_SQL = f"""
WITH s AS (SELECT * FROM subscriptions WHERE {_KNOWN}),
started AS (SELECT plan_id, 'Started New Plan' AS status, COUNT(*) AS events FROM s
            WHERE start_date >= DATE '2021-01-01' GROUP BY plan_id),
changed AS (SELECT a.plan_id, 'Changed Plan' AS status, COUNT(*) AS events
            FROM s a JOIN s b ON a.customer_id = b.customer_id AND b.plan_id <> a.plan_id
             AND b.start_date >= a.start_date AND b.start_date >= DATE '2021-01-01'
            GROUP BY a.plan_id)
SELECT * FROM (SELECT * FROM started UNION ALL SELECT * FROM changed)
ORDER BY plan_id, status"""


def plan_transition_matrix(subs: DataFrame) -> DataFrame:
    """Consecutive plan changes between every pair of plans, repeated
    (customer, plan, date) rows collapsed, order by (date, plan)."""
    return transition_counts(subs, CID, DATE, PLAN, adjacent=True).select(
        F.col("from_state").alias("from_plan"), F.col("to_state").alias("to_plan"), "transitions"
    )


PLAN_TRANSITION_MATRIX_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions WHERE {_KNOWN}),
n AS (SELECT plan_id, lead(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS nxt
      FROM d)
SELECT plan_id AS from_plan, nxt AS to_plan, COUNT(*) AS transitions FROM n
WHERE nxt IS NOT NULL AND nxt <> plan_id GROUP BY 1, 2"""


def downgrades(
    subs: DataFrame,
    from_plan: int = PRO_MONTHLY,
    to_plan: int = BASIC_MONTHLY,
    year: int = DEFAULT_YEAR,
    adjacent: bool = False,
) -> DataFrame:
    """Pairs (a, b) of one customer's rows with a on ``from_plan``, b on
    ``to_plan``, a strictly before b and b in ``year``; with ``adjacent`` only
    consecutive steps.  0 when none."""
    if adjacent:
        steps = _next_steps(subs).where(
            (F.col(PLAN) == from_plan) & (F.col("next_plan") == to_plan) & in_year("next_date", year)
        )
        return steps.agg(F.count(F.lit(1)).alias("downgrades"))
    grain = _grain(subs)
    counted = grain.withColumn("__before", earlier_count(grain, CID, DATE, F.col(PLAN) == from_plan))
    return counted.where((F.col(PLAN) == to_plan) & in_year(DATE, year)).agg(
        F.coalesce(F.sum(F.col(N) * F.col("__before")), F.lit(0)).cast("bigint").alias("downgrades")
    )


DOWNGRADES_SQL = f"""
WITH s AS (SELECT * FROM subscriptions WHERE {_KNOWN})
SELECT COUNT(*) AS downgrades FROM s a JOIN s b
  ON a.customer_id = b.customer_id AND a.plan_id = 2 AND b.plan_id = 1
 AND a.start_date < b.start_date
 AND b.start_date >= DATE '2020-01-01' AND b.start_date < DATE '2021-01-01'"""


# --------------------------------------------------------------------------
# Churn
# --------------------------------------------------------------------------


def churn_rate(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Rows whose plan is named 'churn' as a percentage of distinct customers,
    unrounded and rounded half up to 1 place, with the churn row count."""
    named = subs.join(plans.select(PLAN, "plan_name"), PLAN, "left")
    totals = named.agg(
        F.count_if(F.col("plan_name") == "churn").alias("churned"),
        F.count_distinct(CID).alias("customers"),
    )
    return totals.select(
        exact_ratio(F.col("churned") * 100, "customers").alias("churn_pct_raw"),
        percentage_half_up("churned", "customers", 1).alias("churn_pct"),
        "churned",
    )


CHURN_RATE_SQL = f"""
WITH c AS (SELECT COUNT(*) FILTER (WHERE p.plan_name = 'churn') AS churned,
                  COUNT(DISTINCT s.customer_id) AS customers
           FROM subscriptions s LEFT JOIN plans p ON s.plan_id = p.plan_id)
SELECT CASE WHEN customers > 0 THEN CAST(churned * 100 AS DOUBLE) / CAST(customers AS DOUBLE) END
         AS churn_pct_raw,
       {half_up_sql('churned * 100', 'customers', 1)} AS churn_pct, churned
FROM c"""


def churn_after_trial_adjacent(subs: DataFrame) -> DataFrame:
    """Customers whose trial row is immediately followed by a churn row (repeated
    rows collapsed, order by date then plan), and their unrounded share of
    all customers."""
    flags = (
        _next_steps(subs)
        .where((F.col(PLAN) == TRIAL) & (F.col("next_plan") == CHURN))
        .select(CID)
        .distinct()
        .withColumn("__churned", F.lit(True))
    )
    customers = subs.where(F.col(CID).isNotNull()).select(CID).distinct()
    totals = customers.join(flags, CID, "left").agg(
        F.count_if(F.col("__churned")).alias("churned_customers"),
        F.count(F.lit(1)).alias("customers"),
    )
    return totals.select(
        "churned_customers",
        "customers",
        exact_ratio(F.col("churned_customers") * 100, "customers").alias("churn_after_trial_pct"),
    )


CHURN_AFTER_TRIAL_ADJACENT_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions WHERE {_KNOWN}),
n AS (SELECT customer_id, plan_id,
             lead(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS nxt FROM d),
ch AS (SELECT COUNT(DISTINCT customer_id) AS c FROM n WHERE plan_id = 0 AND nxt = 4),
cu AS (SELECT COUNT(DISTINCT customer_id) AS c FROM subscriptions)
SELECT ch.c AS churned_customers, cu.c AS customers,
       CASE WHEN cu.c > 0 THEN CAST(ch.c * 100 AS DOUBLE) / CAST(cu.c AS DOUBLE) END
         AS churn_after_trial_pct
FROM ch, cu"""


def churn_after_trial(subs: DataFrame, adjacent: bool = False) -> DataFrame:
    """(trial rows) x (churn rows) summed over customers, x 100, divided with the
    fraction discarded by the customers having two or more distinct plans.
    With ``adjacent``: the adjacent churn share rounded half up to a whole
    number."""
    if adjacent:
        share = churn_after_trial_adjacent(subs)
        return share.select(
            ratio_half_up(F.col("churned_customers") * 100, "customers", 0)
            .cast("bigint")
            .alias("churned_after_trial_pct")
        )
    per_customer = (
        subs.where(F.col(CID).isNotNull() & F.col(PLAN).isNotNull())
        .groupBy(CID)
        .agg(
            (F.count_if(F.col(PLAN) == TRIAL) * F.count_if(F.col(PLAN) == CHURN)).alias("pairs"),
            (F.min(PLAN) != F.max(PLAN)).alias("several_plans"),
        )
    )
    totals = per_customer.agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).alias("num"), F.count_if("several_plans").alias("den")
    )
    return totals.select(integer_percentage("num", "den").alias("churned_after_trial_pct"))


CHURN_AFTER_TRIAL_SQL = """
WITH per AS (SELECT customer_id,
               COUNT(*) FILTER (WHERE plan_id = 0) * COUNT(*) FILTER (WHERE plan_id = 4) AS pairs,
               COUNT(DISTINCT plan_id) AS plans
             FROM subscriptions WHERE customer_id IS NOT NULL AND plan_id IS NOT NULL
             GROUP BY customer_id)
SELECT CASE WHEN COUNT(*) FILTER (WHERE plans >= 2) > 0
            THEN CAST(SUM(pairs) * 100 // COUNT(*) FILTER (WHERE plans >= 2) AS BIGINT) END
         AS churned_after_trial_pct
FROM per"""


# --------------------------------------------------------------------------
# Plan mixes and snapshots
# --------------------------------------------------------------------------


def _plan_mix(taken: DataFrame, plan_ids: list[int]) -> DataFrame:
    counts = [f"count_plan_{k}" for k in plan_ids]
    totals = taken.agg(
        *category_counts(taken, PLAN, plan_ids, counts, weight=F.col(N)),
        F.sum(N).alias("__total"),
    )
    return totals.select(
        *counts,
        *[percentage_half_up(c, "__total", 2).alias(f"percent_plan_{k}") for c, k in zip(counts, plan_ids)],
    )


def post_trial_plan_mix(subs: DataFrame) -> DataFrame:
    """Counts and shares (2 places) of plans 1-4 among all rows on each
    customer's earliest non-trial date, same-day trial rows included in the
    denominator."""
    grain = _grain(subs, require_plan=False)
    first = F.min(F.when(F.col(PLAN) != TRIAL, F.col(DATE))).over(Window.partitionBy(CID))
    taken = grain.withColumn("first_date", first).where(F.col(DATE) == F.col("first_date"))
    return _plan_mix(taken, [1, 2, 3, 4])


def _mix_sql(taken_cte: str, plan_ids: list[int]) -> str:
    counts = ", ".join(f"COUNT(*) FILTER (WHERE plan_id = {k}) AS count_plan_{k}" for k in plan_ids)
    pcts = ", ".join(
        f"{half_up_sql(f'COUNT(*) FILTER (WHERE plan_id = {k}) * 100', 'COUNT(*)', 2)} AS percent_plan_{k}"
        for k in plan_ids
    )
    return f"{taken_cte} SELECT {counts}, {pcts} FROM t"


POST_TRIAL_PLAN_MIX_SQL = _mix_sql(
    """WITH s AS (SELECT * FROM subscriptions WHERE customer_id IS NOT NULL AND start_date IS NOT NULL),
d AS (SELECT customer_id, MIN(start_date) AS d FROM s WHERE plan_id <> 0 GROUP BY customer_id),
t AS (SELECT s.plan_id FROM s JOIN d ON s.customer_id = d.customer_id AND s.start_date = d.d)""",
    [1, 2, 3, 4],
)


def plan_mix_as_of(subs: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Counts and shares (2 places) of plans 0-4 among all rows on each
    customer's latest date on or before ``as_of``."""
    grain = _grain(subs, require_plan=False)
    taken = grain.join(snapshot_times(grain, CID, DATE, as_date(as_of)), [CID, DATE], "left_semi")
    return _plan_mix(taken, [0, 1, 2, 3, 4])


PLAN_MIX_AS_OF_SQL = _mix_sql(
    """WITH s AS (SELECT * FROM subscriptions WHERE customer_id IS NOT NULL AND start_date IS NOT NULL),
d AS (SELECT customer_id, MAX(start_date) AS d FROM s WHERE start_date <= DATE '2020-12-31'
      GROUP BY customer_id),
t AS (SELECT s.plan_id FROM s JOIN d ON s.customer_id = d.customer_id AND s.start_date = d.d)""",
    [0, 1, 2, 3, 4],
)


def plan_snapshot_as_of(subs: DataFrame, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's rows on its latest date on or before ``as_of``, repeated
    rows and same-day plans kept."""
    rows = subs.where(F.col(CID).isNotNull() & F.col(DATE).isNotNull())
    return snapshot_as_of(rows, CID, DATE, as_date(as_of)).select(CID, PLAN, DATE)


PLAN_SNAPSHOT_AS_OF_SQL = """
WITH s AS (SELECT * FROM subscriptions WHERE customer_id IS NOT NULL AND start_date IS NOT NULL),
d AS (SELECT customer_id, MAX(start_date) AS d FROM s WHERE start_date <= DATE '2020-12-31'
      GROUP BY customer_id)
SELECT s.customer_id, s.plan_id, s.start_date FROM s JOIN d
  ON s.customer_id = d.customer_id AND s.start_date = d.d"""


def monthly_plan_counts(subs: DataFrame) -> DataFrame:
    """Distinct customers holding each plan at every month end, from the month
    of the earliest start to that of the latest."""
    return month_end_holdings(_grain(subs), CID, DATE, PLAN).select(
        "month_end", PLAN, F.col("holders").alias("customers")
    )


MONTHLY_PLAN_COUNTS_SQL = f"""
WITH s AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions WHERE {_KNOWN}),
b AS (SELECT MIN(start_date) AS lo, MAX(start_date) AS hi FROM s),
m AS (SELECT CAST(last_day(CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi),
                                                        INTERVAL 1 MONTH)) AS DATE)) AS DATE) AS month_end
      FROM b WHERE lo IS NOT NULL),
latest AS (SELECT m.month_end, s.customer_id, MAX(s.start_date) AS d
           FROM m JOIN s ON s.start_date <= m.month_end GROUP BY 1, 2)
SELECT l.month_end, s.plan_id, COUNT(DISTINCT s.customer_id) AS customers
FROM latest l JOIN s ON s.customer_id = l.customer_id AND s.start_date = l.d
GROUP BY 1, 2"""


# Plans that are paid for.
PAID_PLANS = (BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL)


def paid_retention_by_cohort(subs: DataFrame, paid_plans=PAID_PLANS) -> DataFrame:
    """Per cohort (the month of a customer's first plan start) and month end:
    the cohort's customers holding a paid plan then (a plan of ``paid_plans``
    among the plans of their latest start on or before that month end), the
    cohort size and the paid share in percent, rounded half up to 2 places.
    Month ends without paid customers are omitted.

    Each customer's history carries its cohort and a paid flag as its state,
    and month-end holdings are counted from +1/-1 steps per state change."""
    grain = _grain(subs).drop(N)
    first = F.min(DATE).over(Window.partitionBy(CID))
    tagged = grain.select(
        CID,
        DATE,
        F.trunc(first, "month").alias("cohort_month"),
        F.col(PLAN).isin(*paid_plans).alias("paid"),
    )
    states = tagged.withColumn("state", F.struct("cohort_month", "paid"))
    holdings = month_end_holdings(states, CID, DATE, "state")
    paid = holdings.where(F.col("state.paid")).select(
        F.col("state.cohort_month").alias("cohort_month"), "month_end", F.col("holders").alias("paid_customers")
    )
    sizes = tagged.select(CID, "cohort_month").distinct().groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    return paid.join(sizes, "cohort_month", "inner").select(
        "cohort_month",
        "month_end",
        "paid_customers",
        "cohort_size",
        percentage_half_up("paid_customers", "cohort_size", 2).alias("paid_pct"),
    )


PAID_RETENTION_BY_COHORT_SQL = f"""
WITH s AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions WHERE {_KNOWN}),
f AS (SELECT customer_id, CAST(date_trunc('month', MIN(start_date)) AS DATE) AS cohort_month
      FROM s GROUP BY customer_id),
b AS (SELECT MIN(start_date) AS lo, MAX(start_date) AS hi FROM s),
m AS (SELECT CAST(last_day(CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi),
                                                        INTERVAL 1 MONTH)) AS DATE)) AS DATE) AS month_end
      FROM b WHERE lo IS NOT NULL),
latest AS (SELECT m.month_end, s.customer_id, MAX(s.start_date) AS d
           FROM m JOIN s ON s.start_date <= m.month_end GROUP BY 1, 2),
paid AS (SELECT f.cohort_month, l.month_end, COUNT(DISTINCT l.customer_id) AS paid_customers
         FROM latest l
         JOIN s ON s.customer_id = l.customer_id AND s.start_date = l.d AND s.plan_id IN (1, 2, 3)
         JOIN f ON f.customer_id = l.customer_id
         GROUP BY 1, 2),
z AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT p.cohort_month, p.month_end, p.paid_customers, z.cohort_size,
       {half_up_sql('p.paid_customers * 100', 'z.cohort_size', 2)} AS paid_pct
FROM paid p JOIN z ON z.cohort_month = p.cohort_month"""


def plan_durations(subs: DataFrame) -> DataFrame:
    """Per distinct (customer, plan, start date): the customer's next later start
    date as ``end_date`` and the days in between (NULL while open)."""
    grain = _grain(subs).drop(N)
    return grain.withColumn("end_date", next_distinct_time(CID, DATE)).select(
        CID, PLAN, DATE, "end_date", F.datediff("end_date", DATE).cast("int").alias("days")
    )


PLAN_DURATIONS_SQL = f"""
WITH s AS (SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions WHERE {_KNOWN}),
e AS (SELECT s.*, (SELECT MIN(s2.start_date) FROM s s2
                   WHERE s2.customer_id = s.customer_id AND s2.start_date > s.start_date) AS end_date
      FROM s)
SELECT customer_id, plan_id, start_date, end_date, CAST(end_date - start_date AS INTEGER) AS days
FROM e"""


# --------------------------------------------------------------------------
# Annual plans
# --------------------------------------------------------------------------


def annual_upgrades(subs: DataFrame, year: int = DEFAULT_YEAR, plan: int = PRO_ANNUAL) -> DataFrame:
    """Annual-plan rows starting in ``year`` (no earlier plan required)."""
    return subs.where((F.col(PLAN) == plan) & in_year(DATE, year)).agg(
        F.count(F.lit(1)).alias("upgrades")
    )


ANNUAL_UPGRADES_SQL = """
SELECT COUNT(*) AS upgrades FROM subscriptions
WHERE plan_id = 3 AND start_date >= DATE '2020-01-01' AND start_date < DATE '2021-01-01'"""


def _days_to_annual(subs: DataFrame, plan: int) -> DataFrame:
    grain = _grain(subs, require_plan=False)
    return time_to_event(grain, CID, DATE, F.col(PLAN) == plan)


def avg_days_to_annual(subs: DataFrame, plan: int = PRO_ANNUAL) -> DataFrame:
    """Mean days from a customer's first start (any plan) to each annual-plan
    row, rounded half up to 2 places."""
    days = _days_to_annual(subs, plan)
    return days.agg(
        ratio_half_up(F.sum(F.col("days") * F.col(N)), F.sum(N), 2).alias("upgrade_days")
    )


_ANNUAL_DAYS_CTE = """WITH s AS (SELECT * FROM subscriptions
           WHERE customer_id IS NOT NULL AND start_date IS NOT NULL),
f AS (SELECT customer_id, MIN(start_date) AS f FROM s GROUP BY customer_id),
d AS (SELECT s.start_date - f.f AS days FROM s JOIN f ON s.customer_id = f.customer_id
      WHERE s.plan_id = 3)"""

AVG_DAYS_TO_ANNUAL_SQL = f"""{_ANNUAL_DAYS_CTE}
SELECT {half_up_sql('SUM(days)', 'COUNT(days)', 2)} AS upgrade_days FROM d"""


def days_to_annual_histogram(
    subs: DataFrame, width: int = 30, buckets: int = 12, plan: int = PRO_ANNUAL
) -> DataFrame:
    """Annual-plan rows per ``width``-day bucket of days since the customer's
    first start; everything from ``width * buckets`` up in the last bucket.
    Non-empty buckets only, in bucket order."""
    days = _days_to_annual(subs, plan)
    hist = equal_width_histogram(days, "days", width, buckets, weight=N)
    return hist.orderBy("bucket").select(
        F.col("label").alias("day_range"), F.col("count").alias("upgrades")
    )


DAYS_TO_ANNUAL_HISTOGRAM_SQL = f"""{_ANNUAL_DAYS_CTE},
b AS (SELECT least(days // 30, 12) + 1 AS b FROM d)
SELECT CAST((b - 1) * 30 AS VARCHAR) || '-' || CAST(b * 30 AS VARCHAR) AS day_range,
       COUNT(*) AS upgrades
FROM b GROUP BY b ORDER BY b"""


# --------------------------------------------------------------------------
# Current plan
# --------------------------------------------------------------------------


def current_plans(subs: DataFrame, plans: DataFrame) -> DataFrame:
    """Each customer's latest start date and, among rows on it, the largest
    plan_id, with the plan name (NULL for an unknown plan)."""
    latest = (
        subs.where(F.col(CID).isNotNull() & F.col(DATE).isNotNull())
        .groupBy(CID)
        .agg(F.max(F.struct(DATE, PLAN)).alias("__s"))
        .select(CID, F.col(f"__s.{PLAN}").alias(PLAN), F.col(f"__s.{DATE}").alias(DATE))
    )
    return latest.join(plans.select(PLAN, "plan_name"), PLAN, "left").select(
        CID, PLAN, "plan_name", DATE
    )


def merge_current_plans(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge current-plan rows: per customer the row with the latest date, then
    the largest plan.  Order-insensitive and idempotent, so batches may be
    merged in any split or order and merging one twice changes nothing."""
    both = state.select(CID, PLAN, "plan_name", DATE).unionByName(
        batch.select(CID, PLAN, "plan_name", DATE)
    )
    best = both.groupBy(CID).agg(F.max(F.struct(DATE, PLAN, "plan_name")).alias("__s"))
    return best.select(
        CID,
        F.col(f"__s.{PLAN}").alias(PLAN),
        F.col("__s.plan_name").alias("plan_name"),
        F.col(f"__s.{DATE}").alias(DATE),
    )


CURRENT_PLANS_SQL = """
SELECT customer_id, plan_id, plan_name, start_date FROM (
  SELECT s.customer_id, s.plan_id, p.plan_name, s.start_date,
         row_number() OVER (PARTITION BY s.customer_id
                            ORDER BY s.start_date DESC, s.plan_id DESC NULLS LAST) AS rn
  FROM subscriptions s LEFT JOIN plans p ON s.plan_id = p.plan_id
  WHERE s.customer_id IS NOT NULL AND s.start_date IS NOT NULL)
WHERE rn = 1"""


# --------------------------------------------------------------------------
# Runners: load the tables from a folder of Parquet files and run a plan.
# --------------------------------------------------------------------------


def _subs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subscriptions")


def _plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plans")


def run_customer_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_journeys(_subs(spark, tables_dir), _plans(spark, tables_dir))


def run_customer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_count(_subs(spark, tables_dir))


def run_approx_customer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_customer_count(_subs(spark, tables_dir))


def run_trials_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trials_by_month(_subs(spark, tables_dir))


def run_trials_by_month_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trials_by_month_start(_subs(spark, tables_dir))


def run_plan_events_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_events_after(_subs(spark, tables_dir))


def run_plan_transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_transition_matrix(_subs(spark, tables_dir))


def run_downgrades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return downgrades(_subs(spark, tables_dir))


def run_churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_rate(_subs(spark, tables_dir), _plans(spark, tables_dir))


def run_churn_after_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_after_trial(_subs(spark, tables_dir))


def run_churn_after_trial_adjacent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_after_trial_adjacent(_subs(spark, tables_dir))


def run_post_trial_plan_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_trial_plan_mix(_subs(spark, tables_dir))


def run_plan_mix_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_mix_as_of(_subs(spark, tables_dir))


def run_plan_snapshot_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_snapshot_as_of(_subs(spark, tables_dir))


def run_monthly_plan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_plan_counts(_subs(spark, tables_dir))


def run_paid_retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return paid_retention_by_cohort(_subs(spark, tables_dir))


def run_plan_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_durations(_subs(spark, tables_dir))


def run_annual_upgrades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annual_upgrades(_subs(spark, tables_dir))


def run_avg_days_to_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_days_to_annual(_subs(spark, tables_dir))


def run_days_to_annual_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return days_to_annual_histogram(_subs(spark, tables_dir))


def run_current_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_plans(_subs(spark, tables_dir), _plans(spark, tables_dir))
