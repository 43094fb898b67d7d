"""Restaurant sales with a loyalty programme.

Inputs: ``purchases`` (customer_id, order_date, product_id; one row per item
bought, repeated rows are separate items), ``menu`` (product_id, product_name,
price) and ``members`` (customer_id, join_date).  Customer ids compare
exactly: case and surrounding spaces make different customers.

Scale notes.  One customer (a walk-in account) can hold a large share of all
purchases.  Per-customer sums use partial aggregation, which absorbs such a
key.  Anything that needs a customer's dates (first visit, membership
windows, date ranks) works on the purchase grain (customer, date, product)
or the visit grain (customer, date) and joins back on (customer, date), so a
hot customer is spread over its dates instead of landing in one task.  The
menu is a small lookup; Spark broadcasts it when its measured size is under
the broadcast threshold and falls back to a shuffle join otherwise.

Each query has a DuckDB SQL statement beside it (``*_SQL``) over the raw
tables, stating the same result independently for tests.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.calendar import as_date
from patronage.operators.asof import nearest_events
from patronage.operators.dealing import dealt
from patronage.functions.numbers import approx_distinct, percentage_half_up, ratio_half_up
from patronage.operators.ranking import keep_max
from patronage.plans._sql import half_up_sql
from patronage.sources.tables import read_tables

CID, DATE, PID = "customer_id", "order_date", "product_id"
NAME, PRICE = "product_name", "price"
AMOUNT = "decimal(38,2)"

# Loyalty defaults: points per currency unit, bonus multiplier, bonus products,
# promotion length in days and promotion cutoff (inclusive).
RATE, MULTIPLIER, BONUS_PRODUCTS = 10, 2, ("sushi",)
PROMO_DAYS, PROMO_THROUGH = 6, "2021-01-31"


def _known_customers(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col(CID).isNotNull())


def _dated(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col(CID).isNotNull() & F.col(DATE).isNotNull())


def purchase_grain(purchases: DataFrame) -> DataFrame:
    """Purchase rows counted per (customer_id, order_date, product_id) into ``n``;
    NULL keys form their own groups.  Repeated rows become a count, so later
    joins and windows see at most one row per customer, day and product."""
    return purchases.groupBy(CID, DATE, PID).agg(F.count(F.lit(1)).alias("n"))


def _points_factor(name: Column, rate: int, multiplier: int, bonus_products: Sequence[str]) -> Column:
    return F.when(name.isin(*bonus_products), F.lit(rate * multiplier)).otherwise(F.lit(rate))


def _prices(menu: DataFrame) -> DataFrame:
    return menu.select(PID, NAME, PRICE)


# --------------------------------------------------------------------------
# Spend and visits
# --------------------------------------------------------------------------


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total menu price of each customer's purchases, largest first.

    NULL when none of the customer's products has a price."""
    spend = (
        _known_customers(purchases)
        .select(CID, PID)
        .join(menu.select(PID, PRICE), PID, "left")
        .groupBy(CID)
        .agg(F.sum(PRICE).cast(AMOUNT).alias("total_amount"))
    )
    return spend.orderBy(F.desc_nulls_last("total_amount"), F.asc(CID))


CUSTOMER_SPEND_SQL = """
SELECT p.customer_id, CAST(SUM(m.price) AS DECIMAL(38,2)) AS total_amount
FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
WHERE p.customer_id IS NOT NULL
GROUP BY p.customer_id
"""


def visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase dates per customer, largest first."""
    days = (
        _known_customers(purchases)
        .groupBy(CID)
        .agg(F.count_distinct(DATE).alias("days_visited"))
    )
    return days.orderBy(F.desc("days_visited"), F.asc(CID))


VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS days_visited
FROM purchases WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def first_purchase(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct product names each customer bought on their first purchase date;
    NULL name for products missing from the menu or unnamed."""
    rows = _dated(purchases).select(CID, DATE, PID)
    first_dates = rows.groupBy(CID).agg(F.min(DATE).alias(DATE))
    return (
        rows.join(first_dates, [CID, DATE], "left_semi")
        .join(menu.select(PID, NAME), PID, "left")
        .select(CID, NAME)
        .distinct()
    )


FIRST_PURCHASE_SQL = """
WITH firsts AS (
  SELECT customer_id, MIN(order_date) AS d FROM purchases
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id)
SELECT DISTINCT p.customer_id, m.product_name
FROM purchases p JOIN firsts f ON p.customer_id = f.customer_id AND p.order_date = f.d
LEFT JOIN menu m ON p.product_id = m.product_id
"""


def top_product(purchases: DataFrame, menu: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` most purchased product names with their counts; ties broken by
    name in code-point order.  All customers count, NULL ids included."""
    named = purchases.select(PID).join(
        menu.select(PID, NAME).where(F.col(NAME).isNotNull()), PID, "inner"
    )
    counts = named.groupBy(NAME).agg(F.count(F.lit(1)).alias("purchases"))
    return counts.orderBy(F.desc("purchases"), F.asc(NAME)).limit(n)


TOP_PRODUCT_SQL = """
SELECT m.product_name, COUNT(*) AS purchases
FROM purchases p JOIN menu m ON p.product_id = m.product_id
WHERE m.product_name IS NOT NULL
GROUP BY m.product_name
ORDER BY purchases DESC, m.product_name ASC
LIMIT 1
"""


def favorite_products(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought product names with the count; ties kept."""
    named = (
        _known_customers(purchases)
        .select(CID, PID)
        .join(menu.select(PID, NAME).where(F.col(NAME).isNotNull()), PID, "inner")
    )
    counts = named.groupBy(CID, NAME).agg(F.count(F.lit(1)).alias("order_count"))
    return keep_max(dealt(counts, purchases.count(), CID), "order_count", by=[CID])


FAVORITE_PRODUCTS_SQL = """
WITH c AS (
  SELECT p.customer_id, m.product_name, COUNT(*) AS order_count
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  WHERE p.customer_id IS NOT NULL AND m.product_name IS NOT NULL
  GROUP BY p.customer_id, m.product_name)
SELECT customer_id, product_name, order_count FROM c
WHERE order_count = (SELECT MAX(order_count) FROM c c2 WHERE c2.customer_id = c.customer_id)
"""


# --------------------------------------------------------------------------
# Membership
# --------------------------------------------------------------------------


def first_purchase_as_member(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Every purchase row on each member's first purchase date on or after
    joining, repeated rows kept.  A member with none gets one NULL row."""
    found = nearest_events(
        members.select(CID, "join_date"),
        _dated(purchases).select(CID, DATE, PID),
        CID,
        "join_date",
        DATE,
        direction="forward",
        inclusive=True,
        how="left",
    )
    return found.join(menu.select(PID, NAME), PID, "left").select(CID, NAME)


FIRST_PURCHASE_AS_MEMBER_SQL = """
WITH firsts AS (
  SELECT m.customer_id, MIN(p.order_date) AS d
  FROM members m JOIN purchases p
    ON p.customer_id = m.customer_id AND p.order_date >= m.join_date
  GROUP BY m.customer_id)
SELECT m.customer_id, mn.product_name
FROM members m
LEFT JOIN firsts f ON f.customer_id = m.customer_id
LEFT JOIN purchases p ON p.customer_id = f.customer_id AND p.order_date = f.d
LEFT JOIN menu mn ON mn.product_id = p.product_id
"""


def last_purchase_before_joining(
    purchases: DataFrame, menu: DataFrame, members: DataFrame, include_join_day: bool = True
) -> DataFrame:
    """Every purchase row on each member's last purchase date up to the join
    date (strictly before it when not ``include_join_day``).  Members without
    such a purchase are absent."""
    found = nearest_events(
        members.where(F.col("join_date").isNotNull()).select(CID, "join_date"),
        _dated(purchases).select(CID, DATE, PID),
        CID,
        "join_date",
        DATE,
        direction="backward",
        inclusive=include_join_day,
        how="inner",
    )
    return found.join(menu.select(PID, NAME), PID, "left").select(CID, NAME)


LAST_PURCHASE_BEFORE_JOINING_SQL = """
WITH lasts AS (
  SELECT m.customer_id, MAX(p.order_date) AS d
  FROM members m JOIN purchases p
    ON p.customer_id = m.customer_id AND p.order_date <= m.join_date
  GROUP BY m.customer_id)
SELECT p.customer_id, mn.product_name
FROM lasts l JOIN purchases p ON p.customer_id = l.customer_id AND p.order_date = l.d
LEFT JOIN menu mn ON mn.product_id = p.product_id
"""


def pre_membership_totals(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Items (found in the menu) and spend of each member strictly before joining;
    members with no earlier purchase are absent."""
    grain = purchase_grain(_dated(purchases))
    joined = (
        grain.join(members.where(F.col("join_date").isNotNull()), CID, "inner")
        .where(F.col(DATE) < F.col("join_date"))
        .join(menu.select(PID, PRICE, F.lit(True).alias("__known")), PID, "left")
    )
    return joined.groupBy(CID).agg(
        F.coalesce(F.sum(F.when(F.col("__known"), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("total_items"),
        F.sum(F.col(PRICE) * F.col("n")).cast(AMOUNT).alias("total_amount"),
    )


PRE_MEMBERSHIP_TOTALS_SQL = """
SELECT p.customer_id, COUNT(mn.product_id) AS total_items,
       CAST(SUM(mn.price) AS DECIMAL(38,2)) AS total_amount
FROM purchases p JOIN members m ON p.customer_id = m.customer_id
LEFT JOIN menu mn ON mn.product_id = p.product_id
WHERE p.order_date < m.join_date
GROUP BY p.customer_id
"""


def points(
    purchases: DataFrame,
    menu: DataFrame,
    rate: int = RATE,
    multiplier: int = MULTIPLIER,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
) -> DataFrame:
    """Loyalty points per customer: ``rate`` per currency unit, times
    ``multiplier`` for products whose exact name is in ``bonus_products``."""
    priced = _known_customers(purchases).select(CID, PID).join(_prices(menu), PID, "left")
    factor = _points_factor(F.col(NAME), rate, multiplier, bonus_products)
    return priced.groupBy(CID).agg(F.sum(F.col(PRICE) * factor).cast(AMOUNT).alias("total_points"))


POINTS_SQL = """
SELECT p.customer_id,
       CAST(SUM(m.price * CASE WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END)
            AS DECIMAL(38,2)) AS total_points
FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
WHERE p.customer_id IS NOT NULL
GROUP BY p.customer_id
"""


def _visit_values(
    purchases: DataFrame, menu: DataFrame, rate: int, multiplier: int, bonus_products: Sequence[str]
) -> DataFrame:
    """Menu price (``amount``) and points without promotion (``points``) of each customer's
    purchases per date."""
    factor = _points_factor(F.col(NAME), rate, multiplier, bonus_products)
    return (
        purchases.join(_prices(menu), PID, "left")
        .groupBy(CID, DATE)
        .agg(F.sum(PRICE).alias("amount"), F.sum(F.col(PRICE) * factor).alias("points"))
    )


def _promo_points(promo_days: int, rate: int, multiplier: int) -> Column:
    """The points of a visit: within the promotion all products earn the bonus."""
    in_promo = (
        F.col("join_date").isNotNull()
        & (F.col(DATE) >= F.col("join_date"))
        & (F.col(DATE) < F.date_add(F.col("join_date"), promo_days))
    )
    return F.when(in_promo, F.col("amount") * F.lit(rate * multiplier)).otherwise(F.col("points"))


def promo_points(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    promo_days: int = PROMO_DAYS,
    through: str | dt.date = PROMO_THROUGH,
    rate: int = RATE,
    multiplier: int = MULTIPLIER,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
) -> DataFrame:
    """Points for purchases up to ``through`` (inclusive), where a member earns
    ``multiplier`` on everything from the join date for ``promo_days`` days;
    otherwise bonus products earn it.  Doubling does not stack.  Non-members
    are included."""
    rows = _known_customers(purchases).where(F.col(DATE) <= F.lit(as_date(through)))
    visits = _visit_values(rows, menu, rate, multiplier, bonus_products)
    return (
        visits.join(members.select(CID, "join_date"), CID, "left")
        .groupBy(CID)
        .agg(F.sum(_promo_points(promo_days, rate, multiplier)).cast(AMOUNT).alias("total_points"))
    )


PROMO_POINTS_SQL = """
SELECT p.customer_id,
       CAST(SUM(mn.price * CASE
         WHEN p.order_date >= m.join_date AND p.order_date < m.join_date + INTERVAL 6 DAY THEN 20
         WHEN mn.product_name = 'sushi' THEN 20 ELSE 10 END) AS DECIMAL(38,2)) AS total_points
FROM purchases p
LEFT JOIN members m ON p.customer_id = m.customer_id
LEFT JOIN menu mn ON mn.product_id = p.product_id
WHERE p.customer_id IS NOT NULL AND p.order_date <= DATE '2021-01-31'
GROUP BY p.customer_id
"""


def member_days(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """The (customer_id, order_date) pairs on which the buyer was a member, with
    ``ranking``: 1 plus the member purchase rows of earlier dates.

    Works on the visit grain, one row per customer and date, so the window of
    a customer holds its distinct dates, not its purchase rows."""
    visits = _dated(purchases).groupBy(CID, DATE).agg(F.count(F.lit(1)).alias("n"))
    as_member = visits.join(
        members.where(F.col("join_date").isNotNull()).select(CID, "join_date"), CID, "inner"
    ).where(F.col("join_date") <= F.col(DATE))
    earlier = Window.partitionBy(CID).orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    return as_member.select(
        CID,
        DATE,
        F.lit("Y").alias("member"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1).cast("int").alias("ranking"),
    )


def membership_ledger(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase row with product name, price and ``member``: 'Y' when the
    buyer had joined on or before the purchase date, else 'N'.  The member
    flag is joined on (customer, date) before the menu, so the shuffle carries
    ids only and names are added map-side."""
    flags = member_days(purchases, members).drop("ranking")
    return (
        purchases.join(flags, [CID, DATE], "left")
        .join(_prices(menu), PID, "left")
        .select(CID, DATE, NAME, PRICE, F.coalesce(F.col("member"), F.lit("N")).alias("member"))
    )


MEMBERSHIP_LEDGER_SQL = """
SELECT p.customer_id, p.order_date, mn.product_name, mn.price,
       CASE WHEN m.join_date <= p.order_date THEN 'Y' ELSE 'N' END AS member
FROM purchases p
LEFT JOIN menu mn ON mn.product_id = p.product_id
LEFT JOIN members m ON m.customer_id = p.customer_id
"""


def ranked_membership_ledger(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """The membership ledger plus ``ranking``: on member rows the date rank among
    the customer's member rows (ties share a rank, gaps follow), else NULL."""
    ranked = member_days(purchases, members)
    return (
        purchases.join(ranked, [CID, DATE], "left")
        .join(_prices(menu), PID, "left")
        .select(
            CID,
            DATE,
            NAME,
            PRICE,
            F.coalesce(F.col("member"), F.lit("N")).alias("member"),
            "ranking",
        )
    )


RANKED_MEMBERSHIP_LEDGER_SQL = """
WITH l AS (
  SELECT p.customer_id, p.order_date, mn.product_name, mn.price,
         CASE WHEN m.join_date <= p.order_date THEN 'Y' ELSE 'N' END AS member
  FROM purchases p
  LEFT JOIN menu mn ON mn.product_id = p.product_id
  LEFT JOIN members m ON m.customer_id = p.customer_id)
SELECT customer_id, order_date, product_name, price, member,
       CAST(CASE WHEN member = 'Y' THEN
         RANK() OVER (PARTITION BY customer_id, member ORDER BY order_date) END AS INTEGER) AS ranking
FROM l
"""


# --------------------------------------------------------------------------
# Further loyalty reports
# --------------------------------------------------------------------------


def monthly_revenue_by_membership(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Items and revenue per calendar month, split by the ledger's member flag."""
    flags = member_days(purchases, members).drop("ranking")
    grain = purchase_grain(purchases.where(F.col(DATE).isNotNull()))
    joined = grain.join(flags, [CID, DATE], "left").join(menu.select(PID, PRICE), PID, "left")
    return joined.groupBy(
        F.trunc(DATE, "month").alias("month_start"),
        F.coalesce(F.col("member"), F.lit("N")).alias("member"),
    ).agg(
        F.sum("n").cast("bigint").alias("items"),
        F.sum(F.col(PRICE) * F.col("n")).cast(AMOUNT).alias("revenue"),
    )


MONTHLY_REVENUE_BY_MEMBERSHIP_SQL = """
SELECT CAST(date_trunc('month', p.order_date) AS DATE) AS month_start,
       CASE WHEN m.join_date <= p.order_date THEN 'Y' ELSE 'N' END AS member,
       COUNT(*) AS items, CAST(SUM(mn.price) AS DECIMAL(38,2)) AS revenue
FROM purchases p
LEFT JOIN menu mn ON mn.product_id = p.product_id
LEFT JOIN members m ON m.customer_id = p.customer_id
WHERE p.order_date IS NOT NULL
GROUP BY 1, 2
"""


def days_to_membership(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Per member who purchased: first purchase date, join date and the days
    between them (negative when the member joined before buying)."""
    firsts = _dated(purchases).groupBy(CID).agg(F.min(DATE).alias("first_purchase"))
    return (
        members.where(F.col("join_date").isNotNull())
        .join(firsts, CID, "inner")
        .select(
            CID,
            "first_purchase",
            "join_date",
            F.datediff("join_date", "first_purchase").cast("int").alias("days_to_join"),
        )
    )


DAYS_TO_MEMBERSHIP_SQL = """
SELECT m.customer_id, MIN(p.order_date) AS first_purchase, m.join_date,
       CAST(m.join_date - MIN(p.order_date) AS INTEGER) AS days_to_join
FROM members m JOIN purchases p ON p.customer_id = m.customer_id
WHERE m.join_date IS NOT NULL AND p.order_date IS NOT NULL
GROUP BY m.customer_id, m.join_date
"""


def top_products_per_month(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """The most bought product names of each calendar month, ties kept."""
    named = (
        purchases.where(F.col(DATE).isNotNull())
        .select(DATE, PID)
        .join(menu.select(PID, NAME).where(F.col(NAME).isNotNull()), PID, "inner")
    )
    counts = named.groupBy(F.trunc(DATE, "month").alias("month_start"), NAME).agg(
        F.count(F.lit(1)).alias("purchases")
    )
    return keep_max(counts, "purchases", by=["month_start"])


TOP_PRODUCTS_PER_MONTH_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('month', p.order_date) AS DATE) AS month_start, m.product_name,
         COUNT(*) AS purchases
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  WHERE p.order_date IS NOT NULL AND m.product_name IS NOT NULL
  GROUP BY 1, 2)
SELECT month_start, product_name, purchases FROM c
WHERE purchases = (SELECT MAX(purchases) FROM c c2 WHERE c2.month_start = c.month_start)
"""


def daily_revenue(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Items (all rows, unknown products included) and revenue per purchase date."""
    return (
        purchases.where(F.col(DATE).isNotNull())
        .select(DATE, PID)
        .join(menu.select(PID, PRICE), PID, "left")
        .groupBy(DATE)
        .agg(F.count(F.lit(1)).alias("items"), F.sum(PRICE).cast(AMOUNT).alias("revenue"))
    )


DAILY_REVENUE_SQL = """
SELECT p.order_date, COUNT(*) AS items, CAST(SUM(m.price) AS DECIMAL(38,2)) AS revenue
FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date IS NOT NULL GROUP BY p.order_date
"""


def member_spend_uplift(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Per member with a join date and at least one dated purchase: visit days
    and menu spend per visit day strictly before joining and from the join
    date on, and the uplift (after minus before).  Averages and the uplift are
    exact ratios rounded half up to 2 places; a side without visits is NULL.

    Works on the purchase grain, so a member's rows are bounded by its
    distinct (date, product) pairs."""
    joined = (
        purchase_grain(_dated(purchases))
        .join(members.where(F.col("join_date").isNotNull()).select(CID, "join_date"), CID, "inner")
        .join(menu.select(PID, PRICE), PID, "left")
    )
    before = F.col(DATE) < F.col("join_date")
    cents = (F.col(PRICE) * 100 * F.col("n")).cast("decimal(38,0)")
    sides = joined.groupBy(CID, "join_date").agg(
        F.count_distinct(F.when(before, F.col(DATE))).alias("visit_days_before"),
        F.coalesce(F.sum(F.when(before, cents)), F.lit(0)).alias("__cents_before"),
        F.count_distinct(F.when(~before, F.col(DATE))).alias("visit_days_after"),
        F.coalesce(F.sum(F.when(~before, cents)), F.lit(0)).alias("__cents_after"),
    )
    b_days, a_days = F.col("visit_days_before"), F.col("visit_days_after")
    b_cents, a_cents = F.col("__cents_before"), F.col("__cents_after")
    uplift = ratio_half_up(a_cents * b_days - b_cents * a_days, a_days * b_days * 100, 2)
    return sides.select(
        CID,
        "join_date",
        "visit_days_before",
        ratio_half_up(b_cents, b_days * 100, 2).alias("spend_per_visit_before"),
        "visit_days_after",
        ratio_half_up(a_cents, a_days * 100, 2).alias("spend_per_visit_after"),
        uplift.alias("uplift"),
    )


MEMBER_SPEND_UPLIFT_SQL = f"""
WITH r AS (
  SELECT p.customer_id, m.join_date, p.order_date, p.order_date < m.join_date AS before,
         CAST(COALESCE(mn.price, 0) * 100 AS BIGINT) AS cents
  FROM purchases p JOIN members m ON p.customer_id = m.customer_id
  LEFT JOIN menu mn ON mn.product_id = p.product_id
  WHERE m.join_date IS NOT NULL AND p.order_date IS NOT NULL),
s AS (
  SELECT customer_id, join_date,
         COUNT(DISTINCT order_date) FILTER (WHERE before) AS bd,
         COALESCE(SUM(cents) FILTER (WHERE before), 0) AS bc,
         COUNT(DISTINCT order_date) FILTER (WHERE NOT before) AS ad,
         COALESCE(SUM(cents) FILTER (WHERE NOT before), 0) AS ac
  FROM r GROUP BY customer_id, join_date)
SELECT customer_id, join_date, bd AS visit_days_before,
       {half_up_sql('bc', 'bd * 100', 2)} AS spend_per_visit_before,
       ad AS visit_days_after,
       {half_up_sql('ac', 'ad * 100', 2)} AS spend_per_visit_after,
       {half_up_sql('ac * bd - bc * ad', 'ad * bd * 100', 2)} AS uplift
FROM s
"""


def points_liability_by_month(
    purchases: DataFrame,
    menu: DataFrame,
    rate: int = RATE,
    multiplier: int = MULTIPLIER,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
) -> DataFrame:
    """Loyalty points issued per calendar month (as ``points`` counts them,
    purchases with a customer and a date) and the running total issued up to
    that month, for every month from the first to the last with purchases;
    months without points show 0.

    Purchases are summed by month first; the running total and the empty
    months are made from those few rows."""
    priced = (
        _dated(purchases)
        .select(DATE, PID)
        .join(_prices(menu), PID, "left")
    )
    factor = _points_factor(F.col(NAME), rate, multiplier, bonus_products)
    monthly = priced.groupBy(F.trunc(DATE, "month").alias("month_start")).agg(
        F.coalesce(F.sum(F.col(PRICE) * factor), F.lit(0)).cast(AMOUNT).alias("points_earned")
    )
    in_order = Window.orderBy("month_start")
    following = F.coalesce(F.lead("month_start").over(in_order), F.add_months("month_start", 1))
    totals = monthly.select(
        F.col("month_start").alias("own_month"),
        "points_earned",
        F.sum("points_earned").over(in_order).cast(AMOUNT).alias("points_to_date"),
        F.sequence("month_start", F.add_months(following, -1), F.expr("interval 1 month")).alias("months"),
    )
    filled = totals.withColumn("month_start", F.explode("months"))
    earned = F.when(F.col("month_start") == F.col("own_month"), F.col("points_earned")).otherwise(F.lit(0))
    return filled.select("month_start", earned.cast(AMOUNT).alias("points_earned"), "points_to_date")


POINTS_LIABILITY_BY_MONTH_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', p.order_date) AS DATE) AS month_start,
         COALESCE(SUM(mn.price * CASE WHEN mn.product_name = 'sushi' THEN 20 ELSE 10 END), 0) AS pts
  FROM purchases p LEFT JOIN menu mn ON mn.product_id = p.product_id
  WHERE p.customer_id IS NOT NULL AND p.order_date IS NOT NULL
  GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(MIN(month_start), MAX(month_start), INTERVAL 1 MONTH)) AS DATE)
             AS month_start FROM m)
SELECT s.month_start, CAST(COALESCE(m.pts, 0) AS DECIMAL(38,2)) AS points_earned,
       CAST(SUM(COALESCE(m.pts, 0)) OVER (ORDER BY s.month_start) AS DECIMAL(38,2)) AS points_to_date
FROM s LEFT JOIN m ON m.month_start = s.month_start
"""


def member_churn_signals(
    purchases: DataFrame, members: DataFrame, factor: int = 2, min_visits: int = 2
) -> DataFrame:
    """Members whose time since their last visit exceeds ``factor`` times their
    usual gap between visits: for each member with at least ``min_visits``
    visit days, the gaps in days between consecutive visit days, their median
    (``usual_gap_days``), the last visit and the days from it to the latest
    purchase date in the data.

    Gaps come from a window over the member's distinct visit days, bounded by
    the calendar however many purchases a member makes."""
    visits = (
        _dated(purchases)
        .select(CID, DATE)
        .distinct()
        .join(members.where(F.col("join_date").isNotNull()).select(CID), CID, "left_semi")
    )
    w = Window.partitionBy(CID).orderBy(DATE)
    gaps = visits.withColumn("__gap", F.datediff(F.col(DATE), F.lag(DATE).over(w)))
    per_member = gaps.groupBy(CID).agg(
        F.count(F.lit(1)).alias("visit_days"),
        F.max(DATE).alias("last_visit"),
        F.median("__gap").alias("usual_gap_days"),
    )
    latest = _dated(purchases).agg(F.max(DATE)).scalar()
    signals = per_member.where(F.col("visit_days") >= min_visits).select(
        CID,
        "visit_days",
        "last_visit",
        F.col("usual_gap_days").cast("double").alias("usual_gap_days"),
        F.datediff(latest, F.col("last_visit")).alias("days_since_last_visit"),
    )
    return signals.where(F.col("days_since_last_visit") > F.col("usual_gap_days") * factor)


MEMBER_CHURN_SIGNALS_SQL = """
WITH v AS (SELECT DISTINCT p.customer_id, p.order_date FROM purchases p
           WHERE p.customer_id IS NOT NULL AND p.order_date IS NOT NULL
             AND p.customer_id IN (SELECT customer_id FROM members WHERE join_date IS NOT NULL)),
g AS (SELECT customer_id, order_date,
             order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM v),
m AS (SELECT customer_id, COUNT(*) AS visit_days, MAX(order_date) AS last_visit,
             CAST(median(gap) AS DOUBLE) AS usual_gap_days FROM g GROUP BY customer_id),
t AS (SELECT MAX(order_date) AS latest FROM purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
SELECT m.customer_id, m.visit_days, m.last_visit, m.usual_gap_days,
       CAST(t.latest - m.last_visit AS INTEGER) AS days_since_last_visit
FROM m, t
WHERE m.visit_days >= 2 AND (t.latest - m.last_visit) > m.usual_gap_days * 2
"""


def product_affinity_by_member(
    purchases: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Per member with a join date, period ('before' joining or 'after', the
    join day counting as after) and product name: menu spend on the name and
    its share in percent of the member's spend in that period, rounded half
    up to 2 places (NULL when the period's spend is 0).  Rows of unknown or
    unnamed products are left out.

    Works on the purchase grain; the share's window spans one member's names
    in one period, bounded by the menu."""
    joined = (
        purchase_grain(_dated(purchases))
        .join(members.where(F.col("join_date").isNotNull()).select(CID, "join_date"), CID, "inner")
        .join(menu.select(PID, NAME, PRICE).where(F.col(NAME).isNotNull()), PID, "inner")
    )
    period = F.when(F.col(DATE) < F.col("join_date"), F.lit("before")).otherwise(F.lit("after"))
    cents = (F.col(PRICE) * 100 * F.col("n")).cast("decimal(38,0)")
    per_name = joined.groupBy(CID, period.alias("period"), NAME).agg(
        F.coalesce(F.sum(cents), F.lit(0)).cast("decimal(38,0)").alias("__cents")
    )
    total = F.sum("__cents").over(Window.partitionBy(CID, "period"))
    return per_name.select(
        CID,
        "period",
        NAME,
        (F.col("__cents") / 100).cast(AMOUNT).alias("spend"),
        percentage_half_up("__cents", total, 2).alias("share_pct"),
    )


PRODUCT_AFFINITY_BY_MEMBER_SQL = f"""
WITH r AS (
  SELECT p.customer_id, CASE WHEN p.order_date < m.join_date THEN 'before' ELSE 'after' END AS period,
         mn.product_name, CAST(COALESCE(mn.price, 0) * 100 AS BIGINT) AS cents
  FROM purchases p JOIN members m ON p.customer_id = m.customer_id
  JOIN menu mn ON mn.product_id = p.product_id
  WHERE m.join_date IS NOT NULL AND p.order_date IS NOT NULL AND mn.product_name IS NOT NULL),
g AS (SELECT customer_id, period, product_name, SUM(cents) AS c FROM r GROUP BY 1, 2, 3)
SELECT customer_id, period, product_name, CAST(c / 100 AS DECIMAL(38,2)) AS spend,
       {half_up_sql('c * 100', 'SUM(c) OVER (PARTITION BY customer_id, period)', 2)} AS share_pct
FROM g
"""


def customer_retention_cohorts(purchases: DataFrame) -> DataFrame:
    """Monthly cohorts by first purchase month: for every later month (0 = the
    cohort month), the cohort's customers who bought in it, the cohort size and
    the retained share in percent, rounded half up to 2 places.

    Works on the (customer, month) grain, so a customer contributes at most one
    row per month however much it buys."""
    months = _dated(purchases).select(CID, F.trunc(DATE, "month").alias("month")).distinct()
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy(CID)))
    counts = cohorts.groupBy(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("customers").alias("cohort_size")
    )
    return counts.join(sizes, "cohort_month", "inner").select(
        "cohort_month",
        "months_since",
        "customers",
        "cohort_size",
        percentage_half_up("customers", "cohort_size", 2).alias("retention_pct"),
    )


CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_id, MIN(month) AS cohort_month FROM m GROUP BY customer_id),
k AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
             COUNT(*) AS customers
      FROM m JOIN c ON m.customer_id = c.customer_id GROUP BY 1, 2)
SELECT k.cohort_month, k.months_since, k.customers, s.customers AS cohort_size,
       {half_up_sql('k.customers * 100', 's.customers', 2)} AS retention_pct
FROM k JOIN k s ON s.cohort_month = k.cohort_month AND s.months_since = 0
"""


def approx_daily_visitors(purchases: DataFrame) -> DataFrame:
    """Approximate distinct customers per purchase date, within about 1%: one
    small sketch of customer hashes per date, merged across partitions."""
    return (
        purchases.where(F.col(DATE).isNotNull())
        .groupBy(DATE)
        .agg(approx_distinct(CID).alias("visitors"))
    )


def loyalty_customer_summary(
    purchases: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    promo_days: int = PROMO_DAYS,
    through: str | dt.date = PROMO_THROUGH,
    rate: int = RATE,
    multiplier: int = MULTIPLIER,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
) -> DataFrame:
    """One row per customer found in purchases or members: spend, visit days,
    points, promotion points, membership flag and join date.  Purchases are summed
    per visit first, so all four measures come from one row per customer and date."""
    visits = dealt(
        _visit_values(_known_customers(purchases), menu, rate, multiplier, bonus_products), purchases.count(), CID
    )
    joined = visits.join(members.select(CID, "join_date"), CID, "left")
    through_then = F.col(DATE) <= F.lit(as_date(through))
    measures = joined.groupBy(CID).agg(
        F.sum("amount").cast(AMOUNT).alias("total_amount"),
        F.count_distinct(DATE).alias("days_visited"),
        F.sum("points").cast(AMOUNT).alias("total_points"),
        F.sum(F.when(through_then, _promo_points(promo_days, rate, multiplier))).cast(AMOUNT).alias("promo_points"),
    )
    membership = members.select(CID, "join_date", F.lit(True).alias("is_member"))
    return measures.join(membership, CID, "full").select(
        CID,
        "total_amount",
        F.coalesce(F.col("days_visited"), F.lit(0)).cast("bigint").alias("days_visited"),
        "total_points",
        "promo_points",
        F.coalesce(F.col("is_member"), F.lit(False)).alias("is_member"),
        "join_date",
    )


LOYALTY_CUSTOMER_SUMMARY_SQL = """
WITH spend AS (
  SELECT p.customer_id, CAST(SUM(m.price) AS DECIMAL(38,2)) AS total_amount,
         COUNT(DISTINCT p.order_date) AS days_visited,
         CAST(SUM(m.price * CASE WHEN m.product_name = 'sushi' THEN 20 ELSE 10 END)
              AS DECIMAL(38,2)) AS total_points
  FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
  WHERE p.customer_id IS NOT NULL GROUP BY p.customer_id),
promo AS (
  SELECT p.customer_id,
         CAST(SUM(mn.price * CASE
           WHEN p.order_date >= m.join_date AND p.order_date < m.join_date + INTERVAL 6 DAY THEN 20
           WHEN mn.product_name = 'sushi' THEN 20 ELSE 10 END) AS DECIMAL(38,2)) AS promo_points
  FROM purchases p
  LEFT JOIN members m ON p.customer_id = m.customer_id
  LEFT JOIN menu mn ON mn.product_id = p.product_id
  WHERE p.customer_id IS NOT NULL AND p.order_date <= DATE '2021-01-31'
  GROUP BY p.customer_id),
ids AS (
  SELECT customer_id FROM purchases WHERE customer_id IS NOT NULL
  UNION SELECT customer_id FROM members)
SELECT ids.customer_id, s.total_amount, COALESCE(s.days_visited, 0) AS days_visited,
       s.total_points, pr.promo_points, m.customer_id IS NOT NULL AS is_member, m.join_date
FROM ids
LEFT JOIN spend s ON s.customer_id = ids.customer_id
LEFT JOIN promo pr ON pr.customer_id = ids.customer_id
LEFT JOIN members m ON m.customer_id = ids.customer_id
"""


# --------------------------------------------------------------------------
# Runners: load the tables from a folder of Parquet files and run a plan.
# --------------------------------------------------------------------------

_TABLES = ("purchases", "menu", "members")


def _load(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return read_tables(spark, tables_dir, *names)


def run_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_spend(*_load(spark, tables_dir, "purchases", "menu"))


def run_visit_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_days(*_load(spark, tables_dir, "purchases"))


def run_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_purchase(*_load(spark, tables_dir, "purchases", "menu"))


def run_top_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_product(*_load(spark, tables_dir, "purchases", "menu"))


def run_favorite_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return favorite_products(*_load(spark, tables_dir, "purchases", "menu"))


def run_first_purchase_as_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_purchase_as_member(*_load(spark, tables_dir, *_TABLES))


def run_last_purchase_before_joining(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_purchase_before_joining(*_load(spark, tables_dir, *_TABLES))


def run_pre_membership_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pre_membership_totals(*_load(spark, tables_dir, *_TABLES))


def run_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points(*_load(spark, tables_dir, "purchases", "menu"))


def run_promo_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promo_points(*_load(spark, tables_dir, *_TABLES))


def run_membership_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return membership_ledger(*_load(spark, tables_dir, *_TABLES))


def run_ranked_membership_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranked_membership_ledger(*_load(spark, tables_dir, *_TABLES))


def run_monthly_revenue_by_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_revenue_by_membership(*_load(spark, tables_dir, *_TABLES))


def run_days_to_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    return days_to_membership(*_load(spark, tables_dir, "purchases", "members"))


def run_top_products_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_per_month(*_load(spark, tables_dir, "purchases", "menu"))


def run_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_revenue(*_load(spark, tables_dir, "purchases", "menu"))


def run_member_spend_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_spend_uplift(*_load(spark, tables_dir, *_TABLES))


def run_points_liability_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points_liability_by_month(*_load(spark, tables_dir, "purchases", "menu"))


def run_member_churn_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_churn_signals(*_load(spark, tables_dir, "purchases", "members"))


def run_product_affinity_by_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_affinity_by_member(*_load(spark, tables_dir, *_TABLES))


def run_customer_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_retention_cohorts(*_load(spark, tables_dir, "purchases"))


def run_approx_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_visitors(*_load(spark, tables_dir, "purchases"))


def run_loyalty_customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loyalty_customer_summary(*_load(spark, tables_dir, *_TABLES))
