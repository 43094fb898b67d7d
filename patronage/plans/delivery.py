"""Pizza orders and their deliveries.

Raw inputs: ``customer_orders`` (one row per pizza ordered, no key; repeated
rows are separate pizzas), ``runner_orders`` (one delivery attempt per
order_id, measures as text), ``runners``, ``pizza_names`` and
``pizza_toppings``.  ``clean_order_items`` and ``clean_deliveries`` turn the
raw rows into typed tables; most queries read those (``items`` and ``runs``
below).  A delivery is delivered when its cleaned cancellation is ''.

Scale notes.  Both cleaning steps are single projections and fuse into the
scan.  Orders have at most a handful of items, so order_id joins are evenly
spread; one customer can hold a large share of all items, and per-customer
counts use partial aggregation.  Topping lists repeat heavily, so list work
(labels, token counts) happens once per distinct list text and is joined back
by text.  Zero-filled reports aggregate first and join the small result to a
spine of hours, weekdays or days built by Spark.  Spark pushes filters on
cleaned columns below the cleaning projection, re-evaluating the parse there;
conditions on parsed measures are therefore applied inside aggregations where
possible, and otherwise written without an inferred NULL check.

Each query has a DuckDB SQL statement beside it (``*_SQL``) over the raw
tables, with the cleaning repeated in SQL, as an independent check.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.calendar import (
    sunday_week_number,
    weekday_name,
    whole_minutes_between,
)
from patronage.functions.numbers import decimal_half_up, percentage_half_up, ratio_half_up
from patronage.functions.text import (
    is_blank,
    is_missing_text,
    is_null_word,
    parse_datetime_text,
    parse_distance_km,
    parse_duration_minutes,
    replace_sentinels,
    token_id,
)
from patronage.operators.dealing import dealt
from patronage.operators.lists import decode_lists, token_counts
from patronage.operators.ranking import keep_max
from patronage.operators.spines import category_counts, date_spine, dense_counts, integer_spine
from patronage.plans._sql import half_up_sql
from patronage.sources.tables import read_table

OID, CID = "order_id", "customer_id"
# Schema of the cleaned deliveries table.
CLEAN_DELIVERIES_SCHEMA = (
    "order_id BIGINT, runner_id BIGINT, pickup_time TIMESTAMP_NTZ, distance DECIMAL(10,2), "
    "duration BIGINT, cancellation STRING"
)
DEFAULT_PRODUCTS = ("Meatlovers", "Vegetarian")


# --------------------------------------------------------------------------
# SQL building blocks for the DuckDB checks
# --------------------------------------------------------------------------


def _sql_strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


_ITEMS_CTE = f"""items AS (
  SELECT order_id, customer_id, pizza_id,
    CASE WHEN exclusions IS NULL THEN NULL
         WHEN lower({_sql_strip('exclusions')}) IN ('', 'null') THEN '' ELSE exclusions END AS exclusions,
    CASE WHEN extras IS NULL OR lower({_sql_strip('extras')}) IN ('', 'null') THEN ''
         ELSE extras END AS extras,
    order_time
  FROM customer_orders)"""

_DIST = _sql_strip(f"regexp_replace({_sql_strip('distance')}, '[kK][mM]$', '')")
_DUR = _sql_strip("duration")
_DUR_NUM = (
    f"CASE WHEN contains(lower({_DUR}), 'min') "
    f"THEN {_sql_strip(f'regexp_extract({_DUR}, ' + chr(39) + '^([^mM]*)' + chr(39) + ', 1)')} "
    f"ELSE {_DUR} END"
)

_RUNS_CTE = f"""runs AS (
  SELECT order_id, runner_id,
    CASE WHEN regexp_full_match({_sql_strip('pickup_time')},
              '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN TRY_CAST({_sql_strip('pickup_time')} AS TIMESTAMP) END AS pickup_time,
    CASE WHEN lower({_sql_strip('distance')}) = 'null' THEN CAST(0 AS DECIMAL(10,2))
         WHEN regexp_full_match({_DIST}, '[0-9]+(\\.[0-9]+)?')
         THEN TRY_CAST({_DIST} AS DECIMAL(10,2)) END AS distance,
    CASE WHEN lower({_DUR}) = 'null' THEN CAST(0 AS BIGINT)
         WHEN regexp_full_match({_DUR_NUM}, '[0-9]+') THEN TRY_CAST({_DUR_NUM} AS BIGINT)
         END AS duration,
    CASE WHEN cancellation IS NULL OR lower({_sql_strip('cancellation')}) = 'null'
              OR {_sql_strip('cancellation')} = '' THEN '' ELSE cancellation END AS cancellation
  FROM runner_orders)"""

_DELIVERED = "(SELECT order_id FROM runs WHERE cancellation = '')"
_WEEKDAYS_SQL = "['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday']"


def _sql_token_id(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


def _sql_selected(list_expr: str, all_tokens: bool) -> str:
    parts = f"list_transform(string_split({list_expr}, ','), lambda x: {_sql_strip('x')})"
    if all_tokens:
        return parts
    return f"CASE WHEN len({parts}) > 1 THEN [{parts}[1], {parts}[len({parts})]] ELSE {parts} END"


# --------------------------------------------------------------------------
# Cleaning
# --------------------------------------------------------------------------


def clean_order_items(raw: DataFrame, fill_null_exclusions: bool = False) -> DataFrame:
    """One cleaned row per raw ordered-pizza row, repeated rows kept.

    ``exclusions``: blank text or the word null (any case) becomes ''; a real
    NULL stays NULL (becomes '' too with ``fill_null_exclusions``).
    ``extras``: those spellings and NULL become ''.  Other text is kept
    exactly.  Cleaning a cleaned table changes nothing.
    """
    return raw.select(
        OID,
        CID,
        "pizza_id",
        replace_sentinels("exclusions", include_null=fill_null_exclusions).alias("exclusions"),
        replace_sentinels("extras", include_null=True).alias("extras"),
        "order_time",
    )


CLEAN_ORDER_ITEMS_SQL = f"WITH {_ITEMS_CTE} SELECT * FROM items"


def clean_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Typed deliveries: pickup time parsed, distance in km as ``decimal(10,2)``,
    duration in whole minutes, cancellation '' when not cancelled.  The word
    null gives 0 for distance and duration; unreadable text gives NULL."""
    canc = F.col("cancellation")
    return runner_orders.select(
        OID,
        "runner_id",
        parse_datetime_text("pickup_time").alias("pickup_time"),
        parse_distance_km("distance").alias("distance"),
        parse_duration_minutes("duration").alias("duration"),
        F.when(canc.isNull() | is_null_word(canc) | is_blank(canc), F.lit(""))
        .otherwise(canc)
        .alias("cancellation"),
    )


CLEAN_DELIVERIES_SQL = f"WITH {_RUNS_CTE} SELECT * FROM runs"


def _nonzero(column: str):
    """Non-NULL and not 0, written so that Spark infers no extra NULL check: a
    filter pushed below the cleaning projection evaluates the parse once."""
    return F.coalesce(F.col(column), F.lit(0)) != 0


def _positive(column: str):
    """Non-NULL and above 0 (see ``_nonzero``)."""
    return F.coalesce(F.col(column), F.lit(0)) > 0


def delivered(runs: DataFrame) -> DataFrame:
    """Deliveries that were not cancelled."""
    return runs.where(F.col("cancellation") == F.lit(""))


# --------------------------------------------------------------------------
# Volumes and mixes
# --------------------------------------------------------------------------


def item_count(items: DataFrame) -> DataFrame:
    """All ordered pizzas, cancelled orders included."""
    return items.agg(F.count(F.lit(1)).alias("items_ordered"))


ITEM_COUNT_SQL = "SELECT COUNT(*) AS items_ordered FROM customer_orders"


def order_count(items: DataFrame) -> DataFrame:
    """Distinct orders placed."""
    return items.agg(F.count_distinct(OID).alias("unique_orders"))


ORDER_COUNT_SQL = "SELECT COUNT(DISTINCT order_id) AS unique_orders FROM customer_orders"


def deliveries_by_runner(runs: DataFrame) -> DataFrame:
    """Delivered orders per runner; runners without one are absent."""
    return (
        delivered(runs)
        .where(F.col("runner_id").isNotNull())
        .groupBy("runner_id")
        .agg(F.count(F.lit(1)).alias("orders_delivered"))
    )


DELIVERIES_BY_RUNNER_SQL = f"""WITH {_RUNS_CTE}
SELECT runner_id, COUNT(*) AS orders_delivered FROM runs
WHERE runner_id IS NOT NULL AND cancellation = '' GROUP BY runner_id"""


def delivered_by_product(items: DataFrame, runs: DataFrame, names: DataFrame) -> DataFrame:
    """Delivered pizzas per pizza name.  A delivery without item rows counts
    once under the NULL name, as do items of unknown pizzas."""
    per_pizza = (
        items.where(F.col(OID).isNotNull())
        .groupBy(OID, "pizza_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    paired = delivered(runs).select(OID).join(per_pizza, OID, "left")
    return (
        paired.join(names, "pizza_id", "left")
        .groupBy("pizza_name")
        .agg(F.sum(F.coalesce(F.col("n"), F.lit(1))).cast("bigint").alias("items_delivered"))
    )


DELIVERED_BY_PRODUCT_SQL = f"""WITH {_ITEMS_CTE}, {_RUNS_CTE}
SELECT pn.pizza_name, COUNT(*) AS items_delivered
FROM runs r LEFT JOIN items i ON i.order_id = r.order_id
LEFT JOIN pizza_names pn ON pn.pizza_id = i.pizza_id
WHERE r.cancellation = '' GROUP BY pn.pizza_name"""


def _count_column(name: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_") + "_count"


def product_mix(
    items: DataFrame, names: DataFrame, products: Sequence[str] = DEFAULT_PRODUCTS
) -> DataFrame:
    """Per customer, pizzas ordered of each named product (exact name), zero
    filled; cancelled orders included.  Columns are ``<name>_count``."""
    named = items.where(F.col(CID).isNotNull()).select(CID, "pizza_id").join(names, "pizza_id", "left")
    return named.groupBy(CID).agg(
        *category_counts(named, "pizza_name", list(products), [_count_column(p) for p in products])
    )


PRODUCT_MIX_SQL = f"""WITH {_ITEMS_CTE}
SELECT i.customer_id,
  CAST(SUM(CASE WHEN pn.pizza_name = 'Meatlovers' THEN 1 ELSE 0 END) AS BIGINT) AS meatlovers_count,
  CAST(SUM(CASE WHEN pn.pizza_name = 'Vegetarian' THEN 1 ELSE 0 END) AS BIGINT) AS vegetarian_count
FROM items i LEFT JOIN pizza_names pn ON pn.pizza_id = i.pizza_id
WHERE i.customer_id IS NOT NULL GROUP BY i.customer_id"""


def largest_delivered_order(items: DataFrame, runs: DataFrame) -> DataFrame:
    """The most pizzas (non-NULL pizza_id) in one delivered order; no row when
    no delivered order has items."""
    per_order = (
        items.join(delivered(runs).select(OID), OID, "left_semi")
        .groupBy(OID)
        .agg(F.count("pizza_id").alias("c"))
    )
    return per_order.agg(F.max("c").alias("max_items")).where(F.col("max_items").isNotNull())


LARGEST_DELIVERED_ORDER_SQL = f"""WITH {_ITEMS_CTE}, {_RUNS_CTE}
SELECT max_items FROM (
  SELECT MAX(c) AS max_items FROM (
    SELECT i.order_id, COUNT(i.pizza_id) AS c FROM items i
    WHERE i.order_id IN {_DELIVERED} GROUP BY i.order_id))
WHERE max_items IS NOT NULL"""


def _delivered_items(items: DataFrame, runs: DataFrame) -> DataFrame:
    return items.join(delivered(runs).select(OID), OID, "left_semi")


def _unchanged():
    return (F.col("exclusions") == "") & (F.col("extras") == "")


def _changed():
    return (F.col("exclusions").isNotNull() & (F.col("exclusions") != "")) | (F.col("extras") != "")


def customization_counts(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Per customer, delivered pizzas without any change and with at least one;
    a NULL exclusions list with no extras is in neither."""
    # The lists are reduced to flags before the join, which then moves no texts.
    flagged = items.where(F.col(CID).isNotNull()).select(
        OID, CID, _unchanged().alias("unchanged"), _changed().alias("changed")
    )
    return (
        _delivered_items(flagged, runs)
        .groupBy(CID)
        .agg(*[F.count_if(flag).alias(flag) for flag in ("unchanged", "changed")])
    )


CUSTOMIZATION_COUNTS_SQL = f"""WITH {_ITEMS_CTE}, {_RUNS_CTE}
SELECT customer_id,
  COUNT(*) FILTER (WHERE exclusions = '' AND extras = '') AS unchanged,
  COUNT(*) FILTER (WHERE (exclusions IS NOT NULL AND exclusions <> '') OR extras <> '') AS changed
FROM items WHERE customer_id IS NOT NULL AND order_id IN {_DELIVERED}
GROUP BY customer_id"""


def fully_customized_count(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Delivered pizzas with both exclusions and extras."""
    both = (
        F.col("exclusions").isNotNull()
        & (F.col("exclusions") != "")
        & F.col("extras").isNotNull()
        & (F.col("extras") != "")
    )
    return _delivered_items(items.where(both).select(OID), runs).agg(F.count(F.lit(1)).alias("items_with_both"))


FULLY_CUSTOMIZED_COUNT_SQL = f"""WITH {_ITEMS_CTE}, {_RUNS_CTE}
SELECT COUNT(*) AS items_with_both FROM items
WHERE order_id IN {_DELIVERED} AND exclusions IS NOT NULL AND exclusions <> ''
  AND extras IS NOT NULL AND extras <> ''"""


def volume_by_hour(raw: DataFrame) -> DataFrame:
    """Pizzas ordered per hour of day, all 24 hours ('00'-'23') listed, in order."""
    counts = (
        raw.where(F.col(OID).isNotNull() & F.col("order_time").isNotNull())
        .groupBy(F.hour("order_time").cast("bigint").alias("hour"))
        .agg(F.count(F.lit(1)).alias("items_ordered"))
    )
    hours = integer_spine(raw.sparkSession, "hour", 0, 24)
    return (
        dense_counts(hours, F.broadcast(counts), "hour", ["items_ordered"])
        .orderBy("hour")
        .select(F.lpad(F.col("hour").cast("string"), 2, "0").alias("hour_of_day"), "items_ordered")
    )


VOLUME_BY_HOUR_SQL = """
SELECT lpad(CAST(h.range AS VARCHAR), 2, '0') AS hour_of_day, COALESCE(c.n, 0) AS items_ordered
FROM range(24) h LEFT JOIN (
  SELECT hour(order_time) AS hh, COUNT(*) AS n FROM customer_orders
  WHERE order_id IS NOT NULL AND order_time IS NOT NULL GROUP BY 1) c ON c.hh = h.range
ORDER BY h.range"""


def _weekday_report(counts: DataFrame, value: str) -> DataFrame:
    days = integer_spine(counts.sparkSession, "day", 1, 8)
    return (
        dense_counts(days, F.broadcast(counts), "day", [value])
        .orderBy(F.desc(value), F.asc("day"))
        .select(weekday_name("day").alias("day_of_week"), value)
    )


def volume_by_weekday(raw: DataFrame, distinct_orders: bool = False) -> DataFrame:
    """Pizzas ordered per weekday (distinct orders with ``distinct_orders``), all
    seven days listed, largest first."""
    rows = raw.where(F.col(OID).isNotNull() & F.col("order_time").isNotNull())
    measure = F.count_distinct(OID) if distinct_orders else F.count(F.lit(1))
    counts = rows.groupBy(F.dayofweek("order_time").cast("bigint").alias("day")).agg(
        measure.alias("volume")
    )
    return _weekday_report(counts, "volume")


VOLUME_BY_WEEKDAY_SQL = f"""
SELECT {_WEEKDAYS_SQL}[d.range] AS day_of_week, COALESCE(c.n, 0) AS volume
FROM range(1, 8) d LEFT JOIN (
  SELECT dayofweek(order_time) + 1 AS dd, COUNT(*) AS n FROM customer_orders
  WHERE order_id IS NOT NULL AND order_time IS NOT NULL GROUP BY 1) c ON c.dd = d.range"""


def orders_by_weekday(raw: DataFrame) -> DataFrame:
    """Distinct orders per weekday, all seven days listed, largest first; an
    order with rows on two weekdays counts on both."""
    return volume_by_weekday(raw, distinct_orders=True)


ORDERS_BY_WEEKDAY_SQL = f"""
SELECT {_WEEKDAYS_SQL}[d.range] AS day_of_week, COALESCE(c.n, 0) AS volume
FROM range(1, 8) d LEFT JOIN (
  SELECT dayofweek(order_time) + 1 AS dd, COUNT(DISTINCT order_id) AS n FROM customer_orders
  WHERE order_id IS NOT NULL AND order_time IS NOT NULL GROUP BY 1) c ON c.dd = d.range"""


def daily_order_volume(raw: DataFrame) -> DataFrame:
    """Distinct orders and pizzas per calendar day from the first to the last
    order day, empty days as zero."""
    rows = raw.where(F.col("order_time").isNotNull()).withColumn(
        "order_day", F.to_date("order_time")
    )
    counts = rows.groupBy("order_day").agg(
        F.count_distinct(OID).alias("orders"), F.count(F.lit(1)).alias("items")
    )
    bounds = counts.agg(F.min("order_day").alias("lo"), F.max("order_day").alias("hi"))
    days = date_spine(bounds, "lo", "hi", "order_day")
    return dense_counts(days, counts, "order_day", ["orders", "items"])


DAILY_ORDER_VOLUME_SQL = """
WITH b AS (SELECT MIN(CAST(order_time AS DATE)) AS lo, MAX(CAST(order_time AS DATE)) AS hi
           FROM customer_orders WHERE order_time IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS order_day
         FROM b WHERE lo IS NOT NULL),
c AS (SELECT CAST(order_time AS DATE) AS d, COUNT(DISTINCT order_id) AS o, COUNT(*) AS n
      FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1)
SELECT order_day, COALESCE(o, 0) AS orders, COALESCE(n, 0) AS items
FROM days LEFT JOIN c ON c.d = days.order_day"""


def customer_order_frequency(raw: DataFrame) -> DataFrame:
    """Per customer: distinct orders, pizzas, first and last order time."""
    return (
        raw.where(F.col(CID).isNotNull())
        .groupBy(CID)
        .agg(
            F.count_distinct(OID).alias("orders"),
            F.count(F.lit(1)).alias("items"),
            F.min("order_time").alias("first_order_time"),
            F.max("order_time").alias("last_order_time"),
        )
    )


CUSTOMER_ORDER_FREQUENCY_SQL = """
SELECT customer_id, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS items,
       MIN(order_time) AS first_order_time, MAX(order_time) AS last_order_time
FROM customer_orders WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def runner_signups_by_week(runners: DataFrame) -> DataFrame:
    """Runner registrations per Sunday-start week number (0-53), years merged."""
    return (
        runners.where(F.col("registration_date").isNotNull())
        .groupBy(sunday_week_number("registration_date").alias("week_no"))
        .agg(F.count("runner_id").alias("runner_count"))
    )


RUNNER_SIGNUPS_BY_WEEK_SQL = """
SELECT CAST(floor((dayofyear(registration_date) + 7 - (dayofweek(registration_date) + 1)) / 7)
            AS BIGINT) AS week_no, COUNT(runner_id) AS runner_count
FROM runners WHERE registration_date IS NOT NULL GROUP BY 1"""


# --------------------------------------------------------------------------
# Times, distances, speeds
# --------------------------------------------------------------------------


def avg_pickup_minutes(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean whole minutes from order to pickup per runner over deliveries with a
    positive duration; each distinct (runner, order, order time, pickup time)
    counts once.  Rounded half up to 4 places."""
    order_times = items.select(OID, "order_time").distinct()
    tuples = order_times.join(
        runs.where(_positive("duration")).select(OID, "runner_id", "pickup_time"), OID, "inner"
    )
    minutes = whole_minutes_between("order_time", "pickup_time")
    return (
        tuples.where(F.col("runner_id").isNotNull())
        .groupBy("runner_id")
        .agg(F.sum(minutes).alias("s"), F.count(minutes).alias("c"))
        .select("runner_id", ratio_half_up("s", "c", 4).alias("avg_pickup_minutes"))
    )


AVG_PICKUP_MINUTES_SQL = f"""WITH {_ITEMS_CTE}, {_RUNS_CTE},
t AS (SELECT DISTINCT r.runner_id, i.order_id, i.order_time, r.pickup_time
      FROM items i JOIN runs r ON i.order_id = r.order_id WHERE r.duration > 0),
m AS (SELECT runner_id, date_sub('minute', order_time, pickup_time) AS mins FROM t)
SELECT runner_id, {half_up_sql('SUM(mins)', 'COUNT(mins)', 4)} AS avg_pickup_minutes
FROM m WHERE runner_id IS NOT NULL GROUP BY runner_id"""


def prep_time_by_order_size(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean order-to-pickup minutes by the number of pizzas in the order, over
    picked-up deliveries; rounded half up to 4 places."""
    joined = items.select(OID, "pizza_id", "order_time").join(
        runs.where(F.col("pickup_time").isNotNull()).select(OID, "pickup_time"), OID, "inner"
    )
    per_order = joined.groupBy(
        OID, whole_minutes_between("order_time", "pickup_time").alias("minutes")
    ).agg(F.count("pizza_id").alias("items_in_order"))
    return per_order.groupBy("items_in_order").agg(
        ratio_half_up(F.sum("minutes"), F.count("minutes"), 4).alias("avg_prep_minutes")
    )


PREP_TIME_BY_ORDER_SIZE_SQL = f"""WITH {_ITEMS_CTE}, {_RUNS_CTE},
t AS (SELECT i.order_id, i.pizza_id, date_sub('minute', i.order_time, r.pickup_time) AS mins
      FROM items i JOIN runs r ON i.order_id = r.order_id WHERE r.pickup_time IS NOT NULL),
g AS (SELECT order_id, mins, COUNT(pizza_id) AS items_in_order FROM t GROUP BY order_id, mins)
SELECT items_in_order, {half_up_sql('SUM(mins)', 'COUNT(mins)', 4)} AS avg_prep_minutes
FROM g GROUP BY items_in_order"""


def avg_distance_by_customer(items: DataFrame, runs: DataFrame) -> DataFrame:
    """Mean delivery distance per customer, each (customer, order) counted once,
    over deliveries with a non-zero distance; rounded half up to 2 places."""
    pairs = items.where(F.col(CID).isNotNull()).select(CID, OID).distinct()
    distances = runs.select(OID, F.when(_nonzero("distance"), F.col("distance")).alias("distance"))
    joined = pairs.join(distances, OID, "inner")
    cents = (F.col("distance") * 100).cast("decimal(38,0)")
    per_customer = joined.groupBy(CID).agg(F.sum(cents).alias("s"), F.count("distance").alias("c"))
    return per_customer.where(F.col("c") > 0).select(
        CID, ratio_half_up("s", F.col("c") * 100, 2).alias("avg_distance")
    )


AVG_DISTANCE_BY_CUSTOMER_SQL = f"""WITH {_ITEMS_CTE}, {_RUNS_CTE},
t AS (SELECT DISTINCT i.customer_id, i.order_id, r.distance
      FROM items i JOIN runs r ON i.order_id = r.order_id
      WHERE i.customer_id IS NOT NULL AND r.distance IS NOT NULL AND r.distance <> 0)
SELECT customer_id,
  {half_up_sql('SUM(CAST(distance * 100 AS BIGINT))', 'COUNT(*) * 100', 2)} AS avg_distance
FROM t GROUP BY customer_id"""


def duration_range(runs: DataFrame) -> DataFrame:
    """Longest minus shortest non-zero delivery duration, in minutes."""
    d = F.when(_nonzero("duration"), F.col("duration"))
    return runs.agg((F.max(d) - F.min(d)).alias("duration_range"))


DURATION_RANGE_SQL = f"""WITH {_RUNS_CTE}
SELECT MAX(duration) - MIN(duration) AS duration_range FROM runs
WHERE duration IS NOT NULL AND duration <> 0"""


def _speed_kmh():
    return F.try_divide(F.col("distance") * 60, F.col("duration").cast("decimal(20,0)"))


def delivery_speed(runs: DataFrame) -> DataFrame:
    """Average km/h per runner and order over deliveries with a non-zero
    duration, rounded half up to 2 places; NULL when the distance is unknown."""
    timed = _nonzero("duration")
    per_order = runs.groupBy("runner_id", OID).agg(
        F.avg(F.when(timed, _speed_kmh())).alias("s"), F.count_if(timed).alias("c")
    )
    return per_order.where(F.col("c") > 0).select(
        "runner_id", OID, decimal_half_up("s", 2).alias("avg_speed")
    )


DELIVERY_SPEED_SQL = f"""WITH {_RUNS_CTE}
SELECT runner_id, order_id,
  {half_up_sql('SUM(CAST(distance * 100 AS BIGINT)) * 60', 'SUM(duration) * 100', 2)} AS avg_speed
FROM runs WHERE duration IS NOT NULL AND duration <> 0
GROUP BY runner_id, order_id"""


def runner_success_rate(runs: DataFrame) -> DataFrame:
    """Delivered attempts as a percentage of each runner's attempts, rounded
    half up to 4 places."""
    return (
        runs.where(F.col("runner_id").isNotNull())
        .groupBy("runner_id")
        .agg(
            percentage_half_up(
                F.count_if(F.col("cancellation") == ""), F.count(F.lit(1)), 4
            ).alias("success_pct")
        )
    )


RUNNER_SUCCESS_RATE_SQL = f"""WITH {_RUNS_CTE}
SELECT runner_id,
  {half_up_sql("COUNT(*) FILTER (WHERE cancellation = '') * 100", 'COUNT(*)', 4)} AS success_pct
FROM runs WHERE runner_id IS NOT NULL GROUP BY runner_id"""


def runner_daily_workload(runs: DataFrame) -> DataFrame:
    """Per runner and pickup day: delivered orders, kilometres driven and
    minutes on the road (sums of the known distances and durations; NULL when
    none is known)."""
    done = delivered(runs).where(F.col("runner_id").isNotNull() & F.col("pickup_time").isNotNull())
    return done.groupBy("runner_id", F.to_date("pickup_time").alias("pickup_day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("distance").cast("decimal(38,2)").alias("distance_km"),
        F.sum("duration").alias("busy_minutes"),
    )


RUNNER_DAILY_WORKLOAD_SQL = f"""WITH {_RUNS_CTE}
SELECT runner_id, CAST(pickup_time AS DATE) AS pickup_day, COUNT(*) AS deliveries,
       CAST(SUM(distance) AS DECIMAL(38,2)) AS distance_km, CAST(SUM(duration) AS BIGINT) AS busy_minutes
FROM runs WHERE cancellation = '' AND runner_id IS NOT NULL AND pickup_time IS NOT NULL
GROUP BY 1, 2"""


# --------------------------------------------------------------------------
# Toppings
# --------------------------------------------------------------------------


def topping_catalog(toppings: DataFrame) -> DataFrame:
    """Every topping row unchanged."""
    return toppings.select("topping_id", "topping_name")


TOPPING_CATALOG_SQL = "SELECT topping_id, topping_name FROM pizza_toppings"


def _most_common(raw: DataFrame, column: str, toppings: DataFrame, out: str, all_tokens: bool) -> DataFrame:
    lists = raw.where(F.col(column).isNotNull() & ~is_missing_text(column))
    counts = token_counts(lists, column, all_tokens=all_tokens)
    winners = keep_max(counts, "occurrences")
    return winners.join(
        toppings.select("topping_id", "topping_name"), token_id("token") == F.col("topping_id"), "inner"
    ).select(F.col("token").alias(out), "topping_name")


def most_common_extras(raw: DataFrame, toppings: DataFrame, all_tokens: bool = False) -> DataFrame:
    """The most frequent extra token(s) of the raw lists, ties kept, with their
    topping names.  Only the first and last token of a list count unless
    ``all_tokens``; a winner that is not a topping id gives no row."""
    return _most_common(raw, "extras", toppings, "extra_id", all_tokens)


def most_common_exclusions(raw: DataFrame, toppings: DataFrame, all_tokens: bool = False) -> DataFrame:
    """As ``most_common_extras`` for the exclusions lists."""
    return _most_common(raw, "exclusions", toppings, "exclusion_id", all_tokens)


def _most_common_sql(column: str, out: str) -> str:
    return f"""
WITH lists AS (SELECT {column} AS l FROM customer_orders
               WHERE {column} IS NOT NULL AND lower({_sql_strip(column)}) NOT IN ('', 'null')),
toks AS (SELECT unnest({_sql_selected('l', False)}) AS token FROM lists),
c AS (SELECT token, COUNT(*) AS n FROM toks GROUP BY token)
SELECT c.token AS {out}, t.topping_name
FROM c JOIN pizza_toppings t ON {_sql_token_id('c.token')} = t.topping_id
WHERE c.n = (SELECT MAX(n) FROM c)"""


MOST_COMMON_EXTRAS_SQL = _most_common_sql("extras", "extra_id")
MOST_COMMON_EXCLUSIONS_SQL = _most_common_sql("exclusions", "exclusion_id")


def topping_usage_counts(items: DataFrame, toppings: DataFrame) -> DataFrame:
    """Per topping, how often it was excluded and added over all ordered pizzas;
    every plain-integer token of a list counts once per occurrence."""

    def usage(column: str, out: str) -> DataFrame:
        lists = items.where(F.col(column).isNotNull() & (F.col(column) != ""))
        counted = token_counts(lists, column, all_tokens=True)
        return (
            counted.select(token_id("token").alias("topping_id"), "occurrences")
            .where(F.col("topping_id").isNotNull())
            .groupBy("topping_id")
            .agg(F.sum("occurrences").alias(out))
        )

    return dense_counts(
        toppings.select("topping_id", "topping_name"),
        usage("exclusions", "times_excluded").join(usage("extras", "times_added"), "topping_id", "full"),
        "topping_id",
        ["times_excluded", "times_added"],
    )


TOPPING_USAGE_COUNTS_SQL = f"""WITH {_ITEMS_CTE},
toks AS (
  SELECT 'x' AS kind, unnest({_sql_selected('exclusions', True)}) AS token FROM items
  WHERE exclusions IS NOT NULL AND exclusions <> ''
  UNION ALL
  SELECT 'e' AS kind, unnest({_sql_selected('extras', True)}) AS token FROM items
  WHERE extras IS NOT NULL AND extras <> ''),
ids AS (SELECT kind, {_sql_token_id('token')} AS id FROM toks)
SELECT t.topping_id, t.topping_name,
  (SELECT COUNT(*) FROM ids WHERE ids.kind = 'x' AND ids.id = t.topping_id) AS times_excluded,
  (SELECT COUNT(*) FROM ids WHERE ids.kind = 'e' AND ids.id = t.topping_id) AS times_added
FROM pizza_toppings t"""


def topping_usage_by_pizza(items: DataFrame, names: DataFrame, toppings: DataFrame) -> DataFrame:
    """Per pizza and topping: how often the topping was excluded from and added
    to that pizza, over all ordered pizzas.  Every plain-integer token of a
    list counts once per occurrence; rows exist for known toppings used at
    least once; a NULL or unknown pizza keeps its id with a NULL name.

    Lists are counted per distinct (pizza, list text) before splitting, and
    both kinds of list are summed in one aggregation."""

    def usage(column: str, kind: str) -> DataFrame:
        lists = items.where(F.col(column).isNotNull() & (F.col(column) != ""))
        counted = token_counts(lists, column, all_tokens=True, by=["pizza_id"])
        return counted.select(
            "pizza_id", token_id("token").alias("topping_id"), "occurrences", F.lit(kind).alias("kind")
        )

    both = usage("exclusions", "excluded").unionByName(usage("extras", "added"))
    per_pair = (
        both.where(F.col("topping_id").isNotNull())
        .groupBy("pizza_id", "topping_id")
        .agg(
            *[
                F.sum(F.when(F.col("kind") == kind, F.col("occurrences")).otherwise(F.lit(0)))
                .cast("bigint")
                .alias(f"times_{kind}")
                for kind in ("excluded", "added")
            ]
        )
    )
    return (
        per_pair.join(toppings.select("topping_id", "topping_name"), "topping_id", "inner")
        .join(names.select("pizza_id", "pizza_name"), "pizza_id", "left")
        .select("pizza_id", "pizza_name", "topping_id", "topping_name", "times_excluded", "times_added")
    )


TOPPING_USAGE_BY_PIZZA_SQL = f"""WITH {_ITEMS_CTE},
toks AS (
  SELECT pizza_id, 'x' AS kind, unnest({_sql_selected('exclusions', True)}) AS token FROM items
  WHERE exclusions IS NOT NULL AND exclusions <> ''
  UNION ALL
  SELECT pizza_id, 'e' AS kind, unnest({_sql_selected('extras', True)}) AS token FROM items
  WHERE extras IS NOT NULL AND extras <> ''),
ids AS (SELECT pizza_id, kind, {_sql_token_id('token')} AS id FROM toks),
c AS (SELECT pizza_id, id, COUNT(*) FILTER (WHERE kind = 'x') AS times_excluded,
             COUNT(*) FILTER (WHERE kind = 'e') AS times_added
      FROM ids WHERE id IS NOT NULL GROUP BY pizza_id, id)
SELECT c.pizza_id, pn.pizza_name, t.topping_id, t.topping_name, c.times_excluded, c.times_added
FROM c JOIN pizza_toppings t ON t.topping_id = c.id
LEFT JOIN pizza_names pn ON pn.pizza_id = c.pizza_id"""


def item_labels(
    items: DataFrame,
    names: DataFrame,
    toppings: DataFrame,
    all_tokens: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """A readable label per ordered pizza, e.g. 'Meatlovers - Exclude Cheese -
    Extra Bacon, Onions', repeated rows kept.

    Only the first and last token of a list are named unless ``all_tokens``.
    The label is NULL when the pizza name is unknown, exclusions is NULL, or a
    selected token is not the id of a named topping.  Lists are decoded once
    per distinct text and joined back; rows without a list need no lookup and
    are spread by their order; ``keep`` passes extra columns through.
    """
    texts = items.select(F.col("exclusions").alias("list")).unionByName(
        items.select(F.col("extras").alias("list"))
    ).where(F.col("list") != "")
    decoded = decode_lists(texts, "list", toppings, "topping_id", "topping_name", all_tokens)
    excl = decoded.select(F.col("list").alias("__excl_list"), F.col("labels").alias("__excl"))
    extra = decoded.select(F.col("list").alias("__extra_list"), F.col("labels").alias("__extra"))

    def same_list(column: str, decoded_list: str) -> Column:
        spread = F.concat(F.lit("order "), F.coalesce(F.col(OID).cast("string"), F.lit("")))
        key = F.when(F.col(column) != "", F.concat(F.lit("list "), F.col(column))).otherwise(spread)
        return key == F.concat(F.lit("list "), F.col(decoded_list))

    # Keys are part of the join conditions and names come last, so neither is shuffled with the rows.
    joined = (
        items.join(excl, same_list("exclusions", "__excl_list"), "left")
        .join(extra, same_list("extras", "__extra_list"), "left")
        .join(names, "pizza_id", "left")
    )
    label = F.when(
        F.col("pizza_name").isNotNull() & F.col("exclusions").isNotNull(),
        F.concat(
            F.col("pizza_name"),
            F.when(F.col("exclusions") == "", F.lit("")).otherwise(
                F.concat(F.lit(" - Exclude "), F.col("__excl"))
            ),
            F.when(F.col("extras") == "", F.lit("")).otherwise(
                F.concat(F.lit(" - Extra "), F.col("__extra"))
            ),
        ),
    )
    return joined.select(
        OID, "pizza_id", "exclusions", "extras", *keep, label.alias("item_label")
    )


def _item_labels_sql(all_tokens: bool) -> str:
    return f"""WITH {_ITEMS_CTE},
i AS (SELECT *, row_number() OVER () AS rid FROM items),
sel AS (
  SELECT rid, 'x' AS kind, {_sql_selected('exclusions', all_tokens)} AS arr FROM i
  WHERE exclusions IS NOT NULL AND exclusions <> ''
  UNION ALL
  SELECT rid, 'e' AS kind, {_sql_selected('extras', all_tokens)} AS arr FROM i WHERE extras <> ''),
toks AS (SELECT rid, kind, unnest(arr) AS token, unnest(generate_series(1, len(arr))) AS pos FROM sel),
named AS (SELECT toks.*, t.topping_name FROM toks
          LEFT JOIN pizza_toppings t ON {_sql_token_id('toks.token')} = t.topping_id),
lab AS (SELECT rid, kind,
          CASE WHEN COUNT(*) FILTER (WHERE topping_name IS NULL) = 0
               THEN string_agg(topping_name, ', ' ORDER BY pos) END AS names
        FROM named GROUP BY rid, kind)
SELECT i.order_id, i.pizza_id, i.exclusions, i.extras,
  CASE WHEN pn.pizza_name IS NULL OR i.exclusions IS NULL THEN NULL
       ELSE pn.pizza_name
            || CASE WHEN i.exclusions = '' THEN '' ELSE ' - Exclude ' || lx.names END
            || CASE WHEN i.extras = '' THEN '' ELSE ' - Extra ' || le.names END END AS item_label
FROM i LEFT JOIN pizza_names pn ON pn.pizza_id = i.pizza_id
LEFT JOIN lab lx ON lx.rid = i.rid AND lx.kind = 'x'
LEFT JOIN lab le ON le.rid = i.rid AND le.kind = 'e'"""


ITEM_LABELS_SQL = _item_labels_sql(False)
ITEM_LABELS_ALL_TOKENS_SQL = _item_labels_sql(True)


# --------------------------------------------------------------------------
# Order facts and quantiles
# --------------------------------------------------------------------------


def delivery_order_facts(items: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per cleaned delivery with its order's items: smallest customer
    id, item count, earliest order time, minutes to pickup and a delivered flag."""
    rows = items.count()
    per_order = (
        dealt(items.where(F.col(OID).isNotNull()).select(OID, CID, "order_time"), rows, OID)
        .groupBy(OID)
        .agg(
            F.min(CID).alias(CID),
            F.count(F.lit(1)).alias("items"),
            F.min("order_time").alias("order_time"),
        )
    )
    joined = dealt(runs, rows, OID).join(per_order, OID, "left")
    return joined.select(
        OID,
        "runner_id",
        CID,
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"),
        "order_time",
        "pickup_time",
        whole_minutes_between("order_time", "pickup_time").alias("pickup_minutes"),
        "distance",
        "duration",
        (F.col("cancellation") == "").alias("delivered"),
    )


DELIVERY_ORDER_FACTS_SQL = f"""WITH {_ITEMS_CTE}, {_RUNS_CTE},
o AS (SELECT order_id, MIN(customer_id) AS customer_id, COUNT(*) AS items,
             MIN(order_time) AS order_time FROM items WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT r.order_id, r.runner_id, o.customer_id, COALESCE(o.items, 0) AS items, o.order_time,
       r.pickup_time, date_sub('minute', o.order_time, r.pickup_time) AS pickup_minutes,
       r.distance, r.duration, r.cancellation = '' AS delivered
FROM runs r LEFT JOIN o ON o.order_id = r.order_id"""


def approx_pickup_minutes_quantiles(
    facts: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of minutes to pickup per
    runner over delivered orders (Greenwald-Khanna sketches merged across
    partitions; rank error about n / ``accuracy``)."""
    q = F.percentile_approx("pickup_minutes", [0.5, 0.9, 0.99], accuracy)
    return (
        facts.where(
            F.col("delivered") & F.col("pickup_minutes").isNotNull() & F.col("runner_id").isNotNull()
        )
        .groupBy("runner_id")
        .agg(q.alias("q"))
        .select(
            "runner_id",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


# --------------------------------------------------------------------------
# Runners: load the raw tables from a folder of Parquet files and run a plan.
# --------------------------------------------------------------------------


def load_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_order_items(read_table(spark, tables_dir, "customer_orders"))


def load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_deliveries(read_table(spark, tables_dir, "runner_orders"))


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_orders")


def run_item_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_count(load_items(spark, tables_dir))


def run_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_count(load_items(spark, tables_dir))


def run_deliveries_by_runner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries_by_runner(load_runs(spark, tables_dir))


def run_delivered_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivered_by_product(
        load_items(spark, tables_dir),
        load_runs(spark, tables_dir),
        read_table(spark, tables_dir, "pizza_names"),
    )


def run_product_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_mix(load_items(spark, tables_dir), read_table(spark, tables_dir, "pizza_names"))


def run_largest_delivered_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_delivered_order(load_items(spark, tables_dir), load_runs(spark, tables_dir))


def run_customization_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customization_counts(load_items(spark, tables_dir), load_runs(spark, tables_dir))


def run_fully_customized_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fully_customized_count(load_items(spark, tables_dir), load_runs(spark, tables_dir))


def run_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume_by_hour(_raw(spark, tables_dir))


def run_volume_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return volume_by_weekday(_raw(spark, tables_dir))


def run_orders_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_by_weekday(_raw(spark, tables_dir))


def run_daily_order_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_order_volume(_raw(spark, tables_dir))


def run_customer_order_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_order_frequency(_raw(spark, tables_dir))


def run_runner_signups_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runner_signups_by_week(read_table(spark, tables_dir, "runners"))


def run_avg_pickup_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_pickup_minutes(load_items(spark, tables_dir), load_runs(spark, tables_dir))


def run_prep_time_by_order_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep_time_by_order_size(load_items(spark, tables_dir), load_runs(spark, tables_dir))


def run_avg_distance_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_distance_by_customer(load_items(spark, tables_dir), load_runs(spark, tables_dir))


def run_duration_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_range(load_runs(spark, tables_dir))


def run_delivery_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_speed(load_runs(spark, tables_dir))


def run_runner_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runner_success_rate(load_runs(spark, tables_dir))


def run_runner_daily_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runner_daily_workload(load_runs(spark, tables_dir))


def run_topping_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topping_catalog(read_table(spark, tables_dir, "pizza_toppings"))


def run_most_common_extras(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_common_extras(_raw(spark, tables_dir), read_table(spark, tables_dir, "pizza_toppings"))


def run_most_common_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_common_exclusions(
        _raw(spark, tables_dir), read_table(spark, tables_dir, "pizza_toppings")
    )


def run_topping_usage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topping_usage_counts(
        load_items(spark, tables_dir), read_table(spark, tables_dir, "pizza_toppings")
    )


def run_topping_usage_by_pizza(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topping_usage_by_pizza(
        load_items(spark, tables_dir),
        read_table(spark, tables_dir, "pizza_names"),
        read_table(spark, tables_dir, "pizza_toppings"),
    )


def run_item_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_labels(
        load_items(spark, tables_dir),
        read_table(spark, tables_dir, "pizza_names"),
        read_table(spark, tables_dir, "pizza_toppings"),
    )


def run_item_labels_all_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_labels(
        load_items(spark, tables_dir),
        read_table(spark, tables_dir, "pizza_names"),
        read_table(spark, tables_dir, "pizza_toppings"),
        all_tokens=True,
    )


def run_delivery_order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_order_facts(load_items(spark, tables_dir), load_runs(spark, tables_dir))


def run_approx_pickup_minutes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_pickup_minutes_quantiles(
        delivery_order_facts(load_items(spark, tables_dir), load_runs(spark, tables_dir))
    )
