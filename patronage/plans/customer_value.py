"""Who the good customers are, and which of their ids belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators.ordered_counts import counts_below
from patronage.plans.batch import write_table
from patronage.plans.loyalty import AMOUNT, CID, DATE, PID, PRICE
from patronage.sources.tables import read_tables
from patronage.workspace import job_dir

SCORES = 5
_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def customer_value_scores(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Latest visit, visits and amount of every customer, each with a score from 1 to 5.

    A score says in which fifth of all customers one is, by the share with a strictly lower
    value; equal values always score equally. Amounts take missing prices as 0. The customers'
    totals are kept in the checkpoint folder, as every score looks at all of them."""
    dated = purchases.where(F.col(CID).isNotNull() & F.col(DATE).isNotNull())
    priced = dated.join(menu.select(PID, PRICE), PID, "left")
    visits = priced.groupBy(CID, DATE).agg(F.sum(PRICE).alias("amount"))
    totals = visits.groupBy(CID).agg(
        F.max(DATE).alias("last_visit"),
        F.count(F.lit(1)).alias("visits"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT).alias("total_amount"),
    )
    totals = totals.checkpoint()
    customers = totals.agg(F.count(F.lit(1))).scalar()
    scored = totals
    for value, score in (
        ("last_visit", "recency_score"),
        ("visits", "frequency_score"),
        ("total_amount", "amount_score"),
    ):
        fifth = (F.floor(F.col("below") * SCORES / customers) + 1).cast("int")
        scored = scored.join(counts_below(totals, value), value).withColumn(score, fifth).drop("below")
    return scored.select(*totals.columns, "recency_score", "frequency_score", "amount_score")


CUSTOMER_VALUE_SCORES_SQL = """
WITH t AS (
  SELECT p.customer_id, MAX(p.order_date) AS last_visit, COUNT(DISTINCT p.order_date) AS visits,
         CAST(COALESCE(SUM(m.price), 0) AS DECIMAL(38,2)) AS total_amount
  FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
  WHERE p.customer_id IS NOT NULL AND p.order_date IS NOT NULL GROUP BY 1)
SELECT *, CAST(1 + 5 * (RANK() OVER (ORDER BY last_visit) - 1) // COUNT(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY visits) - 1) // COUNT(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY total_amount) - 1) // COUNT(*) OVER () AS INT) AS amount_score
FROM t
"""


def unified_id(customer_id: Column) -> Column:
    """The id without white space around it and with a-z as capitals; other letters stay."""
    return F.translate(F.btrim(customer_id, F.lit(" \t\n\r")), _LOWER, _UPPER)


def merge_customer_ids(purchases: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every spelling of a customer id that has at least one other spelling, with the id that
    unites them, whether the spelling is a member's, and what was bought under it."""
    bought = purchases.select(CID, PID).join(menu.select(PID, PRICE), PID, "left")
    bought = bought.select(CID, F.lit(False).alias("member"), F.lit(1).alias("item"), PRICE)
    joined = members.select(CID, F.lit(True).alias("member"), F.lit(0).alias("item"), F.lit(None).alias(PRICE))
    spellings = (
        bought.unionByName(joined)
        .where(F.col(CID).isNotNull())
        .groupBy(CID)
        .agg(
            F.max("member").alias("is_member"),
            F.sum("item").alias("items"),
            F.coalesce(F.sum(PRICE), F.lit(0)).cast(AMOUNT).alias("total_amount"),
        )
        .withColumn("unified_id", unified_id(F.col(CID)))
    )
    # An id has a handful of spellings, whatever its share of the purchases.
    same = F.count(F.lit(1)).over(Window.partitionBy("unified_id"))
    several = spellings.where(F.col("unified_id") != "").withColumn("spellings", same).where(F.col("spellings") > 1)
    return several.select(CID, "unified_id", "is_member", "items", "total_amount")


MERGE_CUSTOMER_IDS_SQL = r"""
WITH ids AS (
  SELECT customer_id, translate(trim(customer_id, chr(32) || chr(9) || chr(10) || chr(13)),
                                'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS unified_id
  FROM (SELECT customer_id FROM purchases UNION SELECT customer_id FROM members)
  WHERE customer_id IS NOT NULL),
kept AS (SELECT * FROM ids WHERE unified_id <> '' QUALIFY COUNT(*) OVER (PARTITION BY unified_id) > 1)
SELECT k.customer_id, k.unified_id, k.customer_id IN (SELECT customer_id FROM members) AS is_member,
       COUNT(p.customer_id) AS items, CAST(COALESCE(SUM(m.price), 0) AS DECIMAL(38,2)) AS total_amount
FROM kept k LEFT JOIN purchases p ON p.customer_id = k.customer_id LEFT JOIN menu m ON m.product_id = p.product_id
GROUP BY ALL
"""


def run_customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_value_scores(*read_tables(spark, tables_dir, "purchases", "menu"))


def write_merged_customer_ids(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the mapping of customer ids, replacing an earlier one; returns the table."""
    tables = read_tables(spark, tables_dir, "purchases", "menu", "members")
    path = output_dir or f"{job_dir(spark, 'merge_customer_ids', tables_dir)}/table"
    return write_table(merge_customer_ids(*tables), path)
