"""Which products go together, on one visit and over all of a customer's visits.

Inputs are the ``purchases`` and the ``menu`` of the loyalty programme. Baskets hold distinct
products, so the walk-in account, which buys nearly everything every day, is bounded by the
menu and its days rather than by its purchases. The menu is a lookup table: what is learned per
pair of products is limited to the ``CORE`` most bought ones and fits into every task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators.pairs import pair_counts
from patronage.plans.loyalty import CID, DATE, NAME, PID
from patronage.sources.tables import read_tables

CORE = 2000
CUSTOMERS = 1024

# Functions that run in tasks travel with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def products_bought_together(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of product names bought by one customer on one date, with the visits that have
    both and each, and the lift: how much more often they meet than chance would have it.

    Names compare exactly; products without a name, or missing from the menu, don't count."""
    names = menu.select(NAME).where(F.col(NAME).isNotNull()).distinct()
    # Numbers in the order of the names stand for them; the menu is a lookup.
    numbered = names.select(NAME, F.row_number().over(Window.orderBy(NAME)).alias("item"))
    items = menu.join(numbered, NAME).select(PID, "item")
    dated = purchases.where(F.col(CID).isNotNull() & F.col(DATE).isNotNull())
    visits = dated.join(items, PID).groupBy(CID, DATE).agg(F.collect_set("item").alias("items"))
    single = visits.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("visits"))
    single = single.join(numbered, "item")
    a = single.select(F.col("item").alias("item_a"), F.col(NAME).alias("product_a"), F.col("visits").alias("visits_a"))
    b = single.select(F.col("item").alias("item_b"), F.col(NAME).alias("product_b"), F.col("visits").alias("visits_b"))
    total = visits.agg(F.count(F.lit(1)).cast("double")).scalar()
    chance = F.col("visits_a").cast("double") * F.col("visits_b")
    return (
        pair_counts(visits, "items")
        .join(a, "item_a")
        .join(b, "item_b")
        .select(
            "product_a",
            "product_b",
            F.col("together").alias("visits_together"),
            "visits_a",
            "visits_b",
            (F.col("together") * total / chance).alias("lift"),
        )
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH v AS (
  SELECT DISTINCT p.customer_id, p.order_date, m.product_name
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  WHERE p.customer_id IS NOT NULL AND p.order_date IS NOT NULL AND m.product_name IS NOT NULL),
n AS (SELECT product_name, COUNT(*) AS visits FROM v GROUP BY 1),
t AS (SELECT COUNT(*) AS visits FROM (SELECT DISTINCT customer_id, order_date FROM v)),
p AS (
  SELECT a.product_name AS product_a, b.product_name AS product_b, COUNT(*) AS visits_together
  FROM v a JOIN v b ON a.customer_id = b.customer_id AND a.order_date = b.order_date
                   AND a.product_name < b.product_name
  GROUP BY 1, 2)
SELECT p.product_a, p.product_b, p.visits_together, a.visits AS visits_a, b.visits AS visits_b,
       CAST(p.visits_together AS DOUBLE) * t.visits / (CAST(a.visits AS DOUBLE) * b.visits) AS lift
FROM p JOIN n a ON a.product_name = p.product_a JOIN n b ON b.product_name = p.product_b, t
"""


def learn_affinity(baskets: DataFrame, buyers: np.ndarray) -> np.ndarray:
    """How likely the buyers of one product are to buy another: a square table over the most
    bought products. ``baskets`` holds each customer's products by their places in ``buyers``,
    the number of buyers of each product from the most bought one down."""
    size = min(len(buyers), CORE)
    core = baskets.select(F.filter("items", lambda item: item < size).alias("items"))
    pairs = pair_counts(core, "items").toArrow()  # at most one row per pair of the core
    a, b, together = (pairs[name].to_numpy() for name in ("item_a", "item_b", "together"))
    affinity = np.zeros((size, size), np.float32)
    affinity[a, b] = together / buyers[a]
    affinity[b, a] = together / buyers[b]
    return affinity


def best_untried(bought: np.ndarray, affinity: np.ndarray, products: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` best products for each row of ``bought``, a table of what customers have.

    Returns rows and products. Products are scored by the affinity of all that was bought; of
    equal scores, and outside the core, the more popular one comes first."""
    core = len(affinity)
    scores = bought[:, :core].astype(np.float32) @ affinity
    scores[bought[:, :core]] = -1
    if products > core:
        scores = np.hstack([scores, np.where(bought[:, core:], np.float32(-1), np.float32(0))])
    best = np.argsort(-scores, axis=1, kind="stable")[:, :n]
    row, place = np.nonzero(np.take_along_axis(scores, best, axis=1) >= 0)
    return row, best[row, place]


def product_recommendations(purchases: DataFrame, menu: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products each customer has not bought yet but is most likely to buy, best first.

    Learned from what all customers bought; products that nobody bought are never recommended,
    and a customer who has bought everything gets no row."""
    spark = purchases.sparkSession
    known = purchases.where(F.col(CID).isNotNull()).select(CID, PID)
    bought = known.join(menu.select(PID), PID, "left_semi").distinct()
    popular = bought.groupBy(PID).agg(F.count(F.lit(1)).alias("buyers"))
    popular = popular.orderBy(F.desc("buyers"), PID).toArrow()  # at most one row per product of the menu
    products = popular[PID].to_numpy()
    places = spark.createDataFrame([(int(p), place) for place, p in enumerate(products)], f"{PID} BIGINT, item INT")
    baskets = bought.join(places, PID).groupBy(CID).agg(F.collect_set("item").alias("items"))
    shared = spark.sparkContext.broadcast((products, learn_affinity(baskets, popular["buyers"].to_numpy())))

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, affinity = shared.value
        for batch in batches:
            for low in range(0, batch.num_rows, CUSTOMERS):
                part = batch.slice(low, CUSTOMERS)
                table = np.zeros((part.num_rows, len(products)), bool)
                table[pc.list_parent_indices(part["items"]), pc.list_flatten(part["items"])] = True
                row, best = best_untried(table, affinity, len(products), n)
                rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
                columns = [part[CID].take(pa.array(row)), pa.array(rank, pa.int32()), pa.array(products[best])]
                yield pa.RecordBatch.from_arrays(columns, [CID, "rank", PID])

    return baskets.mapInArrow(recommend, f"{CID} STRING, rank INT, {PID} BIGINT")


def run_products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_bought_together(*read_tables(spark, tables_dir, "purchases", "menu"))


def run_product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_recommendations(*read_tables(spark, tables_dir, "purchases", "menu"))
