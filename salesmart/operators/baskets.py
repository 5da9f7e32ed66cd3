"""Products that sell together.

Pairs are formed within an order, so an order with n products gives n²/2 of
them. Its products are therefore cut into chunks first, and every two chunks
of an order may meet in another task: one giant order spreads over the
cluster, while an ordinary one is a single small row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.star import STAR_CTES

# Products of one order that pair up in one row; about 2,000 pairs.
CHUNK = 64


def products_bought_together(lines: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Per pair of product names in one order: the orders with both, the
    orders with each, and the lift (how many times more orders hold both than
    if the two sold independently).

    ``lines`` needs pk_sales_order and product_name. Names compare by exact
    text, repeated lines change nothing, orders without a named product count
    only in the total, and no pair is too rare to be listed."""
    lines = lines.where(F.col("pk_sales_order").isNotNull())
    baskets = (lines.where(F.col("product_name").isNotNull()).groupBy("pk_sales_order")
               .agg(F.sort_array(F.collect_set("product_name")).alias("names")))
    cut = F.transform(F.sequence(F.lit(0), F.floor((F.size("names") - 1) / F.lit(chunk))),
                      lambda i: F.slice("names", (i * chunk + 1).cast("int"), chunk))
    meetings = (baskets.select("pk_sales_order", cut.alias("chunks"))
                .select("pk_sales_order", "chunks", F.posexplode("chunks").alias("place", "left"))
                .select("pk_sales_order", "left", F.explode(F.slice("chunks", F.col("place") + 1, F.size("chunks"))).alias("right"))
                .repartition("pk_sales_order", F.col("left")[0], F.col("right")[0]))
    pairs = (meetings.select("right", F.explode("left").alias("product_a"))
             .select("product_a", F.explode("right").alias("product_b"))
             .where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    per_name = baskets.select(F.explode("names").alias("name")).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    all_orders = lines.agg(F.countDistinct("pk_sales_order")).scalar()
    lift = F.col("orders").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(per_name.select(F.col("name").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(per_name.select(F.col("name").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift")))


# Equivalent SQL (DuckDB dialect).
PRODUCTS_BOUGHT_TOGETHER_SQL = STAR_CTES.rstrip() + """,
named AS (SELECT DISTINCT pk_sales_order, product_name FROM sales_lines WHERE product_name IS NOT NULL),
per_name AS (SELECT product_name, count(*) AS n FROM named GROUP BY 1)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS orders, min(x.n) AS orders_a, min(y.n) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT pk_sales_order) FROM sales_lines) / (min(x.n) * min(y.n)) AS lift
FROM named a JOIN named b ON a.pk_sales_order = b.pk_sales_order AND a.product_name < b.product_name
JOIN per_name x ON x.product_name = a.product_name JOIN per_name y ON y.product_name = b.product_name
GROUP BY 1, 2"""
