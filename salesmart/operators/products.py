"""Products tab: per-product summary, leaders, rankings, the best sellers'
reason and card mixes, and the promotion highlights.

Products are grouped by display name, so products sharing a name merge.
The best-seller reports read the line-and-reason rows, so a line with
several reasons counts once per reason, as the dashboard shows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import GROSS_TYPE, NET_TYPE, empty_sum, labels, ratio
from salesmart.operators.star import STAR_CTES
from salesmart.operators.topk import best_of, top_rows

SUMMARY_COLUMNS = ["product_name", "orders", "quantity", "gross", "net", "avg_net_ticket"]


def product_summary(lines: DataFrame) -> DataFrame:
    """Per non-NULL product name: distinct orders, items, gross, net and
    average net ticket per order."""
    return (lines.where(F.col("product_name").isNotNull())
            .groupBy("product_name")
            .agg(F.countDistinct("pk_sales_order").alias("orders"),
                 empty_sum("order_quantity", "bigint").alias("quantity"),
                 empty_sum("gross_total", GROSS_TYPE).alias("gross"),
                 empty_sum("net_total", NET_TYPE).alias("net"))
            .withColumn("avg_net_ticket", ratio("net", "orders"))
            .select(*SUMMARY_COLUMNS))


def product_leaders(summary: DataFrame) -> DataFrame:
    """The best product by gross, by items and by average net ticket, each
    with its value as a double; '-' and 0 when there is no product."""
    best = summary.agg(
        best_of("gross", "product_name").alias("gross"),
        best_of("quantity", "product_name").alias("quantity"),
        best_of("avg_net_ticket", "product_name").alias("avg_net_ticket"),
    )
    rows = [F.struct(F.lit(m).alias("measure"),
                     F.coalesce(F.col(f"{m}.key"), F.lit(labels.NO_VALUE)).alias("product_name"),
                     F.coalesce((-F.col(f"{m}.neg")).cast("double"), F.lit(0.0)).alias("value"))
            for m in ("gross", "quantity", "avg_net_ticket")]
    return best.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def top_products(summary: DataFrame, n: int = 10) -> DataFrame:
    """Two rankings of the product summary, 'avg_net_ticket' and 'gross',
    each keeping its n first products, ties by name."""
    parts = []
    for ranking in ("avg_net_ticket", "gross"):
        ranked = top_rows(summary, n, [F.desc(ranking), F.asc("product_name")])
        parts.append(ranked.select(F.lit(ranking).alias("ranking"), F.col("rank").cast("int"),
                                   *SUMMARY_COLUMNS))
    return parts[0].unionByName(parts[1])


def _quantity_per_product(df: DataFrame) -> DataFrame:
    return (df.where(F.col("product_name").isNotNull())
            .groupBy("product_name").agg(empty_sum("order_quantity", "bigint").alias("quantity")))


def top_products_by_quantity(wide: DataFrame, n: int = 10) -> DataFrame:
    """The n product names with the most items over line-and-reason rows."""
    ranked = top_rows(_quantity_per_product(wide), n, [F.desc("quantity"), F.asc("product_name")])
    return ranked.select(F.col("rank").cast("int"), "product_name", "quantity")


def top_product_rows(wide: DataFrame, n: int = 10) -> DataFrame:
    """Every line-and-reason row of the n best-selling product names.  The
    names are at most n rows, so they are broadcast to a semi join."""
    names = top_products_by_quantity(wide, n).select("product_name")
    return wide.join(F.broadcast(names), "product_name", "left_semi").select(*wide.columns)


def product_reason_mix(rows: DataFrame) -> DataFrame:
    """Items per (product, non-NULL reason) over the given rows."""
    return (rows.where(F.col("product_name").isNotNull() & F.col("sales_reason_name").isNotNull())
            .groupBy("product_name", "sales_reason_name")
            .agg(empty_sum("order_quantity", "bigint").alias("quantity")))


def product_card_mix(rows: DataFrame) -> DataFrame:
    """Items per (product, non-NULL card type) over the given rows."""
    return (rows.where(F.col("product_name").isNotNull() & F.col("card_type").isNotNull())
            .groupBy("product_name", "card_type")
            .agg(empty_sum("order_quantity", "bigint").alias("quantity")))


def promotion_leader(promo_rows: DataFrame) -> DataFrame:
    """The product with the most items on promotion rows, '-' and 0 when
    none has a name."""
    best = _quantity_per_product(promo_rows).agg(best_of("quantity", "product_name").alias("b"))
    return best.select(F.coalesce(F.col("b.key"), F.lit(labels.NO_VALUE)).alias("product_name"),
                       F.coalesce(-F.col("b.neg"), F.lit(0)).cast("bigint").alias("quantity"))


def top_promoted_products(promo_rows: DataFrame, n: int = 5) -> DataFrame:
    """The n products with the most items on promotion rows."""
    ranked = top_rows(_quantity_per_product(promo_rows), n, [F.desc("quantity"), F.asc("product_name")])
    return ranked.select(F.col("rank").cast("int"), "product_name", "quantity")


# Equivalent SQL (DuckDB dialect).
_SUMMARY_SQL = """
SELECT product_name, count(DISTINCT pk_sales_order) AS orders,
       CAST(COALESCE(sum(order_quantity), 0) AS BIGINT) AS quantity,
       CAST(COALESCE(sum(gross_total), 0) AS DECIMAL(38,4)) AS gross,
       CAST(COALESCE(sum(net_total), 0) AS DECIMAL(38,8)) AS net,
       CAST(COALESCE(sum(net_total), 0) AS DOUBLE) / count(DISTINCT pk_sales_order) AS avg_net_ticket
FROM sales_lines WHERE product_name IS NOT NULL GROUP BY product_name"""

PRODUCT_SUMMARY_SQL = STAR_CTES + _SUMMARY_SQL

PRODUCT_LEADERS_SQL = STAR_CTES + ", s AS (" + _SUMMARY_SQL + """)
SELECT 'gross' AS measure,
       COALESCE((SELECT product_name FROM s ORDER BY gross DESC, product_name LIMIT 1), '-') AS product_name,
       COALESCE((SELECT CAST(max(gross) AS DOUBLE) FROM s), 0.0) AS value
UNION ALL
SELECT 'quantity', COALESCE((SELECT product_name FROM s ORDER BY quantity DESC, product_name LIMIT 1), '-'),
       COALESCE((SELECT CAST(max(quantity) AS DOUBLE) FROM s), 0.0)
UNION ALL
SELECT 'avg_net_ticket',
       COALESCE((SELECT product_name FROM s ORDER BY avg_net_ticket DESC, product_name LIMIT 1), '-'),
       COALESCE((SELECT max(avg_net_ticket) FROM s), 0.0)"""

TOP_PRODUCTS_SQL = STAR_CTES + ", s AS (" + _SUMMARY_SQL + """)
SELECT * FROM (
    SELECT 'avg_net_ticket' AS ranking,
           CAST(row_number() OVER (ORDER BY avg_net_ticket DESC, product_name) AS INTEGER) AS rank, s.*
    FROM s
    UNION ALL
    SELECT 'gross', CAST(row_number() OVER (ORDER BY gross DESC, product_name) AS INTEGER), s.* FROM s)
WHERE rank <= 10"""

_QTY_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, product_name) AS INTEGER) AS rank, product_name, quantity
FROM (SELECT product_name, CAST(COALESCE(sum(order_quantity), 0) AS BIGINT) AS quantity
      FROM {frame} WHERE product_name IS NOT NULL GROUP BY product_name)
QUALIFY rank <= {n}"""

TOP_PRODUCTS_BY_QUANTITY_SQL = STAR_CTES + _QTY_TOP_SQL.format(frame="sales_wide", n=10)

TOP_PRODUCT_ROWS_SQL = STAR_CTES + """
SELECT * FROM sales_wide WHERE product_name IN (SELECT product_name FROM (""" + \
    _QTY_TOP_SQL.format(frame="sales_wide", n=10) + "))"

PRODUCT_REASON_MIX_SQL = TOP_PRODUCT_ROWS_SQL.replace("SELECT * FROM sales_wide WHERE product_name IN", """
SELECT product_name, sales_reason_name, CAST(COALESCE(sum(order_quantity), 0) AS BIGINT) AS quantity
FROM sales_wide WHERE sales_reason_name IS NOT NULL AND product_name IN""", 1) + " GROUP BY 1, 2"

PRODUCT_CARD_MIX_SQL = TOP_PRODUCT_ROWS_SQL.replace("SELECT * FROM sales_wide WHERE product_name IN", """
SELECT product_name, card_type, CAST(COALESCE(sum(order_quantity), 0) AS BIGINT) AS quantity
FROM sales_wide WHERE card_type IS NOT NULL AND product_name IN""", 1) + " GROUP BY 1, 2"

_PROMO_SQL = "(SELECT * FROM sales_wide WHERE lower(sales_reason_name) LIKE '%promo%')"

TOP_PROMOTED_PRODUCTS_SQL = STAR_CTES + _QTY_TOP_SQL.format(frame=_PROMO_SQL, n=5)

PROMOTION_LEADER_SQL = STAR_CTES + """
SELECT COALESCE(max(product_name), '-') AS product_name, CAST(COALESCE(max(quantity), 0) AS BIGINT) AS quantity
FROM (""" + _QTY_TOP_SQL.format(frame=_PROMO_SQL, n=1) + ")"
