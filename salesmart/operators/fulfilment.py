"""Fulfilment and pricing reports over the fact's shipping and discount
measures: delivery performance per month, the effect of discounts per
product, and totals per order status.  All read the deduplicated sales
lines and compute every measure in one aggregation.  What promotions bring in
is read from the fact itself, which holds each line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions import GROSS_TYPE, NET_TYPE, contains_ci, empty_sum, ratio
from salesmart.operators.star import STAR_CTES

# Operand type for gross - net: at decimal(38,x) Spark would round the
# difference to six places; 29 integer digits keep all eight exact.
EXACT_DIFF = DecimalType(37, 8)


def delivery_performance(lines: DataFrame) -> DataFrame:
    """Per 'yyyy-MM' month (NULL last): distinct orders, orders with a
    delayed shipment, their share, orders not shipped yet, and the mean
    lead time in days over lines that have one (NULL when none).

    Two aggregation levels instead of three distinct counts: per (month,
    order) first, partially aggregated before its shuffle, then per month
    over one row per order."""
    per_order = (lines.groupBy("year_month", "pk_sales_order")
                 .agg(F.max(F.col("order_delayed").cast("int")).alias("_delayed"),
                      F.max(F.col("ship_date").isNull().cast("int")).alias("_unshipped"),
                      F.sum("lead_time_shipping").alias("_lead_sum"),
                      F.count("lead_time_shipping").alias("_lead_n")))
    return (per_order.groupBy("year_month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("_delayed"), F.lit(0)).cast("bigint").alias("delayed_orders"),
                 F.coalesce(F.sum("_unshipped"), F.lit(0)).cast("bigint").alias("unshipped_orders"),
                 F.sum("_lead_sum").alias("_lead_sum"), F.sum("_lead_n").alias("_lead_n"))
            .select("year_month", "orders", "delayed_orders",
                    ratio("delayed_orders", "orders").alias("delayed_share"),
                    "unshipped_orders",
                    F.try_divide(F.col("_lead_sum").cast("double"), F.col("_lead_n").cast("double"))
                    .alias("avg_lead_time_days"))
            .orderBy(F.col("year_month").asc_nulls_last()))


def discount_summary(lines: DataFrame) -> DataFrame:
    """Per non-NULL product name: lines, lines with a discount, gross, net,
    the amount given away (gross - net) and its share of gross (0 when
    gross is 0)."""
    return (lines.where(F.col("product_name").isNotNull())
            .groupBy("product_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("discount_applied")).alias("discounted_lines"),
                 empty_sum("gross_total", GROSS_TYPE).alias("gross"),
                 empty_sum("net_total", NET_TYPE).alias("net"))
            .withColumn("discount",
                        (F.col("gross").cast(EXACT_DIFF) - F.col("net").cast(EXACT_DIFF)).cast(NET_TYPE))
            .withColumn("discount_share", ratio("discount", "gross")))


def status_summary(lines: DataFrame) -> DataFrame:
    """Per decoded order status: distinct orders, items, gross and net,
    largest gross first."""
    return (lines.groupBy("status")
            .agg(F.countDistinct("pk_sales_order").alias("orders"),
                 empty_sum("order_quantity", "bigint").alias("quantity"),
                 empty_sum("gross_total", GROSS_TYPE).alias("gross"),
                 empty_sum("net_total", NET_TYPE).alias("net"))
            .orderBy(F.desc("gross"), F.asc_nulls_last("status")))


def promotion_return(fact: DataFrame, reasons: DataFrame) -> DataFrame:
    """Per month, for orders with a promotion reason and for the others:
    orders, gross, net, the discount given and the net earned per unit of it.

    ``reasons`` is the order-to-reason bridge; an order counts as promoted
    once, however many of its reasons speak of a promotion, so no fact row is
    multiplied. Rows without a net total add to neither sum."""
    promoted = (reasons.where(contains_ci("sales_reason_name", "promo") & F.col("pk_sales_order").isNotNull())
                .select(F.col("pk_sales_order").alias("_order")).distinct())
    known = F.col("gross_total").isNotNull() & F.col("net_total").isNotNull()
    totals = (fact.join(promoted, F.col("pk_sales_order") == F.col("_order"), "left")
              .groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"), F.col("_order").isNotNull().alias("promoted"))
              .agg(F.countDistinct("pk_sales_order").alias("orders"),
                   empty_sum(F.when(known, F.col("gross_total")), GROSS_TYPE).alias("gross"),
                   empty_sum(F.when(known, F.col("net_total")), NET_TYPE).alias("net")))
    given = (F.col("gross").cast(EXACT_DIFF) - F.col("net").cast(EXACT_DIFF)).cast(NET_TYPE)
    return (totals.withColumn("discount_given", given)
            .withColumn("net_per_discount", F.try_divide(F.col("net").cast("double"), F.col("discount_given").cast("double"))))


# Equivalent SQL (DuckDB dialect).
DELIVERY_PERFORMANCE_SQL = STAR_CTES + """
SELECT year_month, orders, delayed_orders,
       CASE WHEN orders = 0 THEN 0.0 ELSE CAST(delayed_orders AS DOUBLE) / orders END AS delayed_share,
       unshipped_orders, avg_lead_time_days
FROM (SELECT year_month, count(DISTINCT pk_sales_order) AS orders,
             count(DISTINCT CASE WHEN order_delayed THEN pk_sales_order END) AS delayed_orders,
             count(DISTINCT CASE WHEN ship_date IS NULL THEN pk_sales_order END) AS unshipped_orders,
             avg(lead_time_shipping) AS avg_lead_time_days
      FROM sales_lines GROUP BY year_month)
ORDER BY year_month ASC NULLS LAST"""

DISCOUNT_SUMMARY_SQL = STAR_CTES + """
SELECT product_name, lines, discounted_lines, gross, net, CAST(gross - net AS DECIMAL(38,8)) AS discount,
       CASE WHEN gross = 0 THEN 0.0 ELSE CAST(gross - net AS DOUBLE) / CAST(gross AS DOUBLE) END AS discount_share
FROM (SELECT product_name, count(*) AS lines, count(*) FILTER (WHERE discount_applied) AS discounted_lines,
             CAST(COALESCE(sum(gross_total), 0) AS DECIMAL(38,4)) AS gross,
             CAST(COALESCE(sum(net_total), 0) AS DECIMAL(38,8)) AS net
      FROM sales_lines WHERE product_name IS NOT NULL GROUP BY product_name)"""

STATUS_SUMMARY_SQL = STAR_CTES + """
SELECT status, count(DISTINCT pk_sales_order) AS orders,
       CAST(COALESCE(sum(order_quantity), 0) AS BIGINT) AS quantity,
       CAST(COALESCE(sum(gross_total), 0) AS DECIMAL(38,4)) AS gross,
       CAST(COALESCE(sum(net_total), 0) AS DECIMAL(38,8)) AS net
FROM sales_lines GROUP BY status ORDER BY gross DESC, status ASC NULLS LAST"""

PROMOTION_RETURN_SQL = STAR_CTES.rstrip() + """,
totals AS (
    SELECT strftime(order_date, '%Y-%m') AS year_month,
           pk_sales_order IN (SELECT pk_sales_order FROM dim_sales_reasons
                              WHERE lower(sales_reason_name) LIKE '%promo%' AND pk_sales_order IS NOT NULL) AS promoted,
           count(DISTINCT pk_sales_order) AS orders,
           CAST(COALESCE(sum(gross_total) FILTER (WHERE net_total IS NOT NULL), 0) AS DECIMAL(38,4)) AS gross,
           CAST(COALESCE(sum(net_total) FILTER (WHERE gross_total IS NOT NULL), 0) AS DECIMAL(38,8)) AS net
    FROM fct_sales_orders GROUP BY 1, 2)
SELECT *, CAST(gross - net AS DECIMAL(38,8)) AS discount_given,
       CAST(net AS DOUBLE) / nullif(CAST(gross - net AS DOUBLE), 0) AS net_per_discount
FROM totals"""
