"""Overview tab: headline indicators, the monthly trend and revenue per
dimension, plus the yearly totals the reconciliation compares against.

Every report computes all of its measures in one aggregation over its
input, so the expensive star join under ``sales_lines`` runs once per
report; group-bys drop NULL keys unless stated, and an empty sum is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import GROSS_TYPE, NET_TYPE, empty_sum, ratio, whole_days
from salesmart.operators.star import STAR_CTES
from salesmart.operators.topk import top_rows_per_group

# Dimension label -> sales_lines column, for revenue_by_dimension.
REVENUE_DIMENSIONS = {
    "product": "product_name",
    "customer": "customer_full_name",
    "city": "city",
    "state": "state_name",
    "country": "country_name",
}

# Precision of the distinct-count sketches: 2^16 registers give a relative
# standard error of about 0.4%, and small sets are counted exactly.
SKETCH_LG_K = 16


def _totals(orders_col=None):
    orders = orders_col if orders_col is not None else F.countDistinct("pk_sales_order")
    return [
        empty_sum("net_total", NET_TYPE).alias("net"),
        empty_sum("gross_total", GROSS_TYPE).alias("gross"),
        empty_sum("order_quantity", "bigint").alias("quantity"),
        orders.alias("orders"),
    ]


def sales_kpis(lines: DataFrame) -> DataFrame:
    """One row: distinct orders, items, gross, net, average net ticket per
    order (0 without orders) and the mean lead time over lines, truncated
    to whole days (NULL when no line has one)."""
    return lines.agg(
        F.countDistinct("pk_sales_order").alias("orders"),
        empty_sum("order_quantity", "bigint").alias("quantity"),
        empty_sum("gross_total", GROSS_TYPE).alias("gross"),
        empty_sum("net_total", NET_TYPE).alias("net"),
        F.avg("lead_time_shipping").alias("_lead"),
    ).select("orders", "quantity", "gross", "net",
             ratio("net", "orders").alias("avg_net_ticket"),
             whole_days("_lead").alias("avg_lead_time_days"))


def monthly_sales(lines: DataFrame) -> DataFrame:
    """Per 'yyyy-MM' month (NULL as its own group): net, gross, items and
    distinct orders, in month order with NULL last.  Empty months are
    absent."""
    return (lines.groupBy("year_month").agg(*_totals())
            .orderBy(F.col("year_month").asc_nulls_last()))


def approx_monthly_sales(lines: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``monthly_sales`` with the distinct order count estimated by an HLL
    sketch, so no shuffle by order id is needed; sums stay exact."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg("pk_sales_order", lg_k))
    return (lines.groupBy("year_month").agg(*_totals(est))
            .orderBy(F.col("year_month").asc_nulls_last()))


def approx_monthly_distinct_customers(headers: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct customer ids per month of the raw order date,
    straight from the order headers (repeated rows do not matter)."""
    return (headers.where(F.col("orderdate").isNotNull())
            .groupBy(F.date_format("orderdate", "yyyy-MM").alias("year_month"))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customerid", lg_k)), F.lit(0))
                 .cast("bigint").alias("customers"))
            .orderBy("year_month"))


def revenue_by_dimension(lines: DataFrame, dimensions: dict[str, str] = REVENUE_DIMENSIONS) -> DataFrame:
    """(dimension, value, gross) for every non-NULL value of each dimension,
    in one pass: rows are unpivoted, then partially aggregated before the
    shuffle."""
    pairs = ", ".join(f"'{label}', {col}" for label, col in dimensions.items())
    return (lines.selectExpr(f"stack({len(dimensions)}, {pairs}) AS (dimension, value)", "gross_total")
            .where(F.col("value").isNotNull())
            .groupBy("dimension", "value")
            .agg(empty_sum("gross_total", GROSS_TYPE).alias("gross")))


def revenue_by(lines: DataFrame, key: str) -> DataFrame:
    """(key, gross) for every non-NULL value of one column."""
    return (lines.where(F.col(key).isNotNull()).groupBy(key)
            .agg(empty_sum("gross_total", GROSS_TYPE).alias("gross")))


def top_by_revenue(revenue: DataFrame, n: int = 5, dimensions=("product", "customer", "city")) -> DataFrame:
    """The n values with the largest gross per dimension, ties by value."""
    ranked = top_rows_per_group(revenue.where(F.col("dimension").isin(list(dimensions))), n,
                                ["dimension"], [F.desc("gross"), F.asc("value")])
    return ranked.select("dimension", F.col("rank").cast("int"), "value", "gross")


def yearly_gross_sales(fact: DataFrame) -> DataFrame:
    """Per calendar year of order_date: exact gross and the fact row count
    (rows without a line included)."""
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy(F.year("order_date").alias("order_year"))
            .agg(empty_sum("gross_total", GROSS_TYPE).alias("gross_total"),
                 F.count(F.lit(1)).alias("fact_rows"))
            .orderBy("order_year"))


# Equivalent SQL (DuckDB dialect).
_TOTALS_SQL = """
       CAST(COALESCE(sum(net_total), 0) AS DECIMAL(38,8)) AS net,
       CAST(COALESCE(sum(gross_total), 0) AS DECIMAL(38,4)) AS gross,
       CAST(COALESCE(sum(order_quantity), 0) AS BIGINT) AS quantity,
       count(DISTINCT pk_sales_order) AS orders"""

SALES_KPIS_SQL = STAR_CTES + """
SELECT orders, quantity, gross, net,
       CASE WHEN orders = 0 THEN 0.0 ELSE CAST(net AS DOUBLE) / orders END AS avg_net_ticket,
       CAST(trunc(lead) AS BIGINT) AS avg_lead_time_days
FROM (SELECT count(DISTINCT pk_sales_order) AS orders,
             CAST(COALESCE(sum(order_quantity), 0) AS BIGINT) AS quantity,
             CAST(COALESCE(sum(gross_total), 0) AS DECIMAL(38,4)) AS gross,
             CAST(COALESCE(sum(net_total), 0) AS DECIMAL(38,8)) AS net,
             avg(lead_time_shipping) AS lead
      FROM sales_lines)"""

MONTHLY_SALES_SQL = STAR_CTES + f"""
SELECT year_month, {_TOTALS_SQL}
FROM sales_lines GROUP BY year_month ORDER BY year_month ASC NULLS LAST"""

REVENUE_BY_DIMENSION_SQL = STAR_CTES + """
SELECT dimension, value, CAST(COALESCE(sum(gross_total), 0) AS DECIMAL(38,4)) AS gross
FROM (SELECT 'product' AS dimension, product_name AS value, gross_total FROM sales_lines
      UNION ALL SELECT 'customer', customer_full_name, gross_total FROM sales_lines
      UNION ALL SELECT 'city', city, gross_total FROM sales_lines
      UNION ALL SELECT 'state', state_name, gross_total FROM sales_lines
      UNION ALL SELECT 'country', country_name, gross_total FROM sales_lines)
WHERE value IS NOT NULL GROUP BY dimension, value"""

TOP_BY_REVENUE_SQL = STAR_CTES + """
SELECT dimension, CAST(rank AS INTEGER) AS rank, value, gross FROM (
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY gross DESC, value ASC) AS rank
    FROM (""" + REVENUE_BY_DIMENSION_SQL[len(STAR_CTES):] + """)
    WHERE dimension IN ('product', 'customer', 'city'))
WHERE rank <= 5"""

YEARLY_GROSS_SALES_SQL = STAR_CTES + """
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(COALESCE(sum(gross_total), 0) AS DECIMAL(38,4)) AS gross_total, count(*) AS fact_rows
FROM fct_sales_orders WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1"""
