"""Customers tab: concentration, frequency, card and reason mixes, the
per-customer summary and the top-customer ranking.

Customers are grouped by display name, so namesakes merge.  Shares that
need both a top-n and a grand total take both from one per-customer
aggregate: Spark reuses that aggregate's shuffle for the two branches, and
the top-n side is limited before the final one-row combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import GROSS_TYPE, empty_sum, labels, ratio
from salesmart.operators.star import STAR_CTES
from salesmart.operators.topk import top_rows


def top_share(per_key: DataFrame, key: str, n: int) -> DataFrame:
    """From (key, gross) rows, NULL key allowed: one row with the best key
    and its gross, the gross of the n best keys and the total gross over all
    rows.  Only the n best rows and one total per task meet at the end.  The
    NULL key is sorted last and dropped after the limit: a filter before it
    would reach into ``per_key``, which would then be computed twice."""
    best = (per_key.orderBy(F.col(key).isNull(), F.desc("gross"), F.asc(key)).limit(n)
            .where(F.col(key).isNotNull())
            .select(F.lit(True).alias("_top"), key, "gross"))
    total = per_key.select(F.lit(False).alias("_top"), F.lit(None).cast("string").alias(key), "gross")
    both = best.unionByName(total)
    return both.agg(
        F.min(F.when(F.col("_top"), F.struct((-F.col("gross")).alias("neg"), F.col(key).alias("key"))))
        .alias("_best"),
        empty_sum(F.when(F.col("_top"), F.col("gross")), GROSS_TYPE).alias("top_gross"),
        empty_sum(F.when(~F.col("_top"), F.col("gross")), GROSS_TYPE).alias("total_gross"),
    )


def customer_concentration(lines: DataFrame, n: int = 10) -> DataFrame:
    """Best customer and their gross ('-' and 0 if none), the gross of the
    n best customers, and that as a percentage of all gross (unnamed rows
    included; 0 when the total is 0)."""
    per = lines.groupBy("customer_full_name").agg(empty_sum("gross_total", GROSS_TYPE).alias("gross"))
    s = top_share(per, "customer_full_name", n)
    return s.select(
        F.coalesce(F.col("_best.key"), F.lit(labels.NO_VALUE)).alias("top_customer"),
        F.coalesce(-F.col("_best.neg"), F.lit(0).cast(GROSS_TYPE)).cast(GROSS_TYPE).alias("top_customer_gross"),
        F.col("top_gross").alias("top10_gross"),
        ratio(F.col("top_gross").cast("double") * F.lit(100.0), "total_gross").alias("top_pct"),
    )


def customer_frequency(lines: DataFrame) -> DataFrame:
    """Distinct named customers, all distinct orders per named customer (0
    without names) and a customer total that counts NULL as one more."""
    return lines.agg(
        F.countDistinct("customer_full_name").alias("named_customers"),
        F.countDistinct("pk_sales_order").alias("_orders"),
        F.max(F.col("customer_full_name").isNull().cast("bigint")).alias("_unnamed"),
    ).select(
        "named_customers",
        ratio("_orders", "named_customers").alias("orders_per_customer"),
        (F.col("named_customers") + F.coalesce(F.col("_unnamed"), F.lit(0))).cast("bigint")
        .alias("customer_total"),
    )


def card_type_distribution(lines: DataFrame) -> DataFrame:
    """Rows per card type, lines without a card as 'Outro', largest first."""
    return (lines.groupBy(F.coalesce(F.col("card_type"), F.lit(labels.NO_CARD)).alias("card_type"))
            .agg(F.count(F.lit(1)).alias("lines"))
            .orderBy(F.desc("lines"), F.asc("card_type")))


def reason_distribution(wide: DataFrame) -> DataFrame:
    """Rows per non-NULL reason name on line-and-reason rows, largest first."""
    return (wide.where(F.col("sales_reason_name").isNotNull())
            .groupBy("sales_reason_name").agg(F.count(F.lit(1)).alias("occurrences"))
            .orderBy(F.desc("occurrences"), F.asc("sales_reason_name")))


def _per_customer(df: DataFrame) -> DataFrame:
    return (df.where(F.col("customer_full_name").isNotNull())
            .groupBy("customer_full_name")
            .agg(empty_sum("gross_total", GROSS_TYPE).alias("gross"),
                 F.countDistinct("pk_sales_order").alias("orders"),
                 empty_sum("order_quantity", "bigint").alias("quantity"),
                 F.max("order_date").alias("last_order_date"))
            .withColumn("avg_gross_ticket", ratio("gross", "orders")))


def customer_summary(wide: DataFrame) -> DataFrame:
    """Per customer name over line-and-reason rows (a line with k reasons
    counts k times): gross, orders, items, last order date and average
    gross ticket."""
    return _per_customer(wide).select("customer_full_name", "gross", "orders", "quantity",
                                      "last_order_date", "avg_gross_ticket")


def customer_ranking(lines: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the largest gross over deduplicated lines,
    ranked 1..n, ties by name."""
    ranked = top_rows(_per_customer(lines), n, [F.desc("gross"), F.asc("customer_full_name")])
    return ranked.select(F.col("rank").cast("int"), "customer_full_name", "gross", "orders",
                         "avg_gross_ticket", "last_order_date")


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: how many of those
    customers ordered, and their share of the cohort.

    ``orders`` needs fk_customer and order_date, at any grain. A customer's
    months are gathered in one shuffle, after each task has reduced them to
    distinct ones; months without orders have no row."""
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    months = (orders.where(F.col("fk_customer").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("fk_customer").agg(F.collect_set(month).alias("months"))
              .select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")))
    counts = months.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    # One row a month pair is left, so a window over each cohort is small.
    first = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    label = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return (counts.withColumn("cohort_size", first)
            .select(label.alias("cohort_month"), F.col("months_since").cast("int"), "customers", "cohort_size",
                    ratio("customers", "cohort_size").alias("retention")))


# Equivalent SQL (DuckDB dialect).
CUSTOMER_CONCENTRATION_SQL = STAR_CTES + """
, per AS (SELECT customer_full_name, CAST(COALESCE(sum(gross_total), 0) AS DECIMAL(38,4)) AS gross
          FROM sales_lines GROUP BY customer_full_name),
top AS (SELECT * FROM per WHERE customer_full_name IS NOT NULL
        ORDER BY gross DESC, customer_full_name ASC LIMIT 10)
SELECT COALESCE((SELECT customer_full_name FROM top ORDER BY gross DESC, customer_full_name LIMIT 1), '-')
           AS top_customer,
       CAST(COALESCE((SELECT max(gross) FROM top), 0) AS DECIMAL(38,4)) AS top_customer_gross,
       CAST(COALESCE((SELECT sum(gross) FROM top), 0) AS DECIMAL(38,4)) AS top10_gross,
       CASE WHEN COALESCE((SELECT sum(gross) FROM per), 0) = 0 THEN 0.0
            ELSE CAST(COALESCE((SELECT sum(gross) FROM top), 0) AS DOUBLE) * 100.0
                 / CAST((SELECT sum(gross) FROM per) AS DOUBLE) END AS top_pct"""

CUSTOMER_FREQUENCY_SQL = STAR_CTES + """
SELECT named AS named_customers,
       CASE WHEN named = 0 THEN 0.0 ELSE CAST(orders AS DOUBLE) / named END AS orders_per_customer,
       CAST(named + unnamed AS BIGINT) AS customer_total
FROM (SELECT count(DISTINCT customer_full_name) AS named, count(DISTINCT pk_sales_order) AS orders,
             COALESCE(max(CASE WHEN customer_full_name IS NULL THEN 1 ELSE 0 END), 0) AS unnamed
      FROM sales_lines)"""

CARD_TYPE_DISTRIBUTION_SQL = STAR_CTES + """
SELECT COALESCE(card_type, 'Outro') AS card_type, count(*) AS lines
FROM sales_lines GROUP BY 1 ORDER BY lines DESC, card_type ASC"""

REASON_DISTRIBUTION_SQL = STAR_CTES + """
SELECT sales_reason_name, count(*) AS occurrences FROM sales_wide
WHERE sales_reason_name IS NOT NULL GROUP BY 1 ORDER BY occurrences DESC, sales_reason_name ASC"""

_PER_CUSTOMER_SQL = """
SELECT customer_full_name, CAST(COALESCE(sum(gross_total), 0) AS DECIMAL(38,4)) AS gross,
       count(DISTINCT pk_sales_order) AS orders, CAST(COALESCE(sum(order_quantity), 0) AS BIGINT) AS quantity,
       max(order_date) AS last_order_date,
       CAST(COALESCE(sum(gross_total), 0) AS DOUBLE) / count(DISTINCT pk_sales_order) AS avg_gross_ticket
FROM {frame} WHERE customer_full_name IS NOT NULL GROUP BY customer_full_name"""

CUSTOMER_SUMMARY_SQL = STAR_CTES + _PER_CUSTOMER_SQL.format(frame="sales_wide")

CUSTOMER_RANKING_SQL = STAR_CTES + """
SELECT CAST(row_number() OVER (ORDER BY gross DESC, customer_full_name ASC) AS INTEGER) AS rank,
       customer_full_name, gross, orders, avg_gross_ticket, last_order_date
FROM (""" + _PER_CUSTOMER_SQL.format(frame="sales_lines") + """)
ORDER BY gross DESC, customer_full_name ASC LIMIT 10"""

CUSTOMER_RETENTION_SQL = STAR_CTES.rstrip() + """,
months AS (SELECT DISTINCT fk_customer, date_trunc('month', order_date) AS month FROM fct_sales_orders WHERE fk_customer IS NOT NULL),
cohorts AS (SELECT fk_customer, month, min(month) OVER (PARTITION BY fk_customer) AS cohort FROM months)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS customers, s.n AS cohort_size, count(*) / CAST(s.n AS DOUBLE) AS retention
FROM cohorts JOIN (SELECT cohort, count(DISTINCT fk_customer) AS n FROM cohorts GROUP BY 1) s USING (cohort)
GROUP BY cohort, month, s.n"""
