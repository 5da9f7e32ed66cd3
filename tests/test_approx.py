"""Sketch-based distinct counts: exact for small sets, within 3% for large
ones, compared with exact counts over generated rows and the sample tables."""

from pyspark.sql import functions as F

from salesmart.operators import overview as O


def test_small_months_are_exact(spark):
    # One month per size from 1 to 300 distinct orders, each order on 1-3 lines.
    rows = spark.range(0, 300).select(F.col("id").alias("m")).withColumn(
        "k", F.explode(F.sequence(F.lit(0), F.col("m")))).withColumn(
        "rep", F.explode(F.sequence(F.lit(0), F.pmod(F.col("k"), F.lit(3)))))
    lines = rows.select(
        F.format_string("m%03d", "m").alias("year_month"),
        (F.col("m") * 100000 + F.col("k") * 7 + 3).alias("pk_sales_order"),
        F.lit(1).cast("bigint").alias("order_quantity"),
        F.lit(1).cast("decimal(38,4)").alias("gross_total"),
        F.lit(1).cast("decimal(38,8)").alias("net_total"))
    approx = {r["year_month"]: r["orders"] for r in O.approx_monthly_sales(lines).collect()}
    exact = {r["year_month"]: r["orders"] for r in O.monthly_sales(lines).collect()}
    assert all(approx[m] == exact[m] for m in exact if exact[m] <= 100)
    assert all(abs(approx[m] - exact[m]) <= 0.03 * exact[m] for m in exact)


def test_large_months_within_three_percent(spark):
    lines = spark.range(0, 600000).select(
        F.format_string("m%d", F.pmod("id", F.lit(3))).alias("year_month"),
        (F.col("id") * 2654435761 % 1000000007).alias("pk_sales_order"),
        F.lit(1).cast("bigint").alias("order_quantity"),
        F.lit(1).cast("decimal(38,4)").alias("gross_total"),
        F.lit(1).cast("decimal(38,8)").alias("net_total"))
    approx = {r["year_month"]: r["orders"] for r in O.approx_monthly_sales(lines).collect()}
    exact = {r["year_month"]: r["orders"] for r in O.monthly_sales(lines).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.03 * exact[m] for m in exact)


def test_distinct_customers_per_month(spark):
    headers = spark.range(0, 20000).select(
        F.expr("timestamp_ntz'2023-01-01 00:00:00' + make_interval(0, 0, 0, cast(id % 90 as int))")
        .alias("orderdate"),
        F.when(F.col("id") % 97 == 0, None).otherwise(F.pmod("id", F.lit(4000))).alias("customerid"))
    approx = {r[0]: r[1] for r in O.approx_monthly_distinct_customers(headers).collect()}
    exact = {r[0]: r[1] for r in headers.groupBy(F.date_format("orderdate", "yyyy-MM"))
             .agg(F.countDistinct("customerid")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.03 * exact[m] for m in exact)


def test_sketches_on_the_sample_tables(spark, sf01):
    from salesmart import jobs
    approx = {r["year_month"]: r for r in jobs.approx_monthly_sales(spark, sf01).collect()}
    exact = {r["year_month"]: r for r in jobs.monthly_sales(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for m, e in exact.items():
        a = approx[m]
        assert (a["net"], a["gross"], a["quantity"]) == (e["net"], e["gross"], e["quantity"])
        assert a["orders"] == e["orders"] if e["orders"] <= 100 else abs(a["orders"] - e["orders"]) <= 0.03 * e["orders"]
    headers = jobs.Sources(spark, sf01)["salesorderheader"]
    cust = {r[0]: r[1] for r in jobs.approx_monthly_distinct_customers(spark, sf01).collect()}
    truth = {r[0]: r[1] for r in headers.groupBy(F.date_format("orderdate", "yyyy-MM"))
             .agg(F.countDistinct("customerid")).collect()}
    assert cust.keys() == truth.keys()
    assert all(abs(cust[m] - truth[m]) <= 0.03 * truth[m] for m in truth)
