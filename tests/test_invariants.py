"""Invariants: results do not depend on how the input is partitioned, and
money arithmetic is exact."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from support import rows_of
from salesmart.functions import gross_total, net_total
from salesmart.operators import overview as O
from salesmart.operators.star import SalesModel, sales_lines
from salesmart.sources import RAW_SCHEMAS, Sources


def test_repartitioning_changes_nothing(spark, sf001):
    plain = Sources(spark, sf001)
    shuffled = Sources(spark, None, {n: plain[n].repartition(7).sortWithinPartitions(F.rand(3))
                                     for n in RAW_SCHEMAS})
    a, b = SalesModel(plain), SalesModel(shuffled)
    assert rows_of(a.lines()) == rows_of(b.lines())
    assert rows_of(O.monthly_sales(a.lines())) == rows_of(O.monthly_sales(b.lines()))


def test_monthly_gross_adds_up_to_kpis(spark, sf001):
    lines = SalesModel(Sources(spark, sf001)).lines()
    months = O.monthly_sales(lines).agg(F.sum("gross"), F.sum("quantity")).first()
    kpi = O.sales_kpis(lines).first()
    assert (months[0], months[1]) == (kpi["gross"], kpi["quantity"])


def test_money_is_exact(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(2000):
        qty = rng.choice([-1, 0, 1, 2, 3, 17, 250, 10**6])
        price = Decimal(rng.randint(0, 10**9)) / Decimal(10**4)
        discount = rng.choice([None, Decimal(0), Decimal(rng.randint(0, 10**4)) / Decimal(10**4)])
        rows.append((qty, price, discount))
    rows.append((3, Decimal("1.2345"), Decimal("0.0333")))
    df = spark.createDataFrame(rows, "q bigint, p decimal(18,4), d decimal(18,4)")
    got = df.select("q", "p", "d", gross_total("q", "p").alias("g"), net_total("q", "p", "d").alias("n")).collect()
    for r in got:
        gross = Decimal(r["q"]) * r["p"]
        assert r["g"] == gross.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        if r["d"] is None:
            assert r["n"] is None
        else:
            assert r["n"] == (gross * (1 - r["d"])).quantize(Decimal("0.00000001"))
    assert [r["n"] for r in got if r["p"] == Decimal("1.2345") and r["q"] == 3][-1] == Decimal("3.58017345")


def test_stored_and_staged_stars_agree(spark, data_root):
    import os

    from salesmart.operators.star import sales_wide
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_root, folder)
        if not os.path.isdir(path):
            continue
        m = SalesModel(Sources(spark, path))
        args = [m.mart(n) for n in ("fct_sales_orders", "dim_products", "dim_credit_cards", "dim_sales_reasons",
                                    "dim_customers", "dim_addresses", "dim_dates")]
        assert rows_of(sales_wide(*args)) == rows_of(m.wide())


def test_dedup_reuses_the_order_partitioning(spark, sf001, capsys):
    """With sort-merge joins forced, the lines are shuffled by order id for
    the reason and line joins, and the deduplication window adds no
    exchange of its own."""
    import re

    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        SalesModel(Sources(spark, sf001)).lines().explain()
        plan = capsys.readouterr().out
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert re.search(r"Exchange hashpartitioning\(pk_sales_order#\d+L?, \d+\)", plan)
    assert not re.search(r"Exchange hashpartitioning\(pk_sales_order#\d+L?, product_name", plan)
    assert "WindowGroupLimit" in plan


def test_sales_lines_keep_the_first_of_repeated_rows(spark, sf001):
    """Headers, lines, reasons and dimension rows that repeat with other values, made up for the test."""
    plain = Sources(spark, sf001)
    tables = {n: plain[n] for n in RAW_SCHEMAS}
    other = {"salesorderheader": ("customerid", "NULL"), "salesorderdetail": ("orderqty", "orderqty - 1"),
             "salesorderheadersalesreason": ("salesreasonid", "salesreasonid + 1"), "person": ("firstname", "'Aa'"),
             "address": ("city", "NULL"), "creditcard": ("cardtype", "NULL")}
    for name, (column, value) in other.items():
        df = tables[name]
        tables[name] = df.unionByName(df.withColumn(column, F.expr(f"CAST({value} AS {dict(df.dtypes)[column]})")))
    model = SalesModel(Sources(spark, None, tables))
    assert rows_of(model.lines()) == rows_of(sales_lines(model.wide()))
