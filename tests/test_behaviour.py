"""Products bought together, returning customers and what promotions bring in,
with results worked out by hand."""

import datetime as dt
from decimal import Decimal as D
from itertools import combinations

import pytest

from support import make_sources
from salesmart.operators.baskets import products_bought_together
from salesmart.operators.customers import customer_retention
from salesmart.operators.fulfilment import promotion_return
from salesmart.operators.star import SalesModel, named_lines
from test_fixture import base_tables


@pytest.fixture(scope="module")
def model(spark):
    tables = base_tables()
    tables["salesorderheadersalesreason"] += [dict(salesorderid=10, salesreasonid=2)] * 2
    return SalesModel(make_sources(spark, tables))


def test_pairs_of_the_fixture(model):
    """Order 10 holds Helmet and Tire, 11 Tire twice, 12 Helmet, 13 nothing."""
    rows = products_bought_together(named_lines(model.mart("fct_sales_orders"), model.mart("dim_products"))).collect()
    assert [tuple(r) for r in rows] == [("Helmet", "Tire", 1, 2, 2, 1 * 4 / (2 * 2))]


def test_named_lines_hold_the_orders_and_products_of_the_sales_lines(model):
    pair = ["pk_sales_order", "product_name"]
    named = named_lines(model.mart("fct_sales_orders"), model.mart("dim_products"))
    assert sorted(map(str, named.select(pair).distinct().collect())) == sorted(map(str, model.lines().select(pair).collect()))


def test_large_orders_lose_no_pair_in_chunks(spark):
    baskets = {1: range(150), 2: range(100, 140), 3: [7], 4: [7, 149], None: [1, 2]}
    lines = spark.createDataFrame([(o, f"p{p:03}") for o, ps in baskets.items() for p in ps] * 2 + [(5, None)], "pk_sales_order long, product_name string")
    expected = {}
    for order, products in baskets.items():
        for pair in combinations(products, 2) if order else ():
            expected[tuple(f"p{p:03}" for p in pair)] = expected.get(tuple(f"p{p:03}" for p in pair), 0) + 1
    for chunk in (16, 64):
        rows = products_bought_together(lines, chunk).collect()
        assert {(r.product_a, r.product_b): r.orders for r in rows} == expected and len(rows) == len(expected)
    assert {(r.product_a, r.product_b): r.lift for r in rows}["p007", "p149"] == pytest.approx(2 * 5 / (3 * 2))


def test_retention_by_cohort(spark):
    day = dt.date.fromisoformat
    orders = [(1, "2021-11-30"), (1, "2021-11-02"), (1, "2022-01-01"), (2, "2021-11-15"), (3, "2022-01-31"), (3, "2023-01-01"), (None, "2020-01-01")]
    rows = customer_retention(spark.createDataFrame([(c, day(d)) for c, d in orders * 2], "fk_customer long, order_date date")).collect()
    assert sorted(map(tuple, rows)) == [("2021-11", 0, 2, 2, 1.0), ("2021-11", 2, 1, 2, 0.5), ("2022-01", 0, 1, 1, 1.0), ("2022-01", 12, 1, 1, 1.0)]


def test_cohorts_add_up_to_all_customers(model):
    rows = customer_retention(model.mart("fct_sales_orders")).where("months_since = 0").collect()
    assert sum(r.customers for r in rows) == model.mart("fct_sales_orders").select("fk_customer").distinct().count()


def test_promotion_reasons_do_not_multiply_lines(model):
    """Order 10 has four reasons, three of them a promotion; it sold 103.7035 gross and 103.58017345 net."""
    rows = {(r.year_month, r.promoted): r for r in promotion_return(model.mart("fct_sales_orders"), model.mart("dim_sales_reasons")).collect()}
    may = rows["2011-05", True]
    assert (may.orders, may.gross, may.net, may.discount_given) == (1, D("103.7035"), D("103.58017345"), D("0.12332655"))
    assert may.net_per_discount == pytest.approx(103.58017345 / 0.12332655)
    june = rows["2011-06", False]
    assert (june.orders, june.gross, june.net, june.net_per_discount) == (1, D("50"), D("46"), 11.5)
    assert rows["2011-12", False].net_per_discount is None and rows["2012-01", False].gross == 0
    assert sum(r.gross for r in rows.values()) == D("203.7035") and len(rows) == 4
