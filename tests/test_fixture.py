"""The whole pipeline on a hand-sized set of raw tables whose results were
worked out by hand: two states sharing a city name, namesake customers, a
store-only customer, two products sharing a name, an order with two
reasons, an order without a card and an order without lines."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from support import make_sources
from salesmart.operators import customers as C
from salesmart.operators import filters as FL
from salesmart.operators import geography as G
from salesmart.operators import overview as O
from salesmart.operators import products as P
from salesmart.operators import quality as Q
from salesmart.operators.star import SalesModel, sales_lines


def ts(s):
    return dt.datetime.fromisoformat(s)


def base_tables():
    # Every row here is made up for the test: names, places, the card
    # number (a well-known dummy pattern) and all amounts.
    mod = ts("2011-01-01 00:00:00")
    return {
        "countryregion": [dict(countryregioncode="US", name="United States", modifieddate=mod)],
        "stateprovince": [
            dict(stateprovinceid=1, countryregioncode="US", name="Oregon", stateprovincecode="OR",
                 territoryid=1, isonlystateprovinceflag=False, modifieddate=mod),
            dict(stateprovinceid=2, countryregioncode="US", name="Maine", stateprovincecode="ME",
                 territoryid=1, isonlystateprovinceflag=None, modifieddate=mod),
        ],
        "address": [
            dict(addressid=1, stateprovinceid=1, city="Portland", addressline1="1 A St", modifieddate=mod),
            dict(addressid=2, stateprovinceid=2, city="Portland", addressline1="2 B St", modifieddate=mod),
            dict(addressid=3, stateprovinceid=1, city="Salem", addressline1="3 C St", modifieddate=mod),
        ],
        "person": [
            dict(businessentityid=1, persontype="IN", firstname="Ana", middlename=None, lastname="Lima"),
            dict(businessentityid=2, persontype="IN", firstname="Ana", middlename=None, lastname="Lima"),
            dict(businessentityid=3, persontype="SC", firstname="Rui", middlename="B", lastname="Melo"),
        ],
        "retail_store": [dict(businessentityid=9, name="Bike Hub", modifieddate=mod)],
        "customer_account": [
            dict(customerid=1, personid=1, storeid=None),
            dict(customerid=2, personid=2, storeid=None),
            dict(customerid=3, personid=3, storeid=9),
            dict(customerid=4, personid=None, storeid=9),
        ],
        "creditcard": [dict(creditcardid=1, cardtype="Gold", cardnumber=D("4111000011112222"),
                            expmonth=D(12), expyear=D(2030), modifieddate="2011-01-01")],
        "product": [
            dict(productid=1, name="Helmet", makeflag=True, finishedgoodsflag=True, listprice=D("60.005")),
            dict(productid=2, name="Tire", makeflag=False, finishedgoodsflag=True, listprice=D("12.3449")),
            dict(productid=3, name="Tire", makeflag=False, finishedgoodsflag=True, listprice=D("12.5")),
        ],
        "salesreason": [
            dict(salesreasonid=1, name="Price", reasontype="Other", modifieddate=mod),
            dict(salesreasonid=2, name="On Promotion", reasontype="Promotion", modifieddate=mod),
            dict(salesreasonid=3, name="Demo Event", reasontype="Marketing", modifieddate=mod),
        ],
        "salesorderheadersalesreason": [
            dict(salesorderid=10, salesreasonid=1, modifieddate=mod),
            dict(salesorderid=10, salesreasonid=2, modifieddate=mod),
            dict(salesorderid=11, salesreasonid=3, modifieddate=mod),
        ],
        "salesorderheader": [
            dict(salesorderid=10, customerid=1, shiptoaddressid=1, creditcardid=1, orderdate=ts("2011-05-31"),
                 duedate=ts("2011-06-12"), shipdate=ts("2011-06-07"), status=5, revisionnumber=1,
                 modifieddate=ts("2011-06-07")),
            dict(salesorderid=11, customerid=2, shiptoaddressid=2, creditcardid=None, orderdate=ts("2011-06-01"),
                 duedate=ts("2011-06-13"), shipdate=ts("2011-06-15"), status=5, revisionnumber=1,
                 modifieddate=ts("2011-06-15")),
            dict(salesorderid=12, customerid=4, shiptoaddressid=3, creditcardid=1, orderdate=ts("2011-12-31"),
                 duedate=ts("2012-01-12"), shipdate=None, status=1, revisionnumber=1,
                 modifieddate=ts("2011-12-31")),
            dict(salesorderid=13, customerid=3, shiptoaddressid=3, creditcardid=1, orderdate=ts("2012-01-01"),
                 duedate=ts("2012-01-13"), shipdate=ts("2012-01-04"), status=6, revisionnumber=1,
                 modifieddate=ts("2012-01-04")),
        ],
        "salesorderdetail": [
            dict(salesorderdetailid=1, salesorderid=10, productid=1, orderqty=2, unitprice=D("50"),
                 unitpricediscount=D("0"), modifieddate=ts("2011-05-31")),
            dict(salesorderdetailid=2, salesorderid=10, productid=2, orderqty=3, unitprice=D("1.2345"),
                 unitpricediscount=D("0.0333"), modifieddate=ts("2011-05-31")),
            dict(salesorderdetailid=3, salesorderid=11, productid=2, orderqty=1, unitprice=D("10"),
                 unitpricediscount=D("0"), modifieddate=ts("2011-06-01")),
            dict(salesorderdetailid=4, salesorderid=11, productid=3, orderqty=4, unitprice=D("10"),
                 unitpricediscount=D("0.1"), modifieddate=ts("2011-06-01")),
            dict(salesorderdetailid=5, salesorderid=12, productid=1, orderqty=1, unitprice=D("50"),
                 unitpricediscount=D("0"), modifieddate=ts("2011-12-31")),
        ],
    }


@pytest.fixture(scope="module")
def model(spark):
    return SalesModel(make_sources(spark, base_tables()))


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_fact_grain_and_measures(model):
    fact = model.mart("fct_sales_orders")
    assert fact.count() == 6
    assert one(fact.agg(F.sum("gross_total")))[0] == D("203.7035")
    net = {r["unit_price"]: r["net_total"] for r in fact.where("pk_sales_order = 10").collect()}
    assert net[D("1.2345")] == D("3.58017345")
    assert [r[0] for r in fact.where("order_delayed").select("pk_sales_order").distinct().collect()] == [11]
    no_lines = one(fact.where("pk_sales_order = 13"))
    assert no_lines["discount_applied"] is None and no_lines["gross_total"] is None
    assert dict(fact.dtypes)["net_total"] == "decimal(38,8)"


def test_wide_repeats_lines_per_reason(model):
    wide = model.wide()
    assert wide.count() == 8
    assert one(wide.agg(F.sum("gross_total")))[0] == D("307.4070")


def test_lines_keep_first_row_per_order_and_name(model):
    lines = model.lines()
    assert lines.count() == 5
    assert one(lines.where("pk_sales_order = 10 AND product_name = 'Helmet'"))["sales_reason_name"] == "Preço"
    assert one(lines.where("pk_sales_order = 11"))["fk_product"] == 2
    assert {r[0] for r in lines.select("year_month").collect()} == {"2011-05", "2011-06", "2011-12", "2012-01"}
    again = sales_lines(lines)
    assert sorted(again.collect()) == sorted(lines.collect())


def test_staging_labels_and_names(model):
    people = {r["pk_business_entity"]: r for r in model.staging("stg_people").collect()}
    assert people[1]["full_name"] == "Ana  Lima"
    assert people[3]["person_type"] == "Contato da loja"
    products = {r["pk_product"]: r["list_price"] for r in model.staging("stg_products").collect()}
    assert products[1] == D("60.01") and products[2] == D("12.34") and products[3] == D("12.50")
    flags = {r["pk_state_province"]: r["is_only_state_province_flag"]
             for r in model.staging("stg_state_provinces").collect()}
    assert flags == {1: "false", 2: None}
    reasons = {r["pk_sales_reason"]: r["sales_reason_name"] for r in model.staging("stg_sales_reasons").collect()}
    assert reasons == {1: "Preço", 2: "Promoção", 3: "Desconhecido"}
    card = one(model.staging("stg_credit_cards"))
    assert card["card_number"] == "4111000011112222" and card["expiration_year"] == 2030
    dates = one(model.mart("dim_dates").where("order_date = '2011-05-31'"))
    assert (dates["order_month"], dates["year_month"], dates["order_day"]) == ("May", "May2011", 31)


def test_dim_customers_keeps_store_only_customer(model):
    cust = {r["pk_customer"]: r for r in model.mart("dim_customers").collect()}
    assert cust[4]["customer_full_name"] is None and cust[4]["store_name"] == "Bike Hub"


def test_filters(model):
    lines, wide = model.lines(), model.wide()
    promo = FL.FilterState(reasons=("Promoção",))
    assert FL.filter_sales(lines, promo).count() == 0
    assert FL.filter_sales(wide, promo).count() == 2
    assert FL.filter_sales(lines, FL.FilterState(card_types=(None,))).count() == 1
    assert FL.filter_date_range(lines, "2011-06-01", "2011-12-31").count() == 2
    assert FL.filter_date_range(lines, "2011-06-01", None).count() == 5
    totals = {r["frame"]: r for r in FL.reason_filter_totals(lines, wide).collect()}
    assert totals["lines"]["matched_rows"] == 0 and totals["lines"]["gross"] == D("0")
    assert totals["wide"]["matched_rows"] == 2 and totals["wide"]["orders"] == 1


def test_filter_options(model):
    opts = FL.filter_options(model.lines()).collect()
    by = {}
    for r in opts:
        by.setdefault(r["field"], set()).add(r["value"])
    assert by["min_order_date"] == {"2011-05-31"} and by["max_order_date"] == {"2012-01-01"}
    assert by["card_type"] == {"Gold", None}
    assert by["product_name"] == {"Helmet", "Tire", None}


def test_kpis(model):
    k = one(O.sales_kpis(model.lines()))
    assert (k["orders"], k["quantity"], k["gross"], k["net"]) == (4, 7, D("163.7035"), D("163.58017345"))
    assert k["avg_lead_time_days"] == 7
    assert k["avg_net_ticket"] == pytest.approx(163.58017345 / 4)


def test_monthly_adds_up_to_kpis(model):
    months = O.monthly_sales(model.lines()).collect()
    assert [m["year_month"] for m in months] == ["2011-05", "2011-06", "2011-12", "2012-01"]
    assert sum(m["gross"] for m in months) == D("163.7035")


def test_revenue_by_dimension(model):
    rev = {(r["dimension"], r["value"]): r["gross"] for r in O.revenue_by_dimension(model.lines()).collect()}
    assert rev[("product", "Helmet")] == D("150") and rev[("product", "Tire")] == D("13.7035")
    assert rev[("customer", "Ana  Lima")] == D("113.7035") and rev[("customer", "Rui B Melo")] == D("0")
    assert not any(v is None for _, v in rev)
    top = O.top_by_revenue(O.revenue_by_dimension(model.lines())).where("dimension = 'city'").collect()
    assert [(r["rank"], r["value"]) for r in sorted(top, key=lambda r: r["rank"])] == [(1, "Portland"), (2, "Salem")]


def test_customer_reports(model):
    lines, wide = model.lines(), model.wide()
    conc = one(C.customer_concentration(lines))
    assert conc["top_customer"] == "Ana  Lima" and conc["top_customer_gross"] == D("113.7035")
    assert conc["top_pct"] == pytest.approx(100 * 113.7035 / 163.7035)
    freq = one(C.customer_frequency(lines))
    assert (freq["named_customers"], freq["customer_total"], freq["orders_per_customer"]) == (2, 3, 2.0)
    cards = [(r["card_type"], r["lines"]) for r in C.card_type_distribution(lines).collect()]
    assert cards == [("Gold", 4), ("Outro", 1)]
    reasons = [(r[0], r[1]) for r in C.reason_distribution(wide).collect()]
    assert reasons == [("Desconhecido", 2), ("Preço", 2), ("Promoção", 2)]
    ana = one(C.customer_summary(wide).where("customer_full_name = 'Ana  Lima'"))
    assert (ana["gross"], ana["orders"], ana["quantity"]) == (D("257.4070"), 2, 15)
    ranking = C.customer_ranking(lines).collect()
    assert [(r["rank"], r["customer_full_name"]) for r in ranking] == [(1, "Ana  Lima"), (2, "Rui B Melo")]


def test_product_reports(model):
    lines, wide = model.lines(), model.wide()
    promo = FL.promotion_rows(wide)
    top = [(r["product_name"], r["quantity"]) for r in P.top_promoted_products(promo).collect()]
    assert top == [("Tire", 3), ("Helmet", 2)]
    assert tuple(one(P.promotion_leader(promo))) == ("Tire", 3)
    leaders = {r["measure"]: (r["product_name"], r["value"]) for r in
               P.product_leaders(P.product_summary(lines)).collect()}
    assert leaders["gross"] == ("Helmet", 150.0)
    assert leaders["quantity"] == ("Tire", 4.0)
    mix = {(r[0], r[1]): r[2] for r in P.product_card_mix(P.top_product_rows(wide)).collect()}
    assert mix == {("Helmet", "Gold"): 5, ("Tire", "Gold"): 6}


def test_empty_inputs_give_fallbacks(model):
    empty = model.lines().limit(0)
    assert tuple(one(P.promotion_leader(empty))) == ("-", 0)
    leaders = P.product_leaders(P.product_summary(empty)).collect()
    assert {(r["product_name"], r["value"]) for r in leaders} == {("-", 0.0)}
    conc = one(C.customer_concentration(empty))
    assert (conc["top_customer"], conc["top_pct"]) == ("-", 0.0)
    geo = G.geo_leaders(G.geo_summary(empty)).collect()
    assert {(r["level"], r["place"], r["gross"]) for r in geo} == {
        ("city", "-", D(0)), ("state", "-", D(0)), ("country", "-", D(0))}
    k = one(O.sales_kpis(empty))
    assert (k["orders"], k["avg_net_ticket"], k["avg_lead_time_days"]) == (0, 0.0, None)


def test_geography(model):
    lines = model.lines()
    summary = G.geo_summary(lines)
    leaders = {r["level"]: (r["place"], r["gross"]) for r in G.geo_leaders(summary).collect()}
    assert leaders["city"] == ("Portland", D("113.7035"))
    assert one(G.city_concentration(summary))["top_share"] == 1.0
    ranking = [(r["rank"], r["city"], r["state_name"], r["gross"]) for r in G.city_ranking(lines).collect()]
    assert ranking == [(1, "Portland", "Oregon", D("103.7035")), (2, "Salem", "Oregon", D("50")),
                       (3, "Portland", "Maine", D("10"))]


def test_geo_points_and_coordinates(model, spark):
    geo = spark.createDataFrame(
        [("Portland", "Oregon", "United States", 45.5, -122.6),
         ("Portland", "Maine", "United States", 43.6, -70.2),
         ("Portland", "Maine", "United States", 44.0, -70.0)],
        "city string, state_name string, country_name string, latitude double, longitude double")
    pts = {(r["level"], r["place"]): (r["latitude"], r["longitude"]) for r in
           G.geo_points(model.lines(), geo).collect()}
    # Salem is missing from the lookup; a country takes its first city's place.
    assert pts == {("city", "Portland"): (43.6, -70.2), ("state", "Oregon"): (45.5, -122.6),
                   ("state", "Maine"): (43.6, -70.2), ("country", "United States"): (43.6, -70.2)}
    lines = model.lines()
    out = G.attach_coordinates(lines, geo)
    assert out.count() == lines.count()
    salem = out.where("city = 'Salem'").collect()
    assert salem and all(r["latitude"] is None for r in salem)


def test_midnight_rule_for_date_labels(spark):
    tables = base_tables()
    tables["salesorderheader"][0]["orderdate"] = ts("2011-05-31 10:30:00")
    m = SalesModel(make_sources(spark, tables))
    assert m.wide().count() == 8
    assert {r[0] for r in m.wide().where("pk_sales_order = 10").select("year_month").collect()} == {None}


def test_reconciliation(model, spark):
    fact = model.mart("fct_sales_orders")
    # The fixture's 2011 gross is 203.7035; audited totals are in cents.
    assert Q.reconcile_gross_sales(fact, 2011, D("203.71")).count() == 0
    row = one(Q.reconcile_gross_sales(fact, 2011, D("203.72")))
    assert (row["year"], row["total"], row["expected"], row["difference"]) == (
        2011, D("203.7035"), D("203.72"), D("-0.0165"))
    missing = one(Q.reconcile_gross_sales(fact, 2010, D("100")))
    assert missing["total"] == D("0")
    edge = spark.createDataFrame([(dt.date(2011, 3, 1), D("100.0100"))], "order_date date, gross_total decimal(38,4)")
    assert Q.reconcile_gross_sales(edge, 2011, D("100.00")).count() == 0
    assert Q.reconcile_gross_sales(edge, 2011, D("99.99")).count() == 1
