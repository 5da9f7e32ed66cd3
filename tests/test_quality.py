"""Each check on clean data and with one planted fault at a time."""

from decimal import Decimal as D

from support import make_sources
from salesmart.operators import quality as Q
from salesmart.operators.star import SalesModel
from test_fixture import base_tables


def tables_of(model):
    def table(name):
        if name.startswith(("stg_", "dim_", "fct_")):
            return model.relation(name)
        return model.sources[name]
    return table


def build(spark, change=None):
    t = base_tables()
    if change:
        change(t)
    return SalesModel(make_sources(spark, t))


def test_clean_fixture_passes_structural_checks(spark):
    m = build(spark)
    t = tables_of(m)
    assert {(r[0], r[1]): r[2] for r in Q.check_not_null(t).collect()} == {
        (tb, c): 0 for tb, c in Q.NOT_NULL_USES}
    assert Q.check_unique(t).count() == 0
    assert Q.check_accepted_values(t).count() == 0
    assert Q.check_relationship(t).count() == 0


def test_null_product_id_fails_not_null_only(spark):
    m = build(spark, lambda t: t["product"].append(dict(productid=None, name="Bell")))
    t = tables_of(m)
    nulls = {(r[0], r[1]): r[2] for r in Q.check_not_null(t).collect()}
    assert nulls[("product", "productid")] == 1 and nulls[("dim_products", "pk_product")] == 1
    assert Q.check_unique(t).where("table_name = 'product'").count() == 0


def test_repeated_product_fails_unique(spark):
    m = build(spark, lambda t: t["product"].append(dict(t["product"][0])))
    rows = Q.check_unique(tables_of(m)).where("table_name = 'product'").collect()
    assert [(r["value"], r["occurrences"]) for r in rows] == [("1", 2)]


def test_unknown_status_fails_accepted_values(spark):
    def change(t):
        t["salesorderheader"][2]["status"] = 9
    m = build(spark, change)
    rows = Q.check_accepted_values(tables_of(m)).collect()
    assert [(r["table_name"], r["column_name"], r["value"], r["occurrences"]) for r in rows] == [
        ("salesorderheader", "status", "9", 1)]
    status = {r["pk_sales_order"]: r["status"] for r in m.staging("stg_sales_order_headers").collect()}
    assert status[12] == "Desconhecido"


def test_lower_case_person_type_fails(spark):
    def change(t):
        t["person"][0]["persontype"] = "in"
    rows = Q.check_accepted_values(tables_of(build(spark, change))).collect()
    assert [(r["value"], r["occurrences"]) for r in rows] == [("in", 1)]


def test_unknown_product_is_an_orphan_but_null_is_not(spark):
    def change(t):
        t["salesorderdetail"][4]["productid"] = 99
    rows = Q.check_relationship(tables_of(build(spark, change))).collect()
    assert [(r["table_name"], r["column_name"], r["value"], r["orphan_rows"]) for r in rows] == [
        ("fct_sales_orders", "fk_product", "99", 1)]


def test_unknown_reason_decodes_to_unknown(spark):
    m = build(spark, lambda t: t["salesorderheadersalesreason"].append(dict(salesorderid=12, salesreasonid=99)))
    row = m.mart("dim_sales_reasons").where("pk_sales_order = 12").collect()[0]
    assert (row["sales_reason_name"], row["reason_type"]) == ("Desconhecido", None)


def test_report_has_every_check_once(spark):
    m = build(spark)
    report = Q.quality_report(tables_of(m)).collect()
    assert len(report) == 53
    assert len({(r[0], r[1], r[2]) for r in report}) == 53
    failing = [(r[0], r[2]) for r in report if not r["passed"]]
    # The fixture's 2011 gross is not the audited total, so only the
    # reconciliation fails.
    assert failing == [("fct_sales_orders", "reconciliation")]
    assert Q.reconcile_gross_sales(m.mart("fct_sales_orders"), 2011, D("203.7035")).count() == 0
