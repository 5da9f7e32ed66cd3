"""Reports read only the tables whose columns they show, so that nothing else is moved or sorted."""

import os

import pytest

from salesmart import jobs

ORDERS = {"salesorderheader", "salesorderdetail", "product"}
CUSTOMERS = {"customer_account", "person", "retail_store"}
PLACES = {"address", "stateprovince", "countryregion"}

READS = {
    "customer_concentration": ORDERS | CUSTOMERS,
    "filter_options": ORDERS | PLACES | {"creditcard", "salesorderheadersalesreason", "salesreason"},
    "card_type_distribution": ORDERS | {"creditcard"},
    "delivery_performance": ORDERS,
    "filtered_sales_kpis": ORDERS | PLACES | {"creditcard"},
    "sales_kpis": ORDERS,
    "status_summary": ORDERS,
    "filtered_geo_summary": ORDERS | PLACES | {"creditcard"},
    "geo_leaders": ORDERS | PLACES,
    "geo_summary": ORDERS | PLACES,
    "product_leaders": ORDERS,
    "product_summary": ORDERS,
    "customer_frequency": CUSTOMERS | {"salesorderheader"},
    "monthly_sales": ORDERS,
    "city_ranking": ORDERS | PLACES,
    "top_by_revenue": ORDERS | CUSTOMERS | PLACES,
    "filtered_customer_ranking": ORDERS | CUSTOMERS | PLACES | {"creditcard"},
    "region_product_ticket": ORDERS | PLACES,
    "top_region_product_tickets": ORDERS | PLACES,
}


@pytest.mark.parametrize("report", READS)
def test_report_reads_only_the_tables_it_needs(spark, sf001, report):
    files = getattr(jobs, report)(spark, sf001).inputFiles()
    assert {os.path.basename(f).removesuffix(".parquet") for f in files} == READS[report]


def test_orders_per_place_and_product_need_no_set_of_ids(spark, sf001, capsys):
    jobs.region_product_ticket(spark, sf001).explain(True)
    assert "count(distinct" not in capsys.readouterr().out.lower()
