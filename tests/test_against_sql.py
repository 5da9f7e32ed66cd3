"""Every report against equivalent SQL, run by DuckDB over the same
raw tables at the smallest scale."""

import os

import pytest

from support import assert_matches_sql, duck
from salesmart import jobs
from salesmart.operators import baskets as B
from salesmart.operators import customers as C
from salesmart.operators import filters as FL
from salesmart.operators import fulfilment as FU
from salesmart.operators import geography as G
from salesmart.operators import overview as O
from salesmart.operators import products as P
from salesmart.operators import quality as Q
from salesmart.operators.star import STAR_CTES
from salesmart.plans import repair as R

RELATIONS = ["stg_addresses", "stg_country_regions", "stg_state_provinces", "stg_credit_cards", "stg_customers",
             "stg_people", "stg_stores", "stg_products", "stg_sales_order_headers", "stg_sales_order_details",
             "stg_sales_reasons", "stg_order_reasons", "stg_dates", "dim_addresses", "dim_customers",
             "dim_products", "dim_credit_cards", "dim_dates", "dim_sales_reasons", "fct_sales_orders",
             "sales_wide", "sales_lines"]

CASES = {name: (getattr(jobs, name), STAR_CTES + f"SELECT * FROM {name}") for name in RELATIONS}
CASES.update({
    "filter_date_range": (jobs.filter_date_range, FL.FILTER_DATE_RANGE_SQL),
    "filter_sales": (jobs.filter_sales, FL.FILTER_SALES_SQL),
    "filter_options": (jobs.filter_options, FL.FILTER_OPTIONS_SQL),
    "promotion_rows": (jobs.promotion_rows, FL.PROMOTION_ROWS_SQL),
    "reason_filter_totals": (jobs.reason_filter_totals, FL.REASON_FILTER_TOTALS_SQL),
    "sales_kpis": (jobs.sales_kpis, O.SALES_KPIS_SQL),
    "monthly_sales": (jobs.monthly_sales, O.MONTHLY_SALES_SQL),
    "revenue_by_dimension": (jobs.revenue_by_dimension, O.REVENUE_BY_DIMENSION_SQL),
    "top_by_revenue": (jobs.top_by_revenue, O.TOP_BY_REVENUE_SQL),
    "yearly_gross_sales": (jobs.yearly_gross_sales, O.YEARLY_GROSS_SALES_SQL),
    "customer_concentration": (jobs.customer_concentration, C.CUSTOMER_CONCENTRATION_SQL),
    "customer_frequency": (jobs.customer_frequency, C.CUSTOMER_FREQUENCY_SQL),
    "card_type_distribution": (jobs.card_type_distribution, C.CARD_TYPE_DISTRIBUTION_SQL),
    "reason_distribution": (jobs.reason_distribution, C.REASON_DISTRIBUTION_SQL),
    "customer_summary": (jobs.customer_summary, C.CUSTOMER_SUMMARY_SQL),
    "customer_ranking": (jobs.customer_ranking, C.CUSTOMER_RANKING_SQL),
    "product_summary": (jobs.product_summary, P.PRODUCT_SUMMARY_SQL),
    "product_leaders": (jobs.product_leaders, P.PRODUCT_LEADERS_SQL),
    "top_products": (jobs.top_products, P.TOP_PRODUCTS_SQL),
    "top_products_by_quantity": (jobs.top_products_by_quantity, P.TOP_PRODUCTS_BY_QUANTITY_SQL),
    "top_product_rows": (jobs.top_product_rows, P.TOP_PRODUCT_ROWS_SQL),
    "product_reason_mix": (jobs.product_reason_mix, P.PRODUCT_REASON_MIX_SQL),
    "product_card_mix": (jobs.product_card_mix, P.PRODUCT_CARD_MIX_SQL),
    "promotion_leader": (jobs.promotion_leader, P.PROMOTION_LEADER_SQL),
    "top_promoted_products": (jobs.top_promoted_products, P.TOP_PROMOTED_PRODUCTS_SQL),
    "geo_summary": (jobs.geo_summary, G.GEO_SUMMARY_SQL),
    "geo_leaders": (jobs.geo_leaders, G.GEO_LEADERS_SQL),
    "city_concentration": (jobs.city_concentration, G.CITY_CONCENTRATION_SQL),
    "region_product_ticket": (jobs.region_product_ticket, G.REGION_PRODUCT_TICKET_SQL),
    "top_region_product_tickets": (jobs.top_region_product_tickets, G.TOP_REGION_PRODUCT_TICKETS_SQL),
    "city_ranking": (jobs.city_ranking, G.CITY_RANKING_SQL),
    "filtered_sales_kpis": (jobs.filtered_sales_kpis, jobs.FILTERED_SALES_KPIS_SQL),
    "filtered_monthly_sales": (jobs.filtered_monthly_sales, jobs.FILTERED_MONTHLY_SALES_SQL),
    "filtered_customer_ranking": (jobs.filtered_customer_ranking, jobs.FILTERED_CUSTOMER_RANKING_SQL),
    "filtered_geo_summary": (jobs.filtered_geo_summary, jobs.FILTERED_GEO_SUMMARY_SQL),
    "filtered_product_summary": (jobs.filtered_product_summary, jobs.FILTERED_PRODUCT_SUMMARY_SQL),
    "read_raw_sources": (jobs.read_raw_sources, jobs.READ_RAW_SOURCES_SQL),
    "publish_staging_views": (jobs.publish_staging_views, jobs.PUBLISH_STAGING_VIEWS_SQL),
    "check_not_null": (jobs.check_not_null, Q.CHECK_NOT_NULL_SQL),
    "check_unique": (jobs.check_unique, Q.CHECK_UNIQUE_SQL),
    "check_accepted_values": (jobs.check_accepted_values, Q.CHECK_ACCEPTED_VALUES_SQL),
    "check_relationship": (jobs.check_relationship, Q.CHECK_RELATIONSHIP_SQL),
    "reconcile_gross_sales": (jobs.reconcile_gross_sales, Q.RECONCILE_GROSS_SALES_SQL),
    "delivery_performance": (jobs.delivery_performance, FU.DELIVERY_PERFORMANCE_SQL),
    "discount_summary": (jobs.discount_summary, FU.DISCOUNT_SUMMARY_SQL),
    "status_summary": (jobs.status_summary, FU.STATUS_SUMMARY_SQL),
    "products_bought_together": (jobs.products_bought_together, B.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "customer_retention": (jobs.customer_retention, C.CUSTOMER_RETENTION_SQL),
    "promotion_return": (jobs.promotion_return, FU.PROMOTION_RETURN_SQL),
    "repair_raw_sources": (jobs.repair_raw_sources, R.REPAIR_RAW_SOURCES_SQL),
    "warehouse_build_after_stop": (jobs.warehouse_build_after_stop, jobs.WAREHOUSE_BUILD_AFTER_STOP_SQL),
})


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, sf001, con, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, sf001), con, sql)


# Tables with NULLs, repeated rows and repeated keys, where present.
ODD_CASES = ["products_bought_together", "customer_retention", "promotion_return",
             "sales_wide", "sales_lines", "fct_sales_orders", "dim_customers", "dim_addresses", "filter_options",
             "sales_kpis", "monthly_sales", "customer_concentration", "customer_frequency", "customer_ranking",
             "product_leaders", "top_products", "geo_leaders", "city_ranking", "check_unique",
             "check_relationship", "reconcile_gross_sales", "repair_raw_sources",
             "warehouse_build_after_stop", "discount_summary", "delivery_performance"]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the sample scales")
    return path


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_equivalent_sql_on_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, odd_dir), duck(odd_dir), sql)
