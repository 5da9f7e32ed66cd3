"""Dimension and fact builders over the staging models.

All joins are left joins that keep every row of the driving table;
repeated rows on either side multiply, as in SQL.  Rows whose join key is
NULL on the looked-up side can never match, so they are dropped from that
side before the shuffle: this keeps a NULL-heavy key from piling up in one
task without changing any result.

The fixed lookup tables (states, countries, reasons) are broadcast
once their row count is checked against a bound, and so are people and
stores while they stay small; beyond their bounds, tables that grow with
the data are left to Catalyst and adaptive execution: sort-merge joins,
with AQE splitting skewed partitions of the preserved side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.lookup import MAX_GROWING_ROWS, MAX_FIXED_ROWS, bounded_broadcast
from salesmart.functions import (
    discount_applied,
    gross_total,
    labels,
    lead_time_shipping,
    month_label,
    month_name,
    net_total,
    order_delayed,
)

FACT_COLUMNS = [
    "pk_sales_order", "fk_customer", "fk_product", "fk_ship_to_address", "fk_credit_card",
    "order_date", "due_date", "ship_date", "status", "order_quantity", "unit_price",
    "unit_price_discount", "gross_total", "net_total", "lead_time_shipping", "order_delayed",
    "discount_applied",
]
HEADER_FACT_COLUMNS = [
    "pk_sales_order", "fk_customer", "fk_ship_to_address", "fk_credit_card",
    "order_date", "due_date", "ship_date", "status",
]
DETAIL_FACT_COLUMNS = ["fk_product", "order_quantity", "unit_price", "unit_price_discount"]


def _lookup(df: DataFrame, key: str) -> DataFrame:
    """The looked-up side of a left join, without rows that cannot match."""
    return df.where(F.col(key).isNotNull())


def dim_addresses(addresses: DataFrame, states: DataFrame, countries: DataFrame) -> DataFrame:
    """Address with its state and country names flattened in."""
    st = bounded_broadcast(_lookup(states.select("pk_state_province", "fk_country_region_code", "state_name"),
                                   "pk_state_province"), MAX_FIXED_ROWS)
    co = bounded_broadcast(_lookup(countries.select("pk_country_region_code", "country_name"),
                                   "pk_country_region_code"), MAX_FIXED_ROWS)
    return (addresses.select("pk_address", "fk_state_province", "city")
            .join(st, F.col("fk_state_province") == F.col("pk_state_province"), "left")
            .join(co, F.col("fk_country_region_code") == F.col("pk_country_region_code"), "left")
            .select("pk_address", "fk_state_province", "fk_country_region_code",
                    "country_name", "state_name", "city"))


def dim_customers(customers: DataFrame, people: DataFrame, stores: DataFrame) -> DataFrame:
    """Customer with the person's display name and the store name; a
    store-only customer has a NULL ``customer_full_name``."""
    pe = bounded_broadcast(_lookup(people.select(F.col("pk_business_entity").alias("_person"),
                                                 F.col("full_name").alias("customer_full_name")), "_person"),
                           MAX_GROWING_ROWS, measure=people)
    so = bounded_broadcast(_lookup(stores.select(F.col("pk_business_entity").alias("_store"), "store_name"),
                                   "_store"), MAX_GROWING_ROWS, measure=stores)
    return (customers.select("pk_customer", "fk_person", "fk_store")
            .join(pe, F.col("fk_person") == F.col("_person"), "left")
            .join(so, F.col("fk_store") == F.col("_store"), "left")
            .select("pk_customer", "fk_person", "fk_store", "customer_full_name", "store_name"))


def dim_products(products: DataFrame) -> DataFrame:
    return products.select("pk_product", "product_name")


def dim_credit_cards(cards: DataFrame) -> DataFrame:
    """Key and card type only; number and expiry stay in staging."""
    return cards.select("pk_credit_card", "card_type")


def dim_dates(dates: DataFrame) -> DataFrame:
    """Year, English month abbreviation, day and a 'May2023' label per
    observed order timestamp."""
    ts = F.col("order_date")
    return dates.select(
        ts,
        F.year(ts).alias("order_year"),
        month_name(ts).alias("order_month"),
        F.dayofmonth(ts).alias("order_day"),
        month_label(ts).alias("year_month"),
    )


def dim_sales_reasons(order_reasons: DataFrame, reasons: DataFrame) -> DataFrame:
    """The order-to-reason bridge with decoded names; an unknown or NULL
    reason is 'Desconhecido' with a NULL type.  Nothing is deduplicated."""
    rs = bounded_broadcast(_lookup(reasons.select(F.col("pk_sales_reason").alias("_reason"),
                                                  F.col("sales_reason_name").alias("_name"), "reason_type"),
                                   "_reason"), MAX_FIXED_ROWS)
    return (order_reasons.select("pk_sales_order", "fk_sales_reason")
            .join(rs, F.col("fk_sales_reason") == F.col("_reason"), "left")
            .select("pk_sales_order",
                    F.coalesce(F.col("_name"), F.lit(labels.UNKNOWN)).alias("sales_reason_name"),
                    "reason_type"))


def line_measures(df: DataFrame) -> DataFrame:
    """Adds the five derived fact measures to rows holding the order dates
    and the line's quantity, price and discount."""
    return df.withColumns({
        "gross_total": gross_total("order_quantity", "unit_price"),
        "net_total": net_total("order_quantity", "unit_price", "unit_price_discount"),
        "lead_time_shipping": lead_time_shipping("order_date", "ship_date"),
        "order_delayed": order_delayed("ship_date", "due_date"),
        "discount_applied": discount_applied("unit_price_discount"),
    })


def fct_sales_orders(headers: DataFrame, details: DataFrame) -> DataFrame:
    """One row per (header row, matching line); a header without lines
    gives one row with NULL line columns, and lines without a header are
    absent.  Shuffles both sides once, by order id."""
    d = _lookup(details.select(F.col("fk_sales_order").alias("_order"), *DETAIL_FACT_COLUMNS), "_order")
    joined = headers.select(*HEADER_FACT_COLUMNS).join(
        d, F.col("pk_sales_order") == F.col("_order"), "left")
    return line_measures(joined).select(*FACT_COLUMNS)


# Mart name -> staging models it reads.
MART_INPUTS = {
    "dim_addresses": ("stg_addresses", "stg_state_provinces", "stg_country_regions"),
    "dim_customers": ("stg_customers", "stg_people", "stg_stores"),
    "dim_products": ("stg_products",),
    "dim_credit_cards": ("stg_credit_cards",),
    "dim_dates": ("stg_dates",),
    "dim_sales_reasons": ("stg_order_reasons", "stg_sales_reasons"),
    "fct_sales_orders": ("stg_sales_order_headers", "stg_sales_order_details"),
}

MART_BUILDERS = {
    "dim_addresses": dim_addresses,
    "dim_customers": dim_customers,
    "dim_products": dim_products,
    "dim_credit_cards": dim_credit_cards,
    "dim_dates": dim_dates,
    "dim_sales_reasons": dim_sales_reasons,
    "fct_sales_orders": fct_sales_orders,
}


# Equivalent SQL (DuckDB dialect) for the marts, over the staging models.
MART_SQL = {
    "dim_addresses": """
        SELECT a.pk_address, a.fk_state_province, s.fk_country_region_code, c.country_name, s.state_name, a.city
        FROM stg_addresses a
        LEFT JOIN stg_state_provinces s ON a.fk_state_province = s.pk_state_province
        LEFT JOIN stg_country_regions c ON s.fk_country_region_code = c.pk_country_region_code""",
    "dim_customers": """
        SELECT c.pk_customer, c.fk_person, c.fk_store, p.full_name AS customer_full_name, s.store_name
        FROM stg_customers c
        LEFT JOIN stg_people p ON c.fk_person = p.pk_business_entity
        LEFT JOIN stg_stores s ON c.fk_store = s.pk_business_entity""",
    "dim_products": "SELECT pk_product, product_name FROM stg_products",
    "dim_credit_cards": "SELECT pk_credit_card, card_type FROM stg_credit_cards",
    "dim_dates": """
        SELECT order_date, CAST(year(order_date) AS INTEGER) AS order_year, strftime(order_date, '%b') AS order_month,
               CAST(day(order_date) AS INTEGER) AS order_day, strftime(order_date, '%b%Y') AS year_month
        FROM stg_dates""",
    "dim_sales_reasons": """
        SELECT b.pk_sales_order, COALESCE(r.sales_reason_name, 'Desconhecido') AS sales_reason_name, r.reason_type
        FROM stg_order_reasons b LEFT JOIN stg_sales_reasons r ON b.fk_sales_reason = r.pk_sales_reason""",
    "fct_sales_orders": """
        SELECT h.pk_sales_order, h.fk_customer, d.fk_product, h.fk_ship_to_address, h.fk_credit_card,
               h.order_date, h.due_date, h.ship_date, h.status, d.order_quantity, d.unit_price,
               d.unit_price_discount,
               CAST(d.order_quantity * d.unit_price AS DECIMAL(38,4)) AS gross_total,
               CAST(CAST(d.order_quantity * d.unit_price AS DECIMAL(28,4))
                    * CAST(1 - d.unit_price_discount AS DECIMAL(9,4)) AS DECIMAL(38,8)) AS net_total,
               CAST(h.ship_date - h.order_date AS INTEGER) AS lead_time_shipping,
               COALESCE(h.ship_date > h.due_date, false) AS order_delayed,
               d.unit_price_discount > 0 AS discount_applied
        FROM stg_sales_order_headers h
        LEFT JOIN stg_sales_order_details d ON h.pk_sales_order = d.fk_sales_order""",
}
