"""One function per named query, each taking ``(spark, source_dir)``.

``source_dir`` is the folder holding the raw tables as
``<name>.parquet``.  Every function reads the whole tables and returns a
lazy DataFrame; nothing is collected.  Queries that store tables (the
warehouse build, mart writes, incremental merge, streaming) keep them
under the cluster's shared checkpoint folder, in a sub-folder derived from
``source_dir``, unless a root is passed explicitly.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import baskets as B
from salesmart.operators import customers as C
from salesmart.operators import fulfilment as FU
from salesmart.operators import filters as FL
from salesmart.operators import geography as G
from salesmart.operators import overview as O
from salesmart.operators import products as P
from salesmart.operators import quality as Q
from salesmart.operators import staging as S
from salesmart.operators.star import STAR_CTES, SalesModel, named_lines
from salesmart.plans import dashboard as D
from salesmart.plans import repair as R
from salesmart.plans import warehouse as W
from salesmart.plans.incremental import IncrementalFact
from salesmart.sources import (
    Sources, TableStore, default_store_root, load_geolocation_seed, raw_row_counts, shared_dir,
)
from salesmart.sources.raw import file_stamp, table_path
from salesmart.sources.schemas import RAW_SCHEMAS
from salesmart.streaming.monthly_revenue import monthly_revenue, start_monthly_revenue

# The dashboard filter state the filtered reports are shown for: a
# two-year period, one card type or no card, two countries, two statuses.
DASHBOARD_FILTER = FL.FilterState(
    start=dt.date(2022, 1, 1), end=dt.date(2023, 12, 31),
    card_types=("Nimbus", None),
    countries=("Norvale", "Ostréa"),
    statuses=("Entregue", "Cancelado"),
)

# The period of the date-range filter report.
DATE_RANGE = (dt.date(2023, 3, 1), dt.date(2023, 6, 30))


# Built models by session and source folder.  A model's DataFrames are
# immutable plans, so every query over the same unchanged tables can start
# from the same staging, mart and star frames instead of rebuilding them.
_MODELS: dict[tuple, SalesModel] = {}


def _tables_stamp(source_dir: str):
    return tuple(file_stamp(table_path(source_dir, n)) for n in RAW_SCHEMAS)


def model(spark: SparkSession, source_dir: str) -> SalesModel:
    """The built model for ``source_dir``, reused while its tables are unchanged."""
    key = (spark.sparkContext.applicationId, source_dir)
    stamp = _tables_stamp(source_dir)
    cached = _MODELS.get(key)
    if cached is not None and cached[0] == stamp and None not in stamp:
        return cached[1]
    built = SalesModel(Sources(spark, source_dir))
    _MODELS[key] = (stamp, built)
    return built


# Raw sources and staging ---------------------------------------------------

def read_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every raw table read with its declared schema; fails on a missing column or incompatible type."""
    return raw_row_counts(Sources(spark, source_dir))


def _staging(name: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return model(spark, source_dir).staging(name)
    run.__name__ = name
    run.__doc__ = f"The {name} staging model over the raw tables of ``source_dir``."
    return run


stg_addresses = _staging("stg_addresses")
stg_country_regions = _staging("stg_country_regions")
stg_state_provinces = _staging("stg_state_provinces")
stg_credit_cards = _staging("stg_credit_cards")
stg_customers = _staging("stg_customers")
stg_people = _staging("stg_people")
stg_stores = _staging("stg_stores")
stg_products = _staging("stg_products")
stg_sales_order_headers = _staging("stg_sales_order_headers")
stg_sales_order_details = _staging("stg_sales_order_details")
stg_sales_reasons = _staging("stg_sales_reasons")
stg_order_reasons = _staging("stg_order_reasons")
stg_dates = _staging("stg_dates")


# Marts and the star ----------------------------------------------------------

def _mart(name: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        store = _store(spark, source_dir)
        store.write(name, model(spark, source_dir).mart(name))
        return store.read(name)
    run.__name__ = name
    run.__doc__ = (f"Builds the {name} mart from the raw tables of ``source_dir``, stores it "
                   "(replacing the stored table whole) and returns it as stored.")
    return run


dim_addresses = _mart("dim_addresses")
dim_customers = _mart("dim_customers")
dim_products = _mart("dim_products")
dim_credit_cards = _mart("dim_credit_cards")
dim_dates = _mart("dim_dates")
dim_sales_reasons = _mart("dim_sales_reasons")
fct_sales_orders = _mart("fct_sales_orders")


def sales_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact joined to all six dimensions: one row per order line and sales reason."""
    return model(spark, source_dir).wide()


def sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's base table: sales_wide cut to one row per order and product name, month as 'yyyy-MM'."""
    return model(spark, source_dir).lines()


# Filters -----------------------------------------------------------------------

def filter_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose order date lies in the report period, both days included."""
    return FL.filter_date_range(model(spark, source_dir).lines(), *DATE_RANGE)


def filter_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines under the dashboard filter state (period, card types, countries, statuses)."""
    return FL.filter_sales(model(spark, source_dir).lines(), DASHBOARD_FILTER)


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-date range and the distinct values of the seven filterable columns."""
    return FL.filter_options(model(spark, source_dir).lines())


def promotion_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line-and-reason rows attributed to a promotion reason."""
    return FL.promotion_rows(model(spark, source_dir).wide())


def reason_filter_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, orders and gross under a reason filter on deduplicated lines and on line-and-reason rows."""
    m = model(spark, source_dir)
    return FL.reason_filter_totals(m.lines(), m.wide())


# Overview -------------------------------------------------------------------------

def sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline indicators: orders, items, gross, net, average net ticket and mean lead time."""
    return O.sales_kpis(model(spark, source_dir).lines())


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net, gross, items and distinct orders, in month order."""
    return O.monthly_sales(model(spark, source_dir).lines())


def approx_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with the distinct order count estimated by a sketch."""
    return O.approx_monthly_sales(model(spark, source_dir).lines())


def approx_monthly_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month, from the raw order headers."""
    return O.approx_monthly_distinct_customers(Sources(spark, source_dir)["salesorderheader"])


def revenue_by_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross per product, customer, city, state and country, as one long table."""
    return O.revenue_by_dimension(model(spark, source_dir).lines())


def top_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products, customers and cities with the largest gross."""
    return O.top_by_revenue(O.revenue_by_dimension(model(spark, source_dir).lines()))


def yearly_gross_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross and fact row count per calendar year of order date."""
    return O.yearly_gross_sales(model(spark, source_dir).mart("fct_sales_orders"))


# Filtered reports -------------------------------------------------------------

def _filtered_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return FL.filter_sales(model(spark, source_dir).lines(), DASHBOARD_FILTER)


def filtered_sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline indicators within the dashboard filter state."""
    return O.sales_kpis(_filtered_lines(spark, source_dir))


def filtered_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trend within the dashboard filter state."""
    return O.monthly_sales(_filtered_lines(spark, source_dir))


def filtered_customer_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best customers by gross within the dashboard filter state."""
    return C.customer_ranking(_filtered_lines(spark, source_dir))


def filtered_geo_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross, orders and items per place within the dashboard filter state."""
    return G.geo_summary(_filtered_lines(spark, source_dir))


def filtered_product_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-product summary within the dashboard filter state."""
    return P.product_summary(_filtered_lines(spark, source_dir))


# Customers ----------------------------------------------------------------------

def customer_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best customer, gross of the top ten and its share of all gross."""
    return C.customer_concentration(model(spark, source_dir).lines())


def customer_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named customers, orders per named customer and the displayed customer total."""
    return C.customer_frequency(model(spark, source_dir).lines())


def card_type_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines per card type, lines without a card as 'Outro'."""
    return C.card_type_distribution(model(spark, source_dir).lines())


def reason_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occurrences of each sales reason on line-and-reason rows."""
    return C.reason_distribution(model(spark, source_dir).wide())


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer name over line-and-reason rows: gross, orders, items, last order, ticket."""
    return C.customer_summary(model(spark, source_dir).wide())


def customer_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the largest gross over deduplicated lines, ranked."""
    return C.customer_ranking(model(spark, source_dir).lines())


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's new customers who order again, per later month.  Every order header is in the fact."""
    return C.customer_retention(model(spark, source_dir).staging("stg_sales_order_headers"))


# Products -----------------------------------------------------------------------

def product_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product name: orders, items, gross, net and average net ticket."""
    return P.product_summary(model(spark, source_dir).lines())


def product_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best product by gross, by items and by average net ticket."""
    return P.product_leaders(P.product_summary(model(spark, source_dir).lines()))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the highest average net ticket and the ten with the highest gross."""
    return P.top_products(P.product_summary(model(spark, source_dir).lines()))


def top_products_by_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-selling product names over line-and-reason rows."""
    return P.top_products_by_quantity(model(spark, source_dir).wide())


def top_product_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line-and-reason row of the ten best-selling products."""
    return P.top_product_rows(model(spark, source_dir).wide())


def product_reason_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items per best-selling product and sales reason."""
    return P.product_reason_mix(P.top_product_rows(model(spark, source_dir).wide()))


def product_card_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items per best-selling product and card type."""
    return P.product_card_mix(P.top_product_rows(model(spark, source_dir).wide()))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of products in one order, how often it occurs and how much more than by chance."""
    m = model(spark, source_dir)
    return B.products_bought_together(named_lines(m.mart("fct_sales_orders"), m.mart("dim_products")))


def promotion_leader(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product sold in the largest quantity on promotion rows."""
    return P.promotion_leader(FL.promotion_rows(model(spark, source_dir).wide()))


def top_promoted_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products sold in the largest quantities on promotion rows."""
    return P.top_promoted_products(FL.promotion_rows(model(spark, source_dir).wide()))


# Places -------------------------------------------------------------------------

def geo_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross, distinct orders and items per city, state and country."""
    return G.geo_summary(model(spark, source_dir).lines())


def geo_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best city, state and country by gross."""
    return G.geo_leaders(G.geo_summary(model(spark, source_dir).lines()))


def city_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the gross with a known city that the ten largest cities bring in."""
    return G.city_concentration(G.geo_summary(model(spark, source_dir).lines()))


def region_product_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross, orders and average gross ticket per place and product at each level."""
    return G.region_product_ticket(model(spark, source_dir).lines())


def top_region_product_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty place-and-product pairs with the highest ticket at each level."""
    return G.top_region_product_tickets(G.region_product_ticket(model(spark, source_dir).lines()))


def city_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten (city, state, country) groups with the largest gross, ranked."""
    return G.city_ranking(model(spark, source_dir).lines())


# Fulfilment and pricing ------------------------------------------------------

def delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, delayed and unshipped orders and mean lead time per month."""
    return FU.delivery_performance(model(spark, source_dir).lines())


def discount_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discounted lines, gross, net and the amount given away per product."""
    return FU.discount_summary(model(spark, source_dir).lines())


def promotion_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and discount given, for orders with a promotion reason and for all others."""
    m = model(spark, source_dir)
    return FU.promotion_return(m.mart("fct_sales_orders"), m.mart("dim_sales_reasons"))


def status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, items, gross and net per decoded order status."""
    return FU.status_summary(model(spark, source_dir).lines())


# Data quality ---------------------------------------------------------------------

def _quality_tables(spark: SparkSession, source_dir: str):
    m = model(spark, source_dir)

    def table(name: str) -> DataFrame:
        if name.startswith(("stg_", "dim_", "fct_")):
            return m.relation(name)
        return m.sources[name]
    return table


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts for every column declared not null."""
    return Q.check_not_null(_quality_tables(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values occurring more than once in every column declared unique."""
    return Q.check_unique(_quality_tables(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside the declared lists of codes and flags."""
    return Q.check_accepted_values(_quality_tables(spark, source_dir))


def check_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-key values in the marts without a parent row."""
    return Q.check_relationship(_quality_tables(spark, source_dir))


def reconcile_gross_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audited year's gross sales when they miss the audited total by more than a cent."""
    return Q.reconcile_gross_sales(model(spark, source_dir).mart("fct_sales_orders"))


# Warehouse, serving and incremental jobs ------------------------------------

def _store(spark: SparkSession, source_dir: str, purpose: str = "warehouse") -> TableStore:
    return TableStore(spark, default_store_root(spark, source_dir, purpose))


def _scratch_store(spark: SparkSession, purpose: str) -> TableStore:
    """A store of its own for one run, under the shared checkpoint folder."""
    return TableStore(spark, f"{shared_dir(spark).rstrip('/')}/salesmart/{purpose}-{uuid.uuid4().hex}")


def _build_stamp(source_dir: str) -> str | None:
    """Names the state of the raw tables; None if it can't be told."""
    stamp = _tables_stamp(source_dir)
    return None if None in stamp else uuid.uuid5(uuid.NAMESPACE_URL, repr(stamp)).hex


def _ensure_marts(spark: SparkSession, source_dir: str) -> TableStore:
    store = _store(spark, source_dir)
    stamp = _build_stamp(source_dir)
    stored = store.current_all()
    if stamp is None or any(n not in stored or stored[n]["note"] != stamp for n in W.MARTS):
        W.write_marts(model(spark, source_dir), store, note=stamp)
    return store


def publish_staging_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishes every staging model as a view and returns the row count read through each."""
    return W.publish_staging_views(model(spark, source_dir))


def write_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the seven marts, replacing each whole, and returns their row counts read back."""
    return W.write_marts(model(spark, source_dir), _store(spark, source_dir), note=_build_stamp(source_dir))


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the warehouse behind its checks and returns each relation's status and row count."""
    return W.WarehouseBuild(model(spark, source_dir), _store(spark, source_dir)).run()


def repair_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets aside every raw row that fails a source check and returns the rows read, removed and kept per table."""
    return R.repair_sources(Sources(spark, source_dir), _store(spark, source_dir, "repaired"), _build_stamp(source_dir))


def _repaired_store(spark: SparkSession, source_dir: str) -> TableStore:
    """The repaired tables of ``source_dir``, repaired anew if its tables have changed since."""
    store = _store(spark, source_dir, "repaired")
    stamp, last = _build_stamp(source_dir), store.current(R.REPAIRED)
    if stamp is None or last is None or last["note"] != stamp:
        repair_raw_sources(spark, source_dir)
    return store


def warehouse_build_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Builds the warehouse from the repaired tables in two sittings: the
    first ends once the dimensions are stored, the second goes on with the
    fact.  Returns each relation's status and its row count as read back."""
    model = SalesModel(R.repaired_sources(_repaired_store(spark, source_dir)))
    build = W.WarehouseBuild(model, _scratch_store(spark, "sittings"), name="in two sittings")
    try:
        build.run(should_stop=lambda mart: mart == "fct_sales_orders")
    except W.BuildStopped:
        pass
    return build.read_back(build.run())


def warehouse_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs every declared check, stores the report and returns it."""
    return W.warehouse_quality_report(model(spark, source_dir), _store(spark, source_dir))


_CACHES: dict[tuple[str, str], D.MartQueryCache] = {}


def query_marts_cached(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star query over the stored marts, kept and reused until refreshed or an hour old."""
    store = _ensure_marts(spark, source_dir)
    cache = _CACHES.setdefault((spark.sparkContext.applicationId, store.root), D.MartQueryCache(store))
    return cache.get()


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dashboard figure for the dashboard filter state, from the stored marts."""
    return D.dashboard_refresh(_ensure_marts(spark, source_dir), DASHBOARD_FILTER, geolocation_seed(spark, source_dir))


# Lookups and staging models that no mart reads -------------------------------

def stg_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees with marital status and gender decoded."""
    return S.stg_employees(Sources(spark, source_dir)["employee"])


def stg_sales_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales people with quota and bonus in whole numbers."""
    return S.stg_sales_people(Sources(spark, source_dir)["salesperson"])


def geolocation_seed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The coordinates of places, as looked up under their names as written."""
    return load_geolocation_seed(spark, table_path(source_dir, "geolocations"))


def geo_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, orders and items of each city, state and country, with its coordinates."""
    return G.geo_points(model(spark, source_dir).lines(), geolocation_seed(spark, source_dir))


def attach_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales line with the coordinates of its city."""
    return G.attach_coordinates(model(spark, source_dir).lines(), geolocation_seed(spark, source_dir))


# Yearly cut-offs at which the incremental merge is replayed.
REPLAY_CUTOFFS = [dt.datetime(year, 1, 1) for year in range(2021, 2027)]


def fact_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replays the order history through the incremental merge, one batch
    per year of modification date, into a fresh store."""
    src = Sources(spark, source_dir)
    merge = IncrementalFact(_scratch_store(spark, "incremental"))
    return merge.replay(src["salesorderheader"], src["salesorderdetail"], REPLAY_CUTOFFS)


def streaming_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streams every order line through the monthly revenue job and returns
    the monthly totals once the stream has caught up."""
    root = f"{shared_dir(spark).rstrip('/')}/salesmart/stream-{uuid.uuid4().hex}"
    query = start_monthly_revenue(spark, table_path(source_dir, "salesorderdetail"), root)
    query.awaitTermination()
    return monthly_revenue(spark, root, Sources(spark, source_dir)["salesorderheader"])


# Equivalent SQL (DuckDB dialect) for the reports over the dashboard filter
# state, for the row counts of the IO jobs and for the streaming totals.
def _filtered_sql(body_sql: str) -> str:
    body = body_sql[len(STAR_CTES):]
    return (STAR_CTES.rstrip() + ",\nfiltered_lines AS (SELECT * FROM sales_lines WHERE"
            + FL.FILTER_SALES_WHERE + ")\n" + body.replace("sales_lines", "filtered_lines"))


def _counts_sql(names, label: str) -> str:
    return STAR_CTES + " UNION ALL ".join(
        f"SELECT '{n}' AS {label}, count(*) AS row_count FROM {n}" for n in names)


FILTERED_SALES_KPIS_SQL = _filtered_sql(O.SALES_KPIS_SQL)
FILTERED_MONTHLY_SALES_SQL = _filtered_sql(O.MONTHLY_SALES_SQL)
FILTERED_CUSTOMER_RANKING_SQL = _filtered_sql(C.CUSTOMER_RANKING_SQL)
FILTERED_GEO_SUMMARY_SQL = _filtered_sql(G.GEO_SUMMARY_SQL)
FILTERED_PRODUCT_SUMMARY_SQL = _filtered_sql(P.PRODUCT_SUMMARY_SQL)
READ_RAW_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in RAW_SCHEMAS)
PUBLISH_STAGING_VIEWS_SQL = _counts_sql(W.STAGING, "view_name")
WRITE_MARTS_SQL = _counts_sql(W.MARTS, "table_name")
WAREHOUSE_BUILD_AFTER_STOP_SQL = R.KEPT_CTES + "," + STAR_CTES.removeprefix("WITH") + " UNION ALL ".join(
    f"SELECT '{n}' AS relation, '{kind}' AS kind, 'built' AS status, count(*) AS row_count FROM {n}"
    for kind, names in (("view", W.STAGING), ("table", W.MARTS)) for n in names)
STREAMING_MONTHLY_REVENUE_SQL = STAR_CTES + """
SELECT strftime(h.order_date, '%Y-%m') AS year_month,
       CAST(sum(CAST(d.order_quantity * d.unit_price AS DECIMAL(38,4))) AS DECIMAL(38,4)) AS gross,
       CAST(sum(CAST(CAST(d.order_quantity * d.unit_price AS DECIMAL(28,4))
                     * CAST(1 - d.unit_price_discount AS DECIMAL(9,4)) AS DECIMAL(38,8))) AS DECIMAL(38,8)) AS net,
       CAST(sum(d.order_quantity) AS BIGINT) AS quantity, count(DISTINCT h.pk_sales_order) AS orders
FROM stg_sales_order_headers h JOIN stg_sales_order_details d ON h.pk_sales_order = d.fk_sales_order
GROUP BY 1 ORDER BY 1"""
