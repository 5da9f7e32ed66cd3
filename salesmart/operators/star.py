"""The star join (``sales_wide``) and the dashboard's deduplicated lines
(``sales_lines``), plus :class:`SalesModel`, which wires raw tables through
staging and marts to both.

``sales_wide`` is the fact joined to all six dimensions: one row per order
line and sales reason.  Customer, card, address, date and reason are all
order-level attributes, so when the model is built from staging they are
attached to the order headers first (a quarter of the fact's rows) and the
order lines are joined last.  The result is the same multiset as joining
the fact to each dimension, but the large line table is shuffled once, by
order id.  From staging, ``sales_lines`` picks its rows before the joins, so
that a report moves and sorts only the columns it reads.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import month_key
from salesmart.operators import marts as M
from salesmart.operators import staging as S
from salesmart.operators.lookup import (
    MAX_DAY_ROWS,
    MAX_GROWING_ROWS,
    MAX_FIXED_ROWS,
    at_most,
    bounded_broadcast,
)

WIDE_COLUMNS = M.FACT_COLUMNS + [
    "product_name", "card_type", "sales_reason_name", "customer_full_name", "city",
    "state_name", "country_name", "order_year", "year_month",
]

# Keep-first order inside one (order, product name) group of sales_lines.
DEDUP_ORDER = ["fk_product", "order_quantity", "unit_price", "unit_price_discount", "sales_reason_name"]


def _lookup(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull())


def _midnight_dates(dates: DataFrame) -> DataFrame:
    """The date dimension rows a calendar date can match: those at midnight.
    At most one row per calendar day, whatever the data volume, so it is
    broadcast once that bound is checked."""
    ts = F.col("order_date")
    days = (dates.where(ts == F.to_date(ts).cast("timestamp_ntz"))
            .select(F.to_date(ts).alias("_day"), "order_year", "year_month"))
    return bounded_broadcast(days, MAX_DAY_ROWS)


def attach_order_attributes(orders: DataFrame, cards: DataFrame, customers: DataFrame,
                            addresses: DataFrame, dates: DataFrame) -> DataFrame:
    """Left joins card type, customer name, ship-to place and the date
    labels onto rows carrying fk_credit_card, fk_customer,
    fk_ship_to_address and order_date."""
    cu = _lookup(customers.select(F.col("pk_customer").alias("_customer"), "customer_full_name"), "_customer")
    ca = _lookup(cards.select(F.col("pk_credit_card").alias("_card"), "card_type"), "_card")
    ad = _lookup(addresses.select(F.col("pk_address").alias("_address"), "city", "state_name",
                                  "country_name"), "_address")
    return (orders
            .join(cu, F.col("fk_customer") == F.col("_customer"), "left")
            .join(ca, F.col("fk_credit_card") == F.col("_card"), "left")
            .join(ad, F.col("fk_ship_to_address") == F.col("_address"), "left")
            .join(_midnight_dates(dates), F.col("order_date") == F.col("_day"), "left"))


def _reason_lookup(reasons: DataFrame) -> DataFrame:
    return _lookup(reasons.select(F.col("pk_sales_order").alias("_reason_order"), "sales_reason_name"),
                   "_reason_order")


def _product_lookup(products: DataFrame) -> DataFrame:
    """Products are a fixed lookup table: broadcast, so the order lines
    keep their partitioning by order (and a best-selling product never
    concentrates in one task)."""
    lookup = _lookup(products.select(F.col("pk_product").alias("_product"), "product_name"), "_product")
    return bounded_broadcast(lookup, MAX_FIXED_ROWS)


def named_lines(fact: DataFrame, products: DataFrame) -> DataFrame:
    """The fact with product names alone: every (order, product name) of
    ``sales_lines`` without its other joins, for reports on what is bought."""
    return (fact.join(_product_lookup(products), F.col("fk_product") == F.col("_product"), "left")
            .select(*M.FACT_COLUMNS, "product_name"))


# The fact's order-level columns: equal for all lines of one header row.
ORDER_KEYS = ["pk_sales_order", "fk_customer", "fk_credit_card", "fk_ship_to_address", "order_date"]
ORDER_ATTRIBUTES = ["card_type", "customer_full_name", "city", "state_name", "country_name",
                    "order_year", "year_month"]


def sales_wide(fact: DataFrame, products: DataFrame, cards: DataFrame, reasons: DataFrame,
               customers: DataFrame, addresses: DataFrame, dates: DataFrame) -> DataFrame:
    """The fact mart joined to the six dimension marts.  No fact row is
    lost; an order without reasons has a NULL reason, and an order whose
    date has no midnight dimension row has NULL year and month label.

    The dimensions are attached to the fact's distinct order-level key
    tuples (one per header row, a fraction of the lines; the distinct is
    partially aggregated before its shuffle), which then meet the lines
    again in one join on the order id and the nullable keys (NULL-safe).
    The lines are shuffled twice, for that join and for the reason bridge,
    instead of once per large dimension; the deduplication of
    ``sales_lines`` reuses the bridge's partitioning by order."""
    orders = attach_order_attributes(fact.select(*ORDER_KEYS).distinct(), cards, customers, addresses, dates)
    orders = orders.select(*[F.col(k).alias(f"_o_{k}") for k in ORDER_KEYS], *ORDER_ATTRIBUTES)
    cond = [F.col("pk_sales_order") == F.col("_o_pk_sales_order")]
    cond += [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in ORDER_KEYS[1:]]
    x = fact.join(orders, cond, "left")
    x = x.join(_product_lookup(products), F.col("fk_product") == F.col("_product"), "left")
    x = x.join(_reason_lookup(reasons), F.col("pk_sales_order") == F.col("_reason_order"), "left")
    return x.select(*WIDE_COLUMNS)


def sales_wide_from_staging(headers: DataFrame, details: DataFrame, products: DataFrame,
                            cards: DataFrame, reasons: DataFrame, customers: DataFrame,
                            addresses: DataFrame, dates: DataFrame) -> DataFrame:
    """``sales_wide`` straight from the staged headers and lines and the
    dimension marts, attaching order-level attributes before the lines."""
    orders = attach_order_attributes(headers.select(*M.HEADER_FACT_COLUMNS), cards, customers,
                                     addresses, dates)
    lines = _lookup(details.select(F.col("fk_sales_order").alias("_order"), *M.DETAIL_FACT_COLUMNS),
                    "_order")
    x = (orders
         .join(_reason_lookup(reasons), F.col("pk_sales_order") == F.col("_reason_order"), "left")
         .join(lines, F.col("pk_sales_order") == F.col("_order"), "left"))
    x = M.line_measures(x)
    x = x.join(_product_lookup(products), F.col("fk_product") == F.col("_product"), "left")
    return x.select(*WIDE_COLUMNS)


def rank_in_order(wide: DataFrame) -> DataFrame:
    """Adds ``_rank``: 1 for the row of each (order, product name) that
    ``sales_lines`` keeps."""
    keys = ["pk_sales_order", "product_name"]
    rest = [c for c in WIDE_COLUMNS if c not in keys and c not in DEDUP_ORDER]
    order = [F.col(c).asc_nulls_last() for c in DEDUP_ORDER + rest]
    return wide.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def first_in_order(ranked: DataFrame) -> DataFrame:
    """The sales lines among rows that ``rank_in_order`` has numbered."""
    return ranked.where(F.col("_rank") == 1).drop("_rank").withColumn("year_month", month_key("year_month"))


def sales_lines(wide: DataFrame) -> DataFrame:
    """One row per (order, product name), a NULL name being one value.

    The survivor is the first row by fk_product, quantity, price, discount
    and reason name, then by the remaining columns in output order, all
    ascending with NULLs last; ``year_month`` becomes 'yyyy-MM'.  Running it
    on its own output changes nothing."""
    return first_in_order(rank_in_order(wide))


def _gathered_first(df: DataFrame, shared: str, keys: list[str], order: list[str]) -> DataFrame:
    """The first row of each ``keys`` by ``order``, NULLs last.  Rows are dealt
    out by ``shared``, one of the keys, before the only sort."""
    first = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.repartition(shared).withColumn("_rank", F.row_number().over(first)).where("_rank = 1").drop("_rank")


def _first_of_key(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row a key with the first values of ``columns`` in their order, NULLs
    last.  As an aggregate it has unique keys, so Spark leaves out its left join
    where a report reads none of the columns."""
    flagged = F.struct(*[x for c in columns for x in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))])
    return (df.select(key, *columns).repartition(key).groupBy(key).agg(F.min(flagged).alias("_first"))
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in columns]))


def sales_lines_from_staging(headers: DataFrame, details: DataFrame, products: DataFrame,
                             cards: DataFrame, reasons: DataFrame, customers: DataFrame,
                             addresses: DataFrame, dates: DataFrame) -> DataFrame:
    """``sales_lines`` straight from the staged headers and lines.

    The rows of an order in ``sales_wide`` are all combinations of its header
    rows, lines, reasons and dimension rows, and they are ranked by the line's
    columns, then the reason, the header's and the dimensions'.  So the first
    combination is made of the first row of each, found before they are joined."""
    orders = _gathered_first(headers.select(*M.HEADER_FACT_COLUMNS), "pk_sales_order", ["pk_sales_order"],
                             [c for c in WIDE_COLUMNS if c in M.HEADER_FACT_COLUMNS and c != "pk_sales_order"])
    orders = attach_order_attributes(orders, _first_of_key(cards, "pk_credit_card", ["card_type"]),
                                     _first_of_key(customers, "pk_customer", ["customer_full_name"]),
                                     _first_of_key(addresses, "pk_address", ["city", "state_name", "country_name"]), dates)
    lines = _lookup(details.select(F.col("fk_sales_order").alias("_order"), *M.DETAIL_FACT_COLUMNS), "_order")
    lines = lines.join(_product_lookup(products), F.col("fk_product") == F.col("_product"), "left").drop("_product")
    lines = _gathered_first(lines, "_order", ["_order", "product_name"], M.DETAIL_FACT_COLUMNS)
    reason = _first_of_key(_reason_lookup(reasons), "_reason_order", ["sales_reason_name"])
    x = (orders.join(reason, F.col("pk_sales_order") == F.col("_reason_order"), "left")
         .join(lines, F.col("pk_sales_order") == F.col("_order"), "left"))
    return M.line_measures(x).select(*WIDE_COLUMNS).withColumn("year_month", month_key("year_month"))


# Dimensions that grow with the data -> raw tables they are built from.
GROWING_DIMENSIONS = {
    "dim_customers": ("customer_account", "person", "retail_store"),
    "dim_addresses": ("address",),
    "dim_credit_cards": ("creditcard",),
}


class SalesModel:
    """Staging views, marts, ``sales_wide`` and ``sales_lines`` over one set
    of raw tables, each built lazily once and shared by every caller.

    A dimension that grows with the data is marked for broadcast while its
    raw tables and its own rows stay under ``MAX_GROWING_ROWS``; the raw
    tables are counted first (footer reads only), so a large warehouse
    never pays for counting a joined dimension."""

    def __init__(self, sources: Mapping[str, DataFrame]):
        self.sources = sources
        self._frames: dict[str, DataFrame] = {}

    def _memo(self, name: str, build) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = build()
        return self._frames[name]

    def staging(self, name: str) -> DataFrame:
        builder, table = {**S.STAGING_MODELS, **S.OPTIONAL_STAGING_MODELS}[name]
        return self._memo(name, lambda: builder(self.sources[table]))

    def mart(self, name: str) -> DataFrame:
        inputs = [self.staging(n) for n in M.MART_INPUTS[name]]
        return self._memo(name, lambda: self._size_checked(name, M.MART_BUILDERS[name](*inputs)))

    def _size_checked(self, name: str, df: DataFrame) -> DataFrame:
        bases = GROWING_DIMENSIONS.get(name)
        if bases and all(at_most(self.sources[b], MAX_GROWING_ROWS) for b in bases) \
                and at_most(df, MAX_GROWING_ROWS):
            return F.broadcast(df)
        return df

    def relation(self, name: str) -> DataFrame:
        """Any staging model or mart by name."""
        return self.mart(name) if name in M.MART_INPUTS else self.staging(name)

    def _star_inputs(self) -> list[DataFrame]:
        return [self.staging("stg_sales_order_headers"), self.staging("stg_sales_order_details"),
                self.mart("dim_products"), self.mart("dim_credit_cards"), self.mart("dim_sales_reasons"),
                self.mart("dim_customers"), self.mart("dim_addresses"), self.mart("dim_dates")]

    def wide(self) -> DataFrame:
        return self._memo("sales_wide", lambda: sales_wide_from_staging(*self._star_inputs()))

    def lines(self) -> DataFrame:
        return self._memo("sales_lines", lambda: sales_lines_from_staging(*self._star_inputs()))


def wide_from_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """``sales_wide`` over stored marts, keyed by mart name.  A growing
    dimension gets a broadcast hint while its rows, counted from the stored
    files' footers, are under the bound."""
    dims = {n: bounded_broadcast(marts[n], MAX_GROWING_ROWS) for n in GROWING_DIMENSIONS}
    return sales_wide(marts["fct_sales_orders"], marts["dim_products"], dims["dim_credit_cards"],
                      marts["dim_sales_reasons"], dims["dim_customers"], dims["dim_addresses"],
                      marts["dim_dates"])


# Equivalent SQL (DuckDB dialect).  STAR_CTES defines every staging model,
# mart, sales_wide and sales_lines as common table expressions over the raw
# tables; each analysis appends its own SELECT.
SALES_WIDE_SQL = """
    SELECT f.*, p.product_name, c.card_type, r.sales_reason_name, cu.customer_full_name,
           a.city, a.state_name, a.country_name, d.order_year, d.year_month
    FROM fct_sales_orders f
    LEFT JOIN dim_products p ON f.fk_product = p.pk_product
    LEFT JOIN dim_credit_cards c ON f.fk_credit_card = c.pk_credit_card
    LEFT JOIN dim_sales_reasons r ON f.pk_sales_order = r.pk_sales_order
    LEFT JOIN dim_customers cu ON f.fk_customer = cu.pk_customer
    LEFT JOIN dim_addresses a ON f.fk_ship_to_address = a.pk_address
    LEFT JOIN dim_dates d ON CAST(f.order_date AS TIMESTAMP) = d.order_date"""

SALES_LINES_SQL = """
    SELECT * EXCLUDE (year_month),
           COALESCE(strftime(try_strptime(year_month, '%b%Y'), '%Y-%m'), year_month) AS year_month
    FROM sales_wide
    QUALIFY row_number() OVER (
        PARTITION BY pk_sales_order, product_name
        ORDER BY """ + ", ".join(f"{c} ASC NULLS LAST" for c in DEDUP_ORDER + [
            c for c in WIDE_COLUMNS if c not in ("pk_sales_order", "product_name") and c not in DEDUP_ORDER]) + """
    ) = 1"""


def _star_ctes() -> str:
    parts = [*S.STAGING_SQL.items(), *M.MART_SQL.items(),
             ("sales_wide", SALES_WIDE_SQL), ("sales_lines", SALES_LINES_SQL)]
    return "WITH " + ",\n".join(f"{name} AS ({sql}\n)" for name, sql in parts) + "\n"


STAR_CTES = _star_ctes()
