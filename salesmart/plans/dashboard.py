"""Serving the dashboard from the stored marts.

:class:`MartQueryCache` runs the star query over the stored marts once and
keeps the result as a stored table next to the marts until a refresh is
requested or the time to live has passed.  Keeping it in storage rather
than in executor memory means a lost executor costs nothing: readers go on
scanning the stored result, which is as large as the fact times the
reasons per order and would not fit in memory at full scale anyway.  :func:`dashboard_refresh` recomputes
every figure of the four dashboard tabs for one filter state.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import customers as C
from salesmart.operators import geography as G
from salesmart.operators import overview as O
from salesmart.operators import products as P
from salesmart.operators.filters import FilterState, filter_sales, promotion_rows
from salesmart.operators.star import first_in_order, rank_in_order, wide_from_marts
from salesmart.plans.warehouse import MARTS, stored_marts
from salesmart.sources import TableStore

DEFAULT_TTL_SECONDS = 3600
CACHED_STAR = "sales_wide_cached"


class MartQueryCache:
    """A query over the stored marts, kept for reuse.

    Without ``sql`` the query is the dashboard's star join (``sales_wide``).
    With ``sql``, the current version of every mart is registered as a
    temporary view under its own name and the statement runs over them."""

    def __init__(self, store: TableStore, sql: str | None = None, name: str = CACHED_STAR,
                 ttl_seconds: float = DEFAULT_TTL_SECONDS, clock: Callable[[], float] = time.monotonic):
        self.store = store
        self.sql = sql
        self.name = name
        self.ttl = ttl_seconds
        self.clock = clock
        self._result: DataFrame | None = None
        self._at = 0.0
        self.computations = 0

    def _compute(self) -> DataFrame:
        marts = stored_marts(self.store, MARTS)
        if self.sql is None:
            return wide_from_marts(marts)
        for name, df in marts.items():
            df.createOrReplaceTempView(name)
        return self.store.spark.sql(self.sql)

    def refresh(self) -> None:
        """Drops the kept result; the next request recomputes it."""
        self._result = None

    def get(self) -> DataFrame:
        if self._result is not None and self.clock() - self._at < self.ttl:
            return self._result
        self.refresh()
        self.store.write(self.name, self._compute())
        self._result, self._at = self.store.read(self.name), self.clock()
        self.computations += 1
        return self._result


FILTERED_STAR = "dashboard_rows"


def _long(df: DataFrame, tab: str, figure: str, item: str | None, measures: list[str]) -> DataFrame:
    """Unpivots a report into (tab, figure, item, measure, value, day);
    numbers go to ``value`` and dates to ``day``."""
    item_col = F.col(item).cast("string") if item else F.lit(None).cast("string")
    dates = {name for name, kind in df.dtypes if kind == "date"}

    def cell(m: str):
        value, day = (F.lit(None), F.col(m)) if m in dates else (F.col(m), F.lit(None))
        return F.struct(F.lit(m).alias("measure"), value.cast("double").alias("value"), day.cast("date").alias("day"))
    return (df.select(item_col.alias("item"), F.explode(F.array(*map(cell, measures))).alias("m"))
            .select(F.lit(tab).alias("tab"), F.lit(figure).alias("figure"), "item", "m.measure", "m.value", "m.day"))


def dashboard_figures(lines: DataFrame, wide: DataFrame, geolocations: DataFrame | None = None) -> DataFrame:
    """Every figure of the four tabs over already filtered frames, as one
    long table (tab, figure, item, measure, value, day).  The revenue map's
    points need the coordinates of places in ``geolocations``."""
    summary = P.product_summary(lines)
    geo = G.geo_summary(lines)
    promo = promotion_rows(wide)
    top_rows = P.top_product_rows(wide)
    revenue = O.revenue_by_dimension(lines)
    kpis = O.sales_kpis(lines)
    parts = [
        _long(kpis, "overview", "sales_kpis", None,
              ["orders", "quantity", "gross", "net", "avg_net_ticket", "avg_lead_time_days"]),
        _long(O.monthly_sales(lines), "overview", "monthly_sales", "year_month",
              ["net", "gross", "quantity", "orders"]),
        _long(O.top_by_revenue(revenue).withColumn("item", F.concat_ws("|", "dimension", "rank", "value")),
              "overview", "top_by_revenue", "item", ["gross"]),
        _long(summary, "products", "product_summary", "product_name",
              ["orders", "quantity", "gross", "net", "avg_net_ticket"]),
        _long(P.product_leaders(summary).withColumn("item", F.concat_ws("|", "measure", "product_name")),
              "products", "product_leaders", "item", ["value"]),
        _long(P.top_products(summary).withColumn("item", F.concat_ws("|", "ranking", "rank", "product_name")),
              "products", "top_products", "item", ["avg_net_ticket", "gross"]),
        _long(P.product_reason_mix(top_rows).withColumn("item", F.concat_ws("|", "product_name",
                                                                               "sales_reason_name")),
              "products", "product_reason_mix", "item", ["quantity"]),
        _long(P.product_card_mix(top_rows).withColumn("item", F.concat_ws("|", "product_name", "card_type")),
              "products", "product_card_mix", "item", ["quantity"]),
        _long(P.promotion_leader(promo), "products", "promotion_leader", "product_name", ["quantity"]),
        _long(P.top_promoted_products(promo).withColumn("item", F.concat_ws("|", "rank", "product_name")),
              "products", "top_promoted_products", "item", ["quantity"]),
        _long(C.customer_concentration(lines), "customers", "customer_concentration", "top_customer",
              ["top_customer_gross", "top10_gross", "top_pct"]),
        _long(C.customer_frequency(lines), "customers", "customer_frequency", None,
              ["named_customers", "orders_per_customer", "customer_total"]),
        _long(C.card_type_distribution(lines), "customers", "card_type_distribution", "card_type", ["lines"]),
        _long(C.reason_distribution(wide), "customers", "reason_distribution", "sales_reason_name",
              ["occurrences"]),
        _long(C.customer_summary(wide), "customers", "customer_summary", "customer_full_name",
              ["gross", "orders", "quantity", "avg_gross_ticket", "last_order_date"]),
        _long(C.customer_ranking(lines).withColumn("item", F.concat_ws("|", "rank", "customer_full_name")),
              "customers", "customer_ranking", "item", ["gross", "orders", "avg_gross_ticket", "last_order_date"]),
        _long(geo.withColumn("item", F.concat_ws("|", "level", "place")), "places", "geo_summary", "item",
              ["gross", "orders", "quantity"]),
        _long(G.geo_leaders(geo).withColumn("item", F.concat_ws("|", "level", "place")),
              "places", "geo_leaders", "item", ["gross"]),
        _long(G.city_concentration(geo), "places", "city_concentration", None,
              ["top10_gross", "city_gross", "top_share"]),
        _long(G.top_region_product_tickets(G.region_product_ticket(lines))
              .withColumn("item", F.concat_ws("|", "level", "rank", "place", "product_name")),
              "places", "top_region_product_tickets", "item", ["gross", "orders", "avg_gross_ticket"]),
        _long(G.city_ranking(lines).withColumn("item", F.concat_ws("|", "rank", "city", "state_name",
                                                                   "country_name")),
              "places", "city_ranking", "item", ["gross", "orders", "quantity"]),
    ]
    if geolocations is not None:
        points = G.geo_points(lines, geolocations).withColumn("item", F.concat_ws("|", "level", "place"))
        parts.append(_long(points, "places", "geo_points", "item",
                           ["gross", "orders", "quantity", "latitude", "longitude"]))
    # Every part has the same columns in the same order.
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def dashboard_refresh(store: TableStore, state: FilterState, geolocations: DataFrame | None = None) -> DataFrame:
    """All dashboard figures for one filter state, from the stored marts.

    The star join runs once: its filtered rows are stored next to the marts,
    each numbered within its order and product, so that the deduplicated lines
    are a part of them.  The twenty-odd reports read only the columns they
    need from there."""
    ranked = rank_in_order(wide_from_marts(stored_marts(store, MARTS)))
    store.write(FILTERED_STAR, filter_sales(ranked, state))
    rows = store.read(FILTERED_STAR)
    return dashboard_figures(first_in_order(rows), rows.drop("_rank"), geolocations)
