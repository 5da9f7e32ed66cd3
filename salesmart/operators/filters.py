"""The dashboard's filter state and the row filters built on it.

A filter state is a closed date range plus value lists on seven columns.
An empty list restricts nothing, a ``None`` inside a list matches NULL
values, and values compare exactly (no case folding, trimming or Unicode
normalisation).  The state turns into one Column predicate, so Catalyst
can push its terms down as far as the plan allows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import GROSS_TYPE, contains_ci, empty_sum
from salesmart.operators.star import STAR_CTES

# Filterable column -> FilterState field holding its accepted values.
FILTER_COLUMNS = {
    "product_name": "products",
    "card_type": "card_types",
    "city": "cities",
    "state_name": "states",
    "country_name": "countries",
    "sales_reason_name": "reasons",
    "status": "statuses",
}


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def membership(column: str, values) -> Column | None:
    """``column IN values``, where a ``None`` in ``values`` matches NULL;
    None (no restriction) for an empty list."""
    values = list(values or ())
    if not values:
        return None
    present = [v for v in values if v is not None]
    terms = []
    if present:
        terms.append(F.col(column).isin(present))
    if len(present) < len(values):
        terms.append(F.col(column).isNull())
    pred = terms[0]
    for t in terms[1:]:
        pred = pred | t
    return F.coalesce(pred, F.lit(False))


def date_range_predicate(start, end, column: str = "order_date") -> Column | None:
    """start <= column <= end, both days included; None unless both ends
    are given."""
    start, end = _as_date(start), _as_date(end)
    if start is None or end is None:
        return None
    return F.col(column).between(F.lit(start), F.lit(end))


@dataclass(frozen=True)
class FilterState:
    start: dt.date | str | None = None
    end: dt.date | str | None = None
    products: tuple = ()
    card_types: tuple = ()
    cities: tuple = ()
    states: tuple = ()
    countries: tuple = ()
    reasons: tuple = ()
    statuses: tuple = ()

    def predicate(self) -> Column | None:
        """The AND of every active term; None when nothing restricts."""
        terms = [date_range_predicate(self.start, self.end)]
        terms += [membership(col, getattr(self, field)) for col, field in FILTER_COLUMNS.items()]
        terms = [t for t in terms if t is not None]
        if not terms:
            return None
        pred = terms[0]
        for t in terms[1:]:
            pred = pred & t
        return pred


def filter_date_range(df: DataFrame, start=None, end=None) -> DataFrame:
    """Rows whose order_date lies in [start, end]; every row when either
    end is missing."""
    pred = date_range_predicate(start, end)
    return df if pred is None else df.where(pred)


def filter_sales(df: DataFrame, state: FilterState) -> DataFrame:
    """Rows meeting every condition of the filter state, unchanged."""
    pred = state.predicate()
    return df if pred is None else df.where(pred)


def filter_options(lines: DataFrame) -> DataFrame:
    """(field, value) pairs a user can filter by: 'min_order_date' and
    'max_order_date' as 'yyyy-MM-dd', then each distinct value (NULL
    included) of the seven filterable columns.  One pass for the values,
    with map-side distinct before the shuffle."""
    bounds = lines.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi")).select(
        F.explode(F.array(
            F.struct(F.lit("min_order_date").alias("field"), F.date_format("lo", "yyyy-MM-dd").alias("value")),
            F.struct(F.lit("max_order_date").alias("field"), F.date_format("hi", "yyyy-MM-dd").alias("value")),
        )).alias("o")).select("o.field", "o.value")
    pairs = ", ".join(f"'{c}', {c}" for c in FILTER_COLUMNS)
    values = lines.selectExpr(f"stack({len(FILTER_COLUMNS)}, {pairs}) AS (field, value)").distinct()
    return bounds.unionByName(values)


def promotion_rows(wide: DataFrame) -> DataFrame:
    """Rows whose reason name contains 'promo' in any letter case."""
    return wide.where(contains_ci("sales_reason_name", "promo"))


def reason_filter_totals(lines: DataFrame, wide: DataFrame, reasons=("Promoção",)) -> DataFrame:
    """Matched rows, distinct orders and gross under a reason filter, on the
    deduplicated lines and on the line-and-reason rows."""
    def totals(frame: str, df: DataFrame) -> DataFrame:
        return filter_sales(df, FilterState(reasons=tuple(reasons))).agg(
            F.count(F.lit(1)).alias("matched_rows"),
            F.countDistinct("pk_sales_order").alias("orders"),
            empty_sum("gross_total", GROSS_TYPE).alias("gross"),
        ).select(F.lit(frame).alias("frame"), "matched_rows", "orders", "gross")

    return totals("lines", lines).unionByName(totals("wide", wide))


# Equivalent SQL (DuckDB dialect) for the filters with this module's
# default parameters.
FILTER_DATE_RANGE_SQL = STAR_CTES + """
SELECT * FROM sales_lines WHERE order_date BETWEEN DATE '2023-03-01' AND DATE '2023-06-30'"""

FILTER_SALES_WHERE = """
    order_date BETWEEN DATE '2022-01-01' AND DATE '2023-12-31'
    AND (card_type IN ('Nimbus') OR card_type IS NULL)
    AND country_name IN ('Norvale', 'Ostréa')
    AND status IN ('Entregue', 'Cancelado')"""

FILTER_SALES_SQL = STAR_CTES + "SELECT * FROM sales_lines WHERE" + FILTER_SALES_WHERE

FILTER_OPTIONS_SQL = STAR_CTES + """
SELECT 'min_order_date' AS field, strftime(min(order_date), '%Y-%m-%d') AS value FROM sales_lines
UNION ALL SELECT 'max_order_date', strftime(max(order_date), '%Y-%m-%d') FROM sales_lines
UNION ALL SELECT DISTINCT * FROM (
    SELECT 'product_name' AS field, product_name AS value FROM sales_lines
    UNION ALL SELECT 'card_type', card_type FROM sales_lines
    UNION ALL SELECT 'city', city FROM sales_lines
    UNION ALL SELECT 'state_name', state_name FROM sales_lines
    UNION ALL SELECT 'country_name', country_name FROM sales_lines
    UNION ALL SELECT 'sales_reason_name', sales_reason_name FROM sales_lines
    UNION ALL SELECT 'status', status FROM sales_lines)"""

PROMOTION_ROWS_SQL = STAR_CTES + """
SELECT * FROM sales_wide WHERE lower(sales_reason_name) LIKE '%promo%'"""

REASON_FILTER_TOTALS_SQL = STAR_CTES + """
SELECT 'lines' AS frame, count(*) AS matched_rows, count(DISTINCT pk_sales_order) AS orders,
       CAST(COALESCE(sum(gross_total), 0) AS DECIMAL(38,4)) AS gross
FROM sales_lines WHERE sales_reason_name IN ('Promoção')
UNION ALL
SELECT 'wide', count(*), count(DISTINCT pk_sales_order), CAST(COALESCE(sum(gross_total), 0) AS DECIMAL(38,4))
FROM sales_wide WHERE sales_reason_name IN ('Promoção')"""
