"""Column expressions.

Every function returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.  Money stays decimal:
``gross_total`` is exact at four places and ``net_total`` at eight.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

ColumnOrName = Column | str

GROSS_TYPE = DecimalType(38, 4)
NET_TYPE = DecimalType(38, 8)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c: ColumnOrName, mapping: Mapping, default: str | None) -> Column:
    """Searched CASE: exact matches map to labels, everything else (NULL too)
    to ``default``; a ``None`` default leaves unmatched values NULL."""
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == F.lit(code), F.lit(label)) if expr is None else expr.when(c == F.lit(code), F.lit(label))
    if default is not None:
        return expr.otherwise(F.lit(default))
    return expr


def full_name(first: ColumnOrName, middle: ColumnOrName, last: ColumnOrName) -> Column:
    """First, middle and last name joined by single spaces, a NULL part read as
    an empty string; so a missing middle name leaves two adjacent spaces."""
    def part(c):
        return F.coalesce(_col(c), F.lit(""))

    return F.concat(part(first), F.lit(" "), part(middle), F.lit(" "), part(last))


def month_name(ts: ColumnOrName) -> Column:
    """English three-letter month, 'Jan' to 'Dec'."""
    return F.date_format(_col(ts), "MMM")


def month_label(ts: ColumnOrName) -> Column:
    """Month abbreviation followed by the year, e.g. 'May2023'."""
    return F.date_format(_col(ts), "MMMyyyy")


def month_key(label: ColumnOrName) -> Column:
    """Turns a 'May2023' label into sortable '2023-05'.  A value that is not
    such a label (for example one already converted) is kept, so the
    rewrite is idempotent; NULL stays NULL."""
    label = _col(label)
    return F.coalesce(F.date_format(F.try_to_date(label, "MMMyyyy"), "yyyy-MM"), label)


def gross_total(qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Quantity times unit price, exact at four decimal places."""
    return (_col(qty).cast(DecimalType(20, 0)) * _col(price)).cast(GROSS_TYPE)


def net_total(qty: ColumnOrName, price: ColumnOrName, discount: ColumnOrName) -> Column:
    """Quantity times unit price times (1 - discount), exact at eight places.

    The operands are narrowed first so that Spark's decimal product keeps all
    eight fractional digits instead of rounding to six."""
    gross = gross_total(qty, price).cast(DecimalType(28, 4))
    keep = (F.lit(1) - _col(discount)).cast(DecimalType(9, 4))
    return (gross * keep).cast(NET_TYPE)


def lead_time_shipping(ordered: ColumnOrName, shipped: ColumnOrName) -> Column:
    """Days from order to shipment; NULL when either date is NULL."""
    return F.datediff(_col(shipped), _col(ordered))


def order_delayed(shipped: ColumnOrName, due: ColumnOrName) -> Column:
    """Shipped after the due date; false when either date is NULL."""
    return F.coalesce(_col(shipped) > _col(due), F.lit(False))


def discount_applied(discount: ColumnOrName) -> Column:
    """Discount above zero; NULL when the discount is NULL."""
    return _col(discount) > F.lit(0)


def ratio(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a / b as a double, and 0 when b is 0 or NULL."""
    return F.coalesce(F.try_divide(_col(a).cast("double"), _col(b).cast("double")), F.lit(0.0))


def whole_days(x: ColumnOrName) -> Column:
    """Truncates toward zero; NULL stays NULL."""
    return _col(x).cast("bigint")


def contains_ci(c: ColumnOrName, text: str) -> Column:
    """Case-insensitive substring test; NULL never matches."""
    return F.coalesce(F.lower(_col(c)).contains(text.lower()), F.lit(False))


def place_key(city: ColumnOrName, state: ColumnOrName, country: ColumnOrName) -> Column:
    """'city, state, country'; NULL when any part is NULL."""
    return F.concat(_col(city), F.lit(", "), _col(state), F.lit(", "), _col(country))


def empty_sum(c: ColumnOrName, data_type: DataType | str) -> Column:
    """SUM that gives 0 instead of NULL over no values."""
    return F.coalesce(F.sum(_col(c)), F.lit(0).cast(data_type)).cast(data_type)


def as_text(c: ColumnOrName, data_type: DataType) -> Column:
    """A value as report text: integers as digits, booleans as 'true' or
    'false', timestamps as 'yyyy-MM-dd HH:mm:ss', strings unchanged."""
    c = _col(c)
    name = data_type.typeName()
    if name in ("timestamp_ntz", "timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if name == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")
