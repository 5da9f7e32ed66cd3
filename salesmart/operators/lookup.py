"""Broadcasting a lookup only when its size is proven small.

Catalyst sizes a join side from file statistics, which overestimates a
derived lookup (the midnight rows of the date dimension are estimated at
the size of the whole order table they come from, a joined dimension at
the product of its inputs) and so shuffles the large side needlessly.
``bounded_broadcast`` counts rows first: at or under the bound the lookup
is broadcast, above it the frame is returned unchanged and Spark chooses
the join (sort-merge, with adaptive skew handling) as for any other table.

A count over a plain projection of a Parquet table reads no column data,
only row-group footers, so checking a raw table is cheap at any size; a
derived lookup is only counted once its inputs are known to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bounds for the lookups broadcast to joins.  A calendar-day lookup has
# at most one row per day (100,000 rows is over 270 years); the fixed
# lookup tables (products, states, countries, reasons) hold hundreds of
# rows; the dimensions that grow with the data (customers, addresses,
# cards) are broadcast only while they stay under 500,000 rows of a key and
# a few short names, a few tens of megabytes.
MAX_DAY_ROWS = 100_000
MAX_FIXED_ROWS = 200_000
MAX_GROWING_ROWS = 500_000


def at_most(df: DataFrame, max_rows: int) -> bool:
    return df.count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int, measure: DataFrame | None = None) -> DataFrame:
    """``df`` with a broadcast hint when ``measure`` (an upper bound on its
    rows, ``df`` itself by default) holds at most ``max_rows`` rows."""
    return F.broadcast(df) if at_most(measure if measure is not None else df, max_rows) else df
