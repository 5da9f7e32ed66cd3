"""Top-n helpers with deterministic, never-repeating ranks.

Global top-n limits first (Spark plans ``TakeOrderedAndProject``: every
task keeps its own n best rows, so at most n rows per task reach the final
merge) and only then numbers the n survivors.  Per-group top-n uses
``row_number`` under a rank filter, which Spark turns into a partial
``WindowGroupLimit`` before the shuffle, so no group ships more than n rows
per task however large it is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The n first rows of ``df`` by ``order`` with ``rank`` 1..n."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_rows_per_group(df: DataFrame, n: int, groups: Sequence[str], order: Sequence[Column],
                       rank_col: str = "rank") -> DataFrame:
    """The n first rows of each group by ``order`` with ``rank`` 1..n."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def best_of(measure: str, key: str) -> Column:
    """Aggregate giving struct(neg, key) of the row with the largest
    ``measure``, ties going to the smallest ``key``; NULL keys are ignored."""
    return F.min(F.when(F.col(key).isNotNull(), F.struct((-F.col(measure)).alias("neg"), F.col(key).alias("key"))))
