"""Keeping the stored fact current from changed source rows.

The stored fact is partitioned by order month.  Each run takes the header
and line rows modified after the last committed watermark, finds the
orders they touch, and recomputes those orders' fact rows from every row
delivered so far.  Only the month partitions that hold a touched order,
before or after the change, are rewritten: their untouched rows are copied
and the recomputed rows added.  Finding those months reads just the order
id of the stored rows (one column), so a run costs the size of the change
and of the months it lands in, not of the whole table.

Each run writes its partitions to a fresh version folder and then commits
one manifest entry holding the new watermark and, for every month, the
version folder that currently holds it.  A run that stops before its
commit leaves the previous manifest in place, so the next run simply redoes
that batch: no row is lost or doubled.  Late rows (modified long after
their order date) are picked up by the watermark like any other.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.lookup import bounded_broadcast
from salesmart.operators.marts import FACT_COLUMNS, fct_sales_orders
from salesmart.operators.staging import stg_sales_order_details, stg_sales_order_headers
from salesmart.sources import TableStore
from salesmart.sources.schemas import RAW_SCHEMAS
from salesmart.sources.store import new_version

FACT_TABLE = "fct_sales_orders_incremental"
MONTH = "order_month"
NULL_MONTH = "none"

# Changed-order sets up to this many ids are broadcast to the joins that
# pick out their rows; larger batches are shuffled like any other join.
MAX_BROADCAST_CHANGES = 5_000_000


def _ntz(value: dt.datetime):
    """A timestamp literal without time zone, compared as stored."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _month(col: str = "order_date"):
    return F.coalesce(F.date_format(col, "yyyy-MM"), F.lit(NULL_MONTH))


class IncrementalFact:
    def __init__(self, store: TableStore, table: str = FACT_TABLE):
        self.store = store
        self.spark = store.spark
        self.table = table

    def _state(self) -> tuple[dt.datetime | None, dict[str, str]]:
        entry = self.store.current(self.table)
        if entry is None or not entry["note"]:
            return None, {}
        state = json.loads(entry["note"])
        mark = dt.datetime.fromisoformat(state["watermark"]) if state["watermark"] else None
        return mark, state["partitions"]

    def _rows_at_watermark(self) -> int | None:
        return json.loads(self.store.current(self.table)["note"]).get("rows_at_watermark")

    def watermark(self) -> dt.datetime | None:
        return self._state()[0]

    def _month_path(self, version: str, month: str) -> str:
        return f"{self.store.root}/{self.table}/v{version}/{MONTH}={month}"

    def _read_months(self, partitions: dict[str, str], months=None) -> DataFrame | None:
        paths = [self._month_path(v, m) for m, v in sorted(partitions.items())
                 if months is None or m in months]
        if not paths:
            return None
        return (self.spark.read.option("recursiveFileLookup", "true").parquet(*paths)
                .select(*FACT_COLUMNS))

    def read(self) -> DataFrame:
        """The stored fact, with the columns of ``fct_sales_orders``."""
        df = self._read_months(self._state()[1])
        if df is not None:
            return df
        empty = [self.spark.createDataFrame([], RAW_SCHEMAS[n]) for n in ("salesorderheader", "salesorderdetail")]
        return fct_sales_orders(stg_sales_order_headers(empty[0]), stg_sales_order_details(empty[1]))

    def run(self, headers: DataFrame, details: DataFrame, upto: dt.datetime | None = None) -> bool:
        """Merges the rows modified since the watermark (and at or before
        ``upto`` when given).  Rows with the watermark's own time are read
        again, since a later delivery can share it; orders are replaced
        whole, so none is doubled.  Returns False when there was nothing new."""
        low, partitions = self._state()

        def window(df: DataFrame) -> DataFrame:
            cond = F.lit(True)
            if low is not None:
                cond = cond & (F.col("modifieddate") >= _ntz(low))
            if upto is not None:
                cond = cond & (F.col("modifieddate") <= _ntz(upto))
            return df.where(cond)

        touched = (window(headers).select(F.col("salesorderid").alias("_order"), "modifieddate")
                   .unionByName(window(details).select(F.col("salesorderid").alias("_order"), "modifieddate")))
        high = touched.agg(F.max("modifieddate")).first()[0]
        if high is None:
            return False
        at_high = touched.where(F.col("modifieddate") == _ntz(high)).count()
        if high == low and at_high == self._rows_at_watermark():
            return False

        changed = bounded_broadcast(touched.where(F.col("_order").isNotNull()).select("_order").distinct(),
                                    MAX_BROADCAST_CHANGES)
        seen_h = headers.where(F.col("modifieddate") <= _ntz(high)).join(
            changed, F.col("salesorderid") == F.col("_order"), "left_semi")
        seen_d = details.where(F.col("modifieddate") <= _ntz(high)).join(
            changed, F.col("salesorderid") == F.col("_order"), "left_semi")
        fresh = (fct_sales_orders(stg_sales_order_headers(seen_h), stg_sales_order_details(seen_d))
                 .withColumn(MONTH, _month()))

        # Months holding a changed order now (old rows) or after the change.
        months = {r[0] for r in fresh.select(MONTH).distinct().collect()}
        old = self._read_months(partitions)
        if old is not None:
            months |= {r[0] for r in old.select("pk_sales_order", _month().alias(MONTH))
                       .join(changed, F.col("pk_sales_order") == F.col("_order"), "left_semi")
                       .select(MONTH).distinct().collect()}

        merged = fresh.select(*FACT_COLUMNS, MONTH)
        kept = self._read_months(partitions, months)
        if kept is not None:
            merged = (kept.join(changed, F.col("pk_sales_order") == F.col("_order"), "left_anti")
                      .withColumn(MONTH, _month()).select(*FACT_COLUMNS, MONTH)
                      .unionByName(merged))

        version = new_version()
        base = f"{self.store.root}/{self.table}/v{version}"
        written: set[str] = set()
        if months:
            merged.write.partitionBy(MONTH).mode("errorifexists").parquet(base)
            try:
                written = {r[0] for r in self.spark.read.parquet(base).select(MONTH).distinct().collect()}
            except AnalysisException:
                written = set()
        current = {m: v for m, v in partitions.items() if m not in months}
        current.update({str(m): version for m in written})
        note = json.dumps({"watermark": high.isoformat(), "partitions": current, "rows_at_watermark": at_high},
                          sort_keys=True)
        self.store.commit(self.table, version, note)
        return True

    def replay(self, headers: DataFrame, details: DataFrame, cutoffs) -> DataFrame:
        """Backfills by running once per cutoff, in order, then once more for
        everything after the last; returns the stored fact."""
        for cut in list(cutoffs) + [None]:
            self.run(headers, details, cut)
        return self.read()
