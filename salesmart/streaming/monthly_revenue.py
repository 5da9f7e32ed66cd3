"""Monthly revenue kept current while order lines stream in.

A stateful aggregation keeps running gross, net and quantity per order in the
query's checkpointed state, and every micro-batch writes the orders it
updated to ``<root>/updates/batch=<id>``, overwriting that folder if the batch
is replayed after a restart.  The order headers are joined only when the
report is read, so a line counts whether its header came before it, comes
later or is revised: until there is a header, its order waits in the totals.
The report takes each order's latest batch; lines without an order id are left
out.  Nothing is dropped for lateness, so the state keeps one small row per
order for good, on the executors' disks (RocksDB) instead of in their memory.
``compact`` folds the batches written so far into a versioned snapshot, so
reads stay proportional to the state and not to the number of batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from salesmart.functions import GROSS_TYPE, NET_TYPE, empty_sum, gross_total, net_total
from salesmart.operators.staging import stg_sales_order_details, stg_sales_order_headers
from salesmart.sources.schemas import RAW_SCHEMAS
from salesmart.sources.store import TableStore


ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def running_order_totals(line_stream: DataFrame) -> DataFrame:
    """Streaming running totals of gross, net and quantity per order id."""
    return (stg_sales_order_details(line_stream).where(F.col("fk_sales_order").isNotNull())
            .withColumn("gross_total", gross_total("order_quantity", "unit_price"))
            .withColumn("net_total", net_total("order_quantity", "unit_price", "unit_price_discount"))
            .groupBy(F.col("fk_sales_order").alias("pk_sales_order"))
            .agg(empty_sum("gross_total", GROSS_TYPE).alias("gross"),
                 empty_sum("net_total", NET_TYPE).alias("net"),
                 empty_sum("order_quantity", "bigint").alias("quantity")))


def start_monthly_revenue(spark: SparkSession, lines_path: str, root: str,
                          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Starts the stream over the parquet files at ``lines_path``; state
    and progress live under ``root`` (a shared folder)."""
    reader = spark.readStream.schema(RAW_SCHEMAS["salesorderdetail"]).option("maxFilesPerTrigger", 64)
    if "://" not in lines_path and os.path.isfile(lines_path):
        # A single file: watch its folder for that file name.
        reader = reader.option("pathGlobFilter", os.path.basename(lines_path))
        lines_path = os.path.dirname(lines_path)
    else:
        # A folder: take part files at any depth, as new files arrive.
        reader = reader.option("recursiveFileLookup", "true")
    stream = reader.parquet(lines_path)
    totals = running_order_totals(stream)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/updates/batch={batch_id}")

    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", f"{root}/checkpoint")
              .foreachBatch(write_batch))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    # A query keeps the settings it starts with, so other streams of the session are left as they are.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


SNAPSHOT = "order_totals"


def _latest(updates: DataFrame) -> DataFrame:
    """The newest (gross, net, quantity) of every order."""
    latest = F.max_by(F.struct("gross", "net", "quantity", "batch"), "batch")
    return (updates.groupBy("pk_sales_order").agg(latest.alias("v"))
            .select("pk_sales_order", "v.*"))


def current_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Latest running totals per order: the compacted snapshot, if
    any, overlaid with the batches written after it.  The batch filter
    prunes the update folders, so the read grows with the snapshot and the
    recent batches only."""
    store = TableStore(spark, f"{root}/compacted")
    entry = store.current(SNAPSHOT)
    updates = spark.read.parquet(f"{root}/updates")
    if entry is None:
        return _latest(updates)
    covered = int(entry["note"])
    recent = updates.where(F.col("batch") > covered)
    snapshot = store.read(SNAPSHOT).select("pk_sales_order", "gross", "net", "quantity", "batch")
    return _latest(snapshot.unionByName(recent))


def compact(spark: SparkSession, root: str) -> int:
    """Stores the current totals per order as a new snapshot
    version covering every batch written so far; returns that batch id.
    Nothing is deleted: later reads just skip the covered folders."""
    covered = spark.read.parquet(f"{root}/updates").agg(F.max("batch")).first()[0]
    if covered is None:
        return -1
    totals = current_order_totals(spark, root).where(F.col("batch") <= covered)
    TableStore(spark, f"{root}/compacted").write(SNAPSHOT, totals, note=str(covered))
    return int(covered)


def monthly_revenue(spark: SparkSession, root: str, headers: DataFrame) -> DataFrame:
    """Current monthly totals: per 'yyyy-MM', gross, net, quantity and
    distinct orders, by the raw order ``headers`` as they are now.  As in the
    fact, an order's lines count once for each of its header rows."""
    months = (stg_sales_order_headers(headers)
              .groupBy("pk_sales_order", F.date_format("order_date", "yyyy-MM").alias("year_month"))
              .agg(F.count(F.lit(1)).alias("rows")))
    times = F.col("rows").cast(DecimalType(9, 0))
    return (current_order_totals(spark, root).join(months, "pk_sales_order").groupBy("year_month")
            .agg(empty_sum(F.col("gross").cast(DecimalType(28, 4)) * times, GROSS_TYPE).alias("gross"),
                 empty_sum(F.col("net").cast(DecimalType(28, 8)) * times, NET_TYPE).alias("net"),
                 empty_sum(F.col("quantity") * F.col("rows"), "bigint").alias("quantity"),
                 F.count(F.lit(1)).alias("orders"))
            .orderBy("year_month"))
