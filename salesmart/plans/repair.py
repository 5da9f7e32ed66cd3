"""Splitting the raw tables into clean rows and a quarantine.

The warehouse build skips everything downstream of a failed source check, so
one repeated product row keeps the whole product dimension from being built.
The repair sets aside exactly the rows that make source checks fail:

* a row with a missing id or a code outside its declared list is *invalid*;
* valid rows that share an id are versions of one record.  The one with the
  highest revision number stays (then the latest modification date, then the
  place in the file, which tells exact copies apart); the others are
  *superseded*.

Each raw table is stored once, laid out by fault, so that the kept rows and
the removed ones are each read without touching the other.  Ids that occur
more than once are found from the id column alone; only their rows are
compared with each other.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.operators import quality as Q
from salesmart.operators.lookup import MAX_GROWING_ROWS
from salesmart.sources import Sources, TableStore, raw_row_counts
from salesmart.sources.schemas import ALL_SCHEMAS

TABLES = list(ALL_SCHEMAS)
QUARANTINE = "quarantine"
SOURCE_CHECKS = "source_checks"
REPAIRED = "repaired"
SUPERSEDED = "superseded"

# Most of the raw tables are small, so a cluster stores several side by side.
WRITES_AT_ONCE = 4

RESULT_SCHEMA = ("table_name string, rows_read bigint, invalid_rows bigint, superseded_rows bigint, "
                 "kept_rows bigint")

_IDS = dict(Q.SOURCE_UNIQUE_USES)


class RepairFailed(RuntimeError):
    """The kept rows don't add up or still fail a source check."""


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def invalid_fault(table: str) -> Column:
    """The not-null and accepted-values checks that a row fails, such as
    'null_productid', joined by '+'; NULL for a valid row.  A NULL code is
    no unaccepted value."""
    missing = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for t, c in Q.SOURCE_NOT_NULL_USES if t == table]
    unaccepted = [F.when(~F.col(c).isin(values), F.lit(f"unaccepted_{c}"))
                  for t, c, values in Q.SOURCE_ACCEPTED_VALUES_USES if t == table]
    return F.nullif(F.concat_ws("+", *missing, *unaccepted), F.lit(""))


def _located(df: DataFrame, table: str) -> DataFrame:
    """Rows with their fault and their place in the stored files, which
    stays the same however often a task runs."""
    return df.select("*", invalid_fault(table).alias("fault"),
                     F.struct(F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")).alias("_place"))


def _repeated_ids(rows: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id as text) of every id that several valid rows share."""
    return _union([rows[t].where(F.col("fault").isNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
                   .where("n > 1").select(F.lit(t).alias("table_name"), F.col(c).cast("string").alias("id"))
                   for t, c in _IDS.items()])


def _mark_superseded(rows: DataFrame, table: str, repeated: DataFrame, n_repeated: int) -> DataFrame:
    """Marks all but the latest version of each repeated id."""
    column = _IDS[table]
    small = F.broadcast if n_repeated <= MAX_GROWING_ROWS else (lambda df: df)
    ids = repeated.where(F.col("table_name") == table).select(F.col("id").cast(rows.schema[column].dataType).alias(column))
    order = [F.col(c) for c in ("revisionnumber", "modifieddate") if c in rows.columns]
    latest = (rows.where(F.col("fault").isNull()).join(small(ids), column, "left_semi")
              .groupBy(F.col(column).alias("_id")).agg(F.max(F.struct(*order, "_place")).alias("_latest")))
    return (rows.join(small(latest), F.col(column) == F.col("_id"), "left")
            .withColumn("fault", F.coalesce("fault", F.when(F.col("_latest._place") != F.col("_place"), SUPERSEDED)))
            .drop("_id", "_latest"))


def repair_sources(sources: Sources, store: TableStore, note: str | None = None) -> DataFrame:
    """Stores every raw table with its faults marked, the quarantine of
    removed rows and the outcome of the source checks on the kept rows.

    Returns one row per raw table with the rows read, invalid, superseded and
    kept.  The sources must lie in files.  Values are never changed.  Raises
    :class:`RepairFailed` if the kept rows fail a check; ``note`` marks the
    stored tables only after they have passed."""
    spark = sources.spark
    rows = {t: _located(sources[t], t) for t in TABLES}
    store.write("repeated_ids", _repeated_ids(rows).repartition("table_name").sortWithinPartitions("table_name"))
    repeated = store.read("repeated_ids")
    n_repeated = {r["table_name"]: r["count"] for r in repeated.groupBy("table_name").count().collect()}

    def write(table: str) -> None:
        marked = rows[table]
        if table in n_repeated:
            marked = _mark_superseded(marked, table, repeated, n_repeated[table])
        store.write(table, marked.drop("_place"), partition_by=("fault",))

    with ThreadPoolExecutor(WRITES_AT_ONCE) as pool:
        list(pool.map(write, TABLES))

    stored = _stored(store)
    store.write(QUARANTINE, _union([
        stored[t].where(F.col("fault").isNotNull())
        .select(F.lit(t).alias("table_name"), "fault",
                F.to_json(F.struct(*ALL_SCHEMAS[t].fieldNames()), {"ignoreNullFields": "false"}).alias("record"))
        for t in TABLES]))
    store.write(SOURCE_CHECKS, Q.source_report(_kept(stored)))
    failed = store.read(SOURCE_CHECKS).where(~F.col("passed")).collect()
    if failed:
        raise RepairFailed("; ".join(f"{r.check_type} on {r.table_name}.{r.column_name}" for r in failed))

    removed = {t: {SUPERSEDED: 0, "invalid": 0} for t in TABLES}
    kinds = F.when(F.col("fault") == SUPERSEDED, SUPERSEDED).otherwise("invalid")
    for r in store.read(QUARANTINE).groupBy("table_name", kinds.alias("kind")).count().collect():
        removed[r["table_name"]][r["kind"]] = r["count"]
    kept = {r["table_name"]: r["n"] for r in _union(
        [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("table_name"), "n")
         for t, df in _kept(stored).items()]).collect()}
    read = {r["table_name"]: r["row_count"] for r in raw_row_counts(sources, TABLES).collect()}
    for t in TABLES:
        if read[t] != kept[t] + sum(removed[t].values()):
            raise RepairFailed(f"{t}: {read[t]} rows read, {kept[t]} kept and {removed[t]} removed")
    store.write(REPAIRED, spark.createDataFrame(
        [(t, read[t], removed[t]["invalid"], removed[t][SUPERSEDED], kept[t]) for t in TABLES], RESULT_SCHEMA), note)
    return store.read(REPAIRED)


def _stored(store: TableStore) -> dict[str, DataFrame]:
    return store.read_many(TABLES, {t: StructType([*ALL_SCHEMAS[t].fields, StructField("fault", StringType())]) for t in TABLES})


def _kept(stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {t: df.where(F.col("fault").isNull()).drop("fault") for t, df in stored.items()}


def repaired_sources(store: TableStore) -> Sources:
    """The kept rows of the last repair, in place of the raw tables."""
    return Sources(store.spark, None, _kept(_stored(store)))


def quarantined(store: TableStore, table: str) -> DataFrame:
    """The removed rows of one raw table as they were, with their fault."""
    return _stored(store)[table].where(F.col("fault").isNotNull())


# Equivalent SQL (DuckDB dialect).  KEPT_CTES defines every raw table anew
# under its own name as its kept rows.
def _invalid_sql(table: str) -> str:
    faults = [f"{c} IS NULL" for t, c in Q.SOURCE_NOT_NULL_USES if t == table]
    for t, c, values in Q.SOURCE_ACCEPTED_VALUES_USES:
        if t == table:
            faults.append(f"coalesce({c} NOT IN ({', '.join(map(repr, values))}), false)")
    return " OR ".join(faults)


def _kept_sql(table: str) -> str:
    if table not in _IDS:
        return f"SELECT * FROM main.{table} WHERE NOT ({_invalid_sql(table)})"
    latest = " ORDER BY revisionnumber DESC" if table == "salesorderheader" else ""
    return (f"SELECT * FROM main.{table} WHERE NOT ({_invalid_sql(table)}) "
            f"QUALIFY row_number() OVER (PARTITION BY {_IDS[table]}{latest}) = 1")


KEPT_CTES = "WITH " + ",\n".join(f"{t} AS ({_kept_sql(t)})" for t in TABLES) + "\n"
REPAIR_RAW_SOURCES_SQL = KEPT_CTES + """
SELECT table_name, rows_read, invalid_rows, rows_read - invalid_rows - kept_rows AS superseded_rows, kept_rows
FROM (""" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM main.{t}) AS rows_read, "
    f"(SELECT count(*) FROM main.{t} WHERE {_invalid_sql(t)}) AS invalid_rows, "
    f"(SELECT count(*) FROM {t}) AS kept_rows" for t in TABLES) + ")"
