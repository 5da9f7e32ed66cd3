"""Helpers shared by the tests: DuckDB over the raw tables, row
normalisation for comparisons, and raw tables built from Python rows."""

import datetime as dt
import math
from decimal import Decimal

import duckdb

from salesmart.sources import RAW_SCHEMAS, Sources
from salesmart.sources.schemas import ALL_SCHEMAS


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ALL_SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return float(round(v, 6))
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return sorted([tuple(norm(x) for x in r) for r in df.collect()], key=_key)


def sql_rows(con, sql):
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, sorted([tuple(norm(x) for x in r) for r in cur.fetchall()], key=_key)


def assert_matches_sql(df, con, sql):
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    assert rows_of(df) == expected


def make_sources(spark, tables: dict) -> Sources:
    """Raw tables from lists of dicts (missing columns are NULL); tables not
    given are empty."""
    frames = {}
    for name, schema in RAW_SCHEMAS.items():
        data = tables.get(name, [])
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in data]
        frames[name] = spark.createDataFrame(rows, schema)
    return Sources(spark, None, frames)


def make_source_folder(spark, folder: str, tables: dict) -> str:
    """The tables of ``make_sources`` as Parquet files in ``folder``, staff tables included."""
    for name, schema in ALL_SCHEMAS.items():
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
