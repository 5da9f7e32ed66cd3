"""Data-quality checks: not-null, unique, accepted values, relationships
and the gross-sales reconciliation, plus the report that combines them.

Each check returns its violations as a DataFrame (empty means pass).  The
declared uses are data, below, so the report and the warehouse build run
exactly the same checks.  Not-null counts for all columns of one table
come from a single scan; uniqueness and orphan checks are one shuffle each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions import GROSS_TYPE, as_text, empty_sum
from salesmart.sources.schemas import ALL_SCHEMAS

# Columns declared not null: (table or relation, column).
NOT_NULL_USES = [
    ("address", "addressid"),
    ("countryregion", "countryregioncode"),
    ("person", "businessentityid"),
    ("stateprovince", "stateprovinceid"),
    ("customer_account", "customerid"),
    ("retail_store", "businessentityid"),
    ("salesorderheader", "salesorderid"),
    ("salesorderdetail", "salesorderid"),
    ("salesorderdetail", "salesorderdetailid"),
    ("salesorderheadersalesreason", "salesorderid"),
    ("salesorderheadersalesreason", "salesreasonid"),
    ("creditcard", "creditcardid"),
    ("salesreason", "salesreasonid"),
    ("product", "productid"),
    ("stg_dates", "order_date"),
    ("dim_addresses", "pk_address"),
    ("dim_credit_cards", "pk_credit_card"),
    ("dim_customers", "pk_customer"),
    ("dim_dates", "order_date"),
    ("dim_products", "pk_product"),
    ("dim_sales_reasons", "pk_sales_order"),
    ("fct_sales_orders", "pk_sales_order"),
]

# Columns declared unique: (table or relation, column).
UNIQUE_USES = [
    ("address", "addressid"),
    ("countryregion", "countryregioncode"),
    ("person", "businessentityid"),
    ("stateprovince", "stateprovinceid"),
    ("customer_account", "customerid"),
    ("retail_store", "businessentityid"),
    ("salesorderheader", "salesorderid"),
    ("salesorderdetail", "salesorderdetailid"),
    ("creditcard", "creditcardid"),
    ("salesreason", "salesreasonid"),
    ("product", "productid"),
    ("stg_dates", "order_date"),
    ("dim_addresses", "pk_address"),
    ("dim_credit_cards", "pk_credit_card"),
    ("dim_customers", "pk_customer"),
    ("dim_products", "pk_product"),
]

# Declared accepted values: (table, column, values).
ACCEPTED_VALUES_USES = [
    ("person", "persontype", ["SC", "SP", "IN", "EM", "GC", "VC"]),
    ("salesorderheader", "status", [1, 2, 3, 4, 5, 6]),
    ("salesorderheader", "onlineorderflag", [True, False]),
    ("product", "makeflag", [True, False]),
    ("product", "finishedgoodsflag", [True, False]),
]

# The staff tables feed no mart, so their checks stand apart: they hold for
# the raw tables but are no part of the warehouse's report.
STAFF_KEY_USES = [("employee", "businessentityid"), ("salesperson", "businessentityid")]
STAFF_ACCEPTED_VALUES_USES = [("employee", "gender", ["F", "M"]), ("employee", "currentflag", [True, False])]

# Declared relationships: (child, column, parent, parent column).
RELATIONSHIP_USES = [
    ("dim_addresses", "fk_state_province", "stg_state_provinces", "pk_state_province"),
    ("dim_addresses", "fk_country_region_code", "stg_country_regions", "pk_country_region_code"),
    ("dim_customers", "fk_person", "stg_people", "pk_business_entity"),
    ("dim_customers", "fk_store", "stg_stores", "pk_business_entity"),
    ("dim_sales_reasons", "pk_sales_order", "stg_sales_order_headers", "pk_sales_order"),
    ("fct_sales_orders", "fk_customer", "dim_customers", "pk_customer"),
    ("fct_sales_orders", "fk_product", "dim_products", "pk_product"),
    ("fct_sales_orders", "fk_ship_to_address", "dim_addresses", "pk_address"),
    ("fct_sales_orders", "fk_credit_card", "dim_credit_cards", "pk_credit_card"),
]

# Every check on a raw table, staff included.
SOURCE_NOT_NULL_USES = [u for u in NOT_NULL_USES if u[0] in ALL_SCHEMAS] + STAFF_KEY_USES
SOURCE_UNIQUE_USES = [u for u in UNIQUE_USES if u[0] in ALL_SCHEMAS] + STAFF_KEY_USES
SOURCE_ACCEPTED_VALUES_USES = ACCEPTED_VALUES_USES + STAFF_ACCEPTED_VALUES_USES

# The audited gross sales the fact must reproduce.
RECONCILIATION = {"year": 2011, "expected": Decimal("12646112.16"), "tolerance": Decimal("0.01")}

Tables = Mapping[str, DataFrame] | Callable[[str], DataFrame]


def _table(tables: Tables, name: str) -> DataFrame:
    return tables(name) if callable(tables) else tables[name]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_not_null(tables: Tables, uses=NOT_NULL_USES) -> DataFrame:
    """(table_name, column_name, null_rows) for every use, zeros included;
    one scan per table."""
    parts = []
    for table in dict.fromkeys(t for t, _ in uses):
        cols = [c for t, c in uses if t == table]
        counts = _table(tables, table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(counts.selectExpr(f"'{table}' AS table_name",
                                       f"stack({len(cols)}, {stack}) AS (column_name, null_rows)"))
    return _union(parts).select("table_name", "column_name", F.col("null_rows").cast("bigint"))


def check_unique(tables: Tables, uses=UNIQUE_USES) -> DataFrame:
    """(table_name, column_name, value, occurrences) for every non-NULL
    value that occurs in more than one row."""
    parts = []
    for table, col in uses:
        df = _table(tables, table)
        dtype = df.schema[col].dataType
        parts.append(df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
                     .where(F.col("occurrences") > 1)
                     .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                             as_text(col, dtype).alias("value"), "occurrences"))
    return _union(parts)


def check_accepted_values(tables: Tables, uses=ACCEPTED_VALUES_USES) -> DataFrame:
    """(table_name, column_name, value, occurrences) for each distinct
    non-NULL value outside its list; matching is exact."""
    parts = []
    for table, col, values in uses:
        df = _table(tables, table)
        dtype = df.schema[col].dataType
        parts.append(df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
                     .groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
                     .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                             as_text(col, dtype).alias("value"), "occurrences"))
    return _union(parts)


def check_relationship(tables: Tables, uses=RELATIONSHIP_USES) -> DataFrame:
    """(table_name, column_name, value, orphan_rows) for each distinct
    non-NULL child value without a parent row.  Child rows are counted per
    value first (partially, before any shuffle), so only distinct keys meet
    the parent in the anti join, not every fact row."""
    parts = []
    for child, col, parent, field in uses:
        c = _table(tables, child)
        dtype = c.schema[col].dataType
        keys = (c.where(F.col(col).isNotNull()).groupBy(col)
                .agg(F.count(F.lit(1)).alias("orphan_rows")))
        p = _table(tables, parent).select(F.col(field).alias("_parent")).where(F.col("_parent").isNotNull())
        orphans = keys.join(p, F.col(col) == F.col("_parent"), "left_anti")
        parts.append(orphans.select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                                    as_text(col, dtype).alias("value"), "orphan_rows"))
    return _union(parts)


def reconcile_gross_sales(fact: DataFrame, year: int = RECONCILIATION["year"],
                          expected=RECONCILIATION["expected"],
                          tolerance=RECONCILIATION["tolerance"]) -> DataFrame:
    """One row (year, total, expected, difference) when the year's gross
    differs from ``expected`` by more than ``tolerance``, else no row.  A
    year without rows totals 0, so missing data fails.  The year is a date
    range, which reaches a stored fact's scan as a pushed filter."""
    lo, hi = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    total = (fact.where((F.col("order_date") >= F.lit(lo)) & (F.col("order_date") < F.lit(hi)))
             .agg(empty_sum("gross_total", GROSS_TYPE).alias("total")))
    exp = F.lit(Decimal(expected)).cast(DecimalType(18, 2))
    return (total.select(F.lit(year).cast("int").alias("year"), "total", exp.alias("expected"),
                         (F.col("total") - exp).cast(GROSS_TYPE).alias("difference"))
            .where(F.abs(F.col("difference")) > F.lit(Decimal(tolerance))))


def quality_report(tables: Tables) -> DataFrame:
    """Every declared check as (table_name, column_name, check_type,
    failures, passed): null rows, values occurring more than once,
    distinct unaccepted values, orphan child rows, and 1 or 0 for the
    reconciliation."""
    rel = _summarise(check_relationship(tables), [(t, c) for t, c, _, _ in RELATIONSHIP_USES],
                     "relationships", F.sum("orphan_rows"))
    rec = (reconcile_gross_sales(_table(tables, "fct_sales_orders"))
           .agg(F.count(F.lit(1)).alias("failures"))
           .select(F.lit("fct_sales_orders").alias("table_name"), F.lit("gross_total").alias("column_name"),
                   F.lit("reconciliation").alias("check_type"), "failures"))
    return _with_verdict(_union([_column_checks(tables), rel, rec]))


def source_report(tables: Tables) -> DataFrame:
    """The checks on raw tables alone, staff tables included, in the form of
    ``quality_report``."""
    return _with_verdict(_column_checks(tables, SOURCE_NOT_NULL_USES, SOURCE_UNIQUE_USES, SOURCE_ACCEPTED_VALUES_USES))


def _with_verdict(failures: DataFrame) -> DataFrame:
    return failures.select("table_name", "column_name", "check_type", F.col("failures").cast("bigint"),
                           (F.col("failures") == 0).alias("passed"))


def _column_checks(tables: Tables, not_null=NOT_NULL_USES, unique=UNIQUE_USES,
                   accepted=ACCEPTED_VALUES_USES) -> DataFrame:
    """Failures of the checks that look at one column alone."""
    nn = check_not_null(tables, not_null).select(
        "table_name", "column_name", F.lit("not_null").alias("check_type"),
        F.col("null_rows").alias("failures"))
    uniq = _summarise(check_unique(tables, unique), unique, "unique", F.count(F.lit(1)))
    acc = _summarise(check_accepted_values(tables, accepted), [(t, c) for t, c, _ in accepted],
                     "accepted_values", F.count(F.lit(1)))
    return _union([nn, uniq, acc])


def _summarise(violations: DataFrame, uses, check_type: str, measure) -> DataFrame:
    """Failures per declared use, zeros included for uses without rows."""
    spark = violations.sparkSession
    declared = spark.createDataFrame([(t, c) for t, c in uses], "table_name string, column_name string")
    counts = violations.groupBy("table_name", "column_name").agg(measure.alias("failures"))
    return (declared.join(counts, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", F.lit(check_type).alias("check_type"),
                    F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures")))


# Equivalent SQL (DuckDB dialect) for the checks, over the relations of
# STAR_CTES and the raw tables.
def _text_sql(column: str, table: str) -> str:
    if table in ("stg_dates", "dim_dates") and column == "order_date":
        return f"strftime({column}, '%Y-%m-%d %H:%M:%S')"
    return f"CAST({column} AS VARCHAR)"


def _check_sql() -> dict[str, str]:
    from salesmart.operators.star import STAR_CTES

    not_null = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows "
        f"FROM {t}" for t, c in NOT_NULL_USES)
    unique = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_text_sql(c, t)} AS value, count(*) AS occurrences "
        f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1" for t, c in UNIQUE_USES)

    def lit(v):
        return "'" + v + "'" if isinstance(v, str) else ("true" if v is True else "false" if v is False else str(v))
    accepted = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_text_sql(c, t)} AS value, count(*) AS occurrences "
        f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(lit(v) for v in vals)}) GROUP BY {c}"
        for t, c, vals in ACCEPTED_VALUES_USES)
    relationship = " UNION ALL ".join(
        f"SELECT '{ch}' AS table_name, '{c}' AS column_name, {_text_sql(c, ch)} AS value, count(*) AS orphan_rows "
        f"FROM {ch} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {f} FROM {p} WHERE {f} IS NOT NULL) GROUP BY {c}"
        for ch, c, p, f in RELATIONSHIP_USES)
    y = RECONCILIATION["year"]
    reconcile = f"""
        SELECT CAST({y} AS INTEGER) AS year, total, CAST({RECONCILIATION['expected']} AS DECIMAL(18,2)) AS expected,
               CAST(total - CAST({RECONCILIATION['expected']} AS DECIMAL(18,2)) AS DECIMAL(38,4)) AS difference
        FROM (SELECT CAST(COALESCE(sum(gross_total), 0) AS DECIMAL(38,4)) AS total FROM fct_sales_orders
              WHERE order_date >= DATE '{y}-01-01' AND order_date < DATE '{y + 1}-01-01')
        WHERE abs(total - CAST({RECONCILIATION['expected']} AS DECIMAL(18,2))) > {RECONCILIATION['tolerance']}"""

    def uses_sql(pairs):
        return " UNION ALL ".join(f"SELECT '{t}' AS table_name, '{c}' AS column_name" for t, c in pairs)

    report = f"""
        SELECT table_name, column_name, 'not_null' AS check_type, CAST(null_rows AS BIGINT) AS failures
        FROM ({not_null})
        UNION ALL SELECT u.table_name, u.column_name, 'unique', CAST(count(v.value) AS BIGINT)
        FROM ({uses_sql(UNIQUE_USES)}) u LEFT JOIN ({unique}) v USING (table_name, column_name)
        GROUP BY 1, 2
        UNION ALL SELECT u.table_name, u.column_name, 'accepted_values', CAST(count(v.value) AS BIGINT)
        FROM ({uses_sql([(t, c) for t, c, _ in ACCEPTED_VALUES_USES])}) u
        LEFT JOIN ({accepted}) v USING (table_name, column_name) GROUP BY 1, 2
        UNION ALL SELECT u.table_name, u.column_name, 'relationships', CAST(COALESCE(sum(v.orphan_rows), 0) AS BIGINT)
        FROM ({uses_sql([(t, c) for t, c, _, _ in RELATIONSHIP_USES])}) u
        LEFT JOIN ({relationship}) v USING (table_name, column_name) GROUP BY 1, 2
        UNION ALL SELECT 'fct_sales_orders', 'gross_total', 'reconciliation', (SELECT count(*) FROM ({reconcile}))"""
    return {
        "check_not_null": STAR_CTES + not_null,
        "check_unique": STAR_CTES + unique,
        "check_accepted_values": STAR_CTES + accepted,
        "check_relationship": STAR_CTES + relationship,
        "reconcile_gross_sales": STAR_CTES + reconcile,
        "warehouse_quality_report": STAR_CTES + f"SELECT *, failures = 0 AS passed FROM ({report})",
    }


CHECK_SQL = _check_sql()
CHECK_NOT_NULL_SQL = CHECK_SQL["check_not_null"]
CHECK_UNIQUE_SQL = CHECK_SQL["check_unique"]
CHECK_ACCEPTED_VALUES_SQL = CHECK_SQL["check_accepted_values"]
CHECK_RELATIONSHIP_SQL = CHECK_SQL["check_relationship"]
RECONCILE_GROSS_SALES_SQL = CHECK_SQL["reconcile_gross_sales"]
WAREHOUSE_QUALITY_REPORT_SQL = CHECK_SQL["warehouse_quality_report"]
