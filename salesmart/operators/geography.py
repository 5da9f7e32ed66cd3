"""Places tab: revenue per city, state and country, leaders, the top-city
share, per-place product tickets, the city ranking and the map's
coordinates.

Places are grouped by exact text at each level, so a city name shared by
several states is one place, except in ``city_ranking``, which tells
cities apart by state and country.  Multi-level reports unpivot the rows
once and aggregate all levels in one pass.

``lines`` are sales lines: an order has one place, and each of its product
names one row.  So orders are counted as rows, without a set of their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import GROSS_TYPE, empty_sum, labels, place_key, ratio
from salesmart.operators.lookup import MAX_FIXED_ROWS, bounded_broadcast
from salesmart.operators.customers import top_share
from salesmart.operators.star import STAR_CTES
from salesmart.operators.topk import top_rows, top_rows_per_group

# Level label -> sales_lines column.
LEVELS = {"city": "city", "state": "state_name", "country": "country_name"}


def _by_level(lines: DataFrame, *extra: str) -> DataFrame:
    pairs = ", ".join(f"'{label}', {col}" for label, col in LEVELS.items())
    return lines.selectExpr(f"stack({len(LEVELS)}, {pairs}) AS (level, place)", *extra)


def _orders_by_place(lines: DataFrame) -> DataFrame:
    """(city, state, country): gross, orders and items, each order's lines added
    up first, where they already lie together."""
    places = list(LEVELS.values())
    return (lines.groupBy("pk_sales_order", *places)
            .agg(F.sum("gross_total").alias("gross"), F.sum("order_quantity").alias("quantity"))
            .groupBy(*places)
            .agg(empty_sum("gross", GROSS_TYPE).alias("gross"), F.count("pk_sales_order").alias("orders"),
                 empty_sum("quantity", "bigint").alias("quantity")))


def geo_summary(lines: DataFrame) -> DataFrame:
    """(level, place): gross, distinct orders and items, NULL places left
    out of their level."""
    return (_by_level(_orders_by_place(lines), "gross", "orders", "quantity")
            .where(F.col("place").isNotNull())
            .groupBy("level", "place")
            .agg(empty_sum("gross", GROSS_TYPE).alias("gross"), F.sum("orders").alias("orders"),
                 empty_sum("quantity", "bigint").alias("quantity")))


def geo_leaders(summary: DataFrame) -> DataFrame:
    """One row per level with its best place by gross (ties to the
    smallest name), and '-' with 0 for a level without places."""
    spark = summary.sparkSession
    levels = spark.range(1).select(F.explode(F.array(*[F.lit(lv) for lv in LEVELS])).alias("level"))
    rows = summary.select("level", "place", "gross").unionByName(
        levels.select("level", F.lit(None).cast("string").alias("place"),
                      F.lit(None).cast(GROSS_TYPE).alias("gross")))
    best = rows.groupBy("level").agg(
        F.min(F.when(F.col("place").isNotNull(),
                     F.struct((-F.col("gross")).alias("neg"), F.col("place").alias("key")))).alias("b"))
    return best.select("level",
                       F.coalesce(F.col("b.key"), F.lit(labels.NO_VALUE)).alias("place"),
                       F.coalesce(-F.col("b.neg"), F.lit(0).cast(GROSS_TYPE)).cast(GROSS_TYPE).alias("gross"))


def city_concentration(summary: DataFrame, n: int = 10) -> DataFrame:
    """Gross of the n largest cities, gross of all cities (rows without a
    city excluded) and the first as a fraction of the second."""
    cities = summary.where(F.col("level") == "city").select("place", "gross")
    s = top_share(cities, "place", n)
    return s.select(F.col("top_gross").alias("top10_gross"), F.col("total_gross").alias("city_gross"),
                    ratio("top_gross", "total_gross").alias("top_share"))


def region_product_ticket(lines: DataFrame) -> DataFrame:
    """(level, place, product): gross, distinct orders and average gross
    ticket, both names non-NULL."""
    per = (lines.where(F.col("product_name").isNotNull()).groupBy(*LEVELS.values(), "product_name")
           .agg(F.sum("gross_total").alias("gross"), F.count("pk_sales_order").alias("orders")))
    return (_by_level(per, "product_name", "gross", "orders")
            .where(F.col("place").isNotNull())
            .groupBy("level", "place", "product_name")
            .agg(empty_sum("gross", GROSS_TYPE).alias("gross"), F.sum("orders").alias("orders"))
            .withColumn("avg_gross_ticket", ratio("gross", "orders")))


def top_region_product_tickets(tickets: DataFrame, n: int = 20) -> DataFrame:
    """Per level, the n place-and-product pairs with the highest average
    gross ticket over all places together."""
    ranked = top_rows_per_group(tickets, n, ["level"],
                                [F.desc("avg_gross_ticket"), F.asc("place"), F.asc("product_name")])
    return ranked.select("level", F.col("rank").cast("int"), "place", "product_name", "gross", "orders",
                         "avg_gross_ticket")


def city_ranking(lines: DataFrame, n: int = 10) -> DataFrame:
    """The n (city, state, country) groups with the largest gross."""
    keys = ["city", "state_name", "country_name"]
    per = _orders_by_place(lines).dropna(subset=keys)
    ranked = top_rows(per, n, [F.desc("gross"), *[F.asc(k) for k in keys]])
    return ranked.select(F.col("rank").cast("int"), *keys, "gross", "orders", "quantity")


def first_coordinates(geolocations: DataFrame, levels=tuple(LEVELS)) -> DataFrame:
    """One lookup row per (level, place): the coordinates of the place's
    first row by country, state, city, latitude and longitude, so a state
    or country takes the position of one of its cities; rows without a
    position don't count.  An aggregation
    (partial before the shuffle), not a window, so a place with many rows
    never gathers in one task."""
    pairs = ", ".join(f"'{lv}', {LEVELS[lv]}" for lv in levels)
    first = F.min(F.struct("country_name", "state_name", "city", "latitude", "longitude"))
    return (geolocations
            .selectExpr(f"stack({len(levels)}, {pairs}) AS (level, place)",
                        "country_name", "state_name", "city", "latitude", "longitude")
            .where("place IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
            .groupBy("level", "place").agg(first.alias("f"))
            .select("level", "place", F.col("f.latitude").alias("latitude"),
                    F.col("f.longitude").alias("longitude")))


def geo_points(lines: DataFrame, geolocations: DataFrame, levels=tuple(LEVELS)) -> DataFrame:
    """Per (level, place): gross, orders and items with the coordinates of
    the lookup, for the revenue map; places missing from the lookup drop
    out.  Both sides are keyed by (level, place), one row each."""
    summary = geo_summary(lines).where(F.col("level").isin(list(levels)))
    return (summary.join(first_coordinates(geolocations, levels), ["level", "place"], "inner")
            .select("level", "place", "gross", "orders", "quantity", "latitude", "longitude"))


def attach_coordinates(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Adds latitude and longitude to every row of ``df`` through its
    'city, state, country' key, each distinct place resolved once; a miss
    gives NULLs and no row is lost or repeated.  While the lookup is small,
    the rows of ``df`` stay where they are, however many share a city."""
    places = (gazetteer
              .select(place_key("city", "state_name", "country_name").alias("_place"), "latitude", "longitude")
              .where("_place IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
              .groupBy("_place").agg(F.min(F.struct("latitude", "longitude")).alias("_c")))
    keyed = df.withColumn("_place", place_key("city", "state_name", "country_name"))
    return (keyed.join(bounded_broadcast(places, MAX_FIXED_ROWS), "_place", "left")
            .select(*df.columns, F.col("_c.latitude").alias("latitude"), F.col("_c.longitude").alias("longitude")))


# Equivalent SQL (DuckDB dialect).
_LEVEL_ROWS_SQL = """
    SELECT 'city' AS level, city AS place, * FROM sales_lines
    UNION ALL SELECT 'state', state_name, * FROM sales_lines
    UNION ALL SELECT 'country', country_name, * FROM sales_lines"""

_GEO_SUMMARY_BODY = """
SELECT level, place, CAST(COALESCE(sum(gross_total), 0) AS DECIMAL(38,4)) AS gross,
       count(DISTINCT pk_sales_order) AS orders, CAST(COALESCE(sum(order_quantity), 0) AS BIGINT) AS quantity
FROM (""" + _LEVEL_ROWS_SQL + """) WHERE place IS NOT NULL GROUP BY level, place"""

GEO_SUMMARY_SQL = STAR_CTES + _GEO_SUMMARY_BODY

GEO_LEADERS_SQL = STAR_CTES + ", s AS (" + _GEO_SUMMARY_BODY + """),
levels AS (SELECT * FROM (VALUES ('city'), ('state'), ('country')) t(level)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY level ORDER BY gross DESC, place) AS r FROM s)
SELECT l.level, COALESCE(r.place, '-') AS place, CAST(COALESCE(r.gross, 0) AS DECIMAL(38,4)) AS gross
FROM levels l LEFT JOIN ranked r ON l.level = r.level AND r.r = 1"""

CITY_CONCENTRATION_SQL = STAR_CTES + ", s AS (" + _GEO_SUMMARY_BODY + """),
c AS (SELECT * FROM s WHERE level = 'city'),
t AS (SELECT * FROM c ORDER BY gross DESC, place LIMIT 10)
SELECT CAST(COALESCE((SELECT sum(gross) FROM t), 0) AS DECIMAL(38,4)) AS top10_gross,
       CAST(COALESCE((SELECT sum(gross) FROM c), 0) AS DECIMAL(38,4)) AS city_gross,
       CASE WHEN COALESCE((SELECT sum(gross) FROM c), 0) = 0 THEN 0.0
            ELSE CAST((SELECT sum(gross) FROM t) AS DOUBLE) / CAST((SELECT sum(gross) FROM c) AS DOUBLE)
       END AS top_share"""

_REGION_PRODUCT_BODY = """
SELECT level, place, product_name, CAST(COALESCE(sum(gross_total), 0) AS DECIMAL(38,4)) AS gross,
       count(DISTINCT pk_sales_order) AS orders,
       CAST(COALESCE(sum(gross_total), 0) AS DOUBLE) / count(DISTINCT pk_sales_order) AS avg_gross_ticket
FROM (""" + _LEVEL_ROWS_SQL + """)
WHERE place IS NOT NULL AND product_name IS NOT NULL GROUP BY level, place, product_name"""

REGION_PRODUCT_TICKET_SQL = STAR_CTES + _REGION_PRODUCT_BODY

TOP_REGION_PRODUCT_TICKETS_SQL = STAR_CTES + """
SELECT level, CAST(rank AS INTEGER) AS rank, place, product_name, gross, orders, avg_gross_ticket FROM (
    SELECT *, row_number() OVER (PARTITION BY level ORDER BY avg_gross_ticket DESC, place, product_name) AS rank
    FROM (""" + _REGION_PRODUCT_BODY + """))
WHERE rank <= 20"""

CITY_RANKING_SQL = STAR_CTES + """
SELECT CAST(row_number() OVER (ORDER BY gross DESC, city, state_name, country_name) AS INTEGER) AS rank,
       city, state_name, country_name, gross, orders, quantity
FROM (SELECT city, state_name, country_name, CAST(COALESCE(sum(gross_total), 0) AS DECIMAL(38,4)) AS gross,
             count(DISTINCT pk_sales_order) AS orders,
             CAST(COALESCE(sum(order_quantity), 0) AS BIGINT) AS quantity
      FROM sales_lines
      WHERE city IS NOT NULL AND state_name IS NOT NULL AND country_name IS NOT NULL
      GROUP BY 1, 2, 3)
QUALIFY rank <= 10"""
