"""Static lookup files (seeds), loaded as typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmart.sources.raw import conform
from salesmart.sources.schemas import GEOLOCATION_SCHEMA


def load_seed(spark: SparkSession, path: str, schema: StructType, fmt: str | None = None) -> DataFrame:
    """Reads a seed with an explicit schema; CSV files need a header row.
    The format follows the file extension unless ``fmt`` is given."""
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    if fmt == "csv":
        df = (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
              .option("encoding", "UTF-8").csv(path))
        return conform(df, schema, path)
    return conform(spark.read.format(fmt).load(path), schema, path)


def load_geolocation_seed(spark: SparkSession, path: str) -> DataFrame:
    """The place-coordinate lookup: city, state_name, country_name,
    latitude, longitude."""
    return load_seed(spark, path, GEOLOCATION_SCHEMA)
