"""Reading raw tables: declared schemas are enforced before any data is read."""

import os

import pytest
from pyspark.sql import functions as F

from salesmart.sources import SchemaMismatch, Sources, load_geolocation_seed, read_source


def write_table(spark, folder, name, df):
    df.write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_missing_column_is_rejected(spark, tmp_path):
    df = spark.range(3).select(F.col("id").alias("countryregioncode").cast("string"),
                               F.lit("x").alias("name"))
    write_table(spark, str(tmp_path), "countryregion", df)
    with pytest.raises(SchemaMismatch, match="missing column modifieddate"):
        read_source(spark, str(tmp_path), "countryregion")


def test_incompatible_type_is_rejected(spark, tmp_path):
    df = spark.range(3).select(F.col("id").cast("string").alias("salesreasonid"), F.lit("x").alias("name"),
                               F.lit("t").alias("reasontype"),
                               F.lit("2020-01-01 00:00:00").cast("timestamp_ntz").alias("modifieddate"))
    write_table(spark, str(tmp_path), "salesreason", df)
    with pytest.raises(SchemaMismatch, match="salesreasonid is string"):
        read_source(spark, str(tmp_path), "salesreason")


def test_widening_is_accepted(spark, tmp_path):
    df = spark.range(3).select(F.col("id").cast("int").alias("salesreasonid"), F.lit("x").alias("name"),
                               F.lit(None).cast("string").alias("reasontype"),
                               F.lit("2020-01-01 00:00:00").cast("timestamp_ntz").alias("modifieddate"))
    write_table(spark, str(tmp_path), "salesreason", df)
    out = Sources(spark, str(tmp_path))["salesreason"]
    assert dict(out.dtypes)["salesreasonid"] == "bigint" and out.count() == 3


def test_row_counts_keep_repeats(spark, sf001):
    from salesmart.sources import raw_row_counts
    counts = {r[0]: r[1] for r in raw_row_counts(Sources(spark, sf001)).collect()}
    assert len(counts) == 12 and all(v > 0 for v in counts.values())


def test_seed_csv_is_typed(spark, tmp_path):
    path = str(tmp_path / "geo.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("city,state_name,country_name,latitude,longitude\nZoë,North,Ostréa,1.5,-2.25\n")
    row = load_geolocation_seed(spark, path).collect()[0]
    assert (row["city"], row["country_name"], row["latitude"], row["longitude"]) == ("Zoë", "Ostréa", 1.5, -2.25)


def test_tune_session_keeps_explicit_settings(spark):
    from salesmart.config import RECOMMENDED, tune_session
    applied = tune_session(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB"})
    assert applied["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "64MB"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert "spark.sql.shuffle.partitions" not in applied and set(applied) <= set(RECOMMENDED) | {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"}
    for key in applied:
        spark.conf.unset(key)
