"""Coordinates, models that no mart reads, and stored marts after a change of their source."""

import os
import shutil
from decimal import Decimal as D

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators.geography import attach_coordinates
from salesmart.operators.staging import stg_employees, stg_sales_people


def test_every_place_as_written_gets_its_coordinates(spark):
    lines = spark.createDataFrame([(1, " Porto ", "S", "C"), (2, "Porto", "S", "C"), (3, "Lima", "S", "C"), (4, None, "S", "C")],
                                  "n int, city string, state_name string, country_name string")
    places = spark.createDataFrame([(" Porto ", "S", "C", D("1.5"), D("2.5")), ("Porto", "S", "C", D("1.5"), D("2.5")),
                                    ("Lima", "S", "C", None, None), ("Lima", "S", "C", D("7"), D("8"))],
                                   "city string, state_name string, country_name string, latitude decimal(9,6), longitude decimal(9,6)")
    got = {r.n: (r.latitude, r.longitude) for r in attach_coordinates(lines, places).collect()}
    assert got == {1: (D("1.5"), D("2.5")), 2: (D("1.5"), D("2.5")), 3: (D("7"), D("8")), 4: (None, None)}


def test_map_queries_over_the_lookup_file(spark, sf001):
    places = {(r.city, r.state_name, r.country_name) for r in jobs.geolocation_seed(spark, sf001).where("latitude IS NOT NULL").collect()}
    for r in jobs.attach_coordinates(spark, sf001).select("city", "state_name", "country_name", "latitude").distinct().collect():
        assert (r.latitude is not None) == ((r.city, r.state_name, r.country_name) in places)
    assert jobs.geo_points(spark, sf001).where("latitude IS NULL").count() == 0


def test_employees_and_sales_people(spark, sf001):
    people = spark.createDataFrame([(1, 2, D("2.5"), D("-2.5"), None, None, None, None), (3, None, D("2.4999"), None, None, None, None, None)],
                                   "businessentityid long, territoryid long, salesquota decimal(18,4), bonus decimal(18,4), commissionpct double, "
                                   "salesytd double, saleslastyear double, modifieddate timestamp_ntz")
    assert [(r.sales_quota, r.bonus) for r in stg_sales_people(people).orderBy("pk_business_entity").collect()] == [(3, -3), (2, None)]
    raw = spark.read.parquet(f"{sf001}/employee.parquet").limit(1)
    codes = [("S", "M", "Solteiro", "Masculino"), ("M", "F", "Casado", "Feminino"), ("x", None, None, None)]
    for marital, gender, status, sex in codes:
        row = stg_employees(raw.withColumns({"maritalstatus": F.lit(marital), "gender": F.lit(gender).cast("string")})).first()
        assert (row.marital_status, row.gender) == (status, sex)
    assert jobs.stg_employees(spark, sf001).count() == spark.read.parquet(f"{sf001}/employee.parquet").count()
    assert jobs.stg_sales_people(spark, sf001).count() == spark.read.parquet(f"{sf001}/salesperson.parquet").count()


def test_stored_marts_follow_their_source(spark, sf001, tmp_path):
    source = str(tmp_path / "raw")
    os.mkdir(source)
    for table in os.listdir(sf001):
        shutil.copyfile(os.path.join(sf001, table), os.path.join(source, table))
    before = jobs._ensure_marts(spark, source)
    first = before.current("fct_sales_orders")
    assert jobs._ensure_marts(spark, source).current("fct_sales_orders") == first
    half = spark.read.parquet(f"{sf001}/salesorderdetail.parquet").where("salesorderdetailid % 2 = 0")
    half.write.parquet(f"{source}/half")
    (tmp_path / "raw" / "salesorderdetail.parquet").rename(tmp_path / "old.parquet")
    (tmp_path / "raw" / "half").rename(tmp_path / "raw" / "salesorderdetail.parquet")
    store = jobs._ensure_marts(spark, source)
    gross = F.sum("gross_total")
    assert store.read("fct_sales_orders").agg(gross).first() == jobs.fct_sales_orders(spark, source).agg(gross).first()
    assert store.current("fct_sales_orders")["version"] != first["version"]
