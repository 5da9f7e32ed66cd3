"""The versioned table store, the warehouse build and the cached queries."""

import uuid

import pytest
from pyspark.sql import functions as F

from support import make_sources
from salesmart.plans.dashboard import MartQueryCache, dashboard_refresh
from salesmart.operators.filters import FilterState
from salesmart.operators.star import SalesModel
from salesmart.sources import TableStore, shared_dir
from test_fixture import base_tables


@pytest.fixture
def store(spark):
    return TableStore(spark, f"{shared_dir(spark).rstrip('/')}/salesmart-test-{uuid.uuid4().hex}")


@pytest.fixture(scope="module")
def model(spark):
    return SalesModel(make_sources(spark, base_tables()))


def test_store_replaces_whole_and_keeps_types(spark, store):
    df = spark.range(5).withColumn("x", F.lit(1).cast("decimal(38,8)"))
    assert store.write("t", df) == 5
    assert store.write("t", df.limit(2)) == 2
    back = store.read("t")
    assert back.count() == 2 and dict(back.dtypes)["x"] == "decimal(38,8)"


def test_failed_write_leaves_previous_version(spark, store):
    store.write("t", spark.range(3))
    bad = spark.range(10).select((F.lit(1) / (F.col("id") - F.col("id"))).cast("int").alias("id"))
    with pytest.raises(Exception):
        store.write("t", bad)
    assert store.read("t").count() == 3


def test_manifest_lookup_in_one_read(spark, store):
    store.write("a", spark.range(2))
    store.write("b", spark.range(3))
    store.write("a", spark.range(4))
    entries = store.current_all()
    assert {n: e["row_count"] for n, e in entries.items()} == {"a": 4, "b": 3}
    assert {n: df.count() for n, df in store.read_many(["a", "b"]).items()} == {"a": 4, "b": 3}
    with pytest.raises(KeyError):
        store.read_many(["a", "missing"])
