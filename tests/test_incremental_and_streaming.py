"""The incremental fact merge and the streaming monthly revenue, each
checked against a full recomputation over the same rows."""

import datetime as dt
import os
import uuid
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from support import make_sources, rows_of
from salesmart.operators.marts import fct_sales_orders
from salesmart.operators.staging import stg_sales_order_details, stg_sales_order_headers
from salesmart.plans.incremental import IncrementalFact
from salesmart.sources import RAW_SCHEMAS, TableStore, shared_dir
from salesmart.streaming.monthly_revenue import compact, monthly_revenue, start_monthly_revenue
from test_fixture import base_tables


def ts(s):
    return dt.datetime.fromisoformat(s)


def history():
    """The fixture's orders plus a late revision, a late line, a line
    whose order is missing, a line without an order id and an exact copy."""
    t = base_tables()
    h, d = t["salesorderheader"], t["salesorderdetail"]
    h.append(dict(h[0], revisionnumber=2, status=6, modifieddate=ts("2012-09-01")))
    d.append(dict(salesorderdetailid=6, salesorderid=11, productid=1, orderqty=5, unitprice=D("7"),
                  unitpricediscount=None, modifieddate=ts("2013-02-01")))
    d.append(dict(salesorderdetailid=7, salesorderid=99, productid=1, orderqty=1, unitprice=D("1"),
                  unitpricediscount=D("0"), modifieddate=ts("2011-07-01")))
    d.append(dict(salesorderdetailid=8, salesorderid=None, productid=1, orderqty=1, unitprice=D("1"),
                  unitpricediscount=D("0"), modifieddate=ts("2011-07-01")))
    d.append(dict(d[0]))
    return t


@pytest.fixture
def store(spark):
    return TableStore(spark, f"{shared_dir(spark).rstrip('/')}/salesmart-test-{uuid.uuid4().hex}")


def full_fact(src):
    return fct_sales_orders(stg_sales_order_headers(src["salesorderheader"]),
                            stg_sales_order_details(src["salesorderdetail"]))


@pytest.mark.parametrize("cutoffs", [
    [],
    [ts("2011-06-05"), ts("2011-12-31"), ts("2012-06-01"), ts("2012-12-31")],
    [ts("2011-06-01") + dt.timedelta(days=7 * i) for i in range(0, 120, 9)],
])
def test_merge_equals_full_build(spark, store, cutoffs):
    src = make_sources(spark, history())
    merged = IncrementalFact(store).replay(src["salesorderheader"], src["salesorderdetail"], cutoffs)
    assert rows_of(merged) == rows_of(full_fact(src))


def test_merge_resumes_and_ignores_reruns(spark, store):
    src = make_sources(spark, history())
    h, d = src["salesorderheader"], src["salesorderdetail"]
    merge = IncrementalFact(store)
    assert merge.run(h, d, ts("2011-12-31"))
    mark = merge.watermark()
    assert not merge.run(h, d, ts("2011-12-31"))
    assert merge.watermark() == mark
    merge.run(h, d)
    assert rows_of(merge.read()) == rows_of(full_fact(src))


def test_second_delivery_with_the_watermarks_time_is_merged(spark, store):
    src = make_sources(spark, history())
    h, d = src["salesorderheader"], src["salesorderdetail"]
    last = d.agg(F.max("modifieddate")).first()[0]
    late = d.where(F.col("modifieddate") == F.lit(last)).limit(1)
    late_id = late.first()["salesorderdetailid"]
    merge = IncrementalFact(store)
    merge.run(h.where(F.col("modifieddate") <= F.lit(last)), d.where(F.col("salesorderdetailid") != late_id))
    merge.run(h, d)
    assert rows_of(merge.read()) == rows_of(full_fact(src))


def test_stream_restarts_without_losing_or_doubling(spark, tmp_path):
    src_rows = history()
    schema = RAW_SCHEMAS["salesorderdetail"]
    lines_dir = str(tmp_path / "lines")
    details = src_rows["salesorderdetail"]

    def drop(part, rows):
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(os.path.join(lines_dir, f"part={part}"))

    headers = make_sources(spark, src_rows)["salesorderheader"]
    root = f"{shared_dir(spark).rstrip('/')}/salesmart-test-{uuid.uuid4().hex}"
    drop(0, details[:3])
    start_monthly_revenue(spark, lines_dir, root).awaitTermination()
    assert compact(spark, root) >= 0
    drop(1, details[3:6])
    start_monthly_revenue(spark, lines_dir, root).awaitTermination()
    drop(2, details[6:])
    start_monthly_revenue(spark, lines_dir, root).awaitTermination()
    start_monthly_revenue(spark, lines_dir, root).awaitTermination()

    def totals():
        return {r["year_month"]: (r["gross"], r["net"], r["quantity"], r["orders"])
                for r in monthly_revenue(spark, root, headers).collect()}

    got = totals()
    compact(spark, root)
    assert totals() == got

    fact = full_fact(make_sources(spark, src_rows)).where(F.col("fk_product").isNotNull())
    want = {r[0]: (r[1], r[2], r[3], r[4]) for r in fact.groupBy(F.date_format("order_date", "yyyy-MM")).agg(
        F.sum("gross_total"), F.sum("net_total"), F.sum("order_quantity"), F.countDistinct("pk_sales_order"))
        .collect()}
    assert got == want


def test_headers_count_whenever_they_arrive(spark, tmp_path):
    """Lines come first; then their headers, one of them dated anew by a later revision."""
    rows, root = history(), f"{shared_dir(spark).rstrip('/')}/salesmart-test-{uuid.uuid4().hex}"
    lines_dir = str(tmp_path / "lines")
    everything = make_sources(spark, rows)
    everything["salesorderdetail"].write.parquet(lines_dir)
    start_monthly_revenue(spark, lines_dir, root).awaitTermination()
    headers = rows["salesorderheader"]
    revised = [dict(h, orderdate=ts("2012-03-05")) if h["salesorderid"] == 11 else h for h in headers]
    for known in ([], headers[1:2], headers, revised, revised + [dict(headers[0], salesorderid=99)]):
        source = make_sources(spark, dict(rows, salesorderheader=known))
        fact = fct_sales_orders(stg_sales_order_headers(source["salesorderheader"]), stg_sales_order_details(source["salesorderdetail"]))
        expected = (fact.where("order_quantity IS NOT NULL").groupBy(F.date_format("order_date", "yyyy-MM"))
                    .agg(F.sum("gross_total"), F.sum("net_total"), F.sum("order_quantity"), F.countDistinct("pk_sales_order")))
        assert rows_of(monthly_revenue(spark, root, source["salesorderheader"])) == rows_of(expected)
