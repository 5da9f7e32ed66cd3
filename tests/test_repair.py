"""Repairing the raw tables, and builds that stop half way."""

import uuid

import pytest

from support import make_source_folder
from salesmart.plans import repair as R
from salesmart.sources import Sources, TableStore, shared_dir
from test_fixture import base_tables


def new_store(spark):
    return TableStore(spark, f"{shared_dir(spark).rstrip('/')}/salesmart-test-{uuid.uuid4().hex}")


def faulty_tables():
    """The fixture with made-up faults: copies, revisions, missing ids and unknown codes."""
    tables = base_tables()
    headers = tables["salesorderheader"]
    headers.append(headers[0] | dict(revisionnumber=3, status=6))
    headers.append(headers[0] | dict(revisionnumber=2))
    headers.append(headers[0] | dict(revisionnumber=9, status=9))
    headers.append(headers[1] | dict(salesorderid=None, status=0))
    headers.append(headers[1] | dict(salesorderid=77, status=None))
    tables["product"] += [dict(tables["product"][0]), dict(tables["product"][0])]
    tables["salesorderheadersalesreason"] += [dict(salesorderid=10, salesreasonid=1), dict(salesorderid=10, salesreasonid=None)]
    tables["employee"] = [dict(businessentityid=1, gender="F", currentflag=True), dict(businessentityid=1, gender="F", currentflag=True),
                          dict(businessentityid=2, gender="f"), dict(businessentityid=3)]
    return tables


@pytest.fixture(scope="module")
def repaired(spark, tmp_path_factory):
    source = make_source_folder(spark, str(tmp_path_factory.mktemp("faulty") / "raw"), faulty_tables())
    store = new_store(spark)
    counts = {r[0]: tuple(r)[1:] for r in R.repair_sources(Sources(spark, source), store).collect()}
    return store, counts


def test_rows_read_are_kept_or_removed_once(repaired):
    store, counts = repaired
    n = len(base_tables()["salesorderheader"])
    assert counts["salesorderheader"] == (n + 5, 2, 2, n + 1)
    assert counts["product"] == (5, 0, 2, 3)
    assert counts["salesorderheadersalesreason"] == (5, 1, 0, 4)
    assert counts["employee"] == (4, 1, 1, 2)
    assert counts["salesperson"] == (0, 0, 0, 0)
    assert len(counts) == 14


def test_latest_valid_revision_stays_and_the_rest_is_told_apart(repaired):
    store, _ = repaired
    kept = {r.salesorderid: (r.revisionnumber, r.status) for r in R.repaired_sources(store)["salesorderheader"].collect()}
    assert kept[10] == (3, 6) and kept[77] == (1, None)
    removed = {(r.salesorderid, r.revisionnumber): r.fault for r in R.quarantined(store, "salesorderheader").collect()}
    assert removed == {(10, 1): "superseded", (10, 2): "superseded", (10, 9): "unaccepted_status",
                       (None, 1): "null_salesorderid+unaccepted_status"}


def test_every_removed_row_is_in_the_quarantine_whole(repaired, spark):
    store, counts = repaired
    quarantine = store.read(R.QUARANTINE)
    assert quarantine.count() == sum(invalid + superseded for _, invalid, superseded, _ in counts.values())
    schema = R.ALL_SCHEMAS["product"]
    text = quarantine.where("table_name = 'product'").select("record")
    back = text.select(R.F.from_json("record", schema).alias("r")).select("r.*").distinct().collect()
    assert back == R.repaired_sources(store)["product"].where("productid = 1").collect()


def test_second_repair_removes_nothing(repaired, spark):
    store, counts = repaired
    again = R.repair_sources(R.repaired_sources(store), new_store(spark)).collect()
    assert {r[0]: tuple(r)[1:] for r in again} == {t: (kept, 0, 0, kept) for t, (_, _, _, kept) in counts.items()}
