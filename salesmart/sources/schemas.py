"""Declared schemas of the raw tables, by logical name.

Every field is nullable so that data-quality checks, not the reader, decide
what a NULL means.  Timestamps carry no time zone and money is
``decimal(18,4)``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TS = TimestampNTZType()
MONEY = DecimalType(18, 4)
TEXT = StringType()
FLAG = BooleanType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "salesorderheader": _schema(
        ("salesorderid", ID), ("revisionnumber", LongType()), ("orderdate", TS), ("duedate", TS),
        ("shipdate", TS), ("status", LongType()), ("onlineorderflag", FLAG), ("purchaseordernumber", TEXT),
        ("customerid", ID), ("salespersonid", ID), ("territoryid", ID), ("billtoaddressid", ID),
        ("shiptoaddressid", ID), ("shipmethodid", ID), ("creditcardid", ID), ("currencyrateid", ID),
        ("subtotal", MONEY), ("taxamt", MONEY), ("freight", MONEY), ("totaldue", MONEY),
        ("comment", TEXT), ("modifieddate", TS),
    ),
    "salesorderdetail": _schema(
        ("salesorderid", ID), ("salesorderdetailid", ID), ("carriertrackingnumber", TEXT),
        ("orderqty", LongType()), ("productid", ID), ("specialofferid", ID), ("unitprice", MONEY),
        ("unitpricediscount", MONEY), ("modifieddate", TS),
    ),
    "salesorderheadersalesreason": _schema(
        ("salesorderid", ID), ("salesreasonid", ID), ("modifieddate", TS),
    ),
    "salesreason": _schema(
        ("salesreasonid", ID), ("name", TEXT), ("reasontype", TEXT), ("modifieddate", TS),
    ),
    "customer_account": _schema(
        ("customerid", ID), ("personid", ID), ("storeid", ID), ("territoryid", ID),
        ("accountnumber", TEXT), ("modifieddate", TS),
    ),
    "person": _schema(
        ("businessentityid", ID), ("persontype", TEXT), ("namestyle", FLAG), ("title", TEXT),
        ("firstname", TEXT), ("middlename", TEXT), ("lastname", TEXT), ("suffix", TEXT),
        ("emailpromotion", LongType()), ("modifieddate", TS),
    ),
    "retail_store": _schema(
        ("businessentityid", ID), ("name", TEXT), ("salespersonid", ID), ("modifieddate", TS),
    ),
    "address": _schema(
        ("addressid", ID), ("addressline1", TEXT), ("addressline2", TEXT), ("city", TEXT),
        ("stateprovinceid", ID), ("postalcode", TEXT), ("modifieddate", TS),
    ),
    "creditcard": _schema(
        ("creditcardid", ID), ("cardtype", TEXT), ("cardnumber", DecimalType(38, 0)),
        ("expmonth", DecimalType(38, 0)), ("expyear", DecimalType(38, 0)), ("modifieddate", TEXT),
    ),
    "product": _schema(
        ("productid", ID), ("name", TEXT), ("productnumber", TEXT), ("makeflag", FLAG),
        ("finishedgoodsflag", FLAG), ("standardcost", MONEY), ("listprice", MONEY),
        ("productsubcategoryid", ID), ("productmodelid", ID), ("sellstartdate", TS),
        ("sellenddate", TS), ("modifieddate", TS),
    ),
    "stateprovince": _schema(
        ("stateprovinceid", ID), ("stateprovincecode", TEXT), ("countryregioncode", TEXT),
        ("isonlystateprovinceflag", FLAG), ("name", TEXT), ("territoryid", ID), ("modifieddate", TS),
    ),
    "countryregion": _schema(
        ("countryregioncode", TEXT), ("name", TEXT), ("modifieddate", TS),
    ),
}

# Optional sources: the staging models exist, but no mart reads them.
OPTIONAL_SCHEMAS: dict[str, StructType] = {
    "employee": _schema(
        ("businessentityid", ID), ("nationalidnumber", ID), ("loginid", TEXT), ("jobtitle", TEXT),
        ("birthdate", TS), ("maritalstatus", TEXT), ("gender", TEXT), ("hiredate", TS),
        ("salariedflag", FLAG), ("vacationhours", LongType()), ("sickleavehours", LongType()),
        ("currentflag", FLAG), ("modifieddate", TS), ("organizationnode", TEXT),
    ),
    "salesperson": _schema(
        ("businessentityid", ID), ("territoryid", ID), ("salesquota", MONEY), ("bonus", MONEY),
        ("commissionpct", MONEY), ("salesytd", MONEY), ("saleslastyear", MONEY),
        ("modifieddate", TS),
    ),
}

# The place-coordinate lookup used by the map.
GEOLOCATION_SCHEMA = _schema(
    ("city", TEXT), ("state_name", TEXT), ("country_name", TEXT),
    ("latitude", DecimalType(9, 6)), ("longitude", DecimalType(9, 6)),
)

ALL_SCHEMAS = {**RAW_SCHEMAS, **OPTIONAL_SCHEMAS}
