"""Staging models: one typed, renamed projection per raw table.

None filters rows, and only ``stg_dates`` changes the row count.  Values
pass through unchanged (no trimming, case change or normalisation); codes
are decoded to the labels of :mod:`salesmart.functions.labels`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from salesmart.functions import decode, full_name, labels

MONEY = DecimalType(18, 4)


def stg_addresses(address: DataFrame) -> DataFrame:
    return address.select(
        F.col("addressid").cast("bigint").alias("pk_address"),
        F.col("stateprovinceid").cast("bigint").alias("fk_state_province"),
        F.col("addressline1").cast("string").alias("address_line1"),
        F.col("addressline2").cast("string").alias("address_line2"),
        F.col("postalcode").cast("string").alias("postal_code"),
        F.col("city").cast("string").alias("city"),
        F.col("modifieddate").cast("timestamp_ntz").alias("modified_date"),
    )


def stg_country_regions(countryregion: DataFrame) -> DataFrame:
    return countryregion.select(
        F.col("countryregioncode").cast("string").alias("pk_country_region_code"),
        F.col("name").cast("string").alias("country_name"),
    )


def stg_state_provinces(stateprovince: DataFrame) -> DataFrame:
    return stateprovince.select(
        F.col("stateprovinceid").cast("bigint").alias("pk_state_province"),
        F.col("countryregioncode").cast("string").alias("fk_country_region_code"),
        F.col("territoryid").cast("bigint").alias("fk_territory_id"),
        F.col("stateprovincecode").cast("string").alias("state_province_code"),
        F.col("isonlystateprovinceflag").cast("string").alias("is_only_state_province_flag"),
        F.col("name").cast("string").alias("state_name"),
        F.to_date("modifieddate").alias("modified_date"),
    )


def stg_credit_cards(creditcard: DataFrame) -> DataFrame:
    """The card number is written as plain digits; the modification date is
    kept as the raw text, whatever its format."""
    return creditcard.select(
        F.col("creditcardid").cast("bigint").alias("pk_credit_card"),
        F.col("cardtype").cast("string").alias("card_type"),
        F.col("cardnumber").cast(DecimalType(38, 0)).cast("string").alias("card_number"),
        F.col("expmonth").cast("bigint").alias("expiration_month"),
        F.col("expyear").cast("bigint").alias("expiration_year"),
        F.col("modifieddate").cast("string").alias("modified_date"),
    )


def stg_customers(customer: DataFrame) -> DataFrame:
    return customer.select(
        F.col("customerid").cast("bigint").alias("pk_customer"),
        F.col("personid").cast("bigint").alias("fk_person"),
        F.col("storeid").cast("bigint").alias("fk_store"),
        F.col("territoryid").cast("bigint").alias("fk_territory"),
        F.to_date("modifieddate").alias("modified_date"),
    )


def stg_people(person: DataFrame) -> DataFrame:
    """Person type decoded; ``full_name`` always has two separators."""
    return person.select(
        F.col("businessentityid").cast("bigint").alias("pk_business_entity"),
        decode("persontype", labels.PERSON_TYPE, labels.UNKNOWN).alias("person_type"),
        F.col("firstname").cast("string").alias("first_name"),
        F.col("middlename").cast("string").alias("middle_name"),
        F.col("lastname").cast("string").alias("last_name"),
        full_name("firstname", "middlename", "lastname").alias("full_name"),
    )


def stg_stores(store: DataFrame) -> DataFrame:
    return store.select(
        F.col("businessentityid").cast("bigint").alias("pk_business_entity"),
        F.col("name").cast("string").alias("store_name"),
    )


def _round_to_int(c: str):
    """Integer cast that rounds half away from zero instead of truncating."""
    return F.round(F.col(c).cast(DecimalType(38, 4)), 0).cast("bigint")


def stg_employees(employee: DataFrame) -> DataFrame:
    """Marital status and gender decoded; unlisted codes become NULL."""
    return employee.select(
        F.col("businessentityid").cast("bigint").alias("pk_business_entity"),
        F.col("nationalidnumber").cast(DecimalType(38, 0)).cast("bigint").alias("national_id_number"),
        F.col("loginid").cast("string").alias("login_id"),
        # The column keeps its established spelling so existing readers work.
        F.col("jobtitle").cast("string").alias("job_tittle"),
        F.col("birthdate").cast("date").alias("birth_date"),
        decode("maritalstatus", labels.MARITAL_STATUS, None).alias("marital_status"),
        decode("gender", labels.GENDER, None).alias("gender"),
        F.col("hiredate").cast("date").alias("hire_date"),
        F.col("salariedflag").cast("boolean").alias("salaried_flag"),
        F.col("vacationhours").cast("bigint").alias("vacation_hours"),
        F.col("sickleavehours").cast("bigint").alias("sick_leave_hours"),
        F.col("currentflag").cast("boolean").alias("current_flag"),
        F.col("modifieddate").cast("timestamp_ntz").alias("modified_date"),
        F.col("organizationnode").cast("string").alias("organization_node"),
    )


def stg_sales_people(salesperson: DataFrame) -> DataFrame:
    """Quota and bonus rounded to whole numbers, half away from zero."""
    return salesperson.select(
        F.col("businessentityid").cast("bigint").alias("pk_business_entity"),
        F.col("territoryid").cast("bigint").alias("fk_territory"),
        _round_to_int("salesquota").alias("sales_quota"),
        _round_to_int("bonus").alias("bonus"),
        F.col("commissionpct").cast("double").alias("commission_pct"),
        F.col("salesytd").cast("double").alias("sales_ytd"),
        F.col("saleslastyear").cast("double").alias("sales_last_year"),
        F.col("modifieddate").cast("timestamp_ntz").alias("modified_date"),
    )


def stg_products(product: DataFrame) -> DataFrame:
    """Cost and list price rounded to cents, half away from zero."""
    return product.select(
        F.col("productid").cast("bigint").alias("pk_product"),
        F.col("productsubcategoryid").cast("bigint").alias("fk_product_subcategory"),
        F.col("productmodelid").cast("bigint").alias("fk_product_model"),
        F.round("standardcost", 2).cast(DecimalType(18, 2)).alias("standard_cost"),
        F.round("listprice", 2).cast(DecimalType(18, 2)).alias("list_price"),
        F.col("name").cast("string").alias("product_name"),
        F.col("productnumber").cast("string").alias("product_number"),
        F.col("sellstartdate").cast("timestamp_ntz").alias("sell_start_date"),
        F.col("sellenddate").cast("timestamp_ntz").alias("sell_end_date"),
        F.col("modifieddate").cast("timestamp_ntz").alias("modified_date"),
    )


def stg_sales_order_headers(header: DataFrame) -> DataFrame:
    """Calendar dates (clock time dropped) and the decoded status."""
    return header.select(
        F.col("salesorderid").cast("bigint").alias("pk_sales_order"),
        F.col("customerid").cast("bigint").alias("fk_customer"),
        F.col("salespersonid").cast("bigint").alias("fk_salesperson"),
        F.col("territoryid").cast("bigint").alias("fk_territory"),
        F.col("billtoaddressid").cast("bigint").alias("fk_bill_to_address"),
        F.col("shiptoaddressid").cast("bigint").alias("fk_ship_to_address"),
        F.col("shipmethodid").cast("bigint").alias("fk_ship_method"),
        F.col("creditcardid").cast("bigint").alias("fk_credit_card"),
        F.col("currencyrateid").cast("bigint").alias("fk_currency_rate"),
        F.to_date("orderdate").alias("order_date"),
        F.to_date("duedate").alias("due_date"),
        F.to_date("shipdate").alias("ship_date"),
        F.col("subtotal").cast(MONEY).alias("subtotal"),
        F.col("taxamt").cast(MONEY).alias("tax_amount"),
        F.col("freight").cast(MONEY).alias("freight"),
        F.col("totaldue").cast(MONEY).alias("total_due"),
        F.col("revisionnumber").cast("bigint").alias("revision_number"),
        decode("status", labels.ORDER_STATUS, labels.UNKNOWN).alias("status"),
        F.to_date("modifieddate").alias("date_modified"),
    )


def stg_sales_order_details(detail: DataFrame) -> DataFrame:
    return detail.select(
        F.col("salesorderdetailid").cast("bigint").alias("pk_sales_order_detail"),
        F.col("salesorderid").cast("bigint").alias("fk_sales_order"),
        F.col("productid").cast("bigint").alias("fk_product"),
        F.col("specialofferid").cast("bigint").alias("fk_special_offer"),
        F.col("orderqty").cast("bigint").alias("order_quantity"),
        F.col("unitprice").cast(MONEY).alias("unit_price"),
        F.col("unitpricediscount").cast(MONEY).alias("unit_price_discount"),
        F.col("modifieddate").cast("timestamp_ntz").alias("modified_date"),
    )


def stg_sales_reasons(salesreason: DataFrame) -> DataFrame:
    """Reason names decoded by exact, case- and space-sensitive match."""
    return salesreason.select(
        F.col("salesreasonid").cast("bigint").alias("pk_sales_reason"),
        decode("name", labels.SALES_REASON, labels.UNKNOWN).alias("sales_reason_name"),
        F.col("reasontype").cast("string").alias("reason_type"),
        F.col("modifieddate").cast("timestamp_ntz").alias("modified_date"),
    )


def stg_order_reasons(bridge: DataFrame) -> DataFrame:
    return bridge.select(
        F.col("salesorderid").cast("bigint").alias("pk_sales_order"),
        F.col("salesreasonid").cast("bigint").alias("fk_sales_reason"),
        F.col("modifieddate").cast("timestamp_ntz").alias("modified_date"),
    )


def stg_dates(header: DataFrame) -> DataFrame:
    """The distinct non-null order timestamps, clock time kept."""
    return (header.select(F.col("orderdate").cast("timestamp_ntz").alias("order_date"))
            .where(F.col("order_date").isNotNull())
            .distinct())


# Staging model name -> (builder, raw table it reads).
STAGING_MODELS = {
    "stg_addresses": (stg_addresses, "address"),
    "stg_country_regions": (stg_country_regions, "countryregion"),
    "stg_state_provinces": (stg_state_provinces, "stateprovince"),
    "stg_credit_cards": (stg_credit_cards, "creditcard"),
    "stg_customers": (stg_customers, "customer_account"),
    "stg_people": (stg_people, "person"),
    "stg_stores": (stg_stores, "retail_store"),
    "stg_products": (stg_products, "product"),
    "stg_sales_order_headers": (stg_sales_order_headers, "salesorderheader"),
    "stg_sales_order_details": (stg_sales_order_details, "salesorderdetail"),
    "stg_sales_reasons": (stg_sales_reasons, "salesreason"),
    "stg_order_reasons": (stg_order_reasons, "salesorderheadersalesreason"),
    "stg_dates": (stg_dates, "salesorderheader"),
}

# Staging models whose source is optional and absent from the core build.
OPTIONAL_STAGING_MODELS = {
    "stg_employees": (stg_employees, "employee"),
    "stg_sales_people": (stg_sales_people, "salesperson"),
}


# Equivalent SQL (DuckDB dialect) for the staging models, one SELECT per
# model over the raw tables; the marts and analyses build on these.
def _case(column: str, mapping: dict, default: str | None) -> str:
    def lit(v):
        return str(v) if isinstance(v, int) else "'" + str(v).replace("'", "''") + "'"
    arms = " ".join(f"WHEN {column} = {lit(k)} THEN {lit(v)}" for k, v in mapping.items())
    return f"CASE {arms} ELSE {lit(default) if default is not None else 'NULL'} END"


STAGING_SQL = {
    "stg_addresses": """
        SELECT CAST(addressid AS BIGINT) AS pk_address, CAST(stateprovinceid AS BIGINT) AS fk_state_province,
               addressline1 AS address_line1, addressline2 AS address_line2, postalcode AS postal_code,
               city, CAST(modifieddate AS TIMESTAMP) AS modified_date
        FROM address""",
    "stg_country_regions": """
        SELECT countryregioncode AS pk_country_region_code, name AS country_name FROM countryregion""",
    "stg_state_provinces": """
        SELECT CAST(stateprovinceid AS BIGINT) AS pk_state_province,
               countryregioncode AS fk_country_region_code, CAST(territoryid AS BIGINT) AS fk_territory_id,
               stateprovincecode AS state_province_code,
               CASE WHEN isonlystateprovinceflag THEN 'true' WHEN NOT isonlystateprovinceflag THEN 'false' END
                   AS is_only_state_province_flag,
               name AS state_name, CAST(modifieddate AS DATE) AS modified_date
        FROM stateprovince""",
    "stg_credit_cards": """
        SELECT CAST(creditcardid AS BIGINT) AS pk_credit_card, cardtype AS card_type,
               CAST(CAST(cardnumber AS DECIMAL(38,0)) AS VARCHAR) AS card_number,
               CAST(expmonth AS BIGINT) AS expiration_month, CAST(expyear AS BIGINT) AS expiration_year,
               modifieddate AS modified_date
        FROM creditcard""",
    "stg_customers": """
        SELECT CAST(customerid AS BIGINT) AS pk_customer, CAST(personid AS BIGINT) AS fk_person,
               CAST(storeid AS BIGINT) AS fk_store, CAST(territoryid AS BIGINT) AS fk_territory,
               CAST(modifieddate AS DATE) AS modified_date
        FROM customer_account""",
    "stg_people": f"""
        SELECT CAST(businessentityid AS BIGINT) AS pk_business_entity,
               {_case('persontype', labels.PERSON_TYPE, labels.UNKNOWN)} AS person_type,
               firstname AS first_name, middlename AS middle_name, lastname AS last_name,
               COALESCE(firstname, '') || ' ' || COALESCE(middlename, '') || ' ' || COALESCE(lastname, '')
                   AS full_name
        FROM person""",
    "stg_stores": """
        SELECT CAST(businessentityid AS BIGINT) AS pk_business_entity, name AS store_name FROM retail_store""",
    "stg_products": """
        SELECT CAST(productid AS BIGINT) AS pk_product,
               CAST(productsubcategoryid AS BIGINT) AS fk_product_subcategory,
               CAST(productmodelid AS BIGINT) AS fk_product_model,
               CAST(ROUND(standardcost, 2) AS DECIMAL(18,2)) AS standard_cost,
               CAST(ROUND(listprice, 2) AS DECIMAL(18,2)) AS list_price,
               name AS product_name, productnumber AS product_number,
               CAST(sellstartdate AS TIMESTAMP) AS sell_start_date,
               CAST(sellenddate AS TIMESTAMP) AS sell_end_date,
               CAST(modifieddate AS TIMESTAMP) AS modified_date
        FROM product""",
    "stg_sales_order_headers": f"""
        SELECT CAST(salesorderid AS BIGINT) AS pk_sales_order, CAST(customerid AS BIGINT) AS fk_customer,
               CAST(salespersonid AS BIGINT) AS fk_salesperson, CAST(territoryid AS BIGINT) AS fk_territory,
               CAST(billtoaddressid AS BIGINT) AS fk_bill_to_address,
               CAST(shiptoaddressid AS BIGINT) AS fk_ship_to_address,
               CAST(shipmethodid AS BIGINT) AS fk_ship_method, CAST(creditcardid AS BIGINT) AS fk_credit_card,
               CAST(currencyrateid AS BIGINT) AS fk_currency_rate,
               CAST(orderdate AS DATE) AS order_date, CAST(duedate AS DATE) AS due_date,
               CAST(shipdate AS DATE) AS ship_date,
               CAST(subtotal AS DECIMAL(18,4)) AS subtotal, CAST(taxamt AS DECIMAL(18,4)) AS tax_amount,
               CAST(freight AS DECIMAL(18,4)) AS freight, CAST(totaldue AS DECIMAL(18,4)) AS total_due,
               CAST(revisionnumber AS BIGINT) AS revision_number,
               {_case('status', labels.ORDER_STATUS, labels.UNKNOWN)} AS status,
               CAST(modifieddate AS DATE) AS date_modified
        FROM salesorderheader""",
    "stg_sales_order_details": """
        SELECT CAST(salesorderdetailid AS BIGINT) AS pk_sales_order_detail,
               CAST(salesorderid AS BIGINT) AS fk_sales_order, CAST(productid AS BIGINT) AS fk_product,
               CAST(specialofferid AS BIGINT) AS fk_special_offer, CAST(orderqty AS BIGINT) AS order_quantity,
               CAST(unitprice AS DECIMAL(18,4)) AS unit_price,
               CAST(unitpricediscount AS DECIMAL(18,4)) AS unit_price_discount,
               CAST(modifieddate AS TIMESTAMP) AS modified_date
        FROM salesorderdetail""",
    "stg_sales_reasons": f"""
        SELECT CAST(salesreasonid AS BIGINT) AS pk_sales_reason,
               {_case('name', labels.SALES_REASON, labels.UNKNOWN)} AS sales_reason_name,
               reasontype AS reason_type, CAST(modifieddate AS TIMESTAMP) AS modified_date
        FROM salesreason""",
    "stg_order_reasons": """
        SELECT CAST(salesorderid AS BIGINT) AS pk_sales_order, CAST(salesreasonid AS BIGINT) AS fk_sales_reason,
               CAST(modifieddate AS TIMESTAMP) AS modified_date
        FROM salesorderheadersalesreason""",
    "stg_dates": """
        SELECT DISTINCT CAST(orderdate AS TIMESTAMP) AS order_date FROM salesorderheader
        WHERE orderdate IS NOT NULL""",
}
