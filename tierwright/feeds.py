"""The six CRM and ERP extracts that the warehouse is built from.

Fields in a delivered file map to these schemas by position. The source systems declare no keys
and no required fields, so every column is nullable.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Feed:
    """A source feed, with its schema and the Bronze table that its files are appended to."""

    name: str
    table: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `schemas`, followed by the given nullable columns."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


CUSTOMERS = Feed(
    "customers",
    "crm_cust_info",
    build_schema(
        cst_id=LongType(),
        cst_key=StringType(),
        cst_firstname=StringType(),
        cst_lastname=StringType(),
        cst_martial_status=StringType(),  # Misspelt in the CRM source; renamed in Silver.
        cst_gndr=StringType(),
        cst_create_date=DateType(),
    ),
)
PRODUCTS = Feed(
    "products",
    "crm_prd_info",
    build_schema(
        prd_id=LongType(),
        prd_key=StringType(),
        prd_nm=StringType(),
        prd_cost=IntegerType(),
        prd_line=StringType(),
        prd_start_dt=TimestampNTZType(),
        prd_end_dt=TimestampNTZType(),
    ),
)
SALES = Feed(
    "sales",
    "crm_sales_details",
    build_schema(
        sls_ord_num=StringType(),
        sls_prd_key=StringType(),
        sls_cust_id=LongType(),
        sls_order_dt=IntegerType(),
        sls_ship_dt=IntegerType(),
        sls_due_dt=IntegerType(),
        sls_sales=IntegerType(),
        sls_quantity=IntegerType(),
        sls_price=IntegerType(),
    ),
)
LOCATIONS = Feed(
    "locations", "erp_loc101", build_schema(cid=StringType(), cntry=StringType())
)
DEMOGRAPHICS = Feed(
    "demographics",
    "erp_cust_az12",
    build_schema(cid=StringType(), bdate=DateType(), gen=StringType()),
)
CATEGORIES = Feed(
    "categories",
    "erp_px_cat_g1v2",
    build_schema(
        id=StringType(), cat=StringType(), subcat=StringType(), maintenance=StringType()
    ),
)

FEEDS = {
    feed.name: feed
    for feed in (CUSTOMERS, PRODUCTS, SALES, LOCATIONS, DEMOGRAPHICS, CATEGORIES)
}
