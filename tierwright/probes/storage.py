"""Run each storage and catalog operation of a refresh in isolation, in a temporary warehouse.

Use these on a new cluster or metastore to identify unsupported operations.
"""

from pyspark.sql import DataFrame, SparkSession

from tierwright.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tierwright.operators.joins import union_all
from tierwright.plans import silver
from tierwright.plans.checks import row_count
from tierwright.plans.warehouse import BRONZE, GOLD, SILVER, Warehouse
from tierwright.sources import catalog
from tierwright.workspace import (
    RUN_TIME,
    open_warehouse,
    read_raw,
    restore_archived_files,
    store,
)


def create_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three namespaces, run sales through each layer and return the row counts."""
    warehouse = open_warehouse(spark)
    warehouse.seed_bronze({SALES: read_raw(spark, data_dir, SALES)})
    warehouse.rebuild_silver(RUN_TIME, [SALES])
    warehouse.publish_gold(["dim_date"])
    return union_all(
        row_count(warehouse.read(layer, name), layer=layer, object_name=name)
        for layer, name in (
            (BRONZE, SALES.table),
            (SILVER, SALES.table),
            (GOLD, "dim_date"),
        )
    )


def create_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty table with the product feed's schema and insert the raw products."""
    warehouse = open_warehouse(spark)
    table_name = warehouse.name(BRONZE, "probe")
    catalog.declare_table(
        spark, table_name, PRODUCTS.schema, f"{warehouse.folder}/{BRONZE}/probe"
    )
    catalog.insert_rows(table_name, read_raw(spark, data_dir, PRODUCTS))
    return warehouse.read(BRONZE, "probe")


def insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the raw customers into Bronze by column name and return the rebuilt Silver table."""
    warehouse = open_warehouse(spark)
    warehouse.load_bronze({})
    warehouse.insert(BRONZE, CUSTOMERS.table, read_raw(spark, data_dir, CUSTOMERS))
    warehouse.rebuild_silver(RUN_TIME, [CUSTOMERS])
    return warehouse.silver_rows(CUSTOMERS)


def csv_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the product files to a non-empty Bronze table and return the full table."""
    warehouse = open_warehouse(spark)
    warehouse.seed_bronze({PRODUCTS: read_raw(spark, data_dir, PRODUCTS)})
    warehouse.load_bronze(restore_archived_files(spark, data_dir, [PRODUCTS]))
    return warehouse.bronze_rows(PRODUCTS)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw customers to Bronze and read them back by the table's qualified name."""
    warehouse = open_warehouse(spark)
    warehouse.seed_bronze({CUSTOMERS: read_raw(spark, data_dir, CUSTOMERS)})
    return warehouse.bronze_rows(CUSTOMERS)


def drop_table_if_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and rebuild the Silver locations table, once when absent and once when present."""
    warehouse = open_warehouse(spark)
    for _ in range(2):
        catalog.drop_table(spark, warehouse.name(SILVER, silver.table_name(LOCATIONS)))
        warehouse.replace_silver(
            LOCATIONS, read_raw(spark, data_dir, LOCATIONS), RUN_TIME
        )
    return warehouse.silver_rows(LOCATIONS)


def stamp_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the load timestamp to the raw demographics and round-trip them through storage."""
    return store(
        silver.stamped(read_raw(spark, data_dir, DEMOGRAPHICS), RUN_TIME), "stamped"
    )


def create_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product dimension as a catalog view and read it back."""
    return _warehouse_with_product_view(spark, data_dir).read(GOLD, "dim_product")


def drop_view_if_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the product view, once when present and once when absent, then recreate it."""
    warehouse = _warehouse_with_product_view(spark, data_dir)
    view_name = warehouse.name(GOLD, "dim_product")
    for _ in range(2):
        catalog.drop_view(spark, view_name)
        if spark.catalog.tableExists(view_name):
            raise RuntimeError(f"the catalog kept the view {view_name}")
    warehouse.publish_gold(["dim_product"])
    return warehouse.read(GOLD, "dim_product")


def _warehouse_with_product_view(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = open_warehouse(spark)
    for feed in (PRODUCTS, CATEGORIES):
        warehouse.replace_silver(feed, read_raw(spark, data_dir, feed), RUN_TIME)
    warehouse.publish_gold(["dim_product"])
    return warehouse
