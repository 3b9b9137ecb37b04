"""Job entry points that load, clean and publish the layers, per table or end to end."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.feeds import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
)
from tierwright.operators.joins import union_all
from tierwright.plans import checks, erasure, gold, silver
from tierwright.plans.bronze import LEDGER, QUARANTINE, Bronze
from tierwright.plans.warehouse import BRONZE, GOLD, SILVER, Warehouse
from tierwright.session import map_concurrently, run_concurrently
from tierwright.sources import delimited, landing
from tierwright.sources.fixed_paths import FixedPaths
from tierwright.sources.scratch import create_scratch_folder, stage
from tierwright.sources.tables import read_archive
from tierwright.workspace import (
    RUN_TIME,
    open_warehouse,
    read_delivered,
    read_raw,
    read_star_schema,
    restore_archived_files,
    store,
)


def bronze_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the CRM customer files into a typed Bronze table without cleaning."""
    return _load_feed(spark, data_dir, CUSTOMERS, target)


def bronze_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the CRM product files into a typed Bronze table, keeping all product versions."""
    return _load_feed(spark, data_dir, PRODUCTS, target)


def bronze_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the CRM sales files into a typed Bronze table, keeping dates as integers."""
    return _load_feed(spark, data_dir, SALES, target)


def bronze_locations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the ERP customer country files into a Bronze table."""
    return _load_feed(spark, data_dir, LOCATIONS, target)


def bronze_demographics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the ERP birth date and gender files into a typed Bronze table."""
    return _load_feed(spark, data_dir, DEMOGRAPHICS, target)


def bronze_categories(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the ERP product category files into a Bronze table."""
    return _load_feed(spark, data_dir, CATEGORIES, target)


def bronze_rejected_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine input lines that fail validation so they can be corrected upstream."""
    rejected_df = delimited.rejected_lines(
        delimited.validate_lines(read_archive(spark, data_dir))
    )
    columns = ["file_name", "line_no", "feed", "reason", "bad_column", "line_text"]
    return store(rejected_df.select(columns), f"archive_{QUARANTINE}", target)


def load_bronze_layer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append all six feeds' files to the seeded Bronze tables and reconcile the row counts."""
    warehouse, landing_paths = _seeded_warehouse(spark, data_dir, target)
    warehouse.load_bronze(landing_paths)
    return checks.reconcile_bronze(warehouse)


def load_new_files_once(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load each delivery incrementally, rerun to show idempotency, and return per-file counts."""
    bronze = Bronze(spark, target or create_scratch_folder(spark))
    restored_paths = restore_archived_files(spark, data_dir)
    landing_dir = create_scratch_folder(spark)
    landing_paths = {feed: f"{landing_dir}/{feed.name}" for feed in restored_paths}
    for day in landing.list_delivery_dates(
        read_archive(spark, data_dir, *restored_paths)
    ):
        for feed, folder in restored_paths.items():
            landing.move_delivery_to_landing(spark, folder, landing_paths[feed], day)
        bronze.load(landing_paths)
    bronze.load(landing_paths)

    source_files = union_all(
        bronze.read(feed.table).withColumn("feed", F.lit(name)).select(landing.FILE_KEY)
        for name, feed in FEEDS.items()
    )
    loaded_counts = source_files.groupBy(landing.FILE_KEY).agg(
        F.count("*").alias("loaded_rows")
    )
    ledger = bronze.read(LEDGER).drop("accepted_lines", *landing.FILE_VERSION)
    return ledger.join(loaded_counts, landing.FILE_KEY, "left").fillna(
        {"loaded_rows": 0}
    )


def reload_fixed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load six paths overwritten by upstream systems, twice per delivery, and return daily counts.

    Each load uses a new Bronze instance, so change detection relies only on the persisted ledger.
    """
    folder = open_warehouse(spark).bronze.journal.folder
    sources = FixedPaths(read_archive(spark, data_dir, *FEEDS.values()))
    bronze, commit_dates = Bronze(spark, folder), {}
    for day in sources.days:
        sources.deliver(day)
        for _ in range(2):
            Bronze(spark, folder).load(sources.locations)
        commit_dates = {
            part.commit_id: day for part in bronze.journal.parts(LEDGER)
        } | commit_dates
    return checks.daily_load_counts(bronze, commit_dates)


def silver_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the latest record per customer number, with trimmed names and decoded gender."""
    return _store_silver(spark, data_dir, CUSTOMERS, target)


def silver_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the latest version of each product, with its key split and product line decoded."""
    return _store_silver(spark, data_dir, PRODUCTS, target)


def silver_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write deduplicated sales lines, with parsed dates and corrected amounts and prices."""
    return _store_silver(spark, data_dir, SALES, target)


def silver_locations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write countries keyed by CRM customer number, with country codes expanded to names."""
    return _store_silver(spark, data_dir, LOCATIONS, target)


def silver_demographics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write birth dates and decoded genders by CRM customer number, removing future dates."""
    return _store_silver(spark, data_dir, DEMOGRAPHICS, target)


def silver_categories(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write trimmed, deduplicated product categories."""
    return _store_silver(spark, data_dir, CATEGORIES, target)


def silver_sales_strict(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return any invalid sales dates, and rebuild Silver sales only if there are none."""
    raw_df = read_raw(spark, data_dir, SALES)
    invalid_dates = stage(silver.find_invalid_dates(raw_df))
    if invalid_dates.isEmpty():
        open_warehouse(spark, target).replace_silver(SALES, raw_df, RUN_TIME)
    return invalid_dates


def rebuild_silver_layer(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Rebuild all six Silver tables and reconcile their row counts with the raw data."""
    raw_dfs = _read_raw_feeds(spark, data_dir)
    return checks.reconcile_silver(
        _warehouse_with_silver(spark, raw_dfs, target, run_time), raw_dfs
    )


def patch_and_rebuild_silver(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Insert late rows into Bronze and Silver, then drop and rebuild Silver, auditing each step."""
    warehouse = open_warehouse(spark)
    warehouse.seed_bronze(_read_raw_feeds(spark, data_dir))

    def insert_late_rows(feed: Feed) -> None:
        late_df = stage(read_delivered(spark, data_dir, feed))
        warehouse.insert(BRONZE, feed.table, late_df)
        warehouse.insert(
            SILVER,
            silver.table_name(feed),
            silver.clean(feed, late_df, run_time.date()),
        )

    steps = {
        "built": lambda: warehouse.rebuild_silver(run_time),
        "inserted": lambda: map_concurrently(spark, insert_late_rows, FEEDS.values()),
        "dropped": warehouse.drop_silver,
        "rebuilt": lambda: warehouse.rebuild_silver(run_time),
    }
    audit_dfs = []
    for name, step in steps.items():
        step()
        audit_df = checks.audit_load_timestamps(warehouse, run_time)
        audit_dfs.append(stage(audit_df.select(F.lit(name).alias("stage"), "*")))
    return union_all(audit_dfs)


def gold_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: CRM customers with ERP attributes and a surrogate key."""
    return read_star_schema(spark, data_dir).dim_customer


def gold_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: current products with their category and a surrogate key."""
    return read_star_schema(spark, data_dir).dim_product


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: calendar attributes for each distinct order date."""
    return read_star_schema(spark, data_dir).dim_date


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact: cleaned sales with the surrogate keys of the three dimensions."""
    return read_star_schema(spark, data_dir).fact_sales


def gold_balanced_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales fact for finance with exactly one row per sale. Key 0 means unknown."""
    return read_star_schema(spark, data_dir).balanced_fact


def publish_gold_layer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write Silver, publish the four Gold views over it, and audit the published views' keys."""
    warehouse = _warehouse_with_silver(
        spark, _read_raw_feeds(spark, data_dir), target, RUN_TIME
    )
    warehouse.publish_gold(gold.STAR_VIEWS)
    return checks.audit_gold_keys(warehouse)


def store_gold_layer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Materialize the star schema to avoid joins at read time, and return the fact table."""
    warehouse = _warehouse_with_silver(
        spark, _read_raw_feeds(spark, data_dir), target, RUN_TIME
    )
    warehouse.publish_gold()
    warehouse.store_gold()
    return warehouse.read(GOLD, "stored_fact_sales")


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Process delivered files through Bronze, Silver and Gold, and return denormalized sales."""
    warehouse, landing_paths = _seeded_warehouse(spark, data_dir, target)
    warehouse.refresh(landing_paths, run_time)
    dimension_cols = ["customer_number", "gender", "country", "prd_key", "cat"]
    views = (
        warehouse.read(GOLD, view)
        for view in ("fact_sales", "dim_customer", "dim_product")
    )
    return gold.denormalize_fact(*views).select(*gold.FACT_COLUMNS, *dimension_cols)


def resume_stopped_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Interrupt a refresh in Bronze and in Silver, resume it to completion, and return row counts.

    Each restart opens the folder under new catalog names, so recovery uses only persisted state.
    """
    warehouse, landing_paths = _seeded_warehouse(spark, data_dir, target)
    for last_stage in ("bronze.sales", "silver.sales", GOLD):
        warehouse = open_warehouse(spark, warehouse.folder)
        warehouse.refresh(landing_paths, run_time, stop_after=last_stage)
    return checks.object_counts(warehouse)


def withdraw_delivery(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 11, 30),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load all deliveries, roll one back, and count the rows removed and restored per table."""
    warehouse, landing_paths = _seeded_warehouse(spark, data_dir, None)
    warehouse.refresh(landing_paths, run_time)
    before = checks.snapshot_tables(warehouse)
    warehouse.withdraw(day, run_time)
    after = checks.snapshot_tables(warehouse)

    def count_table_changes(table: tuple[str, str]) -> DataFrame:
        layer, name = table
        return checks.count_row_changes(
            before[table], after[table], layer=layer, object_name=name
        )

    return union_all(map_concurrently(spark, count_table_changes, after))


def erase_inactive_customers(
    spark: SparkSession, data_dir: str, cutoff: date = date(2022, 1, 1)
) -> DataFrame:
    """Erase the PII of customers last active before `cutoff` from a stored copy of the data."""
    feeds = [CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES]
    warehouse = open_warehouse(spark)
    warehouse.seed_bronze({feed: read_raw(spark, data_dir, feed) for feed in feeds})
    warehouse.rebuild_silver(RUN_TIME, feeds)
    warehouse.publish_gold(["dim_customer"])
    activity_dfs = warehouse.bronze_rows(CUSTOMERS), warehouse.silver_rows(SALES)
    expired_numbers = stage(
        erasure.find_expired_customer_numbers(*activity_dfs, cutoff)
    )
    erasure.erase_customers(warehouse, expired_numbers, RUN_TIME)
    return erasure.with_erased_flag(
        warehouse.read(GOLD, "dim_customer"), "customer_number", expired_numbers
    )


def _read_raw_feeds(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    return {feed: read_raw(spark, data_dir, feed) for feed in FEEDS.values()}


def _load_feed(
    spark: SparkSession, data_dir: str, feed: Feed, target: str | None
) -> DataFrame:
    warehouse = open_warehouse(spark, target)
    warehouse.load_bronze(restore_archived_files(spark, data_dir, [feed]))
    return warehouse.bronze_rows(feed)


def _store_silver(
    spark: SparkSession, data_dir: str, feed: Feed, target: str | None
) -> DataFrame:
    raw_dfs = {feed: read_raw(spark, data_dir, feed)}
    return _warehouse_with_silver(spark, raw_dfs, target, RUN_TIME).silver_rows(feed)


def _warehouse_with_silver(
    spark: SparkSession,
    raw_dfs: dict[Feed, DataFrame],
    target: str | None,
    run_time: datetime,
) -> Warehouse:
    warehouse = open_warehouse(spark, target)
    map_concurrently(
        spark,
        lambda feed: warehouse.replace_silver(feed, raw_dfs[feed], run_time),
        raw_dfs,
    )
    return warehouse


def _seeded_warehouse(
    spark: SparkSession, data_dir: str, target: str | None
) -> tuple[Warehouse, dict[Feed, str]]:
    """Return a warehouse with Bronze seeded from raw data, and the landing paths left to load."""
    warehouse = open_warehouse(spark, target)
    landing_paths, _ = run_concurrently(
        spark,
        lambda: restore_archived_files(spark, data_dir),
        lambda: warehouse.seed_bronze(_read_raw_feeds(spark, data_dir)),
    )
    return warehouse, landing_paths
