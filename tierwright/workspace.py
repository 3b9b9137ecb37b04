"""Shared helpers for built-in jobs: read inputs from a data directory and write output tables.

A job takes `(spark, data_dir)`. The directory contains either raw Parquet tables or a warehouse,
whose persisted Silver tables let the job skip cleaning. A job that writes tables also takes a
`target` directory, which defaults to a scratch directory that lasts until the application ends.
"""

import uuid
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierwright.feeds import FEEDS, SALES, Feed
from tierwright.functions.figures import SALES_PACKER
from tierwright.plans import silver
from tierwright.plans.bronze import Bronze
from tierwright.plans.gold import Star
from tierwright.plans.warehouse import BRONZE, SILVER, Warehouse
from tierwright.sources import delimited, files
from tierwright.sources.journal import MARKERS, Journal, TableWrite
from tierwright.sources.landing import restore_files
from tierwright.sources.scratch import create_scratch_folder
from tierwright.sources.tables import read_archive, read_landed

# Fixed timestamp that built-in jobs use as the current time, so their results are reproducible.
RUN_TIME = datetime(2025, 1, 1)
TODAY = RUN_TIME.date()


def read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's typed, uncleaned rows."""
    if _has_layer(spark, data_dir, BRONZE):
        return (
            Bronze(spark, f"{data_dir}/{BRONZE}").read(feed.table).select(feed.columns)
        )
    return read_landed(spark, data_dir, feed)


def read_delivered(
    spark: SparkSession, data_dir: str, feed: Feed, *extra_cols: str
) -> DataFrame:
    """Parse a feed's accepted archive lines into typed rows, keeping the line-level `extra_cols`."""
    validated_df = delimited.validate_lines(read_archive(spark, data_dir, feed), [feed])
    return delimited.parse_accepted_rows(validated_df, feed, *extra_cols)


def read_silver(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's Silver table as of the last refresh, falling back to cleaning its raw rows."""
    stored_df = _read_stored_silver(spark, data_dir, feed)
    return (
        silver.clean(feed, read_raw(spark, data_dir, feed), TODAY)
        if stored_df is None
        else stored_df
    )


def read_packed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned sales and pack them for a shuffle. The caller must deduplicate them."""
    sales_df = _read_stored_silver(spark, data_dir, SALES)
    if sales_df is None:
        sales_df = silver.repair_sales(read_raw(spark, data_dir, SALES))
    return SALES_PACKER.packed(sales_df)


def read_star_schema(
    spark: SparkSession, data_dir: str, ordered_customers: bool = True
) -> Star:
    """Build the star schema from the cleaned rows of `data_dir`."""
    return Star(
        spark, lambda feed: read_silver(spark, data_dir, feed), ordered_customers
    )


def restore_archived_files(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS.values()
) -> dict[Feed, str]:
    """Restore archived deliveries as text files in scratch space and return each feed's directory."""
    feeds = list(feeds)
    feed_dirs = restore_files(
        read_archive(spark, data_dir, *feeds), f"{create_scratch_folder(spark)}/files"
    )
    return {feed: feed_dirs[feed] for feed in feeds}


def open_warehouse(spark: SparkSession, target: str | None = None) -> Warehouse:
    """Open the warehouse in `target` with a unique name prefix to avoid collisions in the session."""
    return Warehouse(
        spark, target or create_scratch_folder(spark), f"job_{uuid.uuid4().hex[:12]}_"
    )


def store(
    df: DataFrame,
    table_name: str,
    target: str | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Atomically overwrite a table in `target` with `df` and return the stored table."""
    journal = Journal(df.sparkSession, target or create_scratch_folder(df.sparkSession))
    journal.commit(
        table_name, TableWrite(table_name, df, replace=True, partition_by=partition_by)
    )
    return journal.read(table_name, df.schema)


def _read_stored_silver(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame | None:
    if _has_layer(spark, data_dir, SILVER):
        journal = Journal(spark, f"{data_dir}/{SILVER}")
        table_name = silver.table_name(feed)
        if parts := journal.parts(table_name):
            return journal.read(table_name, silver.SCHEMAS[feed], parts)
    return None


def _has_layer(spark: SparkSession, data_dir: str, layer: str) -> bool:
    return files.exists(spark, f"{data_dir}/{layer}/{MARKERS}")
