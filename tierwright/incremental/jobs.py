"""Incremental jobs that apply the archived deliveries, in order, to the landed tables."""

from collections.abc import Callable, Iterator
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.feeds import CUSTOMERS, PRODUCTS, SALES, Feed
from tierwright.incremental import deliveries, history
from tierwright.incremental.deliveries import Batch
from tierwright.incremental.fact import StableFact
from tierwright.incremental.keys import SurrogateKeyTable
from tierwright.incremental.newest import LatestVersionTable
from tierwright.incremental.orphans import OrphanSalesQuarantine
from tierwright.incremental.sales import SalesLines, SalesTotals
from tierwright.operators.joins import union_all
from tierwright.plans.gold import Star
from tierwright.plans.silver import CUSTOMER, PRODUCT, VersionedEntity
from tierwright.session import map_concurrently, run_concurrently
from tierwright.sources import landing
from tierwright.sources.scratch import create_scratch_folder
from tierwright.sources.tables import read_archive
from tierwright.workspace import (
    TODAY,
    read_delivered,
    read_raw,
    read_silver,
    read_star_schema,
    restore_archived_files,
    store,
)


def upsert_silver_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each delivery of customer files into Silver, recording when each row last changed."""
    return _upsert(spark, data_dir, CUSTOMER, target)


def upsert_silver_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each delivery of product files into Silver, recording when each row last changed."""
    return _upsert(spark, data_dir, PRODUCT, target)


def merge_silver_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append each delivery of sales files to Silver, skipping lines that already exist."""
    lines = SalesLines(spark, f"{target or create_scratch_folder(spark)}/sales")
    _merge_files(spark, data_dir, SALES, lines.merge)
    return lines.read()


def restate_monthly_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update monthly totals per delivery, logging each month changed by new or late sales."""
    folder = target or create_scratch_folder(spark)
    lines = SalesLines(spark, f"{folder}/sales")
    totals = SalesTotals(
        spark, f"{folder}/monthly_sales", F.trunc("sls_order_dt", "month")
    )
    for (batch,) in _replay_batches(spark, data_dir, SALES):
        lines.merge(batch)
        totals.add(batch, lines.added_by(batch))
    restated = totals.changes().filter(F.isnotnull("delivered_on"))
    metric_cols = ["added_lines", "added_sales", "total_lines", "total_sales"]
    return restated.select(
        "delivered_on", F.col("period").alias("order_month"), *metric_cols
    )


def stable_customer_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign stable surrogate keys to customers, giving new ones the next available keys."""
    keys = _assign_stable_keys(spark, data_dir, CUSTOMER, target)
    return keys.toDF("customer_number", "customer_key", "assigned_on")


def stable_product_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign stable surrogate keys by full product key, giving new ones the next available keys."""
    keys = _assign_stable_keys(spark, data_dir, PRODUCT, target)
    return keys.toDF("full_key", "product_key", "assigned_on")


def append_stable_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load each delivery into an append-only fact table with stable surrogate keys."""
    fact = StableFact(spark, f"{target or create_scratch_folder(spark)}/stable_fact")
    for batches in _replay_batches(spark, data_dir, SALES, CUSTOMERS, PRODUCTS):
        fact.apply(*batches)
    return fact.read()


def recover_orphan_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine orphan sales and release each one when its missing dimension rows arrive."""
    folder = target or create_scratch_folder(spark)
    quarantine = OrphanSalesQuarantine(spark, f"{folder}/parked_sales")
    customers = LatestVersionTable(spark, f"{folder}/known_customers", CUSTOMER)
    products = LatestVersionTable(spark, f"{folder}/known_products", PRODUCT)
    for customer_batch, product_batch in _replay_batches(
        spark, data_dir, CUSTOMERS, PRODUCTS
    ):
        merges = partial(customers.merge, customer_batch), partial(
            products.merge, product_batch
        )
        run_concurrently(spark, *merges)
        dims = customers.read(), products.read()
        if customer_batch.day is None:
            quarantine.park(
                customer_batch.label, read_silver(spark, data_dir, SALES), *dims
            )
        else:
            quarantine.retry(customer_batch.day, *dims)
    return union_all([quarantine.released(), quarantine.waiting()])


def customer_change_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the customer dimension's change feed from the deliveries, for downstream replicas."""
    changes = _build_change_feed(spark, data_dir, "dim_customer", "customer_number")
    return store(changes, "customer_changes", target)


def product_change_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the product dimension's change feed from the delivered products and categories."""
    changes = _build_change_feed(spark, data_dir, "dim_product", "cat_id", "prd_key")
    return store(changes, "product_changes", target)


def customer_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer history, with the validity period of each version."""
    periods = history.build_customer_history(read_raw(spark, data_dir, CUSTOMERS))
    return store(periods, "customer_history", target)


def product_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 product history, with contiguous, non-overlapping validity periods."""
    periods = history.build_product_history(read_raw(spark, data_dir, PRODUCTS))
    return store(periods, "product_history", target)


def sales_cost_at_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's margin from the product cost as of the order date."""
    sales = read_silver(spark, data_dir, SALES)
    return history.compute_historical_margins(
        sales, read_raw(spark, data_dir, PRODUCTS)
    )


def _upsert(
    spark: SparkSession, data_dir: str, entity: VersionedEntity, target: str | None
) -> DataFrame:
    table = LatestVersionTable(
        spark, f"{target or create_scratch_folder(spark)}/{entity.feed.name}", entity
    )
    _merge_files(spark, data_dir, entity.feed, table.merge)
    return table.read().drop("rows_seen")


def _assign_stable_keys(
    spark: SparkSession, data_dir: str, entity: VersionedEntity, target: str | None
) -> DataFrame:
    keys = SurrogateKeyTable(
        spark,
        f"{target or create_scratch_folder(spark)}/keys_of_{entity.feed.name}",
        entity,
    )
    for (batch,) in _replay_batches(spark, data_dir, entity.feed):
        keys.assign(batch)
    return keys.read()


def _build_change_feed(
    spark: SparkSession, data_dir: str, dimension: str, *natural_key: str
) -> DataFrame:
    def read_with_deliveries(feed: Feed) -> DataFrame:
        return read_raw(spark, data_dir, feed).unionByName(
            read_delivered(spark, data_dir, feed)
        )

    snapshots = read_star_schema(spark, data_dir), Star.over_raw(
        spark, read_with_deliveries, TODAY
    )
    before, after = map_concurrently(spark, attrgetter(dimension), snapshots)
    return history.compute_dimension_changes(before, after, *natural_key)


def _merge_files(
    spark: SparkSession, data_dir: str, feed: Feed, merge: Callable[[Batch], None]
) -> None:
    """Merge the initial load while reading the delivered files, then each delivery in order."""

    def read_delivery_batches() -> list[Batch]:
        folder = restore_archived_files(spark, data_dir, [feed])[feed]
        days = landing.list_delivery_dates(read_archive(spark, data_dir, feed))
        folders = {day: landing.get_delivery_folder(folder, day) for day in days}
        return deliveries.read_deliveries(spark, feed, folders)

    initial_batch = deliveries.initial(read_raw(spark, data_dir, feed))
    batches, _ = run_concurrently(
        spark, read_delivery_batches, partial(merge, initial_batch)
    )
    for batch in batches:
        merge(batch)


def _replay_batches(
    spark: SparkSession, data_dir: str, *feeds: Feed
) -> Iterator[tuple[Batch, ...]]:
    """Yield one batch per feed for the initial load, then for each delivery date.

    A feed with no delivery on a given date gets an empty batch.
    """
    archive = read_archive(spark, data_dir, *feeds)
    days = landing.list_delivery_dates(archive)
    yield tuple(deliveries.initial(read_raw(spark, data_dir, feed)) for feed in feeds)
    yield from zip(
        *(deliveries.replay_deliveries(archive, feed, days) for feed in feeds)
    )
