"""Reconciliation and audit checks that track row counts through the warehouse layers."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tierwright.feeds import FEEDS, Feed, build_schema
from tierwright.functions.dates import day_literal, timestamp_ntz_literal
from tierwright.functions.money import sum_counts
from tierwright.operators.joins import bloom_prefilter, union_all
from tierwright.plans import bronze, gold, silver
from tierwright.plans.warehouse import BRONZE, GOLD, SILVER, Warehouse
from tierwright.sources.journal import Part
from tierwright.sources.scratch import stage

FACT = "fact_sales"
# Maps each Gold view to its key column and the fact column that references it.
GOLD_KEYS = {
    "dim_customer": ("customer_key", "customer_key"),
    "dim_product": ("product_key", "product_key"),
    "dim_date": ("date_key", "order_date_key"),
    FACT: ("order_number", "order_number"),
}


def row_count(df: DataFrame, **labels: str) -> DataFrame:
    """Return a single row with a literal column per label, followed by `row_count`."""
    label_cols = [F.lit(value).alias(column) for column, value in labels.items()]
    return df.select(*label_cols, F.count("*").alias("row_count"))


def object_counts(warehouse: Warehouse) -> DataFrame:
    """Count the rows in the twelve tables and four star schema views, reading each by name."""
    objects = [(BRONZE, feed.table) for feed in FEEDS.values()]
    objects += [(SILVER, silver.table_name(feed)) for feed in FEEDS.values()]
    objects += [(GOLD, view) for view in gold.STAR_VIEWS]
    return union_all(
        row_count(warehouse.read(layer, name), layer=layer, object_name=name)
        for layer, name in objects
    )


def reconcile_bronze(warehouse: Warehouse) -> DataFrame:
    """Return the seeded, loaded, rejected and current row counts for each Bronze table."""
    table_counts = union_all(
        warehouse.read(BRONZE, feed.table).select(
            F.lit(feed.name).alias("feed"),
            F.lit(feed.table).alias("table_name"),
            F.count_if(F.isnull("file_name")).alias("rows_before"),
            F.count("*").alias("rows_after"),
        )
        for feed in FEEDS.values()
    )
    by_feed = union_all([table_counts, warehouse.read(BRONZE, bronze.LEDGER)]).groupBy(
        "feed"
    )
    return by_feed.agg(
        F.max("table_name").alias("table_name"),
        sum_counts("rows_before").alias("rows_before"),
        sum_counts("accepted_lines").alias("rows_loaded"),
        sum_counts("rejected_lines").alias("rows_rejected"),
        sum_counts("rows_after").alias("rows_after"),
    ).drop("feed")


def reconcile_silver(
    warehouse: Warehouse, raw_dfs: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Count the raw rows that lacked a key, were deduplicated or were stored, per Silver table."""
    counts = []
    for feed, raw_df in raw_dfs.items():
        name = F.lit(silver.table_name(feed)).alias("table_name")
        missing_key_count = F.count_if(~silver.has_key(feed)).alias("keyless_rows")
        load_ts = F.max(silver.LOAD_TIME).alias(silver.LOAD_TIME)
        counts.append(
            raw_df.select(name, F.count("*").alias("bronze_rows"), missing_key_count)
        )
        counts.append(
            warehouse.silver_rows(feed).select(
                name, F.count("*").alias("stored"), load_ts
            )
        )
    return (
        union_all(counts)
        .groupBy("table_name")
        .agg(
            F.sum("bronze_rows").alias("bronze_rows"),
            F.sum("keyless_rows").alias("keyless_rows"),
            (F.sum("bronze_rows") - F.sum("keyless_rows") - F.sum("stored")).alias(
                "merged_rows"
            ),
            F.sum("stored").alias("silver_rows"),
            F.max(silver.LOAD_TIME).alias(silver.LOAD_TIME),
        )
    )


def audit_gold_keys(warehouse: Warehouse) -> DataFrame:
    """Count each Gold view's rows, distinct keys and keys referenced by the fact table.

    All keys are unioned into one aggregation, so the fact is scanned once and no join is needed.
    """
    view = F.col("view")
    views = list(GOLD_KEYS)

    def build_key_struct(
        name: str, column: str, num_rows: int, in_fact: bool
    ) -> Column:
        numeric_key, string_key = ("null", column) if name == FACT else (column, "null")
        return F.expr(
            f"struct({views.index(name)} AS view, bigint({numeric_key}) AS number, "
            f"string({string_key}) AS text, {num_rows} AS rows, {in_fact} AS in_fact)"
        )

    fact_keys = [
        build_key_struct(name, column, int(name == FACT), True)
        for name, (_, column) in GOLD_KEYS.items()
    ]
    key_dfs = [
        warehouse.read(GOLD, name).select(
            F.inline(
                F.array(
                    fact_keys
                    if name == FACT
                    else [build_key_struct(name, key, 1, False)]
                )
            )
        )
        for name, (key, _) in GOLD_KEYS.items()
    ]
    all_views_df = warehouse.spark.range(0, len(views), numPartitions=1).toDF("view")
    key_counts = (
        union_all([*key_dfs, all_views_df])
        .groupBy(view, "number", "text")
        .agg(F.sum("rows").alias("rows"), F.max("in_fact").alias("in_fact"))
    )
    in_view = (F.isnotnull("number") | F.isnotnull("text")) & (F.col("rows") > 0)
    return key_counts.groupBy(
        F.get(F.lit(views), view.cast("int")).alias("view_name")
    ).agg(
        sum_counts("rows").alias("row_count"),
        F.count_if(in_view).alias("distinct_keys"),
        F.count_if(in_view & F.col("in_fact")).alias("keys_in_fact"),
    )


def audit_load_timestamps(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Count each feed's Bronze rows, Silver rows and Silver rows with a default load timestamp.

    The Silver counts are null for a table that has been dropped.
    """
    counts = []
    metric_names = ["bronze_rows", "silver_rows", "default_stamped"]
    for feed in FEEDS.values():
        table = silver.table_name(feed)
        null_long = F.lit(None).cast("long")
        columns = F.lit(table), F.count("*"), null_long, null_long
        counts.append(warehouse.bronze_rows(feed).select(*columns))
        if warehouse.spark.catalog.tableExists(warehouse.name(SILVER, table)):
            default_ts_count = F.count_if(
                F.col(silver.LOAD_TIME) != timestamp_ntz_literal(run_time)
            )
            columns = F.lit(table), null_long, F.count("*"), default_ts_count
            counts.append(warehouse.silver_rows(feed).select(*columns))
    counts_df = union_all(df.toDF("table_name", *metric_names) for df in counts)
    return counts_df.groupBy("table_name").agg(
        *(F.max(name).alias(name) for name in metric_names)
    )


@dataclass(frozen=True)
class TableSnapshot:
    """A table's `parts` at a point in time, with a `read` function for any subset of them."""

    read: Callable[[Sequence[Part]], DataFrame]
    parts: Sequence[Part]


def snapshot_tables(warehouse: Warehouse) -> dict[tuple[str, str], TableSnapshot]:
    """Snapshot the twelve tables, keyed by layer and name. Later commits are not visible."""
    snapshots = {}
    for feed in FEEDS.values():
        for layer, journal, name, schema in (
            (BRONZE, warehouse.bronze.journal, feed.table, feed.schema),
            (
                SILVER,
                warehouse.silver,
                silver.table_name(feed),
                silver.stored_schema(feed),
            ),
        ):
            read = partial(journal.read, name, schema)
            snapshots[layer, name] = TableSnapshot(read, journal.parts(name))
    return snapshots


def count_row_changes(
    before: TableSnapshot, after: TableSnapshot, **labels: str
) -> DataFrame:
    """Return one labeled row of before, removed, added and after counts, including duplicates.

    Parts shared by both snapshots are identical and need no comparison. The remaining rows are
    counted by 64-bit hash first, and full rows are compared where a hash's count has changed.
    """
    signed_df = union_all(
        snapshot.read(
            [part for part in snapshot.parts if part not in other.parts]
        ).withColumn("_gain", sign)
        for snapshot, other, sign in (
            (before, after, F.lit(-1)),
            (after, before, F.lit(1)),
        )
    )
    columns = signed_df.drop("_gain").columns
    delta = F.col("_gain")
    hashed_df = signed_df.withColumn("_hash", _row_hash(columns))
    net_delta = F.sum(delta).alias("_gain")
    changed_hashes = stage(
        hashed_df.groupBy("_hash").agg(net_delta).filter(delta != 0).select("_hash")
    )
    rows_before, rows_after = (
        F.lit(table.read(table.parts).count()).cast("long") for table in (before, after)
    )
    return (
        bloom_prefilter(hashed_df, changed_hashes)
        .groupBy(columns)
        .agg(net_delta)
        .select(
            *(F.lit(value).alias(column) for column, value in labels.items()),
            rows_before.alias("rows_before"),
            sum_counts(F.when(delta < 0, -delta)).alias("rows_removed"),
            sum_counts(F.when(delta > 0, delta)).alias("rows_restored"),
            rows_after.alias("rows_after"),
        )
    )


def _row_hash(columns: Sequence[str]) -> Column:
    """Hash the columns together with their null flags, because Spark's hash skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def daily_load_counts(
    bronze_layer: bronze.Bronze, commit_dates: Mapping[str, date]
) -> DataFrame:
    """Return the loaded, rejected and cumulative row counts for each feed and delivery date.

    `commit_dates` maps each commit ID to its delivery date.
    """

    def read_commit_ids(table: str) -> DataFrame:
        return bronze_layer.journal.read(
            table, build_schema(feed=StringType(), commit_id=StringType())
        )

    dfs = [
        read_commit_ids(feed.table).withColumns(
            {"feed": F.lit(name), "loaded": F.lit(True)}
        )
        for name, feed in FEEDS.items()
    ]
    dfs += [
        read_commit_ids(bronze.QUARANTINE).withColumn("rejected", F.lit(True)),
        read_commit_ids(bronze.LEDGER),
    ]
    date_cases = [
        F.when(F.col("commit_id") == key, day_literal(day))
        for key, day in commit_dates.items()
    ]
    cumulative_window = Window.partitionBy("feed").orderBy("delivered_on")
    return (
        union_all(dfs)
        .groupBy(
            "feed", F.coalesce(*date_cases, day_literal(None)).alias("delivered_on")
        )
        .agg(
            F.count("loaded").alias("loaded_rows"),
            F.count("rejected").alias("rejected_lines"),
        )
        .withColumn("rows_after", F.sum("loaded_rows").over(cumulative_window))
    )
