"""Query plan tests for large data: scan pruning, shuffle counts, and skew handling."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, get_final_plan, settings, table
from tierwright.audits.matching import orphan_sales
from tierwright.audits.sales import find_inconsistent_orders, find_price_outliers
from tierwright.feeds import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES
from tierwright.incremental.deliveries import delivery, initial
from tierwright.incremental.sales import SalesLines
from tierwright.operators.joins import tiled_join
from tierwright.operators.ordering import numbered
from tierwright.operators.similarity import candidate_pairs, find_similar_pairs
from tierwright.plans import silver
from tierwright.plans.gold import VIEWS, Crowding, Star
from tierwright.reports import customers, products, trends
from tierwright.sources import delimited
from tierwright.sources.scratch import stage
from tierwright.sources.tables import create_empty_df, read_archive
from tierwright.workspace import open_warehouse, read_silver

# Simulate large data: disable auto-broadcast and lower the skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a star schema where one order, product and customer each have a third of the sales."""

    def skewed_key(seed):
        bucket = F.pmod(F.xxhash64("id", F.lit(seed)), 3000)
        return F.when(bucket < 2000, bucket).otherwise(0)

    amount = F.pmod(F.hash("id"), 1000) + 1
    dfs_by_feed = {
        SALES: spark.range(0, 60_000, numPartitions=8).select(
            skewed_key(1).cast("string").alias("sls_ord_num"),
            skewed_key(2).cast("string").alias("sls_prd_key"),
            skewed_key(3).alias("sls_cust_id"),
            F.date_from_unix_date(amount).alias("sls_order_dt"),
            *(
                amount.alias(name)
                for name in ("sls_sales", "sls_quantity", "sls_price")
            ),
        ),
        CUSTOMERS: spark.range(2000).selectExpr(
            "id AS cst_id", "string(id) AS cst_key"
        ),
        PRODUCTS: spark.range(2000).selectExpr("id AS prd_id", "string(id) AS prd_key"),
    }
    tables = {
        feed: stage(dfs_by_feed.get(feed, create_empty_df(spark, schema)).to(schema))
        for feed, schema in silver.SCHEMAS.items()
    }
    return Star(spark, tables.get)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query, hot_joins",
    [
        (lambda star: star.fact_sales, 2),
        (lambda star: star.balanced_fact, 2),
        (lambda star: trends.monthly_trend(star.dated_sales), 2),
        (lambda star: products.best_sellers(star.dated_sales, star.dim_product), 2),
        (
            lambda star: customers.lifetime_summary(star.wide_sales, star.dim_customer),
            2,
        ),
        (lambda star: orphan_sales(*map(star.silver, (SALES, CUSTOMERS, PRODUCTS))), 2),
        (lambda star: find_price_outliers(star.silver(SALES)), 1),
        (lambda star: find_inconsistent_orders(star.silver(SALES)), 1),
    ],
    ids=[
        "fact",
        "balanced",
        "trend",
        "best sellers",
        "customers",
        "orphans",
        "outliers",
        "orders",
    ],
)
def test_hot_key_joins_use_skew_optimization(spark, skewed, query, hot_joins):
    with settings(spark, LARGE_SCALE_CONF):
        assert get_final_plan(query(skewed)).count("Join(skew=true)") == hot_joins


def test_duplicate_customer_id_fan_out_is_spread_across_partitions(spark, skewed):
    same_id_df = spark.range(300).selectExpr("0L AS cst_id", "string(id) AS cst_key")
    tables = {feed: skewed.silver(feed) for feed in silver.SCHEMAS}
    tables[CUSTOMERS] = same_id_df.to(silver.SCHEMAS[CUSTOMERS])
    tables[SALES] = stage(tables[SALES].filter("sls_cust_id = 0").limit(1000))
    fact_df = Star(spark, tables.get, crowding=Crowding.find(tables.get)).fact_sales
    sizes = [
        row["count"]
        for row in fact_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 300 * 1000 and max(sizes) < sum(sizes) / 2


def test_published_views_salt_key_duplicated_in_both_erp_tables(spark, folder):
    ids_df = spark.range(300)
    raw_tables = {
        CUSTOMERS: ids_df.selectExpr(
            "id AS cst_id", "if(id = 0, '', string(id)) AS cst_key"
        ),
        LOCATIONS: ids_df.selectExpr("'' AS cid", "string(id) AS cntry"),
        DEMOGRAPHICS: ids_df.selectExpr(
            "'' AS cid", "date_from_unix_date(int(id % 40)) AS bdate"
        ),
    }
    warehouse = open_warehouse(spark, folder)
    for feed, df in raw_tables.items():
        warehouse.replace_silver(feed, df.to(feed.schema), datetime(2025, 1, 1))
    warehouse.publish_gold(["dim_customer"])
    view_df = warehouse.read("gold", "dim_customer")
    assert re.search(
        r"hashpartitioning\(cst_key#\d+, _locations_tile", get_physical_plan(view_df)
    )
    assert to_multiset(view_df) == to_multiset(
        Star(spark, warehouse.silver_rows).dim_customer
    )


def test_tiled_join_spreads_hot_key_across_partitions(spark):
    left_df = spark.range(1).select(
        F.lit(1000).alias("n"), F.explode(F.lit([1, 2])).alias("a")
    )
    right_df = spark.range(1000).withColumn("n", F.lit(1000))
    counts_df = (
        tiled_join(left_df, right_df, [], "n", tile_rows=10)
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [row["count"] for row in counts_df.collect()]
    assert sum(sizes) == 2000 and max(sizes) < 600


def test_candidate_pairs_of_long_similar_names_are_spread_across_partitions(spark):
    names_df = spark.range(600).selectExpr(
        "0 AS block", "concat(repeat('x', 90), 1000 + id) AS text"
    )
    pairs_df = candidate_pairs(names_df, ["block"])
    counts_df = pairs_df.groupBy("signature", F.spark_partition_id()).count()
    stats_df = (
        counts_df.groupBy("signature")
        .agg(F.sum("count"), F.max("count"))
        .drop("signature")
    )
    total_pairs, max_per_partition = max(stats_df.collect())
    assert total_pairs >= 600 * 600 and max_per_partition < total_pairs / 2


def test_signatures_are_not_broadcast_based_on_input_size(spark):
    texts_df = spark.range(100).selectExpr("0 AS block", "md5(string(id)) AS name")
    assert "Broadcast" not in get_physical_plan(
        find_similar_pairs(texts_df, ["block"], "name")
    )


@pytest.mark.parametrize("feed", silver.SCHEMAS, ids=lambda feed: feed.name)
def test_cleaning_uses_one_scan_and_one_shuffle_with_map_side_reduction(
    spark, data_root, feed
):
    plan = get_physical_plan(read_silver(spark, f"{data_root}/sf0.001", feed))
    before_shuffle = plan.partition("Exchange")[2]
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "HashAggregate" in before_shuffle or "WindowGroupLimit" in before_shuffle
    assert f"PushedFilters: [IsNotNull({silver.REQUIRED_COLUMNS[feed][0]})" in plan


def test_report_prunes_unused_surrogate_keys_and_columns(skewed):
    plan = get_physical_plan(trends.weekday_pivot(skewed.dated_sales))
    assert (
        "row_number" not in plan
        and "first_name" not in plan
        and "sls_ord_num" not in plan
    )


def test_range_boundaries_are_not_copied_into_rows(spark, skewed):
    df = spark.range(10).select(
        "id", F.md5(F.col("id").cast("string")).alias("derived")
    )
    tables = {feed.name: skewed.silver(feed) for feed in silver.SCHEMAS}
    for query in (numbered(df, "n"), spark.sql(VIEWS["dim_customer"], **tables)):
        assert "_cuts#" not in get_physical_plan(query)


def test_generated_code_stays_below_jit_method_size_limit(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    debug = getattr(spark._jvm, "org.apache.spark.sql.execution.debug.package")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            read_silver(spark, data_dir, SALES)
            .dropna()
            .filter("sls_order_dt < DATE '2024-01-01'"),
            delimited.rejected_lines(
                delimited.validate_lines(read_archive(spark, data_dir))
            ),
        ):
            code = debug.codegenString(df._jdf.queryExecution().executedPlan())
            method_sizes = map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))
            assert max(method_sizes) < JIT_METHOD_SIZE_LIMIT


def test_merge_prunes_unaffected_month_partitions(spark, tmp_path):
    def make_sales(*days):
        return table(
            spark,
            [("O", "X", 1, day, None, None, 5, 1, 5) for day in days],
            SALES.schema,
        )

    sales_lines = SalesLines(spark, str(tmp_path))
    sales_lines.merge(initial(make_sales(20200105, 20240105, None)))
    # Corrupt the old partition's file so that any attempt to read it fails.
    (old_file,) = tmp_path.glob("sales/*/order_month=2020-01-01/*.parquet")
    old_file.write_text("not Parquet")
    batch = delivery(date(2024, 2, 1), make_sales(20240105, 20240106, None))
    sales_lines.merge(batch)
    assert [row.sls_order_dt for row in sales_lines.added_by(batch).collect()] == [
        date(2024, 1, 6)
    ]


def test_refresh_with_merge_sales_prunes_unaffected_month_partitions(spark, tmp_path):
    def refresh(name, *days):
        (tmp_path / name).write_text(
            "\n".join(["HEADER", *(f"O,X,1,{d},,,5,1,5" for d in days)])
        )
        warehouse.refresh({SALES: str(tmp_path / name)}, merge_sales=True)

    warehouse = open_warehouse(spark, str(tmp_path / "store"))
    refresh("first.csv", 20200105, 20240105, "")
    # Corrupt the old partition's file so that any attempt to read it fails.
    (old_file,) = tmp_path.glob("store/silver/*/*/order_month=2020-01-01/*.parquet")
    original_bytes = old_file.read_bytes()
    old_file.write_text("not Parquet")
    refresh("second.csv", 20240105, 20240106, "")
    old_file.write_bytes(original_bytes)
    assert warehouse.silver_rows(SALES).count() == 4
