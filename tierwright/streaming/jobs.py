"""Predefined jobs that replay stored data through a stream.

Data arrives in batches. The query stops after each batch and restarts from its checkpoint alone for
the next. To monitor a live folder, pass a stream from `inputs` to a sink instead.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tierwright.feeds import CUSTOMERS, SALES
from tierwright.plans.silver import CUSTOMER
from tierwright.sources.scratch import create_scratch_folder
from tierwright.sources.tables import read_archive
from tierwright.streaming import sinks
from tierwright.streaming.inputs import replay_files, replay_rows
from tierwright.workspace import read_raw, read_star_schema


def stream_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming sales file to Bronze exactly once, recording every row's source file."""
    sink = sinks.BronzeSink(spark, create_scratch_folder(spark), SALES)
    return _run_to_completion(
        sink, replay_files(read_archive(spark, data_dir), SALES)
    ).drop("delivered_on")


def stream_silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of raw sales into Silver, deduplicating across the whole stream."""
    sink = sinks.SilverSalesSink(spark, create_scratch_folder(spark))
    return _run_to_completion(
        sink, replay_rows(read_raw(spark, data_dir, SALES), SALES)
    )


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest record per customer from versions that may arrive out of order."""
    sink = sinks.LatestVersionsSink(spark, create_scratch_folder(spark), CUSTOMER)
    return _run_to_completion(
        sink, replay_rows(read_raw(spark, data_dir, CUSTOMERS), CUSTOMERS)
    )


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a stream of raw sales into the fact table, storing unmatched rows separately."""
    sink = sinks.FactSink(
        spark,
        create_scratch_folder(spark),
        *read_star_schema(spark, data_dir).dimensions()
    )
    return _run_to_completion(
        sink, replay_rows(read_raw(spark, data_dir, SALES), SALES)
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily sales totals from a stream, updating earlier days for late-arriving rows."""
    sink = sinks.DailySalesSink(spark, create_scratch_folder(spark))
    return _run_to_completion(
        sink, replay_rows(read_raw(spark, data_dir, SALES), SALES)
    )


def _run_to_completion(sink: sinks.Sink, streams: Iterable[DataFrame]) -> DataFrame:
    for stream in streams:
        sink.catch_up(stream)
    return sink.read()
