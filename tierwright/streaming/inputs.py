"""Streaming file sources, and helpers that replay stored data through them."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.feeds import Feed
from tierwright.sources import delimited, files, landing
from tierwright.sources.scratch import COMPRESSION_CODEC, temporary_folder

REPLAY_WAVES = 3
# By default Spark ignores files more than a week older than the latest file it has seen.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_file_stream(
    spark: SparkSession, folder: str, feed: Feed, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the lines of a feed's delimited files as they arrive in `folder`."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return delimited.scan_lines(reader.options(**_MAX_FILE_AGE_OPTIONS), folder, feed)


def read_row_stream(
    spark: SparkSession, folder: str, feed: Feed, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream a feed's typed raw rows from Parquet files as they arrive in `folder`."""
    reader = spark.readStream.schema(feed.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.options(**_MAX_FILE_AGE_OPTIONS).parquet(
        folder, recursiveFileLookup=True
    )


def replay_rows(
    raw_df: DataFrame, feed: Feed, num_batches: int = REPLAY_WAVES
) -> Iterator[DataFrame]:
    """Replay all rows in randomly assigned batches, yielding the stream after each batch lands."""
    spark = raw_df.sparkSession
    with temporary_folder(spark) as folder:
        batched_df = raw_df.withColumn("wave", F.floor(F.rand(seed=0) * num_batches))
        batched_df.write.parquet(
            f"{folder}/waiting", partitionBy="wave", compression=COMPRESSION_CODEC
        )
        for name in files.list_names(spark, f"{folder}/waiting"):
            if name.startswith("wave="):
                files.move(spark, f"{folder}/waiting/{name}", f"{folder}/landed/{name}")
                yield read_row_stream(spark, f"{folder}/landed", feed)


def replay_files(
    archive: DataFrame, feed: Feed, num_batches: int = REPLAY_WAVES
) -> Iterator[DataFrame]:
    """Replay a feed's archived files in batches, yielding the stream after each batch lands."""
    spark = archive.sparkSession
    lines = archive.filter(F.col("feed") == feed.name)
    days = landing.list_delivery_dates(lines)
    with temporary_folder(spark) as folder:
        restored_folder = landing.restore_files(lines, f"{folder}/waiting")[feed]
        for batch_index in range(min(num_batches, len(days))):
            for day in days[batch_index::num_batches]:
                landing.move_delivery_to_landing(
                    spark, restored_folder, f"{folder}/landed", day
                )
            yield read_file_stream(spark, f"{folder}/landed", feed)
