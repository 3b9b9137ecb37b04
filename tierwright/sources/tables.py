"""Readers for a data folder: one Parquet table per feed, plus the archive of delivered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType

from tierwright.feeds import Feed, build_schema

ARCHIVE_TABLE = "extract_lines"
ARCHIVE_SCHEMA = build_schema(
    line_id=LongType(),
    feed=StringType(),
    delivered_on=DateType(),
    file_name=StringType(),
    line_no=IntegerType(),
    line_text=StringType(),
)


def read_landed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the typed, uncleaned rows landed so far for a feed."""
    return spark.read.schema(feed.schema).parquet(f"{data_dir}/{feed.table}.parquet")


def read_archive(spark: SparkSession, data_dir: str, *feeds: Feed) -> DataFrame:
    """Read archived files pending ingestion, one row per line, optionally filtered to `feeds`."""
    lines = spark.read.schema(ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/{ARCHIVE_TABLE}.parquet"
    )
    return (
        lines.filter(F.col("feed").isin([feed.name for feed in feeds]))
        if feeds
        else lines
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)
