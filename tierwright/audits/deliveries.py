"""Audits of delivered files for issues that pass ingestion without any line being rejected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwright.feeds import FEEDS
from tierwright.operators.joins import lookup_join
from tierwright.sources.landing import BYTE_ORDER_MARK, FILE_KEY


def find_header_issues(archive_df: DataFrame) -> DataFrame:
    """Return first lines that do not match their feed's header, and later lines that do.

    Ingestion skips line 1 without validating it and maps fields by position. An `issue` of
    'reordered' therefore means values load into the wrong columns, 'unrecognised' means a schema
    change or a dropped first record, and 'repeated' means a header is treated as a record. Case and
    surrounding spaces, carriage returns and byte order marks are ignored.
    """
    headers = [F.lit(",".join(feed.columns)) for feed in FEEDS.values()]
    expected = F.try_element_at(
        F.map_from_arrays(F.lit(list(FEEDS)), F.array(*headers)), "feed"
    )
    actual = F.lower(F.btrim("line_text", F.lit(f"{BYTE_ORDER_MARK} \r")))
    is_first_line = F.col("line_no") == 1
    issue = (
        F.when(~is_first_line, "repeated")
        .when(_sort_header_fields(actual) == _sort_header_fields(expected), "reordered")
        .otherwise("unrecognised")
    )
    invalid_df = archive_df.filter(is_first_line != (actual == expected))
    return invalid_df.select(*FILE_KEY, "line_no", issue.alias("issue"), "line_text")


def find_duplicate_files(archive_df: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file of the same feed, along with the original.

    Files must match line for line, ignoring headers and line endings. The fingerprint is a sum of
    line hashes, which can be computed in parallel, so no file is ever reassembled or sorted.
    """
    line_hash = F.xxhash64("line_no", F.rtrim("line_text", F.lit("\r"))).cast(
        "decimal(20,0)"
    )
    fingerprints_df = (
        archive_df.filter(F.col("line_no") != 1)
        .groupBy(FILE_KEY)
        .agg(F.count("*").alias("line_count"), F.sum(line_hash).alias("fingerprint"))
    )
    join_keys = ["feed", "line_count", "fingerprint"]
    arrival_order = F.struct("delivered_on", "file_name")
    originals_df = fingerprints_df.groupBy(join_keys).agg(
        F.min(arrival_order).alias("first")
    )
    duplicates_df = lookup_join(fingerprints_df, originals_df, join_keys).filter(
        arrival_order != F.col("first")
    )
    return duplicates_df.select(
        *FILE_KEY,
        "line_count",
        F.col("first.delivered_on").alias("first_delivered_on"),
        F.col("first.file_name").alias("first_file_name"),
    )


def _sort_header_fields(header: Column) -> Column:
    return F.sort_array(F.split(header, ","))
