"""Parse and validate comma-separated feed files, tracking the outcome of every line.

The header (line 1) and blank lines are skipped. Every other line is either parsed into a typed row
or rejected with a reason. Fields are split on every comma, because source systems do not quote.

Spark's CSV reader does not support this reconciliation: it provides no line numbers, treats the
first non-blank line as the header and silently drops tab-only lines. Files are therefore read as
text, which is equally splittable, and validated with built-in expressions.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegralType

from tierwright.feeds import FEEDS, Feed
from tierwright.functions.fields import TYPE_PATTERNS, parse_field, is_parseable
from tierwright.functions.text import is_blank
from tierwright.operators.joins import union_all
from tierwright.session import built_once
from tierwright.sources.landing import (
    FILE_KEY,
    FILE_VERSION,
    NUMBERED_CHUNK_PREFIX,
    file_identity,
    file_metadata_columns,
)
from tierwright.sources.scratch import stage

LINE_COLUMNS = [*FILE_KEY, "line_no", "reason", "bad_column", "line_text"]


def scan_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | Sequence[str], feed: Feed
) -> DataFrame:
    """Read a feed's files as text lines with file and split metadata, in batch or streaming."""
    is_numbered = F.col("_metadata.file_path").contains(
        f"/piece={NUMBERED_CHUNK_PREFIX}"
    )
    unprefixed_text = F.substr("value", F.instr("value", ",") + 1)
    return reader.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        F.lit(feed.name).alias("feed"),
        *file_metadata_columns(),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.when(is_numbered, F.substring_index("value", ",", 1).cast("long")).alias(
            "stated_no"
        ),
        F.when(is_numbered, unprefixed_text)
        .otherwise(F.col("value"))
        .alias("line_text"),
    )


def validate_lines(
    lines: DataFrame, feeds: Iterable[Feed] = FEEDS.values()
) -> DataFrame:
    """Strip each line's trailing carriage return and add `reason` and `bad_column` for errors."""
    text = F.col("line_text")
    all_but_last_byte = F.substr(
        text.cast("binary"), F.lit(1), F.octet_length(text) - 1
    )
    stripped_text = F.when(
        text.endswith("\r"), all_but_last_byte.cast("string")
    ).otherwise(text)
    error = F.lit("unknown_feed")
    for feed in feeds:
        error = F.when(
            F.col("feed") == feed.name, _first_validation_error(feed)
        ).otherwise(error)
    error = F.when(F.is_valid_utf8(text), error).otherwise("bad_encoding")
    reason, bad_column = (F.get(F.split("_fault", " "), index) for index in (0, 1))
    return (
        lines.withColumn("line_text", stripped_text)
        .withColumn("_fields", F.split("line_text", ","))
        # explode() stops Spark inlining the check into filters, which would re-split per field.
        .withColumn("_fault", F.explode(F.array(error)))
        .withColumn("line_text", F.make_valid_utf8(text))
        .select(*lines.columns, reason.alias("reason"), bad_column.alias("bad_column"))
    )


def assign_line_numbers(validated_df: DataFrame, folder: str) -> DataFrame:
    """Add the file identity and line number to validated lines, without shuffling them.

    A task reads the lines of a split in order, so staging them in `folder` makes their positions
    stable. A lookup table with one row per split then provides each split's line offset.
    """
    indexed_df = validated_df.withColumn("_position", F.monotonically_increasing_id())
    lines = stage(indexed_df, folder)
    split_key = ["feed", "uri", "split_start"]
    running_total = F.sum("_lines").over(
        Window.partitionBy("feed", "uri").orderBy("split_start")
    )
    offset = F.col("first_line") + running_total - F.col("_lines") - F.col("_start")
    split_offsets = (
        lines.groupBy(*split_key, "file_bytes", "modified_at")
        .agg(F.min("_position").alias("_start"), F.count("*").alias("_lines"))
        .withColumns(file_identity("uri"))
        .select(
            *split_key,
            "delivered_on",
            "file_name",
            *FILE_VERSION,
            offset.alias("_offset"),
        )
    )
    joined_df = lines.drop(*FILE_VERSION).join(stage(split_offsets, folder), split_key)
    line_no = F.coalesce("stated_no", F.col("_offset") + F.col("_position"))
    return joined_df.withColumn("line_no", line_no).select(*LINE_COLUMNS, *FILE_VERSION)


def read_lines(
    spark: SparkSession, paths: Mapping[Feed, Sequence[str]], folder: str
) -> DataFrame:
    """Read, validate and number the files' lines. The result is readable while `folder` exists."""
    lines = union_all(scan_lines(spark.read, paths[feed], feed) for feed in paths)
    return assign_line_numbers(validate_lines(lines, paths), folder)


def parse_accepted_rows(lines: DataFrame, feed: Feed, *extra_columns: str) -> DataFrame:
    """Parse a feed's accepted lines into typed rows, passing through `extra_columns`."""
    return (
        lines.filter((F.col("feed") == feed.name) & _is_accepted())
        .withColumn("_fields", F.split("line_text", ","))
        .select(*_parse_fields(feed), *extra_columns)
    )


def rejected_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return invalid lines with their source location, rejection reason and `extra_columns`."""
    return lines.filter(_is_rejected()).select(*LINE_COLUMNS, *extra_columns)


def count_lines_by_file(lines: DataFrame) -> DataFrame:
    """Count the total, skipped, rejected and accepted lines of each file."""
    return lines.groupBy(*FILE_KEY, *FILE_VERSION).agg(
        F.count("*").alias("total_lines"),
        F.count_if(_is_skipped()).alias("skipped_lines"),
        F.count_if(_is_rejected()).alias("rejected_lines"),
        F.count_if(_is_accepted()).alias("accepted_lines"),
    )


@built_once
def _is_skipped() -> Column:
    return (F.col("line_no") == 1) | is_blank(F.col("line_text"))


def _is_accepted() -> Column:
    return ~_is_skipped() & F.isnull("reason")


def _is_rejected() -> Column:
    return ~_is_skipped() & F.isnotnull("reason")


@built_once
def _parse_fields(feed: Feed) -> list[Column]:
    return [
        parse_field(F.get("_fields", position), field.dataType).alias(field.name)
        for position, field in enumerate(feed.schema)
    ]


@built_once
def _first_validation_error(feed: Feed) -> Column:
    """Return a field count error, or else the reason and name of the first unparseable field."""
    error = F.when(F.size("_fields") != len(feed.schema), "field_count")
    for position, field in enumerate(feed.schema):
        if field.dataType in TYPE_PATTERNS:
            reason = (
                "bad_integer"
                if isinstance(field.dataType, IntegralType)
                else "bad_date"
            )
            is_valid = is_parseable(F.get("_fields", position), field.dataType)
            error = error.when(~is_valid, f"{reason} {field.name}")
    return error
