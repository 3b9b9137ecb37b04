"""Discover, identify and restore source files in the landing zone.

A source file is either a plain file or a folder of chunks, each named for its first line number::

    <feed folder>/2024-10-15/east/sales.csv
    <feed folder>/delivered_on=2024-10-15/file_name=sales.csv/piece=1000001/part-....txt

The delivery date is the last date in the folder path, as `2024-10-15` or `2024/10/15`. A plain file
is identified by path, size and modification time, so a rewritten file counts as new. A chunked file
is restored from an archive and is identified by delivery date and name, regardless of location.
"""

import re
import warnings
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwright.feeds import FEEDS, Feed
from tierwright.operators.joins import union_all
from tierwright.session import built_once
from tierwright.sources import files

FILE_KEY = ["feed", "delivered_on", "file_name"]
FILE_VERSION = ["file_path", "file_bytes", "modified_at"]
LINES_PER_CHUNK = 1_000_000
BYTE_ORDER_MARK = "\ufeff"
# Each line of a numbered chunk is prefixed with its line number and a comma.
NUMBERED_CHUNK_PREFIX = "numbered"

_CHUNK_PATTERN = rf"/piece=((?:{NUMBERED_CHUNK_PREFIX})?-?[0-9]+)/[^/]+$"
_FILE_NAME_FOLDER_PATTERN = r"/file_name=(?:__HIVE_DEFAULT_PARTITION__)?([^/]*)$"
_DATE_FOLDER_PATTERN = r"(?s).*[/=]([0-9]{4}[-/][0-9]{2}[-/][0-9]{2})/"
# Metadata that Spark and Hadoop write alongside data files.
_METADATA_PATH_PATTERN = re.compile(
    r"/(_SUCCESS|_temporary|_spark_metadata|\.[^/]*\.crc)(/|$)"
)


class HiddenFiles(ValueError):
    """Raised when a landing folder contains files that Spark would skip."""


def restore_files(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> dict[Feed, str]:
    """Restore archived lines as text files in a new folder and return each feed's folder.

    Large files are split into chunks, so that no task has to write a whole file. If the archive has
    duplicate or missing line numbers, they can no longer be inferred from position. Duplicates and
    lines after a gap are therefore written to a numbered chunk.
    """
    line_no = F.col("line_no")
    text = F.col("line_text")
    window = Window.partitionBy(*FILE_KEY, "_piece").orderBy("line_no")
    first = F.first(line_no).over(window)
    previous = F.lag(line_no).over(window)
    is_contiguous = ~previous.eqNullSafe(line_no) & (
        F.dense_rank().over(window) == line_no - first + 1
    )
    # Readers strip a byte-order mark at the start of a chunk, so double it to preserve it.
    extra_bom = F.when(
        previous.isNull() & text.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    plain = F.array(first.cast("string"), F.concat_ws("", extra_bom, text))
    numbered = F.array(
        F.concat(F.lit(NUMBERED_CHUNK_PREFIX), "_piece"),
        F.concat_ws(",", line_no, text),
    )
    (
        lines.withColumn("_piece", F.floor((line_no - 1) / lines_per_piece))
        .withColumn("_written", F.when(is_contiguous, plain).otherwise(numbered))
        .select(
            "feed",
            "delivered_on",
            F.url_encode("file_name").alias("file_name"),
            F.col("_written")[0].alias("piece"),
            "line_no",
            "line_id",
            F.col("_written")[1].alias("line_text"),
        )
        .sortWithinPartitions(*FILE_KEY, "piece", "line_no", "line_id")
        .drop("line_no", "line_id")
        .write.partitionBy(*FILE_KEY, "piece")
        .text(folder)
    )
    return {feed: f"{folder}/feed={name}" for name, feed in FEEDS.items()}


def list_delivery_dates(lines: DataFrame) -> list[date]:
    """Return the distinct delivery dates, ascending. One row per day is small enough to collect."""
    return sorted(
        row.delivered_on for row in lines.select("delivered_on").distinct().collect()
    )


def get_delivery_folder(feed_folder: str, day: date) -> str:
    """Return the partition folder where `restore_files` writes a feed's files for `day`."""
    return f"{feed_folder}/delivered_on={day}"


def move_delivery_to_landing(
    spark: SparkSession, source: str, target: str, day: date
) -> None:
    """Move a feed's restored files for `day`, if any, into the landing folder `target`."""
    if files.exists(spark, get_delivery_folder(source, day)):
        files.move(
            spark, get_delivery_folder(source, day), get_delivery_folder(target, day)
        )


@built_once
def file_identity(uri: str) -> dict[str, Column]:
    """Derive file key and version from a file's or chunk's `uri`, `file_bytes` and `modified_at`."""
    path = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    is_chunk = path.rlike(_CHUNK_PATTERN)
    file_path = F.regexp_replace(path, _CHUNK_PATTERN, "")
    folder_name = F.url_decode(
        F.url_decode(F.regexp_extract(file_path, _FILE_NAME_FOLDER_PATTERN, 1))
    )
    delivery_date = F.translate(
        F.regexp_extract(file_path, _DATE_FOLDER_PATTERN, 1), "/", "-"
    )
    return {
        "delivered_on": delivery_date.try_cast("date"),
        "file_name": F.when(is_chunk, folder_name).otherwise(
            F.substring_index(file_path, "/", -1)
        ),
        "file_path": F.when(~is_chunk, file_path),
        "file_bytes": F.when(~is_chunk, F.col("file_bytes")),
        "modified_at": F.when(~is_chunk, F.col("modified_at")),
        "read_from": file_path,
        "first_line": F.coalesce(
            F.regexp_extract(path, _CHUNK_PATTERN, 1).try_cast("long"), F.lit(1)
        ),
    }


def file_metadata_columns() -> list[Column]:
    """Return the file source's `_metadata` columns, aliased as `file_identity` expects."""
    aliases = {
        "file_path": "uri",
        "file_size": "file_bytes",
        "file_modification_time": "modified_at",
    }
    return [F.col(f"_metadata.{field}").alias(name) for field, name in aliases.items()]


def list_files(spark: SparkSession, locations: Mapping[Feed, str]) -> DataFrame:
    """List the key, version and `read_from` of each non-empty file, with one row per chunk.

    Spark skips names starting with `_`, so these raise `HiddenFiles`. Names starting with a
    dot are usually uploads in progress and only trigger a warning.
    """
    hidden = [
        path
        for root in locations.values()
        for path in files.list_hidden_paths(spark, root)
    ]
    hidden = [path for path in hidden if not _METADATA_PATH_PATTERN.search(path)]
    if unreadable := [
        path for path in hidden if path.rpartition("/")[2].startswith("_")
    ]:
        raise HiddenFiles(
            f"rename these, since Spark skips them: {', '.join(unreadable)}"
        )
    if hidden:
        warnings.warn(f"hidden files are not loaded: {', '.join(hidden)}", stacklevel=2)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = union_all(
        reader.load(location).select(
            F.lit(feed.name).alias("feed"), *file_metadata_columns()
        )
        for feed, location in locations.items()
    )
    return files_df.withColumns(file_identity("uri")).select(
        *FILE_KEY, *FILE_VERSION, "read_from"
    )


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)
