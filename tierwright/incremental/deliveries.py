"""Read a feed's raw rows as a sequence of batches: the initial load, then each delivery."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.feeds import Feed
from tierwright.functions.dates import day_literal
from tierwright.session import map_concurrently
from tierwright.sources import delimited
from tierwright.sources.scratch import create_scratch_folder, stage


@dataclass(frozen=True)
class Batch:
    """Raw rows that are applied together. `day` is their delivery date, if any."""

    label: str
    raw: DataFrame
    day: date | None = None

    @property
    def day_column(self) -> Column:
        return day_literal(self.day)


def initial(raw: DataFrame) -> Batch:
    """Create the batch for a table's initial load."""
    return Batch("initial", raw)


def delivery(day: date, raw: DataFrame) -> Batch:
    """Create the batch for all rows delivered on `day`."""
    return Batch(f"delivery {day}", raw, day)


def read_deliveries(
    spark: SparkSession, feed: Feed, folders: dict[date, str]
) -> list[Batch]:
    """Read the accepted rows in each day's folder into one batch per day, oldest first."""
    scratch = create_scratch_folder(spark)

    def read_batch(day: date) -> Batch:
        lines = delimited.read_lines(spark, {feed: [folders[day]]}, scratch)
        return delivery(day, delimited.parse_accepted_rows(lines, feed))

    return map_concurrently(spark, read_batch, sorted(folders))


def replay_deliveries(archive: DataFrame, feed: Feed, days: list[date]) -> list[Batch]:
    """Validate and parse the archived lines in one pass, and return one batch per given day."""
    accepted = delimited.parse_accepted_rows(
        delimited.validate_lines(archive, [feed]), feed, "delivered_on"
    )
    staged = stage(accepted, partition_by="delivered_on")
    return [
        delivery(
            day,
            staged.filter(F.col("delivered_on") == day_literal(day)).select(
                feed.columns
            ),
        )
        for day in days
    ]
