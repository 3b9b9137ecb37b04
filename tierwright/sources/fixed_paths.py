"""Replay an archive by overwriting one file per feed, as some source systems do."""

import time
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwright.feeds import FEEDS
from tierwright.sources import files, landing
from tierwright.sources.scratch import create_scratch_folder


class FixedPaths:
    """One fixed path per feed in a new scratch folder, with daily files staged to overwrite it.

    Each daily file is written by a single task. Different days and feeds are written in parallel.
    """

    def __init__(self, archive: DataFrame):
        self.spark = archive.sparkSession
        self.days = landing.list_delivery_dates(archive)
        self._folder = create_scratch_folder(self.spark)
        self.locations = {
            feed: f"{self._folder}/{name}.csv" for name, feed in FEEDS.items()
        }

        file_key = ["feed", "delivered_on"]
        header_arrays = F.lit(list(FEEDS)), F.lit(
            [",".join(feed.columns) for feed in FEEDS.values()]
        )
        header = F.map_from_arrays(*header_arrays)[F.col("feed")]
        headers = archive.select(
            *file_key, F.lit(0).alias("place"), header.alias("text")
        ).distinct()
        records = archive.filter(F.col("line_no") != 1).select(
            *file_key, F.lit(1), "line_text"
        )
        lines = (
            headers.union(records)
            .repartition(*file_key)
            .sortWithinPartitions(*file_key, "place")
        )
        lines.drop("place").write.partitionBy(*file_key).text(f"{self._folder}/waiting")

    def deliver(self, day: date) -> None:
        """Overwrite the file of every feed that has data for `day`."""
        for feed, path in self.locations.items():
            folder = landing.get_delivery_folder(
                f"{self._folder}/waiting/feed={feed.name}", day
            )
            for name in files.list_names(self.spark, folder):
                fs, target_path = files.resolve_hadoop_path(self.spark, path)
                fs.delete(target_path, False)
                files.move(self.spark, f"{folder}/{name}", path)
                fs.setTimes(target_path, time.time_ns() // 10**6, -1)
