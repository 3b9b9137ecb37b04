"""Bronze layer: raw feeds, typed but not cleaned, with a quarantine table and a load ledger.

A file's rows, rejected lines and ledger entry are committed atomically. A file is never partially
loaded, so a load can safely be retried after any failure.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, TimestampType

from tierwright.feeds import FEEDS, Feed, build_schema
from tierwright.operators.joins import union_all
from tierwright.session import map_concurrently
from tierwright.sources import delimited, files, landing
from tierwright.sources.journal import COMMIT_ID, Journal, Part, TableWrite
from tierwright.sources.scratch import temporary_folder

QUARANTINE = "rejected_lines"
LEDGER = "load_ledger"
CORRECTIONS = "corrections"
FILES_PER_COMMIT = 10_000

_LINEAGE_SCHEMA = build_schema(delivered_on=DateType(), file_name=StringType())
_FILE_SCHEMA = build_schema(build_schema(feed=StringType()), _LINEAGE_SCHEMA)
SCHEMAS = {
    **{
        feed.table: build_schema(feed.schema, _LINEAGE_SCHEMA)
        for feed in FEEDS.values()
    },
    QUARANTINE: build_schema(
        _FILE_SCHEMA,
        line_no=LongType(),
        reason=StringType(),
        bad_column=StringType(),
        line_text=StringType(),
        file_path=StringType(),
    ),
    LEDGER: build_schema(
        _FILE_SCHEMA,
        total_lines=LongType(),
        skipped_lines=LongType(),
        rejected_lines=LongType(),
        accepted_lines=LongType(),
        file_path=StringType(),
        file_bytes=LongType(),
        modified_at=TimestampType(),
    ),
}

# Two transforms: one selects the affected rows, the other returns a full replacement for its input.
Edit = tuple[Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame]]


class FaultyFile(ValueError):
    """Raised when a file's fraction of rejected records exceeds the load's limit."""


class Bronze:
    """The Bronze tables stored in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.journal = Journal(spark, folder)

    def read(self, table: str, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read a feed table with its lineage columns, the quarantine table or the load ledger."""
        return self.journal.read(table, SCHEMAS[table], parts)

    def seed(self, tables: Mapping[Feed, DataFrame]) -> None:
        """Seed tables with rows ingested elsewhere. Each table is seeded at most once."""

        def seed_table(feed: Feed) -> None:
            if not self.journal.has(label := f"seed {feed.table}"):
                self.journal.commit(
                    label, TableWrite(feed.table, tables[feed].to(SCHEMAS[feed.table]))
                )

        map_concurrently(self.spark, seed_table, tables)

    def load(
        self,
        locations: Mapping[Feed, str],
        max_rejected: float | None = None,
        files_per_commit: int = FILES_PER_COMMIT,
    ) -> None:
        """Incrementally load new files from each feed's location (a file, folder or glob pattern).

        A file that was modified since it was loaded is appended again in full. A location that
        does not exist is treated as empty.

        If the fraction of rejected records in a file exceeds `max_rejected`, its schema has
        probably changed. The load then fails before the file is recorded in the ledger, so that a
        corrected file can replace it.
        """
        for paths in self._new_files(locations, files_per_commit):
            with temporary_folder(self.spark) as scratch:
                lines = delimited.read_lines(self.spark, paths, scratch)
                if max_rejected is not None:
                    _enforce_reject_limit(lines, max_rejected)
                self.append("files", lines, paths)

    def append(self, label: str, lines: DataFrame, feeds: Iterable[Feed]) -> None:
        """Commit the validated lines of complete files to the feed tables, quarantine and ledger."""
        lineage_cols = _LINEAGE_SCHEMA.fieldNames()
        rejected_df = delimited.rejected_lines(lines, "file_path")
        self.journal.commit(
            label,
            *(
                TableWrite(
                    feed.table,
                    delimited.parse_accepted_rows(lines, feed, *lineage_cols),
                )
                for feed in feeds
            ),
            TableWrite(QUARANTINE, rejected_df.to(SCHEMAS[QUARANTINE])),
            TableWrite(LEDGER, delimited.count_lines_by_file(lines)),
        )

    def correct(self, reason: str, edits: Mapping[str, Edit]) -> None:
        """Update or delete rows across several tables in one commit, and log the reason.

        Only parts containing affected rows are rewritten. If there are none, this is a no-op.
        """

        def plan_rewrite(table: str) -> TableWrite | None:
            select_affected, apply_edit = edits[table]
            df = self.journal.read(
                table, build_schema(SCHEMAS[table], **{COMMIT_ID: StringType()})
            )
            commit_ids = {
                row[0]
                for row in select_affected(df).select(COMMIT_ID).distinct().collect()
            }
            if parts := [
                part
                for part in self.journal.parts(table)
                if part.commit_id in commit_ids
            ]:
                return TableWrite(
                    table, apply_edit(self.read(table, parts)).to(SCHEMAS[table]), parts
                )
            return None

        if writes := [
            write
            for write in map_concurrently(self.spark, plan_rewrite, edits)
            if write
        ]:
            changed_tables = F.explode(F.lit([write.table for write in writes])).alias(
                "table_name"
            )
            audit_df = self.spark.range(0, 1, 1, 1).select(
                F.lit(reason).alias("reason"), changed_tables
            )
            self.journal.commit(reason, *writes, TableWrite(CORRECTIONS, audit_df))

    def added_since(self, table: str, commit_number: int) -> list[Part] | None:
        """Return the parts containing all rows added after `commit_number`.

        Returns None if existing rows may have been removed since that commit.
        """
        if any(part.number > commit_number for part in self.journal.parts(CORRECTIONS)):
            return None
        parts = self.journal.parts(table)
        new_parts = [part for part in parts if part.number > commit_number]
        return new_parts if len(new_parts) < len(parts) else None

    def version(self, table: str) -> int:
        """Return the number of the latest commit that may have changed the table."""
        parts = self.journal.parts(table) + self.journal.parts(CORRECTIONS)
        return max((part.number for part in parts), default=0)

    def _new_files(
        self, locations: Mapping[Feed, str], batch_size: int
    ) -> Iterator[dict[Feed, list[str]]]:
        """Yield paths of files not yet in the ledger, grouped by feed, in batches of `batch_size`."""
        existing_locations = {
            feed: path
            for feed, path in locations.items()
            if files.exists(self.spark, path)
        }
        if not existing_locations:
            return
        # `read_from` is null for ledger entries, so a file is new if it is non-null in all its rows.
        new_files = (
            union_all(
                [landing.list_files(self.spark, existing_locations), self.read(LEDGER)]
            )
            .groupBy(*landing.FILE_KEY, *landing.FILE_VERSION)
            .agg(
                F.every(F.isnotnull("read_from")).alias("is_new"),
                F.min("read_from").alias("path"),
                F.max("read_from").alias("last_path"),
            )
            .filter("is_new")
            .toLocalIterator()
        )
        while batch := list(islice(new_files, batch_size)):
            paths = defaultdict(list)
            for file in batch:
                if file.path != file.last_path:
                    raise ValueError(
                        f"{file.path} and {file.last_path} share a day and a name"
                    )
                paths[FEEDS[file.feed]].append(landing.escape_glob_path(file.path))
            yield paths


def _enforce_reject_limit(lines: DataFrame, max_rejected: float) -> None:
    record_count = F.col("rejected_lines") + F.col("accepted_lines")
    counts_df = delimited.count_lines_by_file(lines).withColumn("records", record_count)
    failed_file = counts_df.filter(
        F.col("rejected_lines") > F.col("records") * max_rejected
    ).first()
    if failed_file:
        raise FaultyFile(
            f"{failed_file.rejected_lines} of {failed_file.records} records are unreadable "
            f"in the {failed_file.feed} file {failed_file.file_name}"
        )
