"""The persisted warehouse: Bronze and Silver tables and Gold views, refreshed with one call."""

import re
from collections.abc import Iterable, Iterator, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.feeds import FEEDS, SALES, Feed
from tierwright.functions.dates import day_literal
from tierwright.functions.figures import FACT_PACKER
from tierwright.plans import bronze, gold, silver
from tierwright.plans.monthly import MONTH, MONTH_SQL, MonthlySales
from tierwright.session import map_concurrently
from tierwright.sources import catalog, files
from tierwright.sources.journal import Journal, TableWrite
from tierwright.sources.scratch import temporary_folder

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")
# Refresh stages, in execution order.
STAGES = (*(f"{layer}.{name}" for layer in (BRONZE, SILVER) for name in FEEDS), GOLD)
SNAPSHOT = "snapshot"
# A Silver commit label records the run time and the last Bronze commit processed.
_BUILD_LABEL = re.compile(r"\S+ up to commit (?P<covered>\d+)")


class ImpossibleDates(ValueError):
    """Raised when a strict rebuild finds a sales date that is not a valid calendar date."""


class Warehouse:
    """A warehouse with the namespaces `<prefix>bronze`, `<prefix>silver` and `<prefix>gold`.

    All state is stored under `root_dir`; the catalog only registers names. A session without a
    metastore starts without those registrations, and `attach` or a refresh restores them.
    """

    def __init__(self, spark: SparkSession, root_dir: str, prefix: str = ""):
        if not f"{prefix}{BRONZE}".isidentifier():
            raise ValueError(f"{prefix!r} cannot start the name of a namespace")
        self.spark = spark
        self.folder = root_dir = files.qualify_path(spark, root_dir)
        self.prefix = prefix
        self.bronze = bronze.Bronze(spark, f"{root_dir}/{BRONZE}")
        self.silver = Journal(spark, f"{root_dir}/{SILVER}")
        self.gold = Journal(spark, f"{root_dir}/{GOLD}")
        self._sales = MonthlySales(
            self.silver, SALES.table, silver.stored_schema(SALES)
        )
        for layer in LAYERS:
            catalog.create_namespace(spark, prefix + layer, f"{root_dir}/{layer}")

    def name(self, layer: str, table: str) -> str:
        """Return the qualified name of a table or view."""
        return f"{self.prefix}{layer}.{table}"

    def read(self, layer: str, table: str) -> DataFrame:
        """Read a table or view from the catalog."""
        return self.spark.table(self.name(layer, table))

    def attach(self) -> None:
        """Register a previously refreshed warehouse's tables and views without writing data."""
        self._expose_bronze(bronze.SCHEMAS, adopt=False)
        for feed in FEEDS.values():
            self._expose_silver(feed)
        self.publish_gold()
        if self.gold.has(SNAPSHOT):
            self._expose_snapshot()

    def use(self, layer: str) -> None:
        """Set the layer as the session's current database, so SQL can use unqualified names."""
        self.spark.catalog.setCurrentDatabase(self.prefix + layer)

    def bronze_rows(self, feed: Feed) -> DataFrame:
        """Read a feed's Bronze table without its lineage columns."""
        return self.read(BRONZE, feed.table).select(feed.columns)

    def silver_rows(self, feed: Feed) -> DataFrame:
        """Read a feed's Silver table."""
        return self.read(SILVER, silver.table_name(feed))

    def star(self, scratch_dir: str | None = None) -> gold.Star:
        """Build the Gold star schema DataFrames from Silver, for reports, audits and models."""

        def read_cleaned(feed: Feed) -> DataFrame:
            return self.silver_rows(feed).drop(silver.LOAD_TIME)

        return gold.Star(
            self.spark, read_cleaned, scratch=scratch_dir, crowding=self._crowding()
        )

    def refresh(
        self,
        source_paths: Mapping[Feed, str],
        run_time: datetime | None = None,
        stop_after: str = GOLD,
        *,
        strict: bool = False,
        merge_sales: bool = False,
        max_rejected: float | None = None,
    ) -> None:
        """Load new files from `source_paths`, rebuild Silver and publish Gold.

        `run_time` (default: now) is the Silver load timestamp and the cutoff for future birth
        dates. `stop_after` is one of `STAGES`. To resume a stopped or failed refresh, rerun it
        with the same run time; completed files and tables are skipped. See `rebuild_silver` and
        `Bronze.load` for the other options.
        """
        stages = STAGES[: STAGES.index(stop_after) + 1]
        paths_to_load = {
            feed: path
            for feed, path in source_paths.items()
            if f"{BRONZE}.{feed.name}" in stages
        }
        self.load_bronze(paths_to_load, max_rejected)
        feeds = [feed for name, feed in FEEDS.items() if f"{SILVER}.{name}" in stages]
        self.rebuild_silver(run_time or datetime.now(), feeds, strict, merge_sales)
        if GOLD in stages:
            self.publish_gold()

    def seed_bronze(self, tables: Mapping[Feed, DataFrame]) -> None:
        """Seed Bronze with a one-time copy of rows ingested elsewhere."""
        self.bronze.seed(tables)
        self._expose_bronze(feed.table for feed in tables)

    def load_bronze(
        self, source_paths: Mapping[Feed, str], max_rejected: float | None = None
    ) -> None:
        """Append each feed's new files to Bronze and quarantine invalid lines."""
        self.bronze.load(source_paths, max_rejected)
        self._expose_bronze(bronze.SCHEMAS)

    def insert(self, layer: str, table: str, df: DataFrame) -> None:
        """Append to a Bronze or Silver table by column name. The load timestamp defaults to now.

        The next refresh propagates Bronze inserts to Silver and overwrites rows inserted only into
        Silver. SQL inserts work on every table except Silver sales, which is registered as a view
        over its parts.
        """
        catalog.insert_rows(self.name(layer, table), df)

    def drop_silver(self, feeds: Iterable[Feed] = FEEDS.values()) -> None:
        """Drop Silver tables if they exist. The next refresh rebuilds them from Bronze."""
        for feed in feeds:
            catalog.drop_table(self.spark, self.name(SILVER, silver.table_name(feed)))

    def correct_bronze(self, reason: str, edits: Mapping[str, bronze.Edit]) -> None:
        """Apply `Bronze.correct`, including to rows inserted via SQL, and update the catalog."""
        self._expose_bronze(edits)
        self.bronze.correct(reason, edits)
        self._expose_bronze(edits)

    def withdraw(self, delivery_date: date, run_time: datetime | None = None) -> None:
        """Delete the rows and quarantined lines for one delivery date from all layers.

        The files remain recorded as loaded, so they are only reloaded if they are rewritten.
        """
        matches_date = F.col("delivered_on").eqNullSafe(day_literal(delivery_date))
        delete_edit = (lambda df: df.filter(matches_date)), (
            lambda df: df.filter(~matches_date)
        )
        tables = [*(feed.table for feed in FEEDS.values()), bronze.QUARANTINE]
        self.correct_bronze(
            f"withdrawal of {delivery_date}", dict.fromkeys(tables, delete_edit)
        )
        self.rebuild_silver(run_time or datetime.now())
        self.publish_gold()
        if self.gold.has(SNAPSHOT):
            self.store_gold()

    def rebuild_silver(
        self,
        run_time: datetime,
        feeds: Iterable[Feed] = FEEDS.values(),
        strict: bool = False,
        merge_sales: bool = False,
    ) -> None:
        """Rebuild Silver tables, skipping any built at `run_time` from the current Bronze version.

        Invalid calendar dates in sales become null. If `strict`, they raise `ImpossibleDates`
        before any table is rebuilt.

        With `merge_sales`, sales (by far the largest table) is updated incrementally: only loads
        since its last build are cleaned and merged. This yields the same rows as a full rebuild,
        but each keeps the timestamp of the run that loaded it.
        """
        feeds = list(feeds)
        self._expose_bronze(
            [f.table for f in feeds if self.bronze.journal.adopt(f.table)]
        )
        if strict and SALES in feeds:
            invalid_date = silver.find_invalid_dates(
                self.bronze.read(SALES.table)
            ).first()
            if invalid_date:
                raise ImpossibleDates(
                    f"Bronze sales hold impossible dates, such as {invalid_date}"
                )
        update = partial(
            self._update_silver, run_time=run_time, merge_sales=merge_sales
        )
        map_concurrently(self.spark, update, feeds)

    def replace_silver(
        self, feed: Feed, raw: DataFrame, run_time: datetime, label: str = "given rows"
    ) -> None:
        """Clean `raw` and atomically overwrite the feed's Silver table with the result."""

        def to_stored_schema(df: DataFrame) -> DataFrame:
            return silver.stamped(df, run_time).to(silver.stored_schema(feed))

        if feed == SALES:
            self._sales.replace(label, to_stored_schema(silver.repair_sales(raw)))
        else:
            cleaned_df = to_stored_schema(silver.clean(feed, raw, run_time.date()))
            self.silver.commit(
                label, TableWrite(silver.table_name(feed), cleaned_df, replace=True)
            )
        self._expose_silver(feed)

    def publish_gold(self, views: Iterable[str] = tuple(gold.VIEWS)) -> None:
        """Create or replace the Gold views, which store no data and always read current Silver."""
        names = {
            name: self.name(SILVER, silver.table_name(feed))
            for name, feed in FEEDS.items()
        }
        names |= {view: self.name(GOLD, view) for view in gold.VIEWS}
        queries = gold.build_view_queries(self._crowding())
        for view in views:
            catalog.replace_view(self.spark, names[view], queries[view].format(**names))

    def store_gold(self) -> None:
        """Materialize the star schema views as `stored_<view>` tables for frequent reads.

        All four share one commit, because the fact's surrogate keys must match its dimensions.
        The fact table is clustered by order date to enable data skipping on date range queries.
        """
        with temporary_folder(self.spark) as scratch_dir:
            star = self.star(scratch_dir)
            date_col = "order_date_key"
            rebalanced_df = FACT_PACKER.packed(star.fact_sales).hint(
                "rebalance", date_col
            )
            fact_df = FACT_PACKER.unpacked(
                rebalanced_df.sortWithinPartitions(date_col), star.fact_sales.columns
            )
            tables = {view: getattr(star, view) for view in gold.STAR_VIEWS} | {
                "fact_sales": fact_df
            }
            writes = [TableWrite(name, df, replace=True) for name, df in tables.items()]
            self.gold.commit(SNAPSHOT, *writes)
        self._expose_snapshot()

    def unused_paths(self) -> list[str]:
        """List superseded and incomplete directories, safe to delete when no refresh is running."""
        return [
            path
            for journal, table in self._tables()
            for path in journal.unused_paths(table)
        ]

    def remove_own_unused(self) -> None:
        """Delete only the unused directories written by this instance."""
        for journal, table in self._tables():
            journal.remove_own_unused(table)

    def _crowding(self) -> gold.Crowding:
        def read_silver(feed: Feed) -> DataFrame:
            return self.silver.read(silver.table_name(feed), silver.SCHEMAS[feed])

        return gold.Crowding.find(read_silver)

    def _tables(self) -> Iterator[tuple[Journal, str]]:
        layers = (
            (self.bronze.journal, bronze.SCHEMAS),
            (self.silver, map(silver.table_name, FEEDS.values())),
            (self.gold, gold.STAR_VIEWS),
        )
        return ((journal, table) for journal, names in layers for table in names)

    def _update_silver(self, feed: Feed, run_time: datetime, merge_sales: bool) -> None:
        label = f"{run_time.isoformat()} up to commit {self.bronze.version(feed.table)}"
        existing_parts = self.silver.parts(silver.table_name(feed))
        last_build = (
            _BUILD_LABEL.fullmatch(existing_parts[-1].label) if existing_parts else None
        )
        new_parts = None
        if last_build and merge_sales and feed == SALES:
            new_parts = self.bronze.added_since(feed.table, int(last_build["covered"]))
        if new_parts:
            new_sales_df = silver.repair_sales(self.bronze.read(feed.table, new_parts))
            self._sales.merge(label, silver.stamped(new_sales_df, run_time))
        if new_parts is not None or (last_build and last_build.group() == label):
            self._expose_silver(feed)
        else:
            self.replace_silver(feed, self.bronze.read(feed.table), run_time, label)

    def _expose_bronze(self, tables: Iterable[str], adopt: bool = True) -> None:
        def register_table(table: str) -> None:
            journal = self.bronze.journal
            name = self.name(BRONZE, table)
            if adopt:
                journal.adopt(table)
            catalog.register_append_table(name, journal, table, bronze.SCHEMAS[table])

        map_concurrently(self.spark, register_table, tables)

    def _expose_silver(self, feed: Feed) -> None:
        table = silver.table_name(feed)
        table_args = self.name(SILVER, table), self.silver, table
        if feed == SALES:
            defaults = {**silver.DEFAULTS, MONTH: MONTH_SQL}
            catalog.register_merge_table(
                *table_args, self._sales.schema, MONTH, defaults
            )
        else:
            catalog.register_overwrite_table(
                *table_args, silver.stored_schema(feed), silver.DEFAULTS
            )

    def _expose_snapshot(self) -> None:
        for view in gold.STAR_VIEWS:
            schema = self.read(GOLD, view).schema
            catalog.register_overwrite_table(
                self.name(GOLD, f"stored_{view}"), self.gold, view, schema
            )
