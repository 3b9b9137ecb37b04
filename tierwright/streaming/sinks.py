"""Micro-batch sinks. Each sink stores its tables and its checkpoint in one folder.

Every sink compacts its tables incrementally, so the cost per batch stays roughly constant.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from tierwright.audits.matching import orphan_sales, find_orphan_candidates
from tierwright.feeds import SALES, Feed, build_schema
from tierwright.incremental.deliveries import Batch
from tierwright.incremental.newest import LatestVersionTable
from tierwright.incremental.sales import SalesLines, SalesTotals
from tierwright.plans import silver
from tierwright.plans.bronze import LEDGER, QUARANTINE, SCHEMAS, Bronze
from tierwright.plans.gold import FACT_SCHEMA, build_fact_rows
from tierwright.sources import delimited
from tierwright.sources.journal import Journal, TableWrite
from tierwright.sources.scratch import temporary_folder


class Sink(ABC):
    """Applies each micro-batch of one stream exactly once, even if Spark retries after a crash."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def apply(self, batch: Batch) -> None:
        """Commit the batch under its label, unless it is already committed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results committed so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, at a trigger interval like '1 minute' or until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream.writeStream.option("checkpointLocation", f"{self.folder}/_progress")
            .foreachBatch(
                lambda df, batch_id: self.apply(Batch(f"micro-batch {batch_id}", df))
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream).awaitTermination()


class BronzeSink(Sink):
    """Appends files from `read_file_stream` to a feed's Bronze table, quarantine and ledger."""

    def __init__(self, spark: SparkSession, folder: str, feed: Feed):
        super().__init__(spark, folder)
        self.feed = feed
        self.bronze = Bronze(spark, folder)

    def apply(self, batch: Batch) -> None:
        if not self.bronze.journal.has(batch.label):
            for table in (self.feed.table, QUARANTINE, LEDGER):
                self.bronze.journal.compact(table, SCHEMAS[table])
            with temporary_folder(self.spark) as scratch:
                validated_df = delimited.validate_lines(batch.raw, [self.feed])
                lines = delimited.assign_line_numbers(validated_df, scratch)
                self.bronze.append(batch.label, lines, [self.feed])

    def read(self) -> DataFrame:
        return self.bronze.read(self.feed.table)


class SilverSalesSink(Sink):
    """Cleans raw sales and appends new lines, deduplicating against the full history."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lines = SalesLines(spark, f"{folder}/lines")

    def apply(self, batch: Batch) -> None:
        self.lines.merge(batch)

    def read(self) -> DataFrame:
        return self.lines.read().select(SALES.columns)


class LatestVersionsSink(Sink):
    """Maintains the latest cleaned version of each customer or product, with its `rows_seen`."""

    def __init__(
        self, spark: SparkSession, folder: str, entity: silver.VersionedEntity
    ):
        super().__init__(spark, folder)
        self.versions = LatestVersionTable(spark, folder, entity)

    def apply(self, batch: Batch) -> None:
        self.versions.merge(batch)

    def read(self) -> DataFrame:
        return self.versions.read().drop("changed_on")


class DailySalesSink(SilverSalesSink):
    """Maintains totals per order date. A late-arriving sale updates its order date's totals."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = SalesTotals(spark, f"{folder}/daily", F.col("sls_order_dt"))

    def apply(self, batch: Batch) -> None:
        super().apply(batch)
        self.totals.add(batch, self.lines.added_by(batch))

    def read(self) -> DataFrame:
        return self.totals.read().toDF("order_date", "line_count", "units", "revenue")


class FactSink(SilverSalesSink):
    """Appends fact rows joined to static dimensions, and writes unmatched sales to a side table."""

    DIMENSION_KEYS = {
        "dim_customer": build_schema(
            customer_key=LongType(), source_customer_id=LongType()
        ),
        "dim_product": build_schema(product_key=LongType(), prd_key=StringType()),
    }
    TABLES = {
        "fact_sales": FACT_SCHEMA,
        "orphan_sales": build_schema(silver.SCHEMAS[SALES], missing=StringType()),
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dim_customer: DataFrame,
        dim_product: DataFrame,
    ):
        """Store the dimensions on first use. Restarts reuse them to keep surrogate keys stable."""
        super().__init__(spark, folder)
        self.journal = Journal(spark, f"{folder}/star")
        if not self.journal.has("dimensions"):
            writes = TableWrite("dim_customer", dim_customer), TableWrite(
                "dim_product", dim_product
            )
            self.journal.commit("dimensions", *writes)
        self.dimensions = [
            self.journal.read(*table) for table in self.DIMENSION_KEYS.items()
        ]

    def apply(self, batch: Batch) -> None:
        super().apply(batch)
        if not self.journal.has(batch.label):
            for table, schema in self.TABLES.items():
                self.journal.compact(table, schema)
            sales = self.lines.added_by(batch)
            dim_customer, dim_product = self.dimensions
            customers = dim_customer.withColumnRenamed("source_customer_id", "cst_id")
            with temporary_folder(self.spark) as scratch:
                candidates_df = find_orphan_candidates(
                    sales, customers, dim_product, scratch
                )
                self.journal.commit(
                    batch.label,
                    TableWrite(
                        "fact_sales", build_fact_rows(sales, dim_customer, dim_product)
                    ),
                    TableWrite(
                        "orphan_sales",
                        orphan_sales(candidates_df, customers, dim_product),
                    ),
                )

    def read(self) -> DataFrame:
        return self.journal.read("fact_sales", self.TABLES["fact_sales"])

    def orphans(self) -> DataFrame:
        """Return sales excluded from the fact table. `missing` names the unmatched dimensions."""
        return self.journal.read("orphan_sales", self.TABLES["orphan_sales"])
