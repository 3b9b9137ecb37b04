"""Incrementally maintained Silver sales and totals, with support for arbitrarily late data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from tierwright.feeds import SALES, build_schema
from tierwright.functions.money import MONEY_TOTAL, sum_counts, sum_money
from tierwright.incremental.deliveries import Batch
from tierwright.operators.joins import union_all
from tierwright.plans import silver
from tierwright.plans.monthly import MonthlySales
from tierwright.sources.journal import COMMIT_ID, Journal, TableWrite
from tierwright.sources.keyed import KeyedTable
from tierwright.sources.scratch import stage, temporary_folder


class SalesLines:
    """Every distinct cleaned sales line seen so far, with its insertion date in `added_on`.

    Incoming lines are deduplicated against the table itself, which is compacted as batches arrive.
    """

    TABLE = "sales"
    SCHEMA = build_schema(silver.SCHEMAS[SALES], added_on=DateType())

    def __init__(self, spark: SparkSession, folder: str):
        self.journal = Journal(spark, folder)
        self.table = MonthlySales(self.journal, self.TABLE, self.SCHEMA)

    def read(self) -> DataFrame:
        return self.journal.read(self.TABLE, self.SCHEMA)

    def merge(self, batch: Batch) -> None:
        """Insert the batch's cleaned lines that are not stored yet."""
        if not self.journal.has(batch.label):
            lines = silver.repair_sales(batch.raw).withColumn(
                "added_on", batch.day_column
            )
            self.table.merge(batch.label, lines)

    def added_by(self, batch: Batch) -> DataFrame:
        """Return the lines inserted by the last merged batch, in this run or an earlier one.

        A downstream step reads these, so it can recover from a failure that follows the merge.
        """
        batch_parts = [
            part for part in self.journal.parts(self.TABLE) if part.label == batch.label
        ]
        return self.journal.read(self.TABLE, silver.SCHEMAS[SALES], batch_parts)


class SalesTotals:
    """Line count, units and revenue per period, with a change log by batch and period."""

    LOG = "changes"
    TOTALS = build_schema(
        period=DateType(),
        total_lines=LongType(),
        total_units=LongType(),
        total_sales=MONEY_TOTAL,
    )
    CHANGES = build_schema(
        TOTALS, delivered_on=DateType(), added_lines=LongType(), added_sales=MONEY_TOTAL
    )

    def __init__(self, spark: SparkSession, folder: str, period: Column):
        """`period` is the date expression to group Silver sales by; null forms its own group."""
        self.spark = spark
        self.period = period
        self.journal = Journal(spark, folder)
        self.table = KeyedTable(self.journal, "totals", self.TOTALS, "period")

    def read(self) -> DataFrame:
        return self.table.read()

    def changes(self) -> DataFrame:
        """Return one row per batch and affected period, with the totals as of that batch."""
        return self.journal.read(self.LOG, self.CHANGES)

    def add(self, batch: Batch, new_lines: DataFrame) -> None:
        """Add a batch's new lines to the totals. Only the affected periods are written."""
        if self.journal.has(batch.label):
            return
        self.journal.compact(self.LOG, self.CHANGES)
        batch_totals = new_lines.groupBy(self.period.alias("period")).agg(
            F.count("*").alias("added_lines"),
            sum_counts("sls_quantity").alias("added_units"),
            sum_money("sls_sales").alias("added_sales"),
        )
        agg_exprs = []
        for measure in ("lines", "units", "sales"):
            added_col = f"added_{measure}"
            total_col = f"total_{measure}"
            previous_total = F.zeroifnull(F.max_by(total_col, COMMIT_ID))
            agg_exprs += [
                F.sum(added_col).alias(added_col),
                (previous_total + F.sum(added_col)).alias(total_col),
            ]
        updated_totals = (
            union_all([self.table.history(), batch_totals])
            .groupBy("period")
            .agg(*agg_exprs)
            .filter(F.isnotnull("added_lines"))
            .withColumn("delivered_on", batch.day_column)
        )
        with temporary_folder(self.spark) as temp_dir:
            updated_totals = stage(updated_totals.to(self.CHANGES), temp_dir)
            self.table.upsert(
                batch.label, updated_totals, TableWrite(self.LOG, updated_totals)
            )
