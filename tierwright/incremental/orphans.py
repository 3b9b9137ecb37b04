"""Quarantine orphan sales until their customer and product arrive, instead of dropping them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tierwright.audits.matching import (
    orphan_sales,
    find_orphan_candidates,
    flag_missing_dimensions,
)
from tierwright.feeds import SALES, build_schema
from tierwright.functions.dates import day_literal
from tierwright.plans import silver
from tierwright.sources.journal import Journal, TableWrite
from tierwright.sources.scratch import stage, temporary_folder


class OrphanSalesQuarantine:
    """Tables of quarantined and released sales. Each tracked sale is always in exactly one."""

    WAITING = "waiting"
    RELEASED = "released"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.journal = Journal(spark, folder)

    def waiting(self) -> DataFrame:
        return self.journal.read(self.WAITING, silver.SCHEMAS[SALES])

    def released(self) -> DataFrame:
        schema = build_schema(silver.SCHEMAS[SALES], released_on=DateType())
        return self.journal.read(self.RELEASED, schema)

    def park(
        self, label: str, sales: DataFrame, customers: DataFrame, products: DataFrame
    ) -> None:
        """Quarantine the Silver sales whose customer or product is unknown."""
        if not self.journal.has(label):
            with temporary_folder(self.spark) as temp_dir:
                candidates = find_orphan_candidates(
                    sales, customers, products, temp_dir
                )
                dimensions = customers.hint("merge"), products.hint("merge")
                orphans = orphan_sales(candidates, *dimensions).drop("missing")
                self.journal.commit(label, TableWrite(self.WAITING, orphans))

    def retry(self, day: date, customers: DataFrame, products: DataFrame) -> None:
        """Permanently release the quarantined sales whose customer and product now both exist."""
        label = f"retry {day}"
        if self.journal.has(label):
            return
        # Both sides grow with the data, and a broadcast would go through the driver on every retry.
        quarantined = self.waiting()
        customers = customers.hint("merge")
        products = products.hint("merge")
        with temporary_folder(self.spark) as temp_dir:
            flagged = stage(
                flag_missing_dimensions(quarantined, customers, products), temp_dir
            )
            matched = flagged.filter(F.isnull("missing")).drop("missing")
            unmatched = flagged.filter(F.isnotnull("missing")).drop("missing")
            self.journal.commit(
                label,
                TableWrite(
                    self.RELEASED, matched.withColumn("released_on", day_literal(day))
                ),
                TableWrite(self.WAITING, unmatched, replace=True),
            )
