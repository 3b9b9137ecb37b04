"""Incrementally maintained Silver customer and product tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from tierwright.feeds import build_schema
from tierwright.incremental.deliveries import Batch
from tierwright.operators.joins import bloom_prefilter, union_all
from tierwright.plans.silver import VersionedEntity
from tierwright.sources.journal import Journal
from tierwright.sources.keyed import KeyedTable


class LatestVersionTable:
    """The latest version of each key of an entity, across all batches merged so far.

    In addition to the cleaned columns, `changed_on` is the date of the last batch that inserted or
    updated the row, and `rows_seen` counts the raw rows received for the key.
    """

    def __init__(self, spark: SparkSession, folder: str, entity: VersionedEntity):
        self.spark = spark
        self.entity = entity
        schema = build_schema(
            entity.schema, changed_on=DateType(), rows_seen=LongType()
        )
        self.table = KeyedTable(Journal(spark, folder), "newest", schema, entity.key)

    def read(self) -> DataFrame:
        return self.table.read()

    def merge(self, batch: Batch) -> None:
        """Upsert the latest version of each key in the batch. Versions may arrive out of order.

        A single aggregation combines the batch with the stored rows for its keys, and only those
        keys are written. A row is only ever replaced by a better-ranked version, so including
        superseded rows in the aggregation is safe.
        """
        if self.table.journal.has(batch.label):
            return
        key = self.entity.key
        incoming = self.entity.versions(batch.raw).withColumn(
            "changed_on", batch.day_column
        )
        stored = self.table.history()
        if self.table.journal.parts(self.table.name):
            stored = bloom_prefilter(stored, incoming.select(key))
        is_incoming = F.isnull("rows_seen")
        row = F.struct(*incoming.columns)
        merged = (
            union_all([stored, incoming])
            .groupBy(key)
            .agg(
                # Prefer the stored row on an exact tie, so a duplicate keeps `changed_on` as is.
                F.min_by(row, F.struct(self.entity.rank(), is_incoming)).alias(
                    "winner"
                ),
                (F.zeroifnull(F.max("rows_seen")) + F.count_if(is_incoming)).alias(
                    "rows_seen"
                ),
                F.bool_or(is_incoming).alias("in_batch"),
            )
            .filter("in_batch")
        )
        self.table.upsert(batch.label, merged.select("winner.*", "rows_seen"))
