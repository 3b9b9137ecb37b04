"""Stable surrogate keys.

Gold regenerates its customer and product keys on every read, so one new row can shift every key
after it. A persisted fact table needs keys that do not change.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from tierwright.feeds import build_schema
from tierwright.incremental.deliveries import Batch
from tierwright.operators.joins import anti_join_small_batch
from tierwright.operators.ordering import numbered
from tierwright.plans.silver import VersionedEntity
from tierwright.sources.journal import Journal, TableWrite
from tierwright.sources.scratch import stage, temporary_folder


class SurrogateKeyTable:
    """Maps every natural key seen for an entity to a surrogate key, from 1 without gaps."""

    TABLE = "keys"
    SCHEMA = build_schema(
        natural_key=StringType(), surrogate_key=LongType(), assigned_on=DateType()
    )

    def __init__(self, spark: SparkSession, folder: str, entity: VersionedEntity):
        self.spark = spark
        self.entity = entity
        self.journal = Journal(spark, folder)

    def read(self) -> DataFrame:
        return self.journal.read(self.TABLE, self.SCHEMA)

    def assign(self, batch: Batch) -> None:
        """Assign the next surrogate keys to new natural keys, ordered by source id, then key."""
        if self.journal.has(batch.label):
            return
        self.journal.compact(self.TABLE, self.SCHEMA)
        existing_keys = self.read()
        new_keys = self.entity.newest(batch.raw).select(
            self.entity.source_id, F.col(self.entity.key).alias("natural_key")
        )
        with temporary_folder(self.spark) as temp_dir:
            existing_count = existing_keys.count()
            if existing_count:
                new_keys = anti_join_small_batch(
                    stage(new_keys, temp_dir), existing_keys, ["natural_key"]
                )
            assigned = numbered(new_keys, "place", temp_dir).select(
                "natural_key",
                (F.col("place") + existing_count).alias("surrogate_key"),
                batch.day_column.alias("assigned_on"),
            )
            self.journal.commit(batch.label, TableWrite(self.TABLE, assigned))
