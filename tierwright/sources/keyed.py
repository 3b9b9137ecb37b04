"""Upserts on a journal table, with cost proportional to the changed rows, not the table size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tierwright.feeds import build_schema
from tierwright.operators.joins import anti_join
from tierwright.operators.ranking import first_per_key
from tierwright.sources.journal import COMMIT_ID, Journal, Part, TableWrite

MAX_PARTS = 32


class KeyedTable:
    """A merge-on-read table with one row per `key`.

    An upsert writes only the incoming rows, and reads select the latest row per key. The table is
    compacted once it has more than `max_parts` parts, which keeps reads fast.
    """

    def __init__(
        self,
        journal: Journal,
        name: str,
        schema: StructType,
        key: str,
        max_parts: int = MAX_PARTS,
    ):
        self.journal = journal
        self.name = name
        self.schema = schema
        self.key = key
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        """Return the current rows. The base part, usually the largest, is filtered but not sorted."""
        parts = self.journal.parts(self.name)
        base_df = self.journal.read(self.name, self.schema, parts[:1])
        if len(parts) <= 1:
            return base_df
        updates_df = first_per_key(
            self.history(parts[1:]), [self.key], [F.desc(COMMIT_ID)]
        )
        return anti_join(base_df, updates_df, [self.key]).unionByName(
            updates_df.drop(COMMIT_ID)
        )

    def upsert(self, label: str, df: DataFrame, *extra_writes: TableWrite) -> None:
        """Upsert `df`, which must be unique by key, in the same commit as any `extra_writes`."""
        self.journal.commit(
            label, TableWrite(self.name, df.to(self.schema)), *extra_writes
        )
        if len(self.journal.parts(self.name)) > self.max_parts:
            self.journal.commit(
                f"fold after {label}", TableWrite(self.name, self.read(), replace=True)
            )

    def history(self, parts: list[Part] | None = None) -> DataFrame:
        """Return current rows and older versions not yet compacted, each with its `commit_id`.

        An aggregation that already groups by the key can select the current rows from these.
        """
        schema = build_schema(self.schema, **{COMMIT_ID: StringType()})
        return self.journal.read(self.name, schema, parts)
