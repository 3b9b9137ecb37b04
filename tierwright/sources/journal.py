"""Parquet tables with atomic multi-table commits.

A commit writes each table's rows to a new folder and then creates one marker file, which lists the
folders that make up every table. A job that fails midway leaves every table unchanged, and commit
labels let a restarted job skip completed work. Nothing is ever overwritten::

    <folder>/_commits/<number>          the commit's label and all parts active as of that commit
    <folder>/_labels/<label>            empty marker for every commit except the latest
    <folder>/<table>/commit_id=<id>/    the data files of one part

Only the latest marker is read and no folder is listed, so commit cost does not depend on the length
of the history. Only one application may write to a folder at a time.
"""

import json
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierwright.session import map_concurrently
from tierwright.sources import files
from tierwright.sources.scratch import COMPRESSION_CODEC
from tierwright.sources.tables import create_empty_df

COMMIT_ID = "commit_id"
MARKERS = "_commits"
PARTS_PER_TIER = 8
_COMMIT_ID_PATTERN = re.compile(r"[0-9]{10}-[0-9a-f]{12}")
# Serialise marker writes from threads that commit to different tables in the same folder.
_LOCKS = defaultdict(threading.Lock)


@dataclass(frozen=True)
class Part:
    """The data written to one table by commit `number`. `tier` is its compaction level."""

    commit_id: str
    label: str
    number: int
    tier: int


@dataclass(frozen=True)
class TableWrite:
    """Rows to append to a table. Set `replace` to overwrite the whole table or the given parts."""

    table: str
    rows: DataFrame
    replace: bool | Sequence[Part] = False
    partition_by: str | None = None
    tier: int = 0


class Journal:
    """A transaction log for the tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._newest: tuple[int, str | None, dict[str, list[Part]]] = (0, None, {})
        self._written: set[str] = set()

    def has(self, label: str) -> bool:
        """Return whether a commit with this label has completed."""
        return label == self._state()[1] or files.is_file(
            self.spark, self._label_path(label)
        )

    def parts(self, table: str) -> list[Part]:
        """Return the table's active parts, oldest first."""
        return list(self._state()[2].get(table, []))

    def path(self, table: str, commit_id: str) -> str:
        """Return the folder of a part."""
        return f"{self.folder}/{table}/{COMMIT_ID}={commit_id}"

    def read(
        self, table: str, schema: StructType, parts: Sequence[Part] | None = None
    ) -> DataFrame:
        """Read the table's current snapshot, or only `parts`. `schema` may include `commit_id`."""
        parts = self.parts(table) if parts is None else parts
        if not parts:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/{table}"
        )
        df = reader.parquet(*(self.path(table, part.commit_id) for part in parts))
        return df.select(schema.fieldNames())

    def commit(self, label: str, *writes: TableWrite) -> None:
        """Write all tables concurrently, then publish them atomically.

        The generated ids of a table's parts sort in commit order.
        """
        commit_id = f"{self._state()[0] + 1:010d}-{uuid.uuid4().hex[:12]}"

        def write_part(write: TableWrite) -> None:
            path = self.path(write.table, commit_id)
            write.rows.write.parquet(
                path, partitionBy=write.partition_by, compression=COMPRESSION_CODEC
            )
            self._written.add(path)

        def get_updated_parts(write: TableWrite, version: int) -> list[Part]:
            existing_parts = [] if write.replace is True else self.parts(write.table)
            retained_parts = [
                part for part in existing_parts if part not in (write.replace or ())
            ]
            return [*retained_parts, Part(commit_id, label, version, write.tier)]

        map_concurrently(self.spark, write_part, writes)
        self._publish(
            label,
            lambda n: {write.table: get_updated_parts(write, n) for write in writes},
        )

    def compact(
        self,
        table: str,
        schema: StructType,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition_by: str | None = None,
    ) -> None:
        """Compact each tier with at least `PARTS_PER_TIER` parts into one part of the next tier.

        When called between appends, this keeps both the part count and write amplification
        logarithmic in the number of appends. A compacted part inherits its latest input's label.
        """
        tier = 0
        while tier <= max((part.tier for part in self.parts(table)), default=0):
            tier_parts = [part for part in self.parts(table) if part.tier == tier]
            tier += 1
            if len(tier_parts) >= PARTS_PER_TIER:
                df = transform(self.read(table, schema, tier_parts))
                self.commit(
                    tier_parts[-1].label,
                    TableWrite(table, df, tier_parts, partition_by, tier),
                )

    def drop(self, table: str) -> None:
        """Logically delete all of the table's parts. Their files remain as unused paths."""
        self._publish(f"drop {table}", lambda version: {table: []})

    def adopt(self, table: str) -> bool:
        """Commit untracked folders written by a plain SQL `INSERT` that bypassed the journal.

        Each is first given a unique name, so that the next such insert creates a new folder.
        Returns whether any were found.
        """
        untracked_ids = self._strays(table)
        for untracked_id in untracked_ids:
            name = f"inserted-{uuid.uuid4().hex}"
            files.move(
                self.spark, self.path(table, untracked_id), self.path(table, name)
            )
            self._publish(
                name, lambda n: {table: [*self.parts(table), Part(name, name, n, 0)]}
            )
        return bool(untracked_ids)

    def unused_paths(self, table: str) -> list[str]:
        """List replaced and incomplete folders for a retention job to delete while no writer runs."""
        retained_ids = {part.commit_id for part in self.parts(table)} | set(
            self._strays(table)
        )
        return [
            self.path(table, name)
            for name in self._stored_ids(table)
            if name not in retained_ids
        ]

    def remove_own_unused(self, table: str) -> None:
        """Delete only the unused folders written by this instance."""
        for path in self._written.intersection(self.unused_paths(table)):
            fs, hadoop_path = files.resolve_hadoop_path(self.spark, path)
            fs.delete(hadoop_path, True)

    def _publish(
        self, label: str, get_changes: Callable[[int], Mapping[str, list[Part]]]
    ) -> None:
        with _LOCKS[self.folder]:
            version, last_label, tables = self._state()
            if version and not files.is_file(self.spark, self._label_path(last_label)):
                files.create_marker(self.spark, self._label_path(last_label))
            content = json.dumps(
                [label, {**tables, **get_changes(version + 1)}], default=vars
            )
            files.create_marker(self.spark, self._marker_path(version + 1), content)

    def _state(self) -> tuple[int, str | None, dict[str, list[Part]]]:
        """Return the latest commit's version, label and parts, found by exponential search."""
        snapshot = self._newest
        version, stride = snapshot[0], 1
        while stride:
            if files.is_file(self.spark, self._marker_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version == snapshot[0]:
            return snapshot
        label, tables = json.loads(
            files.read_marker(self.spark, self._marker_path(version))
        )
        parts = {
            table: [Part(**part) for part in entries]
            for table, entries in tables.items()
        }
        self._newest = snapshot = version, label, parts
        return snapshot

    def _stored_ids(self, table: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.folder}/{table}")
        return [
            name.partition("=")[2] for name in names if name.startswith(f"{COMMIT_ID}=")
        ]

    def _strays(self, table: str) -> list[str]:
        ids = self._stored_ids(table)
        return [
            name
            for name in ids
            if not _COMMIT_ID_PATTERN.fullmatch(name) and not self._adopted(name)
        ]

    def _adopted(self, name: str) -> bool:
        return name.startswith("inserted-") and self.has(name)

    def _marker_path(self, version: int) -> str:
        return f"{self.folder}/{MARKERS}/{version:010d}"

    def _label_path(self, label: str) -> str:
        return f"{self.folder}/_labels/{quote(label, safe='')}"
