"""Task sizing for high-cardinality aggregations that keep nearly every row in memory.

Spark sizes tasks by compressed bytes. Narrow rows use ten to twenty times as much memory in a hash
table, so at the usual 64 or 128 MB per task, an exact distinct count needs gigabytes.
"""

import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_PARTITION = 250_000
MAX_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 << 20,
}
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Settings are session-wide, so only one thread at a time may override and restore them.
_SETTINGS_LOCK = threading.RLock()


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily cap partition sizes and scale the partition count with the row count, `rows`.

    Session size settings that are already below the caps are left unchanged.
    """
    conf = spark.conf
    with _SETTINGS_LOCK:
        num_partitions = int(
            conf.get(_INITIAL_PARTITIONS_KEY, None)
            or conf.get("spark.sql.shuffle.partitions")
        )
        overrides = {
            name: min(limit, _parse_bytes(conf.get(name)))
            for name, limit in MAX_BYTES.items()
        }
        overrides[_INITIAL_PARTITIONS_KEY] = max(
            num_partitions, rows // ROWS_PER_PARTITION + 1
        )
        original_values = {name: conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                conf.set(name, str(value))
            yield
        finally:
            for name, value in original_values.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)


def _parse_bytes(size: str) -> int:
    """Parse a size setting, such as '64MB', '8k' or '100', into bytes."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
