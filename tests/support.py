"""Helpers shared by the tests."""

import io
import json
import math
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierwright.feeds import FEEDS
from tierwright.sources import files
from tierwright.sources.journal import Journal
from tierwright.sources.tables import ARCHIVE_TABLE


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in (ARCHIVE_TABLE, *(feed.table for feed in FEEDS.values())):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point values are compared to nine significant digits.
    """
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for (exact, floats), (expected_exact, expected_floats) in zip(
        actual_rows, expected_rows
    ):
        assert exact == expected_exact, f"{exact} != {expected_exact}"
        for left, right in zip(floats, expected_floats):
            assert left == right or math.isclose(left, right, abs_tol=1e-12), (
                exact,
                left,
                right,
            )
    assert len(actual_rows) == len(expected_rows)


def table(spark, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset of tuples, preserving duplicates and ignoring order."""
    return Counter(tuple(row) for row in df.collect())


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.executedPlan().toString()


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def written_plans():
    """Yield a dict mapping each table to the physical plan of its last write in the block."""
    original_commit, plans = Journal.commit, {}

    def record_plans_and_commit(journal, label, *writes):
        for write in writes:
            plans[write.table] = (
                write.rows._jdf.queryExecution().executedPlan().toString()
            )
        original_commit(journal, label, *writes)

    with patch.object(Journal, "commit", record_plans_and_commit):
        yield plans


def get_shuffle_columns(df: DataFrame, *target_columns: str) -> list[set[str]]:
    """Return the input columns of each shuffle that includes any of `target_columns`.

    The query is planned with automatic broadcast joins disabled.
    """
    with settings(df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with redirect_stdout(io.StringIO()) as plan:
            df.select("*").explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    column_sets = (set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs)
    return [columns for columns in column_sets if columns.intersection(target_columns)]


@contextmanager
def written_rows():
    """Yield a dict that is populated on exit with the last DataFrame written to each table."""
    written = {}
    with patch.object(
        Journal, "commit", autospec=True, side_effect=Journal.commit
    ) as mock_commit:
        yield written
    for call in mock_commit.call_args_list:
        written.update((write.table, write.rows) for write in call.args[2:])


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def crash_at_commit(place: str):
    """Simulate a crash in commits whose path or label contains `place`.

    The crash occurs after the data is written but before the commit marker is created.
    """
    create_marker = files.create_marker

    def create_marker_or_crash(spark, path, content=""):
        if content and place in f"{path} {json.loads(content)[0]}":
            raise SimulatedCrash(path)
        create_marker(spark, path, content)

    with patch.object(files, "create_marker", create_marker_or_crash):
        yield


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            (field.name, f"list of {field.type.value_type}")
            if pa.types.is_list(field.type)
            else (field.name, str(field.type))
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple[str, list]]:
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]
    rows = [
        (
            repr([value for value, is_float in zip(row, float_mask) if not is_float]),
            [value for value, is_float in zip(row, float_mask) if is_float],
        )
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]
    return sorted(rows, key=lambda row: row[0])
