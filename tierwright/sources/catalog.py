"""Register stored tables and views in the Spark SQL catalog.

All operations except inserts are idempotent. Tables are external, so dropping one keeps its files.
A journal table records its journal in table properties, so inserts and drops by name go through it.
"""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tierwright.feeds import build_schema
from tierwright.sources import files
from tierwright.sources.journal import COMMIT_ID, Journal, Part, TableWrite

_JOURNAL = "tierwright.journal"
_TABLE = "tierwright.table"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create a namespace at a fully qualified location, unless it already exists there."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(location)}"
    )
    actual_location = spark.catalog.getDatabase(name).locationUri
    if location not in (actual_location, unquote(actual_location)):
        raise ValueError(
            f"the namespace {name} belongs to {actual_location}, not to {location}"
        )


def declare_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partition_by: Sequence[str] = (),
    defaults: Mapping[str, str] | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create an external Parquet table if it does not exist. All columns are nullable.

    `defaults` maps column names to the SQL expressions used when an insert omits them.
    """
    default_clauses = {
        column: f" DEFAULT {value}" for column, value in (defaults or {}).items()
    }
    columns = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}{default_clauses.get(field.name, '')}"
        for field in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    properties_sql = ", ".join(
        f"'{key}' = {_quote_sql_string(value)}"
        for key, value in (properties or {}).items()
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {partition_clause} "
        f"LOCATION {_quote_sql_string(location)} {properties_sql and f'TBLPROPERTIES ({properties_sql})'}"
    )


def register_append_table(
    name: str, journal: Journal, table: str, schema: StructType
) -> None:
    """Register an append-mostly journal table, with one partition per part."""
    stale_partitions = _add_partitions(name, journal, table, schema)
    _drop_partitions(journal.spark, name, stale_partitions)


def register_overwrite_table(
    name: str,
    journal: Journal,
    table: str,
    schema: StructType,
    defaults: Mapping[str, str] | None = None,
) -> None:
    """Register a fully overwritten journal table. Readers switch to the new data atomically."""
    (current_part,) = _get_stored_parts(journal, table)
    path = journal.path(table, current_part.commit_id)
    if journal.spark.catalog.tableExists(name):
        journal.spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(path)}")
    else:
        declare_table(
            journal.spark,
            name,
            schema,
            path,
            (),
            defaults,
            _owner_properties(journal, table),
        )


def register_merge_table(
    name: str,
    journal: Journal,
    table: str,
    schema: StructType,
    partition_by: str,
    defaults: Mapping[str, str] | None = None,
) -> None:
    """Register a journal table that takes appends and overwrites. Both are atomic for readers.

    The table `<name>_commits` is partitioned by commit ID and then by the column `partition_by`. The
    view `name` exposes the current parts, without those two columns.
    """
    commit_ids = ", ".join(
        _quote_sql_string(part.commit_id) for part in _get_stored_parts(journal, table)
    )
    stale_partitions = _add_partitions(
        f"{name}_commits", journal, table, schema, partition_by, defaults
    )
    columns = ", ".join(
        f"`{column}`" for column in schema.names if column != partition_by
    )
    query = f"SELECT {columns} FROM {name}_commits WHERE {COMMIT_ID} IN ({commit_ids})"
    replace_view(journal.spark, name, query)
    _drop_partitions(journal.spark, f"{name}_commits", stale_partitions)


def insert_rows(name: str, df: DataFrame) -> None:
    """Append rows by column name, casting to the table's types. Omitted columns get defaults."""
    spark = df.sparkSession
    physical_name = _physical_table_name(spark, name)
    backing_table, schema = (
        _get_backing_table(spark, physical_name),
        spark.table(physical_name).schema,
    )
    if not backing_table or COMMIT_ID not in schema.names:
        spark.sql(f"INSERT INTO {name} BY NAME SELECT * FROM {{rows}}", rows=df)
        return

    journal, table = backing_table
    partition_by = None if physical_name == name else schema.names[-1]
    schema = StructType([field for field in schema if field.name != COMMIT_ID])
    input_cols = {column.lower() for column in df.columns}
    if unknown_cols := input_cols - (set(schema.names) - {partition_by}):
        raise ValueError(f"{name} has no column {', '.join(sorted(unknown_cols))}")
    properties = _get_table_properties(spark, physical_name)
    for field in schema:
        default_value = F.expr(
            properties.get(_default_property_key(field.name), "NULL")
        )
        value = F.col(field.name) if field.name in input_cols else default_value
        df = df.withColumn(field.name, value.cast(field.dataType))
    if partition_by:
        df = df.hint("rebalance", partition_by)
        journal.commit("insert", TableWrite(table, df, partition_by=partition_by))
        register_merge_table(name, journal, table, schema, partition_by)
    else:
        journal.commit("insert", TableWrite(table, df))
        register_append_table(name, journal, table, schema)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog and from its journal, if it exists."""
    physical_name = _physical_table_name(spark, name)
    if not spark.catalog.tableExists(physical_name):
        return
    if spark.catalog.getTable(physical_name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not an external table; dropping it could delete its data"
        )
    if backing_table := _get_backing_table(spark, physical_name):
        journal, table = backing_table
        journal.drop(table)
    if physical_name != name:
        drop_view(spark, name)
    spark.sql(f"DROP TABLE {physical_name}")


def replace_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a view. It stores no data and resolves its tables on every read."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def drop_view(spark: SparkSession, name: str) -> None:
    """Drop a view if it exists."""
    spark.sql(f"DROP VIEW IF EXISTS {name}")


def _add_partitions(
    name: str,
    journal: Journal,
    table: str,
    schema: StructType,
    partition_by: str | None = None,
    defaults: Mapping[str, str] | None = None,
) -> set[str]:
    """Create the table if needed, add missing partitions, and return the stale partitions."""
    spark = journal.spark
    registered_partitions = set()
    if spark.catalog.tableExists(name):
        registered_partitions = {
            row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
    else:
        default_properties = {
            _default_property_key(column): value
            for column, value in (defaults or {}).items()
        }
        declare_table(
            spark,
            name,
            build_schema(schema, **{COMMIT_ID: StringType()}),
            f"{journal.folder}/{table}",
            [COMMIT_ID, partition_by] if partition_by else [COMMIT_ID],
            properties={**_owner_properties(journal, table), **default_properties},
        )
    current_partitions = {
        f"{COMMIT_ID}={part.commit_id}" for part in journal.parts(table)
    }
    if partition_by:
        current_partitions = {
            f"{commit_dir}/{subdir}"
            for commit_dir in current_partitions
            for subdir in files.list_names(
                spark, f"{journal.folder}/{table}/{commit_dir}"
            )
            if subdir.startswith(f"{partition_by}=")
        }
    if new_partitions := sorted(current_partitions - registered_partitions):
        spark.sql(
            f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(_partition_spec, new_partitions))}"
        )
    return registered_partitions - current_partitions


def _drop_partitions(spark: SparkSession, name: str, paths: set[str]) -> None:
    if paths:
        spark.sql(
            f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(_partition_spec, sorted(paths)))}"
        )


def _partition_spec(path: str) -> str:
    """Convert a Hive-style partition path to a SQL PARTITION clause."""
    segments = (unquote(segment).partition("=") for segment in path.split("/"))
    values = {
        key: "NULL" if text == _NULL_PARTITION else _quote_sql_string(text)
        for key, _, text in segments
    }
    return (
        f"PARTITION ({', '.join(f'{key} = {value}' for key, value in values.items())})"
    )


def _owner_properties(journal: Journal, table: str) -> dict[str, str]:
    """Build journal properties. The path is hex-encoded as Spark redacts values with words like 'secret'."""
    return {_JOURNAL: journal.folder.encode().hex(), _TABLE: table}


def _physical_table_name(spark: SparkSession, name: str) -> str:
    return f"{name}_commits" if _get_backing_table(spark, f"{name}_commits") else name


def _get_backing_table(spark: SparkSession, name: str) -> tuple[Journal, str] | None:
    properties = (
        _get_table_properties(spark, name) if spark.catalog.tableExists(name) else {}
    )
    if _JOURNAL not in properties:
        return None
    return (
        Journal(spark, bytes.fromhex(properties[_JOURNAL]).decode()),
        properties[_TABLE],
    )


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def _default_property_key(column: str) -> str:
    return f"tierwright.default.{column}"


def _get_stored_parts(journal: Journal, table: str) -> list[Part]:
    parts = journal.parts(table)
    if not parts:
        raise FileNotFoundError(f"{table} has not been stored in {journal.folder} yet")
    return parts


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
