"""Shared document helpers for word counting, row keys and deduplication.

A document is a row with an integer `doc_id` and a `text`. Either may be null or duplicated. Rows
are joined to keep/drop decisions on `row_key`, so duplicate ids are safe. Other columns pass
through unchanged, whatever their names, unless an output column replaces them.
"""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwright.llm.shuffles import broadcast_if_small, materialize
from tierwright.operators.joins import lookup_join

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def row_key() -> Column:
    """Return a key that identifies a row by its id and text. It sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def nest_columns(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Nest all input columns in a `row` struct and add `columns`, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(n) for n, c in columns.items())
    )


def unnest_columns(
    rows: DataFrame, extra_columns: Mapping[str, Column] | Sequence[str] = ()
) -> DataFrame:
    """Undo `nest_columns` and append `extra_columns`, replacing columns with the same names."""
    extra_columns = (
        extra_columns
        if isinstance(extra_columns, Mapping)
        else {name: F.col(name) for name in extra_columns}
    )
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    columns = {**{name: F.col("row")[name] for name in names}, **extra_columns}
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def with_stored_position(docs: DataFrame) -> DataFrame:
    """Add `position`: each row's midpoint in storage order, normalized to the range 0 to 1.

    A sorted table preserves its order across files, but Spark reads the largest files first. This
    recovers the order from each row's file path and row index. Rows not read directly from Parquet
    have no storage order, and get a null position.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        rows = nest_columns(
            docs, path=metadata["file_path"], index=metadata["row_index"]
        )
    except AnalysisException:
        return unnest_columns(
            nest_columns(docs), {"position": F.lit(None).cast("double")}
        )
    # The unpartitioned window has only one row per file, like Spark's own file listing. Sort by
    # length first so that part-99999 precedes part-100000.
    by_name = Window.orderBy(F.length("path"), "path")
    row_count = F.max("index") + 1
    file_key = F.unhex(F.md5("path"))
    files = rows.groupBy("path").agg(row_count.alias("size"))
    files = files.select(
        file_key.alias("file"),
        (F.sum("size").over(by_name) - F.col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy()).alias("total"),
    )
    with_offsets = rows.withColumn("file", file_key).join(
        broadcast_if_small(materialize(files)), "file"
    )
    return unnest_columns(
        with_offsets,
        {"position": (F.col("before") + F.col("index") + 0.5) / F.col("total")},
    )


def select_representatives(members: DataFrame, *order_by: Column) -> DataFrame:
    """Select one representative per `group`: the first row by `order_by`, then by `key`.

    `members` requires a unique, already materialized `serial` to break ties between identical rows.
    Adds `keep_id`, `group_size` and `kept`.
    """
    sort_key = F.struct(*order_by, "key", "serial")
    groups = members.groupBy("group").agg(
        F.min(sort_key).alias("winner"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, "group").select(
        *members.columns,
        F.col("winner.key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("serial") == F.col("winner.serial")).alias("kept"),
    )


def keep_representatives(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter `docs` to the rows kept by `select_representatives`, at most one per id and text."""
    duplicate_keys = materialize(
        decisions.filter(F.col("group_size") > 1)
        .groupBy("key")
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
        .filter(~F.col("all_stay"))
    )
    rows = nest_columns(docs, key=row_key())
    dropped_keys = broadcast_if_small(
        duplicate_keys.filter(~F.col("one_stays")).select("key")
    )
    rows = number_duplicates(
        rows.join(dropped_keys, "key", "left_anti"),
        duplicate_keys.filter("one_stays"),
        1,
    )
    return unnest_columns(rows)


def number_duplicates(
    rows: DataFrame, duplicate_keys: DataFrame, max_copies: int | None = None
) -> DataFrame:
    """Add `repeat` to nested rows: the row number per `key` in `duplicate_keys`, otherwise 1.

    Only rows with those keys are shuffled. If `max_copies` is set, extra copies are dropped,
    starting before the shuffle.
    """
    if duplicate_keys.isEmpty():
        return rows.withColumn("repeat", F.lit(1))
    keys = broadcast_if_small(duplicate_keys.select("key"))
    by_content = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    numbered = rows.join(keys, "key", "left_semi").withColumn(
        "repeat", F.row_number().over(by_content)
    )
    return (
        rows.join(keys, "key", "left_anti")
        .withColumn("repeat", F.lit(1))
        .unionByName(
            numbered.filter(F.col("repeat") <= max_copies) if max_copies else numbered
        )
    )
