"""Row numbers and running totals over windows that are too large for one task.

A window function sends each partition to a single task, or the whole table if it is unpartitioned.
These operators range-partition the rows into slices at sampled boundaries. Each slice is windowed
independently, and a summary with a row or two per slice carries results across slices. The summary
is bounded by `MAX_SLICES` and is the only data that is broadcast.

Sampling is hash-based rather than random or positional, so a retried task picks the same
boundaries. The boundaries affect partition balance, never the result.

All sorts are ascending, with nulls first and strings ordered by code point. Tied rows share a
slice, so a sort key with very many ties needs a final tiebreaker column.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwright.sources.scratch import stage

MAX_SLICES = 4096
MIN_SLICE_ROWS = 1024
_STRIDES = [MAX_SLICES >> shift for shift in range(1, MAX_SLICES.bit_length())]


def _slice_boundaries_sql(source: str, position: str) -> str:
    """Build SQL that samples the sort key `position` into a sorted array of slice boundaries."""
    return f"""
        SELECT sort_array(collect_set(_cut)) AS _sorted FROM (
            SELECT _cut FROM (SELECT {position} AS _cut FROM {source})
            WHERE xxhash64(_cut) % {MIN_SLICE_ROWS} = 0
            ORDER BY xxhash64(_cut), _cut
            LIMIT {MAX_SLICES - 1})"""


def _with_slice(staged_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add the same `_slice` column as `_with_slice_sql`, with one projection per binary search step.

    Spark generates code for projections but interprets lambdas, which is many times slower per row.
    """
    sort_key = f"struct({', '.join(f'`{name}`' for name in order)})"
    boundaries = stage(
        staged_df.sparkSession.sql(
            _slice_boundaries_sql("{rows}", sort_key), rows=staged_df
        )
    )
    num_boundaries = boundaries.select(F.size("_sorted")).first()[0]
    slice_id = F.col("_slice")
    sliced_df = staged_df.withColumn("_slice", F.lit(0))
    for stride in (stride for stride in _STRIDES if stride <= max(num_boundaries, 1)):
        is_past_boundary = F.get(boundaries.scalar(), slice_id + (stride - 1)) < F.expr(
            sort_key
        )
        sliced_df = sliced_df.withColumn(
            "_slice", slice_id + F.when(is_past_boundary, stride).otherwise(0)
        )
    return sliced_df


def _with_slice_sql(
    source: str, columns: Mapping[str, str], order: Iterable[str]
) -> str:
    """Build SQL that selects `columns` and `_slice`, the number of boundaries before the row.

    The slice is found by binary search. Each boundary is the last row of its slice, so slices are
    numbered from 0 without gaps.

    A lambda cannot contain a subquery, so the boundaries are passed as a column. Spark inlines that
    column instead of copying it into every row, provided that `source` has no computed columns.
    """
    sort_key = f"struct({', '.join(columns[name] for name in order)})"
    strides = ", ".join(map(str, _STRIDES))
    boundaries_sql = _slice_boundaries_sql(source, sort_key)
    # The outer lambda only binds the sort key, which would otherwise be rebuilt at every step.
    search_sql = f"""transform(array({sort_key}), _position ->
        aggregate(array({strides}), 0, (_passed, _stride) ->
            if(get(_cuts, _passed + _stride - 1) < _position, _passed + _stride, _passed)))[0]"""
    select_list = ", ".join(f"{expr} AS `{name}`" for name, expr in columns.items())
    return f"""
        SELECT {select_list}, coalesce({search_sql}, 0) AS _slice
        FROM (SELECT *, ({boundaries_sql}) AS _cuts FROM {source})"""


def _identity_projection(rows: DataFrame) -> dict[str, str]:
    return {name: f"`{name}`" for name in rows.columns}


def row_number_sql(source: str, columns: Mapping[str, str], number: str) -> str:
    """Build SQL that selects a consecutive, 1-based row number as `number`, followed by `columns`.

    `source` is a table or a join of tables. `columns` maps each name to its SQL expression and
    defines the sort order. Nothing is materialised, so the SQL can define a view, and queries that
    do not use `number` skip computing it.
    """
    column_list = ", ".join(f"`{name}`" for name in columns)
    return f"""
        WITH placed AS (
            SELECT *, row_number() OVER (PARTITION BY _slice ORDER BY {column_list}) AS _place
            FROM ({_with_slice_sql(source, columns, columns)})),
        earlier AS (
            SELECT sum(count(*)) OVER (ORDER BY _slice) - count(*) AS _rows
            FROM placed GROUP BY _slice)
        SELECT get((SELECT sort_array(collect_list(_rows)) FROM earlier), _slice) + _place
            AS {number}, {column_list}
        FROM placed"""


def numbered(rows: DataFrame, number: str, folder: str | None = None) -> DataFrame:
    """Prepend a 1-based row number column `number`, ordered by all columns from left to right.

    The input is read more than once, so it is staged, in `folder` if one is given.
    """
    query = row_number_sql("{rows}", _identity_projection(rows), number)
    return rows.sparkSession.sql(query, rows=stage(rows, folder))


def told_apart(rows: DataFrame, number: str, folder: str | None = None) -> DataFrame:
    """Prepend a column `number` of arbitrary unique IDs, without a shuffle.

    The result is staged so that task retries cannot change the IDs.
    """
    return stage(
        rows.select(F.monotonically_increasing_id().alias(number), "*"), folder
    )


def distributed_window(
    rows: DataFrame,
    order: Sequence[str],
    running_totals: Mapping[str, Column],
    groups: Sequence[str] = (),
    next_as: str | None = None,
) -> DataFrame:
    """Apply window functions partitioned by `groups` and sorted by `order`, for any group size.

    Each entry of `running_totals` adds the cumulative sum of a non-null expression, including the
    current row. `next_as` names a column for the next row's value of `order[0]`, which must then be
    unique within a group.
    """
    sliced_df = _with_slice(stage(rows), [*groups, *order])
    # Wrap the group keys in a struct to make the join below null-safe.
    sliced_df = sliced_df.withColumn("_group", F.struct(*groups, F.lit(True)))

    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    slice_totals = [F.sum(value).alias(name) for name, value in running_totals.items()]
    summary_df = (
        sliced_df.groupBy("_group", "_slice")
        .agg(F.min(order[0]).alias("_first"), *slice_totals)
        .select(
            "_group",
            "_slice",
            F.coalesce(
                F.lag("_slice").over(group_window), F.lead("_slice").over(group_window)
            ).alias("_other"),
            F.lead("_first").over(group_window).alias("_next"),
            *(
                F.sum(name).over(preceding_slices).alias(f"_before_{name}")
                for name in running_totals
            ),
        )
        .filter(
            F.col("_other").isNotNull()
        )  # Keep only groups that span multiple slices.
    )

    slice_window = Window.partitionBy("_slice", "_group").orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_cols = [
        (
            F.sum(value).over(running_window) + F.coalesce(f"_before_{name}", F.lit(0))
        ).alias(name)
        for name, value in running_totals.items()
    ]
    if next_as:
        window_cols.append(
            F.coalesce(F.lead(order[0]).over(slice_window), "_next").alias(next_as)
        )
    joined_df = sliced_df.join(F.broadcast(summary_df), ["_group", "_slice"], "left")
    return joined_df.select(*rows.columns, *window_cols)
