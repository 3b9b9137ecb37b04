"""Column-level and key-level data quality audits for any table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tierwright.functions.text import contains_word, is_blank, is_padded
from tierwright.operators.joins import union_all
from tierwright.operators.ordering import distributed_window
from tierwright.session import map_concurrently

# Maximum length of a text column in the source systems.
SOURCE_TEXT_WIDTH = 50


def find_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in `columns`, with the column's name in `missing_column`."""
    any_null = F.expr(" OR ".join(f"`{column}` IS NULL" for column in columns))
    null_columns = F.array_compact(
        F.array(*(F.when(F.isnull(column), column) for column in columns))
    )
    return df.filter(any_null).select(
        F.explode(null_columns).alias("missing_column"), "*"
    )


def filter_by_word(df: DataFrame, column: str, word: str) -> DataFrame:
    """Return rows where `column` contains `word` as a whole word, ignoring case."""
    return df.filter(contains_word(F.col(column), word))


def find_untrimmed_values(
    df: DataFrame, column: str, trailing: bool = False
) -> DataFrame:
    """Find values with leading spaces and return them trimmed.

    The source systems ignore trailing spaces, so those are checked only if `trailing` is set.
    """
    return df.filter(is_padded(F.col(column), trailing)).select(
        F.trim(column).alias(column)
    )


def trim_column(df: DataFrame, column: str) -> DataFrame:
    """Remove leading and trailing spaces from `column`."""
    return df.withColumn(column, F.trim(column))


def find_superseded_rows(df: DataFrame, key: str, date_column: str) -> DataFrame:
    """Return all but the latest row per key, with the row number (latest first) as `flag`.

    Null keys form one group, which is often the largest, so even identical rows are spread across
    tasks. Null dates sort last, and the remaining columns break ties.
    """
    sort_key = F.coalesce(-F.unix_date(date_column), F.lit(2**31 - 1))
    sortable_df = df.withColumns(
        {"_age": sort_key, "_copy": F.monotonically_increasing_id()}
    )
    tiebreakers = [column for column in df.columns if column not in (key, date_column)]
    ranked_df = distributed_window(
        sortable_df, ["_age", *tiebreakers, "_copy"], {"flag": F.lit(1)}, groups=[key]
    )
    return ranked_df.filter(F.col("flag") > 1).select(*df.columns, "flag")


def count_code_values(
    df: DataFrame, column: str, normalize: Callable[[Column], Column]
) -> DataFrame:
    """Return each distinct code in `column` with its normalized value and row count."""
    counts_df = df.groupBy(F.col(column).alias("raw_value")).agg(
        F.count("*").alias("row_count")
    )
    return counts_df.select(
        F.lit(column).alias("column_name"),
        "raw_value",
        normalize(F.col("raw_value")).alias("clean_value"),
        "row_count",
    )


def profile_columns(
    tables: Mapping[str, DataFrame], max_width: int = SOURCE_TEXT_WIDTH
) -> DataFrame:
    """Compute null counts, exact distinct counts, and text padding and length stats per column.

    Each table is scanned once. Values are pre-aggregated before the shuffle, and the text checks
    run once per distinct value.
    """
    group_keys = ["table_name", "column_name", "is_text"]
    counts_df = union_all(_value_counts(name, df) for name, df in tables.items())
    text = F.col("text")
    is_not_null = text.isNotNull() | F.isnotnull("number")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    def count_text_rows_where(condition: Column) -> Column:
        return F.when(F.col("is_text"), count_rows_where(condition))

    return (
        counts_df.groupBy(group_keys)
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(~is_not_null).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            count_text_rows_where(is_blank(text)).alias("blank_count"),
            count_text_rows_where(is_padded(text)).alias("padded_count"),
            count_text_rows_where(F.length(text) > max_width).alias("too_wide_count"),
            F.when(F.col("is_text"), F.max(F.length(text))).alias("max_length"),
        )
        .drop("is_text")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return values whose share of a column's non-null rows exceeds `support`, with row counts.

    A frequent-items sketch with `1 / support` counters finds a candidate superset in one pass. A
    second pass counts only the candidates, so the long tail of rare values is never shuffled.
    """

    def count_candidates(column: str) -> DataFrame:
        values_df = df.select(F.col(column).alias("value")).dropna()
        (candidates,) = values_df.freqItems(["value"], support).first()
        candidate = F.when(
            F.col("value").isin(candidates), F.col("value").cast("string")
        )
        counts_df = (
            values_df.groupBy(candidate).count().toDF("key_value", "count_estimate")
        )
        summary_df = counts_df.agg(
            F.collect_list(F.struct(*counts_df.columns)).alias("all"),
            F.sum("count_estimate").alias("column_rows"),
        )
        return summary_df.select(
            F.lit(column).alias("column_name"), F.inline("all"), "column_rows"
        )

    candidates_df = union_all(
        map_concurrently(df.sparkSession, count_candidates, columns)
    )
    is_frequent = F.col("count_estimate") > F.col("column_rows") * support
    return candidates_df.filter(F.isnotnull("key_value") & is_frequent)


def _value_counts(table_name: str, df: DataFrame) -> DataFrame:
    """Count rows per column and value, adding a zero count per column so empty tables appear."""
    value_structs = []
    for position, field in enumerate(df.schema):
        value, null_value = F.col(field.name), F.lit(None)
        is_integral = isinstance(field.dataType, IntegralType)
        number, text = (value, null_value) if is_integral else (null_value, value)
        value_structs.append(
            F.struct(F.lit(position), number.cast("long"), text.cast("string"))
        )
    counts_df = (
        df.select(F.inline(F.array(*value_structs)).alias("position", "number", "text"))
        .groupBy("position", "number", "text")
        .agg(F.count("*").alias("rows"))
    )
    positions_df = df.sparkSession.range(0, len(value_structs), numPartitions=1)
    zero_counts_df = positions_df.select(
        F.col("id").cast("int").alias("position"), F.lit(0).alias("rows")
    )
    is_text = [isinstance(field.dataType, StringType) for field in df.schema]
    return union_all([counts_df, zero_counts_df]).withColumns(
        {
            "table_name": F.lit(table_name),
            "column_name": F.get(F.lit(df.columns), "position"),
            "is_text": F.get(F.lit(is_text), "position"),
        }
    )
