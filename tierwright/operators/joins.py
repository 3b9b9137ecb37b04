"""Joins and unions that let adaptive query execution (AQE) plan and split their shuffles."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwright.operators.sizing import ROWS_PER_PARTITION

TILE_ROWS = 256
# A Bloom filter has one 64-bit word for every few keys, capped at a size that is safe to broadcast.
BLOOM_KEYS_PER_WORD = 6
MAX_BLOOM_WORDS = 2**21
# Fraction of rows sampled to detect hot keys. This affects partition balance, never the result.
HOT_KEY_SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 1024


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    AQE broadcasts the lookup table if it is small. Otherwise it splits skewed partitions across
    tasks, but only if both sides come directly from a shuffle. A table that was just grouped by the
    join key needs no shuffle, so the rebalance hint forces one.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)


def distinct_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    tile_rows: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Deduplicate `df` and join it to `lookup_df`, using the same shuffle for both steps.

    `on` names one column from each side, both of the same type. AQE cannot split such a join, so
    keys with more than `tile_rows` rows are salted. Duplicate rows get the same salt.
    """
    left_key, right_key = on
    sampled_keys = (
        df.select(F.xxhash64(left_key).alias("hash"))
        .sample(HOT_KEY_SAMPLE_FRACTION, 0)
        .groupBy("hash")
    )
    tile_counts = sampled_keys.agg(
        F.ceil(F.count("*") / (HOT_KEY_SAMPLE_FRACTION * tile_rows)).alias("tiles")
    )
    hot_keys = dict(
        tile_counts.filter("tiles > 1")
        .orderBy(F.desc("tiles"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )

    def num_tiles(column: str) -> Column:
        is_hot = F.xxhash64(column).isin(list(hot_keys))
        return F.when(is_hot, max(hot_keys.values(), default=1)).otherwise(1)

    # A nullable salt would be evaluated again in the not-null filter inferred from the join.
    salt = F.coalesce(
        F.pmod(F.xxhash64(*df.columns), num_tiles(left_key)).cast("int"), F.lit(0)
    )
    salted_df = df.select(salt.alias("_tile"), "*")
    replicated_df = lookup_df.withColumn(
        "_visited", F.explode(F.sequence(F.lit(0), num_tiles(right_key) - 1))
    )
    condition = (F.col(left_key) == F.col(right_key)) & (
        F.col("_tile") == F.col("_visited")
    )
    return (
        salted_df.repartition(left_key, "_tile")
        .distinct()
        .join(replicated_df, condition)
        .drop("_tile", "_visited")
    )


def repartition_for_fanout(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    AQE would coalesce a small input into one task. It preserves an explicit partition count, unless
    the data was just shuffled by the same keys.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    right_count_col: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a salted many-to-many join for keys whose output is far larger than their input.

    Spark balances tasks by input size, so it would process such a key in a single task. Each key's
    right rows are salted into tiles of about `tile_rows`, and its left rows are replicated to every
    tile. Both sides need `right_count_col`: the key's right-side row count, or an upper bound on it.
    """
    join_keys = [*on, right_count_col, "_tile"]
    num_tiles = F.ceil(F.col(right_count_col) / tile_rows)
    replicated_df = left.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    salted_df = right.withColumn("_tile", F.pmod(F.xxhash64(*right.columns), num_tiles))
    return (
        repartition_for_fanout(replicated_df, join_keys)
        .join(salted_df, join_keys)
        .drop("_tile")
    )


def bloom_prefilter(
    df: DataFrame, *key_dfs: DataFrame, max_words: int = MAX_BLOOM_WORDS
) -> DataFrame:
    """Apply Bloom filters to `df`, without shuffling it, before a selective exact join.

    A row is kept if it matches a row of any of `key_dfs` on that DataFrame's columns, using
    null-safe equality. Some false positives also pass, increasingly so once the keys exceed the
    filter's capacity. Each of `key_dfs` is read twice and must be deterministic.
    """
    columns, might_match = df.columns, F.lit(False)
    for index, key_df in enumerate(key_dfs):
        key_hash = F.xxhash64(
            *(F.col(key).cast(df.schema[key].dataType) for key in key_df.columns)
        )
        num_keys = key_df.select(F.approx_count_distinct(key_hash)).first()[0]
        word_index = F.pmod(
            F.shiftright(key_hash, 18),
            min(num_keys // BLOOM_KEYS_PER_WORD + 1, max_words),
        )
        bit_positions = (
            F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
            for offset in (0, 6, 12)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        )
        mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        index_col = f"_place_{index}"
        word_col = f"_word_{index}"
        bloom_df = key_df.groupBy(word_index.alias(index_col)).agg(
            F.bit_or(mask).alias(word_col)
        )
        df = df.join(F.broadcast(bloom_df), word_index == F.col(index_col), "left")
        might_match |= F.col(word_col).bitwiseAND(mask) == mask
    return df.filter(might_match).select(columns)


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of `left` that have a match in `right`, using null-safe equality."""
    return left.alias("l").join(right.alias("r"), _null_safe_condition(on), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows of `left` that have no match in `right`, using null-safe equality."""
    return left.alias("l").join(right.alias("r"), _null_safe_condition(on), "left_anti")


def anti_join_small_batch(
    batch_df: DataFrame, existing_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run `anti_join` for a small batch against a large table.

    An anti-join can broadcast only its right side. Semi-joining the table to the batch first lets
    Spark broadcast the batch, if it is small enough, so the table is scanned but not shuffled.
    """
    return anti_join(batch_df, semi_join(existing_df, batch_df, on), on)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _null_safe_condition(columns: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"l.`{column}` <=> r.`{column}`" for column in columns))
