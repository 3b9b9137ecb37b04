"""Exact deduplication by naming blocks (after Karp, Miller and Rosenberg, 1972).

A text is cut into blocks of fixed size, and sorting gives equal blocks the same integer name. Then
adjacent names are paired and the pairs are named in the same way, level by level, until one name is
left. Two texts end with the same name on the same level exactly if they are equal. Hashes decide
where a block is sorted, never whether two are equal, so no collision can merge two texts.

The text crosses the network once, and each level has half the rows of the one before. All work is
done by built-in functions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwright.llm.documents import (
    WHITESPACE,
    select_representatives,
    keep_representatives,
    row_key,
    text_or_empty,
)
from tierwright.llm.shuffles import materialize
from tierwright.operators.joins import union_all
from tierwright.sources.scratch import temporary_folder

BLOCK_BYTES = 1024
NUM_BUCKETS = 1 << 30
# The commonest values, as seen in one row out of SAMPLE_EVERY, are named without being shuffled.
# Which values those are affects the balance of the tasks, never the result.
MAX_HOT_VALUES = 4096
SAMPLE_INTERVAL = 32


def remove_whitespace(text: Column) -> Column:
    """The text with all ASCII whitespace deleted."""
    return reduce(lambda rest, space: F.replace(rest, F.lit(space)), WHITESPACE, text)


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group the documents whose texts are equal but for whitespace, and choose one of each group.

    Returns a row for every input row: its `key` and `doc_id`, `keep_id`, `group_size`, `kept`, and
    `text_sha256` of the text without whitespace, by which other corpora can recognise it.

    The longest original text stays, then the smallest id; null ids come last. A null text counts
    as empty, so all blank texts form one group. Of identical rows exactly one is kept.
    """
    with temporary_folder(docs.sparkSession) as scratch:
        # Each level is stored with its serials, so a task that is run again cannot change them.
        def store(values: DataFrame, sample: DataFrame) -> DataFrame:
            named = _dictionary_encode(values, sample)
            return materialize(
                named.withColumn("serial", F.monotonically_increasing_id()), scratch
            )

        drawn = docs.filter(_is_sampled(row_key()))
        levels = [
            store(
                _split_into_blocks(docs, block_bytes),
                _split_into_blocks(drawn, block_bytes),
            )
        ]
        most_blocks = levels[0].agg(F.max("parts")).first()[0] or 1
        for _ in range((most_blocks - 1).bit_length()):
            longer = levels[-1].filter(F.col("parts") > 1)
            levels.append(
                store(
                    _pair_adjacent_ids(longer),
                    _pair_adjacent_ids(longer.filter(_is_sampled(F.col("key")))),
                )
            )

        identities = union_all(
            names.filter(F.col("parts") == 1).select(
                "key", F.struct(F.lit(level).alias("level"), "name").alias("group")
            )
            for level, names in enumerate(levels)
        )
        first_blocks = (
            levels[0].filter(F.col("place") == 0).select("key", "serial", "facts.*")
        )
        members = first_blocks.join(identities.distinct().hint("rebalance"), "key")
        decisions = select_representatives(
            materialize(members, scratch), (-F.col("characters")).alias("shortness")
        )
        return materialize(
            decisions.select(
                "key", "key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
            )
        )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows that `find_exact_copies` keeps, with their columns unchanged."""
    return keep_representatives(docs, find_exact_duplicates(docs, block_bytes))


def _is_sampled(key: Column) -> Column:
    """Rows without an id are all drawn, since their copies share one key."""
    return (F.xxhash64(key["doc_id"]) % SAMPLE_INTERVAL == 0) | key["no_id"]


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Each block as a `value`. The first, which even an empty text has, carries the `facts`."""
    texts = docs.select(
        row_key().alias("key"),
        F.length(text_or_empty()).alias("characters"),
        remove_whitespace(text_or_empty()).cast("binary").alias("bytes"),
    )
    parts = F.greatest(F.ceil(F.length("bytes") / block_bytes), F.lit(1)).cast("int")
    facts = F.struct("characters", F.sha2("bytes", 256).alias("text_sha256"))
    return texts.withColumn("place", F.explode(F.sequence(F.lit(0), parts - 1))).select(
        "key",
        parts.alias("parts"),
        "place",
        F.when(F.col("place") == 0, facts).alias("facts"),
        F.substring("bytes", F.col("place") * block_bytes + 1, block_bytes).alias(
            "value"
        ),
    )


def _pair_adjacent_ids(names: DataFrame) -> DataFrame:
    """Each two adjacent names as a `value`. An odd last name is paired with null."""
    sides = [
        F.max(F.when(F.col("place") % 2 == side, F.col("name"))) for side in (0, 1)
    ]
    return names.groupBy(
        "key",
        F.shiftright(F.col("parts") + 1, 1).alias("parts"),
        F.shiftright("place", 1).alias("place"),
    ).agg(F.struct(sides[0].alias("left"), sides[1].alias("right")).alias("value"))


def _dictionary_encode(values: DataFrame, sample: DataFrame) -> DataFrame:
    """Replace each `value` by a `name`: its bucket and its rank among the bucket's sorted values.

    Common values would overload their buckets. They take negative names from a sorted list of at
    most `COMMON_VALUES`, and their rows are spread over all buckets without their content.
    """
    common = (
        sample.groupBy("value")
        .count()
        .filter(F.col("count") > 1)
        .orderBy(F.desc("count"), "value")
        .limit(MAX_HOT_VALUES)
        .agg(F.sort_array(F.collect_list("value")).alias("values"))
        .select(F.posexplode("values").alias("common", "value"))
    )
    is_rare = F.isnull("common")
    address = F.when(is_rare, F.xxhash64("value")).otherwise(F.xxhash64("key", "place"))
    routed = values.join(F.broadcast(common), "value", "left").withColumns(
        {
            "bucket": F.pmod(address, F.lit(NUM_BUCKETS)),
            "value": F.when(is_rare, F.col("value")),
        }
    )
    rank = (
        F.dense_rank().over(Window.partitionBy("bucket").orderBy("value")).cast("long")
    )
    name = F.coalesce(-1 - F.col("common"), rank * NUM_BUCKETS + F.col("bucket"))
    return routed.withColumn("name", name).drop("value", "common", "bucket")
