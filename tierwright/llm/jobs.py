"""Predefined jobs that read the `documents` and `pages` tables from a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.llm import (
    captures,
    curriculum,
    exact_copies,
    jaccard,
    language,
    lines,
    packing,
    sharding,
    warc,
)
from tierwright.llm.documents import text_or_empty, word_count
from tierwright.llm.shuffles import materialize
from tierwright.sources.scratch import create_scratch_folder

# Source weights at the start, middle and end of training: decreasing, increasing, peaking midway.
# Over the whole run they average 3, 1 and 2.
SCHEDULE_CYCLE = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (1.5, 2.5, 1.5))
MIX_BUDGET = 1.5
MAX_REPEATS = 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, with a checksum for verifying stored shards.

    `law` records the balancing strategy: shards are roughly equal in bytes. Changing the shard
    count repacks them, so `grown_shard` cannot be known in advance and is null.
    """
    doc_metrics = sharding.add_size_metrics(read_table(spark, data_dir)).select(
        "doc_id",
        "text_digest",
        "size",
        "tokens",
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return sharding.assign_shards(materialize(doc_metrics), shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on 75% and marking the rest as `held_out`."""
    docs = read_table(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    filters = language.fit_language_filters(docs.filter(~is_held_out))
    return language.identify_language(docs.select("doc_id", "text"), filters).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the representative of its exact duplicates, ignoring whitespace."""
    return exact_copies.find_exact_duplicates(read_table(spark, data_dir)).drop("key")


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    fetched_at: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Write pages to WARC archives under `target`, or a scratch directory, and list their contents.

    Page IDs come from metadata records. A revisit's payload comes from the response it refers to.
    """
    path = target or f"{create_scratch_folder(spark)}/archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), path, fetched_at)
    is_metadata = F.col("record_type") == "metadata"
    metadata_fields = F.when(
        is_metadata, F.str_to_map(F.col("payload").cast("string"), F.lit("\r\n"))
    )
    records = warc.read_records(spark, path).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        metadata_fields[warc.PAGE_ID_FIELD].try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("bytes"),
        F.when(F.col("record_type") == "response", F.sha2("payload", 256)).alias(
            "digest"
        ),
    )
    resolved_response = F.coalesce("original.response", "response")
    return captures.with_originals(
        materialize(captures.assemble_captures(records))
    ).select(
        F.get("metadata", 0)["page_id"].alias("page_id"),
        resolved_response["bytes"].alias("payload_bytes"),
        resolved_response["digest"].alias("payload_digest"),
        "response.record_type",
        F.get("original.metadata", 0)["page_id"].alias("refers_to"),
        F.size("requests").alias("n_requests"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, allowing a one-word or one-character change."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return lines.drop_duplicate_lines(docs).withColumn(
        "n_removed", F.size("removed_lines")
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.8."""
    return jaccard.find_near_duplicates(read_table(spark, data_dir)).drop("key")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each segment's location and checksum."""
    return packing.pack_documents(read_table(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the mix and the position of its first use."""
    docs = read_table(spark, data_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    )
    schedules = curriculum.assign_schedules_round_robin(doc_sizes, SCHEDULE_CYCLE)
    mix = curriculum.mix_sources(
        doc_sizes,
        schedules,
        MIX_BUDGET,
        MAX_REPEATS,
        ("doc_id", "size"),
        keep_unused=True,
    )
    words_used = (F.col("size") * F.col("uses")).alias("taken")
    return mix.filter(F.coalesce("epoch", F.lit(0)) == 0).select(
        "doc_id", "size", "source_size", "target", words_used, "source", "position"
    )
