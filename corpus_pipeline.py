"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwright.llm import curriculum, exact_copies, jaccard, language, packing
from tierwright.llm.documents import (
    nest_columns,
    unnest_columns,
    text_or_empty,
    with_stored_position,
    word_count,
)
from tierwright.llm.jobs import MAX_REPEATS, MIX_BUDGET, SCHEDULE_CYCLE, read_table
from tierwright.llm.shuffles import materialize

# Number of packing phases. Curriculum order is preserved at phase granularity.
PHASES = 10


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the labelled documents and drop documents that match no language."""
    return language.filter_identified_documents(
        docs, language.fit_language_filters(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace."""
    return exact_copies.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share, in curriculum order."""
    sized_docs = nest_columns(
        docs,
        source=F.col("source"),
        size=word_count(text_or_empty()),
        content=F.xxhash64("doc_id", "text"),
    )
    schedules = curriculum.assign_schedules_round_robin(docs, SCHEDULE_CYCLE)
    return unnest_columns(
        curriculum.mix_sources(
            sized_docs, schedules, MIX_BUDGET, MAX_REPEATS, ["content"]
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mixed documents and pack the chunks into 1,024-token sequences per phase."""
    chunks = packing.pack_documents(with_stored_position(docs), phases=PHASES)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mix_sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
