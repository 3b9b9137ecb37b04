"""Group web archive (WARC) records into captures, with one row per fetch.

A fetch produces a response and its companion records: a request and often metadata, possibly in
different files. They are linked by `WARC-Concurrent-To`, but the link direction varies by crawler.
Links are therefore traversed in both directions from each response, with no depth limit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwright.llm.shuffles import broadcast_if_small, materialize
from tierwright.operators.joins import lookup_join, union_all

RESPONSE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")
MAX_NESTED = 1024


def assemble_captures(records: DataFrame, max_nested: int = MAX_NESTED) -> DataFrame:
    """Return a row per capture: `capture_id`, `part`, `response`, `requests` and `metadata`.

    `records` requires `record_id`, `record_type` and `concurrent_to`. All its columns are nested
    and shuffled twice, so drop unneeded ones first. `requests` and `metadata` are arrays sorted by
    record id, nulls last. Other record types are filtered out.

    `capture_id` is the id of the response, revisit or resource record. A companion linked to
    several is assigned to the nearest, with ties broken by lowest id. A companion linked to none
    becomes a capture with a null response. A missing id falls back to a content hash. Records in a
    capture are deduplicated by id and type, keeping the one that sorts first.

    A capture with more than `max_nested` companions is split into rows of about that many,
    numbered by `part`. Its response is in part 0.
    """
    content_hash = F.sha2(F.to_json(F.struct("*")), 256)
    records = materialize(
        records.filter(
            F.col("record_type").isin(*RESPONSE_TYPES, *COMPANION_TYPES)
        ).select(
            F.coalesce("record_id", content_hash).alias("id"),
            F.col("record_type").isin(*RESPONSE_TYPES).alias("is_response"),
            F.struct("*").alias("record"),
        )
    )
    capture_ids = _resolve_capture_ids(records)
    oversized = (
        capture_ids.groupBy(F.xxhash64("capture_id").alias("crowd"))
        .agg(F.ceil(F.count("*") / max_nested).alias("parts"))
        .filter(F.col("parts") > 1)
    )
    oversized = broadcast_if_small(materialize(oversized))
    assignments = capture_ids.join(
        oversized, F.xxhash64("capture_id") == F.col("crowd"), "left"
    )

    def collect_records(record_type: str) -> Column:
        by_id = F.struct(F.isnull("record.record_id"), "id", "record")
        return F.sort_array(
            F.collect_list(F.when(F.col("record.record_type") == record_type, by_id))
        )

    def deduplicate_by_id(name: str) -> Column:
        unique = F.filter(
            name, lambda x, i: ~x["id"].eqNullSafe(F.get(name, i - 1)["id"])
        )
        return unique["record"]

    return (
        records.join(assignments, "id", "left")
        .groupBy(
            F.coalesce("capture_id", "id").alias("capture_id"),
            F.coalesce(F.pmod(F.xxhash64("id"), "parts"), F.lit(0)).alias("part"),
        )
        .agg(
            F.min(F.when(F.col("is_response"), F.col("record"))).alias("response"),
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
        .withColumns(
            {name: deduplicate_by_id(name) for name in ("requests", "metadata")}
        )
    )


def with_originals(captures: DataFrame) -> DataFrame:
    """Add `original`: the capture whose payload a revisit refers to, or null if there is none."""
    originals = captures.filter(F.col("response.record_type") != "revisit").select(
        F.col("capture_id").alias("wanted"), F.struct("*").alias("original")
    )
    is_revisit = F.col("response.record_type").eqNullSafe("revisit")
    revisits = captures.filter(is_revisit).withColumn(
        "wanted", F.col("response.refers_to")
    )
    resolved = lookup_join(revisits, originals, "wanted", "left").drop("wanted")
    return union_all([resolved, captures.filter(~is_revisit)])


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Map each reachable companion `id` to a `capture_id`, breadth-first from the responses."""
    responses = records.filter("is_response").select(
        "id", F.col("id").alias("capture_id")
    )
    directed_links = records.select(
        "id", F.explode("record.concurrent_to").alias("via")
    )
    links = directed_links.union(directed_links.select("via", "id")).join(
        records.filter(~F.col("is_response")), "id", "left_semi"
    )
    levels, frontier = [], responses.distinct()
    while not levels or not (frontier.isEmpty() or links.isEmpty()):
        joined = materialize(
            lookup_join(links, frontier.toDF("via", "capture_id"), "via", "left")
        )
        frontier = materialize(
            joined.dropna(subset="capture_id")
            .groupBy("id")
            .agg(F.min("capture_id").alias("capture_id"))
        )
        levels.append(frontier)
        links = joined.filter(F.isnull("capture_id")).select("id", "via")
        links = links.join(frontier, "id", "left_anti")
    return union_all(levels)
