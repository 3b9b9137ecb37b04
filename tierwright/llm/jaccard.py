"""Exact Jaccard join on word shingles, using the size-aware method of Deng, Tao and Li (2018).

With shingles ordered by ascending frequency, two similar sets share at least two shingles in their
prefixes. Small prefixes find candidates by enumerating their two-shingle subsets. Large prefixes
would have too many subsets, so they scan each shingle's inverted list instead. The size boundary
is chosen to minimize total cost. Every candidate pair is then verified on the full sets.

A thousand near duplicates form half a million pairs, but clustering needs only a thousand. Sets in
a hot inverted list are therefore first verified against its most central set. Matches take that
set's label, and the join skips pairs with the same label. All other pairs are still considered.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwright.llm.documents import select_representatives, keep_representatives
from tierwright.llm.shingles import min_overlap, build_shingle_sets
from tierwright.llm.shuffles import materialize
from tierwright.operators.components import connected_components
from tierwright.operators.joins import lookup_join, tiled_join
from tierwright.sources.scratch import temporary_folder

HOT_LIST_THRESHOLD = 16
MAX_BOUNDARY = 256


def find_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, boundary: int | None = None
) -> DataFrame:
    """Cluster near duplicates into connected components and keep the smallest ID in each.

    Each document is a set of shingles of `words` words, with A to Z lower-cased. A shorter text is
    a single shingle. Two documents match if their Jaccard similarity is at least `threshold`, which
    must be above 0.5. `boundary` overrides the cost-based choice and does not affect the result.

    Returns one row per input row with `key`, `doc_id`, `n_shingles`, `component_id`, `group_size`
    and `kept`. A null or blank text has no shingles and matches nothing, not even its own
    duplicate. Null IDs sort last. Among identical non-blank rows, exactly one is kept.
    """
    ratio = _as_ratio(threshold)
    with temporary_folder(docs.sparkSession) as scratch_dir:
        members, sets = build_shingle_sets(docs, words, ratio, scratch_dir)
        labels = _precluster_hot_lists(sets, ratio, scratch_dir)
        edges = _verify_pairs(
            _generate_candidate_pairs(sets, labels, ratio, boundary, scratch_dir),
            sets,
            ratio,
        )
        # Each precluster is a single graph node. Its pivot may also belong to another precluster.
        pivot_edges = labels.join(
            labels.select("label").distinct().toDF("set_id"), "set_id"
        )
        components = connected_components(
            edges.select("label", "other_label").union(pivot_edges)
        )
        roots_by_digest = (
            _with_labels(sets, labels)
            .join(components.toDF("label", "root"), "label", "left")
            .select("digest", F.coalesce("root", "label").alias("root"))
        )
        group_key = F.struct(
            "root",
            F.when(F.isnull("root"), F.col("digest")).alias("unlinked_set"),
            F.when(F.col("size") == 0, F.col("serial")).alias("blank_row"),
        )
        grouped = lookup_join(members, roots_by_digest, "digest", "left").select(
            "key", "serial", "size", group_key.alias("group")
        )
        return materialize(
            select_representatives(materialize(grouped, scratch_dir)).select(
                "key",
                "key.doc_id",
                F.col("size").cast("long").alias("n_shingles"),
                F.col("keep_id").alias("component_id"),
                "group_size",
                "kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, preserving the input columns."""
    return keep_representatives(docs, find_near_duplicates(docs, words, threshold))


def find_similar_pairs(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, boundary: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Find all pairs that match as defined by `find_near_duplicates`. The output can be large.

    Documents with equal shingle sets form a class, identified by its smallest ID. Returns matching
    class pairs (`left_id`, `right_id`, `jaccard`) and the `class_id` of each non-blank `doc_id`.
    """
    ratio = _as_ratio(threshold)
    with temporary_folder(docs.sparkSession) as scratch_dir:
        members, sets = build_shingle_sets(docs, words, ratio, scratch_dir)
        members = members.filter(F.col("size") > 0)
        classes = members.groupBy("digest").agg(F.min("key.doc_id").alias("class_id"))
        class_ids = sets.join(classes, "digest").select("set_id", "class_id")
        empty_labels = sets.select("set_id", F.col("set_id").alias("label")).limit(0)
        pairs = (
            _verify_pairs(
                _generate_candidate_pairs(
                    sets, empty_labels, ratio, boundary, scratch_dir
                ),
                sets,
                ratio,
            )
            .join(class_ids.toDF("set_id", "a"), "set_id")
            .join(class_ids.toDF("other", "b"), "other")
            .select(F.least("a", "b"), F.greatest("a", "b"), "jaccard")
            .toDF("left_id", "right_id", "jaccard")
        )
        membership = lookup_join(members, classes, "digest").select(
            "key.doc_id", "class_id"
        )
        return materialize(pairs), materialize(membership)


def choose_size_boundary(costs: list[tuple[int, float, float]]) -> int:
    """Choose the prefix length at which to switch to scans, given subset and scan costs by length."""

    def total_cost(boundary: int) -> float:
        return sum(
            subset_cost if length < boundary else scan_cost
            for length, subset_cost, scan_cost in costs
        )

    return min(range(MAX_BOUNDARY + 1), key=total_cost)


def _as_ratio(threshold: float) -> Fraction:
    if not 0.5 < threshold <= 1:
        raise ValueError("the threshold must be above 0.5 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def _meets_threshold(overlap: Column, size_sum: Column, ratio: Fraction) -> Column:
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    scaled_overlap = overlap.cast("long") * (ratio.numerator + ratio.denominator)
    return scaled_overlap >= size_sum.cast("long") * ratio.numerator


def _explode_prefixes(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Emit a row per prefix shingle. `reach` bounds overlap if it is among the first two shared."""
    num_shared = F.size("shingles")
    prefix = F.slice("shingles", 1, num_shared - min_overlap(F.col("size"), ratio) + 2)
    return (
        sets.select("*", num_shared.alias("shared"))
        .select("*", F.posexplode(prefix).alias("place", "shingle"))
        .withColumn("reach", F.least("size", F.col("shared") - F.col("place") + 1))
        .drop("shingles", "shared", "digest")
    )


def _precluster_hot_lists(
    sets: DataFrame, ratio: Fraction, scratch_dir: str
) -> DataFrame:
    """Return `set_id` and cluster `label` for the sets in hot inverted lists that match a pivot.

    Each list has two pivots: its most central set and one sampled by hash. A set prefers the most
    frequent central pivot across its lists, then that of its rarest list, then the most frequent
    sampled pivot. If that pivot is assigned to another, the latter labels both related clusters.
    """
    entries = _explode_prefixes(sets, ratio)

    def select_pivot(score: Column) -> Column:
        return F.max(F.struct(score.alias("merit"), "set_id", "size", "reach"))

    def get_eligible_pivot_id(column_name: str) -> Column:
        pivot = F.col(column_name)
        can_match = _meets_threshold(
            F.least("reach", pivot["reach"]), F.col("size") + pivot["size"], ratio
        )
        return F.when(can_match, pivot["set_id"])

    list_stats = entries.groupBy("shingle").agg(
        F.count("*").alias("sets"),
        select_pivot(F.col("centrality")).alias("central"),
        select_pivot(F.xxhash64("set_id")).alias("drawn"),
    )
    central_id = get_eligible_pivot_id("central")
    sampled_id = get_eligible_pivot_id("drawn")
    rarest_central_id = F.min_by(
        central_id, F.when(central_id.isNotNull(), F.col("place"))
    )
    pivot_ids = F.array_compact(
        F.array(F.mode(central_id, True), rarest_central_id, F.mode(sampled_id, True))
    )
    candidates = (
        lookup_join(
            entries, list_stats.filter(F.col("sets") > HOT_LIST_THRESHOLD), "shingle"
        )
        .groupBy("set_id")
        .agg(F.array_distinct(pivot_ids).alias("choices"))
        .select("set_id", F.posexplode("choices").alias("choice", "other"))
    )
    matches_by_set = _verify_pairs(candidates, sets, ratio).groupBy("set_id")
    assignments = materialize(
        matches_by_set.agg(F.min_by("other", "choice").alias("leader")), scratch_dir
    )
    resolved = assignments.join(assignments.toDF("leader", "label"), "leader", "left")
    return materialize(
        resolved.select("set_id", F.coalesce("label", "leader").alias("label")),
        scratch_dir,
    )


def _with_labels(sets: DataFrame, labels: DataFrame) -> DataFrame:
    return sets.join(labels, "set_id", "left").withColumn(
        "label", F.coalesce("label", "set_id")
    )


def _prune_prefixes(sets: DataFrame, labels: DataFrame, ratio: Fraction) -> DataFrame:
    """Return each set's prefix as `entries`, dropping inverted lists that cannot yield new matches.

    List entries are either `active` or passive, and passive pairs need no comparison. The passive
    entries are the larger of two groups: those with the list's most frequent label, or those so
    late in their prefix that they could only match a smaller set.
    """
    is_early = _meets_threshold(F.col("reach"), F.col("size") * 2, ratio)
    entries = _explode_prefixes(_with_labels(sets, labels), ratio).withColumn(
        "early", is_early
    )
    list_stats = (
        entries.groupBy("shingle", "label")
        .agg(F.count("*").alias("n"), F.count_if("early").alias("n_early"))
        .groupBy("shingle")
        .agg(
            F.sum("n").alias("total"),
            F.sum("n_early").alias("n_early"),
            F.max(F.struct("n", "label")).alias("commonest"),
        )
        .withColumn(
            "actives", F.least("n_early", F.col("total") - F.col("commonest.n"))
        )
        .filter((F.col("actives") > 0) & (F.col("total") > 1))
    )
    has_minority_label = F.col("label") != F.col("commonest.label")
    is_active = F.when(F.col("actives") == F.col("n_early"), F.col("early")).otherwise(
        has_minority_label
    )
    entry = F.struct(
        "place", "shingle", "reach", "total", "actives", is_active.alias("active")
    )
    return (
        lookup_join(entries, list_stats, "shingle")
        .groupBy("set_id", "label", "size")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .filter(F.size("entries") >= 2)
    )


def _estimate_join_costs(prefixes: DataFrame) -> list[tuple[int, float, float]]:
    """Estimate rows shuffled and matched per prefix length, for subset enumeration and for scans.

    A subset is assumed to match as many rows as its rarer shingle. This is a close upper bound,
    since texts that share one rare shingle usually share the next.
    """
    entries = prefixes.select(
        F.size("entries").alias("length"),
        F.posexplode("entries").alias("index", "entry"),
    )
    num_matches = F.when(F.col("entry.active"), F.col("entry.total")).otherwise(
        F.col("entry.actives")
    )
    num_remaining = F.col("length") - 1 - F.col("index")
    return (
        entries.groupBy(F.least("length", F.lit(MAX_BOUNDARY)))
        .agg(F.sum((num_matches + 1.0) * num_remaining), F.sum(num_matches + 1.0))
        .collect()
    )


def _generate_signatures(prefixes: DataFrame, boundary: int) -> DataFrame:
    """Emit join keys. All sets are indexed by shingle; large ones probe, small ones join on subsets.

    `evidence` is the number of shared shingles implied by a signature match.
    """
    is_large = F.size("entries") >= boundary
    exploded = prefixes.select("*", F.posexplode("entries").alias("index", "first"))
    remaining_entries = F.slice("entries", F.col("index") + 2, F.size("entries"))
    subsets = exploded.filter(~is_large).select(
        "*", F.explode(remaining_entries).alias("second")
    )
    common_columns = (
        "set_id",
        "label",
        "size",
        "first.total",
        "first.actives",
        "first.active",
    )
    return exploded.select(
        *common_columns,
        F.col("first.shingle").alias("signature"),
        "first.reach",
        F.lit(1).alias("evidence"),
        is_large.alias("searches"),
    ).union(
        subsets.select(
            *common_columns,
            F.xxhash64("first.shingle", "second.shingle"),
            "second.reach",
            F.lit(2),
            F.lit(True),
        )
    )


def _generate_candidate_pairs(
    sets: DataFrame,
    labels: DataFrame,
    ratio: Fraction,
    boundary: int | None,
    scratch_dir: str,
) -> DataFrame:
    """Return (`set_id`, `other`) pairs with different labels that pass prefix and position filters."""
    prefixes = materialize(_prune_prefixes(sets, labels, ratio), scratch_dir)
    boundary = (
        choose_size_boundary(_estimate_join_costs(prefixes))
        if boundary is None
        else boundary
    )
    # Both join sides read the signatures. Materializing also stops codegen from fusing the nested
    # entry loops and the tiling into one method that takes hundreds of MB off-heap to compile.
    signatures = materialize(_generate_signatures(prefixes, boundary), scratch_dir)

    side_rows = F.when(F.col("side"), F.col("actives")).otherwise(
        F.col("total") - F.col("actives")
    )
    join_keys = ["signature", "evidence", "side"]
    set_info = F.struct("set_id", "label", "size", "reach", "searches")
    sides_to_probe = F.when(F.col("active"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    probe_rows = signatures.filter("searches").withColumn(
        "side", F.explode(sides_to_probe)
    )
    index_rows = signatures.withColumn("side", F.col("active"))
    joined = tiled_join(
        probe_rows.select(
            *join_keys, side_rows.alias("side_rows"), set_info.alias("a")
        ),
        index_rows.select(
            *join_keys, side_rows.alias("side_rows"), set_info.alias("b")
        ),
        join_keys,
        "side_rows",
    )
    a, b = F.col("a"), F.col("b")
    return (
        joined.filter(
            (a["label"] != b["label"]) & (~b["searches"] | (a["set_id"] < b["set_id"]))
        )
        .filter(
            _meets_threshold(
                F.least(a["reach"], b["reach"]), a["size"] + b["size"], ratio
            )
        )
        .select(
            "a.*",
            b["set_id"].alias("other"),
            b["label"].alias("other_label"),
            "evidence",
        )
        .groupBy("set_id", "label", "other", "other_label")
        .agg(F.sum("evidence").alias("evidence"))
        .filter(F.col("evidence") >= 2)
        .drop("evidence")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Keep the (`set_id`, `other`) pairs that meet the threshold and add their `jaccard` score."""
    set_shingles = sets.select("set_id", "size", "shingles")
    overlap = F.col("overlap")
    size_sum = F.col("size") + F.col("other_size")
    return (
        pairs.join(set_shingles, "set_id")
        .join(set_shingles.toDF("other", "other_size", "other_shingles"), "other")
        .withColumn("overlap", F.size(F.array_intersect("shingles", "other_shingles")))
        .filter(_meets_threshold(overlap, size_sum, ratio))
        .select(*pairs.columns, (overlap / (size_sum - overlap)).alias("jaccard"))
    )
