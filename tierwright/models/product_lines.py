"""Predict a product's line from its name, category and cost with naive Bayes.

The model consists only of labelled product counts per feature, so subtracting a product key's own
counts gives a leave-one-out prediction. A prediction that differs from the product's existing code
is therefore independent evidence that the code may be wrong.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwright.functions.codes import PRODUCT_LINES
from tierwright.functions.text import words
from tierwright.operators.joins import lookup_join
from tierwright.sources.scratch import stage

LINES = list(PRODUCT_LINES.values())
# Pseudo-count added to each feature, distributed across product lines by the class prior.
SMOOTHING = 20
# A constant feature shared by all products; its counts give the overall class distribution.
_ANY = "any"


def predict_product_lines(dim_product: DataFrame) -> DataFrame:
    """Return each product's most likely line and its probability; null if no other is labelled."""
    product_columns = ["product_key", "prd_key", "prd_line"]
    features = stage(
        dim_product.select(*product_columns, F.explode(_features()).alias("feature"))
    )
    class_indices = range(len(LINES))

    def count_by_class(prefix: str, *keys: str) -> DataFrame:
        counts = [
            F.count_if(F.col("prd_line") == LINES[i]).alias(f"{prefix}_{i}")
            for i in class_indices
        ]
        return features.groupBy(*keys).agg(*counts)

    feature_counts = lookup_join(features, count_by_class("all", "feature"), "feature")
    feature_counts = lookup_join(
        feature_counts,
        count_by_class("own", "feature", "prd_key"),
        ["feature", "prd_key"],
    )
    leave_one_out_counts = F.array(
        *(F.col(f"all_{i}") - F.col(f"own_{i}") for i in class_indices)
    )
    is_constant_feature = F.col("feature") == _ANY
    product_counts = feature_counts.groupBy(product_columns).agg(
        F.max(F.when(is_constant_feature, leave_one_out_counts)).alias("overall"),
        F.sort_array(
            F.collect_list(F.when(~is_constant_feature, leave_one_out_counts))
        ).alias("seen"),
    )

    def score_class(i: int) -> Column:
        prior = (F.col("overall")[i] + 1) / (F.col("labelled") + len(LINES))
        log_likelihoods = F.transform(
            "seen", lambda counts: F.log1p(counts[i] / (SMOOTHING * prior))
        )
        return F.aggregate(log_likelihoods, F.log(prior), lambda acc, term: acc + term)

    max_score = F.array_max("log_odds")
    predicted_line = F.get(
        F.lit(LINES), F.array_position("log_odds", max_score).cast("int") - 1
    )
    confidence = 1 / sum(F.exp(F.col("log_odds")[i] - max_score) for i in class_indices)
    has_training_data = F.col("labelled") > 0
    return (
        product_counts.withColumn(
            "labelled", sum(F.col("overall")[i] for i in class_indices)
        )
        .withColumn("log_odds", F.array(*map(score_class, class_indices)))
        .select(
            *product_columns,
            F.when(has_training_data, predicted_line).alias("predicted_line"),
            F.when(has_training_data, confidence).alias("confidence"),
        )
    )


def _features() -> Column:
    """Build the feature array from name tokens, the full category path and the log2 cost bucket."""
    category = F.concat_ws("/", F.lit("category"), "cat", "subcat", "maintenance")
    cost_bucket = F.concat_ws(
        "/", F.lit("cost"), F.floor(F.log2(F.greatest("prd_cost", F.lit(1))))
    )
    name_tokens = words(F.coalesce("product_name", F.lit("")))
    name_features = F.transform(
        name_tokens, lambda word: F.concat(F.lit("word/"), word)
    )
    return F.array_union(F.array(F.lit(_ANY), category, cost_bucket), name_features)
