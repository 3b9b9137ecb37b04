"""Estimate the probability of a binary outcome with logistic regression."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwright.functions.money import sum_counts
from tierwright.sources.scratch import stage, temporary_folder

# Large enough to give every tag a coefficient. Regularization keeps those of rare tags small.
_TAG_HASH_SPACE = 2**31 - 1


def with_probability(
    df: DataFrame,
    train_df: DataFrame,
    label_column: str,
    numeric_columns: Sequence[str],
    tags: Column | None = None,
) -> DataFrame:
    """Fit a model on `train_df` and add to `df` the `probability` that `label_column` is true.

    The features are the non-null `numeric_columns` and the string array `tags`. Duplicate training
    rows are collapsed into one weighted row, so `train_df` should contain only the columns needed
    for the label and features. If it is empty or has a single class, every row gets the
    Laplace-smoothed base rate.
    """
    feature_stages = []
    feature_columns = list(numeric_columns)
    if tags is not None:
        feature_stages.append(
            CountVectorizer(
                inputCol="_tags", outputCol="_tagged", vocabSize=_TAG_HASH_SPACE
            )
        )
        feature_columns.append("_tagged")
    feature_stages.append(
        VectorAssembler(inputCols=feature_columns, outputCol="_features")
    )
    derived_columns = {} if tags is None else {"_tags": tags}

    with temporary_folder(df.sparkSession) as scratch_dir:
        weighted_df = stage(train_df.groupBy(train_df.columns).count(), scratch_dir)
        total_count, positive_count = weighted_df.select(
            sum_counts("count"), sum_counts(F.when(F.col(label_column), F.col("count")))
        ).first()
        if positive_count in (0, total_count):
            return df.withColumn(
                "probability", F.lit((positive_count + 1) / (total_count + 2))
            )
        regression = LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            weightCol="count",
            probabilityCol="_odds",
            regParam=1 / total_count,
            maxIter=40,
            tol=1e-5,
        )
        labelled_df = weighted_df.withColumns(
            {**derived_columns, "_label": F.col(label_column).cast("double")}
        )
        model = Pipeline(stages=[*feature_stages, regression]).fit(labelled_df)
    probability = F.round(vector_to_array(F.col("_odds"))[1], 6).alias("probability")
    return model.transform(df.withColumns(derived_columns)).select(
        *df.columns, probability
    )
