"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwright.session import map_concurrently
from tierwright.sources.scratch import stage, temporary_folder

MEASURES = ("recency_days", "frequency", "monetary")
NUM_INITIALIZATIONS = 6
# The best model is refined until an iteration reduces its cost by less than this fraction.
CONVERGENCE_TOLERANCE = 1e-3


def customer_segments(rfm_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a zero-based `segment` column to each customer's RFM metrics.

    Features are log-transformed and standardised so that no single account dominates. K-means runs
    with several initialisations on the distinct points, weighted by customer count. Each customer
    is then assigned to the nearest centroid of the best model.
    """
    rfm_df = stage(rfm_df)
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0))) for name in MEASURES
    ]
    stats = rfm_df.select(
        [F.struct(F.avg(col), F.stddev_pop(col)) for col in log_cols]
    ).first()
    features = {
        f"scaled_{name}": (col - mean) / stddev if stddev else F.lit(0.0)
        for name, col, (mean, stddev) in zip(MEASURES, log_cols, stats)
    }
    scaled_df = rfm_df.withColumns(features)
    centroids = _fit_centroids(scaled_df, list(features), num_segments)
    return scaled_df.select(
        *rfm_df.columns,
        _nearest_centroid(list(features), centroids)["segment"].alias("segment"),
    )


def _nearest_centroid(feature_cols: list[str], centroids: list[list[float]]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its index, `segment`."""

    def distance_to(centroid: Column, segment_id: Column) -> Column:
        distance = sum(
            (F.col(name) - centroid[index]) ** 2
            for index, name in enumerate(feature_cols)
        )
        return F.struct(distance.alias("distance"), segment_id.alias("segment"))

    return F.array_min(F.transform(F.lit(centroids), distance_to))


def _fit_centroids(
    df: DataFrame, feature_cols: list[str], num_segments: int
) -> list[list[float]]:
    spark = df.sparkSession
    with temporary_folder(spark) as scratch:
        weighted_df = stage(
            df.groupBy(feature_cols).count().sortWithinPartitions(feature_cols), scratch
        )
        if weighted_df.isEmpty():
            return [[0.0] * len(feature_cols)]
        vectors_df = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(weighted_df)

        def fit(seed: int) -> KMeansModel:
            k_means = KMeans(
                k=num_segments, weightCol="count", solver="row", maxIter=50, tol=0.01
            )
            return k_means.setSeed(seed).fit(vectors_df)

        models = map_concurrently(spark, fit, range(NUM_INITIALIZATIONS))
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        return _refine_centroids(
            weighted_df, feature_cols, [c.tolist() for c in best_model.clusterCenters()]
        )


def _refine_centroids(
    df: DataFrame, feature_cols: list[str], centroids: list[list[float]]
) -> list[list[float]]:
    """Run further k-means iterations until the cost converges.

    Spark tests convergence by centroid movement, which stops too early when points are close.
    """
    weight, cost = F.col("count"), float("inf")
    means = F.array(
        *(F.sum(F.col(name) * weight) / F.sum(weight) for name in feature_cols)
    )
    while True:
        cluster_stats = (
            df.withColumn("nearest", _nearest_centroid(feature_cols, centroids))
            .groupBy("nearest.segment")
            .agg(
                means.alias("mean"),
                F.sum(F.col("nearest.distance") * weight).alias("cost"),
            )
            .collect()
        )
        centroids = sorted(cluster.mean for cluster in cluster_stats)
        previous_cost = cost
        cost = sum(cluster.cost for cluster in cluster_stats)
        if cost >= previous_cost * (1 - CONVERGENCE_TOLERANCE):
            return centroids
