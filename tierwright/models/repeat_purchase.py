"""Predict each existing customer's probability of ordering again."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwright.models.logistic import with_probability
from tierwright.sources.scratch import stage

FEATURES = (
    "log_recency",
    "recency_years",
    "log_orders",
    "log_recent_orders",
    "log_tenure",
)


def predict_repeat_purchases(
    sales: DataFrame, cutoff: date, horizon_days: int = 180
) -> DataFrame:
    """Return the repeat-purchase probability and actual outcome for each buyer before `cutoff`.

    The model trains on two earlier snapshots whose labels were fully observed by the cutoff: the
    latest such date, and one from the same season of a prior year.
    """
    seasonal_lag_days = 365 * -(-horizon_days // 365)
    snapshot_dates = {
        cutoff - timedelta(lag_days)
        for lag_days in (0, horizon_days, seasonal_lag_days)
    }
    snapshots = stage(
        _build_feature_snapshots(sales, sorted(snapshot_dates), horizon_days)
    )
    binned_features = [F.round(name, 1).alias(name) for name in FEATURES]
    train_df = snapshots.filter(F.col("as_of") < cutoff).select(
        "bought_again", *binned_features
    )
    scoring_df = snapshots.filter(F.col("as_of") == cutoff)
    return with_probability(scoring_df, train_df, "bought_again", FEATURES).select(
        "sls_cust_id", "past_orders", "recency_days", "bought_again", "probability"
    )


def _build_feature_snapshots(
    sales: DataFrame, snapshot_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features per customer and date, labelled over the next `horizon_days`."""
    age_days = F.datediff("as_of", "sls_order_dt")
    past_age_days = F.when(age_days > 0, age_days)
    return (
        sales.withColumn("as_of", F.explode(F.lit(snapshot_dates)))
        .filter(age_days > -horizon_days)
        .groupBy("as_of", "sls_cust_id", "sls_ord_num")
        .agg(
            F.min(past_age_days).alias("newest"),
            F.max(past_age_days).alias("oldest"),
            F.max(age_days <= 0).alias("again"),
        )
        .groupBy("as_of", "sls_cust_id")
        .agg(
            F.count("newest").alias("past_orders"),
            F.count_if(F.col("newest") <= 365).alias("recent_orders"),
            F.min("newest").alias("recency_days"),
            F.max("oldest").alias("tenure_days"),
            F.max("again").alias("bought_again"),
        )
        .filter(F.col("past_orders") > 0)
        .withColumns(
            {
                "log_recency": F.log1p("recency_days"),
                "recency_years": F.least(F.col("recency_days") / 365, F.lit(3.0)),
                "log_orders": F.log1p("past_orders"),
                "log_recent_orders": F.log1p("recent_orders"),
                "log_tenure": F.log1p("tenure_days"),
            }
        )
    )
