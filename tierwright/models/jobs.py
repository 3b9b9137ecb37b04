"""Predefined jobs that train and apply models on the ingested tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierwright.feeds import SALES
from tierwright.models.demand import category_forecast
from tierwright.models.late_shipment import predict_late_shipments
from tierwright.models.product_lines import predict_product_lines
from tierwright.models.recommendations import recommendations
from tierwright.models.repeat_purchase import predict_repeat_purchases
from tierwright.models.segments import customer_segments
from tierwright.operators.sizing import small_tasks
from tierwright.reports.customers import rfm_metrics
from tierwright.workspace import (
    TODAY,
    read_packed_sales,
    read_raw,
    read_silver,
    read_star_schema,
)

# Sales on or after these dates are held out to evaluate predictions against actual outcomes.
PREDICTION_CUTOFF = date(2024, 4, 1)
FORECAST_CUTOFF = date(2024, 7, 1)


def cluster_customers(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Cluster customers with purchases into five segments by their RFM metrics."""
    return customer_segments(
        rfm_metrics(read_star_schema(spark, data_dir).dated_sales, today)
    )


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = PREDICTION_CUTOFF
) -> DataFrame:
    """Recommend the top ten products that each customer has not yet purchased."""
    with small_tasks(spark, read_raw(spark, data_dir, SALES).count()):
        return recommendations(read_packed_sales(spark, data_dir).distinct(), cutoff)


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, cutoff: date = PREDICTION_CUTOFF
) -> DataFrame:
    """Predict each existing customer's probability of ordering again within 180 days."""
    return predict_repeat_purchases(read_silver(spark, data_dir, SALES), cutoff)


def predict_late_shipment(
    spark: SparkSession, data_dir: str, cutoff: date = PREDICTION_CUTOFF
) -> DataFrame:
    """Predict each new order's probability of shipping after its due date."""
    return predict_late_shipments(read_star_schema(spark, data_dir).wide_sales, cutoff)


def forecast_category_demand(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each category's weekly units for a quarter, alongside the actual units sold."""
    return category_forecast(read_star_schema(spark, data_dir).dated_sales, cutoff)


def infer_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every product's line, to impute missing codes and flag likely mislabelled ones."""
    return predict_product_lines(read_star_schema(spark, data_dir).dim_product)
