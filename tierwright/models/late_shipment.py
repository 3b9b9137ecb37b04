"""Predict which new orders will ship after their due date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwright.models.logistic import with_probability
from tierwright.sources.scratch import stage


def predict_late_shipments(wide_sales: DataFrame, cutoff: date) -> DataFrame:
    """Return the late-shipment probability and actual outcome of each order on or after `cutoff`.

    The model uses only features known at order time: promised lead time, destination, month,
    categories, line count and maximum quantity.
    """
    orders = stage(_aggregate_orders(wide_sales))
    is_before_cutoff = F.col("order_date") < cutoff
    feature_columns = [
        "slack",
        "log_lines",
        "country",
        "month",
        "quantity",
        "categories",
    ]
    train_df = orders.filter(is_before_cutoff).select("was_late", *feature_columns)
    predictions = with_probability(
        orders.filter(~is_before_cutoff),
        train_df,
        "was_late",
        ["slack", "log_lines"],
        _tags(),
    )
    return predictions.select(
        "order_number",
        "customer_key",
        "order_date",
        "promised_days",
        "was_late",
        "probability",
    )


def _aggregate_orders(wide_sales: DataFrame) -> DataFrame:
    promised_days = F.datediff(F.min("due_date"), F.min("order_date"))
    return (
        wide_sales.dropna(subset=["order_date", "ship_date", "due_date"])
        .groupBy("order_number", "customer_key", "country")
        .agg(
            F.min("order_date").alias("order_date"),
            promised_days.alias("promised_days"),
            F.max(F.col("ship_date") > F.col("due_date")).alias("was_late"),
            (F.rint(F.log(F.count("*")) * 10) / 10).alias("log_lines"),
            F.sort_array(F.collect_set(_tag("category", F.col("cat")))).alias(
                "categories"
            ),
            # Clip outliers so that a mistyped date or quantity cannot distort the fit.
            _clip(promised_days, -1, 30).alias("slack"),
            _clip(F.max("sls_quantity"), 1, 10).alias("quantity"),
        )
        .withColumn("month", F.month("order_date"))
    )


def _tags() -> Column:
    scalar_tags = [
        _tag(name, F.col(name)) for name in ("slack", "country", "month", "quantity")
    ]
    return F.concat(F.array(*scalar_tags), "categories")


def _tag(name: str, value: Column) -> Column:
    return F.concat_ws("=", F.lit(name), value)


def _clip(value: Column, low: int, high: int) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
