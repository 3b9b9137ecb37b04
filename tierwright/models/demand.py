"""Forecast weekly demand per category as its recent level times a seasonal index from prior years."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwright.functions.money import sum_counts
from tierwright.operators.joins import union_all
from tierwright.sources.scratch import stage

HORIZON_WEEKS = 13
WEEKS_PER_YEAR = 52
# Exponential decay per year, applied to the weight of every past season.
DECAY = 0.8
# Weekly units at which a category's own seasonality and the pooled seasonality have equal weight.
POOLED_UNITS = 5000


def category_forecast(dated_sales: DataFrame, cutoff: date) -> DataFrame:
    """Return 13 weeks of forecast and actual units per category sold before `cutoff`, a Monday."""
    if cutoff.weekday() != 0:
        raise ValueError(f"weeks start on Monday, and {cutoff} is not one")
    week = (
        F.floor(F.datediff("order_date", F.lit(cutoff)) / 7).cast("int").alias("week")
    )
    counts = dated_sales.groupBy("cat", week, "sls_quantity").count()
    counts = stage(counts.filter(F.col("week") < HORIZON_WEEKS))
    actuals = counts.filter("week >= 0").selectExpr(
        "cat", "week", "sls_quantity * count AS sold"
    )
    return (
        union_all([_forecast(counts.filter("week < 0")), actuals])
        .groupBy(
            "cat", F.date_add(F.lit(cutoff), F.col("week") * 7).alias("week_start")
        )
        .agg(
            sum_counts("sold").alias("actual_units"),
            F.max("forecast").alias("forecast_units"),
        )
        .filter(F.isnotnull("forecast_units"))
    )


def _robust_weekly_units(history: DataFrame) -> DataFrame:
    """Estimate weekly `units` per category so that mistyped quantities do not distort seasonality.

    The weekly line count times the harmonic mean of the quantities is robust to large outliers. It
    underestimates the true units, so it is scaled by the category's median actual-to-estimate ratio.
    """
    line_count = F.col("count").cast("double")
    quantity = F.col("sls_quantity")
    bias_correction = F.median(F.col("sold") / F.col("steady")).over(
        Window.partitionBy("cat")
    )
    return (
        history.filter(quantity > 0)
        .groupBy("cat", "week")
        .agg(
            F.sum(line_count * quantity).alias("sold"),
            (F.sum(line_count) ** 2 / F.sum(line_count / quantity)).alias("steady"),
        )
        .select("cat", "week", (F.col("steady") * bias_correction).alias("units"))
    )


def _forecast(history: DataFrame) -> DataFrame:
    """Forecast units from line counts per category, week and quantity.

    Window functions run only over weekly aggregates.
    """
    # Express each week as `years_back` years before the week at offset `ahead` from the cutoff.
    # Negative offsets precede the cutoff.
    years_back = F.floor((HORIZON_WEEKS - 1 - F.col("week")) / WEEKS_PER_YEAR)
    observed_weeks = F.size(
        F.collect_set("week").over(Window.partitionBy("years_back"))
    )
    weekly_units = (
        _robust_weekly_units(history)
        .withColumn("years_back", years_back)
        .withColumn(
            "ahead", (F.col("week") + F.col("years_back") * WEEKS_PER_YEAR).cast("int")
        )
        .filter(F.col("ahead") >= -HORIZON_WEEKS)
        .withColumn("units", F.col("units") * F.pow(F.lit(DECAY), "years_back"))
        .withColumn("whole_season", observed_weeks == 2 * HORIZON_WEEKS)
    )
    forecast_grid = (
        history.select("cat")
        .distinct()
        .withColumn("ahead", F.explode(F.lit([*range(HORIZON_WEEKS)])))
    )

    category_window = Window.partitionBy("cat")
    week_window = Window.partitionBy("ahead")
    is_baseline = F.col("ahead") < 0
    pooled_index = F.try_divide(
        F.sum("then").over(week_window), F.sum("level_then").over(week_window)
    )
    seasonal_index = (
        F.col("then") + POOLED_UNITS * F.coalesce(pooled_index, F.lit(1.0))
    ) / (F.col("level_then") + POOLED_UNITS)
    return (
        union_all([weekly_units, forecast_grid])
        .groupBy("cat", "ahead")
        .agg(
            sum_counts(F.when(F.col("years_back") == 0, F.col("units"))).alias("now"),
            sum_counts(F.when(F.col("whole_season"), F.col("units"))).alias("then"),
        )
        .withColumn("level_now", F.sum("now").over(category_window) / HORIZON_WEEKS)
        .withColumn(
            "level_then",
            F.sum(is_baseline.cast("int") * F.col("then")).over(category_window)
            / HORIZON_WEEKS,
        )
        .filter(~is_baseline)
        .select("cat", "ahead", F.col("level_now") * seasonal_index)
        .toDF("cat", "week", "forecast")
    )
