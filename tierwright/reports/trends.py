"""Time series reports. Sales are aggregated by day or month before any window function runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwright.functions.dates import WEEKDAY_NAMES, calendar_fields, month_index
from tierwright.functions.money import sum_counts, sum_money, safe_divide
from tierwright.operators.series import fill_missing_days
from tierwright.reports.measures import (
    customer_count,
    order_count,
    order_month,
    revenue,
    units,
)


def monthly_trend(dated_sales: DataFrame) -> DataFrame:
    """Compute monthly orders, buyers and revenue, with year-to-date revenue and growth.

    Month-over-month and year-over-year growth are null when the comparison month has no revenue.
    """
    month = month_index(F.col("order_month"))
    ytd_window = Window.partitionBy(F.year("order_month")).orderBy(month)

    def growth_rate(lag_months: int) -> Column:
        baseline = F.max("revenue").over(
            Window.orderBy(month).rangeBetween(-lag_months, -lag_months)
        )
        return safe_divide(F.col("revenue") - baseline, baseline)

    return (
        dated_sales.groupBy(order_month())
        .agg(order_count(), customer_count(), units(), revenue())
        .select(
            "*",
            F.sum("revenue").over(ytd_window).alias("ytd_revenue"),
            growth_rate(1).alias("month_growth"),
            growth_rate(12).alias("year_growth"),
        )
    )


def category_moving_averages(dated_sales: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue per category, with 7- and 28-day moving averages."""
    daily_revenue = dated_sales.groupBy("cat", "order_date").agg(revenue())
    category_window = Window.partitionBy("cat").orderBy("order_date")

    def moving_average(days: int) -> Column:
        frame = category_window.rowsBetween(1 - days, Window.currentRow)
        return safe_divide(F.sum("revenue").over(frame), F.count("*").over(frame))

    averages = {f"avg_{days}_days": moving_average(days) for days in (7, 28)}
    return fill_missing_days(daily_revenue, "order_date", ["cat"]).withColumns(averages)


def weekday_pivot(dated_sales: DataFrame) -> DataFrame:
    """Pivot each product line's quarterly revenue into one column per day of the week."""
    weekday = F.dayofweek("order_date")
    weekday_totals = [
        sum_money(F.when(weekday == number, F.col("revenue"))).alias(name.lower())
        for number, name in enumerate(WEEKDAY_NAMES, start=1)
    ]
    year = F.year("order_date").alias("year")
    quarter = F.quarter("order_date").alias("quarter")
    return (
        dated_sales.groupBy("order_date", "prd_line")
        .agg(revenue())
        .groupBy(year, quarter, "prd_line")
        .agg(*weekday_totals, sum_money("revenue").alias("revenue"))
    )


def shipping_times(dated_sales: DataFrame) -> DataFrame:
    """Summarise shipped lines, late lines and days to ship by country and order month.

    The median and 90th percentile are exact, computed from a histogram of days to ship.
    """
    group_cols = ["country", "order_month"]
    days_to_ship = F.datediff("ship_date", "order_date")
    days = F.col("days")
    shipped_lines = F.when(F.isnotnull("days"), F.col("lines"))
    group_window = Window.partitionBy(group_cols)

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("all_shipped") * percent, days)
        )

    return (
        dated_sales.groupBy(
            "country",
            order_month(),
            F.when(days_to_ship >= 0, days_to_ship).alias("days"),
        )
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.expr("ship_date > due_date")).alias("late"),
        )
        .withColumn("so_far", F.sum(shipped_lines).over(group_window.orderBy(days)))
        .withColumn("all_shipped", F.sum(shipped_lines).over(group_window))
        .groupBy(group_cols)
        .agg(
            F.sum("lines").alias("line_count"),
            sum_counts(shipped_lines).alias("shipped_lines"),
            sum_counts(F.when(days.isNotNull(), F.col("late"))).alias("late_lines"),
            safe_divide(F.sum(days * shipped_lines), F.sum(shipped_lines)).alias(
                "avg_days"
            ),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
    )


def gapless_calendar(sales: DataFrame) -> DataFrame:
    """Build a date spine covering Silver sales, with daily ordered, shipped and due line counts."""
    date_roles = {
        "sls_order_dt": "ordered_lines",
        "sls_ship_dt": "shipped_lines",
        "sls_due_dt": "due_lines",
    }
    daily_counts = (
        sales.unpivot([], list(date_roles), "role", "full_date")
        .dropna()
        .groupBy("full_date")
        .agg(
            *(
                F.count_if(F.col("role") == role).alias(name)
                for role, name in date_roles.items()
            )
        )
    )
    fields = calendar_fields("full_date")
    date_spine = fill_missing_days(daily_counts, "full_date").withColumns(fields)
    return date_spine.select("full_date", *fields, *date_roles.values())


def open_backlog(sales: DataFrame) -> DataFrame:
    """Compute unshipped and overdue Silver sales at the end of each day that has an order.

    To avoid a range join between lines and the days they are open, each line emits delta events
    when it enters and leaves the backlog. A running total of the deltas gives the daily backlog.
    """
    order_date = F.col("sls_order_dt")
    ship_date = F.col("sls_ship_dt")
    overdue_date = F.when(
        F.isnotnull("sls_due_dt"), F.greatest(order_date, F.date_add("sls_due_dt", 1))
    )
    measures = ["open_lines", "open_sales", "overdue_lines"]

    def flag_unshipped(day: Column) -> Column:
        return F.when(
            day.isNotNull() & (ship_date.isNull() | (ship_date > day)), 1
        ).otherwise(0)

    def build_event(
        day: Column,
        open_delta: Column,
        overdue_delta: Column,
        is_trading_day: bool = False,
    ) -> Column:
        return F.struct(
            day.alias("full_date"),
            F.lit(is_trading_day).alias("trading"),
            (open_delta * F.col("lines")).alias("open_lines"),
            (open_delta * F.col("revenue")).alias("open_sales"),
            (overdue_delta * F.col("lines")).alias("overdue_lines"),
        )

    open_delta = flag_unshipped(order_date)
    overdue_delta = flag_unshipped(overdue_date)
    no_change = F.lit(0)
    events = F.array(
        build_event(order_date, open_delta, no_change, is_trading_day=True),
        build_event(overdue_date, no_change, overdue_delta),
        build_event(ship_date, -open_delta, -overdue_delta),
    )
    cumulative_window = Window.orderBy("full_date")
    return (
        sales.filter(order_date.isNotNull())
        .groupBy(order_date, ship_date, "sls_due_dt")
        .agg(F.count("*").alias("lines"), revenue())
        .select(F.inline(events))
        .filter(F.isnotnull("full_date"))
        .groupBy("full_date")
        .agg(
            F.max("trading").alias("trading"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .withColumns({name: F.sum(name).over(cumulative_window) for name in measures})
        .filter("trading")
        .drop("trading")
    )
