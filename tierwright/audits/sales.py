"""Sales line audits: date quality, repairs and raw-to-fact reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwright.feeds import SALES
from tierwright.functions.dates import date_from_int
from tierwright.functions.money import MONEY, sum_counts, sum_money
from tierwright.functions.text import printed_length
from tierwright.operators.joins import lookup_join
from tierwright.operators.ordering import distributed_window
from tierwright.plans import silver


def summarize_date_quality(raw_df: DataFrame) -> DataFrame:
    """Return the count and range of raw values per date column and validation state."""
    parsed_dates = {
        f"{column}_day": date_from_int(F.col(column)) for column in silver.SALES_DATES
    }

    def classify_date(column: str) -> Column:
        raw_value = F.col(column)
        parsed_date = F.col(f"{column}_day")
        state = (
            F.when(parsed_date < F.col("sls_order_dt_day"), "before_order")
            .when(parsed_date.isNotNull(), "valid")
            .when(raw_value.isNull(), "null")
            .when(raw_value == 0, "zero")
            .when(printed_length(raw_value) != 8, "wrong_length")
            .otherwise("impossible")
        )
        return F.struct(F.lit(column), state, raw_value.alias("raw"))

    date_states = F.array(*map(classify_date, silver.SALES_DATES))
    return (
        raw_df.withColumns(parsed_dates)
        .select(F.inline(date_states).alias("column_name", "state", "raw"))
        .groupBy("column_name", "state")
        .agg(
            F.count("*").alias("row_count"),
            F.min("raw").alias("min_value"),
            F.max("raw").alias("max_value"),
        )
    )


def summarize_repairs(raw_df: DataFrame) -> DataFrame:
    """Summarize repairs and remaining inconsistencies by sign of raw amount, quantity and price."""
    repairs = silver.sales_repairs()
    amount, price = F.col("amount"), F.col("price")
    is_consistent = F.coalesce(amount == F.col("sls_quantity") * price, F.lit(False))
    return (
        raw_df.filter(silver.has_key(SALES))
        .withColumns({"amount": repairs["sls_sales"], "price": repairs["sls_price"]})
        .groupBy(
            _sign("sls_sales").alias("amount_state"),
            _sign("sls_quantity").alias("quantity_state"),
            _sign("sls_price").alias("price_state"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.equal_null(amount, "sls_sales")).alias("amounts_changed"),
            F.count_if(~F.equal_null(price, "sls_price")).alias("prices_changed"),
            sum_money("sls_sales").alias("raw_sales"),
            sum_money(amount).alias("clean_sales"),
            F.count_if(~is_consistent).alias("still_inconsistent"),
        )
    )


def find_inconsistent_orders(sales_df: DataFrame) -> DataFrame:
    """Return orders with multiple customers or dates, or a mix of dated and undated lines.

    A cheap min/max comparison finds these orders, so exact distinct counts run only on their lines.
    """
    inconsistent_df = (
        sales_df.groupBy("sls_ord_num")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.isnull("sls_order_dt")).alias("undated_lines"),
            sum_money("sls_sales").alias("order_sales"),
            (F.min("sls_cust_id") != F.max("sls_cust_id")).alias("mixed_customers"),
            (F.min("sls_order_dt") != F.max("sls_order_dt")).alias("mixed_dates"),
        )
        .filter(
            "mixed_customers OR mixed_dates OR undated_lines BETWEEN 1 AND line_count - 1"
        )
    )
    lines_df = lookup_join(sales_df, inconsistent_df, "sls_ord_num")
    return lines_df.groupBy("sls_ord_num").agg(
        F.max("line_count").alias("line_count"),
        F.count_distinct("sls_cust_id").alias("customer_count"),
        F.count_distinct("sls_order_dt").alias("date_count"),
        F.max("undated_lines").alias("undated_lines"),
        F.max("order_sales").alias("order_sales"),
    )


def find_price_outliers(sales_df: DataFrame, factor: float = 3) -> DataFrame:
    """Return sales priced above `median * factor` or below `median / factor` for their product.

    The exact median is computed from counts per product and price, so the cost of a hot key scales
    with its distinct prices rather than its rows. Products with many prices span multiple tasks.
    """
    priced_df = sales_df.filter(F.col("sls_price") > 0)
    counts_df = priced_df.groupBy("sls_prd_key", "sls_price").count()
    cumulative_df = distributed_window(
        counts_df, ["sls_price"], {"so_far": F.col("count")}, ["sls_prd_key"]
    )
    totals_df = cumulative_df.groupBy("sls_prd_key").agg(F.sum("count").alias("total"))
    price = F.col("sls_price")
    median = F.col("median_price")
    excess = F.col("excess")
    median_expr = (
        F.min(F.when(excess >= 0, price)) + F.min(F.when(excess > 0, price))
    ) / 2
    medians_df = (
        lookup_join(cumulative_df, totals_df, "sls_prd_key")
        .withColumn("excess", 2 * F.col("so_far") - F.col("total"))
        .groupBy("sls_prd_key")
        .agg(median_expr.cast(MONEY).alias("median_price"))
    )
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup_join(priced_df, medians_df, "sls_prd_key")
        .select(
            "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", price, median
        )
        .withColumn("direction", direction)
        .filter(F.isnotnull("direction"))
    )


def reconcile_sales(
    raw_df: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Reconcile row counts and amounts from Bronze to the fact table in eight steps.

    Scans the sales once. Each distinct cleaned line carries its raw row count and its number of
    dimension matches, so join fan-out is counted without materializing the extra rows.
    """
    lines_df = (
        raw_df.withColumns(
            {"keyed": silver.has_key(SALES), "raw_amount": F.col("sls_sales")}
        )
        .withColumns(silver.sales_repairs())
        .groupBy("keyed", *SALES.columns)
        .agg(F.count("*").alias("copies"), sum_money("raw_amount").alias("raw_amount"))
    )
    by_customer = dim_customer.groupBy(F.col("source_customer_id").alias("sls_cust_id"))
    by_product = dim_product.groupBy(F.col("prd_key").alias("sls_prd_key"))
    lines_df = lookup_join(
        lines_df,
        by_customer.agg(F.count("*").alias("customers")),
        "sls_cust_id",
        "left",
    )
    lines_df = lookup_join(
        lines_df, by_product.agg(F.count("*").alias("products")), "sls_prd_key", "left"
    )
    match_count = F.expr("coalesce(customers * products, 0)").alias("matches")
    summary_df = lines_df.groupBy("keyed", match_count).agg(
        F.sum("copies").alias("raw_rows"),
        sum_money("raw_amount").alias("raw_amount"),
        sum_money(F.expr("copies * sls_sales")).alias("repaired"),
        F.count("*").alias("lines"),
        sum_money("sls_sales").alias("amount"),
    )
    # Each step maps to SQL expressions for (filter condition, row count, amount).
    steps = {
        "bronze": ("true", "raw_rows", "raw_amount"),
        "missing_key": ("NOT keyed", "-raw_rows", "-raw_amount"),
        "repair": ("keyed", "0", "repaired - raw_amount"),
        "duplicate": ("keyed", "lines - raw_rows", "amount - repaired"),
        "silver": ("keyed", "lines", "amount"),
        "orphan": ("keyed AND matches = 0", "-lines", "-amount"),
        "fanout": (
            "keyed AND matches > 1",
            "(matches - 1) * lines",
            "(matches - 1) * amount",
        ),
        "fact": ("keyed", "matches * lines", "matches * amount"),
    }
    step_totals = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(name).alias("step_name"),
            sum_counts(F.when(F.expr(condition), F.expr(count_sql))).alias("row_count"),
            sum_money(F.when(F.expr(condition), F.expr(amount_sql))).alias("amount"),
        )
        for step_no, (name, (condition, count_sql, amount_sql)) in enumerate(
            steps.items(), start=1
        )
    ]
    return summary_df.agg(F.array(*step_totals).alias("steps")).select(
        F.inline("steps")
    )


def _sign(column: str) -> Column:
    value = F.col(column)
    label = (
        F.when(value > 0, "positive")
        .when(value < 0, "negative")
        .when(value == 0, "zero")
    )
    return label.otherwise("null")
