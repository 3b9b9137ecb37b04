"""Year-over-year revenue bridge: the effects of volume, price, and products gained or lost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwright.functions.money import MONEY_TOTAL, sum_money
from tierwright.reports.measures import revenue, units
from tierwright.sources.scratch import stage


def revenue_bridge(dated_sales: DataFrame) -> DataFrame:
    """Return current and prior revenue by category and year, with the change split into five effects.

    For a product sold in both years, the volume effect is the change in units at the prior year's
    price, and the price effect is the remainder. If units are not positive in either year, the unit
    price is undefined and the whole change is reported as `other_effect`.
    """
    year = F.year("order_date").alias("sold_in")
    yearly_sales = stage(
        dated_sales.groupBy("cat", "product_key", year).agg(revenue(), units())
    )
    measures = F.struct("revenue", "units")
    is_current_year = F.col("sold_in") == F.col("order_year")
    products = (
        yearly_sales.withColumn(
            "order_year", F.explode(F.array("sold_in", F.col("sold_in") + 1))
        )
        .filter(F.col("order_year") <= yearly_sales.select(F.max("sold_in")).scalar())
        .groupBy("cat", "order_year", "product_key")
        .agg(
            F.max(F.when(is_current_year, measures)).alias("now"),
            F.max(F.when(~is_current_year, measures)).alias("was"),
        )
    )
    revenue_change = F.zeroifnull("now.revenue") - F.zeroifnull("was.revenue")
    current_units = F.col("now.units")
    previous_units = F.col("was.units")
    has_unit_price = (current_units > 0) & (previous_units > 0)
    volume_effect = _prorate(
        F.col("was.revenue"), current_units - previous_units, previous_units
    )
    effects = {
        "previous_revenue": F.col("was.revenue"),
        "revenue": F.col("now.revenue"),
        "volume_effect": F.when(has_unit_price, volume_effect),
        "price_effect": F.when(has_unit_price, revenue_change - volume_effect),
        "gained_effect": F.when(F.isnull("was"), revenue_change),
        "lost_effect": F.when(F.isnull("now"), revenue_change),
        "other_effect": F.when(
            F.isnotnull("was") & F.isnotnull("now") & ~has_unit_price, revenue_change
        ),
    }
    totals = [sum_money(amount).alias(name) for name, amount in effects.items()]
    return products.groupBy("cat", "order_year").agg(*totals)


def _prorate(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Return `amount * numerator / denominator`, rounded once to the cent, half away from zero."""
    scaled_cents = (amount * 100).cast("decimal(38,0)") * numerator
    dividend = 2 * F.abs(scaled_cents) + denominator
    rounded = F.try_divide(
        dividend - F.try_mod(dividend, 2 * denominator), 200 * denominator
    )
    return F.when(scaled_cents < 0, -rounded).otherwise(rounded).cast(MONEY_TOTAL)
