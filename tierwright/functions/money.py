"""Repair rules for sales amounts and prices, and exact aggregations.

Amount and price are repaired independently from the raw values, so a repaired line is not
guaranteed to satisfy amount = quantity * price.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)


def line_value(quantity: Column, price: Column) -> Column:
    """Multiply quantity by an integer price as longs, so 32-bit inputs cannot overflow."""
    return quantity.cast("long") * price.cast("long")


def expected_amount(quantity: Column, price: Column) -> Column:
    """Return quantity * abs(price), treating a negative price as a sign error."""
    return line_value(quantity, F.abs(price.cast("long")))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating toward zero. Return null if the divisor is zero."""
    return F.call_function(
        "div", dividend.cast("long"), F.nullif(divisor, F.lit(0)).cast("long")
    )


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return quantity * abs(price) if both are non-null, otherwise the amount if it is positive.

    An amount that overflows the money type becomes null rather than failing the load.
    """
    return F.coalesce(
        expected_amount(quantity, price), F.when(amount > 0, amount)
    ).try_cast(MONEY)


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return the price if it is positive, otherwise amount / quantity truncated to an integer."""
    return (
        F.when(price > 0, price).otherwise(integer_divide(amount, quantity)).cast(MONEY)
    )


def sum_money(amount: Column | str) -> Column:
    """Sum amounts as exact decimals, ignoring nulls. Return 0 for an empty or all-null group."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(amount.cast(MONEY_TOTAL)), F.lit(0).cast(MONEY_TOTAL))


def sum_counts(count: Column | str) -> Column:
    """Sum integers, ignoring nulls. Return 0 for an empty or all-null group."""
    return F.coalesce(F.sum(count), F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
