"""Date expressions that are independent of the session time zone and locale."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwright.functions.text import printed_length

# English calendar names, ordered by month and weekday number.
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
WEEKDAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def day_literal(day: date | None) -> Column:
    """Return a date literal, passed as a string to avoid JVM time zone and legacy calendar shifts."""
    return F.expr(f"DATE '{day}'" if day else "CAST(NULL AS DATE)")


def date_from_int(number: Column) -> Column:
    """Parse an integer as yyyyMMdd. Return null unless it is a valid eight-digit date.

    The expression avoids string conversion and is kept small: Spark inlines it into every filter on
    a cleaned date, and the JVM does not JIT-compile generated code that grows too large.
    """
    year = F.when(number.between(10_000_000, 99_999_999), number) / 10_000
    date_parts = year.cast("int"), (number / 100).cast("int") % 100, number % 100
    midnight = [F.lit(0)] * 3
    return F.try_make_timestamp_ntz(*date_parts, *midnight).cast("date")


def is_impossible_date(number: Column) -> Column:
    """Check whether an integer has yyyyMMdd length but is not a valid date, such as 20240230."""
    return date_from_int(number).isNull() & (printed_length(number) == 8)


def null_if_future(day: Column, as_of_date: date) -> Column:
    """Return the date, or null if it is after `as_of_date`."""
    return F.when(day <= F.lit(as_of_date), day)


def age_in_years(birthdate: Column, as_of_date: date) -> Column:
    """Return the age in completed years on `as_of_date`."""
    birth_month_day = F.month(birthdate) * 100 + F.dayofmonth(birthdate)
    is_before_birthday = birth_month_day > as_of_date.month * 100 + as_of_date.day
    return as_of_date.year - F.year(birthdate) - is_before_birthday.cast("int")


def month_index(day: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def calendar_sql(day: str) -> dict[str, str]:
    """Return SQL for each date dimension attribute, derived from the column named by `day`."""
    return {
        "date_key": f"year({day}) * 10000 + month({day}) * 100 + day({day})",
        "year": f"year({day})",
        "quarter": f"quarter({day})",
        "month": f"month({day})",
        "month_name": _name_lookup_sql(f"month({day})", MONTH_NAMES),
        "day": f"day({day})",
        "weekday_number": f"dayofweek({day})",
        "weekday_name": _name_lookup_sql(f"dayofweek({day})", WEEKDAY_NAMES),
    }


def calendar_fields(day: str) -> dict[str, Column]:
    """Return the date dimension attributes as a mapping for `DataFrame.withColumns`."""
    return {name: F.expr(sql) for name, sql in calendar_sql(day).items()}


def _name_lookup_sql(number: str, names: Sequence[str]) -> str:
    return f"elt({number}, {', '.join(map(repr, names))})"
