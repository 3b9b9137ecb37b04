"""Validate and parse raw string fields according to their column's data type.

A cast alone is too permissive for ingestion: it accepts ' 7', '2024-1-5' and '2024-01-05 junk'. A
field must fully match its pattern below and then cast, which rules out overflow and invalid dates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"( [0-9]{2}:[0-9]{2}:[0-9]{2})?"

# Required format for each data type. Strings accept any value and need no pattern.
TYPE_PATTERNS = {
    IntegerType(): _INTEGER_PATTERN,
    LongType(): _INTEGER_PATTERN,
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _TIMESTAMP_PATTERN,
}


def is_parseable(text: Column, dtype: DataType) -> Column:
    """Check whether the text is empty or a valid value of `dtype`."""
    return (text == "") | (
        text.rlike(rf"\A{TYPE_PATTERNS[dtype]}\z") & text.try_cast(dtype).isNotNull()
    )


def parse_field(text: Column, dtype: DataType) -> Column:
    """Cast a validated field to `dtype`. Empty fields become null; other strings are unchanged."""
    return F.when(text != "", text).try_cast(dtype)
