"""Normalization of CRM and ERP join keys.

The source systems ignore trailing spaces when comparing keys and Spark does not, so every function
trims them. Leading spaces and case are significant.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwright.functions.text import has_prefix

# A full product key is the category, one separator and the product: SH-DT-DV-00000616-XS.
CATEGORY_WIDTH = 5
# Prefix that the ERP's demographic system adds to customer numbers.
DEMOGRAPHIC_PREFIX = "NAS"


def category_id(full_key: Column) -> Column:
    """Extract the category ID from a full product key, in ERP format (e.g. SH_DT)."""
    return F.rtrim(F.translate(F.substring(full_key, 1, CATEGORY_WIDTH), "-", "_"))


def short_product_key(full_key: Column) -> Column:
    """Extract the product key used by sales lines. Empty if the full key has no product part."""
    return F.rtrim(F.substr(full_key, F.lit(CATEGORY_WIDTH + 2)))


def without_separators(key: Column, separator: str = "-") -> Column:
    """Remove every separator from the key."""
    return F.rtrim(F.replace(key, F.lit(separator), F.lit("")))


def without_prefix(key: Column, prefix: str = DEMOGRAPHIC_PREFIX) -> Column:
    """Remove one leading `prefix` from the key, ignoring case."""
    remainder = F.substr(key, F.lit(len(prefix) + 1))
    return F.rtrim(F.when(has_prefix(key, prefix), remainder).otherwise(key))


def folded_key(key: Column) -> Column:
    """Normalize a key to uppercase letters and digits. Return null if it has none.

    This is more lenient than Silver's matching, and is used to find key variants that Silver
    treats as distinct.
    """
    return F.nullif(F.regexp_replace(F.upper(key), r"[^\p{L}\p{N}]+", ""), F.lit(""))


def folded_customer_key(key: Column) -> Column:
    """Normalize a customer number from any source with `folded_key` and strip its prefixes."""
    return F.nullif(
        F.regexp_replace(folded_key(key), f"^({DEMOGRAPHIC_PREFIX})++", ""), F.lit("")
    )
