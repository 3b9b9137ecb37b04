"""Map source system codes to standardized reporting labels."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwright.functions.text import ascii_upper

UNKNOWN = "n/a"

# Mappings from uppercase source system codes to labels.
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {
    "DE": "Germany",
    "US": "United States",
    "USA": "United States",
    "": UNKNOWN,
}


def lookup_label(code: Column, labels: Mapping[str, str]) -> Column:
    """Look up a code's label, ignoring case and surrounding spaces. Return null if unmapped."""
    label_map = F.expr(f"map{tuple(chain.from_iterable(labels.items()))}")
    return F.try_element_at(label_map, ascii_upper(F.trim(code)))


def crm_gender(code: Column) -> Column:
    """Map a single-letter CRM gender code to its label. Anything else, even 'Male', is unknown."""
    return F.coalesce(lookup_label(code, CRM_GENDERS), F.lit(UNKNOWN))


def erp_gender(code: Column) -> Column:
    """Map an ERP gender code, either a single letter or the full word, to its label."""
    return F.coalesce(lookup_label(code, ERP_GENDERS), F.lit(UNKNOWN))


def product_line(code: Column) -> Column:
    """Map a single-letter product line code to its name."""
    return F.coalesce(lookup_label(code, PRODUCT_LINES), F.lit(UNKNOWN))


def country_name(text: Column) -> Column:
    """Map known country codes to full names. Other names are only trimmed."""
    return F.coalesce(lookup_label(text, COUNTRIES), F.trim(text), F.lit(UNKNOWN))


def resolved_gender_sql(crm_col: str, erp_col: str) -> str:
    """Return SQL that selects the CRM gender if known, falling back to the ERP gender."""
    return f"coalesce(nullif({crm_col}, '{UNKNOWN}'), {erp_col}, '{UNKNOWN}')"


def resolved_gender(crm_col: str, erp_col: str) -> Column:
    """Resolve the reported gender from the standardized CRM and ERP gender columns."""
    return F.expr(resolved_gender_sql(crm_col, erp_col))
