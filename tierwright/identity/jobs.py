"""Identity resolution jobs that find customer numbers belonging to the same person."""

from pyspark.sql import DataFrame, SparkSession

from tierwright.feeds import CUSTOMERS, DEMOGRAPHICS, LOCATIONS
from tierwright.identity import golden, links
from tierwright.workspace import TODAY, read_raw, read_star_schema


def match_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer numbers with the same birth date and country and similar names."""
    return links.find_likely_duplicates(read_star_schema(spark, data_dir).dim_customer)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customer numbers that share CRM IDs, directly or transitively."""
    return links.cluster_by_shared_ids(read_raw(spark, data_dir, CUSTOMERS))


def resolve_golden_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge CRM and ERP rows into one record per person, tolerating malformed keys and typos."""
    return _resolve_customers(spark, data_dir).people


def golden_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer account to its golden record, with the match probability."""
    return _resolve_customers(spark, data_dir).accounts


def _resolve_customers(spark: SparkSession, data_dir: str) -> golden.ResolutionResult:
    tables = (
        read_raw(spark, data_dir, feed) for feed in (CUSTOMERS, DEMOGRAPHICS, LOCATIONS)
    )
    return golden.resolve_customers(*tables, TODAY)
