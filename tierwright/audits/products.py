"""Audit the validity periods of CRM product versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwright.operators.joins import lookup_join
from tierwright.operators.ordering import distributed_window
from tierwright.plans import silver


def find_version_issues(raw_df: DataFrame) -> DataFrame:
    """Return raw versions with no start date, a reversed or unclosed period, an overlap or a gap."""
    join_keys = ["full_key", "prd_start_dt"]
    versions_df = silver.product_versions(raw_df)
    starts_df = versions_df.select(join_keys).dropna().distinct()
    next_starts_df = distributed_window(
        starts_df, ["prd_start_dt"], {}, ["full_key"], next_as="next_start"
    )
    days_to_next = F.datediff("next_start", "prd_end_dt")
    issue = (
        F.when(F.isnull("prd_start_dt"), "no_start")
        .when(F.col("prd_end_dt") < F.col("prd_start_dt"), "ends_before_start")
        .when(F.isnull("prd_end_dt") & F.isnotnull("next_start"), "left_open")
        .when(days_to_next <= 0, "overlap")
        .when(days_to_next >= 2, "gap")
    )
    return (
        lookup_join(versions_df, next_starts_df, join_keys, "left")
        .select("full_key", "prd_id", "prd_start_dt", "prd_end_dt", "next_start")
        .withColumn("issue", issue)
        .filter(F.isnotnull("issue"))
    )
