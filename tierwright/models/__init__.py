"""Machine learning models trained on warehouse data.

Training data is first aggregated or binned in Spark, so iterative fitting scans a table that scales
with feature cardinality rather than row count. Models with a cutoff train only on data before it
and return their predictions alongside the actual outcomes.
"""
