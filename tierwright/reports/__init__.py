"""Reports on the star schema. All sums treat nulls as 0 and include negative values."""
