"""Data quality audits that report raw data issues and how cleaning and joins handle them."""
