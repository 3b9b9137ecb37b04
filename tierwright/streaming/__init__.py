"""Incremental updates to the medallion layers with Structured Streaming.

Late data is always accepted, so there is no watermark to bound a state store. The persisted tables
hold the state instead: each micro-batch is merged into them exactly once, by the same code that
merges a batch delivery.
"""
