"""Incremental loads that update tables batch by batch and preserve state a full rebuild would lose.

Every batch has a stable label, such as its delivery date. Labels that are already committed are
skipped, so each step is idempotent and safe to rerun at any time, including after a failure.
"""
