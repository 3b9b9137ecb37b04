"""Probes: diagnostic jobs that each run one pipeline step in isolation on a full table.

A cleaned table combines many small rules. Use a probe to see the effect of a single rule on real
data when debugging an unexpected value or before changing the rule.
"""
