"""Domain definitions for fossil occurrences: columns, cleaning rules, star schema and input tables.

The operators are domain-agnostic and take column names and thresholds as arguments.
"""
