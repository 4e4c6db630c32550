"""Structured Streaming implementations of the rating jobs.

Events can arrive weeks late and must still be counted, so watermarks cannot be used to evict state.
Instead of an unbounded state store, these jobs keep state in date-partitioned tables, where each
micro-batch touches only the partitions it has rows for.
"""
