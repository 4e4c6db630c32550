"""Standalone queries for each step of the rating calculation.

Use these to trace the effect of each rule when a rider disputes a rating. They reuse the same
transformations as the jobs and define no business rules of their own.
"""
