"""Readers and writers for source tables, the rating history, CSV files, reports and databases."""
