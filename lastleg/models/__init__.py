"""Estimation, prediction and clustering models fitted on Spark."""
