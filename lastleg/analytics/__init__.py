"""Operational and audit reports built on the source tables and the rating history."""
