"""Courier performance ratings and related analytics on Apache Spark."""

from lastleg.periods import Period
from lastleg.rules import DEFAULT_RULES, Rules
from lastleg.session import build_session
from lastleg.sources.tables import Tables

__all__ = ["DEFAULT_RULES", "Period", "Rules", "Tables", "build_session"]
