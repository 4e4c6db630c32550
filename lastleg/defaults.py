"""Default reporting dates for the named queries."""

from datetime import date, datetime

from lastleg.periods import Period

BUSINESS_DATE = date(2024, 1, 30)
# Start of the nightly run for BUSINESS_DATE. Rows recorded at or after this time are late-arriving.
RUN_TIME = datetime(2024, 1, 31, 3)
REPORTING_PERIOD = Period(date(2023, 12, 30), date(2024, 2, 11))
