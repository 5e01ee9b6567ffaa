"""Default months used by the queries."""

from datetime import date

WITHDRAWN_MONTH = date(2025, 12, 1)
CLOSED_MONTH = date(2026, 1, 1)
REPORT_MONTH = date(2026, 2, 1)
NEXT_MONTH = date(2026, 3, 1)
