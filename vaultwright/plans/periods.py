"""Default load window boundaries for the built-in queries."""

from datetime import datetime

MONTH_ENDS = (datetime(2024, 4, 1), datetime(2024, 5, 1), datetime(2024, 6, 1))
LOAD_END = MONTH_ENDS[-1]
