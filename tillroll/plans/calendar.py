"""Default business dates and run times for jobs.

Jobs never read the system clock, so runs are reproducible. A scheduler passes its own run time instead.
"""

from datetime import date, datetime, time, timedelta

CLOSING_DAY = date(2026, 9, 30)
NEXT_DAY = CLOSING_DAY + timedelta(1)

MONITORING_START = CLOSING_DAY.replace(
    day=1
)  # Rows logged before this date form the drift baseline

HOURLY_RUNS = tuple(datetime.combine(NEXT_DAY, time(hour)) for hour in range(1, 24))
MORNING_RUN = datetime.combine(NEXT_DAY, time(6))
NIGHTLY_RUN = MORNING_RUN + timedelta(
    1
)  # Runs after the sales files for NEXT_DAY have landed
EVENING_RUN = datetime.combine(CLOSING_DAY, time(23))
WEEKLY_RUN = datetime(2026, 10, 4)
