"""Reference dates for the shop dataset. Fixed values keep query results reproducible."""

from datetime import date, datetime

# The stored tables are a snapshot of silver at the end of September.
SNAPSHOT_END = datetime(2023, 9, 30, 23, 59, 59)

# The bronze logs cover the six months that follow.
FIRST_DAY = date(2023, 10, 1)
LAST_DAY = date(2024, 3, 31)
LOG_END = datetime(2024, 3, 31, 23, 59, 59)
MONTH_ENDS = (
    date(2023, 10, 31),
    date(2023, 11, 30),
    date(2023, 12, 31),
    date(2024, 1, 31),
    date(2024, 2, 29),
    date(2024, 3, 31),
)

# Start times of the last three nightly silver runs over the logs.
EARLY_RUN = datetime(2024, 3, 30)
MIDDLE_RUN = datetime(2024, 3, 31)
FINAL_RUN = datetime(2024, 4, 1)

# Models are trained on data before the last month and evaluated on that month.
HOLDOUT_START = datetime(2024, 3, 1)

# The CDC batches cover the two weeks after the logs.
DELIVERIES_END = datetime(2024, 4, 14, 23, 59, 59)
DELIVERIES_RUN = datetime(2024, 4, 15)
