"""Default job parameters.

Jobs take their dates as arguments instead of reading the system clock, so any past run is reproducible.
"""

from datetime import date, datetime

# Default run timestamp, in UTC.
RUN_AT = datetime(2025, 7, 15, 12, 0)
AS_OF = RUN_AT.date()

# The previous monthly run, reinsurance quarter end and year start, relative to RUN_AT.
PREVIOUS_RUN = date(2025, 6, 10)
QUARTER_END = date(2025, 3, 31)
YEAR_START = date(2025, 1, 1)

# Default client for the per-client listings.
CLIENT = "ALDER"

# Policy records have no company or line of business, so reports book them under these codes.
HOUSE_COMPANY = "40"
HOUSE_LINE = "PA"


def default_run_time(as_of: date) -> datetime:
    """Return the run timestamp to print on a report for ``as_of`` when the caller does not provide one."""
    return datetime.combine(as_of, RUN_AT.time())
