"""Helpers for dates and ``timestamp_ntz`` values. Results do not depend on the session time zone."""

from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_TIMEZONE = "America/New_York"

# Column suffix and time zone for each office that monitors the loads.
OFFICE_TIMEZONES = {
    "utc": "UTC",
    "new_york": BUSINESS_TIMEZONE,
    "kolkata": "Asia/Kolkata",
}


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a timezone-aware UTC datetime. Naive datetimes are assumed to be UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_business_date(dt: datetime) -> date:
    """Return the date of ``dt`` in the business time zone."""
    return as_utc(dt).astimezone(ZoneInfo(BUSINESS_TIMEZONE)).date()


def utc_literal(dt: datetime) -> Column:
    return F.lit(as_utc(dt).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def truncate_to_month(col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(col), "month")


def format_us_date(col: Column | str) -> Column:
    return F.date_format(F.to_date(col), "MM/dd/yyyy")


def format_date_key(col: Column | str) -> Column:
    return F.date_format(F.to_date(col), "yyyyMMdd")


def format_month_label(col: Column | str) -> Column:
    """Format a date as month and year, e.g. ``July 2025``."""
    return F.date_format(F.to_date(col), "MMMM yyyy")


def to_local_time(utc_time: Column | str, timezone: str) -> Column:
    """Convert a UTC timestamp to local time in ``timezone``, accounting for daylight saving time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc_time)


def office_time_columns(utc_time: Column | str, prefix: str) -> dict[str, Column]:
    """Return one local time column per office, named ``<prefix>_<office>``."""
    return {
        f"{prefix}_{office}": to_local_time(utc_time, timezone)
        for office, timezone in OFFICE_TIMEZONES.items()
    }


def run_timestamp_columns(
    run_at: datetime, timezone: str = BUSINESS_TIMEZONE
) -> dict[str, Column]:
    """Return the ``rundate`` and ``runtime`` columns printed on reports."""
    local_time = as_utc(run_at).astimezone(ZoneInfo(timezone))
    return {
        "rundate": F.lit(f"{local_time:%m/%d/%Y}"),
        "runtime": F.lit(f"{local_time:%H:%M:%S}"),
    }
