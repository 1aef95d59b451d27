"""Calendar arithmetic in UTC."""

from __future__ import annotations

import calendar
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    datediff,
    lit,
    pmod,
    unix_micros,
)

MICROS_PER_DAY = 86_400_000_000


def add_years(timestamp: datetime, years: int) -> datetime:
    """Add whole calendar years, clamping 29 February to the 28th in non-leap years."""
    year = timestamp.year + years
    last_day = calendar.monthrange(year, timestamp.month)[1]
    return timestamp.replace(year=year, day=min(timestamp.day, last_day))


def format_pg_timestamp(timestamp: datetime) -> str:
    """An instant as PostgreSQL prints it in UTC, such as ``2024-02-29 12:00:00.5+00``."""
    formatted = timestamp.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return formatted.rstrip("0").rstrip(".") + "+00"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(MICROS_PER_DAY))
    epoch_days = call_function("div", midnight_micros, lit(MICROS_PER_DAY))
    return date_from_unix_date(epoch_days.cast("int"))


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_date(timestamp))


def days_until(timestamp: Column | str, end: datetime) -> Column:
    """Count UTC calendar days from ``timestamp`` to ``end``; negative if ``end`` is earlier."""
    return datediff(lit(end.astimezone(timezone.utc).date()), utc_date(timestamp))
