"""Date and timestamp helpers that use UTC regardless of the session time zone."""

import re
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from afterglow.functions.columns import ColumnOrName, to_column
from afterglow.functions.numbers import DAY_MS, HOUR_MS, floor_div

DATE_FORMAT = "yyyy-MM-dd"


def validate_date(text: str) -> str:
    """Return ``text`` if it is a valid yyyy-MM-dd date, otherwise raise ``ValueError``."""
    if not isinstance(text, str) or not re.fullmatch(
        r"\d{4}-\d\d-\d\d", text, re.ASCII
    ):
        raise ValueError(f"a day must be written {DATE_FORMAT}, not {text!r}")
    return date.fromisoformat(text).isoformat()


def subtract_days(day: str, days: int) -> str:
    return (date.fromisoformat(validate_date(day)) - timedelta(days)).isoformat()


def day_millis_range(day: str) -> range:
    """Return the range of epoch milliseconds covered by ``day``."""
    start = (date.fromisoformat(validate_date(day)) - date(1970, 1, 1)).days * DAY_MS
    return range(start, start + DAY_MS)


def first_of_month(day: str) -> str:
    return date.fromisoformat(validate_date(day)).replace(day=1).isoformat()


def today() -> str:
    return datetime.now(UTC).date().isoformat()


def yesterday() -> str:
    return subtract_days(today(), 1)


def millis_to_timestamp(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``, as stored in the tables."""
    return F.timestamp_add("MILLISECOND", millis, _epoch())


def in_utc(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), _epoch())


def as_instant(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a timezone-aware timestamp, in any session time zone."""
    return F.timestamp_seconds((to_column(timestamp) - _epoch()).cast("decimal(20, 6)"))


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def now() -> Column:
    """Return the start time of the current query in UTC."""
    return in_utc(F.current_timestamp())


def timestamp_to_date_str(timestamp: ColumnOrName) -> Column:
    """Format a ``timestamp_ntz`` as a yyyy-MM-dd date string."""
    return to_column(timestamp).cast("date").cast("string")


def millis_to_date_str(millis: ColumnOrName) -> Column:
    return F.date_from_unix_date(floor_div(millis, DAY_MS).try_cast("int")).cast(
        "string"
    )


def millis_to_hour(millis: ColumnOrName) -> Column:
    return (F.pmod(millis, F.lit(DAY_MS)) / HOUR_MS).cast("int")


def is_on_date(millis: ColumnOrName, day: str) -> Column:
    return millis_to_date_str(millis) == validate_date(day)


def format_date(day: ColumnOrName, pattern: ColumnOrName) -> Column:
    """Replace yyyy, MM and dd in ``pattern`` with the parts of ``day``. Other text is unchanged."""
    formatted = to_column(pattern)
    for token in DATE_FORMAT.split("-"):
        digits = F.substring(day, DATE_FORMAT.index(token) + 1, len(token))
        formatted = F.replace(formatted, F.lit(token), digits)
    return formatted
