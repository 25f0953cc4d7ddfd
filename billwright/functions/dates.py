"""UTC date and time helpers, independent of the session and system time zones."""

from calendar import monthrange
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import Self

from billwright.errors import ConfigurationError


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are rejected because they are ambiguous."""
    if dt.utcoffset() is None:
        raise ConfigurationError(f"the time {dt.isoformat()} needs a time zone")
    return dt.astimezone(UTC)


def timestamp_literal(dt: datetime) -> str:
    """Format a datetime as a SQL timestamp literal in UTC."""
    return f"TIMESTAMP '{to_utc(dt).isoformat()}'"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def format_utc_timestamp(timestamp: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    since_epoch = f"unix_seconds({timestamp}) * INTERVAL 1 SECOND"
    return f"CAST(TIMESTAMP_NTZ '1970-01-01 00:00:00' + {since_epoch} AS STRING)"


def utc_midnight(day: str) -> str:
    """Convert a date to a timestamp at midnight UTC."""
    return f"timestamp_seconds(unix_date({day}) * 86400L)"


def month_key(day: str) -> str:
    """Format a date as ``yyyy-MM``."""
    return f"date_format({day}, 'yyyy-MM')"


def utc_month(timestamp: str) -> str:
    """Format a timestamp as ``yyyy-MM`` in UTC."""
    return month_key(utc_date(timestamp))


def first_day(month: str) -> str:
    """Return the first day of a ``yyyy-MM`` month."""
    return f"CAST({month} AS DATE)"


@dataclass(frozen=True)
class DateWindow:
    """An inclusive range of UTC dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ConfigurationError(
                f"the window starts on {self.start}, after its end {self.end}"
            )

    @classmethod
    def ending(cls, end: date | datetime, days_back: int = 30) -> Self:
        """Return the window from ``days_back`` days before ``end`` through ``end``."""
        end_date = to_utc(end).date() if isinstance(end, datetime) else end
        return cls(end_date - timedelta(days=days_back), end_date)

    @classmethod
    def last_months(cls, num_months: int, as_of: datetime) -> Self:
        """Return a window of ``num_months`` full calendar months ending in the ``as_of`` month."""
        as_of_date = to_utc(as_of).date()
        year, month_index = divmod(
            as_of_date.year * 12 + as_of_date.month - num_months, 12
        )
        _, last_day = monthrange(as_of_date.year, as_of_date.month)
        return cls(date(year, month_index + 1, 1), as_of_date.replace(day=last_day))

    def has_date(self, day: str) -> str:
        """Build a predicate matching dates in the window."""
        return f"{day} BETWEEN DATE '{self.start}' AND DATE '{self.end}'"

    def has_instant(self, timestamp: str) -> str:
        """Build a plain range predicate for timestamps in the window, allowing filter pushdown."""
        start_ts = datetime.combine(self.start, time.min, UTC)
        end_ts = datetime.combine(self.end + timedelta(days=1), time.min, UTC)
        return f"({timestamp} >= {timestamp_literal(start_ts)} AND {timestamp} < {timestamp_literal(end_ts)})"


def in_last_months(month: str, num_months: int, as_of: datetime) -> str:
    """Build a predicate matching ``num_months`` ``yyyy-MM`` keys ending in the ``as_of`` month."""
    window = DateWindow.last_months(num_months, as_of)
    return f"{month} BETWEEN '{window.start:%Y-%m}' AND '{window.end:%Y-%m}'"
