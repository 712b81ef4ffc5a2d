"""Wall-clock arithmetic on `timestamp_ntz` columns, independent of Spark's session time zone."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    date_part,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    sin,
    timestamp_seconds,
    to_date,
    unix_seconds,
)

from tickloom.config import NEW_YORK_SESSION, TradingSession
from tickloom.functions.numeric import ColumnOrName, as_column

_SECONDS_PER_DAY = 24 * 60 * 60


def timestamp_literal(iso_string: str | None) -> Column:
    """Convert an ISO string to a `timestamp_ntz` literal. None gives null, which matches no rows."""
    return lit(iso_string).cast("timestamp_ntz")


def minute_interval(minutes: int) -> Column:
    """Return an interval literal for the given number of minutes."""
    return expr(f"INTERVAL {minutes:d} MINUTES")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole wall-clock seconds since 1970. Integers are far cheaper than calendar fields."""
    return (as_column(timestamp) - timestamp_literal("1970-01-01")).cast("long")


def to_local_time(utc_time: ColumnOrName, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in `time_zone`, accounting for daylight saving.

    `convert_timezone` gives the same result, but reparses both time zone names for every row.
    """
    seconds = epoch_seconds(utc_time)
    offset = (
        unix_seconds(from_utc_timestamp(timestamp_seconds(seconds), time_zone))
        - seconds
    )
    return as_column(utc_time) + offset.cast("interval second")


def start_of_day(day: ColumnOrName) -> Column:
    """Truncate a date or timestamp to midnight."""
    return to_date(day).cast("timestamp_ntz")


def session_open(
    day: ColumnOrName, session: TradingSession = NEW_YORK_SESSION
) -> Column:
    """Return the session open timestamp for the given day."""
    return start_of_day(day) + minute_interval(session.first_minute)


def session_close(
    day: ColumnOrName, session: TradingSession = NEW_YORK_SESSION
) -> Column:
    """Return the session close timestamp for the given day."""
    return start_of_day(day) + minute_interval(session.last_minute)


def minute_of_session(
    local_time: ColumnOrName, session: TradingSession = NEW_YORK_SESSION
) -> Column:
    """Return the number of whole minutes since the most recent session open."""
    return floor(
        pmod(epoch_seconds(local_time) - 60 * session.first_minute, _SECONDS_PER_DAY)
        / 60
    )


def is_session_minute(
    local_time: ColumnOrName, session: TradingSession = NEW_YORK_SESSION
) -> Column:
    """Check whether a timestamp is on a minute boundary between the open and close, inclusive."""
    within_hours = minute_of_session(local_time, session) < session.n_minutes
    return within_hours & (date_part(lit("SECOND"), local_time) == 0)


def to_iso_string(timestamp: ColumnOrName) -> Column:
    """Format a date as `yyyy-MM-dd`, or a whole-second timestamp as `yyyy-MM-dd HH:mm:ss`."""
    return as_column(timestamp).cast("string")


def in_iso_range(
    timestamp: ColumnOrName, start: ColumnOrName, end: ColumnOrName
) -> Column:
    """Check whether `timestamp`, as an ISO string, is in `[start, end)`, both string columns."""
    return (to_iso_string(timestamp) >= as_column(start)) & (
        to_iso_string(timestamp) < as_column(end)
    )


def encode_cyclic(prefix: str, position: Column, period: int) -> dict[str, Column]:
    """Return the cyclical encoding of `position` as `<prefix>_sin` and `<prefix>_cos` columns."""
    angle = 2 * math.pi * (position % period) / period
    return {f"{prefix}_sin": sin(angle), f"{prefix}_cos": cos(angle)}
