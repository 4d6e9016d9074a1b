"""Event time parsing for a payment's date and time strings.

Times are UTC regardless of the session time zone. An invalid date or time yields null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_from_unix_date,
    expr,
    floor,
    substring_index,
    timestamp_seconds,
    trunc,
    when,
)

SECONDS_PER_DAY = 86_400

# yyyy-M-d and H:m:s; zero padding and fractional seconds are optional.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_TIME_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9](?:\.[0-9]+)?\z"


def is_time_of_day(time_col: str = "txn_time") -> Column:
    return col(time_col).rlike(_TIME_PATTERN)


def event_epoch(date_col: str = "txn_date", time_col: str = "txn_time") -> Column:
    """Return the event time in Unix epoch seconds, truncating fractional seconds."""
    timestamp_ntz = concat_ws(
        " ", date_col, substring_index(time_col, ".", 1)
    ).try_cast("timestamp_ntz")
    seconds = (timestamp_ntz - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("long")
    return when(col(date_col).rlike(_DATE_PATTERN) & is_time_of_day(time_col), seconds)


def event_timestamp(date_col: str = "txn_date", time_col: str = "txn_time") -> Column:
    """Parse the event timestamp strictly: a time with fractional seconds yields null."""
    return when(
        ~col(time_col).contains("."), timestamp_seconds(event_epoch(date_col, time_col))
    )


def utc_day(epoch: Column) -> Column:
    """Convert Unix epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch / SECONDS_PER_DAY).cast("int"))


def utc_month(epoch: Column) -> Column:
    """Convert Unix epoch seconds to the first day of the UTC month."""
    return trunc(utc_day(epoch), "month")
