"""Column expressions for parsing, formatting and truncating timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    date_sub,
    left,
    length,
    lit,
    pmod,
    replace,
    substr,
    substring,
    timestamp_add,
    timestamp_micros,
    to_timestamp_ntz,
    try_to_timestamp,
    unix_micros,
    weekday,
    when,
)

_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_TIMESTAMP_PATTERN = (
    "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"(?:[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5][0-9](?:\.[0-9]{{1,6}})?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
)
_MIDNIGHT_TEMPLATE = "0000-00-00T00:00:00"
_OFFSET_CHARS = len("+07:00")
_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def parse_instant(text: Column) -> Column:
    """Parse 'YYYY-MM-DD[Thh:mm[:ss[.ffffff]][Z|±hh:mm]]' as a timestamp; null for other formats or invalid dates.

    A space may replace the 'T'. The time defaults to midnight and the offset defaults to UTC.
    """
    offset = substring(text, -_OFFSET_CHARS, _OFFSET_CHARS)
    has_offset = offset.like("+__:__") | offset.like("-__:__")
    sign = substring(offset, 1, 1)
    offset_mins = substring(offset, 1, 3).cast("long") * 60 + concat(
        sign, substring(offset, 5, 2)
    ).cast("long")
    adjusted_micros = (
        _to_utc_micros(left(text, length(text) - _OFFSET_CHARS))
        - offset_mins * _MICROS_PER_MINUTE
    )
    micros = when(has_offset, adjusted_micros).otherwise(
        _to_utc_micros(replace(text, lit("Z")))
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), timestamp_micros(micros))


def _to_utc_micros(local_datetime: Column) -> Column:
    padding = substr(lit(_MIDNIGHT_TEMPLATE), length(local_datetime) + 1)
    return unix_micros(try_to_timestamp(concat(local_datetime, padding, lit("Z"))))


def format_instant(instant: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC that round-trips through `parse_instant`."""
    utc_datetime = timestamp_add(
        "MICROSECOND", unix_micros(instant), to_timestamp_ntz(lit("1970-01-01"))
    )
    return concat(
        replace(utc_datetime.cast("string"), lit(" "), lit("T")), lit("+00:00")
    )


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(_MICROS_PER_HOUR)))


def utc_week_start(instant: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    micros = unix_micros(instant)
    epoch_days = call_function(
        "div", micros - pmod(micros, lit(MICROS_PER_DAY)), lit(MICROS_PER_DAY)
    )
    utc_date = date_from_unix_date(epoch_days.cast("int"))
    return date_sub(utc_date, weekday(utc_date))
