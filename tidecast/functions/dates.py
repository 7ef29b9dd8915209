"""Timestamp parsing and truncation. Results are timezone-naive and ignore the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    hour,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_replace,
    trim,
    when,
    zeroifnull,
)

from tidecast.functions.columns import as_column

_YEAR = r"(?!0000)[0-9]{4}"
_ISO = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}(?:[ T][0-9]{{2}}:[0-9]{{2}}:[0-5][0-9])?\z"
_YEAR_LAST = rf"\A([0-9]{{1,2}})[-/. ]([0-9]{{1,2}})[-/. ]({_YEAR}|[0-9]{{2}})\z"
_SHORT_YEAR_FIRST = r"\A(?=[0-9]{2}-)"
_YEAR_FIRST = rf"\A({_YEAR})[-/.]([0-9]{{1,2}})[-/.]([0-9]{{1,2}})\z"
_TIME_OF_DAY = (
    r"[ T]([0-9]{1,2}:[0-9]{2}(?::[0-5][0-9](?:\.[0-9]+)?)?)"
    r" ?(?:Z|UTC|([+-])([01][0-9]):?([0-5][0-9])?)?\z"
)


def parse_any_date(text: Column | str, day_first: bool = True) -> Column:
    """Parse the ``parse_date`` formats plus ``2021/4/3``, with an optional time after any date.

    The time may include fractional seconds and a UTC offset. Times with an offset convert to UTC.
    """
    text = trim(text)
    day = regexp_replace(text, _TIME_OF_DAY, "")
    year_first = regexp_replace(day, _YEAR_FIRST, "$1-$2-$3").try_cast("date")
    day = when(day.rlike(_YEAR_FIRST), year_first).otherwise(
        day_of(parse_date(day, day_first))
    )
    time, sign, hours, minutes = (
        regexp_extract(text, _TIME_OF_DAY, n) for n in range(1, 5)
    )
    hours, minutes = (
        zeroifnull(concat(sign, part).try_cast("int")) for part in (hours, minutes)
    )
    local_ts = concat(day.cast("string"), lit(" "), time).try_cast("timestamp_ntz")
    return local_ts - make_dt_interval(hours=hours, mins=minutes)


def parse_date(text: Column | str, day_first: bool = True) -> Column:
    """Parse an ISO date or timestamp, or a year-last date, as ``timestamp_ntz``.

    ``3/4/21`` is 3 April 2021, or 4 March if ``day_first`` is false. Bare numbers, unsupported
    formats and invalid dates return null; out-of-range fields never roll over.
    """
    text = trim(text)
    year_first = regexp_replace(
        text, _YEAR_LAST, "$3-$2-$1" if day_first else "$3-$1-$2"
    )
    iso = when(text.rlike(_ISO), text).when(
        text.rlike(_YEAR_LAST), regexp_replace(year_first, _SHORT_YEAR_FIRST, "20")
    )
    return iso.try_cast("timestamp_ntz")


def day_of(time: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def hour_of(time: Column | str) -> Column:
    """Truncate a timestamp to the hour; ``date_trunc`` would depend on the session time zone."""
    return day_of(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))
