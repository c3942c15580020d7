"""Column expressions that type raw text fields.

Every raw field is text and may be dirty: padded, junk, impossible dates.
All parsing goes through regular-expression gates and Spark's ``try_``
functions, so malformed values become NULL instead of failing the job,
whatever the session's ANSI setting.  Every function returns a Column and
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date as delivered in the counts: yyyy-MM-dd, optionally
# followed by a space and a time of day.
COUNT_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
# An integer measure after trimming: optional sign, digits only.
INTEGER_PATTERN = r"^[+-]?\d+\z"
DIGITS_PATTERN = r"^\d+\z"
LENGTH_PATTERN = r"^\d+(\.\d+)?\z"
# Weather dates and times.
WEATHER_DATE_PATTERN = r"^\d{2}/\d{2}/\d{4}\z"
WEATHER_TIME_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d\z"

# Delimiters of a weather sentence.  Each field is the text between the
# first opening delimiter and the last closing one after it (greedy), so a
# condition such as "Ice on road" stretches the authority code.
WEATHER_AUTHORITY_PATTERN = r"(?s)of (.*) on"
WEATHER_DATE_TEXT_PATTERN = r"(?s) on (.*) at"
WEATHER_TIME_TEXT_PATTERN = r"(?s)at (.*) the"
WEATHER_CONDITION_PATTERN = r"(?s)reported: (.*)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_empty(c: str | Column) -> Column:
    """NULL for an empty string, the value otherwise."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def parse_count_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` (optionally with `` HH:mm:ss``) to a date; NULL when invalid."""
    c = _col(c)
    return F.when(c.rlike(COUNT_DATE_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def parse_hour(c: str | Column) -> Column:
    """Trimmed digits to an int hour (``"07"`` gives 7); NULL otherwise."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("int"))


def parse_measure(c: str | Column) -> Column:
    """Trimmed optional sign and digits to a long within 64-bit range; NULL otherwise."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_length(c: str | Column) -> Column:
    """Trimmed digits with an optional decimal point to a double above 0; NULL otherwise."""
    t = F.trim(_col(c))
    number = F.when(t.rlike(LENGTH_PATTERN), t.try_cast("double"))
    return F.when(number > 0, number)


def hour_key_id(date: str | Column, hour: str | Column) -> Column:
    """Hour key of a count: ``yyyyMMdd`` followed by the unpadded hour, as a long.

    Hour 7 of 2006-04-03 gives 200604037 and hour 17 gives 2006040317, so
    the key identifies an hour but does not sort by time.
    """
    return F.concat(F.date_format(_col(date), "yyyyMMdd"), _col(hour).cast("string")).try_cast("bigint")


def wall_clock(date: str | Column, hour: str | Column, minute: str | Column | None = None) -> Column:
    """Timestamp without time zone for a date at a time of day; NULL when out of range."""
    d = _col(date)
    mi = F.lit(0) if minute is None else _col(minute)
    return F.try_make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), _col(hour), mi, F.lit(0))


def extract_field(line: str | Column, pattern: str) -> Column:
    """First group of ``pattern`` in ``line``; NULL when absent or empty."""
    return non_empty(F.regexp_extract(_col(line), pattern, 1))


def parse_weather_date(c: str | Column) -> Column:
    """``dd/MM/yyyy`` to a date; NULL for malformed or impossible dates such as 31/02."""
    c = _col(c)
    return F.when(c.rlike(WEATHER_DATE_PATTERN), F.try_to_date(c, "dd/MM/yyyy"))


def weather_obs_time(obs_date: str | Column, time_text: str | Column) -> Column:
    """Observation date at ``HH:mm``; NULL unless the time is exactly a valid ``HH:mm``."""
    t = _col(time_text)
    return F.when(
        t.rlike(WEATHER_TIME_PATTERN),
        wall_clock(obs_date, F.substring(t, 1, 2).cast("int"), F.substring(t, 4, 2).cast("int")),
    )


def weather_hour_key(obs_date: str | Column, time_text: str | Column) -> Column:
    """``yyyyMMdd`` of the date followed by the first two characters of the time text."""
    return F.concat(F.date_format(_col(obs_date), "yyyyMMdd"), F.substring(_col(time_text), 1, 2))


def month_label(year: str | Column, month: str | Column) -> Column:
    """Unpadded ``year-month`` label of the reports, e.g. ``2006-4``."""
    return F.concat(_col(year).cast("string"), F.lit("-"), _col(month).cast("string"))


def year_month_label(year: str | Column, month: str | Column) -> Column:
    """Zero-padded ``yyyy-MM`` label of a fact month folder, e.g. ``2006-04``."""
    return F.format_string("%04d-%02d", _col(year), _col(month))


def hour_key_period(key: str | Column, with_day: bool = False) -> Column:
    """The zero-padded month (``2006-04``) or day (``2006-04-03``) of an hour key."""
    digits = _col(key).cast("string")
    parts = [F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2)]
    return F.concat_ws("-", *parts[: 3 if with_day else 2])


def midnight_plus_days(ts: str | Column, days: str | Column) -> Column:
    """Midnight of the timestamp's date plus a whole number of days, as timestamp_ntz."""
    return F.date_add(F.to_date(_col(ts)), _col(days)).cast("timestamp_ntz")


def half_day_gap(later: str | Column, earlier: str | Column) -> Column:
    """Half the calendar-day gap between two timestamps, truncated toward zero."""
    gap = F.datediff(F.to_date(_col(later)), F.to_date(_col(earlier)))
    return (gap / 2).cast("int")
