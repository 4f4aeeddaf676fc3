"""Date and time expressions: parsing that fails to missing, dates from parts,
HHMM clock integers, Sunday-first weeks and fractional time differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.columns import col

# English three-letter names, Sunday first (weekday 1 = Sunday).
WEEKDAY_ABBR = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
# English three-letter month names, January first.
MONTH_ABBR = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def parse_date(s, formats: list[str] | str) -> Column:
    """Parse text with the first format that fits; failure gives missing."""
    fmts = [formats] if isinstance(formats, str) else formats
    x = col(s)
    return F.coalesce(*[F.try_to_date(x, f) for f in fmts]) if len(fmts) > 1 \
        else F.try_to_date(x, fmts[0])


def parse_mdy(s) -> Column:
    """Month/day/four-digit-year text (1- or 2-digit month and day) as a date.

    The text must match the shape exactly; impossible calendar dates are missing.
    """
    x = F.trim(col(s))
    ok = x.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    return F.when(ok, F.try_to_date(x, "M/d/yyyy"))


def parse_datetime(s, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return F.try_to_timestamp(col(s), F.lit(fmt)).cast("timestamp_ntz")


def date_from_parts(y, m, d) -> Column:
    """Calendar date from integer parts; an impossible date is missing."""
    ts = F.try_make_timestamp_ntz(col(y), col(m), col(d), F.lit(0), F.lit(0), F.lit(0))
    return ts.cast("date")


def clock_is_valid(t) -> Column:
    """An HHMM clock value is valid when 0 <= t <= 2400 and its minutes are below 60."""
    x = col(t)
    return (x >= 0) & (x <= 2400) & (F.pmod(x, F.lit(100)) < 60)


def clock_minutes(t) -> Column:
    """Minutes after midnight of a valid HHMM value (2400 gives 1440); else missing."""
    x = col(t)
    return F.when(clock_is_valid(x), F.floor(x / 100) * 60 + F.pmod(x, F.lit(100))).cast("int")


def add_minutes(ts, minutes) -> Column:
    """Timestamp plus a (possibly fractional) number of minutes, at microsecond precision."""
    micros = F.round(col(minutes).cast("double") * 60_000_000).cast("long")
    return F.timestamp_add("MICROSECOND", micros, col(ts))


def datetime_from_hhmm(y, m, d, t) -> Column:
    """Timestamp from date parts and an HHMM clock; 2400 rolls to the next midnight."""
    midnight = F.try_make_timestamp_ntz(col(y), col(m), col(d), F.lit(0), F.lit(0), F.lit(0))
    return F.timestamp_add("MINUTE", clock_minutes(t), midnight)


def weekday(d) -> Column:
    """Day of week with Sunday = 1 .. Saturday = 7."""
    return F.dayofweek(col(d))


def weekday_label(d) -> Column:
    arr = F.array(*[F.lit(x) for x in WEEKDAY_ABBR])
    return F.element_at(arr, F.dayofweek(col(d)))


def month_label(m) -> Column:
    arr = F.array(*[F.lit(x) for x in MONTH_ABBR])
    return F.try_element_at(arr, col(m).cast("int"))


def floor_week(d) -> Column:
    """The Sunday on or before the date."""
    x = col(d).cast("date")
    return F.date_sub(x, F.dayofweek(x) - 1)


def time_diff(end, start, unit: str = "secs") -> Column:
    """Fractional difference ``end - start`` in secs, mins, hours or days."""
    micros = F.unix_micros(col(end).cast("timestamp")) - F.unix_micros(col(start).cast("timestamp"))
    per = {"secs": 1e6, "mins": 6e7, "hours": 3.6e9, "days": 8.64e10}[unit]
    return micros / per


def format_date(d, pattern: str = "EEEE, MMMM dd, yyyy") -> Column:
    return F.date_format(col(d), pattern)


def time_interval(start, end) -> Column:
    """A start/end pair as one struct column."""
    return F.struct(col(start).alias("start"), col(end).alias("end"))
