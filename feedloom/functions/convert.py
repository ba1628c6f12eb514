"""Text-to-type conversions used when staged text is published.

Every conversion is total: text that does not read gives NULL instead of an
error, also under ANSI mode, so one bad cell never fails a load. Counting the
NULLs that come from present text is how rejects are reported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month-first dates as exported by the call centre and spreadsheets;
# single-digit months and days are accepted.
US_DATE = "M/d/yyyy"
# Day, English month name (full or abbreviated) and year: 5-January-2024.
MONTH_NAME_DATES = ("d-MMMM-yyyy", "d-MMM-yyyy")
# Duration text: any number of hours, then two-digit minutes and seconds.
DURATION_PATTERN = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])$"
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Shapes a text must have before a parser sees it. A failed parse is far
# more costly than a regular-expression test, so on dirty columns these
# guards keep the work proportional to the text that can parse at all;
# each guard is looser than its parser, so it never changes a result.
_US_TIMESTAMP_SHAPE = r"^[0-9]+/[0-9]+/[+-]?[0-9]+ [0-9]+:[0-9]+:[0-9]+$"
_COMPACT_SHAPE = r"^[0-9]{8}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Decimal text may use any Unicode digit and be padded with blanks or
# control characters, as the decimal cast accepts.
_PAD = r"[\s\p{Z}\p{Cc}]*"
_DECIMAL_SHAPE = (rf"^{_PAD}[+-]?(\p{{Nd}}+\.?\p{{Nd}}*|\.\p{{Nd}}+)([eE][+-]?\p{{Nd}}+)?[dDfF]?{_PAD}$")


def _ntz(c: Column) -> Column:
    return c.cast("timestamp_ntz")


def _at_time(day: Column, time: Column) -> Column:
    """A date at ``H:M:S``, built without the session zone, so that no clock change moves it."""
    h, m, s = (F.split_part(time, F.lit(":"), F.lit(k)).try_cast("int") for k in (1, 2, 3))
    return F.when((h < 24) & (m < 60) & (s < 60), F.timestamp_add("SECOND", h * 3600 + m * 60 + s, _ntz(day)))


def parse_us_timestamp(c: Column) -> Column:
    """``1/5/2024 9:03:07`` to a zoneless date-time; impossible dates are NULL."""
    return F.when(c.rlike(_US_TIMESTAMP_SHAPE), _at_time(parse_us_date(c), F.substring_index(c, " ", -1)))


def parse_us_date(c: Column) -> Column:
    """The text before the first space, read as ``M/d/yyyy``."""
    return F.try_to_date(F.substring_index(c, " ", 1), US_DATE)


def parse_month_name_date(c: Column) -> Column:
    """``5-January-2024`` or ``5-Jan-2024`` (any letter case) to a date."""
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in MONTH_NAME_DATES])


def iso_datetime(c: Column) -> Column:
    """ISO text to a zoneless date-time; an offset is dropped, the wall clock kept."""
    return (c).try_cast("timestamp_ntz")


def iso_date(c: Column) -> Column:
    """ISO date or date-time text to its date."""
    return (c).try_cast("date")


def compact_to_iso_text(c: Column) -> Column:
    """``20240105T23:30:00`` to ``2024-01-05T23:30:00``; other text unchanged."""
    return F.regexp_replace(c, r"^([0-9]{4})([0-9]{2})([0-9]{2})T", "$1-$2-$3T")


def compact_timestamp(c: Column) -> Column:
    """``20240105T23:30:00`` to a zoneless date-time."""
    day = F.try_to_date(F.substring(c, 1, 8), "yyyyMMdd")
    return F.when(c.rlike(_COMPACT_SHAPE), _at_time(day, F.substring_index(c, "T", -1)))


def compact_to_midnight(c: Column) -> Column:
    """The calendar day of a compact date-time, at 00:00:00."""
    return _ntz(F.try_to_date(F.substring(c, 1, 8), "yyyyMMdd"))


def duration_seconds(c: Column) -> Column:
    """``H:MM:SS`` (hours may exceed 23) to whole seconds."""
    hours = (F.regexp_extract(c, DURATION_PATTERN, 1)).try_cast("bigint")
    rest = (F.regexp_extract(c, DURATION_PATTERN, 2).cast("bigint") * 60
            + F.regexp_extract(c, DURATION_PATTERN, 3).cast("bigint"))
    total = F.try_add(F.try_multiply(hours, F.lit(3600)), rest)
    return F.when(c.rlike(DURATION_PATTERN), total)


def decimal_text(c: Column, precision: int = 10, scale: int = 3) -> Column:
    """Decimal text rounded half up to ``scale`` places; NULL on overflow."""
    return F.when(c.rlike(_DECIMAL_SHAPE), c.try_cast(f"decimal({precision},{scale})"))


def integral_text(c: Column) -> Column:
    """Numeric text read through decimal, so ``12.0`` gives 12."""
    return F.when(c.rlike(_DECIMAL_SHAPE), c.try_cast("decimal(38,6)").try_cast("bigint"))


def epoch_millis_to_ntz(ms: Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock date-time, independent of the session zone."""
    return F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH_NTZ))


def epoch_micros_to_ntz(us: Column) -> Column:
    """Epoch microseconds as a UTC wall-clock date-time."""
    return F.timestamp_add("MICROSECOND", us, F.expr(_EPOCH_NTZ))


def export_stamp_from_file_name(name: Column) -> Column:
    """Epoch milliseconds between the last '-' and ``.csv`` as ``MM_dd_yyyy_HH_mm_ss`` (UTC)."""
    ms = (F.regexp_extract(name, r"-([0-9]+)\.csv$", 1)).try_cast("bigint")
    return F.date_format(epoch_millis_to_ntz(ms), "MM_dd_yyyy_HH_mm_ss")
