"""Event-time reading and one-minute windows, as Column expressions.

The feeds write event times as zoneless ``yyyy-MM-dd HH:mm:ss`` text. The
producer's own reader is lenient: fields may be unpadded, text after the
seconds is ignored and values beyond their range roll forward (February 29 of
a common year is March 1, minute 60 is the next hour). ``to_timestamp`` rejects
all three, so the six numbers are extracted and added up from January 1 of the
year. The result is computed from epoch seconds and read as UTC, whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# year-month-day hour:minute:second at the start of the text, any number of digits each.
LENIENT_PATTERN = r"^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)"

# A field above this alone leaves the timestamp range, whatever its unit.
_FIELD_LIMIT = 10_000_000_000_000
_SECONDS_PER_DAY = 86_400
# The last timestamp there is, less the minute that the end of its window needs.
_MAX_EPOCH_SECONDS = 9_223_372_036_854 - 60
_MAX_YEAR = 294_247


def lenient_epoch_seconds(text: Column) -> Column:
    """Epoch seconds of a lenient event-time text; NULL when it cannot be read.

    Every intermediate value is bounded before it reaches a function that
    could fail, so the expression is safe under ANSI mode.
    """
    head = F.regexp_extract(text, LENIENT_PATTERN, 0)
    fields = F.split(head, "[- :]")
    return _epoch_from_fields(fields)


def _epoch_from_fields(fields: Column) -> Column:
    parts = [F.get(fields, i).try_cast("decimal(38,0)") for i in range(6)]
    bounded = F.size(fields) == 6
    for p in parts:
        bounded = bounded & F.coalesce(p <= _FIELD_LIMIT, F.lit(False))
    year, month, day, hour, minute, second = [
        F.when(bounded, p.cast("bigint")) for p in parts]
    months = year * 12 + month - 1
    norm_year = F.floor(months / 12)
    norm_month = F.pmod(months, F.lit(12)) + 1
    year_ok = (norm_year >= 1) & (norm_year <= _MAX_YEAR)
    first_of_month = F.make_date(F.when(year_ok, norm_year.cast("int")),
                                 norm_month.cast("int"), F.lit(1))
    days = F.unix_date(first_of_month).cast("bigint") + day - 1
    seconds = days * _SECONDS_PER_DAY + hour * 3600 + minute * 60 + second
    return F.when((seconds >= -_MAX_EPOCH_SECONDS) & (seconds <= _MAX_EPOCH_SECONDS), seconds)


def lenient_event_ts(text: Column) -> Column:
    """Lenient event-time text as a UTC timestamp; NULL when unreadable."""
    return F.timestamp_seconds(lenient_epoch_seconds(text))


def with_lenient_event_ts(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, the lenient reading of column ``text``, in two projections.

    The split fields are materialised first so the regular expression runs
    once per row however often the arithmetic refers to the fields.
    """
    head = F.regexp_extract(F.col(text), LENIENT_PATTERN, 0)
    staged = df.withColumn("_lenient_fields", F.split(head, "[- :]"))
    seconds = _epoch_from_fields(F.col("_lenient_fields"))
    return staged.withColumn(out, F.timestamp_seconds(seconds)).drop("_lenient_fields")


def window_start(ts: Column, size_seconds: int = 60) -> Column:
    """Start of the epoch-aligned tumbling window ``[start, start + size)`` holding ts."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size_seconds * 1_000_000)))


def window_end(ts: Column, size_seconds: int = 60) -> Column:
    """Exclusive end of the tumbling window holding ts."""
    return window_start(ts, size_seconds) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                              F.lit(size_seconds))


def canonical_text(ts: Column) -> Column:
    """The zero-padded ``yyyy-MM-dd HH:mm:ss`` text of a UTC timestamp; years of more digits have no sign."""
    return F.ltrim(F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit("+"))
