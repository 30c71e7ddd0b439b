"""Date and time parsing, labels and ages.

Exports write dates in several day-first styles. Each value is tried against a fixed, ordered list
of forms and takes the first one that fits *and* names a real calendar instant, so ``03/04/2024`` is
3 April while ``04/25/2024`` falls through to month-first and is 25 April. A form is matched with a
regular expression and built with ``try_make_timestamp``, which returns null for impossible dates
such as 31 February; no Python runs per row.

All instants are UTC. Jobs run with ``spark.sql.session.timeZone=UTC`` so that labels render in UTC.
"""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import strip_ws

_TIME = r"(?: [0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?"
_OFFSET = r"(?:Z|[+-][0-9]{2}:[0-9]{2})?"
_OFFSET_AT_END = r"(Z|[+-][0-9]{2}:[0-9]{2})$"

# Accepted layouts, tried in this order (yyyy is four digits, yy two):
#   d/M/yyyy, then M/d/yyyy for the same text -- optional ' H:mm' or ' H:mm:ss', optional offset
#   d-M-yyyy                                  -- the same optional time and offset
#   yyyy-MM-dd                                -- optional time after ' ' or 'T' (fraction allowed), offset
#   d/M/yy (customer dates only)              -- 69-99 means 19yy, 00-68 means 20yy
SLASH_FOUR_DIGIT_YEAR = rf"^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}{_TIME}{_OFFSET}$"
DASH_FOUR_DIGIT_YEAR = rf"^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}{_TIME}{_OFFSET}$"
ISO_DATE = (
    rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:[ T][0-9]{{2}}:[0-9]{{2}}(?::[0-9]{{2}}(?:\.[0-9]+)?)?)?{_OFFSET}$"
)
SLASH_TWO_DIGIT_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"


def _layout(s: Column, short_year: bool) -> Column:
    out = (
        F.when(s.rlike(SLASH_FOUR_DIGIT_YEAR), F.lit(1))
        .when(s.rlike(DASH_FOUR_DIGIT_YEAR), F.lit(2))
        .when(s.rlike(ISO_DATE), F.lit(3))
    )
    if short_year:
        out = out.when(s.rlike(SLASH_TWO_DIGIT_YEAR), F.lit(4))
    return out


def _timestamp_from_runs(layout: Column, run, sec: Column, tz: Column) -> Column:
    """Build the instant from digit runs; the layouts are exclusive, so only d/M vs M/d needs a retry."""
    year = (
        F.when(layout == 3, run(0))
        .when(layout == 4, F.when(run(2) >= 69, run(2) + 1900).otherwise(run(2) + 2000))
        .otherwise(run(2))
    )
    month = run(1)
    day = F.when(layout == 3, run(2)).otherwise(run(0))
    first = F.call_function("try_make_timestamp", year, month, day, run(3), run(4), sec, tz)
    month_first = F.call_function("try_make_timestamp", year, run(0), run(1), run(3), run(4), sec, tz)
    ts = F.coalesce(first, F.when(layout == 1, month_first))
    # make_timestamp would roll second 60 into the next minute; a clock never shows it.
    return F.when(layout.isNotNull() & (run(5) < 60), ts)


def with_timestamp(df: DataFrame, text_col: str, out_col: str, short_year: bool = False) -> DataFrame:
    """Add ``out_col``: ``text_col`` parsed by the first accepted layout that gives a real instant.

    The trimmed text is split once into its digit runs (after removing a trailing offset); a
    full-match test picks the layout, which says which run is the year, month and day, with the time
    runs following the date. ``try_make_timestamp`` rejects impossible dates (31 February) and
    applies the offset (``Z`` or ``+hh:mm``) as a time zone; without one the time is UTC. So
    ``03/04/2024`` is 3 April and ``04/25/2024`` is 25 April.

    The runs are projected as columns of their own first, so each row is tokenised once and the
    generated code stays small.
    """
    p = f"__{out_col}_"
    s = F.col(p + "s")
    staged = df.withColumn(p + "s", strip_ws(F.col(text_col)))
    staged = staged.withColumn(p + "off", F.regexp_extract(s, _OFFSET_AT_END, 1)).withColumn(
        p + "runs", F.regexp_extract_all(F.regexp_replace(s, _OFFSET_AT_END, ""), F.lit("[0-9]+"), 0))
    runs = F.col(p + "runs")
    staged = staged.select(
        "*", *[F.coalesce(F.try_element_at(runs, F.lit(i + 1)).try_cast("int"), F.lit(0)).alias(f"{p}r{i}")
               for i in range(6)],
        F.try_element_at(runs, F.lit(7)).alias(p + "frac"),
        _layout(s, short_year).alias(p + "layout"),
    )
    second = F.col(p + "r5")
    # Digits beyond microseconds are cut off; a number too long for its place is no date or time.
    frac = F.coalesce(F.substring(F.col(p + "frac"), 1, 6), F.lit("0"))
    sec = F.concat(second.cast("string"), F.lit("."), frac).try_cast("decimal(8,6)")
    off = F.col(p + "off")
    tz = F.when((off == "") | (off == "Z"), F.lit("UTC")).otherwise(off)
    ts = _timestamp_from_runs(F.col(p + "layout"), lambda i: F.col(f"{p}r{i}"), sec, tz)
    staged = staged.withColumn(out_col, ts)
    return staged.drop(*[c for c in staged.columns if c.startswith(p)])


def order_timestamp_ok(c: Column, parsed: Column) -> Column:
    """False only for non-blank text that fits no order date form."""
    return c.isNull() | (strip_ws(c) == "") | parsed.isNotNull()


def with_order_timestamp(df: DataFrame, text_col: str, out_col: str, ok_col: str | None = None) -> DataFrame:
    """Add the parsed order time (and, if ``ok_col`` is given, False for non-blank unparsable text)."""
    out = with_timestamp(df, text_col, out_col)
    if ok_col:
        out = out.withColumn(ok_col, order_timestamp_ok(F.col(text_col), F.col(out_col)))
    return out


def with_customer_timestamp(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    return with_timestamp(df, text_col, out_col, short_year=True)


def with_customer_date(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    return with_timestamp(df, text_col, out_col, short_year=True).withColumn(out_col, F.to_date(out_col))


def month_label(ts: Column) -> Column:
    """``yyyy/MM`` of a UTC timestamp, e.g. ``2024/01``; labels sort in time order as text."""
    return F.date_format(ts, "yyyy/MM")


def day_label(ts: Column) -> Column:
    """``dd/MM/yyyy`` of a UTC timestamp, e.g. ``31/01/2024``."""
    return F.date_format(ts, "dd/MM/yyyy")


# ---------------------------------------------------------------------------------------------
# Calendar arithmetic on the report date. ``as_of`` is a driver-side constant, so these are plain
# Python and become literals in the plan (which lets Spark push the ranges into scans).


def to_utc(as_of: datetime | str) -> datetime:
    """Accept a datetime or ISO text; naive values are UTC."""
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def add_months(ts: datetime, months: int) -> datetime:
    """Shift by calendar months, keeping the time of day and clamping the day to the month's end."""
    idx = ts.year * 12 + (ts.month - 1) + months
    year, month = divmod(idx, 12)
    day = min(ts.day, calendar.monthrange(year, month + 1)[1])
    return ts.replace(year=year, month=month + 1, day=day)


def month_start(ts: datetime, shift: int = 0) -> datetime:
    """First instant of the UTC month of ``ts``, shifted by ``shift`` months."""
    first = ts.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    return add_months(first, shift)


def in_month(ts: Column, as_of: datetime, shift: int = 0) -> Column:
    """True when ``ts`` lies in the calendar month of ``as_of`` shifted by ``shift`` (half-open range)."""
    lo = month_start(as_of, shift)
    hi = month_start(as_of, shift + 1)
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def age_years(birth: Column, as_of: date | datetime) -> Column:
    """Completed years from ``birth`` to ``as_of``'s date.

    The year difference, minus 1 when as_of's (month, day) comes before the birth (month, day). A
    29 February birthday is reached on 1 March in other years; a future birth gives a negative age.
    """
    d = as_of.date() if isinstance(as_of, datetime) else as_of
    before = (F.month(birth) > d.month) | ((F.month(birth) == d.month) & (F.dayofmonth(birth) > d.day))
    return (F.lit(d.year) - F.year(birth) - F.when(before, 1).otherwise(0)).cast("int")


DEFAULT_AGE_BANDS: tuple[tuple[int, int, str], ...] = (
    # (lowest age, highest age, label), bounds inclusive
    (0, 17, "0 a 17 anos"),
    (18, 23, "18 a 23 anos"),
    (24, 29, "24 a 29 anos"),
    (30, 35, "30 a 35 anos"),
)
UNKNOWN_AGE_BAND = "Desconhecido"


def age_band(age: Column, bands: Sequence[tuple[int, int, str]] = DEFAULT_AGE_BANDS,
             unknown: str = UNKNOWN_AGE_BAND) -> Column:
    """Label of the first band holding ``age``; null, negative and uncovered ages are ``unknown``."""
    out = F.lit(unknown)
    for lo, hi, label in reversed(list(bands)):
        out = F.when(age.between(lo, hi), F.lit(label)).otherwise(out)
    return out
