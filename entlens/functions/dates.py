"""Date and epoch cleaning as column expressions.

Exports carry dates as free text and times as epoch seconds.  These helpers
turn them into ``yyyy-MM-dd`` dates and ``yyyy-MM-dd HH:mm:ss`` wall-clock text
in a fixed zone, without depending on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from entlens.functions.text import col_

# Earliest date a cleaned date field may hold.
MIN_DATE = "1800-01-01"

# Wall-clock zone of the exports (UTC+8), in seconds.
ZONE_OFFSET_SECONDS = 8 * 3600

# Epoch keys that hold seconds, and keys that look like dates but are not.
EPOCH_KEYS = ("createdAt", "updatedAt", "checkedAt")
DATE_SUFFIXES = ("Date", "date", "Time", "time", "At")
EXTRA_DATE_KEYS = ("lastActive", "valFrom", "valTo")
NOT_DATE_KEYS = ("createdAt", "updatedAt", "checkedAt", "opFrom", "opTo")

_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def calendar_date(c: Column | str) -> Column:
    """The date in the first 10 characters when they are a real ``dddd-dd-dd``
    calendar date, else null (so ``2019-02-30`` and ``2002-09-0`` are null)."""
    head = F.substring(col_(c), 1, 10)
    return F.when(head.rlike(_SHAPE), F.try_to_date(head, "yyyy-MM-dd"))


def clean_date(c: Column | str) -> Column:
    """A real calendar date on or after 1800-01-01, else null."""
    d = calendar_date(c)
    return F.when(d >= F.lit(MIN_DATE).cast("date"), d)


def clean_date_text(c: Column | str) -> Column:
    """``clean_date`` as ``yyyy-MM-dd`` text: the first 10 characters as they are."""
    head = F.substring(col_(c), 1, 10)
    return F.when(head.rlike(_SHAPE) & (head.try_cast("date") >= F.lit(MIN_DATE).cast("date")), head)


def is_date_key(k: Column) -> Column:
    cond = F.lit(False)
    for s in DATE_SUFFIXES:
        cond = cond | k.endswith(s)
    cond = cond | k.isin(*EXTRA_DATE_KEYS)
    return cond & ~k.isin(*NOT_DATE_KEYS)


def epoch_seconds(c: Column | str) -> Column:
    """Whole epoch seconds from text or a number, fraction cut toward zero.

    Plain decimals are cut on the text, so no rounding can creep in; exponent
    forms go through a double.  Anything that is not a number gives null.
    """
    c = col_(c).cast("string")
    # Without a match there is no element and nothing to cast; casting an empty text is slow, since it raises an error inside.
    whole = F.get(F.regexp_extract_all(c, F.lit(r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"), F.lit(1)), F.lit(0)).try_cast("bigint")
    via_double = F.when(c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), c.try_cast("double"))
    finite = via_double.isNotNull() & ~F.isnan(via_double) & (F.abs(via_double) < F.lit(1e17))
    return F.coalesce(whole, F.when(finite, via_double.cast("bigint")))


def dated_seconds(c: Column | str, offset_seconds: int = 0) -> Column:
    """Whole epoch seconds whose wall-clock time at an offset lies in the years 1 to 9999; others are null."""
    s = epoch_seconds(c)
    return F.when(s.between(-62135596800 - offset_seconds, 253402300799 - offset_seconds), s)


def epoch_text(c: Column | str, offset_seconds: int = ZONE_OFFSET_SECONDS) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall-clock text of epoch seconds at a fixed offset.

    Null outside the years that :func:`dated_seconds` allows; epochs in
    milliseconds or microseconds fall there.
    """
    # As the element of an array the number is worked out once, however often it is used.
    start, second = F.expr("timestamp_ntz'1970-01-01 00:00:00'"), F.expr("interval '1' second")
    inside = lambda s: s.between(-62135596800 - offset_seconds, 253402300799 - offset_seconds)
    text = lambda s: F.when(inside(s), (start + second * (s + F.lit(offset_seconds))).cast("string"))
    return F.get(F.transform(F.array(epoch_seconds(c)), text), F.lit(0))


def text_to_timestamp(c: Column | str, offset_seconds: int = ZONE_OFFSET_SECONDS) -> Column:
    """Inverse of ``epoch_text``: wall-clock text at the offset to a timestamp."""
    c = col_(c)
    day = F.to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    secs = (
        F.unix_date(day).cast("bigint") * 86400
        + F.substring(c, 12, 2).cast("bigint") * 3600
        + F.substring(c, 15, 2).cast("bigint") * 60
        + F.substring(c, 18, 2).cast("bigint")
        - F.lit(offset_seconds)
    )
    return F.timestamp_seconds(secs)


def epoch_timestamp(c: Column | str) -> Column:
    """Timestamp of the epoch second, fraction cut off; null outside the years 1 to 9999."""
    return F.timestamp_seconds(dated_seconds(c))


def days_before(as_of: str | _dt.date, d: Column) -> Column:
    """``as_of - d`` in days (negative for future dates)."""
    return F.datediff(F.lit(str(as_of)).cast("date"), d)


def within_days(as_of: str | _dt.date, d: Column, n: int) -> Column:
    """Whether ``as_of - d < n`` days; future dates count, null dates do not."""
    return F.coalesce(days_before(as_of, d) < F.lit(n), F.lit(False))


def day_start_epoch(dt: Column, offset_seconds: int = ZONE_OFFSET_SECONDS) -> Column:
    """Epoch second of midnight of a date at the fixed offset."""
    return F.unix_date(dt).cast("bigint") * 86400 - F.lit(offset_seconds)
