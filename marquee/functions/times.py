"""Parsing and formatting of the saved cursor text.

Saved cursors are text so that any client can read and write them. Accepted
forms are ``YYYY-MM-DD HH:MM:SS`` (or with ``T``), an optional fraction of one
to six digits, an optional offset ``+HH``, ``+HH:MM`` or ``Z`` (no offset means
UTC), or a bare date meaning midnight UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_TEXT = "1970-01-01 00:00:00+00:00"

CURSOR_TEXT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?"
    r"(Z|[+-]\d{2}(:\d{2})?)?$"
)


def is_cursor_text(col: Column) -> Column:
    """True when the text is in one of the accepted cursor forms."""
    return F.trim(col).rlike(CURSOR_TEXT_PATTERN)


def parse_cursor_text(col: Column) -> Column:
    """Parse cursor text to an instant; null for null or unreadable text.

    A value without an offset is pinned to UTC by appending ``Z`` before the
    cast, so the session time zone never changes the result.
    """
    text = F.trim(col)
    has_time = text.rlike(r"^\d{4}-\d{2}-\d{2}[ T]")
    has_offset = text.rlike(r"(Z|[+-]\d{2}(:\d{2})?)$") & has_time
    full = F.when(~has_time, F.concat(text, F.lit(" 00:00:00"))).otherwise(text)
    pinned = F.when(has_offset, full).otherwise(F.concat(full, F.lit("Z")))
    return F.when(is_cursor_text(col), F.try_to_timestamp(pinned)).otherwise(F.lit(None).cast("timestamp"))


def format_cursor_text(ts: Column) -> Column:
    """Render an instant as ``YYYY-MM-DD HH:MM:SS[.ffffff]+00:00`` in UTC.

    The fraction is written with six digits and left out when it is zero. The
    text is counted from the epoch, so clock changes of the session's time zone
    have no part in it.
    """
    seconds = F.unix_seconds(ts)
    day = F.floor(seconds / 86400).cast("int")
    rest = seconds - day.cast("bigint") * 86400
    micros = F.unix_micros(ts) - seconds * 1_000_000
    clock = [F.floor(rest / 3600), F.floor(rest / 60) % 60, rest % 60]
    fraction = F.when(micros == 0, F.lit("")).otherwise(F.format_string(".%06d", micros))
    text = F.concat(F.date_from_unix_date(day).cast("string"), F.format_string(" %02d:%02d:%02d", *clock), fraction, F.lit("+00:00"))
    return F.when(ts.isNotNull(), text)


# Further text forms accepted in source timestamp columns, read as UTC wall-clock time.
NAMED_MONTH_PATTERNS = ["MMMM d, yyyy HH:mm:ss", "MMMM d, yyyy"]


def to_instant(col: Column) -> Column:
    """A timestamp column from timestamp text in any accepted cursor form or a named-month date.

    Null when no form matches; a column that is already a timestamp is left to the caller.
    """
    named = [F.try_to_timestamp(F.concat(F.trim(col), F.lit(" Z")), F.lit(f"{p} X")) for p in NAMED_MONTH_PATTERNS]
    return F.coalesce(parse_cursor_text(col), *named)
