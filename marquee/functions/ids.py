"""Identifier normalization and format checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical UUID text: 8-4-4-4-12 lower-case hexadecimal digits.
CANONICAL_UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def norm_id(col: Column | str) -> Column:
    """Trim and lower-case an id so that case and padding variants compare equal."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def is_canonical_uuid(col: Column | str) -> Column:
    """True when the (already lower-cased) id is canonical UUID text; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(CANONICAL_UUID_PATTERN)


def packed_id(col: Column | str) -> Column:
    """An id as bytes, for shuffles of many ids: 16 for a canonical UUID; any other text is kept and made longer than that."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_canonical_uuid(c), F.unhex(F.translate(c, "-", ""))).otherwise(F.concat(c.cast("binary"), F.lit(bytes(17))))


def unpacked_id(packed: Column) -> Column:
    """The id that ``packed_id`` packed."""
    digits = F.lower(F.hex(packed))
    for place in (9, 14, 19, 24):
        digits = F.overlay(digits, F.lit("-"), F.lit(place), F.lit(0))
    text = F.substring(packed, F.lit(1), F.length(packed) - 17).cast("string")
    return F.when(F.length(packed) == 16, digits).otherwise(text)
