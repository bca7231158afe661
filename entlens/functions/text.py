"""Text predicates: absent values, usable company keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that is not white space.  Java regex with Unicode character
# classes, so the ideographic space and other Unicode white space count as
# blank, as they do in the exports.  The search ends at the first such
# character, however long the text.
PRESENT_PATTERN = r"(?U)\S"

# The junk company key that the crawler writes when it found no company.
JUNK_KEY = "empty"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_absent(c: Column | str) -> Column:
    """Null, empty, or only white space."""
    c = col_(c)
    return c.isNull() | ~c.rlike(PRESENT_PATTERN)


def is_present(c: Column | str) -> Column:
    c = col_(c)
    return c.isNotNull() & c.rlike(PRESENT_PATTERN)


def nullif_blank(c: Column | str) -> Column:
    """The value, or null when it is absent."""
    c = col_(c)
    return F.when(is_present(c), c)


def is_valid_key(c: Column | str) -> Column:
    """A usable company key: present, and not the junk key ``empty``."""
    c = col_(c)
    return is_present(c) & (c != F.lit(JUNK_KEY))


def oid(c: Column | str = "_id") -> Column:
    """``_id.$oid`` of a typed row."""
    return col_(c).getField("$oid")


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(col_(c), r"(?U)^\s+|\s+$", "")


def order_key(*cols: Column | str) -> Column:
    """An orderable struct that sorts by ``cols`` ascending with nulls last
    in each position (the usual SQL default), so ``max`` picks the last row
    of that order and ``min`` the first."""
    parts = []
    for i, c in enumerate(cols):
        c = col_(c)
        parts += [c.isNull().alias(f"n{i}"), c.alias(f"v{i}")]
    return F.struct(*parts)
