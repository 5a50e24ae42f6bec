"""Decoding rules for the raw CSV exports, as Spark column expressions.

Every function takes and returns a ``Column`` so that the rules run inside
whole-stage code generation. Regular expressions are Java patterns; ``\\z``
anchors at the very end of the text (``$`` would also match before a final
line break).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID_HEX = r"^[0-9a-fA-F]{32}\z"
_INT_TEXT = r"^\s*([+-]?[0-9]+)\s*\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


# Characters removed from the end of a line: space, tab, line feed, vertical
# tab, form feed and carriage return.
TRAILING_SPACE = " \t\n\x0b\x0c\r"


def strip_trailing_space(line: Column) -> Column:
    """Remove trailing spaces, tabs, carriage returns and other white space."""
    return F.rtrim(line, F.lit(TRAILING_SPACE))


def split_fields(line: Column) -> Column:
    """Split on every comma, with no quoting; an empty line is one empty field."""
    return F.split(line, ",", -1)


def field_at(fields: Column, position: int) -> Column:
    """The 1-based ``position`` of a split line, NULL when the line is shorter."""
    return F.try_element_at(fields, F.lit(position))


def flag_is_true(text: Column) -> Column:
    """True exactly for ``true`` in any letter case or ``1``; anything else is false."""
    return F.coalesce((F.lower(text) == F.lit("true")) | (text == F.lit("1")), F.lit(False))


def uuid_hex(text: Column) -> Column:
    """The text left once every ``urn:`` and ``uuid:``, outer braces and all hyphens are removed."""
    bare = F.replace(F.replace(text, F.lit("urn:"), F.lit("")), F.lit("uuid:"), F.lit(""))
    return F.replace(F.btrim(bare, F.lit("{}")), F.lit("-"), F.lit(""))


def uuid_from_hex(hex_text: Column) -> Column:
    """Canonical lower-case 8-4-4-4-12 form when ``hex_text`` is exactly 32 hex digits, else NULL."""
    low = F.lower(hex_text)
    parts = [F.substring(low, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.when(hex_text.rlike(_UUID_HEX), F.concat_ws("-", *parts))


def canonical_uuid(text: Column) -> Column:
    """Canonical lower-case 8-4-4-4-12 form of a UUID, or NULL if it is not one.

    Accepted forms drop every ``urn:`` and ``uuid:``, then outer braces, then all
    hyphens; exactly 32 hex digits of either case must remain and nothing else.
    When the result feeds several expressions, compute ``uuid_hex`` in its own
    projection first so that the text is cleaned once per row.
    """
    return uuid_from_hex(uuid_hex(text))


def parse_int32(text: Column) -> Column:
    """A signed 32-bit decimal integer with optional surrounding white space, else NULL."""
    digits = F.regexp_extract(text, _INT_TEXT, 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def parse_calendar_date(text: Column) -> Column:
    """A real calendar date written ``YYYY-M-D`` (one- or two-digit month and day), else NULL.

    The year has four digits and starts at 0001.
    """
    parts = F.split(text, "-", 3)
    year = F.try_element_at(parts, F.lit(1)).try_cast("int")
    month = F.try_element_at(parts, F.lit(2)).try_cast("int")
    day = F.try_element_at(parts, F.lit(3)).try_cast("int")
    shape_ok = text.rlike(_DATE_TEXT) & (year >= 1) & month.between(1, 12) & (day >= 1)
    first = F.make_date(F.when(shape_ok, year), F.when(shape_ok, month), F.lit(1))
    return F.when(shape_ok & (day <= F.dayofmonth(F.last_day(first))), F.date_add(first, day - 1))
