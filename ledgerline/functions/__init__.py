"""Column expressions shared by the jobs (JVM-side, no Python UDFs)."""

from ledgerline.functions.parse import (
    canonical_uuid,
    field_at,
    flag_is_true,
    parse_calendar_date,
    parse_int32,
    split_fields,
    strip_trailing_space,
    uuid_from_hex,
    uuid_hex,
)

__all__ = [
    "canonical_uuid",
    "field_at",
    "flag_is_true",
    "parse_calendar_date",
    "parse_int32",
    "split_fields",
    "strip_trailing_space",
    "uuid_from_hex",
    "uuid_hex",
]
