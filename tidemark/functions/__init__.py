"""Column-level building blocks: parsing, fingerprints and snapshot names."""

from tidemark.functions.naming import (
    ERROR_TEXT_LIMIT,
    is_snapshot_name,
    name_time,
    snapshot_name,
    truncate_error,
)
from tidemark.functions.parsing import (
    clean_line,
    integer_overflow,
    is_number,
    record_hash,
    rescale_decimal,
    split_fields,
    trim_spaces,
    try_decimal,
    try_integer,
)

__all__ = [
    "ERROR_TEXT_LIMIT",
    "clean_line",
    "integer_overflow",
    "is_number",
    "is_snapshot_name",
    "name_time",
    "record_hash",
    "rescale_decimal",
    "snapshot_name",
    "split_fields",
    "trim_spaces",
    "truncate_error",
    "try_decimal",
    "try_integer",
]
