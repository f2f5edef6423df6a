"""Column expressions used throughout the package."""

from amicus.functions.text import (
    WHITESPACE,
    WHITESPACE_CHARS,
    drop_trailing_delimiters,
    is_blank,
    is_plain_decimal,
    is_unsigned_id,
    id_list_is_well_formed,
    id_list_values,
    ids_fit,
    spaces_for_whitespace,
    rows_where,
    split_fields,
    strip_ws,
)

__all__ = [
    "WHITESPACE",
    "WHITESPACE_CHARS",
    "drop_trailing_delimiters",
    "is_blank",
    "is_plain_decimal",
    "is_unsigned_id",
    "id_list_is_well_formed",
    "id_list_values",
    "ids_fit",
    "spaces_for_whitespace",
    "rows_where",
    "split_fields",
    "strip_ws",
]
