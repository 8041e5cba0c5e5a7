"""Column expressions shared by every job."""

from linework.functions.text import (
    IDENTIFIER_PATTERN,
    SEPARATOR_PATTERN,
    STRICT_INT_PATTERN,
    STRICT_INT_TOKEN_PATTERN,
    TOKEN_INT_PAIR_PATTERN,
    decoded_file_name,
    fail_unless,
    file_name,
    identifiers,
    is_strict_int,
    key_value_line,
    strict_int,
    tokens,
)

__all__ = [
    "IDENTIFIER_PATTERN",
    "SEPARATOR_PATTERN",
    "STRICT_INT_PATTERN",
    "STRICT_INT_TOKEN_PATTERN",
    "TOKEN_INT_PAIR_PATTERN",
    "decoded_file_name",
    "fail_unless",
    "file_name",
    "identifiers",
    "is_strict_int",
    "key_value_line",
    "strict_int",
    "tokens",
]
