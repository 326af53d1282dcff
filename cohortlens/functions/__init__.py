"""Column expressions shared by the operators; all run inside the JVM."""

from cohortlens.functions.columns import (
    hash_key,
    letters_only,
    month_start_utc,
    npi_check_digit_ok,
    safe_ratio,
    term_tokens,
)

__all__ = [
    "hash_key",
    "letters_only",
    "month_start_utc",
    "npi_check_digit_ok",
    "safe_ratio",
    "term_tokens",
]
