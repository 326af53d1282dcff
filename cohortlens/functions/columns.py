"""Column expressions: tokens, check digits, repeatable hashing, ratios, months.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of two or more Unicode letters, Unicode digits or
# underscores in the lower-cased text.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# NPI check digits follow the Luhn rule over the card-issuer prefix 80840
# followed by the ten digits of the provider number.
NPI_PREFIX = "80840"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def term_tokens(text: Column | str) -> Column:
    """Array of the terms of ``text`` in order of occurrence (NULL for NULL)."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def letters_only(text: Column | str) -> Column:
    """Lower-case, then turn each character outside a-z into one space."""
    return F.regexp_replace(F.lower(_col(text)), "[^a-z]", " ")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, or 0 when the denominator is NULL or 0."""
    num, den = _col(numerator), _col(denominator)
    return F.when(den.isNotNull() & (den != 0), num / den).otherwise(F.lit(0.0))


def npi_check_digit_ok(npi: Column | str) -> Column:
    """True when ``npi`` is a 10-digit number passing the Luhn check.

    The digits of ``80840`` followed by the NPI are read from the right; every
    second digit (starting with the one left of the check digit) is doubled,
    a doubled value above 9 loses 9, and the total must be a multiple of 10.
    """
    n = _col(npi)
    digits = F.concat(F.lit(NPI_PREFIX), n.cast("string"))
    width = len(NPI_PREFIX) + 10
    total = F.lit(0)
    for pos_from_right in range(1, width + 1):
        d = F.substring(digits, width - pos_from_right + 1, 1).try_cast("int")
        if pos_from_right % 2 == 0:
            doubled = d * 2
            d = F.when(doubled > 9, doubled - 9).otherwise(doubled)
        total = total + d
    in_range = n.between(1_000_000_000, 9_999_999_999)
    return F.coalesce(in_range & ((total % 10) == 0), F.lit(False))


def hash_key(seed: int, purpose: str, key: Column | str) -> Column:
    """Lower-case md5 hex of ``'<seed>:<purpose>:<key>'``.

    Ordering rows by this value gives a repeatable pseudo-random order that
    depends only on the key, never on row order or partitioning.  Each use
    (sampling, holdout, each split) takes its own ``purpose`` so the orders
    are independent.
    """
    return F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), _col(key).cast("string")))


_MICROS_PER_DAY = 86_400_000_000


def month_start_utc(ts: Column | str) -> Column:
    """First instant of the UTC calendar month of ``ts``.

    Computed from epoch microseconds and unix dates, so the result does not
    depend on the session time zone.
    """
    micros = F.unix_micros(_col(ts))
    day = F.date_from_unix_date(F.floor(micros / _MICROS_PER_DAY).cast("int"))
    first = F.trunc(day, "month")
    return F.timestamp_micros(F.unix_date(first).cast("long") * F.lit(_MICROS_PER_DAY))
