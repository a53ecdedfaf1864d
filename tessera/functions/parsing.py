"""Strict column-level parsing of delimited text fields.

Numbers are validated with ASCII-only patterns before casting, so no-break
spaces, full-width digits, ``NaN`` and ``Infinity`` are rejected instead of being
accepted by the lenient built-in casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space trimmed around every field: space, tab, LF, VT, FF, CR.
ASCII_SPACE = "[ \\t\\n\\x0B\\f\\r]"

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
HEADER_PATTERN = f"^{ASCII_SPACE}*[0-9]+:{ASCII_SPACE}*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ascii(c) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(_col(c), f"^{ASCII_SPACE}+|{ASCII_SPACE}+$", "")


def split_fields(line, limit: int) -> Column:
    """Split on commas into at most ``limit`` fields (the last keeps the rest), each trimmed."""
    return F.transform(F.split(_col(line), ",", limit), trim_ascii)


def strict_long(field) -> Column:
    """The field as a 64-bit integer, or null unless it is sign + ASCII digits within range."""
    f = _col(field)
    return F.when(f.rlike(INTEGER_PATTERN), f.try_cast("bigint"))


def strict_double(field) -> Column:
    """The field as a finite double, or null unless it is a plain decimal number."""
    f = _col(field)
    d = f.try_cast("double")
    return F.when(f.rlike(DECIMAL_PATTERN) & ~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def is_blank(line) -> Column:
    return trim_ascii(line) == F.lit("")


def file_base_name(path) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)
