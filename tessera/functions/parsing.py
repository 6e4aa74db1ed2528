"""Typed field parsing as Column expressions.

The strict readers accept a field only when its whole text has the expected form;
anything else makes the line invalid. The lenient reader trims spaces and turns a
field it cannot read into null. All checks run inside the JVM (regex plus
``try_cast``), so parsing stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z: a dollar sign would also match before a final carriage return.
# An integer field: optional sign, then one or more ASCII digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal field: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def drop_one_cr(line: Column) -> Column:
    """Remove a single trailing carriage return, as left by CRLF line endings."""
    return F.regexp_replace(line, r"\r\z", "")


def _typed_if(field: Column, pattern: str, type_name: str) -> Column:
    # try_cast returns null on overflow, so a well-formed but out-of-range field is null.
    return F.when(field.rlike(pattern), field.try_cast(type_name))


def strict_long(field: Column) -> Column:
    """bigint when the field is exactly an integer within range, else null."""
    return _typed_if(field, INTEGER_PATTERN, "bigint")


def strict_int(field: Column) -> Column:
    """int when the field is exactly an integer within the int range, else null."""
    return _typed_if(field, INTEGER_PATTERN, "int")


def strict_double(field: Column) -> Column:
    """double when the field is exactly a finite decimal, else null.

    Numbers too large for a double would become infinity; they are rejected.
    """
    value = _typed_if(field, DECIMAL_PATTERN, "double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def lenient_long(field: Column) -> Column:
    """bigint after trimming spaces; null when missing, malformed or out of range."""
    return strict_long(F.trim(field))
