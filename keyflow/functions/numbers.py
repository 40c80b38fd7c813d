"""Parsing of floating-point literals the way JVM producers write them.

Readings arrive as text written by JVM services, so a valid number follows the
JVM floating-literal grammar: an optional sign, decimal digits with at most one
point, an optional exponent and an optional d/D/f/F suffix; a hexadecimal float
such as ``0x1p5``; or exactly ``NaN`` or ``Infinity``, optionally signed.

Spark's string-to-double cast implements that grammar and additionally accepts
the lower-case spellings ``inf``, ``infinity`` and ``nan`` in any case. Those
extra spellings are rejected here; everything else is left to the cast, which
stays a JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Special-value spellings that Spark's cast accepts beyond the JVM grammar.
_CAST_ONLY_SPECIALS = r"^[+-]?([iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])$"
# The spellings the JVM grammar itself accepts.
_JVM_SPECIALS = r"^[+-]?(NaN|Infinity)$"


def parse_jvm_double(field: Column) -> Column:
    """Parse a stripped text field as a double, or null when it is not a number."""
    cast = field.try_cast("double")
    cast_only = field.rlike(_CAST_ONLY_SPECIALS) & ~field.rlike(_JVM_SPECIALS)
    return F.when(cast_only, F.lit(None).cast("double")).otherwise(cast)


def parse_decimal_long(text: Column) -> Column:
    """Parse base-10 signed 64-bit integer text (surrounding spaces allowed).

    Anything else, including fractions, exponents and overflow, gives null.
    """
    stripped = F.btrim(text, F.lit(" "))
    return F.when(stripped.rlike(r"^[+-]?[0-9]+\z"), stripped.try_cast("bigint"))
