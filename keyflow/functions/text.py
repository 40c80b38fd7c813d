"""Column expressions for cleaning and validating free-text messages.

Every function here returns a built-in Spark ``Column`` so that it runs inside
whole-stage code generation on the executors; nothing calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a value: U+0000 through U+0020, i.e. the
# space and every ASCII control character below it (the JVM's String.trim rule).
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# Whitespace runs collapsed to one space: space, tab, LF, VT, FF and CR.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"

# Validation defaults: longest accepted text in UTF-16 code units, and the
# forbidden substrings, checked in this order on the upper-cased text.
MAX_TEXT_UNITS = 100
FORBIDDEN_WORDS = ("HACK", "SPAM", "XXX")

# The fixed value that replaces a rejected message on the dead-letter output.
REJECTION_MARKER = "Message rejeté"

# Route names.
ROUTE_CLEAN = "clean"
ROUTE_DEAD_LETTER = "dead_letter"

# Rejection reasons, in the order the rules are checked.
REASON_EMPTY = "empty"
REASON_TOO_LONG = "too_long"
FORBIDDEN_PREFIX = "forbidden:"


def strip_controls(c: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020.

    A no-break space or any other non-ASCII space is kept.
    """
    return F.btrim(c, F.lit(CONTROL_AND_SPACE))


def normalize_text(c: Column) -> Column:
    """Null to '', strip, collapse whitespace runs to one space, upper-case.

    Upper-casing uses full Unicode case mapping, so 'ß' becomes 'SS' and the
    ligature 'ﬁ' becomes 'FI'. Other characters (U+0001, no-break space) stay.
    """
    stripped = strip_controls(F.coalesce(c, F.lit("")))
    return F.upper(F.regexp_replace(stripped, WHITESPACE_RUN, " "))


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units: characters beyond the BMP count twice."""
    return F.octet_length(F.encode(c, "UTF-16BE")) / F.lit(2)


def exceeds_units(c: Column, max_units: int = MAX_TEXT_UNITS) -> Column:
    """True when ``c`` is longer than ``max_units`` UTF-16 code units.

    Cheap bounds decide most rows without re-encoding: a string of more than
    ``max_units`` code points is too long, and one of at most ``max_units``
    UTF-8 bytes is not (a code unit never takes fewer bytes than it counts).
    """
    return (
        F.when(F.length(c) > max_units, F.lit(True))
        .when(F.octet_length(c) <= max_units, F.lit(False))
        .otherwise(utf16_length(c) > max_units)
    )


def reject_reason(
    normalized: Column,
    max_units: int = MAX_TEXT_UNITS,
    words: Sequence[str] = FORBIDDEN_WORDS,
) -> Column:
    """The first validation rule that ``normalized`` fails, or null if valid.

    Rules run in a fixed order: empty, too long, then each forbidden word as a
    substring. The order of the rules decides, not where a word appears.
    """
    chain = F.when(normalized == F.lit(""), F.lit(REASON_EMPTY)).when(
        exceeds_units(normalized, max_units), F.lit(REASON_TOO_LONG)
    )
    for word in words:
        chain = chain.when(normalized.contains(word), F.lit(FORBIDDEN_PREFIX + word))
    return chain


def route_for(reason: Column) -> Column:
    """First-match routing: valid text goes clean, anything else dead-letter."""
    return F.when(reason.isNull(), F.lit(ROUTE_CLEAN)).otherwise(F.lit(ROUTE_DEAD_LETTER))
