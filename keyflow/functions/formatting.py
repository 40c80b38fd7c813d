"""Text renderings of aggregates: report lines, JSON records and count text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The per-station report line. Means are rounded half-up to one decimal and
# always printed with a decimal point; NaN and infinities print as words.
REPORT_FORMAT = "%s : Temperature moyenne = %.1f F , Humidite moyenne = %.1f %%"


def report_line(station: Column, temp_average: Column, humidity_average: Column) -> Column:
    """Render the report line for a station's mean temperature and humidity."""
    return F.format_string(REPORT_FORMAT, station, temp_average, humidity_average)


def json_record(*fields: Column) -> Column:
    """Encode columns as one JSON object, fields in the given order.

    Nulls are written as JSON null rather than dropped; NaN and infinities are
    written as the strings "NaN", "Infinity" and "-Infinity".
    """
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def count_text(count: Column) -> Column:
    """A count as plain decimal text: no sign, grouping or leading zeros."""
    return count.cast("string")
