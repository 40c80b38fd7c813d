"""Cutting time into equal slices, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600


def slice_start(ts: Column, seconds: int) -> Column:
    """The start of the slice that holds ``ts``; slices are aligned to the Unix epoch."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))
