"""Means that are the same to the last bit, however the input is split or ordered.

A double is a whole number of steps of a power of two. Each value is cut into digits of
32 bits at fixed places, and the digits of every place are added up as integers, which
no order can change and no large value can swallow. Only the finished mean is rounded.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tasks carry the rounding with them: executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DIGIT_BITS = 32
# Values below TINY are scaled up first, as the places of their digits are no doubles.
TINY, SCALED_DIGITS = 2.0**-500, 19
# The places of the lowest and the highest digit of any double.
LOWEST, HIGHEST = -35, 31

DIGIT = "struct<place:int,digit:bigint>"


def digits(value: Column) -> Column:
    """A finite value as an array of ``place, digit``; zero has none."""
    size = F.abs(value)
    tiny = size < F.lit(TINY)
    rest = F.when(tiny, size * F.lit(2.0 ** (DIGIT_BITS * SCALED_DIGITS))).otherwise(size)
    top = F.least(F.floor(F.log2(rest) / DIGIT_BITS).cast("int"), F.lit(HIGHEST))
    # 53 bits lie across three digits at most. Remainders of doubles are exact.
    below = [rest % F.pow(F.lit(2.0), (top + (1 - step)) * DIGIT_BITS) for step in range(4)]
    found = []
    for step in range(3):
        digit = (below[step] - below[step + 1]) / F.pow(F.lit(2.0), (top - step) * DIGIT_BITS)
        place = top - step - F.when(tiny, SCALED_DIGITS).otherwise(0)
        signed = (digit * F.signum(value)).cast("bigint")
        found.append(F.struct(place.alias("place"), signed.alias("digit")))
    return F.when(size > 0, F.filter(F.array(*found), lambda d: d["digit"] != 0)).otherwise(F.array().cast(f"array<{DIGIT}>"))


def is_finite(value: Column) -> Column:
    return F.abs(value) < F.lit(float("inf"))


def exact_mean(places: list[int], sums: list[int], count: int) -> float:
    """The mean from the sums of all digits at each place, rounded once, ties to even."""
    total = sum(int(s) << DIGIT_BITS * (int(p) - LOWEST) for p, s in zip(places, sums))
    return total / (int(count) << DIGIT_BITS * -LOWEST)


@F.pandas_udf(T.DoubleType())
def mean_of_digits(places: pd.Series, sums: pd.Series, count: pd.Series) -> pd.Series:
    """``exact_mean`` for every row; arrays of places and of sums."""
    return pd.Series([exact_mean(*row) for row in zip(places, sums, count)], dtype="float64")
