"""Projections whose expensive expressions are evaluated once per row.

Catalyst pushes a filter below a projection by substituting each projected
expression into the filter condition. For a parse made of a split, several
regular expressions and casts, a condition that mentions three parsed
columns then carries many copies of the parse, and the generated code can
grow past the size at which whole-stage code generation is abandoned.

Emitting the computed columns through a one-element ``inline`` generator
stops that: a filter on generated columns cannot be pushed below the
generator, so it sees plain column references and the expressions run once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_once(df: DataFrame, keep: Sequence[str], computed: Mapping[str, Column]) -> DataFrame:
    """``keep`` columns plus ``computed`` ones, each evaluated once per row."""
    fields = [expr.alias(name) for name, expr in computed.items()]
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))
