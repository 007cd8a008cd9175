"""Evaluate costly column expressions once per row.

Catalyst inlines a projected expression into every filter and projection
that refers to it, so a parse that feeds both a validity filter and the
output columns can run many times per row. Putting the values behind a
one-row ``explode`` (a ``Generate`` node) stops that: filters above it can
only refer to the generated column, never re-derive it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add each ``name=expression`` as a column computed exactly once per row."""
    pair = "_once"
    packed = F.struct(*[expr.alias(name) for name, expr in exprs.items()])
    return df.select("*", F.explode(F.array(packed)).alias(pair)).select(
        *df.columns, *[F.col(f"{pair}.{name}").alias(name) for name in exprs]
    )
