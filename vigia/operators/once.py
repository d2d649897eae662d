"""Evaluate an expensive per-row expression once.

The optimizer merges adjacent projections and may then repeat an
expression in every place its result is used (a polygon centroid used for
lon, lat and area, a parsed page used by several lookups).  Passing the
value through a one-element explode makes later expressions refer to the
generated column instead, so it is computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df`` plus column ``name`` holding ``expr``, computed once per row."""
    return df.select("*", F.explode(F.array(expr)).alias(name))
