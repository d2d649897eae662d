"""Small fixed tables as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_table(spark: SparkSession, rows: list[tuple], columns: list[str]) -> DataFrame:
    """A few rows of plain values or lists of them, held in the plan itself."""
    def value(v):
        return F.array(*map(F.lit, v)) if isinstance(v, list) else F.lit(v)

    structs = [F.struct(*[value(v).alias(c) for v, c in zip(row, columns)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
