"""How complete each environmental source is, so that gaps aren't mistaken for quiet days in the panel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigia.operators.calendar import DateLike, check_range, date_lit
from vigia.plans.panel import PANEL_END, PANEL_START, SELECTABLE, SOURCE_JOBS
from vigia.session import output_dir
from vigia.sources.regions import municipality_dim
from vigia.sources.tables import read_table

SOURCES = ("inmet", "cetesb", "era5", "merra2", "modis", "omi", "tropomi")
#: Columns that identify a row or its station; they say nothing about data.
LABELS = ("codigo_ibge", "date", "cd_station", "code")


def days_with_data(daily: DataFrame) -> DataFrame:
    """Distinct (codigo_ibge, date) of rows that hold any value."""
    values = [F.col(c).isNotNull() for c in daily.columns if c not in LABELS]
    return daily.where(reduce(lambda a, b: a | b, values)).select("codigo_ibge", "date").distinct()


def coverage(days: DataFrame, keys: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Per row of ``keys`` (codigo_ibge, source) its days with data, the first and last, and the longest gap.

    ``days`` holds distinct (codigo_ibge, source, date) with data; a gap may touch either end of the range.
    """
    first, last = check_range(start, end)
    total = (last - first).days + 1
    before = F.lag("date").over(Window.partitionBy("codigo_ibge", "source").orderBy("date"))
    gaps = days.withColumn("gap", F.date_diff("date", F.coalesce(before, F.date_sub(date_lit(first), 1))) - 1)
    found = gaps.groupBy("codigo_ibge", "source").agg(
        F.count("*").cast("int").alias("days_with_data"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), F.max("gap").alias("gap"))
    return keys.join(found, ["codigo_ibge", "source"], "left").select(
        "codigo_ibge", "source", F.lit(total).alias("days"),
        F.coalesce("days_with_data", F.lit(0)).alias("days_with_data"), "first_date", "last_date",
        F.when(F.col("gap").isNull(), total)
         .otherwise(F.greatest("gap", F.date_diff(date_lit(last), "last_date"))).alias("longest_gap"))


def panel_coverage(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START,
                   end: DateLike = PANEL_END) -> DataFrame:
    """Coverage of every municipality by every environmental source over a date range."""
    folder = output_dir(spark, "coverage")
    found = []
    for source in SOURCES:
        daily = SOURCE_JOBS[SELECTABLE[source]](spark, tables_dir, start=start, end=end, out_path=f"{folder}/{source}")
        found.append(days_with_data(daily).withColumn("source", F.lit(source)))
    codes = municipality_dim(read_table(spark, tables_dir, "municipalities")).select("codigo_ibge").distinct()
    keys = codes.withColumn("source", F.explode(F.array(*[F.lit(s) for s in SOURCES])))
    return coverage(reduce(DataFrame.unionByName, found), keys, start, end)
