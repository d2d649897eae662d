"""Jobs over caller-given inputs: aerosol-style daily and weekly roll-ups
of long hourly rows, the latest-granule daily gas column per municipality,
collapsing repeated keys of a source, and reading date text.

Each takes DataFrames (built by the caller from landed tables) and returns
a DataFrame; the work runs on Spark like every other job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions.dates import format_ddmmyyyy, parse_user_date
from vigia.operators import grids as gr
from vigia.operators.calendar import DateLike
from vigia.operators.panel import collapse_duplicates as collapse


def aerosol_daily(hourly_long: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Daily max, min, mean of (latitude, longitude, variable, ts, value)
    rows on a full calendar of [start, end] per cell and variable."""
    return gr.daily_on_calendar(hourly_long, start, end, "ts").select(
        "latitude", "longitude", "variable", "date", "value_max", "value_min", "value_mea")


def aerosol_weekly(daily: DataFrame, aggregator: str = "mean") -> DataFrame:
    """Daily value_mea rolled up by (calendar year, ISO week)."""
    return gr.weekly_by_iso_week(daily, aggregator).select(
        "latitude", "longitude", "variable", "year", "week", "value")


def column_gas_daily(granules: DataFrame, cells: DataFrame) -> DataFrame:
    """Per municipality and day: max, min, mean over its box cells of the
    day's latest granule.  ``granules``: (granule_time, latitude, longitude,
    value); ``cells``: (codigo_ibge, latitude, longitude)."""
    return gr.latest_granule_daily(granules, cells)


def collapse_duplicates(source: DataFrame) -> DataFrame:
    """A source's repeated (codigo_ibge, date) keys collapsed."""
    return collapse(source)


def parse_dates(texts: DataFrame, column: str = "text") -> DataFrame:
    """Each distinct text with its parsed date and dd/MM/yyyy form."""
    distinct = texts.select(F.col(column).alias("text")).distinct()
    parsed = distinct.withColumn("date", parse_user_date(F.col("text")))
    return parsed.withColumn("formatted", format_ddmmyyyy(F.col("date")))
