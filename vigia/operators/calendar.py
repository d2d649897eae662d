"""Calendar spines: every key times every day of a range, generated per key
row with ``sequence`` + ``explode`` (no cross join)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = str | dt.date


def as_date(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def check_range(start: DateLike, end: DateLike) -> tuple[dt.date, dt.date]:
    s, e = as_date(start), as_date(end)
    if s > e:
        raise ValueError(f"start {s} is after end {e}")
    return s, e


def date_lit(value: DateLike) -> Column:
    return F.lit(as_date(value)).cast("date")


def spread(keys: DataFrame) -> DataFrame:
    """A small key table spread over the configured parallelism, with an
    explicit partition count that adaptive execution keeps, so a per-key
    expansion that follows runs in parallel."""
    parallelism = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keys.repartition(parallelism)


def with_calendar(keys: DataFrame, start: DateLike, end: DateLike, name: str = "date") -> DataFrame:
    """Each row of ``keys`` repeated once per day in [start, end].

    Key tables are small (municipalities, stations, cells) and often come out
    of a small aggregation that adaptive execution folds into one partition;
    they are spread over the configured parallelism first, with an explicit
    count adaptive execution keeps, so the expansion runs in parallel.
    """
    s, e = check_range(start, end)
    days = F.sequence(date_lit(s), date_lit(e), F.expr("interval 1 day"))
    return spread(keys).withColumn(name, F.explode(days))


def calendar(spark, start: DateLike, end: DateLike, name: str = "date") -> DataFrame:
    """One row per day in [start, end]."""
    return with_calendar(spark.range(1).select(), start, end, name)


def partition_manifest(days: DataFrame, date_col: str = "date") -> DataFrame:
    """Month and reanalysis stream number of each day.

    Streams: 100 for years 1980-1991, 200 for 1992-2000, 300 for 2001-2010,
    400 from 2011.
    """
    d = F.col(date_col)
    year = F.year(d)
    stream = (F.when(year >= 2011, 400).when(year >= 2001, 300)
              .when(year >= 1992, 200).otherwise(100))
    return days.select(d.alias("date"), F.trunc(d, "month").alias("month"),
                       stream.cast("int").alias("stream"))
