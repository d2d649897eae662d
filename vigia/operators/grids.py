"""Gridded products: daily statistics per cell, the nearest cell of each
municipality, box joins of cells, calendar-complete daily series and weekly
roll-ups keyed by calendar year and ISO week.

Plan shape: hourly rows are shuffled once, by (date, latitude, longitude);
collapsing versions of an hour and the daily statistics then run inside
that partitioning (an hour's key contains the day's key), so the version
collapse adds no second shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigia.operators.calendar import DateLike, date_lit, with_calendar
from vigia.operators.joins import bounded_broadcast
from vigia.operators.spatial import points_in_boxes
from vigia.sources.grids import PANEL_NAMES, standardize_grid

GRID_VARIABLES = list(PANEL_NAMES.values())
STAT_SUFFIXES = ("max", "min", "mea")


def in_time_range(df: DataFrame, start: DateLike | None, end: DateLike | None,
                  ts: str = "valid_time") -> DataFrame:
    """Rows whose UTC date of ``ts`` lies in [start, end]; a bare timestamp
    comparison, so it is pushed into the Parquet scan."""
    out = df
    if start is not None:
        out = out.where(F.col(ts) >= date_lit(start).cast("timestamp"))
    if end is not None:
        out = out.where(F.col(ts) < F.date_add(date_lit(end), 1).cast("timestamp"))
    return out


def daily_stats(values: Iterable[str]) -> list[Column]:
    return [agg(F.col(v)).alias(f"{v}_{suffix}") for v in values
            for suffix, agg in (("max", F.max), ("min", F.min), ("mea", F.avg))]


def grid_daily(raw: DataFrame, convert: dict[str, Callable[[Column], Column]] | None = None,
               variables: Iterable[str] = GRID_VARIABLES) -> DataFrame:
    """Daily max, min, mean per (date, latitude, longitude) of the hourly
    values after collapsing versions (max per hour).  ``convert`` maps a
    variable name to a Column function applied to its hourly values before
    aggregating (nulls stay null)."""
    g = standardize_grid(raw).withColumn("date", F.to_date("valid_time"))
    hours = (g.repartition("date", "latitude", "longitude")
             .groupBy("date", "latitude", "longitude", "valid_time")
             .agg(*[F.max(src).alias(dst) for src, dst in PANEL_NAMES.items()]))
    for name, fn in (convert or {}).items():
        hours = hours.withColumn(name, fn(F.col(name)))
    return hours.groupBy("date", "latitude", "longitude").agg(*daily_stats(variables))


def grid_cells(raw: DataFrame) -> DataFrame:
    """Distinct (latitude, longitude) cell centres of a grid."""
    return standardize_grid(raw).select("latitude", "longitude").distinct()


def cells_in_boxes(cells: DataFrame, boxes: DataFrame) -> DataFrame:
    """(codigo_ibge, latitude, longitude) for cell centres inside each
    inclusive box (codigo_ibge, north, west, south, east)."""
    pairs = points_in_boxes(cells, boxes.select("codigo_ibge", "north", "west", "south", "east"),
                            lon="longitude", lat="latitude")
    return pairs.select("codigo_ibge", "latitude", "longitude")


def nearest_cell(cells: DataFrame, boxes: DataFrame, centroids: DataFrame) -> DataFrame:
    """Per municipality, among the cells inside its (padded) box: the candidate
    latitude nearest the centroid latitude and, independently, the nearest
    candidate longitude."""
    pairs = cells_in_boxes(cells, boxes).join(
        bounded_broadcast(centroids.select("codigo_ibge", F.col("lon").alias("_clon"),
                                           F.col("lat").alias("_clat"))), "codigo_ibge")
    best = pairs.groupBy("codigo_ibge").agg(
        F.min(F.struct(F.abs(F.col("latitude") - F.col("_clat")).alias("d"),
                       F.col("latitude").alias("v"))).alias("_lat"),
        F.min(F.struct(F.abs(F.col("longitude") - F.col("_clon")).alias("d"),
                       F.col("longitude").alias("v"))).alias("_lon"))
    return best.select("codigo_ibge", F.col("_lat.v").alias("latitude"),
                       F.col("_lon.v").alias("longitude"))


def to_long(hourly: DataFrame, keys: list[str], ts: str, variables: Iterable[str]) -> DataFrame:
    """Unpivot wide hourly variables to rows (keys..., ts, variable, value)."""
    return hourly.unpivot([*keys, ts], list(variables), "variable", "value")


def daily_on_calendar(hourly_long: DataFrame, start: DateLike, end: DateLike,
                      ts: str = "ts") -> DataFrame:
    """Daily max, min, mean of (latitude, longitude, variable, ts, value)
    rows for every cell-variable of the input and every date in [start, end];
    days without values are null."""
    rows = in_time_range(hourly_long, start, end, ts)
    daily = (rows.groupBy("latitude", "longitude", "variable", F.to_date(ts).alias("date"))
             .agg(F.max("value").alias("value_max"), F.min("value").alias("value_min"),
                  F.avg("value").alias("value_mea")))
    series = hourly_long.select("latitude", "longitude", "variable").distinct()
    spine = with_calendar(series, start, end)
    return spine.join(daily, ["latitude", "longitude", "variable", "date"], "left")


WEEKLY_AGGREGATORS = {"mean": F.avg, "max": F.max, "min": F.min, "sum": F.sum}


def weekly_by_iso_week(daily: DataFrame, aggregator: str = "mean",
                       keys: tuple[str, ...] = ("latitude", "longitude", "variable")) -> DataFrame:
    """Aggregate daily value_mea by (keys, calendar year, ISO week); the pair
    is kept as is even where they disagree around New Year."""
    if aggregator not in WEEKLY_AGGREGATORS:
        raise ValueError(f"aggregator must be one of {sorted(WEEKLY_AGGREGATORS)}")
    fn = WEEKLY_AGGREGATORS[aggregator]
    with_days = daily.where(F.col("date").isNotNull())
    return (with_days.groupBy(*keys, F.year("date").cast("int").alias("year"),
                              F.weekofyear("date").cast("int").alias("week"))
            .agg(fn("value_mea").cast("double").alias("value")))


def latest_granule_daily(granules: DataFrame, cells: DataFrame) -> DataFrame:
    """Per (codigo_ibge, date): max, min, mean over the matched cells of the
    day's latest granule that covers the municipality.

    ``granules`` rows: (granule_time, latitude, longitude, value); ``cells``:
    (codigo_ibge, latitude, longitude) from a box join (small, broadcast).
    """
    pairs = granules.join(bounded_broadcast(cells), ["latitude", "longitude"])
    per_granule = (pairs.groupBy("codigo_ibge", F.to_date("granule_time").alias("date"),
                                 "granule_time")
                   .agg(F.max("value").alias("g_max"), F.min("value").alias("g_min"),
                        F.avg("value").alias("g_mea")))
    latest = per_granule.groupBy("codigo_ibge", "date").agg(
        F.max_by(F.struct("g_max", "g_min", "g_mea"), "granule_time").alias("g"))
    return latest.select("codigo_ibge", "date", F.col("g.g_max").alias("value_max"),
                         F.col("g.g_min").alias("value_min"), F.col("g.g_mea").alias("value_mea"))
