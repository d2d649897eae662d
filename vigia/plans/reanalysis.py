"""Reanalysis jobs: hourly grid cells with versions collapsed, daily cell
statistics, the nearest cell of each municipality and the per-municipality
daily table; plus the aerosol-style calendar and weekly roll-ups, box joins
and the latest-granule daily gas column over gridded rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.operators import grids as gr
from vigia.operators import spatial as sp
from vigia.operators.admissions import municipality_states
from vigia.operators.calendar import DateLike, with_calendar
from vigia.operators.calendar import partition_manifest as manifest
from vigia.operators.joins import bounded_broadcast
from vigia.operators.stored import saved
from vigia.session import output_dir
from vigia.sources import grids as sg
from vigia.sources.regions import municipality_dim, resolve_region_code
from vigia.sources.sinks import read_written, write_partitioned, write_state_rows
from vigia.sources.tables import read_table

PANEL_START = "2019-01-01"
PANEL_END = "2023-12-31"
# Padding of each municipality box when looking for its nearest cell (one grid step).
CELL_SEARCH_PAD = 0.25
DAILY_COLUMNS = [f"{v}_{s}" for v in gr.GRID_VARIABLES for s in gr.STAT_SUFFIXES]
JOB_COLUMNS = ["codigo_ibge", "date", *DAILY_COLUMNS]


def raw_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reanalysis_hourly")


def scan_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly cells with preliminary and final versions collapsed into one row."""
    return sg.scan_grid(raw_grid(spark, tables_dir))


def write_grid_daily(daily: DataFrame, path: str) -> DataFrame:
    """Write daily cell statistics as one output per date (the bulk
    converter's daily files) and return the written rows."""
    columns = ["date", "latitude", "longitude", *[c for c in daily.columns
                                                   if c not in ("date", "latitude", "longitude")]]
    write_partitioned(daily.select(*columns), path, ["date"])
    return read_written(daily.sparkSession, path, columns)


def reanalysis_grid_daily(spark: SparkSession, tables_dir: str,
                          out_path: str | None = None) -> DataFrame:
    """Daily max, min, mean of rnet, rterm, pblhera5 per grid cell, written
    as one output per date."""
    daily = gr.grid_daily(raw_grid(spark, tables_dir))
    return write_grid_daily(daily, out_path or output_dir(spark, "reanalysis_grid_daily"))


def joules_to_megajoules(value: Column) -> Column:
    """J/m2 -> MJ/m2."""
    return value / 1e6


def convert_values(spark: SparkSession, tables_dir: str,
                   mapping: Callable[[Column], Column] = joules_to_megajoules,
                   variable: str = "rnet") -> DataFrame:
    """Daily statistics of one variable after mapping its hourly values."""
    daily = gr.grid_daily(raw_grid(spark, tables_dir), {variable: mapping}, [variable])
    return daily.select("date", "latitude", "longitude", f"{variable}_max", f"{variable}_min",
                        f"{variable}_mea")


def regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_region_code(read_table(spark, tables_dir, "municipalities"))


def nearest_grid_cell(spark: SparkSession, tables_dir: str,
                      pad: float = CELL_SEARCH_PAD) -> DataFrame:
    """Grid cell nearest each municipality centroid, per axis, among the cells
    in its padded box."""
    reg = regions(spark, tables_dir)
    return gr.nearest_cell(gr.grid_cells(raw_grid(spark, tables_dir)),
                           sp.municipality_bboxes(reg, pad), sp.municipality_centroids(reg))


def reanalysis_by_municipality(spark: SparkSession, tables_dir: str, start: DateLike,
                               end: DateLike) -> DataFrame:
    """Daily statistics of each municipality's nearest cell for every date in
    range (null on days without hours), with the state column ``uf``."""
    cells = saved(nearest_grid_cell(spark, tables_dir))
    used = bounded_broadcast(cells.select("latitude", "longitude").distinct())
    hourly = gr.in_time_range(sg.standardize_grid(raw_grid(spark, tables_dir)), start, end)
    daily = gr.grid_daily(hourly.join(used, ["latitude", "longitude"], "left_semi"))
    munis = municipality_states(municipality_dim(read_table(spark, tables_dir, "municipalities")))
    spine = with_calendar(munis.join(cells, "codigo_ibge"), start, end)
    rows = spine.join(daily, ["latitude", "longitude", "date"], "left")
    return rows.select(*JOB_COLUMNS, "uf")


def reanalysis_job(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START,
                   end: DateLike = PANEL_END, out_path: str | None = None) -> DataFrame:
    """Daily reanalysis statistics per municipality at its nearest cell,
    written partitioned by state."""
    rows = reanalysis_by_municipality(spark, tables_dir, start, end)
    path = out_path or output_dir(spark, "reanalysis")
    return write_state_rows(rows, path, JOB_COLUMNS)


def bbox_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid cell centres inside each municipality's unpadded bounding box."""
    boxes = sp.municipality_bboxes(regions(spark, tables_dir))
    return gr.cells_in_boxes(gr.grid_cells(raw_grid(spark, tables_dir)), boxes)


def partition_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days, months and reanalysis stream numbers over the span of the
    landed hourly grid."""
    span = raw_grid(spark, tables_dir).agg(F.min(F.to_date("valid_time")).alias("first"),
                                          F.max(F.to_date("valid_time")).alias("last"))
    days = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    return manifest(days)

