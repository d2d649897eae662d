"""The daily municipality panel: every source job's written table merged on
a municipality calendar, forced to the output template and written as one
output per municipality.

Each source is read back from the table its job wrote, so the merge starts
from materialized per-municipality-day rows (lineage is cut there and a
lost executor never recomputes a source job).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.operators import panel as pn
from vigia.operators.calendar import DateLike, check_range, with_calendar
from vigia.plans import admissions, atmosphere, pollutants, reanalysis, swath, weather
from vigia.session import output_dir
from vigia.sources.regions import municipality_dim
from vigia.sources.sinks import write_panel as sink_panel
from vigia.sources.tables import read_table

PANEL_START = "2019-01-01"
PANEL_END = "2023-12-31"

# Source jobs in merge order: name -> job(spark, tables_dir, start, end, out_path).
SOURCE_JOBS: dict[str, Callable[..., DataFrame]] = {
    "weather": weather.weather_station_job,
    "indices": weather.climate_indices,
    "pollutants": pollutants.pollutant_job,
    "reanalysis": reanalysis.reanalysis_job,
    "tropomi": swath.swath_job,
    "admissions": admissions.admissions_daily_job,
    "omi": atmosphere.column_gas_by_municipality,
    "modis": atmosphere.aod_by_municipality,
    "merra2": atmosphere.aerosol_by_municipality,
}
DEFAULT_SOURCES = ("weather", "indices", "pollutants", "reanalysis", "tropomi", "admissions")

# User-facing source names -> merge source.
SELECTABLE = {"inmet": "weather", "indices": "indices", "cetesb": "pollutants",
              "era5": "reanalysis", "tropomi": "tropomi", "datasus": "admissions",
              "merra2": "merra2", "modis": "modis", "omi": "omi"}
# Sources another source is computed from.
NEEDS = {"indices": ("weather",)}
# Sources computed from the same station days, which are read once for all of them.
STATION_SOURCES = {"weather", "indices"}


def municipality_calendar(spark: SparkSession, tables_dir: str, start: DateLike,
                          end: DateLike) -> DataFrame:
    dim = municipality_dim(read_table(spark, tables_dir, "municipalities"))
    return with_calendar(dim.select("codigo_ibge").distinct(), start, end)


def source_tables(spark: SparkSession, tables_dir: str, names: Iterable[str], start: DateLike,
                  end: DateLike, out_root: str | None = None,
                  disease: str = admissions.DEFAULT_DISEASE) -> list[tuple[str, DataFrame]]:
    """Run each named source job (writing its table) and return the written
    tables, each with repeated keys collapsed; ``disease`` chooses the admissions."""
    root = out_root or output_dir(spark, "panel_sources")
    names = list(names)
    served = weather.serving_daily(spark, tables_dir, start, end) if STATION_SOURCES & set(names) else None
    out = []
    for name in names:
        if name not in SOURCE_JOBS:
            raise ValueError(f"unknown source {name!r}; known: {', '.join(SOURCE_JOBS)}")
        options = {"disease": disease} if name == "admissions" else {}
        if name in STATION_SOURCES:
            options["served"] = served
        written = SOURCE_JOBS[name](spark, tables_dir, start=start, end=end,
                                    out_path=f"{root}/{name}", **options)
        out.append((name, pn.collapse_duplicates(written)))
    return out


def merged(spark: SparkSession, tables_dir: str, start: DateLike, end: DateLike,
           names: Iterable[str] = DEFAULT_SOURCES,
           disease: str = admissions.DEFAULT_DISEASE) -> tuple[DataFrame, dict[str, list[str]]]:
    """(merged panel, output columns of each source after renaming)."""
    check_range(start, end)
    sources = source_tables(spark, tables_dir, names, start, end, disease=disease)
    cal = municipality_calendar(spark, tables_dir, start, end)
    panel = pn.merge_sources(cal, sources)
    owned, taken = {}, set(cal.columns)
    for name, df in sources:
        cols = []
        for c in df.columns:
            if c in pn.KEYS:
                continue
            new = c if c not in taken else f"{name}_{c}"
            taken.add(new)
            cols.append(new)
        owned[name] = cols
    return panel, owned


def merge_sources(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START,
                  end: DateLike = PANEL_END,
                  names: Iterable[str] = DEFAULT_SOURCES) -> DataFrame:
    """Every source's daily rows left-joined to the municipality calendar."""
    return merged(spark, tables_dir, start, end, names)[0]


def select_sources(spark: SparkSession, tables_dir: str,
                   sources: Iterable[str] = ("indices",), start: DateLike = PANEL_START,
                   end: DateLike = PANEL_END) -> DataFrame:
    """Key columns plus the chosen sources' columns; sources needed as input
    of a chosen one are computed but not kept."""
    chosen = [s.strip().lower() for s in sources]
    unknown = [s for s in chosen if s not in SELECTABLE]
    if unknown:
        raise ValueError(f"unknown sources {unknown}; known: {', '.join(SELECTABLE)}")
    kept = [SELECTABLE[s] for s in chosen]
    run = []
    for name in SOURCE_JOBS:
        if name in kept or any(name in NEEDS.get(k, ()) for k in kept):
            run.append(name)
    panel, owned = merged(spark, tables_dir, start, end, run)
    columns = [c for name in run if name in kept for c in owned[name]]
    return panel.select(*pn.KEYS, *columns)


def daily_panel(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START,
                end: DateLike = PANEL_END, disease: str = admissions.DEFAULT_DISEASE,
                out_path: str | None = None) -> DataFrame:
    """All sources merged, forced to the 117-column template and written as
    one output per municipality named {code}_{clean name}_{disease};
    returns the written panel rows."""
    panel, _ = merged(spark, tables_dir, start, end, SOURCE_JOBS, disease)
    shaped = pn.apply_schema(panel.withColumn("codibge", F.col("codigo_ibge")))
    dim = municipality_dim(read_table(spark, tables_dir, "municipalities"))
    path = out_path or output_dir(spark, "daily_panel")
    sink_panel(shaped.withColumn("codigo_ibge", F.col("codibge")),
               dim.select("codigo_ibge", "name_muni"), disease, path)
    written = spark.read.parquet(path)
    return written.select(*pn.TEMPLATE_COLUMNS, "output_name")
