"""Weather-station jobs: typed hourly readings, daily and weekly measures,
the serving station of each municipality, and the climate indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.operators import indices as ix
from vigia.operators import station_series
from vigia.operators import stations as st
from vigia.operators import weather as wx
from vigia.operators.admissions import municipality_states
from vigia.operators.calendar import DateLike, date_lit, spread, with_calendar
from vigia.operators.joins import bounded_broadcast
from vigia.operators.spatial import municipality_centroids
from vigia.operators.stored import saved
from vigia.session import output_dir
from vigia.sources.regions import municipality_dim, resolve_region_code
from vigia.sources.sinks import write_state_rows
from vigia.sources.tables import read_table

PANEL_START = "2019-01-01"
PANEL_END = "2023-12-31"

WEATHER_JOB_COLUMNS = ["codigo_ibge", "date", "cd_station", *wx.DAILY_MEASURES]
INDEX_COLUMNS = ["heatindex_max", "heatwave_has", "heatwaveduration_sum", "heatwaveintensity_ind",
                 "coldwave_has", "coldwaveduration_sum", "coldwaveintensity", "spi_ind",
                 "elnino_ind"]

# Municipalities, their serving stations and the stations' days, as ``serving_daily`` returns them.
Served = tuple[DataFrame, DataFrame, DataFrame]


def hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wx.standardize_hourly(read_table(spark, tables_dir, "station_readings"))


def daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wx.weather_daily(hourly(spark, tables_dir))


def daily_in_range(spark: SparkSession, tables_dir: str, start: DateLike, end: DateLike) -> DataFrame:
    return daily(spark, tables_dir).where(F.col("date").between(date_lit(start), date_lit(end)))


def standardize_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed hourly station rows."""
    return hourly(spark, tables_dir)


def heat_index_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly heat index in Celsius of every reading."""
    return wx.with_heat_index(hourly(spark, tables_dir)).select(
        "station_code", "dt_medicao", "hour", "heat_index")


def weather_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirteen daily measures per station and day."""
    return daily(spark, tables_dir).select("station_code", "date", *wx.DAILY_MEASURES)


def weather_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly measures per station, weeks ending on Sunday."""
    return wx.weather_weekly(daily(spark, tables_dir)).select(
        "station_code", "week_end", "globalradiation_max", "precipitation_sum", "temperature_max",
        "temperature_min", "temperature_mea", "humidity_min", "humidity_mea", "wind_mea",
        "heatindex_max")


def heat_index_nws(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily heat index from daily temperature and humidity."""
    return wx.heat_index_nws_daily(daily(spark, tables_dir))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.station_catalog(read_table(spark, tables_dir, "weather_stations"))


def station_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with municipality code and recoded type."""
    return catalog(spark, tables_dir)


def station_overlap(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START,
                    end: DateLike = PANEL_END) -> DataFrame:
    """Whether each station operated in [start, end]."""
    return st.station_overlap(catalog(spark, tables_dir), start, end)


def centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planar centroid per municipality, keyed by the resolved code."""
    regions = resolve_region_code(read_table(spark, tables_dir, "municipalities"))
    return municipality_centroids(regions)


def stations_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations matched to municipalities by exact code, else 6-digit prefix."""
    dim = municipality_dim(read_table(spark, tables_dir, "municipalities"))
    return st.stations_by_code(dim.select("codigo_ibge").distinct(), catalog(spark, tables_dir))


def nearest_stations(spark: SparkSession, tables_dir: str, n: int = st.NEAREST_COUNT) -> DataFrame:
    """Up to n stations within 2 degrees of each municipality centroid."""
    return st.nearest_stations(centroids(spark, tables_dir), catalog(spark, tables_dir), n)


def station_candidates(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START,
                       end: DateLike = PANEL_END) -> DataFrame:
    """Ordered, de-duplicated, operating candidate stations per municipality."""
    cat = catalog(spark, tables_dir)
    return st.station_candidates(stations_by_code(spark, tables_dir),
                                 st.nearest_stations(centroids(spark, tables_dir), cat),
                                 st.station_overlap(cat, start, end))


def stations_with_data(spark: SparkSession, tables_dir: str, start: DateLike,
                       end: DateLike) -> DataFrame:
    """Stations with at least one non-null measure in [start, end].

    Read from the daily rows: every hourly measure has a daily aggregate
    that is non-null exactly when some hourly value is, so the hourly table
    is scanned and shuffled once for both this test and the daily measures.
    """
    return wx.stations_with_measures(daily_in_range(spark, tables_dir, start, end))


def station_failover(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START,
                     end: DateLike = PANEL_END) -> DataFrame:
    """The first candidate with data serves each municipality for the whole range."""
    cands = station_candidates(spark, tables_dir, start, end)
    return st.station_failover(cands, stations_with_data(spark, tables_dir, start, end))


def serving_daily(spark: SparkSession, tables_dir: str, start: DateLike,
                  end: DateLike) -> Served:
    """(municipalities with state, serving station per municipality, daily
    station rows in range) shared by the weather and index jobs.

    Daily rows and serving stations are stored, so that hourly readings and polygons
    are read once, however often a job uses what follows from them, and plans stay small."""
    munis = municipality_states(municipality_dim(read_table(spark, tables_dir, "municipalities")))
    days = saved(daily_in_range(spark, tables_dir, start, end))
    cands = station_candidates(spark, tables_dir, start, end)
    serving = saved(st.station_failover(cands, wx.stations_with_measures(days)).select(
        "codigo_ibge", "cd_station"))
    return munis, serving, days


def weather_by_municipality(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START,
                            end: DateLike = PANEL_END, served: Served | None = None) -> DataFrame:
    """Daily weather of the serving station for every municipality and day."""
    munis, serving, days = served or serving_daily(spark, tables_dir, start, end)
    spine = with_calendar(munis.join(serving, "codigo_ibge", "left"), start, end)
    measures = days.withColumnRenamed("station_code", "cd_station")
    out = spine.join(measures, ["cd_station", "date"], "left")
    return out.select(*WEATHER_JOB_COLUMNS, "uf")


def weather_station_job(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START,
                        end: DateLike = PANEL_END, out_path: str | None = None,
                        served: Served | None = None) -> DataFrame:
    """Daily weather per municipality from its serving station, written as the
    weather source table partitioned by state.  ``served`` is what
    ``serving_daily`` gave for the same range, if another job has it already."""
    rows = weather_by_municipality(spark, tables_dir, start, end, served)
    path = out_path or output_dir(spark, "weather")
    return write_state_rows(rows, path, WEATHER_JOB_COLUMNS)


WEEKLY_JOB_COLUMNS = ["codigo_ibge", "week_end", "cd_station", "globalradiation_max",
                      "precipitation_sum", "temperature_max", "temperature_min", "temperature_mea",
                      "humidity_min", "humidity_mea", "wind_mea", "heatindex_max"]


def weather_weekly_by_municipality(spark: SparkSession, tables_dir: str,
                                   start: DateLike = PANEL_START,
                                   end: DateLike = PANEL_END) -> DataFrame:
    """Weekly weather of each municipality's serving station, with state.

    Weeks end on Sunday; every municipality gets every week from the one
    holding ``start`` to the one holding ``end``.  Measures are the serving
    station's weekly measures over its daily rows in range (empty weeks
    inside the station's span have zero precipitation), null outside that
    span or without a serving station.
    """
    munis, serving, days = serving_daily(spark, tables_dir, start, end)
    weekly = wx.weather_weekly(days).withColumnRenamed("station_code", "cd_station")
    first = F.next_day(F.date_sub(date_lit(start), 1), "Sun")
    last = F.next_day(F.date_sub(date_lit(end), 1), "Sun")
    keys = munis.join(serving, "codigo_ibge", "left")
    spine = spread(keys).select(
        "*", F.explode(F.sequence(first, last, F.expr("interval 7 days"))).alias("week_end"))
    rows = spine.join(weekly, ["cd_station", "week_end"], "left")
    return rows.select(*WEEKLY_JOB_COLUMNS, "uf")


def weather_weekly_job(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START,
                       end: DateLike = PANEL_END, out_path: str | None = None) -> DataFrame:
    """Weekly weather per municipality from its serving station, written
    partitioned by state."""
    rows = weather_weekly_by_municipality(spark, tables_dir, start, end)
    path = out_path or output_dir(spark, "weather_weekly")
    return write_state_rows(rows, path, WEEKLY_JOB_COLUMNS)


def temperature_thresholds(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START,
                           end: DateLike = PANEL_END) -> DataFrame:
    """Per-station percentile thresholds of daily Tmax and Tmin."""
    return ix.temperature_thresholds(daily_in_range(spark, tables_dir, start, end))


def heat_waves(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START,
               end: DateLike = PANEL_END) -> DataFrame:
    """Heat-wave flags, length and intensity per station-day."""
    d = daily_in_range(spark, tables_dir, start, end)
    return ix.heat_waves(d, ix.temperature_thresholds(d))


def cold_waves(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START,
               end: DateLike = PANEL_END) -> DataFrame:
    """Cold-wave flags, length and intensity per station-day."""
    d = daily_in_range(spark, tables_dir, start, end)
    return ix.cold_waves(d, ix.temperature_thresholds(d))


def rolling_precip(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START,
                   end: DateLike = PANEL_END) -> DataFrame:
    """Thirty-row rolling precipitation sum per station."""
    return ix.rolling_precip(daily_in_range(spark, tables_dir, start, end))


def gamma_fit(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START,
              end: DateLike = PANEL_END) -> DataFrame:
    """Zero share and gamma fit of 30-row sums per station and calendar month."""
    fits = ix.gamma_fit(rolling_precip(spark, tables_dir, start, end))
    return fits.select("station_code", "month", "n", "q", "alpha", "beta")


def spi(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START,
        end: DateLike = PANEL_END) -> DataFrame:
    """Standardized precipitation index per station-day."""
    rolling = rolling_precip(spark, tables_dir, start, end)
    return ix.spi(rolling, ix.gamma_fit(rolling))


def parse_oni(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly climate-index values from the index text."""
    return ix.parse_oni(read_table(spark, tables_dir, "oni_lines"))


def oni_asof(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START,
             end: DateLike = PANEL_END) -> DataFrame:
    """Daily climate-index value carried from the latest valued month."""
    return ix.oni_asof(parse_oni(spark, tables_dir), start, end, spark)


def station_indices(days: DataFrame) -> DataFrame:
    """All indices of each station's daily series (thresholds from the same rows).

    One pass over the series: each index adds its columns to the rows of the one before.
    """
    thresholds = ix.temperature_thresholds(days)
    fits = ix.gamma_fit(ix.rolling_precip(days))
    heat = ix.heat_waves(days, thresholds, keep=["heatindex_max", "temperature_min", "precipitation_sum"])
    waves = ["heatindex_max", *INDEX_COLUMNS[1:4]]
    cold = ix.cold_waves(heat, thresholds, keep=[*waves, "precipitation_sum"])
    waves += INDEX_COLUMNS[4:7]
    return ix.spi(ix.rolling_precip(cold, keep=waves), fits, keep=waves).withColumnRenamed("spi", "spi_ind")


def indices_by_municipality(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START,
                            end: DateLike = PANEL_END, served: Served | None = None) -> DataFrame:
    """Per municipality and weather day of its serving station: all indices;
    municipalities without a station get every date with only elnino_ind."""
    munis, serving, days = served or serving_daily(spark, tables_dir, start, end)
    per_station = saved(station_indices(days)).withColumnRenamed("station_code", "cd_station")
    with_station = (munis.join(serving, "codigo_ibge")
                    .join(per_station, "cd_station").drop("cd_station"))
    unserved = with_calendar(munis.join(serving, "codigo_ibge", "left_anti"), start, end)
    for c in INDEX_COLUMNS[:-1]:
        unserved = unserved.withColumn(c, F.lit(None).cast(per_station.schema[c].dataType))
    rows = with_station.unionByName(unserved)
    oni = bounded_broadcast(ix.oni_asof(parse_oni(spark, tables_dir), start, end, spark))
    return rows.join(oni, "date", "left").select("codigo_ibge", "date", *INDEX_COLUMNS, "uf")


def climate_indices(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START,
                    end: DateLike = PANEL_END, out_path: str | None = None,
                    served: Served | None = None) -> DataFrame:
    """Heat index, waves, SPI and climate index per municipality and weather
    day, written as the indices table partitioned by state.  ``served`` as in
    ``weather_station_job``."""
    rows = indices_by_municipality(spark, tables_dir, start, end, served)
    path = out_path or output_dir(spark, "indices")
    columns = ["codigo_ibge", "date", *INDEX_COLUMNS]
    return write_state_rows(rows, path, columns)


def measured_days(spark: SparkSession, tables_dir: str, measure: str, start: DateLike, end: DateLike) -> DataFrame:
    """Non-null values of one daily measure in range, as (station_code, date, value)."""
    days = daily_in_range(spark, tables_dir, start, end)
    return days.select("station_code", "date", F.col(measure).alias("value")).where("value IS NOT NULL")


def station_gap_fill(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START, end: DateLike = PANEL_END,
                     measure: str = "temperature_max", min_days: int = 30) -> DataFrame:
    """One measure of every station and day, missing days estimated from the best nearby station."""
    return station_series.filled_gaps(measured_days(spark, tables_dir, measure, start, end),
                                      read_table(spark, tables_dir, "weather_stations"), start, end, min_days)


def station_breaks(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START, end: DateLike = PANEL_END,
                   factor: float = 10, min_days: int = 90) -> DataFrame:
    """Periods of each station between lasting shifts of its temperatures against nearby stations."""
    return station_series.lasting_shifts(saved(measured_days(spark, tables_dir, "temperature_max", start, end)),
                                         read_table(spark, tables_dir, "weather_stations"), factor, min_days)
