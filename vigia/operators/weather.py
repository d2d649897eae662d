"""Hourly station readings -> typed hours -> daily and weekly measures.

Daily aggregation groups by (station, day): map-side partial aggregation
collapses each task's hours before the shuffle, so the shuffled volume is
about one row per station-day per task whatever the hourly volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions import weather as fw

DAILY_MEASURES = ["globalradiation_max", "globalradiation_min", "globalradiation_mea",
                  "precipitation_sum", "temperature_max", "temperature_min", "temperature_mea",
                  "humidity_min", "humidity_mea", "wind_mea", "heatindex_max", "heatindex_min",
                  "heatindex_mea"]


def standardize_hourly(readings: DataFrame) -> DataFrame:
    """Typed hourly rows: dt_medicao, hour and the eight measures as doubles."""
    return readings.select(
        "station_code",
        fw.reading_date(F.col("data")).alias("dt_medicao"),
        fw.reading_hour(F.col("hora_utc")).alias("hour"),
        *[fw.decimal_comma(F.col(c)).alias(c) for c in fw.HOURLY_MEASURES])


def with_heat_index(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("heat_index", fw.heat_index_hourly(F.col("tem_ins"), F.col("umd_ins")))


def weather_daily(hourly: DataFrame) -> DataFrame:
    """Thirteen daily measures per (station_code, date) from typed hours."""
    h = with_heat_index(hourly.where(F.col("dt_medicao").isNotNull()))
    return (h.groupBy("station_code", F.col("dt_medicao").alias("date"))
            .agg((F.max("rad_glo") / 1000).alias("globalradiation_max"),
                 (F.min("rad_glo") / 1000).alias("globalradiation_min"),
                 (F.avg("rad_glo") / 1000).alias("globalradiation_mea"),
                 F.sum("chuva").alias("precipitation_sum"),
                 F.max("tem_max").alias("temperature_max"),
                 F.min("tem_min").alias("temperature_min"),
                 F.avg("tem_ins").alias("temperature_mea"),
                 F.min("umd_min").alias("humidity_min"),
                 F.avg("umd_ins").alias("humidity_mea"),
                 F.avg("ven_vel").alias("wind_mea"),
                 F.max("heat_index").alias("heatindex_max"),
                 F.min("heat_index").alias("heatindex_min"),
                 F.avg("heat_index").alias("heatindex_mea")))


def weather_weekly(daily: DataFrame) -> DataFrame:
    """Weekly measures per station, weeks ending on Sunday, every week from the
    station's first to its last week with data (empty weeks included)."""
    week_end = F.next_day(F.date_sub(F.col("date"), 1), "Sun")
    weekly = (daily.withColumn("week_end", week_end)
              .groupBy("station_code", "week_end")
              .agg(F.max("globalradiation_max").alias("globalradiation_max"),
                   F.min("globalradiation_min").alias("globalradiation_min"),
                   F.avg("globalradiation_mea").alias("globalradiation_mea"),
                   F.sum("precipitation_sum").alias("precipitation_sum"),
                   F.max("temperature_max").alias("temperature_max"),
                   F.min("temperature_min").alias("temperature_min"),
                   F.avg("temperature_mea").alias("temperature_mea"),
                   F.min("humidity_min").alias("humidity_min"),
                   F.avg("humidity_mea").alias("humidity_mea"),
                   F.avg("wind_mea").alias("wind_mea"),
                   F.max("heatindex_max").alias("heatindex_max"),
                   F.min("heatindex_min").alias("heatindex_min"),
                   F.avg("heatindex_mea").alias("heatindex_mea")))
    spans = weekly.groupBy("station_code").agg(F.min("week_end").alias("first"),
                                               F.max("week_end").alias("last"))
    spine = spans.select("station_code", F.explode(
        F.sequence("first", "last", F.expr("interval 7 days"))).alias("week_end"))
    out = spine.join(weekly, ["station_code", "week_end"], "left")
    return out.withColumn("precipitation_sum", F.coalesce("precipitation_sum", F.lit(0.0)))


def heat_index_nws_daily(daily: DataFrame) -> DataFrame:
    """Daily heat index from daily temperature and humidity (NWS procedure)."""
    rh_max = F.coalesce(F.col("humidity_min"), F.col("humidity_mea"))
    return daily.select(
        "station_code", "date",
        fw.heat_index_nws(F.col("temperature_max"), rh_max).alias("heatindex_max"),
        F.lit(None).cast("double").alias("heatindex_min"),
        fw.heat_index_nws(F.col("temperature_mea"), F.col("humidity_mea")).alias("heatindex_mea"))


# Daily measures that are non-null exactly when some hourly value of one of
# the eight hourly measures is.
EVIDENCE_MEASURES = ("globalradiation_max", "precipitation_sum", "temperature_max",
                     "temperature_min", "temperature_mea", "humidity_min", "humidity_mea",
                     "wind_mea")


def stations_with_measures(daily: DataFrame) -> DataFrame:
    """Distinct stations (as cd_station) with a daily row holding any measure."""
    cond = F.lit(False)
    for c in EVIDENCE_MEASURES:
        cond = cond | F.col(c).isNotNull()
    return daily.where(cond).select(F.col("station_code").alias("cd_station")).distinct()


# Daily measure -> (hourly column, how it combines); means are carried as
# sum and count so partial results of separate batches merge exactly.
DAILY_SPEC = {
    "globalradiation_max": ("rad_glo", "max"), "globalradiation_min": ("rad_glo", "min"),
    "globalradiation_mea": ("rad_glo", "mean"), "precipitation_sum": ("chuva", "sum"),
    "temperature_max": ("tem_max", "max"), "temperature_min": ("tem_min", "min"),
    "temperature_mea": ("tem_ins", "mean"), "humidity_min": ("umd_min", "min"),
    "humidity_mea": ("umd_ins", "mean"), "wind_mea": ("ven_vel", "mean"),
    "heatindex_max": ("heat_index", "max"), "heatindex_min": ("heat_index", "min"),
    "heatindex_mea": ("heat_index", "mean"),
}
RADIATION_SCALE = {"rad_glo": 1000.0}


def partial_daily(hourly: DataFrame) -> DataFrame:
    """Mergeable per-(station_code, date) partials of typed hourly rows:
    max, min, sum and non-null count of each hourly column."""
    h = with_heat_index(hourly.where(F.col("dt_medicao").isNotNull()))
    sources = sorted({src for src, _ in DAILY_SPEC.values()})
    aggs = []
    for c in sources:
        aggs += [F.max(c).alias(f"{c}__max"), F.min(c).alias(f"{c}__min"),
                 F.sum(c).alias(f"{c}__sum"), F.count(c).alias(f"{c}__n")]
    return h.groupBy("station_code", F.col("dt_medicao").alias("date")).agg(*aggs)


def finish_daily(partials: DataFrame) -> DataFrame:
    """Merge partials of any number of batches into the 13 daily measures."""
    sources = sorted({src for src, _ in DAILY_SPEC.values()})
    merged = partials.groupBy("station_code", "date").agg(
        *[agg(f"{c}__{kind}").alias(f"{c}__{kind}") for c in sources
          for kind, agg in (("max", F.max), ("min", F.min), ("sum", F.sum), ("n", F.sum))])
    out = []
    for name, (src, how) in DAILY_SPEC.items():
        scale = RADIATION_SCALE.get(src, 1.0)
        if how in ("max", "min"):
            value = F.col(f"{src}__{how}")
        else:
            n = F.col(f"{src}__n")
            total = F.when(n > 0, F.col(f"{src}__sum"))
            value = total if how == "sum" else total / n
        out.append((value / scale if scale != 1.0 else value).alias(name))
    return merged.select("station_code", "date", *out)
