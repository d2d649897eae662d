"""Daily station weather maintained from hourly readings arriving as files.

Readings of a day may arrive after later days; each batch adds mergeable
partials (max, min, sum, count per station-day), so late rows still count
and the final result equals the batch daily measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigia.operators import weather as wx
from vigia.session import output_dir
from vigia.sources.tables import SCHEMAS, table_files
from vigia.streaming.incremental import read_partials, run_to_partials


def reading_files(spark: SparkSession, source_path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["station_readings"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_path)


def weather_daily_stream(spark: SparkSession, tables_dir: str, source_path: str | None = None,
                         state_path: str | None = None) -> DataFrame:
    """Process the reading files available now and return the current daily
    measures per station; reruns with the same ``state_path`` resume."""
    stream = reading_files(spark, source_path or table_files(tables_dir, "station_readings"))
    state = state_path or output_dir(spark, "weather_daily_stream")

    def partial(batch: DataFrame) -> DataFrame:
        return wx.partial_daily(wx.standardize_hourly(batch))

    run_to_partials(stream, partial, f"{state}/partials", f"{state}/checkpoint")
    return wx.finish_daily(read_partials(stream, partial, f"{state}/partials"))
