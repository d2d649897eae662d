"""Panel assembly on small built frames: calendar merge with clash renaming,
template forcing, per-source writes with null calendars, source choice."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from vigia.plans import panel as plans
from vigia.plans import weather
from vigia.sources import sinks

D1, D2 = dt.date(2023, 1, 1), dt.date(2023, 1, 2)


def test_write_source_fills_missing_municipalities(spark):
    source = spark.createDataFrame([("0000001", D1, 5.0)],
                                   "codigo_ibge string, date date, pm10_max double")
    munis = spark.createDataFrame([("0000001", "SP"), ("0000002", "RJ")],
                                  "codigo_ibge string, uf string")
    out = tempfile.mkdtemp(prefix="source-") + "/pm"
    written = sinks.write_source(source, munis, D1, D2, out)
    rows = sorted((r["codigo_ibge"], r["date"], r["pm10_max"]) for r in written.collect())
    assert rows == [("0000001", D1, 5.0), ("0000002", D1, None), ("0000002", D2, None)]
    assert written.columns[:2] == ["codigo_ibge", "date"]


def test_unknown_source_names_are_errors(spark, small):
    with pytest.raises(ValueError):
        plans.select_sources(spark, small, ["inmet", "nowhere"])


def test_climate_indices_compose_station_series(spark, small):
    out = tempfile.mkdtemp(prefix="indices-") + "/i"
    got = weather.climate_indices(spark, small, out_path=out)
    serving = weather.station_failover(spark, small).select("codigo_ibge", "cd_station")
    per_station = (weather.heat_waves(spark, small)
                   .join(weather.cold_waves(spark, small), ["station_code", "date"])
                   .join(weather.spi(spark, small), ["station_code", "date"])
                   .withColumnRenamed("station_code", "cd_station"))
    want = serving.join(per_station, "cd_station").select(
        "codigo_ibge", "date", "heatwave_has", "heatwaveduration_sum", "coldwave_has", "spi")
    served = got.join(serving.select("codigo_ibge"), "codigo_ibge")
    key = lambda r: (r[0], r[1])
    a = sorted(((r["codigo_ibge"], r["date"], r["heatwave_has"], r["heatwaveduration_sum"],
                 r["coldwave_has"], r["spi_ind"]) for r in served.collect()), key=key)
    b = sorted((tuple(r) for r in want.collect()), key=key)
    assert a and a == b
    unserved = got.join(serving.select("codigo_ibge"), "codigo_ibge", "left_anti")
    assert unserved.where(F.col("heatwave_has").isNotNull() | F.col("spi_ind").isNotNull()).count() == 0
    oni = {r["date"]: r["elnino_ind"] for r in weather.oni_asof(spark, small).collect()}
    assert all(r["elnino_ind"] == oni[r["date"]] for r in got.select("date", "elnino_ind").distinct().collect())


def test_indices_alone_keep_only_index_columns(spark, small):
    got = plans.select_sources(spark, small, ["Indices"], "2023-12-01", "2023-12-31")
    assert got.columns == ["codigo_ibge", "date", "indices_heatindex_max", "heatwave_has",
                           "heatwaveduration_sum", "heatwaveintensity_ind", "coldwave_has",
                           "coldwaveduration_sum", "coldwaveintensity", "spi_ind", "elnino_ind"]
    municipalities = got.select("codigo_ibge").distinct().count()
    assert municipalities > 0 and got.count() == municipalities * 31


def test_indices_follow_from_stored_rows_in_one_pass_over_each_series(spark, small):
    """Separate passes joined together make a plan that takes more memory than the data."""
    _, serving, days = weather.serving_daily(spark, small, D1, D2)
    assert not serving.inputFiles() and not days.inputFiles()
    plan = weather.station_indices(days)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 3  # thresholds of hot and of cold days, monthly fits


def test_station_days_are_read_once_for_weather_and_indices(spark, small, monkeypatch):
    calls, read = [], weather.serving_daily
    monkeypatch.setattr(weather, "serving_daily", lambda *range_: calls.append(range_) or read(*range_))
    tables = dict(plans.source_tables(spark, small, ["weather", "indices"], D1, D2))
    assert len(calls) == 1 and all(table.count() > 0 for table in tables.values())
