"""Aerosol, gas-column and optical-depth jobs on small made-up grids with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from vigia.plans import panel
from vigia.sources.tables import AEROSOL_VARIABLES, SCHEMAS

D1, D2 = dt.date(2023, 1, 1), dt.date(2023, 1, 2)


def square(lon: float, lat: float, side: float):
    corners = [(0, 0), (side, 0), (side, side), (0, side), (0, 0)]
    return [(0, False, [(lon + x, lat + y) for x, y in corners])]


@pytest.fixture
def tables(spark, tmp_path):
    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")

    write("municipalities", [
        ("a", "1100015", None, "A", "RO", square(0.1, 0.1, 0.2)),
        ("b", "1200013", None, "B", "AC", square(5.0, 5.0, 1.0)),
        ("flat", "1300029", None, "C", "AM", square(7.0, 7.0, 0.0)),
        ("nameless", None, None, "D", "AM", square(0.1, 0.1, 0.2))])

    def hour(at, lat, lon, value):
        return at, lat, lon, *[value] * len(AEROSOL_VARIABLES)

    write("aerosol_hourly", [
        hour(dt.datetime(2023, 1, 1, 0, 30), 0.0, 0.0, 1.0), hour(dt.datetime(2023, 1, 1, 23, 30), 0.0, 0.0, 3.0),
        hour(dt.datetime(2023, 1, 1, 5, 30), 0.0, 0.0, float("nan")),
        hour(dt.datetime(2023, 1, 1, 6, 30), 0.0, 0.0, None),
        hour(dt.datetime(2023, 1, 1, 0, 30), 0.5, 0.0, 99.0), hour(dt.datetime(2023, 1, 3, 0, 30), 0.0, 0.0, 99.0)])
    fill = -1.2676506002282294e30
    write("gas_grids", [
        ("g1", "NO2", D1, 0.125, 0.125, 2.69e16), ("g1", "NO2", D1, 0.3, 0.3, -2.69e16),
        ("g2", "NO2", D1, 0.125, 0.125, fill), ("g2", "NO2", D1, 5.5, 5.5, 5.38e16),
        ("g1", "NO2", D1, 5.5, 5.5, 2.69e16), ("o1", "O3", D2, 5.5, 5.5, 250.0), ("o1", "O3", D2, 5.6, 5.5, None),
        ("o1", "O3", D2, 5.7, 5.5, float("nan"))])
    # line 235 of tile (18, 8) lies at 0.1875 degrees north; pixels 2 to 6 of it are in the first square
    line = [-1] * 240
    line[1], line[2], line[6], line[7] = 500, 10, 30, 500
    write("aod_rasters", [("r1", D1, 18, 8, 0, 235, -1, 0.1, 0.5, line), ("r1", D1, 18, 8, 1, 235, 30, 0.1, 0.5, line[:3]),
                          ("r2", D2, 18, 8, 0, 235, -1, 0.1, 0.5, None), ("r2", D2, 18, 8, 0, 10, -1, 0.1, 0.5, line)])
    return str(tmp_path)


def by_key(rows):
    return {(r["codigo_ibge"], r["date"]): r for r in rows.collect()}


def test_panel_offers_the_atmosphere_sources(spark, tables):
    got = by_key(panel.select_sources(spark, tables, ["omi", "modis"], D1, D2))
    assert got["1100015", D1]["no2omi_max"] == 1.0 and got["1100015", D1]["aodterramodis_max"] == 3.5
