"""Sinusoidal raster pixels: forward and inverse grid transforms agree, fill
values are removed before scaling, and the daily statistics weight tiles by
their pixel counts."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from vigia.functions import geometry as geo
from vigia.operators import raster

SQUARE = [(-47.0, -23.0), (-46.0, -23.0), (-46.0, -22.0), (-47.0, -22.0), (-47.0, -23.0)]


def test_pixel_centre_round_trip(spark):
    pts = spark.createDataFrame([(-46.6, -23.5), (-60.0, -3.1), (-35.2, -8.05)], "lon double, lat double")
    tiles = pts.select("lon", "lat", *geo.sinusoidal_tile(F.col("lon"), F.col("lat")))
    back = tiles.select("lon", "lat", *[c.alias(f"centre_{n}") for c, n in zip(
        geo.sinusoidal_pixel_centre(F.col("h"), F.col("v"), F.col("row"), F.col("col")),
        ("lon", "lat"))]).collect()
    assert len(back) == 3
    for r in back:
        # the pixel centre is within one pixel (about 1 km) of the point
        assert abs(r["centre_lon"] - r["lon"]) * math.cos(math.radians(r["lat"])) < 0.01
        assert abs(r["centre_lat"] - r["lat"]) < 0.01


def test_mask_scaling_and_weighted_mean(spark):
    regions = spark.createDataFrame(
        [("sq.shp", "3500001", [{"part": 1, "hole": False,
                                 "ring": [{"lon": a, "lat": b} for a, b in SQUARE]}])],
        "muni_file string, codigo_ibge string, polygons array<struct<part int, hole boolean, "
        "ring array<struct<lon double, lat double>>>>")
    inside = spark.createDataFrame([(-46.5, -22.5), (-46.2, -22.8)], "lon double, lat double")
    outside = spark.createDataFrame([(-48.5, -22.5)], "lon double, lat double")
    day = dt.date(2023, 5, 1)

    def pixels(points, raws, orbit):
        placed = points.select(*geo.sinusoidal_tile(F.col("lon"), F.col("lat"))).collect()
        return [(p["h"], p["v"], p["row"], p["col"], orbit, day, raw, -28672, 0.001, 0.0)
                for p, raw in zip(placed, raws)]

    rows = (pixels(inside, [100, -28672], 1) + pixels(inside, [300, 500], 2)
            + pixels(outside, [900], 1))
    df = spark.createDataFrame(rows, "h int, v int, row int, col int, orbit int, date date, raw int, "
                                     "fill_value int, scale_factor double, add_offset double")
    masked = raster.raster_mask(df, regions)
    assert masked.count() == 4 and masked.where("aod IS NULL").count() == 1
    out = raster.aod_daily(masked).first()
    values = [0.1, 0.3, 0.5]
    assert math.isclose(out["aod_max"], 0.5) and math.isclose(out["aod_min"], 0.1)
    assert math.isclose(out["aod_mea"], sum(values) / len(values)) and out["pixels"] == 3


def test_tile_arrays_to_pixels(spark):
    tiles = spark.createDataFrame([(13, 11, 1, dt.date(2023, 5, 1), [10, -28672, 30, 40], -28672, 0.001, 0.0)],
                                  "h int, v int, orbit int, date date, values array<int>, "
                                  "fill_value int, scale_factor double, add_offset double")
    px = sorted((r["row"], r["col"], r["raw"]) for r in raster.tile_pixels(tiles, 2).collect())
    assert px == [(0, 0, 10), (0, 1, -28672), (1, 0, 30), (1, 1, 40)]
