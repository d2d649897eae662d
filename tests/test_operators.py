"""Operators checked against brute-force Python on small rows built here,
including odd rows (nulls, ties, boundary points, holes)."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from statistics import NormalDist

import numpy as np
import pytest
from vigia.operators import spatial as sp
from vigia.plans import weather

D0 = dt.date(2023, 1, 1)


def test_nearest_target_matches_brute_force(spark):
    rnd = random.Random(3)
    pts = [(f"p{i}", rnd.uniform(-5e6, 5e6), rnd.uniform(-3e6, 3e6)) for i in range(300)]
    tgs = [(i, rnd.uniform(-5e6, 5e6), rnd.uniform(-3e6, 3e6)) for i in range(40)]
    tgs.append((99, tgs[0][1], tgs[0][2]))  # exact tie with target 0: the lower key wins
    got = {r[0]: (r[1], r[2]) for r in sp.nearest_target(
        spark.createDataFrame(pts, "key string, x double, y double"),
        spark.createDataFrame(tgs, "t long, tx double, ty double"), "key", "t").collect()}
    for k, x, y in pts:
        best = min(tgs, key=lambda t: (math.hypot(t[1] - x, t[2] - y), t[0]))
        assert got[k][0] == best[0]
        assert math.isclose(got[k][1], math.hypot(best[1] - x, best[2] - y), rel_tol=1e-9)


def test_points_in_regions_boundary_and_hole(spark):
    square = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]
    hole = [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)]
    east = [(4.0, 0.0), (8.0, 0.0), (8.0, 4.0), (4.0, 4.0), (4.0, 0.0)]
    poly = lambda ring, part, is_hole: {"part": part, "hole": is_hole,
                                        "ring": [{"lon": a, "lat": b} for a, b in ring]}
    regions = spark.createDataFrame(
        [("a.shp", "0000001", [poly(square, 1, False), poly(hole, 1, True)]),
         ("b.shp", "0000002", [poly(east, 1, False)])],
        "muni_file string, codigo_ibge string, polygons array<struct<part int, hole boolean, "
        "ring array<struct<lon double, lat double>>>>")
    points = spark.createDataFrame(
        [("in", 3.0, 3.0), ("hole", 1.5, 1.5), ("hole_edge", 1.0, 1.5), ("shared", 4.0, 2.0),
         ("out", 9.0, 1.0), ("corner", 0.0, 0.0)], "id string, longitude double, latitude double")
    got = sorted((r[0], r[1]) for r in sp.points_in_regions(points, regions)
                 .select("id", "codigo_ibge").collect())
    assert got == [("corner", "0000001"), ("hole_edge", "0000001"), ("in", "0000001"),
                   ("shared", "0000001"), ("shared", "0000002")]


def _shape_by_bisection(a_stat):
    def psi(x, h=1e-6):
        return (math.lgamma(x + h) - math.lgamma(x - h)) / (2 * h)
    lo, hi = 1e-6, 1e6
    for _ in range(200):
        mid = math.sqrt(lo * hi)
        if math.log(mid) - psi(mid) > a_stat:
            lo = mid
        else:
            hi = mid
    return math.sqrt(lo * hi)


def _gamma_cdf(x, shape, scale, steps=200000):
    grid = np.linspace(0, x, steps + 1)
    mid = (grid[:-1] + grid[1:]) / 2
    dens = np.exp((shape - 1) * np.log(mid / scale) - mid / scale - math.lgamma(shape)) / scale
    return float(dens.sum() * (grid[1] - grid[0]))


def test_spi_matches_brute_force_on_station_rows(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rolling = {(r["station_code"], r["date"]): r["precip_30"]
               for r in weather.rolling_precip(spark, tables).collect()}
    fits = {(r["station_code"], r["month"]): r for r in weather.gamma_fit(spark, tables).collect()}
    assert fits
    for (station, month), fit in fits.items():
        xs = [v for (s, d), v in rolling.items() if s == station and d.month == month and v is not None]
        assert fit["n"] == len(xs) and math.isclose(fit["q"], sum(v == 0 for v in xs) / len(xs))
        pos = [v for v in xs if v > 0]
        if len(set(pos)) >= 2:
            mean = sum(pos) / len(pos)
            alpha = _shape_by_bisection(math.log(mean) - sum(math.log(v) for v in pos) / len(pos))
            assert math.isclose(fit["alpha"], alpha, rel_tol=1e-5)
            assert math.isclose(fit["beta"], mean / alpha, rel_tol=1e-5)
    for r in weather.spi(spark, tables).collect():
        x = rolling[(r["station_code"], r["date"])]
        fit = fits.get((r["station_code"], r["date"].month))
        if x is None or fit is None or fit["alpha"] is None:
            continue
        p = fit["q"] + (1 - fit["q"]) * _gamma_cdf(x, fit["alpha"], fit["beta"]) if x > 0 else fit["q"]
        want = NormalDist().inv_cdf(min(max(p, 0.0001), 0.9999))
        assert math.isclose(r["spi"], want, abs_tol=2e-3), (r, want)


def test_polygon_without_area_has_no_centroid(spark):
    from vigia.operators.spatial import municipality_centroids
    kind = "codigo_ibge string, polygons array<struct<hole: boolean, ring: array<struct<lon: double, lat: double>>>>"
    flat = [(False, [(0.0, 0.0), (1.0, 1.0), (0.0, 0.0)])]
    square = [(False, [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0), (0.0, 0.0)])]
    rows = municipality_centroids(spark.createDataFrame([("1", flat), ("2", square)], kind)).orderBy("codigo_ibge").collect()
    assert [(r.lon, r.lat) for r in rows] == [(None, None), (1.0, 1.0)]
