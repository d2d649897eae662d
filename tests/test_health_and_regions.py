"""Exposure effects, regional heat-wave events, neighbours, cell weights and nowcasts against plain calculations."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from vigia.operators.exposure import fit_exposures
from vigia.operators.nowcast import monthly_nowcast

REGIONS = ("codigo_ibge string, muni_file string, "
           "polygons array<struct<part int, hole boolean, ring array<struct<lon double, lat double>>>>")


def ring(*points: tuple[float, float], hole: bool = False, part: int = 0) -> tuple:
    return part, hole, [(float(x), float(y)) for x, y in (*points, points[0])]


def square(x: float, y: float, side: float = 1.0, hole: bool = False) -> tuple:
    return ring((x, y), (x + side, y), (x + side, y + side), (x, y + side), hole=hole)


def log_likelihood(strata: dict, beta: np.ndarray) -> float:
    total = 0.0
    for rows in strata.values():
        x, y = np.array([r[1] for r in rows]), np.array([r[0] for r in rows])
        slope = x @ beta
        total += (y * slope).sum() - y.sum() * np.log(np.exp(slope).sum())
    return total


def test_exposure_effects_maximise_the_likelihood(spark):
    rnd = random.Random(8)
    rows, strata = [], {}
    for code, offset in itertools.product(("a", "b", "c"), range(0, 365, 2)):
        day = dt.date(2021, 1, 1) + dt.timedelta(offset)
        x = rnd.gauss(25, 4), rnd.choice([0.0, 0.0, 5.0, 20.0])
        cases = np.random.default_rng(offset).poisson(np.exp(0.08 * (x[0] - 25) - 0.03 * x[1]))
        rows.append((code, day, int(cases), *x))
        strata.setdefault((code, day.month, day.weekday()), []).append((int(cases), x))
    counted = {k: v for k, v in strata.items() if len(v) > 1 and sum(r[0] for r in v)}
    schema = "codigo_ibge string, date date, cases long, heat double, rain double"
    table = spark.createDataFrame([*rows, ("a", dt.date(2022, 1, 1), 5, None, 1.0)], schema)
    found = fit_exposures(table, ["heat", "rain"]).collect()
    assert [r.exposure for r in found] == ["heat", "rain"]
    assert {(r.days, r.cases) for r in found} == {(sum(map(len, counted.values())), sum(r[0] for v in counted.values() for r in v))}
    beta = np.array([r.beta for r in found])
    best = log_likelihood(counted, beta)
    steps = np.array([1e-3, 1e-3])
    for signs in itertools.product((-1, 0, 1), repeat=2):
        if any(signs):
            assert log_likelihood(counted, beta + steps * signs) < best
    curvature = np.array([[-(log_likelihood(counted, beta + (i + j) * 1e-3) - log_likelihood(counted, beta + (i - j) * 1e-3)
                             - log_likelihood(counted, beta - (i - j) * 1e-3) + log_likelihood(counted, beta - (i + j) * 1e-3)) / 4e-6
                           for j in np.eye(2)] for i in np.eye(2)])
    assert [r.std_error for r in found] == pytest.approx(np.sqrt(np.diag(np.linalg.inv(curvature))), rel=1e-3)
    assert found[0].rate_ratio == pytest.approx(np.exp(beta[0]))


def test_no_effect_without_a_single_finite_maximum(spark):
    schema = "codigo_ibge string, date date, cases long, x double, y double"
    days = [dt.date(2021, 3, 1) + dt.timedelta(7 * k) for k in range(4)]
    hottest = spark.createDataFrame([("a", d, int(k == 3), float(k), 1.0) for k, d in enumerate(days)], schema)
    mixed = spark.createDataFrame([("a", d, int(k == 2), float(k), 2.0 * k) for k, d in enumerate(days)], schema)
    for table, exposures in ((hottest, ["x"]), (hottest, ["y"]), (mixed, ["x", "y"]), (mixed.limit(0), ["x"])):
        assert all(r.beta is r.std_error is r.rate_ratio is None for r in fit_exposures(table, exposures).collect())
    assert fit_exposures(mixed, ["x"]).first().beta is not None


def test_nowcast_scales_recent_months(spark):
    arrived = [("SP", 1, d, n) for d, n in enumerate([40, 20, 10, 5, 3, 1, 1])]
    arrived += [("SP", 7, 0, 30), ("SP", 7, 1, 12), ("SP", 8, 0, 20), ("RJ", 8, 0, 7), ("RJ", 8, 1, 100), ("RJ", 2, -1, 2), ("RJ", 2, 9, 3)]
    rows = [(uf, dt.date(2022, m, 5), 2022, m + d) for uf, m, d, n in arrived for _ in range(n)]
    records = spark.createDataFrame(rows, "uf string, date date, ano_cmpt int, mes_cmpt int")
    found = {(r.uf, r.month.month): r for r in monthly_nowcast(records, dt.date(2022, 8, 15)).collect()}
    assert {k: r.reported for k, r in found.items()} == {("SP", 1): 80, ("SP", 7): 42, ("SP", 8): 20, ("RJ", 8): 7, ("RJ", 2): 5}
    factors = [(60 + 42 + 2) / (40 + 30 + 2), (70 + 2) / (60 + 2), (75 + 2) / (70 + 2), (78 + 2) / (75 + 2), (79 + 2) / (78 + 2), (80 + 5) / (79 + 2)]
    assert found["SP", 8].completeness == pytest.approx(1 / np.prod(factors))
    assert found["SP", 7].estimated == pytest.approx(42 * np.prod(factors[1:]))
    assert found["SP", 1].completeness == found["RJ", 2].completeness == 1
    assert monthly_nowcast(records.where("month(date) = 8"), dt.date(2022, 8, 15)).first().completeness is None
