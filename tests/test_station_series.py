"""Filled gaps and lasting shifts of station series, and station files of archives, on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile

import numpy as np
import pytest

from vigia.operators.station_series import cut_points, filled_gaps, lasting_shifts

DAY = dt.date(2021, 1, 1)
STATIONS = "cd_station string, longitude double, latitude double"
VALUES = "station_code string, date date, value double"


def test_gaps_are_filled_from_the_best_helper(spark):
    rnd = np.random.default_rng(2)
    base = rnd.normal(25, 5, 60)
    series = {"A": base, "B": 2 * base - 10, "C": base + rnd.normal(0, 1, 60), "D": np.full(60, 7.0), "far": base, "new": base[:5]}
    hidden = {("A", 3), ("A", 4), ("A", 5), ("B", 4), ("C", 5), ("B", 5)}
    rows = [(s, DAY + dt.timedelta(k), float(v)) for s, values in series.items() for k, v in enumerate(values) if (s, k) not in hidden]
    stations = spark.createDataFrame([("A", 0.0, 0.0), ("B", 2.0, 0.0), ("C", 0.0, 1.0), ("D", 0.0, 0.5), ("far", 9.0, 9.0),
                                      ("new", 0.1, 0.1), ("silent", 0.0, 0.0)], STATIONS)
    found = {(r.station_code, (r.date - DAY).days): r for r in filled_gaps(
        spark.createDataFrame([*rows, ("unknown", DAY, 1.0)], VALUES), stations, DAY, DAY + dt.timedelta(59)).collect()}
    assert len(found) == 6 * 60
    assert (found["A", 3].source_station, found["A", 3].value) == ("B", pytest.approx(base[3]))
    both = [k for k in range(60) if k not in (3, 4, 5)]
    slope, start = np.polyfit(series["C"][both], base[both], 1)
    assert found["A", 4].source_station == "C" and found["A", 4].value == pytest.approx(start + slope * series["C"][4])
    assert found["A", 4].error == pytest.approx(np.sqrt(np.mean((base[both] - start - slope * series["C"][both]) ** 2)))
    assert found["A", 5].value is None and found["A", 5].source_station is None
    assert found["A", 6].value == base[6] and found["A", 6].error is None
    assert found["new", 30].value is None


def test_cut_points_equal_trying_every_split():
    rnd = np.random.default_rng(3)
    for case in range(40):
        n, least = int(rnd.integers(1, 15)), 3
        x = rnd.normal(0, 1, n) + np.repeat([0, rnd.integers(0, 6)], [n // 2, n - n // 2])
        if case % 10 == 0:
            x = np.full(n, 4.2)
        charge, best = 1.5 * x.var() * np.log(n), None
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n // least + 1)):
            edges = [0, *cuts, n]
            parts = [x[a:b] for a, b in zip(edges, edges[1:])]
            if cuts and min(map(len, parts)) < least:
                continue
            cost = round(sum(((p - p.mean()) ** 2).sum() for p in parts) + charge * len(cuts), 9), len(cuts)
            if best is None or cost < best[0]:
                best = cost, edges[:-1]
        assert cut_points(x, 1.5, least) == best[1]


def test_a_moved_station_shows_a_shift(spark):
    rnd = np.random.default_rng(5)
    base = rnd.normal(25, 4, 300)
    series = {"A": base + np.where(np.arange(300) < 120, 0, 3), "B": base + rnd.normal(0, 0.2, 300), "C": base, "alone": base}
    rows = [(s, DAY + dt.timedelta(k), float(v)) for s, values in series.items() for k, v in enumerate(values)]
    stations = spark.createDataFrame([("A", 0.0, 0.0), ("B", 1.5, 0.0), ("C", 0.0, 1.0), ("alone", 9.0, 9.0)], STATIONS)
    found = lasting_shifts(spark.createDataFrame(rows, VALUES), stations).where("station_code = 'A'").orderBy("period").collect()
    assert [(r.period, r.days, (r.first_date - DAY).days) for r in found] == [(1, 120, 0), (2, 180, 120)]
    assert found[0].shift is None and found[1].shift == pytest.approx(3, abs=0.1)
