"""Spatial clusters of admissions on made-up towns, against trying every circle."""

from __future__ import annotations

import math
import random

import pytest

from vigia.operators.admissions import cases_and_base
from vigia.operators.clusters import spatial_clusters
from vigia.plans import admissions

TOWNS = "codigo_ibge string, lon double, lat double, cases long, base long"


def every_circle(towns):
    """Clusters (centre, municipalities, radius, cases, expected, score) by plain loops."""
    total, base = sum(t[3] for t in towns), sum(t[4] for t in towns)
    offers = []
    for centre in towns:
        away = {t[0]: math.hypot(t[1] - centre[1], t[2] - centre[2]) for t in towns}
        best = None
        for radius in sorted(set(away.values())):
            inside = [t for t in towns if away[t[0]] <= radius]
            cases, share = sum(t[3] for t in inside), sum(t[4] for t in inside)
            expected = total * share / base
            if 2 * share > base or cases <= expected:
                continue
            score = cases * math.log(cases / expected)
            if cases < total:
                score += (total - cases) * math.log((total - cases) / (total - expected))
            if best is None or score > best[0] + 1e-9:
                best = score, radius, cases, expected, {t[0] for t in inside}
        if best:
            offers.append((-round(best[0], 9), centre[0], best))
    taken, found = set(), []
    for _, centre, (score, radius, cases, expected, inside) in sorted(offers, key=lambda o: o[:2]):
        if not inside & taken:
            taken |= inside
            found.append((centre, len(inside), radius, cases, expected, score))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_clusters_equal_every_circle(spark, seed):
    rng = random.Random(seed)
    towns = []
    for k in range(64):  # a grid, so that many distances tie; some towns without admissions
        planted = k % 8 < 2 and k // 8 < 2
        base, rate = (200, 0.4) if planted else (rng.choice([0, 50, 100, 200]), 0.1)
        towns.append((f"{k:02}", float(k % 8), float(k // 8), sum(rng.random() < rate for _ in range(base)), base))
    got = spatial_clusters(spark.createDataFrame(towns, TOWNS), seed=7).collect()
    wanted = every_circle(towns)
    assert [r.centre for r in got] == [w[0] for w in wanted]
    for row, want in zip(got, wanted):
        assert tuple(row)[1:6] == pytest.approx(want[1:])
    again = spatial_clusters(spark.createDataFrame(towns[::-1], TOWNS), seed=7).collect()
    assert again == got and got[0].p_value == 0.01 and max(r.p_value for r in got) > 0.1


def test_no_clusters_without_cases_or_towns(spark):
    assert spatial_clusters(spark.createDataFrame([("1", 0.0, 0.0, 0, 5)], TOWNS)).count() == 0
    assert spatial_clusters(spark.createDataFrame([("1", 0.0, 0.0, 5, 5)], TOWNS)).count() == 0
    assert spatial_clusters(spark.createDataFrame([], TOWNS)).count() == 0


def test_base_counts_every_diagnosis(spark):
    rows = [("3550308", "20200101", "J450"), ("355030", "20200102", None), ("355030", "20200103", "A00"),
            ("355030", "20250101", "J450"), ("355030", "bad", "J450"), (None, "20200101", "J450"), ("1", "20200101", "J450")]
    records = spark.createDataFrame(rows, "munic_res string, dt_inter string, diag_princ string")
    dim = spark.createDataFrame([("3550308",)], "codigo_ibge string")
    assert [tuple(r) for r in cases_and_base(records, dim, "asma", "2020-01-01", "2020-12-31").collect()] == [("3550308", 1, 3)]


def test_clusters_of_the_tables(spark, odd):
    rows = admissions.admission_clusters(spark, odd).collect()
    assert all(r.cases > r.expected > 0 and 0 < r.p_value <= 1 for r in rows)
    assert len({r.centre for r in rows}) == len(rows)
