"""Source coverage and heat-wave admissions on a few made-up days, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from vigia.plans import coverage


def day(number: int) -> dt.date:
    return dt.date(2023, 1, number)


def test_coverage_counts_days_and_gaps(spark):
    daily = spark.createDataFrame(
        [("1", day(2), "s", 1.0, None), ("1", day(2), "s", None, 2.0), ("1", day(6), "s", 0.0, None),
         ("1", day(7), "s", None, None), ("2", day(1), "s", 1.0, 1.0), ("2", day(2), "s", 1.0, 1.0)],
        "codigo_ibge string, date date, cd_station string, a double, b double")
    days = coverage.days_with_data(daily).selectExpr("*", "'x' AS source")
    keys = spark.createDataFrame([("1", "x"), ("2", "x"), ("3", "x")], "codigo_ibge string, source string")
    got = {r[0]: tuple(r)[2:] for r in coverage.coverage(days, keys, day(1), day(8)).collect()}
    assert got == {"1": (8, 2, day(2), day(6), 3), "2": (8, 2, day(1), day(2), 6), "3": (8, 0, None, None, 8)}
    both = coverage.coverage(days, keys, day(1), day(2)).where("codigo_ibge = '2'").first()
    assert both["longest_gap"] == 0
