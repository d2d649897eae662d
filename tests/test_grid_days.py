"""Daily and weekly grid values and the latest granule of a day, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

from vigia.operators.grids import daily_on_calendar, latest_granule_daily, weekly_by_iso_week

HOURS = "latitude double, longitude double, variable string, ts timestamp, value double"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_daily_values_on_a_calendar(spark):
    rows = [(0.5, 0.625, "dust", at("2021-12-31T00:30"), 1.0), (0.5, 0.625, "dust", at("2021-12-31T23:30"), 4.0),
            (0.5, 0.625, "dust", at("2021-12-31T12:30"), None), (0.5, 0.625, "salt", at("2022-01-02T12:30"), None),
            (0.5, 0.625, "dust", at("2022-01-04T12:30"), 9.0)]
    days = daily_on_calendar(spark.createDataFrame(rows, HOURS), "2021-12-31", "2022-01-02")
    found = {(r.variable, r.date.day): (r.value_max, r.value_min, r.value_mea) for r in days.collect()}
    none = (None, None, None)
    assert found == {("dust", 31): (4.0, 1.0, 2.5), ("dust", 1): none, ("dust", 2): none,
                     ("salt", 31): none, ("salt", 1): none, ("salt", 2): none}


def test_weeks_pair_the_calendar_year_with_the_iso_week(spark):
    rows = [(0.0, 0.0, "dust", dt.date(2021, 1, d), float(d)) for d in (1, 3, 4, 10)] + [(0.0, 0.0, "dust", dt.date(2021, 12, 31), 7.0)]
    daily = spark.createDataFrame(rows, "latitude double, longitude double, variable string, date date, value_mea double")
    found = {(r.year, r.week): r.value for r in weekly_by_iso_week(daily).collect()}
    assert found == {(2021, 53): 2.0, (2021, 1): 7.0, (2021, 52): 7.0}
    assert {r.value for r in weekly_by_iso_week(daily, "max").collect()} == {3.0, 10.0, 7.0}


def test_the_latest_granule_over_a_municipality_counts(spark):
    granules = spark.createDataFrame([
        (at("2021-05-01T10:00"), 0.0, 0.0, 5.0), (at("2021-05-01T10:00"), 0.0, 1.0, 7.0), (at("2021-05-01T11:00"), 0.0, 0.0, 1.0),
        (at("2021-05-01T11:00"), 0.0, 1.0, None), (at("2021-05-01T10:00"), 9.0, 9.0, 3.0), (at("2021-05-02T10:00"), 9.0, 9.0, None)],
        "granule_time timestamp, latitude double, longitude double, value double")
    cells = spark.createDataFrame([("a", 0.0, 0.0), ("a", 0.0, 1.0), ("b", 9.0, 9.0)], "codigo_ibge string, latitude double, longitude double")
    found = {(r.codigo_ibge, r.date.day): (r.value_max, r.value_min, r.value_mea) for r in latest_granule_daily(granules, cells).collect()}
    # the granule of 11 h doesn't reach b, so the one before it counts there
    assert found == {("a", 1): (1.0, 1.0, 1.0), ("b", 1): (3.0, 3.0, 3.0), ("b", 2): (None, None, None)}
