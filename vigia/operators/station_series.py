"""Daily station series against those of nearby stations: filled gaps and lasting shifts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.operators.calendar import DateLike, with_calendar
from vigia.operators.joins import bounded_broadcast
from vigia.operators.spatial import nearest_within
from vigia.operators.stations import NEAREST_MAX_DEG
from vigia.operators.stored import saved


def nearby_stations(stations: DataFrame, max_deg: float = NEAREST_MAX_DEG) -> DataFrame:
    """Ordered pairs (station_code, helper) of different stations at most ``max_deg`` degrees apart."""
    points = stations.select(F.col("cd_station").alias("station_code"), F.col("longitude").alias("lon"),
                             F.col("latitude").alias("lat"))
    targets = points.select(F.col("station_code").alias("helper"), F.col("lon").alias("t_lon"), F.col("lat").alias("t_lat"))
    return nearest_within(points, targets, max_deg).where("station_code != helper").select("station_code", "helper")


def _beside(values: DataFrame, pairs: DataFrame) -> DataFrame:
    """The values of each station's helpers, as (station_code, date, helper, other)."""
    others = values.select(F.col("station_code").alias("helper"), "date", F.col("value").alias("other"))
    return others.join(bounded_broadcast(pairs), "helper")


def filled_gaps(values: DataFrame, stations: DataFrame, start: DateLike, end: DateLike, min_days: int = 30) -> DataFrame:
    """Every date of every station with values: its own value, or one estimated from the best helper.

    ``values`` has station_code, date and a non-null value, each date once.  A helper needs
    ``min_days`` dates in common, on which a straight line through its values gives the
    station's; ``error`` is the root of the mean squared distance from that line.  The
    helper of the lowest error that measured on the missing date is used, the lower code
    of equals.
    """
    values = saved(values.join(stations.select(F.col("cd_station").alias("station_code")), "station_code", "left_semi"))
    beside = _beside(values, saved(nearby_stations(stations)))
    common = values.join(beside, ["station_code", "date"])
    squares = F.regr_syy("value", "other") - F.regr_sxy("value", "other") ** 2 / F.regr_sxx("value", "other")
    lines = (common.groupBy("station_code", "helper")
             .agg(F.count("*").alias("days"), F.min("other").alias("low"), F.max("other").alias("high"),
                  F.when(F.min("other") < F.max("other"), F.struct(
                      F.regr_intercept("value", "other").alias("a"), F.regr_slope("value", "other").alias("b"),
                      F.sqrt(F.greatest(squares, F.lit(0.0)) / F.count("*")).alias("error"))).alias("line"))
             .where((F.col("days") >= min_days) & (F.col("low") < F.col("high"))).select("station_code", "helper", "line.*"))
    dates = with_calendar(values.select("station_code").distinct(), start, end).join(values, ["station_code", "date"], "left")
    missing = dates.where("value IS NULL").select("station_code", "date")
    best = (beside.join(bounded_broadcast(saved(lines)), ["station_code", "helper"])
            .join(missing, ["station_code", "date"])
            .groupBy("station_code", "date").agg(F.min_by(
                F.struct((F.col("a") + F.col("b") * F.col("other")).alias("estimate"), "helper", "error"),
                F.struct("error", "helper")).alias("best")))
    return dates.join(best, ["station_code", "date"], "left").select(
        "station_code", "date", F.coalesce("value", "best.estimate").alias("value"),
        F.col("best.helper").alias("source_station"), F.col("best.error").alias("error"))


def cut_points(x: np.ndarray, factor: float, min_days: int) -> list[int]:
    """Starts of the periods that a series falls into, 0 first.

    The squared deviations from each period's mean, plus a charge per cut of ``factor`` times
    the series' variance and the logarithm of its length, are the least possible.
    """
    n = len(x)
    charge = factor * x.var() * np.log(n)
    x = x - x.mean()
    sums, squares = np.concatenate(([0.0], np.cumsum(x))), np.concatenate(([0.0], np.cumsum(x * x)))
    cost, cuts, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0], cuts[0] = -charge, -1
    noise = 1e-10 * (squares[-1] + 1e-300)
    for last in range(min(min_days, n), n + 1):
        first = np.arange(0, max(last - min_days, 0) + 1)
        deviations = squares[last] - squares[first] - (sums[last] - sums[first]) ** 2 / (last - first)
        total = cost[first] + np.maximum(deviations, 0) + charge
        equal = np.flatnonzero(total <= total.min() + noise)
        best = equal[np.argmin(cuts[equal])]
        cost[last], cuts[last], start[last] = total[best], cuts[best] + 1, best
    found, at = [], n
    while at > 0:
        at = int(start[at])
        found.append(at)
    return found[::-1]


def _periods(factor: float, min_days: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def find(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date", ignore_index=True)
        x = series["x"].to_numpy()
        starts = cut_points(x, factor, min_days)
        ends = [*starts[1:], len(x)]
        means = [x[a:b].mean() for a, b in zip(starts, ends)]
        return pd.DataFrame({
            "station_code": series["station_code"].iloc[0], "period": range(1, len(starts) + 1),
            "first_date": [series["date"][a] for a in starts], "last_date": [series["date"][b - 1] for b in ends],
            "days": [b - a for a, b in zip(starts, ends)],
            "shift": [None, *[float(b - a) for a, b in zip(means, means[1:])]]})
    return find


def lasting_shifts(values: DataFrame, stations: DataFrame, factor: float = 10, min_days: int = 90) -> DataFrame:
    """Periods of each station between lasting shifts against the stations around it.

    ``values`` has station_code, date and a non-null value, each date once.  A station's
    values less their mean are compared with the average of its neighbours'; a series has
    one value a day, so a station's fits in one task.
    """
    means = values.groupBy("station_code").agg(F.avg("value").alias("mean"))
    anomalies = saved(values.join(bounded_broadcast(means), "station_code")
                      .select("station_code", "date", (F.col("value") - F.col("mean")).alias("value")))
    around = _beside(anomalies, saved(nearby_stations(stations))).groupBy("station_code", "date").agg(F.avg("other").alias("other"))
    series = anomalies.join(around, ["station_code", "date"]).select(
        "station_code", "date", (F.col("value") - F.col("other")).alias("x"))
    return series.groupBy("station_code").applyInPandas(
        _periods(factor, min_days),
        "station_code string, period int, first_date date, last_date date, days long, shift double")
