"""How daily exposures change the rate of admissions: a conditional likelihood over matched days.

Days of one municipality that share year, month and weekday form a stratum.  Given the
cases of a stratum, each falls on one of its days with a probability proportional to
exp(beta * exposure), so whatever is constant within a stratum cancels.  A stratum has
five days at most and is one row, which makes a Newton step a single pass without a shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.operators.once import evaluated_once
from vigia.operators.stored import saved

#: Newton steps after which a maximum counts as absent: towards an infinite one they never shrink.
MOST_STEPS = 60
#: Length of a step, in spreads of the exposures, from which the maximum is found.
SETTLED_STEP = 1e-9
#: Share of the largest eigenvalue below which exposures count as tied to each other.
LEAST_EIGENVALUE = 1e-10

RESULT = T.StructType([T.StructField("exposure", T.StringType()), *[
    T.StructField(c, T.DoubleType()) for c in ("beta", "std_error", "rate_ratio")], *[
    T.StructField(c, T.LongType()) for c in ("days", "cases")]])


def _dot(*arrays: Column) -> Column:
    """Sum over the days of the product of some values."""
    product = arrays[0]
    for other in arrays[1:]:
        product = F.zip_with(product, other, lambda a, b: a * b)
    return F.aggregate(product, F.lit(0.0), lambda total, value: total + value)


def _less_mean(name: str) -> Column:
    return F.transform(name, lambda value: value - _dot(F.col(name)) / F.size(name))


def _scaled(name: str, by: float) -> Column:
    return F.transform(name, lambda value: value * by)


def matched_strata(days: DataFrame, exposures: list[str]) -> DataFrame:
    """Strata with at least two days and one case: ``cases`` per day, and each exposure less its mean as ``x0``, ``x1``...

    ``days`` has codigo_ibge, date, cases and the exposures; rows without one of them are left out.
    """
    complete = days.dropna(subset=["cases", *exposures])
    values = [F.col(c).cast("double").alias(f"x{k}") for k, c in enumerate(exposures)]
    strata = complete.groupBy("codigo_ibge", F.year("date").alias("year"), F.month("date").alias("month"),
                              F.weekday("date").alias("weekday")).agg(
        F.collect_list(F.struct(F.col("cases").cast("double").alias("cases"), *values)).alias("days"))
    strata = strata.select(F.col("days.cases").alias("cases"), *[F.col(f"days.x{k}").alias(f"x{k}")
                                                                 for k in range(len(exposures))])
    centred = [_less_mean(f"x{k}").alias(f"x{k}") for k in range(len(exposures))]
    return strata.where((F.size("cases") > 1) & (_dot(F.col("cases")) > 0)).select("cases", *centred)


def _likelihood(strata: DataFrame, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, its gradient and the negated second derivatives at ``beta``."""
    count = len(beta)
    slope = _scaled("x0", float(beta[0]))
    for k in range(1, count):
        slope = F.zip_with(slope, _scaled(f"x{k}", float(beta[k])), lambda a, b: a + b)
    rows = evaluated_once(strata, "slope", slope)
    rows = evaluated_once(rows, "odds", F.transform("slope", lambda s: F.exp(s - F.array_max("slope"))))
    rows = evaluated_once(rows, "chance", F.transform("odds", lambda w: w / _dot(F.col("odds"))))
    x, chance, cases = [F.col(f"x{k}") for k in range(count)], F.col("chance"), F.col("cases")
    total = _dot(cases)
    pairs = [(k, m) for k in range(count) for m in range(k, count)]
    sums = rows.agg(
        F.sum(_dot(cases, F.col("slope")) - total * (F.log(_dot(F.col("odds"))) + F.array_max("slope"))),
        *[F.sum(_dot(cases, x[k]) - total * _dot(chance, x[k])) for k in range(count)],
        *[F.sum(total * (_dot(chance, x[k], x[m]) - _dot(chance, x[k]) * _dot(chance, x[m]))) for k, m in pairs]).first()
    curvature = np.zeros((count, count))
    for (k, m), value in zip(pairs, sums[1 + count :]):
        curvature[k, m] = curvature[m, k] = value
    return sums[0], np.array(sums[1 : 1 + count]), curvature


def _maximum(strata: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray] | None:
    """The betas of the largest likelihood and their standard errors, or None without a single finite maximum."""
    beta = np.zeros(count)
    best, gradient, curvature = _likelihood(strata, beta)
    for _ in range(MOST_STEPS):
        eigenvalues = np.linalg.eigvalsh(curvature)
        if not eigenvalues[0] > LEAST_EIGENVALUE * eigenvalues[-1]:
            return None
        step = np.linalg.solve(curvature, gradient)
        if np.abs(step).max() < SETTLED_STEP:
            return beta + step, np.sqrt(np.diag(np.linalg.inv(curvature)))
        found = _likelihood(strata, beta + step)
        while found[0] < best - 1e-9 * abs(best) and np.abs(step).max() > SETTLED_STEP:
            step = step / 2
            found = _likelihood(strata, beta + step)
        beta, (best, gradient, curvature) = beta + step, found
    return None


def fit_exposures(days: DataFrame, exposures: list[str]) -> DataFrame:
    """One row per exposure: beta, its standard error and rate ratio, and the days and cases that count.

    The three estimates are null if no single finite maximum exists, for instance if an
    exposure never varies within a stratum or every case falls on its largest value.
    """
    strata = saved(matched_strata(days, exposures))
    names = [f"x{k}" for k in range(len(exposures))]
    sums = strata.agg(F.sum(F.size("cases")), F.sum(_dot(F.col("cases"))), *[F.sum(_dot(F.col(x), F.col(x))) for x in names]).first()
    found = None
    if sums[0] and all(s > 0 for s in sums[2:]):
        spread = np.sqrt(np.array(sums[2:]) / sums[0])
        scaled = strata.select("cases", *[_scaled(x, float(1 / s)).alias(x) for x, s in zip(names, spread)])
        found = _maximum(scaled, len(names))
    rows = []
    for k, name in enumerate(exposures):
        values = (None, None, None)
        if found is not None:
            beta = float(found[0][k] / spread[k])
            values = beta, float(found[1][k] / spread[k]), float(np.exp(beta))
        rows.append((name, *values, int(sums[0] or 0), int(sums[1] or 0)))
    return days.sparkSession.createDataFrame(rows, RESULT)
