"""Final monthly admissions estimated from the records that have arrived so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months after the admission in which records still arrive.
LONGEST_DELAY = 6


def _months(date: str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def completeness(counts: dict[tuple[int, int], int], as_of: int) -> list[float | None]:
    """The share of records that is known k months after the admission month, for k from 0 to ``LONGEST_DELAY``.

    ``counts`` holds known records by month (numbered through) and delay.  Each further
    month of delay multiplies the records of earlier months by some factor; the product of
    the factors still to come is what a recent month lacks.  None where a factor is unknown.
    """
    months = {m for m, _ in counts}
    factors = []
    for delay in range(LONGEST_DELAY):
        old = [m for m in months if m + delay + 1 <= as_of]
        before = sum(counts.get((m, d), 0) for m in old for d in range(delay + 1))
        factors.append((before + sum(counts.get((m, delay + 1), 0) for m in old)) / before if before else None)
    shares: list[float | None] = [1.0]
    for factor in reversed(factors):
        shares.append(shares[-1] / factor if factor and shares[-1] is not None else None)
    return shares[::-1]


def monthly_nowcast(records: DataFrame, as_of: dt.date) -> DataFrame:
    """Reported and estimated admissions per state and month up to ``as_of``.

    ``records`` has uf, date (of admission), ano_cmpt and mes_cmpt (of the monthly file that
    brought the record).  Records are counted by state, month and delay before anything
    else happens, so the estimate works on a few rows a month.
    """
    month = _months("date")
    delay = F.greatest(F.least(F.col("ano_cmpt") * 12 + F.col("mes_cmpt") - 1 - month, F.lit(LONGEST_DELAY)), F.lit(0))
    limit = as_of.year * 12 + as_of.month - 1
    known = (records.groupBy("uf", month.alias("month"), delay.alias("delay")).count()
             .where(F.col("month") + F.col("delay") <= limit)).cache()
    counts = {(r.month, r.delay): r.n for r in known.groupBy("month", "delay").agg(F.sum("count").alias("n")).collect()}
    shares = completeness(counts, limit)
    age = F.least(limit - F.col("month"), F.lit(LONGEST_DELAY))
    share = F.get(F.array(*[F.lit(s).cast("double") for s in shares]), age)
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return known.groupBy("uf", "month").agg(F.sum("count").alias("reported")).select(
        "uf", first_day.alias("month"), "reported", share.alias("completeness"),
        (F.col("reported") / share).alias("estimated"))
