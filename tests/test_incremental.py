"""Resumable outputs: day-batch appends, stream restarts and year-wise ingest
never double count and reset an output whose columns changed."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import tempfile

from pyspark.sql import functions as F

from vigia.plans import admissions
from vigia.sources import sinks
from vigia.sources.tables import read_table
from vigia.streaming import admissions as admissions_streaming
from vigia.streaming import weather as weather_streaming
from vigia.plans import weather


def _rows(df, order):
    key = lambda r: tuple((v is None, v if v is not None else 0) for v in r)
    return sorted((tuple(r) for r in df.collect()), key=key)


def test_admission_stream_restart_counts_once(spark, small):
    state = tempfile.mkdtemp(prefix="stream-")
    batch = admissions.zero_fill(spark, small)
    first = admissions_streaming.admissions_stream(spark, small, state_path=state)
    second = admissions_streaming.admissions_stream(spark, small, state_path=state)
    want = _rows(batch, ["codigo_ibge", "date"])
    assert _rows(first, ["codigo_ibge", "date"]) == want
    assert _rows(second, ["codigo_ibge", "date"]) == want


def test_weather_stream_equals_batch(spark, odd):
    state = tempfile.mkdtemp(prefix="stream-")
    got = weather_streaming.weather_daily_stream(spark, odd, state_path=state)
    want = weather.weather_daily(spark, odd)
    cols = ["station_code", "date", "temperature_max", "temperature_min", "precipitation_sum"]
    assert _rows(got.select(*cols), cols[:2]) == _rows(want.select(*cols), cols[:2])
    mea = got.join(want.select("station_code", "date", F.col("temperature_mea").alias("w")),
                   ["station_code", "date"])
    assert mea.where(F.abs(F.col("temperature_mea") - F.col("w")) > 1e-9).count() == 0


def test_stream_replay_after_stop_before_commit(spark, small):
    state = tempfile.mkdtemp(prefix="stream-")
    first = _rows(admissions_streaming.admissions_stream(spark, small, state_path=state),
                  ["codigo_ibge", "date"])
    commits = os.path.join(state, "checkpoint", "commits")
    done = sorted(int(n) for n in os.listdir(commits) if n.isdigit())
    # a stop after the partials of the last batch were written but before the
    # stream recorded the batch as done: the restart replays that batch
    for name in (str(done[-1]), f".{done[-1]}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    replayed = _rows(admissions_streaming.admissions_stream(spark, small, state_path=state),
                     ["codigo_ibge", "date"])
    assert replayed == first


def _day_rows(spark, calls):
    def build(first, last):
        calls.append((first, last))
        days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date")
        return spark.range(1).select(days, F.lit(1).alias("n"))
    return build


def test_day_append_fills_every_missing_day(spark):
    path, calls = tempfile.mkdtemp(prefix="days-") + "/out", []
    day = lambda d: dt.date(2023, 12, d)
    sinks.append_daily(spark, _day_rows(spark, calls), ["date", "n"], day(10), day(12), path)
    sinks.append_daily(spark, _day_rows(spark, calls), ["date", "n"], day(20), day(21), path)
    whole = sinks.append_daily(spark, _day_rows(spark, calls), ["date", "n"], day(1), day(25), path, days_per_batch=6)
    assert sorted(r.date.day for r in whole.collect()) == list(range(1, 26))
    assert [(a.day, b.day) for a, b in calls[2:]] == [(1, 6), (7, 9), (13, 18), (19, 19), (22, 25)]


def test_day_append_resumes_after_a_stop_between_batches(spark):
    path, calls = tempfile.mkdtemp(prefix="days-") + "/out", []
    good = _day_rows(spark, calls)

    def stops(first, last):
        if first.day > 3:
            raise RuntimeError("stopped")
        return good(first, last)

    with contextlib.suppress(RuntimeError):
        sinks.append_daily(spark, stops, ["date", "n"], dt.date(2023, 1, 1), dt.date(2023, 1, 6), path, 3)
    whole = sinks.append_daily(spark, good, ["date", "n"], dt.date(2023, 1, 1), dt.date(2023, 1, 6), path, 3)
    assert whole.count() == 6 and len(calls) == 2


def test_states_limit_records_and_municipalities(spark, odd):
    whole = admissions.admissions_daily_job(spark, odd, start="2023-01-01", end="2023-03-31")
    one = admissions.admissions_daily_job(spark, odd, start="2023-01-01", end="2023-03-31", states=["SP"])
    dim = admissions.build_dim(read_table(spark, odd, "municipalities"))
    codes = [r[0] for r in dim.where("abbrev_state = 'SP'").select("codigo_ibge").distinct().collect()]
    assert {r[0] for r in one.select("codigo_ibge").distinct().collect()} == set(codes)
    assert one.count() == whole.where(F.col("codigo_ibge").isin(codes)).count()
