"""Sinks: partitioned tables, per-source tables and per-municipality outputs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.codes import file_safe_name
from vigia.operators.calendar import DateLike, check_range, with_calendar
from vigia.operators.stored import saved


def write_partitioned(df: DataFrame, path: str, partition_by: list[str],
                      mode: str = "overwrite", few_values: bool = False) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by``.

    Rows are first brought together by the same columns, so each task writes
    few, large files instead of one small file per (task, partition) pair.
    With ``few_values`` (such as states) a value may hold many rows: adaptive
    execution then spreads it over several tasks by size.  Overwrites are
    dynamic: only partitions present in ``df`` are replaced.
    """
    placed = df.hint("rebalance", *partition_by) if few_values else df.repartition(*partition_by)
    (placed.write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_written(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read back a written table with the given column order (partition
    columns become ordinary columns)."""
    return spark.read.parquet(path).select(*columns)


def write_state_rows(rows: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Write rows that carry their state column ``uf`` partitioned by state
    (unknown states under ``__unknown__``) and return them read back."""
    with_state = rows.withColumn("uf", F.coalesce(F.col("uf"), F.lit("__unknown__")))
    (with_state.select(*columns, "uf").hint("rebalance", "uf")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("uf").parquet(path))
    return read_written(rows.sparkSession, path, columns)


def write_state_table(df: DataFrame, states: DataFrame, path: str,
                      columns: list[str]) -> DataFrame:
    """Write a per-municipality daily table partitioned by state (``uf``) and
    return the rows read back, in ``columns`` order."""
    with_state = df.join(states, "codigo_ibge", "left").withColumn(
        "uf", F.coalesce(F.col("uf"), F.lit("__unknown__")))
    write_partitioned(with_state.select(*columns, "uf"), path, ["uf"], few_values=True)
    return read_written(df.sparkSession, path, columns)


def write_source(source: DataFrame, municipalities: DataFrame, start: DateLike,
                 end: DateLike, path: str) -> DataFrame:
    """Write one source's daily rows, keys first.

    A municipality (row of ``municipalities``: codigo_ibge, uf) with no rows in
    the source still gets one row per date with all source columns null.
    Returns the written rows.
    """
    source = saved(source)
    value_cols = [c for c in source.columns if c not in ("codigo_ibge", "date")]
    present = source.select("codigo_ibge").distinct()
    missing = municipalities.join(present, "codigo_ibge", "left_anti")
    filler = with_calendar(missing.select("codigo_ibge"), start, end).select(
        "codigo_ibge", "date",
        *[F.lit(None).cast(source.schema[c].dataType).alias(c) for c in value_cols])
    rows = source.select("codigo_ibge", "date", *value_cols).unionByName(filler)
    columns = ["codigo_ibge", "date", *value_cols]
    return write_state_table(rows, municipalities.select("codigo_ibge", "uf"), path, columns)


def output_name(codigo_ibge, clean, disease: str):
    key = disease.strip().lower().replace(" ", "_")
    return F.concat_ws("_", codigo_ibge, clean, F.lit(key))


def write_panel(panel: DataFrame, names: DataFrame, disease: str, path: str) -> DataFrame:
    """Write one output folder per municipality, named
    ``{codigo_ibge}_{clean name}_{disease}``.

    ``names`` maps codigo_ibge to a display name.  Returns one row per
    written output with its name and row count, computed from what was
    written.
    """
    named = names.select("codigo_ibge", file_safe_name(F.col("name_muni")).alias("clean"))
    named = named.groupBy("codigo_ibge").agg(F.min("clean").alias("clean"))
    out = panel.join(named, "codigo_ibge", "left").withColumn(
        "output_name", output_name(F.col("codigo_ibge"),
                                   F.coalesce(F.col("clean"), F.lit("unknown")), disease)
    ).drop("clean")
    write_partitioned(out, path, ["output_name"])
    written = panel.sparkSession.read.parquet(path)
    return (written.groupBy("codigo_ibge", "output_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def existing_output(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet output at ``path``, or None when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def append_daily(spark: SparkSession, build: Callable[[dt.date, dt.date], DataFrame], columns: list[str],
                 start: DateLike, end: DateLike, path: str, days_per_batch: int | None = None,
                 date_col: str = "date") -> DataFrame:
    """Append day partitions of ``build(first, last)`` to the output at
    ``path`` in batches of at most ``days_per_batch`` days (as many as are
    missing in a row when None), and return the output.

    After a batch is committed its days are recorded under the output's
    ``_finished`` folder.  A rerun builds every day of the range that is not
    recorded, wherever it lies, and replaces only those day partitions; a
    batch that stopped at any point is thus written again.  An existing output
    whose columns differ from ``columns`` is replaced as a whole by the first
    batch, records included.
    """
    s, e = check_range(start, end)
    finished_path = f"{path}/_finished"
    current = existing_output(spark, path)
    reset = current is not None and sorted(current.columns) != sorted(columns)
    finished = None if reset else existing_output(spark, finished_path)
    done = set() if finished is None else {
        r[0] for r in finished.where(F.col("day").between(F.lit(s), F.lit(e))).select("day").distinct().collect()}
    for first, last in missing_ranges(s, e, done, days_per_batch):
        batch = build(first, last).select(*columns)
        writer = batch.repartition(date_col).write.mode("overwrite").partitionBy(date_col)
        writer.option("partitionOverwriteMode", "static" if reset else "dynamic").parquet(path)
        reset = False
        days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
        spark.range(1).select(days).coalesce(1).write.mode("append").parquet(finished_path)
    return read_written(spark, path, columns).where(
        F.col(date_col).between(F.lit(s), F.lit(e)))


def missing_ranges(start: dt.date, end: dt.date, done: set[dt.date],
                   longest: int | None = None) -> list[tuple[dt.date, dt.date]]:
    """Runs of days in [start, end] that are not in ``done``, each of at most ``longest`` days."""
    runs: list[tuple[dt.date, dt.date]] = []
    for offset in range((end - start).days + 1):
        day = start + dt.timedelta(days=offset)
        if day in done:
            continue
        if runs and (day - runs[-1][1]).days == 1 and (longest is None or (day - runs[-1][0]).days < longest):
            runs[-1] = (runs[-1][0], day)
        else:
            runs.append((day, day))
    return runs
