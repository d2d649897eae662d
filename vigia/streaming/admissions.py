"""Daily disease admissions per municipality, kept current as monthly
admission files arrive.

Files may arrive in any order, late competency months included; every
batch only adds partial (residence code, day) counts, so the result after
all files have arrived equals the batch job over the same disease and range.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from vigia.operators import admissions as ops
from vigia.operators.calendar import DateLike, check_range
from vigia.session import output_dir
from vigia.sources.regions import municipality_dim
from vigia.sources.tables import SCHEMAS, read_table, table_files
from vigia.streaming.incremental import read_partials, run_to_partials

PANEL_START = "2019-01-01"
PANEL_END = "2023-12-31"


def admission_files(spark: SparkSession, source_path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of admission rows from the Parquet files under ``source_path``."""
    reader = spark.readStream.schema(SCHEMAS["admissions"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_path)


def admissions_stream(spark: SparkSession, tables_dir: str, disease: str | Iterable[str] = "asma",
                      start: DateLike = PANEL_START, end: DateLike = PANEL_END,
                      source_path: str | None = None, state_path: str | None = None) -> DataFrame:
    """Process the admission files available now and return the current
    zero-filled daily counts.  Re-running with the same ``state_path``
    resumes from its checkpoint and only reads files not seen before."""
    check_range(start, end)
    stream = admission_files(spark, source_path or table_files(tables_dir, "admissions"))
    state = state_path or output_dir(spark, "admissions_stream")

    def partial(batch: DataFrame) -> DataFrame:
        return ops.partial_counts(ops.selected_records(batch, disease, start, end))

    run_to_partials(stream, partial, f"{state}/partials", f"{state}/checkpoint")
    dim = municipality_dim(read_table(spark, tables_dir, "municipalities"))
    counts = ops.finish_counts(read_partials(stream, partial, f"{state}/partials"), dim)
    filled = ops.zero_fill(counts, ops.municipality_states(dim), start, end, ops.COUNT_COLUMNS)
    return filled.select("codigo_ibge", "date", "cases_sum", "deaths_sum")
