"""Hospital-admission jobs: daily disease admissions per municipality.

Every function takes the Spark session and the folder holding the landed
tables and returns a DataFrame; the job functions also write their result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions import admissions as fa
from vigia.functions.codes import state_of
from vigia.operators import admissions as ops
from vigia.operators.calendar import DateLike, as_date, check_range
from vigia.operators.clusters import spatial_clusters
from vigia.operators.nowcast import monthly_nowcast
from vigia.operators.stored import saved
from vigia.plans.regions import centroids
from vigia.session import output_dir
from vigia.sources.admissions import read_admissions
from vigia.sources.admissions import scan_admissions as scan
from vigia.sources.regions import municipality_dim as build_dim
from vigia.sources.sinks import write_panel as sink_panel
from vigia.sources.sinks import write_state_rows
from vigia.sources.tables import read_table

# Whole span of the panel inputs; jobs default to it.
PANEL_START = "2019-01-01"
PANEL_END = "2023-12-31"
DEFAULT_DISEASE = "asma"

JOB_COLUMNS = ["codigo_ibge", "date", "cases_sum", "deaths_sum", "age_0_sum", "age_1_10_sum",
               "age_11_20_sum", "age_21_30_sum", "age_31_40_sum", "age_41_50_sum",
               "age_51_60_sum", "age_61_70_sum", "age_m70_sum", "man_sum", "woman_sum",
               "unknownsex_sum"]


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "admissions"), read_table(spark, tables_dir, "municipalities")


def municipality_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct municipalities with 7-digit codes, ordered by state and name."""
    return build_dim(read_table(spark, tables_dir, "municipalities"))


def normalize_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """7- and 6-digit forms and state of each municipality code."""
    m = read_table(spark, tables_dir, "municipalities").where(F.col("code_muni").isNotNull())
    digits = F.regexp_replace(F.col("code_muni"), r"[^0-9]", "")
    ok = F.length(digits).isin(6, 7)
    uf_code = F.when(ok, F.substring(digits, 1, 2))
    return m.select(
        "muni_file",
        F.when(F.length(digits) == 7, digits).alias("code7"),
        F.when(ok, F.substring(digits, 1, 6)).alias("code6"),
        uf_code.alias("uf_code"),
        state_of(uf_code).alias("uf"))


def scan_admissions(spark: SparkSession, tables_dir: str, states: Iterable[str] | None = None,
                    first_month: tuple[int, int] | None = None,
                    last_month: tuple[int, int] | None = None) -> DataFrame:
    """Admission rows of the chosen states and competency months, unchanged."""
    return scan(read_table(spark, tables_dir, "admissions"), states, first_month, last_month)


def filter_residence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admission rows matched to municipalities by 6- or 7-digit residence code."""
    adm, muni = _inputs(spark, tables_dir)
    recs = adm.select("n_aih", "munic_res", "dt_inter", "diag_princ")
    return ops.filter_residence(recs, build_dim(muni)).select(
        "codigo_ibge", "n_aih", "dt_inter", "diag_princ")


def filter_diagnosis(spark: SparkSession, tables_dir: str,
                     disease: str | Iterable[str] = DEFAULT_DISEASE) -> DataFrame:
    """Admission rows of one disease group, with the cleaned diagnosis."""
    adm = read_table(spark, tables_dir, "admissions")
    return ops.filter_diagnosis(adm, disease).select(
        "n_aih", "munic_res", "dt_inter", "diag_princ", "cid_principal")


def filter_date_range(spark: SparkSession, tables_dir: str, start: DateLike = PANEL_START,
                      end: DateLike = PANEL_END) -> DataFrame:
    """Admission rows admitted within [start, end], with the parsed date."""
    adm = read_table(spark, tables_dir, "admissions")
    return ops.filter_date_range(adm, start, end).select("n_aih", "munic_res", "date")


def decode_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age in years of every admission row."""
    adm = read_table(spark, tables_dir, "admissions")
    return adm.select("n_aih", "idade", "cod_idade",
                      fa.age_years(F.col("idade"), F.col("cod_idade")).alias("age_years"))


def age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age-band flags of every admission row."""
    adm = read_table(spark, tables_dir, "admissions")
    aged = adm.select("n_aih", fa.age_years(F.col("idade"), F.col("cod_idade")).alias("age_years"))
    return aged.select("n_aih", "age_years", *fa.age_band_flags(F.col("age_years")))


def sex_death_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sex and death flags of every admission row."""
    adm = read_table(spark, tables_dir, "admissions")
    return adm.select("n_aih", *fa.sex_flags(F.col("sexo")),
                      fa.death_flag(F.col("morte")).alias("death"))


def daily_admissions(admissions: DataFrame, municipalities: DataFrame,
                     disease: str | Iterable[str], start: DateLike, end: DateLike) -> DataFrame:
    """Sparse daily counts for (admissions, municipalities) DataFrames."""
    check_range(start, end)
    recs = ops.selected_records(admissions, disease, start, end)
    return ops.daily_counts(recs, build_dim(municipalities))


def admissions_daily(spark: SparkSession, tables_dir: str,
                     disease: str | Iterable[str] = DEFAULT_DISEASE,
                     start: DateLike = PANEL_START, end: DateLike = PANEL_END) -> DataFrame:
    """Daily counts per municipality, only for days with matching records."""
    adm, muni = _inputs(spark, tables_dir)
    return daily_admissions(adm, muni, disease, start, end)


def zero_filled(admissions: DataFrame, municipalities: DataFrame,
                disease: str | Iterable[str], start: DateLike, end: DateLike) -> DataFrame:
    """Daily counts for every municipality and day in range, 0 where none;
    carries the state column ``uf`` for partitioned writes."""
    dim = build_dim(municipalities)
    counts = daily_admissions(admissions, municipalities, disease, start, end)
    return ops.zero_fill(counts, ops.municipality_states(dim), start, end, ops.COUNT_COLUMNS)


def zero_fill(spark: SparkSession, tables_dir: str,
              disease: str | Iterable[str] = DEFAULT_DISEASE,
              start: DateLike = PANEL_START, end: DateLike = PANEL_END) -> DataFrame:
    """Sparse daily counts extended to every municipality and day, with zeros."""
    adm, muni = _inputs(spark, tables_dir)
    return zero_filled(adm, muni, disease, start, end).select(
        "codigo_ibge", "date", "cases_sum", "deaths_sum")


def admissions_daily_job(spark: SparkSession, tables_dir: str,
                         disease: str | Iterable[str] = DEFAULT_DISEASE,
                         start: DateLike = PANEL_START, end: DateLike = PANEL_END,
                         out_path: str | None = None, admissions_path: str | None = None,
                         states: Iterable[str] | None = None) -> DataFrame:
    """Daily admissions of a disease group per municipality, zero-filled over
    [start, end], written as a table partitioned by state; returns the
    written rows.

    Records come from the landed table, or from ``admissions_path``: monthly
    files partitioned by state and competency month, of which only the
    folders of ``states`` (all when None) are read.  With ``states`` the result
    holds the municipalities of these states only.
    """
    adm, muni = _inputs(spark, tables_dir)
    if admissions_path is not None:
        adm = read_admissions(spark, admissions_path)
    if states is not None:
        states = list(states)
        adm = scan(adm, states)
    filled = zero_filled(adm, muni, disease, start, end)
    if states is not None:
        filled = filled.where(F.col("uf").isin([s.strip().upper() for s in states]))
    path = out_path or output_dir(spark, "admissions_daily")
    return write_state_rows(filled, path, JOB_COLUMNS)


def write_panel(spark: SparkSession, tables_dir: str, disease: str = DEFAULT_DISEASE,
                start: DateLike = PANEL_START, end: DateLike = PANEL_END,
                out_path: str | None = None) -> DataFrame:
    """Write the admissions panel as one output per municipality."""
    adm, muni = _inputs(spark, tables_dir)
    panel = zero_filled(adm, muni, disease, start, end).select(*JOB_COLUMNS)
    names = build_dim(muni).select("codigo_ibge", "name_muni")
    path = out_path or output_dir(spark, "panel_outputs")
    return sink_panel(panel, names, disease, path)


def union_panels(spark: SparkSession, tables_dir: str, disease: str = DEFAULT_DISEASE,
                 start: DateLike = PANEL_START, end: DateLike = PANEL_END,
                 out_path: str | None = None) -> DataFrame:
    """Stack per-municipality panel outputs into one table aligned by column name."""
    from vigia.operators.panel import union_panels as stack
    adm, muni = _inputs(spark, tables_dir)
    panel = zero_filled(adm, muni, disease, start, end).select("codigo_ibge", "date", "cases_sum")
    names = build_dim(muni).select("codigo_ibge", "name_muni")
    path = out_path or output_dir(spark, "panel_outputs")
    sink_panel(panel, names, disease, path)
    return stack(spark, path).select("codigo_ibge", "date", "cases_sum")


def admissions_nowcast(spark: SparkSession, tables_dir: str, disease: str | Iterable[str] = DEFAULT_DISEASE,
                       as_of: DateLike | None = None) -> DataFrame:
    """Final monthly admissions per state, estimated for months whose records still arrive.

    ``as_of`` is any day of the month whose files are the last known ones; by default that
    of the latest admission.
    """
    dated = read_table(spark, tables_dir, "admissions").withColumn("date", fa.admission_date(F.col("dt_inter")))
    last = as_date(as_of) if as_of else dated.agg(F.max("date")).first()[0]
    records = ops.filter_diagnosis(dated.where("date IS NOT NULL"), disease)
    return monthly_nowcast(records, last or dt.date.min)


def admission_clusters(spark: SparkSession, tables_dir: str, disease: str | Iterable[str] = DEFAULT_DISEASE,
                       start: DateLike = PANEL_START, end: DateLike = PANEL_END,
                       replicas: int = 99, seed: int = 0) -> DataFrame:
    """Groups of nearby municipalities with more admissions of a disease group than chance explains.

    Expected are as many as the municipality's share of all admissions.  Municipalities
    without a centroid take no part.
    """
    adm, muni = _inputs(spark, tables_dir)
    check_range(start, end)
    counts = ops.cases_and_base(adm, build_dim(muni), disease, start, end)
    places = centroids(spark, tables_dir).where("lon IS NOT NULL AND lat IS NOT NULL")
    towns = places.join(counts, "codigo_ibge", "left").fillna(0, ["cases", "base"])
    return spatial_clusters(saved(towns), replicas, seed)
