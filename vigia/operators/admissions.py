"""Admission records -> daily counts per municipality.

Plan shape for very large admission tables: the record filters are
column-level and run inside the scan stage; records are pre-aggregated to
(residence code, day) with map-side partial aggregation before any shuffle,
so a municipality holding a large share of all records only ships one
partial row per task and day; the residence codes are then mapped to
municipalities through a small, size-checked broadcast key table, and the
second aggregation runs on already-collapsed rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions import admissions as fa
from vigia.functions.codes import residence_code
from vigia.operators.calendar import DateLike, date_lit, with_calendar
from vigia.operators.joins import bounded_broadcast

AGE_COLUMNS = [name for name, _, _ in fa.AGE_BANDS]
FLAG_COLUMNS = ["death", *AGE_COLUMNS, "man", "woman", "unknownsex"]
COUNT_COLUMNS = ["cases_sum", "deaths_sum", *[f"{a}_sum" for a in AGE_COLUMNS],
                 "man_sum", "woman_sum", "unknownsex_sum"]


def filter_diagnosis(admissions: DataFrame, disease: str | Iterable[str]) -> DataFrame:
    """Rows whose trimmed upper-case diagnosis starts with a group prefix,
    plus ``cid_principal``; null diagnoses are dropped."""
    prefixes = fa.disease_prefixes(disease)
    cid = fa.principal_diagnosis(F.col("diag_princ"))
    return (admissions.withColumn("cid_principal", cid)
            .where(fa.diagnosis_matches(F.col("cid_principal"), prefixes)))


def filter_date_range(admissions: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Rows whose strict yyyyMMdd admission date lies in [start, end], with ``date``."""
    return (admissions.withColumn("date", fa.admission_date(F.col("dt_inter")))
            .where(F.col("date").between(date_lit(start), date_lit(end))))


def record_flags(admissions: DataFrame) -> DataFrame:
    """Adds age_years, the nine age-band flags, sex flags and the death flag."""
    age = fa.age_years(F.col("idade"), F.col("cod_idade"))
    with_age = admissions.withColumn("age_years", age)
    return with_age.select("*", *fa.age_band_flags(F.col("age_years")),
                           *fa.sex_flags(F.col("sexo")),
                           fa.death_flag(F.col("morte")).alias("death"))


def residence_keys(dim: DataFrame) -> DataFrame:
    """Join keys of each municipality code C: its first 6 characters and C itself.

    A record's padded residence code r matches C when r equals either key;
    the two keys differ in length, so each (r, C) pair appears at most once.
    """
    codes = dim.select("codigo_ibge").distinct()
    return (codes.select("codigo_ibge", F.explode(F.array(
                F.substring("codigo_ibge", 1, 6), F.col("codigo_ibge"))).alias("res_key"))
            .distinct())


def filter_residence(admissions: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per (record row, municipality) whose codes match; the
    municipality side is a size-checked broadcast, so records never shuffle."""
    keys = bounded_broadcast(residence_keys(dim))
    recs = admissions.withColumn("res_key", residence_code(F.col("munic_res")))
    return recs.join(keys, "res_key").drop("res_key")


def selected_records(admissions: DataFrame, disease: str | Iterable[str],
                     start: DateLike, end: DateLike) -> DataFrame:
    """Records of the disease group admitted in range, with their flags."""
    needed = admissions.select("munic_res", "dt_inter", "diag_princ", "sexo", "morte",
                               "idade", "cod_idade")
    kept = filter_date_range(filter_diagnosis(needed, disease), start, end)
    return record_flags(kept)


def partial_counts(records: DataFrame) -> DataFrame:
    """Flagged records collapsed to (res_key, date) partial sums; mergeable:
    partial rows of several batches add up to the partial of their union."""
    return (records
            .where(F.col("munic_res").isNotNull())
            .groupBy(residence_code(F.col("munic_res")).alias("res_key"), "date")
            .agg(F.count(F.lit(1)).alias("cases_sum"),
                 *[F.sum(c).alias(f"{c}_sum") for c in FLAG_COLUMNS]))


def finish_counts(partials: DataFrame, dim: DataFrame) -> DataFrame:
    """Partial (res_key, date) sums -> sparse (codigo_ibge, date) counts."""
    keys = bounded_broadcast(residence_keys(dim))
    matched = partials.join(keys, "res_key")
    return (matched.groupBy("codigo_ibge", "date")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in
                   ["cases_sum", "death_sum", *[f"{a}_sum" for a in AGE_COLUMNS],
                    "man_sum", "woman_sum", "unknownsex_sum"]])
            .withColumnRenamed("death_sum", "deaths_sum")
            .select("codigo_ibge", "date", *COUNT_COLUMNS))


def daily_counts(records: DataFrame, dim: DataFrame) -> DataFrame:
    """Sparse (codigo_ibge, date) counts of flagged records: only days with records."""
    return finish_counts(partial_counts(records), dim)


def cases_and_base(admissions: DataFrame, dim: DataFrame, disease: str | Iterable[str],
                   start: DateLike, end: DateLike) -> DataFrame:
    """Per municipality with admissions in range: those of the disease group (``cases``)
    and those of any diagnosis, null included (``base``)."""
    dated = filter_date_range(admissions.where(F.col("munic_res").isNotNull()), start, end)
    matches = fa.diagnosis_matches(fa.principal_diagnosis(F.col("diag_princ")), fa.disease_prefixes(disease))
    partial = dated.groupBy(residence_code(F.col("munic_res")).alias("res_key")).agg(
        F.count_if(matches).alias("cases"), F.count("*").alias("base"))
    return (partial.join(bounded_broadcast(residence_keys(dim)), "res_key").groupBy("codigo_ibge")
            .agg(F.sum("cases").alias("cases"), F.sum("base").alias("base")))


def municipality_states(dim: DataFrame) -> DataFrame:
    """One row per municipality code with its state (the first, if several)."""
    return dim.groupBy("codigo_ibge").agg(F.min("abbrev_state").alias("uf"))


def zero_fill(counts: DataFrame, municipalities: DataFrame, start: DateLike, end: DateLike,
              count_columns: list[str] | None = None) -> DataFrame:
    """Every municipality of ``municipalities`` (codigo_ibge plus any carried
    columns) times every day in range, with counts copied or 0."""
    cols = count_columns or [c for c in counts.columns if c not in ("codigo_ibge", "date")]
    spine = with_calendar(municipalities, start, end)
    joined = spine.join(counts.select("codigo_ibge", "date", *cols), ["codigo_ibge", "date"], "left")
    return joined.select(*spine.columns,
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
