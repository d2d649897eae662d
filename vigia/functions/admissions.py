"""Per-record expressions of hospital admission records: diagnosis groups,
decoded age, age bands, sex and death flags, admission date."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigia.functions.codes import int_text, strip_ws

# ICD-10 code prefixes of each disease group: respiratory (ivas .. asma),
# cardiovascular (hipertensao .. insuficiencia_cardiaca) and cerebrovascular (avc).
DISEASE_PREFIXES: dict[str, tuple[str, ...]] = {
    "ivas": ("J00", "J01", "J02", "J03", "J04", "J05", "J06"),
    "influenza": ("J09", "J10", "J11"),
    "pneumonia": ("J12", "J13", "J14", "J15", "J16", "J17", "J18"),
    "infec_vias_aereas_inf": ("J20", "J21", "J22"),
    "rinite_sinusite": ("J30", "J32"),
    "dpoc": ("J40", "J44", "J47"),
    "asma": ("J45", "J46"),
    "hipertensao": ("I10", "I11", "I15"),
    "doenca_isquemica": ("I20", "I21", "I22", "I24", "I25"),
    "embolia_pulmonar": ("I26",),
    "arritmias": ("I45", "I47", "I48", "I49"),
    "insuficiencia_cardiaca": ("I50",),
    "avc": ("I60", "I61", "I62", "I63", "I64", "G45"),
}

# Nine age bands of the daily counts: (name, lowest age, highest age), ends inclusive
# except the first band, which is [0, 1); the last band is open above.
AGE_BANDS: tuple[tuple[str, float, float | None], ...] = (
    ("age_0", 0.0, 1.0),
    ("age_1_10", 1.0, 10.0),
    ("age_11_20", 11.0, 20.0),
    ("age_21_30", 21.0, 30.0),
    ("age_31_40", 31.0, 40.0),
    ("age_41_50", 41.0, 50.0),
    ("age_51_60", 51.0, 60.0),
    ("age_61_70", 61.0, 70.0),
    ("age_m70", 71.0, None),
)

MALE_WORDS = ("M", "MAS", "MASC", "MASCULINO")
FEMALE_WORDS = ("F", "FEM", "FEMININO")
DEATH_WORDS = ("S", "SIM", "Y", "YES", "TRUE")


def disease_key(disease: str) -> str:
    return disease.strip().lower().replace(" ", "_")


def disease_prefixes(disease: str | Iterable[str]) -> tuple[str, ...]:
    """ICD-10 prefixes of a named disease group, or a caller's own prefix list."""
    if isinstance(disease, str):
        key = disease_key(disease)
        if key not in DISEASE_PREFIXES:
            raise ValueError(f"unknown disease group {disease!r}; "
                             f"known: {', '.join(sorted(DISEASE_PREFIXES))}")
        return DISEASE_PREFIXES[key]
    prefixes = tuple(p.strip().upper() for p in disease if p and p.strip())
    if not prefixes:
        raise ValueError("an empty prefix list selects nothing")
    return prefixes


def principal_diagnosis(diag_princ: Column) -> Column:
    """Diagnosis code trimmed and upper-cased."""
    return F.upper(strip_ws(diag_princ))


def diagnosis_matches(cid: Column, prefixes: Iterable[str]) -> Column:
    """True when the diagnosis starts with any of the prefixes (null stays null)."""
    tests = [cid.startswith(p.upper()) for p in prefixes]
    return reduce(lambda a, b: a | b, tests)


def admission_date(dt_inter: Column) -> Column:
    """Admission date read strictly as yyyyMMdd (8 digits, a real calendar day)."""
    return F.when(dt_inter.rlike(r"^[0-9]{8}$"), F.try_to_date(dt_inter, "yyyyMMdd"))


def _years(unit: Column, magnitude: Column) -> Column:
    m = magnitude.cast("double")
    return (F.when(unit == 1, m / (24 * 365.25))
            .when(unit == 2, m / 365.25)
            .when(unit == 3, m / 12.0)
            .when(unit == 4, m))


def _packed_age(v: Column) -> Column:
    """Age from idade alone: below 1000 it is years, else unit*1000 + magnitude."""
    unit = F.floor(v / 1000)
    return (F.when(v.isNull() | (v < 0), F.lit(None).cast("double"))
            .when(v < 1000, v.cast("double"))
            .when((unit >= 1) & (unit <= 4), _years(unit, v % 1000)))


def age_years(idade: Column, cod_idade: Column) -> Column:
    """Age in years from the encoded magnitude (idade) and unit (cod_idade).

    Units 1-4 are hours, days, months and years.  Without a usable unit
    (null, blank, not an integer, <= 0 or above 4) idade is decoded alone.
    """
    unit = int_text(cod_idade)
    v = int_text(idade)
    with_unit = F.when(v.isNull() | (v < 0), F.lit(None).cast("double")).otherwise(_years(unit, v))
    return (F.when(unit.isNotNull() & (unit >= 1) & (unit <= 4), with_unit)
            .otherwise(_packed_age(v)))


def age_band_flags(age: Column) -> list[Column]:
    """One 0/1 integer column per age band; null ages are in no band."""
    out = []
    for name, low, high in AGE_BANDS:
        if name == "age_0":
            cond = (age >= low) & (age < high)
        elif high is None:
            cond = age >= low
        else:
            cond = (age >= low) & (age <= high)
        out.append(F.coalesce(cond.cast("int"), F.lit(0)).alias(name))
    return out


def sex_flags(sexo: Column) -> list[Column]:
    """man, woman, unknownsex as 0/1; code 2 is not female; exactly one is 1."""
    s = F.upper(strip_ws(sexo))
    n = int_text(s)
    man = F.coalesce((n == 1) | s.isin(*MALE_WORDS), F.lit(False))
    woman = F.coalesce((n == 3) | s.isin(*FEMALE_WORDS), F.lit(False))
    return [man.cast("int").alias("man"),
            (woman & ~man).cast("int").alias("woman"),
            (~man & ~woman).cast("int").alias("unknownsex")]


def death_flag(morte: Column) -> Column:
    d = F.upper(strip_ws(morte))
    return F.coalesce((int_text(d) == 1) | d.isin(*DEATH_WORDS), F.lit(False)).cast("int")
