"""Municipality-code, state and name expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# IBGE state code (first two digits of a municipality code) -> state abbreviation.
UF_BY_CODE = {
    "11": "RO", "12": "AC", "13": "AM", "14": "RR", "15": "PA", "16": "AP", "17": "TO",
    "21": "MA", "22": "PI", "23": "CE", "24": "RN", "25": "PB", "26": "PE", "27": "AL",
    "28": "SE", "29": "BA", "31": "MG", "32": "ES", "33": "RJ", "35": "SP", "41": "PR",
    "42": "SC", "43": "RS", "50": "MS", "51": "MT", "52": "GO", "53": "DF",
}


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines too)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def zero_pad(col: Column, width: int) -> Column:
    """Left-pad with '0' to ``width``; longer text is kept whole (never cut)."""
    return F.when(F.length(col) >= width, col).otherwise(F.lpad(col, width, "0"))


def municipality_code(code_muni: Column) -> Column:
    """Panel key: the code trimmed of white space and zero-padded to 7 characters."""
    return zero_pad(strip_ws(code_muni), 7)


def residence_code(munic_res: Column) -> Column:
    """Residence code of an admission: trimmed and zero-padded to 6 characters."""
    return zero_pad(strip_ws(munic_res), 6)


def state_of(uf_code: Column) -> Column:
    """State abbreviation for a two-digit IBGE state code (null when unknown)."""
    mapping = F.create_map(*[F.lit(x) for kv in UF_BY_CODE.items() for x in kv])
    return F.try_element_at(mapping, uf_code)


def int_text(text: Column) -> Column:
    """Integer value of text that is an optionally signed run of digits,
    surrounding white space allowed; anything else is null."""
    t = strip_ws(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


@pandas_udf(T.StringType())
def nfkd(values: pd.Series) -> pd.Series:
    """Unicode NFKD decomposition (Spark has no built-in normaliser)."""
    return values.map(lambda v: unicodedata.normalize("NFKD", v) if isinstance(v, str) else None)


def file_safe_name(name: Column) -> Column:
    """ASCII, file-safe form of a name: NFKD, non-ASCII dropped (accents vanish),
    everything but letters, digits and white space removed, ends trimmed, each
    remaining white-space character replaced by '_'; null becomes 'unknown'."""
    ascii_only = F.regexp_replace(nfkd(name), r"[^\x00-\x7F]", "")
    kept = F.regexp_replace(ascii_only, r"[^A-Za-z0-9\s]", "")
    return F.when(name.isNull(), F.lit("unknown")).otherwise(
        F.regexp_replace(strip_ws(kept), r"\s", "_"))
