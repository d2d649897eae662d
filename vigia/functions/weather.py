"""Expressions for hourly station text and heat index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigia.functions.codes import strip_ws

# Hourly measure columns of the station files, in file order.
HOURLY_MEASURES = ("rad_glo", "chuva", "tem_max", "tem_min", "tem_ins", "umd_min", "umd_ins",
                   "ven_vel")

# Rothfusz regression coefficients (degrees F, relative humidity in %).
ROTHFUSZ = (-42.379, 2.04901523, 10.14333127, -0.22475541, -0.00683783, -0.05481717,
            0.00122874, 0.00085282, -0.00000199)


def decimal_comma(text: Column) -> Column:
    """Number written with a decimal comma; empty or non-numeric text is null,
    and so is NaN."""
    value = F.regexp_replace(strip_ws(text), ",", ".").try_cast("double")
    return F.when(~F.isnan(value), value)


def reading_date(data: Column) -> Column:
    """Reading date: '/' read as '-', then yyyy-MM-dd."""
    text = F.regexp_replace(strip_ws(data), "/", "-")
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def reading_hour(hora_utc: Column) -> Column:
    """Hour from the two leading digits of the hour text (00..23), else null."""
    hh = F.regexp_extract(hora_utc, r"^([0-9]{2})", 1)
    value = F.when(hh != "", hh.cast("int"))
    return F.when((value >= 0) & (value <= 23), value)


def rothfusz(t_f: Column, rh: Column) -> Column:
    c = ROTHFUSZ
    return (c[0] + c[1] * t_f + c[2] * rh + c[3] * t_f * rh + c[4] * t_f * t_f
            + c[5] * rh * rh + c[6] * t_f * t_f * rh + c[7] * t_f * rh * rh
            + c[8] * t_f * t_f * rh * rh)


def heat_index_hourly(tem_ins: Column, umd_ins: Column) -> Column:
    """Hourly heat index (C): air temperature below 80 F is returned as is,
    otherwise the Rothfusz polynomial without adjustments."""
    t = tem_ins * 1.8 + 32
    hi = F.when(t < 80, t).otherwise(rothfusz(t, umd_ins))
    return F.when(tem_ins.isNotNull() & umd_ins.isNotNull(), (hi - 32) / 1.8)


def heat_index_nws(temp_c: Column, rh: Column) -> Column:
    """Daily heat index (C), NWS procedure: the simple formula, and above 80 F
    the Rothfusz polynomial with the dry and humid adjustments."""
    t = temp_c * 9 / 5 + 32
    simple = 0.5 * (t + 61.0 + (t - 68.0) * 1.2 + rh * 0.094)
    full = rothfusz(t, rh)
    dry = ((13 - rh) / 4) * F.sqrt((17 - F.abs(t - 95.0)) / 17)
    humid = ((rh - 85) / 10) * ((87 - t) / 5)
    adjusted = (F.when((rh < 13) & (t > 80) & (t < 112), full - dry)
                .when((rh > 85) & (t > 80) & (t < 87), full + humid)
                .otherwise(full))
    hi = F.when(simple > 80, adjusted).otherwise(simple)
    return F.when(temp_c.isNotNull() & rh.isNotNull(), (hi - 32) * 5 / 9)
