"""Municipality dimension built from the catalogue of region (polygon) files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigia.functions.codes import municipality_code, strip_ws, zero_pad


def municipality_dim(municipalities: DataFrame) -> DataFrame:
    """Distinct municipalities with 7-digit codes, ordered by state then name.

    Columns: codigo_ibge, name_muni, abbrev_state, ordinal (1-based order).
    The table is small and fixed in size (one row per municipality), so the
    global ordering is a single cheap sort.
    """
    dim = (municipalities
           .where(F.col("code_muni").isNotNull())
           .select(municipality_code(F.col("code_muni")).alias("codigo_ibge"),
                   "name_muni", "abbrev_state")
           .distinct())
    order = Window.orderBy("abbrev_state",
                           "name_muni", "codigo_ibge")
    return dim.withColumn("ordinal", F.row_number().over(order).cast("int"))


def resolve_region_code(municipalities: DataFrame) -> DataFrame:
    """The code each region file stands for: the side-file code when present
    and non-empty, else the file's own attribute, zero-padded to 7.

    Columns: muni_file, codigo_ibge, disagree (both present and different),
    plus the file's name, state and polygons for downstream spatial work.
    """
    attr = strip_ws(F.col("code_muni"))
    side = strip_ws(F.col("sidecar_code"))
    chosen = F.when(side.isNotNull() & (side != ""), side).otherwise(attr)
    return municipalities.select(
        "muni_file",
        F.when(chosen.isNull(), F.lit(None).cast("string"))
         .otherwise(zero_pad(chosen, 7)).alias("codigo_ibge"),
        F.coalesce(attr.isNotNull() & side.isNotNull() & (side != "") & (attr != side),
                   F.lit(False)).alias("disagree"),
        "name_muni", "abbrev_state", "polygons")


def region_catalog(municipalities: DataFrame) -> DataFrame:
    """Catalogue of region files: codes first (by code, then name), code-less last."""
    resolved = resolve_region_code(municipalities)
    order = Window.orderBy(F.col("codigo_ibge").isNull(), "codigo_ibge",
                           "name_muni", "muni_file")
    return resolved.select(
        F.col("muni_file").alias("path"), "codigo_ibge", F.col("name_muni").alias("name"),
        F.row_number().over(order).cast("int").alias("position"))


def municipality_regions(municipalities: DataFrame) -> DataFrame:
    """Polygons keyed by the panel code of municipality_dim (code_muni padded),
    with state; rows without a code are dropped."""
    return (municipalities
            .where(F.col("code_muni").isNotNull())
            .select(municipality_code(F.col("code_muni")).alias("codigo_ibge"),
                    "abbrev_state", "polygons"))
