"""Weather-station catalogue and the choice of one serving station per
municipality: code matches first, then the nearest stations, de-duplicated,
restricted to stations operating in the range, and finally the first
candidate that actually has measurements.

All per-municipality windows here are bounded by the number of candidate
stations of one municipality (code matches plus at most ``n`` nearest), not
by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigia.functions.codes import strip_ws
from vigia.operators.calendar import DateLike, date_lit
from vigia.operators.joins import bounded_broadcast
from vigia.operators.spatial import nearest_within

# Accented letters of Portuguese text and their unaccented forms, for
# accent-insensitive comparison of station types.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ"
UNACCENTED = "aaaaaeeeeiiiiooooouuuucAAAAAEEEEIIIIOOOOOUUUUC"

NEAREST_MAX_DEG = 2.0
NEAREST_COUNT = 10


def station_catalog(stations: DataFrame) -> DataFrame:
    """Stations with their municipality code (from cd_wsi) and recoded type."""
    part = F.try_element_at(F.split(F.col("cd_wsi"), "-"), F.lit(4))
    code = F.when(part.isNotNull() & (part != ""), F.substring(part, 1, 7))
    trimmed = strip_ws(F.col("tp_station"))
    folded = F.lower(F.translate(trimmed, ACCENTED, UNACCENTED))
    tp = (F.when(folded == "automatica", "Automatic")
          .when(folded == "convencional", "Conventional").otherwise(trimmed))
    return stations.select("cd_station", code.alias("ibge_code"), tp.alias("tp"), "latitude",
                           "longitude", "dt_inicio_operacao", "dt_fim_operacao")


def station_overlap(catalog: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Whether each station operated at some day of [start, end]; null bounds are open."""
    operates = ((F.col("dt_inicio_operacao").isNull() | (F.col("dt_inicio_operacao") <= date_lit(end)))
                & (F.col("dt_fim_operacao").isNull() | (F.col("dt_fim_operacao") >= date_lit(start))))
    return catalog.select("cd_station", operates.alias("operates"))


def stations_by_code(codes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stations whose code equals the municipality code, or, when none does,
    whose code shares its first 6 digits."""
    st = catalog.where(F.col("ibge_code").isNotNull()).select(
        "cd_station", "ibge_code", "tp", F.substring("ibge_code", 1, 6).alias("code6"))
    muni = codes.select("codigo_ibge", F.substring("codigo_ibge", 1, 6).alias("code6"))
    pairs = muni.join(bounded_broadcast(st), "code6")
    exact = F.col("ibge_code") == F.col("codigo_ibge")
    any_exact = F.max(exact.cast("int")).over(Window.partitionBy("codigo_ibge"))
    kept = pairs.withColumn("_exact", exact).withColumn("_any", any_exact).where(
        F.col("_exact") | (F.col("_any") == 0))
    return kept.select(
        "codigo_ibge", "cd_station",
        F.when(F.col("_exact"), "exact").otherwise("prefix").alias("match_kind"),
        F.when(F.col("tp") == "Automatic", 0).otherwise(1).alias("automatic_first"))


def nearest_stations(centroids: DataFrame, catalog: DataFrame, n: int = NEAREST_COUNT,
                     max_deg: float = NEAREST_MAX_DEG) -> DataFrame:
    """Up to ``n`` stations within ``max_deg`` degrees of each centroid
    (codigo_ibge, lon, lat): automatic first, then by distance, then code."""
    targets = catalog.select("cd_station", "tp", F.col("longitude").alias("t_lon"),
                             F.col("latitude").alias("t_lat"))
    pairs = nearest_within(centroids.select("codigo_ibge", "lon", "lat"), targets, max_deg)
    # A code standing for two region files keeps each station's closest distance.
    best = pairs.groupBy("codigo_ibge", "cd_station").agg(
        F.min("distance").alias("distance"),
        F.max((F.col("tp") == "Automatic").cast("int")).alias("_auto"))
    order = Window.partitionBy("codigo_ibge").orderBy(F.desc("_auto"), "distance", "cd_station")
    ranked = best.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= n).select("codigo_ibge", "cd_station", "distance", "rank")


def station_candidates(by_code: DataFrame, nearest: DataFrame, overlap: DataFrame) -> DataFrame:
    """Ordered candidates per municipality: code matches (automatic first, then
    code), then the nearest list in rank order; a repeated station keeps its
    first position; only operating stations; positions 1..k without gaps."""
    code_rank = Window.partitionBy("codigo_ibge").orderBy("automatic_first", "cd_station")
    listed = (by_code.select("codigo_ibge", "cd_station", F.lit(0).alias("_list"),
                             F.row_number().over(code_rank).alias("_pos"))
              .unionByName(nearest.select("codigo_ibge", "cd_station", F.lit(1).alias("_list"),
                                          F.col("rank").alias("_pos"))))
    first = listed.groupBy("codigo_ibge", "cd_station").agg(
        F.min(F.struct("_list", "_pos")).alias("_key"))
    operating = overlap.where(F.col("operates")).select("cd_station")
    kept = first.join(bounded_broadcast(operating), "cd_station")
    order = Window.partitionBy("codigo_ibge").orderBy("_key")
    return kept.select("codigo_ibge", "cd_station",
                       F.row_number().over(order).cast("int").alias("position"))


def station_failover(candidates: DataFrame, stations_with_data: DataFrame) -> DataFrame:
    """The lowest-position candidate of each municipality that has data."""
    with_data = candidates.join(bounded_broadcast(stations_with_data), "cd_station", "left_semi")
    best = with_data.groupBy("codigo_ibge").agg(F.min(F.struct("position", "cd_station")).alias("b"))
    return best.select("codigo_ibge", F.col("b.cd_station").alias("cd_station"),
                       F.col("b.position").alias("position"))
