"""Sinusoidal raster tiles: pixels of decoded tiles, the pixels inside each
municipality polygon, and daily statistics over all tiles and orbits.

The mask (which pixel lies in which municipality) is geometry only, so it
is computed once from the distinct pixel positions and then joined to the
daily pixel values on (h, v, row, col); the polygon test never runs per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions import geometry as geo
from vigia.functions.satellite import scaled_value
from vigia.operators.spatial import points_in_regions

PIXEL_KEYS = ["h", "v", "row", "col"]


def tile_pixels(tiles: DataFrame, pixels_per_side: int = geo.SINUSOIDAL_PIXELS) -> DataFrame:
    """Decoded tiles (h, v, orbit, date, values array<int> row-major,
    fill_value, scale_factor, add_offset) as one row per pixel."""
    exploded = tiles.select("h", "v", "orbit", "date", "fill_value", "scale_factor", "add_offset",
                            F.posexplode("values").alias("pos", "raw"))
    return exploded.select("h", "v", "orbit", "date",
                           (F.col("pos") / pixels_per_side).cast("int").alias("row"),
                           (F.col("pos") % pixels_per_side).cast("int").alias("col"),
                           "raw", "fill_value", "scale_factor", "add_offset")


def pixel_mask(pixels: DataFrame, regions: DataFrame) -> DataFrame:
    """(h, v, row, col, codigo_ibge) for pixel centres inside a polygon."""
    positions = pixels.select(*PIXEL_KEYS).distinct()
    centred = positions.select(*PIXEL_KEYS, *geo.sinusoidal_pixel_centre(
        F.col("h"), F.col("v"), F.col("row"), F.col("col")))
    return points_in_regions(centred, regions, lon="lon", lat="lat").select(*PIXEL_KEYS,
                                                                            "codigo_ibge")


def raster_mask(pixels: DataFrame, regions: DataFrame) -> DataFrame:
    """Masked pixels with their municipality and decoded value (fill removed,
    then raw * scale_factor + add_offset), over all orbits."""
    value = scaled_value(F.col("raw"), F.col("fill_value"), F.col("scale_factor"),
                         F.col("add_offset"))
    decoded = pixels.select(*PIXEL_KEYS, "orbit", "date", value.alias("aod"))
    return decoded.join(pixel_mask(pixels, regions), PIXEL_KEYS)


def aod_daily(masked: DataFrame) -> DataFrame:
    """Per (codigo_ibge, date): max of tile maxima, min of tile minima and
    the count-weighted mean of tile means, over non-null masked pixels."""
    per_tile = (masked.where(F.col("aod").isNotNull())
                .groupBy("codigo_ibge", "date", "h", "v")
                .agg(F.max("aod").alias("t_max"), F.min("aod").alias("t_min"),
                     F.avg("aod").alias("t_mea"), F.count("aod").alias("t_n")))
    return (per_tile.groupBy("codigo_ibge", "date")
            .agg(F.max("t_max").alias("aod_max"), F.min("t_min").alias("aod_min"),
                 (F.sum(F.col("t_mea") * F.col("t_n")) / F.sum("t_n")).alias("aod_mea"),
                 F.sum("t_n").cast("bigint").alias("pixels")))
