"""Spatial operators: centroids, boxes, grid snapping and spatial joins.

Spatial joins are grid-cell equi-joins: each region is exploded into the
coarse cells its bounding box touches, each point gets its own cell, and the
exact test (box or polygon) runs only on pairs sharing a cell.  The region
side is municipality-sized and broadcast behind a row-count check, so the
point side (pixels, grid cells) is never shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.functions import geometry as geo
from vigia.operators.joins import bounded_broadcast, bounded_polygon_broadcast, is_bounded
from vigia.operators.once import evaluated_once
from vigia.session import checkpoint_root

# Side of the coarse cells used to pair points with regions, in degrees.
JOIN_CELL_DEG = 0.5


def region_centroid(regions: DataFrame) -> DataFrame:
    """Planar centroid (lon, lat in degrees) of each region row."""
    return evaluated_once(regions, "_c", geo.centroid_expr("polygons")).select(
        *[x for x in regions.columns if x != "polygons"],
        F.col("_c.lon").alias("lon"), F.col("_c.lat").alias("lat"))


def municipality_centroids(regions: DataFrame) -> DataFrame:
    """One planar centroid (codigo_ibge, lon, lat) per municipality code.

    Region rows sharing a code are combined as one region: their centroids
    are weighted by area, which equals the centroid of the union when the
    parts do not overlap.
    """
    per_row = evaluated_once(regions.where(F.col("codigo_ibge").isNotNull()).select(
        "codigo_ibge", "polygons"), "c", geo.centroid_expr("polygons")).drop("polygons")
    area = F.col("c.area")
    combined = per_row.groupBy("codigo_ibge").agg(
        F.sum(F.col("c.lon") * area).alias("_mx"), F.sum(F.col("c.lat") * area).alias("_my"),
        F.sum(area).alias("_a"))
    return combined.select("codigo_ibge", F.try_divide("_mx", "_a").alias("lon"),
                           F.try_divide("_my", "_a").alias("lat"))


def municipality_bboxes(regions: DataFrame, pad: float = 0.0) -> DataFrame:
    """One bounding box (codigo_ibge, north, west, south, east) per
    municipality code, over the outer rings of all its region rows."""
    per_row = regions.where(F.col("codigo_ibge").isNotNull()).select(
        "codigo_ibge", *geo.bbox_columns("polygons", pad))
    return per_row.groupBy("codigo_ibge").agg(
        F.max("north").alias("north"), F.min("west").alias("west"),
        F.min("south").alias("south"), F.max("east").alias("east"))


def region_bbox(regions: DataFrame, pad: float = 0.0) -> DataFrame:
    """North, west, south, east of each region row, padded by ``pad`` degrees."""
    return regions.select(*[x for x in regions.columns if x != "polygons"],
                          *geo.bbox_columns("polygons", pad))


def snap_native_grid(points: DataFrame, lat_step: float = 0.5, lon_step: float = 0.625,
                     lat_max_idx: int = 360, lon_max_idx: int = 575) -> DataFrame:
    """Nearest native-grid indices of (lon, lat) points: halves round down,
    then indices are clamped to the grid."""
    def nearest(v):
        return F.ceil(v - 0.5)
    lat_idx = F.least(F.greatest(nearest((F.col("lat") + 90) / lat_step), F.lit(0)),
                      F.lit(lat_max_idx)).cast("int")
    lon_idx = F.least(F.greatest(nearest((F.col("lon") + 180) / lon_step), F.lit(0)),
                      F.lit(lon_max_idx)).cast("int")
    return (points.withColumn("lat_idx", lat_idx).withColumn("lon_idx", lon_idx)
            .withColumn("grid_lat", -90 + lat_step * F.col("lat_idx"))
            .withColumn("grid_lon", -180 + lon_step * F.col("lon_idx")))


def region_cells(boxes: DataFrame, size: float = JOIN_CELL_DEG) -> DataFrame:
    """Each box row repeated once per coarse cell (cx, cy) its extent touches."""
    return (boxes
            .withColumn("cy", F.explode(geo.cell_range(F.col("south"), F.col("north"), size)))
            .withColumn("cx", F.explode(geo.cell_range(F.col("west"), F.col("east"), size))))


def point_cells(points: DataFrame, lon: str, lat: str, size: float = JOIN_CELL_DEG) -> DataFrame:
    return (points.withColumn("cx", geo.cell_index(F.col(lon), size))
            .withColumn("cy", geo.cell_index(F.col(lat), size)))


def points_in_boxes(points: DataFrame, boxes: DataFrame, lon: str = "longitude",
                    lat: str = "latitude") -> DataFrame:
    """Pairs (point row, box row) with the point inside the inclusive box."""
    cells = bounded_broadcast(region_cells(boxes))
    pairs = point_cells(points, lon, lat).join(cells, ["cx", "cy"]).drop("cx", "cy")
    return pairs.where(F.col(lat).between(F.col("south"), F.col("north"))
                       & F.col(lon).between(F.col("west"), F.col("east")))


def points_in_regions(points: DataFrame, regions: DataFrame, lon: str = "longitude",
                      lat: str = "latitude") -> DataFrame:
    """Pairs (point row, codigo_ibge) with the point inside the region polygon
    (boundary included, holes excluded).  ``regions`` has muni_file (unique
    per region file), codigo_ibge and polygons; region files sharing a code
    each take part.

    Only (cell, code, box) rows are paired with points; the polygons are
    attached afterwards from a second broadcast keyed by region row, so a
    large polygon is shipped once rather than once per cell it touches.
    """
    keyed = regions.where(F.col("codigo_ibge").isNotNull()).select(
        F.col("muni_file").alias("_region"), "codigo_ibge", "polygons")
    boxes = keyed.select("_region", "codigo_ibge", *geo.bbox_columns("polygons"))
    pairs = points_in_boxes(points, boxes, lon, lat)
    shapes = bounded_polygon_broadcast(keyed.select("_region", "polygons"))
    matched = pairs.join(shapes, "_region").where(geo.contains_expr("polygons", lon, lat))
    return matched.drop("north", "west", "south", "east", "polygons", "_region")


def nearest_within(points: DataFrame, targets: DataFrame, max_dist: float) -> DataFrame:
    """Pairs (point, target) within ``max_dist`` degrees (Euclidean, inclusive),
    with ``distance``.  Points have (lon, lat); targets (t_lon, t_lat).  Uses
    cells of side ``max_dist`` and the 3 x 3 neighbourhood, so no pair within
    range is missed and no cross join is formed."""
    size = max_dist
    tcell = (targets.withColumn("cx", geo.cell_index(F.col("t_lon"), size))
             .withColumn("cy", geo.cell_index(F.col("t_lat"), size)))
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    pcell = (points.withColumn("cx", F.explode(F.transform(
                 offsets, lambda d: geo.cell_index(F.col("lon"), size) + d)))
             .withColumn("cy", F.explode(F.transform(
                 offsets, lambda d: geo.cell_index(F.col("lat"), size) + d))))
    pairs = pcell.join(bounded_broadcast(tcell), ["cx", "cy"]).drop("cx", "cy")
    dist = F.sqrt((F.col("t_lat") - F.col("lat")) ** 2 + (F.col("t_lon") - F.col("lon")) ** 2)
    return pairs.withColumn("distance", dist).where(F.col("distance") <= max_dist)


# Cell sides (in the points' planar units) tried in turn by nearest_target;
# the last one exceeds the whole Web Mercator plane, so every point with any
# target is resolved by then.
NEAREST_LEVELS_M = (2.0e4, 1.6e5, 1.28e6, 1.0e7, 1.0e8)


def nearest_target(points: DataFrame, targets: DataFrame, key: str, target_key: str,
                   levels: tuple[float, ...] = NEAREST_LEVELS_M) -> DataFrame:
    """Exact nearest target of every point, with no distance limit and no
    cross join.

    Points have (key, x, y); targets (target_key, tx, ty).  At each level,
    points and targets are bucketed into square cells of that side and every
    point meets the targets of its 3 x 3 block.  A best distance strictly
    below the side is final, because anything outside the block is at least
    one side away; the remaining points move to the next, coarser level.
    Ties go to the lower target key.
    """
    checkpoint_root(points.sparkSession)
    small_targets = is_bounded(targets)
    # Unresolved points are materialized per level (lineage cut in the shared
    # checkpoint folder) so a level never recomputes the earlier ones, and
    # the search stops as soon as every point is resolved.
    pending = points.select(key, "x", "y").checkpoint()
    out = None
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    for i, size in enumerate(levels):
        tcell = targets.select(target_key, "tx", "ty",
                               F.floor(F.col("tx") / size).alias("cx"),
                               F.floor(F.col("ty") / size).alias("cy"))
        pcell = (pending
                 .withColumn("cx", F.explode(F.transform(
                     offsets, lambda d: F.floor(F.col("x") / size) + d)))
                 .withColumn("cy", F.explode(F.transform(
                     offsets, lambda d: F.floor(F.col("y") / size) + d))))
        pairs = pcell.join(F.broadcast(tcell) if small_targets else tcell, ["cx", "cy"])
        dist = F.sqrt((F.col("tx") - F.col("x")) ** 2 + (F.col("ty") - F.col("y")) ** 2)
        best = pairs.groupBy(key).agg(F.min(F.struct(dist.alias("d"), F.col(target_key).alias("t")))
                                      .alias("b"))
        last = i == len(levels) - 1
        done = (best if last else best.where(F.col("b.d") < size)).select(
            key, F.col("b.t").alias(target_key), F.col("b.d").alias("distance")).checkpoint()
        out = done if out is None else out.unionByName(done)
        if last:
            break
        pending = pending.join(done.select(key), key, "left_anti").checkpoint()
        if pending.isEmpty():
            break
    return out
