"""Planar geometry on polygon columns, evaluated JVM-side with Spark's
higher-order functions (no per-row Python).

A region column is ``array<struct<part int, hole boolean,
ring array<struct<lon double, lat double>>>>``: closed rings in degrees, holes
belonging to the outer ring with the same ``part`` number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spherical Web Mercator (EPSG:3857) radius in metres.
MERCATOR_RADIUS = 6378137.0
# Sinusoidal land-product grid: sphere radius and tile side in metres, pixels per tile side.
SINUSOIDAL_RADIUS = 6371007.181
SINUSOIDAL_TILE = 1111950.537
SINUSOIDAL_PIXELS = 1200

# Tolerance of the on-segment test (squared-degree cross product).
BOUNDARY_EPS = 1e-12


def _mercator_x(lon: str) -> str:
    return f"({MERCATOR_RADIUS}D * radians({lon}))"


def _mercator_y(lat: str) -> str:
    return f"({MERCATOR_RADIUS}D * ln(tan(pi() / 4 + radians({lat}) / 2)))"


def _identity(value: str) -> str:
    return value


def _ring_sums(ring: str, fx=_identity, fy=_identity) -> str:
    """SQL giving struct(a2, cx6, cy6) of a ring: twice the signed area and six
    times the signed first moments (shoelace sums).  ``fx``/``fy`` map a
    point's lon/lat SQL to planar x/y, applied per point inside the sums."""
    n = f"size({ring})"
    x0, y0 = fx(f"{ring}[i].lon"), fy(f"{ring}[i].lat")
    x1, y1 = fx(f"{ring}[(i + 1) % {n}].lon"), fy(f"{ring}[(i + 1) % {n}].lat")
    cross = f"({x0} * {y1} - {x1} * {y0})"
    return (
        f"aggregate(IF({n} >= 1, sequence(0, {n} - 1), array()), "
        f"named_struct('a2', 0D, 'cx6', 0D, 'cy6', 0D), "
        f"(acc, i) -> named_struct('a2', acc.a2 + {cross}, "
        f"'cx6', acc.cx6 + ({x0} + {x1}) * {cross}, "
        f"'cy6', acc.cy6 + ({y0} + {y1}) * {cross}))")


def centroid_expr(polygons: str = "polygons", projection: str | None = None) -> Column:
    """Area-weighted planar centroid struct(lon, lat, area) of all parts, holes
    subtracted.  Each ring's moment is weighted by the sign that makes outer
    rings count positive and holes negative, whatever their orientation.  Without
    any area the coordinates are null.

    ``projection="mercator"`` computes it in the spherical Web Mercator plane
    (fields lon/lat then hold x/y metres), projecting each point as it is
    summed rather than projecting whole polygons first.
    """
    fx, fy = (_mercator_x, _mercator_y) if projection == "mercator" else (_identity, _identity)
    per_ring = (f"transform({polygons}, r -> named_struct('hole', r.hole, "
                f"'s', {_ring_sums('r.ring', fx, fy)}))")
    weight = "(CASE WHEN t.hole THEN -1D ELSE 1D END * signum(t.s.a2))"
    return F.expr(
        f"aggregate({per_ring}, named_struct('a', 0D, 'mx', 0D, 'my', 0D), (acc, t) -> "
        f"named_struct('a', acc.a + {weight} * t.s.a2 / 2, "
        f"'mx', acc.mx + {weight} * t.s.cx6 / 6, 'my', acc.my + {weight} * t.s.cy6 / 6), "
        f"acc -> named_struct('lon', try_divide(acc.mx, acc.a), "
        f"'lat', try_divide(acc.my, acc.a), 'area', acc.a))")


def mercator_point(lon: Column, lat: Column) -> tuple[Column, Column]:
    return (F.lit(MERCATOR_RADIUS) * F.radians(lon),
            F.lit(MERCATOR_RADIUS) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2)))


def outer_points(polygons: str, field: str) -> Column:
    """All values of one coordinate over the points of the outer rings."""
    return F.expr(f"flatten(transform(filter({polygons}, p -> NOT p.hole), "
                  f"p -> transform(p.ring, q -> q.{field})))")


def bbox_columns(polygons: str = "polygons", pad: float = 0.0) -> list[Column]:
    """north, west, south, east over outer-ring points, padded by ``pad`` degrees."""
    lats, lons = outer_points(polygons, "lat"), outer_points(polygons, "lon")
    return [(F.array_max(lats) + pad).alias("north"), (F.array_min(lons) - pad).alias("west"),
            (F.array_min(lats) - pad).alias("south"), (F.array_max(lons) + pad).alias("east")]


def _on_ring(ring: str, x: str, y: str) -> str:
    """SQL: the point lies on some edge of the ring (within BOUNDARY_EPS)."""
    a, b = f"{ring}[i]", f"{ring}[i + 1]"
    return (f"exists(IF(size({ring}) >= 2, sequence(0, size({ring}) - 2), array()), i -> "
            f"abs(({b}.lon - {a}.lon) * ({y} - {a}.lat) - ({b}.lat - {a}.lat) * ({x} - {a}.lon))"
            f" <= {BOUNDARY_EPS} "
            f"AND {x} BETWEEN least({a}.lon, {b}.lon) AND greatest({a}.lon, {b}.lon) "
            f"AND {y} BETWEEN least({a}.lat, {b}.lat) AND greatest({a}.lat, {b}.lat))")


def _inside_ring(ring: str, x: str, y: str) -> str:
    """SQL: even-odd ray casting (a horizontal ray to +x)."""
    a, b = f"{ring}[i]", f"{ring}[i + 1]"
    return (f"aggregate(IF(size({ring}) >= 2, sequence(0, size({ring}) - 2), array()), false, (acc, i) -> acc != "
            f"(({a}.lat > {y}) != ({b}.lat > {y}) AND "
            f"{x} < ({b}.lon - {a}.lon) * ({y} - {a}.lat) / ({b}.lat - {a}.lat) + {a}.lon))")


def contains_expr(polygons: str, x: str, y: str) -> Column:
    """The point (x, y) is inside or on the boundary of an outer ring of some
    part and not strictly inside a hole of that part."""
    outer = f"({_on_ring('o.ring', x, y)} OR {_inside_ring('o.ring', x, y)})"
    hole = f"({_inside_ring('h.ring', x, y)} AND NOT {_on_ring('h.ring', x, y)})"
    return F.expr(
        f"exists(filter({polygons}, o -> NOT o.hole), o -> {outer} AND NOT exists("
        f"filter({polygons}, h -> h.hole AND h.part = o.part), h -> {hole}))")


def sinusoidal_tile(lon: Column, lat: Column) -> list[Column]:
    """Tile (h, v) and pixel (row, col) of the 1-km sinusoidal grid holding a point."""
    x = F.lit(SINUSOIDAL_RADIUS) * F.radians(lon) * F.cos(F.radians(lat))
    y = F.lit(SINUSOIDAL_RADIUS) * F.radians(lat)
    fx = x / SINUSOIDAL_TILE + 18
    fy = 9 - y / SINUSOIDAL_TILE
    h, v = F.floor(fx), F.floor(fy)
    return [h.cast("int").alias("h"), v.cast("int").alias("v"),
            F.floor((fy - v) * SINUSOIDAL_PIXELS).cast("int").alias("row"),
            F.floor((fx - h) * SINUSOIDAL_PIXELS).cast("int").alias("col")]


def cell_index(value: Column, size: float) -> Column:
    """Index of the grid cell of ``size`` degrees holding a coordinate."""
    return F.floor(value / size).cast("long")


def cell_range(low: Column, high: Column, size: float) -> Column:
    """All cell indices a [low, high] interval touches."""
    return F.sequence(cell_index(low, size), cell_index(high, size))


def sinusoidal_pixel_centre(h: Column, v: Column, row: Column, col: Column) -> list[Column]:
    """lon, lat (degrees) of the centre of a 1-km sinusoidal-grid pixel."""
    step = SINUSOIDAL_TILE / SINUSOIDAL_PIXELS
    x = (col + 0.5) * step + (h - 18) * SINUSOIDAL_TILE
    y = (9 - v) * SINUSOIDAL_TILE - (row + 0.5) * step
    lat = y / SINUSOIDAL_RADIUS
    lon = x / (F.lit(SINUSOIDAL_RADIUS) * F.cos(lat))
    return [F.degrees(lon).alias("lon"), F.degrees(lat).alias("lat")]
