"""Join helpers: broadcast only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) shipped whole to every task.  Dimensions here
# are municipality- or station-sized (thousands of rows); anything larger
# falls back to a shuffle join that Spark plans (with AQE skew handling).
BROADCAST_MAX_ROWS = 1_000_000


def is_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the side turns out to be large.
    """
    return F.broadcast(df) if is_bounded(df, max_rows) else df


# Largest number of polygon points broadcast whole (16 bytes each, about
# 64 MB); beyond it polygons are joined by key with a shuffle.
BROADCAST_MAX_POINTS = 4_000_000


def polygon_points(polygons: str = "polygons"):
    """Number of points over all rings of a polygons column."""
    return F.expr(f"aggregate({polygons}, 0L, (acc, p) -> acc + size(p.ring))")


def bounded_polygon_broadcast(df: DataFrame, polygons: str = "polygons",
                              max_points: int = BROADCAST_MAX_POINTS) -> DataFrame:
    """Mark a polygon table for broadcast when its rows are few and its total
    point count is at most ``max_points``; otherwise leave it to a shuffle
    join (adaptive execution splits a hot key)."""
    if not is_bounded(df):
        return df
    points = df.agg(F.sum(polygon_points(polygons))).first()[0] or 0
    return F.broadcast(df) if points <= max_points else df
