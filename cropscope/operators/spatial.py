"""Exact nearest-neighbour join of site centroids to survey points on plain (lat, lon).

Pairing every site with every point grows as their product. Instead the points go on nested grids,
each splitting the cells of the one above into 4 x 4, and every cell knows the tight box around its
points. A site starts with the few cells of the coarsest grid. The box of a cell says how near its
closest point can be at best and how far it can be at worst, so of all cells a site holds, only those
that could still hold its nearest point are split further. At the finest grid the site meets the
points of the cells left. Each step is an equi-join on the cell; a site far from all points keeps
as few cells as one among them.

Ties in distance go to the lower ``region_id``, then the lower ``record_no``, then ``point_id``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropscope.session import cut_lineage

# Positions that a cell of the finest grid may hold before it is split again.
CELL_POINTS = 16
# Grids at most; the cells of the last are 4**-15 of the extent wide, about 4 cm on the whole globe.
MAX_LEVELS = 15


def _place(points: DataFrame) -> tuple[DataFrame, int]:
    """Points with their cell (``row``, ``column``) in the finest grid, and the number of grids; 0 without points."""
    box = points.agg(
        F.count(F.lit(1)).alias("n"), F.min("plat").alias("south"), F.max("plat").alias("north"),
        F.min("plon").alias("west"), F.max("plon").alias("east"),
    ).first()
    if not box["n"]:
        return points, 0
    side = max(box["north"] - box["south"], box["east"] - box["west"]) or 1.0
    levels = min(MAX_LEVELS, max(1, math.ceil(math.log(box["n"] / CELL_POINTS, 16))))
    while True:
        cells = 4**levels

        def cell(c: str, low: float) -> Column:
            return F.least(F.floor((F.col(c) - low) / side * cells), F.lit(cells - 1)).cast("long")

        placed = points.select("*", cell("plat", box["south"]).alias("row"), cell("plon", box["west"]).alias("column"))
        fullest = placed.groupBy("row", "column").count().agg(F.max("count")).first()[0]
        if fullest <= CELL_POINTS or levels == MAX_LEVELS:
            return placed, levels
        levels += 1


def _boxes(placed: DataFrame, above: int) -> DataFrame:
    """Box around the points of each cell in the grid that lies ``above`` levels over the finest."""
    return placed.groupBy(F.shiftright("row", 2 * above).alias("row"), F.shiftright("column", 2 * above).alias("column")).agg(
        F.min("plat").alias("south"), F.max("plat").alias("north"), F.min("plon").alias("west"), F.max("plon").alias("east")
    )


def _square(c: Column) -> Column:
    return c * c


def _possible_cells(pairs: DataFrame, key: str, rel_slack: float = 0.0, abs_slack: float = 0.0) -> DataFrame:
    """Of each site's cells, those that could hold its nearest point (or one nearer by more than the slack).

    Every side of a tight box has a point on it, which bounds the distance of the closest one from
    above. Rounding keeps the order of distances, so the bounds hold for the computed ones too.
    """
    def sides(c: str, low: str, high: str) -> tuple[Column, Column, Column]:
        a, b = F.col(low) - F.col(c), F.col(c) - F.col(high)
        return F.greatest(a, b, F.lit(0.0)), F.least(F.abs(a), F.abs(b)), F.greatest(F.abs(a), F.abs(b))

    (gap_lat, near_lat, far_lat), (gap_lon, near_lon, far_lon) = sides("lat", "south", "north"), sides("lon", "west", "east")
    least = _square(gap_lat) + _square(gap_lon)
    most = F.least(_square(near_lat) + _square(far_lon), _square(far_lat) + _square(near_lon))
    pairs = pairs.select(key, "lat", "lon", "row", "column", least.alias("least"), most.alias("most"))
    pairs = pairs.withColumn("bound", F.min("most").over(Window.partitionBy(key)))
    keep = F.col("least") <= F.col("bound")
    if rel_slack or abs_slack:
        better = F.sqrt("least") * (1.0 + rel_slack) + abs_slack < F.sqrt("bound")
        keep = better | (F.col("most") == F.col("bound"))
    return pairs.where(keep).select(key, "lat", "lon", "row", "column")


def candidate_pairs(sites: DataFrame, points: DataFrame, key: str, rel_slack: float = 0.0, abs_slack: float = 0.0) -> DataFrame | None:
    """Each site with all points of the finest cells that could hold its nearest one; None without points."""
    placed, levels = _place(points)
    if not levels:
        return None
    top = [F.struct(*[F.lit(v).alias(c) for c, v in r.asDict().items()]) for r in _boxes(placed, levels - 1).collect()]  # 16 cells at most
    pairs = sites.select(key, "lat", "lon", F.inline(F.array(*top)))
    for above in range(levels - 1, 0, -1):
        held = _possible_cells(pairs, key).withColumnsRenamed({"row": "up", "column": "left"})
        finer = _boxes(placed, above - 1).select("*", F.shiftright("row", 2).alias("up"), F.shiftright("column", 2).alias("left"))
        pairs = held.join(finer, ["up", "left"])
    return _possible_cells(pairs, key, rel_slack, abs_slack).join(placed, ["row", "column"])


def nearest_point(
    sites: DataFrame, points: DataFrame, key: str = "ID", rel_slack: float = 0.0, abs_slack: float = 0.0
) -> DataFrame:
    """For each site ``(key, lat, lon)`` its nearest point of ``points``.

    ``points`` holds ``point_id, region_id, record_no, Cropland, lat, lon``; NULL and infinite
    coordinates on either side take no part. Returns ``key, point_id, region_id, Cropland, distance``.

    With a slack, the chosen point is at most ``rel_slack`` times its distance plus ``abs_slack``
    farther than the nearest one, and fewer points are compared.
    """
    def on_map(df: DataFrame) -> DataFrame:
        return df.where((F.abs("lat") < float("inf")) & (F.abs("lon") < float("inf")))

    # Of points at one spot only the first in the order of ties can be chosen.
    spots = on_map(points).groupBy(F.col("lat").alias("plat"), F.col("lon").alias("plon")).agg(
        F.min(F.struct("region_id", "record_no", "point_id", "Cropland")).alias("point")
    )
    pairs = candidate_pairs(on_map(sites).select(key, "lat", "lon"), cut_lineage(spots), key, rel_slack, abs_slack)
    if pairs is None:
        return sites.where(F.lit(False)).select(
            key, F.lit(None).cast("bigint").alias("point_id"), F.lit(None).cast("int").alias("region_id"),
            F.lit(None).cast("int").alias("Cropland"), F.lit(None).cast("double").alias("distance"),
        )
    d2 = _square(F.col("lat") - F.col("plat")) + _square(F.col("lon") - F.col("plon"))
    best = pairs.groupBy(key).agg(F.min(F.struct(d2.alias("d2"), "point")).alias("b"))
    return cut_lineage(best.select(key, "b.point.point_id", "b.point.region_id", "b.point.Cropland", F.sqrt("b.d2").alias("distance")))
