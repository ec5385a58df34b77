"""Country totals spread over a grid of the world."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emiscope.functions.sums import safe_sum
from emiscope.plans.analyses import FIGURE_YEAR
from emiscope.plans.maps import MEMBER_STATE, member_states

CELL_DEGREES = 1.0


def ring_cells(ring: np.ndarray, cell: float) -> dict[tuple[int, int], float]:
    """Signed area, on the unit sphere, inside one outline per cell (column, row) it covers.

    Each side is cut where it crosses the grid. A piece bounds what lies west
    of it: part of its own cell, and the cells from there to the outline's western end
    over the piece's latitudes. What pieces going north add, pieces going south take away again,
    and the inside is left.
    """
    points = np.vstack([ring, ring[:1]]) if len(ring) else ring.reshape(0, 2)
    x, y = (points[:, 0] + 180) / cell, (points[:, 1] + 90) / cell
    areas: dict[tuple[int, int], float] = defaultdict(float)
    west = math.floor(x.min()) if len(x) else 0
    for x0, y0, x1, y1 in zip(x[:-1], y[:-1], x[1:], y[1:]):
        if y0 == y1:
            continue
        cuts = {0.0, 1.0}
        for a, b in ((x0, x1), (y0, y1)):
            low, high = sorted((a, b))
            cuts.update((line - a) / (b - a) for line in range(math.floor(low) + 1, math.ceil(high)))
        at = np.array(sorted(cuts))
        px, py = x0 + at * (x1 - x0), y0 + at * (y1 - y0)
        for xa, xb, ya, yb in zip(px[:-1], px[1:], py[:-1], py[1:]):
            column, row = math.floor((xa + xb) / 2), math.floor((ya + yb) / 2)
            la, lb = math.radians(ya * cell - 90), math.radians(yb * cell - 90)
            band = math.sin(lb) - math.sin(la)
            width = math.radians(cell)
            areas[column, row] += band * width * ((xa + xb) / 2 - column)
            for further in range(west, column):
                areas[further, row] += band * width
    return areas


def outline_cells(geometry: str | None, cell: float = CELL_DEGREES) -> dict[tuple[int, int], float]:
    """Area inside a GeoJSON Polygon or MultiPolygon per cell; columns go round the world."""
    shape = json.loads(geometry or "{}") or {}
    parts = {"Polygon": lambda c: [c], "MultiPolygon": list}.get(shape.get("type"), lambda c: [])(shape.get("coordinates") or [])
    total: dict[tuple[int, int], float] = defaultdict(float)
    columns = round(360 / cell)
    for rings in parts:
        for k, ring in enumerate(rings):
            areas = ring_cells(np.array([p[:2] for p in ring], float), cell)
            sign = math.copysign(1.0, sum(areas.values())) * (-1.0 if k else 1.0)
            for (column, row), area in areas.items():
                total[column % columns, row] += sign * area
    return total


def gridded_emissions(fact: DataFrame, boundaries: DataFrame, year: int = FIGURE_YEAR,
                      cell: float = CELL_DEGREES, status: str = MEMBER_STATE) -> DataFrame:
    """The year's CO2 of each member state spread evenly over its area, summed per cell.

    lon and lat are a cell's western and southern edge; ``cell`` is its size in
    degrees, a divisor of 360. Countries without emission lines or without an
    area have no part; cells add up to the totals of the others.
    """
    def cut(batches):
        for batch in batches:
            rows = [(iso3, column, row, area) for iso3, geometry in batch.itertuples(index=False)
                    for (column, row), area in outline_cells(geometry, cell).items() if area > 1e-15]
            yield pd.DataFrame(rows, columns=["iso3", "x", "y", "area"])

    shapes = member_states(boundaries, status).where(F.col("iso3").isNotNull()).select("iso3", "geometry")
    cells = (shapes.mapInPandas(cut, "iso3 string, x int, y int, area double")
             .groupBy("iso3", "x", "y").agg(F.sum("area").alias("area")))
    whole = cells.groupBy("iso3").agg(F.sum("area").alias("whole"))
    totals = (fact.where(F.col("year") == F.lit(year)).groupBy(F.col("country_code").alias("iso3"))
              .agg(safe_sum("co2").alias("co2")))
    per_area = totals.join(whole, "iso3").select("iso3", (F.col("co2") / F.col("whole")).alias("per_area"))
    return (cells.join(per_area, "iso3").groupBy("x", "y").agg(F.sum(F.col("area") * F.col("per_area")).alias("co2"))
            .select((F.col("x") * cell - 180.0).alias("lon"), (F.col("y") * cell - 90.0).alias("lat"), "co2"))
