"""Areas of GeoJSON outlines on a sphere, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088

_RING = "array<array<double>>"


def ring_area(ring: Column) -> Column:
    """Area, on the unit sphere, inside one closed outline of [longitude, latitude] points.

    The sides are straight in longitude and latitude. Such a side adds its width
    in longitude times the mean sine of its latitudes, which is
    sin(middle) * sin(half) / half. The result does not depend on the direction
    of the outline, nor on whether the first point is repeated at its end.
    """
    following = F.concat(F.slice(ring, F.lit(2), F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 1, 1))

    def side(a: Column, b: Column) -> Column:
        width = F.radians(F.get(b, 0) - F.get(a, 0))
        middle = F.radians((F.get(a, 1) + F.get(b, 1)) / 2)
        half = F.radians((F.get(b, 1) - F.get(a, 1)) / 2)
        return width * F.sin(middle) * F.when(half == 0, F.lit(1.0)).otherwise(F.sin(half) / half)

    return F.abs(F.aggregate(F.zip_with(ring, following, side), F.lit(0.0), lambda total, part: total + part))


def polygon_area(rings: Column) -> Column:
    """Area inside the first outline less the areas of the others, its holes."""
    areas = F.transform(rings, ring_area)
    return F.aggregate(areas, F.lit(0.0), lambda total, a: total - a, lambda total: total + 2 * F.get(areas, 0))


def geojson_area_km2(geometry: Column | str, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Square kilometres covered by a GeoJSON Polygon or MultiPolygon given as text.

    The parts of a MultiPolygon are added up. Longitudes count as written, also
    beyond 180. Null, empty and other geometries have an area of 0.
    """
    text = F.col(geometry) if isinstance(geometry, str) else geometry
    kind = F.get_json_object(text, "$.type")

    def parts(type_: str) -> Column:
        return F.from_json(text, f"coordinates {type_}")["coordinates"]

    polygons = (F.when(kind == "Polygon", F.array(parts(f"array<{_RING}>")))
                 .when(kind == "MultiPolygon", parts(f"array<array<{_RING}>>")))
    total = F.aggregate(F.transform(polygons, polygon_area), F.lit(0.0),
                        lambda total, a: total + F.coalesce(a, F.lit(0.0)))
    return F.coalesce(total, F.lit(0.0)) * F.lit(radius_km * radius_km)
