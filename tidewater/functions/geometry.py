"""Point-in-polygon expressions over the edges of ``array<array<struct<x, y>>>`` rings.

The even-odd rule counts the edges, over all rings of a region, that a ray from the
point towards increasing x crosses. An edge counts when exactly one of its ends lies
above the point (y greater than the point's y) and the crossing lies strictly east
of the point. That half-open rule gives a point on an edge shared by two regions to
exactly one of them (the region east of it, or north of it for a horizontal edge),
makes holes and multi-ring regions work, and ignores ring orientation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def edges(rings: Column | str) -> Column:
    """The edges of all rings as ``array<struct<x1, y1, x2, y2>>``.

    The last point of a ring is joined to the first, so an open ring is closed implicitly.
    """

    def of_ring(ring: Column) -> Column:
        def edge(p: Column, i: Column) -> Column:
            q = F.get(ring, ((i + 1) % F.size(ring)).cast("int"))
            return F.struct(p["x"].alias("x1"), p["y"].alias("y1"), q["x"].alias("x2"), q["y"].alias("y2"))

        return F.transform(ring, edge)

    return F.flatten(F.transform(_col(rings), of_ring))


def crossing_x(edge: Column, lat: Column) -> Column:
    """Where the edge, extended if need be, crosses the latitude (NULL for a horizontal edge)."""
    return F.try_divide((edge["x2"] - edge["x1"]) * (lat - edge["y1"]), edge["y2"] - edge["y1"]) + edge["x1"]


def contains_point(edges: Column | str, lon: Column | str, lat: Column | str) -> Column:
    """True when (lon, lat) lies inside the region with these edges (even-odd rule).

    Edges that lie wholly above or below the point make no difference and may be left out.
    """
    lon, lat = _col(lon), _col(lat)
    crossed = F.filter(_col(edges), lambda e: ((e["y1"] > lat) != (e["y2"] > lat)) & (lon < crossing_x(e, lat)))
    return (F.size(crossed) % 2) == 1


def grid_cell(value: Column | str, cell_size: float) -> Column:
    """Index of the grid cell holding ``value`` along one axis."""
    return F.floor(_col(value) / F.lit(cell_size)).cast("long")
