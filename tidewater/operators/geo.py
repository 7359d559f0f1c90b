"""Locating sites and attaching regions, from stored lookup responses and boundaries.

Lookups are resolved once per distinct site or point (never once per sample), and the
answers are joined back. The region assignment is a spatial join: points and regions
meet on grid cells (an equi-join, so it scales without a cross join), and only points in cells
that a boundary runs through are tested, with the even-odd rule.
"""

from __future__ import annotations

from itertools import product
from math import asin

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.geometry import contains_point, crossing_x, edges, grid_cell
from tidewater.functions.responses import (geocode_outcome, geocode_state, site_outcome,
                                           site_point, site_request_key)
from tidewater.operators.joins import with_known_size
from tidewater.sources.tables import SITE


def parse_site_responses(lookups: DataFrame) -> DataFrame:
    """Every stored site answer with its outcome and, when usable, lon and lat."""
    point = site_point("status", "body")
    return lookups.select(
        "lookup_id", SITE, "requested_at",
        site_outcome("status", "body").alias("outcome"),
        point["lon"].alias("lon"), point["lat"].alias("lat"),
    )


def resolve_site_locations(lookups: DataFrame) -> DataFrame:
    """One (lon, lat) per site: its usable answer with the latest request, ties to larger id."""
    point = site_point("status", "body")
    usable = lookups.select(SITE, "requested_at", "lookup_id", point.alias("p")).filter(F.col("p").isNotNull())
    best = F.max_by("p", F.struct("requested_at", "lookup_id"))
    return usable.groupBy(SITE).agg(best.alias("p")).select(SITE, "p.lon", "p.lat")


def parse_geocode_responses(lookups: DataFrame) -> DataFrame:
    """Every stored geocoder answer with its outcome and the state it reports."""
    return lookups.select(
        "lookup_id", "latitude", "longitude",
        geocode_outcome("status", "body").alias("outcome"),
        geocode_state("status", "body").alias("state"),
    )


def geocode_states(lookups: DataFrame) -> DataFrame:
    """One state per looked-up (latitude, longitude): the latest usable answer, as written."""
    usable = lookups.select(
        "latitude", "longitude", "requested_at", "lookup_id", geocode_state("status", "body").alias("state")
    ).filter(F.col("state").isNotNull())
    best = F.max_by("state", F.struct("requested_at", "lookup_id"))
    return usable.groupBy("latitude", "longitude").agg(best.alias("state"))


def site_lookup_keys(sites: DataFrame, lookups: DataFrame) -> DataFrame:
    """Distinct sites that have no usable site answer yet, with their request path."""
    located = resolve_site_locations(lookups).select(SITE)
    needed = sites.select(SITE).distinct().join(located, SITE, "left_anti")
    return needed.select(SITE, site_request_key(SITE).alias("request_key"))


def geocode_lookup_keys(locations: DataFrame, lookups: DataFrame) -> DataFrame:
    """Distinct located points with no status-200 geocoder answer, and how many sites share each."""
    answered = lookups.filter(F.col("status") == 200).select(
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    ).distinct()
    points = locations.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("sites"))
    return points.join(answered, ["lat", "lon"], "left_anti")


def site_states(sites: DataFrame, locations: DataFrame, states: DataFrame) -> DataFrame:
    """Per distinct site: lon, lat and the geocoded State (NULL when any step fails)."""
    located = sites.select(SITE).distinct().join(locations, SITE, "left")
    geo = states.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("state").alias("State"))
    return located.join(geo, ["lat", "lon"], "left").select(SITE, "lon", "lat", "State")


def attach_state(samples: DataFrame, locations: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``State`` to every sample; the row count is unchanged and unknown is NULL.

    The per-site table is built from the distinct sample sites and joined back on the
    site. While its bytes are below Spark's threshold it is broadcast, so the samples are
    not shuffled and a site holding a large share of them costs nothing extra; beyond
    that it is a shuffle join, where AQE splits the partition of a very large site.
    """
    per_site = with_known_size(site_states(samples, locations, states).select(SITE, "State"))
    return samples.join(per_site, SITE, "left")


def region_rows(shapes: DataFrame, cell_size: float) -> DataFrame:
    """(region_id, cy, edges): the edges of each region that reach into each row of grid cells."""
    each = shapes.select("region_id", F.explode(edges("rings")).alias("e"))
    low, high = (grid_cell(pick("e.y1", "e.y2"), cell_size) for pick in (F.least, F.greatest))
    return each.select("region_id", F.explode(F.sequence(low, high)).alias("cy"), "e").groupBy("region_id", "cy").agg(
        F.collect_list("e").alias("edges"))


def region_cells(rows: DataFrame, cell_size: float) -> DataFrame:
    """(region_id, cx, cy, edges) for the grid cells that a region reaches, from its ``region_rows``.

    ``edges`` are those of the row that a point in the cell may have to its east. They are NULL for cells
    without an edge, which lie inside the region as a whole.
    """
    bottom = F.col("cy") * cell_size
    room = cell_size * 1e-6

    def reach(e: Column) -> Column:
        """The columns of cells that an edge may touch within the row."""
        low, high = F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])
        # A horizontal edge is crossed nowhere: it reaches from end to end.
        at = [F.coalesce(crossing_x(e, F.least(F.greatest(limit, low), high)), e[end])
              for limit, end in ((bottom, "x1"), (bottom + cell_size, "x2"))]
        return F.sequence(grid_cell(F.least(*at) - room, cell_size), grid_cell(F.greatest(*at) + room, cell_size))

    touched = rows.withColumn("touched", F.array_distinct(F.flatten(F.transform("edges", reach))))
    between = F.explode(F.sequence(F.array_min("touched"), F.array_max("touched"))).alias("cx")
    cells = touched.select("region_id", "cy", "edges", "touched", between)
    # A cell without an edge lies inside if its centre does.
    inner = ~F.array_contains("touched", F.col("cx"))
    middle = contains_point("edges", (F.col("cx") + 0.5) * cell_size, (F.col("cy") + 0.5) * cell_size)
    eastern = F.filter("edges", lambda e: F.greatest(e["x1"], e["x2"]) >= F.col("cx") * cell_size - room)
    return cells.filter(~inner | middle).select("region_id", "cx", "cy", F.when(~inner, eastern).alias("edges"))


def shape_states(locations: DataFrame, shapes: DataFrame, cell_size: float = 1.0) -> DataFrame:
    """Per located site, the containing region (smallest region_id if several), else NULL.

    Points meet regions on grid cells. In a cell that lies inside a region as a whole they
    need no test; in others they are tested against the edges of their row of cells alone.
    The index is broadcast by its size in bytes. Points on a shared edge go to the region
    east (or north) of it.
    """
    cells = with_known_size(region_cells(region_rows(shapes, cell_size), cell_size))
    points = locations.select(
        SITE, "lon", "lat",
        grid_cell("lon", cell_size).alias("cx"), grid_cell("lat", cell_size).alias("cy"),
    )
    inside = points.join(cells, ["cx", "cy"]).filter(F.col("edges").isNull() | contains_point("edges", "lon", "lat"))
    inside = inside.groupBy(SITE).agg(F.min("region_id").alias("region_id"))
    names = shapes.select("region_id", "state_name")
    return (
        locations.select(SITE, "lon", "lat")
        .join(inside, SITE, "left")
        .join(names, "region_id", "left")
        .select(SITE, "lon", "lat", "region_id", "state_name")
    )


def geocode_shape_agreement(locations: DataFrame, states: DataFrame, shapes: DataFrame) -> DataFrame:
    """Per located site: the geocoder's state, the polygon state and a verdict."""
    geo = states.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                        F.col("state").alias("geocoded_state"))
    by_shape = shape_states(locations, shapes).select(SITE, F.col("state_name").alias("shape_state"))
    joined = locations.join(geo, ["lat", "lon"], "left").join(by_shape, SITE, "left")
    g, s = F.col("geocoded_state"), F.col("shape_state")
    verdict = (
        F.when(g.isNull() & s.isNull(), "both_null")
        .when(s.isNull(), "geocode_only")
        .when(g.isNull(), "shape_only")
        .when(F.lower(F.regexp_replace(g, r"^\s+|\s+$", "")) == F.lower(F.regexp_replace(s, r"^\s+|\s+$", "")), "agree")
        .otherwise("disagree")
    )
    return joined.select(SITE, "geocoded_state", "shape_state", verdict.alias("verdict"))


EARTH_KM = 6371.0


def _great_circle_km(a: str, b: str) -> Column:
    """Distance along the sphere between two places given as (lon, lat) in degrees."""
    lat_a, lat_b = F.radians(f"{a}.lat"), F.radians(f"{b}.lat")
    half_lat, half_lon = (lat_b - lat_a) / 2, (F.radians(f"{b}.lon") - F.radians(f"{a}.lon")) / 2
    h = F.sin(half_lat) ** 2 + F.cos(lat_a) * F.cos(lat_b) * F.sin(half_lon) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_places(places: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` nearest other places of each: ``key``, ``neighbour`` and ``km``, ties by key.

    ``places`` has ``lon`` and ``lat``, and each ``key`` once. They are points on a unit sphere cut into
    cubes, so neither the date line nor the poles need care. A place searches the cubes around its own; if
    they may miss a near one, it searches again with larger cubes.
    """
    lon, lat = F.radians("lon"), F.radians("lat")
    spots = places.select(key, "lon", "lat", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    spots = with_known_size(spots)
    # Of places at one spot, only the first can be anyone's nearest.
    first = F.row_number().over(Window.partitionBy("lon", "lat").orderBy(key))
    targets = with_known_size(spots.withColumn("_at", first).filter(F.col("_at") <= k + 1).drop("_at"))
    side = min(2.0, 4 / max(spots.count(), 1) ** 0.5)
    open_, found = spots, None
    while True:
        cells = {f"c{axis}": F.floor(F.col(axis) / side) for axis in "xyz"}
        steps = F.array(*[F.struct(*[F.lit(d).alias(axis) for axis, d in zip("xyz", offset)]) for offset in product((-1, 0, 1), repeat=3)])
        asking = open_.withColumns(cells).withColumn("_step", F.explode(steps))
        asking = asking.withColumns({f"c{axis}": F.col(f"c{axis}") + F.col(f"_step.{axis}") for axis in "xyz"}).alias("a")
        same_cell = [F.col(f"a.c{axis}") == F.col(f"b.c{axis}") for axis in "xyz"]
        pairs = asking.join(targets.withColumns(cells).alias("b"), [*same_cell, F.col(f"a.{key}") != F.col(f"b.{key}")])
        pairs = pairs.select(F.col(f"a.{key}").alias(key), F.col(f"b.{key}").alias("neighbour"), _great_circle_km("a", "b").alias("km"))
        rank = F.row_number().over(Window.partitionBy(key).orderBy("km", "neighbour"))
        near = with_known_size(pairs.withColumn("_rank", rank).filter(F.col("_rank") <= k))
        # All places within a cube's side were compared; sides of 2 reach around the whole sphere.
        reach = float("inf") if side >= 2 else 2 * EARTH_KM * asin(side / 2)
        done = near.filter((F.col("_rank") == k) & (F.col("km") < reach)).select(key) if side < 2 else open_.select(key)
        kept = near.join(done, key, "left_semi").drop("_rank")
        found = kept if found is None else found.union(kept)
        open_ = with_known_size(open_.join(done, key, "left_anti"))
        if open_.isEmpty():
            return found
        side = min(2.0, side * 3)
