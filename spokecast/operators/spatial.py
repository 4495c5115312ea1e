"""Exact neighbour counts and nearest-neighbour search within a radius.

Sites are indexed in a hierarchical tile grid. Each query point is first joined only to the aggregates
of nearby tiles, which bounds the join fan-out regardless of site density. Where an aggregate is
inconclusive, the search descends to smaller tiles until they hold few enough sites to compare
individually. Callers must first deduplicate stations with the same coordinates into one site.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import pi, sin

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    sequence,
    shiftright,
    sqrt,
    struct,
)

from spokecast.functions.columns import aliased_exprs
from spokecast.functions.geo import (
    EARTH_RADIUS_M,
    to_ecef_coordinates,
    haversine_metres,
)
from spokecast.sources.workspace import materialize

_AXES = "xyz"
_TILE_COLUMNS = [f"tile_{axis}" for axis in _AXES]
_PARENT_TILE_COLUMNS = [f"parent_{axis}" for axis in _AXES]
_SITES_PER_TILE = 32
_MAX_TILE_LEVEL = 8
_TOLERANCE_M = 0.001


def summarise_neighbourhoods(sites: DataFrame, radius: float) -> DataFrame:
    """Aggregate the neighbours within ``radius`` metres of each site (a distinct ``lon`` and ``lat``).

    Each site has a ``site`` id and a ``stations`` count. Returns ``stations_near``, which includes the
    site's own stations, and the ``links`` that connect it to all its neighbours. All sites in a level-0
    tile are within the radius of each other, so one link to the tile's minimum site id covers them all.
    """
    grid = _Grid.over(sites, [], radius)
    candidates = grid.tiles_around(grid.sites, link="min(site)", found="sum(stations)")
    is_contained = col("far") <= grid.reach
    contained_by_level = []
    for level in grid.lower_levels:
        candidates = materialize(candidates)
        contained_by_level.append(candidates.where(is_contained))
        candidates = grid.descend(
            candidates.where(~is_contained), level, found="sum(stations)"
        )
    neighbours = grid.members_within(candidates).selectExpr(
        "lon", "lat", "link", "member.stations AS found"
    )
    for contained_tiles in contained_by_level:
        neighbours = neighbours.unionByName(contained_tiles.select(neighbours.columns))
    return neighbours.groupBy("lon", "lat").agg(
        *aliased_exprs(stations_near="sum(found)", links="collect_set(link)")
    )


def find_nearest_sites(
    query_points: DataFrame, sites: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """Find each query point's ``nearest`` site with matching keys within ``radius`` metres, and its ``distance``.

    Both inputs must be unique on the keys, ``lon`` and ``lat``. Ties are broken by the lowest ``site``
    id. Query points with no site within the radius are dropped.
    """
    point_keys = [*keys, "lon", "lat"]

    def prune_candidates(tiles: DataFrame) -> DataFrame:
        upper_bound = expr(f"min(far) OVER (PARTITION BY {', '.join(point_keys)})")
        return tiles.withColumn("assured", upper_bound).where("near <= assured")

    grid = _Grid.over(sites, keys, radius)
    candidates = grid.tiles_around(
        query_points.select("*", *to_ecef_coordinates("lon", "lat"))
    )
    for level in grid.lower_levels:
        candidates = grid.descend(prune_candidates(candidates), level)
    members = grid.members_within(prune_candidates(candidates))
    nearest = members.groupBy(*point_keys).agg(
        *aliased_exprs(best="min(struct(distance, member.site, member AS nearest))")
    )
    return nearest.select(*point_keys, "best.nearest", "best.distance")


@dataclass(frozen=True)
class _Grid:
    """Spatial index of nested cubic tiles. Tile width is half the radius at level 0 and shrinks 4x per level.

    A *candidate* pairs a query point with a tile in range. ``near`` and ``far`` are the lower and upper
    bounds on the Euclidean distance from the point to the tile's sites.
    """

    sites: DataFrame
    keys: Sequence[str]
    radius: float
    depth: int

    @classmethod
    def over(cls, sites: DataFrame, keys: Sequence[str], radius: float) -> "_Grid":
        """Build a grid with enough levels for the densest area, up to ``_MAX_TILE_LEVEL``."""
        sites = materialize(sites.select("*", *to_ecef_coordinates("lon", "lat")))

        def is_sparse(level: int) -> bool:
            tile_counts = sites.groupBy(
                *keys, *_tile_coordinates(radius, level)
            ).count()
            return tile_counts.where(col("count") > _SITES_PER_TILE).isEmpty()

        return cls(
            sites,
            keys,
            radius,
            next(filter(is_sparse, range(_MAX_TILE_LEVEL)), _MAX_TILE_LEVEL),
        )

    @property
    def lower_levels(self) -> range:
        return range(1, self.depth + 1)

    @property
    def reach(self) -> float:
        """The great-circle search radius converted to a chord length."""
        return 2 * EARTH_RADIUS_M * sin(min(self.radius / (2 * EARTH_RADIUS_M), pi / 2))

    def tiles_around(self, query_points: DataFrame, **aggregates: str) -> DataFrame:
        """Return the level-0 candidates, with the given aggregates over each tile's sites."""
        query_points = query_points.select(*self.keys, "lon", "lat", *_AXES)
        for axis, parent in zip(_AXES, _PARENT_TILE_COLUMNS):
            first, last = (
                _tile_index(f"{axis} {sign} {self.radius}D", self.radius, -1)
                for sign in "-+"
            )
            query_points = query_points.withColumn(
                parent, explode(sequence(first, last))
            )
        return self._meet_tiles(query_points, 0, aggregates)

    def descend(
        self, candidates: DataFrame, level: int, **aggregates: str
    ) -> DataFrame:
        """Replace each candidate tile with its in-range child tiles at ``level``."""
        parents = candidates.drop("near", "far", *aggregates).withColumnsRenamed(
            dict(zip(_TILE_COLUMNS, _PARENT_TILE_COLUMNS))
        )
        return self._meet_tiles(parents, level, aggregates)

    def members_within(self, candidates: DataFrame) -> DataFrame:
        """Join leaf-level candidates to each ``member`` site within the radius, adding its ``distance``."""
        member = struct(*self.sites.drop(*self.keys, *_AXES).columns).alias("member")
        members = self.sites.select(
            *self.keys, *_tile_coordinates(self.radius, self.depth), member
        )
        pairs = candidates.join(members, [*self.keys, *_TILE_COLUMNS])
        distance = haversine_metres("lon", "lat", "member.lon", "member.lat")
        return pairs.withColumn("distance", distance).where(
            col("distance") <= self.radius
        )

    def _meet_tiles(
        self, query_points: DataFrame, level: int, aggregates: dict[str, str]
    ) -> DataFrame:
        bbox = {
            f"{bound}_{axis}": f"{bound}({axis})"
            for axis in _AXES
            for bound in ("min", "max")
        }
        tiles = self.sites.groupBy(
            *self.keys, *_tile_coordinates(self.radius, level)
        ).agg(*aliased_exprs(**bbox, **aggregates))
        tiles = tiles.withColumns(
            {
                parent: shiftright(tile, 2)
                for parent, tile in zip(_PARENT_TILE_COLUMNS, _TILE_COLUMNS)
            }
        )
        distance_bounds = {
            "near": _euclidean_norm(
                "greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)"
            )
            - _TOLERANCE_M,
            "far": _euclidean_norm("greatest({axis} - min_{axis}, max_{axis} - {axis})")
            + _TOLERANCE_M,
        }
        pairs = query_points.join(
            tiles, [*self.keys, *_PARENT_TILE_COLUMNS]
        ).withColumns(distance_bounds)
        return pairs.where(col("near") <= self.reach).drop(*_PARENT_TILE_COLUMNS, *bbox)


def _tile_coordinates(radius: float, level: int) -> list[Column]:
    return [
        _tile_index(axis, radius, level).alias(name)
        for axis, name in zip(_AXES, _TILE_COLUMNS)
    ]


def _tile_index(coordinate: str, radius: float, level: int) -> Column:
    # Scaling by a power of two is exact, so the levels nest without rounding errors.
    return floor(expr(coordinate) / radius * (2 * 4.0**level))


def _euclidean_norm(component_template: str) -> Column:
    x, y, z = (expr(component_template.format(axis=axis)) for axis in _AXES)
    return sqrt(x * x + y * y + z * z)
