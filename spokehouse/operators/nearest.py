"""Exact geospatial k-nearest-neighbour search without a cross join.

Positions are converted to 3D Cartesian coordinates to avoid special cases at the poles and the
antimeridian. Points are counted in a hierarchical grid of cubic cells, sized from a centimetre to
the whole globe. For each query location (a "place"), the smallest enclosing cell with enough points
bounds the search radius, and only the few surrounding cells of about that size are searched. Dense
areas therefore use small cells and sparse areas use large ones. A distant dense cell is subdivided
and pruned until only the part closest to the place remains.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    radians,
    sequence,
    sin,
    sqrt,
    when,
)

from spokehouse.functions.geo import EARTH_RADIUS_KM, distance_km
from spokehouse.operators.frames import union_all
from spokehouse.operators.lookup import Lookup
from spokehouse.sources.scratch import materialize

COORDINATE_COLUMNS = ["lat", "lon"]
# Distances in km are compared at this many decimal places. Ties are broken by the smaller id.
TIE_DECIMALS = 6

_AXES = ("x", "y", "z")
_CELL_KEY = ["level", *(f"cell_{axis}" for axis in _AXES)]
# Cells have a side length of 2 ** level km. A single top-level cell contains the globe.
_BOTTOM_LEVEL, _TOP_LEVEL = -16, 14
_TIE_MARGIN_KM = 2 * 10**-TIE_DECIMALS
# Cells with more points than this are subdivided rather than searched directly.
_DENSE_CELL_THRESHOLD = 16


def _to_cartesian(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to Cartesian coordinates in km, offset to be non-negative."""
    lat, lon = radians(lat), radians(lon)
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return {
        axis: EARTH_RADIUS_KM * (1 + value) for axis, value in zip(_AXES, unit_vector)
    }


def _cell_index(coordinate: Column) -> Column:
    return floor(coordinate / F.pow(2, "level"))


def _with_grid_cells(points: DataFrame) -> DataFrame:
    levels = explode(sequence(lit(_BOTTOM_LEVEL), lit(_TOP_LEVEL)))
    cell_indices = {f"cell_{axis}": _cell_index(col(axis)) for axis in _AXES}
    return points.withColumn("level", levels).withColumns(cell_indices)


def _compute_bounding_boxes(points: DataFrame) -> DataFrame:
    """Compute the count and bounding box of the ``points`` in each non-empty cell."""
    min_exprs = (F.min(axis).alias(f"min_{axis}") for axis in _AXES)
    max_exprs = (F.max(axis).alias(f"max_{axis}") for axis in _AXES)
    return (
        _with_grid_cells(points)
        .groupBy(*_CELL_KEY)
        .agg(count("*").alias("points"), *min_exprs, *max_exprs)
    )


def _axis_bounds() -> list[tuple[Column, Column, Column]]:
    return [(col(axis), col(f"min_{axis}"), col(f"max_{axis}")) for axis in _AXES]


def _euclidean_norm(offsets: Iterable[Column]) -> Column:
    return sqrt(sum(offset * offset for offset in offsets))


def _reach(wanted: int) -> Column:
    """Return a search radius bound: the distance from a place to a bounding box's farthest corner.

    The result is null unless the box contains at least ``wanted`` points or is at the top level.
    """
    max_distance = _euclidean_norm(
        greatest(coord - low, high - coord) for coord, low, high in _axis_bounds()
    )
    return when((col("points") >= wanted) | (col("level") == _TOP_LEVEL), max_distance)


def _find_covering_cells(
    df: DataFrame, size: Column, axis_ranges: list[tuple[Column, Column]]
) -> DataFrame:
    """For each place, return the cells of roughly ``size`` km that cover ``axis_ranges``."""
    level = greatest(lit(_BOTTOM_LEVEL), ceil(log2(size)))
    cells = df.withColumn("level", least(level, lit(_TOP_LEVEL)).cast("int"))
    for axis, axis_range in zip(_AXES, axis_ranges):
        cells = cells.withColumn(
            f"cell_{axis}", explode(sequence(*map(_cell_index, axis_range)))
        )
    return cells.select(*COORDINATE_COLUMNS, *_AXES, "radius", *_CELL_KEY)


def _cells_to_search(
    places: DataFrame, points: DataFrame, wanted: int, within_km: float
) -> DataFrame:
    """For each place, find sparse cells that together contain its ``wanted`` nearest points."""
    box_lookup = Lookup(materialize(_compute_bounding_boxes(points)), _CELL_KEY)
    radius = col("radius")
    radii = (
        box_lookup.join(_with_grid_cells(places), "inner")
        .groupBy(*COORDINATE_COLUMNS, *_AXES)
        .agg(
            (least(F.min(_reach(wanted)), lit(within_km)) + _TIE_MARGIN_KM).alias(
                "radius"
            )
        )
    )
    cells = _find_covering_cells(
        radii, radius, [(coord - radius, coord + radius) for coord in map(col, _AXES)]
    )

    refined_radius = (
        F.min(_reach(wanted)).over(Window.partitionBy(*COORDINATE_COLUMNS))
        + _TIE_MARGIN_KM
    )
    distance_to_box = _euclidean_norm(
        greatest(low - coord, coord - high, lit(0))
        for coord, low, high in _axis_bounds()
    )
    axis_ranges = [(low, high) for _, low, high in _axis_bounds()]
    is_dense = (col("points") > _DENSE_CELL_THRESHOLD) & (col("level") > _BOTTOM_LEVEL)
    leaf_cells = []
    while True:
        nearby_cells = materialize(
            box_lookup.join(cells, "inner")
            .withColumn("radius", least(radius, refined_radius))
            .filter(distance_to_box <= radius)
        )
        leaf_cells.append(
            nearby_cells.filter(~is_dense).select(
                *COORDINATE_COLUMNS, *_CELL_KEY, "points"
            )
        )
        if nearby_cells.filter(is_dense).isEmpty():
            return union_all(leaf_cells)
        extent = greatest(*(high - low for low, high in axis_ranges))
        cells = _find_covering_cells(
            nearby_cells.filter(is_dense), extent / 4, axis_ranges
        )


def top_n_per_group(
    df: DataFrame, n: int, group: list[str], order: list[Column], name: str
) -> DataFrame:
    """Return the top ``n`` rows per group. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(name, row_number).filter(col(name) <= n)


def distance_sort_order() -> list[Column]:
    """Return the sort keys for matched points: rounded distance, then id."""
    return [F.round("distance_km", TIE_DECIMALS), col("point_id")]


def find_nearest_points(
    places: DataFrame, points: DataFrame, k: int = 1, within_km: float = math.inf
) -> DataFrame:
    """Find the ``k`` nearest ``points`` for each distinct ``lat`` and ``lon`` in ``places``.

    ``points`` has ``point_id``, ``lat`` and ``lon`` columns; all coordinates must be valid. Returns
    the query coordinates, ``point_id`` and ``distance_km``, excluding points beyond ``within_km``.
    """
    # Each row is exploded across all grid levels, so input size underestimates the work.
    num_partitions = places.sparkSession.sparkContext.defaultParallelism

    def with_cartesian_coordinates(df: DataFrame) -> DataFrame:
        repartitioned = materialize(df).repartition(num_partitions, *COORDINATE_COLUMNS)
        return repartitioned.withColumns(_to_cartesian(*map(col, COORDINATE_COLUMNS)))

    # When points share coordinates, such as a (0, 0) default, only the k smallest ids can match.
    points = with_cartesian_coordinates(
        top_n_per_group(points, k, COORDINATE_COLUMNS, [col("point_id")], "seat")
    )
    places = with_cartesian_coordinates(places.select(*COORDINATE_COLUMNS).distinct())
    search_cells = _cells_to_search(places, points, k, within_km)
    cell_lookup = Lookup(
        materialize(search_cells.select(*_CELL_KEY).distinct()), _CELL_KEY
    )
    candidates = cell_lookup.join(_with_grid_cells(points), "left_semi").selectExpr(
        *_CELL_KEY, "point_id", "lat AS point_lat", "lon AS point_lon"
    )
    distance = distance_km(*map(col, (*COORDINATE_COLUMNS, "point_lat", "point_lon")))
    matches = (
        Lookup(materialize(candidates), _CELL_KEY)
        .join(search_cells, "inner")
        .select(*COORDINATE_COLUMNS, "point_id", distance.alias("distance_km"))
        .filter(F.round("distance_km", TIE_DECIMALS) <= within_km)
    )
    return top_n_per_group(
        matches, k, COORDINATE_COLUMNS, distance_sort_order(), "seat"
    ).drop("seat")
