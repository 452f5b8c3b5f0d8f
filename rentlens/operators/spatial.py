"""Radius joins and top-N neighbour search on points with longitude and latitude columns.

Points are indexed in a 3D grid of cells twice the radius wide. Each is in one cell and probes the eight its radius overlaps.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.geo import cartesian_km, haversine_km
from rentlens.operators.joins import null_safe_join
from rentlens.operators.ranking import top_n_per_group
from rentlens.sources.storage import materialize

GRID_CELL_COLUMNS = ["x", "y", "z"]
_OTHER_COORDINATE_NAMES = {"longitude": "other_longitude", "latitude": "other_latitude"}
# Floating-point tolerance for distances that are used only to prune candidates.
_TOLERANCE_KM = 1e-6


def to_grid_cell(cell_size_km: float) -> dict[str, Column]:
    """Return a point's GRID_CELL_COLUMNS expressions for the given cell size."""
    return {
        axis: F.floor(coord / cell_size_km)
        for axis, coord in _cartesian_columns().items()
    }


def with_grid_cells_in_radius(points: DataFrame, radius_km: float) -> DataFrame:
    """Explode each point into one row per grid cell that its radius overlaps. Cells are twice the radius wide."""
    for axis, coord in _cartesian_columns().items():
        first, last = (
            F.floor((coord + sign * (radius_km + _TOLERANCE_KM)) / (2 * radius_km))
            for sign in (-1, 1)
        )
        points = points.withColumn(axis, F.explode(F.sequence(first, last)))
    return points


def join_within_radius(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    join_keys: Sequence[str] = (),
    points_per_shard: int = 500,
) -> DataFrame:
    """Join each left point to the right points within `radius_km` that match on `join_keys`, adding distance_km.

    Cost scales with the number of nearby pairs. Dense cells are salted into shards, each probed separately, to
    avoid skew. Only the list of dense cells may be broadcast. The points use a sort-merge join, because Spark's
    size estimate ignores that each left point is exploded into eight cells.
    """
    keys = [*GRID_CELL_COLUMNS, *join_keys]
    indexed = right.withColumns(to_grid_cell(2 * radius_km))
    dense_cells = (
        indexed.groupBy(*keys)
        .agg(F.ceil(F.count("*") / points_per_shard).alias("shards"))
        .filter("shards > 1")
    )
    dense_cells, num_shards = materialize(dense_cells, "crowded"), F.coalesce(
        "shards", F.lit(1)
    )
    hash_shard = F.pmod(F.xxhash64(*right.columns), num_shards)
    all_shards = F.explode(F.sequence(F.lit(0), num_shards - 1))

    def with_shard(points: DataFrame, shard: Column) -> DataFrame:
        return (
            null_safe_join(points, dense_cells, keys, "left")
            .withColumn("shard", shard)
            .drop("shards")
        )

    salted_left = with_shard(with_grid_cells_in_radius(left, radius_km), all_shards)
    salted_right = with_shard(indexed, hash_shard).withColumnsRenamed(
        _OTHER_COORDINATE_NAMES
    )
    pairs = null_safe_join(salted_left, salted_right.hint("merge"), [*keys, "shard"])
    return _filter_within_radius(pairs, radius_km).drop(*GRID_CELL_COLUMNS, "shard")


def find_pairs_within_radius(
    points: DataFrame, radius_km: float, points_per_shard: int = 500
) -> DataFrame:
    """Return all ordered pairs (name, other, distance_km) within the radius, including self-pairs.

    `points` must have the columns (name, longitude, latitude), in that order.
    """
    sides = (points.toDF(name, "longitude", "latitude") for name in ("name", "other"))
    return join_within_radius(
        *sides, radius_km, points_per_shard=points_per_shard
    ).select("name", "other", "distance_km")


def top_n_within_radius(
    queries: DataFrame,
    candidates: DataFrame,
    radius_km: float,
    n: int,
    join_keys: Sequence[str] = (),
    any_will_do: bool = False,
) -> DataFrame:
    """Return the top `n` candidates within the radius of each query point.

    Queries have a `seeker` name and a maximum price, `bar`; candidates have an `offer` name and a `price`. Both are
    unique by name and `join_keys`, on which they must match. Candidates rank by price, distance to the metre and
    name. With `any_will_do`, a search stops at the first `n` matches. The output columns are seeker, the join
    keys, offer, price, distance_km and choice.

    Branch and bound avoids a cross join in dense areas. Each iteration splits the cells into four per axis and
    joins queries to the few cheapest candidates in each subcell. A query descends only into subcells whose
    remaining candidates could still beat its current nth match.
    """
    query_keys = ["seeker", *join_keys]
    subcell_cols = [f"part_{axis}" for axis in GRID_CELL_COLUMNS]
    order_by = ["price", F.round(F.col("distance_km") * 1000), "offer"]
    next_cell_cols = dict(zip(GRID_CELL_COLUMNS, map(F.col, subcell_cols)))
    probes = with_grid_cells_in_radius(
        queries.withColumns({"bar_km": F.lit(radius_km), **_cartesian_columns("at_")}),
        radius_km,
    )
    # Treat each candidate as a zero-size bounding box, so one cheap predicate prunes both candidates and subcells.
    remaining = candidates.withColumns(
        to_grid_cell(2 * radius_km)
        | _cartesian_columns("min_")
        | _cartesian_columns("max_")
    )
    bbox_aggs = [
        F.expr(f"{bound}({bound}_{axis}) AS {bound}_{axis}")
        for bound in ("min", "max")
        for axis in GRID_CELL_COLUMNS
    ]
    cell_size_km, top_matches = 2 * radius_km, None
    while True:
        cell_size_km /= 4
        remaining = remaining.withColumns(
            dict(
                zip(
                    subcell_cols,
                    to_grid_cell(max(cell_size_km, _TOLERANCE_KM)).values(),
                )
            )
        )
        cheapest = materialize(
            top_n_per_group(
                remaining, [*join_keys, *subcell_cols], ["price", "offer"], n + 3
            ),
            "shown",
        )
        pairs = null_safe_join(
            probes,
            cheapest.withColumnsRenamed(_OTHER_COORDINATE_NAMES),
            [*join_keys, *GRID_CELL_COLUMNS],
        ).filter(_box_may_contain_match(radius_km))
        matches = _filter_within_radius(pairs, radius_km).select(
            *query_keys, "offer", "price", "distance_km"
        )
        matches = (
            matches
            if top_matches is None
            else matches.unionByName(top_matches.drop("choice"))
        )
        top_matches = materialize(
            top_n_per_group(matches, query_keys, order_by, n, "choice"), "best"
        )

        remaining = materialize(
            null_safe_join(
                remaining,
                cheapest.select(*join_keys, "offer"),
                [*join_keys, "offer"],
                "left_anti",
            ),
            "pool",
        )
        bboxes = remaining.groupBy(*join_keys, *GRID_CELL_COLUMNS, *subcell_cols).agg(
            F.min("price").alias("price"), *bbox_aggs
        )
        nth_match = top_matches.filter(F.col("choice") == n).selectExpr(
            *query_keys, "price AS last_price", "distance_km AS last_km"
        )
        tightened_bounds = {
            "bar": F.coalesce("last_price", "bar"),
            "bar_km": F.coalesce("last_km", "bar_km"),
        }
        active_probes = null_safe_join(
            probes, nth_match, query_keys, "left"
        ).withColumns(tightened_bounds)
        active_probes = (
            active_probes.filter("last_price IS NULL") if any_will_do else active_probes
        )
        next_probes = null_safe_join(
            active_probes, bboxes, [*join_keys, *GRID_CELL_COLUMNS]
        ).filter(_box_may_contain_match(radius_km))
        probes = materialize(
            next_probes.withColumns(next_cell_cols).select(*probes.columns), "visits"
        )
        if probes.isEmpty():
            return top_matches
        remaining = remaining.withColumns(next_cell_cols)


def _cartesian_columns(prefix: str = "") -> dict[str, Column]:
    return {
        prefix + axis: coord
        for axis, coord in cartesian_km(F.col("longitude"), F.col("latitude")).items()
    }


def _filter_within_radius(pairs: DataFrame, radius_km: float) -> DataFrame:
    distance = haversine_km(
        *map(F.col, (*_OTHER_COORDINATE_NAMES, *_OTHER_COORDINATE_NAMES.values()))
    )
    return (
        pairs.withColumn("distance_km", distance)
        .filter(F.col("distance_km") <= radius_km)
        .drop(*_OTHER_COORDINATE_NAMES.values())
    )


def _box_may_contain_match(radius_km: float) -> Column:
    """Check whether a bounding box with minimum `price` may hold a match within a query's price and distance bounds.

    Euclidean distance is a lower bound on great-circle distance. The extra metre preserves ties after rounding.
    """
    axis_distances = (
        F.expr(f"greatest(min_{axis} - at_{axis}, at_{axis} - max_{axis}, 0D)")
        for axis in GRID_CELL_COLUMNS
    )
    max_distance = (
        F.when(F.col("price") < F.col("bar"), radius_km).otherwise(
            F.col("bar_km") + 0.001
        )
        + _TOLERANCE_KM
    )
    return (F.col("price") <= F.col("bar")) & (
        F.sqrt(sum(d * d for d in axis_distances)) <= max_distance
    )
