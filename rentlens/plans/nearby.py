"""Spatial analyses that compare suburbs with their neighbours. `locations` is the result of `locate_suburbs`.

Only `neighbours` generates all suburb pairs within the radius, as those are its output. The other analyses use targeted
searches and first reduce suburbs with identical coordinates, such as a geocoder's default, without changing the result.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.numbers import percent_of
from rentlens.operators.graph import connected_components, propagate_values
from rentlens.operators.joins import null_safe_join, splittable_join
from rentlens.operators.ranking import top_n_per_group
from rentlens.operators.reshape import unpivot_quarters
from rentlens.operators.spatial import (
    GRID_CELL_COLUMNS,
    top_n_within_radius,
    to_grid_cell,
    join_within_radius,
    find_pairs_within_radius,
    with_grid_cells_in_radius,
)
from rentlens.plans.panel import Panel
from rentlens.plans.staging import SEGMENT_KEYS, SERIES_KEYS
from rentlens.sources.storage import materialize

_COORDINATE_COLUMNS = ["longitude", "latitude"]
NEIGHBOURHOOD_KM = 3.0


def locate_suburbs(dimension: DataFrame) -> DataFrame:
    """Return one valid point per suburb (lowest longitude, then latitude), with `site` as the point's key."""
    valid_df = dimension.filter(
        F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)
    )
    points = valid_df.groupBy("suburb").agg(
        F.min(F.struct("longitude", "latitude")).alias("point")
    )
    return materialize(
        points.select("suburb", "point.*", F.col("point").cast("string").alias("site")),
        "points",
    )


def neighbours(locations: DataFrame, radius_km: float = NEIGHBOURHOOD_KM) -> DataFrame:
    """Return every suburb's neighbours within the radius, with their distance rank in `nearness`."""
    pairs = find_pairs_within_radius(
        locations.select("suburb", "longitude", "latitude"), radius_km
    )
    neighbour_pairs = pairs.toDF("suburb", "neighbour", "distance_km").filter(
        F.col("suburb") != F.col("neighbour")
    )
    return neighbour_pairs.withColumn(
        "nearness",
        F.row_number().over(
            Window.partitionBy("suburb").orderBy(*_distance_sort_keys())
        ),
    )


def nearest_neighbours(
    locations: DataFrame, radius_km: float = NEIGHBOURHOOD_KM
) -> DataFrame:
    """Pair each suburb with its nearest neighbour within the radius, as (suburb, other_suburb)."""
    # Two candidates per site are enough, as at most one of them is the suburb itself.
    candidates = _find_cheapest_nearby(
        locations.withColumns({"price": F.lit(0), "bar": F.lit(0)}), [], 2, radius_km
    )
    neighbour_pairs = splittable_join(locations, candidates, ["site"]).filter(
        F.col("suburb") != F.col("neighbour")
    )
    return neighbour_pairs.groupBy("suburb").agg(
        F.min_by("neighbour", "choice").alias("other_suburb")
    )


def compare_suburbs(
    panel: Panel, pairs: DataFrame | Sequence[tuple[str, str]]
) -> DataFrame:
    """Compare the rents of each (suburb, other_suburb) pair by dwelling segment and quarter."""
    if not isinstance(pairs, DataFrame):
        pairs = panel.series.sparkSession.createDataFrame(
            sorted(set(pairs)), "suburb string, other_suburb string"
        )
    rents = panel.series.select(*SERIES_KEYS, "median_rent_series")
    other_rents = rents.toDF("other_suburb", *SEGMENT_KEYS, "other_rent_series")
    paired_rents = null_safe_join(
        pairs.join(rents, "suburb"), other_rents, ["other_suburb", *SEGMENT_KEYS]
    )
    return (
        unpivot_quarters(paired_rents, panel.quarters, ["median_rent", "other_rent"])
        .select(
            "suburb",
            "other_suburb",
            *SEGMENT_KEYS,
            "quarter",
            "median_rent",
            "other_rent"
        )
        .withColumn("difference", F.col("median_rent") - F.col("other_rent"))
        .withColumn(
            "difference_pct", percent_of(F.col("difference"), F.col("other_rent"))
        )
        .filter(F.col("difference").isNotNull())
    )


def cheaper_neighbours(
    panel: Panel,
    locations: DataFrame,
    top_n: int = 3,
    quarter: str | None = None,
    radius_km: float = NEIGHBOURHOOD_KM,
) -> DataFrame:
    """For each series, return up to `top_n` neighbours with a lower rent in the same segment, ranked cheapest first."""
    rents = (
        panel.at(quarter)
        .join(locations, "suburb")
        .select(*SERIES_KEYS, "site", *_COORDINATE_COLUMNS, "median_rent")
    )
    rents = materialize(rents.dropna(subset="median_rent"), "rents")
    priced_suburbs = rents.withColumns(
        {"price": F.col("median_rent"), "bar": F.col("median_rent") - 1}
    )
    cheapest = _find_cheapest_nearby(
        priced_suburbs, SEGMENT_KEYS, top_n, radius_km
    ).withColumnRenamed("price", "neighbour_rent")
    return (
        null_safe_join(rents, cheapest, ["site", *SEGMENT_KEYS])
        .select(
            *SERIES_KEYS,
            "choice",
            "median_rent",
            "neighbour",
            "neighbour_rent",
            "distance_km"
        )
        .withColumn("weekly_saving", F.col("median_rent") - F.col("neighbour_rent"))
        .filter(F.col("weekly_saving") > 0)
    )


def rent_zones(
    panel: Panel,
    locations: DataFrame,
    tolerance_pct: int = 5,
    quarter: str | None = None,
    radius_km: float = NEIGHBOURHOOD_KM,
) -> DataFrame:
    """Cluster suburbs into zones: connected components of neighbours whose overall rents are within the tolerance.

    A zone is named after its alphabetically first suburb, and an isolated suburb forms its own zone. Suburbs in the same
    small grid cell and narrow rent band are all connected, so they collapse into one node. One edge per node pair is enough.
    """
    rent = F.col("median_rent")
    band = (
        F.floor(F.log(rent) / (0.99 * math.log1p(tolerance_pct / 100)))
        if tolerance_pct
        else rent
    )
    node = F.concat_ws(" ", band, *to_grid_cell(radius_km / 2).values())
    rents = (
        panel.overall()
        .at(quarter)
        .select("suburb", "median_rent")
        .dropna(subset="median_rent")
    )
    suburb_nodes = materialize(
        rents.join(locations, "suburb").withColumns({"band": band, "node": node}),
        "members",
    )

    points = suburb_nodes.select(
        F.concat("site", rent).alias("point"),
        "node",
        "band",
        "median_rent",
        *_COORDINATE_COLUMNS
    ).distinct()
    node_groups = points.withColumns(to_grid_cell(2 * radius_km)).groupBy(
        *GRID_CELL_COLUMNS, "band", F.col("node").alias("other")
    )
    max_rent = F.floor(rent.cast("decimal(22,0)") * (100 + tolerance_pct) / 100)
    band_probes = points.withColumn("bar", max_rent).withColumn(
        "step", F.explode(F.lit([0, 1, 2]))
    )
    cell_probes = with_grid_cells_in_radius(
        band_probes.withColumn("band", F.try_add("band", "step")), radius_km
    )
    candidate_nodes = splittable_join(
        cell_probes,
        node_groups.agg(F.min(rent).alias("cheapest")),
        [*GRID_CELL_COLUMNS, "band"],
    )
    query_points = candidate_nodes.filter(
        "cheapest <= bar AND (step > 0 OR node < other)"
    ).select("point", "other", "bar", *_COORDINATE_COLUMNS)
    candidates = points.selectExpr(
        "point AS offer", "node AS other", "median_rent AS price", *_COORDINATE_COLUMNS
    )
    query_points = materialize(
        query_points.withColumnRenamed("point", "seeker"), "seekers"
    )
    matches = top_n_within_radius(
        query_points, candidates, radius_km, 1, ["other"], any_will_do=True
    )
    edges = matches.join(points.selectExpr("point AS seeker", "node"), "seeker").select(
        "node", "other"
    )
    components = connected_components(
        materialize(edges.union(points.select("node", "node")).distinct(), "links")
    )

    members = splittable_join(
        suburb_nodes.select("suburb", "median_rent", "node"), components, ["node"]
    )
    zones = members.groupBy("component").agg(
        F.min("suburb").alias("zone"),
        F.count("*").alias("zone_size"),
        F.avg("median_rent").alias("zone_rent"),
    )
    return splittable_join(members, zones, ["component"]).drop("node", "component")


def fill_from_neighbours(
    panel: Panel,
    locations: DataFrame,
    quarter: str | None = None,
    radius_km: float = NEIGHBOURHOOD_KM,
) -> DataFrame:
    """Impute suppressed rents by iteratively propagating known rents to neighbouring suburbs within each segment.

    The mean requires every pair, but each iteration joins only the still-missing sites to those filled in the previous one.
    """

    def join_adjacent(missing: DataFrame, frontier: DataFrame) -> DataFrame:
        return join_within_radius(
            missing.select("*", "node.*"),
            frontier.select("*", "node.*").drop("node"),
            radius_km,
            SEGMENT_KEYS,
        )

    located_series = panel.at(quarter).join(locations, "suburb", "left")
    rents = located_series.select(
        *SERIES_KEYS,
        F.struct(*_COORDINATE_COLUMNS).alias("node"),
        F.col("median_rent").cast("double").alias("value")
    )
    imputed_rents = propagate_values(
        materialize(rents, "rents"), join_adjacent, SEGMENT_KEYS
    )
    return imputed_rents.selectExpr(
        *SERIES_KEYS, "value as estimated_rent", "step as fill_round"
    )


def _find_cheapest_nearby(
    suburbs: DataFrame, segment_keys: list[str], top_n: int, radius_km: float
) -> DataFrame:
    """Return the `top_n` cheapest nearby suburbs per site and segment, priced up to its highest `bar` and ranked by `choice`."""
    query_points = suburbs.groupBy(
        F.col("site").alias("seeker"), *segment_keys, *_COORDINATE_COLUMNS
    ).agg(F.max("bar").alias("bar"))
    cheapest_per_site = top_n_per_group(
        suburbs, ["site", *segment_keys], ["price", "suburb"], top_n
    )
    candidates = cheapest_per_site.select(
        F.col("suburb").alias("offer"), "price", *segment_keys, *_COORDINATE_COLUMNS
    )
    return top_n_within_radius(
        query_points, candidates, radius_km, top_n, segment_keys
    ).withColumnsRenamed({"seeker": "site", "offer": "neighbour"})


def _distance_sort_keys() -> list[Column]:
    """Return the sort keys: distance, rounded to the metre so floating-point noise cannot break ties, then name."""
    return [F.round(F.col("distance_km") * 1000), F.col("neighbour")]
