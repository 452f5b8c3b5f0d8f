"""Test the distributed operators against brute-force reference results."""

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql.types import StructType

from rentlens.operators import graph
from rentlens.operators.columns import conform_to_schema
from rentlens.operators.graph import connected_components, propagate_values
from rentlens.operators.joins import null_safe_join
from rentlens.operators.ranking import exact_medians, value_distribution
from rentlens.operators.spatial import top_n_within_radius, find_pairs_within_radius
from rentlens.operators.spelling import find_one_edit_pairs
from tests.compare import assert_same_rows


def test_radius_search_handles_pole_antimeridian_and_colocated_points(spark):
    uniform = random.Random(1).uniform
    coords = [(uniform(-180, 180), uniform(89.96, 90)) for _ in range(40)]
    coords += [
        (sign * uniform(179.95, 180), uniform(-0.04, 0.04))
        for sign in (-1, 1)
        for _ in range(30)
    ]
    coords += [(153.0, -27.0)] * 25
    points = [(str(index), *coord) for index, coord in enumerate(coords)]

    def distance_km(a, b) -> float:
        angles = [(math.radians(lon), math.radians(lat)) for _, lon, lat in (a, b)]
        vectors = [
            (
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            )
            for lon, lat in angles
        ]
        return 2 * 6371 * math.asin(math.dist(*vectors) / 2)

    expected = [
        (a[0], b[0], distance_km(a, b))
        for a in points
        for b in points
        if distance_km(a, b) <= 3
    ]
    points_df = spark.createDataFrame(
        points, "name string, longitude double, latitude double"
    )
    assert_same_rows(
        find_pairs_within_radius(points_df, 3.0, points_per_shard=4), expected
    )


def test_connected_components_spanning_many_batches(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_PER_BATCH", 16)
    chain = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    star = [("star", f"star{n}") for n in range(150)]
    edges = chain + star + [("pair1", "pair2"), ("pair1", "pair2"), ("loop", "loop")]
    random.Random(2).shuffle(edges)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    try:
        result = connected_components(
            spark.createDataFrame(edges, "node string, other string")
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(result) == len({node for edge in edges for node in edge})
    assert (
        len({(node[:4], component) for node, component in result})
        == len({component for _, component in result})
        == 4
    )


def test_values_propagate_one_hop_per_iteration_within_layer(spark):
    values = {"a": 100.0, "b": None, "c": None, "d": None, "e": 200.0, "island": None}
    nodes = [(node, None, value) for node, value in values.items()] + [("b", 1, None)]
    edges = [
        edge for pair in itertools.pairwise("abcde") for edge in (pair, pair[::-1])
    ]
    edges_df = spark.createDataFrame(edges, "node string, other string")

    def join_neighbours(missing_df, frontier_df):
        return null_safe_join(
            missing_df.join(edges_df, "node"),
            frontier_df.withColumnRenamed("node", "other"),
            ["other", "layer"],
        )

    result_df = propagate_values(
        spark.createDataFrame(nodes, "node string, layer int, value double"),
        join_neighbours,
        ["layer"],
    )
    reachable = [
        ("a", 100.0, 0),
        ("b", 100.0, 1),
        ("c", 150.0, 2),
        ("d", 200.0, 1),
        ("e", 200.0, 0),
    ]
    unreachable = [("island", None, None, None), ("b", 1, None, None)]
    assert_same_rows(
        result_df,
        [(node, None, value, hops) for node, value, hops in reachable] + unreachable,
    )


def test_one_edit_pairs(spark):
    words = [
        "".join(letters)
        for size in range(4)
        for letters in itertools.product("aé😀", repeat=size)
    ]

    def is_one_edit_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    left_df = spark.createDataFrame([(word.upper(),) for word in words], "left string")
    right_df = spark.createDataFrame([(word,) for word in words], "right string")
    assert_same_rows(
        find_one_edit_pairs(left_df, right_df),
        [(a.upper(), b) for a in words for b in words if is_one_edit_apart(a, b)],
    )


def test_value_distribution(spark):
    rng = random.Random(3)
    groups = {
        key: [rng.randint(1, 6) for _ in range(size)]
        for size, key in enumerate([None, *"abcdefgh"], 1)
    }
    df = spark.createDataFrame(
        [(key, n) for key, values in groups.items() for n in values],
        "key string, n bigint",
    )
    expected = [
        (
            key,
            n,
            sum(other < n for other in values),
            len(values),
            float(statistics.median(values)),
        )
        for key, values in groups.items()
        for n in set(values)
    ]
    assert_same_rows(value_distribution(df, ["key"], "n"), expected)


def test_exact_medians_within_and_across_buckets(spark):
    rng = random.Random(5)
    groups = {
        "hot": [rng.randint(500_000, 503_000) for _ in range(2000)],
        "split": [1, 10, 1000, 1001],
        None: [7, 7, 9],
    }
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        "key string, value long",
    )
    expected = [
        (key, len(values), float(statistics.median(values)))
        for key, values in groups.items()
    ]
    assert_same_rows(exact_medians(df, ["key"], "value"), expected)


def test_top_n_within_radius_matches_all_pairs_ranking(spark):
    rng = random.Random(6)
    coords = [
        (rng.gauss(153, stddev), rng.gauss(-27, stddev))
        for stddev in (0.03, 0.001)
        for _ in range(150)
    ]
    rows = [
        (f"{index:03d}", *coord, rng.randint(1, 4))
        for index, coord in enumerate(coords + coords[-3:] * 3)
    ]
    points_df = spark.createDataFrame(
        rows, "offer string, longitude double, latitude double, price long"
    ).checkpoint()
    prices = {row[0]: row[3] for row in rows}
    candidates_by_name = {}
    for name, other, km in find_pairs_within_radius(
        points_df.drop("price"), 3.0
    ).collect():
        if prices[other] < prices[name]:
            candidates_by_name.setdefault(name, []).append(
                (prices[other], math.floor(km * 1000 + 0.5), other)
            )
    expected = [
        (name, candidate[2], rank)
        for name, candidates in candidates_by_name.items()
        for rank, candidate in enumerate(sorted(candidates)[:3], 1)
    ]
    query_points_df = points_df.selectExpr(
        "offer AS seeker", "longitude", "latitude", "price - 1 AS bar"
    )
    assert_same_rows(
        top_n_within_radius(query_points_df, points_df, 3.0, 3).select(
            "seeker", "offer", "choice"
        ),
        expected,
    )


def test_conform_to_schema_matches_by_name_and_rejects_invalid_casts(spark):
    schema = StructType.fromDDL("RENT bigint, SUBURB string")
    assert_same_rows(
        conform_to_schema(spark.sql("SELECT 0 AS extra, '7' AS rent"), schema),
        [(7, None)],
    )
    assert_same_rows(
        conform_to_schema(spark.sql("SELECT 12.0D AS rent, 5 AS suburb"), schema),
        [(12, "5")],
    )
    for value in ("'n.a.'", "12.9D", "'12.9'"):
        with pytest.raises(Exception, match="RENT does not convert"):
            conform_to_schema(spark.sql(f"SELECT {value} AS rent"), schema).collect()
