"""Similarity search and clustering of areas, using sparse vectors of their residents' occupations."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.operators.similarity import find_most_similar
from rentlens.plans.workforce import (
    CURRENT_YEAR,
    DETAIL_CODE,
    GROUP_CODE,
    filter_employed,
    sum_workers_by,
)
from rentlens.sources.storage import materialize, work_folder


def area_profiles(staged: DataFrame, code: str, year: int, norm: int) -> DataFrame:
    """Return each sa2_area's L1- or L2-normalized worker counts as `entries`, a sorted array of (code, value)."""
    magnitude = F.pow(
        F.sum(F.pow("workers", F.lit(norm))).over(Window.partitionBy("sa2_area")),
        1 / norm,
    )
    totals = sum_workers_by(filter_employed(staged, year), "sa2_area", code)
    normalized = totals.select(
        "sa2_area",
        F.col(code).alias("code"),
        (F.col("workers") / magnitude).alias("value"),
    )
    entries = F.sort_array(F.collect_list(F.struct("code", "value"))).alias("entries")
    return materialize(normalized.groupBy("sa2_area").agg(entries), "profiles")


def similar_areas(
    staged: DataFrame, count: int = 5, year: int = CURRENT_YEAR
) -> DataFrame:
    """Return each area's `count` nearest neighbours by cosine similarity of detailed occupation profiles.

    Similarity scores are exact. Neighbour selection is approximate, to the accuracy that `find_most_similar` checks.
    """
    neighbours = find_most_similar(
        area_profiles(staged, DETAIL_CODE, year, norm=2).toDF("name", "entries"), count
    )
    return neighbours.selectExpr(
        "name as sa2_area", "place", "other as similar_area", "similarity"
    )


@dataclass(frozen=True)
class AreaClusters:
    """Cluster assignments and centroids.

    `areas` has sa2_area, cluster, cluster_size and distance. `centres` has the mean share of each occupation group
    present in each cluster.
    """

    areas: DataFrame
    centres: DataFrame


def cluster_areas(
    staged: DataFrame, clusters: int = 6, starts: int = 3, year: int = CURRENT_YEAR
) -> AreaClusters:
    """Cluster areas by their mix of occupation groups, keeping the best of several k-means initializations.

    Identical profiles are deduplicated and weighted by count. Each empty cluster is reseeded with the profile
    farthest from its centroid.
    """
    areas = area_profiles(staged, GROUP_CODE, year, norm=1).withColumn(
        "profile", F.md5(F.to_json("entries"))
    )
    profiles = areas.groupBy("profile").agg(
        F.first("entries").alias("entries"), F.count("*").alias("weight")
    )
    total = profiles.count()
    assigned = (
        _k_means(profiles, total, clusters, starts)
        if total
        else profiles.withColumn("cluster", F.lit(0))
    )
    used_clusters = {
        row.cluster for row in assigned.select("cluster").distinct().collect()
    }
    for empty_cluster in sorted(set(range(clusters)) - used_clusters)[
        : total - len(used_clusters)
    ]:
        farthest = (
            _with_distances(assigned).orderBy(F.desc("distance"), "profile").limit(1)
        )
        seed = farthest.select(F.map_from_entries("entries")).scalar()
        diffs = F.map_zip_with(
            F.map_from_entries("entries"),
            "seed",
            lambda _, a, b: F.zeroifnull(a) - F.zeroifnull(b),
        )
        seed_distance = F.sqrt(
            F.aggregate(
                F.map_values(diffs), F.lit(0.0), lambda acc, diff: acc + diff * diff
            )
        )
        new_cluster = F.when(
            seed_distance < F.col("distance"), empty_cluster
        ).otherwise(F.col("cluster"))
        reseeded = (
            _with_distances(assigned)
            .withColumn("seed", seed)
            .withColumn("cluster", new_cluster)
        )
        assigned = materialize(reseeded.select(*assigned.columns), "clusters")
    clustered = areas.select("sa2_area", "profile").join(
        materialize(_with_distances(assigned), "distances"), "profile"
    )
    return AreaClusters(
        areas=clustered.select("sa2_area", "cluster", "cluster_size", "distance"),
        centres=_compute_centroids(assigned).withColumnRenamed("code", GROUP_CODE),
    )


def _k_means(distinct: DataFrame, total: int, clusters: int, starts: int) -> DataFrame:
    """Fit weighted k-means and return the profiles with their assigned `cluster`."""
    entries = distinct.select("profile", F.inline("entries"))
    codes = (
        entries.select("code")
        .distinct()
        .withColumn("at", F.row_number().over(Window.orderBy("code")) - 1)
    )
    indexed_entries = (
        entries.join(codes, "code")
        .groupBy("profile")
        .agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("c"))
    )
    # Match MLlib's sparse vector storage format so the column can be read back as a vector without a Python UDF.
    vector = F.expr(
        f"named_struct('type', 0Y, 'size', {codes.count()}, 'indices', c.at, 'values', c.value)"
    )
    spark = distinct.sparkSession
    path = work_folder(distinct.sparkSession, "vectors")
    distinct.join(indexed_entries, "profile").select(
        *distinct.columns, vector.alias("features")
    ).write.parquet(path)
    vectors = spark.read.schema(
        distinct.schema[:].add("features", VectorUDT())
    ).parquet(path)
    # Seeded k-means is deterministic only if the partitioning and row order are the same.
    points = (
        vectors.repartition(4 + total // 500_000, "profile")
        .sortWithinPartitions("profile")
        .persist()
    )
    try:
        kmeans = KMeans(
            k=clusters,
            initSteps=3,
            maxIter=100,
            tol=1e-5,
            weightCol="weight",
            predictionCol="cluster",
        )
        best_model = min(
            (kmeans.setSeed(seed).fit(points) for seed in range(starts)),
            key=lambda model: model.summary.trainingCost,
        )
        return materialize(best_model.transform(points).drop("features"), "clusters")
    finally:
        points.unpersist()


def _compute_centroids(assigned: DataFrame) -> DataFrame:
    sizes = assigned.groupBy("cluster").agg(F.sum("weight").alias("cluster_size"))
    entries = assigned.select("cluster", "weight", F.inline("entries"))
    sums = entries.groupBy("cluster", "code").agg(
        F.sum(F.col("value") * F.col("weight")).alias("total")
    )
    return sums.join(F.broadcast(sizes), "cluster").selectExpr(
        "cluster", "cluster_size", "code", "total / cluster_size share"
    )


def _with_distances(assigned: DataFrame) -> DataFrame:
    """Add cluster_size and the Euclidean distance to the centroid, treating codes missing from a profile as zero."""
    centroids = _compute_centroids(assigned)
    share = F.col("share")
    centroid_stats = centroids.groupBy("cluster", "cluster_size").agg(
        F.sum(share * share).alias("all"), F.count("*").alias("codes")
    )
    matched = assigned.select("profile", "cluster", F.inline("entries")).join(
        centroids, ["cluster", "code"]
    )
    sums = matched.groupBy("profile").agg(
        F.sum((F.col("value") - share) ** 2).alias("apart"),
        F.sum(share * share).alias("met"),
    )
    unmatched_sum_sq = F.when(
        F.size("entries") < F.col("codes"), F.abs(F.col("all") - F.col("met"))
    ).otherwise(0.0)
    joined = assigned.join(sums, "profile").join(F.broadcast(centroid_stats), "cluster")
    return joined.select(
        *assigned.columns,
        "cluster_size",
        F.sqrt(F.col("apart") + unmatched_sum_sq).alias("distance"),
    )
