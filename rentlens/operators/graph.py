"""Iterative graph operators. Each iteration is written to shared storage to truncate lineage."""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.operators.columns import union_all
from rentlens.operators.joins import null_safe_join, splittable_join
from rentlens.sources.storage import materialize, replace_table, work_folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_BATCH = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for each `node` of an undirected graph.

    `edges` has columns (node, other) and should be materialized. Each iteration contracts the nodes connected
    within a batch of edges into a randomly chosen root. Nodes assigned several roots create edges between
    those roots, and the next iteration runs on that much smaller graph. No task holds more than one batch
    in memory, regardless of component size.
    """
    node_type = edges.schema["node"].dataType.simpleString()
    levels = []
    edge_count = edges.count()
    for seed in count():
        ranked = edges.select(
            "node",
            "other",
            *(F.xxhash64(endpoint, F.lit(seed)) for endpoint in ("node", "other")),
        )
        ranked = ranked.toDF("node", "other", "node_rank", "other_rank").coalesce(
            edge_count // EDGES_PER_BATCH + 1
        )
        merged = ranked.sortWithinPartitions("node").mapInPandas(
            _find_local_roots, f"node {node_type}, root {node_type}"
        )
        roots = materialize(merged, "roots")
        labels = roots.groupBy("node").agg(F.min("root").alias("component"))
        levels.append(labels)
        root_edges = roots.join(labels, "node").where(
            F.col("root") != F.col("component")
        )
        edges = materialize(
            root_edges.select("component", "root").toDF("node", "other").distinct(),
            "links",
        )
        if not (edge_count := edges.count()):
            break

    components = levels.pop()
    for labels in reversed(levels):
        merged = splittable_join(
            labels, components.toDF("component", "merged"), ["component"], "left"
        )
        components = materialize(
            merged.select("node", F.coalesce("merged", "component").alias("component")),
            "labels",
        )
    return components


def _rebatch_edges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Concatenate pandas DataFrames into batches of about EDGES_PER_BATCH rows."""
    buffer = []
    for frame in frames:
        buffer.append(frame)
        if sum(map(len, buffer)) >= EDGES_PER_BATCH:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)


def _find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-ranked node in its connected component within each batch of edges."""
    for edges in _rebatch_edges(batches):
        endpoints = pd.concat([edges["node"], edges["other"]], ignore_index=True)
        ranks = np.concatenate([edges["node_rank"], edges["other_rank"]])
        nodes = pd.Index(endpoints.iloc[np.argsort(ranks, kind="stable")].unique())
        left = nodes.get_indexer(edges["node"])
        right = nodes.get_indexer(edges["other"])
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame({"node": nodes, "root": nodes[root]})


def propagate_values(
    rows: DataFrame,
    join_neighbours: Callable[[DataFrame, DataFrame], DataFrame],
    group_cols: Sequence[str],
) -> DataFrame:
    """Impute null values by breadth-first propagation, separately for each group in `group_cols`.

    `rows` has node, the group columns and value, and a node may have many rows. Each step fills null values
    with the mean of the already populated rows at neighbouring nodes. The result adds `step`, which is 0 for
    original values and null for rows never reached. Only rows filled in the previous step can reach new ones,
    so each step joins just that frontier, aggregated per node. `join_neighbours(pending, frontier)` must
    return each pending node with the total and weight of its neighbours.
    """
    spark = rows.sparkSession
    keys = ["node", *group_cols]
    value = F.col("value")
    aggs = (
        F.sum(value).alias("total"),
        F.count(value).alias("weight"),
        F.count_if(value.isNull()).alias("gaps"),
    )
    nodes = materialize(rows.groupBy(*keys).agg(*aggs), "nodes")
    pending = nodes.where("gaps > 0").select(*keys, "gaps")
    frontier = nodes.where("weight > 0").drop("gaps")
    folder = work_folder(spark, "spread")
    for step in count(1):
        # Unreached nodes are written with a null mean, so later steps need not look up what is already filled.
        contributions = union_all(
            [
                pending,
                join_neighbours(pending, frontier).select(
                    *pending.columns, "total", "weight"
                ),
            ]
        )
        means = contributions.groupBy(*keys, "gaps").agg(
            (F.sum("total") / F.sum("weight")).alias("mean")
        )
        means = replace_table(means, f"{folder}/step={step}")
        filled = means.where("mean IS NOT NULL")
        if filled.isEmpty():
            break
        frontier = filled.selectExpr(*keys, "mean * gaps as total", "gaps as weight")
        pending = means.where("mean IS NULL").drop("mean")

    imputed = spark.read.schema(means.schema).parquet(folder).where("mean IS NOT NULL")
    output_cols = {
        "value": F.coalesce(value, "mean"),
        "step": F.when(value.isNull(), F.col("step")).otherwise(0),
    }
    return (
        null_safe_join(rows, imputed.hint("merge"), keys, "left")
        .withColumns(output_cols)
        .drop("gaps", "mean")
    )
