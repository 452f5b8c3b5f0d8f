"""Approximate nearest-neighbour search on sparse vectors by cosine similarity, with recall measured on each run.

Vectors are sorted by a random-hyperplane locality-sensitive hashing (LSH) signature, which places similar vectors
together, and compared within blocks of that order. More hash seeds are added until the result agrees with an exact
search on a random sample. There is no iteration limit: difficult data takes more seeds rather than losing accuracy.
"""

import sys
from collections.abc import Iterator
from itertools import count as counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.operators.ranking import top_n_per_group
from rentlens.sources.storage import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task compares between BLOCK_SIZE and 2 * BLOCK_SIZE vectors at a time.
BLOCK_SIZE = 1500
# Number of vectors broadcast for the exact search that measures recall.
RECALL_SAMPLE_SIZE = 500

_MATCH_SCHEMA = "name string, other string, similarity double"
_SORT_COLUMNS = ("seed", "sides", "name")
_DENSE_COLUMNS = 1024


def find_most_similar(
    vectors: DataFrame, count: int, tolerance: float = 0.005, recall: float = 0.98
) -> DataFrame:
    """Return each vector's `count` nearest neighbours as (name, other, similarity, place).

    `vectors` holds materialized unit vectors: name, and entries as an array of (code, value). Similarities are exact.
    At least a `recall` fraction of the sample's matches are within `tolerance` of the true similarity at their rank.
    """
    spark = vectors.sparkSession
    num_vectors = vectors.count()
    count = min(count, num_vectors - 1)
    if count < 1:
        return spark.createDataFrame([], f"{_MATCH_SCHEMA}, place int")

    def rank_matches(matches: DataFrame) -> DataFrame:
        deduplicated = matches.groupBy("name", "other").agg(
            F.max("similarity").alias("similarity")
        )
        return materialize(
            top_n_per_group(
                deduplicated, ["name"], [F.desc("similarity"), "other"], count
            ),
            "similar",
        )

    sample = spark.sparkContext.broadcast(
        vectors.orderBy(F.xxhash64("name")).limit(RECALL_SAMPLE_SIZE).toArrow()
    )
    size = max(BLOCK_SIZE, count + 1)

    def match_against_sample(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_top_matches(sample.value, block, count)
            for block in _iter_blocks(batches, size)
        )

    def match_within_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_top_matches(block, block, count)
            for block in _iter_blocks(batches, size)
        )

    ground_truth = rank_matches(
        vectors.mapInArrow(match_against_sample, _MATCH_SCHEMA)
    ).selectExpr("name", "place", "similarity AS wanted")
    top_matches = spark.createDataFrame([], _MATCH_SCHEMA)
    for step in counter():
        seeded = vectors.withColumn(
            "seed", F.explode(F.sequence(F.lit(1 << step), F.lit((2 << step) - 1)))
        )
        hashed = seeded.mapInArrow(
            lambda batches: _with_lsh_signature(batches, sample.value),
            f"{seeded.schema.toDDL()}, sides long",
        )
        num_partitions = (num_vectors << step) // (8 * size) + 1
        sorted_vectors = hashed.repartitionByRange(
            num_partitions, *_SORT_COLUMNS
        ).sortWithinPartitions(*_SORT_COLUMNS)
        top_matches = rank_matches(
            sorted_vectors.mapInArrow(match_within_blocks, _MATCH_SCHEMA).unionByName(
                top_matches.drop("place")
            )
        )
        hits = ground_truth.join(top_matches, ["name", "place"]).where(
            F.col("similarity") >= F.col("wanted") - tolerance
        )
        if (
            hits.count() >= recall * count * len(sample.value)
            and top_matches.count() == count * num_vectors
        ):
            return top_matches


def _iter_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield consecutive blocks of `size` rows, with any remainder included in the last block."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [batch] if buffer is None else [*buffer.to_batches(), batch]
        )
        while len(buffer) >= 2 * size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer is not None:
        yield buffer


def _flatten_entries(
    vectors: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, 64-bit code hash and value of every entry as parallel arrays."""
    entries = pc.list_flatten(vectors["entries"])
    codes, values = (
        pc.struct_field(entries, i).to_numpy(zero_copy_only=False) for i in (0, 1)
    )
    row_idx = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors["entries"]).to_numpy()
    )
    return row_idx, pd.util.hash_array(codes), values


def _with_lsh_signature(
    batches: Iterator[pa.RecordBatch], sample: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Add the LSH signature `sides`: one bit per hyperplane of the row's seed, thresholded at the sample median."""

    def project(vectors: pa.Table | pa.RecordBatch, seed: int) -> np.ndarray:
        row_idx, codes, values = _flatten_entries(vectors)
        signs = pd.util.hash_array(codes + np.uint64(seed))
        return np.stack(
            [
                np.bincount(
                    row_idx, np.where(signs >> np.uint64(bit) & 1, values, -values)
                )
                for bit in range(32)
            ]
        )

    medians = {}
    for batch in batches:
        for seed in batch["seed"].unique().to_pylist():
            if seed not in medians:
                medians[seed] = np.median(project(sample, seed), axis=1, keepdims=True)
            seed_batch = batch.filter(pc.equal(batch["seed"], seed))
            yield seed_batch.append_column(
                "sides",
                pa.array(
                    (1 << np.arange(32)) @ (project(seed_batch, seed) > medians[seed])
                ),
            )


def _find_top_matches(
    queries: pa.Table, candidates: pa.Table, count: int
) -> pa.RecordBatch:
    """Return each query's most similar candidates, excluding itself. Shared codes are densified one slice at a time."""
    sparse = [(len(table), *_flatten_entries(table)) for table in (queries, candidates)]
    shared_codes = np.intersect1d(sparse[0][2], sparse[1][2])
    similarities = np.zeros((len(queries), len(candidates)))
    for start in range(0, len(shared_codes), _DENSE_COLUMNS):
        columns = pd.Index(shared_codes[start : start + _DENSE_COLUMNS])
        dense = []
        for num_rows, row_idx, codes, values in sparse:
            matrix = np.zeros((num_rows, len(columns)))
            col_idx = columns.get_indexer(codes)
            matrix[row_idx[col_idx >= 0], col_idx[col_idx >= 0]] = values[col_idx >= 0]
            dense.append(matrix)
        similarities += dense[0] @ dense[1].T
    k = min(count + 1, len(candidates))
    top_idx = np.argpartition(-similarities, k - 1, axis=1)[:, :k]
    matches = pa.record_batch(
        {
            "name": queries["name"]
            .combine_chunks()
            .take(np.arange(len(queries)).repeat(k)),
            "other": candidates["name"].combine_chunks().take(top_idx.ravel()),
            "similarity": np.minimum(
                np.take_along_axis(similarities, top_idx, axis=1).ravel(), 1.0
            ),
        }
    )
    return matches.filter(pc.not_equal(matches["name"], matches["other"]))
