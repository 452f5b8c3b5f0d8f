"""Word-shingle sets for a Jaccard similarity join, pruned and compressed without losing any matches."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.blocks import (
    TextBlock,
    build_byte_lookup,
    map_blocks,
    concat_ranges,
    splitmix64,
)
from rentlens.llm.corpus import stored

_WORD_BYTES = ~build_byte_lookup(b" \t\n\v\f\r")


def build_shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return doc_id, `size` and sorted 64-bit `shingles` per document; `shingles` is empty if no match is possible.

    Uses prefix filtering: similar sets must share several of their lowest hashes, so only those are aggregated across
    the corpus. A document with too many unshared prefix hashes is pruned without shuffling its remaining shingles.
    """
    prefix = map_blocks(
        partial(_prefix_shingles, width=width, percent=percent),
        "array<long>",
        F.col("text"),
    )
    postings = docs.select("doc_id", F.explode(prefix).alias("shingle"))
    doc_id_ranges = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    )
    unshared_counts = stored(
        doc_id_ranges.filter("doc_id = last").groupBy("doc_id").count(),
        "private-shingles",
    )
    kernel = partial(_build_candidate_sets, width=width, percent=percent)
    set_col = map_blocks(
        kernel,
        "size long, shingles array<long>",
        F.col("text"),
        F.coalesce("count", F.lit(0)),
    )
    sets = docs.join(unshared_counts.hint("shuffle_hash"), "doc_id", "left").select(
        "doc_id", set_col.alias("set")
    )
    return sets.select("doc_id", "set.*")


def bundle_shingles(sets: DataFrame) -> DataFrame:
    """Compress each set into `bundles` and `weights`, rarest first. Sets with no shared shingles are dropped.

    Shingles that occur in exactly the same sets form one bundle, weighted by its shingle count. The overlap of two
    sets is the total weight of their common bundles, and a shared passage of any length is shuffled as a single token.
    """
    postings = sets.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    aggs = F.count("*").alias("holders"), F.bit_xor(
        F.xxhash64(F.xxhash64("doc_id"))
    ).alias("bundle")
    shared = postings.groupBy("shingle").agg(*aggs).filter("holders > 1")
    # Materialize the aggregate so both sides of the join are plain shuffles and Spark can split skewed shingles.
    shared_postings = postings.join(
        stored(shared, "shared-shingles").hint("shuffle_hash"), "shingle"
    )
    weighted = shared_postings.groupBy("doc_id", "size", "holders", "bundle").agg(
        F.count("*").alias("weight")
    )
    sorted_bundles = F.sort_array(
        F.collect_list(F.struct("holders", "bundle", "weight"))
    )
    by_doc = weighted.groupBy("doc_id", "size").agg(sorted_bundles.alias("held"))
    return by_doc.select(
        "doc_id",
        "size",
        F.col("held.bundle").alias("bundles"),
        F.col("held.weight").alias("weights"),
    )


def _sorted_shingle_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes concatenated into one array, and the count per text."""
    block = TextBlock(pc.ascii_lower(texts))
    starts, ends, bounds = block.tokens(_WORD_BYTES)
    word_hashes = block.hashes(starts, ends)
    word_counts = np.diff(bounds)
    shingle_counts = np.minimum(word_counts, np.maximum(word_counts - width + 1, 1))
    offsets = concat_ranges(bounds[:-1], shingle_counts)
    limits = np.repeat(bounds[1:], shingle_counts)
    shingles = np.zeros(len(offsets), np.uint64)
    for step in range(width):
        shingles = splitmix64(
            shingles
            + word_hashes.take(offsets + step, mode="clip") * (offsets + step < limits)
        )
    shingles = shingles.view(np.int64)
    for start, end in pairwise([0, *np.cumsum(shingle_counts).tolist()]):
        shingles[start:end].sort()
    row_ids = np.repeat(np.arange(len(texts)), shingle_counts)
    is_first = (np.diff(row_ids, prepend=-1) != 0) | (np.diff(shingles, prepend=0) != 0)
    return shingles[is_first], np.bincount(row_ids[is_first], minlength=len(texts))


def _min_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    return -(-sizes * percent // 100)


def _min_prefix_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum number of prefix shingles a set must share with any matching set."""
    return -(-_min_overlap(sizes, percent) // 8)


def _prefix_length(sizes: np.ndarray, percent: int) -> np.ndarray:
    return sizes - _min_overlap(sizes, percent) + _min_prefix_overlap(sizes, percent)


def _take_prefixes(
    values: np.ndarray, sizes: np.ndarray, prefix_lengths: np.ndarray
) -> pa.Array:
    """Return a list array with the first `prefix_lengths` values of each set."""
    offsets = np.append(0, np.cumsum(prefix_lengths)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, values[concat_ranges(np.cumsum(sizes) - sizes, prefix_lengths)]
    )


def _prefix_shingles(texts: pa.Array, width: int, percent: int) -> pa.Array:
    shingles, sizes = _sorted_shingle_hashes(texts, width)
    return _take_prefixes(shingles, sizes, _prefix_length(sizes, percent))


def _build_candidate_sets(
    texts: pa.Array, private: pa.Array, width: int, percent: int
) -> pa.Array:
    shingles, sizes = _sorted_shingle_hashes(texts, width)
    min_match_sizes = _min_overlap(sizes, percent)
    can_match = _prefix_length(
        sizes, percent
    ) - private.to_numpy() >= _min_prefix_overlap(min_match_sizes, percent)
    return pa.StructArray.from_arrays(
        [sizes, _take_prefixes(shingles, sizes, sizes * can_match)],
        ["size", "shingles"],
    )
