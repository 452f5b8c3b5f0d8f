"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

The labelled texts are partitioned into shards of bounded size. Each shard runs FTRL-proximal (McMahan et al., 2013),
whose per-coordinate learning rates fit rare toxic terms quickly and whose L1 penalty leaves most weights at exactly
zero. Spark averages the shards' non-zero weights, and the resulting sparse model is broadcast for scoring.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm.blocks import (
    TextBlock,
    iter_block_slices,
    build_byte_lookup,
    map_blocks,
)
from rentlens.llm.corpus import (
    bounded_sample,
    broadcast_if_small,
    self_cleaning,
    stored,
)

# There are 2^22 hashed features. Feature 0 is present in every text and acts as the intercept.
FEATURE_BITS = 22
# A text gets an extra feature for each threshold that its hashed feature count exceeds. Their weights offset toxic
# terms that occur in long texts by chance, and stay at zero for lengths that needed no correction in training.
LENGTH_BUCKETS = 256 << np.arange(8)
NUM_FEATURES = (1 << FEATURE_BITS) + len(LENGTH_BUCKETS)
# Each word is hashed in full and truncated to each of these byte lengths, so that inflected forms share features.
STEM_BYTES = (4, 5, 6, 7, 8)
# Distances between paired words: bigrams, and skip-grams over one or two words.
PAIR_DISTANCES = (1, 2, 3)
SHARD_BYTES = 16 << 20

_WORD_BYTES = build_byte_lookup(b"abcdefghijklmnopqrstuvwxyz0123456789", non_ascii=True)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-proximal optimizer. A coordinate's learning rate is alpha / (beta + the norm of its past gradients).

    Each update drops a `dropout` fraction of a toxic text's n-grams. Otherwise, toxic terms that usually co-occur
    would split their weight, and none would be enough to flag a text on its own.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.1
    updates: int = 20_000
    dropout: float = 0.3

    def train(self, examples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Fit weights to arrays of distinct feature indices, running full epochs for at least `updates` total steps.

        Each feature is scaled by its positive log odds ratio for toxicity, so thousands of harmless words in a long
        text cannot outweigh a single insult. The returned weights include this scaling.
        """
        scales = _positive_log_odds_ratios(examples, labels)
        examples = [features[scales[features] > 0] for features in examples]
        z = np.zeros_like(scales)
        grad_sq_sum = np.zeros_like(scales)
        rng = np.random.default_rng(0)
        for _ in range(math.ceil(self.updates / len(examples))):
            for index in rng.permutation(len(examples)):
                active = examples[index]
                if labels[index]:
                    active = active[
                        (rng.random(len(active)) >= self.dropout)
                        | (active == 0)
                        | (active >= 1 << FEATURE_BITS)
                    ]
                weights = self.weights(z[active], grad_sq_sum[active])
                gradient = (
                    _sigmoid(weights @ scales[active]) - labels[index]
                ) * scales[active]
                new_grad_sq_sum = grad_sq_sum[active] + gradient * gradient
                z[active] += (
                    gradient
                    - (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum[active]))
                    / self.alpha
                    * weights
                )
                grad_sq_sum[active] = new_grad_sq_sum
        return self.weights(z, grad_sq_sum) * scales

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the closed-form proximal step: zero wherever the accumulated gradient is within the L1 threshold."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model holding the non-zero `weights` and their indices in `features`."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 100_000,
        ftrl: FtrlOptimizer = FtrlOptimizer(),
    ) -> "ToxicityModel":
        """Train on the full text of at most `max_examples` documents that appear in `labels` (doc_id, toxic).

        Null labels and ids are ignored, conflicting labels count as toxic, and duplicate rows count once. With no
        labels, every score is 0.5.
        """
        valid_labels = (
            labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")).dropna()
        )
        sampled_labels = broadcast_if_small(
            bounded_sample(valid_labels, max_examples), max_examples
        )
        examples = docs.select("doc_id", F.make_valid_utf8("text").alias("text")).join(
            sampled_labels, "doc_id"
        )
        avg_weights = _averaged_weights(examples, ftrl).toArrow()
        return cls(avg_weights["feature"].to_numpy(), avg_weights["weight"].to_numpy())

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that a text of any length is toxic. Null or empty text uses only the intercept."""
        broadcast_model = spark.sparkContext.broadcast((self.features, self.weights))
        weights_cache = []

        def score_block(texts: pa.Array) -> pa.Array:
            if not weights_cache:
                weights_cache.append(
                    np.bincount(*broadcast_model.value, minlength=NUM_FEATURES).astype(
                        np.float32
                    )
                )
            return pa.array(
                predict_probabilities(extract_hashed_features(texts), weights_cache[0])
            )

        return map_blocks(score_block, "double", F.make_valid_utf8(text))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and score for every row, regardless of its id. Other columns are ignored."""
    return docs.select(
        "doc_id", model.score(docs.sparkSession, F.col("text")).alias("score")
    )


@self_cleaning
def _averaged_weights(examples: DataFrame, ftrl: FtrlOptimizer) -> DataFrame:
    """Train one model per shard of `examples` (doc_id, text, toxic) and return their mean as (feature, weight)."""
    examples = stored(examples, "examples")
    num_shards = (
        examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // SHARD_BYTES + 1

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "descending")])
        shard = shard.take(np.unique(shard["doc_id"].to_numpy(), return_index=True)[1])
        texts = shard["text"].combine_chunks()
        features = [
            indices
            for block_slice in iter_block_slices(texts)
            for indices in extract_hashed_features(texts[block_slice])
        ]
        weights = ftrl.train(features, shard["toxic"].to_numpy())
        nonzero_indices = np.flatnonzero(weights)
        return pa.table(
            {
                "feature": nonzero_indices,
                "weight": weights[nonzero_indices].astype(np.float64),
            }
        )

    shard_id = F.pmod(F.xxhash64("doc_id"), F.lit(num_shards))
    partitioned = examples.withColumn("shard", shard_id).repartitionByRange(
        num_shards, "shard"
    )
    shard_weights = partitioned.groupBy("shard").applyInArrow(
        train_shard, "feature long, weight double"
    )
    return shard_weights.groupBy("feature").agg(
        (F.sum("weight") / num_shards).alias("weight")
    )


def extract_hashed_features(texts: pa.Array) -> list[np.ndarray]:
    """Return the distinct feature indices of each text in ascending order."""
    block = TextBlock(pc.utf8_lower(texts))
    starts, ends, bounds = block.tokens(_WORD_BYTES)
    word_hashes = block.hashes(starts, ends)
    shift = np.uint64(64 - FEATURE_BITS)
    words_remaining = (
        np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(word_hashes)) - 1
    )
    grams = np.zeros(
        (len(word_hashes), 1 + len(STEM_BYTES) + len(PAIR_DISTANCES)), np.int32
    )
    grams[:, 0] = word_hashes >> shift
    for column, size in enumerate(STEM_BYTES, 1):
        word_indices = np.flatnonzero(ends - starts >= size)
        grams[word_indices, column] = (
            ~block.hashes(starts[word_indices], starts[word_indices] + size) >> shift
        )
    for column, distance in enumerate(PAIR_DISTANCES, 1 + len(STEM_BYTES)):
        pair_hashes = word_hashes * np.uint64(2 * distance + 1) + np.roll(
            word_hashes, -distance
        )
        grams[:, column] = (pair_hashes >> shift) * (words_remaining >= distance)

    def finalize_features(features: np.ndarray) -> np.ndarray:
        features = np.sort(np.append(features, np.array([-1, 0], np.int32)))
        features = features[1:][features[1:] != features[:-1]]
        buckets = np.arange(LENGTH_BUCKETS.searchsorted(len(features)), dtype=np.int32)
        return np.append(features, (1 << FEATURE_BITS) + buckets)

    return [
        finalize_features(grams[start:end]) for start, end in pairwise(bounds.tolist())
    ]


def predict_probabilities(
    examples: list[np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Return the probability that each example is toxic, given weights from `FtrlOptimizer.train`."""
    return _sigmoid(
        np.array(
            [weights.take(features).sum(dtype=np.float64) for features in examples]
        )
    )


def _positive_log_odds_ratios(
    examples: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Return a lower confidence bound on each feature's toxic vs. non-toxic log odds ratio, floored at 0."""
    counts = np.zeros((2, NUM_FEATURES), np.int32)
    for features, label in zip(examples, labels):
        counts[int(label), features] += 1
    supported = np.flatnonzero(counts[1] > 1)
    clean, toxic = counts[:, supported] + 0.5
    absent = (~labels).sum() + 1 - clean, labels.sum() + 1 - toxic
    log_ratio = np.log(toxic * absent[0] / (clean * absent[1]))
    scales = np.zeros(NUM_FEATURES, np.float32)
    scales[supported] = np.maximum(
        log_ratio - 2 * np.sqrt(1 / clean + 1 / toxic + 1 / absent[0] + 1 / absent[1]),
        0,
    )
    scales[0] = scales[1 << FEATURE_BITS :] = 1
    return scales


def _sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(logits / 2)
