import math
import random

import numpy as np
import pyarrow as pa
import pytest

from rentlens.llm import queries, toxicity
from rentlens.llm.toxicity import (
    FtrlOptimizer,
    ToxicityModel,
    extract_hashed_features,
    predict_probabilities,
    score_toxicity,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, random_text, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, toxic int"


def test_learns_skip_grams_across_shards(spark, monkeypatch):
    """In the synthetic data, the skip-gram 'zork ... blarg' is toxic, but neither word is toxic on its own."""
    monkeypatch.setattr(toxicity, "SHARD_BYTES", 40_000)
    rng = random.Random(13)

    def make_text(is_toxic: bool, num_words: int = 10) -> str:
        return f"{random_text(rng, num_words)} zork {random_text(rng, 1 if is_toxic else 6)} blarg {random_text(rng, num_words)}"

    rows = [(doc_id, make_text(doc_id % 5 == 0)) for doc_id in range(600)] + [
        (600, None),
        (601, ""),
        (None, make_text(True)),
    ]
    labels = [
        (doc_id, int(doc_id % 5 == 0 and doc_id < 600)) for doc_id in range(602)
    ] + [(0, 0), (1, None), (None, 1)]
    labels_df = with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA))
    model = ToxicityModel.fit(
        make_documents(spark, rows + rows[:3]),
        labels_df,
        ftrl=FtrlOptimizer(updates=3000),
    )
    assert 0 < len(model.weights) < 50
    held_out_rows = [
        (1, make_text(True).upper()),
        (2, make_text(True, 50_000)),
        (3, make_text(False, 50_000)),
        (4, None),
        (4, None),
        (None, ""),
    ]
    scored_df = score_toxicity(make_documents(spark, held_out_rows), model).selectExpr(
        "doc_id", "round(score)"
    )
    assert_same_rows(
        scored_df, [(1, 1.0), (2, 1.0), (3, 0.0), (4, 0.0), (4, 0.0), (None, 0.0)]
    )


def test_detects_single_insult_when_trained_on_cooccurring_insults():
    """The insults are synthetic stems with varying suffixes. The scored variants never appear in training."""
    rng = random.Random(16)
    stems = ["grawl", "snork", "blurg", "fnord", "quagg", "zibbl"]
    labels = np.arange(1000) % 8 == 0
    insults = [
        [stem + random_text(rng, 1) for stem in rng.sample(stems, rng.randint(2, 4))]
        for _ in labels
    ]
    texts = [
        " ".join([random_text(rng, 30), *doc_insults * int(is_toxic)])
        for doc_insults, is_toxic in zip(insults, labels)
    ]
    weights = FtrlOptimizer().train(extract_hashed_features(pa.array(texts)), labels)
    held_out_texts = [f"{random_text(rng, 30)} {stem}99" for stem in stems] + [
        random_text(rng, num_words) for num_words in (30, 3000)
    ]
    scores = predict_probabilities(
        extract_hashed_features(pa.array(held_out_texts)), weights
    )
    assert scores[:-2].min() >= 0.7 and scores[-2:].max() < 0.1


def test_ftrl_matches_published_update_rule():
    z = n = weight = 0.0
    for _ in range(30):
        gradient = 1 / (1 + math.exp(-weight)) - 1
        z += gradient - (math.sqrt(n + gradient**2) - math.sqrt(n)) / 0.5 * weight
        n += gradient**2
        weight = (
            0.0
            if abs(z) <= 2
            else -(z - math.copysign(2, z)) / ((1 + math.sqrt(n)) / 0.5 + 0.1)
        )
    learned_weights = FtrlOptimizer(alpha=0.5, beta=1, l1=2, l2=0.1, updates=30).train(
        [np.array([0])], np.array([True])
    )
    assert weight > 0 and learned_weights[0] == pytest.approx(weight, rel=1e-4)


def test_features_do_not_cross_document_boundaries():
    batch_features = extract_hashed_features(
        pa.array(["one two three", None, "four five"])
    )
    assert [len(features) for features in batch_features] == [
        1 + 3 + 2 + 3,
        1,
        1 + 2 + 2 + 1,
    ]
    assert list(batch_features[2]) == list(
        extract_hashed_features(pa.array(["Four, FIVE!"]))[0]
    )


def test_handles_empty_tables(spark):
    model = ToxicityModel.fit(
        make_documents(spark, ["text"]), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert_same_rows(score_toxicity(make_documents(spark, ["text"]), model), [(0, 0.5)])
    assert score_toxicity(make_documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, data_dir):
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    held_out_pdf = scored_df.where("held_out").toPandas()
    toxic_scores, non_toxic_scores = (
        held_out_pdf["score"][held_out_pdf["toxic"] == label].to_numpy()
        for label in (1, 0)
    )
    assert (toxic_scores[:, None] > non_toxic_scores).mean() > 0.9
    assert (toxic_scores >= 0.7).mean() > 0.5 and (
        non_toxic_scores >= 0.7
    ).mean() < 0.02
