import numpy as np
import pandas as pd
import pytest

from rentlens.llm import queries
from rentlens.llm.mixing import BALANCED_TARGETS, profile_documents, mix_corpus
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents


def token_shares(
    sample_pdf: pd.DataFrame, dimension: str, weight_col: str
) -> pd.Series:
    token_counts = (
        (sample_pdf["n_tokens"] * sample_pdf[weight_col])
        .groupby(sample_pdf[dimension].astype(str))
        .sum()
    )
    return token_counts / token_counts.sum()


def test_sample_matches_target_marginals(spark):
    rng, num_docs = np.random.default_rng(9), 60_000
    profiles_pdf = pd.DataFrame(
        {"doc_id": range(num_docs), "n_tokens": rng.integers(1, 200, num_docs)}
    )
    profiles_pdf["source"] = rng.choice(
        ["web", "books", "spam"], num_docs, p=[0.8, 0.1, 0.1]
    )
    profiles_pdf["lang"] = np.where(
        rng.random(num_docs) < np.where(profiles_pdf["source"] == "web", 0.9, 0.5),
        "en",
        None,
    )
    profiles_pdf["topic"] = rng.choice(3, num_docs, p=[0.6, 0.3, 0.1])
    targets = {
        "source": {"web": 3, "books": 2, "absent": 5},
        "lang": {"en": 0.7, None: 0.3},
        "topic": 0.0,
    }
    sample_pdf = mix_corpus(
        spark.createDataFrame(profiles_pdf), targets, budget=0.4
    ).toPandas()
    expected_shares = {
        "source": [0.4, 0, 0.6],
        "lang": [0.3, 0.7],
        "topic": [1 / 3] * 3,
    }
    for dimension, expected in expected_shares.items():
        assert list(token_shares(sample_pdf, dimension, "rate")) == pytest.approx(
            expected, abs=1e-3
        )
        assert list(token_shares(sample_pdf, dimension, "copies")) == pytest.approx(
            expected, abs=0.01
        )
    assert (sample_pdf["n_tokens"] * sample_pdf["copies"]).sum() / profiles_pdf[
        "n_tokens"
    ].sum() == pytest.approx(0.4, abs=0.01)
    assert (
        sample_pdf["rate"].max() > 1
        and ((sample_pdf["copies"] - sample_pdf["rate"]).abs() < 1).all()
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "umbrella or mountain", "en", "a"),
        (2, "word " * 300_000),
        (3, None),
        (4, ""),
        (None, "x", "en"),
    ]
    profiles_df = profile_documents(
        make_documents(spark, [*rows, rows[0], (5, "mountain umbrella")])
    )
    topics = dict(profiles_df.select("doc_id", "topic").collect())
    assert topics[1] == topics[5] is not None and topics[2] is None
    sample_df = mix_corpus(
        profiles_df.withColumn("rate", profiles_df.lang),
        dict.fromkeys(BALANCED_TARGETS, 1.0),
        budget=2.0,
    )
    expected = [(1, 3, 2.0, 2)] * 2 + [
        (2, 300_000, 2.0, 2),
        (3, 0, 0.0, 0),
        (4, 0, 0.0, 0),
        (None, 1, 2.0, 2),
        (5, 2, 2.0, 2),
    ]
    assert_same_rows(sample_df.select("doc_id", "n_tokens", "rate", "copies"), expected)


def test_warns_on_conflicting_targets(spark, caplog):
    profiles_df = spark.createDataFrame(
        [(1, 10, "a", "en"), (2, 10, "b", "fr")],
        "doc_id long, n_tokens long, source string, lang string",
    )
    sample_df = mix_corpus(
        profiles_df,
        {"source": {"a": 1, "b": 1}, "lang": {"en": 3, "fr": 1}},
        budget=1.0,
        max_sweeps=2,
    )
    assert_same_rows(sample_df.select("doc_id", "rate"), [(1, 1.5), (2, 0.5)])
    assert "not met" in caplog.text


def test_handles_empty_corpus(spark):
    assert mix_corpus(profile_documents(make_documents(spark, []))).isEmpty()


def test_query_rebalances_token_shares(spark, data_dir):
    sample_pdf = queries.balanced_mix(spark, data_dir).toPandas().assign(one=1)
    for dimension, exponent in BALANCED_TARGETS.items():
        target_weights = token_shares(sample_pdf, dimension, "one") ** exponent
        assert list(token_shares(sample_pdf, dimension, "rate")) == pytest.approx(
            list(target_weights / target_weights.sum()), rel=3e-3
        )
