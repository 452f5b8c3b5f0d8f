"""All credentials in this file are synthetic test data."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from rentlens.llm import crf, queries
from rentlens.llm.secret_examples import generate_synthetic_examples
from rentlens.llm.secret_scan import SecretTagger, scan_secrets
from tests.llm.corpora import make_documents, random_text


def random_crf_scores(seed: int, num_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    transitions = rng.normal(0, 1.5, (3, 3))
    transitions[crf.OUTSIDE, crf.INSIDE] = -1e4
    return rng.normal([3, 0, 0], 4, (num_tokens, 3)), transitions


@pytest.mark.parametrize("seed", range(5))
def test_marginals_and_viterbi_match_brute_force(seed):
    emissions, transitions = random_crf_scores(seed, 6)
    paths = np.array(list(product(range(3), repeat=6)))
    padded_paths = np.pad(paths, ((0, 0), (1, 1)))
    path_scores = emissions[np.arange(6), paths].sum(axis=1) + transitions[
        padded_paths[:, :-1], padded_paths[:, 1:]
    ].sum(axis=1)
    path_probs = np.exp(path_scores) / np.exp(path_scores).sum()
    expected_counts = np.zeros((3, 3))
    np.add.at(
        expected_counts,
        (padded_paths[:, :-1], padded_paths[:, 1:]),
        path_probs[:, None],
    )
    tag_marginals, transition_counts = crf.compute_marginals(
        emissions, transitions, np.array([6])
    )
    assert tag_marginals == pytest.approx(
        np.einsum("p,pts->ts", path_probs, np.eye(3)[paths])
    )
    assert transition_counts == pytest.approx(expected_counts)
    assert list(crf.viterbi(emissions, transitions, np.array([6]))) == list(
        paths[path_scores.argmax()]
    )


@pytest.mark.parametrize("seed", range(20))
def test_pruned_decoding_matches_full_viterbi(seed):
    emissions, transitions = random_crf_scores(seed, 1500)
    expected = crf.viterbi(emissions, transitions, np.array([1, 499, 1000]))
    assert list(
        crf.decode(emissions, transitions, np.array([1, 0, 499, 1000]))
    ) == list(expected)


@pytest.fixture(scope="module")
def tagger(spark, data_dir):
    return SecretTagger.fit(
        generate_synthetic_examples(
            spark.read.parquet(f"{data_dir}/documents.parquet").filter("doc_id < 700")
        )
    )


def scan_spans(spark, tagger, rows) -> list[list[tuple]]:
    return [
        [tuple(span) for span in row.spans]
        for row in scan_secrets(make_documents(spark, rows), tagger).collect()
    ]


def test_held_out_recall_and_false_positive_rate(spark, data_dir, tagger):
    held_out_df = spark.read.parquet(f"{data_dir}/documents.parquet").filter(
        "doc_id >= 700"
    )
    examples = generate_synthetic_examples(held_out_df, max_examples=900).collect()
    true_positives = false_positives = 0
    for example, spans in zip(
        examples, scan_spans(spark, tagger, [row.text for row in examples])
    ):
        true_positives += sum(
            any(start <= true_start and true_end <= end for _, start, end in spans)
            for true_start, true_end in example.spans
        )
        false_positives += not example.spans and any(
            kind == "crf" for kind, _, _ in spans
        )
    num_secrets = sum(len(example.spans) for example in examples)
    assert (
        true_positives / num_secrets > 0.95
        and false_positives / (len(examples) - num_secrets) < 0.03
    )


def test_detects_secrets_in_edge_case_rows(spark, tagger):
    long_text = random_text(random.Random(14), 60_000, "abcdéfgh")
    secret = "Zq8Lm2Xv7Rt4Kp9Wn3Bc6Yh1Js5"
    cases = [
        ("😀 Token = '0123456789abcdef'", [("assign", 2, 27), ("hex", 11, 27)]),
        ("token=secret : abcdefghijklmnop", []),
        ("AKIA0123456789ABC AKIA0123456789ABCD", [("access", 18, 36)]),
        ("to\N{KELVIN SIGN}en=abcdefghijklmnop", []),
        (None, []),
        ("", []),
    ]
    rows = [(None, text) for text, _ in cases]
    pattern_spans = [
        [span for span in spans if span[0] != "crf"]
        for spans in scan_spans(spark, tagger, rows)
    ]
    assert pattern_spans == [expected for _, expected in cases]
    tagged_spans = scan_spans(
        spark,
        tagger,
        [f"{long_text} {secret} and so on", "Plain words from 2024, nothing else."],
    )
    assert tagged_spans == [
        [("crf", len(long_text) + 1, len(long_text) + 1 + len(secret))],
        [],
    ]


def test_handles_empty_corpus(spark):
    untrained_tagger = SecretTagger.fit(
        generate_synthetic_examples(make_documents(spark, []))
    )
    assert scan_spans(spark, untrained_tagger, []) == []
    assert scan_spans(spark, untrained_tagger, ["a 0123456789abcdef"]) == [
        [("hex", 2, 18)]
    ]


def test_query_counts_and_digest(spark, data_dir):
    texts_by_id = dict(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
    rows = queries.secret_spans(spark, data_dir).collect()
    assert len(rows) == len(texts_by_id) and sum(
        "crf" in row.spans for row in rows
    ) < 0.01 * len(rows)
    for row in rows:
        pattern_spans = [
            span for span in row.spans.split(",") if not span.startswith("crf")
        ]
        expected_hex_spans = [
            f"hex:{match.start()}:{match.end()}"
            for match in re.finditer("[0-9a-f]+", texts_by_id[row.doc_id])
            if len(match[0]) >= 16
        ]
        assert [
            span for span in pattern_spans if span.startswith("hex")
        ] == expected_hex_spans and row.n_hex == len(expected_hex_spans)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
