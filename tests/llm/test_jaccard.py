import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from rentlens.llm import jaccard, queries
from rentlens.llm.rtree import CountVectorTree
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    random_text,
    with_null_and_duplicate_ids,
)


def brute_force(texts_by_id: dict) -> tuple[list[tuple], dict]:
    """Return (doc_id, n_shingles, class_id, component_id) rows and each near-duplicate pair's Jaccard similarity."""
    shingle_sets = {}
    for doc_id, text in sorted(texts_by_id.items()):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets[doc_id] = frozenset(
            b" ".join(words[pos : pos + 5])
            for pos in range(max(len(words) - 4, bool(words)))
        )
    similarities, components, class_ids = (
        {},
        {doc_id: {doc_id} for doc_id in shingle_sets},
        {},
    )
    for left, right in combinations(shingle_sets, 2):
        min_size, max_size = sorted((len(shingle_sets[left]), len(shingle_sets[right])))
        overlap = (
            len(shingle_sets[left] & shingle_sets[right])
            if 4 * min_size >= 3 * max_size
            else 0
        )
        if overlap and 100 * overlap >= 75 * (min_size + max_size - overlap):
            similarities[left, right] = overlap / (min_size + max_size - overlap)
            components |= dict.fromkeys(
                components[left] | components[right],
                components[left] | components[right],
            )
    rows = [
        (
            doc_id,
            len(shingles),
            class_ids.setdefault(shingles or doc_id, doc_id),
            min(components[doc_id]),
        )
        for doc_id, shingles in shingle_sets.items()
    ]
    return rows, similarities


@pytest.fixture(scope="module")
def crowded_corpus():
    rng = random.Random(3)
    base_text = random_text(rng, 90)
    footer = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(120)]
    texts += [f"{random_text(rng, rng.randint(1, 25))} {footer}" for _ in range(60)]
    words = random_text(rng, 200).split()
    texts += [" ".join(words[pos : pos + 60]) for pos in range(0, 140, 7)]
    # Boundary cases: a Jaccard similarity of 3/4 is exactly at the threshold, and 8/11 is just below it.
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        " ".join(words[::-1][:12]),
        " ".join(words[::-1][:15]),
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        "Two Words",
        "two\twords\n",
        "É",
        "é",
        None,
        None,
        "",
        " \n",
    ]
    return with_null_and_duplicate_ids(texts)


def test_groups_near_duplicates_when_blocks_span_many_tiles(
    spark, crowded_corpus, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_LOAD", 4096)
    rows, texts_by_id = crowded_corpus
    assert_same_rows(
        jaccard.near_duplicate_groups(make_documents(spark, rows)),
        brute_force(texts_by_id)[0],
    )


def test_join_finds_all_near_duplicate_pairs(spark, crowded_corpus, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_LOAD", 8192)
    rows, texts_by_id = crowded_corpus
    expected, similarities = brute_force(texts_by_id)
    representatives = {row[2] for row in expected}
    degrees = Counter(doc_id for pair in similarities for doc_id in pair)
    pairs_df, members_df = jaccard.jaccard_join(make_documents(spark, rows))
    assert_same_rows(
        pairs_df,
        [
            (*pair, value)
            for pair, value in similarities.items()
            if representatives.issuperset(pair)
        ],
    )
    assert_same_rows(members_df, [(*row[:3], degrees[row[0]]) for row in expected])


def test_handles_empty_corpus(spark):
    assert jaccard.near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    result_df = queries.near_duplicates(spark, data_dir).select(
        "doc_id", "n_shingles", "class_id", "component_id"
    )
    assert_same_rows(
        result_df, brute_force(dict(zip(table["doc_id"], table["text"])))[0]
    )


@pytest.mark.parametrize("count", [1, 16, 17, 700])
def test_tree_search_matches_linear_scan(count):
    rng = np.random.default_rng(count)
    points = rng.poisson(rng.gamma(1, 4, (8, 64))[rng.integers(8, size=count)])
    sizes = points.sum(axis=1)
    tree = CountVectorTree(points, sizes)
    for point, size in zip(points[:40], sizes):
        max_overlap = np.minimum(points, point).sum(axis=1)
        assert sorted(tree.search(point, size, 60)) == list(
            np.flatnonzero(100 * max_overlap >= 60 * (size + sizes - max_overlap))
        )
