import hashlib
import random
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow.parquet as pq

from rentlens.llm import queries
from rentlens.llm.repeats import MaximalRepeats
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    random_text,
    with_null_and_duplicate_ids,
)


def removed_by_brute_force(texts_by_id: dict, length: int) -> list[tuple]:
    bytes_by_id = {
        doc_id: (text or "").encode() for doc_id, text in texts_by_id.items()
    }
    window_counts = Counter(
        hash(data[pos : pos + length])
        for data in bytes_by_id.values()
        for pos in range(len(data) - length + 1)
    )
    rows = []
    for doc_id, data in bytes_by_id.items():
        repeat_mask, span_end = [], 0
        for pos in range(len(data)):
            span_end = (
                pos + length
                if window_counts[hash(data[pos : pos + length])] > 1
                else span_end
            )
            repeat_mask.append(pos < span_end)
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(data)), repeat_mask.__getitem__)
            if is_repeated
        ]
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        rows.append(
            (
                doc_id,
                len(data),
                [{"start": run[0], "end": run[-1] + 1} for run in runs],
                retained_bytes,
            )
        )
    return rows


def occurrences_by_brute_force(texts_by_id: dict, length: int) -> list[tuple]:
    occurrences_by_substring = defaultdict(list)
    for doc_id, text in texts_by_id.items():
        data = (text or "").encode()
        for start in range(len(data)):
            for end in range(start + length, len(data) + 1):
                occurrences_by_substring[data[start:end]].append(
                    (
                        doc_id,
                        start,
                        data[:start][-1:] or doc_id,
                        data[end:][:1] or doc_id,
                    )
                )
    return [
        (hashlib.md5(substring).hexdigest(), len(substring), doc_id, start)
        for substring, occurrences in occurrences_by_substring.items()
        if len({occurrence[2] for occurrence in occurrences}) > 1
        and len({occurrence[3] for occurrence in occurrences}) > 1
        for doc_id, start, _, _ in occurrences
    ]


def test_finds_all_occurrences_of_maximal_repeats(spark, many_partitions, monkeypatch):
    monkeypatch.setattr("rentlens.llm.repeats.CROWD", 10)
    rng = random.Random(1)
    passage = random_text(rng, 9)
    base_text = random_text(rng, 25, "abcé")
    texts = [
        f"{random_text(rng, 1, 'ab')} {passage} {random_text(rng, 1, 'ab')}"
        for _ in range(60)
    ]
    texts += [apply_random_edits(rng, base_text, 2) for _ in range(5)] + [
        base_text,
        base_text,
        f"{passage}|{passage}",
        None,
        "",
        "short",
    ]
    texts += [
        "x" * 24 + "y",
        "z" * 25,
        "0123456789abcdefghijklm",
        "0123456789abcdefghijklm",
    ]
    rows, texts_by_id = with_null_and_duplicate_ids(texts)
    repeats = MaximalRepeats(make_documents(spark, rows), min_bytes=24)
    assert_same_rows(repeats.occurrences(), occurrences_by_brute_force(texts_by_id, 24))
    assert_same_rows(repeats.removed(), removed_by_brute_force(texts_by_id, 24))


def test_tiles_cover_periodic_and_very_long_texts(spark):
    rng = random.Random(2)
    long_text = random_text(rng, 60_000)
    texts = [
        "a" * 30_000,
        "tail" + "ab" * 900 + "end",
        long_text,
        f"{long_text[1000:1200]}é{long_text[90_000:200_000]}",
        long_text[7:206],
    ]
    texts += [
        "é" + "q1w2e3r4t" * 23,
        "ĩ" + "q1w2e3r4t" * 23,
        *(apply_random_edits(rng, long_text[:1500], 3) for _ in range(12)),
    ]
    result_df = MaximalRepeats(
        make_documents(spark, texts), starts_per_tile=4
    ).removed()
    assert_same_rows(result_df, removed_by_brute_force(dict(enumerate(texts)), 200))


def test_handles_empty_corpus(spark):
    repeats = MaximalRepeats(make_documents(spark, []))
    assert repeats.removed().isEmpty() and repeats.occurrences().isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            spans,
        )
        for doc_id, num_bytes, spans, retained_bytes in removed_by_brute_force(
            dict(zip(table["doc_id"], table["text"])), 200
        )
    ]
    assert_same_rows(queries.repeated_substrings(spark, data_dir), expected)
