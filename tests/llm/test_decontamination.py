import random
import re

from rentlens.llm import queries, sql
from rentlens.llm.decontamination import PositionalIndex, contamination
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    make_documents,
    random_text,
    with_conflicting_columns,
    with_null_and_duplicate_ids,
)

ITEM_SCHEMA = "item_id long, text string"


def test_phrase_and_proximity_search_matches_brute_force(spark):
    rng = random.Random(5)
    texts = [
        " ".join(rng.choices("abcdef", [32, 16, 8, 4, 2, 1], k=rng.randint(0, 300)))
        for _ in range(20)
    ]
    phrases = [
        list(phrase)
        for phrase in ("f", "ab", "aab", "abcd", "faae", "bbbbb", "az", "edcba")
    ]
    corpus, expected = " ".join(texts).split(), []
    for phrase_id, phrase in enumerate(phrases):
        rarest_offset = min(
            range(len(phrase)), key=lambda offset: corpus.count(phrase[offset])
        )
        for doc_id, words in enumerate(map(str.split, texts)):
            for start in (
                pos - rarest_offset
                for pos, word in enumerate(words)
                if word == phrase[rarest_offset]
            ):
                distance = max(
                    min(
                        (
                            abs(pos - start - offset)
                            for pos, word in enumerate(words)
                            if word == term
                        ),
                        default=9,
                    )
                    for offset, term in enumerate(phrase)
                )
                expected += (
                    [(phrase_id, doc_id, start, len(phrase), distance)]
                    if distance <= 2
                    else []
                )
    phrases_df = spark.createDataFrame(
        list(enumerate(phrases)), "phrase_id long, terms array<string>"
    )
    assert_same_rows(
        PositionalIndex.build(make_documents(spark, texts)).search(phrases_df, slop=2),
        expected,
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    long_text = random_text(random.Random(6), 50_000)
    texts = [
        "So: ONE, two-three four; five.",
        "one three two four",
        f"{long_text} Été!",
        "été",
        None,
        "",
        "no id here at",
    ]
    items = [
        (10, "one two three four five"),
        (10, "one two three four"),
        (9, "Two three four five"),
        (2, "Été"),
    ]
    items += [(None, "no id here"), (3, None), (4, "?!")]
    rows, _ = with_null_and_duplicate_ids(texts)
    result_df = contamination(
        make_documents(spark, rows),
        with_conflicting_columns(spark.createDataFrame(items, ITEM_SCHEMA)),
        width=4,
    )
    last_pos = len(re.findall("[a-z]+", long_text))
    expected = [
        (0, 6, [1, 2, 3, 4, 5], [9, 10], []),
        (1, 4, [], [], [10]),
        (2, last_pos + 1, [last_pos], [2], []),
    ]
    expected += [
        (3, 1, [], [], []),
        (4, 0, [], [], []),
        (5, 0, [], [], []),
        (6, 4, [0, 1, 2], [], []),
        (7, 3, [], [], []),
    ]
    assert_same_rows(result_df, expected)


def test_handles_empty_tables(spark):
    assert_same_rows(
        contamination(
            make_documents(spark, ["a b"]), spark.createDataFrame([], ITEM_SCHEMA)
        ),
        [(0, 2, [], [], [])],
    )
    assert contamination(
        make_documents(spark, []), spark.createDataFrame([(1, "a b")], ITEM_SCHEMA)
    ).isEmpty()


def test_query_matches_sql(spark, data_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, data_dir).drop("n_near_items"),
        sql.BENCHMARK_OVERLAP_SQL,
        data_dir,
    )
