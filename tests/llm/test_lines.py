import random
from collections import defaultdict

import pyarrow.parquet as pq

from rentlens.llm import lines, queries
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, random_text, with_null_and_duplicate_ids


def brute_force(texts_by_id: dict, min_lines: int, min_chars: int) -> list[tuple]:
    lines_by_id = {
        doc_id: [] if text is None else text.split("\n")
        for doc_id, text in sorted(texts_by_id.items())
    }
    nonblank_line_nos = {
        doc_id: [
            line_no for line_no, line in enumerate(doc_lines) if line.strip(" \t\v\f\r")
        ]
        for doc_id, doc_lines in lines_by_id.items()
    }
    active_groups = [
        [
            (doc_id, pos)
            for doc_id, line_nos in nonblank_line_nos.items()
            for pos in range(len(line_nos))
        ]
    ]
    max_run_lengths, deleted_lines, run_length = defaultdict(int), set(), 0
    while active_groups:
        extended_groups = defaultdict(list)
        for group_id, occurrences in enumerate(active_groups):
            for doc_id, pos in occurrences:
                if pos + run_length < len(nonblank_line_nos[doc_id]):
                    extended_groups[
                        group_id,
                        lines_by_id[doc_id][
                            nonblank_line_nos[doc_id][pos + run_length]
                        ],
                    ].append((doc_id, pos))
        run_length, active_groups = run_length + 1, [
            occurrences
            for occurrences in extended_groups.values()
            if len(occurrences) > 1
        ]
        max_run_lengths |= {
            occurrence: run_length
            for occurrences in active_groups
            for occurrence in occurrences
        }
        for (_, line), occurrences in extended_groups.items():
            if run_length >= min_lines or (run_length == 1 and len(line) >= min_chars):
                deleted_lines |= {
                    (doc_id, line_no)
                    for doc_id, pos in occurrences[1:]
                    for line_no in nonblank_line_nos[doc_id][pos : pos + run_length]
                }
    rows = []
    for doc_id, doc_lines in lines_by_id.items():
        retained_lines = [
            line
            for line_no, line in enumerate(doc_lines)
            if (doc_id, line_no) not in deleted_lines
        ]
        runs = [
            {"line_no": line_no, "n_lines": max_run_lengths[doc_id, pos]}
            for pos, line_no in enumerate(nonblank_line_nos[doc_id])
            if max_run_lengths[doc_id, pos] >= max(max_run_lengths[doc_id, pos - 1], 1)
        ]
        rows.append(
            (
                doc_id,
                "\n".join(retained_lines) if doc_lines else None,
                len(doc_lines),
                len(doc_lines) - len(retained_lines),
                runs,
            )
        )
    return rows


def test_repeated_runs_match_brute_force_on_edge_cases(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(lines, "SCAN_ROWS", 4)
    rng = random.Random(4)
    line_pool = ["a", "b", "c", "a line long enough by itself", "", " \r"]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 14))) for _ in range(40)]
    long_doc_lines = [random_text(rng, 2) for _ in range(20_000)]
    texts += [
        "\n".join(doc_lines)
        for doc_lines in (
            long_doc_lines,
            long_doc_lines[5:50],
            long_doc_lines[10:37] + ["x"],
            long_doc_lines[10:33] + ["a"],
            ["x"] * 21,
        )
    ]
    rows, texts_by_id = with_null_and_duplicate_ids(
        [*texts, None, "", "\n\n", "only once"]
    )
    cleaned_df = lines.drop_repeated_runs(
        make_documents(spark, rows), min_lines=3, min_chars=20
    )
    assert_same_rows(cleaned_df, brute_force(texts_by_id, 3, 20))
    assert_same_rows(
        lines.drop_repeated_runs(make_documents(spark, rows)),
        brute_force(texts_by_id, 1, 1),
    )


def test_removes_later_duplicates_and_preserves_other_columns(spark):
    docs_df = make_documents(
        spark, ["Home\nAbout\nfirst\n}", "second\nHome\n\nAbout\nend", "}\nHome\nthird"]
    )
    cleaned_df = lines.without_repeated_runs(docs_df, min_lines=2, min_chars=40)
    assert cleaned_df.columns == docs_df.columns
    expected = [
        (0, "Home\nAbout\nfirst\n}", "extra"),
        (1, "second\n\nend", "extra"),
        (2, "}\nHome\nthird", "extra"),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text", "lines"), expected)


def test_keeps_short_footer_only_in_first_document(spark):
    bodies = [f"story {doc_id}" for doc_id in range(30)]
    docs_df = make_documents(
        spark, [*(f"{body}\nBack to top" for body in bodies), "}\nonly once\n\n}"]
    )
    expected = list(
        enumerate([f"{bodies[0]}\nBack to top", *bodies[1:], "}\nonly once\n"])
    )
    for deduplicate in (lines.drop_repeated_runs, lines.without_repeated_runs):
        assert_same_rows(deduplicate(docs_df).select("doc_id", "text"), expected)


def test_handles_empty_corpus(spark):
    assert lines.drop_repeated_runs(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    assert_same_rows(
        queries.deduplicated_lines(spark, data_dir),
        brute_force(dict(zip(table["doc_id"], table["text"])), 1, 1),
    )
