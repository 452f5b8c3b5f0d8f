import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentlens.llm import queries, sql
from rentlens.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    compile_masks,
    find_first_matches,
    evaluate_urls,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpora import with_conflicting_columns


def make_pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


def glob_to_regex(pattern: str) -> str:
    host, _, path = pattern.partition("/")
    host = host.replace(".", r"\.").replace("*", "[^/]*").replace("?", "[^/]")
    return (
        rf"[^/]*\.{host}/"
        + path.replace(".", r"\.").replace("?", ".").replace("*", ".*")
        + ".*"
    )


GLOBS = st.builds(
    "{}/{}".format, st.text("ab.*?", max_size=5), st.text("ab/*?", max_size=5)
)


@settings(deadline=None, database=None)
@given(
    st.lists(GLOBS, max_size=40),
    st.lists(st.text("ab./", max_size=12), min_size=1, max_size=20),
    st.integers(0, 130),
)
def test_automaton_agrees_with_regular_expressions(patterns, urls, padding):
    patterns, prefixed_urls = ["c" * padding + "/x", *patterns], [
        f".{url}" for url in [*urls, "c" * padding + "/x"]
    ]
    expected = [
        next(
            (
                index
                for index, pattern in enumerate(patterns)
                if re.fullmatch(glob_to_regex(pattern), prefixed_url)
            ),
            None,
        )
        for prefixed_url in prefixed_urls
    ]
    assert (
        find_first_matches(
            pa.array(prefixed_urls), **compile_masks(patterns)
        ).to_pylist()
        == expected
    )


def test_policy_takes_precedence_over_blocklist(spark):
    # Synthetic URLs.
    cases = {
        "https://Example.ORG/es/1?x=/#y": (
            "example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://a.b.example.org/en/123": (
            "a.b.example.org",
            "/en/123",
            "example.org/en/1",
            BLOCK,
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://casino.example.org/": ("casino.example.org", "/", "org/", ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "http://example.net/a.com/de/casino": (
            "example.net",
            "/a.com/de/casino",
            None,
            ALLOW,
        ),
        "http://u@ads.example.net.:80": ("u@ads.example.net.:80", "", None, BLOCK),
        "http://example.net//x/../%57p-admin/": (
            "example.net",
            "//x/../%57p-admin/",
            None,
            BLOCK,
        ),
        "http://É.com/de/%zz"
        + "é" * 20_000: ("É.com", "/de/%zz" + "é" * 20_000, "com/de/", BLOCK),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [*enumerate(cases), (None, ""), (None, "")]
    result_df = evaluate_urls(make_pages(spark, rows), queries.SITE_POLICY).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert_same_rows(result_df, [(page_id, *cases[url]) for page_id, url in rows])


def test_handles_ties_invalid_rules_and_empty_input(spark):
    single_page_df = make_pages(spark, [(1, "http://a.net/./b/c/..")])
    result_df = evaluate_urls(
        single_page_df,
        [UrlRule(ALLOW, "a.net/"), UrlRule(BLOCK, "?.net/")],
        blocklist=(),
    )
    assert_same_rows(
        result_df.select("rule", "verdict", "canonical_url"),
        [("?.net/", BLOCK, "a.net/b/")],
    )
    assert evaluate_urls(make_pages(spark, [])).collect() == []
    with pytest.raises(ValueError):
        evaluate_urls(single_page_df, [UrlRule(BLOCK, "no-path")])


def test_splitting_rules_across_automata_preserves_verdicts(spark, monkeypatch):
    # Synthetic URLs.
    hosts = ("example.org", "a.com", "casino.net", "b.xxx", "c.net")
    paths = ("/es/", "/en/1", "/de/", "/cgi-bin/", "")
    pages_df = make_pages(
        spark,
        list(
            enumerate(
                [None, *(f"http://{host}{path}" for host in hosts for path in paths)]
            )
        ),
    )
    expected = evaluate_urls(pages_df, queries.SITE_POLICY).collect()
    monkeypatch.setattr("rentlens.llm.urls.PASS_STATES", 45)
    assert_same_rows(evaluate_urls(pages_df, queries.SITE_POLICY), expected)


def test_query_matches_sql(spark, data_dir):
    result_df = queries.url_verdicts(spark, data_dir)
    assert_matches_sql(
        result_df.select("page_id", "host", "path", "rule"),
        sql.SITE_POLICY_MATCHES_SQL,
        data_dir,
    )
