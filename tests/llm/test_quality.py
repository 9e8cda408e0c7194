"""Tests for quality rules against reference counts, and for host filtering on synthetic data."""

import random

import pytest

from tests.compare import collect_sorted_tuples
from tests.llm import plain
from tests.llm.corpora import generate_words, table, generate_edge_case_corpus
from tickloom.llm.quality import (
    METRIC_COLUMNS,
    extract_domain,
    evaluate_documents,
    evaluate_hosts,
    filter_documents,
)

SCHEMA = "doc_id long, source string, text string"
GOOD = " ".join(generate_words(0, 50))


def make_docs_by_host(spark, counts_by_host):
    """Build a documents DataFrame from a mapping of host to (passing, failing) document counts."""
    rows = [
        (host, text)
        for host, (num_passing, num_failing) in counts_by_host.items()
        for text in [GOOD] * num_passing + ["junk"] * num_failing
    ]
    return table(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA)


def test_metrics_match_reference_with_edge_cases_duplicate_rows_and_null_ids(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a", "\n", "\r\n", " ", "#é", "<|>"]
    texts = [
        *generate_edge_case_corpus().values(),
        *("".join(rng.choices(fragments, k=n % 40)) for n in range(300)),
        "a b c\n" * 500_000,
    ]
    rows = [
        (None, None, "no id"),
        (0, None, texts[0]),
        *((doc_id, None, text) for doc_id, text in enumerate(texts)),
    ]
    evaluated_df = evaluate_documents(table(spark, rows, SCHEMA))
    assert collect_sorted_tuples(evaluated_df, "doc_id", *METRIC_COLUMNS) == [
        (doc_id, *plain.quality_measures(text)) for doc_id, _, text in rows
    ]


def test_each_rule_at_threshold_boundary(spark):
    unique_words = generate_words(1, 100)
    cases = [
        (unique_words[:50], []),
        (unique_words[:49], ["too_short"]),
        (unique_words[:75] + unique_words[:25], []),
        (unique_words[:74] + unique_words[:26], ["repeated_words"]),
        ([*unique_words[:99], "#" * 25], []),
        ([*unique_words[:99], "#" * 26], ["symbols"]),
        (unique_words + ["\nx\n"] * 3, []),
        (unique_words + ["\nx\n"] * 4, ["repeated_lines"]),
    ]
    docs_df = table(
        spark,
        [
            (doc_id, "host", " ".join(tokens))
            for doc_id, (tokens, _) in enumerate(cases)
        ],
        SCHEMA,
    )
    expected = [
        (doc_id, failed_rules, not failed_rules)
        for doc_id, (_, failed_rules) in enumerate(cases)
    ]
    assert (
        collect_sorted_tuples(
            evaluate_documents(docs_df), "doc_id", "failed_rules", "kept"
        )
        == expected
    )


def test_prior_is_fitted_by_method_of_moments(spark):
    # Failure rates 0.2, 0.5 and 0.8 over ten documents each have variance 0.09, so the between-host share is (0.36 - 0.1) / 0.9.
    prior_strength = 0.9 / 0.26 - 1
    hosts_df = evaluate_hosts(
        evaluate_documents(
            make_docs_by_host(spark, {"a": (8, 2), "b": (5, 5), "c": (2, 8)})
        )
    )
    expected = [
        (num_failing + 0.5 * prior_strength) / (10 + prior_strength)
        for num_failing in (2, 5, 8)
    ]
    assert [
        rate for _, rate in collect_sorted_tuples(hosts_df, "host", "host_failure_rate")
    ] == pytest.approx(expected)


def test_drops_passing_documents_only_from_large_low_quality_host(spark, as_if_large):
    counts_by_host = {f"host{n}": (20, n % 3) for n in range(20)} | {
        "spam": (20, 80),
        "small": (1, 2),
        None: (5, 95),
    }
    docs_df = make_docs_by_host(spark, counts_by_host)
    expected_df = docs_df.filter("text != 'junk' AND source IS DISTINCT FROM 'spam'")
    assert collect_sorted_tuples(
        filter_documents(docs_df.union(docs_df))
    ) == collect_sorted_tuples(expected_df)


def test_host_with_typical_failure_rate_is_not_rejected(spark):
    evaluated_df = evaluate_documents(
        make_docs_by_host(spark, {"a": (20, 80), "b": (21, 79)})
    )
    assert evaluated_df.filter("kept").count() == 41


def test_extracts_hosts_from_urls(spark):
    urls = [
        "https://WWW.Example.com:8080/a?b",
        "http://blog.example.com",
        "not a url",
        None,
    ]
    docs_df = table(
        spark,
        [(doc_id, url, GOOD) for doc_id, url in enumerate(urls)],
        "doc_id long, url string, text string",
    )
    hosts = [
        host
        for _, host in collect_sorted_tuples(
            evaluate_documents(docs_df, extract_domain("url")), "doc_id", "host"
        )
    ]
    assert hosts == ["example.com", "blog.example.com", None, None]


def test_empty_input(spark):
    assert filter_documents(make_docs_by_host(spark, {})).collect() == []
