"""Tests for secret scanning and redaction. All credentials in this file are dummy values."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_tuples
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_bad_ids
from tickloom.llm import trigrams
from tickloom.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tickloom.llm.trigrams import MATCH_ALL, build_trigram_query

PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "cAb", "[ab]", "[^a]", "[a-c]", ".", r"\b", "(?!b)", "é"]
    ),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds("(?i:{})".format, inner),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{4,}"]),
        ),
    ),
    max_leaves=6,
)


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


@settings(max_examples=500, deadline=None)
@given(PATTERNS, st.randoms(use_true_random=True))
def test_every_regex_match_satisfies_trigram_query(pattern, rng):
    query = build_trigram_query(pattern)
    for _ in range(40):
        text = "".join(rng.choices(["a", "B", "b", "abc", "cAb", "é", " "], k=5))
        assert all(
            matches_query(query, match[0]) for match in re.finditer(pattern, text)
        )


def test_all_default_rules_except_hex_use_trigram_index():
    assert [
        rule.kind
        for rule in DEFAULT_RULES
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("AKIA[A-Z0-9]+").trigrams() == {"aki", "kia"}
    assignment_query = build_trigram_query(BASE_RULES[0].pattern)
    assert matches_query(assignment_query, "API_KEY") and not matches_query(
        assignment_query, "a passport, a secant and a key"
    )


@pytest.mark.parametrize("pattern", [r"abc\p{L}", "abc[a[b]]", "ab|cde", "(abc)?d"])
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_spans_match_reference_scan(spark, as_if_large):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "ab12",
        "0" * 12,
        "AKIA",
        "Q" * 8,
        "\n",
    ]
    texts = [*EDGE_CASE_TEXTS, "token=token: abcdefg", "é token=abcdef " * 20_000]
    texts = dict(
        enumerate(texts + ["".join(rng.choices(fragments, k=60)) for _ in range(400)])
    )
    secrets_df = find_secrets(documents(spark, with_bad_ids(texts)), BASE_RULES)
    expected = sorted(
        (doc_id, *span)
        for doc_id, text in texts.items()
        for span in plain.secrets(text)
    )
    assert (
        collect_sorted_tuples(secrets_df, "doc_id", "kind", "start", "end") == expected
    )
    assert {kind for _, kind, *_ in expected} == {"assign", "access", "hex"}


def test_prebuilt_index_determines_which_documents_are_scanned(spark):
    docs_df = documents(spark, {1: "x PIN-1234", 2: "pin-", 3: "PIN-99"})
    index_df = trigrams.build_inverted_index(docs_df)
    assert collect_sorted_tuples(index_df.filter("doc_id = 2"), "trigram") == [
        ("in-",),
        ("pin",),
    ]
    secrets_df = find_secrets(
        docs_df, [SecretRule("pin", r"PIN-\d+")], index_df.filter("doc_id != 3")
    )
    assert collect_sorted_tuples(secrets_df, "doc_id", "start", "end") == [(1, 2, 10)]


def test_redaction_masks_all_secret_types_and_preserves_other_content(spark):
    private_key = (
        "-----BEGIN TEST PRIVATE KEY-----\nAAAA\n-----END TEST PRIVATE KEY-----"
    )
    other_secrets = [
        private_key,
        "ghp_" + "X" * 36,
        "xoxb-" + "X" * 10,
        "eyJXXXXXXXX.eyJXXXXXXXX.X",
        "Bearer " + "X" * 32,
    ]
    expected_by_input = {
        f"é token = '{'a' * 30}' 😀 AKIA{'Q' * 16}{'f' * 24}": "é [SECRET]' 😀 [SECRET]",
        " | ".join(other_secrets): " | ".join(["[SECRET]"] * 5),
        "token=short": "token=short",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    redacted_df = redact_secrets(
        documents(spark, with_bad_ids(dict(enumerate(expected_by_input))))
    )
    assert collect_sorted_tuples(redacted_df) == collect_sorted_tuples(
        documents(spark, enumerate(expected_by_input.values()))
    )


def test_empty_input(spark):
    assert redact_secrets(documents(spark, {})).collect() == []
