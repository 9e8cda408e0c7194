"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_tuples
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    generate_words,
    generate_edge_case_corpus,
    with_bad_ids,
)
from tickloom.llm import arrays, jaccard
from tickloom.llm.partenum import PartEnum


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 400),
    st.sampled_from([30, 50, 80, 90, 100]),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
def test_pair_at_threshold_shares_enough_signatures_to_meet_margin(
    num_common, pct, split_ratio, seed
):
    scheme = PartEnum(threshold_pct=pct)
    num_different = num_common * (100 - pct) // pct
    features = np.random.default_rng(seed).integers(
        0, 2**64, num_common + num_different, np.uint64
    )
    num_first_only = round(split_ratio * num_different)
    shingle_sets = features[: num_first_only + num_common], features[num_first_only:]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    signatures = [
        scheme.signatures(
            np.concatenate(shingle_sets), arrays.lengths_to_offsets(sizes), side
        )
        for side in (0, 1)
    ]
    for set_index in (0, 1):
        other_hashes = np.concatenate(
            [hashes[row != set_index] for hashes, row, _ in signatures]
        )
        shared_parts = [
            np.bincount(part[(row == set_index) & np.isin(hashes, other_hashes)])
            for hashes, row, part in signatures
        ]
        assert any(
            ((shared_parts[side] + 1) // 2).sum()
            >= scheme.margins(sizes, side)[set_index]
            > 0
            for side in (0, 1)
        )


def test_components_match_reference_for_edge_cases_and_multi_chunk_cluster(
    spark, small_buckets
):
    cluster = {
        1000 + n: " ".join(apply_random_edits(generate_words(7, 100), n, n % 5))
        for n in range(80)
    }
    chain = {
        2000 + n: " ".join(generate_words(8, 400)[8 * n : 8 * n + 100])
        for n in range(30)
    }
    texts = generate_edge_case_corpus() | cluster | chain
    components_df = jaccard.near_duplicate_components(
        documents(spark, with_bad_ids(texts))
    )
    assert collect_sorted_tuples(components_df) == plain.find_components(texts)


def test_deduplicates_at_exact_threshold_and_keeps_min_id_with_all_columns(spark):
    words_80_pct = generate_words(1, 104)
    words_79_pct = generate_words(2, 104)
    docs_df = documents(
        spark,
        enumerate(
            [
                *map(
                    " ".join,
                    [words_80_pct[:84], words_80_pct, words_79_pct[:83], words_79_pct],
                ),
                None,
                None,
            ]
        ),
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        docs_df.filter("doc_id != 1")
    )


@pytest.mark.parametrize(("width", "pct"), [(5, 80), (2, 50)])
def test_canonical_pairs_and_membership_cover_all_similar_pairs(
    spark, small_buckets, width, pct
):
    texts = generate_edge_case_corpus(3)
    pairs_df, members_df = jaccard.similar_pairs(
        documents(spark, texts), PartEnum(width, pct)
    )
    canonical_ids = dict(collect_sorted_tuples(members_df))
    expected_pairs = {
        tuple(sorted((canonical_ids[a], canonical_ids[b])))
        for a, b in plain.similar_pairs(texts, width, pct)
    }
    assert collect_sorted_tuples(pairs_df, "a", "b") == sorted(
        (a, b) for a, b in expected_pairs if a != b
    )
    shingle_sets = {
        doc_id: plain.lower_case_shingles(text, width) for doc_id, text in texts.items()
    }
    assert all(
        shingle_sets[doc_id] == shingle_sets[canonical_ids[doc_id]] for doc_id in texts
    )


def test_empty_input(spark):
    assert jaccard.near_duplicate_components(documents(spark, {})).collect() == []
