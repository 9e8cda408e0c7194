"""Tests for passage-level and byte-level deduplication against a reference that tracks every window seen."""

import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_tuples
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    generate_words,
    generate_edge_case_corpus,
    with_bad_ids,
)
from tickloom.llm import arrays, difference_cover, parcels, repeats
from tickloom.llm.census import BUCKET_RECORDS_CONF_KEY
from tickloom.llm.recompression import high_level_symbols, remove_repeated_passages
from tickloom.llm.scratch import ScratchSpace
from tickloom.llm.suffix_dedup import (
    _split_into_batches,
    compute_minimizers,
    remove_repeated_bytes,
)
from tickloom.session import override_conf

BYTE_COLUMNS = ("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")
SMALL_VOCABULARY = st.sampled_from("abcd")


def run_passage_removal(spark, texts, length=50):
    rows = collect_sorted_tuples(
        remove_repeated_passages(documents(spark, texts), length),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )
    return [(*counts, plain.words(text)) for *counts, text in rows]


def generate_random_texts(alphabet, separator):
    rng = random.Random(5)
    return {
        doc_id: separator.join(rng.choices(alphabet, k=rng.randrange(300)))
        for doc_id in range(60)
    }


@settings(max_examples=150, deadline=None)
@given(
    st.lists(SMALL_VOCABULARY, min_size=50, max_size=50),
    *[st.lists(SMALL_VOCABULARY, max_size=20)] * 2,
)
def test_window_interior_symbols_are_independent_of_context(window, prefix, suffix):
    def get_interior_symbols(tokens, offset):
        words = arrays.Words.of(
            *arrays.text_bytes(pa.array(["b c", " ".join(tokens), "a"]))
        )
        symbols = high_level_symbols(words, 50, seed=1)
        return symbols.hashes[
            (symbols.first <= 2 + offset) & (2 + offset <= symbols.last)
        ].tolist()

    assert get_interior_symbols(
        prefix + window + suffix, len(prefix)
    ) == get_interior_symbols(window, 0)


def test_passage_dedup_on_edge_cases(spark, small_buckets):
    assert run_passage_removal(
        spark, with_bad_ids(generate_edge_case_corpus())
    ) == plain.repeated_passages(generate_edge_case_corpus())


def test_passage_dedup_with_short_windows_and_two_word_vocabulary(spark):
    texts = generate_random_texts(["a", "b"], " ")
    assert run_passage_removal(spark, texts, 14) == plain.repeated_passages(texts, 14)


def test_passage_dedup_preserves_surrounding_whitespace(spark):
    deduplicated_df = remove_repeated_passages(
        documents(spark, {1: "a b c a b c", 2: "x\na  b c\ty"}), 3
    )
    assert collect_sorted_tuples(
        deduplicated_df, "text", "spans.start", "spans.end"
    ) == [("a b c a b c", [], []), ("x\n\ty", [1], [4])]


@pytest.mark.parametrize("depth", [2, 13, 100])
def test_suffixes_are_sorted_and_skewed_keys_are_split_across_buckets(
    spark, small_buckets, depth
):
    rng = random.Random(depth)
    phrases = [bytes(rng.choices(b"\0a\xff", k=rng.randrange(1, 70))) for _ in range(5)]
    texts = (
        [b"".join(rng.choices(phrases, k=90)) for _ in range(4)]
        + [b"z" * 4000] * 6
        + [b"a"]
    )

    def describe_suffixes(row, symbols):
        block_id = row["address"][0].as_py()
        offsets = np.arange(max(len(texts[block_id]) - depth + 1, 0))
        return [offsets, np.full_like(offsets, block_id), offsets]

    blocks = [
        difference_cover.block(block_id, np.frombuffer(text, np.uint8))
        for block_id, text in enumerate(texts)
    ]
    with ScratchSpace() as scratch:
        stored_blocks = scratch.table(
            spark.createDataFrame(pa.Table.from_batches(blocks))
        )
        blocked_text = difference_cover.BlockedText(
            stored_blocks, sum(map(len, texts)), bits=8
        )
        visited = difference_cover.visit_in_order(
            blocked_text,
            depth,
            describe_suffixes,
            lambda *columns: [parcels.pack(0, columns)],
            scratch,
        )
        visited = visited.toArrow()
    buckets = [
        zip(*parcels.unpack(visited.slice(row, 1))) for row in range(len(visited))
    ]
    buckets = [
        [texts[block_id][offset : offset + depth] for block_id, offset in bucket]
        for bucket in buckets
    ]
    ordered_prefixes = [
        prefix
        for bucket in sorted(buckets, key=lambda bucket: (bucket[0], bucket[-1]))
        for prefix in bucket
    ]
    assert ordered_prefixes == sorted(
        prefix for text in texts for prefix in plain.sliding_windows(text, depth)
    )
    assert max(map(len, buckets)) < 10_000


@pytest.mark.parametrize("length, choices", [(1, 1), (100, 40)])
def test_narrow_to_claims_returns_same_segments_as_rehashing(spark, length, choices):
    windows = repeats.Windows(arrays.Bytes, length)
    segments_df = repeats.documents_to_segments(
        documents(spark, generate_edge_case_corpus())
    )
    minimizer_fn = partial(compute_minimizers, length=length, choices=choices)
    assert (
        collect_sorted_tuples(windows.narrow_to_claims(segments_df, minimizer_fn, 20))
        == collect_sorted_tuples(windows.narrow(segments_df, minimizer_fn, 20))
        != []
    )


def test_byte_dedup_on_edge_cases_across_two_batches(spark, small_buckets):
    deduplicated_df = remove_repeated_bytes(
        documents(spark, with_bad_ids(generate_edge_case_corpus())),
        least_wave_bytes=16_000,
    )
    assert collect_sorted_tuples(
        deduplicated_df, *BYTE_COLUMNS
    ) == plain.repeated_bytes(generate_edge_case_corpus())


def test_segments_with_shared_substring_are_batched_together_even_if_linked_indirectly(
    spark,
):
    passages = [" ".join(generate_words(seed, 30)) for seed in range(12)]
    segments_df = repeats.documents_to_segments(
        documents(
            spark, {doc_id: f"{doc_id} {passages[doc_id % 12]}" for doc_id in range(60)}
        )
    )
    with override_conf(
        spark, {BUCKET_RECORDS_CONF_KEY: "64"}
    ), ScratchSpace() as scratch:
        batches = [
            [doc_id for (doc_id,) in collect_sorted_tuples(batch_df, "doc_id")]
            for batch_df in _split_into_batches(segments_df, 4, 100, scratch)
        ]
    assert len(batches) > 1 and sorted(sum(batches, [])) == list(range(60))
    assert sum(len({doc_id % 12 for doc_id in batch}) for batch in batches) == 12


def test_corpus_exceeding_sort_capacity_is_split_into_batches(
    spark, small_buckets, monkeypatch
):
    texts = {doc_id: " ".join(generate_words(doc_id, 8) * 2) for doc_id in range(60)}
    batch_sizes = []
    original_visit_in_order = difference_cover.visit_in_order

    def spy_visit_in_order(text, *args):
        batch_sizes.append(text.size)
        return original_visit_in_order(text, *args)

    monkeypatch.setattr(difference_cover, "MOST_BUCKETS", 4)
    monkeypatch.setattr(difference_cover, "visit_in_order", spy_visit_in_order)
    assert collect_sorted_tuples(
        remove_repeated_bytes(documents(spark, texts), 12), *BYTE_COLUMNS
    ) == plain.repeated_bytes(texts, 12)
    assert (
        max(batch_sizes)
        <= difference_cover.max_text_length(spark.range(0))
        < sum(batch_sizes)
    )


def test_byte_dedup_with_short_windows_and_two_letter_alphabet(spark):
    texts = generate_random_texts("aé", "")
    assert collect_sorted_tuples(
        remove_repeated_bytes(documents(spark, texts), 20), *BYTE_COLUMNS
    ) == plain.repeated_bytes(texts, 20)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input(spark, remove):
    assert remove(documents(spark, {})).collect() == []
