"""Tests that compare bottom-k sketch estimates with results from exact shingle sets."""

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import collect_sorted_tuples
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words, table
from tickloom.llm.fingerprints import (
    BottomK,
    fingerprint_to_hex,
    merge_fingerprints,
    with_fingerprint,
)


def estimate_similarity(spark, pairs, sketch=BottomK()):
    pairs_df = table(
        spark,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "id long, a string, b string",
    )
    a, b = col("a"), col("b")
    fingerprints_df = pairs_df.select(
        "id", sketch.of(a).alias("a"), sketch.of(b).alias("b")
    )
    estimates_df = fingerprints_df.select(
        "id",
        sketch.resemblance(a, b),
        sketch.containment(a, b),
        sketch.distinct_shingles(a),
    )
    return [row[1:] for row in sorted(estimates_df.collect())]


def exact_similarity(text_a, text_b):
    a = plain.shingles(text_a)
    b = plain.shingles(text_b)
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_estimates_are_exact_for_short_and_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(0, 120)),
        " ".join(generate_words(0, 150)[50:]),
        "la " * 500,
        "one one",
    ]
    pairs = [(text_a, text_b) for text_a in texts for text_b in texts]
    assert estimate_similarity(spark, pairs) == [
        exact_similarity(*pair) for pair in pairs
    ]


def test_estimates_are_within_tolerance_for_long_texts(spark):
    tokens = generate_words(1, 60_000)
    pairs = [
        (" ".join(tokens[:end]), " ".join(tokens[start:]))
        for start, end in ((0, 30_000), (20_000, 40_000))
    ]
    for (*scores, shingle_count), pair in zip(
        estimate_similarity(spark, pairs, BottomK(1024)), pairs
    ):
        assert scores == pytest.approx(exact_similarity(*pair)[:2], abs=0.06)
        assert shingle_count == pytest.approx(exact_similarity(*pair)[2], rel=0.1)


def test_containment_is_null_when_text_has_no_sampled_shingles(spark):
    assert (
        estimate_similarity(
            spark,
            [("just five words in here", " ".join(generate_words(2, 50_000)))],
            BottomK(2),
        )[0][1]
        is None
    )


def test_merged_fingerprints_of_overlapping_chunks_match_full_text(spark):
    tokens = generate_words(3, 3000)
    sketch = BottomK()
    chunks = [
        (None, " ".join(tokens[start : start + 104])) for start in range(0, 3000, 100)
    ]
    fingerprints_df = with_fingerprint(
        documents(spark, [*chunks, *chunks, (1, " ".join(tokens)), (2, None)])
    )
    merged_row, full_text_row, null_text_row = collect_sorted_tuples(
        merge_fingerprints(fingerprints_df, ["doc_id"])
    )
    assert merged_row[1:] == full_text_row[1:] and null_text_row == (2, [], 0)
    half_fingerprints = (
        sketch.of(lit(" ".join(half))) for half in (tokens[:1504], tokens[1500:])
    )
    assert (
        spark.range(1).select(sketch.merge(*half_fingerprints)).first()[0]
        == full_text_row[1]
    )


def test_with_fingerprint_preserves_rows_and_overwrites_existing_column(spark):
    docs = documents(spark, [(None, "a b"), (1, "a\nb"), (1, "a\nb")]).withColumn(
        "fingerprint", lit("old")
    )
    fingerprints_df = with_fingerprint(docs)
    assert fingerprints_df.columns == docs.columns
    hex_rows = collect_sorted_tuples(
        fingerprints_df.select(fingerprint_to_hex("fingerprint").alias("digits"))
    )
    assert hex_rows == [hex_rows[0]] * 3 and len(hex_rows[0][0]) == 16
    assert with_fingerprint(documents(spark, {})).collect() == []
