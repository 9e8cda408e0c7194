"""Tests for bit-packed records and the distributed duplicate detection built on them."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_tuples
from tests.llm.corpora import documents
from tickloom.llm import arrays, census, parcels
from tickloom.llm.scratch import ScratchSpace
from tickloom.session import override_conf
from tickloom.storage import StoragePath, get_shared_dir

LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(-2, 300)
RECORDS = st.lists(
    st.tuples(st.integers(-1, 3), LONGS, LONGS, LONGS), min_size=1, max_size=20
)


def columns(records):
    return list(np.array(records, np.int64).T)


@settings(deadline=None)
@given(st.lists(RECORDS, min_size=1, max_size=3))
def test_pack_round_trips_records_by_address(batches):
    packed = pa.Table.from_batches(
        [parcels.pack(columns(batch)[0], columns(batch)) for batch in batches]
    )
    for address in set(packed["address"].to_pylist()):
        unpacked = parcels.unpack(
            packed.filter(packed["address"].to_numpy() == address)
        )
        assert Counter(zip(*unpacked)) == Counter(
            row for batch in batches for row in batch if row[0] == address
        )


def test_pack_uses_minimum_bit_width_per_field():
    fields = [np.arange(512), np.arange(512) % 3, 10**12 + np.arange(512) % 32]
    packed = pa.table(parcels.pack(0, [*fields, 7]))
    assert len(packed["records"][0].as_py()) == 512 * (9 + 2 + 5) // 8
    assert np.array_equal(parcels.unpack(packed), [*fields, np.full(512, 7)])


def test_pack_supports_any_bit_width_and_offset():
    for bit_offset in range(64):
        fields = [
            np.array([2**width - 1, 0, 2**width // 3])
            for width in (bit_offset, *range(64))
        ]
        fields.insert(1, np.array([-(2**63), 2**63 - 1, -1]))
        batches = [
            parcels.pack(0, [field[:0] for field in fields]),
            parcels.pack(np.array([2, 1, 0]), fields),
        ]
        assert np.array_equal(
            parcels.unpack(pa.Table.from_batches(batches)),
            [field[::-1] for field in fields],
        )


@settings(deadline=None)
@given(RECORDS)
def test_sort_order_and_dense_ranks_are_lexicographic(records):
    assert arrays.sort_order(*columns(records)).tolist() == sorted(
        range(len(records)), key=records.__getitem__
    )
    ranks = arrays.dense_ranks(*columns(records))
    assert ranks.tolist() == [sorted(set(records)).index(record) for record in records]


def test_hot_key_forwards_only_representative_records():
    keys = np.array([7] * 1000 + [8])
    doc_ids = np.arange(1001)[::-1]
    is_selected, is_representative = census.select_duplicate_keys(keys)
    assert (is_selected.sum(), sorted(keys[is_representative])) == (1000, [7, 7, 8])
    is_selected, is_representative = census.select_seen_in_earlier_document(
        keys, np.zeros_like(keys), doc_ids
    )
    assert (is_selected.sum(), sorted(doc_ids[is_representative])) == (999, [0, 1])


def extract_word_records(batch):
    words = arrays.Words.of(*arrays.text_bytes(batch["text"]))
    doc_ids = batch["doc_id"].to_numpy()[arrays.segment_ids(words.bounds)]
    return [
        words.hashes(),
        words.hashes(1),
        doc_ids,
        arrays.concat_ranges(0, np.diff(words.bounds)),
    ]


@pytest.fixture
def many_senders(spark):
    """Put each document in its own Arrow batch and limit each shuffle stage to a fan-out of eight."""
    conf = {
        census.BUCKET_RECORDS_CONF_KEY: "256",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    }
    with override_conf(spark, conf):
        yield


@pytest.mark.parametrize("bucket_cnt", [8, 9, 100])
def test_multi_stage_shuffle_matches_brute_force_selection(
    spark, many_senders, bucket_cnt
):
    texts = {
        doc_id: f"hot own{doc_id} pair{doc_id // 2} twice{doc_id} twice{doc_id} class{doc_id % 7}"
        for doc_id in range(60)
    } | {60: None}
    occurrences = [
        (word, doc_id, pos)
        for doc_id, text in texts.items()
        for pos, word in enumerate((text or "").split())
    ]
    counts = Counter(word for word, *_ in occurrences)
    first_doc_ids = {word: doc_id for word, doc_id, _ in reversed(occurrences)}

    def collect_selected(selector):
        records = census.select(
            documents(spark, texts),
            extract_word_records,
            ["check", "doc", "at"],
            selector,
            256 * bucket_cnt,
        )
        return collect_sorted_tuples(records, "doc", "at")

    assert collect_selected(census.select_duplicate_keys) == [
        (doc_id, pos) for word, doc_id, pos in occurrences if counts[word] > 1
    ]
    assert collect_selected(census.select_seen_in_earlier_document) == [
        (doc_id, pos)
        for word, doc_id, pos in occurrences
        if doc_id > first_doc_ids[word]
    ]


def test_multi_stage_shuffle_reduces_hot_key_skew(spark, many_senders):
    docs = documents(spark, dict.fromkeys(range(500), "hot"))

    def count_representatives(bucket_cnt):
        partitioned = census.partition_records(
            docs, extract_word_records, census.select_duplicate_keys, 256 * bucket_cnt
        )
        return (
            partitioned.filter("address >= 0").selectExpr("sum(record_cnt)").first()[0]
        )

    assert count_representatives(8) == 500
    assert count_representatives(64) <= 2 * 8


def test_scratch_tables_are_deleted_on_context_exit(spark):
    shared_dir = StoragePath(spark, get_shared_dir(spark))
    initial_names = shared_dir.names("scratch-")
    with ScratchSpace() as scratch:
        assert scratch.table(spark.range(3)).count() == 3
        assert len(shared_dir.names("scratch-")) == len(initial_names) + 1
    assert shared_dir.names("scratch-") == initial_names
