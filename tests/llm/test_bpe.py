"""Tests for byte-pair encoding, using the ``tokenizers`` package as the reference."""

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words
from tickloom.llm import arrays
from tickloom.llm.bpe import (
    Vocabulary,
    decode_documents,
    encode_documents,
    resolve_vocabulary_path,
)
from tickloom.llm.bpe_merges import MAX_SCANNED_WORD_LENGTH, Merges

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\x85",
    "\xa0",
    " ",
    "　",
    "\x1c",
    "'s",
    "'",
    ",",
    ".",
    "é",
    "́",
]
EDGE_CASE_FRAGMENTS += [
    "İ",
    "ΑΣ",
    "ﬁ",
    "12",
    "the",
    "The",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "\0",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request, vocabularies):
    path = resolve_vocabulary_path(request.param, vocabularies)
    return Vocabulary.load(path), Tokenizer.from_file(str(path))


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(max_examples=150, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_edge_case_texts_match_reference_tokenizer(both, texts):
    vocabulary, tokenizer = both
    ids = vocabulary.encode(pa.array(texts))
    assert list(zip(ids.to_pylist(), vocabulary.decode(ids).to_pylist())) == [
        reference_round_trip(tokenizer, t) for t in texts
    ]


@pytest.mark.parametrize("padding", [0, MAX_SCANNED_WORD_LENGTH])
def test_merges_apply_by_rank_then_left_to_right(padding):
    merges = Merges.of([(2, 3, 23), (1, 2, 12), (1, 1, 11), (1, 23, 123)])
    words = [[1, 2, 3], [1, 1, 1], [], [1, 2, 1, 1]]
    padded = [word + [9] * padding for word in words]
    merged = merges.apply(
        np.concatenate(padded).astype(np.int32),
        arrays.lengths_to_offsets(list(map(len, padded))),
    )
    assert arrays.list_array(*merged).to_pylist() == [
        word + [9] * padding for word in ([123], [11, 1], [], [12, 11])
    ]


def test_encodes_documents_with_long_words_nulls_and_duplicate_ids(spark, both):
    vocabulary, tokenizer = both
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 30_000,
        "".join(generate_words(0, 3000)),
        " ".join(generate_words(1, 20_000)),
    ]
    rows = [(None, "no id"), (0, None), *enumerate(texts)]
    encoded = encode_documents(documents(spark, rows), vocabulary, with_decoded=True)
    assert collect_sorted_tuples(encoded) == [
        (doc_id, *reference_round_trip(tokenizer, text)) for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        decode_documents(encoded, vocabulary)
    ) == collect_sorted_tuples(encoded, "doc_id", "decoded")
    assert encode_documents(documents(spark, {}), vocabulary).collect() == []


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(both):
    vocabulary, tokenizer = both
    decoded = vocabulary.decode(
        pa.array([[64, 99_999, None, -1, 127], None, []], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [tokenizer.decode([64, 127]), "", ""]


def test_rejects_vocabulary_with_dropout(tmp_path, vocabularies):
    config = json.loads(
        resolve_vocabulary_path("word_bpe_49k.json", vocabularies).read_text(
            encoding="utf-8"
        )
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary.load(resolve_vocabulary_path("random.json", str(tmp_path)))
