"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Merges are applied by ``bpe_merges``. The ``tokenizers`` package is used only for normalization and
pre-tokenization, because a vocabulary's behavior depends on its Unicode tables. Tasks encode each distinct
word once per batch of a few megabytes of text, and no shuffle is needed.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tickloom.llm import arrays
from tickloom.llm.bpe_merges import Merges

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_BATCH_BYTES = 3 << 20
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Encoding word by word is only correct if the pre-tokenizer splits this text identically with and without chunking.
_PROBE_TEXT = "It's 12 34  Ünd\nz,. , xx.y abcdefghijklmnopqrstuvwxyz."
_PLAIN_WORD = re.compile(rb" [a-z]+")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return a vocabulary's path in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary with an optional end-of-word suffix.

    ``symbols`` holds the token id of each character within a word (row 0) and at its end (row 1), or -1 if missing.
    ``spellings`` holds the decoded bytes of each token id, and ``separator`` joins decoded tokens.
    """

    normalizer: normalizers.Normalizer | None
    splitter: pre_tokenizers.PreTokenizer
    added: dict[str, int]
    symbols: np.ndarray
    merges: Merges
    spellings: pa.Array
    separator: bytes

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Read a ``tokenizer.json``, ignoring truncation and padding. Unsupported options raise ValueError."""
        raw_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(raw_json)
        tokenizer = Tokenizer.from_str(raw_json)
        _check_supported(config)
        ids = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        alphabet = _byte_alphabet()
        symbols = [
            [ids.get(chr(code) + end, -1) for code in range(max(alphabet) + 1)]
            for end in ("", suffix)
        ]
        as_bytes = config["decoder"] is not None
        token_bytes = {
            token_id: (
                token.translate(alphabet).encode("latin-1")
                if as_bytes and token not in added
                else token.encode()
            )
            for token, token_id in (ids | added).items()
        }
        vocabulary = cls(
            tokenizer.normalizer,
            tokenizer.pre_tokenizer,
            added,
            np.array(symbols, np.int32),
            Merges.of(
                [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
            ),
            pa.array(
                [token_bytes.get(token_id) for token_id in range(max(token_bytes) + 1)],
                pa.binary(),
            ),
            b"" if as_bytes else b" ",
        )
        if (
            vocabulary._split(
                _split_into_chunks(pa.array([_PROBE_TEXT]))[0].to_pylist()
            )[0]
            != vocabulary._split([_PROBE_TEXT.encode()])[0]
        ):
            raise ValueError(
                "the vocabulary must keep runs of letters whole, and end them at a space, comma or stop"
            )
        return vocabulary

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        chunks, text_offsets = _split_into_chunks(texts)
        chunk_dict = chunks.dictionary_encode()
        words, chunk_offsets, added_ids = self._split(
            chunk_dict.dictionary.to_numpy(zero_copy_only=False)
        )
        ids, word_offsets = self.merges.apply(*self._spell(words, added_ids))
        encoded, offsets = arrays.list_values(
            arrays.list_array(ids, word_offsets[chunk_offsets]).take(chunk_dict.indices)
        )
        return arrays.list_array(encoded, offsets[text_offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids, offsets = arrays.list_values(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        tokens = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        num_skipped = np.searchsorted(
            np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False)), offsets
        )
        joined = pc.binary_join(
            arrays.list_array(tokens.drop_null(), offsets - num_skipped), self.separator
        )
        return pa.array(
            [
                text.decode(errors="replace")
                for text in joined.to_numpy(zero_copy_only=False)
            ],
            pa.string(),
        )

    def _split(
        self, chunks: list[bytes]
    ) -> tuple[list[str], list[int], dict[int, int]]:
        """Pre-tokenize chunks, returning the words, each chunk's word offset, and added token ids by word index."""
        split_on_added = re.compile(
            f"({'|'.join(map(re.escape, sorted(self.added, key=len)[::-1])) or '(?!)'})"
        ).split
        normalize = self.normalizer.normalize_str if self.normalizer else str
        split = self.splitter.pre_tokenize_str
        words, offsets, added_ids = [], [0], {}
        # Fast path: most chunks are a single lowercase ASCII word, so only the leading space needs mapping.
        is_plain = _PLAIN_WORD.fullmatch
        space_prefix = split(normalize(" a"))[0][0].removesuffix("a")
        for chunk in chunks:
            if is_plain(chunk):
                words.append(space_prefix + chunk[1:].decode())
            else:
                for part in split_on_added(chunk.decode(errors="replace")):
                    if part in self.added:
                        added_ids[len(words)] = self.added[part]
                        words.append("?")
                    else:
                        words += [word for word, _ in split(normalize(part))]
            offsets.append(len(words))
        return words, offsets, added_ids

    def _spell(
        self, words: list[str], added_ids: dict[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-character ids to merge and their word offsets. Characters without an id are skipped."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = arrays.lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        ids = self.symbols[0, code_points]
        ids[offsets[1:] - 1] = self.symbols[1, code_points[offsets[1:] - 1]]
        ids[offsets[list(added_ids)]] = list(added_ids.values())
        return ids[ids >= 0], offsets - np.searchsorted(
            np.flatnonzero(ids < 0), offsets
        )


def encode_documents(
    docs_df: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document in full, returning ``doc_id``, ``token_ids`` and optionally the ``decoded`` text.

    Special tokens are never inserted, but those already in a text are encoded. Null and empty texts yield empty
    lists. Rows are independent, so duplicates, null ids and empty inputs pass through. Other columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, _BATCH_BYTES):
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": vocabulary.encode(batch["text"]),
            }
            if with_decoded:
                columns["decoded"] = vocabulary.decode(columns["token_ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return docs_df.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``text``. Null lists yield empty text; unknown ids are skipped."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": vocabulary.decode(batch["token_ids"]),
                }
            )

    return encoded_df.select(col("doc_id").cast("long"), "token_ids").mapInArrow(
        decode_batches, "doc_id long, text string"
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe word boundaries (space, comma or period). Return the chunks and each text's chunk offset."""
    data, offsets = arrays.text_bytes(texts)
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    follows_word = ~arrays.is_space(data[spaces - 1]) & ~np.isin(
        data[spaces - 2], _MULTIBYTE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[spaces[follows_word]] = True
    is_boundary[1:-1] |= ((data[1:] == ord(",")) | (data[1:] == ord("."))) & (
        data[:-1] - np.uint8(ord("a")) < 26
    )
    chunk_offsets = np.flatnonzero(is_boundary)
    return arrays.binary_array(data, chunk_offsets), np.searchsorted(
        chunk_offsets, offsets
    )


def _byte_alphabet() -> dict[int, int]:
    """Map each code point of the byte-level BPE alphabet to the byte it represents."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    tokens = config["added_tokens"]
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        model.get("type") != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
    ):
        raise ValueError("only byte-level BPE without a prefix space is supported")
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[name] for token in tokens)
    ]
    unsupported += [
        f"added token {token['content']!r}"
        for token in tokens
        if re.search("[ ,.]", token["content"])
    ]
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"decoder {config['decoder']['type']}")
    if unsupported:
        raise ValueError(f"unsupported vocabulary options: {', '.join(unsupported)}")
