"""Tests for the named queries against brute-force results on sample tables, plus end-to-end pipeline tests."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import collect_sorted_tuples
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, apply_random_edits, generate_words, table
from tickloom.llm import chat, fingerprints, queries
from tickloom.llm.bpe import resolve_vocabulary_path
from tickloom.llm.corpus import read_corpus

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def read_by_id(path, *columns):
    return dict(
        sorted(zip(*pq.read_table(path, columns=list(columns)).to_pydict().values()))
    )


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(folder):
    return read_by_id(f"{folder}/documents.parquet", "doc_id", "text")


@pytest.fixture(scope="module")
def tokenizer(vocabularies):
    return Tokenizer.from_file(
        str(resolve_vocabulary_path(queries.VOCABULARY_NAME, vocabularies))
    )


def test_near_duplicate_groups(spark, folder, texts):
    assert collect_sorted_tuples(
        queries.near_duplicate_groups(spark, folder)
    ) == plain.find_components(texts)


def test_repeated_passages(spark, folder, texts):
    expected = [
        (*counts, plain.sha256(" ".join(retained_words)))
        for *counts, retained_words in plain.repeated_passages(texts)
    ]
    assert collect_sorted_tuples(queries.repeated_passages(spark, folder)) == expected


def test_repeated_bytes(spark, folder, texts):
    expected = [
        (*counts, plain.sha256(retained_bytes))
        for *counts, retained_bytes in plain.repeated_bytes(texts)
    ]
    assert collect_sorted_tuples(queries.repeated_bytes(spark, folder)) == expected


def test_document_secrets(spark, folder, texts):
    def build_expected_row(doc_id, spans):
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc_id,
            *(serialized_spans.count(kind) for kind in ("assign", "access", "hex")),
            plain.sha256(serialized_spans),
            serialized_spans,
        )

    actual = collect_sorted_tuples(queries.document_secrets(spark, folder))
    assert actual == [
        build_expected_row(doc_id, plain.secrets(text))
        for doc_id, text in texts.items()
    ]


def test_token_round_trip(spark, folder, texts, tokenizer):
    def build_expected_row(doc_id, token_ids):
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        return (
            doc_id,
            len(token_ids),
            plain.sha256(" ".join(map(str, token_ids))),
            plain.sha256(decoded),
        )

    actual = collect_sorted_tuples(queries.token_round_trip(spark, folder))
    assert actual == [
        build_expected_row(doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in texts.items()
    ]


def test_archive_round_trip(spark, folder):
    payloads = [
        (page_id, html.encode())
        for page_id, html in read_by_id(
            f"{folder}/pages.parquet", "page_id", "html"
        ).items()
    ]
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest(), "response", None)
        for page_id, payload in payloads
    ]
    assert collect_sorted_tuples(queries.archive_round_trip(spark, folder)) == expected


def test_source_mix(spark, folder, texts):
    mix_pdf = (
        queries.source_mix(spark, folder).toArrow().to_pandas().sort_values("doc_id")
    )
    assert mix_pdf["size"].tolist() == [
        len(plain.words(text)) for text in texts.values()
    ]
    sources_pdf = mix_pdf.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert sources_pdf["target"].sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert all(
        abs(sources_pdf["taken"] - sources_pdf["target"]) <= sources_pdf["size"]
    ) and all(mix_pdf["taken"] <= 2 * mix_pdf["size"])


def test_quality_filter_agrees_with_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labeled_rows = (
        queries.document_quality(spark, data_dir)
        .join(read_corpus(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in labeled_rows
    )
    assert all(row.kept != row.base_failed for row in labeled_rows if row.quality)
    low_quality_kept = [row.kept for row in labeled_rows if not row.quality]
    assert sum(low_quality_kept) < len(low_quality_kept) / 2


def test_native_operator_plans_have_no_python_udfs(spark, folder, capsys):
    docs_df = read_corpus(spark, folder)
    chat.format_conversations(read_corpus(spark, folder, "conversations")).explain()
    fingerprints.merge_fingerprints(
        fingerprints.with_fingerprint(docs_df), ["source"]
    ).explain()
    queries.document_secrets(spark, folder).explain()
    queries.source_mix(spark, folder).explain()
    assert not re.search(
        "Python|Pandas|Arrow|SinglePartition|Cartesian|NestedLoop",
        capsys.readouterr().out,
    )


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer):
    base_words = generate_words(1, 200)
    long_text = " ".join(generate_words(2, 30_000))
    # Dummy password for testing only.
    text_with_secret = " ".join(generate_words(3, 60)) + " password=made-up-value"
    texts = [
        " ".join(base_words),
        text_with_secret,
        " ".join(base_words),
        " ".join(apply_random_edits(base_words, 0, 1)),
        "la " * 99,
        *EDGE_CASE_TEXTS,
    ]
    rows = [(doc_id, text, None, "a", None) for doc_id, text in enumerate(texts)]
    rows += [rows[0], (None, " ".join(generate_words(4, 60)), "en", "a", 0)]
    rows += [(90, long_text, None, None, 1), (91, long_text, None, None, 1)]
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    encoded_rows = collect_sorted_tuples(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "token_ids"
    )
    expected_texts = {
        0: texts[0],
        1: text_with_secret.replace("password=made-up-value", "[SECRET]"),
        90: long_text,
    }
    assert [doc_id for doc_id, _ in encoded_rows] in (
        [0, 0, 1, 1, 90],
        [0, 0, 1, 1, 90, 90],
    )
    assert all(
        token_ids
        == tokenizer.encode(expected_texts[doc_id], add_special_tokens=False).ids
        for doc_id, token_ids in encoded_rows
    )


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    docs_df = table(spark, [], DOCUMENTS_SCHEMA)
    *filtered_dfs, encoded_df = (
        stage(spark, docs_df, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        all(df.dtypes == docs_df.dtypes and df.isEmpty() for df in filtered_dfs)
        and encoded_df.isEmpty()
    )


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name, condition):
        def apply_filter(spark, docs_df, data_dir):
            started_stages.append(name)
            return docs_df.where(condition)

        return name, apply_filter

    def run_pipeline(*stages):
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return collect_sorted_tuples(
            corpus_pipeline.run_with_checkpoints(
                spark, str(tmp_path), f"{tmp_path}/output"
            )
        )

    spark.range(10).toDF("doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    even_stage = make_stage("even", "doc_id % 2 = 0")
    small_stage = make_stage("small", "doc_id < 5")
    with pytest.raises(Exception, match="made-up crash"):
        run_pipeline(
            even_stage,
            make_stage("small", "assert_true(doc_id < 8, 'made-up crash') IS NULL"),
        )
    assert run_pipeline(even_stage, small_stage) == [(0,), (2,), (4,)]
    assert run_pipeline(even_stage, small_stage, make_stage("none", "false")) == []
    assert started_stages == ["even", "small", "small", "none"]
