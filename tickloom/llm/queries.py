"""Named queries that run the corpus operators on a data directory, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    concat,
    format_string,
    isnull,
    length,
    lit,
    raise_error,
    sha2,
    size,
    transform,
    when,
)

from tickloom.functions.columns import aliased_columns, project
from tickloom.llm import (
    bpe,
    chat,
    jaccard,
    mixing,
    quality,
    recompression,
    secret_scan,
    suffix_dedup,
    warc,
)
from tickloom.llm.corpus import read_corpus, words
from tickloom.storage import new_run_dir

SOURCE_WEIGHT_CYCLE = (3, 1, 2)
VOCABULARY_NAME = "word_bpe_49k.json"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter results, using its source as the host.

    ``base_failed`` flags documents that are too short or mostly repeated words. ``kept`` also accounts for
    the other rules and for host rejection.
    """
    evaluated = quality.evaluate_documents(read_corpus(spark, data_dir))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = "arrays_overlap(failed_rules, array('too_short', 'repeated_words')) AS base_failed"
    failed_rules = "array_join(failed_rules, ',') AS failed_rules"
    return project(
        evaluated,
        "doc_id",
        *metric_cols,
        base_failed,
        "kept",
        failed_rules,
        "host_failure_rate",
        "host_rejected",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component at a Jaccard threshold of 0.8."""
    return jaccard.near_duplicate_components(read_corpus(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents; return per-document counts and a digest of the remaining words."""
    deduplicated = recompression.remove_repeated_passages(read_corpus(spark, data_dir))
    digest = sha2(array_join(words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier; return per-document counts and a digest of the remaining bytes."""
    deduplicated = suffix_dedup.remove_repeated_bytes(read_corpus(spark, data_dir))
    return project(
        deduplicated,
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans="bigint(size(spans))",
        kept_sha256="sha2(kept, 256)",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts and digest for the base rules, and all ``spans`` as ``kind:start:end``."""
    docs = read_corpus(spark, data_dir)
    span = "struct(start, rule, concat_ws(':', kind, start, end) AS label)"
    secrets = (
        secret_scan.find_secrets(docs)
        .groupBy("doc_id")
        .agg(*aliased_columns(found=f"sort_array(collect_list({span}))"))
    )
    doc_secrets = project(
        docs.select("doc_id").join(secrets, "doc_id", "left"),
        "doc_id",
        found="coalesce(found, array())",
    )
    counts = {
        f"n_{rule.kind}": f"bigint(size(filter(found, span -> span.rule = {rule_idx})))"
        for rule_idx, rule in enumerate(secret_scan.BASE_RULES)
    }
    base_labels = (
        f"array_join(filter(found, span -> span.rule < {len(counts)}).label, ',')"
    )
    return project(
        doc_secrets,
        "doc_id",
        **counts,
        base_sha256=f"sha2({base_labels}, 256)",
        spans="array_join(found.label, ',')",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words ``taken`` per document, with source weights cycling 3, 1, 2 and a budget of 150% of all words."""
    docs = read_corpus(spark, data_dir)
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(bpe.resolve_vocabulary_path(VOCABULARY_NAME))
    return project(
        bpe.encode_documents(
            read_corpus(spark, data_dir), vocabulary, with_decoded=True
        ),
        "doc_id",
        n_tokens="bigint(size(token_ids))",
        ids_sha256="sha2(array_join(CAST(token_ids AS array<string>), ' '), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read the records back. A corrupt record fails the query."""
    archive_dir = new_run_dir(spark, "archives")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    corruption_error = raise_error(
        format_string("%s at byte %d of %s", "fault", "offset", "file")
    )
    return warc.read_archives(spark, archive_dir).select(
        when(isnull("fault"), warc.extract_page_id("record_id"))
        .otherwise(corruption_error)
        .alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then return counts and digests of the turns and loss text parsed from the output."""
    formatted = chat.format_conversations(turns)
    parsed = formatted.withColumns(
        {"turns": chat.parse_turns("formatted"), "loss": chat.loss_text("segments")}
    )

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(transform("turns", serialize_turn), ""), 256).alias(
            "turns_sha256"
        ),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "valid",
        "valid_turns",
    )
