"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage takes a Spark session, the previous stage's output, and the data directory. When run as a script,
``corpus_pipeline.py DATA_DIR OUTPUT`` checkpoints every stage and resumes after the last completed one.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tickloom.llm import bpe, jaccard, mixing, quality, secret_scan
from tickloom.llm.corpus import read_corpus
from tickloom.llm.queries import SOURCE_WEIGHT_CYCLE, VOCABULARY_NAME
from tickloom.llm.scratch import read_or_materialize
from tickloom.session import build_session
from tickloom.storage import new_run_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null or empty text) or come from a rejected source."""
    return quality.filter_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per cluster. Documents with no words are all kept."""
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No documents are dropped, and null text stays null."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to approximate the target source weights.

    Each document is emitted at most twice, with its original id. Documents with no words are dropped.
    """
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids``, ``decoded`` and ``n_tokens`` per row, duplicates included. Null text encodes as empty."""
    vocabulary = bpe.Vocabulary.load(bpe.resolve_vocabulary_path(VOCABULARY_NAME))
    encoded = bpe.encode_documents(docs, vocabulary, with_decoded=True)
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet in the shared directory.

    Rows with a null id are dropped, and duplicate ids keep the row whose text sorts last. Extra
    columns pass through every stage except the last. Empty input produces empty output.
    """
    return run_with_checkpoints(spark, sf_dir, new_run_dir(spark, "corpus"))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage to ``output/<stage name>`` and skip completed stages.

    Checkpoints are reused regardless of the input, so use a separate ``output`` for each dataset.
    """
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = read_or_materialize(
            spark, output, name, partial(stage, spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact, mix and encode a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a shared folder for the table of each stage")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    run_with_checkpoints(spark, args.data_dir, args.output)
    for name, _ in STAGES:
        print(f"{name}: {spark.read.parquet(f'{args.output}/{name}').count()} rows")


if __name__ == "__main__":
    main()
