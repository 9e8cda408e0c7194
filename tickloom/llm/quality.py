"""Rule-based quality filtering for documents and their hosts.

When most of a host's pages fail, its remaining pages are also suspect. Raw failure rates are unreliable for
small hosts, so each rate is shrunk towards a beta prior fitted to the rates of all hosts (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_replace,
    try_parse_url,
)

from tickloom.functions.columns import extend, aliased_columns, project
from tickloom.llm import arrays
from tickloom.llm.corpus import join_by_id, deduplicate_by_id
from tickloom.llm.scratch import materialize
from tickloom.operators.joins import fits_broadcast, join_skewed

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
# Bounds on the prior strength, as a pseudo-count of documents, regardless of the variance between hosts.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents (word counts and integer percentages) and for hosts.

    A host is rejected if its smoothed failure rate is above ``max_host_failure_rate`` and also more than
    ``host_deviations`` posterior standard deviations above the mean host failure rate.
    """

    min_words: int = 50
    max_repeat_word_pct: int = 50
    max_symbols_per_100_words: int = 25
    max_dup_line_pct: int = 50
    max_host_failure_rate: float = 0.5
    host_deviations: float = 2.0

    def failures(self) -> dict[str, str]:
        """Return the SQL failure condition of each document rule, keyed by rule name."""
        return {
            "too_short": f"n_words < {self.min_words}",
            "repeated_words": f"100 * n_repeat_words > {self.max_repeat_word_pct} * n_words",
            "symbols": f"100 * n_symbols > {self.max_symbols_per_100_words} * n_words",
            "repeated_lines": f"100 * n_dup_lines > {self.max_dup_line_pct} * n_lines",
        }


def extract_domain(url: Column | str) -> Column:
    """Return a URL's lowercase host name without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def evaluate_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``host``, the ``METRIC_COLUMNS``, ``failed_rules`` and the filter results for each row.

    ``kept`` is true if no rule failed and the host is not rejected. Pass ``extract_domain("url")`` as ``host`` for
    web pages. Null text counts as zero words. A null host has a null ``host_failure_rate`` and is never
    rejected. Duplicate rows and null ids are evaluated and counted like any other row. Texts are not
    truncated, other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        col("doc_id").cast("long"), coalesce(host).cast("string").alias("host"), "text"
    )
    schema = "doc_id long, host string, " + ", ".join(
        f"{name} long" for name in METRIC_COLUMNS
    )
    failure_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in rules.failures().items()
    )
    metrics = materialize(
        texts.mapInArrow(_compute_metrics, schema), "quality-measures"
    )
    metrics = extend(metrics, failed_rules=f"array_compact(array({failure_exprs}))")
    hosts = materialize(
        evaluate_hosts(metrics, rules).select(
            "host", "host_failure_rate", "host_rejected"
        ),
        "quality-hosts",
    )
    evaluated = join_skewed(metrics, hosts, ["host"], "left", fits_broadcast(hosts))
    evaluated = project(
        evaluated,
        *metrics.columns,
        "host_failure_rate",
        host_rejected="coalesce(host_rejected, false)",
    )
    return extend(evaluated, kept="size(failed_rules) = 0 AND NOT host_rejected")


def filter_documents(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply ``deduplicate_by_id`` and return the rows that pass ``evaluate_documents``, with all their columns."""
    docs = deduplicate_by_id(docs)
    rejected_ids = (
        evaluate_documents(docs, host, rules).filter("NOT kept").select("doc_id")
    )
    return join_by_id(docs, materialize(rejected_ids, "quality-rejects"), "left_anti")


def evaluate_hosts(
    evaluated_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``failed_rules`` by ``host`` into document counts, a smoothed failure rate and a rejection flag."""
    hosts = evaluated_docs.filter("host IS NOT NULL").groupBy("host")
    hosts = hosts.agg(
        *aliased_columns(
            doc_cnt="count(*)", failed_cnt="count_if(size(failed_rules) > 0)"
        )
    )
    mean, strength = _fit_beta_prior(hosts)
    smoothed = extend(
        hosts,
        host_failure_rate=f"(failed_cnt + {mean * strength}D) / (doc_cnt + {strength}D)",
    )
    stddev = f"sqrt(host_failure_rate * (1 - host_failure_rate) / (doc_cnt + {strength}D + 1))"
    threshold = f"greatest({rules.max_host_failure_rate}D, {mean}D + {rules.host_deviations}D * {stddev})"
    return extend(smoothed, host_rejected=f"host_failure_rate > {threshold}")


def _fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate the mean and alpha + beta by the method of moments, weighting hosts equally so none dominates."""
    rate = "failed_cnt / doc_cnt"
    mean, variance, sampling_noise = hosts.selectExpr(
        f"avg({rate})", f"var_samp({rate})", "avg(1 / doc_cnt)"
    ).first()
    if not variance or sampling_noise == 1:
        return mean or 0.0, _STRONGEST_PRIOR
    # ``sampling_noise`` is the normalized variance expected even if all hosts had the same true failure rate.
    overdispersion = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, max(
        _WEAKEST_PRIOR, 1 / max(overdispersion, 1 / (_STRONGEST_PRIOR + 1)) - 1
    )


def _compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))
    for batch in arrays.split_batches(batches):
        data, bounds = arrays.text_bytes(batch["text"])
        words = arrays.Words.of(data, bounds)
        is_continuation_byte = (data & 0xC0) == 0x80
        metrics = (
            np.diff(words.bounds),
            np.diff(bounds)
            - arrays.count_per_segment(
                arrays.is_space(data) | is_continuation_byte, bounds
            ),
            arrays.count_per_segment(is_symbol[data], bounds),
            *_count_lines(words, bounds),
            _count_repeat_words(words),
        )
        yield pa.record_batch(
            [batch["doc_id"], batch["host"], *metrics],
            ["doc_id", "host", *METRIC_COLUMNS],
        )


def _count_lines(
    words: arrays.Words, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    starts, ends = arrays.find_true_runs(words.data != ord("\n"), bounds)
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_word], ends[has_word]
    line_bounds = np.searchsorted(starts, bounds)
    codes = arrays.dictionary_encode_slices(words.data, starts, ends).indices.to_numpy()
    sorted_line_ids = np.sort(
        arrays.dense_ranks(arrays.segment_ids(line_bounds), codes)
    )
    return np.diff(line_bounds), arrays.count_per_segment(
        ~arrays.changes(sorted_line_ids), line_bounds
    )


def _count_repeat_words(words: arrays.Words) -> np.ndarray:
    """Count each text's words that are covered by an n-gram occurring more than once in that text."""
    codes = words.codes()
    starts = np.flatnonzero(arrays.window_fits(words.bounds, _REPEAT_WINDOW))
    ngram_columns = (codes[starts + offset] for offset in range(_REPEAT_WINDOW))
    ngram_ids = arrays.dense_ranks(
        arrays.segment_ids(words.bounds)[starts], *ngram_columns
    )
    repeated = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return arrays.count_per_segment(
        arrays.coverage_mask(repeated, repeated + _REPEAT_WINDOW, len(codes)),
        words.bounds,
    )
