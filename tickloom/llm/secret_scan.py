"""Detect and redact credentials using built-in Spark expressions.

Each rule's regular expression runs only on the candidate documents returned by the trigram index. Rules
with no required trigrams fall back to a full scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    arrays_zip,
    col,
    flatten,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from tickloom.functions.columns import extend, aliased_columns, project
from tickloom.llm import trigrams
from tickloom.llm.corpus import join_by_id, let, deduplicate_by_id
from tickloom.llm.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags matches of ``pattern`` whose capture ``group`` has at least ``min_length`` characters.

    Matches are leftmost and non-overlapping. The pattern uses Spark's regex dialect and must not match an
    empty string.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Password and key assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus credentials with well-known, documented formats.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]+-----)?",
    ),
    SecretRule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*",
    ),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/=-]{32,}"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Scan each full text and return one row per secret: ``doc_id``, ``kind``, ``rule`` (index in ``rules``) and span.

    ``start`` and ``end`` are zero-based code point offsets, and ``byte_start`` and ``byte_end`` are UTF-8 byte
    offsets; ends are exclusive. Spans from different rules may overlap. ``index`` is a precomputed
    ``trigrams.build_inverted_index(docs)``; if omitted, the posting lists the rules need are built first.

    Null and empty texts produce no matches. Documents are deduplicated with ``deduplicate_by_id``, other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    queries = {
        rule_id: trigrams.build_trigram_query(rule.pattern)
        for rule_id, rule in enumerate(rules)
    }
    indexed = {
        rule_id: query
        for rule_id, query in queries.items()
        if query != trigrams.MATCH_ALL
    }
    match_dfs = []
    if indexed:
        if index is None:
            index = trigrams.build_inverted_index(
                texts, trigrams.collect_trigrams(indexed.values())
            )
        flags = trigrams.find_candidates(
            index, {f"rule_{rule_id}": query for rule_id, query in indexed.items()}
        )
        candidates = join_by_id(texts, materialize(flags, "secret-candidates"))
        match_dfs.append(
            _find_matches(
                candidates,
                rules,
                {rule_id: col(f"rule_{rule_id}") for rule_id in indexed},
            )
        )
    if unindexed := sorted(queries.keys() - indexed.keys()):
        match_dfs.append(
            _find_matches(texts, rules, dict.fromkeys(unindexed, lit(True)))
        )
    running_window = (
        "OVER (PARTITION BY doc_id, rule ORDER BY place ROWS UNBOUNDED PRECEDING)"
    )
    with_offsets = extend(
        reduce(DataFrame.union, match_dfs),
        end=f"sum(gap_chars + chars) {running_window}",
        byte_end=f"sum(gap_bytes + bytes) {running_window}",
    )
    span_exprs = {
        "start": "end - chars",
        "end": "end",
        "byte_start": "byte_end - bytes",
        "byte_end": "byte_end",
    }
    return project(
        with_offsets.filter("long_enough"), "doc_id", "kind", "rule", **span_exprs
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace every secret in ``text`` with ``mask``, merging overlapping or adjacent secrets into one mask.

    All other text and columns are preserved, including nulls. Documents are deduplicated as in ``find_secrets``.
    """
    docs = deduplicate_by_id(docs)
    window = "OVER (PARTITION BY doc_id ORDER BY byte_start, rule ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    spans = extend(find_secrets(docs, rules), clear_from=f"max(byte_end) {window}")
    gap_expr = "IF(clear_from >= byte_start, NULL, struct(coalesce(clear_from, 0) AS start, byte_start AS end))"
    doc_gaps = spans.groupBy("doc_id").agg(
        *aliased_columns(
            gaps=f"sort_array(collect_list({gap_expr}))", tail="max(byte_end)"
        )
    )

    def apply_mask(data: Column) -> Column:
        segments = transform(
            "gaps",
            lambda gap: substr(data, gap["start"] + 1, gap["end"] - gap["start"]),
        )
        return array_join(
            array_append(segments, substr(data, col("tail") + 1)).cast("array<string>"),
            mask,
        )

    joined = docs.select("doc_id", struct("*").alias("row")).join(
        doc_gaps, "doc_id", "left"
    )
    text = col("row.text")
    text = when(col("tail").isNull(), text).otherwise(
        let(text.cast("binary"), apply_mask)
    )
    return joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _find_matches(
    texts: DataFrame, rules: Sequence[SecretRule], conditions: dict[int, Column]
) -> DataFrame:
    """Return one row per match. Spark gives no offsets, so the caller derives them from match and gap lengths."""
    matches = (
        when(flag, _extract_rule_matches(rule_id, rules[rule_id]))
        for rule_id, flag in conditions.items()
    )
    return texts.select("doc_id", inline(flatten(array_compact(array(*matches)))))


def _extract_rule_matches(rule_id: int, rule: SecretRule) -> Column:
    def build_match_struct(entry: Column, match_index: Column) -> Column:
        return struct(
            lit(rule_id).alias("rule"),
            lit(rule.kind).alias("kind"),
            match_index.alias("place"),
            length(entry["gap"]).alias("gap_chars"),
            length(entry["match"]).alias("chars"),
            octet_length(entry["gap"]).alias("gap_bytes"),
            octet_length(entry["match"]).alias("bytes"),
            (length(entry["value"]) >= rule.min_length).alias("long_enough"),
        )

    def build_match_array(matches: Column) -> Column:
        gaps = F.slice(split("text", rule.pattern), 1, size(matches))
        values = (
            regexp_extract_all("text", lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        zipped = arrays_zip(gaps, matches, values).cast(
            "array<struct<gap: string, match: string, value: string>>"
        )
        return when(size(matches) > 0, transform(zipped, build_match_struct))

    return let(regexp_extract_all("text", lit(rule.pattern), 0), build_match_array)
