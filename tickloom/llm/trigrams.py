"""A trigram inverted index and Boolean queries for finding candidate documents for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercased, so one index
supports both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_set,
    contains,
    explode,
    lit,
    lower,
    regexp_extract_all,
)

from tickloom.llm.corpus import let, null_to_empty

# A subpattern that expands to more strings than this is treated as matching anything.
_MAX_ALTERNATIVES = 16
# Character class unions and intersections, \v and comment mode behave differently in Spark and Python regexes.
_DIALECT_SPECIFIC_SYNTAX = re.compile(r"\[[^\]]*\[|&&|\\v|\\0|\(\?[a-z]*x")


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query over ``terms`` (trigrams or subqueries): AND if ``needs_all`` is true, otherwise OR."""

    needs_all: bool
    terms: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def holds_for(self, trigrams: Column) -> Column:
        """Return a Boolean column indicating whether a text with this trigram array may match."""
        predicates = (
            array_contains(trigrams, t) if isinstance(t, str) else t.holds_for(trigrams)
            for t in self.terms
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            predicates,
            lit(self.needs_all),
        )


MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, or ``MATCH_ALL`` if no required trigrams can be derived."""
    if _DIALECT_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(_parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def build_inverted_index(
    docs: DataFrame, vocabulary: Iterable[str] | None = None
) -> DataFrame:
    """Build an inverted index with one (``trigram``, ``doc_id``) row per distinct trigram in each full text.

    The full index is worth persisting for repeated searches. For a single search, pass its trigrams as
    ``vocabulary`` to build only the posting lists it needs.
    """
    lowercased = lower(null_to_empty("text"))
    if vocabulary is None:
        doc_trigrams = array_distinct(
            regexp_extract_all(lowercased, lit("(?s)(?=(...))"), 1)
        )
    else:
        vocabulary_col = lit(sorted(vocabulary)).cast("array<string>")
        doc_trigrams = let(
            lowercased,
            lambda text: F.filter(
                vocabulary_col, lambda trigram: contains(text, trigram)
            ),
        )
    return docs.select(explode(doc_trigrams).alias("trigram"), "doc_id")


def find_candidates(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return the documents that satisfy any query, with ``doc_id`` and a Boolean column named after each query.

    Postings are grouped by document rather than by trigram, so very common trigrams do not cause data skew.
    """
    postings = index.filter(
        col("trigram").isin(sorted(collect_trigrams(queries.values())))
    )
    by_doc = postings.groupBy("doc_id").agg(collect_set("trigram").alias("trigrams"))
    flags = by_doc.select(
        "doc_id",
        *(
            query.holds_for(col("trigrams")).alias(name)
            for name, query in queries.items()
        ),
    )
    return flags.filter(reduce(operator.or_, map(col, queries)))


def collect_trigrams(queries: Iterable[TrigramQuery]) -> set[str]:
    """Return all trigrams referenced by the queries."""
    return set().union(*(query.trigrams() for query in queries))


def _all_of(terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
    operands = tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    return (
        operands[0]
        if len(operands) == 1 and not isinstance(operands[0], str)
        else TrigramQuery(True, operands)
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    operands = tuple(dict.fromkeys(queries))
    return (
        MATCH_ALL
        if MATCH_ALL in operands
        else operands[0] if len(operands) == 1 else TrigramQuery(False, operands)
    )


def _any_string_query(strings: set[str]) -> TrigramQuery:
    """Build a query for texts containing any of the strings. Strings that contain another are redundant."""
    minimal_strings = sorted(
        text for text in strings if not any(other in text for other in strings - {text})
    )
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in minimal_strings
    )


def _sequence_query(nodes: Sequence[tuple]) -> TrigramQuery:
    """Expand runs of consecutive nodes into strings, subject to ``_MAX_ALTERNATIVES``, and AND their queries."""
    required, run_strings = [], {""}
    for node in nodes:
        node_strings = _expand_node(*node)
        if extended := _concat_product(run_strings, node_strings):
            run_strings = extended
        else:
            required += [
                _any_string_query(run_strings),
                MATCH_ALL if node_strings else _node_query(*node),
            ]
            run_strings = node_strings or {""}
    return _all_of([*required, _any_string_query(run_strings)])


def _node_query(opcode, value) -> TrigramQuery:
    match opcode.name:
        case "SUBPATTERN":
            return _sequence_query(value[-1])
        case "BRANCH":
            return _any_of(map(_sequence_query, value[-1]))
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT" if value[0] > 0:
            return _sequence_query(list(value[-1]) * min(value[0], 3))
    return MATCH_ALL


def _concat_product(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if prefixes and suffixes and len(prefixes) * len(suffixes) <= _MAX_ALTERNATIVES:
        return {prefix + suffix for prefix in prefixes for suffix in suffixes}
    return None


def _union_alternatives(choices: list[set[str] | None]) -> set[str] | None:
    strings = set().union(*choices) if all(choices) else None
    return strings if strings and len(strings) <= _MAX_ALTERNATIVES else None


def _expand_sequence(nodes: Sequence[tuple]) -> set[str] | None:
    return reduce(_concat_product, (_expand_node(*node) for node in nodes), {""})


def _expand_node(opcode, value) -> set[str] | None:
    """Return all strings a node can match, lowercased, or None if they are too many, unknown or non-ASCII."""
    match opcode.name:
        case "LITERAL" if value < 128:
            return {chr(value).lower()}
        case "RANGE" if value[1] < 128:
            return {chr(code).lower() for code in range(value[0], value[1] + 1)}
        case "IN":
            return _union_alternatives([_expand_node(*member) for member in value])
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {""}
        case "SUBPATTERN":
            return _expand_sequence(value[-1])
        case "BRANCH":
            return _union_alternatives(
                [_expand_sequence(branch) for branch in value[-1]]
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT" if value[1] <= 3:
            return _union_alternatives(
                [
                    _expand_sequence(list(value[-1]) * n)
                    for n in range(value[0], value[1] + 1)
                ]
            )
    return None
