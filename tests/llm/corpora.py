"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  two\nthree",
    "no break em space \0 nul",
    "é😀" * 40,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = "row rank key start end kind rule size weight copies kept spans host set group tail gaps target segments"


def generate_words(seed: int, count: int) -> list[str]:
    """Generate ``count`` random words. In practice, different seeds share no 5-grams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ghijklmnopqrstuvwxyzéß", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def apply_random_edits(tokens: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``tokens`` with random edits, each deleting a word or replacing it with one or two new ones."""
    rng, tokens = random.Random(seed), list(tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + 1] = generate_words(rng.getrandbits(32), rng.randint(0, 2))
    return tokens


def generate_edge_case_corpus(seed: int = 0) -> dict[int, str | None]:
    """Generate edge-case texts, exact and near duplicates, shared passages and repeating patterns, with sparse ids."""
    base = generate_words(seed, 160)
    passage = generate_words(seed + 1, 60)
    word_lists = [
        base,
        base,
        base[40:],
        base[:49],
        base[100:150],
        [word.upper() for word in base],
    ]
    word_lists += [apply_random_edits(base, n, 1 + n % 6) for n in range(14)]
    word_lists += [
        generate_words(100 + n, 4 * n) + passage + generate_words(200 + n, n)
        for n in range(14)
    ]
    word_lists += [["la"] * n for n in (49, 50, 51, 300)] + [
        ["tick", "tock"] * n for n in (26, 70)
    ]
    word_lists += [
        generate_words(300, 70) * 3,
        generate_words(301, 4000) + passage[5:] + ["la"] * 60,
        generate_words(302, 200),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *map(" ".join, word_lists),
        "\n\t".join(base),
    ]
    ids = random.Random(seed).sample(range(-500, 500), len(texts) - 2)
    return dict(zip([*ids, -(2**63), 2**63 - 1], texts))


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that collide with the operators' internal column names."""
    names = [column.split()[0] for column in schema.split(", ")]
    df = spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))) or [[]] * len(names), names), schema
    )
    return df.repartition(3).withColumns(
        {
            name: lit("extra")
            for name in _CONFLICTING_COLUMN_NAMES.split()
            if name not in names
        }
    )


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame with ``table``, from an id-to-text dict or ``(id, text)`` pairs."""
    return table(
        spark,
        list(texts.items() if isinstance(texts, dict) else texts),
        "doc_id long, text string",
    )


def with_bad_ids(texts: dict) -> list[tuple]:
    """Return the ``(id, text)`` pairs plus rows that deduplication by id should drop.

    The extra rows are an exact duplicate, duplicate ids with null or lower-sorting text, and a null id.
    """
    doc_id, text = max(texts.items(), key=lambda item: len(item[1] or ""))
    return [
        *texts.items(),
        (doc_id, text),
        (doc_id, None),
        (doc_id, text[:-1]),
        (None, text),
    ]
