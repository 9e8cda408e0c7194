"""Brute-force reference implementations of the corpus operators, over an id-to-text dict."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import combinations, groupby

Texts = dict[int, str | None]

_SECRET_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, length: int) -> list:
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = tuple(words(text))
    return set(sliding_windows(tokens, width) or [tokens]) - {()}


def lower_case_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    return shingles((text or "").encode().lower().decode(), width)


def similar_pairs(
    texts: Texts, width: int = 5, threshold_pct: int = 80
) -> list[tuple[int, int]]:
    shingle_sets = {
        doc_id: lower_case_shingles(text, width)
        for doc_id, text in sorted(texts.items())
    }
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    return [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]


def find_components(
    texts: Texts, width: int = 5, threshold_pct: int = 80
) -> list[tuple[int, int, int]]:
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in similar_pairs(texts, width, threshold_pct):
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return [
        (
            doc_id,
            len(lower_case_shingles(texts[doc_id], width)),
            min(components[doc_id]),
        )
        for doc_id in sorted(texts)
    ]


def repeated_passages(
    texts: Texts, length: int = 50
) -> list[tuple[int, int, int, list[str]]]:
    """Remove passages seen in earlier documents. Return (id, word count, removed count, remaining words) for each."""
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        tokens = tuple(words(text))
        windows = sliding_windows(tokens, length)
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(length)
        }
        seen.update(windows)
        rows.append(
            (
                doc_id,
                len(tokens),
                len(removed),
                [token for pos, token in enumerate(tokens) if pos not in removed],
            )
        )
    return rows


def repeated_bytes(
    texts: Texts, length: int = 100
) -> list[tuple[int, int, int, int, bytes]]:
    """Remove duplicate byte spans.

    Return (id, byte count, removed byte count, removed span count, remaining bytes) for each document.
    """
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, length)):
            if window in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(window)
        remaining = bytes(byte for byte, flag in zip(data, removed_mask) if not flag)
        rows.append(
            (
                doc_id,
                len(data),
                sum(removed_mask),
                sum(flag for flag, _ in groupby(removed_mask)),
                remaining,
            )
        )
    return rows


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each secret matched by the base rules, sorted by start offset."""
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in _SECRET_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def quality_measures(text: str | None) -> tuple[int, ...]:
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(trigrams := sliding_windows(tokens, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
