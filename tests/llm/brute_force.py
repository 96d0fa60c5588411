"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from starmart.llm.bpe import get_tokenizer_path
from starmart.llm.queries import TOKENIZER

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER)))


def token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def id_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def pieces(doc_id: int, text: str | None, max_tokens: int = 1024) -> list[tuple]:
    """Split a document into token chunks and return (doc_id, piece, start, length, checksum) rows."""
    ids, chunks = [*token_ids(text), 2], []
    start = 0
    length = len(ids) % max_tokens or max_tokens
    while start < len(ids):
        chunks.append(
            (
                doc_id,
                len(chunks),
                start,
                length,
                zlib.crc32(id_bytes(ids[start : start + length])),
            )
        )
        start, length = start + length, max_tokens
    return chunks


def rule_counts(text: str | None) -> tuple[int, ...]:
    """Count words, code points in words, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    assign_re = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assign_re}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def shingles(text: str | None, size: int) -> frozenset[tuple[str, ...]]:
    tokens = words((text or "").translate(_LOWER))
    return frozenset(
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    )


def links(
    sets: Mapping[int, frozenset], threshold_pct: int
) -> set[tuple[int, int, int, int]]:
    """Return (left ID, right ID, overlap, union size) for pairs with Jaccard similarity >= ``threshold_pct``."""
    pairs = set()
    for left, right in combinations(sorted(sets), 2):
        overlap = len(sets[left] & sets[right])
        union_size = len(sets[left]) + len(sets[right]) - overlap
        if overlap and 100 * overlap >= threshold_pct * union_size:
            pairs.add((left, right, overlap, union_size))
    return pairs


def connected_components(ids: Iterable[int], edges: Iterable[tuple]) -> dict[int, int]:
    neighbors, component_ids = defaultdict(list), {}
    for left, right, *_ in edges:
        neighbors[left].append(right)
        neighbors[right].append(left)
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return component_ids


def page_listing(
    pages: Mapping[int, str | None], min_dedup_bytes: int = 0
) -> list[tuple]:
    """Return (page_id, payload length, digest, record type, referenced page ID) rows."""
    first_id_by_payload, rows = {}, []
    for page_id in sorted(pages):
        payload = (pages[page_id] or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_dedup_bytes
            else page_id
        )
        warc_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        rows.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *warc_fields,
            )
        )
    return rows


def nearest(
    vectors: Mapping[int, Sequence[float]],
    queries: Mapping[int, Sequence[float]],
    k: int,
) -> list[tuple]:
    """Return each query's top ``k`` neighbors as (query_id, rank, vec_id, inner product) rows."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.float64)
    rows = []
    for query_id, query in queries.items():
        scores = matrix @ np.array(query, np.float64)
        ranked = sorted(
            (-score, vec_id)
            for score, vec_id in zip(scores.tolist(), ids)
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows
