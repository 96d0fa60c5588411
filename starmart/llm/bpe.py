"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Token ids are stored in the format training jobs read: one binary value of little-endian uint32s per text.
No shuffle is needed. Each task splits its batch of texts into roughly word-sized chunks, encodes each distinct
chunk once, and caches the result for later batches.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from starmart.llm.arrays import (
    LOWER_CASE,
    UPPER_CASE,
    WHITESPACE,
    classify_bytes,
    flatten,
    unflatten,
)
from starmart.llm.tasks import apply_arrow_udf, sanitise_text

ID_BYTES = 4

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_WHITE, _VISIBLE, _LETTER, _NO_LETTER = 1, 2, 4, 8

# Cache size limit. Bounds worker memory without affecting results.
_REMEMBERED_BYTES = 20 * 2**20

_CACHE_SCHEMA = pa.schema(
    {"chunk": pa.binary(), "ids": pa.binary(), "uses": pa.int32()}
)


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class ByteBpe:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    Truncation, padding and post-processing settings are ignored. Other settings that would change the ids raise
    a ``ValueError``. Lookup tables are built lazily, so the tokenizer is sent to the executors as raw JSON.
    """

    def __init__(self, path: str | Path):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        _validate_byte_level_config(config)
        self.added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_pattern = re.compile(
            b"(" + (b"|".join(map(re.escape, longest_first)) or b"(?!)") + b")"
        )
        self._remembered = pa.RecordBatch.from_pylist([], _CACHE_SCHEMA)

    def encode(self, texts: pa.Array) -> pa.Array:
        content, offsets = flatten(texts)
        chunk_offsets = self._chunk_offsets(content, offsets)
        chunks = unflatten(content, chunk_offsets).dictionary_encode()
        ids, id_offsets = flatten(self._ids_of(chunks.dictionary).take(chunks.indices))
        # Arrow's memory pool would otherwise retain the memory used by earlier copies of the cache.
        pa.default_memory_pool().release_unused()
        return unflatten(ids, id_offsets[np.searchsorted(chunk_offsets, offsets)])

    def decode(self, ids: pa.Array) -> pa.Array:
        token_ids, offsets = flatten(ids, "<u4")
        content, byte_offsets = flatten(
            self._spellings.take(np.minimum(token_ids, len(self._spellings) - 1))
        )
        texts = unflatten(content, byte_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def merge(self, word: str) -> list[int]:
        """Encode one word in the byte alphabet, merging the lowest-ranked pair first and the leftmost on ties.

        Symbols are kept in a doubly linked list and candidate pairs in a priority queue. An entry is skipped as
        stale once either of its symbols has changed. Runs in ``O(n log n)`` for a word of ``n`` bytes.
        """
        byte_ids, merges = self._tables
        symbols = [byte_ids[char] for char in word]
        queue = [
            (rule, index)
            for index, pair in enumerate(zip(symbols, symbols[1:]))
            if (rule := merges.get(pair))
        ]
        heapify(queue)
        # A None sentinel, which never merges, is the neighbour of both ends. Consumed symbols are also set to None.
        symbols.append(None)
        prev_index = list(range(-1, len(word)))
        next_index = list(range(1, len(word) + 1))
        while queue:
            rule, left = heappop(queue)
            right = next_index[left]
            if merges.get((symbols[left], symbols[right])) is not rule:
                continue
            merged = symbols[left] = rule[1]
            symbols[right] = None
            successor = next_index[left] = next_index[right]
            prev_index[successor] = left
            if rule := merges.get((symbols[prev_index[left]], merged)):
                heappush(queue, (rule, prev_index[left]))
            if rule := merges.get((merged, symbols[successor])):
                heappush(queue, (rule, left))
        return [symbol for symbol in symbols if symbol is not None]

    def _chunk_offsets(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return offsets where the tokenizer splits regardless of context, so chunks can be encoded independently.

        These are text boundaries, the end of an ASCII letter followed by an ASCII non-letter, and the start of
        the last whitespace character before a visible one. Added tokens are never split.
        """
        byte_classes = classify_bytes(
            content,
            [
                (bytes(range(256)), _VISIBLE),
                (bytes(range(128)), _VISIBLE | _NO_LETTER),
                (LOWER_CASE + UPPER_CASE, _VISIBLE | _LETTER),
                (WHITESPACE, _WHITE | _NO_LETTER),
                (_UNICODE_SPACE_LEAD_BYTES, 0),
            ],
        )
        for match in self._added_pattern.finditer(content):
            byte_classes[match.start() : match.end()] = 0
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[:-2] = np.logical_and(
            byte_classes[:-1] & _WHITE, byte_classes[1:] & _VISIBLE
        )
        # Ignore the lookahead from a text's last byte, since the following byte belongs to the next text.
        is_boundary[offsets - 1] = False
        is_boundary[1:-1] |= np.logical_and(
            byte_classes[:-1] & _LETTER, byte_classes[1:] & _NO_LETTER
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the ids of distinct chunks, caching new ones and evicting the least frequently used when full."""
        cache = self._remembered
        chunk_indices = pc.index_in(cache["chunk"], chunks)
        is_hit = chunk_indices.is_valid().to_numpy(zero_copy_only=False)
        rows = np.full(len(chunks), -1)
        rows[chunk_indices.drop_null().to_numpy()] = np.flatnonzero(is_hit)
        misses = chunks.filter(rows < 0)
        rows[rows < 0] = len(cache) + np.arange(len(misses))

        ids = [
            self._encode_chunk(chunk) for chunk in misses.to_numpy(zero_copy_only=False)
        ]
        parts = [cache["chunk"], cache["ids"], cache["uses"].to_numpy() + is_hit], [
            misses,
            ids,
            [1] * len(misses),
        ]
        cache = self._remembered = pa.concat_batches(
            [pa.record_batch(part, _CACHE_SCHEMA) for part in parts]
        )
        if cache.nbytes > _REMEMBERED_BYTES:
            most_used = pc.array_sort_indices(cache["uses"], order="descending")
            self._remembered = cache.take(most_used[: len(cache) * 2 // 3])
        return cache["ids"].take(rows)

    def _encode_chunk(self, chunk: bytes) -> bytes:
        if chunk.removeprefix(b" ").isalpha():
            ids = self.merge(chunk.decode().replace(" ", _BYTE_ALPHABET[ord(" ")]))
        else:
            ids = []
            for part in self._added_pattern.split(chunk):
                if part in self.added:
                    ids.append(self.added[part])
                else:
                    for word, _ in self._splitter.pre_tokenize_str(part.decode()):
                        ids += self.merge(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    @cached_property
    def _splitter(self) -> pre_tokenizers.PreTokenizer:
        """The library's own pre-tokenizer, used because what counts as a letter depends on its Unicode version."""
        return pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)

    @cached_property
    def _tables(self) -> tuple[dict[str, int], dict[tuple[int, int], tuple[int, int]]]:
        """Lookup tables from byte-alphabet character to id, and from mergeable id pair to ``(rank, merged id)``."""
        model = json.loads(self.definition)["model"]
        ids = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = {
            (ids[left], ids[right]): (rank, ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        return {char: ids[char] for char in _BYTE_ALPHABET}, merges

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry for unknown ids."""
        char_to_byte = {char: byte for byte, char in enumerate(_BYTE_ALPHABET)}
        vocabulary = json.loads(self.definition)["model"]["vocab"]
        id_to_bytes = {token_id: token for token, token_id in self.added.items()}
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(char_to_byte[char] for char in token)
        return pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )


class CompiledByteBpe(ByteBpe):
    """A ``ByteBpe`` that delegates merging to the ``tokenizers`` library, for jobs that only need the ids."""

    def merge(self, word: str) -> list[int]:
        return [token.id for token in self._model.tokenize(word)]

    @cached_property
    def _model(self):
        return Tokenizer.from_str(self.definition).model


def encode(
    docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text", output_col: str = "ids"
) -> DataFrame:
    """Add the token ids of each full text as ``output_col``, replacing any existing column of that name.

    Null or empty texts produce no ids. An added token that appears in a text is encoded as that token's id. Rows
    are encoded independently, so duplicates are preserved and empty input gives empty output.
    """
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    ids = apply_arrow_udf(
        spark,
        lambda texts: tokenizer_bc.value.encode(texts),
        sanitise_text(text_col),
        "binary",
    )
    return docs.withColumn(output_col, ids)


def decode(
    rows: DataFrame, tokenizer: ByteBpe, ids: str = "ids", output_col: str = "text"
) -> DataFrame:
    """Add the text decoded from each row's ids as ``output_col``, replacing any existing column of that name.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    spark = rows.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    input_ids = F.coalesce(F.col(ids), F.lit(b""))
    return rows.withColumn(
        output_col,
        apply_arrow_udf(
            spark, lambda batch: tokenizer_bc.value.decode(batch), input_ids, "string"
        ),
    )


def round_trip(
    docs: DataFrame, tokenizer: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Add the encoded ``ids`` and their ``decoded`` text, using one Python worker per task for both steps."""
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer_bc.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer_bc.value.decode(ids)], ["ids", "text"]
        )

    result = apply_arrow_udf(
        docs.sparkSession,
        encode_and_decode,
        sanitise_text(text_col),
        "ids binary, text string",
    )
    return docs.withColumn("decoded", result).withColumns(
        {"ids": F.col("decoded.ids"), "decoded": F.col("decoded.text")}
    )


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(model.get(name) for name in unsupported_options)
        and all(char in model["vocab"] for char in _BYTE_ALPHABET)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, word affixes, dropout or stripping"
        )


def _build_byte_alphabet() -> str:
    """Map each byte to a character: visible Latin-1 characters to themselves, the rest to U+0100 onwards."""
    fallback_codes = iter(range(256, 512))
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_codes)
        )
        for byte in range(256)
    )


_BYTE_ALPHABET = _build_byte_alphabet()
