"""Ragged array helpers that vectorize text processing, avoiding Python loops over words or tokens.

A batch of texts or lists is a flat NumPy array plus offsets: item ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from xxhash import xxh3_64_intdigest

WHITESPACE = b" \t\n\x0b\x0c\r"
DIGITS = b"0123456789"
LOWER_CASE = b"abcdefghijklmnopqrstuvwxyz"
UPPER_CASE = LOWER_CASE.upper()
NON_ASCII = bytes(range(128, 256))


class WordBatch(NamedTuple):
    """Dictionary-encoded words for a batch of texts: ``codes`` holds each occurrence's index into ``distinct``.

    ``offsets`` marks the text boundaries in ``codes``, and ``starts`` holds each word's byte offset in the batch.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray


def flatten(
    items: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow string or binary array, interpreting its bytes as ``dtype``."""
    items = items.cast(pa.large_binary())
    if isinstance(items, pa.ChunkedArray):
        items = items.combine_chunks()
    _, offsets, data = items.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(items) + 1, 8 * items.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def unflatten(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one item per slice of ``values``. Inverse of ``flatten``."""
    values = np.ascontiguousarray(values)
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the item that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def get_local_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each value within its item."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values of each item, returning 0 for empty items."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def get_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def classify_bytes(
    data: np.ndarray, classes: Iterable[tuple[bytes, int]]
) -> np.ndarray:
    """Map each byte to the class id of the last matching entry in ``classes``, or 0 if none matches."""
    lookup_table = bytearray(256)
    for byte_set, class_id in classes:
        for byte in byte_set:
            lookup_table[byte] = class_id
    return np.frombuffer(bytearray(data).translate(lookup_table), np.uint8)


def is_in(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return classify_bytes(data, [(byte_set, 1)]).view(bool)


def split_words(
    data: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    break_mask: np.ndarray | None = None,
) -> WordBatch:
    """Split each text into maximal runs of bytes set in ``word_mask``. Bytes set in ``break_mask`` start a new word."""
    prev_in_word = np.concatenate([[False], word_mask])
    prev_in_word[offsets] = False
    is_start = word_mask & (
        ~prev_in_word[:-1] if break_mask is None else ~prev_in_word[:-1] | break_mask
    )
    word_bytes = data[word_mask]
    starts = np.flatnonzero(is_start)
    encoded = unflatten(
        word_bytes, np.append(np.flatnonzero(is_start[word_mask]), len(word_bytes))
    ).dictionary_encode()
    return WordBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
    )


def hash_items(items: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each binary item."""
    return np.fromiter(
        map(xxh3_64_intdigest, items.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(items),
    )


def scatter(ids, num_buckets: int):
    """Hash ids evenly into buckets, regardless of stride. NumPy arrays and Spark columns give the same result."""
    prime = 2**31 - 1
    return (ids % prime + prime) * 950_706_376 % prime % num_buckets
