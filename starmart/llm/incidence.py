"""Build the sparse document-shingle incidence matrix, pruned to entries that can contribute to a similar pair.

Texts are split into words on ASCII whitespace, with A to Z lowercased. Each matrix column is one integer: the low
56 bits hold the shingle hash, and the high bits hold a level that increases with document frequency. Sorting the
columns therefore orders them from rare to common, consistently across documents.

Entries are shuffled as packed arrays, because one row per entry would take several times as many bytes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starmart.llm import arrays
from starmart.llm.tasks import prepare_executors

_HASH_BITS = 56
_HASH_MASK = (1 << _HASH_BITS) - 1
_MAX_LEVEL = 127
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A shingle shared by at least this many documents in one batch gets the maximum level without an exact count.
_BATCH_FREQUENCY_THRESHOLD = 32

_ENTRIES_PER_TASK = 800_000

# Maximum number of packed arrays per batch, so that each has enough entries to amortise the row overhead.
_FAN_OUT = 4096

_PACKED_SCHEMA = "route bigint, doc_ids binary, columns binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must be from 1 to 100 percent"
            )

    def prefix_length(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix-filter length for each set size. Matching sets share a column within their prefixes."""
        return sizes * (100 - self.percent) // 100 + 1


def compute_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, with offsets.

    A text with at least one word but fewer than ``size`` produces a single shingle.
    """
    content, offsets = arrays.flatten(pc.ascii_lower(texts))
    words = arrays.split_words(
        content, offsets, ~arrays.is_in(content, arrays.WHITESPACE)
    )
    text_idx = arrays.get_parent_indices(words.offsets)
    counts = np.diff(words.offsets)
    # Zero padding after each text stops shingles from crossing into the next one, and completes those of short texts.
    positions = np.arange(len(text_idx)) + text_idx * np.int64(size - 1)
    padded = np.zeros(len(text_idx) + (len(counts) + 1) * (size - 1), np.uint64)
    padded[positions] = arrays.hash_items(words.distinct)[words.codes]
    hashes = padded * _HASH_MULTIPLIER
    for step in range(1, size):
        hashes = (hashes[:-1] + padded[step:]) * _HASH_MULTIPLIER

    counts = np.maximum(counts - size + 1, np.minimum(counts, 1))
    starts = positions[
        np.arange(len(text_idx)) < (words.offsets[:-1] + counts)[text_idx]
    ]
    hashes = (hashes[starts] >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    offsets = arrays.lengths_to_offsets(counts)
    for shingles in np.split(hashes, offsets[1:-1]):
        shingles.sort()
    run_starts = arrays.get_run_offsets(arrays.get_parent_indices(offsets), hashes)[:-1]
    return hashes[run_starts], np.searchsorted(run_starts, offsets)


def profile_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``size`` and 128-bit ``fingerprint`` of the shingle set for each row of ``doc_id`` and ``text``."""
    prepare_executors(texts.sparkSession)

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = compute_shingle_sets(batch["text"], config.words)
            fingerprints = _compute_fingerprints(hashes, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": np.diff(offsets),
                    "fingerprint": fingerprints,
                }
            )

    return texts.mapInArrow(
        profile_batches, "doc_id bigint, size bigint, fingerprint binary"
    )


def build_matrix_rows(
    texts: DataFrame, canonical_docs: DataFrame, entries: int, config: SimilarityConfig
) -> DataFrame:
    """Build matrix rows for the ``canonical_docs`` that share enough shingles with others to be match candidates.

    ``canonical_docs`` has the smallest ``doc_id`` and the ``size`` of each distinct set; ``entries`` is the sum of
    all sizes. Each output row has ``doc_id``, ``size``, the number of ``private`` shingles unique to the document,
    the sorted ``columns`` of its shared shingles, and their ``prefix``, which must overlap that of any match.
    """
    routes = max(math.ceil(entries / _ENTRIES_PER_TASK), 1)
    by_column, by_document = (
        _EntryPartitioner(rule, routes, math.ceil(routes / _FAN_OUT))
        for rule in (_partition_by_column, _partition_by_doc)
    )

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            by_column.pack(*_extract_entries(batch, config.words)) for batch in batches
        )

    def filter_and_repack(packed: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [by_document.pack(*_filter_shared_entries(*_unpack_entries(packed)))]
        )

    # An entry's partition depends on its batch, so a retried task must see its rows in the same order.
    packed_entries = texts.sortWithinPartitions("doc_id").mapInArrow(
        pack_entries, _PACKED_SCHEMA
    )
    shared_entries = by_column.gather(packed_entries).applyInArrow(
        filter_and_repack, _PACKED_SCHEMA
    )
    sizes = canonical_docs.select(
        "doc_id", "size", arrays.scatter(F.col("doc_id"), routes).alias("route")
    )
    return (
        by_document.gather(shared_entries)
        .cogroup(sizes.groupBy("route"))
        .applyInArrow(
            lambda packed, sizes: _rows(packed, sizes, config),
            "doc_id bigint, size bigint, private bigint, columns binary, prefix array<bigint>",
        )
    )


@dataclass(frozen=True)
class _EntryPartitioner:
    """Groups entries by the partition key (``route``) that ``rule`` assigns to each.

    With very many partitions, the shuffle has two stages: first to a bucket of ``span`` partitions, then to the
    final partition.
    """

    rule: Callable[[np.ndarray, np.ndarray, int], np.ndarray]
    routes: int
    span: int

    def pack(self, doc_ids: np.ndarray, columns: np.ndarray) -> pa.RecordBatch:
        """Pack entries into one row per bucket.

        Ids mostly repeat or increase in small steps, so they compress well when delta-encoded.
        """
        buckets = self.rule(doc_ids, columns, self.routes) // self.span
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.routes)), kind="stable"
        )
        doc_ids, offsets, codec = (
            doc_ids[order],
            arrays.get_run_offsets(buckets[order]),
            pa.Codec("zstd"),
        )
        bucket_deltas = (
            np.diff(doc_ids[start:end], prepend=0)
            for start, end in zip(offsets, offsets[1:])
        )
        packed = {
            "route": buckets[order[offsets[:-1]]],
            "doc_ids": pa.array(
                [codec.compress(deltas.data, asbytes=True) for deltas in bucket_deltas],
                pa.binary(),
            ),
            "columns": arrays.unflatten(columns[order], offsets),
        }
        return pa.record_batch(packed)

    def gather(self, packed: DataFrame) -> GroupedData:
        def split_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                replace(self, span=1).pack(*_unpack_entries(batch)) for batch in batches
            )

        if self.span > 1:
            packed = (
                packed.hint("rebalance", "route")
                .sortWithinPartitions("route")
                .mapInArrow(split_buckets, _PACKED_SCHEMA)
            )
        return packed.groupBy("route")


def _unpack_entries(packed: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    columns, offsets = arrays.flatten(packed["columns"], np.int64)
    doc_ids = np.empty_like(columns)
    codec = pa.Codec("zstd")
    for compressed_deltas, id_slice in zip(
        packed["doc_ids"].to_pylist(), np.split(doc_ids, offsets[1:-1])
    ):
        np.cumsum(
            np.frombuffer(
                codec.decompress(compressed_deltas, id_slice.nbytes), np.int64
            ),
            out=id_slice,
        )
    return doc_ids, columns


def _partition_by_doc(doc_ids: np.ndarray, _: np.ndarray, routes: int) -> np.ndarray:
    return arrays.scatter(doc_ids, routes)


def _partition_by_column(
    doc_ids: np.ndarray, columns: np.ndarray, routes: int
) -> np.ndarray:
    """Return the partition that counts each entry's column. Entries at the maximum level can use any partition."""
    partition_ids = (columns & _HASH_MASK) % routes
    is_max_level = columns >> _HASH_BITS == _MAX_LEVEL
    partition_ids[is_max_level] = arrays.scatter(doc_ids[is_max_level], routes)
    return partition_ids


def _extract_entries(
    batch: pa.RecordBatch, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document ids and columns of a batch's entries, keeping only the first of any duplicate sets.

    Entries of a frequent column get the maximum level, except for one marker that flags the column as frequent in
    the partition that counts it. This limits skew: no task gets more than a few entries per batch for any column.
    """
    hashes, offsets = compute_shingle_sets(batch["text"], words)
    is_first = np.zeros(len(batch), bool)
    is_first[
        np.unique(
            _compute_fingerprints(hashes, offsets).dictionary_encode().indices,
            return_index=True,
        )[1]
    ] = True
    text_idx = arrays.get_parent_indices(offsets)
    hashes = hashes[is_first[text_idx]]
    doc_ids = batch["doc_id"].to_numpy()[text_idx[is_first[text_idx]]]

    sorted_hashes = np.sort(hashes)
    lag = _BATCH_FREQUENCY_THRESHOLD - 1
    frequent_hashes = np.unique(
        sorted_hashes[lag:][sorted_hashes[lag:] == sorted_hashes[:-lag]]
    )
    frequent_idx = np.flatnonzero(pc.is_in(hashes, pa.array(frequent_hashes)))
    levels = np.full(len(frequent_idx), _MAX_LEVEL)
    levels[np.unique(hashes[frequent_idx], return_index=True)[1]] = 1
    hashes[frequent_idx] |= levels << _HASH_BITS
    return doc_ids, hashes


def _filter_shared_entries(
    doc_ids: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each column a level, ``4 * log2(document frequency)``, and drop columns found in only one document."""
    hashes = columns & _HASH_MASK
    _, codes, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    levels = np.minimum(4 * np.log2(counts), _MAX_LEVEL).astype(np.int64)
    levels[codes[columns != hashes]] = _MAX_LEVEL
    shared_idx = np.flatnonzero(levels[codes])
    return (
        doc_ids[shared_idx],
        hashes[shared_idx] | levels[codes[shared_idx]] << _HASH_BITS,
    )


def _rows(
    packed: pa.Table, canonical_docs: pa.Table, config: SimilarityConfig
) -> pa.Table:
    doc_ids, columns = _unpack_entries(packed)
    row_idx = pc.index_in(doc_ids, canonical_docs["doc_id"]).fill_null(-1).to_numpy()
    columns = columns[row_idx >= 0]
    row_idx = row_idx[row_idx >= 0]
    shared_counts = np.bincount(row_idx, minlength=len(canonical_docs))
    sizes = canonical_docs["size"].to_numpy()
    # Shingles unique to a document are the rarest, so they sort first and count towards the prefix length.
    prefix_lengths = np.maximum(
        config.prefix_length(sizes) - (sizes - shared_counts), 0
    )
    columns = columns[np.argsort(row_idx, kind="stable")]
    offsets = arrays.lengths_to_offsets(shared_counts)
    for i in np.flatnonzero(prefix_lengths):
        columns[offsets[i] : offsets[i + 1]].sort()
    prefixes = columns[
        np.arange(len(columns))
        < np.repeat(offsets[:-1] + prefix_lengths, shared_counts)
    ]
    rows = {
        "doc_id": canonical_docs["doc_id"],
        "size": sizes,
        "private": sizes - shared_counts,
        "columns": arrays.unflatten(columns, offsets),
        "prefix": pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(prefix_lengths).astype(np.int32), prefixes
        ),
    }
    return pa.table(rows).filter(prefix_lengths > 0)


def _compute_fingerprints(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [
            xxh3_128_digest(hashes[start:end])
            for start, end in zip(offsets, offsets[1:])
        ],
        pa.binary(),
    )
