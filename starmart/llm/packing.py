"""Pack documents into fixed-length training sequences, splitting only documents that exceed the sequence length.

``split_into_pieces`` tokenizes and splits the documents, ``pack_pieces`` assigns each piece to a sequence, and
``assemble_sequences`` concatenates their token ids.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.bpe import ID_BYTES, ByteBpe
from starmart.llm.tasks import prepare_executors, sanitise_text
from starmart.sources.scratch import materialize_with_metrics

Bin = list[int]


def split_into_pieces(
    docs: DataFrame, tokenizer: ByteBpe, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the token ids into pieces of at most ``capacity``.

    Only a document's first piece may be shorter than ``capacity``. Returns ``doc_id``, ``piece`` (zero-based),
    ``start`` (token offset in the document), ``length`` and ``ids``. Null or empty text yields one piece containing
    ``eos_id``. Every row is processed, including duplicates and null ids. Only ``doc_id`` and ``text`` are read.
    """
    prepare_executors(docs.sparkSession)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    names = ["doc_id", "piece", "start", "length", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            pieces = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(),
                broadcast_tokenizer.value.encode(batch["text"]).to_pylist(),
            ):
                ids += eos_bytes
                ends = range(len(ids) // ID_BYTES, 0, -capacity)[::-1]
                for piece, end in enumerate(ends):
                    start = max(end - capacity, 0)
                    pieces.append(
                        (
                            doc_id,
                            piece,
                            start,
                            end - start,
                            ids[start * ID_BYTES : end * ID_BYTES],
                        )
                    )
            yield pa.record_batch(
                [pa.array(column, dtype) for column, dtype in zip(zip(*pieces), types)],
                names,
            )

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitise_text("text").alias("text"),
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_task: int = 30_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, heuristically minimising the number of sequences.

    Raises ``ValueError`` unless every row has a ``length`` from 1 to ``capacity``. Existing ``sequence_id`` and
    ``offset`` columns are replaced, and all others are preserved. Duplicate rows are packed separately, ties in
    length are broken by input order, and empty input returns no rows.

    A full-length piece forms its own sequence and is not shuffled. The lengths of the remaining pieces are
    hash-partitioned into groups of about ``pieces_per_task``, and each group is packed by ``pack_lengths``.
    """
    prepare_executors(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    key_col = "_" * max(map(len, pieces.columns)) + "key"
    keyed_df, metrics = materialize_with_metrics(
        pieces.withColumn(key_col, F.monotonically_increasing_id()),
        partial=f"count_if(length < {capacity})",
        unfit=f"count_if(length IS NULL OR length NOT BETWEEN 1 AND {capacity})",
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces have no length from 1 to {capacity}"
        )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(key_col)
        keys = group[key_col].to_pylist()
        lengths = group["length"].to_pylist()
        sequence_ids = [0] * len(keys)
        offsets = [0] * len(keys)
        for members in pack_lengths(lengths, capacity):
            offset = 0
            for member in members:
                sequence_ids[member], offsets[member] = keys[members[0]], offset
                offset += lengths[member]
        return pa.table({key_col: keys, "sequence_id": sequence_ids, "offset": offsets})

    partial_df = keyed_df.filter(f"length < {capacity}")
    n_groups = max(math.ceil(metrics["partial"] / pieces_per_task), 1)
    assignments = (
        partial_df.select(
            key_col,
            "length",
            F.pmod(F.xxhash64(key_col), F.lit(n_groups)).alias("group"),
        )
        .groupBy("group")
        .applyInArrow(
            pack_group, f"{key_col} bigint, sequence_id bigint, offset bigint"
        )
    )
    full_df = keyed_df.filter(f"length = {capacity}").withColumns(
        {"sequence_id": F.col(key_col), "offset": F.expr("0L")}
    )
    return partial_df.join(assignments, key_col).unionByName(full_df).drop(key_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, piece) -> concat(so_far, piece)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def pack_lengths(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Return bins of indexes into ``lengths``, using best-fit decreasing and then local search until convergence."""
    bins = best_fit_decreasing(lengths, capacity)
    while _run_local_search_pass(bins, lengths, capacity):
        bins = [members for members in bins if members]
    return bins


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each piece, in descending order of length, to the fullest bin that can hold it."""
    bins, bins_by_load = [], _BucketQueue()
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        load = bins_by_load.greatest_up_to(capacity - lengths[piece])
        if load:
            members = bins_by_load.pop(load)
        else:
            bins.append(members := [])
        members.append(piece)
        bins_by_load.push(load + lengths[piece], members)
    return bins


def _run_local_search_pass(
    bins: list[Bin], lengths: Sequence[int], capacity: int
) -> bool:
    """Run one local search pass over the underfull bins, in place, and return whether any changed.

    Bins are visited in descending order of load and filled from emptier bins by moving one piece, swapping one for
    one, or swapping two for one in either direction. The net transfer is always to the fuller bin, so the sum of
    squared loads increases with each step and free capacity concentrates in a few bins until they are empty.
    """
    loads = [sum(lengths[piece] for piece in members) for members in bins]
    underfull = sorted(
        (bin_index for bin_index, load in enumerate(loads) if load < capacity),
        key=lambda i: -loads[i],
    )
    candidates = {1: _BucketQueue(), 2: _BucketQueue()}
    visited = [False] * len(bins)

    def get_subsets_by_length(bin_index: int, count: int) -> dict[int, tuple[int, ...]]:
        """Map each possible total length to one subset of ``count`` pieces from the bin."""
        by_length = groupby(
            sorted(bins[bin_index], key=lengths.__getitem__), lengths.__getitem__
        )
        subsets = combinations(
            [piece for _, pieces in by_length for piece in islice(pieces, count)], count
        )
        return {sum(lengths[piece] for piece in subset): subset for subset in subsets}

    def enqueue_candidates(source: int) -> None:
        for count, queue in candidates.items():
            for total, subset in get_subsets_by_length(source, count).items():
                queue.push(total, (source, loads[source], subset))

    def find_max_candidate_length(count: int, limit: int) -> int:
        """Return the largest candidate length up to ``limit``, or 0 if there is none.

        Discards stale candidates, whose source bin has changed load or has already been visited.
        """
        while total := candidates[count].greatest_up_to(limit):
            source, load, _ = candidates[count].peek(total)
            if load == loads[source] and not visited[source]:
                break
            candidates[count].pop(total)
        return total

    for bin_index in underfull:
        enqueue_candidates(bin_index)
    changed = False
    for target in underfull:
        visited[target] = True
        while 0 < loads[target] < capacity:
            gain, total, count, outgoing = max(
                (
                    find_max_candidate_length(
                        n_incoming, capacity - loads[target] + total
                    )
                    - total,
                    total,
                    n_incoming,
                    subset,
                )
                for n_outgoing, n_incoming in ((0, 1), (1, 1), (1, 2), (2, 1))
                for total, subset in get_subsets_by_length(target, n_outgoing).items()
            )
            if gain <= 0:
                break
            source, _, incoming = candidates[count].pop(total + gain)
            bins[target] = [
                piece for piece in bins[target] if piece not in outgoing
            ] + list(incoming)
            bins[source] = [
                piece for piece in bins[source] if piece not in incoming
            ] + list(outgoing)
            loads[target] += gain
            loads[source] -= gain
            enqueue_candidates(source)
            changed = True
    return changed


class _BucketQueue:
    """LIFO buckets keyed by small positive integers, with a bitmask for finding the nearest non-empty bucket."""

    def __init__(self):
        self._stacks = defaultdict(list)
        self._in_use = 1

    def push(self, key: int, entry) -> None:
        self._stacks[key].append(entry)
        self._in_use |= 1 << key

    def peek(self, key: int):
        return self._stacks[key][-1]

    def pop(self, key: int):
        if len(self._stacks[key]) == 1:
            self._in_use ^= 1 << key
        return self._stacks[key].pop()

    def greatest_up_to(self, limit: int) -> int:
        """Return the largest key up to ``limit`` with a non-empty bucket, or 0 if there is none."""
        return (self._in_use & ((2 << limit) - 1)).bit_length() - 1
