"""Helpers that keep shuffles small: salting oversized groups, and filtering by id without shuffling every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join
from starmart.sources.folders import Folder
from starmart.sources.scratch import materialize

_FILTER_WORDS = 2**20


def assign_chunks(
    rows: DataFrame,
    group_by: Sequence[str],
    member: str,
    weight: Column,
    scratch_dir: Folder,
) -> DataFrame:
    """Add a ``chunk`` number within each group, so that each chunk's total ``weight`` is at most about 1.

    Rows are assigned by the hash of ``member``, so task retries are deterministic. The input is read twice.
    """
    chunk_counts = rows.groupBy(*group_by).agg(F.ceil(F.sum(weight)).alias("chunks"))
    oversized = materialize(
        chunk_counts.filter("chunks > 1"), scratch_dir.unique("oversized")
    )
    chunk = F.pmod(F.xxhash64(member, *group_by), F.coalesce("chunks", F.lit(1)))
    return (
        lookup_join(rows, oversized, group_by).withColumn("chunk", chunk).drop("chunks")
    )


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``ids`` on ``doc_id`` (null-safe). ``ids`` must be materialized and distinct."""
    return split_by_ids(docs, ids)[0]


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into ``(unmatched, matched)`` rows by ``doc_id``. ``ids`` must be materialized and distinct.

    A plain join would shuffle every text to select a few. Instead, the ids are hashed into a fixed-size 8 MB Bloom
    filter and only possible matches are joined. With too many ids for the filter to help, all rows are joined.
    """

    def join_ids(rows: DataFrame, how: str) -> DataFrame:
        return rows.alias("rows").join(
            ids.alias("ids"), F.expr("rows.doc_id <=> ids.doc_id"), how
        )

    if ids.count() > 32 * _FILTER_WORDS:
        return join_ids(docs, "left_anti"), join_ids(docs, "left_semi")
    word_index = f"pmod(xxhash64(string(doc_id)) >> 6, {_FILTER_WORDS})"
    bit_mask = "shiftleft(1L, int(xxhash64(string(doc_id)) & 63))"
    bloom_filter = (
        ids.groupBy(F.expr(f"{word_index} AS word"))
        .agg(F.expr(f"bit_or({bit_mask}) AS bits"))
        .alias("filter")
    )
    is_set = F.expr(f"filter.word = {word_index} AND filter.bits & {bit_mask} <> 0")
    unmatched, candidates = (
        docs.join(F.broadcast(bloom_filter), is_set, how)
        for how in ("left_anti", "left_semi")
    )
    return unmatched.union(join_ids(candidates, "left_anti")), join_ids(
        candidates, "left_semi"
    )
