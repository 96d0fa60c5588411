"""Test splitting skewed groups into chunks and filtering rows by ID."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.llm import groups
from starmart.llm.groups import assign_chunks, split_by_ids, exclude_ids
from starmart.sources.scratch import scratch_folder
from tests.support import to_multiset, make_df


def test_assign_chunks_splits_hot_key_evenly_and_keeps_small_groups_intact(wide_spark):
    df = wide_spark.range(9000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id div 100) AS key"
    )
    chunked_df = assign_chunks(
        df, ["key"], "id", F.lit(1 / 200), scratch_folder(wide_spark, "chunks")
    )
    chunk_sizes = to_multiset(chunked_df, "key", "chunk")
    assert chunk_sizes.total() == 9000 and max(chunk_sizes.values()) < 260
    assert {chunk for key, chunk in chunk_sizes if key >= 0} == {0}


@pytest.mark.parametrize("words", [1, 4, 2**20])
def test_id_filtering_is_exact_regardless_of_bitset_saturation(
    wide_spark, monkeypatch, words
):
    monkeypatch.setattr(groups, "_FILTER_WORDS", words)
    rows = [(doc_id, "word") for doc_id in (None, *range(-500, 500))] * 2
    excluded_ids = {None, *range(-500, 500, 10)}
    ids_df = make_df(
        wide_spark, [(doc_id,) for doc_id in excluded_ids], "doc_id bigint"
    )
    docs = make_df(wide_spark, rows, "doc_id int, word string")
    assert to_multiset(exclude_ids(docs, ids_df)) == to_multiset(
        row for row in rows if row[0] not in excluded_ids
    )
    assert to_multiset(split_by_ids(docs, ids_df)[1]) == to_multiset(
        row for row in rows if row[0] in excluded_ids
    )
