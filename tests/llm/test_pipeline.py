"""Test each corpus pipeline stage on edge-case rows. The credential is fake."""

from __future__ import annotations

from random import Random

import pytest

from corpus_pipeline import STAGES
from tests.llm import brute_force
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_prose, with_conflicting_columns
from tests.support import to_multiset, make_df

TEXT = generate_prose(Random(1), 200)
LONG = generate_prose(Random(2), 60_000)
TEXT_WITH_SECRET = f"{generate_prose(Random(3), 20)} password=hunter2hunter2"
TEXTS = [
    (1, TEXT),
    (1, TEXT),
    (2, TEXT),
    (3, None),
    (4, ""),
    (5, LONG),
    (6, TEXT_WITH_SECRET),
    (None, TEXT),
]
EXPECTED = {
    "toxicity": TEXTS,
    "quality_rules": [row for row in TEXTS if row[1]],
    "near_duplicates": [TEXTS[0], *TEXTS[3:7]],
    "secret_scan": [
        (doc_id, text and text.replace("hunter2hunter2", "[REDACTED]"))
        for doc_id, text in TEXTS
    ],
}


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=[name for name, _ in STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(spark, sample_data, name, stage):
    data_dir = str(sample_data / "sf0.001")
    docs = with_conflicting_columns(
        make_df(spark, [(*row, None, None, None) for row in TEXTS], DOCUMENTS_SCHEMA)
    )
    result = stage(spark, docs, data_dir)
    if name in EXPECTED:
        assert result.dtypes == docs.dtypes and to_multiset(
            result, "doc_id", "text"
        ) == to_multiset(EXPECTED[name])
    else:
        pieces = result.selectExpr("doc_id", "piece", "start", "length", "crc32(ids)")
        assert to_multiset(pieces) == to_multiset(
            piece for row in TEXTS for piece in brute_force.pieces(*row)
        )
    assert stage(spark, docs.limit(0), data_dir).collect() == []
