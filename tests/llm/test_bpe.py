"""Test byte-level BPE against the tokenizers library as a reference implementation."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import bpe
from starmart.llm.queries import TOKENIZER
from tests.llm.brute_force import id_bytes, library_tokenizer, token_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

# Fragments whose token boundaries depend on the surrounding characters.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　aZé漢1٣'.<|—«",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|endof",
]


@pytest.fixture(scope="module", params=[bpe.ByteBpe, bpe.CompiledByteBpe])
def tokenizer(request) -> bpe.ByteBpe:
    return request.param(bpe.get_tokenizer_path(TOKENIZER))


@settings(max_examples=600, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        max_size=6,
    )
)
def test_batch_encoding_matches_reference_and_round_trips(tokenizer, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [id_bytes(token_ids(text)) for text in texts]
    assert tokenizer.decode(encoded).to_pylist() == texts


@pytest.mark.parametrize(
    "word", ["a" * 50_001, "ab" * 999, "=" * 333, "thethethe" * 40]
)
def test_merge_handles_ties_and_stale_entries_in_long_words(tokenizer, word):
    assert tokenizer.merge(word) == token_ids(word)


def test_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 30)
    for text in ("one two three four five", "five four and one"):
        assert tokenizer.encode(pa.array([text])).to_pylist() == [
            id_bytes(token_ids(text))
        ]


def test_decoding_arbitrary_ids_matches_reference(tokenizer):
    random = Random(1)
    id_sequences = [
        [
            random.choice([random.randrange(256), random.randrange(50_300)])
            for _ in range(9)
        ]
        for _ in range(500)
    ]
    expected = library_tokenizer().decode_batch(id_sequences, skip_special_tokens=False)
    assert (
        tokenizer.decode(pa.array(map(id_bytes, id_sequences))).to_pylist() == expected
    )


def test_edge_case_rows_round_trip_in_spark(spark):
    tokenizer = bpe.ByteBpe(bpe.get_tokenizer_path(TOKENIZER))
    texts = [*EDGE_CASE_TEXTS, generate_prose(Random(2), 200_000)]
    docs = with_conflicting_columns(documents(spark, texts))
    decoded_df = bpe.decode(bpe.encode(docs.union(docs), tokenizer), tokenizer)
    expected = [
        (doc_id, id_bytes(token_ids(text)), text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert to_multiset(decoded_df, "doc_id", "ids", "text") == to_multiset(expected * 2)
    assert to_multiset(
        bpe.round_trip(docs, tokenizer), "doc_id", "ids", "decoded"
    ) == to_multiset(expected)
    assert bpe.encode(docs.limit(0), tokenizer).collect() == []
    assert bpe.decode(make_df(spark, [(None,)], "ids binary"), tokenizer).collect() == [
        (None, "")
    ]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.ByteBpe(bpe.get_tokenizer_path("word_bpe_49k.json"))
