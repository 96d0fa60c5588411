"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from starmart.llm import incidence, jaccard
from starmart.llm.incidence import SimilarityConfig, compute_shingle_sets
from starmart.llm.jaccard import (
    drop_near_duplicates,
    count_links,
    group_near_duplicates,
    find_similar_pairs,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, fail_first_task_attempts


def apply_random_edits(random: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[random.randrange(len(words))] = generate_prose(
            random, random.randint(0, 3)
        )
    return " ".join(words)


def make_near_duplicate_texts(seed: int) -> list[str | None]:
    """Generate exact duplicates, a tree and a chain of edited variants, mostly boilerplate texts, and unrelated texts."""
    random = Random(seed)
    edit_tree = [generate_prose(random, 120)]
    edit_chain = [generate_prose(random, 150)]
    boilerplate = generate_prose(random, 80)
    for _ in range(150):
        edit_tree.append(
            apply_random_edits(random, random.choice(edit_tree), random.randint(0, 3))
        )
    for _ in range(40):
        edit_chain.append(apply_random_edits(random, edit_chain[-1], 2))
    boilerplate_texts = [
        f"{boilerplate} {generate_prose(random, random.randrange(25))}"
        for _ in range(80)
    ]
    short_texts = [
        " ".join(random.choices("abAB", k=random.randrange(9))) for _ in range(80)
    ]
    long_text = generate_prose(random, 20_000)
    texts = [
        *edit_tree,
        *edit_chain,
        *boilerplate_texts,
        *short_texts,
        *[edit_tree[3].upper()] * 40,
        long_text,
        apply_random_edits(random, long_text, 100),
        *EDGE_CASE_TEXTS,
    ]
    random.shuffle(texts)
    return texts


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the size limits so that a few hundred documents span many blocks and counting tasks."""
    monkeypatch.setattr(jaccard, "_BLOCK_ROWS", 12)
    monkeypatch.setattr(incidence, "_ENTRIES_PER_TASK", 9000)
    monkeypatch.setattr(incidence, "_FAN_OUT", 3)


@pytest.mark.parametrize("size", [1, 4, 5])
def test_shingle_set_sizes_match_brute_force(size):
    for texts in (
        [text or "" for text in make_near_duplicate_texts(1)],
        [""],
        ["a b"],
        [],
    ):
        _, offsets = compute_shingle_sets(pa.array(texts, pa.string()), size)
        assert list(offsets[1:] - offsets[:-1]) == [
            len(brute_force.shingles(text, size)) for text in texts
        ]


@pytest.mark.parametrize(
    ("session_name", "similarity"),
    [
        ("wide_spark", SimilarityConfig(4, 85)),
        ("spark", SimilarityConfig()),
        ("spark", SimilarityConfig(1, 95)),
    ],
)
def test_near_duplicate_groups_match_brute_force(
    request, small_blocks, session_name, similarity
):
    texts = make_near_duplicate_texts(similarity.words)
    shingle_sets = {
        doc_id: brute_force.shingles(text, similarity.words)
        for doc_id, text in enumerate(texts)
    }
    component_ids = brute_force.connected_components(
        shingle_sets, brute_force.links(shingle_sets, similarity.percent)
    )
    groups = group_near_duplicates(
        documents(request.getfixturevalue(session_name), texts), similarity
    )
    assert to_multiset(groups) == to_multiset(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id], 1)
        for doc_id in shingle_sets
    )


@pytest.mark.parametrize(
    ("similarity", "length"),
    [(SimilarityConfig(4, 85), 26), (SimilarityConfig(5, 80), 20)],
)
def test_templated_pages_stay_grouped_when_one_page_is_below_threshold(
    spark, small_blocks, similarity, length
):
    template = [f"word{i}" for i in range(length)]
    # The first page wins the tie-break for fewest unshared shingles, but is one word too short to match any other page.
    bodies = [template[:-1], *[template] * 150]
    texts = [
        " ".join([*body, f"own{doc_id}", f"end{doc_id}"])
        for doc_id, body in enumerate(bodies)
    ]
    shingle_sets = {
        doc_id: brute_force.shingles(text, similarity.words)
        for doc_id, text in enumerate(texts)
    }
    component_ids = brute_force.connected_components(
        shingle_sets, brute_force.links(shingle_sets, similarity.percent)
    )
    groups = group_near_duplicates(documents(spark, texts), similarity)
    assert len(to_multiset(groups, "component_id")) == 2
    assert to_multiset(groups) == to_multiset(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id], 1)
        for doc_id in shingle_sets
    )


def test_similar_pairs_match_brute_force_over_representatives(spark, small_blocks):
    texts = make_near_duplicate_texts(2)
    representatives = {}
    shingle_sets = {
        doc_id: brute_force.shingles(text, 5) for doc_id, text in enumerate(texts)
    }
    expected_members = [
        (
            doc_id,
            len(shingles),
            representatives.setdefault(shingles, doc_id) if shingles else doc_id,
        )
        for doc_id, shingles in shingle_sets.items()
    ]
    result = find_similar_pairs(documents(spark, texts), SimilarityConfig(5, 70))
    assert to_multiset(result.members) == to_multiset(expected_members)
    assert to_multiset(result.pairs) == to_multiset(
        brute_force.links(
            {doc_id: shingles for shingles, doc_id in representatives.items()}, 70
        )
    )


def test_link_counts_match_brute_force(spark, small_blocks):
    texts = make_near_duplicate_texts(3)
    shingle_sets = {
        doc_id: brute_force.shingles(text, 5) for doc_id, text in enumerate(texts)
    }
    links = brute_force.links(shingle_sets, 80)
    component_ids = brute_force.connected_components(shingle_sets, links)
    link_counts = Counter(doc_id for link in links for doc_id in link[:2])
    docs = with_conflicting_columns(documents(spark, texts))
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id], link_counts[doc_id])
        for doc_id in shingle_sets
    ]
    assert to_multiset(
        count_links(docs.union(docs.filter("doc_id < 30")))
    ) == to_multiset(expected)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{letter}{i}" for i in range(count))
        for letter, count in zip("aabb", (23, 20, 23, 19))
    ]
    groups = group_near_duplicates(documents(spark, texts), SimilarityConfig(4, 85))
    assert to_multiset(groups, "n_shingles", "component_id") == to_multiset(
        [(20, 0), (17, 0), (20, 2), (16, 3)]
    )


def test_keeps_one_row_per_group_with_duplicate_ids(spark):
    text = generate_prose(Random(3), 200)
    rows = [
        (7, text),
        (7, text),
        (9, text + " more"),
        (None, "alone"),
        (3, None),
        (4, None),
    ]
    rows += [(5, "a " + text), (5, "zz other")]
    docs = with_conflicting_columns(make_df(spark, rows, "doc_id bigint, text string"))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [(7, text), (3, None), (4, None), (5, "zz other")]
    )


def test_task_retries_do_not_change_groups(spark):
    text = generate_prose(Random(4), 200)
    docs = fail_first_task_attempts(
        documents(spark, [text, "other", f"{text} more", text])
    )
    assert to_multiset(
        group_near_duplicates(docs), "doc_id", "component_id"
    ) == to_multiset([(0, 0), (1, 1), (2, 0), (3, 0)])


def test_empty_input_produces_no_groups(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    assert count_links(documents(spark, [])).collect() == []
