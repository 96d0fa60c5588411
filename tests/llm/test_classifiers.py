"""Test the toxicity and quality classifiers on held-out texts. All toxic and low-quality samples are synthetic."""

from __future__ import annotations

from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.labels import LabelledSample, collect_bounded_sample, clean_labels
from starmart.llm.quality_model import (
    STATISTICS,
    fit_quality,
    score_quality,
    with_statistics,
)
from starmart.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity, train
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

LABELS_SCHEMA = "doc_id bigint, toxic int, quality int"
INSULTS = ["blockhead", "numbskull", "scoundrel", "nincompoop"]
MISSPELT_INSULTS = ["blokhead", "NUMBSKUL", "scoundrrel", "n1ncompoops"]


def make_toxic_text(random: Random, insults: list[str]) -> str:
    words = generate_prose(random, random.randint(30, 200)).split(" ")
    for _ in range(len(words) // 15):
        words.insert(random.randrange(len(words)), random.choice(insults))
    return " ".join(words)


def junk(random: Random) -> str:
    words = generate_prose(random, random.randint(40, 300)).split()
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:2] * 60),
        "$$$ ".join(words),
    ]
    return random.choice(low_quality_texts)


def make_labelled_corpus(spark, make_bad_text, seed: int):
    """Return documents and labels. Every fifth text comes from `make_bad_text` and is labelled toxic and low quality."""
    random = Random(seed)
    texts = [
        (
            generate_prose(random, random.randint(30, 300))
            if doc_id % 5
            else make_bad_text(random)
        )
        for doc_id in range(400)
    ]
    labels = [
        (doc_id, int(doc_id % 5 == 0), int(doc_id % 5 != 0)) for doc_id in range(400)
    ]
    return documents(spark, texts), make_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit_toxicity(
        *make_labelled_corpus(
            spark, lambda random: make_toxic_text(random, INSULTS), seed=1
        )
    )


@pytest.fixture(scope="module")
def quality(spark):
    docs, labels = make_labelled_corpus(spark, junk, seed=2)
    return fit_quality(with_statistics(docs), labels)


@pytest.fixture(params=["toxicity", "quality"])
def score(request, toxicity, quality):
    if request.param == "toxicity":
        return lambda docs: score_toxicity(docs, toxicity)
    return lambda docs: score_quality(with_statistics(docs), quality)


@pytest.mark.parametrize(
    ("insults", "least_recall"), [(INSULTS, 1), (MISSPELT_INSULTS, 0.9)]
)
def test_drops_toxic_texts_including_unseen_spellings(
    spark, toxicity, insults, least_recall
):
    docs, _ = make_labelled_corpus(
        spark, lambda random: make_toxic_text(random, insults), seed=3
    )
    dropped_rows = to_multiset(docs) - to_multiset(drop_toxic(docs, toxicity))
    toxic_rows = to_multiset(docs.filter("doc_id % 5 = 0"))
    assert dropped_rows <= toxic_rows and len(dropped_rows) >= least_recall * len(
        toxic_rows
    )


def test_learns_rare_words_in_large_toxic_vocabulary():
    random = Random(7)
    # Random strings act as synthetic insults. Each text uses only one, so the model must learn all of them.
    common_insults, rare_insults = (
        ["".join(random.choices(ascii_lowercase, k=8)) for _ in range(100)]
        for _ in range(2)
    )
    clean_texts = [generate_prose(random, random.randint(30, 200)) for _ in range(3300)]
    toxic_texts = [
        make_toxic_text(random, [insult])
        for insult in common_insults * 20 + rare_insults * 13
    ]
    model = train(
        LabelledSample(
            pa.array(clean_texts[:-100] + toxic_texts[:-100]), np.repeat([0, 1], 3200)
        )
    )
    flagged_counts = [
        int(sum(model.score(pa.array(texts[-100:])).to_numpy() >= 0.5))
        for texts in (clean_texts, toxic_texts)
    ]
    assert flagged_counts == [0, 100]


def test_toxic_passage_scores_equally_at_start_and_end_of_long_text(toxicity):
    clean_text = generate_prose(Random(4), 100_000)
    toxic_passage = " ".join(INSULTS * 3000)
    start_score, end_score, clean_score = toxicity.score(
        pa.array(
            [
                f"{toxic_passage} {clean_text}",
                f"{clean_text} {toxic_passage}",
                clean_text,
            ]
        )
    ).to_pylist()
    assert start_score == pytest.approx(end_score) and end_score > 0.5 > clean_score


@pytest.mark.parametrize("place", [0, 200, 256, 7777, 20_000])
def test_detects_toxic_passage_in_long_clean_text(toxicity, place):
    random = Random(place)
    words = generate_prose(random, 20_000).split()
    toxic_passage = make_toxic_text(random, INSULTS)
    mixed_text = " ".join([*words[:place], toxic_passage, *INSULTS, *words[place:]])
    mixed_score, clean_score = toxicity.score(
        pa.array([mixed_text, " ".join(words)])
    ).to_pylist()
    assert mixed_score > 0.5 > clean_score


def test_toxicity_score_is_max_over_sliding_windows(toxicity):
    random = Random(6)
    vocabulary = [*generate_prose(random, 150).replace(".", "").split(), *INSULTS]
    word_lists = [
        random.choices(vocabulary, k=length)
        for length in (0, 1, 255, 256, 257, 0, 384, 385, 1000)
    ]
    for words, score in zip(
        word_lists, toxicity.score(pa.array(map(" ".join, word_lists))).to_pylist()
    ):
        windows = [
            words[start : start + 256] for start in range(0, len(words) - 256, 128)
        ] + [words[-256:]]
        assert score == max(
            toxicity.score(pa.array([" ".join(window)]))[0].as_py()
            for window in windows
        )


def test_quality_model_classifies_held_out_texts(spark, quality):
    docs, _ = make_labelled_corpus(spark, junk, seed=5)
    assert (
        score_quality(with_statistics(docs), quality)
        .filter("(score >= 0.3) <> (doc_id % 5 <> 0)")
        .count()
        <= 2
    )


def test_quality_scores_match_two_class_gaussian_posterior(spark, quality):
    def log_density(gaussian, point: np.ndarray) -> float:
        mahalanobis_sq = (
            (point - gaussian.mean)
            @ np.linalg.inv(gaussian.covariance)
            @ (point - gaussian.mean)
        )
        return (
            np.log(gaussian.examples + 1)
            - (np.linalg.slogdet(gaussian.covariance)[1] + mahalanobis_sq) / 2
        )

    points = [
        quality.good.mean + step / 20 * (quality.poor.mean - quality.good.mean)
        for step in range(21)
    ]
    expected = [
        1
        / (
            1
            + np.exp(
                log_density(quality.poor, point) - log_density(quality.good, point)
            )
        )
        for point in points
    ]
    assert quality.score(pa.array(points)).to_pylist() == pytest.approx(expected)


def test_text_statistics_match_hand_computed_values(spark):
    rows = (
        with_statistics(
            documents(spark, ["GO GO on, 12#\nagain\nagain", "again", None])
        )
        .orderBy("doc_id")
        .collect()
    )
    stats = dict(zip(STATISTICS, rows[0].statistics))
    assert np.expm1([stats[name] for name in STATISTICS[:3]]) == pytest.approx(
        [6, 20 / 6, 2]
    )
    expected_ratios = [1 / 30, 1 / 30, 4 / 30, 2 / 30, 4 / 16, 2 / 16, 2 / 16, 1 / 13]
    assert np.sin([stats[name] for name in STATISTICS[3:]]) ** 2 == pytest.approx(
        expected_ratios
    )
    assert not any(rows[1].statistics[3:] + rows[2].statistics)


def test_edge_case_scores_depend_only_on_text(spark, score):
    docs = documents(spark, EDGE_CASE_TEXTS)
    scores = dict(score(docs).select("doc_id", "score").collect())
    assert (
        all(0 <= value <= 1 for value in scores.values())
        and scores[0] == scores[1]
        and scores[4] == scores[5]
    )
    rescored_rows = (
        score(with_conflicting_columns(docs.union(docs)).coalesce(1))
        .select("doc_id", "score")
        .collect()
    )
    assert len(rescored_rows) == 2 * len(scores) and dict(
        rescored_rows
    ) == pytest.approx(scores)
    assert score(docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [(0, 0, 1), (4, 0, 1), (5, None, 7), (None, 1, 0), (99, 1, 0)]]
)
def test_missing_class_yields_constant_passing_score(spark, labels):
    docs = documents(spark, EDGE_CASE_TEXTS)
    labels = make_df(spark, labels, LABELS_SCHEMA)
    ((toxicity_score,),) = to_multiset(
        score_toxicity(docs, fit_toxicity(docs, labels)), "score"
    )
    ((quality_score,),) = to_multiset(
        score_quality(
            with_statistics(docs), fit_quality(with_statistics(docs), labels)
        ),
        "score",
    )
    assert toxicity_score < 0.5 <= quality_score


def test_fit_handles_one_empty_text_per_class(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    labels = make_df(spark, [(0, 0, 0), (1, 1, 1)], LABELS_SCHEMA)
    toxicity_df = score_toxicity(docs, fit_toxicity(docs, labels))
    quality_df = score_quality(
        with_statistics(docs), fit_quality(with_statistics(docs), labels)
    )
    assert all(
        0 <= row.score <= 1 for row in toxicity_df.collect() + quality_df.collect()
    )


def test_sample_respects_limits_and_deduplicates_texts(spark):
    texts = ["copy"] * 50 + [f"text {i:02d}" for i in range(50)] + ["too long " * 20]
    rows = [(doc_id, doc_id % 2, None) for doc_id in range(101)] + [(1, 0, None)]
    docs = documents(spark, texts)
    labels = clean_labels(make_df(spark, rows, LABELS_SCHEMA), "toxic")
    assert np.bincount(
        collect_bounded_sample(docs, labels, 7, 10**6).labels
    ).tolist() == [7, 7]
    assert np.bincount(
        collect_bounded_sample(docs, labels, 100, 10**6).labels
    ).tolist() == [27, 26]
    assert (
        sum(map(len, collect_bounded_sample(docs, labels, 100, 30).texts.to_pylist()))
        <= 60
    )
