"""Test quality rule counts against brute force, and host-level classification. All sites and spam are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.quality_rules import (
    estimate_beta_prior,
    evaluate_documents,
    filter_documents,
)
from tests.llm.brute_force import rule_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_rule_counts_match_brute_force(spark):
    random = Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "\r\n",
        "\t",
        "#<",
        "é\U0001f697 ",
        "\xa0",
        "a b a b a ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(random.choices(fragments, k=random.randrange(40)))
            for _ in range(400)
        ),
    ]
    texts += [generate_prose(random, 30_000) * 2, "again " * 60_000]
    evaluated_df = evaluate_documents(with_conflicting_columns(documents(spark, texts)))
    assert to_multiset(evaluated_df, "doc_id", *COUNT_COLUMNS) == to_multiset(
        (doc_id, *rule_counts(text)) for doc_id, text in enumerate(texts)
    )


def test_rule_thresholds_are_inclusive(spark):
    def make_text(n_unique_words: int) -> str:
        return (
            "a b c d e "
            + " ".join(f"w{i}" for i in range(n_unique_words))
            + " a b c d e"
        )

    ten_words = "one two three four five six seven eight nine ten"
    evaluated_df = evaluate_documents(
        documents(
            spark,
            [make_text(40), make_text(39), ten_words, ten_words[:-4]],
            source=None,
        )
    )
    assert to_multiset(evaluated_df, "doc_id", "base_failed", "kept") == to_multiset(
        (doc_id, doc_id % 2 == 1, doc_id % 2 == 0) for doc_id in range(4)
    )


@pytest.mark.parametrize("session_name", ["spark", "wide_spark"])
def test_host_verdict_overrides_page_results_only_with_enough_pages(
    request, session_name
):
    random, rows = Random(2), []
    page_counts = {f"site{i}.example": (27, 3) for i in range(12)}
    page_counts |= {
        "https://user@WWW.Spam.example:8080/a?b": (5, 45),
        "spam.example/c": (5, 45),
    }
    page_counts |= {
        "sound.example": (198, 2),
        "unlucky.example": (1, 2),
        None: (2, 30),
        " ": (2, 30),
    }
    for source, (n_clean, n_spam) in page_counts.items():
        texts = [
            generate_prose(random, 40) + " $$$ ###" * (5 if i < n_spam else 0)
            for i in range(n_clean + n_spam)
        ]
        rows += [(len(rows) + i, text, source) for i, text in enumerate(texts)]
    docs = make_df(
        request.getfixturevalue(session_name),
        rows,
        "doc_id bigint, text string, source string",
    )
    host_stats = (
        evaluate_documents(docs)
        .groupBy("host", "host_verdict", "host_failure_rate")
        .agg(F.count_if("kept"))
        .collect()
    )
    assert {host: (verdict, n_kept) for host, verdict, _, n_kept in host_stats} == {
        **{f"site{i}.example": ("ordinary", 27) for i in range(12)},
        "spam.example": ("rejected", 0),
        "sound.example": ("trusted", 200),
        "unlucky.example": ("ordinary", 1),
        None: ("ordinary", 4),
    }
    failure_rates = {host: rate for host, _, rate, _ in host_stats}
    assert (
        failure_rates[None] is None
        and 0.1
        < failure_rates["site0.example"]
        < failure_rates["unlucky.example"]
        < 0.5
    )
    assert 0.8 < failure_rates["spam.example"] < 0.9


def test_estimate_beta_prior_recovers_true_parameters():
    rng = np.random.default_rng(3)
    sample_sizes = rng.integers(2, 80, 50_000)
    observed_rates = (
        rng.binomial(sample_sizes, rng.beta(4, 16, len(sample_sizes))) / sample_sizes
    )
    assert estimate_beta_prior(
        observed_rates.mean(), observed_rates.var(), (1 / sample_sizes).mean()
    ) == pytest.approx((0.2, 20), rel=0.05)


def test_filter_preserves_passing_rows_and_handles_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [generate_prose(Random(4), 50), *EDGE_CASE_TEXTS[:5]])
    )
    docs = docs.union(docs)
    assert to_multiset(filter_documents(docs)) == to_multiset(docs.filter("doc_id = 0"))
    assert filter_documents(docs.limit(0)).collect() == []
