"""Rule-based document quality filters, with host-level verdicts based on failure rates.

A spam site can have pages that pass every rule, and a legitimate site can have an occasional symbol-heavy page.
Failures are therefore aggregated per host, and the verdict is joined back to its documents. Documents that fail a
base rule are always dropped. Of the rest, a *trusted* host keeps all, an *ordinary* host keeps those within the
symbol threshold, and a *rejected* host keeps none. Only built-in SQL functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.groups import exclude_ids
from starmart.operators.joins import lookup_join
from starmart.sources.scratch import materialize, materialize_with_metrics

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 5

# Captures the host of a URL, without scheme, user, "www.", port or path. Also matches a bare hostname.
_HOST_PATTERN = (
    r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
)

# Bounds on the prior weight, in documents. The minimum prevents one bad page from getting a host rejected. The
# maximum prevents a prior fitted to near-identical hosts from outweighing the evidence for a large outlier.
_PRIOR_WEIGHTS = (4.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two are the base rules; failing any of the first four counts against the host.

    A host is rejected if its smoothed failure rate exceeds both ``most_host_failures`` and the prior mean. It is
    trusted if that rate is at most ``trusted_host_failures``.
    """

    fewest_words: int = 10
    most_repeat_percent: int = 20
    most_symbols_per_100_words: int = 10
    most_duplicate_line_percent: int = 30
    most_host_failures: float = 0.5
    trusted_host_failures: float = 0.05


def text_counts(text: Column) -> dict[str, Column]:
    """Return the count expressions used by the rules, computed over the full text. All counts are 0 for null text.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by repeated 5-grams, including their first occurrence.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _evaluate_once(words, _count_repeated_words),
        "n_lines": F.size(lines),
    }
    return {name: count.cast("bigint") for name, count in counts.items()}


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return ``doc_id``, the ``text_counts``, ``base_failed``, ``kept`` and the host verdict for each input row.

    ``source_col`` holds a URL or hostname; null or blank values are treated as an ordinary host. Null or empty text
    fails the base rules. Duplicate rows are counted separately, a rate exactly at a threshold passes, and empty
    input returns no rows. Only ``doc_id``, ``text`` and ``source_col`` are read.
    """
    counts = text_counts(F.col("text"))
    host = F.nullif(
        F.regexp_extract(F.lower(F.trim(source_col)), _HOST_PATTERN, 1), F.lit("")
    )
    counts_df = materialize(
        docs.select(
            "doc_id",
            host.alias("host"),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    fails_base = f"n_words < {rules.fewest_words} OR 100 * n_repeat_words > {rules.most_repeat_percent} * n_words"
    fails_symbols = f"100 * n_symbols > {rules.most_symbols_per_100_words} * n_words"
    fails_dup_lines = (
        f"100 * n_dup_lines > {rules.most_duplicate_line_percent} * n_lines"
    )
    checked_df = counts_df.selectExpr(
        "*",
        f"{fails_base} AS base_failed",
        f"{fails_base} OR {fails_symbols} OR {fails_dup_lines} AS rule_failed",
    )
    verdicts = materialize(
        evaluate_hosts(checked_df, rules).select(
            "host", "host_failure_rate", "host_verdict"
        )
    )
    passes_host_filter = f"CASE host_verdict WHEN 'trusted' THEN true WHEN 'rejected' THEN false ELSE NOT {fails_symbols} END"
    return (
        lookup_join(checked_df, verdicts, ["host"])
        .fillna({"host_verdict": "ordinary"})
        .withColumn("kept", F.expr(f"NOT base_failed AND {passes_host_filter}"))
        .select(
            "doc_id", *counts, "base_failed", "kept", "rule_failed", *verdicts.columns
        )
    )


def evaluate_hosts(
    checked_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``rule_failed`` by ``host`` into counts, a smoothed ``host_failure_rate`` and a ``host_verdict``.

    The rate is the posterior mean under a beta prior fitted to all hosts.
    """
    host_counts, moments = materialize_with_metrics(
        checked_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.expr("count(*) AS documents"), F.expr("count_if(rule_failed) AS failures")
        ),
        mean="avg(failures / documents)",
        variance="var_pop(failures / documents)",
        noise="avg(1 / documents)",
    )
    prior_mean, prior_weight = estimate_beta_prior(**moments)
    rate = F.round(
        (F.col("failures") + prior_mean * prior_weight)
        / (F.col("documents") + prior_weight),
        9,
    )
    verdict = (
        F.when(rate > max(rules.most_host_failures, round(prior_mean, 9)), "rejected")
        .when(rate <= rules.trusted_host_failures, "trusted")
        .otherwise("ordinary")
    )
    return host_counts.withColumns({"host_failure_rate": rate, "host_verdict": verdict})


def filter_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), source_col: str = "source"
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose ``doc_id`` has no rejected row. Null ids are treated as equal."""
    rejected_ids = materialize(
        evaluate_documents(docs, rules, source_col)
        .filter("NOT kept")
        .select("doc_id")
        .distinct()
    )
    return exclude_ids(docs, rejected_ids)


def estimate_beta_prior(
    mean: float | None, variance: float | None, noise: float | None
) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments, returning its mean and weight in documents.

    ``mean`` and ``variance`` describe the observed rates. ``noise`` is the average of ``1 / documents`` across hosts,
    which is the fraction of the maximum possible variance expected from sampling noise alone.
    """
    min_weight, max_weight = _PRIOR_WEIGHTS
    mean = mean or 0.0
    if not 0 < mean < 1 or noise >= 1:
        return mean, max_weight
    overdispersion = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    return mean, max(1 / max(overdispersion, 1 / (max_weight + 1)) - 1, min_weight)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent, which keeps the cost near linear in the text length.
    """
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    )
    ngrams = F.transform(
        start_words, lambda _, i: F.concat_ws(" ", F.slice(words, i + 1, _WINDOW_WORDS))
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return F.aggregate(
            gaps,
            F.lit(0),
            lambda total, gap: total + F.least(gap, F.lit(_WINDOW_WORDS)),
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        n_repeated = _evaluate_once(
            _evaluate_once(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        )
        return F.when(F.size(F.array_distinct(ngrams)) == F.size(ngrams), 0).otherwise(
            n_repeated
        )

    return _evaluate_once(ngrams, count_from_ngrams)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]
