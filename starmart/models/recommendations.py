"""Recommend models that a branch has not sold yet, based on branches with a similar category mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.sales import row_count
from starmart.models.segments import count_sales_by_category, cluster_members
from starmart.operators.joins import lookup_join
from starmart.operators.merge import union_all
from starmart.operators.ordering import with_running_totals
from starmart.sources.scratch import materialize

_PAIR_KEYS = ["branch_id", "model_id"]

# Downweight branches with few sales when clustering, because their category mix is mostly noise.
_RELIABILITY_SQL = "row_count / (row_count + 15)"


def count_sales_by_pair(sales: DataFrame) -> DataFrame:
    """Count ``sales`` per (branch, model) pair, ignoring rows with a null key."""
    return sales.dropna(subset=_PAIR_KEYS).groupBy(*_PAIR_KEYS).agg(row_count("sales"))


def recommend_models(
    pair_counts: DataFrame, k: int = 5, num_segments: int = 24, seed: int = 42
) -> DataFrame:
    """Return the top ``k`` unsold models for each branch.

    Branches are clustered by category mix, which avoids pairwise comparisons. A model's ``score`` is the number of
    branches in the cluster that sell it, plus a fractional tiebreaker based on its overall branch count.
    ``pair_counts`` comes from ``count_sales_by_pair`` and is read several times.
    """
    counts = count_sales_by_category(pair_counts, "branch_id", weight=F.col("sales"))
    clusters = cluster_members(
        counts, "branch_id", num_segments, seed, exponent=0.5, weight=_RELIABILITY_SQL
    ).drop("row_count")
    segmented = lookup_join(pair_counts, clusters, ["branch_id"])
    branch_counts = segmented.groupBy("model_id", "segment").agg(row_count("peers"))
    scores = (
        branch_counts.groupBy("model_id")
        .agg(
            F.expr("map_from_entries(collect_list(struct(segment, peers))) AS peers"),
            F.expr("sum(peers) AS overall"),
        )
        .selectExpr("*", f"explode(sequence(0, {num_segments - 1})) AS segment")
        .selectExpr(
            "segment",
            "model_id",
            "coalesce(peers[segment], 0) + overall / (overall + 1) AS score",
        )
    )
    return _top_k_unsold(segmented, scores, k)


def recommend_popular_models(pair_counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the popularity baseline: each branch's top ``k`` unsold models by overall branch count."""
    scores = pair_counts.groupBy("model_id").agg(
        F.expr("0 AS segment"), F.expr("double(count(*)) AS score")
    )
    return _top_k_unsold(pair_counts.withColumn("segment", F.lit(0)), scores, k)


def count_hits(holdout: DataFrame, **recommendations: DataFrame) -> dict[str, int]:
    """Count the (branch, model) pairs in each set of recommendations that were sold in ``holdout``."""
    labelled = union_all(
        df.select(*_PAIR_KEYS, F.lit(name).alias("method"))
        for name, df in recommendations.items()
    )
    hits = labelled.join(count_sales_by_pair(holdout), _PAIR_KEYS, "left_semi")
    return (
        hits.agg(
            *(
                F.count_if(F.col("method") == name).alias(name)
                for name in recommendations
            )
        )
        .first()
        .asDict()
    )


def _top_k_unsold(sold_pairs: DataFrame, scores: DataFrame, k: int) -> DataFrame:
    """Return each branch's ``k`` unsold models with the highest scores in its ``segment``.

    These are found as the first gaps in the ranks of the models it has sold, so the cost scales with
    ``sold_pairs`` rather than with the cross join of branches and models.
    """
    sort_order = [F.desc("score"), F.asc("model_id")]
    ranking = materialize(
        with_running_totals(
            scores, {"models": "1L"}, sort_order, ["segment"]
        ).selectExpr("segment", "running_models AS rank", "model_id", "score")
    )
    rank_window = Window.partitionBy("branch_id").orderBy("rank")
    sold_ranks = lookup_join(sold_pairs, ranking, ["segment", "model_id"]).withColumns(
        {
            "sold_so_far": F.row_number().over(rank_window),
            "next_rank": F.lead("rank").over(rank_window),
        }
    )
    # Emit the rank gap before a branch's first sold model and after each one, as ranges of output positions.
    gaps = sold_ranks.selectExpr(
        "branch_id",
        "segment",
        f"""stack(2, 0, 1L, IF(sold_so_far = 1, least(rank - 1, {k}), 0),
                     sold_so_far, rank - sold_so_far + 1, least(next_rank - sold_so_far - 1, {k})
            ) AS (passed, first_place, last_place)""",
    )
    unsold_ranks = materialize(
        gaps.filter("first_place <= last_place")
        .withColumn(
            "place", F.expr("explode(sequence(int(first_place), int(last_place)))")
        )
        .selectExpr("branch_id", "segment", "place", "bigint(place + passed) AS rank")
    )
    return lookup_join(unsold_ranks, ranking, ["segment", "rank"], "inner").select(
        "branch_id", "place", "model_id", "score"
    )
