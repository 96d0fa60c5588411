"""Cluster dealers or branches by the mix of model categories that they sell."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starmart.functions.sales import model_category, row_count
from starmart.operators.joins import lookup_join
from starmart.operators.ordering import number_rows
from starmart.sources.folders import Folder
from starmart.sources.scratch import checkpoint_frame, materialize

_ITERATIONS = 12


def count_sales_by_category(
    sales: DataFrame, key: str, weight: Column | None = None
) -> DataFrame:
    """Count ``sales`` per ``key`` and model category, optionally weighting each row by ``weight``."""
    return materialize(
        sales.filter(f"{key} IS NOT NULL AND model_id IS NOT NULL")
        .groupBy(key, model_category())
        .agg(row_count("sales") if weight is None else F.sum(weight).alias("sales"))
    )


def cluster_members(
    counts: DataFrame,
    key: str,
    k: int,
    seed: int,
    exponent: float = 1.0,
    weight: str = "1",
) -> DataFrame:
    """Return each member from ``count_sales_by_category`` with its ``row_count`` and a ``segment`` in ``[0, k)``.

    Runs k-means on sparse vectors of category shares. An ``exponent`` below 1 upweights small shares. ``weight`` is a
    SQL expression for the sample weight and may reference ``row_count``. The number of segments is capped at the
    number of distinct feature vectors.
    """
    category_index = number_rows(
        counts.select("model_category").distinct(), ["model_category"], "axis"
    )
    features = checkpoint_frame(
        lookup_join(counts, category_index, ["model_category"], "inner")
        .groupBy(key)
        .agg(
            F.expr("sum(sales) AS row_count"),
            F.expr("sort_array(collect_list(struct(axis, sales))) AS sold"),
        )
        .withColumn(
            "shares",
            F.expr(f"transform(sold.sales, each -> pow(each / row_count, {exponent}))"),
        )
        .select(
            key,
            "row_count",
            F.expr(f"double({weight}) AS weight"),
            _sparse_vector(category_index.count() + 1),
        )
        .sortWithinPartitions(key)
    )
    k = features.select("features").distinct().limit(k).count()
    if k < 2:
        return features.selectExpr(key, "row_count", "0 AS segment")
    kmeans = KMeans(
        k=k,
        seed=seed,
        maxIter=_ITERATIONS,
        tol=1e-3,
        weightCol="weight",
        predictionCol="segment",
    )
    return materialize(
        kmeans.fit(features).transform(features).select(key, "row_count", "segment")
    )


def segment_dealers(
    sales: DataFrame, centroids_dir: Folder, k: int = 6, seed: int = 42
) -> DataFrame:
    """Return each dealer's segment and distance to its centroid, and write the centroids to ``centroids_dir``."""
    counts = count_sales_by_category(sales, "dealer_id")
    segments = cluster_members(counts, "dealer_id", k, seed)
    shares = materialize(
        lookup_join(counts, segments, ["dealer_id"], "inner").withColumn(
            "share", F.expr("sales / row_count")
        )
    )
    # Both broadcasts below have one row per segment.
    segment_sizes = F.broadcast(segments.groupBy("segment").agg(row_count("dealers")))
    centroids = materialize(
        shares.groupBy("segment", "model_category")
        .agg(F.expr("sum(share) AS shares"))
        .join(segment_sizes, "segment")
        .selectExpr("segment", "model_category", "shares / dealers AS mean_share"),
        centroids_dir,
    )
    centroid_totals = centroids.groupBy("segment").agg(
        F.expr("sum(mean_share * mean_share) AS all_squares"),
        row_count("all_categories"),
    )
    dealer_totals = (
        lookup_join(shares, centroids, ["segment", "model_category"], "inner")
        .groupBy("dealer_id", "row_count", "segment")
        .agg(
            F.expr("sum(pow(share - mean_share, 2)) AS gaps"),
            F.expr("sum(mean_share * mean_share) AS squares"),
            row_count("categories"),
        )
    )
    unsold_squares_sql = (
        "IF(categories = all_categories, 0, greatest(all_squares - squares, 0))"
    )
    return dealer_totals.join(F.broadcast(centroid_totals), "segment").selectExpr(
        "dealer_id",
        "row_count",
        "segment",
        f"sqrt(gaps + {unsold_squares_sql}) AS distance",
    )


def _sparse_vector(size: int) -> Column:
    """Build a sparse vector of ``shares`` indexed by ``sold.axis``, via JSON since SQL has no constructor for one."""
    vector_sql = f"array(named_struct('type', 0, 'size', {size}, 'indices', sold.axis, 'values', shares))"
    return F.from_json(F.to_json(F.expr(vector_sql)), ArrayType(VectorUDT()))[0].alias(
        "features"
    )
