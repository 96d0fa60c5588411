"""Label cleaning, holdout splitting and sampling of classifier training data."""

from __future__ import annotations

from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tasks import sanitise_text
from starmart.sources.scratch import temporary_folder, materialize_with_metrics


class LabelledSample(NamedTuple):
    texts: pa.Array
    labels: np.ndarray


def is_held_out(id_col: str = "doc_id", num_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold, one of ``num_folds`` assigned by the CRC-32 of its id."""
    return F.crc32(F.col(id_col).cast("string")) % num_folds == 0


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``. Values other than 0 and 1 are ignored, and conflicts resolve to 1."""
    int_labels = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    return (
        int_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def is_sample_candidate(hash_col: Column, sample_size: int, total_rows: int) -> Column:
    """Return whether a 64-bit hash is among roughly the lowest ``2 * sample_size`` of ``total_rows`` hashes.

    Pre-filtering on this stops every task from contributing its own ``sample_size`` rows to the final selection.
    """
    return (
        hash_col
        <= min((2 * sample_size + 50) * 2**64 // max(total_rows, 1), 2**64 - 1) - 2**63
    )


def collect_bounded_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Collect full texts for single-process training, up to ``max_rows`` rows and ``max_bytes`` bytes per label.

    ``labels`` is the output of ``clean_labels``. Texts are deduplicated per label and sampled in hash order, so the
    sample is independent of ids and partitioning, and a large group of duplicates cannot dominate it.
    """
    texts = docs.select("doc_id", sanitise_text("text").alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    sizes = texts.select("doc_id", "draw", F.octet_length("text").alias("size")).join(
        labels, "doc_id"
    )
    with temporary_folder(docs.sparkSession, "draws") as scratch:
        label_counts_expr = "array(count_if(label = 0), count_if(label = 1))"
        sizes, metrics = materialize_with_metrics(
            sizes.drop("doc_id").distinct(), scratch, totals=label_counts_expr
        )
        is_candidate = F.array(
            *(
                is_sample_candidate(F.col("draw"), max_rows, total)
                for total in metrics["totals"]
            )
        )[F.col("label")]
        candidates = sorted(
            sizes.filter(is_candidate).select("label", "draw", "size").collect()
        )
    selected = []
    for _, rows in groupby(candidates, lambda row: row.label):
        remaining_bytes = max_bytes
        for label, text_hash, size in islice(rows, max_rows):
            if size <= remaining_bytes:
                remaining_bytes -= size
                selected.append((text_hash, label))
    hashes, classes = np.array(selected, np.int64).reshape(-1, 2).T
    hashes_df = docs.sparkSession.createDataFrame(pa.table({"draw": hashes}))
    sample = (
        texts.join(F.broadcast(hashes_df), "draw", "left_semi")
        .select("draw", "text")
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by("draw")
    return LabelledSample(
        sample["text"]
        .take(np.searchsorted(sample["draw"].to_numpy(), hashes))
        .combine_chunks(),
        classes,
    )
