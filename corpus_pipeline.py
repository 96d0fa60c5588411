"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. Every stage except the
last preserves the input columns, including extra columns with any name.

Null text is treated as empty: it is not toxic, fails the quality rules, has no duplicates or secrets, and packs
into one token. Text is never truncated. Duplicate rows and rows with a null id are dropped during near-duplicate
removal, where ties keep the smallest id. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.incidence import SimilarityConfig
from starmart.llm.jaccard import drop_near_duplicates
from starmart.llm.packing import pack_pieces
from starmart.llm.quality_rules import filter_documents
from starmart.llm.queries import (
    SEQUENCE_TOKENS,
    read_corpus,
    read_training_labels,
    build_training_pieces,
)
from starmart.llm.secret_scan import fit_tagger, redact_secrets
from starmart.llm.toxicity import drop_toxic, fit_toxicity
from starmart.sources.scratch import temporary_folder, materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, using a model fitted on the labelled data in ``sf_dir``."""
    return drop_toxic(
        docs,
        fit_toxicity(
            read_corpus(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
        ),
    )


def without_poor_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rejected by the source-level quality check."""
    return filter_documents(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80 percent similarity of five-word shingles, keeping the first document of each group."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and recompute ``n_chars``."""
    return redact_secrets(docs, fit_tagger(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences, returning each chunk's token ``ids``, ``sequence_id`` and ``offset``."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic),
    ("quality_rules", without_poor_quality),
    ("near_duplicates", without_near_duplicates),
    ("secret_scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temporary_folder(spark, "corpus") as staging_dir:
        for name, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), staging_dir / name)
        return materialize(final_stage(spark, docs, sf_dir))
