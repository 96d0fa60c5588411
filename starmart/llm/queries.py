"""Queries that run each operator on a full table from a data directory, with production parameters.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text),
each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe
from starmart.llm.archive import list_pages, store_pages
from starmart.llm.chat import render_conversations
from starmart.llm.incidence import SimilarityConfig
from starmart.llm.jaccard import group_near_duplicates
from starmart.llm.labels import is_held_out
from starmart.llm.neighbour_graph import build_index
from starmart.llm.neighbour_search import find_nearest_neighbours
from starmart.llm.packing import split_into_pieces, pack_pieces
from starmart.llm.quality_model import fit_quality, score_quality, with_statistics
from starmart.llm.quality_rules import evaluate_documents
from starmart.llm.toxicity import fit_toxicity, score_toxicity
from starmart.llm.warc import read_warc
from starmart.sources.scratch import scratch_folder, materialize

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_corpus(spark, data_dir, "labels").filter(~is_held_out())


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize the documents and split them into pieces that fit in a training sequence."""
    return split_into_pieces(
        docs,
        bpe.CompiledByteBpe(bpe.get_tokenizer_path(TOKENIZER)),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicting toxic at 0.5 or above."""
    docs = read_corpus(spark, data_dir, "documents")
    return _select_predictions(
        score_toxicity(docs, fit_toxicity(docs, read_training_labels(spark, data_dir))),
        0.5,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality, predicting good at 0.3 or above."""
    features_df = materialize(
        with_statistics(read_corpus(spark, data_dir, "documents")).select(
            "doc_id", "statistics"
        )
    )
    return _select_predictions(
        score_quality(
            features_df, fit_quality(features_df, read_training_labels(spark, data_dir))
        ),
        0.3,
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts, ``kept`` flag and host verdict."""
    return evaluate_documents(read_corpus(spark, data_dir, "documents")).drop("n_lines")


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 85%."""
    groups = group_near_duplicates(
        read_corpus(spark, data_dir, "documents"), SimilarityConfig(words=4, percent=85)
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer = bpe.ByteBpe(bpe.get_tokenizer_path(TOKENIZER))
    return bpe.round_trip(
        read_corpus(spark, data_dir, "documents"), tokenizer
    ).selectExpr(
        "doc_id",
        f"octet_length(ids) div {bpe.ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's training sequence and offset, with a checksum of its token ids."""
    pieces = build_training_pieces(read_corpus(spark, data_dir, "documents"))
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a content-addressed store, export them as WARC files, and list the pages read back."""
    folder = scratch_folder(spark, "archive")
    store_pages(read_corpus(spark, data_dir, "pages"), (folder / "store").path).export(
        (folder / "warc").path
    )
    return list_pages(read_warc(spark, (folder / "warc").path))


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every embedding whose id is divisible by 20."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), 20
    ).rows


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, excluding snapshots and duplicates of other conversations."""
    return render_conversations(read_corpus(spark, data_dir, "conversations"))


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
