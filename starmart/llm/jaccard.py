"""Exact n-gram Jaccard similarity join, as a blocked product of the document-by-shingle matrix and its transpose.

Documents with identical shingle sets share one matrix row. Rows are partitioned into blocks of bounded size, with
similar rows grouped together. A *tile* is the product of two blocks, and receives only the rows that share a prefix
column with a row of compatible size in the other block. Each tile's task accumulates overlaps one column panel at a
time and filters out pairs below the minimum overlap for their sizes. Shingles are compared by 56-bit hashes; nothing
else is approximate.

These rules apply to every function here: a null or empty text has an empty set and matches nothing. Rows with a null
``doc_id`` are ignored, duplicate rows count once, and if an id has conflicting texts, the greatest is used. Two
documents are linked if their similarity is at or above the threshold. Empty input produces empty output. Only
``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import arrays
from starmart.llm.groups import assign_chunks, split_by_ids
from starmart.llm.incidence import (
    SimilarityConfig,
    build_matrix_rows,
    profile_shingle_sets,
)
from starmart.llm.tasks import sanitise_text, workspace
from starmart.operators.components import find_connected_components
from starmart.operators.joins import lookup_join
from starmart.sources.folders import Folder
from starmart.sources.scratch import materialize, materialize_with_metrics

_BLOCK_ROWS, _BLOCK_ENTRIES = 1000, 1_000_000
_PANEL_COLUMNS = 1024

_STAR_EDGE_SCHEMA = "doc_id bigint, root bigint"


class SimilarPairs(NamedTuple):
    """Result of the similarity join.

    ``members`` has ``doc_id``, ``n_shingles`` and ``representative``, the smallest id with the same non-empty set.
    ``pairs`` has every link between representatives: ``left_id`` < ``right_id``, ``overlap`` and ``union_size``.
    """

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Find all similar pairs of distinct shingle sets. Output can be quadratic in the size of a near-duplicate group."""
    with workspace(docs.sparkSession, "pairs") as scratch:
        members, matrix = _build_matrix(docs, config, scratch)
        schema = "left_id bigint, right_id bigint, overlap bigint, union_size bigint"
        return SimilarPairs(
            members.drop("copies"),
            materialize(matrix.multiply(matrix.all_tiles(), _build_pairs, schema)),
        )


def count_links(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Count the other documents each one links to. Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Links are counted within each tile, so the result has one row per document regardless of the number of links.
    Every candidate pair is compared; ``group_near_duplicates`` returns the same groups at lower cost.
    """
    with workspace(docs.sparkSession, "links") as scratch:
        members, matrix = _build_matrix(docs, config, scratch)
        member_counts = materialize(
            members.groupBy("representative").agg(F.expr("count(*) AS equals"))
        )
        tiles = lookup_join(
            matrix.all_tiles(),
            member_counts.withColumnRenamed("representative", "doc_id"),
            ["doc_id"],
        )
        star_edges = materialize(
            matrix.multiply(
                tiles,
                _build_star_edges_with_counts,
                f"{_STAR_EDGE_SCHEMA}, links bigint",
            ),
            scratch / "found",
        )
        link_counts = materialize(
            star_edges.groupBy(F.col("doc_id").alias("representative")).agg(
                F.sum("links").alias("links")
            )
        )
        components = _with_components(members, star_edges.drop("links"))
    with_counts = lookup_join(
        components,
        member_counts.join(link_counts, "representative", "left"),
        ["representative"],
        keys_from=members,
    )
    return with_counts.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "equals - 1 + coalesce(links, 0) AS n_links",
    )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and ``copies`` (input rows with that id).

    ``component_id`` is the smallest id in the document's connected component. Pairs are never emitted from their
    tile. The first pass multiplies each block by itself and its most central document, which connects most of each
    near-duplicate group in linear time. The second pass covers all pairs not already connected by the first.
    """
    with workspace(docs.sparkSession, "groups") as scratch:
        members, matrix = _build_matrix(docs, config, scratch)
        first_pass_edges = materialize(
            matrix.multiply(
                matrix.tiles_by_leader(), _build_star_edges, _STAR_EDGE_SCHEMA
            ),
            scratch / "first",
        )
        rooted_postings = lookup_join(
            matrix.postings, first_pass_edges.filter("doc_id <> root"), ["doc_id"]
        )
        rooted_postings = materialize(
            rooted_postings.withColumn("root", F.coalesce("root", "doc_id")),
            scratch / "rooted",
        )
        hub_root = F.expr("max(IF(doc_id = hub.doc_id, root, NULL)) AS main")
        multi_root_columns = (
            rooted_postings.groupBy("column")
            .agg(hub_root, F.expr("min(root) <> max(root) AS divided"))
            .filter("divided")
        )
        unresolved_postings = lookup_join(
            rooted_postings,
            materialize(multi_root_columns, scratch / "divided"),
            ["column"],
            "inner",
        )
        tiles = matrix.tiles_around(
            unresolved_postings.withColumn("is_open", F.expr("root <> main"))
        )
        second_pass_edges = materialize(
            matrix.multiply(tiles, _build_star_edges, _STAR_EDGE_SCHEMA),
            scratch / "second",
        )
        return _with_components(
            members, first_pass_edges.union(second_pass_edges)
        ).select("doc_id", "n_shingles", "component_id", "copies")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unmodified row with the smallest ``doc_id`` per near-duplicate group."""
    duplicates = group_near_duplicates(docs, config).filter(
        "doc_id <> component_id OR copies > 1"
    )
    duplicates, metrics = materialize_with_metrics(
        duplicates, repeated="count_if(doc_id = component_id)"
    )
    unique_docs, duplicate_docs = split_by_ids(
        docs.filter("doc_id IS NOT NULL"), duplicates.select("doc_id")
    )
    if not metrics["repeated"]:
        return unique_docs
    repeated_id_docs = duplicate_docs.join(
        duplicates.filter("doc_id = component_id"), "doc_id", "left_semi"
    )
    deduplicated = repeated_id_docs.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), sanitise_text("text")).alias("row")
    )
    return unique_docs.unionByName(deduplicated.select("row.*"))


def _with_components(members: DataFrame, star_edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id reachable from each member's representative through ``star_edges``."""
    components = find_connected_components(star_edges, "doc_id", "root")
    min_ids = components.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    component_lookup = materialize(
        lookup_join(components, min_ids, ["component"]).selectExpr(
            "doc_id AS representative", "smallest"
        )
    )
    component_id = F.coalesce("smallest", "representative")
    return (
        lookup_join(members, component_lookup, ["representative"])
        .withColumn("component_id", component_id)
        .drop("smallest")
    )


def _build_matrix(
    docs: DataFrame, config: SimilarityConfig, scratch: Folder
) -> tuple[DataFrame, _IncidenceMatrix]:
    """Return the document-to-representative mapping and the incidence matrix of the representatives."""
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        sanitise_text("text").alias("text"),
    )
    texts = texts.filter("doc_id IS NOT NULL")
    profiles, metrics = materialize_with_metrics(
        profile_shingle_sets(texts, config)
        .groupBy("doc_id")
        .agg(
            F.expr("max(size) AS size"),
            F.expr("max(fingerprint) AS fingerprint"),
            F.expr("min(fingerprint) <> max(fingerprint) AS disputed"),
            F.expr("count(*) AS copies"),
        ),
        scratch / "profiles",
        entries="coalesce(sum(size), 0)",
        disputed="count_if(disputed)",
    )
    if metrics["disputed"]:
        texts, profiles = _resolve_id_conflicts(texts, profiles, config, scratch)
    distinct_sets = (
        profiles.filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(F.min("doc_id").alias("first"))
    )
    distinct_sets = materialize(distinct_sets, scratch / "sets")
    members = lookup_join(
        profiles, distinct_sets.drop("size"), ["fingerprint"]
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(first, doc_id) AS representative",
        "copies",
    )
    rows = build_matrix_rows(
        texts,
        distinct_sets.selectExpr("first AS doc_id", "size"),
        metrics["entries"],
        config,
    )
    return materialize(members), _IncidenceMatrix(
        materialize(rows, scratch / "rows"), config, scratch
    )


def _resolve_id_conflicts(
    texts: DataFrame, profiles: DataFrame, config: SimilarityConfig, scratch: Folder
) -> tuple[DataFrame, DataFrame]:
    """Resolve ids with conflicting shingle sets to their greatest text in both tables. Other texts are not shuffled."""
    conflicting_ids = materialize(
        profiles.filter("disputed").select("doc_id", "copies"), scratch / "disputed"
    )
    consistent_texts, conflicting_texts = split_by_ids(
        texts, conflicting_ids.select("doc_id")
    )
    resolved_texts = materialize(
        conflicting_texts.groupBy("doc_id").agg(F.max("text").alias("text")),
        scratch / "winners",
    )
    resolved_profiles = profile_shingle_sets(resolved_texts, config).join(
        conflicting_ids, "doc_id"
    )
    profiles = (
        profiles.filter("NOT disputed").drop("disputed").unionByName(resolved_profiles)
    )
    return consistent_texts.unionByName(resolved_texts), materialize(
        profiles, scratch / "settled"
    )


class _IncidenceMatrix:
    """Materialized matrix rows, with an inverted index (``postings``) of the prefix columns shared by two or more rows.

    A column's ``hub`` is its document with the fewest private shingles, which is the closest to the source the others
    were copied from. A document's ``leader`` is the best hub among its columns, so similar documents share a leader.

    The symmetric difference of two linked sets is at most a fixed fraction of their combined size, and every private
    shingle counts against that budget. A document's *slack* is its unused part of the budget. It is pruned from a
    column if no other document there has enough slack to cover its deficit, which avoids comparing the many pages
    that add a little unique content to a shared template. Hubs are chosen after pruning, because a column's other
    postings are checked against the component of its hub's posting.
    """

    def __init__(self, rows: DataFrame, config: SimilarityConfig, scratch: Folder):
        self._rows = rows.drop("prefix")
        self._percent = config.percent
        self._steps = scratch
        slack_expr = (
            f"{100 - config.percent} * size - {100 + config.percent} * private AS slack"
        )
        postings = rows.selectExpr(
            "explode(prefix) AS column", "doc_id", "size", "private", slack_expr
        )
        shared_columns = postings.groupBy("column").agg(
            F.expr("max(slack) AS most_slack"), F.expr("count(*) AS uses")
        )
        shared_columns = materialize(
            shared_columns.filter("uses > 1 AND most_slack >= 0"), scratch / "shared"
        )
        postings = lookup_join(postings, shared_columns, ["column"], "inner").filter(
            "slack + most_slack >= 0"
        )
        postings = materialize(
            postings.select("column", "doc_id", "size", "private"),
            scratch / "remaining",
        )
        hubs = postings.groupBy("column").agg(
            F.expr("min(struct(private, doc_id)) AS hub"), F.expr("count(*) AS uses")
        )
        postings = lookup_join(
            postings,
            materialize(hubs.filter("uses > 1"), scratch / "hubs"),
            ["column"],
            "inner",
        )
        self.postings = materialize(
            postings.select("column", "doc_id", "size", "hub"), scratch / "postings"
        )

    def tiles_by_leader(self) -> DataFrame:
        """Return the diagonal tiles, each including its block's leader."""
        blocks = self._blocks(self.postings.withColumn("is_open", F.lit(True)))
        return blocks.selectExpr(
            "explode(array(doc_id, leader)) AS doc_id", "block", "block AS other"
        ).distinct()

    def all_tiles(self) -> DataFrame:
        """Return tiles that cover every candidate pair exactly once."""
        return self.tiles_around(self.postings.withColumn("is_open", F.lit(True)))

    def tiles_around(self, postings: DataFrame) -> DataFrame:
        """Return tiles that cover every pair of ``postings`` in the same column where at least one has ``is_open`` set.

        Each posting is joined to the blocks that contain its column rather than to their individual documents.
        """
        postings = materialize(
            postings.select("column", "doc_id", "size", "hub", "is_open"),
            self._steps.unique("open"),
        )
        block_postings = postings.drop("hub").join(
            self._blocks(postings).drop("leader"), "doc_id"
        )
        block_postings = materialize(block_postings, self._steps.unique("placed"))
        block_stats = (
            block_postings.groupBy("column", F.col("block").alias("other"))
            .agg(
                F.expr("min(size) AS least"),
                F.expr("max(size) AS most"),
                F.expr("max(is_open) AS has_open"),
            )
            .selectExpr(
                "*", "explode(IF(has_open, array(true, false), array(true))) AS is_open"
            )
        )
        return (
            lookup_join(block_postings, block_stats, ["column", "is_open"], "inner")
            .filter(
                f"100 * size >= {self._percent} * least AND 100 * most >= {self._percent} * size"
            )
            .select("doc_id", "block", "other")
            .distinct()
        )

    def multiply(
        self,
        tiles: DataFrame,
        build_output: Callable[[pa.Table, _TileLinks], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle each ``doc_id`` to its (``block``, ``other``) tile and apply ``build_output`` to each tile's links.

        Any additional columns of ``tiles`` are passed through to the tile.
        """
        percent = self._percent

        def multiply_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by(
                [
                    ("is_right", "ascending"),
                    ("private", "ascending"),
                    ("doc_id", "ascending"),
                ]
            )
            return build_output(tile, _compute_tile_links(tile, percent))

        assignments = tiles.selectExpr(
            "*",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block > other AS is_right",
        ).drop("block", "other")
        tile_rows = lookup_join(
            materialize(assignments, self._steps.unique("tiles")),
            self._rows,
            ["doc_id"],
            "inner",
        )
        return tile_rows.groupBy("low", "high").applyInArrow(multiply_tile, schema)

    def _blocks(self, postings: DataFrame) -> DataFrame:
        """Assign each document a ``leader`` and a ``block``. Documents with an open posting go in separate blocks."""
        leader = F.expr("min(hub).doc_id AS leader")
        doc_leaders = postings.groupBy("doc_id", "size").agg(
            leader, F.expr("max(is_open) AS open")
        )
        block_fraction = F.greatest(
            F.col("size") / _BLOCK_ENTRIES, F.lit(1 / _BLOCK_ROWS)
        )
        chunked = assign_chunks(
            materialize(doc_leaders, self._steps.unique("led")),
            ["leader", "open"],
            "doc_id",
            block_fraction,
            self._steps,
        )
        return chunked.selectExpr(
            "doc_id", "leader", "xxhash64(leader, open, chunk) AS block"
        )


class _TileLinks(NamedTuple):
    """The linked pairs of a tile, as row indices."""

    left: np.ndarray
    right: np.ndarray
    overlap: np.ndarray


def _compute_tile_links(tile: pa.Table, percent: int) -> _TileLinks:
    """Find linked pairs by multiplying a tile's left rows by its right rows, or by themselves for a diagonal tile."""
    columns, offsets = arrays.flatten(tile["columns"], np.int64)
    sizes = tile["size"].to_numpy()
    row_idx = arrays.get_parent_indices(offsets)
    num_left = len(sizes) - int(tile["is_right"].to_numpy().sum())
    right_start = num_left % len(sizes)

    # Columns are indexed in order of first appearance, so the columns of a panel tend to belong to the same few rows.
    col_idx = pa.array(columns).dictionary_encode().indices.to_numpy()
    col_counts = np.bincount(col_idx)
    left_counts = np.bincount(col_idx, row_idx < num_left)
    is_shared = (
        (left_counts > 0) & (left_counts < col_counts)
        if right_start
        else col_counts > 1
    )
    row_idx = row_idx[is_shared[col_idx]]
    col_idx = (np.cumsum(is_shared) - 1)[col_idx[is_shared[col_idx]]]
    panel_idx, col_idx = np.divmod(col_idx, _PANEL_COLUMNS)
    order = np.argsort(panel_idx, kind="stable")

    overlap = np.zeros((num_left, len(sizes) - right_start), np.int32)
    for entries in np.split(order, arrays.get_run_offsets(panel_idx[order])[1:-1]):
        active_rows, dense_row_idx = np.unique(row_idx[entries], return_inverse=True)
        dense = np.zeros(
            (len(active_rows), col_idx[entries].max(initial=0) + 1), np.float32
        )
        dense[dense_row_idx, col_idx[entries]] = 1
        left = active_rows < num_left
        right = active_rows >= right_start
        overlap[np.ix_(active_rows[left], active_rows[right] - right_start)] += (
            dense[left] @ dense[right].T
        ).astype(np.int32)

    # overlap / (a + b - overlap) >= percent / 100, in integer arithmetic.
    is_linked = overlap * np.int64(100 + percent) >= percent * (
        sizes[:num_left, None] + sizes[right_start:]
    )
    left, right = np.nonzero(is_linked if right_start else np.triu(is_linked, 1))
    return _TileLinks(left, right + right_start, overlap[left, right].astype(np.int64))


def _build_pairs(tile: pa.Table, links: _TileLinks) -> pa.Table:
    ids = tile["doc_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    left_ids, right_ids = np.sort([ids[links.left], ids[links.right]], axis=0)
    union_sizes = sizes[links.left] + sizes[links.right] - links.overlap
    return pa.table(
        {
            "left_id": left_ids,
            "right_id": right_ids,
            "overlap": links.overlap,
            "union_size": union_sizes,
        }
    )


def _build_star_edges(tile: pa.Table, links: _TileLinks) -> pa.Table:
    """Map each linked document to the ``root`` (first row) of its connected component within the tile."""
    roots = np.arange(len(tile))
    left = links.left
    right = links.right
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    ids = tile["doc_id"].to_numpy()
    is_linked = np.bincount(roots)[roots] > 1
    return pa.table({"doc_id": ids[is_linked], "root": ids[roots[is_linked]]})


def _build_star_edges_with_counts(tile: pa.Table, links: _TileLinks) -> pa.Table:
    """Build star edges with each document's ``links`` count in the tile, weighting each neighbour by its ``equals``."""
    sources = np.concatenate([links.left, links.right])
    targets = np.concatenate([links.right, links.left])
    counts = np.bincount(sources, tile["equals"].to_numpy()[targets]).astype(np.int64)
    return _build_star_edges(tile, links).append_column(
        "links", pa.array(counts[counts > 0])
    )
