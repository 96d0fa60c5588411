"""The four SCD Type 1 dimensions of the gold layer."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import DataFrame

from starmart.operators.members import (
    get_changed_members,
    get_latest_members,
    deduplicate_members,
    generate_surrogate_ids,
    apply_scd1_update,
)
from starmart.operators.merge import union_all
from starmart.plans.mart import Mart
from starmart.schemas import Dimension
from starmart.sources.scratch import temporary_folder, materialize_with_metrics

_OBSERVATIONS = "_sightings"


def upsert_dimension(
    mart: Mart,
    dimension: Dimension,
    silver: DataFrame,
    *,
    defer_dates: bool = False,
    **notes: Any,
) -> None:
    """Run an SCD Type 1 upsert: keep existing ids, take attributes from the latest sale and give new members ids.

    A missing table is treated as empty, so the initial load needs no flag. Ids are committed before any fact row
    references them, and a failure leaves the old table in place. Ids are generated only for new members, and an
    unchanged dimension is not rewritten.

    With ``defer_dates``, updates that only advance ``last_date_id`` also skip the rewrite. They are staged
    alongside the table, included in every later upsert, and applied with the next insert or attribute change.
    """
    table = mart.dimensions[dimension]
    members = get_latest_members(silver, dimension)
    max_reserved_id = table.note("reserved_up_to")
    staging_folder = table.folder / _OBSERVATIONS
    if pending_batch_id := table.note("sightings"):
        members = deduplicate_members(
            members.unionByName(
                mart.spark.read.parquet((staging_folder / pending_batch_id).path)
            ),
            dimension,
        )
    with temporary_folder(mart.spark, "members") as scratch:
        if not table.exists():
            table.replace(
                generate_surrogate_ids(
                    members, table.read(), dimension, max_reserved_id, scratch
                ),
                **notes,
            )
            return
        changes_df, metrics = materialize_with_metrics(
            get_changed_members(members, table.read(), dimension),
            scratch / "changed",
            new="count_if(is_new)",
            renamed="count_if(is_renamed)",
            seen_again="count_if(NOT is_new)",
        )

        def apply_changes(stored: DataFrame) -> DataFrame:
            dfs = [
                (
                    apply_scd1_update(
                        stored, changes_df.filter("NOT is_new"), dimension
                    )
                    if metrics["seen_again"]
                    else stored
                )
            ]
            if metrics["new"]:
                dfs.append(
                    generate_surrogate_ids(
                        changes_df.filter("is_new"),
                        stored,
                        dimension,
                        max_reserved_id,
                        scratch / "new",
                    )
                )
            return union_all(dfs)

        if (
            metrics["new"]
            or metrics["renamed"]
            or (metrics["seen_again"] and not defer_dates)
        ):
            table.update(apply_changes, sightings=None, **notes)
        elif metrics["seen_again"]:
            batch_id = uuid.uuid4().hex
            changes_df.select(*members.columns).write.parquet(
                (staging_folder / batch_id).path
            )
            table.annotate(sightings=batch_id, **notes)
        else:
            table.annotate(**notes)
