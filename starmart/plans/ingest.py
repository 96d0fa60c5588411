"""Ingest delivered CSV files into the source table as typed rows."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.delimited import parse_records
from starmart.operators.mapping import apply_mapping
from starmart.operators.merge import union_all
from starmart.plans.mart import Mart
from starmart.runlog import report_metrics
from starmart.schemas import REJECTED_LINES
from starmart.sources.deliveries import (
    data_lines,
    small_file_settings,
    read_lines,
    find_unread_files,
)
from starmart.sources.folders import Folder
from starmart.sources.scratch import observe_metrics, temporary_folder

_INGEST_METRICS = {
    "loaded_rows": "count_if(_refusal IS NULL)",
    "unconvertible_numbers": "coalesce(sum(rejected_values), 0)",
    "refused_lines": "count(_refusal)",
}


def ingest_files(mart: Mart, path: str, load_id: str | None = None) -> dict[str, int]:
    """Append the valid lines of a file or folder to the source table and quarantine the rest.

    Empty files and files that Spark treats as hidden each produce one quarantine row with no line. Rerunning
    appends the rows again; pass a ``load_id`` to make retries idempotent.
    """
    with small_file_settings(mart.spark):
        expected_files = Folder(mart.spark, path).files()
        return ingest_lines(
            mart,
            read_lines(mart.spark.read, path),
            load_id or f"ingest-{uuid.uuid4().hex}",
            expected_files,
        )


def ingest_lines(
    mart: Mart, lines: DataFrame, load_id: str, expected_files: Sequence[str] = ()
) -> dict[str, int]:
    """Write the lines of complete files as the next delivery, then report and return the ingest metrics.

    Lines are parsed and partitioned into valid and rejected in a single pass. The source table is committed last,
    so any load it contains is complete. Files in ``expected_files`` that yield no lines are rejected entirely.
    """
    metrics = dict.fromkeys(_INGEST_METRICS, 0)
    if not mart.source.has(load_id):
        with temporary_folder(
            mart.spark, "layouts"
        ) as scratch, mart.source.folder.staging() as staging:
            lines_with_layout, files_read = data_lines(lines, scratch)
            typed_df = apply_mapping(
                parse_records(lines_with_layout), keep=["file_name", "_refusal"]
            )
            typed_df, observation = observe_metrics(typed_df, **_INGEST_METRICS)
            metadata_columns = {
                "delivery_no": F.lit(len(mart.source.load_ids()) + 1),
                "refused": F.isnotnull("_refusal"),
            }
            typed_df.drop("rejected_values").withColumns(
                metadata_columns
            ).write.parquet(staging.path, partitionBy="refused")

            metrics, rejected_dfs = observation.get, []
            if metrics["refused_lines"]:
                staged_rejects = mart.spark.read.schema(typed_df.schema).parquet(
                    (staging / "refused=true").path
                )
                rejected_dfs.append(staged_rejects.select("file_name", "_refusal.*"))
            if unread_files := find_unread_files(lines, expected_files, files_read):
                rejected_dfs.append(
                    mart.spark.createDataFrame(unread_files, REJECTED_LINES)
                )
                metrics["refused_lines"] += len(unread_files)
            mart.refused_lines.add(
                load_id, union_all(rejected_dfs) if rejected_dfs else None
            )
            mart.source.add_written(load_id, staging / "refused=false")
    report_metrics(mart.root, "ingest", {"load_id": load_id} | metrics)
    return metrics
