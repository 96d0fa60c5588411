"""Streaming loads from incoming files into the mart's layers. There is no watermark, so late rows are kept.

Each micro-batch gets its own load ID. A load is written only once, and the gold tables track which loads they
contain, so replaying a batch after a failure is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import has_valid_date
from starmart.operators.mapping import to_silver
from starmart.plans.dimensions import upsert_dimension
from starmart.plans.ingest import ingest_lines
from starmart.plans.load import load_dimensions, load_fact
from starmart.plans.mart import Mart
from starmart.plans.silver import add_to_silver, build_silver
from starmart.schemas import SALES, Dimension
from starmart.session import run_concurrently
from starmart.sources.deliveries import small_file_settings
from starmart.sources.folders import Folder
from starmart.sources.loads import LoadFolder
from starmart.streaming.runner import Arrivals, start


def get_checkpoint_folder(mart: Mart, stream_name: str) -> Folder:
    """Return a stream's checkpoint folder. It lives under the mart because the two must stay consistent."""
    return mart.root / "state" / "streams" / stream_name


def ingest_arrivals(mart: Mart, arrivals: Arrivals) -> StreamingQuery:
    """Ingest each incoming CSV file into the source table once, quarantining rejected records."""
    with small_file_settings(mart.spark):
        return start(
            arrivals.lines(mart.spark),
            arrivals,
            get_checkpoint_folder(mart, "landing"),
            lambda lines_df, load_id: ingest_lines(mart, lines_df, load_id),
        )


def feed_silver(mart: Mart, arrivals: Arrivals) -> StreamingQuery:
    """Stream incoming bronze files into the silver layer.

    Files from the mart's own bronze folder keep their load IDs, so a batch run does not load them again.
    """
    is_mart_bronze = Folder(mart.spark, arrivals.path).path == mart.bronze.folder.path

    def write_batch(sales_df: DataFrame, load_id: str) -> None:
        if is_mart_bronze:
            build_silver(mart)
        else:
            add_to_silver(mart, load_id, sales_df)

    return start(
        arrivals.sales(mart.spark),
        arrivals,
        get_checkpoint_folder(mart, "silver"),
        write_batch,
    )


def feed_dimension(
    mart: Mart, arrivals: Arrivals, dimension: Dimension
) -> StreamingQuery:
    """Upsert each micro-batch into one dimension. A late row never overwrites a newer attribute."""
    mart.set_up(create=[dimension])
    return start(
        to_silver(arrivals.sales(mart.spark)).select(
            *dict.fromkeys(["date_id", *dimension.member_columns])
        ),
        arrivals,
        get_checkpoint_folder(mart, dimension.table),
        lambda silver_df, _: upsert_dimension(mart, dimension, silver_df),
    )


def feed_star(mart: Mart, arrivals: Arrivals) -> StreamingQuery:
    """Load each micro-batch into silver and the dimensions, then add it to the fact table's aggregates."""
    return start(
        arrivals.sales(mart.set_up().spark),
        arrivals,
        get_checkpoint_folder(mart, "star"),
        lambda sales_df, load_id: store_star_batch(mart, sales_df, load_id),
    )


def store_star_batch(mart: Mart, sales_df: DataFrame, load_id: str) -> None:
    """Process one micro-batch for ``feed_star``, quarantining rows without a valid date code."""
    run_concurrently(
        mart.spark,
        lambda: add_to_silver(mart, load_id, sales_df.filter(has_valid_date())),
        lambda: mart.invalid_dates.add(load_id, sales_df.filter(~has_valid_date())),
    )
    load_dimensions(mart)
    load_fact(mart)


def drop_resent_rows(
    arrivals: Arrivals, target: LoadFolder, progress: Folder
) -> StreamingQuery:
    """Append the first occurrence of each sale to ``target``, dropping duplicates however late they arrive.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. An aggregation combines duplicates
    before the shuffle instead, and a sale is new if it was first and last seen in the same batch. This holds a
    batch's distinct rows in memory, so a backlog is split into batches that fit in memory.
    """
    flagged_df = (
        arrivals.fitting_memory(progress.spark)
        .sales(progress.spark)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*SALES.names)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
    )

    def write_batch(sales_df: DataFrame, load_id: str) -> None:
        if not target.add(load_id, sales_df):
            # Force evaluation: a replayed batch only commits its state if its rows are computed.
            sales_df.write.format("noop").mode("append").save()

    return start(
        flagged_df.filter("is_new"), arrivals, progress, write_batch, large_state=True
    )
