"""Silver layer: bronze rows enriched with model category and unit price, partitioned by load."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.mapping import to_silver
from starmart.operators.sizes import fits_memory
from starmart.plans.mart import Mart
from starmart.runlog import report_metrics
from starmart.schemas import SALES, quoted, get_undeclared_fields
from starmart.session import run_concurrently
from starmart.sources.loads import LOAD_ID, LoadFolder
from starmart.sources.tables import VersionedTable

_YEAR_LOAD_PREFIX = "year-"
_COMPACTION_MANIFEST = "_compacted.json"
_MAX_CONCURRENT_LOADS = 16

# Years outside this range are typos. They share one partition to avoid creating thousands of folders.
_FIRST_YEAR, _LAST_YEAR = 1900, 2199


def build_silver(mart: Mart, run_no: int | None = None) -> list[str]:
    """Append all bronze loads not yet in silver, including any missed by earlier runs, and return their ids.

    Loads already in silver are neither read nor rewritten. ``run_no`` is stored on the new rows for lineage.
    """
    silver = mart.silver
    pending_loads = sorted(set(mart.bronze.load_ids()) - list_silver_loads(silver))
    if not pending_loads:
        return []
    sales = mart.bronze.read(pending_loads)
    if len(pending_loads) > 1 and not fits_memory(sales):
        return _add_loads_individually(mart, pending_loads, run_no)
    return silver.add_each(_build_silver_rows(sales, run_no), expected=pending_loads)


def add_to_silver(
    mart: Mart, load_id: str, sales: DataFrame, row_count: int | None = None
) -> None:
    """Idempotently write sales that bypassed the mart's bronze layer as a single silver load."""
    mart.silver.add(load_id, _build_silver_rows(sales, None), row_count=row_count)


def list_silver_loads(silver: LoadFolder) -> set[str]:
    """Return the ids of all loads in silver, compacted or not."""
    return list_uncompacted_loads(silver) | list_compacted_loads(silver)


def list_uncompacted_loads(silver: LoadFolder) -> set[str]:
    """Return the ids of the loads that can still be read individually."""
    return {
        load_id
        for load_id in silver.load_ids()
        if not load_id.startswith(_YEAR_LOAD_PREFIX)
    }


def list_compacted_loads(silver: LoadFolder) -> set[str]:
    """Return the ids of the loads that were compacted into year partitions."""
    return (
        set(silver.folder.read_json(_COMPACTION_MANIFEST))
        if (silver.folder / _COMPACTION_MANIFEST).exists()
        else set()
    )


def get_load_sequence_numbers(mart: Mart) -> dict[str, int]:
    """Map each silver load id to its sequence number, which sets the order of merges into gold."""
    return mart.journal.numbered(list_silver_loads(mart.silver))


def list_pending_loads(
    table: VersionedTable, sequence_numbers: dict[str, int]
) -> list[str]:
    """Return the loads from ``get_load_sequence_numbers`` that follow the last one the gold table records as merged."""
    merged_through = table.note("merged_through", 0)
    return [
        load_id
        for load_id, sequence_number in sequence_numbers.items()
        if sequence_number > merged_through
    ]


def list_unmerged_loads(mart: Mart) -> set[str]:
    """Return the silver loads that at least one existing gold table has not merged yet."""
    tables = [table for table in mart.gold_tables().values() if table.exists()]
    sequence_numbers = get_load_sequence_numbers(mart) if tables else {}
    return {
        load_id
        for table in tables
        for load_id in list_pending_loads(table, sequence_numbers)
    }


def list_streamed_loads(mart: Mart) -> set[str]:
    """Return the silver loads that bypassed bronze and therefore did not come from the source."""
    return list_silver_loads(mart.silver) - set(mart.bronze.load_ids())


def compact_silver(mart: Mart, excluded_loads: Collection[str] = ()) -> dict[str, int]:
    """Compact silver into a few large files, partitioned by sale year, and report the file counts.

    The result is published as the next silver generation with a single rename, and only if its row count matches
    the current one. Readers of the old files are unaffected. Loads not yet merged into gold, and those in
    ``excluded_loads``, keep their own partitions unless they were already compacted.
    """
    old_silver = mart.silver
    excluded_loads = list_unmerged_loads(mart).union(excluded_loads)
    original_df = old_silver.read()
    year_expr = f"IF(sale_year BETWEEN {_FIRST_YEAR} AND {_LAST_YEAR}, string(sale_year), 'other')"
    target_partition = F.when(
        F.col(LOAD_ID).isin(list(excluded_loads)), F.col(LOAD_ID)
    ).otherwise(F.expr(f"'{_YEAR_LOAD_PREFIX}' || {year_expr}"))
    with mart.silver_root.publishing(mart.silver_generation(ahead=1)) as staging:
        new_silver = mart.silver_at(staging)
        new_silver.add_each(
            original_df.withColumn(LOAD_ID, target_partition).hint("rebalance", LOAD_ID)
        )
        compacted_df = new_silver.read()
        rows_before, rows_after = run_concurrently(
            mart.spark, original_df.count, compacted_df.count
        )
        if rows_before != rows_after:
            raise RuntimeError(
                f"compaction wrote {rows_after} of {rows_before} rows; silver stays as it was"
            )
        staging.write_json(
            _COMPACTION_MANIFEST,
            sorted(
                list_compacted_loads(old_silver)
                | list_uncompacted_loads(old_silver).difference(excluded_loads)
            ),
        )
        metrics = {
            "rows": rows_after,
            "files_before": len(original_df.inputFiles()),
            "files_after": len(compacted_df.inputFiles()),
        }
    report_metrics(mart.root, "compaction", metrics)
    return metrics


def read_year(mart: Mart, year: int) -> DataFrame:
    """Read the silver rows for one sale year, pruning the compacted partitions of other years."""
    year_partition = (
        f"{_YEAR_LOAD_PREFIX}{year if _FIRST_YEAR <= year <= _LAST_YEAR else 'other'}"
    )
    partition_filter = f"{LOAD_ID} = '{year_partition}' OR NOT startswith({LOAD_ID}, '{_YEAR_LOAD_PREFIX}')"
    return mart.silver.read().filter(f"({partition_filter}) AND sale_year = {year}")


def _add_loads_individually(
    mart: Mart, load_ids: Sequence[str], run_no: int | None
) -> list[str]:
    """Write each bronze load to silver in a separate Spark job to avoid a sort or shuffle."""
    bronze, silver = mart.bronze, mart.silver

    def add_loads(batch: Sequence[str]) -> list[str]:
        return [
            load_id
            for load_id in batch
            if silver.add(load_id, _build_silver_rows(bronze.read([load_id]), run_no))
        ]

    # Write the first load alone: it registers all new bronze columns in silver, which must not happen concurrently.
    added_ids = add_loads(load_ids[:1])
    remaining_ids = load_ids[1:]
    jobs = (
        partial(add_loads, remaining_ids[worker::_MAX_CONCURRENT_LOADS])
        for worker in range(min(len(remaining_ids), _MAX_CONCURRENT_LOADS))
    )
    return sorted(chain(added_ids, *run_concurrently(mart.spark, *jobs)))


def _build_silver_rows(sales: DataFrame, run_no: int | None) -> DataFrame:
    """Transform sales into silver rows tagged with ``run_no``, passing extra columns through."""
    extra_columns = [
        quoted(field.name)
        for field in get_undeclared_fields(sales, *SALES.names, "delivery_no")
    ]
    return to_silver(sales, keep=extra_columns).withColumn(
        "run_no", F.lit(run_no).cast("int")
    )
