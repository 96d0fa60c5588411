"""Roll back the latest load in every layer so that corrected source data can be loaded in its place."""

from __future__ import annotations

from starmart.plans.bronze import RunNote, is_range_load, quarantine_loads
from starmart.plans.load import finish_loads, is_correction
from starmart.plans.mart import Mart
from starmart.plans.silver import (
    build_silver,
    list_compacted_loads,
    get_load_sequence_numbers,
)
from starmart.runlog import report_metrics
from starmart.sources.tables import Version, VersionedTable


def rollback_load(mart: Mart, load_id: str) -> bool:
    """Restore every layer and the watermark to before the latest load. Return False if already rolled back.

    The source is not needed and no rows are rewritten: gold tables are restored to their earlier versions, including
    surrogate keys and names, and the load's files are moved aside. Bronze is rolled back last, so a failed rollback
    can be retried; until then, any run reapplies the load. Raises ValueError if the load has since been compacted
    or corrected.
    """
    if mart.bronze.was_withdrawn(load_id):
        return False
    build_silver(mart.set_up())
    sequence_numbers = get_load_sequence_numbers(mart)
    if not mart.bronze.has(load_id) or sequence_numbers[load_id] != max(
        sequence_numbers.values()
    ):
        raise ValueError(
            f"only the latest load can be undone, and that is not {load_id}"
        )
    if is_correction(load_id) or load_id in list_compacted_loads(mart.silver):
        raise ValueError(
            f"{load_id} can no longer be told apart from the loads before it"
        )

    tables = [mart.fact, *mart.dimensions.values()]
    affected_tables = [
        table
        for table in tables
        if table.note("merged_through", 0) >= sequence_numbers[load_id]
    ]
    for table, version in [
        (table, _find_version_before_load(table, sequence_numbers[load_id]))
        for table in affected_tables
    ]:
        if version:
            table.restore(version)
        else:
            table.drop()
    mart.silver.withdraw(load_id)
    if is_range_load(load_id):
        run = RunNote.of(mart.bronze.note(load_id))
        for quarantine_load_id in reversed(quarantine_loads(mart)):
            if (
                RunNote.of(
                    mart.invalid_dates.note(quarantine_load_id)
                ).reached.last_load
                < run.reached.last_load
            ):
                break
            mart.invalid_dates.withdraw(quarantine_load_id)
        mart.mark.set_back(run.before)
    mart.bronze.withdraw(load_id)
    if len(sequence_numbers) > 1:
        # Earlier loads may have been merged into gold in the same commit as this one, so reapply them.
        finish_loads(mart)
    report_metrics(mart.root, "undo", {"load_id": load_id})
    return True


def _find_version_before_load(
    table: VersionedTable, sequence_number: int
) -> Version | None:
    """Return the last table version before the load was merged, or None if the table was created with it."""
    current = first_with_load = table.current()
    target_version = None
    while first_with_load.number > first_with_load.created_in:
        previous = table.version(first_with_load.number - 1)
        if previous.notes.get("merged_through", 0) < sequence_number:
            target_version = previous
            break
        first_with_load = previous
    if first_with_load.written_in != current.written_in:
        raise ValueError(
            f"{table.name} was changed after the load; undoing it would undo that as well"
        )
    return target_version
