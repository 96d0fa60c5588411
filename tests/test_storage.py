"""Test load folders, versioned tables and scratch space, including atomic writes and recovery from persisted state."""

from __future__ import annotations

from functools import partial
from types import SimpleNamespace

import pytest

from starmart.operators import sizes
from starmart.operators.merge import upsert
from starmart.plans.silver import build_silver
from starmart.schemas import BIGINT, build_schema
from starmart.sources.folders import Folder
from starmart.sources.loads import LoadFolder
from starmart.sources.mark import Watermark
from starmart.sources.scratch import scratch_folder
from starmart.sources.tables import VersionedTable
from tests.support import (
    to_multiset,
    list_data_files,
    executed_plans,
    with_failing_column,
    make_df,
    make_sale,
    make_sales_df,
)

PAIRS_SCHEMA = build_schema(key=BIGINT, value=BIGINT)
PARTITIONED_SCHEMA = "key bigint, value bigint, part int"

upsert_by_key = partial(upsert, keys=["key"])


@pytest.fixture
def loads(spark, tmp_path) -> LoadFolder:
    return LoadFolder(Folder(spark, str(tmp_path / "a folder")), PAIRS_SCHEMA)


@pytest.fixture
def table(mart) -> VersionedTable:
    table = VersionedTable(
        f"{mart.set_up().schema_prefix}gold.pairs",
        mart.root / "it's 100% here",
        PAIRS_SCHEMA,
        "part",
    )
    table.replace(
        make_df(mart.spark, [(1, 10, -1), (2, 20, 0), (3, 30, 1)], PARTITIONED_SCHEMA),
        batch=1,
    )
    return table


def reopen_table(table: VersionedTable) -> VersionedTable:
    return VersionedTable(
        table.name, table.folder, table.schema, table.partition_column
    )


def test_add_load_is_idempotent(spark, loads):
    assert loads.read().collect() == []
    assert loads.add(
        "007", make_df(spark, [(1, 1), (1, 1)], PAIRS_SCHEMA), note={"rows": 2}
    )
    assert not loads.add("007", make_df(spark, [(2, 2)], PAIRS_SCHEMA))
    assert loads.read().collect() == [(1, 1, "007"), (1, 1, "007")]
    assert loads.note("007") == {"rows": 2}


def test_failed_load_leaves_no_partial_output(spark, loads, tmp_path):
    loads.add("first", make_df(spark, [(1, 1)], PAIRS_SCHEMA))
    with pytest.raises(Exception, match="disk lost"):
        loads.add(
            "second",
            with_failing_column(make_df(spark, [(2, 2)], PAIRS_SCHEMA), "value"),
        )
    assert loads.load_ids() == ["first"] and not list(
        (tmp_path / "a folder" / "_staging").rglob("*.parquet")
    )
    assert spark.read.parquet(loads.folder.path).collect() == [(1, 1, "first")]


def test_add_each_commits_all_new_loads_including_empty_ones(spark, loads):
    loads.add("a", make_df(spark, [(1, 1)], PAIRS_SCHEMA))
    df = make_df(
        spark, [(9, 9, "a"), (2, 2, "b")], "key bigint, value bigint, load_id string"
    )
    assert loads.add_each(df, expected=["a", "b", "c"]) == ["b", "c"]
    assert to_multiset(loads.read()) == to_multiset([(1, 1, "a"), (2, 2, "b")])
    assert loads.read(["c"]).collect() == []


def test_rejects_path_traversal_in_load_id(spark, loads):
    with pytest.raises(ValueError, match="load id"):
        loads.add("../elsewhere", make_df(spark, [], PAIRS_SCHEMA))


def test_read_recovers_revision_interrupted_between_renames(spark, loads, monkeypatch):
    def fail_after_withdraw(load_id, original_withdraw=loads.withdraw):
        original_withdraw(load_id)
        raise InterruptedError

    loads.add("a", make_df(spark, [(1, 1), (2, 2)], PAIRS_SCHEMA), note={"rows": 2})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(loads, "withdraw", fail_after_withdraw)
        loads.revise("a", loads.read().filter("key = 2"))
    assert loads.read().collect() == [(2, 2, "a")] and loads.note("a") == {"rows": 2}


def test_journal_numbers_loads_in_arrival_order(mart):
    assert mart.journal.numbered({"m", "k-1"}) == {"k-1": 1, "m": 2}
    assert list(mart.journal.numbered({"a", "m"}).items()) == [("m", 2), ("a", 3)]


def test_watermark_decreases_only_on_explicit_rollback(mart):
    assert mart.mark.read() == Watermark("")
    mart.mark.store(Watermark("DT00009", 5))
    mart.mark.store(Watermark("DT00002"))
    assert mart.mark.read() == Watermark("DT00009", 5)
    mart.mark.set_back(Watermark("DT00001"))
    mart.mark.store(Watermark("DT00003"))
    assert mart.mark.read() == Watermark("DT00003")


def test_merge_rewrites_only_affected_partitions(spark, table):
    initial_version = table.current()
    table.merge(
        make_df(spark, [(2, 21, 0), (4, 40, 2)], PARTITIONED_SCHEMA),
        upsert_by_key,
        batch=2,
    )
    assert to_multiset(spark.table(table.name)) == to_multiset(
        [(1, 10, -1), (2, 21, 0), (3, 30, 1), (4, 40, 2)]
    )
    assert table.current().partitions == {-1: 1, 0: 2, 1: 1, 2: 2}
    assert table.note("batch") == 2
    assert to_multiset(table.read_version(initial_version)) == to_multiset(
        [(1, 10), (2, 20), (3, 30)]
    )


def test_upsert_preserves_unmatched_rows_in_affected_partitions(spark, table):
    table.upsert(
        make_df(spark, [(5, 50, 0), (None, 60, 0), (4, 40, 2)], PARTITIONED_SCHEMA),
        ["key"],
    )
    table.upsert(
        make_df(spark, [(2, 21, 0), (None, 61, 0)], PARTITIONED_SCHEMA), ["key"]
    )
    table.upsert(make_df(spark, [], PARTITIONED_SCHEMA), ["key"], batch=4)
    expected = [
        (1, 10, -1),
        (2, 21, 0),
        (5, 50, 0),
        (None, 61, 0),
        (3, 30, 1),
        (4, 40, 2),
    ]
    assert to_multiset(spark.table(table.name)) == to_multiset(expected)
    assert (table.current().partitions, table.note("batch")) == (
        {-1: 1, 0: 3, 1: 1, 2: 2},
        4,
    )


def test_upsert_creates_and_updates_unpartitioned_table(spark, mart):
    table = mart.set_up().gold_table("plain", PAIRS_SCHEMA)
    for rows in ([(1, 10), (2, 20)], [(2, 21), (3, 30)]):
        table.upsert(make_df(spark, rows, PAIRS_SCHEMA), ["key"])
    assert to_multiset(spark.table(table.name)) == to_multiset(
        [(1, 10), (2, 21), (3, 30)]
    )


def test_large_write_limits_files_per_partition(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(sizes, "_FEW_TASKS", 0)
    files_before = list_data_files(tmp_path)
    table.replace(
        spark.range(600, numPartitions=6).selectExpr(
            "id AS key", "id AS value", "int(id % 3) AS part"
        )
    )
    assert len(list_data_files(tmp_path) - files_before) == 3


def test_version_is_superseded_when_no_partition_references_it(spark, table):
    for value in (21, 22):
        table.upsert(make_df(spark, [(2, value, 0)], PARTITIONED_SCHEMA), ["key"])
    assert [folder.path for folder in table.superseded_folders()] == [
        f"{table.folder.path}/v00000002"
    ]


def test_update_can_empty_a_partition(spark, table):
    table.update(
        lambda _: make_df(spark, [(5, 50, 0)], PARTITIONED_SCHEMA), only=[-1, 0]
    )
    assert to_multiset(spark.table(table.name)) == to_multiset([(5, 50, 0), (3, 30, 1)])


def test_update_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="not being replaced"):
        table.update(
            lambda _: make_df(spark, [(5, 50, 0)], PARTITIONED_SCHEMA), only=[-1]
        )
    assert table.current().number == 1


def test_failed_merge_leaves_data_and_metadata_unchanged(spark, table):
    rows_before = to_multiset(table.read())
    with pytest.raises(Exception, match="disk lost"):
        table.merge(
            make_df(spark, [(2, 21, 0)], PARTITIONED_SCHEMA),
            lambda existing_df, _: with_failing_column(existing_df, "value"),
            batch=2,
        )
    with pytest.raises(Exception, match="disk lost"):
        table.upsert(
            with_failing_column(
                make_df(spark, [(2, 21, 0)], PARTITIONED_SCHEMA), "value"
            ),
            ["key"],
            batch=2,
        )
    assert to_multiset(spark.table(table.name)) == rows_before
    assert reopen_table(table).note("batch") == 1


def test_interrupted_catalog_update_is_completed_on_next_access(
    spark, table, monkeypatch
):
    def fail_on_alter_view(statement, original_sql=spark.sql):
        if statement.startswith(f"ALTER VIEW {table.name} "):
            raise InterruptedError
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(spark, "sql", fail_on_alter_view)
        table.replace(make_df(spark, [(2, 21, 0), (4, 40, 2)], PARTITIONED_SCHEMA))
    assert to_multiset(spark.table(table.name)) == to_multiset(
        [(1, 10, -1), (2, 20, 0), (3, 30, 1)]
    )
    assert to_multiset(reopen_table(table).read()) == to_multiset(
        [(2, 21, 0), (4, 40, 2)]
    )


def test_missing_catalog_entry_is_restored_from_storage(spark, table):
    table.merge(make_df(spark, [(2, 21, 0)], PARTITIONED_SCHEMA), upsert_by_key)
    spark.sql(f"DROP VIEW {table.name}")
    assert to_multiset(reopen_table(table).read()) == to_multiset(
        [(1, 10, -1), (2, 21, 0), (3, 30, 1)]
    )


def test_merge_does_not_overwrite_concurrent_write(spark, table):
    def upsert_after_concurrent_write(existing_df, updates_df):
        reopen_table(table).replace(make_df(spark, [(7, 70, -1)], PARTITIONED_SCHEMA))
        return upsert_by_key(existing_df, updates_df)

    with pytest.raises(FileExistsError, match="another job"):
        table.merge(
            make_df(spark, [(1, 11, -1)], PARTITIONED_SCHEMA),
            upsert_after_concurrent_write,
        )
    assert to_multiset(table.read()) == to_multiset([(7, 70, -1)])


def test_dropped_table_is_recreated_empty_and_retains_data_files(
    spark, table, tmp_path
):
    files_before = list_data_files(tmp_path)
    for _ in range(2):
        table.drop()
    assert not reopen_table(table).exists() and not spark.catalog.tableExists(
        table.name
    )
    table.merge(make_df(spark, [(9, 90, -1)], PARTITIONED_SCHEMA), upsert_by_key)
    assert spark.table(table.name).collect() == [(9, 90, -1)]
    assert table.note("batch") is None
    assert files_before < list_data_files(tmp_path)


def test_replace_does_not_overwrite_unrelated_table_with_same_name(spark, mart):
    table = mart.set_up().gold_table("taken", PAIRS_SCHEMA)
    make_df(spark, [(1, 1)], PAIRS_SCHEMA).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="already has"):
        table.replace(make_df(spark, [(2, 2)], PAIRS_SCHEMA))
    assert spark.table(table.name).collect() == [(1, 1)]


def test_scratch_folder_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    assert scratch_folder(session, "job").path.startswith(
        f"file:{session.conf.get('spark.checkpoint.dir')}/job-"
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "job")


def test_build_silver_does_not_sort_or_shuffle_large_bronze_loads(
    spark, mart, monkeypatch
):
    sales_df = make_sales_df(spark, [make_sale(), make_sale()]).drop("delivery_no")
    for load_id, load_df in {
        "a": None,
        "b": sales_df,
        "c": sales_df.selectExpr("*", "'red' AS colour"),
    }.items():
        mart.bronze.add(load_id, load_df)
    monkeypatch.setattr(sizes, "scanned_bytes", lambda df: 2**40)
    with executed_plans(spark) as plans:
        assert build_silver(mart, 7) == ["a", "b", "c"]
    assert plans and not any(") Sort" in plan or ") Exchange" in plan for plan in plans)
    assert to_multiset(mart.silver.read(), "load_id", "colour", "run_no") == {
        ("b", None, 7): 2,
        ("c", "red", 7): 2,
    }
    assert build_silver(mart) == []


def test_add_each_rebalances_large_input_before_sorting(spark, loads, monkeypatch):
    df = make_df(
        spark,
        [(1, 1, "a"), (2, 2, "b"), (1, 1, "a")],
        "key bigint, value bigint, load_id string",
    )
    monkeypatch.setattr(sizes, "scanned_bytes", lambda df: 2**40)
    with executed_plans(spark) as plans:
        assert loads.add_each(df) == ["a", "b"]
    assert "REBALANCE_PARTITIONS_BY_COL" in plans[0] and to_multiset(
        loads.read()
    ) == to_multiset(df)
