"""Streams that fail after writing a batch, but before committing it to the checkpoint, must not count it twice."""

from __future__ import annotations

import datetime
import itertools
import os
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from starmart.schemas import DIM_BRANCH, SALES
from starmart.sources.folders import Folder
from starmart.sources.loads import LoadFolder
from starmart.sources.replay import replay_sales
from starmart.streaming import loads, reports, runner
from starmart.streaming.runner import Arrivals
from tests.support import HEADER, make_arrow_table, to_multiset, make_sale


class LandingZone:
    """A stream input directory to which a test writes one file per micro-batch."""

    def __init__(self, folder):
        folder.mkdir()
        self.folder = folder
        self.arrivals = Arrivals(str(folder), 1)
        self._numbers = itertools.count()

    def drop(self, *rows: dict):
        path = self.folder / f"{next(self._numbers)}.parquet"
        pq.write_table(make_arrow_table(rows, SALES), path)
        return path


@pytest.fixture
def landing(tmp_path) -> LandingZone:
    return LandingZone(tmp_path / "landing")


@pytest.fixture
def crash_then_resume(monkeypatch):
    """Return a helper that runs a stream, fails it just after its next batch is written, and then restarts it."""

    def start_failing_stream(stream_df, source, checkpoint_dir, write_batch, **options):
        def write_batch_then_fail(batch_df, load_id):
            write_batch(batch_df, load_id)
            raise OSError("machine lost")

        return runner.start(
            stream_df, source, checkpoint_dir, write_batch_then_fail, **options
        )

    def run_with_restart(start_stream, *args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="machine lost"
        ):
            patch.setattr(loads, "start", start_failing_stream)
            patch.setattr(reports, "start", start_failing_stream)
            start_stream(*args)
        start_stream(*args)

    return run_with_restart


def test_star_aggregates_late_rows_at_fact_grain_exactly_once(
    mart, landing, crash_then_resume
):
    landing.drop(make_sale(), make_sale(date_id="DT00005", branch_name="Main"))
    loads.feed_star(mart, landing.arrivals)
    landing.drop(
        make_sale(revenue=11, branch_name="Old"),
        make_sale(branch_id="B0"),
        make_sale(date_id="pending"),
    )
    crash_then_resume(loads.feed_star, mart, landing.arrivals)
    assert to_multiset(
        mart.read_star(), "date_id", "branch_id", "branch_name", "revenue"
    ) == to_multiset(
        [
            ("DT00001", "B1", "Main", 111),
            ("DT00005", "B1", "Main", 100),
            ("DT00001", "B0", "North", 100),
        ]
    )
    assert to_multiset(
        mart.dimensions[DIM_BRANCH].read(), "branch_id", "dim_branch_id"
    ) == to_multiset([("B1", 1), ("B0", 2)])
    assert mart.invalid_dates.read().count() == 1


def test_late_row_does_not_overwrite_newer_name(mart, landing, crash_then_resume):
    landing.drop(
        make_sale(date_id="DT00005", branch_name=None),
        make_sale(branch_id="B2", date_id=None, branch_name="b"),
    )
    loads.feed_dimension(mart, landing.arrivals, DIM_BRANCH)
    landing.drop(
        make_sale(branch_name="Old"),
        make_sale(branch_id="B2", date_id="x", branch_name="a"),
        make_sale(branch_id=""),
    )
    crash_then_resume(loads.feed_dimension, mart, landing.arrivals, DIM_BRANCH)
    assert to_multiset(mart.dimensions[DIM_BRANCH].read()) == to_multiset(
        [("B1", None, 1, "DT00005"), ("B2", "b", 2, ""), ("", "North", 3, "DT00001")]
    )


def test_silver_ingests_each_file_exactly_once_regardless_of_age(
    mart, landing, crash_then_resume
):
    landing.drop(make_sale(), make_sale())
    crash_then_resume(loads.feed_silver, mart, landing.arrivals)
    os.utime(landing.drop(make_sale(revenue=1)), (10**9, 10**9))
    loads.feed_silver(mart, landing.arrivals)
    assert to_multiset(mart.silver.read(), "revenue") == {(100,): 2, (1,): 1}


def test_stream_with_trigger_interval_keeps_running(mart, landing):
    query = loads.feed_silver(
        mart, Arrivals(str(landing.folder), interval="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        staged_file = LandingZone(landing.folder.with_name("upload")).drop(make_sale())
        staged_file.rename(landing.folder / staged_file.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert mart.silver.read().count() == 1


def test_each_csv_file_is_ingested_exactly_once(mart, landing, crash_then_resume):
    for name in ("a.csv", "b.csv"):
        (landing.folder / name).write_text(
            f"{HEADER}\nB1,D1,M1,1,1,DT00001,1,1,2020,North,Acme,Alpha\nshort\n"
        )
    crash_then_resume(loads.ingest_arrivals, mart, landing.arrivals)
    for table in (mart.source, mart.refused_lines):
        assert to_multiset(table.read(), "file_name") == to_multiset(
            [("a.csv",), ("b.csv",)]
        )


def test_removes_duplicates_after_batch_replay(mart, landing, crash_then_resume):
    args = (
        landing.arrivals,
        LoadFolder(mart.root / "distinct", SALES),
        mart.root / "progress",
    )
    landing.drop(make_sale(), make_sale(), make_sale(branch_name=None))
    crash_then_resume(loads.drop_resent_rows, *args)
    landing.drop(make_sale(), make_sale(branch_name=None), make_sale(branch_name=""))
    loads.drop_resent_rows(*args)
    assert to_multiset(args[1].read(), "branch_name") == to_multiset(
        [("North",), (None,), ("",)]
    )


@pytest.mark.parametrize("files_per_batch", [None, 3])
def test_backlog_is_deduplicated_in_batches_that_fit_in_memory(
    mart, landing, files_per_batch
):
    # Use random names that do not compress, so each file is about 3 MB.
    names = [Random(seed).randbytes(5000).hex() for seed in range(320)]
    for offset in (0, 10, 20):
        landing.drop(
            *(make_sale(branch_name=name) for name in names[offset : offset + 300])
        )
    source = Arrivals(str(landing.folder), files_per_batch, partitions=1)
    target = LoadFolder(mart.root / "distinct", SALES)
    loads.drop_resent_rows(source, target, mart.root / "progress")
    assert len(target.load_ids()) == 3
    assert to_multiset(target.read(), "branch_name") == to_multiset(
        (name,) for name in names
    )


def test_replay_of_large_history_limits_rows_per_file(spark, tmp_path):
    source_df = spark.range(7_000_000, numPartitions=1).selectExpr(
        "1 AS revenue", "1 AS delivery_no"
    )
    replay_sales(
        source_df,
        ["revenue"],
        Folder(spark, str(tmp_path)),
        lambda path, files_per_batch: None,
    )
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(row_counts) == 7_000_000 and max(row_counts) <= 250_000


def test_yearly_units_are_correct_after_batch_replay(
    spark, mart, landing, crash_then_resume
):
    landing.drop(make_sale(units_sold=2), make_sale(sale_year=None, units_sold=None))
    reports.feed_yearly_units(mart, landing.arrivals)
    landing.drop(make_sale(units_sold=-1))
    crash_then_resume(reports.feed_yearly_units, mart, landing.arrivals)
    assert to_multiset(
        reports.get_yearly_units_table(mart).read(), "sale_year", "total_units"
    ) == to_multiset([(2020, 1), (None, None)])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_stream_can_use_fewer_shuffle_partitions_than_session(spark, mart, landing):
    landing.drop(make_sale())
    query = reports.feed_weekly_revenue(
        mart, Arrivals(str(landing.folder), partitions=2)
    )
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_sale_is_counted_in_its_event_time_week(mart, landing, crash_then_resume):
    landing.drop(
        make_sale(sale_day=5),
        make_sale(sale_day=6),
        make_sale(sale_year=2024),
        make_sale(sale_month=13),
    )
    reports.feed_weekly_revenue(mart, landing.arrivals)
    landing.drop(make_sale(sale_year=2019, sale_month=12, sale_day=30))
    crash_then_resume(reports.feed_weekly_revenue, mart, landing.arrivals)
    assert to_multiset(
        reports.get_weekly_revenue_table(mart).read(), "week_start", "row_count"
    ) == to_multiset(
        [
            (datetime.date(2019, 12, 30), 2),
            (datetime.date(2020, 1, 6), 1),
            (datetime.date(2024, 1, 1), 1),
        ]
    )
