"""Test helpers for building small datasets and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.schemas import DELIVERED_SALES
from starmart.session import build_session
from starmart.sources.dataset import TABLES

HEADER = "Branch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Date_ID,Day,Month,Year,BranchName,DealerName,Product_Name"

_DEFAULT_SALE = {
    "branch_id": "B1",
    "dealer_id": "D1",
    "model_id": "AA-M1",
    "revenue": 100,
    "units_sold": 1,
    "date_id": "DT00001",
    "sale_day": 1,
    "sale_month": 1,
    "sale_year": 2020,
    "branch_name": "North",
    "model_name": "Alpha",
    "dealer_name": "Acme",
    "delivery_no": 1,
}


def start_session(base_dir: Path) -> SparkSession:
    """Start a local session tuned for many small jobs, with all files under ``base_dir`` and one retry per task."""
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={base_dir}",
            "spark.driver.memory": "6g",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def make_sale(**overrides) -> dict:
    """Return a default source row with ``overrides`` applied."""
    return _DEFAULT_SALE | overrides


def make_arrow_table(
    rows: Iterable[Sequence | Mapping], schema: StructType
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_sales_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, DELIVERED_SALES)


def write_tables(
    data_dir: Path, tables: Mapping[str, Iterable[Sequence | Mapping]]
) -> str:
    """Write each dataset table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def to_multiset(
    rows: DataFrame | pa.Table | Iterable[Sequence], *columns: str
) -> Counter:
    """Return the rows as a multiset of tuples, optionally selecting only ``columns``."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    elif isinstance(rows, pa.Table):
        rows = zip(*(rows[name].to_pylist() for name in columns or rows.column_names))
    return Counter(map(tuple, rows))


def run_sql(data_dir: str, statement: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert {
        "extra": list(actual_rows - expected_rows)[:5],
        "missing": list(expected_rows - actual_rows)[:5],
    } == {"extra": [], "missing": []}


def list_data_files(directory: Path) -> set[str]:
    """List the Parquet files under ``directory`` recursively, excluding staging output."""
    return {
        str(path)
        for path in directory.rglob("*.parquet")
        if "_staging" not in path.parts
    }


def with_failing_column(df: DataFrame, column: str) -> DataFrame:
    """Simulate a disk failure by making ``column`` raise an error when it is evaluated."""
    failing_expr = f"IF(spark_partition_id() >= 0, raise_error('disk lost'), {column})"
    return df.repartition(2).withColumn(column, F.expr(failing_expr))


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that each task fails on its first attempt, after emitting all its input rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.coalesce(2).mapInArrow(yield_then_fail, df.schema)


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return list(
        Counter(
            row[0] for row in df.select(F.spark_partition_id(), "*").collect()
        ).values()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, as printed by ``explain``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the formatted plan of every query and write in the block. The yielded list is populated on exit."""

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )

    prior_executions, plans = iter_executions(), []
    last_prior_id = (
        prior_executions.next().executionId() if prior_executions.hasNext() else -1
    )
    yield plans
    newest_first = iter_executions()
    while (
        newest_first.hasNext()
        and (execution := newest_first.next()).executionId() > last_prior_id
    ):
        plans.insert(0, execution.physicalPlanDescription())
