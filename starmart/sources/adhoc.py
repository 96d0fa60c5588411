"""Run ad hoc SQL directly on Parquet folders to inspect layers that are not registered in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql_on_files(spark: SparkSession, statement: str, **paths: str) -> DataFrame:
    """Run ``statement``, replacing each ``{name}`` placeholder with the Parquet folder at ``paths[name]``."""
    for name, path in paths.items():
        statement = statement.replace(
            f"{{{name}}}", f"parquet.`{path.replace('`', '``')}`"
        )
    return spark.sql(statement)
