"""Data quality reports on delivered files and their values, suitable for sharing with the data providers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.sales import row_count
from starmart.functions.text import is_integer, to_integer
from starmart.operators.delimited import is_malformed, with_header_layout
from starmart.operators.joins import lookup_join
from starmart.schemas import BIGINT, INT, SALES_MAPPING, TEXT
from starmart.sources.scratch import materialize


def audit_files(lines: DataFrame) -> DataFrame:
    """Validate each file's header against the mapping and count its malformed data lines."""
    headers = lines.filter("line_no = 1").selectExpr("file_name", "line_text AS header")
    layouts = materialize(
        with_header_layout(headers).select(
            "file_name", "field_count", "missing_fields", "header_ok"
        )
    )
    missing_header_defaults = {
        "field_count": 0,
        "missing_fields": len(SALES_MAPPING),
        "header_ok": False,
    }
    flagged_lines = (
        lookup_join(lines, layouts, ["file_name"])
        .fillna(missing_header_defaults)
        .withColumn(
            "malformed_no",
            F.when((F.col("line_no") != 1) & is_malformed(), F.col("line_no")),
        )
    )
    return flagged_lines.groupBy("file_name", "header_ok", "missing_fields").agg(
        F.expr("count_if(line_no <> 1) AS data_lines"),
        F.expr("count(malformed_no) AS malformed_lines"),
        F.expr("min(malformed_no) AS first_malformed"),
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Match each file that has data lines to the first file, by name, with the same header and lines in any order.

    A file's fingerprint is the sum of 120 bits of each line's SHA-256. Summing is order-independent, accounts for
    duplicate lines and supports partial aggregation, so a file's lines are never collected in one place.
    """
    digests = lines.selectExpr(
        "file_name",
        "line_no",
        "sha2(concat(IF(line_no = 1, 'header:', 'data:'), line_text), 256) AS digest",
    )
    digest_sums = [
        f"sum(CAST(bigint(conv(substr(digest, {start}, 15), 16, 10)) AS DECIMAL(28)))"
        for start in (1, 16)
    ]
    files = materialize(
        digests.groupBy("file_name")
        .agg(
            F.expr("count_if(line_no <> 1) AS data_lines"),
            F.expr(
                f"concat_ws('-', count(*), {', '.join(digest_sums)}) AS fingerprint"
            ),
        )
        .filter("data_lines > 0")
    )
    originals = files.groupBy("fingerprint").agg(F.expr("min(file_name) AS first_file"))
    return lookup_join(files, originals, ["fingerprint"]).selectExpr(
        "file_name", "data_lines", "first_file", "first_file <> file_name AS is_resent"
    )


def rejected_values(records: DataFrame) -> DataFrame:
    """Return the distinct values that fail to cast in each numeric column, with the reason and row count."""
    numeric_fields = [field for field in SALES_MAPPING if field.data_type != TEXT]
    int_columns = [
        field.raw_column for field in numeric_fields if field.data_type == INT
    ]
    is_castable = F.when(
        F.col("column_name").isin(int_columns), to_integer("raw_value", INT).isNotNull()
    ).otherwise(to_integer("raw_value", BIGINT).isNotNull())
    reason = F.when(is_integer("raw_value"), "out_of_range").otherwise("not_an_integer")
    return (
        records.unpivot(
            [],
            [field.raw_column for field in numeric_fields],
            "column_name",
            "raw_value",
        )
        .filter(F.isnotnull("raw_value") & ~is_castable)
        .groupBy("column_name", "raw_value")
        .agg(reason.alias("reason"), row_count())
    )
