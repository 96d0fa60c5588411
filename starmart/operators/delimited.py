"""Validate and parse the lines of incoming CSV files against each file's own header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import ascii_lower, split_fields
from starmart.schemas import SALES_MAPPING

_HEADER_NAMES_SQL = "array({})".format(
    ", ".join(f"'{field.header.lower()}'" for field in SALES_MAPPING)
)


def with_header_layout(files: DataFrame) -> DataFrame:
    """Add layout columns parsed from each row's ``header``. A null or unparseable header has no fields.

    ``positions`` holds the 1-based position of each mapped field. ``header_ok`` is true if each appears exactly once,
    ignoring order and case. Extra fields are allowed, and a leading byte-order mark is stripped.
    """
    fields = split_fields(r"regexp_replace(header, r'\A\x{FEFF}', '')")
    names = F.coalesce(F.transform(fields, ascii_lower), F.array())
    return files.withColumn("names", names).selectExpr(
        *files.columns,
        "size(names) AS field_count",
        f"transform({_HEADER_NAMES_SQL}, wanted -> int(array_position(names, wanted))) AS positions",
        f"size(array_except({_HEADER_NAMES_SQL}, names)) AS missing_fields",
        f"forall({_HEADER_NAMES_SQL}, wanted -> size(filter(names, name -> name = wanted)) = 1) AS header_ok",
    )


def is_malformed() -> Column:
    """Check whether ``line_text`` has invalid quoting or a different field count from its header."""
    return ~F.array_size(split_fields("line_text")).eqNullSafe(F.col("field_count"))


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse ``lines``, which must include their file's header layout, into raw string columns.

    Empty fields become null. Malformed lines and all lines of a file with an invalid header are rejected: their
    fields are null, and ``_refusal`` holds the original text and the rejection reason.
    """
    reason_sql = """CASE WHEN NOT header_ok THEN 'bad_header'
                     WHEN split IS NULL THEN 'broken_quoting'
                     WHEN size(split) <> field_count THEN 'wrong_field_count' END"""
    validated = lines.withColumn("split", split_fields("line_text")).withColumn(
        "reason", F.expr(reason_sql)
    )
    values = (
        f"IF(reason IS NULL, nullif(get(split, positions[{index}] - 1), ''), NULL) AS {field.raw_column}"
        for index, field in enumerate(SALES_MAPPING)
    )
    return validated.selectExpr(
        "file_name",
        *values,
        "IF(reason IS NULL, NULL, struct(line_text, reason)) AS _refusal",
    )
