"""Helpers for date codes such as ``DT01643``, which order the loads, and for branch-reported calendar dates."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only codes in exactly this format sort chronologically.
DATE_CODE_PATTERN = "DT[0-9]{5}"
FIRST_CODE, LAST_CODE = "DT00000", "DT99999"
_IS_VALID_DATE_SQL = rf"date_id RLIKE r'\A{DATE_CODE_PATTERN}\z'"


def validate_date_code(code: str) -> str:
    """Return ``code`` if it is a valid date code, else raise ``ValueError``."""
    if not re.fullmatch(DATE_CODE_PATTERN, code):
        raise ValueError(f"{code!r} is not a date code: expected 'DT' and five digits")
    return code


def parse_day_number(code: str) -> int:
    """Validate a date code and return its day number."""
    return int(validate_date_code(code).removeprefix("DT"))


def has_valid_date() -> Column:
    """Check whether ``date_id`` is a valid code. A null ``date_id`` yields false rather than null."""
    return F.expr(f"date_id IS NOT NULL AND {_IS_VALID_DATE_SQL}")


def has_date_within(lower_bound: str, upper_bound: str) -> Column:
    """Check whether ``date_id`` is a valid code in ``(lower_bound, upper_bound]``. Scans prune on both bounds."""
    return (
        (F.col("date_id") > lower_bound)
        & (F.col("date_id") <= upper_bound)
        & has_valid_date()
    )


def has_date_in(codes: Collection[str]) -> Column:
    """Check whether ``date_id`` is in ``codes``, which must all be valid."""
    in_list = ", ".join(f"'{validate_date_code(code)}'" for code in codes)
    return F.expr(f"date_id IN ({in_list})" if codes else "false")


def valid_date_id() -> Column:
    """Return ``date_id`` if it is a valid code, else null."""
    return F.expr(f"IF({_IS_VALID_DATE_SQL}, date_id, NULL)")


def day_number() -> Column:
    """Return the day number from ``date_id``, or null if the code is invalid."""
    return F.expr(
        f"IF({_IS_VALID_DATE_SQL}, try_cast(substr(date_id, 3) AS INT), NULL)"
    )


def to_date_code(day_expr: str) -> Column:
    """Format the day number given by the SQL expression ``day_expr`` as a date code."""
    return F.expr(f"concat('DT', lpad(CAST({day_expr} AS STRING), 5, '0'))")


def sale_date() -> Column:
    """Return the reported calendar date, or null if it is incomplete, invalid or outside years 1 to 9999."""
    year_expr = "IF(sale_year BETWEEN 1 AND 9999 AND sale_month BETWEEN 1 AND 12, sale_year, NULL)"
    month_start = f"make_date({year_expr}, sale_month, 1)"
    return F.expr(
        f"date_add({month_start}, IF(sale_day BETWEEN 1 AND day(last_day({month_start})), sale_day, NULL) - 1)"
    )


def year_group(year_expr: str) -> Column:
    """Return a partition key: ``year_expr`` modulo 100, so mistyped years add few partitions, or -1 for null."""
    return F.expr(f"coalesce(pmod({year_expr}, 100), -1) AS year_group")
