"""Tests for shared column expressions against hand-computed values and Python reference implementations."""

from __future__ import annotations

import datetime
import itertools

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import (
    day_number,
    has_valid_date,
    validate_date_code,
    sale_date,
)
from starmart.functions.sales import model_category, revenue_per_unit
from starmart.functions.text import (
    normalise_name,
    split_fields,
    to_integer,
    strip_accents,
)
from starmart.schemas import INT
from tests.support import make_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def session(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def evaluate(session, expr, input_column: str, values) -> dict:
    return dict(
        make_df(session, [(value,) for value in values], f"{input_column} string")
        .select(input_column, expr)
        .collect()
    )


def test_model_category_is_prefix_before_first_dash(session):
    expected = {
        "AA-M10": "AA",
        "ZZM3": "ZZM3",
        "a-b-c": "a",
        "-M1": "",
        "": "",
        None: None,
    }
    assert evaluate(session, model_category(), "model_id", expected) == expected


def test_unit_price_is_null_for_zero_or_null_units(session):
    expected = [
        (7, 2, 3.5),
        (-90, 3, -30.0),
        (5, 0, None),
        (None, 1, None),
        (1, None, None),
    ]
    result_df = make_df(session, expected, "revenue bigint, units_sold bigint").select(
        "*", revenue_per_unit()
    )
    assert result_df.collect() == expected


def test_date_code_requires_dt_prefix_and_five_ascii_digits(session):
    invalid_codes = [
        None,
        "",
        "DT417",
        "dt00417",
        "DT004170",
        " DT00417",
        "DT00417\n",
        "DT００４１７",
        "DT+0417",
    ]
    expected_days = {"DT00417": 417, "DT00000": 0} | dict.fromkeys(invalid_codes)
    assert evaluate(session, day_number(), "date_id", expected_days) == expected_days
    assert evaluate(session, has_valid_date(), "date_id", expected_days) == {
        code: code not in invalid_codes for code in expected_days
    }
    for code in invalid_codes[1:]:
        with pytest.raises(ValueError, match="not a date code"):
            validate_date_code(code)


def test_sale_date_matches_python_datetime(session):
    years = [None, -1, 0, 1, 1582, 1900, 2000, 2023, 9999, 10000]
    date_parts = list(
        itertools.product(
            years,
            [None, 0, 2, 4, 10, 12, 13],
            [None, -(2**31), 0, 1, 10, 29, 30, 31, 32],
        )
    )

    def try_make_date(*parts):
        try:
            return datetime.date(*parts)
        except (TypeError, ValueError):
            return None

    dates = (
        make_df(session, date_parts, "sale_year int, sale_month int, sale_day int")
        .select(sale_date())
        .collect()
    )
    assert [date for (date,) in dates] == [
        try_make_date(*parts) for parts in date_parts
    ]


def test_to_integer_accepts_only_in_range_integer_strings(session):
    invalid_values = [
        "",
        "abc",
        "7.0",
        "7.9",
        "7e2",
        "7,000",
        "７",
        "\x017",
        "2147483648",
        None,
    ]
    expected = {
        " 7 ": 7,
        "+7": 7,
        "007": 7,
        "\t-7\r\n": -7,
        "-2147483648": -(2**31),
    } | dict.fromkeys(invalid_values)
    assert evaluate(session, to_integer("text", INT), "text", expected) == expected


def reference_split_line(line: str) -> list[str] | None:
    """Parse a CSV line into fields character by character. Return None if the quoting is malformed."""
    fields, pos = [], 0
    while True:
        field = ""
        if line[pos : pos + 1] == '"':
            pos += 1
            while pos < len(line) and line[pos] != '"':
                if line[pos : pos + 2] in ('\\"', "\\\\"):
                    pos += 1
                field, pos = field + line[pos], pos + 1
            if pos == len(line):
                return None
            pos += 1
        else:
            while pos < len(line) and line[pos] not in '",':
                field, pos = field + line[pos], pos + 1
        fields.append(field)
        if pos == len(line):
            return fields
        if line[pos] != ",":
            return None
        pos += 1


def test_split_fields_matches_reference_parser(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\\', repeat=length)
    ]
    lines += ['"' + '\\"x,' * 20_000 + '",end', ",".join(['"a"'] * 20_000)]
    assert evaluate(spark, split_fields("line"), "line", lines) == {
        line: reference_split_line(line) for line in lines
    }


def test_normalises_case_whitespace_and_accents_in_names(spark):
    normalised = {" Café\t\n NORD ": "café nord", "Café Nord": "café nord"}
    assert evaluate(spark, normalise_name("name"), "name", normalised) == normalised
    unaccented = {"Özé 自動車": "Oze 自動車", "Özé": "Oze"}
    assert (
        evaluate(spark, strip_accents(F.col("name")), "name", unaccented) == unaccented
    )
