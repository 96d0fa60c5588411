"""Tests for ingestion from CSV files on disk and from a database. The malformed lines are synthetic."""

from __future__ import annotations

import gzip

import pytest

from starmart.plans.ingest import ingest_files
from starmart.quality.files import audit_files
from starmart.quality.source import split_valid
from starmart.schemas import CSV_LINES, SALES, SchemaError
from starmart.sources.relational import RelationalSource, split_balanced_ranges
from tests.support import (
    HEADER,
    to_multiset,
    make_df,
    count_rows_per_partition,
    make_sale,
    make_sales_df,
)

LINE = "B1,D1,AA-M1,100,2,DT00001,1,1,2020,North,Acme,Alpha"


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def test_parses_valid_lines_and_quarantines_malformed_lines(mart, landing):
    quoted_line = 'B2,,"",n/a, 3 ,DT00002,2,1.5,2020,"South, \\"Plus\\"",Zed\\Co,Beta'
    (landing / "a 1+1.csv").write_text(
        "\n".join([HEADER, LINE, quoted_line, "", 'B1,"cut', LINE + ",x"])
    )
    (landing / "b.csv").write_text("Branch_ID,Revenue\nB1,5\n")
    assert ingest_files(mart, str(landing)) == {
        "loaded_rows": 2,
        "unconvertible_numbers": 2,
        "refused_lines": 5,
    }
    assert to_multiset(
        mart.source.read().drop("load_id", "delivery_no")
    ) == to_multiset(
        [
            (
                "a 1+1.csv",
                "B1",
                "D1",
                "AA-M1",
                100,
                2,
                "DT00001",
                1,
                1,
                2020,
                "North",
                "Alpha",
                "Acme",
            ),
            (
                "a 1+1.csv",
                "B2",
                None,
                None,
                None,
                3,
                "DT00002",
                2,
                None,
                2020,
                'South, "Plus"',
                "Beta",
                "Zed\\Co",
            ),
        ]
    )
    assert to_multiset(mart.refused_lines.read().drop("load_id")) == to_multiset(
        [
            ("a 1+1.csv", "", "wrong_field_count"),
            ("a 1+1.csv", 'B1,"cut', "broken_quoting"),
            ("a 1+1.csv", LINE + ",x", "wrong_field_count"),
            ("b.csv", "Branch_ID,Revenue", "bad_header"),
            ("b.csv", "B1,5", "bad_header"),
        ]
    )


def test_ingest_appends_unless_load_id_already_exists(mart, landing):
    (landing / "a.csv").write_text(f"{HEADER}\n{LINE}\n")
    (landing / "not asked for.csv").write_text(f"{HEADER}\n{LINE}\n")
    load_metrics = [
        ingest_files(mart, str(landing / "a.csv"), load_id)
        for load_id in (None, None, "monday", "monday")
    ]
    assert [metrics["loaded_rows"] for metrics in load_metrics] == [1, 1, 1, 0]
    assert to_multiset(mart.source.read(), "file_name", "delivery_no") == to_multiset(
        [("a.csv", 1), ("a.csv", 2), ("a.csv", 3)]
    )


def test_ingest_handles_bom_crlf_and_gzip(mart, landing):
    (landing / "windows.csv").write_bytes(f"﻿{HEADER}\r\n{LINE}\r\n".encode())
    (landing / "packed.csv.gz").write_bytes(gzip.compress(f"{HEADER}\n{LINE}".encode()))
    ingest_files(mart, str(landing))
    assert to_multiset(mart.source.read(), "branch_id", "model_name") == {
        ("B1", "Alpha"): 2
    }


def test_audit_accepts_bom_like_ingest(spark):
    lines_df = make_df(
        spark, [("a.csv", 1, f"\ufeff{HEADER}"), ("a.csv", 2, LINE)], CSV_LINES
    )
    assert to_multiset(audit_files(lines_df), "header_ok", "missing_fields") == {
        (True, 0): 1
    }


def test_hidden_and_empty_files_are_recorded_as_rejected(mart, landing):
    (landing / "_old, 100%").mkdir()
    for name in ("a b%20.csv", "_b.csv", ".c.csv", "_old, 100%/d.csv"):
        (landing / name).write_text(f"{HEADER}\n{LINE}\n")
    for name in ("empty.csv", "_SUCCESS"):
        (landing / name).touch()
    assert ingest_files(mart, str(landing)) == {
        "loaded_rows": 1,
        "unconvertible_numbers": 0,
        "refused_lines": 4,
    }
    assert to_multiset(mart.refused_lines.read(), "file_name", "reason") == to_multiset(
        [
            ("_b.csv", "hidden_file"),
            (".c.csv", "hidden_file"),
            ("d.csv", "hidden_file"),
            ("empty.csv", "empty_file"),
        ]
    )


def test_only_first_line_is_header_when_file_spans_partitions(spark, mart, landing):
    reversed_header = ",".join(reversed(HEADER.split(",")))
    (landing / "large.csv").write_text(
        "\n".join([HEADER] + [reversed_header, LINE, HEADER] * 200)
    )
    mart.spark = spark.newSession()
    mart.spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    ingest_files(mart, str(landing))
    assert to_multiset(mart.source.read(), "branch_id") == {
        ("B1",): 200,
        ("Branch_ID",): 200,
        ("Product_Name",): 200,
    }


def test_validation_routes_every_row_to_valid_or_invalid_output(spark, mart):
    source_df = make_sales_df(
        spark,
        [
            make_sale(),
            make_sale(revenue=-5),
            make_sale(model_id="", sale_day=32, units_sold=0),
        ],
    )
    invalid_df = split_valid(source_df, mart.root / "clean", mart.root / "faulty")
    assert to_multiset(invalid_df, "reasons") == {
        ("missing_key,bad_calendar_date,zero_units",): 1
    }
    assert to_multiset(spark.read.parquet((mart.root / "clean").path)) + to_multiset(
        invalid_df.drop("reasons")
    ) == to_multiset(source_df)
    with pytest.raises(SchemaError, match="delivery_no is missing"):
        split_valid(
            source_df.drop("delivery_no"), mart.root / "other", mart.root / "another"
        )


@pytest.mark.parametrize(
    "collation", ["", ";territory=en_US;collation=TERRITORY_BASED:PRIMARY"]
)
def test_database_extract_is_exact_regardless_of_collation(spark, tmp_path, collation):
    database = RelationalSource(
        f"jdbc:derby:{tmp_path}/sales;create=true{collation}", "sales", connections=3
    )
    expected_rows = [
        make_sale(date_id=f"DT0000{day}", revenue=None) for day in (3, 4, 4, 6, 7, 9)
    ]
    expected_rows += [
        make_sale(date_id="DT00005", branch_name=name)
        for name in (None, "", "end ", "\U0001f697\n" * 3000)
    ]
    excluded_rows = [
        make_sale(date_id=code)
        for code in (None, "", "DT00002", "dt00003", "DT00004 ", "DT00004 x", "dt00010")
    ]
    for rows in (excluded_rows, expected_rows):
        database.append(make_sales_df(spark, rows))
    extracted_df = database.extract_above(spark, "DT00002")
    database.append(make_sales_df(spark, [make_sale(date_id="DT00011")]))
    assert to_multiset(extracted_df) == to_multiset(
        make_sales_df(spark, expected_rows), *SALES.names
    )
    assert database.extract_above(spark, "DT00011").collect() == []
    assert to_multiset(database.extract_invalid(spark)) == to_multiset(
        make_sales_df(spark, excluded_rows[:2] + excluded_rows[3:]), *SALES.names
    )


def test_skewed_date_code_is_split_across_jdbc_partitions(spark, tmp_path):
    database = RelationalSource(
        f"jdbc:derby:{tmp_path}/sales;create=true", "sales", connections=6
    )
    rows = [
        make_sale(date_id="DT00005", revenue=revenue)
        for revenue in (None, *range(-900_000, 900_000, 6000))
    ]
    rows += [make_sale(date_id=f"DT0000{day}") for day in (1, 4, 6, 9)]
    database.append(make_sales_df(spark, rows))
    extracted_df = database.extract_above(spark, "")
    assert (
        to_multiset(extracted_df)
        == to_multiset(make_sales_df(spark, rows), *SALES.names)
        and max(count_rows_per_partition(extracted_df)) < 100
    )


def test_ranges_are_disjoint_and_balanced():
    counts = [("a", 1), ("b", 1), ("c", 8), ("d", 1), ("e", 1)]
    assert split_balanced_ranges(counts, 3) == [("a", "c"), ("d", "e")]
    assert split_balanced_ranges([(key, 1) for key in "abcd"], 2) == [
        ("a", "b"),
        ("c", "d"),
    ]
