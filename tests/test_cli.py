"""CLI tests covering the mart lifecycle, from file ingestion to querying."""

from __future__ import annotations

from pathlib import Path

import pytest

from starmart.cli import main
from starmart.registry import discover_queries
from starmart.session import using_settings
from starmart.sources.relational import URL_SETTING
from tests.support import HEADER, to_multiset, make_sale, write_tables


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_queries())


def test_query_prints_result(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, {"source_cars": [make_sale(units_sold=4321)]})
    main(["query", "units_by_year_branch", "--data", data_dir], spark)
    assert "4321" in capsys.readouterr().out


@pytest.fixture
def command(spark, mart):
    """Return a function that runs a CLI command against the test mart."""

    def run(name: str, *args) -> None:
        main(
            [
                name,
                "--mart",
                mart.root.path,
                "--schema-prefix",
                mart.schema_prefix,
                *map(str, args),
            ],
            spark,
        )

    return run


def write_delivery(landing_dir: Path, date_code: str, revenue: int) -> Path:
    landing_dir.mkdir(exist_ok=True)
    path = landing_dir / f"{date_code}.csv"
    path.write_text(
        f"{HEADER}\nB1,D1,AA-M1,{revenue},1,{date_code},1,1,2020,North,Acme,Alpha\n"
    )
    return path


def test_end_to_end_from_csv_to_sql_output(spark, mart, command, tmp_path, capsys):
    command("setup")
    command("ingest", write_delivery(tmp_path / "by hand", "DT00002", 100))
    command("load")
    command(
        "stream", "source", write_delivery(tmp_path / "landing", "DT00001", 20).parent
    )
    command("reload", "DT00001", "DT00001")
    command("backfill")
    for name in (
        "repair",
        "compact",
        "repartition",
        "summarise",
        "status",
        "superseded",
    ):
        command(name)
    stdout = capsys.readouterr().out
    assert "silver/generation-0001\n" in stdout and "generation-0002" not in stdout

    statement = f"""SELECT revenue FROM {{silver}} UNION ALL SELECT sum(revenue) FROM {mart.fact.name}
                    UNION ALL SELECT row_count FROM {mart.schema_prefix}gold.branch_month_summary"""
    command("sql", statement, "--output", tmp_path / "answer")
    assert to_multiset(spark.read.parquet(str(tmp_path / "answer"))) == to_multiset(
        [(100,), (20,), (120,), (2,)]
    )


def test_end_to_end_from_csv_to_gold_via_jdbc(spark, mart, command, tmp_path, capsys):
    for load_id, date_code, revenue in (
        ("july", "DT00007", 70),
        ("late", "DT00006", 6),
        ("later", "DT00005", 5),
    ):
        command(
            "ingest",
            write_delivery(tmp_path / "landing", date_code, revenue),
            "--load-id",
            load_id,
        )
    (tmp_path / "connection.json").write_text('{"create": "true"}')
    table_args = [
        "--jdbc-table",
        "sales",
        "--jdbc-column",
        "date_id=DayCode",
        "--jdbc-column",
        "sale_year=YEAR",
    ]
    connection_args = [
        "--jdbc-properties",
        tmp_path / "connection.json",
        "--jdbc-connections",
        2,
        "--jdbc-timeout",
        60,
    ]
    with using_settings(spark, {URL_SETTING: f"jdbc:derby:{tmp_path}/database"}):
        command("export", "july", *table_args, *connection_args)
        command("load", *table_args, "--jdbc-mark-table", "mark")
        command("undo", "upto-DT00007")
        assert mart.bronze.load_ids() == []
        for _ in range(2):
            command("load")
        assert to_multiset(mart.read_star(), "date_id", "revenue") == {
            ("DT00007", 70): 1
        }
        command("export", "late", *table_args)
        command("reload", "--jdbc-table", "sales", "DT00001", "DT00009")
        command("export", "later", *table_args)
        command("resync")
    assert capsys.readouterr().out == "DT00005\n"
    assert to_multiset(mart.read_star(), "date_id", "revenue") == to_multiset(
        [("DT00007", 70), ("DT00006", 6), ("DT00005", 5)]
    )


def test_corrections_use_recorded_source(mart, command, tmp_path_factory):
    tables = {"source_cars": [make_sale(), make_sale(date_id="DT00002")]}
    source_path, other_path = (
        f"{write_tables(tmp_path_factory.mktemp('data'), tables)}/source_cars.parquet"
        for _ in range(2)
    )
    with pytest.raises(SystemExit, match="name a source"):
        command("reload", "DT00001", "DT00002")
    command("load", "--source", source_path)
    command("reload", "DT00001", "DT00002")
    assert mart.read_fact().count() == 2
    for name in ("load", "backfill"):
        with pytest.raises(SystemExit, match="is loaded from"):
            command(name, "--source", other_path)
    command("load", "--source", other_path, "--new-source")
    assert mart.origin() == {"path": f"file:{other_path}"}
