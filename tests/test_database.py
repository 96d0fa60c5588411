"""Tests for loading from an embedded database and resyncing rows that changed in the source."""

from __future__ import annotations

import uuid
from dataclasses import replace

import pytest
from starmart.schemas import SALES
from starmart.sources.relational import RelationalSource
from tests.support import make_sale

LOADED_SALES = [make_sale(date_id=f"DT0000{day}") for day in (1, 2, 3, 3, 4, 6)]

# Day 1 is unchanged, 2 is updated, 3 has a duplicate removed, 4 is deleted, 5 is inserted,
# 6 has a different model name and 7 is above the high-water mark.
EDITED_SALES = [
    make_sale(),
    make_sale(date_id="DT00002", revenue=None),
    make_sale(date_id="DT00003"),
    make_sale(date_id="DT00005", branch_id="B0"),
    make_sale(date_id="DT00006", model_name=None),
    make_sale(date_id="DT00007"),
]
STALE_DATE_CODES = [f"DT0000{day}" for day in range(2, 7)]


@pytest.fixture(scope="module")
def url(tmp_path_factory) -> str:
    return f"jdbc:derby:{tmp_path_factory.mktemp('database')}/sales;create=true"


@pytest.fixture
def database(url) -> RelationalSource:
    return RelationalSource(url, f"sales_{uuid.uuid4().hex[:8]}", connections=2)


def test_query_timeout_defaults_to_two_hours_and_is_configurable(database):
    assert database.options["queryTimeout"] == "7200"
    options = replace(database, timeout_seconds=5, properties={"user": "x"}).options
    assert (options["queryTimeout"], options["user"]) == ("5", "x")
