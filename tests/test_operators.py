"""Test operators against brute-force references, including large-input code paths and skew handling."""

from __future__ import annotations

import itertools
import random
import statistics
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators import components, sampling
from starmart.operators.components import find_connected_components
from starmart.operators.joins import lookup_join
from starmart.operators.mapping import apply_mapping
from starmart.operators.members import assign_ids
from starmart.operators.merge import merge_additive, get_missing_rows, upsert
from starmart.operators.ordering import (
    get_max_value,
    lower_median,
    number_rows,
    with_running_totals,
)
from starmart.operators.sampling import repeat_rows, stratified_sample
from starmart.operators.typos import find_one_edit_pairs
from starmart.schemas import DIM_DATE, RAW_RECORDS, SchemaError
from tests.support import (
    to_multiset,
    make_df,
    get_physical_plan,
    count_rows_per_partition,
)

PAIRS_SCHEMA = "key bigint, value bigint"

small_values = st.none() | st.integers(0, 3)
stored_rows = st.lists(st.tuples(small_values, small_values), max_size=8)
changed_rows = st.dictionaries(small_values, small_values, max_size=4)
few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture
def skewed(wide_spark):
    """Return a skewed DataFrame (one third key 0, one third null keys) in a session with 16 shuffle partitions."""
    session = wide_spark.newSession()
    for conf_key in (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.coalescePartitions.enabled",
    ):
        session.conf.set(conf_key, wide_spark.conf.get(conf_key))
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session.range(30_000, numPartitions=24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_join_matches_standard_join(skewed, how, null_safe):
    lookup = {None: -1, 0: 100, 1: 101, 2: 102, 4: 104}
    joined_df = lookup_join(
        skewed,
        make_df(skewed.sparkSession, lookup.items(), PAIRS_SCHEMA),
        ["key"],
        how,
        null_safe=null_safe,
    )
    expected = Counter()
    for (key,), count in to_multiset(skewed).items():
        has_match = key in lookup and (null_safe or key is not None)
        if how == "left" or has_match != (how == "left_anti"):
            row = (
                (key, lookup[key] if has_match else None)
                if how in ("left", "inner")
                else (key,)
            )
            expected[row] = count
    assert to_multiset(joined_df) == expected


def test_lookup_join_distributes_hot_and_null_keys(skewed):
    lookup_df = skewed.sparkSession.range(30_000).selectExpr("id AS key", "id AS value")
    assert max(count_rows_per_partition(skewed.join(lookup_df, "key", "left"))) > 10_000
    assert (
        max(count_rows_per_partition(lookup_join(skewed, lookup_df, ["key"]))) < 5_000
    )


def test_lookup_join_respects_broadcast_threshold(spark, wide_spark):
    def get_join_plan(session, lookup_row_count: int) -> str:
        return get_physical_plan(
            lookup_join(
                session.range(100),
                session.range(lookup_row_count).selectExpr("id", "1 AS one"),
                ["id"],
            )
        )

    assert "BroadcastHashJoin" in get_join_plan(spark, 100)
    assert "Broadcast" not in get_join_plan(spark, 10**9) + get_join_plan(
        wide_spark, 100
    )


def test_salted_lookup_join_rejects_mismatched_key_types(skewed):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(skewed, make_df(skewed.sparkSession, [(0,)], "key int"), ["key"])


@few_examples
@given(stored=stored_rows, changes=changed_rows)
def test_upsert_replaces_matches_and_is_idempotent(spark, stored, changes):
    updates_df = make_df(spark, changes.items(), PAIRS_SCHEMA)
    upserted_df = upsert(make_df(spark, stored, PAIRS_SCHEMA), updates_df, ["key"])
    expected = to_multiset(
        [row for row in stored if row[0] not in changes] + list(changes.items())
    )
    assert (
        to_multiset(upserted_df)
        == to_multiset(upsert(upserted_df, updates_df, ["key"]))
        == expected
    )


@few_examples
@given(stored=stored_rows, changes=changed_rows)
def test_merge_additive_sums_matches_and_preserves_unmatched_rows(
    spark, stored, changes
):
    expected = [row for row in stored if row[0] not in changes]
    for key in changes:
        values = [
            value
            for row_key, value in [*stored, *changes.items()]
            if row_key == key and value is not None
        ]
        expected.append((key, sum(values) if values else None))
    merged_df = merge_additive(
        make_df(spark, stored, PAIRS_SCHEMA),
        make_df(spark, changes.items(), PAIRS_SCHEMA),
        ["key"],
        ["value"],
    )
    assert to_multiset(merged_df) == to_multiset(expected)


@few_examples
@given(rows=stored_rows, stored=stored_rows)
def test_get_missing_rows_returns_multiset_difference(spark, rows, stored):
    rows = rows + stored[::2]
    assert to_multiset(
        get_missing_rows(
            make_df(spark, rows, PAIRS_SCHEMA), make_df(spark, stored, PAIRS_SCHEMA)
        )
    ) == to_multiset(rows) - to_multiset(stored)


def test_repeat_rows_distributes_large_counts_across_partitions(wide_spark):
    repeated_df = repeat_rows(
        make_df(
            wide_spark, [(1, 100_001), (2, 0), (3, -1), (4, None), (5, 1)], PAIRS_SCHEMA
        ),
        "value",
    )
    assert to_multiset(repeated_df.groupBy("key").count()) == to_multiset(
        [(1, 100_001), (5, 1)]
    )
    assert (
        repeated_df.filter("key = 1").select(F.spark_partition_id()).distinct().count()
        > 1
    )


def test_get_max_value_ignores_nulls_and_falls_back_to_default(spark):
    assert (
        get_max_value(
            make_df(spark, [(None,), (-4,), (-9,)], "id bigint"), "id", default=0
        )
        == -4
    )
    assert get_max_value(make_df(spark, [(None,)], "id bigint"), "id", default=0) == 0


def test_rows_are_numbered_across_partitions(wide_spark):
    keys = [
        f"{i * 7919 % 1000}{suffix}"
        for i in range(1000)
        for suffix in ("～", "\U0001f697")
    ]
    numbered_df = number_rows(
        make_df(wide_spark, [(key,) for key in keys], "key string"), ["key"], "number"
    )
    assert len(count_rows_per_partition(numbered_df)) > 1
    assert to_multiset(numbered_df, "number", "key") == to_multiset(
        enumerate(sorted(keys), start=1)
    )


@pytest.mark.parametrize(("reserved", "first_new"), [(None, -2), (-9, -2), (40, 41)])
def test_assign_ids_starts_after_max_existing_or_reserved_id(
    spark, reserved, first_new
):
    existing_df = make_df(spark, [("b", -5), ("b", -7), (None, -3)], DIM_DATE.schema)
    members_df = make_df(spark, [("c",), ("b",), ("",)], "date_id string")
    expected = [("b", -7, False), ("", first_new, True), ("c", first_new + 1, True)]
    assert to_multiset(
        assign_ids(members_df, existing_df, DIM_DATE, reserved)
    ) == to_multiset(expected)


def test_running_totals_accumulate_across_partitions(wide_spark):
    groups = {None: range(-20, 600), 1: range(5), 2: [7]}
    df = make_df(
        wide_spark,
        [(key, value) for key, values in groups.items() for value in values],
        PAIRS_SCHEMA,
    )
    totals_df = with_running_totals(df, {"value": "value"}, [F.desc("value")], ["key"])
    assert to_multiset(totals_df) == to_multiset(
        (key, value, sum(other for other in values if other >= value), sum(values))
        for key, values in groups.items()
        for value in values
    )


def test_lower_median_is_exact(wide_spark):
    rng = random.Random(1)
    groups = {
        None: [1000 + rng.random() for _ in range(500)],
        1: [rng.lognormvariate(0, 20) for _ in range(101)],
        2: [5.0, 5.0, 5.0, 9.0, 9.0, 9.0],
        3: [2.0, 1.0],
        4: [0.001],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = lower_median(
        make_df(wide_spark, rows, "key int, value double"), ["key"], "value", "median"
    )
    assert to_multiset(medians_df) == to_multiset(
        (key, statistics.median_low(values)) for key, values in groups.items()
    )


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark, wide_spark):
    rows = [(i % 3 or None, i // 2) for i in range(3000)]

    def collect_sample(session, input_rows, seed):
        return to_multiset(
            stratified_sample(
                make_df(session, input_rows, PAIRS_SCHEMA), "key", 100, seed
            )
        )

    assert (
        collect_sample(spark, rows, 1)
        == collect_sample(wide_spark, rows[::-1], 1)
        != collect_sample(spark, rows, 2)
    )


def test_splitting_strata_into_ranges_does_not_change_sample(spark, monkeypatch):
    df = make_df(
        spark,
        [(i % 3 or None, max(i, 900)) for i in range(3000)] + [(7, 7)] * 20,
        PAIRS_SCHEMA,
    )
    expected = to_multiset(stratified_sample(df, "key", 10, seed=1))
    monkeypatch.setattr(sampling, "_ROWS_PER_RANGE", 50)
    assert (
        to_multiset(stratified_sample(df, "key", 10, seed=1)) == expected
        and expected.total() == 302
    )


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    rows = [
        (stratum, value)
        for stratum in range(2000)
        for value in (1, 2, 2, 3, 3, 3, 3, 3, 3, 3)
    ]
    sample_counts = to_multiset(
        stratified_sample(make_df(spark, rows, PAIRS_SCHEMA), "key", 4, seed=42),
        "value",
    )
    assert [sample_counts[(value,)] / 6000 for value in (1, 2, 3)] == pytest.approx(
        [0.1, 0.2, 0.7], abs=0.015
    )


def is_one_edit_apart(first: str, second: str) -> bool:
    longer, shorter = sorted((first, second), key=len, reverse=True)
    if len(longer) == len(shorter):
        return sum(a != b for a, b in zip(longer, shorter)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_one_edit_pairs_match_brute_force(spark):
    texts = {
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("ab\U0001f697", repeat=length)
    }
    rng = random.Random(2)
    for length in (63, 64, 65, 128, 129, 300):
        text = "".join(rng.choices("abé\U0001f697", k=length))
        for i in (0, 62, 63, 64, 65, 127, 128, length - 1, length):
            texts |= {
                text,
                text[:i] + text[i + 1 :],
                text[:i] + "z" + text[i:],
                text[:i] + "z" + text[i + 1 :],
            }
    pairs_df = find_one_edit_pairs(
        make_df(spark, [(text,) for text in texts], "text string"), "text"
    )
    assert to_multiset(pairs_df) == to_multiset(
        pair
        for pair in itertools.combinations(sorted(texts), 2)
        if is_one_edit_apart(*pair)
    )


def reference_components(edges: list[tuple[str, str]]) -> set[frozenset[str]]:
    members_by_link = defaultdict(set)
    for member, link in edges:
        members_by_link[link].add(member)
    groups: set[frozenset[str]] = set()
    for members in members_by_link.values():
        overlapping = {group for group in groups if group & members}
        groups = groups - overlapping | {frozenset(members.union(*overlapping))}
    return {group for group in groups if len(group) > 1}


@pytest.mark.parametrize("session_name", ["spark", "wide_spark"])
def test_connected_components_handle_long_chains_and_hubs(request, session_name):
    rng = random.Random(3)
    edges = [
        (f"chain{index + offset:04d}", f"chain{index}")
        for index in range(600)
        for offset in (0, 1)
    ]
    edges += [(f"leaf{index}", "hub") for index in range(400)]
    edges += [(f"m{rng.randrange(300)}", f"m{rng.randrange(300)}") for _ in range(330)]
    edges += [
        ("", "odd"),
        ("a\x00b", "odd"),
        ("a\x00c", "other"),
        ("\U0001f697", "other"),
        ("alone", ""),
    ]
    assert compute_components(
        request.getfixturevalue(session_name), edges
    ) == reference_components(edges)


def test_connected_components_merge_across_chunks_of_oversized_partition(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "_EDGES_AT_A_TIME", 40)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    edges = [
        (f"{index + offset}", f"{index}")
        for index in range(120)
        if index != 50
        for offset in (0, 1)
    ]
    assert compute_components(session, edges) == reference_components(edges)


def compute_components(session, edges: list[tuple[str, str]]) -> set[frozenset[str]]:
    rows = find_connected_components(
        make_df(session, edges, "code string, name string"), "code", "name"
    ).collect()
    assert len(rows) == len(dict(rows))
    groups = defaultdict(set)
    for code, component in rows:
        groups[component].add(code)
    return set(map(frozenset, groups.values()))


def test_apply_mapping_reports_missing_and_non_string_columns(spark):
    raw_df = (
        make_df(spark, [], RAW_RECORDS)
        .drop("product_name")
        .withColumn("revenue", F.lit(1))
    )
    with pytest.raises(
        SchemaError, match="revenue is int, not string; column product_name is missing"
    ):
        apply_mapping(raw_df)
