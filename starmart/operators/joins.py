"""Skew-aware joins between a large DataFrame and a lookup table with one row per key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.sizes import fits_broadcast
from starmart.schemas import quoted
from starmart.session import get_shuffle_partitions

# Maps the hash of each hot key to its number of salt buckets.
SaltCounts = dict[int, int]

SALT = "_salt"

# Fraction of rows sampled to detect hot keys. Sampling only affects partitioning, never the join result.
_SAMPLE_FRACTION = 0.02

# Keys beyond this limit each hold under 0.1% of the rows and are left to AQE skew handling.
_MAX_SALTED_KEYS = 1000

# Target size of a salt bucket, as a fraction of an average partition.
_SALT_BUCKET_FRACTION = 1 / 8

# Types whose values are deterministic across task retries; a floating-point sum may not be.
_EXACT_TYPES = {"string", "int", "bigint", "date", "boolean"}


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join. Join keys appear once in the result."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
    spread: SaltCounts | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key. Supports inner, left, semi and anti joins.

    Spark broadcasts a lookup table within the session's broadcast threshold, so skew does not matter. Larger tables
    need a shuffle join: hot keys, including null, are then salted across several tasks, and their lookup rows are
    replicated for each salt value. The result is the same either way.

    ``keys_from`` is an optional cheaper DataFrame to sample, with the same keys as ``df``, such as the start of a
    join chain. Pass a ``spread`` from ``estimate_salt_counts`` to skip hot key detection.
    """
    if spread is None:
        (spread,) = estimate_salt_counts(
            df if keys_from is None else keys_from, [(lookup_df, keys)]
        )
    keys = list(keys)
    if spread:
        df, lookup_df = add_salt(df, lookup_df, keys, spread)
        keys.append(SALT)
    joined = (
        join_null_safe(df, lookup_df, keys, how)
        if null_safe
        else df.join(lookup_df, keys, how)
    )
    return joined.drop(SALT) if spread else joined


def estimate_salt_counts(
    df: DataFrame, joins: Sequence[tuple[DataFrame, Sequence[str]]]
) -> list[SaltCounts]:
    """Estimate salt counts for each (lookup table, join keys) pair, to pass to ``lookup_join`` as ``spread``.

    Scans ``df`` once for all joins, or not at all if every join is a broadcast join.
    """
    shuffle_indices = [
        index
        for index, (lookup_df, _) in enumerate(joins)
        if not fits_broadcast(lookup_df)
    ]
    if not shuffle_indices or fits_broadcast(df):
        return [{} for _ in joins]
    salt_counts = dict(
        zip(
            shuffle_indices,
            find_hot_keys(df, [joins[index][1] for index in shuffle_indices]),
        )
    )
    return [salt_counts.get(index, {}) for index in range(len(joins))]


def find_hot_keys(
    df: DataFrame, key_lists: Sequence[Sequence[str]]
) -> list[SaltCounts]:
    """For each list of key columns, return salt counts for keys that would fill over half a shuffle partition."""
    hashes = df.selectExpr(
        f"array({', '.join(map(_key_hash_sql, key_lists))}) AS hashes"
    ).sample(_SAMPLE_FRACTION, seed=0)
    key_counts = (
        hashes.selectExpr("posexplode(hashes) AS (list_no, key_hash)")
        .groupingSets([["list_no", "key_hash"], ["list_no"]], "list_no", "key_hash")
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_first("key_hash"), "list_no")
        .take((_MAX_SALTED_KEYS + 1) * len(key_lists))
    )
    sample_size = key_counts[0]["count"] if key_counts else 0
    rows_per_partition = max(
        sample_size / get_shuffle_partitions(df.sparkSession), 1 / _SALT_BUCKET_FRACTION
    )
    salt_counts = [{} for _ in key_lists]
    for list_index, key_hash, count in key_counts:
        if key_hash is not None and count > rows_per_partition / 2:
            salt_counts[list_index][key_hash] = math.ceil(
                count / (rows_per_partition * _SALT_BUCKET_FRACTION)
            )
    return salt_counts


def add_salt(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_counts: SaltCounts
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``df`` row a salt bucket and replicate each ``lookup_df`` row across all buckets for its key."""
    df_types = dict(df.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    if any(df_types[key] != lookup_types[key] for key in keys):
        raise TypeError(f"join keys {keys} must have the same types on both sides")
    is_hot = has_hot_key(keys, salt_counts)
    map_entries = ", ".join(
        f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
    )
    bucket_count_sql = f"map({map_entries})[{_key_hash_sql(keys)}]"
    # The partition id separates exact duplicates and, unlike a random number, is deterministic on retry.
    hash_cols = [
        quoted(name)
        for name, data_type in df_types.items()
        if data_type in _EXACT_TYPES
    ]
    row_hash_sql = f"bigint(hash({', '.join(hash_cols) or 0})) + spark_partition_id()"
    return (
        df.withColumn(
            SALT,
            F.expr(f"IF({is_hot}, int(pmod({row_hash_sql}, {bucket_count_sql})), 0)"),
        ),
        lookup_df.withColumn(
            SALT,
            F.expr(f"explode(sequence(0, IF({is_hot}, {bucket_count_sql} - 1, 0)))"),
        ),
    )


def has_hot_key(keys: Sequence[str], spread: SaltCounts) -> str:
    """Return a non-nullable SQL predicate for whether a row's key is in ``spread``, which must not be empty."""
    return (
        f"{_key_hash_sql(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in spread)})"
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
