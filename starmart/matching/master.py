"""Entity resolution for dealer codes, producing one master record per business.

A shared name is weak evidence: unrelated firms share names, and a name can pass from one firm to another.
Two codes with the same name are therefore merged only if branch overlap or timing supports the match.

1. Codes that differ only in case or surrounding whitespace are normalised to one *account*.
2. Names are normalised for case, spacing and accents. Names linked transitively by single edits form one
   *family*.
3. Accounts are *blocked* by family, by family and branch, and by exact name. Within each block, an account is compared
   with the account with the most sales and with its predecessors: the last to stop and the last to start before it
   started. Candidate pairs thus grow at most linearly with sales, however common the name is.
4. Each pair gets three scores from 0 to 1. Name: whether both use the name concurrently, or the later account's
   initial name matches the earlier one's final name; edits are penalised more in short names.
   Branches: the share of the smaller account's branches that both have in common. Timing: how little their active
   periods overlap, as when one code replaces another; neutral if dates are missing.
5. Pairs that reach the match threshold are merged transitively. Borderline pairs are flagged for manual review.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import to_date_code, day_number
from starmart.functions.sales import row_count
from starmart.functions.text import normalise_key, normalise_name, strip_accents
from starmart.operators.components import find_connected_components, with_component
from starmart.operators.joins import lookup_join
from starmart.operators.merge import union_all
from starmart.operators.typos import find_one_edit_pairs
from starmart.sources.scratch import materialize

# Below this length, a one-character difference is increasingly likely to be a different name rather than a typo.
_DISTINCTIVE_NAME_LENGTH = 8

_BLOCKING_KEYS = ["family", "branch_id", "exact_name"]

# Branch overlap that earns the full branch score, since unrelated dealers rarely reach it.
_SIGNIFICANT_SHARE = 0.25


@dataclass(frozen=True)
class MatchWeights:
    """Match score weights and the thresholds for merging (``enough``) and manual review (``doubtful``).

    By default, full scores on the name and one other feature exactly meet the merge threshold.
    """

    name: float = 0.4
    branches: float = 0.3
    timing: float = 0.3
    enough: float = 0.7
    doubtful: float = 0.5


def resolve_dealers(
    sales: DataFrame, dealer_dim: DataFrame, weights: MatchWeights = MatchWeights()
) -> DataFrame:
    """Return one row per dealer code in ``sales`` or ``dealer_dim``, with its business's master record.

    The master code and name are the most frequent spellings of the most recently active account and name family,
    respectively. ``matched_by`` is 'master' for the master code itself, 'code' for other spellings of it,
    and 'evidence' for the codes of merged accounts, with their best ``score``.
    ``possible_match`` is the highest-scoring borderline match, left for manual review.
    """
    activity = materialize(_aggregate_branch_activity(sales))
    usage = _with_name_families(
        materialize(_aggregate_name_usage(activity, dealer_dim))
    )
    pairs = materialize(
        _score_pairs(usage, activity, weights).filter(f"score >= {weights.doubtful}")
    )
    edges = pairs.selectExpr(
        "stack(2, account_a, account_b, account_b, account_a) AS (account, other)",
        "account_a AS link",
        "score",
        f"score >= {weights.enough} AS is_match",
    )
    usage = materialize(
        with_component(
            usage,
            find_connected_components(edges.filter("is_match"), "account", "link"),
            "account",
        )
    )

    codes = usage.groupBy("component", "account", "dealer_id").agg(
        F.expr("sum(sales) AS source_rows"), *_day_range_aggregates()
    )
    best_matches = edges.groupBy("account").agg(
        F.expr("max(score) FILTER (WHERE is_match) AS score"),
        F.expr(
            "max_by(other, struct(score, other)) FILTER (WHERE NOT is_match) AS possible_match"
        ),
    )
    scored_codes = lookup_join(codes, best_matches, ["account"], keys_from=usage)
    matched_by = """CASE WHEN dealer_id = master_dealer_id THEN 'master'
                         WHEN account = master_account THEN 'code' ELSE 'evidence' END AS matched_by"""
    return lookup_join(
        scored_codes, _build_master_records(usage), ["component"], keys_from=usage
    ).select(
        "dealer_id",
        "master_dealer_id",
        "master_name",
        "master_dim_dealer_id",
        "group_size",
        F.expr(matched_by),
        "score",
        "possible_match",
        "source_rows",
        to_date_code("first_day").alias("first_date_id"),
        to_date_code("last_day").alias("last_date_id"),
    )


def _aggregate_branch_activity(sales: DataFrame) -> DataFrame:
    """Aggregate the sales count and date range per dealer code, name and branch."""
    return (
        sales.withColumn("day", day_number())
        .groupBy("dealer_id", "dealer_name", "branch_id")
        .agg(
            row_count("sales"),
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
        )
    )


def _aggregate_name_usage(activity: DataFrame, dealer_dim: DataFrame) -> DataFrame:
    """Aggregate the sales count and date range per dealer code and name. Dimension rows contribute zero sales."""
    return (
        union_all([activity, dealer_dim.withColumn("sales", F.lit(0))])
        .filter("dealer_id IS NOT NULL")
        .groupBy("dealer_id", "dealer_name")
        .agg(
            F.expr("sum(sales) AS sales"),
            *_day_range_aggregates(),
            F.expr("min(dim_dealer_id) AS dim_dealer_id"),
        )
        .select(
            "*",
            normalise_key("dealer_id").alias("account"),
            F.nullif(strip_accents(normalise_name("dealer_name")), F.lit("")).alias(
                "name"
            ),
        )
    )


def _day_range_aggregates() -> list[Column]:
    return [F.expr("min(first_day) AS first_day"), F.expr("max(last_day) AS last_day")]


def _with_name_families(usage: DataFrame) -> DataFrame:
    """Add each name's ``family`` to ``usage``, or null if the name is missing."""
    names = usage.select("name").dropna().distinct()
    pairs = find_one_edit_pairs(names, "name")
    edges = materialize(
        pairs.selectExpr("explode(array(name_a, name_b)) AS name", "name_a AS link")
    )
    families = with_component(
        usage, find_connected_components(edges, "name", "link"), "name"
    )
    return materialize(families.withColumnRenamed("component", "family"))


def _score_pairs(
    usage: DataFrame, activity: DataFrame, weights: MatchWeights
) -> DataFrame:
    """Return the match ``score`` for each candidate pair, where ``account_a`` sorts before ``account_b``."""
    # Exclude blank codes: they cover sales from many dealers and would link them incorrectly.
    usage = usage.filter("account <> ''")
    pairs = materialize(
        _generate_candidate_pairs(usage.filter("family IS NOT NULL"), activity)
    )
    accounts = usage.groupBy("account").agg(
        *_day_range_aggregates(),
        F.expr(
            "max_by(family, struct(-first_day, sales, family)) FILTER (WHERE family IS NOT NULL) AS opens_as"
        ),
        F.expr(
            "max_by(family, struct(last_day, sales, family)) FILTER (WHERE family IS NOT NULL) AS ends_as"
        ),
    )
    pair_features = pairs
    for side in "ab":
        account_features = accounts.selectExpr(
            f"account AS account_{side}", f"struct(* EXCEPT (account)) AS {side}"
        )
        pair_features = lookup_join(
            pair_features, account_features, [f"account_{side}"], keys_from=pairs
        )

    name_score = """CASE WHEN same_time THEN 1
                   WHEN a.first_day < b.first_day THEN IF(a.ends_as = b.opens_as, 1, 0.5)
                   WHEN b.first_day < a.first_day THEN IF(b.ends_as = a.opens_as, 1, 0.5)
                   ELSE IF(a.ends_as = b.ends_as, 1, 0.5) END"""
    branch_score = f"least(shared_branches / {_SIGNIFICANT_SHARE}, 1)"
    overlap_days = "greatest(least(a.last_day, b.last_day) - greatest(a.first_day, b.first_day) + 1, 0)"
    min_span_days = "least(a.last_day - a.first_day, b.last_day - b.first_day) + 1"
    timing_score = f"IF(a.first_day IS NULL OR b.first_day IS NULL, 0.5, 1 - {overlap_days} / ({min_span_days}))"
    score = f"{weights.name} * likeness * {name_score} + {weights.branches} * {branch_score} + {weights.timing} * {timing_score}"
    return pair_features.selectExpr(
        "account_a", "account_b", f"bround(double({score}), 6) AS score"
    )


def _generate_candidate_pairs(usage: DataFrame, activity: DataFrame) -> DataFrame:
    """Generate distinct candidate account pairs from all blocks, with their comparison features.

    ``shared_branches`` is the fraction of the smaller account's branches shared under that name family.
    ``same_time`` indicates whether both used a name in overlapping periods, and ``likeness`` is the name similarity.
    """
    dealer_keys = ["dealer_id", "dealer_name"]
    account_keys = ["account", "family"]
    account_activity = lookup_join(
        activity.filter("branch_id <> ''"),
        usage.select(*dealer_keys, *account_keys),
        dealer_keys,
        "inner",
    )
    account_branches = materialize(
        account_activity.select(*account_keys, "branch_id").distinct()
    )
    stats = (
        union_all([usage, account_branches])
        .groupBy(*account_keys)
        .agg(
            F.expr("sum(sales) AS sales"),
            F.expr("count(branch_id) AS branches"),
            F.expr("max_by(name, struct(sales, name)) AS name"),
            *_day_range_aggregates(),
        )
    )
    blocks = union_all(
        [
            stats,
            lookup_join(account_branches, stats, account_keys, "inner"),
            stats.withColumn("exact_name", F.col("name")),
        ]
    )
    members = materialize(
        blocks.selectExpr(
            *_BLOCKING_KEYS,
            "struct(sales, account, branches, first_day, last_day, name) AS own",
        )
    )

    pair_exprs = [
        "least(own.account, other.account) AS account_a",
        "greatest(own.account, other.account) AS account_b",
    ]
    length_ratio = f"least(length(own.name), length(other.name), {_DISTINCTIVE_NAME_LENGTH}) / {_DISTINCTIVE_NAME_LENGTH}"
    return (
        union_all(
            lookup_join(
                members.withColumn("day", F.expr(day_expr)),
                candidates,
                [*_BLOCKING_KEYS, "day"],
                "inner",
                null_safe=True,
            )
            for day_expr, candidates in (
                ("0", _get_top_account_per_block(members)),
                ("own.first_day", _find_predecessors(members)),
            )
        )
        .filter("own.account <> other.account")
        .groupBy("family", *map(F.expr, pair_exprs))
        .agg(
            F.expr(
                "try_divide(count(DISTINCT branch_id), min(least(own.branches, other.branches))) AS share"
            ),
            F.expr(
                "any(own.first_day <= other.last_day AND other.first_day <= own.last_day) AS same_time"
            ),
            F.expr(
                f"max(IF({length_ratio} < 1, pow({length_ratio}, 2 * levenshtein(own.name, other.name)), 1)) AS likeness"
            ),
        )
        .groupBy("account_a", "account_b")
        .agg(
            F.expr("coalesce(max(share), 0) AS shared_branches"),
            F.expr("any(same_time) AS same_time"),
            F.expr("max(likeness) AS likeness"),
        )
    )


def _get_top_account_per_block(members: DataFrame) -> DataFrame:
    """Return the account with the most sales as ``other`` for each block with multiple accounts."""
    top_accounts = members.groupBy(*_BLOCKING_KEYS).agg(
        F.expr("max(own) AS other"), row_count("accounts")
    )
    return top_accounts.filter("accounts > 1").selectExpr(
        *_BLOCKING_KEYS, "0 AS day", "other"
    )


def _find_predecessors(members: DataFrame) -> DataFrame:
    """For each block and start ``day``, return the last accounts to start and to stop before it, as ``other``.

    Only each day's top accounts by sales are kept, so a window partition has one row per day regardless of block size.
    """
    events = members.filter("own.first_day IS NOT NULL").selectExpr(
        "*", "stack(2, true, own.first_day, false, own.last_day) AS (starts, day)"
    )
    daily_events = events.groupBy(*_BLOCKING_KEYS, "day").agg(
        F.expr("max(own) FILTER (WHERE starts) AS starter"),
        F.expr("max(own) FILTER (WHERE NOT starts) AS stopper"),
    )
    preceding_window = (
        Window.partitionBy(*_BLOCKING_KEYS)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    predecessors = F.array(
        *(
            F.last(column, ignorenulls=True).over(preceding_window)
            for column in ("starter", "stopper")
        )
    )
    start_days = daily_events.withColumn("latest", predecessors).filter(
        "starter IS NOT NULL"
    )
    return start_days.selectExpr(
        *_BLOCKING_KEYS,
        "day",
        "explode(array_distinct(array_compact(latest))) AS other",
    )


def _build_master_records(usage: DataFrame) -> DataFrame:
    """Build one record per business with its master code and name, smallest surrogate key and code count."""

    def select_canonical_value(group_col: str, value_col: str) -> DataFrame:
        variants = usage.filter(f"{group_col} IS NOT NULL").groupBy(
            "component", group_col, value_col
        )
        groups = (
            variants.agg(
                F.expr("sum(sales) AS sales"), F.expr("max(last_day) AS last_day")
            )
            .groupBy("component", group_col)
            .agg(
                F.expr("max(last_day) AS last_day"),
                F.expr("sum(sales) AS all_sales"),
                F.expr(
                    f"min_by({value_col}, struct(-sales, {value_col})) AS {value_col}"
                ),
            )
        )
        latest = F.expr(
            f"max(struct(last_day, all_sales, {group_col}, {value_col})) AS latest"
        )
        return (
            groups.groupBy("component")
            .agg(latest)
            .select("component", f"latest.{group_col}", f"latest.{value_col}")
        )

    master_codes = select_canonical_value("account", "dealer_id").toDF(
        "component", "master_account", "master_dealer_id"
    )
    master_names = select_canonical_value("family", "dealer_name").selectExpr(
        "component", "dealer_name AS master_name"
    )
    component_stats = usage.groupBy("component").agg(
        F.expr("min(dim_dealer_id) AS master_dim_dealer_id"),
        F.expr("count(DISTINCT dealer_id) AS group_size"),
    )
    return materialize(
        master_codes.join(component_stats, "component").join(
            master_names, "component", "left"
        )
    )
