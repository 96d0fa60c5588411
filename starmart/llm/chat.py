"""Render chat logs as training text, dropping the earlier snapshots of each conversation.

A log that stores every request duplicates the early turns of a conversation. Each prefix of each conversation gets
a rolling hash, and an anti-join drops conversations whose full hash matches a proper prefix of another. Only
built-in SQL functions are used, and the texts are shuffled only for rendering.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered by
``turn`` with nulls last, with ties broken by role and text digest. Turn numbers are not compared across
conversations. A null role becomes ``unknown`` and a null text becomes empty. Duplicate rows count once, rows with a
null ``conv_id`` are dropped, and empty input gives empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tasks import workspace
from starmart.operators.joins import lookup_join
from starmart.operators.ordering import with_running_totals
from starmart.sources.folders import Folder
from starmart.sources.scratch import materialize

_TURN_COLUMNS = ["conv_id", "turn", "role", "digest"]

# The rolling hash is summed in slices of this many turns, to spread a very long conversation over many tasks.
_SLICE_TURNS = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``after_role``, text, ``closing``, ``after_turn``. Defaults to ChatML.

    Any ``opening`` or ``closing`` token in a role or text is escaped with a space, so it cannot inject a turn.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def deduplicate_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``copies`` for each conversation that is not a prefix of a longer one.

    Exact duplicates are counted in ``copies``, and the one with the smallest id is kept.
    """
    with workspace(turns.sparkSession, "prefixes") as scratch_dir:
        return _drop_prefix_conversations(
            _number_turns(_clean_turns(turns), scratch_dir), scratch_dir
        )


def render_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Return the output of ``deduplicate_conversations`` with rendered ``text`` and ``trained_spans`` for the loss.

    Each span covers a text of the trained role and its closing token, in code points with an exclusive end. To bound
    row size, a new row starts every ``turns_per_part`` turns, numbered by the zero-based ``part`` column.
    """
    cleaned = _clean_turns(turns)
    with workspace(turns.sparkSession, "prefixes") as scratch_dir:
        numbered = _number_turns(cleaned, scratch_dir)
        later_parts = numbered.filter(f"position > {turns_per_part}")
        later_parts = materialize(
            later_parts.selectExpr(
                *_TURN_COLUMNS, f"int((position - 1) div {turns_per_part}) AS part"
            )
        )
        deduplicated = _drop_prefix_conversations(numbered, scratch_dir)
    output_parts = deduplicated.selectExpr(
        "*", f"explode(sequence(0, int((n_turns - 1) div {turns_per_part}))) AS part"
    )

    header = F.concat(
        F.lit(template.opening),
        _escape_special_tokens("role", template),
        F.lit(template.after_role),
    )
    body = F.concat(_escape_special_tokens("text", template), F.lit(template.closing))
    turn_struct = F.struct(
        F.isnull("turn"),
        "turn",
        "role",
        "digest",
        header.alias("lead"),
        body.alias("body"),
    )
    return (
        lookup_join(cleaned, later_parts, _TURN_COLUMNS, null_safe=True)
        .groupBy("conv_id", F.coalesce("part", F.lit(0)).alias("part"))
        .agg(F.sort_array(F.collect_set(turn_struct)).alias("pieces"))
        .join(output_parts, ["conv_id", "part"])
        .select(
            "conv_id",
            "part",
            "n_turns",
            "copies",
            F.concat_ws(
                "", F.transform("pieces", lambda piece: _render_turn(piece, template))
            ).alias("text"),
            _compute_loss_spans(F.col("pieces"), template).alias("trained_spans"),
        )
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    filled = turns.selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    return filled.filter("conv_id IS NOT NULL").withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )


def _number_turns(cleaned: DataFrame, scratch_dir: Folder) -> DataFrame:
    """Return the distinct turns without text, adding a one-based ``position`` and the conversation's ``n_turns``."""
    order_by = [F.asc_nulls_last("turn"), "role", "digest"]
    distinct_turns = materialize(
        cleaned.select(*_TURN_COLUMNS).distinct(), scratch_dir / "distinct"
    )
    counted = with_running_totals(distinct_turns, {"turns": "1"}, order_by, ["conv_id"])
    return materialize(
        counted.selectExpr(
            *_TURN_COLUMNS, "running_turns AS position", "total_turns AS n_turns"
        ),
        scratch_dir / "turns",
    )


def _drop_prefix_conversations(numbered: DataFrame, scratch_dir: Folder) -> DataFrame:
    """Drop exact duplicates and conversations that are a proper prefix of another.

    A prefix hash is the sum of one 88-bit hash per turn, derived from the turn's position, role and text.
    """
    hash_half_sql = "CAST(conv(substr(link, {}, 11), 16, 10) AS decimal(14, 0))"
    hashed = numbered.selectExpr(
        "*", "sha2(concat_ws(' ', position, hex(digest), role), 256) AS link"
    )
    term_sql = (
        f"{hash_half_sql.format(1)} * {2**44}BD + {hash_half_sql.format(12)} AS term"
    )
    terms = hashed.selectExpr(
        "conv_id", "position", "position = n_turns AS is_whole", term_sql
    )
    slice_id = F.expr(f"position div {_SLICE_TURNS}")
    prefixes = with_running_totals(
        terms, {"hash": "term"}, ["position"], ["conv_id"], slice_by=slice_id
    )
    prefixes = materialize(
        prefixes.select("conv_id", "position", "running_hash", "is_whole"),
        scratch_dir / "prefixes",
    )
    conversations = (
        prefixes.filter("is_whole")
        .groupBy("position", "running_hash")
        .agg(F.expr("min(conv_id) AS conv_id"), F.expr("count(*) AS copies"))
    )
    proper_prefixes = (
        prefixes.filter("NOT is_whole").select("position", "running_hash").distinct()
    )
    deduplicated = conversations.join(
        proper_prefixes, ["position", "running_hash"], "left_anti"
    )
    return materialize(
        deduplicated.selectExpr("conv_id", "position AS n_turns", "copies")
    )


def _escape_special_tokens(column: str, template: ChatTemplate) -> Column:
    value = F.col(column)
    for token in (template.opening, template.closing):
        if len(token) > 1:
            value = F.replace(value, F.lit(token), F.lit(f"{token[0]} {token[1:]}"))
    return value


def _render_turn(piece: Column, template: ChatTemplate) -> Column:
    return F.concat(piece["lead"], piece["body"], F.lit(template.after_turn))


def _compute_loss_spans(pieces: Column, template: ChatTemplate) -> Column:
    def add_turn(acc: Column, piece: Column) -> Column:
        start = acc["length"] + F.length(piece["lead"])
        end = start + F.length(piece["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(
            piece["role"] == template.trained_role, extended_spans
        ).otherwise(acc["spans"])
        return F.struct(
            (end + len(template.after_turn)).alias("length"), spans.alias("spans")
        )

    initial = F.expr(
        "named_struct('length', 0L, 'spans', CAST(array() AS array<struct<start: bigint, end: bigint>>))"
    )
    return F.aggregate(pieces, initial, add_turn, lambda acc: acc["spans"])
