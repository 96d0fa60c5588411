"""Find all string pairs at edit distance 1 without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.operators.ordering import number_rows

# Long strings are split into blocks so the surrounding text is hashed once per block, not once per character.
_BLOCK_SIZE = 64


def find_one_edit_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """Return row pairs whose distinct ``text_col`` values differ by one inserted, deleted or substituted code point.

    Each column appears twice, suffixed ``_a`` for the string that sorts first and ``_b`` for the other.

    Two strings are one edit apart if and only if deleting the same position from both, or one position from the
    longer, makes them equal. Candidates are found by joining on hashes of these deletion variants, then verified.
    """
    numbered_df = number_rows(df, [text_col], "text_no")
    variants_df = _generate_deletion_variants(
        numbered_df.selectExpr("text_no", f"{text_col} AS text")
    )
    candidates_df = (
        variants_df.toDF("text_no_a", "dropped_a", "form")
        .join(variants_df.toDF("text_no_b", "dropped_b", "form").hint("merge"), "form")
        .filter(
            "text_no_a < text_no_b AND (dropped_a = dropped_b OR dropped_a = 0 OR dropped_b = 0)"
        )
        .select("text_no_a", "text_no_b")
        .distinct()
    )
    for side in "ab":
        suffixed_df = numbered_df.toDF(
            *(f"{column}_{side}" for column in numbered_df.columns)
        )
        candidates_df = candidates_df.join(suffixed_df, f"text_no_{side}").drop(
            f"text_no_{side}"
        )
    return candidates_df.filter(f"levenshtein({text_col}_a, {text_col}_b, 1) = 1")


def _generate_deletion_variants(df: DataFrame) -> DataFrame:
    """Generate a variant hash (``form``) for each deleted position (``dropped``) in each block of each string.

    Position 0 means no deletion. Its hash matches a string one character longer with a deletion in that block.
    """
    partitioned_df = df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "text_no"
    )
    blocks_df = partitioned_df.selectExpr(
        "*", f"explode(sequence(0, length(text), {_BLOCK_SIZE})) AS start"
    ).selectExpr(
        "text_no",
        f"substr(text, start + 1, {_BLOCK_SIZE}) AS block",
        f"xxhash64(left(text, start), substr(text, start + {_BLOCK_SIZE + 1})) AS rest_if_dropped",
        f"xxhash64(left(text, start), substr(text, start + {_BLOCK_SIZE})) AS rest_if_whole",
    )
    hash_expr = f"""IF(dropped = 0,
                  xxhash64(rest_if_whole, left(block, {_BLOCK_SIZE - 1})),
                  xxhash64(rest_if_dropped, overlay(block, '', dropped, 1))) AS form"""
    return blocks_df.selectExpr(
        "*", "explode(sequence(0, length(block))) AS dropped"
    ).selectExpr("text_no", "dropped", hash_expr)
