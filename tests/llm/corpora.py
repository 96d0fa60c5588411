"""Small synthetic corpora for the tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "one",
    "Two  Words\n",
    "nul \x00 and\x0bother\x1fcontrols\x85here",
    "Ünïcödé ÀÉ straße İstanbul, 漢字かな　全角, \U0001f697\U0001f3fd é no break line",
    "x" * 70_000,
]

# Names that the operators use for output and intermediate columns.
_CONFLICTING_COLUMNS = (
    "score ids secrets statistics label draw size fingerprint copies host kept n_words component_id representative"
    " piece start length offset sequence_id group _key payload head vector node rank digest position part row"
).split()


def generate_prose(rng: Random, num_words: int) -> str:
    """Generate sentences of synthetic words, some of which occur frequently."""
    syllables = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
    parts = []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 4])))
        parts.append(
            word + (".\n" if position % 36 == 0 else ". " if position % 9 == 0 else " ")
        )
    return "".join(parts).strip()


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str | None = "site"
) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", source, text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("not yours") for name in _CONFLICTING_COLUMNS})
