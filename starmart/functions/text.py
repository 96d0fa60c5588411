"""Column expressions for parsing integers and CSV fields, and for normalising names for comparison."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# An optional sign followed by ASCII digits, allowing surrounding ASCII whitespace.
_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"

# A field is either fully quoted, with backslash escapes, or unquoted. Possessive quantifiers keep matching
# linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[^",]*+'
_LINE_PATTERN = rf"(?s)\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_FIELD_AND_COMMA_PATTERN = rf"(?s)({_FIELD_PATTERN}),"
_UNQUOTE_FIELD_SQL = r"""
    IF(startswith(field, '"'), regexp_replace(substr(field, 2, length(field) - 2), r'\\(["\\])', '$1'), field)
"""

# Maps each accented letter in the Latin Unicode blocks to its base letter.
_ACCENT_MAP = {
    letter: parts[0]
    for letter in map(chr, range(0x00C0, 0x0250))
    if len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def is_integer(text: str) -> Column:
    """Check whether the column ``text`` is formatted as an integer, regardless of magnitude."""
    return F.expr(f"{text} RLIKE r'{_INTEGER_PATTERN}'")


def to_integer(text: str, data_type: DataType) -> Column:
    """Cast the column ``text`` to an integer, returning null for other formats ('7.0', '7e2') or on overflow."""
    return F.expr(
        f"IF({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS {data_type.simpleString()}), NULL)"
    )


def split_fields(line_col: str) -> Column:
    """Split ``line_col`` into unquoted, unescaped CSV fields, returning null if the quoting is malformed.

    Spark's CSV parser makes a best-effort repair of malformed quoting, but these lines must be rejected.
    """
    fields_expr = (
        f"regexp_extract_all({line_col} || ',', r'{_FIELD_AND_COMMA_PATTERN}')"
    )
    return F.expr(
        f"""CASE WHEN NOT contains({line_col}, '"') THEN split({line_col}, ',')
                 WHEN {line_col} RLIKE r'{_LINE_PATTERN}' THEN transform({fields_expr}, field -> {_UNQUOTE_FIELD_SQL})
            END"""
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z in ``text``, so that no non-ASCII letter can be mapped to an ASCII one."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalise_name(name_col: str) -> Column:
    """Lowercase and trim ``name_col``, collapsing each run of ASCII whitespace to a single space."""
    return F.expr(rf"trim(regexp_replace(lower({name_col}), r'\s+', ' '))")


def normalise_key(key_col: str) -> Column:
    """Uppercase ``key_col`` and strip leading and trailing ASCII whitespace."""
    return F.upper(F.regexp_replace(key_col, r"\A\s+|\s+\z", ""))


def strip_accents(text: Column) -> Column:
    """Remove Latin accents from ``text``, handling both precomposed letters and combining marks."""
    translated = F.translate(text, "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values()))
    return F.regexp_replace(translated, r"\p{InCombiningDiacriticalMarks}", "")
