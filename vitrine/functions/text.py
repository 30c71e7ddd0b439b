"""Text helpers shared by the cleaning steps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, written so that both Java regex (Spark) and RE2 (DuckDB) accept it.
# Spark's trim() only removes ASCII spaces, while exports often carry no-break spaces (U+00A0).
WHITESPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends of a string; null stays null."""
    return F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def is_blank(c: Column) -> Column:
    """True when the value is null or only white space."""
    return c.isNull() | (strip_ws(c) == F.lit(""))


def blank_to_null(c: Column) -> Column:
    """Turn exactly-empty text into null. White space is not empty and is kept as it is."""
    return F.nullif(c, F.lit(""))


def fill_default(c: Column, default: str) -> Column:
    """Replace null with a fixed placeholder text."""
    return F.coalesce(c, F.lit(default))


def replace_whole_values(c: Column, aliases: Mapping[str, str]) -> Column:
    """Replace values that equal a key of ``aliases`` exactly (case and spaces matter)."""
    out = c
    for old, new in aliases.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out
