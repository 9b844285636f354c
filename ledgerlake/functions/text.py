"""Text expressions: key normalization, blanks, concatenation, sizes.

Layout keys (group, field) compare the way the source database did: case is
ignored and trailing spaces are ignored, while accents stay significant. The
original spelling is always kept in the output; only the join key is folded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_key(c: Column | str) -> Column:
    """Comparison key: trailing spaces removed, lower-cased."""
    return F.lower(F.rtrim(col_(c)))


def upper_trim(c: Column | str) -> Column:
    """Trimmed on both sides and upper-cased (flag names, plan codes)."""
    return F.upper(F.trim(col_(c)))


def normalize_path(c: Column | str) -> Column:
    """Menu path for matching: NULL as '', back-slashes as '/', lower case."""
    return F.lower(F.replace(F.coalesce(col_(c), F.lit("")), F.lit("\\"), F.lit("/")))


def is_blank(c: Column | str) -> Column:
    """NULL, empty or only spaces."""
    return F.coalesce(F.trim(col_(c)) == F.lit(""), F.lit(True))


def fill_blank(c: Column | str, fallback: Column) -> Column:
    """Keep ``c`` unless it is blank; then take ``fallback`` (even a NULL one)."""
    return F.when(is_blank(c), fallback).otherwise(col_(c))


def concat_text(*parts: Column | str) -> Column:
    """Concatenate with numbers as decimal text and NULL parts as empty text."""
    return F.concat(*[F.coalesce(col_(p).cast("string"), F.lit("")) for p in parts])


def utf16_bytes(c: Column | str) -> Column:
    """Size of the text in a two-byte-per-unit (UTF-16) encoding."""
    return F.octet_length(F.encode(col_(c), "UTF-16LE"))


def code_points(c: Column | str) -> Column:
    """Number of Unicode code points."""
    return F.char_length(col_(c))


def pair_values(text: Column | str, key: str) -> Column:
    """All values of ``key=<value>`` pairs in ``text``, as an array of strings.

    A value runs up to the next space, ';' or the end, and the key must start
    the text or follow a space or ';'. The pattern is a constant, so it is
    compiled once per task rather than once per row.
    """
    return F.regexp_extract_all(col_(text), F.lit(f"(?:^|[\\s;]){key}=([^\\s;]*)"), F.lit(1))
