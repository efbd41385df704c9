"""Cleaning expressions for text captured by hand: null tokens, id lists, measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings that mean "no value" in hand-typed columns (compared trimmed, in any case).
NULL_TOKENS = ("", "null", "nan")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def null_if_token(col, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """NULL for NULL or a null-like token (trimmed, case-insensitive); the text otherwise."""
    c = _c(col)
    return F.when(c.isNull() | F.lower(F.trim(c)).isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def id_list(col) -> Column:
    """Comma-separated integers as ``array<int>`` in written order, duplicates kept.

    Pieces are trimmed; pieces that are not integers, or out of range, are dropped; null-like
    text and an empty result give NULL, so NULL (never ``[]``) means none.
    """
    text = null_if_token(col)
    pieces = F.transform(F.split(text, ","), lambda p: F.trim(p))
    ints = F.transform(F.filter(pieces, lambda p: p.rlike(r"^[+-]?[0-9]+$")), lambda p: p.try_cast("int"))
    ints = F.filter(ints, lambda n: n.isNotNull())
    return F.when(F.size(ints) > 0, ints)


def leading_number(col, pattern: str = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)") -> Column:
    """The number at the start of the text after removing all spaces, as a double."""
    squeezed = F.regexp_replace(null_if_token(col), r"\s+", "")
    num = F.regexp_extract(squeezed, pattern, 1)
    return F.when(num != "", num.try_cast("double"))


def leading_int(col) -> Column:
    """The integer at the start of the trimmed text (``'20 mins'`` is 20); NULL if it is out of range."""
    num = F.regexp_extract(F.trim(null_if_token(col)), r"^([0-9]+)", 1)
    return F.when(num != "", num.try_cast("int"))


def parse_timestamp_ntz(col) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a zone-less timestamp; anything else gives NULL.

    The fields are taken apart with a pattern and assembled with
    ``try_make_timestamp_ntz``, so the result never depends on the session
    time zone and impossible dates give NULL.
    """
    text = F.trim(null_if_token(col))
    pat = r"^(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{1,2}):(\d{1,2}):(\d{1,2})$"
    ok = text.rlike(pat)
    part = [F.regexp_extract(text, pat, i).try_cast("int") for i in range(1, 7)]
    ts = F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5].cast("decimal(8,6)"))
    return F.when(ok, ts)


def decode(part: Column, table: dict, default: str) -> Column:
    """Look ``part`` up in ``table`` (code to label); ``default`` for anything else."""
    expr = None
    for code, label in table.items():
        expr = F.when(part == code, label) if expr is None else expr.when(part == code, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)
