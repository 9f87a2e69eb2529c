"""Text functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_symbols(col: Column, symbols: str = "₹,%") -> Column:
    """Remove currency, percent and thousands marks (each character in ``symbols``)."""
    return F.translate(col, symbols, "")


def split_levels(col: Column, sep: str, names: Sequence[str]) -> dict[str, Column]:
    """One column per piece of a delimited path; ``''`` past the last piece.

    Uses ``split_part``, which takes the separator literally (``split`` would
    read it as a regular expression, where ``|`` matches everywhere).
    """
    return {n: F.split_part(col, F.lit(sep), F.lit(i + 1)) for i, n in enumerate(names)}


def delimiter_count(col: Column, sep: str) -> Column:
    """Occurrences of a separator in the text."""
    return ((F.length(col) - F.length(F.replace(col, F.lit(sep), F.lit("")))) / len(sep)).cast("int")


def text_ops(col: Column, lower: bool = False, trim: bool = False,
             start: int | None = None, length: int | None = None) -> Column:
    """Lower-case, trim and slice in one expression."""
    out = col
    if trim:
        out = F.trim(out)
    if lower:
        out = F.lower(out)
    if start is not None:
        out = F.substring(out, start, length if length is not None else 2 ** 31 - 1)
    return out
