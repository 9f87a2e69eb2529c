"""Lists of ids packed into text, as arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.operators.clean import null_if_missing


def parse_id_list(col: Column) -> Column:
    """``'1, 4'`` becomes ``[1, 4]``; ``''``, ``'null'`` and NULL become NULL."""
    clean = null_if_missing(col)
    parts = F.split(F.trim(clean), r"[,\s]+")
    return F.transform(parts, lambda x: x.try_cast("int"))


def explode_list(col: Column) -> Column:
    """Generator: one row per id in a comma/space list; no row for a missing list."""
    return F.explode(parse_id_list(col))


def explode_zipped(a: Column, b: Column, names: tuple[str, str] = ("a", "b")) -> Column:
    """Generator: expand two arrays in step, padding the shorter with NULL.

    Missing arrays count as empty, so a row with neither list gives no row.
    """
    za = F.coalesce(a, F.array().cast("array<int>"))
    zb = F.coalesce(b, F.array().cast("array<int>"))
    return F.inline_outer(F.arrays_zip(za.alias(names[0]), zb.alias(names[1])))


def list_length(col: Column) -> Column:
    """Items in a packed list; 0 when missing."""
    return F.coalesce(F.array_size(parse_id_list(col)), F.lit(0))
