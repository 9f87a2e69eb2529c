"""Numeric functions and repeatable keyed pseudo-randomness."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def leading_number(col: Column) -> Column:
    """Number at the start of text such as ``23.4 km`` or ``25mins``; NULL when none."""
    return F.regexp_substr(F.trim(col), F.lit(r"^[0-9]+(\.[0-9]+)?")).try_cast("double")


def math_ops(col: Column, op: str, arg=None) -> Column:
    """Rounding and arithmetic helpers: ``round`` (half up), ``bround`` (half even),
    ``floor``, ``div`` (integer division, truncating toward zero), ``ln``."""
    if op == "round":
        return F.round(col, arg or 0)
    if op == "bround":
        return F.bround(col, arg or 0)
    if op == "floor":
        return F.floor(col)
    if op == "div":
        return F.call_function("div", col, F.lit(arg))
    if op == "ln":
        return F.log(col)
    raise ValueError(op)


def key_hash(key: Column, seed) -> Column:
    """Repeatable 32-bit hash of ``seed:key``: the first 8 hex digits of its MD5.

    Depends only on the key and seed, never on partitioning or run order.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def key_unit(key: Column, seed) -> Column:
    """Repeatable pseudo-uniform number in [0, 1) from a key and seed."""
    return key_hash(key, seed) / F.lit(float(2 ** 32))


def keyed_random_int(key: Column, lo: int, hi: int, seed) -> Column:
    """Repeatable pseudo-random integer in ``[lo, hi]`` derived from a key."""
    return (F.lit(lo) + F.pmod(key_hash(key, seed), F.lit(hi - lo + 1))).cast("int")
