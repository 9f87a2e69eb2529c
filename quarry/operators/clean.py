"""Projections, filters and cleaning.

Every operator is a single projection or filter over its input, so Catalyst
fuses chains of them into one whole-stage-codegen span and pushes filters and
column pruning into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

MISSING_TOKENS = ("", "null")


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: Mapping[str, str] | None = None,
            constants: Mapping[str, object] | None = None) -> DataFrame:
    """Select, drop, rename and reorder columns, and add constant columns."""
    out = df.select(*keep) if keep else df
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    if constants:
        out = out.withColumns({k: F.lit(v) for k, v in constants.items()})
    return out


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Keep the numeric (``kind='numeric'``) or integral (``'integer'``) columns."""
    wanted = IntegralType if kind == "integer" else NumericType
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, wanted)])


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows meeting a predicate (Column or SQL text); NULL counts as false."""
    return df.where(predicate)


def not_equal_keep_missing(col: Column, value) -> Column:
    """pandas-style ``!=``: true for missing values too."""
    return ~col.eqNullSafe(F.lit(value))


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """SQL ``LIKE`` filter (``%`` and ``_`` wildcards, ``\\`` escapes)."""
    return df.where(F.col(col).like(pattern))


def case_when(branches: Sequence[tuple[Column, object]], default=None) -> Column:
    """First matching branch wins; NULL when nothing matches and no default."""
    expr = None
    for cond, value in branches:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if default is not None:
        expr = expr.otherwise(default if isinstance(default, Column) else F.lit(default))
    return expr


def update_where(df: DataFrame, assignments: Mapping[str, Column], predicate: Column) -> DataFrame:
    """Rewrite columns on matching rows; every right-hand side sees the old row."""
    return df.withColumns({c: F.when(predicate, e).otherwise(F.col(c))
                           for c, e in assignments.items()})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Strict retyping: under ANSI mode a value that does not convert raises."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def coerce_numeric(df: DataFrame, cols: Sequence[str], to: str = "double") -> DataFrame:
    """Lenient retyping: a value that does not convert becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(to) for c in cols})


def null_if_missing(col: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """NULL when the trimmed, lower-cased text is one of ``tokens``."""
    return F.when(~F.lower(F.trim(col)).isin(*tokens), col)


def normalize_nulls(df: DataFrame, cols: Sequence[str],
                    tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Turn ``''`` and ``'null'`` (any case, any blank padding) into NULL."""
    return df.withColumns({c: null_if_missing(F.col(c), tokens) for c in cols})


def nan_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Floating NaN becomes NULL, so averages skip it as pandas does."""
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in cols})


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL by a constant, per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows missing any of ``subset`` (all columns by default)."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows, or distinct values of ``cols``."""
    return (df.select(*cols) if cols else df).distinct()


def recode(col: Column, mapping: Mapping[object, object], default=None,
           keep_others: bool = True) -> Column:
    """Relabel categories; unmapped values pass through, or take ``default``."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(col == F.lit(k), F.lit(v)) if expr is None else expr.when(col == F.lit(k), F.lit(v))
    if expr is None:
        return col
    if default is not None:
        return expr.otherwise(F.lit(default))
    return expr.otherwise(col) if keep_others else expr


def bin_values(col: Column, edges: Sequence[float], labels: Sequence[str],
               closed: str = "left", open_ended: bool = False) -> Column:
    """Labelled bins; NULL outside the edges and for NULL input.

    ``closed='left'`` gives ``[e_i, e_{i+1})``, ``'right'`` gives
    ``(e_i, e_{i+1}]``.  With ``open_ended`` the last label covers everything
    beyond the last edge (``[e_n, inf)`` or ``(e_n, inf)``).
    """
    n_bins = len(edges) - 1 + (1 if open_ended else 0)
    if len(labels) != n_bins:
        raise ValueError("need one label per bin")
    branches = []
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = (col >= lo) & (col < hi) if closed == "left" else (col > lo) & (col <= hi)
        branches.append((cond, labels[i]))
    if open_ended:
        last = edges[-1]
        branches.append(((col >= last) if closed == "left" else (col > last), labels[-1]))
    return case_when(branches)


def derive_features(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Row-wise derived columns (ratios should use ``try_divide``: NULL, not infinity)."""
    return df.withColumns(dict(exprs))
