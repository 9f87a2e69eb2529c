"""Mutual information between features and a label, from joint counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.quantiles import exact_quantiles


def decile_bins(df: DataFrame, cols: Sequence[str], max_levels: int = 10) -> DataFrame:
    """Replace each column with more than ``max_levels`` distinct values by its decile bin.

    The bin is the number of the nine deciles (linear interpolation) strictly
    below the value.  Deciles are exact; only these few numbers reach the driver.
    """
    cols = list(cols)
    distinct = df.agg(*[F.count_distinct(c).alias(c) for c in cols]).first()
    cont = [c for c in cols if distinct[c] > max_levels]
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in cont]))
    deciles = dict(exact_quantiles(df.select(values.alias("_x")).select("_x.*"), "value", [i / 10 for i in range(1, 10)],
                                   ["name"]).collect()) if cont else {}
    repl = {}
    for c in cont:
        ds = deciles[c]
        repl[c] = sum((F.col(c) > F.lit(float(d))).cast("int") for d in ds).cast("double")
    return df.withColumns({c: (repl[c] if c in repl else F.col(c).cast("double")) for c in cols})


def mutual_information(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Per feature: mutual information with ``label`` in nats, and rank (1 = largest)."""
    features = list(features)
    binned = decile_bins(df, features)
    pairs = ", ".join(f"'{f}', `{f}`" for f in features)
    long = binned.select(F.col(label).alias("_y"),
                         F.expr(f"stack({len(features)}, {pairs}) AS (feature, _x)"))
    joint = long.groupBy("feature", "_x", "_y").agg(F.count(F.lit(1)).alias("nxy"))
    w_f = Window.partitionBy("feature")
    joint = joint.withColumns({
        "n": F.sum("nxy").over(w_f),
        "nx": F.sum("nxy").over(Window.partitionBy("feature", "_x")),
        "ny": F.sum("nxy").over(Window.partitionBy("feature", "_y"))})
    term = F.col("nxy") / F.col("n") * F.log(F.col("nxy") * F.col("n") / (F.col("nx") * F.col("ny")))
    mi = joint.groupBy("feature").agg(F.greatest(F.sum(term), F.lit(0.0)).alias("mi"))
    return mi.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mi"), "feature")).cast("int"))
