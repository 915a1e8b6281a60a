"""Profiles, shares and approximate distinct counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, n, mean, stdev, min_value, max_value)`` per column, in one pass.

    Values are taken as doubles; the deviation is the population one (divide
    by n).  All columns are profiled by a single aggregate, then unpivoted.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_pop(x).alias(f"{c}__stdev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stdev").alias("stdev"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
        )
        for c in cols
    ])
    return one.select(F.inline(rows))


def predicate_share(df: DataFrame, condition: Column, scale: float = 1.0) -> DataFrame:
    """One row: ``hits`` (rows where the condition is true; null never is), ``n`` and scale × hits / n."""
    return df.agg(
        F.count_if(F.coalesce(condition, F.lit(False))).alias("hits"),
        F.count(F.lit(1)).alias("n"),
    ).select(
        "hits", "n", (F.lit(float(scale)) * F.try_divide(F.col("hits"), F.col("n"))).alias("estimate")
    )


def sampled_predicate_share(df: DataFrame, condition: Column, fraction: float = 0.01, seed: int = 0,
                            scale: float = 1.0) -> DataFrame:
    """One row estimated from a uniform Bernoulli sample: ``sampled``, ``hits``, ``estimate``.

    The sample is taken inside each partition as the rows stream by, so the
    cost is one scan with no shuffle.
    """
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.agg(
        F.count(F.lit(1)).alias("sampled"),
        F.count_if(F.coalesce(condition, F.lit(False))).alias("hits"),
    ).select(
        "sampled", "hits",
        (F.lit(float(scale)) * F.try_divide(F.col("hits"), F.col("sampled"))).alias("estimate"),
    )
