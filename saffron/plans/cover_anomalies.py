"""Forest plots with unusual measurements: those farthest from every k-means centre."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saffron.operators.relational import with_global_index
from saffron.plans.cover import parsed_cover_rows
from saffron.session import fresh_output, materialize
from saffron.sources.sinks import write_table

MEASUREMENTS = 10
MODEL_SCHEMA = "means array<double>, deviations array<double>, centres array<array<double>>"


def _numbers(values) -> F.Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _scaled(rows: DataFrame, means, deviations) -> DataFrame:
    """Add ``scaled``: the measurements with mean 0 and deviation 1; one that never varies becomes 0."""
    values = [F.lit(0.0) if not d else (F.col("features")[i] - m) / d for i, (m, d) in enumerate(zip(means, deviations))]
    return rows.withColumn("scaled", F.array(*values))


def fit_plot_clusters(rows: DataFrame, path: str, k: int = 5, max_iter: int = 50, seed: int = 7) -> None:
    """Cluster plots by their scaled measurements; save the scaling and the centres at ``path``."""
    columns = [F.col("features")[i] for i in range(MEASUREMENTS)]
    figures = rows.agg(*[F.mean(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    means, deviations = list(figures[:MEASUREMENTS]), list(figures[MEASUREMENTS:])
    if means[0] is None:
        raise ValueError("no plot to cluster")
    points = _scaled(rows, means, deviations).select("scaled")
    k = points.distinct().limit(k).count()
    centres = [[0.0] * MEASUREMENTS]  # where all plots are equal, that is their scaled place
    if k > 1:
        vectors = points.select(array_to_vector("scaled").alias("features")).persist()
        centres = [list(map(float, c)) for c in KMeans(k=k, maxIter=max_iter, tol=0.0, seed=seed).fit(vectors).clusterCenters()]
        vectors.unpersist()
    write_table(rows.sparkSession.createDataFrame([(means, deviations, centres)], MODEL_SCHEMA).coalesce(1), path)


def nearest_centres(rows: DataFrame, path: str) -> DataFrame:
    """``(line_no, cluster, distance)``: each plot's nearest centre of the clusters saved at ``path``, without a fit."""
    model = rows.sparkSession.read.parquet(path).first()
    squares = lambda centre: F.aggregate(F.zip_with("scaled", _numbers(centre), lambda x, c: (x - c) * (x - c)), F.lit(0.0), lambda a, b: a + b)
    distances = [F.struct(F.sqrt(squares(c)).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(model["centres"])]
    nearest = _scaled(rows, model["means"], model["deviations"]).select("line_no", F.array_min(F.array(*distances)).alias("nearest"))
    return nearest.select("line_no", "nearest.cluster", "nearest.distance")


def cover_anomalies(spark: SparkSession, root: str, out: str | None = None, share: float = 0.001) -> DataFrame:
    """Every plot's cluster and distance; ``is_anomaly`` marks the ``share`` farthest, with all that tie."""
    out = out or fresh_output(spark, "plot_clusters")
    rows = materialize(parsed_cover_rows(spark, root), "cover_rows")
    fit_plot_clusters(rows, out)
    placed = materialize(nearest_centres(rows, out), "plot_distances")
    flagged = math.ceil(share * placed.count())
    order = with_global_index(placed.select("line_no", "distance"), [F.desc("distance"), F.col("line_no")], "place")
    least = order.filter(F.col("place") == flagged - 1).first()
    return placed.withColumn("is_anomaly", F.lit(False) if least is None else F.col("distance") >= least["distance"])
