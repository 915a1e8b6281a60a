"""k-means clustering of short names by their character bigrams."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saffron.functions.text import char_bigrams
from saffron.operators.features import with_hashed_vector

DEFAULT_WIDTH = 1000


def name_vectors(df: DataFrame, col: str = "name", width: int = DEFAULT_WIDTH, out: str = "features") -> DataFrame:
    """Add the bigram count vector of ``col`` (``width`` hash buckets); rows with a null name are dropped."""
    return with_hashed_vector(df.filter(F.col(col).isNotNull()), char_bigrams(F.col(col)), width, out)


def fit_name_clusters(vectors: DataFrame, k: int = 5, max_iter: int = 50, seed: int = 1,
                      features: str = "features") -> KMeansModel:
    """Euclidean k-means on the vectors.

    Fewer than two distinct vectors is an error; with fewer distinct vectors
    than ``k``, ``k`` drops to that number.  Only up to ``k`` distinct vectors
    are ever counted.  Iteration stops only when no centre moves (or at
    ``max_iter``), so a converged centre is exactly the mean of its vectors.
    """
    distinct = vectors.select(F.xxhash64(vector_to_array(features))).distinct().limit(k).count()
    if distinct < 2:
        raise ValueError(f"k-means needs at least two distinct vectors, found {distinct}")
    km = KMeans(k=min(k, distinct), maxIter=max_iter, tol=0.0, seed=seed, featuresCol=features,
                predictionCol="cluster")
    return km.fit(vectors)


def centres(model: KMeansModel) -> DataFrame:
    """``(cluster, center)``: one row per centre (a model-sized table)."""
    spark = SparkSession.getActiveSession()
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster int, center array<double>")


def save_centres(model: KMeansModel, path: str) -> str:
    """Save the model and a ``(cluster, center)`` table under ``path``, replacing an earlier save."""
    model.write().overwrite().save(f"{path}/model")
    centres(model).coalesce(1).write.mode("overwrite").parquet(f"{path}/centres")
    return path


def load_centres(spark: SparkSession, path: str) -> DataFrame:
    """The ``(cluster, center)`` table saved by :func:`save_centres`."""
    return spark.read.parquet(f"{path}/centres")


def assign_clusters(model: KMeansModel, vectors: DataFrame) -> DataFrame:
    """Add ``cluster``: the index of the nearest centre (lower index on ties)."""
    return model.transform(vectors)


def cluster_members(assigned: DataFrame, cluster: int, k: int, n: int = 10, key: str = "line_no",
                    col: str = "name") -> DataFrame:
    """Up to ``n`` rows of one cluster with the smallest keys; the cluster must lie in 0..k-1."""
    if not 0 <= int(cluster) < int(k):
        raise ValueError(f"cluster {cluster} is outside 0..{k - 1}")
    return assigned.filter(F.col("cluster") == int(cluster)).orderBy(key).limit(n).select(key, col)
