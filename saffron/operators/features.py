"""Feature construction: one-hot collapse, hashed count vectors, ML metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saffron.functions.text import hash_bucket


def first_set_flag(block: Column) -> Column:
    """0-based position of the first 1.0 in an array of flags, or -1.0 when none is set."""
    return (F.array_position(block, F.lit(1.0)) - 1).cast("double")


def collapse_one_hot(df: DataFrame, features: str = "features", keep: int = 10,
                     blocks: Sequence[tuple[int, int]] = ((10, 4), (14, 40))) -> DataFrame:
    """Replace one-hot blocks of a feature array by the index of their first set flag.

    ``blocks`` are (0-based start, width).  The first ``keep`` values stay, then
    one value per block; 54 cover features become 12.
    """
    parts = [F.slice(F.col(features), 1, keep)]
    parts += [F.array(first_set_flag(F.slice(F.col(features), start + 1, width))) for start, width in blocks]
    return df.withColumn(features, F.concat(*parts))


def with_hashed_counts(df: DataFrame, terms: Column, width: int, out: str = "counts") -> DataFrame:
    """Add ``out``: a dense array of ``width`` doubles counting the terms in each hash bucket.

    Built per row with array and map functions, so no shuffle is needed.  The
    steps are separate projections on purpose: the bucket list and the count
    map are computed once per row, never once per output slot.
    """
    zeros = F.map_from_arrays(F.sequence(F.lit(0), F.lit(width - 1)), F.array_repeat(F.lit(0), width))
    staged = df.withColumn("_buckets", F.transform(terms, lambda t: hash_bucket(t, width)))
    staged = staged.withColumn(
        "_counts",
        F.map_from_entries(
            F.transform(
                F.array_distinct("_buckets"),
                lambda b: F.struct(b.alias("k"), F.size(F.filter(F.col("_buckets"), lambda x: x == b)).alias("v")),
            )
        ),
    )
    # zipping onto the all-zero map keeps its key order 0..width-1
    dense = F.map_values(F.map_zip_with(zeros, F.col("_counts"), lambda k, zero, n: F.coalesce(n, zero).cast("double")))
    return staged.withColumn(out, dense).drop("_buckets", "_counts")


def with_hashed_vector(df: DataFrame, terms: Column, width: int, out: str = "features") -> DataFrame:
    """Add ``out``: a sparse ML vector counting the terms in each of ``width`` hash buckets.

    It has the values of :func:`with_hashed_counts` but holds only the buckets that occur.
    """
    buckets = F.transform(terms, lambda t: hash_bucket(t, width).cast("string"))
    counter = CountVectorizerModel.from_vocabulary([str(i) for i in range(width)], inputCol="_buckets", outputCol=out)
    return counter.transform(df.withColumn("_buckets", buckets)).drop("_buckets")


def nominal_label(col: str, n_classes: int) -> Column:
    """The label column declared as nominal with ``n_classes`` values for tree learners."""
    return F.col(col).alias(col, metadata={"ml_attr": {"type": "nominal", "num_vals": int(n_classes), "name": col}})


def feature_vector(col: str, size: int, categorical: dict[int, int] | None = None,
                   out: str = "features") -> Column:
    """An array<double> column as an ML vector, declaring categorical slots and their arity."""
    categorical = dict(categorical or {})
    numeric = [{"idx": i, "name": f"f{i}"} for i in range(size) if i not in categorical]
    nominal = [{"idx": i, "name": f"f{i}", "num_vals": int(k)} for i, k in sorted(categorical.items())]
    attrs: dict = {"numeric": numeric}
    if nominal:
        attrs["nominal"] = nominal
    meta = {"ml_attr": {"attrs": attrs, "num_attrs": int(size)}}
    return array_to_vector(F.col(col)).alias(out, metadata=meta)


def hashed_term_vector(df: DataFrame, terms: str, width: int, scheme: str = "jvm", out: str = "features") -> DataFrame:
    """Add an ML vector of term counts in ``width`` hash buckets.

    ``scheme='jvm'`` uses the JVM string hash (buckets agree with JVM
    programs); ``scheme='murmur3'`` uses Spark's ``HashingTF`` (Murmur3 on
    UTF-8 bytes).  Both yield sparse vectors.
    """
    if scheme == "murmur3":
        return HashingTF(inputCol=terms, outputCol=out, numFeatures=width).transform(df)
    if scheme != "jvm":
        raise ValueError(f"unknown hashing scheme {scheme!r}")
    return with_hashed_vector(df, F.col(terms), width, out)
