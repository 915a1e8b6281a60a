"""Forest cover-type classification: parsing, baselines, trees, grids and a forest.

``cover_lines`` holds one plot per line: ten measurements, four one-hot
wilderness flags, forty one-hot soil flags and the class.  Models see either
all 54 values as continuous features, or the twelve collapsed ones with
wilderness (4 values) and soil (40 values) declared categorical.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saffron.models import trees
from saffron.operators import metrics, sampling
from saffron.operators.features import collapse_one_hot
from saffron.sources.cover import N_CLASSES, parse_cover_rows
from saffron.sources.tables import read_table

DEFAULT_SEED = 7
CLASSES = [float(c) for c in range(N_CLASSES)]
PARTS = ("train", "validation", "test")
PART_WEIGHTS = (0.8, 0.1, 0.1)
REJECTED = "rejected"  # rows without a wilderness or soil flag, where a model cannot learn from them
CATEGORICAL = {10: 4, 11: 40}
TREE_GRID = trees.tree_grid(("gini", "entropy"), (1, 20), (10, 300))
CATEGORICAL_GRID = trees.tree_grid(("gini", "entropy"), (10, 20, 30), (40, 300))
FIRST_TREE = ("gini", 4, 100)
PLAIN_REFIT = ("entropy", 20, 300)
CATEGORICAL_REFIT = ("entropy", 30, 300)
FOREST = {"trees": 20, "impurity": "entropy", "depth": 30, "bins": 300}
FIRST_TREE_SCHEMA = ("label double, n_actual bigint, n_predicted bigint, n_correct bigint, precision double, "
                     "recall double, accuracy double")
# The hand-written plot the forest is asked about: ten measurements, wilderness, soil.
ADHOC_PLOT = [2709.0, 125.0, 28.0, 67.0, 23.0, 3224.0, 253.0, 207.0, 61.0, 6094.0, 0.0, 29.0]


def parsed_cover_rows(spark: SparkSession, root: str) -> DataFrame:
    """``(line_no, features[54], label)``; a non-numeric or short line fails the job."""
    return parse_cover_rows(read_table(spark, root, "cover_lines"))


def collapsed_cover_rows(spark: SparkSession, root: str) -> DataFrame:
    """``(line_no, features[12], label)``: wilderness and soil as the index of their first set flag (-1 if none)."""
    return collapse_one_hot(parsed_cover_rows(spark, root))


def elevation_band(features: str = "features") -> F.Column:
    """A rule-based stand-in prediction: elevation bands of 250 m from 2350 m, clamped to classes 0..6."""
    band = F.floor((F.col(features).getItem(0) - 2350) / 250)
    return F.least(F.greatest(band, F.lit(0)), F.lit(N_CLASSES - 1)).cast("double")


def _banded(spark: SparkSession, root: str) -> DataFrame:
    return parsed_cover_rows(spark, root).select("label", elevation_band().alias("prediction"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts of actual class against the elevation-band prediction."""
    return metrics.confusion_matrix(_banded(spark, root))


def prediction_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows whose elevation-band prediction equals the class."""
    return metrics.accuracy(_banded(spark, root))


def class_precision_recall(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of the elevation-band prediction for all seven classes."""
    return metrics.class_precision_recall(_banded(spark, root), CLASSES).select("label", "precision", "recall")


def cover_class_priors(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each class present."""
    return metrics.class_priors(parsed_cover_rows(spark, root))


def random_guess_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Expected accuracy of guessing by training class shares, on a fixed split by line number.

    Rows with ``line_no mod 10`` below 8 train, 8 validate (9 would test).
    """
    rows = parsed_cover_rows(spark, root)
    part = F.pmod(F.col("line_no"), F.lit(10))
    return metrics.random_guess_accuracy(rows.filter(part < 8), rows.filter(part == 8))


def split_cover(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(line_no, split)``: train, validation or test with weights 0.8, 0.1, 0.1, repeatable by seed."""
    return sampling.split_dataset(parsed_cover_rows(spark, root), PART_WEIGHTS, PARTS, seed).select("line_no", "split")


# ---------------------------------------------------------------- model inputs

def _cached_parts(tagged: DataFrame, n_features: int, categorical: dict[int, int] | None = None) -> dict[str, DataFrame]:
    """Labelled examples by part name, and ``all`` of them; they are cached once, so every part comes from one parse."""
    examples = trees.examples(tagged, n_features, N_CLASSES, categorical, keep=("line_no", "split")).persist(StorageLevel.MEMORY_AND_DISK)
    return {"all": examples} | {p: examples.filter(F.col("split") == p).drop("split") for p in (*PARTS, REJECTED)}


def _release(parts: dict[str, DataFrame]) -> None:
    parts["all"].unpersist()


def _plain_parts(spark: SparkSession, root: str, seed: int, rows: DataFrame | None = None) -> dict[str, DataFrame]:
    rows = rows if rows is not None else parsed_cover_rows(spark, root)
    return _cached_parts(sampling.split_dataset(rows, PART_WEIGHTS, PARTS, seed), 54)


def _valid_categories() -> F.Column:
    return (F.col("features").getItem(10) >= 0) & (F.col("features").getItem(11) >= 0)


def _categorical_parts(spark: SparkSession, root: str, seed: int, rows: DataFrame | None = None) -> dict[str, DataFrame]:
    collapsed = collapse_one_hot(rows) if rows is not None else collapsed_cover_rows(spark, root)
    tagged = sampling.split_dataset(collapsed, PART_WEIGHTS, PARTS, seed + 1)
    return _cached_parts(tagged.withColumn("split", F.when(_valid_categories(), F.col("split")).otherwise(REJECTED)), 12, CATEGORICAL)


# ---------------------------------------------------------------- reports

def first_tree_report(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A gini tree of depth 4 with 100 bins, scored on validation: per-class counts, precision, recall, accuracy."""
    parts = _plain_parts(spark, root, seed)
    try:
        model = trees.fit_tree(parts["train"], *FIRST_TREE, seed=seed)
        scored = model.transform(parts["validation"]).select("label", "prediction")
        acc = trees.score_accuracy(scored)
        per_class = metrics.class_precision_recall(scored, CLASSES).select(
            "label", "n_actual", "n_predicted", "n_correct", "precision", "recall", F.lit(acc).alias("accuracy")
        ).collect()
    finally:
        _release(parts)
    return spark.createDataFrame(per_class, FIRST_TREE_SCHEMA)


def tune_tree(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, grid=None) -> DataFrame:
    """Validation accuracy of trees over impurity × depth × bins on all 54 features, best first."""
    parts = _plain_parts(spark, root, seed)
    try:
        ranked = trees.tune_tree(parts["train"], parts["validation"], grid or TREE_GRID, seed=seed)
    finally:
        _release(parts)
    return ranked.select(F.col("position").cast("int"), "impurity", "depth", "bins", "accuracy")


def tune_categorical_tree(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, grid=None) -> DataFrame:
    """Train and validation accuracy of trees on the twelve collapsed features with categorical declarations."""
    parts = _categorical_parts(spark, root, seed)
    try:
        n_rejected = parts[REJECTED].count()
        ranked = trees.tune_tree(parts["train"], parts["validation"], grid or CATEGORICAL_GRID,
                                 with_train_accuracy=True, seed=seed)
    finally:
        _release(parts)
    return ranked.select(
        F.col("position").cast("int"), "impurity", "depth", "bins", "train_accuracy",
        F.col("accuracy").alias("validation_accuracy"), F.lit(n_rejected).cast("long").alias("rejected"),
    )


def _refits(spark: SparkSession, root: str, seed: int) -> list[tuple]:
    parts = _plain_parts(spark, root, seed)
    try:
        fit_rows = parts["train"].unionByName(parts["validation"])
        plain = trees.fit_tree(fit_rows, *PLAIN_REFIT, seed=seed)
        plain_test = trees.score_accuracy(plain.transform(parts["test"]))
        plain_fit = trees.score_accuracy(plain.transform(fit_rows))
    finally:
        _release(parts)
    cparts = _categorical_parts(spark, root, seed)
    try:
        cat = trees.fit_tree(cparts["train"].unionByName(cparts["validation"]), *CATEGORICAL_REFIT, seed=seed)
        cat_test = trees.score_accuracy(cat.transform(cparts["test"]))
    finally:
        _release(cparts)
    return [("plain", plain_test, plain_fit), ("categorical", cat_test, None)]


def refit_and_test(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Trees refitted on train + validation: test accuracy, and fitted-rows accuracy for the plain variant."""
    return spark.createDataFrame(_refits(spark, root, seed),
                                 "variant string, test_accuracy double, fit_accuracy double")


def _forest_parts(spark: SparkSession, root: str, seed: int, rows: DataFrame | None = None) -> dict[str, DataFrame]:
    collapsed = collapse_one_hot(rows) if rows is not None else collapsed_cover_rows(spark, root)
    tagged = sampling.split_dataset(collapsed, (0.9, 0.1), ("train", "validation"), seed + 2)
    # rows without a wilderness or soil flag cannot train the forest, but are scored like any other
    usable = (F.col("split") == "validation") | _valid_categories()
    return _cached_parts(tagged.withColumn("split", F.when(usable, F.col("split")).otherwise(REJECTED)), 12, CATEGORICAL)


def _fit_forest(parts: dict[str, DataFrame], seed: int):
    return trees.fit_forest(parts["train"], trees=FOREST["trees"], impurity=FOREST["impurity"],
                            depth=FOREST["depth"], bins=FOREST["bins"], seed=seed)


def _adhoc_rows(spark: SparkSession) -> DataFrame:
    one = spark.createDataFrame([(ADHOC_PLOT, 0.0)], "features array<double>, label double")
    return trees.examples(one, 12, N_CLASSES, CATEGORICAL, keep=())


def _forest_result(spark: SparkSession, root: str, seed: int, rows: DataFrame | None = None) -> tuple[float, float]:
    parts = _forest_parts(spark, root, seed, rows)
    try:
        forest = _fit_forest(parts, seed)
        acc = trees.score_accuracy(trees.forest_vote(forest, parts["validation"], N_CLASSES))
        adhoc = trees.forest_vote(forest, _adhoc_rows(spark), N_CLASSES).select("prediction").first()[0]
    finally:
        _release(parts)
    return acc, float(adhoc)


def forest_evaluation(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A 20-tree entropy forest on the collapsed features: validation accuracy by majority vote, and one ad-hoc answer."""
    acc, adhoc = _forest_result(spark, root, seed)
    return spark.createDataFrame([(acc, adhoc)], "accuracy double, adhoc_prediction double")


def predict_class(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The forest's majority-vote class for every collapsed cover row, test rows included."""
    parts = _forest_parts(spark, root, seed)
    forest = _fit_forest(parts, seed)
    _release(parts)
    everything = trees.examples(collapsed_cover_rows(spark, root), 12, N_CLASSES, CATEGORICAL)
    return trees.forest_vote(forest, everything, N_CLASSES).select("line_no", "label", "prediction")


def tree_evaluation(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every stage of the tree study as one summary: first tree, chance, grids, refits and the forest.

    The cover lines are parsed once and cached; each stage draws its split
    from that parse, and every cached part is released at the end.
    """
    rows_: list[tuple] = []
    parsed = parsed_cover_rows(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = _plain_parts(spark, root, seed, parsed)
        try:
            first = trees.fit_tree(parts["train"], *FIRST_TREE, seed=seed)
            rows_.append(("first", *FIRST_TREE, trees.score_accuracy(first.transform(parts["validation"]))))
            chance = metrics.random_guess_accuracy(parts["train"], parts["validation"]).first()["accuracy"]
            rows_.append(("chance", None, None, None, float(chance)))
            grid = trees.tune_tree(parts["train"], parts["validation"], TREE_GRID, seed=seed).orderBy("trial").collect()
            rows_ += [("grid", r["impurity"], r["depth"], r["bins"], r["accuracy"]) for r in grid]
            fit_rows = parts["train"].unionByName(parts["validation"])
            refit = trees.fit_tree(fit_rows, *PLAIN_REFIT, seed=seed)
            rows_.append(("refit", *PLAIN_REFIT, trees.score_accuracy(refit.transform(parts["test"]))))
        finally:
            _release(parts)
        cparts = _categorical_parts(spark, root, seed, parsed)
        try:
            cgrid = trees.tune_tree(cparts["train"], cparts["validation"], CATEGORICAL_GRID,
                                    seed=seed).orderBy("trial").collect()
            rows_ += [("categorical_grid", r["impurity"], r["depth"], r["bins"], r["accuracy"]) for r in cgrid]
            crefit = trees.fit_tree(cparts["train"].unionByName(cparts["validation"]), *CATEGORICAL_REFIT, seed=seed)
            rows_.append(("categorical_refit", *CATEGORICAL_REFIT,
                          trees.score_accuracy(crefit.transform(cparts["test"]))))
        finally:
            _release(cparts)
        acc, _ = _forest_result(spark, root, seed, parsed)
        rows_.append(("forest", FOREST["impurity"], FOREST["depth"], FOREST["bins"], acc))
    finally:
        parsed.unpersist()
    return spark.createDataFrame(rows_, "stage string, impurity string, depth int, bins int, accuracy double")
