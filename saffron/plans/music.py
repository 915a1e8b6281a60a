"""Music-listening jobs: ingest, profiles, popularity baselines, ALS models and reports.

Inputs are three raw line tables: ``play_lines`` (``user artist count``),
``artist_lines`` (``id<TAB>name``) and ``alias_lines`` (misspelled id to
canonical id).  Canonical plays replace aliased artist ids one hop and are
the input of every model and aggregate.
"""

from __future__ import annotations

import functools

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from saffron.models import recommend as rec
from saffron.models.tuning import run_trials
from saffron.operators import ranking, relational, sampling, stats
from saffron.operators.sessions import session_artists
from saffron.session import fresh_output, materialize
from saffron.sources import plays as src
from saffron.sources.sinks import read_written, write_table
from saffron.sources.tables import read_table

DEFAULT_USER = 999983
DEFAULT_SEED = 42
POSITIVE_PLAYS = 10
RANK_SPREAD = 32
HOLDOUT = ("train", "holdout")
HOLDOUT_WEIGHTS = (0.9, 0.1)
ALS_GRID = [(rank, reg, alpha) for rank in (10, 50) for reg in (1.0, 0.0001) for alpha in (1.0, 40.0)]


# ---------------------------------------------------------------- inputs

def parsed_plays(spark: SparkSession, root: str) -> DataFrame:
    """Every play line as ``(line_no, user_id, artist_id, play_count)``; a malformed line fails the job."""
    return src.parse_plays(read_table(spark, root, "play_lines"))


def artist_names(spark: SparkSession, root: str) -> DataFrame:
    """Artist name lines parsed leniently to ``(line_no, artist_id, name)``."""
    return src.parse_artist_names(read_table(spark, root, "artist_lines"))


def alias_table(spark: SparkSession, root: str) -> DataFrame:
    """One ``(alias_id, canonical_id)`` per misspelled id; the last line of an id wins."""
    return src.parse_aliases(read_table(spark, root, "alias_lines"))


def canonical_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays with aliased artist ids replaced by their canonical id, one hop, rows never merged."""
    return relational.canonicalize_ids(parsed_plays(spark, root), alias_table(spark, root))


def ingest_play_data(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate and clean the three inputs and write ``plays``, ``artist_names`` and ``aliases`` under ``out``.

    The play log is parsed once, into a staging folder: a malformed line fails
    the job there, with no table written.  Each table replaces
    the earlier run's, so reruns never duplicate rows.  Returns
    ``(table_name, row_count)`` of the written tables; the counts are
    observed while each table is written, not read back.
    """
    out = out or fresh_output(spark, "play_data")
    checked = materialize(canonical_plays(spark, root), "checked_plays")
    counts = []
    for name, df in (("plays", checked), ("artist_names", artist_names(spark, root)),
                     ("aliases", alias_table(spark, root))):
        seen = Observation(f"{name}_rows")
        write_table(df.observe(seen, F.count(F.lit(1)).alias("n")), f"{out}/{name}")
        counts.append((name, int(seen.get["n"])))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---------------------------------------------------------------- timed plays

def timed_plays(spark: SparkSession, root: str) -> DataFrame:
    """The timed play log: parsed plays with ``played_ms``, the time in epoch milliseconds."""
    return src.parse_plays(read_table(spark, root, "timed_play_lines"), src.TIMED_PLAY_FIELDS)


def plays_per_day(spark: SparkSession, root: str) -> DataFrame:
    """``(user_id, day, plays)``: total play counts per user and UTC day."""
    days = ((F.col("played_ms") - F.pmod("played_ms", F.lit(86_400_000))) / 86_400_000).cast("int")
    return (timed_plays(spark, root).groupBy("user_id", F.date_add(F.lit("1970-01-01").cast("date"), days).alias("day"))
            .agg(F.sum(F.col("play_count").cast("bigint")).alias("plays")))


def listening_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's plays grouped into sessions: a record joins when it comes at most the gap after the one before."""
    plays = relational.canonicalize_ids(timed_plays(spark, root), alias_table(spark, root))
    return (session_artists(plays, gap_minutes).groupBy("user_id", "session")
            .agg(F.max("last_ms").alias("last_ms"), F.sum("records").alias("records"), F.sum("plays").alias("plays"), F.count("*").alias("artists"))
            .select("user_id", F.timestamp_millis("session").alias("started_at"), F.timestamp_millis("last_ms").alias("ended_at"), "records", "plays", "artists"))


# ---------------------------------------------------------------- profiles and lookups

def play_id_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, population deviation, min and max of the raw user and artist ids, in one scan."""
    return stats.column_stats(parsed_plays(spark, root), ["user_id", "artist_id"])


def artist_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Artist ids named on more than one line: ``(artist_id, n_lines, names)`` with the names sorted.

    A catalogue clean-up list: every name row of such an id is a candidate
    join partner, so these ids multiply rows in named reports.
    """
    names = artist_names(spark, root)
    grouped = names.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sort_array(F.collect_list("name")).alias("names")
    )
    return grouped.filter(F.col("n_lines") > 1)


def alias_chains(spark: SparkSession, root: str) -> DataFrame:
    """Every alias followed to the end of its chain: ``(alias_id, canonical_id, final_id, hops, cyclic)``.

    Canonical plays replace an alias one hop only; aliases with ``hops`` above
    one show how many ids that rule leaves pointing at another alias.
    """
    return relational.follow_chains(alias_table(spark, root)).select(
        "alias_id", "canonical_id", "final_id", F.col("hops").cast("int"), "cyclic"
    )


def alias_name_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every alias with the names of its alias id and canonical id (null when missing)."""
    return relational.alias_names(alias_table(spark, root), artist_names(spark, root))


def artist_play_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total plays per canonical artist, repeated rows all counted."""
    return relational.item_totals(canonical_plays(spark, root))


def artist_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The distinct canonical artist ids of the play log."""
    return relational.distinct_ids(canonical_plays(spark, root), "artist_id")


def distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """The distinct users of the play log."""
    return relational.distinct_ids(parsed_plays(spark, root), "user_id")


def first_n_users(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` smallest user ids, ascending, with positions 1..n."""
    users = distinct_users(spark, root)
    return relational.first_n(users, n, [F.col("user_id")]).select(
        F.col("position").cast("int"), "user_id"
    )


def user_history(spark: SparkSession, root: str, user: int = DEFAULT_USER) -> DataFrame:
    """Name rows of the artists one user played, by raw id (aliases not applied)."""
    ids = parsed_plays(spark, root).filter(F.col("user_id") == user).select("artist_id")
    return relational.names_for_ids(artist_names(spark, root), ids).select("artist_id", "name")


def artists_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's ascending list of distinct canonical artists and its length."""
    out = relational.items_by_user(canonical_plays(spark, root))
    return out.select("user_id", "artists", F.col("n_artists").cast("int"))


def approx_listeners_per_artist(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listeners per canonical artist (well within any approximation bound: it is exact).

    Counted by a two-level aggregation — (artist, user) pairs deduplicated
    map-side and shuffled by pair, then one partial count per artist and
    partition — so the shuffle is bounded by the play pairs and a hot artist
    adds one row per partition.  Per-artist HyperLogLog sketches (about 3 KB
    each at 2% error) would ship artists × partitions sketches, far more than
    the pairs when the catalogue has a long tail.
    """
    return canonical_plays(spark, root).groupBy("artist_id").agg(F.countDistinct("user_id").alias("listeners"))


def predicate_share(spark: SparkSession, root: str, condition: Column | None = None,
                    scale: float = 1.0) -> DataFrame:
    """Scaled share of play rows meeting a condition (default: at least ten plays)."""
    cond = condition if condition is not None else F.col("play_count") >= POSITIVE_PLAYS
    return stats.predicate_share(parsed_plays(spark, root), cond, scale)


def sampled_predicate_share(spark: SparkSession, root: str, condition: Column | None = None,
                            fraction: float = 0.01, seed: int = DEFAULT_SEED, scale: float = 1.0) -> DataFrame:
    """The same share estimated from a uniform sample of about ``fraction`` of the rows."""
    cond = condition if condition is not None else F.col("play_count") >= POSITIVE_PLAYS
    return stats.sampled_predicate_share(parsed_plays(spark, root), cond, fraction, seed, scale)


# ---------------------------------------------------------------- popularity and pair ranking

def _play_pairs(spark: SparkSession, root: str) -> DataFrame:
    """``(user_id, artist_id, _sum)``: plays per played pair, written to the shared checkpoint folder."""
    plays = canonical_plays(spark, root)
    return materialize(plays.groupBy("user_id", "artist_id").agg(F.sum(F.col("play_count").cast("long")).alias("_sum")), "play_pairs")


def _pair_sums(spark: SparkSession, root: str) -> DataFrame:
    """Summed plays per played (user, artist) pair, with the artist's total over all users.

    The pair sums are written once; artist totals are sums of them, so the
    play log is read and parsed a single time.
    """
    sums = _play_pairs(spark, root)
    totals = sums.groupBy("artist_id").agg(F.sum("_sum").alias("_total"))
    return sums.join(totals, "artist_id")


def popularity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct played (user, artist) pair scored by the artist's total plays over all users."""
    return _pair_sums(spark, root).select(
        "user_id", "artist_id", F.col("_total").cast("double").alias("score")
    )


def _labelled_pairs(spark: SparkSession, root: str) -> DataFrame:
    return _pair_sums(spark, root).select(
        "user_id", "artist_id", F.col("_total").cast("double").alias("score"),
        (F.col("_sum") >= POSITIVE_PLAYS).alias("_positive"),
    )


def ranked_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per user, positive × negative pairs and those ranked right by popularity.

    A played pair is positive when its summed plays reach ten, else negative;
    both are scored by the artist's total plays.
    """
    pairs = _labelled_pairs(spark, root)
    return ranking.ranked_pair_counts(pairs.filter("_positive"), pairs.filter(~F.col("_positive")))


def mean_user_auc(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean over users of the share of correctly ranked pairs of :func:`ranked_pair_counts`."""
    return ranking.mean_user_auc(ranked_pair_counts(spark, root))


# ---------------------------------------------------------------- split, negatives, AUC

def split_plays(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Canonical plays tagged ``train`` (0.9) or ``holdout`` (0.1), repeatably by seed and line_no."""
    return sampling.split_dataset(canonical_plays(spark, root), HOLDOUT_WEIGHTS, HOLDOUT, seed)


def _evaluation_pairs(spark: SparkSession, root: str, seeds: tuple[int, ...]) -> list[DataFrame]:
    """For each seed's split, training plays and held-out rows per played (user, artist) pair, from one scan of the log.

    The pair table is written to the shared checkpoint folder: training totals,
    held-out positives and the catalogue all derive from it, across several
    jobs, without parsing the raw log again.
    """
    split = canonical_plays(spark, root)
    sums = []
    for i, seed in enumerate(seeds):
        split = sampling.split_dataset(split, HOLDOUT_WEIGHTS, HOLDOUT, seed, out=f"_split{i}")
        is_train = F.col(f"_split{i}") == "train"
        sums += [F.sum(F.when(is_train, F.col("play_count").cast("long")).otherwise(F.lit(0))).alias(f"_train{i}"),
                 F.count_if(~is_train).alias(f"_held{i}")]
    pairs = materialize(split.groupBy("user_id", "artist_id").agg(*sums), "evaluation_pairs")
    return [pairs.select("user_id", "artist_id", F.col(f"_train{i}").alias("_train_plays"), F.col(f"_held{i}").alias("_held_rows"))
            for i in range(len(seeds))]


def _evaluation_inputs(spark: SparkSession, root: str, seed: int):
    """Positives (distinct held-out pairs), sampled negatives and the popularity scorer of one split."""
    (pairs,) = _evaluation_pairs(spark, root, (seed,))
    return _inputs_from_pairs(pairs, seed)


def _inputs_from_pairs(pairs: DataFrame, seed: int):
    positives = pairs.filter(F.col("_held_rows") > 0).select("user_id", "artist_id")
    catalogue = pairs.select("artist_id").distinct()
    negatives = sampling.sample_negatives(positives, catalogue, seed)
    totals = pairs.groupBy("artist_id").agg(F.sum("_train_plays").cast("double").alias("_total"))

    def popularity(scored: DataFrame) -> DataFrame:
        return scored.join(totals, "artist_id", "left").withColumn(
            "score", F.coalesce(F.col("_total"), F.lit(0.0))
        ).drop("_total")

    return positives, negatives, popularity


def _training_rows(spark: SparkSession, root: str, seed: int) -> DataFrame:
    split = split_plays(spark, root, seed)
    return split.filter(F.col("split") == "train").drop("split")


def sample_negatives(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """For each holdout user, about as many sampled non-held-out catalogue artists as held-out ones."""
    _, negatives, _ = _evaluation_inputs(spark, root, seed)
    return negatives


def popularity_auc(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Mean per-user AUC of the most-listened baseline on a 90/10 split with sampled negatives."""
    positives, negatives, popularity = _evaluation_inputs(spark, root, seed)
    return ranking.scored_auc(positives, negatives, popularity)


def popularity_auc_by_seed(spark: SparkSession, root: str, seeds: tuple[int, ...] = (1, 2, 3, 4, 5)) -> DataFrame:
    """The popularity baseline's AUC for several seeds, to show how far it varies by split."""
    rows = []
    for seed, pairs in zip(seeds, _evaluation_pairs(spark, root, tuple(seeds))):
        auc = ranking.scored_auc(*_inputs_from_pairs(pairs, seed))
        rows.append(auc.select(F.lit(seed).cast("bigint").alias("seed"), "auc", "users"))
    return functools.reduce(DataFrame.unionByName, rows)


# ---------------------------------------------------------------- factor models

def _first_model(spark: SparkSession, root: str, seed: int, saved: str | None = None):
    return rec.load_model(saved) if saved else rec.fit_implicit_als(canonical_plays(spark, root), seed=seed, **rec.FIRST_PARAMS)


def _final_model(spark: SparkSession, root: str, seed: int, saved: str | None = None):
    return rec.load_model(saved) if saved else rec.fit_implicit_als(canonical_plays(spark, root), seed=seed, **rec.FINAL_PARAMS)


def first_model_factors(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(side, id, factors)`` of the first implicit model (rank 10, 5 iterations, reg 0.01, alpha 1)."""
    return rec.latent_factors(_first_model(spark, root, seed))


def latent_factor_rows(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The first model's factors in long form, ``(side, id, dim, value)``, for tools that want scalars."""
    factors = first_model_factors(spark, root, seed)
    return factors.select("side", "id", F.posexplode("factors").alias("dim", "value")).select(
        "side", "id", F.col("dim").cast("int"), "value"
    )


def scored_play_pairs(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Distinct played pairs scored by the first model; pairs without factors are dropped."""
    model = _first_model(spark, root, seed)
    pairs = canonical_plays(spark, root).select("user_id", "artist_id").distinct()
    return rec.score_pairs(model, pairs).select("user_id", "artist_id", "score")


def _with_names(recs: DataFrame, names: DataFrame) -> DataFrame:
    return recs.join(names.select("artist_id", "name"), "artist_id", "left")


def recommend_for_user(spark: SparkSession, root: str, user: int = DEFAULT_USER, k: int = 5,
                       seed: int = DEFAULT_SEED, saved: str | None = None) -> DataFrame:
    """Top ``k`` artists with names for one user from the first model; played artists are kept.

    ``saved`` names a model saved by an earlier run, which is used without a fit.
    """
    model = _first_model(spark, root, seed, saved)
    users = spark.range(1).select(F.lit(int(user)).cast("int").alias("user_id"))
    recs = rec.recommend_for_users(model, users, k)
    return _with_names(recs, artist_names(spark, root)).select("rank", "artist_id", "score", "name")


def save_final_model(spark: SparkSession, root: str, path: str, seed: int = DEFAULT_SEED) -> None:
    """Fit the final model on all plays and save it at ``path``, for jobs that take ``saved``."""
    rec.save_model(_final_model(spark, root, seed), path)


def recommend_all_users(spark: SparkSession, root: str, k: int = 5, seed: int = DEFAULT_SEED, saved: str | None = None) -> DataFrame:
    """Top ``k`` artists for every user from the final model (rank 50, 10 iterations, reg 1, alpha 40), fitted or ``saved``."""
    return rec.recommend_for_all(_final_model(spark, root, seed, saved), k).select("user_id", "rank", "artist_id", "score")


def similar_artists(spark: SparkSession, root: str, k: int = 10, seed: int = DEFAULT_SEED, saved: str | None = None) -> DataFrame:
    """For every artist the ``k`` most similar ones by the final model, fitted or ``saved``, for "more like this" lists."""
    close = rec.similar_items(_final_model(spark, root, seed, saved), k)
    return close.select(F.col("item").alias("artist_id"), "rank", F.col("similar").alias("similar_id"), "similarity")


def final_recommendations(spark: SparkSession, root: str, out: str | None = None, k: int = 5,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit the final model on all plays and write every user's top ``k`` with names as a table at ``out``."""
    out = out or fresh_output(spark, "recommendations")
    recs = rec.recommend_for_all(_final_model(spark, root, seed), k)
    named = _with_names(recs, artist_names(spark, root)).select("user_id", "rank", "artist_id", "score", "name")
    write_table(named, out)
    return read_written(spark, out)


def first_model_report(spark: SparkSession, root: str, user: int = DEFAULT_USER, out: str | None = None,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """One user's played artist names and the first model's top five for them.

    Rows ``kind='played'`` (rank null) list the names of the raw artist ids
    the user played; rows ``kind='recommended'`` carry the model's ranks.  The
    fitted model and the user's factor row are saved under ``out``.
    """
    out = out or fresh_output(spark, "first_model")
    model = _first_model(spark, root, seed)
    rec.save_model(model, f"{out}/model")
    rec.latent_factors(model).filter((F.col("side") == "user") & (F.col("id") == user)).write.mode(
        "overwrite").parquet(f"{out}/user_factors")
    names = artist_names(spark, root)
    played = user_history(spark, root, user).select(
        F.lit("played").alias("kind"), F.lit(None).cast("int").alias("rank"), "artist_id", "name"
    )
    users = spark.range(1).select(F.lit(int(user)).cast("int").alias("user_id"))
    top = _with_names(rec.recommend_for_users(model, users, 5), names).select(
        F.lit("recommended").alias("kind"), "rank", "artist_id", "name"
    )
    return played.unionByName(top)


def recommendation_lines(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """``'user -> a, b, c'`` lines from popularity recommendations of unplayed artists.

    For each user the ``k`` artists with the most total plays that the user
    has not played, ties by smaller id.  Artists get one global rank, computed
    by range partitions.  Of a user's played ranks in order, the one at place
    ``j`` has ``rank - j`` unplayed ranks below it; so unplayed rank ``i`` is
    ``i`` plus the number of played ones with at most ``i`` below them, and
    each user needs ``k`` counts, not a list of candidates.
    """
    pairs = _play_pairs(spark, root)
    totals = pairs.groupBy("artist_id").agg(F.sum("_sum").alias("total_plays"))
    ranked = relational.with_global_index(totals, [F.col("total_plays").desc(), F.col("artist_id")], "grank")
    n_items = ranked.count()
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("grank")) - 1
    played = (pairs.select("user_id", "artist_id").join(ranked.select("artist_id", "grank"), "artist_id")
              .select("user_id", (F.col("grank") - place).alias("_unplayed_below")))
    gaps = played.groupBy("user_id").agg(F.array(*[F.count_if(F.col("_unplayed_below") <= i) + i for i in range(k)]).alias("_gaps"))
    top = gaps.select("user_id", F.posexplode("_gaps").alias("rank", "grank")).filter(F.col("grank") < n_items)
    # nearly all users miss the same few artists, so those ranks are spread over several keys
    spread = F.explode(F.sequence(F.lit(0), F.lit(RANK_SPREAD - 1))).alias("_spread")
    top = (top.withColumn("_spread", F.pmod(F.hash("user_id"), F.lit(RANK_SPREAD)))
           .join(ranked.select("grank", "artist_id", spread), ["grank", "_spread"]))
    return rec.format_recommendations(top)


# ---------------------------------------------------------------- evaluation

def _als_trials(train: DataFrame, positives: DataFrame, negatives: DataFrame, grid, max_iter: int, seed: int,
                parallelism: int = 2):
    def one(trial: int, params) -> tuple:
        rank, reg, alpha = params
        model = rec.fit_implicit_als(train, rank=rank, max_iter=max_iter, reg=reg, alpha=alpha, seed=seed)
        auc = ranking.scored_auc(positives, negatives, lambda pairs: rec.score_pairs(model, pairs)).first()
        value = float(auc["auc"]) if auc["auc"] is not None else None
        return (trial, int(rank), float(reg), float(alpha), value)

    return run_trials(one, list(grid), parallelism)


def tune_als(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, grid=None, max_iter: int = 10) -> DataFrame:
    """Mean per-user AUC of implicit models over a grid, on one split and one negative sample, best first."""
    grid = grid or ALS_GRID
    positives, negatives, _ = _evaluation_inputs(spark, root, seed)
    train = _training_rows(spark, root, seed).persist(StorageLevel.MEMORY_AND_DISK)
    positives = positives.persist(StorageLevel.MEMORY_AND_DISK)
    negatives = negatives.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = _als_trials(train, positives, negatives, grid, max_iter, seed)
    finally:
        for df in (train, positives, negatives):
            df.unpersist()
    trials = spark.createDataFrame(rows, "trial int, rank int, reg double, alpha double, auc double")
    return relational.rank_by_metric(trials, "auc").select(
        F.col("position").cast("int"), "rank", "reg", "alpha", "auc"
    )


def recommender_evaluation(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, grid=None,
                           max_iter: int = 10) -> DataFrame:
    """Popularity baseline and the ALS grid on one shared split and negative sample, ranked by AUC."""
    grid = grid or ALS_GRID
    positives, negatives, popularity = _evaluation_inputs(spark, root, seed)
    train = _training_rows(spark, root, seed).persist(StorageLevel.MEMORY_AND_DISK)
    positives = positives.persist(StorageLevel.MEMORY_AND_DISK)
    negatives = negatives.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        base = ranking.scored_auc(positives, negatives, popularity).first()
        rows = [(0, "popularity", None, None, None, float(base["auc"]) if base["auc"] is not None else None)]
        for trial, rank, reg, alpha, auc in _als_trials(train, positives, negatives, grid, max_iter, seed):
            rows.append((trial + 1, "als", rank, reg, alpha, auc))
    finally:
        for df in (train, positives, negatives):
            df.unpersist()
    trials = spark.createDataFrame(rows, "trial int, scorer string, rank int, reg double, alpha double, auc double")
    return relational.rank_by_metric(trials, "auc").select(
        F.col("position").cast("int"), "scorer", "rank", "reg", "alpha", "auc"
    )
