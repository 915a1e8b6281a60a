"""Joins, aggregates and orderings over interaction and dimension tables.

Joins against dimension tables (aliases, names, per-item totals) are plain
equi-joins.  Adaptive execution broadcasts a side only after measuring its
shuffle output under the broadcast threshold; beyond that it keeps a
sort-merge join and splits skewed partitions, so a very popular item does
not pin one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saffron.session import materialize


def canonicalize_ids(interactions: DataFrame, aliases: DataFrame, item: str = "artist_id") -> DataFrame:
    """Replace an item id by its alias target when it is an alias, else keep it.

    One hop only: a target that is itself an alias is not replaced again.
    Rows are never merged; columns and their order are kept.
    """
    a = aliases.select(F.col("alias_id").alias("_alias"), F.col("canonical_id").alias("_target"))
    joined = interactions.join(a, interactions[item] == a["_alias"], "left")
    cols = [F.coalesce(F.col("_target"), interactions[item]).alias(item) if c == item else interactions[c]
            for c in interactions.columns]
    return joined.select(*cols)


def names_for_ids(names: DataFrame, ids: DataFrame, key: str = "artist_id") -> DataFrame:
    """Rows of ``names`` whose key is in ``ids``; ids without a name row vanish."""
    return names.join(ids.select(key).distinct(), key, "left_semi")


def alias_names(aliases: DataFrame, names: DataFrame) -> DataFrame:
    """Every alias with the names found for its alias id and its canonical id.

    A side without a name row gives a null name; an id with several name
    rows multiplies rows.
    """
    n1 = names.select(F.col("artist_id").alias("_a"), F.col("name").alias("alias_name"))
    n2 = names.select(F.col("artist_id").alias("_c"), F.col("name").alias("canonical_name"))
    return (
        aliases.join(n1, aliases["alias_id"] == n1["_a"], "left")
        .join(n2, aliases["canonical_id"] == n2["_c"], "left")
        .select("alias_id", "alias_name", "canonical_id", "canonical_name")
    )


def item_totals(interactions: DataFrame, item: str = "artist_id", amount: str = "play_count",
                out: str = "total_plays") -> DataFrame:
    """Sum of ``amount`` per item (plays, not listeners), as a bigint."""
    return interactions.groupBy(item).agg(F.sum(F.col(amount).cast("long")).alias(out))


def distinct_ids(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of one column."""
    return df.select(col).distinct()


def items_by_user(interactions: DataFrame, user: str = "user_id", item: str = "artist_id",
                  out: str = "artists") -> DataFrame:
    """Each user's distinct items as an ascending list, with its length.

    Pairs are made distinct first, with map-side aggregation, so a very
    active user's repeated plays collapse before the shuffle; the list per
    user is bounded by the catalogue size.
    """
    pairs = interactions.select(user, item).distinct()
    return pairs.groupBy(user).agg(F.sort_array(F.collect_list(item)).alias(out)).select(
        user, out, F.size(out).alias(f"n_{out}")
    )


def first_n(df: DataFrame, n: int, order_by: Sequence[str | Column], position: str = "position") -> DataFrame:
    """The first ``n`` rows in the given order, numbered from 1.

    Runs as a distributed top-k (each partition keeps n rows), so only n rows
    per partition move.
    """
    top = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return top.withColumn(position, F.row_number().over(w))


def rank_by_metric(trials: DataFrame, metric: str, trial: str = "trial", position: str = "position") -> DataFrame:
    """Number trials by ``metric`` descending; among equal metrics the later trial comes first.

    ``trials`` is a small, model-sized table of grid results.
    """
    w = Window.orderBy(F.col(metric).desc(), F.col(trial).desc())
    return trials.withColumn(position, F.row_number().over(w))


def with_global_index(df: DataFrame, order_by: Sequence[str | Column], index: str = "idx",
                      partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in the total order ``order_by``.

    The order must be unique (break ties in ``order_by``).  Rows are range
    partitioned and sorted inside each partition; a row's position is its
    place inside the partition plus the sizes of all earlier partitions.  Only
    one count per partition reaches the small offsets table, so no task ever
    holds more than one range.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order_by).sortWithinPartitions(*order_by)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    # Written once to the shared checkpoint folder: the partition tags are then
    # fixed facts, identical for the size count and the join below, whatever
    # tasks are retried later.
    tagged = materialize(tagged, "global_index")
    tagged = tagged.withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # one row per partition: small by construction
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(index, F.col("_offset") + F.col("_local")).drop("_part", "_mono", "_local", "_offset")


def union_examples(parts: Sequence[DataFrame], labels: Sequence[float] | None = None,
                   label: str = "label") -> DataFrame:
    """Bag union of the parts (duplicates kept), tagging part i with ``labels[i]`` when given."""
    if not parts:
        raise ValueError("at least one part is required")
    tagged = [p.withColumn(label, F.lit(float(v))) for p, v in zip(parts, labels)] if labels is not None else list(parts)
    out = tagged[0]
    for p in tagged[1:]:
        out = out.unionByName(p)
    return out


def sql_over_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` and run a SQL query over it.

    The query is planned by Catalyst like any DataFrame chain, so filters and
    column selections still reach the scan.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)


def search_names(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose ``col`` matches a case-sensitive SQL ``LIKE`` pattern; nulls never match."""
    return df.filter(F.col(col).like(pattern))


def follow_chains(edges: DataFrame, src: str = "alias_id", dst: str = "canonical_id") -> DataFrame:
    """Follow ``src -> dst`` pointers to the end of each chain.

    Returns ``(src, dst, final_id, hops, cyclic)``: the first id reached that
    is not itself a source, the number of hops to it, and ``cyclic`` (with
    null final id and hops) for chains that run into a loop.

    Pointer jumping: each round every unfinished row looks up the row of the
    id it points at and jumps to that row's target, adding its hops, so the
    hops followed double per round and a chain of length L finishes in about
    log2(L) rounds — each one equi-join of the pointer table with itself,
    written to the shared checkpoint folder to keep lineage short.  Rows
    still unfinished once the hops could exceed the number of sources are
    loops.
    """
    n = edges.count()
    state = edges.select(
        F.col(src).alias("_x"), F.col(dst).alias("_p"), F.lit(1).cast("long").alias("_h"), F.lit(False).alias("_done")
    )
    rounds = max(1, math.ceil(math.log2(n + 1)) + 2)
    for _ in range(rounds):
        active = state.filter(~F.col("_done"))
        look = state.select(F.col("_x").alias("_y"), F.col("_p").alias("_p2"), F.col("_h").alias("_h2"))
        stepped = active.join(look, active["_p"] == look["_y"], "left").select(
            "_x",
            F.when(F.col("_y").isNull(), F.col("_p")).otherwise(F.col("_p2")).alias("_p"),
            F.when(F.col("_y").isNull(), F.col("_h")).otherwise(F.col("_h") + F.col("_h2")).alias("_h"),
            F.col("_y").isNull().alias("_done"),
        )
        state = materialize(state.filter(F.col("_done")).unionByName(stepped), "pointer_chains")
        if state.filter(~F.col("_done")).limit(1).count() == 0:
            break
    return edges.join(state, edges[src] == state["_x"]).select(
        src,
        dst,
        F.when(F.col("_done"), F.col("_p")).alias("final_id"),
        F.when(F.col("_done"), F.col("_h")).alias("hops"),
        (~F.col("_done")).alias("cyclic"),
    )
