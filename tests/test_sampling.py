"""Seeded splits, the distributed global index and negative sampling."""

from pyspark.sql import functions as F

from saffron.operators import relational


def test_global_index_is_a_dense_ordered_numbering(spark):
    df = spark.createDataFrame([(i * 7 % 101, i) for i in range(101)], "k int, v int")
    out = relational.with_global_index(df, [F.col("k").desc()], "idx", partitions=5).collect()
    got = sorted((r["idx"], r["k"]) for r in out)
    assert got == [(i, 100 - i) for i in range(101)]


def _xxhash64(parts, seed=42):
    """Spark's xxhash64 over typed values, chained through the seed, as a signed long."""
    import struct

    import xxhash

    h = seed
    for kind, value in parts:
        h = xxhash.xxh64_intdigest(struct.pack("<q" if kind == "long" else "<i", value), seed=h)
    return h - (1 << 64) if h >= (1 << 63) else h


def test_follow_chains_matches_walking_one_hop_at_a_time(spark):
    # made-up alias pointers: a long chain, short chains, a loop and a tail running into a loop
    edges = {i: i + 1 for i in range(1, 40)}
    edges.update({100: 7, 101: 200, 300: 301, 301: 302, 302: 300, 400: 300})
    df = spark.createDataFrame(list(edges.items()), "alias_id int, canonical_id int")
    got = {r["alias_id"]: (r["final_id"], r["hops"], r["cyclic"]) for r in relational.follow_chains(df).collect()}
    for start in edges:
        seen, at, hops = set(), edges[start], 1
        while at in edges and at not in seen and hops <= len(edges):
            seen.add(at)
            at, hops = edges[at], hops + 1
        want = (None, None, True) if at in edges else (at, hops, False)
        assert got[start] == want, start
