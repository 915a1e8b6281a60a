"""Joining documents whose sets of word n-grams have a high Jaccard similarity.

1. Documents with equal sets are put together; one of each group goes on.
2. All n-grams get one global order, rare ones first.  Two similar sets must
   share an n-gram among the first few of each (Chaudhuri et al. 2006), so only
   those few are compared: pairs that share too few of them to reach the
   threshold are left out, and what remains falls into small clusters.
3. Each cluster's sets are stored in a prefix tree, common n-grams first.  A
   set is compared with the others by walking the tree, so sets that begin
   alike share their partial overlap, and a branch is left as soon as the
   n-grams that remain cannot make up for those that are missing.

The result is exact: every pair at or above the threshold is connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saffron.llm.batches import append_columns, release_memory, text_chunks
from saffron.llm.components import connected_components
from saffron.llm.words import mix, word_hashes
from saffron.session import materialize

#: The order of n-grams comes from counts in 2^20 buckets, 4 MB whatever the input; any order gives the same links.
ORDER_BITS = 20
ORDER_PARTS = 64
#: An n-gram among the first few of more sets than this connects them without looking at pairs.
PAIRED = 64
BLOCK_GRAMS = 4_000_000


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct word n-grams as sorted hashes; a shorter text is one n-gram, one without words has none."""
    for data, offsets in text_chunks(texts):
        words, starts = word_hashes(data, offsets)
        windows = max(0, len(words) - n + 1)
        sums = np.full(windows, n, np.uint64)
        for k in range(n):
            sums += words[k : k + windows] * np.uint64(2 * (k + 3) ** 9 + 1)
        grams = mix(sums)
        for first, last in zip(starts[:-1].tolist(), starts[1:].tolist()):
            if last - first >= n:
                yield np.unique(grams[first : last - n + 1])
            else:
                short = sum((int(h) * (2 * k + 3) for k, h in enumerate(words[first:last])), last - first)
                yield mix(np.array([short % (1 << 64)][: last - first], np.uint64))


def bucket_counts(documents: DataFrame, text: str, n: int) -> np.ndarray:
    """How many texts hold an n-gram of each bucket, over all texts."""
    size = (1 << ORDER_BITS) // ORDER_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << ORDER_BITS, np.uint32)
        for batch in batches:
            for grams in ngram_sets(batch.column(0), n):
                np.add.at(total, grams >> np.uint64(64 - ORDER_BITS), 1)
        release_memory()
        if total.any():
            yield pa.RecordBatch.from_pydict({"part": np.arange(ORDER_PARTS, dtype=np.int32), "counts": [p.tobytes() for p in total.reshape(-1, size)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[part] = total.get(part, 0) + np.frombuffer(counts.as_py(), np.uint32)
        if total:
            yield pa.RecordBatch.from_pydict({"part": pa.array(total, pa.int32()), "counts": [t.tobytes() for t in total.values()]})

    schema = "part int, counts binary"
    table = np.zeros((ORDER_PARTS, size), np.uint32)
    for row in documents.select(text).mapInArrow(count, schema).repartition(ORDER_PARTS, "part").mapInArrow(add, schema).collect():
        table[row.part] = np.frombuffer(row.counts, np.uint32)
    return table.ravel()


def similar_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets with a Jaccard similarity of at least ``percent``.

    The sorted sets, with the length that each shares with the one before, are
    the prefix tree in depth-first order.  Sets that are already connected are
    not compared again.
    """
    values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(values), np.int64)
    place[np.lexsort((values, -counts))] = np.arange(len(values))
    paths = [np.sort(p) for p in np.split(place[inverse], np.cumsum([len(s) for s in sets])[:-1])]
    order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
    paths = [paths[i] for i in order]
    sizes = np.array([len(p) for p in paths])
    shared = np.zeros(len(paths), np.int64)
    for i in range(1, len(paths)):
        m = min(sizes[i - 1], sizes[i])
        differ = paths[i - 1][:m] != paths[i][:m]
        shared[i] = differ.argmax() if differ.any() else m
    group, pairs = np.arange(len(paths)), []
    inside, overlap = np.zeros(len(values), bool), np.zeros(sizes.max() + 1, np.int64)
    for i, path in enumerate(paths):
        size = int(sizes[i])
        open_ = (group[i + 1 :] != group[i]) & (100 * np.minimum(sizes[i + 1 :], size) >= percent * np.maximum(sizes[i + 1 :], size))
        candidates = (np.flatnonzero(open_) + i + 1).tolist()
        if not candidates:
            continue
        inside[path] = True
        longest = 100 * size // percent
        spare = longest - -(-percent * (size + longest) // (100 + percent))  # n-grams that a similar set may have beyond this one
        known, last, dead = 0, i, size + longest
        for j in candidates:
            common = int(shared[last + 1 : j + 1].min())
            known, last = min(known, common), j
            if known >= dead or group[j] == group[i]:
                continue
            tail = overlap[known] + np.cumsum(inside[paths[j][known:]])
            overlap[known + 1 : sizes[j] + 1] = tail
            missing = np.arange(known + 1, sizes[j] + 1) - tail > spare
            known = int(sizes[j])
            dead = known - len(tail) + int(missing.argmax()) + 1 if missing.any() else size + longest
            both = int(overlap[known])
            if 100 * both >= percent * (size + known - both):
                pairs.append((order[i], order[j]))
                group[group == group[j]] = group[i]
        inside[path] = False
    return pairs


def _cluster_links(members: DataFrame, n: int, percent: int) -> DataFrame:
    """Links within each ``task`` of ``(task, node, text)`` rows; a task's rows lie together in one partition."""
    def links(tasks: list[tuple]) -> pa.RecordBatch:
        nodes, texts = zip(*tasks)
        pairs = similar_pairs(list(ngram_sets(pa.array(texts, pa.large_string()), n)), percent)
        return pa.RecordBatch.from_pydict({"a": pa.array([nodes[a] for a, _ in pairs], pa.int64()), "b": pa.array([nodes[b] for _, b in pairs], pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, rows = None, []
        for batch in batches:
            for current, node, text in zip(*[c.to_pylist() for c in batch.columns]):
                if current != task and rows:
                    yield links(rows)
                    rows = []
                task = current
                rows.append((node, text))
        if rows:
            yield links(rows)
        release_memory()

    return members.repartition("task").sortWithinPartitions("task").mapInArrow(run, "a bigint, b bigint")


def join_similar(documents: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """For every row its ``key``, ``n_shingles`` (the size of its n-gram set) and ``component_id``.

    Words are split at ASCII white space and compared with A-Z in lower case.
    Rows are linked when 100 * intersection >= ``percent`` * union of their
    sets; the component is the smallest key reachable by links.  Null texts and
    texts without words are linked with nothing.  Rows that share a key count
    as one document; a null key is linked with nothing that has a key.
    """
    counts = documents.sparkSession.sparkContext.broadcast(bucket_counts(documents, text, n))
    first = lambda size: size - -(-percent * size // 100) + 1  # n-grams of which similar sets must share one

    def signatures(texts: pa.Array) -> list:
        out: list[list] = [[], [], [], []]
        for grams in ngram_sets(texts, n):
            often = counts.value[grams >> np.uint64(64 - ORDER_BITS)]
            checks = [int(mix(grams + np.uint64(salt)).sum(dtype=np.uint64).astype(np.int64)) for salt in (1, 2)]
            rare = grams[np.argsort(often, kind="stable")[: first(len(grams))]] if len(grams) else grams
            for column, value in zip(out, (len(grams), *checks, rare.view(np.int64))):
                column.append(value)
        return out

    same = ["n_shingles", "check1", "check2"]
    rows = materialize(append_columns(documents.select(F.col(key).cast("bigint").alias(key), text), [text], signatures,
                                      "n_shingles bigint, check1 bigint, check2 bigint, rare array<bigint>", [key]), "ngram-signatures")
    groups = rows.filter("n_shingles > 0").groupBy(same).agg(F.min(key).alias("node"), F.first("rare").alias("rare")).filter("node is not null")

    gram = Window.partitionBy("gram")
    grams = materialize(groups.select("node", F.col("n_shingles").alias("size"), F.explode("rare").alias("gram"))
                        .withColumns({"sets": F.count("*").over(gram), "least": F.min("node").over(gram)}).filter("sets > 1"), "shared-ngrams")
    few = grams.filter(F.col("sets") <= PAIRED)
    left, right = (few.select("gram", F.col("node").alias(k), F.col("size").alias(f"size_{k}")) for k in "ab")
    longer, both = F.greatest("size_a", "size_b"), F.col("size_a") + F.col("size_b")
    near = (left.join(right, "gram").filter(f"a < b and 100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
            .groupBy("a", "b", "size_a", "size_b").count()
            # all but the first n-grams of the longer set may be shared too
            .filter((F.col("count") + F.ceil(percent * longer / 100) - 1) * (100 + percent) >= percent * both).select("a", "b"))
    hubs = grams.filter((F.col("sets") > PAIRED) & (F.col("node") > F.col("least"))).select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()
    clusters = connected_components(near.union(hubs), "ngram-clusters")

    sizes = groups.groupBy("node").agg(F.sum("n_shingles").alias("size"))
    members = clusters.join(sizes, "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_GRAMS).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    tasks = (members.join(blocks, "component").select("node", "component", own.alias("own"), other.alias("other"))
             .select("node", F.concat_ws(":", "component", F.least("own", "other"), F.greatest("own", "other")).alias("task")))
    texts = documents.select(F.col(key).cast("bigint").alias("node"), F.col(text).alias("text")).filter("text is not null")
    links = _cluster_links(texts.join(tasks, "node").select("task", "node", "text"), n, percent)
    components = connected_components(links, "ngram-links")

    found = groups.select(*same, "node").join(components, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    return rows.join(found, same, "left").select(key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))

