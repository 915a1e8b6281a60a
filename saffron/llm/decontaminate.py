"""Finding benchmark passages inside documents, tolerant of substituted words.

Seeds are hashes of ten-word windows in which fixed masks ignore some
positions, so a replaced word spoils only the seeds that look at it (spaced
seeds, Ma, Tromp & Li 2002).  Documents are checked against a bitmap of the
benchmark's seeds where they are read; only windows that pass are joined with
the benchmark.  Seeds only find how a document and an item are aligned: the
words themselves are then compared along the whole item, and the overlap is the
stretch with the most equal words among those with a large enough share of them.
Items shorter than a window have one seed, a hash of all their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saffron.llm.batches import append_columns, text_chunks
from saffron.llm.bitmaps import key_bitmap, may_hold
from saffron.llm.words import NON_WORD, mix, row_of, word_hashes
from saffron.session import materialize

MASKS = ["1110110101", "1101011011", "1011101101"]
SPAN = 10
#: Word positions that each kind of seed looks at: the masks, then all of 0, 1, ... nine words.
OFFSETS = [[i for i, c in enumerate(mask) if c == "1"] for mask in MASKS] + [list(range(words)) for words in range(SPAN)]
SEED = "array<struct<seed bigint, mask int, position int>>"


def _seeds(texts: pa.Array, lengths: list[int], passes=None) -> list:
    """For each text the seeds of all its windows, or of those whose hash ``passes``.

    ``lengths`` are the numbers of words that seeds without a mask look at.  When
    all windows are wanted, these count only where they are the whole text.
    """
    out: list[list[dict]] = []
    for data, offsets in text_chunks(texts):
        hashes, starts = word_hashes(data, offsets, NON_WORD)
        rows: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
        row = row_of(starts)
        for m in [*range(len(MASKS)), *(len(MASKS) + n for n in lengths)]:
            span = OFFSETS[m][-1] + 1
            windows = len(hashes) - span + 1
            if windows <= 0:
                continue
            sums = np.full(windows, m + 1, np.uint64)
            for k, p in enumerate(OFFSETS[m]):
                sums += hashes[p : p + windows] * np.uint64(2 * (k + 3) ** 9 + 1)
            seeds = mix(sums)
            wanted = row[:windows] == row[span - 1 :]
            if passes is not None:
                wanted &= passes(seeds)
            elif m >= len(MASKS):
                wanted &= np.diff(starts)[row[:windows]] == span
            found = np.flatnonzero(wanted)
            for i, seed in zip(found.tolist(), seeds[found].view(np.int64).tolist()):
                rows[row[i]].append({"seed": seed, "mask": m, "position": int(i - starts[row[i]])})
        out += rows
    return [out]


def _words(texts: pa.Array, wanted: np.ndarray | None = None) -> list:
    """The word hashes of each text, or of those ``wanted`` (null for the others)."""
    out: list[np.ndarray | None] = []
    for data, offsets in text_chunks(texts):
        some = np.ones(len(offsets) - 1, bool) if wanted is None else wanted[len(out) : len(out) + len(offsets) - 1]
        if some.any():
            hashes, starts = word_hashes(data, offsets, NON_WORD)
            out += [hashes[starts[i] : starts[i + 1]].view(np.int64) if x else None for i, x in enumerate(some)]
        else:
            out += [None] * len(some)
    return [out]


def best_stretch(equal: np.ndarray, least_words: int, least_share: float) -> tuple[int, int, int] | None:
    """Start, end and equal words of the stretch with the most equal words; ``equal`` holds their places in order.

    A stretch starts and ends with an equal word, has at least ``least_words`` of
    them, and they make up ``least_share`` of it.  The earliest wins ties.
    """
    if len(equal) < max(least_words, 1):
        return None
    number = np.arange(len(equal))
    # number[j] + 1 - number[i] >= share * (equal[j] + 1 - equal[i]), with one side for each end
    ends, starts = number + 1 - least_share * (equal + 1), number - least_share * equal
    reachable = np.maximum.accumulate(ends[::-1])[::-1]  # the best end from here on; it never rises
    last = len(equal) - 1 - np.searchsorted(reachable[::-1], starts - 1e-9)
    counts = last - number + 1
    i = int(np.argmax(counts))
    return (int(equal[i]), int(equal[last[i]]) + 1, int(counts[i])) if counts[i] >= least_words else None


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id",
                       text: str = "text", least_words: int = 10, least_share: float = 0.6, shortest_item: int = 5) -> DataFrame:
    """Document and benchmark item pairs that share a passage, with its place in the document.

    An overlap is a stretch of aligned words of which at least ``least_words``,
    and ``least_share`` of the stretch, are equal (case and punctuation aside).
    Items of fewer than ten words are found where they are quoted whole.  Those
    under ``shortest_item`` words are left out, as ordinary texts hold them by
    chance.  Null texts have no overlap.  Each pair has one row: its longest
    overlap, the earliest on ties.  Items with the same text all have their pairs.
    """
    named = benchmark.filter(F.col(text).isNotNull()).select(item, text).distinct()
    items = named.groupBy(text).agg(F.min(item).alias(item))
    short = list(range(max(shortest_item, 1), SPAN))
    seeds = append_columns(items, [text], lambda texts: _seeds(texts, short), f"seeds {SEED}", [item]).select(item, F.inline("seeds")).persist()
    lengths = sorted(r["mask"] - len(MASKS) for r in seeds.filter(F.col("mask") >= len(MASKS)).select("mask").distinct().collect())
    bitmap = documents.sparkSession.sparkContext.broadcast(key_bitmap(seeds, "seed"))
    hits = (append_columns(documents, [text], lambda texts: _seeds(texts, lengths, lambda s: may_hold(bitmap.value, s)), f"seeds {SEED}", [key])
            .select(key, F.inline("seeds")))
    aligned = materialize(hits.join(seeds.withColumnRenamed("position", "at"), ["seed", "mask"])
                          .select(key, item, (F.col("position") - F.col("at")).alias("shift")).distinct(), "benchmark-alignments")
    hashed = F.xxhash64(key)
    keys = documents.sparkSession.sparkContext.broadcast(key_bitmap(aligned.select(hashed.alias("hash")).distinct(), "hash"))
    chosen = lambda texts, hashes: _words(texts, may_hold(keys.value, np.asarray(hashes).view(np.uint64)))
    words = (append_columns(documents.select(F.col(key).alias("__key"), text, hashed.alias("__hash")), [text, "__hash"], chosen, "words array<bigint>", ["__key"])
             .filter("words is not null"))
    item_words = append_columns(items, [text], _words, "item_words array<bigint>", [item]).withColumnRenamed(item, "__item")

    def compare(shifts: pa.Array, parts: pa.Array, wholes: pa.Array) -> list:
        out = []
        for shift, part, whole in zip(shifts.to_pylist(), parts, wholes):
            least = min(least_words, len(whole.values))
            part, whole = np.asarray(part.values), np.asarray(whole.values)[max(-shift, 0) :]
            n = min(len(part), len(whole))
            found = best_stretch(np.flatnonzero(part[:n] == whole[:n]), least, least_share)
            start = max(shift, 0)
            out.append(found and {"equal_words": found[2], "first": -(start + found[0]), "end_word": start + found[1]})
        return [out]

    # only the part of a document that lies along the item goes on from the joins
    along = (aligned.join(item_words, F.col(item).eqNullSafe(F.col("__item"))).join(words, F.col(key).eqNullSafe(F.col("__key")))
             .select(key, item, "shift", "item_words", F.slice("words", (F.greatest("shift", F.lit(0)) + 1).cast("int"), F.size("item_words")).alias("part")))
    twins = items.withColumnRenamed(item, "__first").join(named, text).select("__first", F.col(item).alias("__twin"))
    return (append_columns(along, ["shift", "part", "item_words"], compare, "best struct<equal_words int, first int, end_word int>", [key, item])
            .filter("best is not null").groupBy(key, item).agg(F.max("best").alias("best"))
            .join(twins, F.col(item).eqNullSafe(F.col("__first")))
            .select(key, F.col("__twin").alias(item), (-F.col("best.first")).alias("start_word"), "best.end_word", "best.equal_words"))


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """``documents`` less those that share a passage with ``benchmark``; documents with a null key stay."""
    return documents.join(benchmark_overlaps(documents, benchmark, key).select(key).distinct(), key, "left_anti")
