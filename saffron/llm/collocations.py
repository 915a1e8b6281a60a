"""Word sequences that occur together far more often than apart, from a weighted graph of word sequences.

Every word starts a window of four words; past the end of a piece of text a
window holds end marks.  In the de Bruijn graph of a corpus a window is an edge
between its first and its last three words, and its weight is the number of
its occurrences.  Only these longest sequences are counted in the texts.  A
shorter sequence occurs as often as all edges that begin with it together,
those into end marks included, so its count is a sum over edges.

Each run of texts is first reduced to its distinct edges.  Successive edges of
equal weight form an unbranched path and travel as one stretch of text.  Edges
are dealt out by the longer of their first two words: neighbours often share
it, and long words are seldom very frequent.  Shares that are still too large
are split further by the last two words of an edge, and the counts of shorter
sequences summed over the parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saffron.llm.batches import bound_batches, ranges, release_memory, text_chunks
from saffron.llm.words import mix, row_of, span_hashes, word_spans
from saffron.session import materialize

LONGEST = 4
PIECE_BREAKS = b".,;:!?\n\x0b\x0c\r"
WORD_BREAKS = b" \t"
#: Edges are dealt out in 2^16 slots by a hash; several slots, or a part of one, make a task's share.
SLOT_BITS = 16
SHARE_WINDOWS = 500_000
RANKED_PARTS = 64


class Windows:
    """The windows of a text's words: hashes, lengths and, for each word, where its piece ends."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, salts: np.ndarray):
        upper = (data >= 65) & (data <= 90)
        self.data = data + upper * np.uint8(32)
        self.starts, self.ends = word_spans(self.data, offsets, PIECE_BREAKS + WORD_BREAKS)
        text = row_of(np.searchsorted(self.starts, offsets))
        breaks = np.zeros(256, np.int64)
        breaks[list(PIECE_BREAKS)] = 1
        piece = np.cumsum(breaks[self.data])[self.starts] + text if len(data) else text
        n = len(self.starts)
        last = np.flatnonzero(np.diff(piece, append=-1))
        self.piece_end = np.repeat(last + 1, np.diff(last, prepend=-1))
        self.language = languages[text]
        # texts of one language get the same codes in every task
        self.codes = np.append(mix(span_hashes(self.data, self.starts, self.ends) + salts[self.language]), np.zeros(LONGEST, np.uint64))
        self.places = np.arange(n)

    def after(self, k: int) -> np.ndarray:
        """The hash of the word ``k`` places after each word; 0 past the end of its piece."""
        return np.where(self.places + k < self.piece_end, self.codes[k : k + len(self.places)], np.uint64(0))

    def slots(self) -> np.ndarray:
        """The slot of each window: a hash of the longer of its first two words."""
        weight = np.append((self.ends - self.starts).astype(np.uint64) << np.uint64(48), np.uint64(0)) + (self.codes[: len(self.places) + 1] >> np.uint64(16))
        second = (self.places + 1 < self.piece_end) & (weight[1:] > weight[:-1])
        return (self.codes[self.places + second] >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _numbered(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct combinations of small numbers: the first place of each, each place's combination, and how often it occurs."""
    key = columns[0]
    for column in columns[1:]:
        key = key * (int(column.max(initial=0)) + 1) + column
    _, first, inverse, counts = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    return first, inverse, counts


def _text_windows(batch: pa.RecordBatch, names: dict[str, int]) -> Iterator[Windows]:
    """Windows of the batch's texts in chunks; ``names`` numbers the languages seen."""
    languages = np.array([names.setdefault(lang, len(names)) for lang in batch.column(1).to_pylist()], np.int64)
    salts, first = np.array([zlib.crc32(name.encode()) for name in names], np.uint64), 0
    for data, offsets in text_chunks(batch.column(0)):
        yield Windows(data, offsets, languages[first : first + len(offsets) - 1], salts)
        first += len(offsets) - 1


def slot_loads(texts: DataFrame) -> np.ndarray:
    """How many windows each slot has, over all texts; one number a slot, whatever the input."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for windows in _text_windows(batch, {}):
                loads += np.bincount(windows.slots(), minlength=len(loads))
        some = np.flatnonzero(loads)
        yield pa.RecordBatch.from_pydict({"slot": some, "load": loads[some]})

    loads = np.zeros(1 << SLOT_BITS, np.int64)
    table = texts.mapInArrow(count, "slot bigint, load bigint").groupBy("slot").agg(F.sum("load").alias("load")).toArrow()
    loads[np.asarray(table.column("slot"))] = np.asarray(table.column("load"))
    return loads


def deal_shares(loads: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Each slot's first share and its number of shares: small slots share one, a slot of more than ``most`` windows has several."""
    parts = np.maximum(1, -(-loads // most))
    small = parts == 1
    share = np.cumsum(np.where(small, loads, 0)) // most
    large = np.flatnonzero(~small)
    share[large] = int(share.max(initial=0)) + 1 + np.cumsum(parts[large]) - parts[large]
    return share, parts


def _paths(texts: DataFrame, share: np.ndarray, parts: np.ndarray) -> DataFrame:
    """Each chunk's distinct edges as weighted paths: a share, a language, and lists of path texts, numbers of edges and weights."""
    plan = texts.sparkSession.sparkContext.broadcast((share, parts))  # two numbers for each of 2^16 slots

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, parts = plan.value
        for batch in batches:
            names: dict[str, int] = {}
            for w in _text_windows(batch, names):
                n = len(w.places)
                if n == 0:
                    continue
                _, word, _ = _numbered_hashes(w.codes[:n])
                second = np.where(w.places + 1 < w.piece_end, np.append(word[1:], 0) + 1, 0)
                _, pair, _ = _numbered(word, second)
                third = np.where(w.places + 2 < w.piece_end, np.append(pair[2:], [0, 0])[:n] + 1, 0)
                first, _, counts = _numbered(pair, third)
                weight = np.zeros(n, np.int64)
                weight[first] = counts
                slot = w.slots()
                rest = mix(w.after(2) + mix(w.after(3))) >> np.uint64(8)
                to = share[slot] + (rest % parts[slot].astype(np.uint64)).astype(np.int64)
                # edges that follow each other in the text with equal weights and the same share form a path
                at = np.flatnonzero(weight)
                joined = (np.diff(at) == 1) & (weight[at[1:]] == weight[at[:-1]]) & (to[at[1:]] == to[at[:-1]]) & (at[1:] < w.piece_end[at[:-1]])
                heads = np.flatnonzero(np.concatenate([[True], ~joined]))
                edges = np.diff(heads, append=len(at))
                heads = at[heads]
                order = np.lexsort((w.language[heads], to[heads]))
                heads, edges = heads[order], edges[order]
                tails = np.minimum(heads + edges + LONGEST - 2, w.piece_end[heads] - 1)
                sizes = w.ends[tails] - w.starts[heads] + 1
                text = np.append(w.data, np.uint8(10))[ranges(w.starts[heads], sizes)]
                ends = np.cumsum(sizes)
                text[ends - 1] = 10
                groups = np.flatnonzero(np.diff(to[heads] * (len(names) + 1) + w.language[heads], prepend=-1))
                cuts = np.append(groups, len(heads)).astype(np.int32)
                spoken = list(names)
                lists = lambda values: pa.ListArray.from_arrays(cuts, pa.array(values, pa.int32()))
                yield pa.RecordBatch.from_arrays([
                    pa.array(to[heads[groups]], pa.int64()), pa.array([spoken[i] for i in w.language[heads[groups]]], pa.string()),
                    pa.BinaryArray.from_buffers(pa.binary(), len(groups), [None, pa.py_buffer(np.append(0, ends)[cuts].astype(np.int32)), pa.py_buffer(text)]),
                    lists(edges), lists(weight[heads])], ["share", "lang", "paths", "edges", "weights"])
        release_memory()

    return texts.mapInArrow(run, "share bigint, lang string, paths binary, edges array<int>, weights array<int>")


def _numbered_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    _, first, inverse, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    return first, inverse, counts


def _sequence_counts(paths: DataFrame, split: np.ndarray, least: int) -> DataFrame:
    """Counts of sequences of one to four words, from all paths of a share.

    Sequences of two or more words below ``least`` are left out where the share
    has all of their edges; ``split`` tells the shares that have only a part.
    """
    shared = paths.sparkSession.sparkContext.broadcast(split)
    names = ["lang", "phrase", "words", "count"]

    def count(key: tuple, texts: list, edges: list, weights: list) -> pa.RecordBatch:
        data = np.concatenate([np.frombuffer(t, np.uint8) for t in texts])
        offsets = np.append(0, np.flatnonzero(data == 10) + 1)
        starts, ends = word_spans(data, offsets, b"\n" + WORD_BREAKS)
        first = np.searchsorted(starts, offsets)
        edges, weights = np.concatenate(edges), np.concatenate(weights).astype(np.int64)
        place, path_end = ranges(first[:-1], edges), np.repeat(first[1:], edges)
        _, word, _ = _numbered_hashes(span_hashes(data, starts, ends))
        word = np.append(word + 1, np.zeros(LONGEST, np.int64))
        at = lambda k: np.where(place + k < path_end, word[np.minimum(place + k, len(word) - 1)], 0)
        levels, inner = [], at(0)
        for k in range(1, LONGEST + 1):
            one, inner, _ = _numbered(inner) if k == 1 else _numbered(inner, at(k - 1))
            levels.append((one, inner))
        total = np.repeat(weights, edges)
        sums = np.zeros(len(levels[-1][0]), np.int64)
        np.add.at(sums, levels[-1][1], total)
        out: list[list] = [[], [], []]
        for k in range(LONGEST, 0, -1):
            one, inverse = levels[k - 1]
            if k < LONGEST:  # the sum over the edges that begin with the sequence
                deeper, longer = levels[k][0], sums
                sums = np.zeros(len(one), np.int64)
                np.add.at(sums, inverse[deeper], longer)
            told = (place[one] + k <= path_end[one]) & ((sums >= least) | (k == 1) | (k < LONGEST) & bool(shared.value[key[0]]))
            begin = place[one[told]]
            words = ranges(begin, np.full(len(begin), k))
            sizes = ends[words] - starts[words] + 1
            letters = np.append(data, np.uint8(32))[ranges(starts[words], sizes)]
            stops = np.cumsum(sizes)
            letters[stops - 1] = 32
            keep = np.ones(len(letters), bool)
            keep[stops[k - 1 :: k] - 1] = False
            borders = np.append(0, stops[k - 1 :: k]) - np.arange(len(begin) + 1)
            out[0].append(pa.StringArray.from_buffers(len(begin), pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(letters[keep])))
            out[1].append(pa.array(np.full(len(begin), k), pa.int32()))
            out[2].append(pa.array(sums[told], pa.int64()))
        phrases = pa.concat_arrays(out[0])
        return pa.RecordBatch.from_arrays([pa.array([key[1]] * len(phrases), pa.string()), phrases, *map(pa.concat_arrays, out[1:])], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, ([], [], [])
        for batch in batches:
            lists = [batch.column(i) for i in (2, 3, 4)]
            for i, current in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                if current != key and held[0]:
                    yield count(key, *held)
                    held = ([], [], [])
                key = current
                held[0].append(lists[0][i].as_py())
                for j in (1, 2):
                    held[j].append(np.asarray(lists[j][i].values))
        if held[0]:
            yield count(key, *held)
        held = ([], [], [])
        release_memory()

    return paths.repartition("share").sortWithinPartitions("share", "lang").mapInArrow(run, "lang string, phrase string, words int, count bigint")


def phrase_counts(documents: DataFrame, least: int = 30, text: str = "text", language: str = "lang") -> DataFrame:
    """How often each sequence of up to four words occurs in each language: ``lang``, ``phrase``, ``words``, ``count``.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into
    words at spaces and tabs; A-Z is lower-cased.  Single words are all counted,
    longer sequences only from ``least`` occurrences on.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select(F.col(f"`{text}`"), F.coalesce(F.col(f"`{language}`"), F.lit("und")))
    share, parts = deal_shares(slot_loads(texts), SHARE_WINDOWS)
    split = np.zeros(int((share + parts).max()), bool)
    split[ranges(share, parts)] = np.repeat(parts > 1, parts)
    counts = _sequence_counts(_paths(texts, share, parts), split, least)
    return counts.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count")).filter((F.col("words") == 1) | (F.col("count") >= least))


def collocations(documents: DataFrame, top: int = 2000, least: int = 30, covered: int = 80, text: str = "text", language: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose parts seldom occur apart.

    A phrase of two to four words with ``a`` >= ``least`` occurrences is cut in
    two after its first k words; the parts occur ``l`` and ``r`` times, and the
    score is floor(2000000 * a / (l + r)) for the cut with the lowest score
    (ties: smallest k).  A phrase within a longer one that has at least
    ``covered`` percent of its occurrences is left out.  Ordered by score, then
    ``a``, both descending, then phrase.  ``n`` is the language's number of words.
    Without texts there are no rows; a null language is ``und``.
    """
    counts = materialize(phrase_counts(documents, least, text, language), "phrase-counts")
    phrases = counts.filter("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"))
    part = lambda first, size: F.array_join(F.slice(F.split("phrase", " "), first, size), " ")

    inside = F.explode(F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> array_join(slice(split(phrase, ' '), i, k), ' '))))"))
    longer = (phrases.filter("words > 2").select("lang", inside.alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    free = (phrases.join(longer, ["lang", "phrase"], "left")
            .filter(f"longer is null or cast(longer as decimal(20)) * 100 < cast(a as decimal(20)) * {int(covered)}"))

    cuts = free.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    known = counts.select("lang", "phrase", "count")
    for side, piece in (("l", part(F.lit(1), F.col("k"))), ("r", part(F.col("k") + 1, F.col("words") - F.col("k")))):
        cuts = cuts.withColumn("piece", piece).join(known.select("lang", F.col("phrase").alias("piece"), F.col("count").alias(side)), ["lang", "piece"]).drop("piece")
    score = F.expr("(cast(2000000 as decimal(7)) * cast(a as decimal(19))) div (cast(l as decimal(19)) + cast(r as decimal(19)))")
    best = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    # the best of each of many parts first, so that no task ranks all phrases of a language
    place = lambda *within: F.row_number().over(Window.partitionBy("lang", *within).orderBy(F.desc("score"), F.desc("a"), "phrase"))
    few = best.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))).withColumn("rank", place("part")).filter(F.col("rank") <= top)
    ranked = few.withColumn("rank", place()).filter(F.col("rank") <= top)
    sizes = counts.filter("words = 1").groupBy("lang").agg(F.sum("count").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
