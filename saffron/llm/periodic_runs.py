"""Runs of repeated word sequences in texts, found on a grammar of the texts.

Words become numbers, and Re-Pair (Larsson & Moffat 1999) replaces neighbouring
symbols by a new one, frequent pairs first, until each text is one symbol.  A
round replaces every pair that is more frequent than the pairs it overlaps, in
all texts of a batch at once, so copies share their symbols.

A repetition lies across the middle of some symbol's two halves.  So each new
symbol is searched once for repetitions across its middle (how far do words
that lie p apart stay equal, to both sides?), and what is found is carried over
to every place where that symbol stands.  A repetition that a symbol's border
cut short is part of a longer one with the same period, found at a symbol
further up; only the longest are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from saffron.llm.batches import append_columns, ranges, text_chunks
from saffron.llm.words import mix, row_of, span_hashes, word_spans

SHORTEST = 12
#: Middle and distance pairs that are looked at together, which bounds the temporary arrays.
PROBES = 1 << 21
PRIMES = (2147483629, 2147483587)


class EqualStretches:
    """How far two places in a sequence of numbers read the same, by hashes of its ranges modulo two primes."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        for prime, base in zip(PRIMES, (1_000_003_019, 998_244_341)):
            powers = np.ones(1, np.int64)
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * (int(powers[-1]) * base % prime) % prime])
            sums = np.zeros(len(words) + 1, np.int64)
            np.cumsum((words + 1) * powers[: len(words)] % prime, out=sums[1:])
            self.sums.append(sums % prime)
            self.powers.append(powers)

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ranges of ``length`` from ``a`` and from the later place ``b`` are equal."""
        same = np.ones(len(a), bool)
        for prime, sums, powers in zip(PRIMES, self.sums, self.powers):
            same &= (sums[a + length] - sums[a]) % prime * powers[b - a] % prime == (sums[b + length] - sums[b]) % prime
        return same

    def reach(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
        """The length (up to ``most``) of the equal ranges that start at ``a`` and ``b``, or that end before them."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            back = 0 if forward else middle
            same = self.equal(a - back, b - back, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def middle_repetitions(words: np.ndarray, triples: np.ndarray, stretches: list[EqualStretches], start: np.ndarray, middle: np.ndarray,
                       end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Repetitions across the ``middle`` of each range from ``start`` to ``end``: range number, start, end, period."""
    found = []
    sizes = end - start
    wide = np.flatnonzero(sizes >= SHORTEST)
    for part in np.split(wide, np.flatnonzero(np.diff(np.cumsum(sizes[wide]) // PROBES)) + 1):
        left, right = middle[part] - start[part], end[part] - middle[part]
        node = np.concatenate([np.repeat(part, left), np.repeat(part, right)])
        period = np.concatenate([ranges(np.ones_like(left), left), ranges(np.ones_like(right), right)])
        a = middle[node]
        a[: left.sum()] -= period[: left.sum()]
        b = a + period
        # at least six words in a row repeat, so at least three on one side of the middle
        near = np.flatnonzero((triples[a + 3] == triples[b + 3]) | (triples[a] == triples[b]))
        if not len(near):
            continue
        if not stretches:
            stretches.append(EqualStretches(words))
        node, period, a, b = node[near], period[near], a[near], b[near]
        after = stretches[0].reach(a, b, end[node] - b, True)
        before = stretches[0].reach(a, b, a - start[node], False)
        long = np.flatnonzero(period + after + before >= np.maximum(SHORTEST, 2 * period))
        found.append((node[long], (a - before)[long], (b + after)[long], period[long]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def repetitions(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run in ``words``, in order; ``texts`` is where each text starts and, last, the end."""
    text = row_of(texts)
    # the words before each place, numbered so that equal triples have equal numbers; a text's border matches nothing
    codes = mix(words.astype(np.uint64) + np.uint64(1))
    triples = np.arange(len(words) + 4, dtype=np.uint64)
    if len(words) > 2:
        whole = np.flatnonzero(text[2:] == text[:-2])
        triples[3 + whole] = mix(codes[whole] + mix(codes[whole + 1] + mix(codes[whole + 2]))) | np.uint64(1 << 63)
    stretches: list[EqualStretches] = []
    found = []
    symbols, starts, ends = words.astype(np.int64), np.arange(len(words)), np.arange(1, len(words) + 1)
    made = len(words)
    while len(symbols) > 1:
        inner = text[starts[1:]] == text[starts[:-1]]
        if not inner.any():
            break
        pairs, pair, counts = np.unique(np.where(inner, symbols[:-1] * (3 * len(words)) + symbols[1:], -1), return_inverse=True, return_counts=True)
        # frequent pairs first, the rest in a mixed order, so that about a third of all places go in each round
        ranks = (np.minimum(counts, 1 << 22).astype(np.int64) << 40) + (mix(pairs.astype(np.uint64)) >> np.uint64(24)).astype(np.int64)
        rank = np.where(inner, ranks[pair], 0)
        places = np.arange(len(rank))
        first = np.maximum.accumulate(np.where(np.diff(rank, prepend=-1) == 0, 0, places))
        before, after = np.concatenate([[0], rank[:-1]])[first], np.append(rank[1:], 0)
        # within a row of one pair (a a a a), every other place
        taken = np.flatnonzero((rank > before) & (rank >= after) & ((places - first) % 2 == 0))
        at = np.full(len(pairs), -1)
        at[pair[taken]] = taken
        new = at >= 0
        at, kind = at[new], (np.cumsum(new) - 1)[pair[taken]]
        node, run_start, run_end, period = middle_repetitions(words, triples, stretches, starts[at], ends[at], ends[at + 1])
        if len(node):
            order = np.argsort(kind, kind="stable")
            places = np.searchsorted(kind[order], np.arange(len(at) + 1))
            copies = np.diff(places)[node]
            shift = starts[taken[order[ranges(places[:-1][node], copies)]]] - np.repeat(starts[at][node], copies)
            found.append((np.repeat(run_start, copies) + shift, np.repeat(run_end, copies) + shift, np.repeat(period, copies)))
        ends[taken] = ends[taken + 1]
        symbols[taken] = made + kind
        made += len(at)
        keep = np.ones(len(symbols), bool)
        keep[taken + 1] = False
        symbols, starts, ends = symbols[keep], starts[keep], ends[keep]
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, end, period = (np.concatenate(c) for c in zip(*found))
    text = text[start]
    order = np.lexsort((-end, start, period, text))
    start, end, period, text = start[order], end[order], period[order], text[order]
    # places cut short lie inside a longer run of the same period; ends counted on from group to group, so one maximum serves all
    group = np.cumsum(np.concatenate([[0], (np.diff(period) != 0) | (np.diff(text) != 0)]))
    reach = np.maximum.accumulate(end + group * (len(words) + 1))
    longest = np.concatenate([[True], end[1:] + group[1:] * (len(words) + 1) > reach[:-1]])
    start, end, period = start[longest], end[longest], period[longest]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.concatenate([[True], (np.diff(start) != 0) | (np.diff(end) != 0)])[: len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _lists(offsets: np.ndarray, **columns: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns.values()], list(columns)))


def find_runs(documents: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``n_words``, their ``runs`` and the ``collapsed`` text.

    Words are separated by ASCII white space and numbered from 0.  A run is a
    stretch of at least ``SHORTEST`` words in which a sequence of ``period``
    words (the smallest such) stands at least twice, as long as it can be; the
    last repetition may be cut short.  ``runs`` holds ``start``, ``length`` and
    ``period``, ordered by start and period.  ``collapsed`` has every run's
    first ``period`` words and all words outside runs, joined by one space.
    Null and empty texts have no words, no runs and an empty collapsed text.
    """
    def search(texts: pa.Array) -> list:
        made = []
        for data, offsets in text_chunks(texts):
            first, last = word_spans(data, offsets)
            borders = np.searchsorted(first, offsets)
            _, words = np.unique(span_hashes(data, first, last), return_inverse=True)
            start, end, period = repetitions(words, borders)
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, start + period, 1)
            np.add.at(dropped, end, -1)
            left = np.flatnonzero(np.cumsum(dropped)[:-1] == 0)
            sizes = last[left] - first[left] + 1
            joined = np.append(data, np.uint8(32))[ranges(first[left], sizes)]
            joined[np.cumsum(sizes) - 1] = 32
            # each text without the space after its last word
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(left, borders)]
            filled = np.diff(ends) > 0
            inside = np.ones(len(joined), bool)
            inside[ends[1:][filled] - 1] = False
            sizes = np.concatenate([[0], np.cumsum(np.diff(ends) - filled)])
            collapsed = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(joined[inside]))
            runs = _lists(np.searchsorted(start, borders), start=start - borders[row_of(borders)[start]] if len(start) else start, length=end - start, period=period)
            made.append((pa.array(np.diff(borders), pa.int64()), runs, collapsed.cast(pa.string())))
        if not made:
            return [[], [], []]
        return [pa.concat_arrays(column) for column in zip(*made)]

    return append_columns(documents, [text], search, "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string", keep)
