"""Language identification for texts that may mix languages.

Each language has a character trigram model, counted over all labelled texts.
A text is a mixture: every word comes from one of its languages with that
language's proportion.  Expectation-maximisation estimates the proportions.
Starting from all languages, the least used one is dropped for as long as the
likelihood, less half a log of the word count per language, does not fall.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saffron.llm.batches import append_columns, text_chunks
from saffron.llm.words import NON_WORD, word_spans

BUCKETS = 1 << 16
ROUNDS = 8
UNKNOWN = "und"
_BREAKS = NON_WORD + b"0123456789"


def _padded(texts: pa.Array) -> pa.Array:
    """Lower-cased texts with a space before and two after, so that no trigram reaches into the next text."""
    space, none = (pa.scalar(s, pa.large_string()) for s in (" ", ""))
    lower = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    return pc.binary_join_element_wise(space, lower, pa.scalar("  ", pa.large_string()), none)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the trigram at every byte, and for each word the range of its trigrams, its two borders included."""
    letters = np.arange(256, dtype=np.uint32)
    letters[list(_BREAKS)] = 32
    codes = letters[data]
    grams = np.zeros(len(data), np.uint32)
    grams[:-2] = (codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA77 + codes[2:] * 0xC2B2AE3D) >> np.uint32(16)
    starts, ends = word_spans(data, offsets, _BREAKS)
    return grams, starts - 1, ends - 1


@dataclass
class LanguageModel:
    """Log probability of every trigram bucket (rows) in every language (columns)."""

    languages: list[str]
    logs: np.ndarray


def fit_language_model(labelled: DataFrame, language: str = "lang", text: str = "text") -> LanguageModel:
    """Count trigrams of all texts with a non-null language; the result has languages x buckets numbers."""
    def counts(texts: pa.Array, languages: pa.Array) -> list:
        codes = languages.dictionary_encode()
        names, row_codes = codes.dictionary.to_pylist(), np.asarray(codes.indices)
        total, first = np.zeros(len(names) * BUCKETS, np.int64), 0
        for data, offsets in text_chunks(_padded(texts)):
            grams, starts, ends = _trigrams(data, offsets)
            inside = np.zeros(len(data) + 1, np.int8)
            np.add.at(inside, starts, 1)
            np.add.at(inside, ends, -1)
            rows = len(offsets) - 1
            keys = np.repeat(row_codes[first : first + rows].astype(np.int64) * BUCKETS, np.diff(offsets)) + grams
            total += np.bincount(keys[np.cumsum(inside[:-1]) > 0], minlength=len(total))
            first += rows
        found = np.flatnonzero(total)
        # one list for the whole batch, on its first row
        batch = [{"name": names[k // BUCKETS], "bucket": int(k % BUCKETS), "n": int(total[k])} for k in found]
        return [[batch] + [None] * (len(texts) - 1)]

    rows = (append_columns(labelled.filter(F.col(language).isNotNull() & F.col(text).isNotNull()), [text, language], counts,
                           "counted array<struct<name string, bucket int, n bigint>>", [])
            .select(F.inline("counted")).groupBy("name", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(rows.column("name").to_pylist()))
    table = np.full((BUCKETS, len(names)), 0.1)
    table[np.asarray(rows.column("bucket")), np.searchsorted(names, np.asarray(rows.column("name").to_pylist(), dtype=str))
          if names else []] += np.asarray(rows.column("n"))
    return LanguageModel(names, np.log(table / table.sum(0)).astype(np.float32))


def _proportions(likely: np.ndarray, words: np.ndarray, offsets: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mixture proportions of each text over its allowed languages, and the log likelihood they reach."""
    n = np.diff(offsets)[:, None]
    share = allowed / allowed.sum(1, keepdims=True)
    for _ in range(ROUNDS):
        parts = likely * share[words]
        mass = parts.sum(1, keepdims=True)
        share = np.add.reduceat(parts / mass, offsets[:-1]) / n
    return share, np.add.reduceat(np.log((likely * share[words]).sum(1)), offsets[:-1])


def language_mixtures(likely: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Proportions of the selected languages for texts of ``counts`` (at least one) words each.

    ``likely`` holds each word's likelihood by language, relative to its best one.
    """
    share, reached, allowed = np.zeros((len(counts), likely.shape[1])), np.zeros(len(counts)), np.ones((len(counts), likely.shape[1]))
    active = np.arange(len(counts))
    starts = np.concatenate([[0], np.cumsum(counts)])
    while len(active):
        lengths = counts[active]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        pick = np.repeat(starts[active] - offsets[:-1], lengths) + np.arange(offsets[-1])
        new, value = _proportions(likely[pick], np.repeat(np.arange(len(active)), lengths), offsets, allowed[active])
        value = value - 0.5 * np.log(lengths + 1) * allowed[active].sum(1)
        first = share[active].sum(1) == 0
        better = first | (value >= reached[active])
        active, new = active[better], new[better]
        share[active], reached[active] = new, value[better]
        more = (allowed[active] > 0).sum(1) > 1
        active, new = active[more], new[more]
        allowed[active, np.where(allowed[active] > 0, new, 2).argmin(1)] = 0
    return share


def identify_languages(documents: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``documents`` with the main language, its share of the words, and all selected languages with their shares.

    Null texts and texts without a letter get language ``und``, score 0 and no
    list; so does every text when the model knows no language.  Ties go to the
    language that sorts first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # languages x buckets, whatever the input

    def mixtures(texts: pa.Array) -> list:
        names, logs = shared.value.languages, shared.value.logs
        lettered = np.asarray(pc.match_substring_regex(texts.fill_null(""), r"\p{L}"))
        shares = []
        for data, offsets in text_chunks(_padded(texts)):
            grams, starts, ends = _trigrams(data, offsets)
            words = np.diff(np.searchsorted(starts + 1, offsets))
            share = np.zeros((len(words), len(names)))
            if len(starts) and names:
                sums = np.stack([np.concatenate([[0], np.cumsum(logs[:, k][grams], dtype=np.float64)]) for k in range(len(names))], axis=1)
                scores = sums[ends] - sums[starts]
                likely = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30))
                share[words > 0] = language_mixtures(likely, words[words > 0])
            shares.append(share)
        share = np.concatenate([np.zeros((0, len(names))), *shares])
        known = lettered & (share.sum(1) > 0) if len(texts) else lettered
        best = share.argmax(1) if names else np.zeros(len(texts), int)
        return [
            [names[b] if k else UNKNOWN for b, k in zip(best, known)],
            [float(min(1.0, share[i, b])) if k else 0.0 for i, (b, k) in enumerate(zip(best, known))],
            [[{"lang": names[j], "share": float(share[i, j])} for j in np.flatnonzero(share[i])] if k else None
             for i, k in enumerate(known)],
        ]

    return append_columns(documents, [text], mixtures,
                          "lang_pred string, score double, languages array<struct<lang string, share double>>", keep)
