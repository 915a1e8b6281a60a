"""Removing passages that an earlier document already has.

Every run of several consecutive sentences is hashed, from 25 words on by
default; a text with fewer words is one run.  A run that occurs more
than once stays where it occurs first (by key, then place); sentences that any
later occurrence covers are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saffron.llm.batches import append_columns, text_buffers, text_chunks
from saffron.llm.bitmaps import key_bitmap, may_hold
from saffron.llm.words import range_hashes, row_of, word_hashes, word_spans
from saffron.session import materialize

RUN_WORDS = 25
CLAUSE_WORDS = 8
_ENDS = np.isin(np.arange(256), list(b".!?"))


def _clause_ends(hashes: np.ndarray, last: np.ndarray, run_words: int) -> np.ndarray:
    """Words that end a clause inside sentences of ``run_words`` words or more; ``last`` holds the word after each sentence.

    A quarter of all words, chosen by their hash, end one, so equal passages are
    cut alike wherever they lie.  Without such a word it ends after ``CLAUSE_WORDS``.
    """
    lengths = np.diff(last, prepend=0)
    long = np.repeat(lengths >= run_words, lengths)
    chosen = long & (hashes % np.uint64(4) == 0)
    number, begins = np.arange(len(hashes)), np.zeros(len(hashes), np.int64)
    begins[1:][chosen[:-1]] = number[1:][chosen[:-1]]
    begins[last[:-1]] = last[:-1]
    return chosen | (long & ((number - np.maximum.accumulate(begins)) % CLAUSE_WORDS == CLAUSE_WORDS - 1))


def sentence_runs(data: np.ndarray, offsets: np.ndarray, run_words: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte, last byte and hash of the runs that start or end at each sentence, in row order.

    A sentence ends after a word that ends in ``.``, ``!`` or ``?``, at a line
    end and at the text's end.  Long ones are cut into clauses, which count as
    sentences, so that a passage inside one is found too.  A run takes two
    sentences or more, until it has ``run_words`` words; where the text's border
    comes before that, there is none.  A text of two sentences or more that has
    fewer words in all is one run.  Runs in both directions cover a repeated
    passage up to its first and its last sentence.
    """
    hashes, first_words = word_hashes(data, offsets)
    starts, ends = word_spans(data, offsets)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    row = row_of(first_words)
    closes = _ENDS[data[ends - 1]]
    closes[:-1] |= (lines[starts[1:]] > lines[ends[:-1]]) | (row[1:] != row[:-1])
    closes[-1] = True
    closes |= _clause_ends(hashes, np.flatnonzero(closes) + 1, run_words)
    last = np.flatnonzero(closes) + 1  # the word after each sentence
    first = np.concatenate([[0], last[:-1]])
    number = np.arange(len(first))
    until = np.maximum(np.searchsorted(last, first + run_words), number + 1)
    since = np.minimum(np.searchsorted(first, last - run_words, "right") - 1, number - 1)
    back = since >= 0
    back[back] = until[since[back]] != number[back]  # else the run that starts there is the same
    begin, end = np.concatenate([number, since[back]]), np.concatenate([until, number[back]])
    inside = end < len(last)
    inside[inside] = row[first[end[inside]]] == row[first[begin[inside]]]
    # sentences that start and end a short text
    opens = np.flatnonzero(np.diff(row[first], prepend=-1))
    ends_text = np.append(opens[1:], len(first)) - 1
    short = (last[ends_text] - first[opens] < run_words) & (ends_text > opens)
    begin, end = np.concatenate([begin[inside], opens[short]]), np.concatenate([end[inside], ends_text[short]])
    order = np.argsort(begin, kind="stable")
    first, final = first[begin[order]], last[end[order]]
    return row[first], starts[first], ends[final - 1], range_hashes(hashes, first, final)


def _runs(documents: DataFrame, key: str, text: str, run_words: int, wanted=None) -> DataFrame:
    """``(key, run, start, end)`` for every run, or for those whose hash is ``wanted``; places are bytes."""
    def runs(texts: pa.Array) -> list:
        out, before = [[], [], [], []], 0
        for data, offsets in text_chunks(texts):
            row, start, end, run = sentence_runs(data, offsets, run_words)
            some = slice(None) if wanted is None else wanted(run)
            row, start, end, run = row[some], start[some], end[some], run[some]
            for column, value in zip(out, (row + before, run.view(np.int64), start - offsets[row], end - offsets[row])):
                column.append(value)
            before += len(offsets) - 1
        row, *values = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in out]
        entries = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], ["run", "start", "end"])
        return [pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32), entries)]

    return (append_columns(documents, [text], runs, "runs array<struct<run bigint, start bigint, end bigint>>", [key])
            .select(key, F.inline("runs")))


def repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", run_words: int = RUN_WORDS) -> DataFrame:
    """``(key, passages)``: the byte ranges that repeat an earlier passage, for documents that have any.

    Passages count from two sentences and ``run_words`` words on.  A shorter
    text of two sentences or more counts where another text has just its words.
    Overlapping ranges are merged.  Documents with a null key or text have
    none.  Rows that share a key count as one document.
    """
    documents = documents.filter(F.col(key).isNotNull() & F.col(text).isNotNull())
    place = F.struct(key, "start")
    firsts = materialize(_runs(documents, key, text, run_words).groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("times"))
                         .filter("times > 1").select("run", "first"), "repeated-runs")
    bitmap = documents.sparkSession.sparkContext.broadcast(key_bitmap(firsts, "run"))
    later = (_runs(documents, key, text, run_words, lambda run: may_hold(bitmap.value, run)).join(firsts, "run").filter(place != F.col("first"))
             .groupBy(key).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("ranges")))
    merge = lambda done, x: F.when((F.size(done) > 0) & (F.element_at(done, -1).end >= x.start), F.concat(
        F.slice(done, 1, F.size(done) - 1), F.array(F.struct(F.element_at(done, -1).start.alias("start"), F.greatest(F.element_at(done, -1).end, x.end).alias("end"))))
    ).otherwise(F.concat(done, F.array(x)))
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return later.select(key, F.aggregate("ranges", empty, merge).alias("passages"))


def without_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", run_words: int = RUN_WORDS) -> DataFrame:
    """``documents`` with repeated passages cut from their texts; all rows and columns stay."""
    def cut(texts: pa.Array, passages: pa.Array) -> list:
        data, offsets = text_buffers(texts)
        whole, out = data.tobytes(), []
        for i, ranges in enumerate(passages.to_pylist()):
            kept, at = [], int(offsets[i])
            for r in ranges or []:
                kept.append(whole[at : offsets[i] + r["start"]])
                at = int(offsets[i] + r["end"])
            out.append(b"".join([*kept, whole[at : offsets[i + 1]]]).decode() if texts[i].is_valid else None)
        return [out]

    found = repeated_passages(documents, key, text, run_words).withColumnRenamed("passages", "__passages")
    joined = documents.join(found, key, "left").select(*documents.columns, "__passages")
    return append_columns(joined, [text, "__passages"], cut, "__text string", documents.columns).withColumn(text, F.col("__text")).drop("__text")
