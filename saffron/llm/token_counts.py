"""Token counts under a byte-level BPE vocabulary without encoding whole texts.

Most pre-tokens of ordinary text are vocabulary strings that encode alone as
one token.  Which ones do is proven once, before the job, by encoding each
vocabulary string.  A text's pre-tokens in that set count one each; only the
others are merged, each distinct one once per worker.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from saffron.llm.batches import append_columns, text_buffers
from saffron.llm.byte_pairs import byte_letters, read_vocabulary_file, special_tokens

#: How the vocabulary's tokenizer cuts text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED = 400_000


def _load(tokenizer_json: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json)


def single_token_strings(tokenizer_json: str) -> frozenset[str]:
    """Vocabulary strings that are one pre-token and encode alone as one token."""
    tokenizer = _load(tokenizer_json)
    to_byte = {letter: byte for byte, letter in byte_letters().items()}
    strings = []
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        try:
            text = bytes(to_byte[c] for c in entry).decode()
        except UnicodeDecodeError:
            continue
        if PIECES.fullmatch(text):
            strings.append(text)
    return frozenset(s for s, e in zip(strings, tokenizer.encode_batch(strings, add_special_tokens=False)) if len(e.ids) == 1)


class PieceCounter:
    """Counts tokens of texts; remembers the length of pre-tokens that needed merging."""

    def __init__(self, tokenizer_json: str, single: frozenset[str]):
        self.tokenizer, self.single = _load(tokenizer_json), single
        self.lengths = dict.fromkeys(single, 1)
        special = sorted(special_tokens(tokenizer_json), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def _learn(self, pieces: Iterable[str]) -> None:
        if len(self.lengths) > len(self.single) + REMEMBERED:
            self.lengths = dict.fromkeys(self.single, 1)
        pieces = list(pieces)
        encoded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        self.lengths.update(zip(pieces, map(len, encoded)))

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            pieces = PIECES.findall(part)
            try:
                total += sum(map(self.lengths.__getitem__, pieces))
            except KeyError:
                distinct = set(pieces)
                self._learn(distinct.difference(self.lengths))
                if not distinct <= self.lengths.keys():  # the memory was cleared
                    self._learn(distinct.difference(self.lengths))
                total += sum(map(self.lengths.__getitem__, pieces))
        return total


@functools.lru_cache(maxsize=2)
def _counter(tokenizer_json: str, single: frozenset[str]) -> PieceCounter:
    return PieceCounter(tokenizer_json, single)


def count_tokens(documents: DataFrame, tokenizer_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text.

    Equal to encoding without begin and end tokens; special strings inside a
    text count as one token.  Null texts count as empty: 0 and 0.
    """
    tokenizer_json = read_vocabulary_file(tokenizer_path)
    shared = documents.sparkSession.sparkContext.broadcast((tokenizer_json, single_token_strings(tokenizer_json)))

    def counts(texts: pa.Array) -> list:
        counter = _counter(*shared.value)
        return [np.diff(text_buffers(texts)[1]), [counter.count(t.as_py() or "") for t in texts]]

    return append_columns(documents, [text], counts, "n_bytes bigint, n_tokens bigint", keep)
