"""Byte-pair encoding and decoding of whole texts with a word-end vocabulary.

A word is encoded by backtracking instead of merging.  An Aho-Corasick
automaton lists the tokens that start at each position.  The longest one is
taken if the vocabulary would keep it beside the token before it; otherwise a
shorter one is tried, and a position without a fitting token gives its
predecessor back.  Whether two tokens can stand side by side is looked up in a
table that is filled by merging each pair once.  A position is left at most
once, so a word takes linear time, and the result is exactly that of merging.

Decoding copies each token's bytes from one buffer by an offset table.
"""

from __future__ import annotations

import functools
import json
import unicodedata

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from saffron.llm.batches import append_columns
from saffron.llm.byte_pairs import byte_letters, read_vocabulary_file, special_tokens

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
SUFFIX, END = "</w>", "\n"  # a word's end in the vocabulary file, and as one character here
REMEMBERED = 400_000


class BacktrackingEncoder:
    """Words to token ids for one vocabulary."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        clean = lambda token: token.removesuffix(SUFFIX) + END if token.endswith(SUFFIX) and token != SUFFIX else token
        self.ranks = {(clean(a), clean(b)): rank for rank, (a, b) in enumerate(
            m if isinstance(m, list) else m.split(" ") for m in model["merges"])}
        self.strings = {i: clean(token) for token, i in model["vocab"].items()}
        self.automaton = ahocorasick.Automaton()
        made = {a + b for a, b in self.ranks}
        for i, token in self.strings.items():
            if token in made or len(token.removesuffix(END)) == 1:
                self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()
        self.letters = str.maketrans(byte_letters())
        self.fits: dict[tuple[int, int], bool] = {}

    def merge(self, units: list[str]) -> list[str]:
        """Plain merging: always the leftmost pair of lowest rank."""
        while len(units) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(units, units[1:])))
            if rank == len(self.ranks):
                break
            units[i : i + 2] = [units[i] + units[i + 1]]
        return units

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' text gives these two tokens."""
        known = self.fits.get((left, right))
        if known is None:
            a, b = self.strings[left], self.strings[right]
            units = [*a, *b.removesuffix(END)]
            if b.endswith(END):
                units[-1] += END
            if len(self.fits) > REMEMBERED:
                self.fits.clear()
            known = self.fits[left, right] = self.merge(units) == [a, b]
        return known

    def encode(self, word: str) -> list[int]:
        text = word.encode().decode("latin-1").translate(self.letters) + END
        starting: list[list[tuple[int, int]]] = [[] for _ in text]
        for end, token in self.automaton.iter(text):
            starting[end + 1 - token[1]].append(token)  # shorter tokens end, and so come, first
        chain: list[tuple[int, int]] = []
        position = 0
        while position < len(text):
            options = starting[position]
            while options:
                token = options.pop()
                if not chain or self.compatible(chain[-1][0], token[0]):
                    chain.append(token)
                    position += token[1]
                    break
            else:
                position -= chain.pop()[1]
        return [token for token, _ in chain]


class TextCodec:
    """Whole texts to packed ids and back; remembers the ids of words."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json = tokenizer_json
        self.special = special_tokens(tokenizer_json)
        longest_first = sorted(self.special, key=len, reverse=True)
        self.split = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})").split if self.special else lambda t: [t]
        self.words: dict[str, bytes] = {}
        pieces = {i: token for token, i in json.loads(tokenizer_json)["model"]["vocab"].items()} | {i: t for t, i in self.special.items()}
        table = [(pieces.get(i, "") + " ").encode() for i in range(max(pieces) + 1)]
        self.buffer = np.frombuffer(b"".join(table), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in table])])

    @functools.cached_property
    def encoder(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(self.tokenizer_json)  # decoding needs none

    def _word(self, word: str) -> bytes:
        if len(self.words) > REMEMBERED:
            self.words.clear()
        ids = self.words[word] = np.array(self.encoder.encode(word), "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        out = []
        for part in self.split(text):
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
                continue
            known = self.words
            # one capital sigma at a time, as the vocabulary was made: Python would turn a final one into another letter
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            out += [known.get(word) or self._word(word) for word in WORDS.findall(plain)]
        return b"".join(out)

    def decode(self, packed: bytes) -> bytes:
        ids = np.frombuffer(packed, "<u4").astype(np.int64)
        if not len(ids):
            return b""
        starts, lengths = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(lengths)
        return self.buffer[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])][:-1].tobytes()


@functools.lru_cache(maxsize=2)
def _codec(tokenizer_json: str) -> TextCodec:
    return TextCodec(tokenizer_json)


def encode_texts(documents: DataFrame, tokenizer_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``token_ids``: each whole text's ids, packed as little-endian 32-bit integers.

    No begin or end tokens are added; special strings inside a text give their
    own id.  Null and empty texts give no ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary_file(tokenizer_path))

    def encode(texts: pa.Array) -> list:
        codec = _codec(shared.value)
        return [[codec.encode(t.as_py() or "") for t in texts]]

    return append_columns(documents, [text], encode, "token_ids binary", keep)


def encode_and_decode(documents: DataFrame, tokenizer_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``encode_texts`` with ``decoded`` beside the ids, from one pass, so each task holds the vocabulary once."""
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary_file(tokenizer_path))

    def both(texts: pa.Array) -> list:
        codec = _codec(shared.value)
        packed = [codec.encode(t.as_py() or "") for t in texts]
        return [packed, pa.array(map(codec.decode, packed), pa.binary()).cast(pa.string())]

    return append_columns(documents, [text], both, "token_ids binary, decoded string", keep)


def decode_ids(encoded: DataFrame, tokenizer_path: str, keep: list[str] | None = None, name: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its ``token_ids`` stand for: the tokens' strings, separated by spaces."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary_file(tokenizer_path))

    def decode(packed: pa.Array) -> list:
        codec = _codec(shared.value)
        return [pa.array([codec.decode(p.as_py() or b"") for p in packed], pa.binary()).cast(pa.string())]

    return append_columns(encoded, ["token_ids"], decode, f"{name} string", keep)
