"""The parts of byte-pair vocabularies that several operators use."""

from __future__ import annotations

import json


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the rest take the characters
    from code point 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {b: chr(b if b in plain else next(spare)) for b in range(256)}


def read_vocabulary_file(path: str) -> str:
    """The JSON text of a tokenizer file; a few MB, read once where the job starts and sent to its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def special_tokens(tokenizer_json: str) -> dict[str, int]:
    """Strings that stand for one fixed token wherever a text holds them."""
    return {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
