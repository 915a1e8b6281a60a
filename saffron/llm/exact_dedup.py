"""Groups of byte-identical texts, and the one row of each group that stays.

Texts are gathered in Patricia tries: a branch stores only the position of the
first byte in which its texts differ, and a leaf the whole text with the
smallest id seen.  All texts of a trie are equally long, so none is the
beginning of another and every text ends in a leaf of its own.

Each task first builds tries of its own rows.  When they outgrow their memory,
the heaviest subtrees are passed on and cleared.  What comes out is one row for
each distinct text of a task, so thousands of copies are a handful of rows
before anything is shuffled.  Those rows meet by length and content hash, where
second tries find each group's owner.  The ids travel apart from the texts
and are joined to their owner at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saffron.llm.batches import bound_batches
from saffron.session import materialize

#: Bytes of text and ids that one task's tries may hold before subtrees are passed on.
HELD_BYTES = 48 << 20
LEAF_BYTES, ID_BYTES = 200, 40


class Leaf:
    """A whole text and what is known about its rows."""

    __slots__ = ("text", "rows")

    def __init__(self, text: bytes):
        self.text, self.rows = text, []


class Branch:
    """Subtrees by the byte at ``at``, the first position in which their texts differ."""

    __slots__ = ("at", "children")

    def __init__(self, at: int, children: dict[int, Leaf | Branch]):
        self.at, self.children = at, children


def first_difference(a: bytes, b: bytes) -> int:
    """The first position in which two equally long, different texts differ."""
    size = 64 if a[:64] != b[:64] else len(a)  # most texts differ early
    return min(size, len(a)) - ((int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length() + 7) // 8


class PatriciaTrie:
    """A compressed radix trie of equally long byte strings."""

    def __init__(self):
        self.root: Leaf | Branch | None = None

    def leaf(self, text: bytes) -> Leaf:
        """The leaf of ``text``, made if it is new."""
        if self.root is None:
            self.root = Leaf(text)
            return self.root
        node = self.root
        while type(node) is Branch:  # any text below an unknown byte shares all that was compared so far
            node = node.children.get(text[node.at]) or next(iter(node.children.values()))
        if node.text == text:
            return node
        at, other, new = first_difference(node.text, text), node.text, Leaf(text)
        parent, node = None, self.root
        while type(node) is Branch and node.at < at:
            parent, node = node, node.children[text[node.at]]
        if type(node) is Branch and node.at == at:
            node.children[text[at]] = new
        else:
            branch = Branch(at, {other[at]: node, text[at]: new})
            if parent is None:
                self.root = branch
            else:
                parent.children[text[parent.at]] = branch
        return new

    def leaves(self, node: Leaf | Branch | None = None) -> Iterator[Leaf]:
        stack = [node or self.root]
        while stack:
            node = stack.pop()
            if type(node) is Branch:
                stack += node.children.values()
            elif node is not None:
                yield node


def _weight(leaves: list[Leaf]) -> int:
    return sum(len(leaf.text) + LEAF_BYTES + ID_BYTES * len(leaf.rows) for leaf in leaves)


def heaviest_subtrees(tries: dict[int, PatriciaTrie], enough: int) -> Iterator[Leaf]:
    """Cut subtrees off, heaviest first, until they hold ``enough`` bytes; their leaves are returned."""
    parts = []
    for length, trie in tries.items():
        below = trie.root.children.items() if type(trie.root) is Branch else [(None, trie.root)]
        for byte, node in below:
            leaves = list(trie.leaves(node))
            parts.append((_weight(leaves), length, byte, leaves))
    parts.sort(key=lambda part: part[0], reverse=True)
    for weight, length, byte, leaves in parts:
        if enough <= 0:
            break
        enough -= weight
        trie = tries[length]
        if byte is not None:
            del trie.root.children[byte]
        if byte is None or not trie.root.children:
            del tries[length]
        yield from leaves


def _task_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct text held at a time, with the ids of its rows."""
    tries: dict[int, PatriciaTrie] = {}
    held = 0

    def rows(leaves: Iterator[Leaf]) -> Iterator[pa.RecordBatch]:
        texts, ids, size = [], [], 0
        for leaf in leaves:
            texts.append(leaf.text)
            ids.append(leaf.rows)
            size += len(leaf.text) + 8 * len(leaf.rows)
            if size > 1 << 22:
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), pa.array(ids, pa.list_(pa.int64()))], ["text", "ids"])
                texts, ids, size = [], [], 0
        if texts:
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary()), pa.array(ids, pa.list_(pa.int64()))], ["text", "ids"])

    for batch in batches:
        for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py()
            trie = tries.get(len(text))
            if trie is None:
                trie = tries[len(text)] = PatriciaTrie()
            found = trie.leaf(text).rows
            held += ID_BYTES if found else len(text) + LEAF_BYTES + ID_BYTES
            found.append(id_)
            if held > HELD_BYTES:
                yield from rows(heaviest_subtrees(tries, HELD_BYTES // 2))
                held = sum(_weight(list(t.leaves())) for t in tries.values())
    for trie in tries.values():
        yield from rows(trie.leaves())


def _owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each part's owner: the part with the smallest id of all parts with the same text, and their number of rows."""
    names = ["part", "owner", "keep_id", "group_size"]
    bucket, held, trie, out = (None, None), 0, PatriciaTrie(), []

    def close() -> None:
        for leaf in trie.leaves():
            owner = min(leaf.rows, key=lambda r: (r[1] is None, r[1] or 0, r[0]))
            size = sum(r[2] for r in leaf.rows)
            out.extend((part, owner[0], owner[1], size) for part, _, _ in leaf.rows)

    def made() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)

    for batch in batches:
        *keys, texts = batch.columns
        for length, content, part, least, size, text in zip(*[k.to_pylist() for k in keys], texts):
            if length != bucket[0] or content != bucket[1] and held > HELD_BYTES:  # equal texts are neighbours
                close()
                held, trie = 0, PatriciaTrie()
            bucket = length, content
            held += length + LEAF_BYTES
            trie.leaf(text.as_py()).rows.append((part, least, size))
        if len(out) > 10_000:
            yield made()
            out = []
    close()
    if out:
        yield made()


def exact_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """For every row its ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    A group is all rows whose texts have the same bytes; a null text counts as
    empty.  ``keep`` says whether the row with the ``smallest`` or the
    ``largest`` key stays.  Exactly one row of each group has ``kept``: rows
    without a key stay only where the whole group has none, and of rows that
    share the key one stays.  Keys are whole numbers.
    """
    bound_batches(documents.sparkSession)
    sign = {"smallest": 1, "largest": -1}[keep]
    rows = documents.select((sign * F.col(f"`{key}`").cast("bigint")).alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary").alias("text"))
    parts = materialize(rows.mapInArrow(_task_texts, "text binary, ids array<bigint>")
                        .withColumn("part", F.monotonically_increasing_id()), "distinct-texts")
    buckets = parts.select(F.octet_length("text").alias("length"), F.xxhash64("text").alias("content"), "part",
                           F.array_min("ids").alias("least"), F.size("ids").cast("bigint").alias("size"), "text")
    owners = (buckets.repartition("length", "content").sortWithinPartitions("length", "content")
              .mapInArrow(_owners, "part bigint, owner bigint, keep_id bigint, group_size bigint"))
    found = parts.select("part", "ids", F.sha2("text", 256).alias("text_sha256")).join(owners, "part")
    place = F.when(F.col("part") == F.col("owner"), F.coalesce(F.array_position("ids", F.col("keep_id")), F.lit(1)) - 1)
    return (found.withColumn("place", place).select("*", F.posexplode("ids").alias("position", "id"))
            .select((sign * F.col("id")).alias(key), (sign * F.col("keep_id")).alias("keep_id"), "group_size",
                    F.coalesce(F.col("position") == F.col("place"), F.lit(False)).alias("kept"), "text_sha256"))
