"""Packing tokenised documents into training sequences of one fixed length.

Each task packs the documents it reads, so nothing is shuffled. It gathers a
bounded buffer of pieces and places them best-fit decreasing: the longest first,
each into the open sequence with the least room that still holds it, found in a
segment tree over the remaining room. Documents longer than a sequence are first
cut into full sequences. What the buffer leaves in poorly filled sequences is
joined and cut anew to fill sequences to the brim; the last remainder of a task is
cut to lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
BUFFER_TOKENS = 1 << 22
TEXTS_AT_ONCE = 64
# Remembered chunks may have so many characters together.
MAX_MEMO = 1 << 23
ID_BYTES = 4
COMBINING = re.compile("[\u0300-\u036f]")
# Between a Latin or Cyrillic letter and a full stop or comma that ends a chunk, where two tokens meet in any case. Letters
# that normalisation turns into a letter and a mark are left out (as U+0130): their mark and the full stop are one word.
BEFORE_STOP = re.compile("(?<=[a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f\u0400-\u0481])(?=[.,] )")


class ChunkIds(dict):
    """Token ids of white-space-free chunks as little-endian 32-bit integers.

    The tokenizer drops white space, lower-cases, and marks the last token of each
    word, so the ids of a text are those of its chunks in turn. Each chunk is
    encoded once while it is remembered.
    """

    def __init__(self, tokenizer_json: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.chars = 0
        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _learn(self, chunks: list[str]) -> None:
        words = [c for c in chunks if c.isalpha()]
        if words:  # one call for all: each word ends at a marked token
            ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
            ends = (np.flatnonzero(self.ends_word[ids]) + 1) * ID_BYTES
            if len(ends) == len(words):
                raw, ends = ids.tobytes(), ends.tolist()
                self.update(zip(words, map(raw.__getitem__, map(slice, [0, *ends], ends))))
        rest = [c for c in chunks if c not in self]
        for chunk, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self[chunk] = np.array(found.ids, "<u4").tobytes()

    def encode_all(self, texts: list[str]) -> list[bytes]:
        split = []
        for text in texts:
            if not COMBINING.search(text):  # else a lower-case letter may join a mark that its capital does not
                text = text.encode().lower().decode()
            split.append(BEFORE_STOP.sub(" ", text.replace("\n", " ")).split(" "))
        if self.chars > MAX_MEMO:
            self.clear()
            self.chars = 0
        if new := list({c for chunks in split for c in chunks if c not in self}):
            self.chars += sum(map(len, new))
            self._learn(new)
        return [b"".join(map(self.__getitem__, chunks)) for chunks in split]


@lru_cache(maxsize=2)
def _chunk_ids(tokenizer_json: bytes) -> ChunkIds:
    return ChunkIds(tokenizer_json)


class RoomTree:
    """A segment tree over 0 .. ``size`` tokens of room that tells the tightest open sequence."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def push(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def pop(self, need: int) -> tuple[int, int] | None:
        """``(room, sequence)`` with the least room of ``need`` or more."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: everything above it is to the left
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last leaf of this level
                return None
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        self._change(node - self.leaves, -1)
        return node - self.leaves, self.open[node - self.leaves].pop()


# A piece of a document: document id, its first token, its ids, the document's tokens. Cutting copies no ids.
Piece = tuple[int, int, memoryview, int]


def _length(piece: Piece) -> int:
    return len(piece[2]) // ID_BYTES


def _cut(piece: Piece, at: int) -> tuple[Piece, Piece]:
    doc, start, ids, total = piece
    return (doc, start, ids[: at * ID_BYTES], total), (doc, start + at, ids[at * ID_BYTES :], total)


def best_fit(pieces: list[Piece], size: int) -> list[list[Piece]]:
    """Sequences of at most ``size`` tokens that hold the pieces, none of which is longer."""
    sequences: list[list[Piece]] = []
    tree = RoomTree(size)
    for piece in sorted(pieces, key=_length, reverse=True):
        need = _length(piece)
        if found := tree.pop(need):
            room, number = found
            sequences[number].append(piece)
        else:
            room, number = size, len(sequences)
            sequences.append([piece])
        if room > need:
            tree.push(room - need, number)
    return sequences


def fill(pieces: list[Piece], sizes: Iterator[int]) -> Iterator[list[Piece]]:
    """Sequences of exactly the given sizes, cut from the joined pieces; the last may be shorter."""
    size, sequence, room = 0, [], 0
    for piece in pieces:
        while _length(piece):
            if not room:
                if sequence:
                    yield sequence
                size = room = next(sizes)
                sequence = []
            head, piece = _cut(piece, min(room, _length(piece)))
            sequence.append(head)
            room -= _length(head)
    if sequence:
        yield sequence


class TaskPacker:
    """Packs the pieces of one task in bounded memory."""

    def __init__(self, size: int, max_padding: int):
        self.size, self.max_padding = size, max_padding
        self.buffer: list[Piece] = []
        self.tokens = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while _length(piece) >= self.size:
            full, piece = _cut(piece, self.size)
            yield [full]
        if _length(piece):
            self.buffer.append(piece)
            self.tokens += _length(piece)
        if self.tokens >= BUFFER_TOKENS:
            yield from self.flush()

    def flush(self, last: bool = False) -> Iterator[list[Piece]]:
        loose: list[Piece] = []
        for sequence in best_fit(self.buffer, self.size):
            if self.size - sum(map(_length, sequence)) <= self.max_padding:
                yield sequence
            else:
                loose += sequence
        rest: list[Piece] = []
        for sequence in fill(loose, iter(lambda: self.size, None)):
            if sum(map(_length, sequence)) == self.size:
                yield sequence
            else:
                rest = sequence
        self.buffer, self.tokens = rest, sum(map(_length, rest))
        if last:
            powers = [1 << k for k in range(self.tokens.bit_length()) if self.tokens >> k & 1]
            yield from fill(rest, reversed(powers))


def pack(docs: DataFrame, tokenizer_json: bytes, end_id: int = 2, size: int = 4096, max_padding: int = 32) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``size`` tokens.

    ``tokenizer_json`` is the content of a tokenizer file whose tokens never span
    white space. ``end_id`` follows each document; strings of special tokens in a
    text are ordinary text. Returns one row per piece: ``doc_id``, ``start`` (tokens
    of its document before it), ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset`` in the sequence.
    Sequences have at most ``max_padding`` tokens to pad, or a length that is a
    power of two. Null and empty texts give the end id alone; repeated rows are
    packed again each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, packer = _chunk_ids(tokenizer_json), TaskPacker(size, max_padding)
        end = np.array([end_id], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        held = 0

        def place(sequence: list[Piece]) -> None:
            nonlocal number, held
            offset = 0
            for piece in sequence:
                doc, start, ids, total = piece
                rows.append((doc, start, bytes(ids), total, number, offset))
                offset += _length(piece)
            number += 1
            held += offset

        def out() -> pa.RecordBatch:
            nonlocal rows, held
            columns, rows, held = list(zip(*rows)), [], 0
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            names = [field.split()[0] for field in SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                doc_ids, texts = (c.to_pylist() for c in batch.slice(at, TEXTS_AT_ONCE).columns)
                for doc, encoded in zip(doc_ids, coder.encode_all([t or "" for t in texts])):
                    encoded += end
                    for sequence in packer.add((doc, 0, memoryview(encoded), len(encoded) // ID_BYTES)):
                        place(sequence)
                    if held >= BUFFER_TOKENS:
                        yield out()
        for sequence in packer.flush(last=True):
            place(sequence)
        if rows:
            yield out()

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)
