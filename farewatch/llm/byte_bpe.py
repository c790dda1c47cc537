"""Byte-level BPE in linear time, equal to merging the lowest-ranked pair again and again.

A sequence of tokens is the BPE encoding of its bytes exactly if every two
neighbours are the encoding of theirs. So a word is encoded from left to right
with the longest token at each position, and wherever two neighbours are not
compatible, the search goes back to the next shorter token. Bytes are mapped to
Latin-1 characters for the Aho-Corasick automaton that finds all tokens in a word.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

# Remembered words may have so many characters together.
MAX_MEMO = 1 << 23
ROWS_AT_ONCE = 500


def read_ranks(tiktoken_file: bytes) -> dict[bytes, int]:
    """Token ranks of a file with a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, tiktoken_file.splitlines())}


class ByteBpe:
    """Encodes words (matches of a split pattern) and decodes ids, with bounded memories."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        import ahocorasick
        import regex

        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = [len(self.tokens.get(rank, b"")) for rank in range(max(self.tokens) + 1)]
        self.packed = [rank.to_bytes(4, "little") for rank in range(len(self.lengths))]
        self.find_words = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self.automaton.make_automaton()
        self.halves = lru_cache(1 << 17)(self._halves)
        self.compatible = lru_cache(1 << 20)(self._compatible)
        self.shorter = lru_cache(1 << 17)(self._shorter)
        self.memo: dict[str, bytes] = {}
        self.memo_chars = 0

    def _halves(self, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        parts = [self.ranks[bytes([b])] for b in self.tokens[rank]]
        while len(parts) > 2:
            merges = [self.ranks.get(self.tokens[a] + self.tokens[b], rank) for a, b in zip(parts, parts[1:])]
            best = min(merges)
            at = merges.index(best)
            parts[at : at + 2] = [best]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge across their border comes before the last merges that make both tokens.

        Undo the later of the two tokens' merges step by step, keeping the parts
        at the border, and ask each time whether those would have merged first.
        """
        before = len(self.tokens) + 1
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < before:
                return False
            parts_left, parts_right = self.halves(left), self.halves(right)
            if parts_left is None and parts_right is None:
                return True
            # At equal times the left merge comes first, so the right one is undone first.
            if parts_right is None or (parts_left is not None and left > right):
                before, left = left, parts_left[1]
            else:
                before, right = right + 1, parts_right[0]

    def _shorter(self, rank: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        token = self.tokens[rank]
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def encode_word(self, word: str) -> list[int]:
        raw = word.encode()
        if (whole := self.ranks.get(raw)) is not None:
            return [whole]
        size, lengths, compatible = len(raw), self.lengths, self.compatible
        longest = [0] * size
        for end, (before, rank) in self.automaton.iter(raw.decode("latin-1")):
            longest[end - before] = rank  # matches come by their end, so the longest is the last
        dead = bytearray(size + 1)
        found: list[int] = []
        at, last, token = 0, -1, longest[0]
        while at < size:
            end = at + lengths[token]
            if not dead[end] and (last < 0 or compatible(last, token)):
                found.append(token)
                at, last = end, token
                if at < size:
                    token = longest[at]
            elif (prefix := self.shorter(token)) is not None:
                token = prefix
            else:
                dead[at] = 1
                token = found.pop()
                at -= lengths[token]
                last = found[-1] if found else -1
        return found

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        memo, packed, words = self.memo, self.packed, self.find_words(text)
        if self.memo_chars > MAX_MEMO:
            memo.clear()
            self.memo_chars = 0
        for word in set(words).difference(memo):
            memo[word] = b"".join(map(packed.__getitem__, self.encode_word(word)))
            self.memo_chars += len(word)
        return b"".join(map(memo.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def _coder(tiktoken_file: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(read_ranks(tiktoken_file), pattern)


def encode_and_decode(docs: DataFrame, tiktoken_file: bytes, pattern: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every row of ``docs`` (``doc_id``, ``text``).

    ``tiktoken_file`` is the content of a rank file and ``pattern`` splits texts
    into words; no special tokens are recognised. ``ids`` are little-endian unsigned
    32-bit integers, and ``decoded`` holds the bytes that the ids stand for. Null and
    empty texts have no ids; repeated rows are encoded each; other columns are
    ignored. Rows are independent: nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(tiktoken_file, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = [coder.encode(text.as_py() or "") for text in part.column(1)]
                columns = [part.column(0), pa.array(ids, pa.binary()), pa.array(map(coder.decode, ids), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids binary, decoded binary")
