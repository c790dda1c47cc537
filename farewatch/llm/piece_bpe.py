"""SentencePiece BPE by backtracking, equal to merging the best-scored pair again and again.

A sequence of pieces is the encoding of its characters exactly if every two
neighbours come out again when their characters are merged anew. So text is
encoded from left to right with the longest piece at each position, found by an
Aho-Corasick automaton. Where two neighbours do not fit together, the search goes
back to the next shorter piece, and a bit field keeps the positions from which the
text cannot be completed, so that none is tried twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
# No merge crosses the end of a Latin word or a line break, if no piece has such a letter before another sign, or a
# line break among others.
LATIN = "a-zA-Z\u00c0-\u024f"
CHUNK = f"\n|{SPACE}*[^{LATIN}{SPACE}\n]*[{LATIN}]+|{SPACE}*[^{LATIN}{SPACE}\n]+|{SPACE}+"
CROSSING = re.compile(f"[{LATIN}][^{LATIN}]|[^{SPACE}]{SPACE}|.\n|\n.", re.DOTALL)
# Remembered chunks may have so many characters together, and a batch of results so many tokens.
MAX_MEMO = 1 << 23
MAX_TOKENS_AT_ONCE = 1 << 21
TEXTS_AT_ONCE = 64
ID_BYTES = 4


class PackedIds(dict):
    """The ids of pieces in four bytes each; characters that are no piece have those of their bytes."""

    def __init__(self, ids: dict[str, int], byte_ids: list[int]):
        super().__init__((piece, i.to_bytes(ID_BYTES, "little")) for piece, i in ids.items())
        self.byte_ids = byte_ids

    def __missing__(self, char: str) -> bytes:
        return b"".join(self.byte_ids[byte].to_bytes(ID_BYTES, "little") for byte in char.encode())


class PieceBpe:
    """Encodes texts with a SentencePiece BPE model that falls back to bytes, with bounded memories."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        byte_ids = [i for i in ids if library.is_byte(i)]
        if len(byte_ids) != 256 or any(map(library.is_unused, ids)):
            raise ValueError("the model must have a piece for every byte and no unused pieces")
        plain = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.scores = {library.id_to_piece(i): library.get_score(i) for i in plain}
        self.packed = PackedIds({library.id_to_piece(i): i for i in plain}, byte_ids)
        self.automaton = ahocorasick.Automaton()
        for piece in self.scores:
            self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.automaton.make_automaton()
        self.find_chunks = re.compile("(?s).+" if any(map(CROSSING.search, self.scores)) else CHUNK).findall
        self.fits = lru_cache(1 << 20)(self._fits)
        self.shorter = lru_cache(1 << 17)(self._shorter)
        self.memo: dict[str, bytes] = {}
        self.memo_chars = 0

    def merge(self, text: str) -> list[str]:
        """Merge neighbours with the best score, the leftmost of equals first, as long as any pair is a piece."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, left: str, right: str) -> bool:
        return self.merge(left + right) == ([left, right] if left else [right])

    def _shorter(self, piece: str) -> str | None:
        """The longest proper prefix that is a piece, or else the first character; None for a single character."""
        prefixes = (piece[:n] for n in range(len(piece) - 1, 0, -1))
        return next((p for p in prefixes if p in self.scores or len(p) == 1), None)

    def split(self, text: str) -> list[str]:
        """The pieces of a text, and single characters that are no piece."""
        size, fits = len(text), self.fits
        longest = list(text)
        for end, (before, piece) in self.automaton.iter(text):
            longest[end - before] = piece  # matches come by their end, so the longest is the last
        failed = bytearray((size >> 3) + 1)
        found: list[str] = []
        at, last, piece = 0, "", longest[0]
        while at < size:
            end = at + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and fits(last, piece):
                found.append(piece)
                at, last = end, piece
                if at < size:
                    piece = longest[at]
            elif (prefix := self.shorter(piece)) is not None:
                piece = prefix
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = found.pop()
                at -= len(piece)
                last = found[-1] if found else ""
        return found

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        memo, packed, chunks = self.memo, self.packed, self.find_chunks(self.library.normalize(text))
        if self.memo_chars > MAX_MEMO:
            memo.clear()
            self.memo_chars = 0
        for chunk in set(chunks).difference(memo):
            memo[chunk] = b"".join(map(packed.__getitem__, self.split(chunk)))
            self.memo_chars += len(chunk)
        return b"".join(map(memo.__getitem__, chunks))


@lru_cache(maxsize=2)
def piece_coder(model: bytes) -> PieceBpe:
    return PieceBpe(model)


def encode_and_decode(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``decoded`` of every row of ``docs`` (``doc_id``, ``text``).

    ``model`` is the content of a SentencePiece model file. No begin or end ids are
    added, and names of control pieces in a text are ordinary text. ``decoded`` is
    the text that the ids stand for. Null and empty texts have no ids and decode to
    an empty text; repeated rows are encoded each; other columns are ignored. Rows
    are independent: nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model)

        def out(keys: list[pa.Array], found: list[np.ndarray]) -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate(found).astype(np.int32))
            decoded = [coder.library.decode(one.tolist()) if len(one) else "" for one in found]
            return pa.RecordBatch.from_arrays([pa.concat_arrays(keys), ids, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

        for batch in batches:
            keys, found, tokens = [], [], 0
            for row in range(batch.num_rows):
                keys.append(batch.column(0).slice(row, 1))
                found.append(np.frombuffer(coder.encode(batch.column(1)[row].as_py() or ""), "<u4"))
                tokens += len(found[-1])
                if tokens > MAX_TOKENS_AT_ONCE:
                    yield out(keys, found)
                    keys, found, tokens = [], [], 0
            if keys:
                yield out(keys, found)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids array<int>, decoded string")
