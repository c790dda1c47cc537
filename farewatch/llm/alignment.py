"""Aligning the tokens of a byte-level vocabulary with those of a SentencePiece vocabulary.

Wherever a token of both tokenizers ends at the same byte, the text can be cut.
The tokens between two such cuts belong together and form a group; the last two
tokens of a group are linked, since their byte ranges end together. Cuts are found
by divide and conquer: from the middle of an interval, bisection finds the next
common end, and both sides of it are searched in turn. Intervals without a common
end stay whole.

The counts of linked pairs over all documents are small: if two tokens end
together, the bytes of one are the end of the other's, so no corpus has more
different pairs than the two vocabularies allow.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.llm.byte_bpe import ByteBpe
from farewatch.llm.piece_bpe import SPACE, PieceBpe

# Few enough that bisection stays in a core's cache.
MAX_TOKENS_AT_ONCE = 1 << 17
# The libraries' encoders are the fastest, but take much memory for long texts and can fail on very long white space.
# Longer texts than this are encoded by this package, with the same ids.
MAX_LIBRARY_CHARS = 1 << 16
# What follows a token's id in the text of groups: another id of its side, the other side, or the next group.
SEPARATORS = ",|;"
SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<long>"


def byte_level_ranks(tokenizer_json: bytes) -> dict[bytes, int]:
    """Tokens and ids of a byte-level BPE vocabulary, which spells each byte as a visible character."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = sorted(set(range(256)).difference(shown))
    byte_of = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if set(token) <= byte_of.keys()}


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions in ``a`` of the values that are also in ``b``; both are increasing and have the same last value."""
    low, high, found = np.array([0]), np.array([len(a)]), []
    while len(low):
        middle = (low + high) >> 1
        at, open_ = middle.copy(), np.arange(len(low))
        while len(open_):  # on to the right, to the first common end of each interval
            ends = a[at[open_]]
            others = b[np.searchsorted(b, ends)]
            missed = others != ends
            open_ = open_[missed]
            at[open_] = np.searchsorted(a, others[missed])
            open_ = open_[at[open_] < high[open_]]
        hit = at < high
        found.append(at[hit])
        low, high = np.concatenate([low, at[hit] + 1]), np.concatenate([middle, high[hit]])
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(found))


class Aligner:
    """Tokenises texts with both vocabularies and groups their tokens."""

    def __init__(self, tokenizer_json: bytes, pattern: str, model: bytes):
        import tiktoken

        ranks = byte_level_ranks(tokenizer_json)
        self.coders = ByteBpe(ranks, pattern), PieceBpe(model)
        library = self.coders[1].library
        bytewise = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.library_coders = bytewise.encode_ordinary, library.encode
        pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
        spelled = [
            bytes([int(piece[1:-1], 16)]) if library.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        known = self.coders[0].tokens
        self.tokens = [known.get(i, b"") for i in range(max(known) + 1)], spelled
        self.sizes = tuple(np.array(list(map(len, tokens))) for tokens in self.tokens)
        self.width = max(map(len, self.tokens))
        self.names = [f"{i}{mark}" for mark in SEPARATORS for i in range(self.width)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of both sides, or None if there are none or either side does not spell a space and the text."""
        if not text:
            return None
        sides = " " + text, text
        if len(text) > MAX_LIBRARY_CHARS:
            found = [memoryview(coder.encode(side)).cast("I").tolist() for coder, side in zip(self.coders, sides)]
        else:
            found = [encode(side) for encode, side in zip(self.library_coders, sides)]
        whole = sides[0].encode()
        if any(b"".join(map(tokens.__getitem__, ids)) != whole for ids, tokens in zip(found, self.tokens)):
            return None
        return tuple(np.array(ids, np.int64) for ids in found)

    def align(self, encoded: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, str, np.ndarray]]:
        """Per text: its number of groups, the groups as text, and the linked pairs as ``a << 32 | b``."""
        if not encoded:
            return
        a, b = (np.concatenate(side) for side in zip(*encoded))
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        a_cuts = shared_ends(a_ends, b_ends)
        b_cuts = np.searchsorted(b_ends, a_ends[a_cuts])
        links = a[a_cuts] << 32 | b[b_cuts]
        # Both sides in one order: each group's tokens of the first side, then those of the second.
        a_marks, b_marks = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_marks[a_cuts], b_marks[b_cuts] = 1, 2
        a_sizes, b_sizes = np.diff(a_cuts, prepend=-1), np.diff(b_cuts, prepend=-1)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(b_cuts + 1 - b_sizes, a_sizes)] = a + a_marks * self.width
        order[np.arange(len(b)) + np.repeat(a_cuts + 1, b_sizes)] = b + b_marks * self.width
        ends = np.cumsum([[len(x), len(y)] for x, y in encoded], axis=0)
        groups = np.searchsorted(a_cuts, ends[:, 0])
        first_group = first_token = 0
        for last_group, last_token in zip(groups.tolist(), ends.sum(axis=1).tolist()):
            text = "".join(map(self.names.__getitem__, order[first_token:last_token].tolist()))
            yield last_group - first_group, text[:-1], links[first_group:last_group]
            first_group, first_token = last_group, last_token


@lru_cache(maxsize=1)
def _aligner(tokenizer_json: bytes, pattern: str, model: bytes) -> Aligner:
    return Aligner(tokenizer_json, pattern, model)


def align_tokens(docs: DataFrame, tokenizer_json: bytes, pattern: str, model: bytes) -> DataFrame:
    """Group the tokens that two vocabularies give each row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer_json`` is the content of a byte-level tokenizer file, whose words are
    split by ``pattern``, and ``model`` that of a SentencePiece file; the first reads the
    text after a space, which the second adds itself. Returns ``doc_id``, the numbers of
    tokens ``n_a`` and ``n_b``, ``n_groups``, ``groups`` (ids as ``a1,a2|b1;a3|b2``) and
    ``links``, the pair of tokens that end each group together as ``a << 32 | b``. Null and
    empty texts, and texts that either vocabulary does not spell exactly, have no tokens;
    repeated rows are aligned each; other columns are ignored. Nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_json, pattern, model)
        empty = (0, "", np.array([], np.int64))

        def out(rows: list[tuple[int | None, tuple | None]]) -> pa.RecordBatch:
            found = aligner.align([encoded for _, encoded in rows if encoded])
            aligned = [next(found) if encoded else empty for _, encoded in rows]
            links = pa.ListArray.from_arrays(
                np.cumsum([0, *(len(x[2]) for x in aligned)], dtype=np.int32), np.concatenate([x[2] for x in aligned])
            )
            columns = [pa.array([doc for doc, _ in rows], pa.int64())]
            columns += [pa.array([len(e[side]) if e else 0 for _, e in rows], pa.int64()) for side in (0, 1)]
            columns += [pa.array([x[0] for x in aligned], pa.int64()), pa.array([x[1] for x in aligned], pa.string()), links]
            return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in SCHEMA.split(", ")])

        for batch in batches:
            rows, tokens = [], 0
            for doc, text in zip(batch.column(0), batch.column(1)):
                encoded = aligner.encode(text.as_py() or "")
                rows.append((doc.as_py(), encoded))
                tokens += sum(map(len, encoded or ()))
                if tokens > MAX_TOKENS_AT_ONCE:
                    yield out(rows)
                    rows, tokens = [], 0
            if rows:
                yield out(rows)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, SCHEMA)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Add to each row of ``aligned`` how common its links are: ``n_links``, ``n_best`` and ``count_sum``.

    A pair's count tells how many links of all rows hold it. ``n_best`` counts the links whose
    pair is the most frequent one of its second token (ties included), and ``count_sum`` adds
    the counts of all links. ``links`` is read twice, so store ``aligned`` before. Only one row
    for each different pair goes through the driver, and the vocabularies bound those.
    """
    counted = aligned.select(F.explode("links").alias("link")).groupBy("link").count().toArrow().sort_by("link")
    pairs, counts = (counted.column(name).to_numpy() for name in ("link", "count"))
    second = pairs & 0xFFFFFFFF
    highest = np.zeros(second.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, second, counts)
    table = aligned.sparkSession.sparkContext.broadcast((pairs, counts, counts == highest[second]))
    added = ["n_links", "n_best", "count_sum"]
    kept = [name for name in aligned.columns if name not in (*added, "links")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = table.value
        for batch in batches:
            links = batch.column(len(kept))
            at = np.searchsorted(pairs, links.flatten().to_numpy())
            ends = np.cumsum([0, *links.value_lengths().to_pylist()])
            sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[ends]) for x in (np.ones(len(at), np.int64), best[at], counts[at])]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *map(pa.array, sums)], [*kept, *added])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(*kept).schema), *(f"{n} long" for n in added)])
    return aligned.select(*kept, "links").mapInArrow(run, schema)
