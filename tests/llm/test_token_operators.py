"""SentencePiece encoding and token alignment against the libraries, on small rows made for the tests."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from farewatch.llm import alignment, jobs, piece_bpe

PARTS = [
    "a", "e", "in", "the", " ", "  ", " ", "\n", "\t", "é", "İ", "ß", "漢", "字", "▁", "🙂", "́", "0", "12", ".", "...",
    "=", "<|endoftext|>", "<s>", "</s>", "<0x41>", "ｱ", "\r", "\x00", "и", "на", "Å", "ing", "tion", "²", "　", "_{",
]
SCHEMA = "doc_id int, text string, n_links int, links string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    mixed = ["".join(rng.choices(PARTS, k=rng.randint(1, 30))) for _ in range(600)]
    return [None, "", " ", *mixed, mixed[0], " " * 70_000 + "a", "ab" * 50_000, "long text. " * 20_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(None if n == 5 else n, text, 1, "x") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def piece_library():
    return sentencepiece.SentencePieceProcessor(model_proto=jobs.tokenizer_file("piece_bpe_32k.model"))


def test_pieces_equal_the_library(docs, texts, piece_library):
    rows = piece_bpe.encode_and_decode(docs, jobs.tokenizer_file("piece_bpe_32k.model")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = piece_library.encode(texts[5 if row.doc_id is None else row.doc_id] or "")
        assert row.ids == expected and row.decoded == (piece_library.decode(expected) if expected else "")
    assert piece_bpe.encode_and_decode(docs.where("false"), jobs.tokenizer_file("piece_bpe_32k.model")).count() == 0


def spelled(tokenizer, library):
    """The bytes of both vocabularies' tokens, as their own decoders spell them."""
    byte_of = {token: bytes([b]) for b, token in enumerate(alignment_bytes())}
    first = {i: b"".join(byte_of[c] for c in token) for token, i in tokenizer.get_vocab(with_added_tokens=False).items()}
    second = {i: library.id_to_piece(i).replace("▁", " ").encode() for i in range(library.get_piece_size())}
    return first, second | {i: bytes([i - 3]) for i in range(3, 259)}


def alignment_bytes():
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


def test_alignment_equals_brute_force(docs, texts, piece_library, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    bytes_of = spelled(tokenizer, piece_library)
    expected, pairs = {}, Counter()
    for n, text in enumerate(texts):
        sides = [tokenizer.encode(" " + text, add_special_tokens=False).ids, piece_library.encode(text)] if text else [[], []]
        if any(b"".join(map(known.get, ids)) != (" " + text).encode() for known, ids in zip(bytes_of, sides) if text):
            sides = [[], []]
        ends = []
        for known, ids in zip(bytes_of, sides):
            at, found = 0, {}
            for place, i in enumerate(ids):
                at += len(known[i])
                found[at] = place
            ends.append(found)
        groups, before, links = [], (0, 0), []
        for end in sorted(ends[0].keys() & ends[1].keys()):
            here = ends[0][end] + 1, ends[1][end] + 1
            groups.append("|".join(",".join(map(str, ids[x:y])) for ids, x, y in zip(sides, before, here)))
            links.append((sides[0][here[0] - 1], sides[1][here[1] - 1]))
            before = here
        expected[None if n == 5 else n] = (*map(len, sides), len(groups), ";".join(groups), links)
        pairs.update(links)
    best = {}
    for (_, second), count in pairs.items():
        best[second] = max(best.get(second, 0), count)

    files = [jobs.tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    alignment.align_tokens(docs, files[0], jobs.SPLIT_PATTERN, files[1]).write.parquet(str(tmp_path / "aligned"))
    aligned = docs.sparkSession.read.parquet(str(tmp_path / "aligned"))
    rows = alignment.weigh_links(aligned).collect()
    assert len(rows) == len(texts)
    for row in rows:
        *numbers, links = expected[row.doc_id]
        assert [row.n_a, row.n_b, row.n_groups, row.groups] == numbers
        counts = [(pairs[link], best[link[1]]) for link in links]
        assert (row.n_links, row.n_best, row.count_sum) == (len(links), sum(a == b for a, b in counts), sum(a for a, _ in counts))
    assert alignment.weigh_links(aligned.where("false")).count() == 0
