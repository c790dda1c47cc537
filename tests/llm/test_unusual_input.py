"""Texts, rows and columns that are rare but do occur, made up for the tests."""

import sys
import time
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from farewatch.llm import jobs, language, line_dedup, packing, pii, warc

# A megabyte each of what almost looks like addresses, numbers and dates.
ALMOST = ["a@" + "b." * 500_000, "a@" + "b-" * 500_000, "1" * 1_000_000, "12-" * 330_000, "+1 " * 330_000, "a@b.c" * 200_000]
NAMES = ["_id", "_digest", "_kept", "_rows", "_found", "_measured", "_values", "_new_values", "values", "found", "measured", "rows"]


@pytest.fixture(scope="module")
def named(spark):
    """Documents with columns that bear names of an operator's own."""
    docs = spark.createDataFrame([(1, "Call 212-555-0143 now."), (2, "Call 212-555-0143 now."), (3, None)], "doc_id long, text string")
    return docs.select("*", F.lit("en").alias("lang"), *(F.col("doc_id").alias(name) for name in NAMES))


def test_long_texts_that_almost_match_personal_data(spark):
    docs = spark.createDataFrame(list(enumerate(ALMOST)), "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    assert [r.text for r in pii.pseudonymise(docs, "key").orderBy("doc_id").collect()[:2]] == ALMOST[:2]
    assert corpus_pipeline.replace_personal_data(spark, docs, "").count() == len(ALMOST)


def test_every_letter_before_a_full_stop_is_tokenised_like_the_library():
    model = jobs.tokenizer_file("word_bpe_49k.json")
    library, own = Tokenizer.from_str(model.decode()), packing.ChunkIds(model)
    letters = [c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c)[0] in "LMN"]
    texts = [f"Ankara {c}. Melih x{c}, {c}a {c}" for c in letters if ord(c) < 0x3400 or ord(c) % 97 == 0]
    found = own.encode_all(texts)
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert [t for t, a, b in zip(texts, found, expected) if np.frombuffer(a, "<u4").tolist() != b.ids] == []


def test_cutting_a_long_document_takes_time_in_proportion():
    def seconds(tokens):
        packer, start = packing.TaskPacker(4096, 32), time.process_time()
        assert sum(1 for _ in packer.add((1, 0, memoryview(bytes(4 * tokens)), tokens))) == tokens // 4096
        return time.process_time() - start

    assert seconds(1 << 24) < 2


def test_repeated_documents_count_once_wherever_their_rows_lie(spark):
    line = "a line that is long enough to be compared with others"
    rows = [(1, f"{line}\none"), (2, f"{line}\ntwo")]
    batch = spark.createDataFrame(rows, "doc_id long, text string")
    kept = line_dedup.drop_shared_lines([batch] * 3).collect()
    assert sorted(r.kept_text for r in kept) == sorted(text for _, text in rows * 3)
    shared = line_dedup.drop_shared_lines([batch] * 3, min_docs=2).where("doc_id = 1").collect()
    assert [r.kept_text for r in shared] == ["one"] * 3


def test_later_documents_lose_the_shared_lines_of_earlier_calls(spark, tmp_path):
    line = "a line that is long enough to be compared with others"
    docs = lambda ids: [spark.createDataFrame([(i, f"{line}\n{i}") for i in ids], "doc_id long, text string")]
    clean = lambda ids: {r.doc_id: r.n_dropped for r in line_dedup.drop_shared_lines(docs(ids), str(tmp_path / "runs"), min_docs=3).collect()}
    assert clean([1, 2]) == {1: 0, 2: 0}
    assert clean([3, 4, 5]) == {3: 1, 4: 1, 5: 0}
    assert clean([6, 7]) == {6: 1, 7: 1}


def test_long_texts_are_cut_between_words():
    text = "wörd " * 500_000
    parts = list(language.blocks(text))
    assert "".join(parts) == text and len(parts) > 1 and all(part.startswith(("w", " ")) and part.endswith(("d", " ")) for part in parts)


def test_archives_are_read_by_as_many_tasks_as_their_size_asks_for(spark, tmp_path):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.lit("http://page").alias("url"), F.repeat(F.sha2(F.col("id").cast("string"), 512), 40).alias("html"))
    folder = f"file://{tmp_path}/archives"
    index = warc.write_archives(pages, folder, "2026-01-01T00:00:00Z")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        records = warc.read_archives(index, folder)
        assert records.rdd.getNumPartitions() >= 15 and records.count() == 3000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
