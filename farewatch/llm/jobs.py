"""Corpus jobs over a table root: each reads ``<root>/<name>.parquet`` whole and returns one row per document, page or piece."""

from __future__ import annotations

import os
import secrets
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.llm import (
    alignment,
    byte_bpe,
    exact_dedup,
    language,
    line_crf,
    line_dedup,
    packing,
    piece_bpe,
    pii,
    quality_model,
    quality_rules,
    simhash,
    warc,
)
from farewatch.session import scratch_path

# How words are split before byte-level encoding: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LINE_BATCHES = 4


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _fold(doc_id: str, folds: int) -> Column:
    """A stable fold number of a document, for held-out rows."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def _file_batches(spark: SparkSession, root: str, name: str, most: int) -> list[DataFrame]:
    """The files of a table in up to ``most`` batches, so that each is read once."""
    files = sorted(_table(spark, root, name).inputFiles())
    return [spark.read.parquet(*files[k::most]) for k in range(min(most, len(files)))]


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Drop long lines that five or more documents share, except in the last document that holds each."""
    cleaned = line_dedup.drop_shared_lines(_file_batches(spark, root, "documents", LINE_BATCHES))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of 4,096 tokens, and list the pieces with a checksum of their ids."""
    pieces = packing.pack(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    length = (F.octet_length("ids") / packing.ID_BYTES).cast("long")
    return pieces.select(
        "doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the main language of each document with a model that never saw a quarter of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = _fold("doc_id", 4) == 2
    model = language.train(docs.where(~held_out))
    found = language.identify(docs.drop("lang"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_shares")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles are linked by three or fewer differing bits."""
    groups = simhash.near_copy_groups(_table(spark, root, "documents"), words=3, distance=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, read the archives back, and list their records."""
    folder = warc.archive_folder(spark)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = warc.read_archives(warc.write_archives(_table(spark, root, "pages"), folder, date), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group documents of equal text and name the one of each group that stays."""
    return exact_dedup.copy_groups(_table(spark, root, "documents"))


def pseudonymised_documents(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Replace personal data in all documents by keyed pseudonyms.

    The key comes from the argument or the setting ``spark.farewatch.pseudonymKey``;
    without either, a new one is drawn, and values are linked within this run only.
    """
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return pii.pseudonymise(docs, key or pseudonym_key(spark))


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get("spark.farewatch.pseudonymKey", None) or secrets.token_hex(16)


def byte_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents with a byte-level vocabulary, decode the ids again, and list digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    both = byte_bpe.encode_and_decode(_table(spark, root, "documents"), ranks, SPLIT_PATTERN)
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Count words, symbols and repetitions of all documents, and keep those that pass and are mostly content."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = line_crf.train(docs, _table(spark, root, "labels"))
    return quality_rules.apply_rules(docs, model).drop("text")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of all documents with a model that never saw the labels of a fifth of them."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 5) == 0
    model = line_crf.train(docs, _table(spark, root, "labels").where(~held_out))
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def piece_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents with a SentencePiece vocabulary, decode the ids again, and list digests of both."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    both = piece_bpe.encode_and_decode(_table(spark, root, "documents"), model)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align two tokenizers over all documents, and tell how common the token pairs are that link them."""
    files = [tokenizer_file(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = alignment.align_tokens(_table(spark, root, "documents"), files[0], SPLIT_PATTERN, files[1])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    folder = scratch_path(spark, "aligned-tokens")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.parquet(folder)
    weighed = alignment.weigh_links(spark.read.parquet(folder))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
