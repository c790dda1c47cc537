"""Exact duplicate removal that splits frequent texts from the rest.

A Misra-Gries summary of all text digests names the few digests that may be
frequent. Their groups are counted exactly with map-side partial sums, and the
resulting winners (at most ``max_tracked`` rows) are broadcast, so the copies
of a frequent text never meet in one task. All other digests are grouped by an
ordinary shuffle of ids and digests; no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.llm.columns import unused
from farewatch.session import checkpoint_root

# Summaries of single tasks are merged in this many groups before the last merge.
MERGE_GROUPS = 64


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text with every run of ASCII white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def frequent_digests(digests: DataFrame, max_tracked: int) -> DataFrame:
    """Every digest held by more than about 1 in ``max_tracked`` rows, and some others: at most ``max_tracked`` rows."""
    return (
        digests.groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("part"))
        .agg(F.expr(f"approx_top_k_accumulate(digest, {max_tracked})").alias("summary"))
        # Grouped, because a global aggregate would also merge the missing summaries of empty partitions.
        .groupBy(F.lit("all").alias("whole"))
        .agg(F.expr(f"approx_top_k_combine(summary, {max_tracked})").alias("summary"))
        .select(F.explode(F.expr(f"approx_top_k_estimate(summary, {max_tracked})")).alias("top"))
        .select(F.col("top.item").alias("digest"))
    )


def copy_groups(docs: DataFrame, max_tracked: int = 4096) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``), the group of equal texts it belongs to.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, where ``keep_id``
    is the smallest ``doc_id`` of the group. Null and empty texts form one group
    with texts of nothing but white space apart (one space). A row without
    ``doc_id`` stays only if its whole group has none; rows that repeat the same
    ``doc_id`` and text are each listed and counted, with the same verdict. Other
    columns are ignored. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("digest")).checkpoint()
    group = [F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    winners = (
        digests.join(F.broadcast(frequent_digests(digests, max_tracked)), "digest", "left_semi")
        .groupBy("digest")
        .agg(*group)
    )
    split = digests.join(F.broadcast(winners), "digest", "left")
    frequent = split.where(F.col("group_size").isNotNull())
    rest = split.where(F.col("group_size").isNull()).select("digest", "doc_id")
    rest = rest.join(rest.groupBy("digest").agg(*group), "digest")
    return frequent.unionByName(rest).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def keep_one_row(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` without the rows that are not ``kept``, and with one row of those that are kept more than once.

    ``verdicts`` has a row ``doc_id, digest, kept`` for each row of ``docs``, with the
    ``text_digest`` of its text. Rows are told apart by both, so missing and repeated
    ids do no harm.
    """
    key, digest, stays, rows = unused(docs, "settled_id", "settled_digest", "stays", "rows")
    settled = (
        verdicts.groupBy(F.col("doc_id").alias(key), F.col("digest").alias(digest))
        .agg(F.bool_and("kept").alias(stays), F.count(F.lit(1)).alias(rows))
        .where(~F.col(stays) | (F.col(rows) > 1))
        .checkpoint()
    )
    same = F.col("doc_id").eqNullSafe(F.col(key)) & (text_digest(F.col("text")) == F.col(digest))
    single, repeated = docs.join(settled, same, "left_anti"), settled.where(F.col(stays))
    if repeated.isEmpty():
        return single
    firsts = docs.join(repeated, same).dropDuplicates([key, digest]).select(*docs.columns)
    return single.unionByName(firsts)


def drop_exact_copies(docs: DataFrame, max_tracked: int = 4096) -> DataFrame:
    """``docs`` with one row of each group of equal texts, that of the smallest ``doc_id``; all columns stay."""
    groups = copy_groups(docs, max_tracked)
    return keep_one_row(docs, groups.select("doc_id", F.col("text_sha256").alias("digest"), "kept"))
