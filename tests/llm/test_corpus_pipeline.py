"""The whole pipeline on the small table: each stage's decisions take effect, and documents keep their columns."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_in_turn(spark, data_root):
    root = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    docs = docs.unionByName(docs.limit(20).withColumn("doc_id", F.col("doc_id") + 10**6))
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[2] <= counts[1] - 20
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert pieces.select("doc_id").distinct().count() == counts[-1]


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "A clean text.", None), (2, "日本", None), (3, "12 + 3", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}
